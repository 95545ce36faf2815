"""rarelens: rare-event (card fraud) analytics on Spark.

Composable DataFrame operators for validating and profiling labelled
transaction tables, exact stratified splitting, class rebalancing with
nearest-neighbour samplers, distributed training with ``pyspark.ml``,
batch and streaming scoring, exact ROC / precision-recall evaluation,
threshold selection, and drift and performance monitoring.

Sub-packages:

* ``sources``   -- readers for the transaction, score and request tables,
                   request parsing and sinks.
* ``functions`` -- column-expression helpers (seeded uniforms, missing-value
                   predicates, the distributed ordered scan).
* ``operators`` -- DataFrame -> DataFrame operators (quality, profiling,
                   preparation, neighbours, resampling, models, metrics,
                   drift, scoring).
* ``plans``     -- named jobs over a folder of tables: each takes
                   ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs (request scoring, drift
                   monitoring).
"""

__version__ = "0.1.0"
