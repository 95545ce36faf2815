"""Profiling and data-quality jobs over the labelled transaction table.

Each job takes ``(spark, data_dir)`` with ``card_txns`` in ``data_dir``.
"All rows" jobs count re-sent copies as delivered; "distinct" jobs work on
one row per ``txn_id``.  The ``*_SQL`` constants state the same results in
plain SQL and serve as reference answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import DATA_COLUMNS, FEATURES, ID, LABEL, V_FEATURES, clean
from rarelens.operators import frames, inputs, metrics, profile
from rarelens.session import materialize
from rarelens.sources import tables

HIST_BINS = {**{"Time": 50, "Amount": 50}, **{v: 30 for v in V_FEATURES}}


def _card(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.card_txns(spark, data_dir)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The transactions with the ``n`` smallest ids, as they first arrived.

    The ids are found first, so that only their rows are read in full."""
    card = _card(spark, data_dir)
    ids = frames.head_rows(card.select(ID).distinct(), n)
    return inputs.first_arrivals(card.join(F.broadcast(ids), ID, "left_semi"))


HEAD_ROWS_SQL = """
SELECT DISTINCT ON (txn_id) * FROM card_txns
WHERE txn_id IN (SELECT DISTINCT txn_id FROM card_txns ORDER BY txn_id LIMIT 5) ORDER BY txn_id, ingested_at
"""


def _isnan_sql(c: str) -> str:
    # Parquet footer statistics leave NaN out, and DuckDB folds isnan() on a
    # plain column to false from them; testing a cast copy keeps the check.
    return f'isnan(CAST(CAST("{c}" AS VARCHAR) AS DOUBLE))'


def _clean_sql(c: str) -> str:
    return f'CASE WHEN {_isnan_sql(c)} THEN NULL ELSE "{c}" END'


def _unpivot_sql(source: str, cols: list[str], keep: str = "") -> str:
    sel = ", ".join(f'{_clean_sql(c)} AS "{c}"' for c in cols)
    k = f"{keep}, " if keep else ""
    col_list = ", ".join(f'"{c}"' for c in cols)
    return (f"(UNPIVOT (SELECT {k}{sel} FROM {source}) ON {col_list} "
            f"INTO NAME feature VALUE value)")


# ---------------------------------------------------------------- quality

def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column inventory: position, type, non-null count, row count."""
    return profile.table_info(_card(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column and in total."""
    return profile.missing_counts(_card(spark, data_dir))


def _missing_sql_expr(c: str, double: bool) -> str:
    return f'("{c}" IS NULL OR {_isnan_sql(c)})' if double else f'"{c}" IS NULL'


_CARD_COLUMNS = ["txn_id", "merchant_id", "ts", "ingested_at", *FEATURES, LABEL]
_DOUBLE_COLS = set(FEATURES)

MISSING_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql_expr(c, c in _DOUBLE_COLS)}) AS missing "
    f"FROM card_txns" for c in _CARD_COLUMNS) + ") UNION ALL SELECT '__total__', (" + " + ".join(
    f"count(*) FILTER (WHERE {_missing_sql_expr(c, c in _DOUBLE_COLS)})" for c in _CARD_COLUMNS
) + ") FROM card_txns"

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, "
    f"'{'bigint' if c in ('txn_id', 'merchant_id') else 'timestamp' if c in ('ts', 'ingested_at') else 'int' if c == LABEL else 'double'}' AS data_type, "
    f'count("{c}") AS non_null, count(*) AS rows FROM card_txns'
    for i, c in enumerate(_CARD_COLUMNS))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row on every data column."""
    return profile.duplicate_count(_card(spark, data_dir))


_DATA_COLS_SQL = ", ".join(f'"{c}"' for c in DATA_COLUMNS)

DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM card_txns GROUP BY {_DATA_COLS_SQL})
SELECT sum(n) AS rows, sum(n - 1) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups FROM g
"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per set of rows equal on the data columns, the first by
    (ingested_at, txn_id, ts)."""
    return profile.drop_duplicate_rows(_card(spark, data_dir), ["ingested_at", ID, "ts"])


DROP_DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _CARD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DATA_COLS_SQL} ORDER BY ingested_at, txn_id, ts) AS rn
  FROM card_txns) WHERE rn = 1
"""


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells, duplicate rows, negative amounts, negative times."""
    return profile.quality_metrics(_card(spark, data_dir))


QUALITY_METRICS_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM card_txns GROUP BY {_DATA_COLS_SQL})
SELECT (SELECT {" + ".join(f"count(*) FILTER (WHERE {_missing_sql_expr(c, c in _DOUBLE_COLS)})" for c in DATA_COLUMNS)}
        FROM card_txns) AS missing_values,
       (SELECT sum(n - 1) FROM g) AS duplicate_rows,
       (SELECT count(*) FILTER (WHERE Amount < 0) FROM card_txns) AS negative_amounts,
       (SELECT count(*) FILTER (WHERE "Time" < 0) FROM card_txns) AS invalid_time_values
"""


# ---------------------------------------------------------------- statistics

def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per feature."""
    return profile.describe_columns(_card(spark, data_dir), FEATURES)


DESCRIBE_COLUMNS_SQL = f"""
SELECT feature, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM {_unpivot_sql("card_txns", FEATURES)} GROUP BY feature
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class among distinct labelled transactions."""
    return profile.class_distribution(inputs.labelled_transactions(_card(spark, data_dir)))


CLASS_DISTRIBUTION_SQL = """
WITH t AS (SELECT txn_id, any_value(Class) AS Class FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
c AS (SELECT Class, count(*) AS count FROM t GROUP BY Class)
SELECT Class, count, 100.0 * count / sum(count) OVER () AS pct,
       CAST(max(count) FILTER (WHERE Class = 0) OVER () AS DOUBLE)
         / nullif(max(count) FILTER (WHERE Class = 1) OVER (), 0) AS imbalance_ratio
FROM c
"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms: 50 bins for Time and Amount, 30 for V1-V28."""
    return profile.feature_histograms(_card(spark, data_dir), HIST_BINS)


FEATURE_HISTOGRAMS_SQL = f"""
WITH long AS (SELECT feature, value, CASE WHEN feature IN ('Time', 'Amount') THEN 50 ELSE 30 END AS nb
              FROM {_unpivot_sql("card_txns", FEATURES)}),
rng AS (SELECT feature, any_value(nb) AS nb, min(value) AS mn, max(value) AS mx,
        CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0
        FROM long GROUP BY feature),
b AS (SELECT l.feature,
        CAST(CASE WHEN r.mn = r.mx THEN 0
             ELSE least(floor((l.value - r.lo0) / ((r.hi0 - r.lo0) / r.nb)), r.nb - 1) END AS INTEGER) AS bin,
        count(*) AS c
      FROM long l JOIN rng r USING (feature) GROUP BY ALL),
grid AS (SELECT r.*, CAST(g.bin AS INTEGER) AS bin FROM rng r, range(50) g(bin) WHERE g.bin < r.nb)
SELECT g.feature, g.bin, g.lo0 + g.bin * (g.hi0 - g.lo0) / g.nb AS lo,
       g.lo0 + (g.bin + 1) * (g.hi0 - g.lo0) / g.nb AS hi, coalesce(b.c, 0) AS count
FROM grid g LEFT JOIN b USING (feature, bin)
"""


def amount_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin histogram of ln(1 + Amount) over all rows with Amount > -1."""
    card = _card(spark, data_dir).filter(F.col("Amount") > -1)
    x = card.select(F.lit("log_amount").alias("feature"), F.log1p("Amount").alias("x"))
    return metrics.histogram_bins(x, [], "x", 50).select("bin", "lo", "hi", "count")


AMOUNT_LOG_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(1 + Amount) AS x FROM card_txns WHERE Amount > -1),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v),
b AS (SELECT CAST(least(floor((x - lo0) / ((hi0 - lo0) / 50)), 49) AS INTEGER) AS bin, count(*) AS c
      FROM v, rng GROUP BY ALL)
SELECT CAST(g.bin AS INTEGER) AS bin, lo0 + g.bin * (hi0 - lo0) / 50 AS lo,
       lo0 + (g.bin + 1) * (hi0 - lo0) / 50 AS hi, coalesce(b.c, 0) AS count
FROM rng, range(50) g(bin) LEFT JOIN b ON b.bin = g.bin
"""


def _ranked_correlations(spark: SparkSession, data_dir: str, cols, distinct: bool) -> DataFrame:
    card = _card(spark, data_dir)
    src = inputs.labelled_transactions(card, [*cols, LABEL]) if distinct else card
    return profile.target_correlations(src, cols).filter(F.col("r").isNotNull())


def class_density(spark: SparkSession, data_dir: str, top: int = 6, bins: int = 30) -> DataFrame:
    """Per-class density histograms of the six features most correlated with
    fraud (by |r|), each class binned over its own range."""
    cols = [*V_FEATURES, "Amount"]
    txn = inputs.labelled_transactions(_card(spark, data_dir), [*cols, LABEL])
    r = profile.target_correlations(txn, cols).filter(F.col("r").isNotNull())
    chosen = r.orderBy(F.abs("r").desc(), "pos").limit(top).select("feature")
    long = profile.to_long(txn, cols, keep=[LABEL]).join(F.broadcast(chosen), "feature")
    h = metrics.density_histogram(long, ["feature", LABEL], "value", bins)
    return h.select("feature", LABEL, "bin", "lo", "hi", "count", "density")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per class for Time and Amount."""
    txn = materialize(inputs.labelled_transactions(_card(spark, data_dir), ["Time", "Amount", LABEL]))
    return profile.box_stats(txn, ["Time", "Amount"])


BOX_STATS_SQL = f"""
WITH t AS (SELECT txn_id, any_value(Class) AS Class, any_value("Time") AS "Time",
                  any_value(Amount) AS Amount FROM card_txns WHERE Class IS NOT NULL GROUP BY txn_id),
long AS (SELECT * FROM {_unpivot_sql("t", ["Time", "Amount"], "Class")}),
q AS (SELECT feature, Class, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY ALL),
w AS (SELECT q.feature, q.Class, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
             any_value(n) AS n,
             min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM long JOIN q USING (feature, Class) GROUP BY ALL)
SELECT w.feature, w.Class, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE value < whisker_low OR value > whisker_high) AS outliers, n
FROM long JOIN w USING (feature, Class)
GROUP BY w.feature, w.Class, q1, median, q3, whisker_low, whisker_high, n
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the features and the label."""
    return profile.correlation_matrix(_card(spark, data_dir), DATA_COLUMNS)


def _corr_pairs_sql(pairs, source: str) -> str:
    aggs, structs = [], []
    for i, (a, b) in enumerate(pairs):
        ca, cb = _clean_sql(a) if a != LABEL else f'"{a}"', _clean_sql(b) if b != LABEL else f'"{b}"'
        both = f"({ca}) IS NOT NULL AND ({cb}) IS NOT NULL"
        aggs.append(f"corr(CASE WHEN {both} THEN {ca} END, CASE WHEN {both} THEN {cb} END) AS r{i}, "
                    f"count(*) FILTER (WHERE {both}) AS n{i}")
        structs.append(f"{{'a': '{a}', 'b': '{b}', 'r': r{i}, 'n': n{i}}}")
    return (f"SELECT unnest([{', '.join(structs)}], recursive := true) "
            f"FROM (SELECT {', '.join(aggs)} FROM {source})")


def _corr_fix(sql: str) -> str:
    return (f"SELECT a, b, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS r, n FROM ({sql})")


_ALL_PAIRS = [(a, b) for a in DATA_COLUMNS for b in DATA_COLUMNS]
CORRELATION_MATRIX_SQL = _corr_fix(_corr_pairs_sql(_ALL_PAIRS, "card_txns"))


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per class (null class its own group) and overall."""
    txn = inputs.distinct_transactions(
        _card(spark, data_dir).filter(F.col("Amount").isNotNull()), [LABEL, "Amount"])
    out = txn.rollup(LABEL).agg(F.avg("Amount").alias("mean_amount"),
                                F.count("*").alias("n"), F.grouping_id().alias("_g"))
    return out.select(LABEL, (F.col("_g") == 1).alias("overall"), "mean_amount", "n")


AMOUNT_BY_CLASS_SQL = """
WITH t AS (SELECT txn_id, any_value(Class) AS Class, any_value(Amount) AS Amount
           FROM card_txns WHERE Amount IS NOT NULL GROUP BY txn_id)
SELECT Class, false AS overall, avg(Amount) AS mean_amount, count(*) AS n FROM t GROUP BY Class
UNION ALL SELECT NULL, true, avg(Amount), count(*) FROM t
"""


def target_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features most positively and most negatively correlated with
    fraud, over all rows."""
    r = _ranked_correlations(spark, data_dir, FEATURES, distinct=False)
    top = r.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("r").desc(), "pos")))
    bottom = r.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("r").asc(), "pos")))
    return (top.filter(F.col("rank") <= k).select(F.lit("top").alias("side"), "rank", "feature", "r")
            .unionByName(bottom.filter(F.col("rank") <= k)
                         .select(F.lit("bottom").alias("side"), "rank", "feature", "r")))


_FEATURE_ORDER_SQL = "VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(FEATURES))
_TARGET_R_SQL = (f"SELECT r.a AS feature, r.r, o.pos FROM ({_corr_fix(_corr_pairs_sql([(c, LABEL) for c in FEATURES], 'card_txns'))}) r "
                 f"JOIN ({_FEATURE_ORDER_SQL}) o(feature, pos) ON o.feature = r.a WHERE r.r IS NOT NULL")

TARGET_CORRELATIONS_SQL = f"""
WITH r AS ({_TARGET_R_SQL}),
t AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY r DESC, pos) AS INTEGER) AS rank, feature, r FROM r),
b AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY r ASC, pos) AS INTEGER) AS rank, feature, r FROM r)
SELECT * FROM t WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10
"""


def top_abs_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features with the largest |r| with fraud, sign kept."""
    r = _ranked_correlations(spark, data_dir, FEATURES, distinct=False)
    ranked = r.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.abs("r").desc(), "pos")))
    return ranked.filter(F.col("rank") <= k).select("rank", "feature", "r",
                                                    F.abs("r").alias("abs_r"))


TOP_ABS_CORRELATIONS_SQL = f"""
WITH r AS ({_TARGET_R_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, pos) AS INTEGER) AS rank,
                      feature, r, abs(r) AS abs_r FROM r) WHERE rank <= 10
"""


def fraud_time_amount_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and amount of every fraudulent transaction."""
    card = _card(spark, data_dir).filter(F.col(LABEL) == 1)
    return inputs.distinct_transactions(card, ["Time", "Amount"]).select(ID, "Time", "Amount")


FRAUD_TIME_AMOUNT_POINTS_SQL = """
SELECT txn_id, any_value("Time") AS "Time", any_value(Amount) AS Amount
FROM card_txns WHERE Class = 1 GROUP BY txn_id
"""


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: size, class mix, ranges, strongest correlates,
    missing and duplicate counts."""
    card = _card(spark, data_dir)
    basic = card.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("frauds"),
        F.count_if(F.col(LABEL) == 0).cast("long").alias("normals"),
        F.min(clean("Amount")).alias("amount_min"), F.max(clean("Amount")).alias("amount_max"),
        F.min(clean("Time")).alias("time_min"), F.max(clean("Time")).alias("time_max"))
    r = profile.target_correlations(card, FEATURES).filter(F.col("r").isNotNull())
    best = r.agg(F.max(F.struct("r", (-F.col("pos")).alias("p"), "feature")).alias("t"),
                 F.min(F.struct("r", "pos", "feature")).alias("b")).select(
        F.col("t.feature").alias("top_correlate"), F.col("b.feature").alias("bottom_correlate"))
    q = profile.quality_metrics(card).select("missing_values", "duplicate_rows")
    out = basic.crossJoin(best).crossJoin(q)
    return out.select(
        "rows", "frauds", "normals",
        (100.0 * F.col("frauds") / (F.col("frauds") + F.col("normals"))).alias("fraud_pct"),
        "amount_min", "amount_max", "time_min", "time_max",
        ((F.col("time_max") - F.col("time_min")) / 3600.0).alias("duration_hours"),
        "top_correlate", "bottom_correlate", "missing_values", "duplicate_rows")


PROFILE_TRANSACTIONS_SQL = f"""
WITH r AS ({_TARGET_R_SQL}),
g AS (SELECT count(*) AS n FROM card_txns GROUP BY {_DATA_COLS_SQL}),
basic AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS frauds,
         count(*) FILTER (WHERE Class = 0) AS normals,
         min({_clean_sql("Amount")}) AS amount_min, max({_clean_sql("Amount")}) AS amount_max,
         min({_clean_sql("Time")}) AS time_min, max({_clean_sql("Time")}) AS time_max,
         {" + ".join(f"count(*) FILTER (WHERE {_missing_sql_expr(c, c in _DOUBLE_COLS)})" for c in DATA_COLUMNS)}
           AS missing_values
  FROM card_txns)
SELECT rows, frauds, normals, 100.0 * frauds / (frauds + normals) AS fraud_pct,
       amount_min, amount_max, time_min, time_max, (time_max - time_min) / 3600.0 AS duration_hours,
       (SELECT arg_min(feature, (-r, pos)) FROM r) AS top_correlate,
       (SELECT arg_min(feature, (r, pos)) FROM r) AS bottom_correlate,
       missing_values, (SELECT sum(n - 1) FROM g) AS duplicate_rows
FROM basic
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            probs=(0.01, 0.25, 0.5, 0.75, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per class from a bounded-memory sketch
    (rank error at most n / accuracy); n is exact."""
    txn = inputs.distinct_transactions(
        _card(spark, data_dir).filter(F.col(LABEL).isNotNull() & F.col("Amount").isNotNull()),
        [LABEL, "Amount"])
    q = txn.groupBy(LABEL).agg(
        F.count("*").alias("n"),
        F.percentile_approx("Amount", list(probs), accuracy).alias("_q"))
    arr = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                       F.col("_q").alias("amount"))
    return q.select(LABEL, "n", F.inline(arr)).select(LABEL, "p", "n", "amount")
