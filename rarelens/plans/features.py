"""Engineered features of transactions, with each merchant's recent history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarelens.functions.columns import ID, LABEL, V_FEATURES, clean, utc_day, utc_timestamp
from rarelens.operators import inputs
from rarelens.plans.monitoring import CURRENT_FROM
from rarelens.session import dir_key, materialize, work_path
from rarelens.sources import tables

_HOUR = 3_600_000_000  # in microseconds
DAY_HOURS, WEEK_HOURS = 24, 168


def merchant_history(rows: DataFrame, hours: list[int]) -> DataFrame:
    """For every transaction (txn_id, merchant_id, ts, Amount) and each span of
    hours: ``n<hours>``, how many transactions of its merchant came before it by
    at most that long, and ``mean<hours>``, their mean present amount.

    A span is the part of the transaction's own hour before it, the whole hours
    before that, and the end of the hour in which the span begins.  Whole hours
    come from a table of totals, and the first hour is brought to the last one by
    moving copies of its rows in time.  So the rows of an hour are the most that
    meet in one task, however busy a merchant is."""
    at = F.unix_micros("ts")
    known = rows.where("merchant_id is not null").select(
        ID, "merchant_id", at.alias("at"), F.floor(at / _HOUR).alias("hour"), clean("Amount").alias("amount"))
    parts = {"n": F.lit(1), "k": F.col("amount").isNotNull().cast("long"), "s": F.coalesce("amount", F.lit(0.0))}

    totals = known.groupBy("merchant_id", "hour").agg(*[F.sum(c).alias(n) for n, c in parts.items()])
    past = Window.partitionBy("merchant_id").orderBy("hour")
    whole = totals.select("merchant_id", "hour", *[
        F.coalesce(F.sum(n).over(past.rangeBetween(1 - h, -1)), F.lit(0)).alias(f"{n}{h}") for h in hours for n in parts])

    events = known.withColumn("moved", F.lit(0))
    for h in hours:
        events = events.unionByName(known.withColumns(
            {"at": F.col("at") + h * _HOUR, "hour": F.col("hour") + h, "moved": F.lit(h)}))
    here = Window.partitionBy("merchant_id", "hour").orderBy("at")

    def some(c: Column, moved: int, span) -> Column:
        return F.coalesce(F.sum(F.when(F.col("moved") == moved, c)).over(span), F.lit(0))

    before, since = here.rangeBetween(Window.unboundedPreceding, -1), here.rangeBetween(0, Window.unboundedFollowing)
    edges = events.select(ID, "merchant_id", "hour", "moved", *[
        (some(c, 0, before) + some(c, h, since)).alias(f"e{n}{h}") for h in hours for n, c in parts.items()])
    found = edges.where("moved = 0").join(whole, ["merchant_id", "hour"])
    return found.select(ID, *[c for h in hours for c in (
        (F.col(f"en{h}") + F.col(f"n{h}")).cast("long").alias(f"n{h}"),
        F.try_divide(F.col(f"es{h}") + F.col(f"s{h}"), F.col(f"ek{h}") + F.col(f"k{h}")).alias(f"mean{h}"))])


def most_correlated(rows: DataFrame, cols: list[str], k: int) -> list[str]:
    """The ``k`` columns with the largest absolute correlation with the label;
    undefined ones count as 0, ties keep the given order."""
    values = rows.agg(*[F.abs(F.corr(clean(c), F.col(LABEL).cast("double"))) for c in cols]).first()
    size = {c: v if v is not None and v == v else 0.0 for c, v in zip(cols, values)}
    return sorted(cols, key=lambda c: -size[c])[:k]


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day, log amount, products of the features most correlated with
    fraud before the split date, and the merchant's last day and week.  Written
    as a table for training."""
    cols = [*V_FEATURES, "Amount"]
    rows = materialize(inputs.first_arrivals(
        tables.card_txns(spark, data_dir), ["merchant_id", "ts", LABEL, *cols]))
    top = most_correlated(rows.where(F.col("ts") < utc_timestamp(CURRENT_FROM)), cols, 3)
    a, b, c = [clean(name) for name in top]
    amount = clean("Amount")
    history = merchant_history(rows, [DAY_HOURS, WEEK_HOURS])
    out = rows.join(history, ID, "left").select(
        ID, (F.floor(F.unix_micros("ts") / _HOUR) % 24).cast("int").alias("hour"),
        (F.weekday(utc_day("ts")) + 1).alias("weekday"),
        F.when(amount > -1, F.log1p(amount)).alias("log_amount"), F.array(*[F.lit(n) for n in top]).alias("top_features"),
        (a * b).alias("x12"), (a * c).alias("x13"), (b * c).alias("x23"),
        F.col(f"n{DAY_HOURS}").alias("merchant_txns_24h"), F.col(f"mean{WEEK_HOURS}").alias("merchant_mean_7d"))
    path = work_path(spark, "features", dir_key(data_dir))
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def _present(c: str) -> str:
    return f'CASE WHEN NOT isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN {c} END'


_COLUMNS = [*V_FEATURES, "Amount"]

BUILD_FEATURE_TABLE_SQL = f"""
WITH t AS (SELECT txn_id, merchant_id, ts, Class, {", ".join(f"{_present(c)} AS {c}" for c in _COLUMNS)}
           FROM (SELECT DISTINCT ON (txn_id) * FROM card_txns ORDER BY txn_id, ingested_at)),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS f, {i} AS pos, coalesce(abs(corr({c}, Class)), 0) AS v FROM t "
                          f"WHERE ts < TIMESTAMPTZ '2025-09-16 00:00:00+00'" for i, c in enumerate(_COLUMNS))}),
top AS (SELECT list(f ORDER BY v DESC, pos)[1:3] AS fs FROM r),
v AS (SELECT txn_id, list(value) FILTER (WHERE name = fs[1])[1] AS a, list(value) FILTER (WHERE name = fs[2])[1] AS b,
             list(value) FILTER (WHERE name = fs[3])[1] AS c
      FROM (UNPIVOT t ON {", ".join(_COLUMNS)} INTO NAME name VALUE value), top GROUP BY txn_id),
h AS (SELECT txn_id, count(*) OVER (PARTITION BY merchant_id ORDER BY epoch_us(ts)
                                    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS n,
             avg(Amount) OVER (PARTITION BY merchant_id ORDER BY epoch_us(ts)
                               RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS m
      FROM t WHERE merchant_id IS NOT NULL)
SELECT txn_id, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, CAST(isodow(timezone('UTC', ts)) AS INTEGER) AS weekday,
       CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS log_amount, fs AS top_features,
       a * b AS x12, a * c AS x13, b * c AS x23, n AS merchant_txns_24h, m AS merchant_mean_7d
FROM t LEFT JOIN v USING (txn_id) LEFT JOIN h USING (txn_id), top
"""
