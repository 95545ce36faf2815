"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection with the tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from rarelens.session import build_session

TABLES = ["card_txns", "incoming_txns", "model_scores", "score_requests",
          "training_runs", "tuning_trials", "monitor_reports"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="rarelens-test-")
    s = build_session("local[8]", "rarelens-tests", 8,
                      **{"spark.checkpoint.dir": work,
                         "spark.driver.memory": "8g",
                         "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, con, sql, tol=1e-6):
    """Order-insensitive equality of a Spark result and a DuckDB query, with a
    tolerance on doubles."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names], \
        (spark_df.columns, names)
    assert len(got) == len(want), (len(got), len(want))

    def key(r):
        return tuple((0, "") if x is None else (1, str(_norm(x))) for x in r)

    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got_s, want_s):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, w)
                elif math.isinf(a) or math.isinf(b):
                    assert a == b, (g, w)
                else:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            elif isinstance(a, list) or isinstance(b, list):
                assert list(a or []) == list(b or []), (g, w)
            else:
                na, nb = _norm(a), _norm(b)
                if hasattr(nb, "date") and not hasattr(na, "date"):
                    pass
                assert na == nb, (g, w)
