"""Jobs over the scoring-request log: parsing, form validation and feature
alignment.  Scoring itself lives in ``rarelens.plans.scoring``.

Requests that arrive twice are identical, so one row per ``request_id`` is
kept before any work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES
from rarelens.sources import requests, tables


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """API requests, one per request_id, with ``fields`` and ``error``."""
    r = tables.score_requests(spark, data_dir).filter(F.col("channel") == "api")
    r = r.select("request_id", "payload").dropDuplicates(["request_id"])
    return requests.parse_payload(r)


def form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-form requests, one per request_id, validated field by field."""
    r = tables.score_requests(spark, data_dir).filter(F.col("channel") == "form")
    r = r.select("request_id", "payload").dropDuplicates(["request_id"])
    return requests.validate_form(requests.parse_payload(r))


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per API request and feature: value, present and error."""
    return requests.feature_values(api_requests(spark, data_dir)).select(
        "request_id", "feature", "value", "present", "error")


def validate_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form request: Time and Amount values and errors, and validity."""
    return form_requests(spark, data_dir).select(
        "request_id", "time_value", "amount_value", "time_error", "amount_error", "valid")


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input row of each well-formed API request."""
    ok = api_requests(spark, data_dir).filter(F.col("error").isNull())
    return requests.aligned_features(ok.select("request_id", "fields")).select("request_id", *FEATURES)


_NUM_RE = requests.NUMBER_PATTERN

_API_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, payload FROM score_requests WHERE channel = 'api'),
p0 AS (SELECT request_id, payload,
             CASE WHEN payload IS NULL THEN 'No data provided'
                  WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'Invalid request'
                  WHEN len(json_keys(payload)) = 0 THEN 'No data provided' END AS error
      FROM r),
p AS (SELECT request_id, error, CASE WHEN error IS NULL THEN payload END AS payload FROM p0)
"""


def _value_sql(key: str) -> str:
    path = f"'$.\"{key}\"'"
    raw = f"json_extract(payload, {path})"
    text = f"trim(CASE WHEN json_type({raw}) = 'VARCHAR' THEN json_extract_string(payload, {path}) " \
           f"ELSE CAST({raw} AS VARCHAR) END, ' ')"
    return (f"CASE WHEN error IS NULL AND json_type({raw}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND regexp_full_match({text}, '{_NUM_RE}') THEN CAST({text} AS DOUBLE) END")


PARSE_SCORE_REQUESTS_SQL = _API_SQL + " UNION ALL ".join(
    f"""SELECT request_id, '{f}' AS feature, {_value_sql(f)} AS value,
       coalesce(list_contains(json_keys(payload), '{f}'), false) AS present, error FROM p"""
    for f in FEATURES)

ALIGN_REQUEST_FEATURES_SQL = _API_SQL + "SELECT request_id, " + ", ".join(
    f'coalesce({_value_sql(f)}, 0.0) AS "{f}"' for f in FEATURES) + " FROM p WHERE error IS NULL"


def _form_field_sql(key: str, lo: float, hi: float) -> tuple[str, str]:
    path = f"'$.\"{key}\"'"
    raw = f"CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract(payload, {path}) END"
    text = f"trim(CASE WHEN json_type({raw}) = 'VARCHAR' THEN json_extract_string(payload, {path}) " \
           f"ELSE CAST({raw} AS VARCHAR) END, ' ')"
    num = f"CASE WHEN regexp_full_match({text}, '{_NUM_RE}') THEN CAST({text} AS DOUBLE) END"
    err = (f"CASE WHEN {raw} IS NULL OR json_type({raw}) = 'NULL' OR {text} = '' THEN 'required' "
           f"WHEN ({num}) IS NULL THEN 'numeric' WHEN ({num}) < {lo} THEN 'min' "
           f"WHEN ({num}) > {hi} THEN 'max' END")
    return err, num


_T_ERR, _T_NUM = _form_field_sql("Time", 0.0, 1000.0)
_A_ERR, _A_NUM = _form_field_sql("Amount", 0.0, 1000000.0)

VALIDATE_FORM_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, payload FROM score_requests WHERE channel = 'form'),
e AS (SELECT request_id, {_T_ERR} AS time_error, {_A_ERR} AS amount_error,
             {_T_NUM} AS tn, {_A_NUM} AS an FROM r)
SELECT request_id, CASE WHEN time_error IS NULL THEN tn END AS time_value,
       CASE WHEN amount_error IS NULL THEN an END AS amount_value, time_error, amount_error,
       time_error IS NULL AND amount_error IS NULL AS valid FROM e
"""
