"""Scoring requests: JSON payloads to feature values, web-form validation
and alignment to the model's feature order.

Payloads are parsed JVM-side with ``from_json`` into a string map, so a
malformed body is a per-row error value instead of a failed task, and every
feature is read by its exact key (case and spaces count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES

NO_DATA = "No data provided"
INVALID = "Invalid request"
# A plain ASCII decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Web-form bounds, inclusive.
FORM_BOUNDS = {"Time": (0.0, 1000.0), "Amount": (0.0, 1_000_000.0)}


def as_number(text: F.Column) -> F.Column:
    """The number in a text value after trimming spaces, or null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``fields`` (map of key to value text; null unless the payload is
    a JSON object) and ``error``: 'No data provided' for a null payload or
    an empty object, 'Invalid request' for anything that is not a JSON
    object, else null."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    body = F.col(payload)
    # The parser stops after the first complete value.  Only a body that is one
    # object and nothing else is valid both as an element and as a field.
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v map<string,string>", strict)["v"]
    fields = F.when((F.size(element) == 1) & field.isNotNull(), field)
    error = (F.when(F.col(payload).isNull(), F.lit(NO_DATA))
             .when(F.col("fields").isNull(), F.lit(INVALID))
             .when(F.size("fields") == 0, F.lit(NO_DATA)))
    return df.withColumn("fields", fields).withColumn("error", error)


def feature_values(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Long form of a parsed request table: one row per request and feature
    with the numeric value (null if absent, JSON null or not numeric),
    ``present`` (the key exists) and ``error``.  Failed requests get null
    values and present false."""
    ok = F.col("error").isNull()
    rows = F.array(*[F.struct(
        F.lit(f).alias("feature"),
        F.when(ok, as_number(F.col("fields").getItem(f))).alias("value"),
        (ok & F.coalesce(F.map_contains_key("fields", f), F.lit(False))).alias("present"))
        for f in features])
    keep = [c for c in df.columns if c not in ("fields", "error", "payload")]
    return df.select(*keep, F.inline(rows), "error")


def aligned_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One column per feature in model order; absent, null or non-numeric
    values become 0.0.  Expects ``fields`` from ``parse_payload``."""
    cols = [F.coalesce(as_number(F.col("fields").getItem(f)), F.lit(0.0)).alias(f) for f in features]
    keep = [c for c in df.columns if c not in ("fields", "payload")]
    return df.select(*keep, *cols)


def validate_form(df: DataFrame, bounds: dict[str, tuple[float, float]] = FORM_BOUNDS) -> DataFrame:
    """Per form field, the first failing rule (required, numeric, min, max)
    as ``<field>_error`` and the number as ``<field>_value`` when valid;
    ``valid`` when no field fails.  Expects ``fields`` from
    ``parse_payload``; a payload that is not an object fails 'required'."""
    out = df
    errs = []
    for field, (lo, hi) in bounds.items():
        raw = F.col("fields").getItem(field)
        t = F.trim(raw)
        num = F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
        err = (F.when(raw.isNull() | (t == ""), F.lit("required"))
               .when(num.isNull(), F.lit("numeric"))
               .when(num < F.lit(lo), F.lit("min"))
               .when(num > F.lit(hi), F.lit("max")))
        name = field.lower()
        out = out.withColumn(f"{name}_error", err).withColumn(
            f"{name}_value", F.when(F.col(f"{name}_error").isNull(), num))
        errs.append(F.col(f"{name}_error").isNull())
    valid = errs[0]
    for e in errs[1:]:
        valid = valid & e
    return out.withColumn("valid", valid)
