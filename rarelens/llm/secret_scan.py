"""Secret scanning with an incremental ledger of scanned contents.

Every version of a text is a blob, named by the SHA-256 of its bytes.  A
ledger remembers which blob was scanned under which version of the rules, so a
run reads only pairs it has not seen; the same content under many paths, or in
many versions of one path, is scanned once.  Findings are then joined back to
every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, work_path
from .tables import read_table

#: Changes with any rule below; scanned blobs are then read again.
RULES = "1"
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
#: kind, what a text must hold to be searched, pattern, group, least length.
#: The first three kinds are listed before the others at the same start.
_RULES = [
    ("assign", _WORDS, _ASSIGN, 1, 12),
    ("access", ("AKIA",), re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", (), re.compile(r"[0-9a-f]{16,}"), 0, 16),
    ("private_key", ("-----BEGIN",), re.compile(
        r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[^-]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"), 0, 0),
    ("host_token", ("ghp_", "gho_", "ghs_", "xoxb-", "xoxp-", "sk_live_"), re.compile(
        r"(?:gh[pos]_[A-Za-z0-9]{36}|xox[bp]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{24,})"), 0, 0),
]
KINDS = [r[0] for r in _RULES]
FINDING = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the text, in code points with the
    end exclusive, by start and then in the order of ``KINDS``.

    Each kind's matches are leftmost and do not overlap; those too short are
    dropped.  Different kinds may overlap."""
    found = []
    lower = text.lower()
    for order, (kind, needs, pattern, group, least) in enumerate(_RULES):
        if needs and not any(n in (lower if kind == "assign" else text) for n in needs):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end()))
    return [(KINDS[order], start, end) for start, order, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, kind)],
                                         names=["blob", "spans"])


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None,
                   text: str = "text", rules: str = RULES) -> DataFrame:
    """The ledger rows that this run adds: ``blob``, ``rules`` and ``spans``
    (empty if nothing was found).

    ``versions`` holds every version of every path; ``ledger`` what earlier
    runs returned, or None.  Null texts count as empty."""
    blobs = (versions.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
             .select(F.sha2(F.col("text"), 256).alias("blob"), "text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    return (blobs.dropDuplicates(["blob"]).mapInArrow(_scan, f"blob string, spans {FINDING}")
            .select("blob", F.lit(rules).alias("rules"), "spans"))


def update_ledger(versions: DataFrame, path: str, text: str = "text", rules: str = RULES) -> DataFrame:
    """Scans the contents that the ledger stored at ``path`` has not seen under
    these rules, adds them to it and returns the whole ledger.  A run that
    breaks off adds all, some or none of its rows; the next one does the rest."""
    def stored() -> DataFrame:
        return versions.sparkSession.read.schema(f"blob string, spans {FINDING}, rules string").parquet(path)

    known = stored() if path_exists(versions.sparkSession, path) else None
    scan_new_blobs(versions, known, text, rules).write.mode("append").partitionBy("rules").parquet(path)
    return stored()


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text",
                     rules: str = RULES) -> DataFrame:
    """``versions`` with ``blob`` and ``spans``, one row for each of its rows;
    ``text`` itself is left out."""
    # Two runs at the same time may both have added a content.
    found = (ledger.where((F.col("rules") == rules) & (F.size("spans") > 0))
             .select("blob", "spans").dropDuplicates(["blob"]))
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob")
    rest = [c for c in versions.columns if c not in (text, "blob", "spans")]
    return (versions.select(*rest, blob).join(found, "blob", "left")
            .select(*rest, "blob", F.coalesce("spans", F.array().cast(FINDING)).alias("spans")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts and digests of the
    general kinds, and every span.  The ledger is kept in the work folder, so
    contents that an earlier run scanned are not scanned again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = findings_by_path(docs, update_ledger(docs, work_path(spark, "secret_ledger")))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    general = F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(general), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
