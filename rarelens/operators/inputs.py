"""Canonical inputs derived from the raw tables.

``card_txns`` arrives with re-sent copies of a transaction (same ``txn_id``,
differing only in ``ingested_at``) and ``model_scores`` holds retries and
failed scorings.  These functions turn them into the sets the operators
work on.  Each selects only the columns it needs first, so the Parquet scan
reads nothing else, and filters come before the shuffle so they are pushed
into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import FEATURES, ID, LABEL, missing

#: When a row arrived.
ARRIVAL = "ingested_at"


def distinct_transactions(card: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``txn_id``; copies of a transaction agree on every data
    column, so whichever copy is kept gives the same values."""
    if cols is not None:
        keep = [ID, *[c for c in cols if c != ID]]
        card = card.select(*keep)
    return card.dropDuplicates([ID])


def first_arrivals(card: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``txn_id``: the copy that arrived first.

    A job that must not see what came later, such as a label in a later copy,
    takes its transactions from here before it filters them."""
    cols = [c for c in (card.columns if cols is None else cols) if c != ID]
    return card.groupBy(ID).agg(*[F.min_by(c, ARRIVAL).alias(c) for c in cols]).select(ID, *cols)


def labelled_transactions(card: DataFrame, cols: Sequence[str] = (LABEL,)) -> DataFrame:
    """Distinct transactions whose label is known."""
    cols = list(dict.fromkeys([*cols, LABEL]))
    return distinct_transactions(card.filter(F.col(LABEL).isNotNull()), cols)


def complete_transactions(card: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Distinct labelled transactions with no null or NaN feature or label."""
    keep = list(dict.fromkeys([ID, *FEATURES, LABEL, *cols]))
    cond = None
    for c in [*FEATURES, LABEL]:
        m = missing(card, c)
        cond = m if cond is None else (cond | m)
    return distinct_transactions(card.filter(~cond), keep)


def score_pairs(scores: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """One row per (txn_id, model_version) with its non-null score.

    All non-null scores of a pair are equal, so ``max`` picks that value.
    The shuffle is keyed on ``txn_id`` alone, so a later join with the
    transactions on ``txn_id`` needs no second exchange on this side.
    """
    s = scores.filter(F.col("score").isNotNull())
    if models is not None:
        s = s.filter(F.col("model_version").isin(list(models)))
    s = s.select(ID, "model_version", "score").repartition(ID)
    return s.groupBy(ID, "model_version").agg(F.max("score").alias("score"))


def scored_set(card: DataFrame, scores: DataFrame, models: Sequence[str] | None = None,
               cols: Sequence[str] = ()) -> DataFrame:
    """Labelled transactions joined to each model's score.

    Columns: ``model_version, txn_id, Class, score`` plus ``cols`` taken from
    the transaction table.  Pairs without a non-null score are left out.
    """
    txn = labelled_transactions(card, [LABEL, *cols])
    pairs = score_pairs(scores, models)
    return txn.join(pairs, ID).select("model_version", ID, LABEL, "score", *cols)
