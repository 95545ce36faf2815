"""Chat transcripts from logs that hold cumulative snapshots.

Chat services often log the whole conversation after every turn, so one
conversation appears many times, each time a little longer.  Rolling hashes
of the first 1, 2, ... turns tell which logged conversations begin a longer
one; only the longest are kept and rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, saved


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``nth`` from 1, ``role``, ``text``) of the
    conversations that are not the beginning of another.

    Turns follow the order of ``turn``, then role and text where it repeats; a
    row that arrives twice counts once.  Roles and texts must be equal to the
    letter; nulls equal nulls.  Of equal conversations the smallest id stays.
    Rows with a null id are one conversation."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select("*", F.row_number().over(order).alias("nth"),
                           F.lead(F.lit(True)).over(order).isNull().alias("last"))

    def rolling(seed: int):
        # The hash of a turn holds its place, so the order of turns counts.
        turn = F.xxhash64(F.lit(seed), "nth", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.bit_xor(turn).over(Window.partitionBy("conv_id").orderBy("nth")
                                    .rowsBetween(Window.unboundedPreceding, 0))

    prefix = ["nth", "h1", "h2"]
    hashed = saved(numbered.select("*", rolling(1).alias("h1"), rolling(2).alias("h2")))
    whole = hashed.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    longer = hashed.where("not last").select(*prefix).distinct()
    stay = whole.join(longer, prefix, "left_anti").select(F.col("conv_id").alias("stays"))
    return (hashed.join(stay, F.col("conv_id").eqNullSafe(F.col("stays")), "left_semi")
            .select("conv_id", "nth", "role", "text"))


def render_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``n_turns`` and ``chat``,
    its turns as ``<|im_start|>role``, the text and ``<|im_end|>``.

    Markers inside a text lose their bars, so no text can end its own turn.  A
    null role is written as ``unknown`` and a null text as an empty one."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text,
                    F.lit("<|im_end|>\n"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("nth", turn.alias("t")))).alias("all"))
            .select("conv_id", F.size("all").alias("n_turns"), F.array_join("all.t", "").alias("chat")))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged conversations as training text, snapshots collapsed."""
    return render_chats(maximal_conversations(read_table(spark, data_dir, "conversations")))
