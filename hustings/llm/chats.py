"""Chat formatting: collapse cumulative snapshots of conversations, then render.

Logs often hold a conversation several times, each time with more turns.  Every
turn gets a rolling hash of all turns up to it; a conversation whose full hash
is the prefix hash of a longer one is dropped by an anti-join.  Everything is
built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.llm.tables import staged

#: Turns that are hashed and rendered together; a longer conversation is split over tasks and rows.
BLOCK_TURNS = 256
_HASH = ["_n", "_h1", "_h2"]


def _placed(turns: DataFrame) -> DataFrame:
    """Distinct turns with a block: turn numbers deal long conversations out to several tasks."""
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return clean.distinct().withColumn("_block", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS))


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with ``_n``, its position from 1, and two 64-bit hashes of all turns up to it."""
    placed = _placed(turns)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    ).drop("_size")
    numbered = placed.withColumn("_at", F.row_number().over(inside)).join(sizes, ["conv_id", "_block"])
    numbered = numbered.withColumn("_n", F.col("_before") + F.col("_at")).drop("_before", "_at")
    # The position is part of each turn's hash, so a running XOR depends on the order.
    own = lambda salt: F.xxhash64(F.lit(salt), "_n", "role", F.length("role"), "text")
    hashed = numbered.withColumns({"_o1": own(1), "_o2": own(2)})
    blocks = hashed.groupBy("conv_id", "_block").agg(F.bit_xor("_o1").alias("_t1"), F.bit_xor("_o2").alias("_t2"))
    zero = F.lit(0).cast("long")
    blocks = blocks.select("conv_id", "_block", *[
        F.coalesce(F.bit_xor(f"_t{i}").over(earlier), zero).alias(f"_p{i}") for i in (1, 2)
    ])
    running = Window.partitionBy("conv_id", "_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.withColumns({f"_r{i}": F.bit_xor(f"_o{i}").over(running) for i in (1, 2)})
    return rolled.join(blocks, ["conv_id", "_block"]).select(
        "conv_id", "_block", "role", "text", "_n", *[F.col(f"_r{i}").bitwiseXOR(F.col(f"_p{i}")).alias(f"_h{i}") for i in (1, 2)]
    )


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of conversations that no other one continues.

    Of equal conversations that with the smallest id stays.
    """
    keys = hashed.select("conv_id", *_HASH)
    whole = keys.groupBy("conv_id").agg(F.max_by(F.struct(*_HASH), "_n").alias("_last")).select("conv_id", "_last.*")
    one_each = whole.groupBy(*_HASH).agg(F.min("conv_id").alias("conv_id"))
    ends = whole.select("conv_id", F.col("_n").alias("_end"))
    continued = keys.join(ends, "conv_id").where("_n < _end").select(*_HASH).distinct()
    return one_each.join(continued, _HASH, "left_anti").select("conv_id", F.col("_n").alias("n_turns"))


def _rendered(role: Column, text: Column) -> Column:
    # A marker inside a text must not end or open a turn.
    safe = lambda c: F.replace(c, F.lit("<|im_"), F.lit("< |im_"))
    return F.concat(F.lit("<|im_start|>"), safe(role), F.lit("\n"), safe(text), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): maximal conversations as marked-up text.

    ``turns`` holds (conv_id, turn, role, text).  Rows without conv_id are left
    out, repeated rows count once, null roles and texts are empty, turns with
    the same number follow each other by role and text.  Conversations past
    ``BLOCK_TURNS`` turns come in several parts that follow each other.
    """
    hashed = staged(rolling_hashes(turns), "hashed-turns")
    chosen = hashed.join(maximal_conversations(hashed), "conv_id")
    turn = F.struct("_n", _rendered(F.col("role"), F.col("text")).alias("text"))
    return (
        chosen.groupBy("conv_id", F.col("_block").cast("long").alias("part"), "n_turns")
        .agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
        .select("conv_id", "part", "n_turns", F.array_join(F.transform("_turns", lambda t: t["text"]), "").alias("text"))
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """The maximal conversations of the source folder, rendered."""
    return format_chats(spark.read.parquet(f"{source}/conversations.parquet"))
