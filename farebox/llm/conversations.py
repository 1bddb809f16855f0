"""Logged chats without the snapshots that longer ones contain, written for training.

A chat is often logged after every turn, so one conversation appears many
times, each time a little longer. A rolling hash over role, text and position
of the turns gives every prefix of a conversation a fingerprint. A
conversation whose own fingerprint is that of a longer one's prefix is a
snapshot and goes; of equal conversations one stays.

All steps are DataFrame operations. Long conversations are cut into chunks by
their turn numbers, and fingerprints are exclusive ors that chunks compute by
themselves, so even one conversation with most of the rows is spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.workspace import checkpoint_folder

#: Turn numbers of a conversation that are worked on, and written, together.
CHUNK_TURNS = 256


def render_turn(role: str | Column, text: str | Column) -> Column:
    """A turn between ``<|role|>`` and ``<|end|>``; such marks in a text are broken by a blank."""
    safe = F.replace(F.col(text) if isinstance(text, str) else text, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.col(role) if isinstance(role, str) else role, F.lit("|>\n"), safe, F.lit("<|end|>\n"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Add ``pos``, a turn's place in its conversation from 1, and the fingerprints of both hashes up to it."""
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn", "digest", "other_digest")
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "chunk").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("conv_id", "chunk", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    placed = (
        turns.join(starts, ["conv_id", "chunk"])
        .withColumn("pos", F.col("start") + F.row_number().over(within))
        .withColumn("a", F.xxhash64("pos", "digest"))
        .withColumn("b", F.xxhash64("other_digest", "pos"))
    )
    parts = placed.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("part_a"), F.bit_xor("b").alias("part_b"))
    earlier = parts.select(
        "conv_id", "chunk",
        F.coalesce(F.bit_xor("part_a").over(before), F.lit(0)).alias("before_a"),
        F.coalesce(F.bit_xor("part_b").over(before), F.lit(0)).alias("before_b"),
    )
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(earlier, ["conv_id", "chunk"]).select(
        "conv_id", "chunk", "turn", "digest", "other_digest", "pos",
        F.bit_xor("a").over(upto).bitwiseXOR(F.col("before_a")).alias("a"),
        F.bit_xor("b").over(upto).bitwiseXOR(F.col("before_b")).alias("b"),
    )


def maximal_conversations(log: DataFrame) -> DataFrame:
    """``(conv_id, part, n_turns, text)``: the conversations that no other one continues.

    ``log`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    Turns are taken in the order of their numbers, those without a number
    last. Repeated rows count once. A null role or text is an empty one; rows
    without a ``conv_id`` belong to no conversation and go. Of equal
    conversations the one of least id stays. ``text`` is the rendered chat,
    ``part`` counts from 0 and is above it only in chats of more than
    ``CHUNK_TURNS`` turn numbers. Other columns are ignored.
    """
    checkpoint_folder(log.sparkSession)
    turns = log.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "*",
        F.floor(F.col("turn") / CHUNK_TURNS).alias("chunk"),
        F.xxhash64("role", "text").alias("digest"),
        F.xxhash64(F.lit("other"), "text", "role").alias("other_digest"),
    )
    digests = turns.select("conv_id", "chunk", "turn", "digest", "other_digest").distinct()
    prefixes = _numbered(digests).checkpoint()
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("pos", "a", "b")).alias("whole")).select("conv_id", "whole.*")
    distinct = lengths.groupBy("pos", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = (
        prefixes.join(lengths.select("conv_id", F.col("pos").alias("length")), "conv_id")
        .where("pos < length")
        .select("pos", "a", "b")
        .distinct()
    )
    kept = distinct.join(continued, ["pos", "a", "b"], "left_anti").select("conv_id", F.col("pos").alias("n_turns"))
    keys = ["conv_id", "chunk", "turn", "digest", "other_digest"]
    first = turns.groupBy(*keys).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    chats = (
        first.join(kept, "conv_id")
        .groupBy("conv_id", "chunk", "n_turns")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "digest", "other_digest", render_turn("role", "text").alias("said")))).alias("said"))
    )
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("chunk")) - 1
    return chats.select("conv_id", part.alias("part"), "n_turns", F.array_join("said.said", "").alias("text"))
