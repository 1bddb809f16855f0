"""Mixing sources to target weights, into output shards of equal size.

A hash deals every source's documents into blocks, in what is a random order.
A source whose target exceeds its size is taken whole as often as it fits, and
the rest of its target comes from the beginning of this order, up to the first
document that would exceed it; one that makes up more than half of the rest goes
first, since the others could hardly make up for it. Documents that still fit are then taken from what
follows, again up to the first that doesn't, and so on: one very long document
is passed over, and the gap it leaves is filled by others. What is taken of a
source is told by the few places where it stopped.

A splitting tree then deals these draws to shards: each node halves the
shards and draws, by a multivariate hypergeometric distribution, how many of
each source's blocks go left. That is how one shuffle of all blocks would
divide them, but it needs one count per source only. Each leaf gets the next
blocks of every source, disjoint from all others, and is shuffled by itself.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.stored import stored
from farebox.sources.workspace import new_work_folder

WEIGHTS = (3, 1, 2)
#: Words of a shard, in roots of all words that the mix takes: shards grow in number and in size.
SHARD_ROOTS = 300
#: How often a source goes on past a document that doesn't fit.
FILLS = 5

_KEY, _BLOCK, _ORDER = "__mix_source", "__mix_block", "__mix_order"


def count_words(text: str | Column) -> Column:
    """Words between white space (blank, tab to carriage return); 0 for null."""
    words = F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " ")
    return F.coalesce(F.size(F.filter(words, lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources by code point, null last, get ``weights`` in turn and divide
    ``share`` times all sizes by them. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    full = F.col("source_size") * most
    by_room = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    # With the sources of least room closed one by one, the words per weight rise, then fall.
    return (
        sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("level", (everything * share - before) / still_open)
        .withColumn("target", F.least(full, F.max("level").over(Window.partitionBy()) * F.col("weight")))
        .drop("level", "weight")
    )


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard, by a tree of hypergeometric draws; ``shards`` is a power of 2."""
    random = np.random.default_rng(seed)
    level = np.array([quotas], np.int64)
    while len(level) < shards:
        left = np.array([random.multivariate_hypergeometric(q, q.sum() // 2, method="marginals") for q in level])
        level = np.stack([left, level - left], axis=1).reshape(-1, level.shape[1])
    return level


def _shard_ends(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source the number of its draws up to the end of each shard but the last."""
    rows = quotas.orderBy(_KEY).collect()  # one row per source
    split = split_quotas([r["quota"] for r in rows], shards, seed) if rows else np.empty((1, 0))
    ends = [{_KEY: r[_KEY], "ends": e} for r, e in zip(rows, split.cumsum(axis=0)[:-1].T.astype(int).tolist())]
    schema = f"array<struct<{_KEY}: string, ends: array<long>>>"
    return quotas.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), schema)))


def _place(block: str | Column, order: str | Column) -> Column:
    """A place in the order of a source's documents; places compare as structs do."""
    named = {"block": block, "order": order}
    return F.struct(*((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in named.items()))


def _taken(size: str, cuts: str = "cuts") -> Column:
    """Whether a document lies before one of the places where its source stopped, and was of a size asked for then."""
    here = _place(_BLOCK, _ORDER)
    return F.exists(cuts, lambda cut: (F.col(size) > cut["above"]) & (F.col(size) <= cut["gap"]) & (here <= _place(cut["block"], cut["order"])))


def _stops(rows: DataFrame, gaps: DataFrame, folder: str) -> DataFrame:
    """``(source, cuts)``: the places up to which each source is taken, to fill ``gaps(source, gap)``.

    ``rows`` has source, block, order and size of every document.
    """
    last = F.lit(2**63 - 1).cast("long")
    cut = "array<struct<above: double, gap: double, block: long, order: long>>"
    now = stored(gaps.withColumn("cuts", F.array().cast(cut)), folder, "gaps")
    for turn in range(FILLS + 1):
        above = F.lit(0.0) if turn else F.col("gap") / 2
        fitting = rows.join(now, _KEY).where((F.col("size") > above) & (F.col("size") <= F.col("gap")) & ~_taken("size"))
        blocks = fitting.groupBy(_KEY, _BLOCK, "gap").agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy(_KEY).orderBy(_BLOCK)) - F.col("words")
        edges = blocks.withColumn("before", before).where("before <= gap AND gap < before + words").drop("gap", "words")
        upto = F.col("before") + F.sum("size").over(Window.partitionBy(_KEY, _BLOCK).orderBy(_ORDER))
        fits = F.col("upto") <= F.col("gap")
        stops = (
            fitting.select(_KEY, _BLOCK, _ORDER, "size", "gap")
            .join(stored(edges, folder, f"edges-{turn}"), [_KEY, _BLOCK])
            .withColumn("upto", upto)
            .groupBy(_KEY)
            .agg(
                F.coalesce(F.max(F.when(fits, _place(_BLOCK, _ORDER))), _place(F.first(_BLOCK) - 1, last)).alias("stop"),
                F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before")).alias("filled"),
            )
        )
        # A source whose fitting documents all fit together has no stop.
        found = blocks.groupBy(_KEY).agg(F.sum("words").alias("all")).join(stops, _KEY, "left")
        cut = F.struct(above.alias("above"), "gap", F.coalesce("stop.block", last).alias("block"), F.coalesce("stop.order", last).alias("order"))
        left = F.col("gap") - F.coalesce("filled", "all", F.lit(0))
        cuts = F.when(F.col("all").isNotNull(), F.concat("cuts", F.array(cut))).otherwise(F.col("cuts"))
        now = stored(now.join(found, _KEY, "left").select(_KEY, left.alias("gap"), cuts.alias("cuts")), folder, f"gaps-{turn}")
    return now.select(_KEY, "cuts")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    shard_words: int | None = None,
    seed: int = 3,
) -> DataFrame:
    """``docs`` with a struct column ``mix`` that tells what the mix takes of each row.

    ``mix`` holds ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (the words that the row's source should give), ``taken``
    (words that the mix takes of this row, a multiple of its size up to
    ``most``) and ``shards`` (the shard of each copy, numbered from 0). Shards
    hold about ``shard_words`` words, by default more in a larger mix.
    Documents without a source form a source of their own. Equal calls over
    equal rows give equal results; equal rows may be taken differently, and
    which is which can't be told. A column ``mix`` of ``docs`` is replaced;
    names that begin with ``__mix_`` are reserved.
    """
    folder = new_work_folder(docs.sparkSession, "mix")
    # Both blocks and documents in a block grow with the root of the table.
    n_blocks = max(1, math.isqrt(docs.count()) // 4)
    source = F.col(source_col)
    order = F.xxhash64(F.lit(seed), id_col)
    keyed = docs.drop("mix").select(
        "*",
        F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias(_KEY),
        F.pmod(order, F.lit(n_blocks).cast("long")).alias(_BLOCK),
        order.alias(_ORDER),
        count_words(text_col).alias("__mix_size"),
    )
    rows = stored(keyed.select(_KEY, _BLOCK, _ORDER, F.col("__mix_size").alias("size")), folder, "sizes")
    sizes = rows.groupBy(_KEY).agg(F.sum("size").alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col(_KEY) != "", F.substring(_KEY, 2, 2**31 - 1)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(named, weights, share, most).withColumn("whole", whole), folder, "targets")
    gaps = targets.select(_KEY, (F.col("target") - F.col("whole") * F.col("source_size")).alias("gap"))
    plan = targets.join(_stops(rows, gaps, folder), _KEY)

    # A draw is a block of a source, once for each copy that is taken of it.
    reached = rows.join(plan, _KEY).where((F.col("size") > 0) & _taken("size")).groupBy(_KEY).agg((F.max(_BLOCK) + 1).alias("reached"))
    quota = F.col("whole") * n_blocks + F.coalesce("reached", F.lit(0))
    quotas = plan.join(reached, _KEY, "left").select(_KEY, quota.alias("quota"))
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = 2 ** math.ceil(math.log2(max(1.0, total / (shard_words or SHARD_ROOTS * math.sqrt(total or 1)))))
    plan = stored(plan.join(_shard_ends(quotas, shards, seed), _KEY), folder, "plan").drop("source")
    plan = plan.withColumnsRenamed({c: f"__mix_{c}" for c in plan.columns if c != _KEY})

    copies = F.col("__mix_whole") + ((F.col("__mix_size") > 0) & _taken("__mix_size", "__mix_cuts")).cast("long")
    shard = F.transform(
        F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1)).otherwise(F.array().cast("array<long>")),
        lambda c: F.size(F.filter("__mix_ends", lambda end: end <= c * n_blocks + F.col(_BLOCK))),
    )
    mix = F.struct(
        F.col("__mix_size").alias("size"),
        F.col("__mix_source_size").alias("source_size"),
        F.col("__mix_target").alias("target"),
        (copies * F.col("__mix_size")).alias("taken"),
        shard.alias("shards"),
    )
    return keyed.join(plan, _KEY).select(*(F.col(f"`{c}`") for c in docs.drop("mix").columns), mix.alias("mix"))


def shuffled_shards(mixed: DataFrame, seed: int = 3) -> DataFrame:
    """The rows of ``mix_sources`` copied into their shards, each in a random order of its own.

    A row appears once for each copy that the mix takes; ``mix`` is dropped.
    """
    columns = [c for c in mixed.columns if c != "mix"]
    copies = mixed.select(*(F.col(f"`{c}`") for c in columns), F.posexplode("mix.shards").alias("__copy", "__shard"))
    return (
        copies.repartition("__shard")
        .sortWithinPartitions("__shard", F.xxhash64(F.lit(seed), "__copy", *(F.col(f"`{c}`") for c in columns[:1])))
        .drop("__copy", "__shard")
    )
