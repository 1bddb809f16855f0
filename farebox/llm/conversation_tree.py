"""Conversations as a tree of shared openings, with totals of every subtree.

Conversations that begin with the same turns share a node for each of these
turns. Totals over the subtree of each node, such as the text that storing
shared turns once would save, can't be summed level by level: a long chat
would take as many rounds as it has turns. Instead large parts of the tree are
split at a centre, a node below which, and around which, lies at most half of
the part. What lies below the centre is summed, and added to all nodes from
the centre up to the top of its part; then the pieces are split in turn. Parts
that are small enough for one task are summed there, so the rounds grow with
the logarithm of the table.

The least conversation that runs through a node and the node's depth identify
it. The nodes along each conversation are stored once, and tell for any node
whether it lies below another.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.stored import stored
from farebox.sources.workspace import new_work_folder

#: Turns of a part that one task sums.
PART_TURNS = 16_384
#: Turns that one task sums in all, from several parts.
TASK_TURNS = 131_072


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, turns, digest, other_digest, chars)``: every conversation's openings, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("depth", F.row_number().over(in_turn).cast("long"))
    openings = numbered.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("digest"),
        F.bit_xor(F.xxhash64(F.lit("other"), "text", "role", "depth")).over(so_far).alias("other_digest"),
        F.length("text").cast("long").alias("chars"),
    )
    ids = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    empty = ids.select("conv_id", *(zero.alias(c) for c in ("depth", "digest", "other_digest", "chars")))
    return openings.unionByName(empty).withColumn("turns", F.max("depth").over(Window.partitionBy("conv_id")))


def _split(nodes: DataFrame, steps: DataFrame, sums: list[str], folder: str) -> DataFrame:
    """Split each part of ``nodes`` at its centre, and add what lies below it to the nodes from there to the top."""
    # The centre is the deepest node with more than half of the part's turns in its subtree.
    centres = stored(
        nodes.where(2 * F.col("weight") > F.col("total"))
        .groupBy("top")
        .agg(F.min_by(F.struct("conv_id", "depth", "weight", *sums), "weight").alias("centre")),
        folder,
        "centres",
    )
    at = steps.select(F.col("conv_id").alias("__conv"), F.col("depth").alias("__depth"), "node", "parent")
    placed = nodes.join(centres.select("top", F.col("centre.conv_id").alias("c"), F.col("centre.depth").alias("d")), "top")
    itself = (F.col("conv_id") == F.col("c")) & (F.col("depth") == F.col("d"))
    under = F.col("parent") == F.col("c")
    pieces = stored(
        placed.join(at, (F.col("depth") > F.col("d")) & (F.col("conv_id") == F.col("__conv")) & (F.col("d") + 1 == F.col("__depth")), "left")
        .withColumn("cut_from", F.when(under, F.col("top")))
        .withColumn(
            "top",
            F.when(under, F.struct(F.col("node").alias("conv_id"), F.col("__depth").alias("depth")))
            .when(itself, F.struct("conv_id", "depth"))
            .otherwise(F.col("top")),
        )
        .select(*nodes.columns, "cut_from"),
        folder,
        "pieces",
    )
    below = pieces.where("cut_from IS NOT NULL").groupBy("cut_from").agg(*(F.sum(s).alias(f"below_{s}") for s in sums))
    cut = centres.join(below, F.col("top") == F.col("cut_from"), "left").select(
        "top", "centre", *(F.coalesce(f"below_{s}", F.lit(0)).alias(f"below_{s}") for s in sums)
    )
    on_path = (F.col("centre.conv_id") == F.col("__conv")) & F.col("__depth").between(F.col("top.depth"), F.col("centre.depth"))
    is_centre = F.col("__depth") == F.col("centre.depth")
    added = cut.join(at, on_path).select(
        F.col("node").alias("conv_id"),
        F.col("__depth").alias("depth"),
        F.when(is_centre, F.col("centre.weight") - 1).otherwise(F.col("centre.weight")).alias("less"),
        *(F.when(is_centre, F.col(f"below_{s}")).otherwise(F.col(f"below_{s}") + F.col(f"centre.{s}")).alias(f"more_{s}") for s in sums),
    )
    return pieces.drop("cut_from", "total").join(added, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "top",
        (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"),
        *sums,
        *((F.col(f"added_{s}") + F.coalesce(f"more_{s}", F.lit(0))).alias(f"added_{s}") for s in sums),
    )


def _summer(sums: list[str]):
    def add_up(nodes: pd.DataFrame) -> pd.DataFrame:
        """Totals of the subtrees within each part; ``nodes`` holds whole parts."""
        nodes = nodes.sort_values("depth", kind="stable").reset_index(drop=True)
        place = pd.Series(nodes.index, index=pd.MultiIndex.from_frame(nodes[["conv_id", "depth"]]))
        is_top = (nodes["conv_id"] == nodes["top_conv_id"]) & (nodes["depth"] == nodes["top_depth"])
        inner = nodes[~is_top]
        parent = np.full(len(nodes), -1)
        parent[inner.index] = place.reindex(pd.MultiIndex.from_arrays([inner["parent_conv_id"], inner["depth"] - 1])).to_numpy()
        level = np.flatnonzero(np.diff(nodes["depth"], prepend=-1, append=-1))
        totals = nodes[sums].to_numpy(np.int64).copy()
        for a, b in zip(level[-2::-1], level[:0:-1]):
            rows = np.arange(a, b)[parent[a:b] >= 0]
            np.add.at(totals, parent[rows], totals[rows])
        out = nodes[["conv_id", "depth"]].copy()
        for i, s in enumerate(sums):
            out[s] = totals[:, i] + nodes[f"added_{s}"]
        return out

    return add_up


def subtree_sums(nodes: DataFrame, steps: DataFrame, sums: list[str], part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, depth, *sums)``: each of ``sums`` added up over the subtree of every node.

    ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id``, the columns
    ``sums``, and ``weight``, the turns that conversations have in the node's
    subtree. ``steps(conv_id, depth, node, parent)`` has the nodes along every
    conversation. There is one root, of depth 0.
    """
    folder = new_work_folder(nodes.sparkSession, "subtrees")
    root = nodes.where("depth = 0").select("conv_id").first()
    top = F.struct(F.lit(root and root[0]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    work = nodes.select("conv_id", "depth", "parent_conv_id", top.alias("top"), "weight", *sums, *(F.lit(0).cast("long").alias(f"added_{s}") for s in sums))
    small, rounds = [], 0
    while True:
        # Stored tables have a known size, so Spark broadcasts the few parts of the first rounds.
        totals = stored(work.groupBy("top").agg(F.max("weight").alias("total")), folder, f"totals-{rounds}")
        parts = work.join(totals, "top")
        small.append(parts.where(F.col("total") <= part_turns).drop("total"))
        if totals.where(F.col("total") > part_turns).isEmpty():
            break
        work = stored(_split(parts.where(F.col("total") > part_turns), steps, sums, os.path.join(folder, f"round-{rounds}")), folder, f"parts-{rounds}")
        rounds += 1
    tasks = max(1, nodes.count() // TASK_TURNS)
    whole = reduce(DataFrame.unionByName, small).withColumns({"top_conv_id": F.col("top.conv_id"), "top_depth": F.col("top.depth")}).drop("top")
    schema = ", ".join(f"{c} long" for c in ("conv_id", "depth", *sums))
    task = F.pmod(F.xxhash64("top_conv_id", "top_depth"), F.lit(tasks))
    return whole.groupBy(task.alias("task")).applyInPandas(_summer(sums), schema)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of openings, and where each conversation ends in it.

    The first table has a row per distinct opening, a number of first turns:
    ``conv_id`` (the least conversation that begins so) and ``depth`` (its
    turns) identify it, ``parent_conv_id`` is that of the opening one turn
    shorter, ``n_convs`` counts the conversations that begin so, ``n_children``
    the openings one turn longer, ``n_leaves`` the longest openings in its
    subtree, and ``saved_tokens`` the code points that storing every turn of the
    subtree once saves. The second table has ``conv_id``, ``depth`` and the
    ``node`` that identifies a conversation's whole text with its depth.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow ``turn``, a null first, and ties their role and text;
    a null role or text counts as empty, and repeated rows as turns of their
    own. ``conversations(conv_id)`` may name some without turns, which begin
    with the empty opening only.
    """
    folder = new_work_folder(turns.sparkSession, "openings")
    paths = stored(_paths(turns, turns if conversations is None else conversations), folder, "paths")
    opening = ["depth", "digest", "other_digest"]
    groups = stored(
        paths.groupBy(*opening).agg(
            F.min("conv_id").alias("node"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
            F.max("chars").alias("chars"),
        ),
        folder,
        "groups",
    )
    along = Window.partitionBy("conv_id").orderBy("depth")
    steps = stored(
        paths.join(groups.select(*opening, "node"), opening)
        .select("conv_id", "depth", "turns", "node")
        .withColumn("parent", F.lag("node").over(along)),
        folder,
        "steps",
    )
    own = steps.where("conv_id = node").select("conv_id", "depth", F.col("parent").alias("parent_conv_id"))
    children = own.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(
        own.join(groups.withColumnRenamed("node", "conv_id"), ["conv_id", "depth"])
        .join(children, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
            "weight",
        ),
        folder,
        "nodes",
    )
    totals = subtree_sums(nodes, steps, ["n_leaves", "saved_tokens"])
    tree = nodes.drop("n_leaves", "saved_tokens", "weight").join(totals, ["conv_id", "depth"])
    return tree, steps.where("depth = turns").select("conv_id", "depth", "node")


def _digester(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of the ids of each node, from rows in order; nodes may go on in the next batch."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in batch.groupby(["node", "depth"], sort=False)["conv_id"]:
            text = ",".join(map(str, ids))
            if key == node:
                digest.update(f",{text}".encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)`` of the nodes where conversations end.

    The digest is that of their ids in ascending order, joined by commas. Ids
    stream through it, so a node may have any number of them.
    """
    in_order = ends.repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return in_order.mapInPandas(_digester, "conv_id long, depth long, ends_sha256 string")
