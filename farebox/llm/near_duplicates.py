"""Near-copies among documents, by the Jaccard similarity of their shingle sets.

One hash function orders all shingles. A document keeps the ``sketch_size``
smallest hashes of its set, its bottom-k sketch, and the work goes in steps:

1. documents with equal sets form one class;
2. a class enters the inverted lists of its rarest shingles only, as many as
   it takes for similar sets to meet in one, so a passage that many documents
   quote makes a long list of those alone that hold little else;
3. the sketches of a list are compared, those of sizes that allow the
   similarity, and the union of two sketches estimates it. What may be similar,
   in any list, forms a family;
4. the classes of a family are compared exactly, on full sets;
5. links become components.

Comparing means one product of membership matrices for a whole block of sets.
A task gets a bounded number of sets, long lists and large families are dealt to
several, and no pair is ever a row: each task returns a group for each set.

If both sets fit in their sketches, similar sets always meet in a list. For
larger sets the chance that a linked pair meets in none is below 1e-8.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.shingles import shingle_hashes
from farebox.sources.workspace import checkpoint_folder

SKETCH_SIZE = 48
#: Error allowed for in the estimate of two sets' similarity.
ESTIMATE_ERROR = 0.25
#: Chance that two similar sets share less of their sketches than is counted on.
MISS_CHANCE = 1e-8
#: Shingles whose frequency is told apart, the most frequent ones.
FREQUENT = 100_000
#: Most sets, and most values of sets, that are compared with each other at once.
BLOCK_SETS = 2048
BLOCK_VALUES = 2_000_000
#: Values of sets that a task gets, from several groups if they are small.
TASK_VALUES = 250_000


def list_count(size: int, percent: int, sketch_size: int) -> int:
    """Of how many of its rarest shingles a sketch of ``size`` enters the lists.

    Two sketches that share more values than either leaves out have one of
    the entered values in common, whatever order tells which are rare.
    """
    if 100 * size <= percent * sketch_size:  # no similar set exceeds its sketch
        return size - math.ceil(percent * size / 100) + 1
    share, chance, common = percent / 100, 0.0, 0
    while True:
        chance += math.comb(sketch_size, common) * share**common * (1 - share) ** (sketch_size - common)
        if chance >= MISS_CHANCE:
            return max(1, size - max(common, 1) + 1)
        common += 1


def _sketcher(width: int, sketch_size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t, width) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "sketch": [s[:sketch_size] for s in sets],
                }
            )

    return sketch


def _set_reader(width: int):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t, width).tobytes() for t in batch["text"]]
            # An id may stand for several texts; only one has this set.
            right = [xxhash.xxh3_128_digest(s) == key for s, key in zip(sets, batch["set_key"])]
            yield batch.assign(values=sets)[right].drop(columns=["text", "set_key"])

    return read


def common_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the ``sets`` share."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)  # counts stay exact below 2**24
    step = 1024
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [start, start + step])
        member = np.zeros((n, min(step, b - a)), np.float32)
        member[row[a:b], column[a:b] - start] = 1
        common += member @ member.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common.astype(np.int64)


def least_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the least row that they reach; each row is linked with itself."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two sets share enough of their union."""
    common, size = common_values(sets), np.array([len(s) for s in sets])
    return 100 * common >= percent * (size[:, None] + size - common)


def alike_sketches(sketches: list[np.ndarray], sketch_size: int, least: float) -> np.ndarray:
    """Which two sketches have an estimated similarity of at least ``least``.

    Up to the lesser of their last values both sketches are complete, so what
    they hold up to there is a fair sample of the union.
    """
    common = common_values(sketches)
    last = np.array([s[-1] if len(s) == sketch_size else np.iinfo(np.int64).max for s in sketches])
    known = np.stack([np.searchsorted(s, last, "right") for s in sketches])
    return common >= least * (known + known.T - common)


def _grouper(compare: Callable[[list[np.ndarray]], np.ndarray]):
    """Group the sets of each block that ``compare`` links, naming a group by its least id."""

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = ["key", "block_a", "block_b"]
        rows = rows.drop_duplicates([*block, "id"]).sort_values([*block, "id"])
        ids = rows["id"].to_numpy()
        values = [np.frombuffer(v, np.int64) if isinstance(v, bytes) else v for v in rows["values"]]
        place = rows[block].to_numpy()
        edges = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *edges], [*edges, len(rows)]):
            if b - a > 1:
                label = least_reached(compare(values[a:b]))
                linked = np.isin(label, label[label != np.arange(b - a)])
                found.append(np.stack([ids[a:b][linked], ids[a:b][label[linked]]]))
        pairs = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]}).drop_duplicates()

    return group


def _dealt(members: DataFrame) -> DataFrame:
    """Deal ``(key, id, size)`` to tasks, so that any two ids of a key meet in one.

    A key whose members exceed a block is dealt to one task for each two of its
    blocks; small keys share a task.
    """
    blocks = members.groupBy("key").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_VALUES)).alias("blocks")
    )
    tasks = max(1, math.ceil((members.agg(F.sum("size")).first()[0] or 0) / TASK_VALUES))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        members.join(blocks, "key")
        .select("key", "id", own.alias("own"), other.alias("other"))
        .select("key", "id", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
        .withColumn("task", F.pmod(F.xxhash64("key", "block_a", "block_b"), F.lit(tasks)))
    )


def _lists(classes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """``(list, id)``: the classes of each inverted list, of lists with equal classes only one."""
    frequent = (
        classes.select(F.explode("sketch").alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 2")
        .orderBy(F.desc("n"), "value")
        .limit(FREQUENT)
        .toPandas()
        .sort_values("value")
    )
    # The last value ends the search; its count of 0 is that of all rare ones.
    values = np.append(frequent["value"].to_numpy(np.int64), np.iinfo(np.int64).max)
    counts = np.append(frequent["n"].to_numpy(np.int64), 0)
    entered = [0] + [list_count(n, percent, sketch_size) for n in range(1, sketch_size + 1)]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for sketch in batch["sketch"]:
                place = np.searchsorted(values, sketch)
                often = np.where(values[place] == sketch, counts[place], 0)
                chosen.append(sketch[np.lexsort((sketch, often))[: entered[len(sketch)]]])
            yield pd.DataFrame({"id": batch["id"], "lists": chosen})

    rows = (
        classes.select("id", "sketch")
        .mapInPandas(rarest, "id long, lists array<long>")
        .select("id", F.explode("lists").alias("list"))
    )
    lists = (
        rows.groupBy("list")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("id")).alias("mark"),
            F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("other_mark"),
        )
        .where("n > 1")
        .groupBy("n", "mark", "other_mark")
        .agg(F.min("list").alias("list"))
    )
    return rows.join(lists.select("list"), "list").select("list", "id")


def _compared(members: DataFrame, values: DataFrame, compare: Callable) -> DataFrame:
    """``(id, component)``: what links between the members of each key connect."""
    links = members.join(values, "id").groupBy("task").applyInPandas(_grouper(compare), "a long, b long")
    return connected_components(links)


def _families(classes: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """``(id, key)``: the family of each class that may be similar to another."""
    # Sets that may be similar are of the same or of neighbouring bands of size.
    band = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / percent)))
    lists = _lists(classes, percent, sketch_size).join(classes.select("id", band.alias("band")), "id")
    banded = lists.select("id", "list", F.explode(F.array("band", F.col("band") + 1)).alias("band")).select(
        "id", F.xxhash64("list", "band").alias("key"), F.lit(sketch_size).alias("size")
    )
    alike = partial(alike_sketches, sketch_size=sketch_size, least=percent / 100 - ESTIMATE_ERROR)
    met = _dealt(banded.checkpoint())
    return _compared(met, classes.select("id", F.col("sketch").alias("values")), alike).withColumnRenamed("component", "key")


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the least id that
    links reach, ``kept`` marks the document that bears it. A null or blank
    text has no shingles and is linked with nothing. A row without an id is
    kept and has no component; rows that repeat an id get the component of
    each one's own text. Other columns are ignored.
    """
    checkpoint_folder(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = texts.mapInPandas(
        _sketcher(width, sketch_size), "doc_id long, n_shingles long, set_key binary, sketch array<long>"
    ).checkpoint()
    with_set = sketched.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = (
        with_set.groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    families = _families(classes, percent, sketch_size)
    sizes = classes.select("id", F.col("n_shingles").alias("size"))
    members = _dealt(families.join(sizes, "id").checkpoint())
    sets = (
        families.join(classes.select("id", "doc_id", "set_key"), "id")
        .join(texts, "doc_id")
        .select("id", "set_key", "text")
        .mapInPandas(_set_reader(width), "id long, values binary")
    )
    found = _compared(members, sets, partial(similar_sets, percent=percent))
    named = classes.select("set_key", "id", "doc_id").join(found, "id", "left").withColumn("node", F.coalesce("component", "id"))
    least = named.groupBy("node").agg(F.min("doc_id").alias("component"))
    components = named.select("set_key", "node").join(least, "node").select("set_key", "component").checkpoint()
    component = F.coalesce("component", "doc_id")
    return sketched.drop("sketch").join(components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
