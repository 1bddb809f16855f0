"""Removing long passages that occur more than once, by refining suffix buckets.

Every byte of every text starts a suffix. Suffixes whose first bytes are equal
share a bucket, and a bucket is refined by the bucket identifiers found some
bytes further on: two suffixes agree on 2d bytes if both their own buckets and
those d bytes later agree for d. The identifiers of one depth are reused for
the next, so ``width`` bytes take about log2(``width``) steps. A passage of
``width`` bytes that occurs twice is then a bucket of two or more suffixes.

Buckets of the whole corpus are counted by Spark, and most suffixes needn't
take part:

1. each run of ``width`` bytes is represented by the least bucket of five
   eighths as many bytes within it, which neighbouring runs share; runs that
   share theirs with no other place are unique, and drop out;
2. stretches of neighbouring runs that occur twice as a whole are repeated;
3. only where a bucket holds stretches that differ, as at the ends of a shared
   passage, are the runs refined to their full depth and counted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.stored import stored
from farebox.sources.workspace import new_work_folder

#: Suffixes of one text that are refined at a time.
PIECE = 1 << 20

_BYTE_IDS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
_LEFT, _BOTH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def refine(ids: np.ndarray, depth: int, wanted: int) -> np.ndarray:
    """Bucket identifiers for the first ``wanted`` bytes from those for ``depth``, at most twice as many."""
    later = ids[wanted - depth :]
    both = ids[: len(later)] * _LEFT
    both ^= both >> np.uint64(32)
    both += later
    both *= _BOTH
    both ^= both >> np.uint64(29)
    return both


def _doubled(values: np.ndarray, depth: int, wanted: int, step: Callable) -> np.ndarray:
    while depth < wanted:
        following = min(2 * depth, wanted)
        values, depth = step(values, depth, following), following
    return values


def _least(values: np.ndarray, depth: int, wanted: int) -> np.ndarray:
    later = values[wanted - depth :]
    return np.minimum(values[: len(later)], later)


def stretches(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``(start, bucket, content, run_ids)`` of the stretches of ``data``.

    A stretch is a row of neighbouring runs of ``width`` bytes with the same
    least bucket. Stretches of equal bucket and content hold the same runs,
    and none holds a run twice: where a text repeats itself at so short a
    distance, each run is a stretch of its own. ``run_ids`` has the identifier
    of every run.
    """
    gram = max(1, width * 5 // 8)
    grams = _doubled(_BYTE_IDS[data], 1, gram, refine)
    run_ids = _doubled(grams, gram, width, refine)
    least = _doubled(grams, 1, width - gram + 1, _least)
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ascending = np.sort(run_ids)
    if (ascending[1:] == ascending[:-1]).any():
        order = np.argsort(run_ids, kind="stable")
        equal = run_ids[order[1:]] == run_ids[order[:-1]]
        number = np.searchsorted(start, order, "right")
        periodic = np.unique(number[1:][equal & (number[1:] == number[:-1])])
        every = np.arange(len(run_ids))
        start = np.union1d(start, every[np.isin(np.searchsorted(start, every, "right"), periodic)])
    return start, least[start].view(np.int64), np.add.reduceat(run_ids, start).view(np.int64), run_ids.view(np.int64)


def _pieces(data: bytes, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its runs once."""
    array = np.frombuffer(data, np.uint8)
    for start in range(0, len(array) - width + 1, PIECE):
        yield start, array[start : start + PIECE + width - 1]


def _samples(width: int):
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data in batch["data"]:
                bucket, content = np.concatenate([np.stack(stretches(piece, width)[1:3]) for _, piece in _pieces(data, width)], axis=1)
                content, first, n = np.unique(content, return_index=True, return_counts=True)
                rows.append((bucket[first], content, n))
            yield pd.DataFrame(rows, columns=["bucket", "content", "n"], index=batch.index).assign(text=batch["text"])

    return sample


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans that overlap or touch made one, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([first[1:], [True]])
    return list(zip(starts[first].tolist(), ends[last].tolist()))


def _resolver(width: int):
    """For each text the spans known to be repeated, and the runs still to be counted."""

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            marks = zip(*(batch[f"mark_{name}"] for name in ("bucket", "content", "whole", "counts")))
            for text_id, data, (buckets, contents, wholes, counted) in zip(batch["text_id"], batch["data"], marks):
                order = np.argsort(contents)
                contents, buckets = contents[order], buckets[order]
                wholes, counted = np.asarray(wholes, bool)[order], np.asarray(counted, bool)[order]
                starts, ends, runs = [], [], []
                for offset, piece in _pieces(data, width):
                    start, bucket, content, run_ids = stretches(piece, width)
                    end = np.append(start[1:], len(run_ids))
                    mark = np.minimum(np.searchsorted(contents, content), len(contents) - 1)
                    marked = (contents[mark] == content) & (buckets[mark] == bucket)
                    whole, counts = marked & wholes[mark], marked & counted[mark]
                    starts.append(offset + start[whole])
                    ends.append(offset + end[whole] - 1 + width)
                    size = (end - start)[counts]
                    place = np.arange(size.sum()) + np.repeat(start[counts] - np.cumsum(size) + size, size)
                    runs.append((offset + place, np.repeat(bucket[counts], size), run_ids[place], np.repeat(~whole[counts], size)))
                spans = merged(np.concatenate(starts), np.concatenate(ends))
                rows.append((text_id, [{"start": a, "end": b} for a, b in spans], *map(np.concatenate, zip(*runs))))
            yield pd.DataFrame(rows, columns=["text_id", "spans", "place", "bucket", "run_id", "asks"])

    return resolve


def repeated_spans(texts: DataFrame, width: int = 200) -> DataFrame:
    """``(text_id, spans, places)``: where each text has repeated passages.

    ``texts`` has ``text_id``, equal for equal texts only, and ``data``, the
    bytes; rows may repeat. A run of ``width`` bytes is repeated if it also
    starts at another place of any row. ``spans`` are ``(start, end)`` of
    bytes that repeated runs cover, ``places`` the starts of further ones.
    Texts that are shorter than ``width`` or without repeats have no row.
    """
    folder = new_work_folder(texts.sparkSession, "repeats")
    # Texts whose short hashes are equal only read each other's marks, which hold for every text.
    long = texts.where(F.octet_length("data") >= width).withColumn("text", F.xxhash64("data"))
    sampled = long.select("text", "data").mapInPandas(
        _samples(width), "text long, bucket array<long>, content array<long>, n array<long>"
    ).select(
        "text", F.inline(F.arrays_zip("bucket", "content", "n"))
    )
    shared = sampled.groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1").select("bucket")
    hits = stored(
        sampled.join(shared, "bucket").groupBy("text", "bucket", "content").agg(F.sum("n").alias("n")), folder, "hits"
    )

    contents = hits.groupBy("bucket", "content").agg(F.sum("n").alias("n"), F.min("text").alias("speaker"))
    differing = contents.groupBy("bucket").agg((F.count(F.lit(1)) > 1).alias("differs"))
    # One text of each content counts its runs, if the bucket has other contents.
    marks = (
        hits.drop("n")
        .join(contents.join(differing, "bucket"), ["bucket", "content"])
        .select(
            "text",
            F.struct(
                "bucket", "content", (F.col("n") > 1).alias("whole"), (F.col("differs") & (F.col("text") == F.col("speaker"))).alias("counts")
            ).alias("mark"),
        )
        .groupBy("text")
        .agg(F.collect_list("mark").alias("marks"))
    )
    resolved = stored(
        long.dropDuplicates(["text_id"])
        .join(marks, "text")
        .select("text_id", "data", *(F.col(f"marks.{name}").alias(f"mark_{name}") for name in ("bucket", "content", "whole", "counts")))
        .mapInPandas(
            _resolver(width),
            "text_id binary, spans array<struct<start: long, end: long>>, place array<long>, bucket array<long>, run_id array<long>, asks array<boolean>",
        )
        .withColumn("number", F.monotonically_increasing_id()),
        folder,
        "resolved",
    )
    runs = resolved.select("number", F.inline(F.arrays_zip("place", "bucket", "run_id", "asks")))
    twice = runs.groupBy("bucket", "run_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("asks").alias("asked"))
    answers = (
        runs.where("asks")
        .join(twice.where("n > 1 AND asked"), ["bucket", "run_id"])
        .groupBy("number")
        .agg(F.collect_list("place").alias("places"))
    )
    found = resolved.select("number", "text_id", "spans").join(answers, "number", "left").drop("number")
    return found.where("size(spans) > 0 OR places IS NOT NULL")


def _cutter(width: int):
    @F.pandas_udf("removed array<struct<start: long, end: long>>, kept binary")
    def cut(data: pd.Series, spans: pd.Series, places: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for text, known, runs in zip(data, spans, places):
            runs = np.array([] if runs is None else runs, np.int64)
            known = np.array([(s["start"], s["end"]) for s in (() if known is None else known)], np.int64).reshape(-1, 2)
            gone = merged(np.concatenate([known[:, 0], runs]), np.concatenate([known[:, 1], runs + width]))
            edges = [0, *(edge for span in gone for edge in span), len(text)]
            removed.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.DataFrame({"removed": removed, "kept": kept})

    return cut


def remove_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, removed, kept)`` for every row of ``docs``.

    ``removed`` are the ``(start, end)`` byte spans of the UTF-8 text that
    runs of ``width`` bytes cover which also start at any other place, in the
    same row or another. ``kept`` is what is left, as bytes, since a span may
    begin or end within a character. A null text counts as empty. Equal rows
    are copies of each other, rows that repeat an id are told apart by their
    texts, and other columns are ignored.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col), data.alias("__data")).withColumn("__text_id", F.unhex(F.md5("__data")))
    found = repeated_spans(texts.select(F.col("__text_id").alias("text_id"), F.col("__data").alias("data")), width)
    return (
        texts.join(found, F.col("__text_id") == F.col("text_id"), "left")
        .withColumn("__cut", _cutter(width)("__data", "spans", "places"))
        .select(id_col, "__cut.removed", "__cut.kept")
    )
