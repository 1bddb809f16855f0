"""Grouping the spelling variants of words, by pairs of trie nodes.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. Each word is a path in a trie, and its reversal one in a second
trie, so a word with a gap is a pair of numbers: the node of the letters before
the gap, and the node of those after it. Words that meet in a pair are near:

* both skip one letter there: one is replaced;
* one skips a letter, the other none: it is inserted.

No word with a letter left out is ever written down, and a pair is met by no
more words than the alphabet has letters, however common a word is.

The tries are numbered in parallel. Words are sorted over the cluster, so the
words below a node lie side by side, and a task numbers the nodes that its words
are the first to reach. Only nodes that also occur in an earlier task are shared;
they are prefixes of the first words of the tasks, which all tasks know.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from farebox.llm.stored import stored
from farebox.sources.workspace import checkpoint_folder, new_work_folder

LETTERS = "A-Za-zÀ-ÿ"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all else unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough.

    Words are runs of letters, with A-Z in lower case. A null text has none.
    """
    long = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                if text:
                    found.update(long.findall(lower_ascii(text)))
            yield pd.DataFrame({"word": np.array(list(found), object), "n": np.array(list(found.values()), np.int64)})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _node_numberer(firsts: list[str], parts: list[int]):
    """Number the trie nodes of sorted words, given the first word of every task with words."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(firsts, firsts[1:])]

    def first_path(task: int) -> np.ndarray:
        """Nodes of a task's first word: each belongs to the first of the neighbouring tasks that begin with it."""
        path, owner = [], task
        for depth in range(len(firsts[task]), -1, -1):
            while owner and shared[owner] >= depth:
                owner -= 1
            path.append(~((owner << 40) + depth))
        return np.array(path[::-1], np.int64)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            paths, numbers = [], []
            for word, part in zip(batch["word"], batch["part"]):
                if before is None:
                    task = parts.index(part)
                    path, row = first_path(task), task << 40
                    node = row
                    following = firsts[task + 1] if task + 1 < len(firsts) else None
                else:
                    old = len(commonprefix((before, word)))
                    both = old if following is None else max(old, len(commonprefix((following, word))))
                    path = np.concatenate(
                        [
                            path[: old + 1],
                            ~(((task + 1) << 40) + np.arange(old + 1, both + 1)),
                            np.arange(node, node + len(word) - both),
                        ]
                    )
                    node += len(word) - both
                    row += 1
                before = word
                paths.append(path)
                numbers.append(row)
            yield batch.drop(columns=["word", "part"]).assign(path=paths, place=numbers)

    return number


def trie_paths(words: DataFrame) -> DataFrame:
    """Add ``path``, the trie nodes of each ``word`` from the root on, and ``place``, its place in order.

    Equal beginnings, and only they, have equal node numbers. Words differ
    from each other; ``word`` itself is dropped.
    """
    checkpoint_folder(words.sparkSession)
    ordered = (
        words.repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id()).checkpoint()
    )
    # One word per task.
    firsts = sorted(tuple(r) for r in ordered.groupBy("part").agg(F.min("word")).collect())
    schema = words.drop("word").schema.add("path", ArrayType(LongType())).add("place", LongType())
    return ordered.mapInPandas(_node_numberer([f for _, f in firsts], [p for p, _ in firsts]), schema)


def near_words(words: DataFrame) -> DataFrame:
    """Add ``id``, ``n_near`` and ``best`` to ``words(word, n)``.

    ``id`` follows the code-point order of the words. ``n_near`` counts the
    near words, 0 if there are none; ``best`` is ``(n, id)`` of the most
    frequent one, of equals the first in order.
    """
    folder = new_work_folder(words.sparkSession, "spelling")
    ends = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring("word", i, F.lit(1)) != F.substring("word", i + 1, F.lit(1)))
    prefixes = stored(trie_paths(words.withColumns({"text": F.col("word"), "ends": ends})).withColumnRenamed("place", "id"), folder, "prefixes")
    suffixes = trie_paths(prefixes.select("id", F.reverse("text").alias("word"))).select("id", F.reverse("path").alias("after"))

    # ``skips``: 0 for no letter, 2 for a letter, 1 for one that equals the next. Leaving
    # out either of two equal neighbours gives the same word, which should count once.
    letters = F.length("text")
    none = F.zip_with("path", "after", lambda p, a: F.struct(p.alias("before"), a.alias("after"), F.lit(0).alias("skips")))
    one = F.transform(
        F.arrays_zip(F.slice("path", F.lit(1), letters).alias("p"), F.slice("after", F.lit(2), letters).alias("a"), F.col("ends").alias("e")),
        lambda x: F.struct(x["p"].alias("before"), x["a"].alias("after"), F.when(x["e"], 2).otherwise(1).alias("skips")),
    )
    pairs = prefixes.join(suffixes, "id").select("id", "n", F.inline(F.concat(none, one)))
    a, b = pairs.alias("a"), pairs.alias("b")
    met = (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after"))
    near = (
        a.join(b, met & (F.col("a.id") != F.col("b.id")) & (F.col("a.skips") + F.col("b.skips") >= 2))
        .groupBy(F.col("a.id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_near"), F.max(F.struct(F.col("b.n").alias("n"), (-F.col("b.id")).alias("id"))).alias("best"))
    )
    return prefixes.select("id", F.col("text").alias("word"), "n").join(near, "id", "left").select(
        "id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct(F.col("best.n").alias("n"), (-F.col("best.id")).alias("id"))).alias("best"),
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where the links of ``forms(id, form)`` lead to in the end.

    Each round doubles the length of the steps. A form is several times as
    frequent as its word, so chains are short.
    """
    steps = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("id", "root")
        steps = moved.select("id", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of ``words(word, n)``.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often, of equals the first in code-point order.
    ``root`` is what forms lead to in the end, the word itself if it has none.
    Words must be distinct and not empty, with a count of at least 1.
    """
    folder = new_work_folder(words.sparkSession, "variants")
    found = stored(near_words(words), folder, "near")
    found = found.withColumn("best", F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")))
    roots = _roots(found.where("best IS NOT NULL").select("id", F.col("best.id").alias("form")))
    names = found.select("id", "word")
    forms = names.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = roots.join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return (
        found.withColumn("form_id", F.col("best.id"))
        .join(forms, "form_id", "left")
        .join(ends, "id", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))
    )
