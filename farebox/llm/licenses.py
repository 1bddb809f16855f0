"""Licences of files: from their own notices, or from the folders above them.

Every line of a file, every passage as long as a notice that has one of its
telling words in the same place, and every licence file as a whole, is compared
with known notices by the cosine of sparse TF-IDF vectors. A word weighs more the
fewer of all files hold it and the fewer licences use it, so that common legal
phrases make no licence, in a small folder either. Passages run over line ends and
comment signs. A file without a notice of its own takes the licence of the nearest
folder above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.license_texts import DISCLAIMERS, LICENSE_TEXTS
from farebox.sources.workspace import checkpoint_folder

#: Cosine from which a text is taken for a notice.
LEAST_SIMILARITY = 0.6
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def terms(text: str | None) -> list[str]:
    """Words and version numbers of a text in lower case."""
    return _TERM.findall(text.lower()) if text else []


class NoticeMatcher:
    """Known notices as TF-IDF vectors; ``found_in`` counts the files that hold each term.

    Only cosines of ``least`` or more are sure to be found.
    """

    def __init__(self, templates: list[tuple[str, str]], found_in: dict[str, int], files: int, least: float):
        naming: dict[str, set[str]] = {}
        for name, text in [*templates, *((text, text) for text in DISCLAIMERS)]:
            for term in terms(text):
                naming.setdefault(term, set()).add(name)
        # What many licences say, such as the lack of a warranty, tells little about which one it is.
        licences = len({name for name, _ in templates}) + len(DISCLAIMERS) + 1
        self.unseen = math.log(files + 2) * math.log(licences)
        self.rarity = {
            t: math.log((files + 2) / (found_in.get(t, 0) + 1)) * math.log(licences / len(names))
            for t, names in naming.items()
        }
        self.least = least
        self.words = [terms(text) for _, text in templates]
        self.notices = [(name, *self.vector(words)) for (name, _), words in zip(templates, self.words)]
        self.by_term: dict[str, list[int]] = {}
        for i, (_, weights, _) in enumerate(self.notices):
            for term in weights:
                self.by_term.setdefault(term, []).append(i)
        # A text without any of a notice's heaviest terms can't reach the least cosine.
        self.telling: set[str] = set()
        for _, weights, length in self.notices:
            open_share = 1.0
            for term, weight in sorted(weights.items(), key=lambda w: (-w[1], w[0])):
                if open_share < least**2:
                    break
                self.telling.add(term)
                open_share -= (weight / length) ** 2 if length else 1.0

    def vector(self, words: list[str]) -> tuple[dict[str, float], float]:
        """Weights by term, and the vector's length."""
        weights = {t: n * self.rarity.get(t, self.unseen) for t, n in Counter(words).items()}
        return weights, math.sqrt(sum(w * w for w in weights.values()))

    def best(self, text: str) -> tuple[float, str | None]:
        """The greatest cosine and its licence; ties go to the first name."""
        words = terms(text)
        if self.telling.isdisjoint(words):
            return 0.0, None
        weights, length = self.vector(words)
        score: Counter[int] = Counter()
        for term, weight in weights.items():
            for i in self.by_term.get(term, ()):
                score[i] += weight * self.notices[i][1][term]
        return max(
            ((s / (length * self.notices[i][2] or 1.0), self.notices[i][0]) for i, s in score.items()),
            key=lambda found: (round(found[0], 9), [-ord(c) for c in found[1]]),
            default=(0.0, None),
        )

    def passages(self, text: str) -> Iterator[str]:
        """Passages of a text that may be notices, wherever its lines end."""
        words = terms(text)
        present = self.telling.intersection(words)
        if not present:
            return
        every = set(words)
        places: dict[str, list[int]] = {}
        for place, word in enumerate(words):
            if word in present:
                places.setdefault(word, []).append(place)
        spans = set()
        for notice, (_, weights, length) in zip(self.words, self.notices):
            # The cosine can't exceed the share of the notice that the text has words of.
            if sum(weights[t] ** 2 for t in every.intersection(weights)) < (self.least * length) ** 2:
                continue
            for offset, word in enumerate(notice):
                for place in places.get(word, ()):
                    start = place - offset
                    spans.add((max(0, start), start + len(notice)))
        for start, end in sorted(spans):
            yield " ".join(words[start:end])


def _term_counts(files: DataFrame, wanted: frozenset[str]) -> dict[str, int]:
    """In how many files each wanted term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(terms(text)))
        yield pd.DataFrame({"term": list(seen), "files": list(seen.values())}, dtype=object)

    counts = files.select("text").mapInPandas(count, "term string, files long").groupBy("term").agg(F.sum("files"))
    return dict(counts.collect())  # one row per term of the notices at most


def scan_licenses(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    templates: list[tuple[str, str]] = LICENSE_TEXTS,
    least: float = LEAST_SIMILARITY,
) -> DataFrame:
    """``(path, license, similarity, origin)`` for every row of ``files``.

    ``origin`` is ``own`` for a notice in the file itself, ``inherited`` for
    one from the nearest folder above, whose path is ``license_folder``, and
    null, like ``license``, if there is neither. Of several notices in a file
    the most similar counts, and so it does for several licence files in one
    folder; ties go to the first name. Files without a path inherit nothing;
    null and empty texts have no notice. Other columns are ignored.
    """
    checkpoint_folder(files.sparkSession)
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    wanted = frozenset(t for _, text in templates for t in terms(text))
    matcher = NoticeMatcher(templates, _term_counts(rows, wanted), rows.count(), least)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, text in zip(batch["path"], batch["text"]):
                parts = [*(text or "").splitlines(), *matcher.passages(text or "")]
                if path and re.search(LICENSE_FILE, path.rpartition("/")[2]):
                    parts.append(text or "")
                found.append(max(map(matcher.best, parts), key=lambda f: f[0], default=(0.0, None)))
            sure = [(s, name) if s >= least else (None, None) for s, name in found]
            yield pd.DataFrame(
                {"path": batch["path"], "own": [n for _, n in sure], "similarity": [s for s, _ in sure]}, dtype=object
            )

    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    own = (
        rows.mapInPandas(match, "path string, own string, similarity double")
        .withColumn("folder", folder)
        .checkpoint()
    )
    licensed = (
        own.where(F.col("own").isNotNull() & name.rlike(LICENSE_FILE))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "own")).alias("best"))
        .select("above", F.col("best.own").alias("given"), (-F.col("best.order")).alias("given_similarity"))
    )
    steps = F.split("folder", "/")
    every = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        own.where("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .select("folder", F.explode(F.array_distinct(every)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("above", "given", "given_similarity"), F.length("above")).alias("near"))
    )
    has_own = F.col("own").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("own", "near.given").alias("license"),
        F.coalesce("similarity", "near.given_similarity").alias("similarity"),
        F.when(has_own, "own").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(~has_own, F.col("near.above")).alias("license_folder"),
    )
