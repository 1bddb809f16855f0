"""Exact byte-pair encoding of whole texts by backtracking, and decoding by offsets.

Merging pairs step by step isn't needed to find a word's tokens. A row of
tokens is what the merges give exactly if every two neighbours are
compatible: no merge across their border would have come before the merges
that made them. So the encoder takes the longest token that an Aho-Corasick
automaton found at a place, checks it against the token before it, and on a
conflict takes the next shorter one or steps back. Places that led nowhere
are never tried again, which keeps the work linear in the word.

The vocabulary is read from a ``tokenizers`` JSON file of the byte-level kind
with an end-of-word suffix.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a worker remembers.
REMEMBERED_WORDS = 2**17
#: Texts that a worker hands back at a time.
TEXTS_AT_ONCE = 256
_END = "\n"  # stands for the end-of-word suffix; no byte is written like this


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Bpe:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, kinds = spec["model"], [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        suffix = model["end_of_word_suffix"]
        if (kinds, letters["type"], model["type"], spec["decoder"]) != (["NFC", "Replace", "Lowercase"], "ByteLevel", "BPE", None) or not suffix:
            raise ValueError("only byte-level vocabularies with an end-of-word suffix are supported")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = dict(enumerate(byte_letters()))

        def written(token: str) -> str:
            return token.removesuffix(suffix) + _END if token.endswith(suffix) else token

        self.ids = {written(t): i for t, i in model["vocab"].items()}
        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            left, right = written(left), written(right)
            self.rank[left, right] = rank
            self.halves.setdefault(left + right, (left, right))
        self.automaton = ahocorasick.Automaton()
        self.edge = lru_cache(None)(self._edge)
        self.compatible = lru_cache(2**18)(self._compatible)
        self.reachable = lru_cache(None)(self._reachable)
        self.shorter = lru_cache(None)(self._shorter)
        self.encode_word = lru_cache(REMEMBERED_WORDS)(self._encode_word)
        for token in filter(self.reachable, self.ids):
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()

        # One text of all tokens, and where each lies in it.
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.text = "".join(names.get(i, "") for i in range(max(names) + 1))
        ends = list(accumulate(len(names.get(i, "")) for i in range(max(names) + 1)))
        self.offsets = [slice(a, b) for a, b in zip([0, *ends], ends)]

    def _edge(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """The pieces at one edge of a token, each with the ranks that made it and that used it up."""
        pieces, used = [], math.inf
        while halves := self.halves.get(token):
            pieces.append((token, self.rank[halves], used))
            token, used = halves[side], self.rank[halves]
        return [*pieces, (token, -1, used)]

    def _crossed(self, left: str, right: str, before: float) -> bool:
        """Whether a merge across the border of two tokens comes first, below rank ``before``."""
        rank_of, starts = self.rank.get, self.edge(right, 0)
        for a, a_made, a_used in self.edge(left, 1):
            for b, b_made, b_used in starts:
                rank = rank_of((a, b))
                # Equal merges go from left to right.
                if rank is not None and rank < before and a_made < rank < a_used and b_made < rank <= b_used:
                    return True
        return False

    def _compatible(self, left: str, right: str) -> bool:
        return not self._crossed(left, right, math.inf)

    def _reachable(self, token: str) -> bool:
        """Whether merging ever makes the token from its own letters."""
        halves = self.halves.get(token)
        if not halves:
            return len(token.removesuffix(_END)) == 1
        return self.reachable(halves[0]) and self.reachable(halves[1]) and not self._crossed(*halves, self.rank[halves])

    def _encode_word(self, word: str) -> tuple[int, ...]:
        text = word.encode("utf-8").decode("latin-1").translate(self.letters) + _END
        longest = [token for _, token in self.automaton.iter_long(text)]
        if "".join(longest) == text and all(map(self.compatible, longest, longest[1:])):
            return tuple(self.ids[t] for t in longest)  # no step back needed
        found, at, dead = [], 0, set()
        token = self._longest(text, 0)
        while at < len(text):
            while token and (at + len(token) in dead or (found and not self.compatible(found[-1], token))):
                token = self.shorter(token)
            if token:
                found.append(token)
                at += len(token)
                token = self._longest(text, at)
            elif found:
                dead.add(at)
                at -= len(found[-1])
                token = self.shorter(found.pop())
            else:
                raise ValueError(f"the vocabulary can't write {word!r}")
        return tuple(self.ids[t] for t in found)

    def _longest(self, text: str, at: int) -> str | None:
        """The longest token at a place; none at the end of the text."""
        if at == len(text):
            return None
        end, token = next(self.automaton.iter_long(text, at), (0, ""))
        return token if token and end + 1 - len(token) == at else None

    def _shorter(self, token: str) -> str | None:
        """The next shorter token that this one begins with."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.automaton), None)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for null. Names of special tokens in it give their ids."""
        if not text:
            return []
        if any(name in text for name in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode(p))]
        # Letters are lowered one by one, so a sigma doesn't depend on its place in the word.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return list(chain.from_iterable(map(self.encode_word, self.words.findall(plain))))

    def decode(self, ids: list[int]) -> str:
        """Tokens as the vocabulary writes them, with a blank between; the format has no decoder."""
        return " ".join(map(self.text.__getitem__, map(self.offsets.__getitem__, ids)))


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``.

    ``vocabulary`` is the path of a JSON file that the driver can open; its
    content, a few MB, goes to the executors. A null or blank text has no ids
    and decodes to an empty text. Other columns are ignored. Characters that
    were added to Unicode after version 15 may be split in another way than
    the ``tokenizers`` library does.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"source": file.read()})

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The value lives as long as the worker process, and so does the model kept in it.
        held = shared.value
        model = held["model"] = held.get("model") or Bpe(held["source"])
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                # Only these texts become Python objects, not those of the whole batch.
                doc_ids, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                ids = [model.encode(t) for t in texts.to_pylist()]
                columns = [doc_ids, pa.array(ids, pa.list_(pa.int32())), pa.array(map(model.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(convert, "doc_id long, ids array<int>, decoded string")
