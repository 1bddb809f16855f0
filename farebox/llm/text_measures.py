"""Dense measures of whole texts that the document classifiers read."""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PROSE = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _PROSE)
_LOUD = np.isin(_BYTES, list(b"!?"))

QUALITY_MEASURES = (
    "words", "word_length", "upper", "digits", "prose_marks", "symbols", "loud_marks", "other_letters",
    "distinct_words", "distinct_pairs", "distinct_lines", "line_words", "one_letter_words",
)


def byte_shares(data: bytes, *kinds: np.ndarray) -> list[float]:
    """Share of the bytes that are no white space in each kind."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    dense = max(1, counts[~_SPACE].sum())
    return [counts[kind].sum() / dense for kind in kinds]


def quality_measures(text: str | None) -> list[float]:
    """The ``QUALITY_MEASURES`` of one text; all 0 if it has no words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(QUALITY_MEASURES)
    n = len(words)
    lines = [line for line in text.splitlines() if line.strip()]
    shares = byte_shares(
        text.encode("utf-8", "surrogatepass"), _UPPER, _DIGIT, _PROSE, _SYMBOL, _LOUD, _BYTES >= 128
    )
    return [
        np.log1p(n),
        np.log1p((len(text) - n) / n),
        *shares,
        np.log1p(len(set(words))) / np.log1p(n),
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        sum(len(w) == 1 for w in words) / n,
    ]
