"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct ``width``-word runs of ``text``, ascending.

    Words are what white space (blank, tab to carriage return) leaves, with
    A-Z in lower case. A text of fewer words gives one shingle of them all,
    a text without words none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return np.empty(0, np.int64)
    runs = zip(*(words[i:] for i in range(min(width, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, runs)), np.uint64)
    return np.unique(hashes.view(np.int64))
