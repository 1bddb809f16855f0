"""Exact top scores of integer vectors, by arithmetic on bitmaps.

Every attribute of a block of rows is kept as bit slices: one bitmap per
binary digit, with one bit per row. A query's inner product with all rows is
the sum of the slices of each attribute, shifted by the binary digits of the
query's own value; carry-save adders sum them with and, or and exclusive or.
The best rows are then read from the most significant slice of the sum
downward, and rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import best_per_query, finite_vectors


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])).view(np.uint64)


def to_rows(bitmap: np.ndarray) -> np.ndarray:
    """Positions of the set bits."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_slices(slices: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps by binary weight; returns one bitmap per digit of the sum, lowest first."""
    total, weight = [], 0
    while slices:
        stack = np.concatenate(slices.pop(weight, [np.zeros((1, total[0].size if total else 1), np.uint64)]))
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b = stack[:third], stack[third : 2 * third]
            either = a ^ b
            if len(stack) == 2:
                carry, stack = a & b, either
            else:
                c = stack[2 * third : 3 * third]
                carry = (a & b) | (c & either)
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            slices.setdefault(weight + 1, []).append(carry)
        total.append(stack[0])
        weight += 1
    return total


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``allowed`` with the ``k`` greatest sums, and all that tie with the last."""
    sure, tied = np.zeros_like(allowed), allowed
    for digit in reversed(total):
        high = tied & digit
        count = int(np.bitwise_count(sure | high).sum())
        if count >= k:
            tied = high
        else:
            sure, tied = sure | high, tied & ~digit
    return to_rows(sure | tied)


def _searcher(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id", kind="stable")
        ids, values = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
        lifted = values - values.min(axis=0)
        digits = max(1, int(lifted.max()).bit_length())
        plain = np.stack([to_bitmaps((lifted.T >> d) & 1 == 1) for d in range(digits)])
        # A negative factor counts the complement of the attribute, which shifts all rows alike.
        plain = np.concatenate([plain, ~plain], axis=1)
        everyone = to_bitmaps(np.ones(len(ids), bool))
        out = []
        for query_id, query in zip(queries["vec_id"], queries["vector"]):
            size, place = np.abs(query), np.arange(len(query)) + len(query) * (query < 0)
            slices: dict[int, list[np.ndarray]] = {}
            for bit in range(int(size.max()).bit_length()):
                factors = place[(size >> bit) & 1 == 1]
                for d in range(digits if len(factors) else 0):
                    slices.setdefault(bit + d, []).append(plain[d, factors])
            own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
            allowed = everyone
            if own.start < own.stop:
                others = np.ones(len(ids), bool)
                others[own] = False
                allowed = to_bitmaps(others)
            near = top_rows(add_slices(slices), allowed, k)
            score = values[near] @ query
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out)

    return search


def top_scores(
    df: DataFrame,
    is_query,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of greatest integer inner product.

    Components become ``floor(scale * x)``, with x in double precision.
    ``is_query`` is a condition on ``vec_id``; rows are every row but those
    with the query's own id, ties go to the smaller id. Rows without an id
    take no part, nor do vectors that are null, empty or hold a null, NaN or
    infinity. Vectors are compared with those of their own length. A repeated
    row is found as often as it occurs, and searched for once. Scores have to fit in 64 bits.
    """
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale))
    rows = finite_vectors(df, id_col, vector_col).withColumn("vector", whole)
    return best_per_query(rows, rows.where(is_query), _searcher(k), "long", k)
