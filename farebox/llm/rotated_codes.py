"""Nearest vectors by inner product, from one-bit codes of randomly rotated vectors.

A vector is padded with zeros to ``bits`` components, rotated at random and
kept as one sign bit per component, with two numbers beside: its length and
the cosine between it and its code. From these the inner product with a query
is estimated without bias, and the same numbers bound the estimate's error.
Only vectors whose upper bound reaches the query's ``k``-th best lower bound
are compared exactly. Longer codes give tighter bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import best_per_query, finite_vectors

CODE_BITS = 256
#: Standard deviations of the estimate's error that a bound allows for.
BOUND_WIDTH = 3.0


def rotation(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """``dims`` orthonormal rows of length ``bits``: a random rotation after zero padding."""
    normal = np.random.default_rng([seed, dims]).standard_normal((bits, dims))
    return np.linalg.qr(normal)[0].T


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and code cosines of the rows of ``vectors``."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1], bits)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(bits)


def code_bits(dims: int, bits: int) -> int:
    """Length of the code for vectors of ``dims`` components: whole bytes, not below ``dims``."""
    return -(-max(dims, bits) // 8) * 8


def code_index(vectors: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """Every row of ``vectors(vec_id, vector, dims)`` with its code; vectors of length 0 are left out."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                matrix = np.stack(rows["vector"]).astype(float)
                rows, matrix = rows[(matrix != 0).any(axis=1)], matrix[(matrix != 0).any(axis=1)]
                code, length, cosine = encode(matrix, code_bits(dims, bits))
                yield rows.assign(code=[c.tobytes() for c in code], length=length, cosine=cosine)

    return vectors.mapInPandas(
        index, "vec_id long, vector array<double>, dims int, code binary, length double, cosine double"
    )


def _searcher(k: int, bits: int, width: float):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
        wanted, asked = queries["vec_id"].to_numpy(), np.stack(queries["vector"])
        n_bits = code_bits(asked.shape[1], bits)
        turned = (asked @ rotation(asked.shape[1], n_bits)).astype(np.float32)
        packed = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
        length, cosine = rows["length"].to_numpy(), rows["cosine"].to_numpy()
        scale = (length / cosine / np.sqrt(n_bits)).astype(np.float32)
        spread = (width * length * np.sqrt((1 / cosine**2 - 1).clip(0) / (n_bits - 1))).astype(np.float32)
        guess = np.empty((len(queries), len(rows)), np.float32)
        for at in range(0, len(rows), 4096):
            sign = np.unpackbits(packed[at : at + 4096], axis=1).astype(np.float32) * 2 - 1
            guess[:, at : at + 4096] = (turned @ sign.T) * scale[at : at + 4096]
        out = []
        for query_id, query, about in zip(wanted, asked, guess):
            slack = spread * np.float32(np.linalg.norm(query))
            low = about - slack
            low[ids == query_id] = -np.inf
            floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            near = np.flatnonzero((about + slack >= floor) & (ids != query_id))
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out)

    return search


def nearest_by_codes(
    df: DataFrame,
    is_query,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = CODE_BITS,
    width: float = BOUND_WIDTH,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows nearest to each query row.

    ``is_query`` is a condition on ``vec_id``. Rows are every row but those
    with the query's own id; ``score`` is the inner product of the stored
    vectors in double precision, ties go to the smaller id. Rows without an
    id take no part, nor do vectors that are null, empty, zero or hold a null,
    NaN or infinity. Vectors are compared with those of their own length. A
    repeated row is found as often as it occurs, and searched for once.
    """
    index = code_index(finite_vectors(df, id_col, vector_col), bits)
    queries = index.where(is_query).select("vec_id", "vector", "dims")
    return best_per_query(index, queries, _searcher(k, bits, width), "double", k)
