"""Top-k nearest neighbours by inner product, using a block matrix join on int8-quantized vectors.

Queries and candidates are partitioned into blocks, and each block pair is one unit of work. Products
of the int8 codes estimate all scores in a tile, and the quantization errors give an error bound for
each. Only pairs whose upper bound reaches a query's k-th best lower bound are rescored in double
precision. The per-block results are then heap-merged. The bounds are strict, so the search is exact.
"""

import heapq
import math
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays, map_groups
from windrow.llm.ragged import RaggedArray, lengths_to_offsets
from windrow.llm.vectors import get_count_and_dimension, to_matrix, select_valid_vectors
from windrow.session import materialize

LEVELS = 127
# Dot products of int8 codes are exact in float32 up to this many dimensions.
EXACT_IN_FLOAT = 2**24 // LEVELS**2
VALUES_AT_ONCE = 1 << 19
# Added to each relative error to cover floating-point rounding in the bounds themselves.
MARGIN = 1e-9
LISTS_PER_MERGE = 256
LISTS = "query_id bigint, part bigint, vec_id array<bigint>, score array<double>"


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_values: int = 1 << 21
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    id. Each block holds about ``block_values`` vector components; this only affects partitioning.

    Both inputs are filtered by ``select_valid_vectors`` to one vector per id, and shorter vectors
    are zero-padded. If a query has fewer than ``k`` candidates, all of them are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        materialize(select_valid_vectors(df)) for df in (queries, candidates)
    )
    counts, widths = zip(
        get_count_and_dimension(queries), get_count_and_dimension(candidates)
    )
    width = max(widths)
    num_bands, num_parts = (
        max(math.ceil(count * width / block_values), 1) for count in counts
    )
    num_bands = max(
        num_bands, queries.sparkSession.sparkContext.defaultParallelism // num_parts
    )

    query_blocks = queries.select(
        "*",
        _hash_block_id(num_bands).alias("band"),
        _explode_block_ids(num_parts).alias("part"),
    )
    candidate_blocks = candidates.select(
        "*",
        _explode_block_ids(num_bands).alias("band"),
        _hash_block_id(num_parts).alias("part"),
    )
    combined_df = query_blocks.withColumn("asks", F.lit(True)).union(
        candidate_blocks.withColumn("asks", F.lit(False))
    )
    top_k_df = map_groups(
        combined_df, ["band", "part"], LISTS, partial(_search_block, width, k)
    )
    while num_parts > 1:
        num_parts = math.ceil(num_parts / LISTS_PER_MERGE)
        top_k_df = top_k_df.withColumn("part", F.col("part") % num_parts)
        top_k_df = map_groups(
            top_k_df, ["query_id", "part"], LISTS, partial(_merge_top_k, k)
        )
    return top_k_df.select(
        "query_id", F.posexplode(F.arrays_zip("vec_id", "score"))
    ).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


def _hash_block_id(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks))


def _explode_block_ids(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


class QuantizedVectors(NamedTuple):
    """Vectors approximated as ``scales`` times int8 ``codes``, with vector and error norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Quantize each vector symmetrically to integers in [-127, 127]."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * LEVELS
        codes = np.rint(scaled).astype(np.int8)
        scales = max_abs / LEVELS
        norms, errors = (
            np.linalg.norm(matrix, axis=1) * scales
            for matrix in (scaled, scaled - codes)
        )
        return cls(ids, vectors, codes, scales, norms, errors + MARGIN * norms)

    def rows(self, start: int, count: int) -> Self:
        """Return a slice of up to ``count`` vectors beginning at ``start``."""
        return QuantizedVectors(*(field[start : start + count] for field in self))


def _search_block(width: int, k: int, block: pa.RecordBatch) -> Arrays:
    """Return the top ``k`` candidates for each query within a block."""
    is_query = block["asks"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return [], [], [], []
    queries, candidates = (
        QuantizedVectors.of(batch["id"].to_numpy(), to_matrix(batch["vector"], width))
        for batch in (block.filter(is_query), block.filter(~is_query))
    )
    # NumPy has no fast integer matmul, but floats represent these integers and their sums exactly.
    codes = candidates.codes.T.astype(
        np.float32 if width <= EXACT_IN_FLOAT else np.float64
    )
    tile_size = max(VALUES_AT_ONCE // len(candidates.ids), 1)
    tiles = (
        queries.rows(start, tile_size)
        for start in range(0, len(queries.ids), tile_size)
    )
    results = (
        _rerank_top_k(
            tile, candidates, *_prune_candidates(tile, candidates, codes, k), k
        )
        for tile in tiles
    )
    counts, ids, scores = map(np.concatenate, zip(*results))
    lists = (
        RaggedArray(values, lengths_to_offsets(counts)).to_lists()
        for values in (ids, scores)
    )
    return queries.ids, block["part"].filter(is_query), *lists


def _prune_candidates(
    queries: QuantizedVectors, candidates: QuantizedVectors, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs in a tile that may rank in the top ``k``."""
    estimates = (queries.codes.astype(codes.dtype) @ codes) * candidates.scales
    estimates *= queries.scales[:, None]
    # Apply the Cauchy-Schwarz inequality to each side's quantization error in turn.
    query_terms = np.column_stack([queries.errors, queries.norms + queries.errors])
    error_bounds = query_terms @ np.stack([candidates.norms, candidates.errors])
    is_self_match = queries.ids[:, None] == candidates.ids
    lower_bounds = estimates - error_bounds
    lower_bounds[is_self_match] = -np.inf
    kth_index = max(len(candidates.ids) - k, 0)
    lower_bounds.partition(kth_index, axis=1)
    keep_mask = (
        estimates + error_bounds >= lower_bounds[:, [kth_index]]
    ) & ~is_self_match
    return np.divmod(np.flatnonzero(keep_mask), len(candidates.ids))


def _rerank_top_k(
    queries: QuantizedVectors,
    candidates: QuantizedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute exact scores and return the count, ids and scores of each query's top ``k``."""
    scores = np.empty(len(rows))
    chunk_size = max(VALUES_AT_ONCE // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products = queries.vectors[rows[chunk]] * candidates.vectors[columns[chunk]]
        # Sum left to right so that identical vectors get identical scores on every machine.
        scores[chunk] = products.cumsum(axis=1)[:, -1]
    ids = candidates.ids[columns]
    counts = np.bincount(rows, minlength=len(queries.ids))
    order = np.lexsort((ids, -scores, rows))[
        np.arange(len(rows)) - lengths_to_offsets(counts)[rows] < k
    ]
    return counts.clip(max=k), ids[order], scores[order]


def _merge_top_k(k: int, lists: pa.RecordBatch) -> Arrays:
    """Merge one query's sorted candidate lists and keep the top ``k``."""
    entries = map(zip, lists["vec_id"].to_pylist(), lists["score"].to_pylist())
    top_k = list(
        islice(heapq.merge(*entries, key=lambda entry: (-entry[1], entry[0])), k)
    )
    ids = [vec_id for vec_id, _ in top_k]
    scores = [score for _, score in top_k]
    return lists["query_id"][:1], lists["part"][:1], [ids], [scores]
