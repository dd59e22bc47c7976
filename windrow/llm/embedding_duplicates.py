"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. Each vector is list-decoded to the spherical caps that
contain it, vectors that share a cap are grouped into cells, and cells are verified in tiles using
matrix multiplication. A tile emits one row per vector rather than per pair. In a large cell,
vectors within half the threshold angle of the centroid all match each other, so they are counted
without pairwise comparison. The remaining comparisons are distributed across many tiles.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays, map_groups, with_batch_columns
from windrow.llm.cap_filters import SphericalCapFilters
from windrow.llm.cells import (
    EDGE_SUMMARY_SCHEMA,
    TILE_KEY,
    assign_cells,
    assign_tiles,
    summarize_edges,
    split_tile,
)
from windrow.llm.components import connected_components
from windrow.llm.vectors import (
    get_count_and_dimension,
    to_matrix,
    l2_normalize,
    select_valid_vectors,
)
from windrow.session import materialize

# Prevents rounding errors from adding a vector to the core when its similarity to other core
# members is just below the threshold.
CORE_MARGIN = 1e-9


def embedding_groups(
    embeddings: DataFrame,
    *,
    cosine: float = 0.95,
    recall: float = 0.995,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Pairs with similarity below ``cosine`` never match. A pair at exactly the threshold is found
    with probability of about ``recall``, more similar pairs with higher probability, and identical
    vectors always. ``n_links`` counts a vector's direct neighbors, ``component_id`` is the minimum
    ID in its connected component, and the row with that ID is marked ``kept``. ``block_size`` only
    affects how the work is partitioned.

    Rows rejected by ``select_valid_vectors`` match nothing and are kept. Rows with the same ID
    count as one vector and get the same result. Shorter vectors are treated as zero-padded.
    """
    if not 0 < cosine <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the cosine must lie above 0 and up to 1, and the recall between 0 and 1"
        )
    vectors = materialize(select_valid_vectors(embeddings))
    unique_vectors = materialize(
        vectors.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    count, width = get_count_and_dimension(unique_vectors)
    compute_keys = partial(
        _compute_filter_keys,
        SphericalCapFilters(count, width, cosine, recall, seed),
        width,
    )
    keyed = with_batch_columns(
        unique_vectors, F.col("vector"), "keys array<bigint>", compute_keys
    )
    members = materialize(assign_cells(materialize(keyed.select("id", "keys"))))

    cores = materialize(_find_dense_cores(members, unique_vectors, cosine, block_size))
    flagged = members.join(cores, ["cell", "id", "resident"], "left").withColumns(
        {"core": F.col("copies").isNotNull(), "places": F.lit(1)}
    )
    tiles = assign_tiles(materialize(flagged), block_size).join(unique_vectors, "id")
    verified = map_groups(
        tiles,
        TILE_KEY,
        EDGE_SUMMARY_SCHEMA,
        partial(_verify_candidate_pairs, width, cosine),
    )
    edges = materialize(verified).union(materialize(_summarize_core_edges(cores)))
    clusters = (
        unique_vectors.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            "vector",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    component_id = F.coalesce("component_id", "id")
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("id"))
        .join(vectors.join(clusters, "vector"), "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def _compute_filter_keys(
    filters: SphericalCapFilters, width: int, vectors: pa.Array
) -> Arrays:
    return [filters.passed(l2_normalize(to_matrix(vectors, width))).to_lists()]


def _find_dense_cores(
    members: DataFrame, unique_vectors: DataFrame, cosine: float, block_size: int
) -> DataFrame:
    """Find the members of large cells that are within half the threshold angle of the centroid."""
    large_cells = members.groupBy("cell").count().where(F.col("count") > block_size)
    cell_vectors = materialize(
        members.join(materialize(large_cells), "cell", "left_semi")
        .join(unique_vectors, "id")
        .withColumn("vector", _l2_normalize(F.col("vector")))
    )
    centroids = (
        cell_vectors.select("cell", F.posexplode("vector"))
        .groupBy("cell", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("cell")
        .agg(
            _l2_normalize(
                F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
            ).alias("mean")
        )
    )
    similarity = _array_sum(
        F.zip_with("vector", "mean", lambda x, y: F.zeroifnull(x * y))
    )
    candidates = cell_vectors.join(materialize(centroids), "cell")
    return candidates.where(
        similarity > math.sqrt((1 + cosine) / 2) + CORE_MARGIN
    ).drop("vector", "mean")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return F.transform(vector, lambda x: F.try_divide(x, norm))

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x), divide_by_norm
    )


def _summarize_core_edges(cores: DataFrame) -> DataFrame:
    """Summarize the edges within each core as ``EDGE_SUMMARY_SCHEMA`` rows.

    As in tiles, pairs of non-residents are skipped because their primary cells handle them.
    """
    is_resident = F.col("resident")
    totals = cores.groupBy("cell").agg(
        F.min(F.when(is_resident, F.col("id"))).alias("other"),
        F.sum(F.when(is_resident, F.col("copies"))).alias("residing"),
        F.sum("copies").alias("all"),
    )
    degree = F.when(is_resident, F.col("all") - F.col("copies")).otherwise(
        F.col("residing")
    )
    return cores.join(materialize(totals), "cell").select("id", "other", degree)


def _verify_candidate_pairs(width: int, cosine: float, tile: pa.RecordBatch) -> Arrays:
    unit_vectors = l2_normalize(to_matrix(tile["vector"], width))
    left, right = split_tile(tile)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= cosine
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    return summarize_edges(tile, left[rows], right[columns])
