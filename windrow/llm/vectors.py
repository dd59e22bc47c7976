"""Helpers for validating embedding tables and converting batches of embeddings to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.ragged import RaggedArray


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid embeddings, deduplicated by id.

    Drops null ids and vectors that are null, empty, all zero, or contain a null or non-finite
    component. If an id has several valid vectors, the lexicographically greatest is kept.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        embeddings.where(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(
        vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    )


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row each, zero-padded to ``dimension``."""
    ragged = RaggedArray.from_lists(vectors)
    matrix = np.zeros((ragged.size, dimension))
    matrix[np.arange(dimension) < ragged.lengths[:, None]] = ragged.values
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
