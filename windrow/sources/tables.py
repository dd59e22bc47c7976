"""Read Parquet inputs and validate them against their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.schemas import TABLES

# Below this row count, task overhead outweighs the benefit of more parallelism.
REPARTITION_ROW_THRESHOLD = 200_000
# Allowed casts, keyed by (actual, expected) type. Timestamps without a time zone are read as UTC.
TYPE_CONVERSIONS = {
    ("int", "bigint"): "CAST({0} AS BIGINT) AS {0}",
    ("timestamp_ntz", "timestamp"): (
        "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {0})) AS {0}"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, or raise an error listing every mismatch."""
    actual_types = dict(df.dtypes)
    select_exprs = []
    errors = []
    for field in schema:
        actual = actual_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual == expected:
            select_exprs.append(f"`{field.name}`")
        elif (actual, expected) in TYPE_CONVERSIONS:
            select_exprs.append(
                TYPE_CONVERSIONS[actual, expected].format(f"`{field.name}`")
            )
        else:
            errors.append(f"{field.name} must be {expected} but is {actual}")
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.selectExpr(*select_exprs)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name]
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_parallelism(df: DataFrame, row_threshold: int = 0) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores and exceeds any ``row_threshold``.

    Intended for expensive processing of highly compressed files. Large scans are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores or (
        row_threshold and df.count() <= row_threshold
    ):
        return df
    return df.repartition(cores)


def split_by_hash(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_buckets`` disjoint DataFrames by the hash of ``columns``."""
    bucket = F.width_bucket(
        F.hash(*columns), F.lit(-(2**31)), F.lit(2**31), num_buckets
    )
    return [df.where(bucket == index + 1) for index in range(num_buckets)]
