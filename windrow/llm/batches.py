"""Helpers for running NumPy code on DataFrame rows in size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.ragged import run_start_mask

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrays derived from a text batch use about 30 times as much memory as the batch itself.
BATCH_BYTES = 2 << 20
GROUPS_PER_BATCH = 256

Arrays = Sequence[pa.Array | np.ndarray | list]


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Arrays],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to batches of ``input_col``.

    ``func`` returns one array per output column. Only ``input_col`` is serialized to Python.
    """
    _limit_batches(df)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(values: pa.Array) -> pa.Array:
        return _to_batch(func(values), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, udf(input_col)).withColumns(output_cols).drop(temp_col)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Arrays],
) -> DataFrame:
    """Group by integer ``keys`` and map each group to any number of rows matching ``schema_ddl``.

    Callers must limit the group size. Unlike ``applyInArrow``, this sends many groups in one
    batch, which matters when most groups have only two or three rows.
    """
    _limit_batches(df)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for _, slices in groupby(_slices_by_key(batches, keys), itemgetter(0)):
            results.append(
                _to_batch(func(pa.concat_batches([s for _, s in slices])), schema)
            )
            buffered_bytes += results[-1].get_total_buffer_size()
            if len(results) == GROUPS_PER_BATCH or buffered_bytes > BATCH_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema_ddl)
    )


def _limit_batches(df: DataFrame) -> None:
    """Set the Arrow batch size limit in bytes, unless the session already configures one."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _to_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        array.cast(dtype) if isinstance(array, pa.Array) else pa.array(array, dtype)
        for array, dtype in zip(arrays, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=schema)


def _slices_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in columns], axis=0)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )
