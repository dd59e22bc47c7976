"""Range-partition a corpus into shards of nearly equal byte size, using sampled splitters.

Documents are sorted by a key of text hash and then id, which shuffles the corpus and keeps
identical texts adjacent. Quantiles of a size-weighted key sample split that order into many ranges.
Range sizes are computed exactly, oversized ranges are resampled and split again, and consecutive
ranges form the shards. Rows are numbered within their range, so no task handles a whole shard.
A hot key, one row duplicated more often than a range can hold, is salted with a sequence number.
"""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays, temp_column_name, with_batch_columns
from windrow.llm.ragged import lengths_to_offsets
from windrow.session import materialize

# Hex digits per key component: text hash, id and, for hot keys, a salt. The text hash alone is a
# lower bound for all keys with that text.
DIGITS = 16
KEY_TYPE = f"S{3 * DIGITS}"
RANGES_PER_SHARD = 256
RANGE_BYTES = 128 << 20
# Bounds the samples, splitters and range sizes collected to the driver.
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 8
OVERFULL = 2
# Identical texts stay in one shard unless they exceed this fraction of its size.
MAX_UNSPLIT_SHARE = 0.05


def assign_shards(docs: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add each row's ``size``, 0-based ``shard``, and contiguous 0-based ``slot`` in that shard.

    The size is the text's UTF-8 byte length plus 1 for a separator, so null text has size 1.
    Identical texts share a shard unless they would fill more than 5% of it. This also applies to
    duplicate rows, and a null id is treated as 0. With very few documents, some shards stay empty.
    The result depends on ``seed`` but not on input order or partitioning, except that rows with the
    same text and id may swap positions.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = temp_column_name()
    range_col = temp_column_name()
    first_slot_col = temp_column_name()
    size = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    keyed_df = docs.withColumns({"size": size, key: _shuffle_key(seed)})
    records = _materialize_key_sizes(keyed_df, key)
    total_bytes, count = records.agg(F.zeroifnull(F.sum("size")), F.count("*")).first()
    target_ranges = min(
        max(num_shards * RANGES_PER_SHARD, math.ceil(total_bytes / RANGE_BYTES)),
        MAX_RANGES,
    )
    hot_keys = materialize(
        _find_hot_keys(records, total_bytes, count, target_ranges).toDF(key)
    )
    if not hot_keys.isEmpty():
        keyed_df = _salt_hot_keys(keyed_df, key, F.broadcast(hot_keys))
        records = _materialize_key_sizes(keyed_df, key)
    splitters, sizes, row_counts = _compute_balanced_ranges(
        records, total_bytes, count, target_ranges
    )
    shard_ids = _assign_ranges_to_shards(splitters, sizes, num_shards)
    row_offsets = lengths_to_offsets(row_counts)
    first_slots = row_offsets[:-1] - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    def locate_keys(keys: pa.Array) -> Arrays:
        (range_ids,) = _assign_ranges(splitters, keys)
        return range_ids, shard_ids[range_ids], first_slots[range_ids]

    fields = f"{range_col} int, shard int, {first_slot_col} bigint"
    slot = (
        F.col(first_slot_col)
        + F.row_number().over(Window.partitionBy(range_col).orderBy(key))
        - 1
    )
    assigned_df = with_batch_columns(keyed_df, F.col(key), fields, locate_keys)
    return assigned_df.withColumn("slot", slot).drop(key, range_col, first_slot_col)


def write_shards(docs: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new ``path``, partitioned by shard."""
    sharded_df = assign_shards(docs, num_shards, seed=seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _shuffle_key(seed: int) -> Column:
    key_parts = F.xxhash64("text", F.lit(seed)), F.zeroifnull(
        F.col("doc_id").cast("long")
    )
    return F.concat(*map(_to_padded_hex, key_parts))


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), DIGITS, "0")


def _materialize_key_sizes(keyed_df: DataFrame, key: str) -> DataFrame:
    return materialize(keyed_df.select(F.col(key).alias("key"), "size"))


def _find_hot_keys(
    records: DataFrame, total_bytes: int, count: int, wanted: int
) -> DataFrame:
    """Return duplicate keys that exceed one range's share of the bytes or rows.

    There are always fewer than ``2 * wanted`` such keys.
    """
    key_stats = records.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    is_oversized = (F.col("size") > total_bytes / wanted) | (
        F.col("copies") > count / wanted
    )
    return key_stats.where((F.col("copies") > 1) & is_oversized).select("key")


def _salt_hot_keys(keyed_df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Append a 1-based sequence number to hot keys, computed from per-partition row offsets."""
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    hot_df = keyed_df.join(hot_keys, key, "left_semi")
    tagged_df = materialize(hot_df.withColumn(partition_col, F.spark_partition_id()))
    preceding_count = F.sum(F.count("*")).over(
        Window.partitionBy(key).orderBy(partition_col)
    ) - F.count("*")
    offsets_df = tagged_df.groupBy(key, partition_col).agg(
        preceding_count.alias(offset_col)
    )
    salt = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(key, partition_col).orderBy(key)
    )
    salted_df = tagged_df.join(offsets_df, [key, partition_col]).withColumn(
        key, F.concat(key, _to_padded_hex(salt))
    )
    non_hot_df = keyed_df.join(hot_keys, key, "left_anti")
    return non_hot_df.union(salted_df.drop(partition_col, offset_col)).to(
        keyed_df.schema.toNullable()
    )


def _to_key_array(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return keys.to_numpy(zero_copy_only=False).astype(KEY_TYPE)


def _assign_ranges(splitters: np.ndarray, keys: pa.Array) -> Arrays:
    return [np.searchsorted(splitters, _to_key_array(keys), "right") - 1]


def _compute_balanced_ranges(
    records: DataFrame, total_bytes: int, count: int, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower bounds, byte sizes and row counts of about ``wanted`` balanced ranges."""
    splitters = np.array([b""], KEY_TYPE)
    sizes = np.array([total_bytes])
    row_counts = np.array([count])
    # Weight each record by its size plus the mean size to bound both rows and bytes per range.
    mean_size = total_bytes / max(count, 1)
    target_weight = 2 * total_bytes / wanted
    needs_split = row_counts > 1
    while needs_split.any():
        keys, weights = _sample_weighted_keys(
            records, mean_size, target_weight / SAMPLES_PER_RANGE, salt=len(splitters)
        )
        is_candidate = needs_split[np.searchsorted(splitters, keys, "right") - 1]
        refined = np.union1d(
            splitters,
            _compute_splitters(
                keys[is_candidate], weights[is_candidate], target_weight
            ),
        )
        if len(refined) == len(splitters):
            break
        splitters = refined
        sizes, row_counts, max_sizes = _compute_range_stats(records, splitters)
        needs_split = (
            sizes - max_sizes + (row_counts - 1) * mean_size > OVERFULL * target_weight
        )
    return splitters, sizes, row_counts


def _sample_weighted_keys(
    records: DataFrame, mean_size: float, step: float, salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about one key per ``step`` of weight; return sorted keys and their sample weights."""
    weight = F.col("size") + mean_size
    uniform_draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(salt)), 11) / 2.0**53
    sample = (
        records.where(uniform_draw * step < weight)
        .groupBy("key")
        .agg(F.sum(F.ceil(F.greatest(weight, F.lit(step)))).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    return _to_key_array(sample["key"]), sample["weight"].to_numpy()


def _compute_splitters(
    keys: np.ndarray, weights: np.ndarray, target_weight: float
) -> np.ndarray:
    """Choose one splitter per ``target_weight`` of cumulative weight.

    Rows with identical text are split only if several splitters fall among them.
    """
    thresholds = np.arange(target_weight / 2, weights.sum(), target_weight)
    split_keys = keys[
        np.searchsorted(np.cumsum(weights), thresholds).clip(max=len(keys) - 1)
    ].tolist()
    hash_counts = Counter(key[:DIGITS] for key in split_keys)
    return np.array(
        [*hash_counts, *(key for key in split_keys if hash_counts[key[:DIGITS]] > 1)],
        KEY_TYPE,
    )


def _compute_range_stats(records: DataFrame, splitters: np.ndarray) -> np.ndarray:
    """Return the total bytes, row count and maximum record size of each range."""
    assigned_df = with_batch_columns(
        records, F.col("key"), "place int", partial(_assign_ranges, splitters)
    )
    totals = (
        assigned_df.groupBy("place")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .toArrow()
    )
    range_ids, *columns = (column.to_numpy() for column in totals.columns)
    stats = np.zeros((len(columns), len(splitters)), np.int64)
    stats[:, range_ids] = columns
    return stats


def _assign_ranges_to_shards(
    splitters: np.ndarray, sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign ranges to shards by byte midpoint, co-locating small groups of identical texts."""
    total_bytes = max(sizes.sum(), 1)
    group_ids = np.cumsum(np.strings.str_len(splitters) <= DIGITS) - 1
    group_sizes = np.bincount(group_ids, sizes)
    should_colocate = (group_sizes <= MAX_UNSPLIT_SHARE * total_bytes / num_shards)[
        group_ids
    ]
    range_midpoints, group_midpoints = (
        np.cumsum(values) - values / 2 for values in (sizes, group_sizes)
    )
    midpoints = np.where(should_colocate, group_midpoints[group_ids], range_midpoints)
    return (
        (midpoints / total_bytes * num_shards).astype(np.int32).clip(max=num_shards - 1)
    )
