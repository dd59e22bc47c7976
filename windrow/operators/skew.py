"""Detection of hot keys, which have too many rows to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.session import SHUFFLE_PARTITIONS

IS_HOT = "_hot"
# A key is hot if it exceeds 1 / KEYS_PER_PARTITION of the average rows per shuffle partition.
KEYS_PER_PARTITION = 16
# Enough buckets that a bucket of ordinary keys stays well below that threshold.
BUCKETS_PER_PARTITION = 8 * KEYS_PER_PARTITION


def flag_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``IS_HOT``, true for every row of a hot key and of the keys that share its hash bucket.

    This takes a second pass over ``df``, which shuffles only a count per bucket. Regardless of row
    count, fewer than ``KEYS_PER_PARTITION`` buckets per shuffle partition can be hot, so their IDs
    are safe to broadcast.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bucket_bits = (BUCKETS_PER_PARTITION * num_partitions).bit_length()
    bucketed = df.withColumn(
        "_bucket", F.shiftright(F.xxhash64(*keys), 64 - bucket_bits)
    )
    bucket_counts = bucketed.groupBy("_bucket").count()
    rows_per_partition = bucket_counts.agg(F.sum("count") / num_partitions).scalar()
    hot_buckets = bucket_counts.where(
        F.col("count") * KEYS_PER_PARTITION > rows_per_partition
    )
    hot_flags = F.broadcast(hot_buckets.select("_bucket", F.lit(True).alias(IS_HOT)))
    return bucketed.join(hot_flags, "_bucket", "left").select(
        *df.columns, F.isnotnull(IS_HOT).alias(IS_HOT)
    )
