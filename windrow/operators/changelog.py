"""Operators for changelogs, where each record supersedes the previous one with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.ordered import ARRIVAL_ORDER, arrival_order, with_previous
from windrow.operators.skew import IS_HOT, flag_hot_keys


def latest_per_key(
    changelog: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the log position and ``values`` of each key's latest record, plus ``extra_aggs``.

    This is a single aggregation, so it also works on a stream with out-of-order records.
    """
    latest = F.max(F.struct(*ARRIVAL_ORDER, *values)).alias("_latest")
    return (
        changelog.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def to_retractions(
    changelog: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the records that change their key's value, adding ``old_value`` and ``action``.

    A null value is a tombstone that deletes the key. A duplicate record sorts directly after its
    original, so it produces no change.
    """
    old, new = F.col("old_value"), F.col(value_col)
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    records = changelog.select(*ARRIVAL_ORDER, *keys, value_col)
    return (
        with_previous(
            records, arrival_order(changelog, keys), [value_col], distinct=True
        )
        .withColumn("old_value", F.col("previous")[value_col])
        .drop("previous")
        .where(~old.eqNullSafe(new))
        .withColumn("action", action)
    )


def deduplicate_resends(changelog: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on ``content_cols`` within each log partition, keeping the earliest offset.

    ``sends`` counts the distinct offsets and ``copies`` counts the rows. Rows are shuffled once,
    except for hot keys, which a first pass detects so they can be aggregated across several tasks.
    """
    keys = [*content_cols, "partition_no"]
    flagged_df = flag_hot_keys(changelog.select(*keys, "msg_offset"), keys)
    non_hot_df = _sends_by_sorting(flagged_df.where(~F.col(IS_HOT)), keys)
    hot_df = _count_sends_two_stage(flagged_df.where(IS_HOT), keys)
    deduplicated_df = non_hot_df.unionByName(hot_df)
    return deduplicated_df.select(
        "partition_no", *content_cols, "msg_offset", "sends", "copies"
    )


def _sends_by_sorting(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's distinct offsets and rows in a descending window; keep the earliest row."""
    offset_desc_window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_first("msg_offset")
    )
    ranked_df = rows.select(
        *keys,
        "msg_offset",
        F.dense_rank().over(offset_desc_window).cast("long").alias("sends"),
        F.row_number().over(offset_desc_window).cast("long").alias("copies"),
        F.lead(F.lit(True)).over(offset_desc_window).isNull().alias("_oldest"),
    )
    return ranked_df.where("_oldest").drop("_oldest")


def _count_sends_two_stage(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count sends and copies, pre-aggregating by offset so no task receives all of a key's rows."""
    offset_counts = rows.groupBy(*keys, "msg_offset").count()
    return offset_counts.groupBy(*keys).agg(
        F.min("msg_offset").alias("msg_offset"),
        F.count("*").alias("sends"),
        F.sum("count").alias("copies"),
    )
