"""Per-group top-N rankings, full rankings and exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.ordered import RANGE, assign_range_blocks, with_running_totals

GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"
NUM_SALTS = 256


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order`` must break ties.

    Spark limits each group to ``n`` rows per task before the shuffle, which keeps skewed groups
    small. That optimization only applies up to a threshold; above it, salting has the same effect.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")

    def take_top_n(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("rank", rank).where(F.col("rank") <= n)

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_THRESHOLD)):
        df = take_top_n(
            df, [*group_keys, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS))]
        ).drop("rank")
    return take_top_n(df, group_keys).withColumn("rank", F.col("rank").cast("long"))


def rank_all(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``. Large groups are split across tasks."""
    return with_running_totals(
        *assign_range_blocks(df, group_keys, order), sums={"rank": F.lit(1)}
    ).drop(RANGE)


def lower_medians(df: DataFrame, group_keys: Sequence[str], column: str) -> DataFrame:
    """Return each non-null group's exact ``median``: position ceil(n / 2) of n sorted values."""
    value_counts = (
        df.where(F.col(column).isNotNull()).groupBy(*group_keys, column).count()
    )
    value_counts, order = assign_range_blocks(value_counts, group_keys, [column])
    group_sizes = value_counts.groupBy(*group_keys).agg(F.sum("count").alias("size"))
    cumulative_counts = with_running_totals(
        value_counts, order, sums={"reached": F.col("count")}
    )
    median_rank = F.shiftright(F.col("size") + 1, 1)
    return (
        cumulative_counts.join(group_sizes, list(group_keys))
        .where(
            median_rank.between(F.col("reached") - F.col("count") + 1, F.col("reached"))
        )
        .select(*group_keys, F.col(column).alias("median"))
    )
