"""Ranking changes between consecutive windows and between consecutive published updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.page_lists import split_top_pages
from windrow.jobs.articles import GROUP, HOURLY
from windrow.operators.ordered import (
    ARRIVAL_ORDER,
    arrival_order,
    with_previous,
    with_running_totals,
)
from windrow.operators.windows import WINDOW_START, Windows
from windrow.session import materialize
from windrow.sources.ranking_records import RANKING_KEY


def ranking_movers(rankings: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Label pages as ``entered``, ``left`` or ``stayed`` relative to the previous window."""
    start = F.col(WINDOW_START)
    rank = F.col("rank")
    null_rank = F.lit(None).cast("long")
    # Emit each rank twice: once for its own window, and once as the next window's previous rank.
    stacked = F.stack(
        F.lit(2), start, rank, null_rank, start + windows.hop_ms, null_rank, rank
    )
    change_type = (
        F.when(F.col("previous_rank").isNull(), "entered")
        .when(rank.isNull(), "left")
        .otherwise("stayed")
    )
    return (
        rankings.select(
            "industry", "page", stacked.alias(WINDOW_START, "rank", "previous_rank")
        )
        .repartition(*GROUP)
        .groupBy(*GROUP, "page")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
        .withColumn("listed", F.count("rank").over(Window.partitionBy(GROUP)))
        .where(F.col("listed") > 0)
        .select(*GROUP, "page", "rank", "previous_rank", change_type.alias("move"))
    )


def ranking_streaks(rankings: DataFrame, windows: Windows = HOURLY) -> DataFrame:
    """Find each streak of consecutive windows in which a page is ranked for an industry."""
    row_number = F.row_number().over(
        Window.partitionBy("industry", "page").orderBy(WINDOW_START)
    )
    # Gaps and islands: window start minus row number * hop is constant within a streak.
    streak_id = F.col(WINDOW_START) - row_number.cast("long") * windows.hop_ms
    return (
        rankings.withColumn("run", streak_id)
        .groupBy("industry", "page", "run")
        .agg(
            F.min(WINDOW_START).alias("first_window_ms"),
            F.count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.sum("views").alias("views"),
        )
        .drop("run")
    )


def ranking_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ranking, with validity from ``from_ms`` to ``to_ms``.

    An update with an unchanged list creates no version, but still advances the running maximum
    timestamp used for ``from_ms``.
    """
    order = arrival_order(updates, RANKING_KEY)
    records = updates.select(*RANKING_KEY, *ARRIVAL_ORDER, "ts", "top_pages")
    is_new = F.col("previous").isNull() | ~F.col("previous.top_pages").eqNullSafe(
        F.col("top_pages")
    )
    flagged = (
        with_previous(records, order, ["top_pages"])
        .withColumns({"opens": is_new, "top_pages": F.when(is_new, F.col("top_pages"))})
        .drop("previous")
    )
    versions = with_running_totals(
        materialize(flagged),
        order,
        sums={"version_no": F.col("opens").cast("long")},
        maxima={"from_ms": F.unix_millis("ts")},
    ).where("opens")
    end_times = versions.select(
        *RANKING_KEY,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("from_ms").alias("to_ms"),
    )
    return versions.join(end_times, [*RANKING_KEY, "version_no"], "left").select(
        *RANKING_KEY, "version_no", "from_ms", "to_ms", "top_pages"
    )


def ranking_churn(updates: DataFrame) -> DataFrame:
    """Count page entries, exits and leader changes for each published ranking."""
    records = updates.select(*RANKING_KEY, *ARRIVAL_ORDER, "top_pages")
    transitions = with_previous(
        records, arrival_order(updates, RANKING_KEY), ["top_pages"]
    ).select(
        *RANKING_KEY,
        split_top_pages("previous.top_pages").alias("before"),
        split_top_pages("top_pages").alias("after"),
    )
    return transitions.groupBy(RANKING_KEY).agg(
        F.count("*").alias("updates"),
        F.sum(F.size(F.array_except("after", "before"))).alias("entries"),
        F.sum(F.size(F.array_except("before", "after"))).alias("exits"),
        F.count_if(F.get("before", 0) != F.get("after", 0)).alias("leader_changes"),
    )
