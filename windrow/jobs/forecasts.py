"""Hourly article traffic forecasts for one UTC day, reported alongside the actuals.

The inputs are hourly article view counts, so the models never read individual view events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.time import DAY, HOUR, floor_to, to_millis
from windrow.jobs.articles import GROUP, top_pages
from windrow.operators.windows import WINDOW_START

HOUR_MS, DAY_MS = to_millis(HOUR), to_millis(DAY)
# Prior strength: an industry's overall share counts as this many of its views at one time of day.
PRIOR_VIEWS = 200
# Interest in articles decays within hours, so weights shrink by this factor per hour of age.
DECAY_FACTOR = 0.35
# At this age, an hour's weight has decayed to 0.2%.
LOOKBACK = 6 * HOUR


def last_full_day(counts: DataFrame) -> int:
    """Return the start of the UTC day before the latest window's day, or 0 for empty input."""
    day_ms = counts.agg(floor_to(F.max(WINDOW_START), DAY_MS) - DAY_MS).first()[0]
    return day_ms or 0


def _explode_hours(first_ms: Column, last_ms: Column, day_ms: int) -> Column:
    """Generate one row per hour from ``first_ms`` to ``last_ms`` inclusive, clamped to the day."""
    first_ms = F.greatest(first_ms, F.lit(day_ms)).cast("long")
    last_ms = F.least(last_ms, F.lit(day_ms + DAY_MS - HOUR_MS)).cast("long")
    hours = F.when(
        first_ms <= last_ms, F.sequence(first_ms, last_ms, F.lit(HOUR_MS).cast("long"))
    )
    return F.explode(hours).alias(WINDOW_START)


def forecast_industry_views(counts: DataFrame, day_ms: int) -> DataFrame:
    """Forecast each industry's ``views`` for every hour of the day, using earlier days.

    The forecast is a seasonal baseline times the industry's traffic share. The baseline is the
    median total traffic at that time of day, which makes it robust to one-off spikes. The share is
    the industry's share at that time of day, shrunk towards its overall share when it is based on
    few views.
    """
    time_of_day = F.pmod(WINDOW_START, F.lit(DAY_MS)).alias("time_of_day")
    history = counts.where(F.col(WINDOW_START) < day_ms)
    hourly_totals = history.groupBy(WINDOW_START).agg(F.sum("views").alias("views"))
    baseline = hourly_totals.groupBy(time_of_day).agg(
        F.median("views").alias("usual"), F.sum("views").alias("all_then")
    )
    industry_hourly = history.groupBy("industry", time_of_day).agg(
        F.sum("views").alias("own_then")
    )
    total_views = history.agg(F.sum("views")).scalar()
    industry_totals = history.groupBy("industry").agg(F.sum("views").alias("own"))

    prior_traffic = PRIOR_VIEWS / F.col("overall")
    smoothed_share = (F.zeroifnull("own_then") + PRIOR_VIEWS) / (
        F.col("all_then") + prior_traffic
    )
    forecast_hours = _explode_hours(F.lit(day_ms), F.lit(day_ms + DAY_MS), day_ms)
    return (
        industry_totals.select(
            "industry", (F.col("own") / total_views).alias("overall"), forecast_hours
        )
        .select("*", time_of_day)
        .join(baseline, "time_of_day", "left")
        .join(industry_hourly, ["industry", "time_of_day"], "left")
        .join(counts, GROUP, "left")
        .select(
            "industry",
            WINDOW_START,
            F.zeroifnull("views").alias("views"),
            F.zeroifnull(F.col("usual") * smoothed_share).alias("forecast"),
        )
    )


def predict_top_articles(
    counts: DataFrame, day_ms: int, depth: int = 10, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Predict each industry's top articles for every hour of the day, using the preceding hours.

    A page's score is its time-decayed share of total traffic within ``lookback``, times the
    industry's fraction of its cumulative views. Pooling industries provides a trend for those with
    too little data. Pages without recent traffic rank last, by the industry's cumulative views.
    """
    join_keys = [WINDOW_START, "page"]
    trends = _decayed_traffic_share(counts, day_ms, to_millis(lookback)).join(
        _cumulative_views(counts, ["page"], day_ms, "all_so_far"), join_keys
    )
    trend_score = (
        F.col("momentum").cast("double") * F.col("own_so_far") / F.col("all_so_far")
    )
    candidates = (
        _cumulative_views(counts, ["industry", "page"], day_ms, "own_so_far")
        .join(trends, join_keys, "left")
        .select(
            *GROUP,
            "page",
            F.struct(F.zeroifnull(trend_score), "own_so_far").alias("score")
        )
    )
    actuals = counts.where(F.col(WINDOW_START).between(day_ms, day_ms + DAY_MS))
    return (
        top_pages(candidates, depth, by="score")
        .join(actuals, [*GROUP, "page"], "left")
        .select(*GROUP, "rank", "page", F.zeroifnull("views").alias("views"))
    )


def _decayed_traffic_share(counts: DataFrame, day_ms: int, lookback: int) -> DataFrame:
    """For each hour of the day, sum each page's decayed traffic share over the lookback period."""
    window_start = F.col(WINDOW_START)
    recent = counts.where(window_start.between(day_ms - lookback, day_ms + DAY_MS))
    hourly_totals = recent.groupBy(WINDOW_START).agg(F.sum("views").alias("traffic"))
    page_totals = recent.groupBy(WINDOW_START, "page").agg(
        F.sum("views").alias("views")
    )
    weight = F.pow(F.lit(DECAY_FACTOR), (window_start - F.col("seen_ms")) / HOUR_MS)
    # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
    decayed_share = (weight * F.col("views") / F.col("traffic")).cast("decimal(18,17)")
    return (
        page_totals.join(hourly_totals, WINDOW_START)
        .withColumnRenamed(WINDOW_START, "seen_ms")
        .select(
            "*",
            _explode_hours(
                F.col("seen_ms") + HOUR_MS, F.col("seen_ms") + lookback, day_ms
            ),
        )
        .groupBy(WINDOW_START, "page")
        .agg(F.sum(decayed_share).alias("momentum"))
    )


def _cumulative_views(
    counts: DataFrame, keys: list[str], day_ms: int, output_col: str
) -> DataFrame:
    """Return cumulative views per key before each hour of the day, omitting keys with none."""
    # Collapse all hours before the day into one bucket, so each key has at most 25 rows.
    window_start = F.col(WINDOW_START)
    window_spec = Window.partitionBy(keys).orderBy("seen_ms")
    next_seen = F.lead("seen_ms", default=day_ms + DAY_MS).over(window_spec)
    return (
        counts.where(window_start < day_ms + DAY_MS)
        .groupBy(
            *keys, F.greatest(window_start, F.lit(day_ms - HOUR_MS)).alias("seen_ms")
        )
        .agg(F.sum("views").alias(output_col))
        .withColumns(
            {output_col: F.sum(output_col).over(window_spec), "next_ms": next_seen}
        )
        .select(
            _explode_hours(F.col("seen_ms") + HOUR_MS, F.col("next_ms"), day_ms),
            *keys,
            output_col
        )
    )
