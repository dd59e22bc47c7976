"""Topic-to-topic batch pipeline: publish page views, rank them and report the rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from windrow.jobs.articles import (
    DEFAULT_TOP_N,
    HOURLY,
    count_on_time_views,
    format_rankings,
)
from windrow.operators.windows import Windows
from windrow.sources.page_view_records import (
    DEFAULT_SCHEMAS,
    decode_page_views,
    publish_page_views,
)
from windrow.sources.quarantine import Quarantine
from windrow.sources.ranking_records import (
    RANKING_KEY,
    current_rankings,
    encode_rankings,
    report_line,
)
from windrow.sources.topics import Topic

# The only page view fields needed for ranking. The user name is dropped right after decoding.
RANKED_FIELDS = ["industry", "page", "flags"]


def rank_topic(
    source: Topic,
    schemas: Mapping[int, str],
    sink: Topic,
    quarantine: Quarantine,
    windows: Windows = HOURLY,
    depth: int = DEFAULT_TOP_N,
) -> None:
    """Publish the rankings the streaming job would produce from the records now in ``source``."""
    decoded = decode_page_views(source.read(), schemas)
    with quarantine.screened(decoded, RANKED_FIELDS) as views:
        sink.publish(
            encode_rankings(format_rankings(count_on_time_views(views, windows), depth))
        )


def report_lines(records: DataFrame) -> DataFrame:
    """Return one report ``line`` for the latest version of each ranking in a topic."""
    return current_rankings(records).select(*RANKING_KEY, report_line().alias("line"))


def print_lines(lines: DataFrame) -> None:
    """Print every ``line``, fetching one partition at a time."""
    for row in lines.select("line").toLocalIterator():
        print(row["line"], flush=True)


def publish_rank_and_report(
    views: DataFrame, view_topic: Topic, ranking_topic: Topic, quarantine: Quarantine
) -> DataFrame:
    """Run the three stages in sequence. They communicate only through the two topics."""
    publish_page_views(views, view_topic, ordered=True)
    rank_topic(view_topic, DEFAULT_SCHEMAS, ranking_topic, quarantine)
    return report_lines(ranking_topic.read())
