"""The final ranking stage: keep each top-N ranking in state and publish those that change."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.binary import encode_long, header
from windrow.functions.page_lists import render_top_pages
from windrow.jobs.articles import GROUP, collect_rankings
from windrow.session import cached_batch
from windrow.sources.ranking_records import COMMIT_HEADER, encode_rankings
from windrow.sources.topics import Topic
from windrow.streaming.runner import Run, Stage
from windrow.streaming.state import EXPIRES, update_state_by_key, released_by_markers

LISTS_SCHEMA = "commit_ms bigint, pages array<string>"


class MonotonicTopN(Stage):
    """Maintain top-N rankings from updated ``views`` totals, optionally per ``commit_ms``.

    As long as counts never decrease, a page can only enter a ranking when its own count changes.
    It is therefore enough to compare the stored ranking with the top N updated pages.
    """

    def __init__(
        self,
        config: Run,
        sink: Topic,
        depth: int,
        *,
        watermark: Callable[[DataFrame], DataFrame] = released_by_markers,
        by_commit: bool = False,
    ):
        def update_ranking(
            ranking: dict | None, commits: list[dict]
        ) -> tuple[dict, list[dict]]:
            ranking, changes = ranking or {}, []
            for commit in commits:
                counts = ranking | {
                    entry["page"]: entry["views"] for entry in commit["ranking"]
                }
                top_pages = sorted(counts, key=lambda page: (-counts[page], page))[
                    :depth
                ]
                if top_pages != list(ranking):
                    changes.append(
                        {"commit_ms": commit.get("commit_ms"), "pages": top_pages}
                    )
                ranking = {page: counts[page] for page in top_pages}
            return ranking, changes

        def track_rankings(candidates_df: DataFrame) -> DataFrame:
            keys = [EXPIRES, *GROUP]
            return update_state_by_key(
                watermark(candidates_df),
                keys,
                F.col("commits"),
                update_ranking,
                LISTS_SCHEMA,
            )

        self._depth = depth
        self._commit = ["commit_ms"] if by_commit else []
        super().__init__(
            config,
            "lists",
            track_rankings,
            partial(publish_lists, sink, by_commit=by_commit),
        )

    def __call__(self, updates_df: DataFrame, tag: str) -> None:
        candidates_df = collect_rankings(
            updates_df, self._depth, [EXPIRES, *GROUP, *self._commit]
        )
        commits = F.sort_array(
            F.collect_list(F.struct(*self._commit, "ranking"))
        ).alias("commits")
        super().__call__(candidates_df.groupBy(EXPIRES, *GROUP).agg(commits), tag)


def publish_lists(
    sink: Topic, lists: DataFrame, tag: str, by_commit: bool = False
) -> None:
    """Publish ranked ``pages``. If ``by_commit``, order by ``commit_ms`` and add it as a header."""
    rendered_df = lists.withColumn("top_pages", render_top_pages(F.col("pages")))
    if by_commit:
        headers = F.array(header(COMMIT_HEADER, encode_long("commit_ms"))).alias(
            "headers"
        )
        # Cache the records: ordering reads them twice, but state must be updated only once.
        with cached_batch(
            encode_rankings(rendered_df, "commit_ms", headers)
        ) as records:
            sink.publish(records, tag, order=["commit_ms"])
    else:
        sink.publish(encode_rankings(rendered_df), tag)
