"""Decode raw page views into an archive table, with support for writer schema evolution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from windrow.sources.page_view_records import (
    FIELDS,
    UNKNOWN_SCHEMA,
    decode_page_views,
    framed_schema_id,
    load_writer_schemas,
)
from windrow.sources.schemas import LONG, PAGE_VIEWS, TOPIC, columns
from windrow.sources.stored import AppendTable
from windrow.sources.topics import Topic
from windrow.streaming.runner import BatchStateStore, Job, Run, start_foreach_batch

# Page views plus their writer schema ID and whether they were replayed once it was registered.
ARCHIVED_VIEWS_SCHEMA = StructType(
    [*PAGE_VIEWS, *columns(schema_id=LONG, recovered=BooleanType())]
)


class WriterSchemas:
    """A job's writer schemas, from a static mapping or a table that may grow while it runs."""

    def __init__(
        self, spark: SparkSession, config: Run, schemas: Mapping[int, str] | AppendTable
    ):
        self._schemas = schemas
        self._notes = BatchStateStore(spark, config, "schemas")

    def for_batch(self, tag: str) -> dict[int, str]:
        """Return all schemas known as of this batch. A retried batch gets the same schemas."""
        current = self._schemas
        if isinstance(current, AppendTable):
            current = load_writer_schemas(current.read())
        return dict(
            self._notes.settle(tag, sorted((self._before(tag) | current).items()))
        )

    def new_in_batch(self, tag: str) -> list[int]:
        """Return the schema IDs added since the previous batch."""
        return sorted(self.for_batch(tag).keys() - self._before(tag).keys())

    def _before(self, tag: str) -> dict[int, str]:
        return dict(self._notes.before(tag) or ())


def start_page_view_archive(
    source: Topic,
    schemas: Mapping[int, str] | AppendTable,
    archive: AppendTable,
    config: Run,
    *,
    waiting: AppendTable | None = None,
) -> Job:
    """Append every decodable page view from ``source`` to ``archive``, exactly once.

    The archive may use any subset of the ``ARCHIVED_VIEWS_SCHEMA`` columns. Records with an unknown
    schema are treated as corrupt unless a ``waiting`` table is given. In that case they are buffered
    there, without blocking other records, and replayed as soon as their schema is registered.
    """
    registry = WriterSchemas(source.spark, config, schemas)
    quarantine = config.quarantine(source.spark)

    def archive_batch(batch_df: DataFrame, tag: str) -> None:
        known_schemas = registry.for_batch(tag)
        records = batch_df.withColumn("recovered", F.lit(False))
        if waiting is not None:
            schema_id = framed_schema_id()
            waiting.append(
                batch_df.where(schema_id.isNotNull() & ~schema_id.isin(*known_schemas)),
                tag,
            )
            if new_ids := registry.new_in_batch(tag):
                replay_df = (
                    waiting.read().where(schema_id.isin(new_ids)).select(TOPIC.names)
                )
                records = records.unionByName(
                    replay_df.withColumn("recovered", F.lit(True))
                )
        decoded_df = decode_page_views(records, known_schemas)
        if waiting is not None:
            decoded_df = decoded_df.where(F.col("status") != UNKNOWN_SCHEMA)
        fields = [*FIELDS.values(), "schema_id", "recovered"]
        with quarantine.screened(decoded_df, fields, tag) as valid_df:
            archive.append(valid_df, tag)

    feed = source.feed(config.state_dir)
    if waiting is not None and isinstance(schemas, AppendTable):
        feed = feed.also_woken_by(schemas.stream())
    return start_foreach_batch(
        feed, "page_view_archive", config, archive_batch, settings=(waiting is None,)
    )
