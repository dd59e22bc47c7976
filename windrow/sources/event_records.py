"""Wire format for timed events: ``bucket,second,info`` text, keyed by second of the minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.binary import decode_text, encode_text
from windrow.functions.time import SECOND, second_of_minute, time_bucket
from windrow.sources.quarantine import NULL_VALUE, OK
from windrow.sources.records import write_keyed
from windrow.sources.stored import AppendTable
from windrow.sources.topics import Topic

BUCKET = 10 * SECOND
# Two integers guaranteed to fit in 64 bits, each followed by a comma.
PAYLOAD_PREFIX_PATTERN = r"\A-?[0-9]{1,18},-?[0-9]{1,18},"


def with_event_payload(events: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``. The value is null if ``ts`` or ``info`` is null."""
    second = second_of_minute().cast("string")
    comma = F.lit(",")
    value = F.concat(time_bucket(BUCKET).cast("string"), comma, second, comma, "info")
    return events.withColumns({"key_text": second, "value_text": value})


def publish_timed_events(
    events: DataFrame,
    topic: Topic,
    incomplete_table: AppendTable,
    *,
    ordered: bool = False
) -> None:
    """Publish events, in ``event_id`` order if ``ordered`` is set.

    Events with a null ``ts`` or ``info`` are appended to ``incomplete_table`` instead.
    """
    is_complete = F.col("ts").isNotNull() & F.col("info").isNotNull()
    incomplete_table.append(events.where(~is_complete))
    payloads = with_event_payload(events.where(is_complete))
    key = encode_text("key_text")
    value = encode_text("value_text")
    write_keyed(payloads, topic, key, value, ["event_id"], ordered=ordered)


def decode_timed_events(records: DataFrame) -> DataFrame:
    """Add ``bucket_ms``, ``second_id``, ``info`` and ``status`` to batch or streaming records.

    The status is ``malformed`` if the value cannot be parsed, and ``mismatch`` if its numeric
    fields or the key are inconsistent with the record's timestamp.
    """
    text = decode_text("msg_value")
    fields = F.col("fields")
    second = second_of_minute()
    parsed_columns = {
        "bucket_ms": fields[0].cast("long"),
        "second_id": fields[1].cast("long"),
        "info": fields[2],
    }
    matches_timestamp = (
        (F.col("bucket_ms") == time_bucket(BUCKET))
        & (F.col("second_id") == second)
        & (F.col("msg_key") == encode_text(second.cast("string")))
    )
    status = (
        F.when(F.col("msg_value").isNull(), NULL_VALUE)
        .when(fields.isNull(), "malformed")
        .when(matches_timestamp, OK)
        .otherwise("mismatch")
    )
    return (
        records.withColumn(
            "fields", F.when(text.rlike(PAYLOAD_PREFIX_PATTERN), F.split(text, ",", 3))
        )
        .withColumns(parsed_columns)
        .withColumn("status", status)
        .drop("fields")
    )
