"""Open a topic from a Kafka URI or directory path."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from windrow.sources.folder_topic import FolderTopic
from windrow.sources.kafka_topic import KafkaTopic
from windrow.sources.stored import BATCH_BYTES
from windrow.sources.topics import Topic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port/name`` or at a directory path.

    Both accept ``?partitions=N``. Kafka URIs also accept ``header_time=true`` and connector
    options; directory paths also accept ``maxBytesPerTrigger``.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    partitions = int(options.pop("partitions")) if "partitions" in options else None
    uri = urlsplit(address)
    if uri.scheme == "kafka":
        header_time = options.pop("header_time", "false") == "true"
        name = uri.path.strip("/")
        return KafkaTopic(spark, uri.netloc, name, partitions, header_time, options)
    batch_bytes = int(options.pop("maxBytesPerTrigger", BATCH_BYTES))
    if options:
        raise ValueError(f"a folder does not take the options {sorted(options)}")
    return FolderTopic(spark, address, partitions, batch_bytes)
