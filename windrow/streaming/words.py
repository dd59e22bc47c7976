"""Streaming word frequencies over text files arriving in a directory."""

from pyspark.sql import DataFrame

from windrow.jobs.words import word_frequencies
from windrow.sources.records import encode_json_changes
from windrow.sources.text_files import stream_texts
from windrow.sources.topics import Topic
from windrow.streaming.runner import Job, Run, to_changelog

WORD_FREQUENCIES_SCHEMA = "word string, occurrences bigint, files bigint"


def start_word_frequencies(input_dir: str, sink: Topic, run: Run) -> Job:
    """Publish each word's counts as JSON when they change. Non-UTF-8 files are skipped."""

    def publish(updates: DataFrame, tag: str) -> None:
        sink.publish(encode_json_changes(updates, ["word"]), tag)

    counts = word_frequencies(stream_texts(sink.spark, input_dir))
    return to_changelog(counts, "word_frequencies", run, publish)
