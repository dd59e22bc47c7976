"""Queries on the document table and on folders of text files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.jobs import words
from windrow.plans.workspace import Workspace
from windrow.sources import text_files
from windrow.sources.records import read_json_snapshot
from windrow.sources.tables import read_table, split_by_hash, ensure_parallelism
from windrow.streaming.words import WORD_FREQUENCIES_SCHEMA, start_word_frequencies

COMMAS_AND_SEMICOLONS = "[,;]+"
TEXTS = "file_id bigint, n_bytes bigint, text string, n_chars bigint"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _unpack_and_read_texts(
    spark: SparkSession, data_dir: str, work: Workspace
) -> DataFrame:
    text_files.write_files(
        read_table(spark, data_dir, "text_files"), work.path("files")
    )
    return text_files.read_texts(spark, work.path("files"))


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document."""
    return words.with_word_counts(_read_documents(spark, data_dir)).select(
        "doc_id", "words"
    )


def count_words_custom(
    spark: SparkSession, data_dir: str, separator: str = COMMAS_AND_SEMICOLONS
) -> DataFrame:
    """Count tokens per document, splitting on ``separator`` (commas and semicolons by default)."""
    return words.with_word_counts(_read_documents(spark, data_dir), separator).select(
        "doc_id", "words"
    )


def count_unique_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive and case-insensitive distinct word counts for each document."""
    counts = words.with_word_counts(_read_documents(spark, data_dir))
    return counts.select("doc_id", "unique_words", "unique_words_nocase")


def vocabulary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, words and distinct words per source."""
    return words.vocabulary(_read_documents(spark, data_dir), "source")


def top_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per source."""
    return words.top_words(_read_documents(spark, data_dir), "source")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the stored files into a folder and load them into a table, one row per file."""
    work = Workspace(spark, "read_texts")
    texts = _unpack_and_read_texts(spark, data_dir, work)
    table = work.table("documents", TEXTS)
    table.append(texts.withColumn("n_chars", F.length("text").cast("long")))
    return table.read()


def file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the stored files into a folder and count total and distinct words per file."""
    texts = _unpack_and_read_texts(
        spark, data_dir, Workspace(spark, "file_word_counts")
    )
    counts = words.with_word_counts(texts)
    return counts.select("file_id", "words", "unique_words", "unique_words_nocase")


def word_frequencies_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Stream the stored files in batches and return the latest published counts per word."""
    work = Workspace(spark, "word_frequencies_stream")
    input_dir = work.path("inbox")
    sink = work.topic("word_frequencies")
    run_config = replace(work.run, until_caught_up=True)
    for file_batch in split_by_hash(
        read_table(spark, data_dir, "text_files"), ["file_id"], deliveries
    ):
        text_files.write_files(file_batch, input_dir)
        start_word_frequencies(input_dir, sink, run_config).awaitTermination()
    return read_json_snapshot(sink.read(), WORD_FREQUENCIES_SCHEMA, ["word"])
