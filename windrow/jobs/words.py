"""Word statistics per document and per collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.text import (
    WHITE_SPACE,
    lower_case,
    unique_words,
    word_count,
    words,
)
from windrow.operators.ranking import top_n_per_group


def with_word_counts(documents: DataFrame, separator: str = WHITE_SPACE) -> DataFrame:
    """Add ``words``, ``unique_words`` and ``unique_words_nocase`` counts for each ``text``."""
    # Tokenize before lowercasing, since the separator may be case-sensitive.
    unique_lowercase = F.array_distinct(F.transform("unique_words", lower_case))
    return documents.withColumns(
        {
            "words": word_count("text", separator),
            "unique_words": unique_words("text", separator),
        }
    ).withColumns(
        {
            "unique_words": F.array_size("unique_words").cast("long"),
            "unique_words_nocase": F.array_size(unique_lowercase).cast("long"),
        }
    )


def vocabulary(documents: DataFrame, by: str) -> DataFrame:
    """Return exact counts of ``docs``, words and distinct words per collection."""
    # Append a null sentinel to each document to count documents and keep collections with no words.
    tokens = F.array_append(
        F.coalesce(words("text"), F.array()), F.lit(None).cast("string")
    )
    token_counts = (
        documents.select(by, F.explode(tokens).alias("word"))
        .groupBy(by, "word")
        .count()
    )
    lowercase_counts = token_counts.groupBy(by, lower_case("word").alias("word")).agg(
        F.sum("count").alias("count"), F.count("word").alias("spellings")
    )
    is_word = F.col("word").isNotNull()
    return lowercase_counts.groupBy(by).agg(
        F.sum(F.when(is_word, 0).otherwise(F.col("count"))).alias("docs"),
        F.sum(F.when(is_word, F.col("count")).otherwise(0)).alias("words"),
        F.sum("spellings").alias("unique_words"),
        F.count("word").alias("unique_words_nocase"),
    )


def top_words(documents: DataFrame, by: str, depth: int = 100) -> DataFrame:
    """Return the most frequent lowercased words per collection, with their ``rank``."""
    counts = (
        documents.select(by, F.explode(words(lower_case("text"))).alias("word"))
        .groupBy(by, "word")
        .agg(F.count("*").alias("occurrences"))
    )
    ranked = top_n_per_group(
        counts, [by], [F.desc("occurrences"), F.asc("word")], depth
    )
    return ranked.select(by, "rank", "word", "occurrences")


def word_frequencies(files: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each lowercased word and the ``files`` that contain it.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    # Append each file's distinct words to its tokens. Only those count towards ``files``.
    tokenized = files.select(words(lower_case("text")).alias("words"))
    tokens = tokenized.select(
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "place", "word"
        ),
    )
    is_original = F.col("place") < F.col("length")
    return tokens.groupBy("word").agg(
        F.count_if(is_original).alias("occurrences"),
        F.count_if(~is_original).alias("files"),
    )
