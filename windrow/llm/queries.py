"""Corpus queries that run each operator with production settings on a table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.crf import Crf
from windrow.llm.embedding_duplicates import embedding_groups
from windrow.llm.jaccard_join import near_duplicate_groups
from windrow.llm.licences import scan_licences
from windrow.llm.mixing import cycling_weights, plan_mix
from windrow.llm.neighbours import nearest_neighbours
from windrow.llm.pii import find_personal_data, train_tagger
from windrow.llm.pii_examples import generate_training_examples
from windrow.llm.pii_patterns import PATTERNS
from windrow.llm.quality import score_quality, train_quality_model
from windrow.llm.sentence_pieces import encode_pieces
from windrow.llm.sharding import assign_shards
from windrow.llm.token_counts import count_tokens
from windrow.sources.tables import table_path, ensure_parallelism

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2
QUERY_EVERY, NEIGHBOURS = 20, 20
TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SHARDS = 8


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_default_quality_model(spark: SparkSession, data_dir: str) -> Crf:
    """Train the quality model on the labels that are not held out."""
    train_labels = _read(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(_read(spark, data_dir, "documents"), train_labels)


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 3, 1, 2 and a budget of 150% of all words."""
    return plan_mix(
        docs, cycling_weights(MIX_WEIGHTS), scale=MIX_SCALE, max_copies=MIX_MAX_COPIES
    )


def piece_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of ``ids`` and ``decoded``, for comparing runs."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all the licences it mentions."""
    licence_names = F.array_join(F.array_sort(F.array_distinct("matches.licence")), ",")
    scanned = scan_licences(_read(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licence", "dice", licence_names.alias("licences"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    plan = plan_default_mix(_read(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and duplicate group at cosine similarity >= 0.95."""
    return embedding_groups(_read(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, along with all its PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    tagger = train_tagger(generate_training_examples(spark))
    return find_personal_data(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_default_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = _read(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(queries, embeddings, NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    model_file = tokenizer_path(PIECE_MODEL)
    return encode_pieces(docs, model_file, round_trip=True).select(
        "doc_id", *piece_digests()
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )
