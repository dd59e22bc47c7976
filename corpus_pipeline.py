"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Handling of nulls, duplicate rows and empty texts is
documented on the operator that each stage calls.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.jaccard_join import drop_near_duplicates
from windrow.llm.mixing import apply_mix
from windrow.llm.pii import mask_personal_data, train_tagger
from windrow.llm.pii_examples import generate_training_examples
from windrow.llm.quality import drop_low_quality
from windrow.llm.queries import (
    PIECE_MODEL,
    piece_digests,
    train_default_quality_model,
    plan_default_mix,
    tokenizer_path,
)
from windrow.llm.sentence_pieces import encode_pieces
from windrow.session import build_session, scratch_dir
from windrow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_default_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the masked text."""
    masked_df = mask_personal_data(
        docs, train_tagger(generate_training_examples(spark))
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    return apply_mix(docs, plan_default_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    encoded_df = encode_pieces(docs, tokenizer_path(PIECE_MODEL), round_trip=True)
    return encoded_df.select("doc_id", *piece_digests(), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("mix", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    staging_dir = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
