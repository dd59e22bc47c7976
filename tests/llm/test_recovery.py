"""Tests that results are unchanged after executors lose their shuffle output and cached data."""

from concurrent.futures import ThreadPoolExecutor

from tests.support import assert_rows
from windrow.llm import queries

SHUFFLE_QUERIES = [
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.shard_layout,
]


def drop_shuffles_and_caches(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def test_results_are_recomputed_from_shared_storage(spark, data_dir):
    with ThreadPoolExecutor(len(SHUFFLE_QUERIES)) as pool:
        result_dfs = list(
            pool.map(lambda query: query(spark.newSession(), data_dir), SHUFFLE_QUERIES)
        )
        expected = list(pool.map(lambda df: df.collect(), result_dfs))
    drop_shuffles_and_caches(spark)
    for df, rows in zip(result_dfs, expected):
        assert rows
        assert_rows(df, rows)
