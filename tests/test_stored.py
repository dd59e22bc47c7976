"""Test table storage, input validation and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df
from windrow.session import CHECKPOINT_DIR, scratch_dir, shared_dir
from windrow.sources.folders import Folder
from windrow.sources.schemas import TICKS, log_schema
from windrow.sources.stored import AppendTable, ResultTable
from windrow.sources.tables import SchemaMismatchError, conform_to_schema, split_by_hash

SCHEMA = "k bigint, v bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return lambda: ResultTable(spark, str(tmp_path), SCHEMA, "tens", F.expr("k DIV 10"))


def test_append_is_idempotent_per_tag(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().collect() == []
    for pair, tag in (((1, 1), "a"), ((2, 2), "a"), ((3, 3), None), ((3, 3), None)):
        table.append(rows(pair), tag)
    assert_rows(table.read(), [(1, 1), (3, 3), (3, 3)])
    assert spark.read.parquet(table.folder.path).count() == 3


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(100).selectExpr(
        "id AS k", "if(id < 99, id, raise_error('stop')) AS v"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, "a")
    assert table.read().collect() == []
    table.append(failing_df.where("k = 1"), "a")
    assert_rows(table.read(), [(1, 1)])


def test_append_lists_directory_only_once(spark, rows, tmp_path, monkeypatch):
    table, other_writer = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    table.append(rows((1, 1)), "a")
    other_writer.append(rows((2, 2)), "b")
    monkeypatch.delattr(Folder, "names_descending")
    assert (
        table.append(rows((3, 3)), "c")
        == table.append(rows(), "c")
        == "commit=000000000003"
    )


def read_raw_parquet(table):
    return table.spark.read.parquet(table.folder.path).select("k", "v")


def test_plain_parquet_reader_sees_inserts_updates_and_deletes(keyed, rows):
    keyed().upsert(rows((1, 1), (2, 2), (3, 3), (10, 1)), ["k"])
    keyed().upsert(
        rows((1, 0), (2, None), (10, None), (24, 4)), ["k"], F.col("v").isNull()
    )
    assert_rows(read_raw_parquet(keyed()), [(1, 0), (3, 3), (24, 4)])
    keyed().overwrite(rows((2, 5)))
    assert_rows(read_raw_parquet(keyed()), [(2, 5)])
    keyed().overwrite(rows())
    assert keyed().read().collect() == []


def test_upsert_rewrites_only_affected_partitions_and_deletes_only_own_files(
    keyed, rows, tmp_path
):
    keyed().overwrite(rows((1, 1), (10, 1)).coalesce(1))
    (replaced_file,), (untouched_file,) = (
        tmp_path.glob(f"tens={partition}/*.parquet") for partition in (0, 1)
    )
    table = keyed()
    for value in (2, 3):
        table.upsert(rows((1, value)), ["k"])
    assert untouched_file.exists()
    assert [path.name for path in tmp_path.glob("_*/**/*.parquet")] == [
        replaced_file.name
    ]


@pytest.mark.parametrize("moves_before_the_stop", [0, 2])
def test_interrupted_partition_swap_loses_no_rows(
    keyed, rows, monkeypatch, moves_before_the_stop
):
    allowed_moves = iter(range(moves_before_the_stop))
    original_move_in = Folder.move_in

    def move_or_raise(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move_in(*args)

    keyed().overwrite(rows((1, 1), (2, 2), (10, 1), (11, 2)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_in", move_or_raise)
        keyed().upsert(rows((1, 7), (10, 7)), ["k"])
    keyed().upsert(rows((1, 7), (10, 7)), ["k"])
    assert_rows(read_raw_parquet(keyed()), [(1, 7), (2, 2), (10, 7), (11, 2)])


def test_schema_error_reports_all_mismatches(spark):
    ticks_df = create_df(
        spark, [], "msg_offset bigint, partition_no bigint, ts string, symbol string"
    )
    with pytest.raises(
        SchemaMismatchError, match="ts must be timestamp.*tick_value .* is missing"
    ):
        conform_to_schema(ticks_df, TICKS)


def test_conform_to_schema_casts_narrow_integers_and_timestamp_ntz(spark):
    select_list = "1 AS msg_offset, 2L AS partition_no, TIMESTAMP_NTZ '1970-01-01 00:00:01.000005' AS ts"
    log_df = conform_to_schema(
        spark.sql(f"SELECT 'extra', {select_list}"), log_schema()
    )
    assert log_df.schema.simpleString() == log_schema().simpleString()
    assert log_df.select("msg_offset", F.unix_micros("ts")).first() == (1, 1_000_005)


def test_split_by_hash_preserves_all_rows(spark):
    splits = [split.collect() for split in split_by_hash(spark.range(300), ["id"], 3)]
    assert min(map(len, splits)) > 70
    assert sorted(row.id for split in splits for row in split) == list(range(300))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (Path(scratch_dir(spark, "job")) for _ in range(2))
    assert first_dir != second_dir
    assert str(first_dir.parent) == spark.conf.get(CHECKPOINT_DIR)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
