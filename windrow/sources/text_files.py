"""Read and write folders of text files, with one whole file per row.

Spark has no whole-file writer and its readers skip empty files, so writing files and listing empty
ones use Arrow file systems inside tasks. Both use closures, so executors do not need this package.
"""

import uuid
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.text import file_text
from windrow.session import with_settings
from windrow.sources.folders import Folder
from windrow.sources.stored import BATCH_BYTES, BINARY_FILE
from windrow.sources.tables import create_small_table

FILES_PER_SUBFOLDER = 500
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each non-null ``file_bytes`` to ``<folder>/<subfolder>/<file_id>.txt``.

    The number of subfolders scales with the file count. Each file is written atomically, so it is
    safe to stream from the folder and to retry tasks.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        ensure_dir = cache(filesystem.create_dir)
        for batch in batches:
            for row in batch.to_pylist():
                parent_dir = f"{root}/{row['subfolder']}"
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                ensure_dir(parent_dir)
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(row["file_bytes"])
                filesystem.move(temp_path, f"{parent_dir}/{row['file_id']}.txt")
            yield batch.select(["file_id"])

    subfolder = F.pmod(
        F.xxhash64("file_id"), F.lit(files_df.count() // FILES_PER_SUBFOLDER + 1)
    )
    non_null_df = files_df.where(F.col("file_bytes").isNotNull())
    output_df = non_null_df.select(
        "file_id", "file_bytes", subfolder.alias("subfolder")
    )
    output_df.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as ``file_name``, ``file_id``, ``n_bytes`` and ``text``.

    ``file_id`` is null for non-numeric file names, and ``text`` is null for invalid UTF-8.
    """
    files_df = spark.read.load(
        folder, "binaryFile", BINARY_FILE, recursiveFileLookup=True
    )
    non_empty_df = files_df.select("path", "content").where(F.length("content") > 0)
    empty_files_df = _list_empty_files(spark, folder).withColumn("content", F.lit(b""))
    return _decode_text_files(non_empty_df.unionByName(empty_files_df))


def stream_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files under ``folder`` like ``read_texts``, but skip empty files."""
    # By default, the file source launches one listing task per file in each batch.
    session = with_settings(
        spark, {LISTING_TASKS: spark.sparkContext.defaultParallelism}
    )
    # The default maxFileAge would skip files moved in more than a week after they were written.
    reader = session.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return _decode_text_files(reader.load(folder, "binaryFile", BINARY_FILE))


def _decode_text_files(files_df: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1)
    return files_df.select(
        file_name.alias("file_name"),
        F.substring_index(file_name, ".", 1).try_cast("long").alias("file_id"),
        F.length("content").cast("long").alias("n_bytes"),
        file_text(F.col("content")).alias("text"),
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every non-hidden empty file.

    A single task lists the top level, then the subfolders are listed recursively in parallel.
    """
    uri = Folder(spark, folder).uri
    schema = "path string, is_folder boolean"

    def scan(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def list_entries(path: str) -> Iterator[dict]:
            for entry in filesystem.get_file_info(fs.FileSelector(path)):
                is_folder = entry.type == fs.FileType.Directory
                if entry.base_name.startswith((".", "_")):
                    continue
                if is_folder and recursive:
                    yield from list_entries(entry.path)
                elif is_folder or entry.size == 0:
                    yield {"path": entry.path, "is_folder": is_folder}

        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(list_entries(path or root)), batch.schema
                )

    top_level_df = create_small_table(spark, [("", True)], schema).mapInArrow(
        partial(scan, False), schema
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(partial(scan, True), schema).select("path")
