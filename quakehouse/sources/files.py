"""Distributed listing, reading and writing of many small text files.

Spark's file sources ignore empty files and names that start with ``_``, so a snapshot truncated to
zero bytes would be dropped instead of reported. Spark's writers also cannot set file names.
These functions use Arrow file systems on the executors, for local, HDFS, S3, GCS and Azure paths.
Paths in the ``file_path`` column are relative to the folder.
"""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators.frames import create_local_df
from quakehouse.storage import Folder

_ENTRY_SCHEMA = "file_path STRING, is_folder BOOLEAN"
_FILES_PER_BATCH = 256

# Latency dominates I/O on small remote files, so each task processes several concurrently.
_MAX_CONCURRENT_REMOTE_FILES = 16


def list_files(
    spark: SparkSession, folder: str, include: Callable[[str], bool] = lambda name: True
) -> DataFrame:
    """Recursively list each ``file_path`` under the top-level entries that match ``include``.

    A missing folder yields no rows. Second-level folders are repartitioned so that listing a large
    top-level folder is distributed across tasks.
    """
    filesystem, root = arrow_location(spark, folder)
    map_files = _get_file_mapper(filesystem)
    top_level = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    included = [
        (entry.base_name, not entry.is_file)
        for entry in top_level
        if include(entry.base_name)
    ]

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(path: str) -> list[fs.FileInfo]:
            return filesystem.get_file_info(
                fs.FileSelector(f"{root}/{path}", recursive=recursive)
            )

        def list_folders(batches):
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                folders = batch["file_path"].filter(batch["is_folder"]).to_pylist()
                for start in range(0, len(folders), _FILES_PER_BATCH):
                    listings = map_files(
                        list_entries, folders[start : start + _FILES_PER_BATCH]
                    )
                    file_infos = [info for listing in listings for info in listing]
                    paths = [info.path[len(root) + 1 :] for info in file_infos]
                    is_folder = [not info.is_file for info in file_infos]
                    yield pa.record_batch([paths, is_folder], schema=batch.schema)

        return _repartition_entries(entries).mapInArrow(list_folders, _ENTRY_SCHEMA)

    second_level = expand_folders(
        create_local_df(spark, included, _ENTRY_SCHEMA), recursive=False
    )
    return (
        expand_folders(second_level, recursive=True)
        .where(~F.col("is_folder"))
        .select("file_path")
    )


def read_files(paths: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_path`` into ``file_text``; null if the file is missing or not UTF-8."""
    filesystem, root = arrow_location(paths.sparkSession, folder)
    map_files = _get_file_mapper(filesystem)

    def read_file(path: str) -> bytes | None:
        try:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = map_files(read_file, chunk["file_path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    contents = paths.mapInArrow(read_batches, f"{paths.schema.toDDL()}, content BINARY")
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return contents.select(*paths.columns, text.alias("file_text"))


def write_files(files: DataFrame, folder: str) -> int:
    """Write each ``file_text`` to its ``file_path`` and return the number of files written.

    Each file is written to a temporary path and then moved into place, so a failed task never
    leaves a partial file at the target path and retries are idempotent.
    """
    filesystem, root = arrow_location(files.sparkSession, folder)
    map_files = _get_file_mapper(filesystem)

    def write_file(row: dict) -> None:
        target_path = f"{root}/{row['file_path']}"
        temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(target_path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(row["file_text"].encode())
        filesystem.move(temp_path, target_path)

    def write_batches(batches):
        for batch in batches:
            map_files(write_file, batch.to_pylist())
            yield pa.record_batch({"written": [batch.num_rows]})

    counts = _repartition_entries(files.select("file_path", "file_text")).mapInArrow(
        write_batches, "written BIGINT"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition to a fixed count, as Spark would underestimate the work from the path sizes."""
    spark = entries.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return entries.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "file_path"
    )


def _get_file_mapper(filesystem: fs.FileSystem) -> Callable[[Callable, list], list]:
    """Return a map function that is sequential for local files and concurrent for remote ones."""

    def map_sequentially(function: Callable, items: list) -> list:
        return [function(item) for item in items]

    def map_concurrently(function: Callable, items: list) -> list:
        with ThreadPoolExecutor(_MAX_CONCURRENT_REMOTE_FILES) as pool:
            return list(pool.map(function, items))

    return (
        map_sequentially
        if isinstance(filesystem, fs.LocalFileSystem)
        else map_concurrently
    )


def arrow_location(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location as Spark would and return its Arrow file system and path."""
    scheme, _, path = Folder(spark, folder).location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
