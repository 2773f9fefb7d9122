"""Read and write tables and files on shared storage, where they survive executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meterlake.session import get_shared_folder
from meterlake.warehouse.folders import ManagedFolder, glob_paths, to_qualified_uri

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A new folder below `spark.checkpoint.dir` that lasts as long as the application."""
    folder = ManagedFolder(spark, get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of an output folder. Raise if it is not empty; never clear it."""
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    return to_qualified_uri(spark, folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a checkpoint, the table is compressed, has a known size and supports column pruning.
    """
    return stored_in(create_scratch_folder(df.sparkSession, purpose), df)


def stored_in(folder: ManagedFolder, df: DataFrame) -> DataFrame:
    """Materialize `df` in `folder` and clean up the shuffle files that are no longer needed."""
    spark = df.sparkSession
    path = f"{folder.path}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a binary input stream for a file on shared storage."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_stream(fs_path, compression=None)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to `path` on success.

    A failed task leaves no partial file at `path`, and running a task twice is safe.
    """
    filesystem, fs_path = resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
