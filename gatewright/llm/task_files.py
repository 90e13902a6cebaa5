"""Binary file I/O for Spark tasks on shared storage: a mounted directory, HDFS, S3 or GCS."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from gatewright.sources.files import list_dir, resolve_output_dir


def prepare_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the full path of ``out_dir``, which must be empty, or of a new directory on shared storage."""
    output_path = resolve_output_dir(spark, out_dir)
    if list_dir(spark, output_path):
        raise FileExistsError(f"{output_path} is not empty.")
    return output_path


def partition_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def create_whole(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves at most a hidden temporary file, and a retry writes the same rows to the same path.
    """
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
