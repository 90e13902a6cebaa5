"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gatewright.session import get_shared_dir

logger = logging.getLogger(__name__)

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the fully qualified ``out_dir``, defaulting to a unique path under the shared directory."""
    folder = qualify_path(
        spark,
        out_dir or f"{get_shared_dir(spark)}/gatewright-output-{uuid.uuid4().hex}",
    )
    logger.info("Writing to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, deleted when its ``scratch_scope`` or the application exits."""
    return (
        f"{_scratch_scope_dir.get() or _create_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for intermediate tables and delete it when the context exits."""
    scratch_dir = _create_scratch_dir(spark)
    token = _scratch_scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope_dir.reset(token)
        fs, hadoop_path = _resolve(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so that it is independent of the working directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory, using metadata only."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_listing_digest(spark: SparkSession, paths: list[str]) -> str:
    """Return a digest of file metadata that changes when a file under ``paths`` is added, removed or rewritten."""
    if not paths:
        return "no files"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files with digest {digest}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    with appearing_whole(spark, path) as temp_path:
        fs, hadoop_path = _resolve(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path for an atomic file or directory write, then rename it to ``path``, which must not exist."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    yield temp_path
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job.")


def _create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory with a random name to avoid collisions."""
    fs, hadoop_path = _resolve(
        spark, f"{get_shared_dir(spark)}/gatewright-scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
