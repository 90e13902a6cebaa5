"""Read tables and feeds from Parquet or JSON Lines. Schemas are always explicit, never inferred."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewright.schema import Table
from gatewright.sources import files

INPUT_FORMATS = ("parquet", "json")
_FEED_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}


def input_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    """Return a table's path in a plain data directory. It may be a single file or a directory of files."""
    return f"{folder}/{table.name}.{file_format}"


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a feed from a plain data directory without deduplicating it."""
    file_format = _detect_format(spark, folder, table)
    reader = (
        spark.read.schema(table.schema).format(file_format).options(**_FEED_OPTIONS)
    )
    return reader.load(input_path(folder, table, file_format))


def stream_input(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table or feed as a streaming DataFrame that picks up new files as they arrive."""
    file_format = _detect_format(spark, folder, table)
    reader = (
        spark.readStream.schema(table.schema)
        .format(file_format)
        .options(**_FEED_OPTIONS)
    )
    # By default, Spark skips files that are more than a week older than the latest file seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only when the path is a glob pattern.
    escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", str(folder))
    return reader.load(f"{escaped_folder}/{{{table.name}.{file_format}}}")


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read all Parquet files under ``paths``, or return an empty DataFrame if there are no paths."""
    if not paths:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(columns).filter(F.lit(False))
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=list(columns))
    )


def _detect_format(spark: SparkSession, folder: str, table: Table) -> str:
    available_formats = (
        fmt
        for fmt in INPUT_FORMATS
        if files.exists(spark, input_path(folder, table, fmt))
    )
    return next(available_formats, "parquet")
