"""Lossless exports of the stored tables as Parquet, CSV or JSON Lines, with readers to verify the round trip.

CSV strings use backslash escapes, as in a database text dump: ``\\\\`` for a backslash, ``\\n``, ``\\r`` and
``\\0`` for those characters, and a bare ``\\N`` for null. This keeps strings distinct from null and every row
on one line.

All files are compressed. Gzip is not splittable, so the number of rows per CSV or JSON file is capped.
Uncompressed exports can also be read.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.plans.staging import run_concurrently, materialize_shuffle
from gatewright.schema import LOGIN_LOG, STORED_TABLES, STRING, Table
from gatewright.sources.arrangement import StorageLayout

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIME_FORMAT,
        "mode": "FAILFAST",
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": _TIME_FORMAT,
        "mode": "FAILFAST",
    },
}
ROWS_PER_TEXT_FILE = 250_000


def write_exports(
    db: Database, path: str, formats: Iterable[str] = tuple(FORMAT_OPTIONS)
) -> None:
    """Write each stored table to a new directory at ``<path>/<format>/<table>``.

    The login log is partitioned by day, using a single shuffle that is reused for all formats.
    """
    log_by_day = materialize_shuffle(
        StorageLayout().distribute(db.log, LOGIN_LOG.layout, grouped=False)
    )

    def write_table(file_format: str, table: Table) -> None:
        rows = log_by_day if table is LOGIN_LOG else db.read(table)
        writer = (
            _transform_string_columns(table, rows, _escape)
            if file_format == "csv"
            else rows
        ).write
        if table is LOGIN_LOG:
            writer = writer.partitionBy(table.layout.label)
        writer.format(file_format).options(**_write_options(file_format)).save(
            f"{path}/{file_format}/{table.name}"
        )

    largest_first = reversed(STORED_TABLES)
    run_concurrently(
        db.spark,
        {
            (f, t.name): partial(write_table, f, t)
            for t in largest_first
            for f in formats
        },
    )


def read_export(spark: SparkSession, path: str, file_format: str) -> Database:
    """Read one format of an export using the declared schemas. A malformed row fails the read."""

    def read_table(table: Table) -> DataFrame:
        reader = (
            spark.read.schema(table.schema)
            .format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
        )
        rows = reader.option("recursiveFileLookup", True).load(
            f"{path}/{file_format}/{table.name}"
        )
        return (
            _transform_string_columns(table, rows, _unescape)
            if file_format == "csv"
            else rows
        )

    return Database.of(spark, {table: read_table(table) for table in STORED_TABLES})


def _write_options(file_format: str) -> dict[str, object]:
    if file_format == "parquet":
        return FORMAT_OPTIONS[file_format] | {"compression": "zstd"}
    return FORMAT_OPTIONS[file_format] | {
        "compression": "gzip",
        "maxRecordsPerFile": ROWS_PER_TEXT_FILE,
    }


def _transform_string_columns(
    table: Table, rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {f.name: transform(F.col(f.name)) for f in table.fields if f.type == STRING}
    )


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": r"\\", **_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    """Reverse ``_escape``. Escaped backslashes become a placeholder first, so they cannot start another escape."""
    unescaped = F.replace(text, F.lit(r"\\"), F.lit(r"\b"))
    for char, escaped in {**_ESCAPES, "\\": r"\b"}.items():
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(char))
    return unescaped
