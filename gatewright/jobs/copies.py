"""Jobs that compare snapshots and create and maintain replicas of them.

``later_dir`` is a second snapshot or a plain data directory. If omitted, the later tables are read from
``<table>_later.parquet`` alongside the stored tables.
"""

import secrets
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.operators import comparison, pseudonyms
from gatewright.operators.comparison import ACCESS_TABLES
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize, run_concurrently
from gatewright.schema import STORED_TABLES, Table
from gatewright.sources.snapshots import (
    latest_snapshot,
    publish_once,
    read_later_tables,
    read_snapshot,
)

_OTHER_TABLES = [table for table in STORED_TABLES if table not in ACCESS_TABLES]


def compare_snapshots(
    spark: SparkSession, data_dir: str, later_dir: str | None = None
) -> DataFrame:
    """List the permissions that each user gained or lost between two snapshots, with the roles that granted them."""
    return comparison.diff_permissions(
        read_snapshot(spark, data_dir), _later(spark, data_dir, later_dir)
    )


def snapshot_change_feed(
    spark: SparkSession,
    data_dir: str,
    later_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Diff two full exports into the row inserts, updates and deletes needed to sync a replica.

    The service has no change log, so this provides change data capture for users, permissions, role assignments and
    grants. The changes are applied to a replica and published atomically as its ``<table>_changes`` reports. Nothing
    is published unless the replica matches the later tables. The reports contain full rows, including password hashes.
    """

    def build_snapshot():
        base_db = read_snapshot(spark, data_dir, optional=_OTHER_TABLES)
        later_db = _later(spark, data_dir, later_dir)

        def materialize_changes(table: Table) -> DataFrame:
            return materialize(comparison.row_changes(table, base_db, later_db))

        changes = run_concurrently(
            spark,
            {table: partial(materialize_changes, table) for table in ACCESS_TABLES},
        )
        replica = _apply_changes(base_db, changes)
        run_concurrently(
            spark,
            {
                table: partial(comparison.require_same_rows, table, replica, later_db)
                for table in changes
            },
        )
        return replica, {
            _report_name(table): changes_df for table, changes_df in changes.items()
        }

    snapshot = publish_once(
        spark,
        "snapshot_change_feed",
        [data_dir, later_dir or data_dir],
        out_dir,
        build_snapshot,
    )
    return union_all(
        snapshot.report(_report_name(table)).select(
            F.lit(table.name).alias("table_name"),
            F.array(table.primary_key).alias("row_key"),
            "effect",
            "changed_columns",
        )
        for table in ACCESS_TABLES
    )


def apply_change_feed(
    spark: SparkSession, data_dir: str, changes_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the ``snapshot_change_feed`` output in ``changes_dir`` to a replica and return the row counts."""
    feed = latest_snapshot(spark, changes_dir)
    if not feed:
        raise FileNotFoundError(f"No changes are published in {changes_dir}.")

    def build_snapshot():
        changes = {table: feed.report(_report_name(table)) for table in ACCESS_TABLES}
        return (
            _apply_changes(
                read_snapshot(spark, data_dir, optional=_OTHER_TABLES), changes
            ),
            {},
        )

    snapshot = publish_once(
        spark, "apply_change_feed", [data_dir, changes_dir], out_dir, build_snapshot
    )
    return snapshot.merge_counts().drop("rows_before")


def pseudonymize_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: bytes | str | None = None,
    secret_file: str | None = None,
) -> DataFrame:
    """Copy the database for analysts and test systems, with personal data and credentials replaced by pseudonyms.

    Copies made with the same ``secret``, or the same bytes in ``secret_file``, can be joined to each other. If neither
    is given, a random secret is used and discarded. The result contains the replaced columns of every written row.
    """
    if secret is None:
        secret = (
            Path(secret_file).read_bytes() if secret_file else secrets.token_bytes()
        )
    pseudonymizer = pseudonyms.Pseudonymizer(spark, secret)

    def build_snapshot():
        return (
            pseudonyms.pseudonymize(read_snapshot(spark, data_dir), pseudonymizer),
            {},
        )

    snapshot = publish_once(
        spark,
        f"pseudonymize_snapshot under key {pseudonymizer.key_label}",
        [data_dir],
        out_dir,
        build_snapshot,
    )
    return pseudonyms.select_pii_values(snapshot.database)


def _later(spark: SparkSession, data_dir: str, later_dir: str | None) -> Database:
    return (
        read_snapshot(spark, later_dir)
        if later_dir
        else read_later_tables(spark, data_dir)
    )


def _apply_changes(db: Database, changes: dict[Table, DataFrame]) -> Database:
    for table, changes_df in changes.items():
        db = comparison.apply_row_changes(db, table, changes_df)
    return db


def _report_name(table: Table) -> str:
    return f"{table.name}_changes"
