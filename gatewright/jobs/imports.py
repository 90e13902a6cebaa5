"""Jobs that validate, restore and import another installation's JSON export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.jobs import SNAPSHOT_TIME
from gatewright.operators import dump, integrity
from gatewright.plans.staging import materialize
from gatewright.schema import DUMP_LINES, LOGIN_LOG, USERS
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import publish_once, read_snapshot


def load_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export into seven typed tables without checking constraints. Unparseable lines go to ``quarantine``."""

    def build():
        lines = read_input(spark, data_dir, DUMP_LINES)
        parsed = materialize(dump.parse_lines(lines))
        quarantine = dump.quarantine(lines, parsed.filter(F.col("verdict") != "loaded"))
        return dump.split_into_tables(dump.loaded(parsed)), {
            "result": dump.build_load_report(parsed),
            "quarantine": quarantine,
        }

    return publish_once(spark, "load_dump", [data_dir], out_dir, build).report("result")


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported users whose email violates the schema's format constraint."""
    return integrity.bad_emails(
        dump.loaded(
            dump.parse_table_lines(read_input(spark, data_dir, DUMP_LINES), USERS)
        )
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null and length constraint violations in the export."""
    return integrity.bad_columns(_load_dump_lines(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary and unique keys in the export."""
    return integrity.repeated_keys(_load_dump_lines(spark, data_dir)).drop("key_value")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported rows that reference a user, role or permission missing from the export."""
    keys = materialize(
        _load_dump_lines(spark, data_dir).select(
            "line_id", "table_name", *integrity.JOIN_KEY_COLUMNS
        )
    )
    return integrity.missing_parents(keys).select(
        "line_id", "table_name", "column_name", "missing_id"
    )


def restore_valid_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the export as a snapshot that satisfies all schema constraints. Rejected lines go to ``quarantine``."""

    def build():
        lines = read_input(spark, data_dir, DUMP_LINES)
        classified = integrity.classify_restore_rows(dump.parse_lines(lines))
        reports = {
            "result": classified.select("line_id", "table_name", "verdict"),
            "quarantine": dump.quarantine(
                lines, classified.filter(~integrity.is_restored())
            ),
        }
        return integrity.build_restored_database(classified), reports

    return publish_once(
        spark, "restore_valid_snapshot", [data_dir], out_dir, build
    ).report("result")


def append_log_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Append the export's log rows to the stored log with new ids. Rejected lines go to ``quarantine``."""

    def build():
        db = read_snapshot(spark, data_dir)
        lines = read_input(spark, feed_dir or data_dir, DUMP_LINES)
        classified = materialize(dump.decide_log_lines(db, lines, now))
        valid_rows = dump.loaded(classified).drop("verdict")
        quarantine = dump.quarantine(
            lines, classified.filter(F.col("verdict") != "loaded")
        )
        return db.append(LOGIN_LOG, valid_rows), {
            "result": valid_rows,
            "quarantine": quarantine,
        }

    published = publish_once(
        spark,
        f"append_log_rows at {now}",
        [data_dir, feed_dir or data_dir],
        out_dir,
        build,
    )
    return published.report("result")


def merge_imported_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert the export's users into the users table by email, keeping the most recently modified record."""

    def build():
        db = read_snapshot(spark, data_dir)
        lines = read_input(spark, feed_dir or data_dir, DUMP_LINES)
        merged = materialize(dump.merge_users(db, lines))
        result = merged.select("email", "effect", "stored_id", *dump.MERGED_COLUMNS)
        return dump.apply_merge(db, merged), {"result": result}

    published = publish_once(
        spark, "merge_imported_users", [data_dir, feed_dir or data_dir], out_dir, build
    )
    return published.report("result")


def _load_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.loaded(dump.parse_lines(read_input(spark, data_dir, DUMP_LINES)))
