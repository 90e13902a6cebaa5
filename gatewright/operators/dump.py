"""Parse an unvalidated JSON export from another installation and import its users and log rows."""

from collections.abc import Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import timestamp_literal
from gatewright.functions.outcomes import first_match, map_values
from gatewright.functions.strict_json import (
    is_json_non_null,
    json_field,
    parse_json_objects,
    typed_value,
)
from gatewright.operators.accounts import (
    EDITABLE_COLUMNS,
    truncate_names,
    overwrite_from_struct,
)
from gatewright.operators.integrity import violates_row_constraints, in_table
from gatewright.plans.joins import lookup
from gatewright.plans.staging import with_columns_evaluated_once
from gatewright.schema import LOGIN_LOG, STORED_TABLES, TIMESTAMP, USERS, Table

MERGED_COLUMNS = [*EDITABLE_COLUMNS, "date_modification"]
# Converting all columns in one step generates a method too large for the JVM to compile.
COLUMNS_PER_STEP = 8


def parse_lines(
    lines: DataFrame,
    tables: Sequence[Table] = STORED_TABLES,
    note_omissions: Sequence[str] = (),
) -> DataFrame:
    """Parse each line once into the typed columns of ``tables`` and record its parse status in ``verdict``.

    The status is ``unknown_table``, ``malformed``, ``bad_type`` or ``loaded``; constraints are not checked. Each
    line populates only its own table's columns. For each column in ``note_omissions``, an ``omits_<column>`` flag
    distinguishes a missing field from an explicit null.
    """
    column_types = {
        field.name: field.type for table in tables for field in table.fields
    }

    def extract_field(name: str) -> Column:
        return F.when(
            in_table(*[table for table in tables if name in table.columns]),
            json_field("line", name),
        )

    missing_flags = {
        f"omits_{name}": extract_field(name).isNull() for name in note_omissions
    }
    df = parse_json_objects(lines, "line").withColumns(
        {"mistyped": F.lit(False), **missing_flags}
    )
    for column_batch in batched(column_types, COLUMNS_PER_STEP):
        df = with_columns_evaluated_once(
            df, **{name: extract_field(name) for name in column_batch}
        )
        non_null_count = sum(
            is_json_non_null(F.col(name)).cast("int") for name in column_batch
        )
        df = with_columns_evaluated_once(
            df,
            given=non_null_count,
            **{
                name: typed_value(F.col(name), column_types[name])
                for name in column_batch
            },
        )
        parsed_count = sum(F.col(name).isNotNull().cast("int") for name in column_batch)
        df = df.withColumn(
            "mistyped", F.col("mistyped") | (F.col("given") > parsed_count)
        )
    verdict = first_match(
        (~in_table(*tables), "unknown_table"),
        (F.col("line").isNull(), "malformed"),
        (F.col("mistyped"), "bad_type"),
        otherwise="loaded",
    )
    return df.select(
        "line_id", "table_name", verdict.alias("verdict"), *column_types, *missing_flags
    )


def parse_table_lines(
    lines: DataFrame, table: Table, note_omissions: Sequence[str] = ()
) -> DataFrame:
    """Run ``parse_lines`` for a single table, filtering out other tables' lines before parsing."""
    return parse_lines(lines.filter(in_table(table)), [table], note_omissions)


def loaded(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("verdict") == "loaded")


def split_into_tables(rows: DataFrame) -> Database:
    """Split parsed lines into the seven tables without modifying their values."""
    tables = {
        table: rows.filter(in_table(table)).select(table.columns)
        for table in STORED_TABLES
    }
    return Database.of(rows.sparkSession, tables)


def quarantine(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the raw text of the ``rejected`` lines with their ``verdict``."""
    return lines.join(rejected.select("line_id", "verdict"), "line_id")


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Report each line's ``verdict`` and, if loaded, the values of its first column and first timestamp column."""
    first_key = {table.name: F.col(table.columns[0]) for table in STORED_TABLES}
    timestamp_columns = {
        table.name: [field.name for field in table.fields if field.type == TIMESTAMP]
        for table in STORED_TABLES
    }
    first_timestamp = {
        name: F.col(columns[0])
        for name, columns in timestamp_columns.items()
        if columns
    }
    is_loaded = F.col("verdict") == "loaded"
    return parsed.select(
        "line_id",
        "table_name",
        "verdict",
        F.when(is_loaded, map_values("table_name", first_key)).alias("first_key"),
        F.when(is_loaded, map_values("table_name", first_timestamp)).alias(
            "first_time"
        ),
    )


def decide_log_lines(db: Database, lines: DataFrame, now: datetime) -> DataFrame:
    """Validate the export's log lines and set their ``verdict``. Rows marked ``loaded`` are ready to append.

    Source ids are not valid locally, so loaded rows get new ids and non-null user ids are remapped to local
    users by email. Defaults apply only to missing fields, not to explicit nulls.
    """
    df = parse_table_lines(lines, LOGIN_LOG, note_omissions=["date_heure"])
    is_invalid = (F.col("verdict") == "loaded") & violates_row_constraints([LOGIN_LOG])
    df = df.withColumn(
        "verdict", F.when(is_invalid, "invalid").otherwise(F.col("verdict"))
    )
    df = df.withColumns(
        {
            f.name: F.substring(f.name, 1, f.max_length)
            for f in LOGIN_LOG.fields
            if f.max_length
        }
    )
    df = df.withColumn(
        "date_heure",
        F.coalesce(
            "date_heure", F.when(F.col("omits_date_heure"), timestamp_literal(now))
        ),
    )

    local_users = db.users.select(
        F.col("email").alias("email_tentative"), F.col("id").alias("owner_id")
    )
    df = lookup(df, local_users, "email_tentative", "line_id").withColumn(
        "utilisateur_id", F.when(F.col("utilisateur_id").isNotNull(), F.col("owner_id"))
    )
    df = db.with_new_ids(LOGIN_LOG, df, "line_id", F.col("verdict") == "loaded")
    return df.select("line_id", "verdict", *LOGIN_LOG.columns)


def merge_users(db: Database, lines: DataFrame) -> DataFrame:
    """Return the users table after an upsert by exact email, with each row's ``effect`` and ``stored_id``.

    The most recently modified record is kept, with null timestamps treated as oldest. Existing users retain their
    id, password hash and creation timestamp.
    """
    candidates = truncate_names(
        loaded(parse_table_lines(lines, USERS)).filter(
            ~violates_row_constraints([USERS])
        )
    )
    latest_record = F.max_by(
        F.struct(*USERS.columns[2:]), F.struct("date_modification", "line_id")
    )
    merged = db.users.join(
        candidates.groupBy("email").agg(latest_record.alias("imported")),
        "email",
        "full",
    )

    imported_time = F.col("imported.date_modification")
    stored_time = F.col("date_modification")
    is_newer = (imported_time > stored_time) | (
        imported_time.isNotNull() & stored_time.isNull()
    )
    effect = first_match(
        (F.col("id").isNull(), "inserted"), (is_newer, "updated"), otherwise="unchanged"
    )
    merged = merged.withColumns({"effect": effect, "stored_id": F.col("id")})

    is_inserted = F.col("effect") == "inserted"
    merged = overwrite_from_struct(
        merged, "imported", F.col("effect") != "unchanged", MERGED_COLUMNS
    )
    return overwrite_from_struct(
        merged, "imported", is_inserted, ["password_hash", "date_creation"]
    ).drop("imported")


def apply_merge(db: Database, merged: DataFrame) -> Database:
    """Overwrite the users table with the result of ``merge_users``, assigning new ids to inserted users."""
    is_inserted = F.col("effect") == "inserted"
    new_users = db.with_new_ids(USERS, merged.filter(is_inserted), "email")
    return db.overwrite(USERS, merged.filter(~is_inserted)).append(USERS, new_users)
