"""Data integrity checks that find every violation of the schema's constraints.

The checks take rows from multiple tables in the wide format returned by ``dump.parse_lines``: ``line_id``,
``table_name`` and the union of all tables' columns. This lets a single pass cover the whole schema.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.outcomes import first_match, map_values
from gatewright.functions.text import exceeds_max_length, is_email
from gatewright.plans.joins import (
    aggregate_high_cardinality,
    lookup,
    union_all,
    anti_join,
)
from gatewright.plans.staging import materialize
from gatewright.schema import STORED_TABLES, USERS, ForeignKey, OnDelete, Table
from gatewright.sources.inputs import create_literal_df

JOIN_KEY_COLUMNS = [
    "id",
    *sorted({key.column for table in STORED_TABLES for key in table.foreign_keys}),
]


def in_table(*tables: Table) -> Column:
    """Return whether a row belongs to one of ``tables``. False if ``table_name`` is null."""
    return F.col("table_name").isNotNull() & F.col("table_name").isin(
        [table.name for table in tables]
    )


def violates_row_constraints(tables: Sequence[Table] = STORED_TABLES) -> Column:
    """Return whether a row violates a row-level constraint: not-null, maximum length or email format."""
    has_violation = reduce(or_, _build_column_checks(tables).values())
    return has_violation | _has_invalid_email() if USERS in tables else has_violation


def bad_emails(rows: DataFrame) -> DataFrame:
    """Return the users whose email is non-null and has an invalid format."""
    return rows.filter(_has_invalid_email()).select("line_id", "id", "email")


def bad_columns(rows: DataFrame) -> DataFrame:
    """Return one row per missing required value (``not_null``) or value over its length limit (``too_long``)."""
    checks = _build_column_checks(STORED_TABLES)
    column_name, rule_name = (
        F.lit(list(labels))[F.col("number")] for labels in zip(*checks)
    )
    return (
        rows.select(
            "line_id",
            "table_name",
            F.posexplode(F.array(*checks.values())).alias("number", "broken"),
        )
        .filter("broken")
        .select(
            "line_id",
            "table_name",
            column_name.alias("column_name"),
            rule_name.alias("rule"),
        )
    )


def repeated_keys(rows: DataFrame) -> DataFrame:
    """Return one row per duplicated ``key_value`` of a unique key."""
    return aggregate_high_cardinality(
        _explode_unique_keys(rows),
        ["table_name", "key_columns", "key_value"],
        "line_id",
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("copies"),
    ).filter(F.col("copies") > 1)


def missing_parents(rows: DataFrame) -> DataFrame:
    """Return one row per non-null foreign key value (``missing_id``) that has no match in the parent table."""

    def build_fk_struct(key: ForeignKey) -> Column:
        return F.struct(
            F.lit(key.column).alias("column_name"),
            F.lit(key.parent.name).alias("parent"),
            F.lit(key.on_delete.value).alias("on_delete"),
            F.col(key.column).alias("missing_id"),
        )

    fks_by_table = {
        table.name: F.array(*map(build_fk_struct, table.foreign_keys))
        for table in STORED_TABLES
        if table.foreign_keys
    }
    parent_tables = {
        key.parent for table in STORED_TABLES for key in table.foreign_keys
    }
    parents = (
        rows.filter(in_table(*parent_tables))
        .select("table_name", "id")
        .toDF("parent", "missing_id")
    )
    children = rows.select(
        "line_id", "table_name", F.inline(map_values("table_name", fks_by_table))
    )
    children = children.filter(F.col("missing_id").isNotNull())
    return anti_join(children, parents.distinct(), ["parent", "missing_id"], "line_id")


def count_violations(db: Database) -> DataFrame:
    """Run all four checks on the stored tables and return the number of ``violations`` for each schema ``rule``."""
    rows = union_all(
        db.read(table).withColumns(
            {"table_name": F.lit(table.name), "line_id": F.xxhash64(*table.primary_key)}
        )
        for table in STORED_TABLES
    )
    # Duplicate rows share a hash, so they need unique ids for a heavily duplicated key to be detected as a hot key.
    indexed_rows = rows.withColumn("line_id", F.monotonically_increasing_id())
    zero_counts = [
        (table.name, rule, columns, 0)
        for table in STORED_TABLES
        for rule, columns in _list_constraints(table)
    ]
    check_results = [
        create_literal_df(
            db.spark, ["table_name", "rule", "columns", "violations"], zero_counts
        ),
        bad_columns(rows).select("table_name", "rule", "column_name", F.lit(1)),
        bad_emails(rows).select(
            F.lit(USERS.name), F.lit("email_format"), F.lit("email"), F.lit(1)
        ),
        repeated_keys(indexed_rows).select(
            "table_name", F.lit("unique"), "key_columns", F.col("copies") - 1
        ),
        missing_parents(rows).select(
            "table_name", F.lit("foreign_key"), "column_name", F.lit(1)
        ),
    ]
    by_rule = reduce(lambda acc, df: acc.union(df), check_results).groupBy(
        "table_name", "rule", "columns"
    )
    return by_rule.agg(F.sum("violations").alias("violations"))


def classify_restore_rows(parsed: DataFrame) -> DataFrame:
    """Assign each parsed line a verdict so that the ``kept`` and ``detached`` rows together satisfy all constraints.

    The other verdicts are ``unreadable``, ``invalid``, ``duplicate`` (of an earlier valid line) and ``orphan``.
    Keys are compared as they will be stored, with trailing spaces beyond the length limit truncated. No
    table is both parent and child, so a single pass finds all orphans.
    """
    row_error = first_match(
        (F.col("verdict") != "loaded", "unreadable"),
        (violates_row_constraints(), "invalid"),
    )
    truncated = {
        name: F.substring(name, F.lit(1), limit)
        for name, limit in _get_length_limits(STORED_TABLES).items()
    }
    lines = materialize(parsed.withColumns({"verdict": row_error, **truncated}))
    valid_lines = lines.filter(F.col("verdict").isNull())

    join_keys = ["table_name", "key_columns", "key_value"]
    duplicates = materialize(
        lookup(
            _explode_unique_keys(valid_lines),
            repeated_keys(valid_lines),
            join_keys,
            "line_id",
            "inner",
        )
        .filter(F.col("line_id") > F.col("first_line_id"))
        .select("line_id", F.lit("duplicate").alias("finding"))
        .distinct()
    )
    orphan_verdict = F.when(
        F.col("on_delete") == OnDelete.DETACH.value, "detached"
    ).otherwise("orphan")
    orphans = missing_parents(valid_lines.join(duplicates, "line_id", "left_anti"))
    violations = duplicates.union(orphans.select("line_id", orphan_verdict).distinct())
    classified = lines.join(materialize(violations), "line_id", "left")
    return classified.withColumn(
        "verdict", F.coalesce("verdict", "finding", F.lit("kept"))
    ).drop("finding")


def is_restored() -> Column:
    return F.col("verdict").isin("kept", "detached")


def build_restored_database(classified: DataFrame) -> Database:
    """Build the seven stored tables from the rows accepted by ``classify_restore_rows``."""
    user_id = F.when(F.col("verdict") != "detached", F.col("utilisateur_id"))
    rows = classified.filter(is_restored()).withColumn("utilisateur_id", user_id)
    db = Database(classified.sparkSession)
    for table in STORED_TABLES:
        db = db.append(table, rows.filter(in_table(table)))
    return db


def _has_invalid_email() -> Column:
    return in_table(USERS) & F.coalesce(~is_email("email"), F.lit(False))


def _build_column_checks(tables: Sequence[Table]) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to its violation predicate. Tables with the same rule share one predicate."""
    required = defaultdict(list)
    for table in tables:
        for field in table.fields:
            if field.required:
                required[field.name].append(table)
    null_checks = {
        (name, "not_null"): F.col(name).isNull() & in_table(*required_in)
        for name, required_in in required.items()
    }
    return null_checks | {
        (name, "too_long"): exceeds_max_length(name, limit)
        for name, limit in _get_length_limits(tables).items()
    }


def _get_length_limits(tables: Sequence[Table]) -> dict[str, Column]:
    """Map each length-limited column to an expression that looks up its limit by the row's table."""
    limits = defaultdict(dict)
    for table in tables:
        for field in table.fields:
            if field.max_length:
                limits[field.name][table.name] = field.max_length
    return {
        name: map_values("table_name", by_table) for name, by_table in limits.items()
    }


def _explode_unique_keys(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per unique key of its table. Keys containing a null never collide and are dropped."""

    def build_key_struct(key: tuple[str, ...]) -> Column:
        all_non_null = reduce(and_, [F.col(column).isNotNull() for column in key])
        value = F.when(
            all_non_null, F.array(*[F.col(column).cast("string") for column in key])
        )
        return F.struct(
            F.lit(",".join(key)).alias("key_columns"), value.alias("key_value")
        )

    keys_by_table = {
        table.name: F.array(*map(build_key_struct, table.unique_keys))
        for table in STORED_TABLES
    }
    key_values = rows.select(
        "line_id", "table_name", F.inline(map_values("table_name", keys_by_table))
    )
    return key_values.filter(F.col("key_value").isNotNull())


def _list_constraints(table: Table) -> list[tuple[str, str]]:
    return [
        *[("not_null", field.name) for field in table.fields if field.required],
        *[("too_long", field.name) for field in table.fields if field.max_length],
        *[("unique", ",".join(key)) for key in table.unique_keys],
        *[("foreign_key", key.column) for key in table.foreign_keys],
        *([("email_format", "email")] if table is USERS else []),
    ]
