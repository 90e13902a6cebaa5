"""Cascading deletes that apply foreign key ON DELETE actions to child tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.sizes import fits_broadcast
from gatewright.schema import ForeignKey, OnDelete, Table, get_referencing_tables


def delete_rows(db: Database, table: Table, ids: DataFrame) -> Database:
    """Delete the given distinct ``ids`` from ``table`` and apply each referencing foreign key's ON DELETE action."""
    for child, key in get_referencing_tables(table):
        parents = ids.toDF(key.column).withColumn("parent_deleted", F.lit(True))
        on_delete = partial(
            _apply_on_delete,
            parents=parents,
            key=key,
            row_id=_get_row_id_column(child, key),
        )
        db = db.revise(
            child,
            _children(db, child, key, ids),
            on_delete,
            unshuffled=fits_broadcast(parents),
        )
    return db.overwrite(table, db.read(table).join(ids.toDF("id"), "id", "left_anti"))


def find_dependent_rows(db: Database, table: Table, ids: DataFrame) -> DataFrame:
    """Return the child rows that ``delete_rows`` would affect, with ``table_name``, ``row_id`` and ``effect``."""
    return union_all(
        _children(db, child, key, ids)
        .withColumn("table_name", F.lit(child.name))
        .withColumn("row_id", F.col(_get_row_id_column(child, key)))
        .withColumn("effect", F.lit(key.on_delete.value))
        for child, key in get_referencing_tables(table)
    )


def _children(db: Database, child: Table, key: ForeignKey, ids: DataFrame) -> DataFrame:
    return lookup(
        db.read(child),
        ids.toDF(key.column),
        key.column,
        _get_row_id_column(child, key),
        "left_semi",
    )


def _apply_on_delete(
    rows: DataFrame, parents: DataFrame, key: ForeignKey, row_id: str
) -> DataFrame:
    if key.on_delete is OnDelete.REMOVE:
        return lookup(rows, parents, key.column, row_id, "left_anti")
    rows = lookup(rows, parents, key.column, row_id)
    return rows.withColumn(
        key.column, F.when(F.col("parent_deleted").isNull(), F.col(key.column))
    )


def _get_row_id_column(child: Table, key: ForeignKey) -> str:
    """Return the primary key column that distinguishes child rows with the same parent."""
    return next(column for column in child.primary_key if column != key.column)
