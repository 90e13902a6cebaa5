"""Skew-tolerant lookup joins and aggregations."""

import math
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.plans.sizes import (
    fits_broadcast,
    has_small_input,
    get_shuffle_partitions,
    estimate_task_count,
)

# Hot key detection samples one in PROBE_STRIDE rows. A key gets one salt per ROWS_PER_SALT rows.
PROBE_STRIDE = 128
ROWS_PER_SALT = 2048
# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. The result always matches a plain join, and the strategy
    depends on the input sizes:

    - Small ``rows``: their join keys prefilter the table during the scan, which avoids shuffling a huge table.
    - Small ``table``: it is broadcast.
    - Otherwise the hot keys of ``rows``, including null, are salted by the column ``spread_by``, which must
      vary within a key. Only the table's rows for those keys are replicated, and each side is shuffled once.
    """
    keys = [on] if isinstance(on, str) else on
    if has_small_input(rows):
        return rows.join(narrowed_to(table, rows, keys), keys, how)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return _salted_join(rows, table, keys, spread_by, how)


def lookup_catalog(
    rows: DataFrame,
    catalog: DataFrame,
    on: str | list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup`` against roles, permissions or grants, which do not grow with the number of users.

    These tables are joined to each other on their keys, so the result has no more rows than its sources.
    Source file size is therefore enough to decide whether to broadcast.
    """
    if has_small_input(catalog):
        return rows.join(F.broadcast(catalog), on, how)
    return lookup(rows, catalog, on, spread_by, how)


def anti_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Run a left_anti ``lookup``, scaling the partition count with the size of ``rows``."""
    if has_small_input(rows) or fits_broadcast(table):
        return lookup(rows, table, keys, spread_by, "left_anti")
    # Use a left join and filter: the optimizer would push an anti join below the repartition that sets the task count.
    joined = _salted_join(
        rows,
        table.withColumn("_found", F.lit(True)),
        keys,
        spread_by,
        "left",
        estimate_task_count(rows),
    )
    return joined.filter(F.col("_found").isNull()).drop("_found")


def aggregate_high_cardinality(
    rows: DataFrame, keys: list[str], spread_by: str, *agg_exprs: Column
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(*agg_exprs)`` for high-cardinality keys, bounding the keys per task.

    Map-side aggregation of such keys fills task memory without reducing the data, so they are shuffled first. Only
    hot keys are pre-aggregated. They are detected by sampling on ``spread_by``, which must vary within a key.
    """
    if has_small_input(rows):
        return rows.groupBy(keys).agg(*agg_exprs)
    key_hash = F.xxhash64(*keys)
    hot_keys = _detect_hot_keys(rows, key_hash, spread_by)
    cold_df, hot_dfs = rows, []
    if hot_keys.num_rows:
        hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
        is_hot = key_hash == F.col("_hot_key")
        cold_df, hot_dfs = rows.join(hot_keys_df, is_hot, "left_anti"), [
            rows.join(hot_keys_df, is_hot, "left_semi")
        ]
    return union_all(
        df.groupBy(keys).agg(*agg_exprs)
        for df in [cold_df.repartition(estimate_task_count(rows), *keys), *hot_dfs]
    )


def narrowed_to(
    table: DataFrame, rows: DataFrame, keys: list[str], at_most: DataFrame | None = None
) -> DataFrame:
    """Prefilter a large ``table`` to the ``keys`` of ``rows`` if they can be broadcast; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer or anti join, and would shuffle the whole table instead.
    If given, ``at_most`` is a DataFrame whose size is an upper bound for the keys and is checked in their place.
    """
    keys_df = rows.select(keys)
    if has_small_input(table) or not fits_broadcast(
        keys_df if at_most is None else at_most
    ):
        return table
    return table.join(F.broadcast(keys_df), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join with hot keys salted. Salts are hashed from the data, so partitioning is deterministic across retries."""

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_partitions:
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, on, how)

    common_key_schema = rows.select(keys).union(table.select(keys)).schema
    key_hash = F.xxhash64(
        *[F.col(key.name).cast(key.dataType) for key in common_key_schema]
    )
    hot_keys = _detect_hot_keys(rows, key_hash, spread_by)
    if not hot_keys.num_rows:
        return join(rows, table, keys)
    salt_counts = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(salt_counts, key_hash == F.col("_hot_key"), "left").drop(
            "_hot_key"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated_table = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join(
        salted_rows.drop("_salts"), replicated_table.drop("_salts"), [*keys, "_salt"]
    ).drop("_salt")


def _detect_hot_keys(rows: DataFrame, key_hash: Column, spread_by: str) -> pa.Table:
    """Return the hash and salt count of each hot key.

    Sampling only determines the salt counts; every row still takes part in the join. The result is collected eagerly
    so that nested lookups do not recompute it. The task count is scaled down by the sampling fraction.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    num_salts = F.least(
        F.ceil(F.col("count") * PROBE_STRIDE / ROWS_PER_SALT), F.lit(max_salts)
    )
    return (
        rows.filter(F.pmod(F.xxhash64(spread_by), F.lit(PROBE_STRIDE)) == 0)
        .groupBy(key_hash.alias("_hot_key"))
        .count()
        .coalesce(math.ceil(estimate_task_count(rows) / PROBE_STRIDE))
        .filter(num_salts > 1)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_salts.alias("_salts"))
        .toArrow()
    )
