"""Running aggregates per key, without moving all of a key's rows into one partition."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize

BLOCK_COLUMN = "_block"
RANGE_BITS = 12


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the preceding rows, or 0 for the first row."""

    value: Column

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    def combine(self, previous: Column, current: Column) -> Column:
        return F.coalesce(previous, F.lit(0)) + F.coalesce(current, F.lit(0))


@dataclass(frozen=True)
class RunningLast:
    """The last non-null ``value`` in the preceding rows, or null if there is none."""

    value: Column

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def combine(self, previous: Column, current: Column) -> Column:
        return F.coalesce(current, previous)


@dataclass(frozen=True)
class RunningMax:
    """The maximum ``value`` in the preceding rows, or null if there is none."""

    value: Column

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window)

    def combine(self, previous: Column, current: Column) -> Column:
        return F.greatest(previous, current)


def with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    **aggs: RunningSum | RunningLast | RunningMax
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key, sorted by ``order_by``.

    ``keys`` may be empty for a global running aggregate. ``order_by`` must have no ties within a key.

    The input is range-partitioned into evenly sized blocks, so a hot key spans many tasks. Each block is
    aggregated independently and then combined with the carry-over from the key's preceding blocks. A block
    boundary splits at most one key, so fewer carry-over rows are broadcast than there are shuffle partitions.
    The per-block results are eagerly materialized in the shared directory.
    """
    columns = rows.columns
    if not keys:
        rows = rows.withColumn("_history", F.lit(0))
        keys = ["_history"]
    block_keys = [BLOCK_COLUMN, *keys]
    partial_aggs = {
        name: agg.over(agg.value, _preceding_rows_window(block_keys, order_by))
        for name, agg in aggs.items()
    }
    is_last = (
        F.lead(BLOCK_COLUMN)
        .over(Window.partitionBy(block_keys).orderBy(order_by))
        .isNull()
    )
    block_totals = F.struct(
        *[agg.combine(F.col(name), agg.value).alias(name) for name, agg in aggs.items()]
    )
    blocks = assign_range_blocks(rows, [*keys, *order_by], BLOCK_COLUMN).withColumns(
        {**partial_aggs, "_is_last": is_last}
    )
    blocks = materialize(
        blocks.withColumn("_ending", F.when(F.col("_is_last"), block_totals)).drop(
            "_is_last"
        )
    )

    preceding_blocks = _preceding_rows_window(keys, [BLOCK_COLUMN])
    carry = F.struct(
        *[
            agg.over(F.col("_ending")[name], preceding_blocks).alias(name)
            for name, agg in aggs.items()
        ]
    )
    carry_df = (
        blocks.filter(F.col("_ending").isNotNull())
        .select(
            F.struct(block_keys).alias("_piece"),
            F.when(F.count("*").over(preceding_blocks) > 0, carry).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    final_aggs = [
        agg.combine(F.col("_carry")[name], F.col(name)).alias(name)
        for name, agg in aggs.items()
    ]
    return blocks.join(
        F.broadcast(carry_df), F.struct(block_keys) == F.col("_piece"), "left"
    ).select(*columns, *final_aggs)


def assign_range_blocks(
    rows: DataFrame, order_by: list[str], column: str, num_blocks: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` into up to ``num_blocks`` evenly sized blocks and store the block id in ``column``.

    ``num_blocks`` defaults to the number of shuffle partitions. The boundaries are sampled and differ between
    evaluations, so materialize the result before reading it twice.
    """
    num_blocks = num_blocks or get_shuffle_partitions(rows)
    blocks = rows.repartitionByRange(num_blocks, *order_by).withColumn(
        column, F.spark_partition_id()
    )
    # Grouping by block would otherwise hash-partition the block ids and put several blocks in one task.
    return blocks.repartitionById(num_blocks, column)


def find_nth_smallest(rows: DataFrame, column: str, rank: int) -> int | None:
    """Return the value at zero-based ascending ``rank`` in an integer column, or None if out of range.

    Uses radix selection to avoid sorting the rows. Each pass builds a histogram of the leading bits, and the next
    reads only the bin containing the rank. A pass collects at most ``2**RANGE_BITS + 1`` counts.
    """
    low, high = -(2**63), 2**63 - 1
    while low < high:
        leading_bits = F.shiftright(
            column, max((high - low).bit_length() - RANGE_BITS, 0)
        )
        bins = rows.filter(F.col(column).between(low, high)).groupBy(leading_bits)
        for _, low, high, count in sorted(
            bins.agg(F.min(column), F.max(column), F.count("*")).collect()
        ):
            if rank < count:
                break
            rank -= count
        else:
            return None
    return low


def top_n_per_key(
    rows: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``position``.

    Up to the window group limit threshold, Spark applies the limit map-side, before the shuffle.
    Above it, a salted first pass does the same job.
    """

    def take_top_n(df: DataFrame, partition_by: list[Column | str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn("position", position).filter(F.col("position") <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows,
            [
                *keys,
                F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(rows))),
            ],
        )
    return take_top_n(rows, keys)


def _preceding_rows_window(partition_by: list[str], order_by: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
