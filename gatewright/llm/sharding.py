"""Range-partition documents into shards of nearly equal byte size, using sampled split keys.

A document's sort key is its group (the hash of its text), followed by its id. Keys are sampled in proportion to size,
and sample quantiles split the key space into many small ranges. Each range is then measured exactly, and oversized
ranges are resampled and split again: by group, or by id once only one group remains. Consecutive ranges form a shard.
Only split keys and range statistics are collected to the driver.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.arrays import lengths_to_offsets, run_starts
from gatewright.llm.frames import unpack_row_struct
from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize
from gatewright.sources.files import resolve_output_dir, scratch_scope

RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 64
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 8
SORT_KEY = ["group", "id"]
MIN_ID = -(2**63)
# Split modes for a key range.
NOT_AT_ALL, BETWEEN_GROUPS, BETWEEN_IDS = range(3)

Key = tuple[int, int]


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries and per-range statistics. Range ``i`` covers ``[splitters[i - 1], splitters[i])``."""

    splitters: list[Key]
    sizes: np.ndarray
    rows: np.ndarray
    lowest_groups: np.ndarray
    highest_groups: np.ndarray
    lowest_ids: np.ndarray
    highest_ids: np.ndarray

    def cuts(self, max_range_size: float, max_group_size: float) -> np.ndarray:
        """Return the split mode of each range. Ranges within the size limit or with a single key are not split."""
        split_by_group = (self.sizes > max_range_size) & (
            self.lowest_groups < self.highest_groups
        )
        split_by_id = (self.sizes > max_group_size) & (
            self.lowest_ids < self.highest_ids
        )
        return np.select(
            [split_by_group, split_by_id], [BETWEEN_GROUPS, BETWEEN_IDS], NOT_AT_ALL
        )


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's ``size``, ``shard`` (below ``num_shards``) and ``slot`` (consecutive from 0 within a shard).

    Size is the UTF-8 byte length of ``text`` (0 for null) plus 16. Ordering by shard and slot follows the sort key, so
    identical texts are always adjacent. They share a shard if they total at most 1/32 of the mean shard size, and may
    otherwise span consecutive shards. A shard deviates from the mean by at most that amount, or by the size of one
    document including its duplicate rows, whichever is larger.

    Shards and slots do not depend on input order. Duplicate rows and rows with a null id each get their own slot. Small
    inputs may leave some shards empty. Existing columns with these three names are replaced; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MIN_ID))
    metadata_cols = [
        size.alias("size"),
        F.xxhash64(text).alias("group"),
        doc_id.alias("id"),
    ]
    with scratch_scope(documents.sparkSession):
        records = materialize(documents.select(metadata_cols))
        total_size = records.agg(F.sum("size")).first()[0] or 1
        tasks_per_shard = math.ceil(get_shuffle_partitions(documents) / num_shards)
        ranges = _build_balanced_ranges(
            records, total_size / num_shards, tasks_per_shard
        )

    range_to_task = _assign_ranges_to_tasks(ranges.sizes, num_shards * tasks_per_shard)
    first_ranges = np.flatnonzero(run_starts(range_to_task))
    tasks = range_to_task[first_ranges]
    row_offsets = lengths_to_offsets(ranges.rows)[first_ranges]
    task_to_shard = tasks // tasks_per_shard
    slot_offsets = (
        row_offsets - row_offsets[np.searchsorted(task_to_shard, task_to_shard)]
    )

    task = F.col("task")
    rank = (
        F.row_number().over(Window.partitionBy("shard", "task").orderBy(SORT_KEY)) - 1
    )
    sharded_df = (
        documents.select(F.struct("*").alias("row"), *metadata_cols)
        .withColumn(
            "task",
            _find_range_index([ranges.splitters[i - 1] for i in first_ranges[1:]]),
        )
        .withColumn("shard", F.get(_array_literal(task_to_shard), task).cast("int"))
        .repartitionById(len(tasks), task)
        .withColumn("slot", F.get(_array_literal(slot_offsets), task) + rank)
    )
    return unpack_row_struct(
        sharded_df, {name: F.col(name) for name in ("size", "shard", "slot")}
    )


def write_shards(
    documents: DataFrame, num_shards: int, out_dir: str | None = None
) -> DataFrame:
    """Write ``assign_shards`` output as Parquet, partitioned by ``shard`` and ordered by ``slot``, and read it back."""
    spark = documents.sparkSession
    sharded_df = assign_shards(documents, num_shards)
    output_path = resolve_output_dir(spark, out_dir)
    sharded_df.write.partitionBy("shard").option("compression", "zstd").parquet(
        output_path
    )
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def _build_balanced_ranges(
    records: DataFrame, shard_size: float, tasks_per_shard: int
) -> KeyRanges:
    """Split ranges until none is oversized. More tasks produce smaller ranges but do not split more groups."""
    range_size = shard_size / max(RANGES_PER_SHARD, RANGES_PER_TASK * tasks_per_shard)
    ranges = _compute_range_stats(records, [])
    while (
        split_modes := ranges.cuts(2 * range_size, 2 * shard_size / RANGES_PER_SHARD)
    ).any():
        sampled = _sample_split_keys(
            records, ranges.splitters, split_modes, range_size / SAMPLES_PER_RANGE
        )
        weights = sampled["weight"].to_numpy()
        # A hot key gets its own range. A range that the sample missed is still split, just before its last key.
        quantiles = sampled.filter(
            run_starts(lengths_to_offsets(weights)[:-1] // range_size)
            | (weights > range_size)
        )
        last_keys = np.c_[
            ranges.highest_groups,
            np.where(split_modes == BETWEEN_IDS, ranges.highest_ids, MIN_ID),
        ]
        new_keys = [
            *zip(*quantiles.select(SORT_KEY).to_pydict().values()),
            *map(tuple, last_keys[split_modes != NOT_AT_ALL].tolist()),
        ]
        ranges = _compute_range_stats(records, sorted({*ranges.splitters, *new_keys}))
    return ranges


def _sample_split_keys(
    records: DataFrame, splitters: list[Key], split_modes: np.ndarray, stride: float
) -> pa.Table:
    """Return sorted candidate split keys, about one per ``stride`` bytes, weighted by the bytes each represents."""
    uniform_hash = F.pmod(
        F.xxhash64(*SORT_KEY, F.lit(len(splitters))), F.lit(1 << 40)
    ) / (1 << 40)
    return (
        records.filter(uniform_hash * stride < F.col("size"))
        .withColumn(
            "cut", F.get(_array_literal(split_modes), _find_range_index(splitters))
        )
        .filter(F.col("cut") != NOT_AT_ALL)
        .groupBy(
            "group",
            F.when(F.col("cut") == BETWEEN_IDS, F.col("id"))
            .otherwise(MIN_ID)
            .alias("id"),
        )
        .agg(
            F.ceil(
                F.sum(F.greatest(F.col("size").cast("double"), F.lit(stride)))
            ).alias("weight")
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in SORT_KEY])
    )


def _compute_range_stats(records: DataFrame, splitters: list[Key]) -> KeyRanges:
    stats = (
        records.groupBy(_find_range_index(splitters).alias("range"))
        .agg(
            F.sum("size"),
            F.count("*"),
            F.min("group"),
            F.max("group"),
            F.min("id"),
            F.max("id"),
        )
        .toArrow()
    )
    columns = np.zeros((stats.num_columns - 1, len(splitters) + 1), np.int64)
    columns[:, stats["range"].to_numpy()] = [
        column.to_numpy() for column in stats.columns[1:]
    ]
    return KeyRanges(splitters, *columns)


def _assign_ranges_to_tasks(sizes: np.ndarray, num_tasks: int) -> np.ndarray:
    """Divide the total bytes into ``num_tasks`` equal intervals and assign each range by its midpoint."""
    midpoints = np.cumsum(sizes) - sizes / 2
    return np.minimum(
        midpoints / max(sizes.sum(), 1) * num_tasks, num_tasks - 1
    ).astype(np.int64)


def _find_range_index(splitters: list[Key]) -> Column:
    """Count the sorted splitters that are less than or equal to a row's key, using binary search."""
    steps = 1 << np.arange(len(splitters).bit_length())[::-1]
    splitters_json = F.lit(
        json.dumps([dict(zip(SORT_KEY, splitter)) for splitter in splitters])
    )
    keys = F.from_json(splitters_json, "array<struct<group long, id long>>")

    def advance(index: Column, step: Column) -> Column:
        next_index = (index + step).cast("int")
        return F.when(
            F.get(keys, next_index - 1) <= F.struct(SORT_KEY), next_index
        ).otherwise(index)

    return F.aggregate(_array_literal(steps), F.lit(0), advance)


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single JSON string; ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<long>")
