"""Aggregate counts by string key when nearly all keys are unique and shuffling one row per key is too expensive.

Counts are shuffled as arrays, one per hash bin. They are always partitioned ``FAN_OUT`` ways, so array length stays
stable and the number of shuffled rows grows linearly with the input. As long as a bin may hold more keys than one task
can aggregate, its arrays are merged and repartitioned, as in a radix sort. One shuffle handles two billion keys, and
each additional shuffle multiplies that by a thousand. A key's bin depends only on the key, so the number of shuffles
does not affect the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gatewright.llm.arrays import list_array, mix64, run_offsets
from gatewright.llm.texts import Texts, hash_texts
from gatewright.plans.sizes import get_shuffle_partitions

COUNTS = "key string, count long"
# ``strand`` identifies ``FAN_OUT`` consecutive tasks. Their combined output for one bin is about one task's input size.
BINNED_COUNTS = "bin long, strand long, keys array<string>, counts array<long>"
FAN_OUT = 1 << 10
KEYS_PER_BIN = 1 << 21
# Aggregate a bin's counts whenever this many are buffered.
WAITING_COUNTS = 1 << 19


def partition_counts(
    counts: pa.RecordBatch, hashes: np.ndarray, parent: int = 0
) -> pa.RecordBatch:
    """Hash-partition ``COUNTS`` into ``BINNED_COUNTS`` inside a task. A key must have the same hash in every call."""
    bin_ids = (hashes % np.uint64(FAN_OUT)).astype(np.min_scalar_type(FAN_OUT))
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order].astype(np.int64)
    counts = counts.take(order)
    offsets = run_offsets(bin_ids)
    return pa.record_batch(
        {
            "bin": parent * FAN_OUT + bin_ids[offsets[:-1]],
            "strand": np.full(
                len(offsets) - 1, TaskContext.get().partitionId() // FAN_OUT
            ),
            "keys": list_array(counts["key"], offsets),
            "counts": list_array(counts["count"], offsets),
        }
    )


def find_frequent_keys(binned: DataFrame, max_keys: int, min_count: int) -> DataFrame:
    """Sum binned counts of at most ``max_keys`` non-empty keys, and return the ``COUNTS`` that reach ``min_count``.

    A count's target partition depends only on its key and source task, not on the array that holds it. A retried task
    can therefore safely batch its arrays differently.
    """
    num_partitions = get_shuffle_partitions(binned)
    num_bins = FAN_OUT

    def repartition_and_sort(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.repartition(num_partitions, *partition_cols).sortWithinPartitions(
            "bin"
        )

    while num_bins * KEYS_PER_BIN < max_keys:
        binned = repartition_and_sort(binned, "bin", "strand").mapInArrow(
            partial(_repartition_counts, num_bins), BINNED_COUNTS
        )
        num_bins *= FAN_OUT
    return repartition_and_sort(binned, "bin").mapInArrow(
        partial(_filter_frequent_in_bins, min_count), COUNTS
    )


def _repartition_counts(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bin_id, chunks in _iter_bins(batches):
        for counts in map(_sum_counts_by_key, chunks):
            yield partition_counts(
                counts,
                mix64(hash_texts(Texts.of(counts["key"])) + np.uint64(seed)),
                bin_id,
            )


def _filter_frequent_in_bins(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in _iter_bins(batches):
        totals = _sum_counts_by_key(next(chunks))
        for chunk in chunks:
            totals = _sum_counts_by_key([totals, *chunk])
        yield totals.filter(pc.greater_equal(totals["count"], min_count))


def _iter_bins(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[list[pa.RecordBatch]]]]:
    """Yield each bin ID in the sorted batches with its ``COUNTS`` in chunks of about ``WAITING_COUNTS`` rows."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["bin"].to_numpy()))
    )
    for bin_id, bin_batches in groupby(runs, lambda run: run["bin"][0].as_py()):
        yield bin_id, _iter_count_chunks(bin_batches)


def _iter_count_chunks(
    bin_batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in bin_batches:
        chunk.append(
            pa.record_batch(
                {"key": batch["keys"].flatten(), "count": batch["counts"].flatten()}
            )
        )
        if sum(map(len, chunk)) >= WAITING_COUNTS:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _sum_counts_by_key(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    sums = (
        pa.Table.from_batches(parts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.record_batch(
        {
            "key": sums["key"].combine_chunks(),
            "count": sums["count_sum"].combine_chunks(),
        }
    )
