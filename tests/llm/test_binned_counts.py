"""Tests for binned count aggregation, using a plain ``Counter`` as the reference."""

from collections import Counter
from contextlib import nullcontext

import pyarrow as pa
import pytest

from gatewright.llm import binned_counts
from gatewright.llm.binned_counts import (
    BINNED_COUNTS,
    FAN_OUT,
    partition_counts,
    find_frequent_keys,
)
from gatewright.llm.texts import Texts, hash_texts
from tests.support import losing_executors, get_physical_plan, rows


def make_skewed_counts(spark, num_rows: int, tasks: int):
    """Build binned counts of one, where a third share a hot key and every other key occurs only a few times."""

    def partition_batches(batches):
        return (
            partition_counts(batch, hash_texts(Texts.of(batch["key"])))
            for batch in batches
        )

    key_expr = f"if(id % 3 = 0, 'hot', 'clé ' || id % {num_rows // 4 + 1}) AS key"
    counts = spark.range(num_rows, numPartitions=tasks).selectExpr(
        key_expr, "1L AS count"
    )
    return counts.mapInArrow(partition_batches, BINNED_COUNTS)


@pytest.mark.parametrize(
    ("keys_per_bin", "shuffles", "losing"),
    [(1000, 1, False), (200, 2, False), (50, 3, True)],
)
def test_counts_are_independent_of_number_of_shuffles(
    spark, monkeypatch, keys_per_bin, shuffles, losing
):
    for name, value in {
        "FAN_OUT": 4,
        "KEYS_PER_BIN": keys_per_bin,
        "WAITING_COUNTS": 20,
    }.items():
        monkeypatch.setattr(binned_counts, name, value)
    expected = Counter(
        "hot" if n % 3 == 0 else f"clé {n % 3001}" for n in range(12_000)
    )
    with losing_executors(spark) if losing else nullcontext():
        actual = find_frequent_keys(
            make_skewed_counts(spark, 12_000, tasks=12), len(expected), min_count=3
        )
        assert get_physical_plan(actual).count("Exchange") == shuffles
        assert rows(actual) == Counter(
            (key, count) for key, count in expected.items() if count >= 3
        )


def test_shuffled_rows_scale_linearly_with_input(spark):
    for tasks in (2, 16):
        assert (
            0.9 * FAN_OUT
            < make_skewed_counts(spark, 10_000 * tasks, tasks).count() / tasks
            <= FAN_OUT
        )


def test_repartitioning_distributes_bin_keys_evenly(spark, monkeypatch):
    def repartition_batches(batches):
        return binned_counts._repartition_counts(4, batches)

    monkeypatch.setattr(binned_counts, "FAN_OUT", 4)
    binned = (
        make_skewed_counts(spark, 12_000, tasks=4)
        .sortWithinPartitions("bin")
        .mapInArrow(repartition_batches, BINNED_COUNTS)
    )
    assignments = {
        (bin_id, key) for bin_id, keys in rows(binned, "bin", "keys") for key in keys
    }
    bin_sizes = Counter(bin_id for bin_id, _ in assignments)
    assert (
        len(assignments) == 3002
        and sorted(bin_sizes) == list(range(16))
        and max(bin_sizes.values()) < 1.3 * 3002 / 16
    )


def test_bin_spanning_many_batches_is_aggregated_incrementally(monkeypatch):
    monkeypatch.setattr(binned_counts, "WAITING_COUNTS", 5)
    binned = [
        {"bin": n // 40, "keys": [f"hot {n // 40}", f"once {n}"], "counts": [2, 1]}
        for n in range(100)
    ]
    actual = pa.Table.from_batches(
        binned_counts._filter_frequent_in_bins(
            2, pa.Table.from_pylist(binned).to_batches(3)
        )
    )
    assert actual.to_pydict() == {
        "key": ["hot 0", "hot 1", "hot 2"],
        "count": [80, 80, 40],
    }
