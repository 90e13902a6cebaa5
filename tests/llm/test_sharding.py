"""Tests for size-balanced sharding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from gatewright.llm import jobs
from gatewright.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    table,
    with_clashing_columns,
)
from tests.support import collect_by_key, read_records, rows


def assert_gapless(shard_slots: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def assert_matches_reference_sharding(sharded_rows: list[tuple], n_shards: int) -> None:
    """Check (id, text, size, shard, slot) rows against a global sort by key, split into ranges of equal byte size."""

    def sort_key(row: tuple) -> tuple:
        text_hash = 42 if row[1] is None else xxhash.xxh64_intdigest(row[1], seed=42)
        return (text_hash + 2**63) % 2**64, row[0] is not None, row[0]

    sorted_rows = sorted(sharded_rows, key=lambda row: row[3:])
    assert [row[:2] for row in sorted_rows] == [
        row[:2] for row in sorted(sharded_rows, key=sort_key)
    ]
    sizes, shard_ids = (
        np.array([row[column] for row in sorted_rows]) for column in (2, 3)
    )
    target_size = sizes.sum() / n_shards
    midpoints = np.cumsum(sizes) - sizes / 2
    tolerance = max(target_size / 32, sizes.max())
    assert all((midpoints - tolerance / 2) // target_size <= shard_ids) and all(
        shard_ids <= (midpoints + tolerance / 2) // target_size
    )
    assert all(abs(np.bincount(shard_ids, sizes, n_shards) - target_size) <= tolerance)


def test_duplicate_texts_stay_adjacent_for_any_group_size(spark):
    duplicate_counts = {
        f"copied {count:03} times" + "." * 84: count for count in (2, 5, 46, 61, 150)
    }
    texts = [*[f"{n:0100}" for n in range(7736)], *Counter(duplicate_counts).elements()]
    random.Random(2).shuffle(texts)
    sharded_rows = list(rows(assign_shards(table(spark, enumerate(texts)), 40)))
    assert_matches_reference_sharding(sharded_rows, 40)
    shards_spanned = {
        count: len({row[3] for row in sharded_rows if row[1] == text})
        for text, count in duplicate_counts.items()
    }
    assert (
        shards_spanned[2] == shards_spanned[5] == 1
        and max(shards_spanned.values()) <= 2
    )


def test_shards_are_balanced_despite_hot_key(spark):
    rng = random.Random(1)
    distinct_texts = [
        f"{n} " + "é" * int(20 * rng.paretovariate(2)) for n in range(6000)
    ]
    texts = [
        *distinct_texts,
        *distinct_texts[:500],
        *["hot" * 40] * 3300,
        *EDGE_CASE_TEXTS,
    ]
    documents = [*enumerate(texts), (0, texts[0]), (None, "no id"), (None, None)]
    input_df = with_clashing_columns(table(spark, documents)).withColumn(
        "shard", F.lit("taken")
    )
    sharded_df = assign_shards(input_df, 7)
    sharded_rows = list(
        rows(sharded_df, "doc_id", "text", "size", "shard", "slot").elements()
    )

    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "shard",
        "size",
        "slot",
    ]
    assert Counter(row[:3] for row in sharded_rows) == Counter(
        (*row, len((row[1] or "").encode()) + 16) for row in documents
    )
    assert_gapless([row[3:] for row in sharded_rows])
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, size, shard, _ in sharded_rows:
        shard_sizes[shard] += size
        shards_by_text[text].add(shard)
    assert all(
        abs(shard_sizes[shard] * 7 / shard_sizes.total() - 1) <= 1 / 32
        for shard in range(7)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 40
    ]
    assert_matches_reference_sharding(sharded_rows, 7)
    assert rows(
        assign_shards(table(spark, documents[::-1]).repartition(5), 7)
    ) == Counter(sharded_rows)


def test_shard_written_by_multiple_tasks_preserves_slot_order(spark, tmp_path):
    write_shards(
        table(spark, [(n, f"text {n}") for n in range(3000)]), 1, str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [
        row["slot"] for path in files for row in read_records(path.parent, path.stem)
    ]
    assert len(files) > 1 and slots == list(range(3000))


def test_fewer_documents_than_shards_and_empty_input(spark):
    assignments = collect_by_key(
        assign_shards(table(spark, [(1, "a" * 3_000_000), (2, None)]), 40),
        "doc_id",
        "shard",
        "slot",
    )
    assert_gapless(list(assignments.values()))
    assert len(assignments) == 2 and not rows(write_shards(table(spark, []), 40))


def test_job_assigns_every_sample_document_to_a_shard(spark, samples):
    actual = collect_by_key(
        jobs.balanced_shards(spark, samples / "sf0.01"),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(samples / "sf0.01", "documents")
    }
    expected = {n: (len(text) + 16, zlib.crc32(text)) for n, text in texts.items()}
    assert {n: row[:2] for n, row in actual.items()} == expected
    assert_gapless([row[2:] for row in actual.values()])
    assert {row[2] for row in actual.values()} == set(range(40))
    assert_matches_reference_sharding(
        [
            (n, texts[n].decode(), size, *shard_slot)
            for n, (size, _, *shard_slot) in actual.items()
        ],
        40,
    )
