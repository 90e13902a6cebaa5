"""Remove lines that are duplicated across many documents, such as menus, notices and signatures.

Duplicate detection shuffles only 128-bit line hashes. They are range-partitioned by hash and document, so a very common
line is spread over many tasks, and also sorted by position. A single pass over the sorted data separates each hash's
first document from the rest. The result is one run-length encoded bitmap per document.

Applying the bitmaps requires a join, which shuffles the texts that have lines to drop. Other texts bypass the join,
except for the false positives of a size-limited Bloom filter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import lengths_to_offsets, run_starts, expand_spans
from gatewright.llm.frames import (
    run_and_materialize,
    select_id_and_text,
    bloom_semi_join,
    bloom_anti_join,
    text_for_python,
    unpack_row_struct,
)
from gatewright.llm.texts import split_batches
from gatewright.plans.joins import union_all
from gatewright.plans.staging import with_columns_evaluated_once, materialize

HASHED_LINES_SCHEMA = "doc_id long, text_hash long, n_lines int, lines array<struct<high long, low long, line int>>"
LINE_DECISIONS_SCHEMA = (
    "doc_id long, text_hash long, line int, high long, low long, documents long"
)


def compute_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Compute which lines to keep, returning ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    Texts are split on ``\\n``; a null or empty text counts as one empty line. The deduplication key is the line with
    ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code points and appears in at
    least ``min_documents`` documents, its lines are dropped from every document except the one with the largest id.

    ``keep_runs`` encodes the bitmap as the start and end of each run of kept lines: ``[0, 4, 6, 9]`` drops lines 4
    and 5 of nine. Rows that share a ``doc_id`` count as one document and get one bitmap per distinct text, identified
    by ``text_hash``. Rows without an id are excluded. Other columns are ignored.
    """

    def build_bitmaps() -> DataFrame:
        texts = select_id_and_text(documents, "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        hashed = materialize(
            texts.mapInArrow(partial(_hash_lines, min_length), HASHED_LINES_SCHEMA)
        )
        duplicates = _find_duplicate_lines(
            hashed.select("doc_id", "text_hash", F.inline("lines")), min_documents
        )
        return (
            hashed.drop("lines")
            .unionByName(duplicates, allowMissingColumns=True)
            .groupBy("doc_id", "text_hash")
            .agg(
                F.max("n_lines").alias("n_lines"),
                F.sort_array(F.collect_set("line")).alias("dropped"),
            )
            .select(
                "doc_id",
                "text_hash",
                F.col("n_lines").cast("long").alias("n_lines"),
                F.size("dropped").cast("long").alias("n_dropped"),
                _encode_keep_runs(F.col("dropped"), F.col("n_lines")).alias(
                    "keep_runs"
                ),
            )
        )

    return run_and_materialize(documents.sparkSession, build_bitmaps)


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    with_counts: bool = False,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines that ``bitmaps`` marks as dropped from ``text``, preserving all rows and columns by default.

    Texts with no dropped lines are unchanged, including nulls. ``drop_emptied`` filters out rows left with only
    whitespace after lines are removed. ``with_counts`` adds or replaces the ``n_lines`` and ``n_dropped`` columns.
    """
    join_keys = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_for_python(documents)).alias("text_hash"),
    ]
    rows = documents.select(F.struct("*").alias("row"), *join_keys)
    bitmaps_with_drops = bitmaps.filter(F.col("n_dropped") > 0)
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")

    joined = bloom_semi_join(rows, bitmaps_with_drops, "doc_id").join(
        bitmaps_with_drops, ["doc_id", "text_hash"], "left"
    )
    kept_text = F.array_join(
        _select_kept_lines(F.col("lines"), F.col("keep_runs")), "\n"
    )
    deduplicated = with_columns_evaluated_once(
        with_columns_evaluated_once(joined, lines=lines), kept=kept_text
    )
    if drop_emptied:
        deduplicated = deduplicated.filter(
            F.col("kept").isNull() | F.col("kept").rlike(r"(?U)\S")
        )

    columns = {"text": F.coalesce("kept", "row.text")}
    if with_counts:
        columns |= {
            "n_lines": F.coalesce("n_lines", F.size(lines)),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
        }
    return unpack_row_struct(
        union_all([deduplicated, bloom_anti_join(rows, bitmaps_with_drops, "doc_id")]),
        columns,
    )


def remove_duplicate_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    with_counts: bool = False,
) -> DataFrame:
    """Deduplicate lines across ``documents`` by applying the bitmaps from ``compute_keep_bitmaps``."""
    return apply_bitmaps(
        documents,
        compute_keep_bitmaps(documents, min_length, min_documents),
        with_counts,
    )


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        line_counts = lines.value_lengths().to_numpy()
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.take(eligible).cast(pa.binary()).to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        line_numbers = expand_spans(0, line_counts)[eligible].astype(np.int32)
        hashes = pa.StructArray.from_arrays(
            [high, low, line_numbers], ["high", "low", "line"]
        )
        hashes_by_text = pa.ListArray.from_arrays(
            np.searchsorted(eligible, lengths_to_offsets(line_counts)).astype(np.int32),
            hashes,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_lines": line_counts,
                "lines": hashes_by_text,
            }
        )


def _find_duplicate_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Find the lines to drop by scanning the sorted occurrences, then resolving the few at batch boundaries."""
    sort_keys = ["high", "low", F.desc("doc_id")]
    sorted_lines = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "line"
    )
    decisions = materialize(
        sorted_lines.mapInArrow(
            partial(_classify_hash_runs, min_documents), LINE_DECISIONS_SCHEMA
        )
    )
    unresolved = decisions.filter(F.col("high").isNotNull())
    canonical_docs = (
        unresolved.groupBy("high", "low")
        .agg(F.max("doc_id").alias("keeper"), F.sum("documents").alias("found_in"))
        .filter(F.col("found_in") >= min_documents)
    )
    boundary_duplicates = unresolved.join(canonical_docs, ["high", "low"]).filter(
        F.col("doc_id") != F.col("keeper")
    )
    columns = ["doc_id", "text_hash", "line"]
    return (
        decisions.filter(F.col("high").isNull())
        .select(columns)
        .union(boundary_duplicates.select(columns))
    )


def _classify_hash_runs(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate lines with a null hash, and unresolved lines with their hash.

    The first and last hash of a batch may continue in another batch or task. Their lines are unresolved unless already
    confirmed as duplicates, and the first line of each holds the hash's document count for this batch in ``documents``.
    A document whose identical lines span batches is counted only in the first batch; such lines never span tasks.
    """
    last_seen = None
    for batch in filter(len, batches):
        high, low, doc_id = (
            batch[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        is_new_hash = run_starts(high, low)
        is_new_doc = run_starts(high, low, doc_id)
        hash_run = np.cumsum(is_new_hash) - 1
        doc_run = np.cumsum(is_new_doc)
        doc_freq = np.bincount(hash_run[is_new_doc])[hash_run]
        is_duplicate = (doc_freq >= min_documents) & (
            doc_run != doc_run[is_new_hash][hash_run]
        )
        at_boundary = (hash_run == 0) | (hash_run == hash_run[-1:])
        doc_counts = doc_freq * is_new_hash
        doc_counts[0] -= (high[0], low[0], doc_id[0]) == last_seen
        last_seen = high[-1], low[-1], doc_id[-1]
        decisions = {name: batch[name] for name in ("doc_id", "text_hash", "line")}
        decisions |= {
            "high": pa.array(high, mask=is_duplicate),
            "low": pa.array(low, mask=is_duplicate),
        }
        yield pa.record_batch(decisions | {"documents": doc_counts}).filter(
            is_duplicate | at_boundary
        )


def _encode_keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Convert sorted dropped line numbers to runs of kept lines. The first and last run may be empty."""

    def get_run_boundaries(line: Column, index: Column) -> Column:
        run_end = F.when(~F.get(dropped, index - 1).eqNullSafe(line - 1), line)
        next_run_start = F.when(
            ~F.get(dropped, index + 1).eqNullSafe(line + 1), line + 1
        )
        return F.array_compact(F.array(run_end, next_run_start))

    return F.concat(
        F.array(F.lit(0)),
        F.flatten(F.transform(dropped, get_run_boundaries)),
        F.array(n_lines),
    )


def _select_kept_lines(lines: Column, runs: Column) -> Column:
    def slice_run(index: Column) -> Column:
        start = F.get(runs, index)
        end = F.get(runs, index + 1)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(runs) - 2, F.lit(2)), slice_run)
    )
