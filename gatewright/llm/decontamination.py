"""Find passages in training documents that are exact or near-duplicate copies of benchmark items.

1. Select each item's seeds: n-grams that occur in few items. Frequent n-grams are extended until rare (see ``seeds``).
2. Scan the corpus once for seed occurrences and join them to the items that contain the seed.
3. Expand each occurrence into a candidate passage: all surrounding words that a copy of the item could cover.
4. Align each candidate with its item using Smith-Waterman, so substitutions, insertions and deletions only lower the
   score. An upper bound based on common unigrams and bigrams first prunes candidates that cannot reach the threshold.

A copy that reaches the score threshold is found as long as one seed is intact, regardless of the rest of the corpus. An
occurrence joins to at most ``max_items`` items, so boilerplate does not cause a cross join of documents and items.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bound
from gatewright.llm.arrays import list_parts
from gatewright.llm.frames import (
    run_and_materialize,
    select_id_and_text,
    bloom_semi_join,
)
from gatewright.llm.seeds import (
    DOCUMENT_KEY,
    find_ngrams,
    build_item_ngrams,
    tokenize_lowercase,
)
from gatewright.llm.texts import split_batches
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize

# Maximum document words an alignment can span per item word: one match plus the edits that its score offsets.
STRETCH = 1 + math.ceil(MATCH / -max(MISMATCH, GAP))
PASSAGES_PER_BATCH = 1024
ALIGNED = "doc_id long, item long, item_words long, score long, start_word long, end_word long"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds that decide whether a passage matches a benchmark item.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It must reach ``min_share``
    of the item's maximum score. That threshold is capped at the score of ``enough_words`` matching words, and is at
    least the score of ``least_words`` matching words, or of the whole item if it is shorter.

    An n-gram of at least ``seed_words`` words is a seed if it occurs in at most ``max_items`` items. An item with no
    seeds falls back to its least frequent n-gram. A run of ``least_words`` words that occurs in more items is shared
    text, such as an instruction. Shared text adds to the score but is not a match on its own: the item's other words
    must add the score of ``min_share`` of them, capped at ``enough_words``. With ``max_items=None``, no text counts as
    shared and every n-gram is a seed. This finds every copy with ``seed_words`` consecutive words intact, but aligns
    every document-item pair that has such an n-gram in common.
    """

    seed_words: int = 3
    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    max_items: int | None = 8

    def needed_score(self, item_words: Column) -> Column:
        return MATCH * F.greatest(
            self.needed_words(item_words), F.least(item_words, F.lit(self.least_words))
        )

    def needed_words(self, words: Column) -> Column:
        return F.least(words * self.min_share, F.lit(self.enough_words))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return the best alignment for each matching (``doc_id``, ``item_id``) pair.

    Each row has the ``score``, the ``similarity`` (the score as a fraction of a complete, exact copy's), and
    ``start_word`` and ``end_word`` in the document. Ties go to the later match. Words are runs of letters and digits,
    compared case-insensitively.

    In both inputs, rows with a null id, null text or text shorter than a seed never match. Duplicate ids are reduced to
    their best match. Other columns are ignored.
    """
    doc_texts = _prepare_documents(documents)
    item_texts = _prepare_benchmark_items(benchmark)

    def compute_matches() -> DataFrame:
        items = materialize(item_texts.select("item", "text").distinct())
        ngrams = build_item_ngrams(items, criteria.seed_words, criteria.max_items)
        seeds = materialize(_select_seed_ngrams(ngrams))
        spans = materialize(
            _passages(find_ngrams(doc_texts, ngrams, seeds, criteria.seed_words), seeds)
        )

        spans_by_doc = spans.groupBy(DOCUMENT_KEY).agg(
            F.collect_list(F.struct("item", "start", "end")).alias("passages")
        )
        passages = materialize(
            bloom_semi_join(doc_texts, spans, "doc_id")
            .join(spans_by_doc, DOCUMENT_KEY)
            .mapInArrow(
                _extract_passages, "doc_id long, item long, start long, text string"
            )
        )
        pairs = lookup(
            passages,
            materialize(_compute_score_thresholds(items, ngrams, criteria)),
            "item",
            "doc_id",
            "inner",
        )
        aligned = materialize(pairs.mapInArrow(_align, ALIGNED))
        similarity = (F.col("score") / (MATCH * F.col("item_words"))).alias(
            "similarity"
        )
        return (
            lookup(
                aligned, item_texts.select("item", "item_id"), "item", "doc_id", "inner"
            )
            .groupBy("doc_id", "item_id")
            .agg(
                F.max(F.struct("score", similarity, "start_word", "end_word")).alias(
                    "best"
                )
            )
            .select("doc_id", "item_id", "best.*")
        )

    return run_and_materialize(documents.sparkSession, compute_matches)


def find_shared_ngrams(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per ``doc_id`` containing text shared by many items, such as an instruction or a reading passage.

    Each row describes the longest shared n-gram, with ties going to the most frequent and then the last: its
    ``start_word``, ``end_word`` and ``n_items``, the number of distinct item texts that contain it. The shared text may
    extend slightly beyond this span. Nulls, short texts and duplicate ids are handled as in ``find_benchmark_matches``.
    """

    def compute_matches() -> DataFrame:
        items = materialize(
            _prepare_benchmark_items(benchmark).select("item", "text").distinct()
        )
        ngrams = build_item_ngrams(items, criteria.seed_words, criteria.max_items)
        shared = materialize(
            _filter_shared_ngrams(ngrams, criteria)
            .select("gram", "length", "holders")
            .distinct()
        )
        occurrences = find_ngrams(
            _prepare_documents(documents), ngrams, shared, criteria.seed_words
        )
        span = [
            F.col("position").alias("start_word"),
            (F.col("position") + F.col("length")).alias("end_word"),
        ]
        return (
            lookup(occurrences, shared, "gram", "doc_id", "inner")
            .groupBy("doc_id")
            .agg(
                F.max(
                    F.struct("length", F.col("holders").alias("n_items"), *span)
                ).alias("best")
            )
            .select("doc_id", "best.start_word", "best.end_word", "best.n_items")
        )

    return run_and_materialize(documents.sparkSession, compute_matches)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    shared_wording_counts: bool = False,
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_benchmark_matches``, preserving all columns.

    If ``shared_wording_counts`` is true, also drop those flagged by ``find_shared_ngrams``.
    """
    matched_ids = find_benchmark_matches(documents, benchmark, criteria).select(
        "doc_id"
    )
    if shared_wording_counts:
        matched_ids = matched_ids.union(
            find_shared_ngrams(documents, benchmark, criteria).select("doc_id")
        )
    return documents.join(
        matched_ids, documents["doc_id"] == matched_ids["doc_id"], "left_anti"
    )


def _prepare_documents(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents, "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return select_id_and_text(benchmark, "item_id").withColumn(
        "item", F.xxhash64("text")
    )


def _filter_shared_ngrams(ngrams: DataFrame, criteria: MatchCriteria) -> DataFrame:
    return ngrams.filter(F.col("frequent") & (F.col("length") >= criteria.least_words))


def _select_seed_ngrams(ngrams: DataFrame) -> DataFrame:
    """Select each item's seeds, with the number of words a match can extend ``before`` and ``after`` the seed's start."""
    item_window = Window.partitionBy("item")
    min_rare_length = F.min(F.when(~F.col("frequent"), F.col("length"))).over(
        Window.partitionBy("item", "position")
    )
    rarest_ngram = F.min_by("gram", F.struct("holders", "length", "gram")).over(
        item_window
    )
    is_fallback = F.min("frequent").over(item_window) & (F.col("gram") == rarest_ngram)
    return (
        ngrams.withColumn("is_seed", is_fallback | (F.col("length") == min_rare_length))
        .filter("is_seed")
        .groupBy("item", "gram")
        .agg(
            (STRETCH * F.max("position")).alias("before"),
            (STRETCH * F.max(F.col("item_words") - F.col("position"))).alias("after"),
        )
    )


def _compute_score_thresholds(
    items: DataFrame, ngrams: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return each ``item_text``, its ``shared`` word positions, and the minimum total and non-shared scores."""
    covered_position = F.explode(
        F.sequence("position", F.col("position") + F.col("length") - 1)
    ).alias("position")
    shared_positions = (
        _filter_shared_ngrams(ngrams, criteria)
        .groupBy("item", "position")
        .agg(F.min("length").alias("length"))
        .select("item", covered_position)
        .groupBy("item")
        .agg(F.collect_set("position").alias("shared"))
    )
    non_shared_count = F.col("item_words") - F.coalesce(
        F.array_size("shared"), F.lit(0)
    )
    return (
        items.join(ngrams.select("item", "item_words").distinct(), "item")
        .join(shared_positions, "item", "left")
        .select(
            "item",
            F.col("text").alias("item_text"),
            "shared",
            criteria.needed_score(F.col("item_words")).alias("needed_score"),
            (MATCH * criteria.needed_words(non_shared_count)).alias("needed_own"),
        )
    )


def _passages(places: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the candidate word spans (``start`` to ``end``) of each document to align with an ``item``.

    Overlapping spans are merged into one passage, so no word is aligned with the same item twice.
    """
    position = F.col("position")
    span_window = Window.partitionBy(*DOCUMENT_KEY, "item").orderBy("start")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(places, seeds, "gram", "doc_id", "inner")
        .withColumns(
            {
                "start": F.greatest(position - F.col("before"), F.lit(0)),
                "end": position + F.col("after"),
            }
        )
        .withColumn("after_gap", F.col("start") >= prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(span_window))
        .groupBy(*DOCUMENT_KEY, "item", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        (texts, words), spans = (
            tokenize_lowercase(batch["text"]),
            batch["passages"].flatten(),
        )
        rows = pc.list_parent_indices(batch["passages"]).to_numpy()
        starts = words.starts[words.offsets[rows] + spans.field("start").to_numpy()]
        ends = words.ends[
            np.minimum(
                words.offsets[rows] + spans.field("end").to_numpy(),
                words.offsets[rows + 1],
            )
            - 1
        ]
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "item": spans.field("item"),
            "start": spans.field("start"),
        }
        for chunk in (
            slice(i, i + PASSAGES_PER_BATCH)
            for i in range(0, len(rows), PASSAGES_PER_BATCH)
        ):
            passages = [
                texts.data[start:end].tobytes()
                for start, end in zip(starts[chunk], ends[chunk])
            ]
            yield pa.record_batch(columns)[chunk].append_column(
                "text", pa.array(passages, pa.string())
            )


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        (_, passages), (_, items) = tokenize_lowercase(
            batch["text"]
        ), tokenize_lowercase(batch["item_text"])
        candidates = np.flatnonzero(
            score_upper_bound(items, passages) >= batch["needed_score"].to_numpy()
        )
        batch = batch.take(candidates)
        item_tokens, passage_tokens = (
            [
                words.hashes[words.offsets[row] : words.offsets[row + 1]].view(np.int64)
                for row in candidates
            ]
            for words in (items, passages)
        )
        best = align(item_tokens, passage_tokens)
        is_match = best.score >= batch["needed_score"].to_numpy()

        shared, offsets = list_parts(batch["shared"])
        recheck_rows = np.flatnonzero(is_match & (np.diff(offsets) > 0))
        shared_tokens = [
            _mask_words_except(
                item_tokens[row], shared[offsets[row] : offsets[row + 1]]
            )
            for row in recheck_rows
        ]
        score_gain = (
            best.score[recheck_rows]
            - align(shared_tokens, [passage_tokens[row] for row in recheck_rows]).score
        )
        is_match[recheck_rows] = (
            score_gain >= batch["needed_own"].to_numpy()[recheck_rows]
        )

        start = batch["start"].to_numpy()
        pair_columns = {
            "doc_id": batch["doc_id"],
            "item": batch["item"],
            "item_words": np.diff(items.offsets)[candidates],
        }
        alignment_columns = {
            "score": best.score,
            "start_word": start + best.start,
            "end_word": start + best.end,
        }
        yield pa.record_batch(pair_columns | alignment_columns).filter(is_match)


def _mask_words_except(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Keep the words at ``positions`` and replace the rest with a sentinel that matches no word."""
    return np.where(np.isin(np.arange(len(words)), positions), words, 0)
