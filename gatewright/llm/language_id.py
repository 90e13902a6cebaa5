"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of all labelled texts map-side, so only counts are shuffled. The log probability
matrix has a fixed number of buckets and is broadcast. Scoring multiplies a batch's sparse counts by this matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import lengths_to_offsets, run_offsets, segment_sums
from gatewright.llm.frames import broadcast_object, text_for_python, with_struct_fields
from gatewright.llm.texts import (
    LETTER,
    Texts,
    classify_bytes,
    decode_code_points,
    split_batches,
    is_utf8_start_byte,
    iter_text_slices,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Limit the matrix to 256 MB and each task's dense counts to 64 MB.
MAX_LANGUAGES = 256
LANGUAGES_PER_FLUSH = 32
# Cap on the effective sample size. N-grams overlap and repeat, so assuming independence would make every score 1.
INDEPENDENT_NGRAMS = 4
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with sorted ``languages``, each with a log prior and a row of per-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        buckets, counts, offsets = ngram_counts(texts)
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = [
                segment_sums(row[buckets] * counts, offsets, np.float64)
                for row in self.log_probabilities
            ]
            has_letters = np.diff(offsets) > 0
            log_joint = (np.stack(log_likelihoods, axis=1) + self.log_priors)[
                has_letters
            ]
            best_index[has_letters] = log_joint.argmax(axis=1)
            scale = np.minimum(
                INDEPENDENT_NGRAMS
                / segment_sums(counts, offsets, np.float64)[has_letters],
                1,
            )[:, None]
            score[has_letters] = 1 / np.exp(
                scale * (log_joint - log_joint.max(axis=1, keepdims=True))
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])


def fit_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Null texts and texts without letters are ignored, and rows are not deduplicated. If no rows are usable, the model
    has no languages. Raises ``ValueError`` for more than 256 languages, to limit the size of the broadcast matrix.
    """
    rows = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_for_python(labelled)
    )
    if rows.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    totals = (
        rows.mapInArrow(_count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .applyInArrow(_to_dense_row, "lang string, documents long, counts array<float>")
        .toArrow()
        .sort_by("lang")
    )
    doc_counts = totals["documents"].to_numpy()
    counts = [row.values.to_numpy() for row in totals["counts"]]
    seen = reduce(np.logical_or, counts, np.zeros(BUCKETS, bool))
    # Ignore n-grams never seen in training; smoothing them would favor the language with the least text.
    log_probabilities = np.zeros((len(counts), BUCKETS), np.float32)
    for row, bucket_counts in zip(log_probabilities, counts):
        smoothed = bucket_counts[seen].astype(np.float64) + smoothing
        row[seen] = np.log(smoothed / smoothed.sum())
    return LanguageModel(
        totals["lang"].to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and a confidence ``score`` from 0 to 1.

    The score is the posterior probability, tempered to the weight of a few average n-grams. Mixed-language texts and
    texts in an unknown language therefore score lower regardless of length.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to
    the first language in sort order. Only ``text`` is read; existing ``lang_pred`` and ``score`` columns are replaced.
    """
    broadcast_model = broadcast_object(documents.sparkSession, model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[rows])
                for rows in iter_text_slices(texts)
            ]
        )

    return with_struct_fields(
        documents, predict_language(text_for_python(documents)), "lang_pred", "score"
    )


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket matrix of n-gram counts in CSR format: buckets, counts and row offsets."""
    code_points, offsets = _extract_letters(texts)
    row = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )
    cells = []
    rolling_hash = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(LONGEST_NGRAM):
        rolling_hash = (rolling_hash[:-1] + code_points[shift:]) * HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 15
        start_row = row[: len(rolling_hash)]
        cells.append(
            (start_row | (rolling_hash * HASH_MULTIPLIER) >> (32 - BUCKET_BITS))[
                start_row == row[shift:]
            ]
        )
    cells = np.sort(np.concatenate(cells))
    runs = run_offsets(cells)
    cells = cells[runs[:-1]].astype(np.int64)
    row_offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << BUCKET_BITS)
    return cells & (BUCKETS - 1), np.diff(runs).astype(np.float32), row_offsets


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and per-text offsets, collapsing non-letters after a word to a single 0."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    data = Texts.of(lowered).data
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
    is_letter = classify_bytes(data)[is_utf8_start_byte(data)] >= LETTER
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    return (decode_code_points(data) * is_letter)[keep_indices], np.searchsorted(
        keep_indices, offsets
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's n-gram counts by language. An extra bucket at the end stores the document count."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            if language not in totals:
                if len(totals) == LANGUAGES_PER_FLUSH:
                    yield from flush()
                totals[language] = np.zeros(BUCKETS + 1, np.int64)
            buckets, counts, offsets = ngram_counts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            np.add.at(totals[language], buckets, counts.astype(np.int64))
            totals[language][BUCKETS] += np.count_nonzero(np.diff(offsets))
    yield from flush()


def _to_dense_row(totals: pa.Table) -> pa.Table:
    """Convert a language's counts (at most one per bucket) to a dense matrix row, which bounds the data collected."""
    counts = np.zeros(BUCKETS + 1, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    row = pa.array([counts[:BUCKETS].astype(np.float32)])
    return pa.table(
        {"lang": totals["lang"][:1], "documents": counts[BUCKETS:], "counts": row}
    )
