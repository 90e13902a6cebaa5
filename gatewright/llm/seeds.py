"""Extract benchmark n-grams, extend them until they are rare, and find their occurrences in a corpus.

An n-gram's frequency is the number of benchmark items that contain it, so corpus contamination cannot inflate it. Two
overlapping frequent n-grams are merged into a longer one, so matches rely on item-specific wording rather than on
boilerplate and shared instructions.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.llm.arrays import mix64, lengths_to_segment_ids, expand_spans
from gatewright.llm.hash_filter import broadcast_bloom_filter
from gatewright.llm.texts import (
    DIGIT,
    Texts,
    Words,
    classify_bytes,
    find_words,
    split_batches,
    hash_word_ngrams,
)
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]
ITEM_NGRAMS_SCHEMA = "item long, item_words long, position long, length long, gram long"


def tokenize_lowercase(column: pa.Array) -> tuple[Texts, Words]:
    """Return the lowercased texts and their alphanumeric tokens."""
    texts = Texts.of(pc.utf8_lower(column))
    return texts, find_words(texts, classify_bytes(texts.data) >= DIGIT)


def build_item_ngrams(
    items: DataFrame, shortest: int, max_items: int | None
) -> DataFrame:
    """Return the n-grams of the distinct ``item`` texts as ``ITEM_NGRAMS_SCHEMA`` rows with frequency columns.

    ``holders`` counts the items that contain the n-gram, and ``frequent`` flags counts above ``max_items``. The result
    covers all n-grams of length ``shortest``, plus the longer ones within runs of frequent n-grams.
    """

    def extract_ngrams(frequent_filter: Broadcast | None) -> DataFrame:
        return items.mapInArrow(
            partial(_extract_item_ngrams, shortest, frequent_filter), ITEM_NGRAMS_SCHEMA
        )

    def count_items(df: DataFrame) -> DataFrame:
        counts = df.groupBy("gram").agg(F.count_distinct("item").alias("holders"))
        return counts.withColumn(
            "frequent", F.col("holders") > max_items if max_items else F.lit(False)
        )

    ngrams = materialize(
        extract_ngrams(
            broadcast_bloom_filter(
                count_items(extract_ngrams(None)).filter("frequent"), "gram"
            )
        )
    )
    return materialize(lookup(ngrams, count_items(ngrams), "gram", "item", "inner"))


def find_ngrams(
    texts: DataFrame, item_ngrams: DataFrame, target_ngrams: DataFrame, shortest: int
) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, ``position`` and ``gram`` of each occurrence of ``target_ngrams`` in ``texts``.

    ``item_ngrams`` is the output of ``build_item_ngrams``. The result may include Bloom filter false positives.
    """
    # A bitwise-inverted hash marks an n-gram that should be extended.
    filter_keys = target_ngrams.select("gram").union(
        item_ngrams.filter("frequent").select(F.bitwise_not("gram"))
    )
    prefilter = partial(
        _prefilter_ngrams, shortest, broadcast_bloom_filter(filter_keys, "gram")
    )
    return materialize(
        texts.mapInArrow(
            prefilter, "doc_id long, text_hash long, position long, gram long"
        )
    )


def _extend_ngrams(
    words: Words, length: int, can_extend: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple]:
    """Yield the length, text indices, positions and hashes of all n-grams, then of progressively longer ones.

    Each longer n-gram merges two shorter ones that both satisfy ``can_extend``.
    """
    ngrams, offsets = hash_word_ngrams(words, length)
    locations = lengths_to_segment_ids(np.diff(offsets)) << 32 | expand_spans(
        0, np.diff(offsets)
    )
    while len(ngrams):
        yield length, locations >> 32, locations & (2**32 - 1), ngrams.view(np.int64)
        extensible = can_extend(length, ngrams)
        step = max(length // 3, 1)
        locations = locations[extensible]
        ngrams = ngrams[extensible]
        next_idx = np.minimum(
            np.searchsorted(locations, locations + step), len(locations) - 1
        )
        paired = locations[next_idx] == locations + step
        locations = locations[paired]
        ngrams = mix64(mix64(ngrams) + ngrams[next_idx])[paired]
        length = length + step


def _extract_item_ngrams(
    shortest: int, frequent: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def can_extend(length: int, ngrams: np.ndarray) -> np.ndarray:
        return (
            frequent.value.may_hold(ngrams) | (length > shortest)
            if frequent
            else np.zeros(len(ngrams), bool)
        )

    for batch in split_batches(batches):
        _, words = tokenize_lowercase(batch["text"])
        for length, row, position, ngrams in _extend_ngrams(
            words, shortest, can_extend
        ):
            item = {
                "item": batch["item"].take(row),
                "item_words": np.diff(words.offsets)[row],
            }
            yield pa.record_batch(
                item
                | {
                    "position": position,
                    "length": np.full(len(row), length),
                    "gram": ngrams,
                }
            )


def _prefilter_ngrams(
    shortest: int, asked: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        _, words = tokenize_lowercase(batch["text"])
        for _, row, position, ngrams in _extend_ngrams(
            words, shortest, lambda _, hashes: asked.value.may_hold(~hashes)
        ):
            matches = np.flatnonzero(asked.value.may_hold(ngrams))
            key_columns = {
                name: batch[name].take(row[matches]) for name in DOCUMENT_KEY
            }
            yield pa.record_batch(
                key_columns | {"position": position[matches], "gram": ngrams[matches]}
            )
