"""Group the words of a corpus with their spelling variants, using an inverted index of variable-length grams.

1. Count grams over all words and build a dictionary of the frequent ones (``variable_grams``).
2. Decompose each word into grams that are just long enough to be rare, and add it to their posting lists.
3. For each word, determine which grams an edit can affect. Merge the posting lists of a few grams that no single edit
   can all destroy, and keep the candidates that are missing no more of the word's grams than one edit can affect.
4. Verify the edit distance of each candidate pair.

A posting list holds either at most ``max_list`` words or only words that differ at the same single position. The work
is therefore linear in the vocabulary size, even if most words share a stem. The dictionary is a Bloom filter of bounded
size, where a false positive only makes a gram longer. Hash collisions never affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.text import ascii_lower
from gatewright.llm.frames import run_and_materialize
from gatewright.llm.hash_filter import broadcast_bloom_filter
from gatewright.llm.texts import split_batches
from gatewright.llm.variable_grams import Rings
from gatewright.plans.joins import lookup
from gatewright.plans.sizes import get_shuffle_partitions
from gatewright.plans.staging import materialize, materialize_concurrently

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MAX_POSTING_LIST_SIZE = 8
POSTINGS_SCHEMA = "gram long, other long, other_bits long"
PROBES_SCHEMA = "gram long, id long, bits long, most_affected long, longer boolean"


def find_spelling_variants(
    documents: DataFrame,
    min_letters: int = 7,
    min_count: int = 2,
    min_count_ratio: int = 10,
    max_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return one row per ``word`` in the texts, with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words and their counts ``n`` come from ``count_words``. ``n_near`` counts a word's neighbours: the words that are
    one insertion, deletion or substitution away. The canonical ``form`` is the most frequent neighbour, with ties
    broken by code point order, provided its count satisfies ``form_n >= min_count_ratio * n``. Otherwise ``form`` and
    ``form_n`` are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty texts have no words. Every row is counted, including duplicates. Other columns are ignored.
    """
    if min_count_ratio < 2:
        raise ValueError(
            "A form must be at least twice as common as its variant, or forms could run in a circle."
        )

    def group_variants() -> DataFrame:
        words = _assign_word_ids(count_words(documents, min_letters, min_count))
        forms = materialize(
            _with_canonical_forms(
                words, _join_one_edit_pairs(words, max_list), min_count_ratio
            )
        )
        return forms.join(_resolve_roots(forms), "word", "left").select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return run_and_materialize(documents.sparkSession, group_variants)


def count_words(
    documents: DataFrame, min_letters: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` with at least ``min_letters`` letters and a corpus-wide count ``n >= min_count``.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF. Only A-Z is lowercased.
    """
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"),
        F.lit(f"{LETTER_PATTERN}{{{max(min_letters, 1)},}}"),
        0,
    )
    words = documents.select(F.explode(tokens).alias("run")).groupBy(
        ascii_lower("run").alias("word")
    )
    return words.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def find_one_edit_pairs(
    words: DataFrame, max_list: int = MAX_POSTING_LIST_SIZE
) -> DataFrame:
    """Return all ``(word, other)`` pairs from the ``word`` column at edit distance 1, with ``word < other``.

    Words may be in any script. Duplicate, null and empty words are dropped, and other columns are ignored.
    ``max_list`` only affects performance, not the result.
    """
    valid_words = words.select(
        F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    ).filter("word != ''")

    def build_pairs() -> DataFrame:
        word_cols = F.col("one.word"), F.col("two.word")
        pairs = _join_one_edit_pairs(_assign_word_ids(valid_words.distinct()), max_list)
        return pairs.select(
            F.least(*word_cols).alias("word"), F.greatest(*word_cols).alias("other")
        )

    return run_and_materialize(words.sparkSession, build_pairs)


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Assign each word an ``id``. Posting lists store ids to avoid copying a long word for each of its grams.

    Rows are first repartitioned and sorted by word, so that ids are deterministic across task retries.
    """
    partitioned_df = words.repartition(
        get_shuffle_partitions(words), "word"
    ).sortWithinPartitions("word")
    return materialize(partitioned_df.withColumn("id", F.monotonically_increasing_id()))


def _join_one_edit_pairs(words: DataFrame, max_list: int) -> DataFrame:
    """Self-join ``words`` (with ids) at edit distance 1, returning each pair once as structs ``one`` and ``two``."""
    texts = words.select("id", F.col("word").alias("text"))
    gram_counts = (
        texts.mapInArrow(_count_grams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    dictionary = broadcast_bloom_filter(
        gram_counts.filter(F.col("count") > max_list), "gram"
    )
    index = materialize_concurrently(
        postings=texts.mapInArrow(
            partial(_build_postings, dictionary), POSTINGS_SCHEMA
        ),
        probes=texts.mapInArrow(partial(_build_probes, dictionary), PROBES_SCHEMA),
    )
    num_missing = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not("other_bits")))
    candidates = materialize(
        lookup(index["probes"], index["postings"], "gram", "id", "inner")
        .filter(
            (F.col("longer") | (F.col("id") < F.col("other")))
            & (num_missing <= F.col("most_affected"))
        )
        .select("id", "other")
        .distinct()
    )
    entries = words.select("id", F.struct("*").alias("entry"))
    # Only the ``other`` join key is skewed: a word can be a candidate for many words but has few candidates itself.
    pairs = lookup(candidates, entries.toDF("other", "two"), "other", "id", "inner")
    pairs = pairs.join(entries.toDF("id", "one"), "id")
    return pairs.filter(F.levenshtein("one.word", "two.word", 1) == 1).select(
        "one", "two"
    )


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_count_ratio: int
) -> DataFrame:
    def build_edge(src: str, dst: str) -> Column:
        rank = F.struct(
            (-F.col(dst)["n"]).alias("minus_n"), F.col(dst)["word"].alias("word")
        )
        return F.struct(F.col(src)["id"].alias("id"), rank.alias("rank"))

    neighbours = (
        pairs.select(
            F.inline(F.array(build_edge("one", "two"), build_edge("two", "one")))
        )
        .groupBy("id")
        .agg(F.count("*").alias("n_near"), F.min("rank").alias("best"))
    )
    best_count = -F.col("best.minus_n")
    is_dominant = best_count >= min_count_ratio * F.col("n")
    return words.join(neighbours, "id", "left").select(
        "word",
        F.when(is_dominant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, best_count).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a canonical form, using pointer jumping.

    Each iteration doubles the distance covered. Counts at least double at each hop, so six iterations suffice.
    """
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = materialize(
            lookup(roots, roots.toDF("root", "beyond"), "root", "word")
        )
        roots = joined_df.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined_df.filter(F.col("beyond").isNotNull()).isEmpty():
            return roots


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        grams, counts = np.unique(
            Rings(batch["text"]).extensible_grams(), return_counts=True
        )
        yield pa.record_batch({"gram": grams.view(np.int64), "count": counts})


def _build_postings(
    dictionary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rings = Rings(batch["text"])
        decomposition = rings.decompose(dictionary.value, extra=0)
        ids = batch["id"].take(rings.word)
        signatures = decomposition.signatures().view(np.int64)[rings.word]
        yield pa.record_batch(
            {
                "gram": decomposition.grams.view(np.int64),
                "other": ids,
                "other_bits": signatures,
            }
        )


def _build_probes(
    dictionary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's index probes for candidates of the same length or one character longer."""
    for batch in split_batches(batches):
        rings = Rings(batch["text"])
        for extra in (0, 1):
            decomposition = rings.decompose(dictionary.value, extra)
            positions = decomposition.unbreakable()
            word_idx = rings.word[positions]
            yield pa.record_batch(
                {
                    "gram": decomposition.grams.view(np.int64)[positions],
                    "id": batch["id"].take(word_idx),
                    "bits": decomposition.signatures().view(np.int64)[word_idx],
                    "most_affected": decomposition.most_affected()[word_idx],
                    "longer": np.full(len(word_idx), bool(extra)),
                }
            )
