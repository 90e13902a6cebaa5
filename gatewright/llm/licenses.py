"""Detect licence statements in texts with a positional inverted index of rare words. Runs entirely in the JVM.

1. A single pass computes the document frequency, and from it the IDF, of each template word.
2. Each template is indexed, with word offsets, under the two highest-IDF words of its highest-weighted key phrase.
3. The words of each text are looked up in the index. Each posting implies a start position for its template, and the
   postings are intersected: a position is a candidate only if both rare words imply it.
4. Each candidate is verified against all key phrases, then scored using the template's other words.

Key phrases are mandatory, so the index has no false negatives. The index is a literal in the query plan and each row is
scanned independently. Only the counts from step 1 are shuffled, at one row per template word per task.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.text import ascii_lower
from gatewright.llm.frames import unpack_row_struct
from gatewright.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from gatewright.plans.staging import with_columns_evaluated_once

RARE_WORDS = 2
# Limits the size of the counts collected to the driver and of the literal sent to every task.
MAX_TEMPLATE_WORDS = 200_000

POSTINGS_SCHEMA = "map<string, array<array<long>>>"
PATTERNS_SCHEMA = """array<struct<
    label string, kind string, drift int, weight long,
    words array<struct<offset int, word string, weight long>>, keys array<array<struct<offset int, word string>>>
>>"""


def with_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    weights: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``start_word``, ``label``, ``kind`` and ``score`` structs.

    Texts are split on ASCII punctuation, space and control characters, with A-Z lowercased. Word positions are 0-based.
    A template matches where all its key phrases appear verbatim, each within the template's ``drift`` of its expected
    position, and the score is at least ``min_score``. The score is the fraction of the template's total weight
    contributed by the words found within that drift. All matches are returned, including overlapping ones, sorted by
    the four fields. ``weights`` defaults to ``compute_idf_weights`` on these documents; pass precomputed weights to
    score several corpora, or a stream, consistently.

    A null text is treated as empty, giving no words and an empty array. Rows are scanned independently, so duplicate
    rows and rows without an id are preserved. Existing columns with those two names are replaced; all others are kept.
    """
    weights = weights or compute_idf_weights(documents, templates)
    postings = _build_postings(templates, weights)

    rows = with_columns_evaluated_once(
        documents.select(F.struct("*").alias("row"), "text"),
        words=_tokenize_text_column(),
    )
    indexed_positions = F.transform(
        "words", lambda word, pos: F.when(word.isin(list(postings)), pos)
    )
    rows = with_columns_evaluated_once(rows, places=F.array_compact(indexed_positions))
    candidates = _find_candidate_matches(
        _json_literal(postings, POSTINGS_SCHEMA),
        _json_literal(_build_patterns(templates, weights), PATTERNS_SCHEMA),
    )
    matches = F.transform(F.filter(candidates, _has_key_phrases), _score_candidate)
    licenses = F.sort_array(
        F.filter(matches, lambda match: match["score"] >= min_score)
    )
    return unpack_row_struct(
        rows, {"n_words": F.size("words").cast("long"), "licenses": licenses}
    )


def compute_idf_weights(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, int]:
    """Return the smoothed IDF of each template word over all rows, scaled by 1000 and rounded."""
    if not 0 < sum(len(template.words) for template in templates) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all."
        )
    vocabulary = sorted({word for template in templates for word in template.words})
    total_key = ""
    matched_words = F.array_distinct(
        F.filter(_tokenize_text_column(), lambda word: word.isin(vocabulary))
    )
    doc_freqs = (
        documents.select(
            F.explode(F.array_append(matched_words, total_key)).alias("word")
        )
        .groupBy("word")
        .count()
    )
    counts = dict(doc_freqs.collect())
    total = counts.get(total_key, 0)
    return {
        word: round(1000 * (1 + math.log((1 + total) / (1 + counts.get(word, 0)))))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], weights: Mapping[str, int]
) -> dict[str, list[list[int]]]:
    """Map each rare word to two posting lists: templates where it is the rarest word, and where it is second rarest.

    A (start, template) pair is encoded as one integer, ``start * len(templates) + template_id``, so that the lists can
    be intersected by hashing. A posting is that integer for an occurrence of the word at position 0.
    """
    postings: dict[str, list[list[int]]] = {}
    for template_id, template in enumerate(templates):
        phrase_start, words = max(
            template.key_phrases,
            key=lambda phrase: sum(weights[word] for word in phrase[1]),
        )
        rarest_first = sorted(
            enumerate(words, phrase_start), key=lambda entry: -weights[entry[1]]
        )
        for rank in range(RARE_WORDS):
            offset, word = rarest_first[rank % len(words)]
            postings.setdefault(word, [[] for _ in range(RARE_WORDS)])[rank].append(
                template_id - offset * len(templates)
            )
    return postings


def _build_patterns(
    templates: Sequence[Template], weights: Mapping[str, int]
) -> list[dict]:
    def build_word_entries(start: int, words: list[str]) -> list[dict]:
        return [
            {"offset": offset, "word": word, "weight": weights[word]}
            for offset, word in enumerate(words, start)
        ]

    return [
        {
            "label": template.label,
            "kind": template.kind,
            "drift": template.drift,
            "weight": sum(weights[word] for word in template.words),
            "words": build_word_entries(0, template.words),
            "keys": [build_word_entries(*phrase) for phrase in template.key_phrases],
        }
        for template in templates
    ]


def _find_candidate_matches(postings: Column, patterns: Column) -> Column:
    """Return the ``pattern`` and ``start`` pairs where all the pattern's rare words are at their expected offsets."""
    n_patterns = F.size(patterns).cast("long")

    def find_candidates_for_rank(rank: int) -> Column:
        def look_up_postings(pos: Column) -> Column:
            return F.transform(
                postings[F.get("words", pos)][rank],
                lambda posting: pos * n_patterns + posting,
            )

        return F.flatten(F.transform("places", look_up_postings))

    def decode_candidate(encoded: Column) -> Column:
        template_id = F.pmod(encoded, n_patterns)
        start = F.call_function("div", encoded - template_id, n_patterns)
        return F.struct(
            F.get(patterns, template_id.cast("int")).alias("pattern"),
            start.cast("int").alias("start"),
        )

    return F.transform(
        reduce(F.array_intersect, map(find_candidates_for_rank, range(RARE_WORDS))),
        decode_candidate,
    )


def _has_key_phrases(proposal: Column) -> Column:
    def is_found(phrase: Column) -> Column:
        return F.exists(
            _nearby_starts(proposal),
            lambda start: F.forall(phrase, lambda word: _word_matches_at(word, start)),
        )

    return F.forall(proposal["pattern"]["keys"], is_found)


def _score_candidate(proposal: Column) -> Column:
    def add_matched_weight(acc: Column, word: Column) -> Column:
        is_found = F.exists(
            _nearby_starts(proposal), lambda start: _word_matches_at(word, start)
        )
        return acc + F.when(is_found, word["weight"]).otherwise(0)

    pattern = proposal["pattern"]
    return F.struct(
        F.greatest(proposal["start"], F.lit(0)).cast("long").alias("start_word"),
        pattern["label"].alias("label"),
        pattern["kind"].alias("kind"),
        (
            F.aggregate(pattern["words"], F.lit(0).cast("long"), add_matched_weight)
            / pattern["weight"]
        ).alias("score"),
    )


def _nearby_starts(proposal: Column) -> Column:
    start = proposal["start"]
    drift = proposal["pattern"]["drift"]
    return F.sequence(start - drift, start + drift)


def _word_matches_at(word: Column, start: Column) -> Column:
    return F.get("words", start + word["offset"]).eqNullSafe(word["word"])


def _tokenize_text_column() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))),
        F.lit(WORD_PATTERN),
        0,
    )


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
