"""Tests for collocation extraction, using brute-force phrase counting as the reference. All texts are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gatewright.llm import binned_counts, collocations, jobs, jobs_sql
from gatewright.llm.collocations import top_collocations
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import assert_matches_sql, rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LANGUAGES = [None, "und", "aa", "bb"]


def make_corpus(spark, documents: list[tuple]):
    """Create a DataFrame of documents from (language, text) pairs."""
    df = table(spark, [(LANGUAGES.index(lang), text) for lang, text in documents])
    return df.withColumn("lang", F.get(F.lit(LANGUAGES), F.col("doc_id").cast("int")))


def brute_force(
    documents: list[tuple],
    top_k: int,
    min_count: int,
    max_words: int = 5,
    percent: int = 100,
) -> Counter:
    counts = defaultdict(Counter)
    for lang, text in documents:
        for segment in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = tuple(re.findall("[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
    expected = Counter()
    for lang, freq in counts.items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if count >= min_count and len(words) > 1
        }
        subphrase_pairs = [
            (words[i:j], words)
            for words in candidates
            for j in range(len(words) + 1)
            for i in range(j)
        ]
        subsumed = {
            subphrase
            for subphrase, phrase in subphrase_pairs
            if subphrase != phrase and 100 * freq[phrase] >= percent * freq[subphrase]
        }
        scored = []
        for words in candidates - subsumed:
            split_counts = [
                (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * freq[words] * total_words // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    *split_counts[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected.update(
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)
        )
    return expected


def generate_documents(rng: random.Random, count: int) -> list[tuple]:
    """Generate documents from a small, highly skewed vocabulary with overlapping, nested and repetitive phrases."""
    tokens = [
        "the",
        "of",
        "A",
        "é",
        "É",
        "～",
        "🙂",
        "x\0y",
        "la la",
        "new york",
        "new york times",
        "b c d e f g h",
    ]
    tokens += [
        "the  end\tof it",
        "the.",
        ",",
        "\n",
        "\x0b",
        *[f"w{n}" for n in range(20)],
    ]
    weights = [1 / rank for rank in range(1, len(tokens) + 1)]
    return [
        (rng.choice(LANGUAGES), " ".join(rng.choices(tokens, weights, k=40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("top", "max_words", "percent"), [(25, 5, 100), (5000, 3, 60)])
def test_matches_brute_force(spark, monkeypatch, top, max_words, percent):
    monkeypatch.setattr(collocations, "ADMISSION_FACTOR", 12)
    documents = generate_documents(random.Random(top), 300)
    documents += [
        *documents[:9],
        *[("aa", text) for text in EDGE_CASE_TEXTS * 5],
        ("bb", "la " * 50_000),
    ]
    actual = top_collocations(
        with_clashing_columns(make_corpus(spark, documents)), top, 5, max_words, percent
    )
    assert rows(actual) == brute_force(documents, top, 5, max_words, percent)


def test_prunes_only_when_upper_bound_is_below_threshold(
    spark, monkeypatch, large_plans
):
    # "rare z" and "common y" tie at the score upper bound for "common"; the more frequent phrase wins the tie.
    texts = ["rare z"] * 2 + ["z"] * 38 + ["common y"] * 40 + ["the a the b"] * 300
    documents = [("aa", text) for text in texts]
    expanded = set()
    original_children = collocations._children

    def spy_on_children(parents, counts):
        expanded.update(phrase for (phrase,) in rows(parents, "phrase"))
        return original_children(parents, counts)

    monkeypatch.setattr(collocations, "ADMISSION_FACTOR", 2)
    monkeypatch.setattr(collocations, "_children", spy_on_children)
    actual = rows(top_collocations(make_corpus(spark, documents), top=1, min_count=2))
    assert actual == brute_force(documents, 1, 2) and [row[2] for row in actual] == [
        "common y"
    ]
    assert "rare z" in expanded and not {"the", "a", "b"} & expanded


def test_multiple_repartitioning_rounds_give_same_phrases(spark, monkeypatch):
    monkeypatch.setattr(binned_counts, "FAN_OUT", 8)
    monkeypatch.setattr(binned_counts, "KEYS_PER_BIN", 64)
    documents = generate_documents(random.Random(3), 100)
    assert rows(
        top_collocations(make_corpus(spark, documents), 50, 5, 3)
    ) == brute_force(documents, 50, 5, 3)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**12 + 7
    total_words = 10**16 + 61
    left_count = 3 * 10**12 + 1
    right_count = 7 * 10**12 + 3
    nodes = spark.sql(
        f"SELECT 'aa' AS lang, 'x y' AS phrase, {total_words}L AS n, array({left_count}L, {phrase_count}L) AS prefixes"
    )
    counts = spark.sql(f"SELECT 'aa' AS lang, 'y' AS phrase, {right_count}L AS count")
    assert list(
        rows(collocations._score_maximal_phrases(nodes, counts, 100), "score")
    ) == [(1000 * phrase_count * total_words // (left_count * right_count),)]


@pytest.mark.parametrize(
    "documents", [[], [(None, None), ("aa", ""), ("aa", "once only")]]
)
def test_returns_empty_result_without_candidates(spark, documents):
    actual = top_collocations(make_corpus(spark, documents), min_count=2)
    assert actual.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ] and not rows(actual)


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        jobs.phrase_collocations(spark, data_dir),
        data_dir,
        jobs_sql.PHRASE_COLLOCATIONS,
    )
