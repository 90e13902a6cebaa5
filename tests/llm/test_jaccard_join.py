"""Tests for the Jaccard similarity join, checked against an all-pairs comparison."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from gatewright.llm import jaccard_join, jobs, jobs_sql, signature_tree
from gatewright.llm.jaccard_join import jaccard_components
from gatewright.llm.shingles import SCALE_MASK, Shingling
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    connected_components,
    apply_random_edits,
    table,
    tricky_texts,
    with_clashing_columns,
    words,
)
from tests.support import assert_matches_sql, collect_by_key

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, n: int) -> frozenset:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1)) if tokens
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate edited copies on both sides of the thresholds, with a large cluster, a chain and nested substrings."""
    texts = []
    for length, n_copies in [
        (150, 120),
        (70, 25),
        *[(rng.randint(1, 300), 4) for _ in range(25)],
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 40))
            for _ in range(n_copies)
        ]
    tokens = words(rng, 400)
    texts += [tokens[i : i + 100] for i in range(0, 150, 5)] + [
        tokens[-length:] for length in range(1, 60)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@given(tricky_texts)
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, offsets = Shingling(3, Fraction(1)).sets(pa.array(texts, pa.string()))
    sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    expected = [shingles(text, 3) for text in texts]
    assert [len(left & right) for left in sets for right in sets] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_key_overlap_of_similar_sets_exceeds_spare_key_count(threshold):
    texts = generate_near_duplicates(random.Random(2))
    shingling = Shingling(3, threshold)
    hashes, offsets = shingling.sets(pa.array(texts))
    keys, key_offsets = shingling.keys(hashes, offsets)
    keys = np.split(keys.view(np.int64), key_offsets[1:-1])
    spare_counts = shingling.spare_keys(np.diff(offsets))
    for (i, left), (j, right) in combinations(
        enumerate(shingles(text, 3) for text in texts), 2
    ):
        if meets_jaccard_threshold(left, right, threshold):
            overlap_by_scale = np.bincount(
                np.intersect1d(keys[i], keys[j]) & SCALE_MASK, minlength=1
            )
            assert overlap_by_scale.max() > max(spare_counts[i], spare_counts[j])


@pytest.mark.parametrize("across", [False, True])
def test_tree_traversal_matches_all_pairs_components(across):
    texts = generate_near_duplicates(random.Random(3))
    threshold = Fraction(9, 10)
    hashes, offsets = Shingling(3, threshold).sets(pa.array(texts))
    sets = [shingles(text, 3) for text in texts]
    on_right = across & (np.arange(len(texts)) % 3 == 0)
    pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if not across or on_right[list(pair)].sum() == 1
    ]
    expected = connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        ],
    )
    assert signature_tree.label_connected_components(
        hashes, np.diff(offsets), threshold, on_right
    ).tolist() == list(expected.values())


@pytest.mark.parametrize("changes", [1, 500])
def test_tree_traversal_prunes_most_pairs(monkeypatch, changes):
    rng = random.Random(4)
    pair_counts = []
    original_may_link = signature_tree._may_link
    original = words(rng, 200)
    texts = pa.array(
        [" ".join(apply_random_edits(rng, original, changes)) for _ in range(1000)]
    )
    hashes, offsets = Shingling(3, Fraction(9, 10)).sets(texts)
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: pair_counts.append(len(args[1])) or original_may_link(*args),
    )
    labels = signature_tree.label_connected_components(
        hashes, np.diff(offsets), Fraction(9, 10)
    )
    assert (
        len(set(labels)) == (1 if changes == 1 else 1000)
        and sum(pair_counts) < 1000**2 / 2 / 10
    )


@pytest.mark.parametrize(
    ("n", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))]
)
def test_matches_brute_force_when_groups_span_many_trees(
    spark, monkeypatch, large_plans, n, threshold
):
    monkeypatch.setattr(jaccard_join, "TREES_PER_BLOCK", n)
    rng = random.Random(n)
    long_doc = words(rng, 150_000)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS * 2,
        "ONE\ttwo",
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 900)),
    ]
    documents = dict(enumerate([*texts, *[texts[0]] * 150], -40))
    sets = {doc_id: shingles(text, n) for doc_id, text in documents.items()}
    component_ids = connected_components(
        sets,
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        ],
    )

    input_rows = [
        *documents.items(),
        *list(documents.items())[:30],
        (0, ""),
        (None, texts[0]),
    ]
    result_df = jaccard_components(
        with_clashing_columns(table(spark, input_rows)),
        n,
        float(threshold),
        tree_shingles=2000,
    )
    assert collect_by_key(result_df, "doc_id", "n_shingles", "component_id") == {
        doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    }


def test_link_counts_match_brute_force(spark, large_plans):
    texts = generate_near_duplicates(random.Random(6))
    threshold = Fraction(9, 10)
    documents = dict(enumerate([*texts, *EDGE_CASE_TEXTS * 2, *texts[:40] * 3]))
    sets = {doc_id: shingles(text, 3) for doc_id, text in documents.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
    component_ids = connected_components(sets, edges)
    degree = Counter(node for edge in edges for node in edge)

    input_df = table(spark, [*documents.items(), (0, texts[0]), (None, texts[0])])
    result_df = jaccard_components(
        input_df, 3, 0.9, tree_shingles=2000, with_link_counts=True
    )
    assert collect_by_key(result_df, "doc_id", "component_id", "n_links") == {
        doc_id: (component_ids[doc_id], degree[doc_id]) for doc_id in sets
    }


def test_shared_template_does_not_replicate_pages_to_every_tree(spark, monkeypatch):
    rng = random.Random(7)
    row_counts = []
    original_tree_pairs = jaccard_join._tree_pairs

    def tree_pairs_spy(*args):
        row_counts.append(original_tree_pairs(*args).count())
        return original_tree_pairs(*args)

    monkeypatch.setattr(jaccard_join, "_tree_pairs", tree_pairs_spy)
    template = words(rng, 250)
    pages = [
        [*template, *[f"own{page}-{n}" for n in range(18)]] for page in range(1500)
    ]
    pages += [pages[0][:-1], pages[1][1:]]
    result_df = jaccard_components(
        table(spark, enumerate(map(" ".join, pages))), 3, 0.9, tree_shingles=8000
    )
    assert collect_by_key(
        result_df.filter("doc_id != component_id"), "doc_id", "component_id"
    ) == {1500: 0, 1501: 1}
    # Without pruning, each of the 50 trees would be paired with all 50. Only the four with a near-duplicate page are.
    assert row_counts[0] < 10 * len(pages)


@pytest.mark.parametrize("with_link_counts", [False, True])
def test_empty_input(spark, with_link_counts):
    assert (
        jaccard_components(table(spark, []), with_link_counts=with_link_counts).count()
        == 0
    )


def test_job_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_matches_sql(
        jobs.ngram_jaccard_join(spark, data_dir), data_dir, jobs_sql.NGRAM_JACCARD_JOIN
    )
