"""Tests for benchmark decontamination."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewright.llm import decontamination, jobs
from gatewright.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bound
from gatewright.llm.decontamination import (
    MatchCriteria,
    find_benchmark_matches,
    find_shared_ngrams,
    remove_contaminated,
)
from gatewright.llm.seeds import tokenize_lowercase
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
    words,
)
from tests.support import read_records, rows, values

sequences = st.lists(st.integers(1, 4), min_size=1, max_size=20)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item, 1):
        for j, passage_token in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i][j] = max(
                0, diagonal, scores[i - 1][j] + GAP, scores[i][j - 1] + GAP
            )
    return max(map(max, scores))


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
@settings(deadline=None)
def test_alignment_scores_and_spans_match_smith_waterman(pairs):
    alignments = align(
        [np.array(item) for item, _ in pairs],
        [np.array(passage) for _, passage in pairs],
    )
    for (item, passage), score, start, end in zip(pairs, *alignments):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
@settings(deadline=None)
def test_alignment_score_never_exceeds_upper_bound(pairs):
    items, passages = (
        tokenize_lowercase(pa.array([str(sequence) for sequence in side]))[1]
        for side in zip(*pairs)
    )
    assert all(
        score_upper_bound(items, passages)
        >= [reference_alignment_score(*pair) for pair in pairs]
    )


def test_shared_boilerplate_is_reported_once_and_not_aligned(
    spark, monkeypatch, large_plans
):
    # The instruction, benchmark items and copies are synthetic.
    rng = random.Random(3)
    passage_counts = []
    original_passages = decontamination._passages

    def passages_spy(positions, seeds):
        passage_counts.append(original_passages(positions, seeds).count())
        return original_passages(positions, seeds)

    monkeypatch.setattr(decontamination, "_passages", passages_spy)
    instruction = (
        "read the text with care and then say which of the following answers is right"
    )
    items = {
        n: f"{instruction} start{n} " + " ".join(words(rng, 20)) for n in range(100)
    } | {100: "say which of the"}
    boilerplate = {n: f"so {instruction[:-9]} he said" for n in range(200)} | {
        200: f"{instruction} start7 and no more"
    }
    copies = {
        300: f"{items[5]} and again {items[5]}",
        301: items[6].removeprefix(instruction),
    }
    documents_df = table(
        spark,
        (
            boilerplate
            | copies
            | {n: "which of the following" for n in range(400, 900)}
        ).items(),
    )
    benchmark_df, questions_df = (
        table(spark, list(items.items())[:count], "item_id") for count in (101, 100)
    )

    matches_df = find_benchmark_matches(documents_df, benchmark_df)
    assert set(
        rows(matches_df.filter("item_id < 100"), "doc_id", "item_id", "start_word")
    ) == {(300, 5, 38), (301, 6, 0)}
    assert (
        values(matches_df.filter("item_id = 100"), "doc_id") == [*boilerplate, 300]
        and passage_counts[0] < len(boilerplate) + 10
    )

    shared_ngrams = rows(find_shared_ngrams(documents_df, questions_df))
    assert (
        sorted(row[0] for row in shared_ngrams) == [*boilerplate, 300]
        and (0, 1, 14, 100) in shared_ngrams
    )
    clean_df = remove_contaminated(
        documents_df, questions_df, shared_wording_counts=True
    )
    assert values(clean_df, "doc_id") == list(range(400, 900))


def test_recall_against_brute_force_alignment(spark):
    # The items and edited copies are synthetic, with a vocabulary small enough that most trigrams are frequent.
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(40)]

    def sample_words(count: int) -> list[str]:
        return rng.choices(vocabulary, [0.78**rank for rank in range(40)], k=count)

    def apply_edits(item: list[str], edit_rate: float) -> list[str]:
        edits = [
            rng.choice([[], ["x"], [word, "x"]]) if rng.random() < edit_rate else [word]
            for word in item
        ]
        return [word for edit in edits for word in edit]

    items = [sample_words(40) for _ in range(400)]
    copies = [
        ["before", *apply_edits(item, rng.uniform(0, 0.3)), "after"]
        for item in items[:120]
    ]
    pairs = [
        (doc_id, item_id)
        for doc_id in range(len(copies))
        for item_id in range(len(items))
    ]
    item_hashes, doc_hashes = (
        [np.array([hash(word) for word in text]) for text in side]
        for side in (items, copies)
    )
    scores = align(
        [item_hashes[item_id] for _, item_id in pairs],
        [doc_hashes[doc_id] for doc_id, _ in pairs],
    ).score
    expected = {(*pair, score) for pair, score in zip(pairs, scores) if score >= 40}

    documents_df = table(spark, enumerate(map(" ".join, copies)))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), "item_id")
    results = [
        find_benchmark_matches(
            documents_df, benchmark_df, MatchCriteria(enough_words=20, max_items=cap)
        )
        for cap in (8, None)
    ]
    capped, uncapped = (
        set(rows(matches_df, "doc_id", "item_id", "score")) for matches_df in results
    )
    assert capped <= uncapped <= expected and len(capped) >= 0.95 * len(expected) > 90


def test_detects_edited_copies_and_ignores_incidental_overlap(spark, large_plans):
    rng = random.Random(1)
    item = words(rng, 40)
    frequent_item = words(rng, 20)
    short_item = ["où", "est", "passée", "l", "été"]
    copies = {
        1: item,
        2: [f"“{word.upper()}”,\n" for word in item],
        3: ["changed" if i % 5 == 2 else word for i, word in enumerate(item)],
        4: [word for i, word in enumerate(item) if i % 6 != 3],
        5: [f"{word} added" if i % 5 == 0 else word for i, word in enumerate(item)],
        6: item[20:] + item[:20],
        7: item[10:23],
        8: [*words(rng, 200_000), *item],
    }
    clean = {
        20: item[10:17],
        21: item[::-1],
        22: item[:6] + words(rng, 90) + item[-6:],
        23: short_item[:4],
    }
    passages = (
        copies
        | clean
        | {9: ["Où est passée l’ÉTÉ ?"]}
        | {n: frequent_item for n in range(100, 200)}
    )
    documents = [
        (n, " ".join([*words(rng, 30), *passage, *words(rng, 30)]))
        for n, passage in passages.items()
    ]
    documents += [
        *[(n, generate_prose(rng, 200)) for n in range(200, 400)],
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    documents += [documents[0], (1, "another text"), (None, " ".join(item))]
    items = [
        (1, " ".join(item)),
        (2, " ".join(frequent_item)),
        (3, " ".join(short_item)),
        (4, " ".join(short_item)),
    ]
    items += [items[0], (5, None), (6, ""), (7, "one two"), (None, documents[-20][1])]

    benchmark_df = with_clashing_columns(table(spark, items, "item_id"))
    matches = list(
        rows(
            find_benchmark_matches(
                with_clashing_columns(table(spark, documents)), benchmark_df
            )
        ).elements()
    )
    expected = [
        *[(n, 1) for n in copies],
        (9, 3),
        (9, 4),
        *[(n, 2) for n in range(100, 200)],
    ]
    assert sorted(row[:2] for row in matches) == expected
    assert {
        (1, 1, 80, 1.0, 30, 70),
        (3, 1, 56, 0.7, 30, 70),
        (8, 1, 80, 1.0, 200_030, 200_070),
    } < set(matches)


@pytest.mark.parametrize("times", [1, 100])
def test_detects_dense_edits_and_short_excerpts_at_any_frequency(
    spark, either_plans, times
):
    # The items and edited copies are synthetic.
    rng, leaks = random.Random(2), []
    for length in (60, 200):
        reworded, quoted = words(rng, length), words(rng, length)
        leaks.append(
            (
                reworded,
                ["changed" if i % 4 == 3 else word for i, word in enumerate(reworded)],
            )
        )
        leaks.append((quoted, quoted[20:33]))

    documents, expected = [], []
    for item_id, (item, copy) in enumerate(leaks):
        score = reference_alignment_score(item, copy)
        for n in range(times):
            expected.append((len(documents), item_id, score, n))
            documents.append(
                (len(documents), " ".join([*["before"] * n, *copy, "after"]))
            )
    benchmark_df = table(
        spark, enumerate(" ".join(item) for item, _ in leaks), "item_id"
    )
    matches = rows(
        find_benchmark_matches(table(spark, documents), benchmark_df),
        "doc_id",
        "item_id",
        "score",
        "start_word",
    )
    assert sorted(matches.elements()) == expected


def test_single_intact_seed_aligns_full_copy_despite_insertions(spark, large_plans):
    # The item and edited copies are synthetic. The item starts and ends with the same trigram.
    item = [f"word{i % 57}" for i in range(60)]
    padded = [word + " added" * (1 + i % 2) for i, word in enumerate(item)]
    copies = [
        [*padded[:i], *item[i : i + 2], *padded[i + 2 :]] for i in (0, 2, 30, 54, 57)
    ]
    copies.append(
        ["changed" if i and i % 3 == 0 else word for i, word in enumerate(item)]
    )
    texts = [" ".join([*["before"] * 200, *copy, *["after"] * 200]) for copy in copies]

    matches_df = find_benchmark_matches(
        table(spark, enumerate(texts)), table(spark, [(1, " ".join(item))], "item_id")
    )
    expected = [
        (n, reference_alignment_score(item, text.split()))
        for n, text in enumerate(texts)
    ]
    assert sorted(rows(matches_df, "doc_id", "score").elements()) == expected


def test_empty_documents_or_benchmark(spark):
    records = [(1, "three words here")]
    assert (
        find_benchmark_matches(
            table(spark, []), table(spark, records, "item_id")
        ).count()
        == 0
    )
    assert (
        list(
            rows(
                remove_contaminated(table(spark, records), table(spark, [], "item_id"))
            )
        )
        == records
    )


def test_job_matches_normalized_substring_search(spark, samples):
    data_dir = samples / "sf0.01"

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_records(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_records(data_dir, "documents")
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    assert (
        expected
        and set(
            rows(jobs.benchmark_decontamination(spark, data_dir), "doc_id", "item_id")
        )
        == expected
    )
