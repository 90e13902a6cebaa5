"""Tests for the language identification and quality classifiers."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F

from gatewright.llm import jobs, quality
from gatewright.llm.boosted_trees import BoostingParams, grow_forest
from gatewright.llm.language_id import (
    INDEPENDENT_NGRAMS,
    fit_language_model,
    ngram_counts,
    with_language,
)
from gatewright.llm.quality import fit_quality_model, with_quality_score
from gatewright.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    tricky_texts,
    with_clashing_columns,
)
from tests.support import collect_by_key, read_records, rows, values

SYLLABLES = {
    "north": "kja ø ska tt ven",
    "south": "ña ció llo que a",
    "east": "жи ло ва ск ий",
}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@given(tricky_texts)
@settings(deadline=None)
def test_text_features_are_independent_of_other_rows(texts):
    column = pa.array(texts, pa.string())
    statistics, (buckets, counts, offsets) = compute_text_statistics(
        column
    ), ngram_counts(column)
    assert np.isfinite(statistics).all()
    for i, row_slice in enumerate(map(slice, offsets, offsets[1:])):
        assert (
            statistics[i].tolist()
            == compute_text_statistics(column[i : i + 1])[0].tolist()
        )
        assert dict(zip(buckets[row_slice], counts[row_slice])) == dict(
            zip(*ngram_counts(column[i : i + 1])[:2])
        )


def test_ngrams_are_counted_over_letters_and_word_boundaries():
    _, counts, _ = ngram_counts(pa.array(["  Abab, 12 ÉB!"]))
    normalized = "abab éb "
    expected = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    assert sorted(counts) == sorted(expected.values())


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["Où va, 42.\nOù va, 42.\n#"]))[0],
        )
    )
    expected = {
        "characters": 23,
        "words": 7,
        "lines": 3,
        "letter_share": 8 / 23,
        "capital_share": 1 / 4,
    }
    expected |= {
        "symbol_share": 5 / 23,
        "distinct_word_share": 4 / 7,
        "repeated_trigram_share": 1 / 5,
    }
    expected |= {
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
        "comma_share": 2 / 7,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_language_id_handles_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    labelled = [
        (generate_prose(rng, 60, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    labelled += [labelled[0], (None, "ghost"), ("123", "ghost"), (labelled[0][0], None)]
    model = fit_language_model(
        with_clashing_columns(
            spark.createDataFrame(labelled, "text string, lang string")
        )
    )
    assert model.languages == ["east", "north", "south"]

    mixed_text = generate_prose(
        rng, 50_000, syllables=SYLLABLES["north"]
    ) + generate_prose(rng, 150_000, syllables=SYLLABLES["south"])
    documents = table(
        spark, enumerate([*EDGE_CASE_TEXTS, "ЖИЛОВА", mixed_text])
    ).withColumn("score", F.lit("taken"))
    actual = collect_by_key(
        with_language(documents, model), "doc_id", "text", "lang_pred", "score"
    )
    for text, language, score in actual.values():
        has_letters = any(character.isalpha() for character in text or "")
        assert (
            (language in SYLLABLES and 1 / 3 <= score <= 1)
            if has_letters
            else (language, score) == ("und", 0)
        )
    assert [actual[len(EDGE_CASE_TEXTS) + n][1] for n in (0, 1)] == ["east", "south"]


def test_languages_and_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        normalized = re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
        return Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )

    rng = random.Random(3)
    syllables_by_lang = {"a": "ba ke di", "b": "ba ke lu", "c": "ke di é"}
    labelled = [
        (generate_prose(rng, 20, syllables=syllables_by_lang[lang]), lang)
        for lang in "aaaabbc"
    ]
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in labelled if label == lang), Counter()
        )
        for lang in syllables_by_lang
    }
    vocab = set().union(*counts.values())
    doc_counts = Counter(lang for _, lang in labelled)

    def predict(text: str) -> tuple:
        text_counts, log_joint = count_ngrams(text), {}
        for lang, lang_counts in counts.items():
            probs = {
                gram: (lang_counts[gram] + 0.1)
                / (lang_counts.total() + 0.1 * len(vocab))
                for gram in vocab & text_counts.keys()
            }
            log_likelihood = sum(
                text_counts[gram] * math.log(prob) for gram, prob in probs.items()
            )
            log_joint[lang] = (math.log(doc_counts[lang]) + log_likelihood) * min(
                INDEPENDENT_NGRAMS / text_counts.total(), 1
            )
        best_lang = max(log_joint, key=log_joint.get)
        return best_lang, pytest.approx(
            1
            / sum(
                math.exp(value - log_joint[best_lang]) for value in log_joint.values()
            ),
            rel=1e-4,
        )

    texts = [
        generate_prose(rng, rng.randint(1, 30), syllables="ba ke di lu é x")
        for _ in range(60)
    ]
    model = fit_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    actual = collect_by_key(
        with_language(table(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == dict(enumerate(map(predict, texts)))


@pytest.mark.parametrize(
    ("job", "name", "column", "folds", "held_out", "wrong"),
    [
        (jobs.language_id, "documents", "lang", 4, 2, "xx"),
        (jobs.quality_classifier, "labels", "quality", 5, 0, 0),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, samples, tmp_path, job, name, column, folds, held_out, wrong
):
    for table_name in ("documents", "labels"):
        original = pq.read_table(samples / "sf0.001" / f"{table_name}.parquet")
        overrides = {column: wrong} if table_name == name else {}
        altered = [
            row | overrides if assign_fold(row["doc_id"], folds) == held_out else row
            for row in original.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(altered, original.schema),
            tmp_path / f"{table_name}.parquet",
        )
    assert rows(job(spark, tmp_path)) == rows(job(spark, samples / "sf0.001"))


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(2)
    params = BoostingParams(trees=4, depth=3)
    points = rng.integers(0, 12, (600, 4)).astype(np.float32)
    labels = (
        rng.random(600) < (points[:, 0] * points[:, 2] + 3 * points[:, 1]) / 150
    ).astype(int)
    margins = np.full(600, np.log((labels.sum() + 1) / (600 - labels.sum() + 1)))

    def score_node(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

    def grow_tree(mask: np.ndarray, depth: int) -> None:
        splits = [
            (mask & (column <= value), mask & (column > value))
            for column in points.T
            for value in range(12)
        ]
        splits = [
            split for split in splits if min(map(np.sum, split)) >= params.min_leaf_rows
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if depth and sum(map(score_node, best_split)) > score_node(mask) + 1e-9:
            for child_mask in best_split:
                grow_tree(child_mask, depth - 1)
        else:
            margins[mask] -= (
                params.learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + params.l2)
            )

    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = probs - labels, probs * (1 - probs)
        grow_tree(np.ones(600, bool), params.depth)
    assert grow_forest(points, labels, params).probability(points) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_language_id_handles_ties_and_empty_input(spark):
    duplicate_texts = spark.createDataFrame(
        [("same text", "b"), ("same text", "a")], "text string, lang string"
    )
    assert rows(
        with_language(duplicate_texts, fit_language_model(duplicate_texts)),
        "lang_pred",
        "score",
    ) == {("a", 0.5): 2}
    empty_model = fit_language_model(duplicate_texts.filter("false"))
    assert rows(with_language(duplicate_texts, empty_model), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert not rows(with_language(table(spark, []), empty_model))


def test_language_id_accuracy_on_held_out_sample(spark, samples):
    actual = collect_by_key(
        jobs.language_id(spark, samples / "sf0.01"), "doc_id", "held_out", "lang_pred"
    )
    documents = read_records(samples / "sf0.01", "documents")
    assert all(
        actual[row["doc_id"]][0] == (assign_fold(row["doc_id"], 4) == 2)
        for row in documents
    )
    assert (
        np.mean(
            [
                actual[row["doc_id"]][1] == row["lang"]
                for row in documents
                if actual[row["doc_id"]][0]
            ]
        )
        > 0.98
    )


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    points = np.random.default_rng(1).random((4000, 5)).astype(np.float32)
    labels = ((points[:, 0] > 0.3) ^ (points[:, 3] > 0.6)).astype(int)
    forest = grow_forest(points[:3000], labels[:3000], BoostingParams())
    assert np.mean((forest.probability(points[3000:]) > 0.5) == labels[3000:]) > 0.97

    def predict_by_traversal(point: np.ndarray) -> float:
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probability(points[:50]).tolist() == pytest.approx(
        [predict_by_traversal(point) for point in points[:50]]
    )


def test_quality_model_trains_on_bounded_sample_of_dirty_labels(spark, monkeypatch):
    rng, training_sizes = random.Random(2), []
    monkeypatch.setattr(
        quality,
        "grow_forest",
        lambda *args: training_sizes.append(len(args[0])) or grow_forest(*args),
    )
    texts = {
        n: (
            generate_prose(rng, 80)
            if n % 3
            else generate_prose(rng, 80).upper().replace(" ", "!! ")
        )
        for n in range(300)
    }
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (400, generate_prose(rng, 150_000)),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [
        *[(n, int(n % 3 > 0)) for n in texts] * 2,
        (None, 1),
        (300, None),
        (301, 7),
        (999, 0),
    ]
    documents = with_clashing_columns(
        table(spark, [*texts.items(), *edge_cases])
    ).withColumn("quality", F.lit("taken"))
    forest = fit_quality_model(
        documents,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_training_rows=90,
    )

    scored = rows(with_quality_score(documents, forest), "doc_id", "score")
    scores = dict(scored.keys())
    assert training_sizes == [90] and scored.total() == len(texts) + len(edge_cases)
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[300] == scores[301] and scores[None] == scores[1]


def test_quality_score_is_one_half_without_labels(spark):
    forest = fit_quality_model(
        table(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert values(with_quality_score(table(spark, [(1, "text")]), forest), "score") == [
        0.5
    ]
    assert not rows(with_quality_score(table(spark, []), forest))


def test_quality_classifier_accuracy_on_held_out_sample(spark, samples):
    actual = collect_by_key(
        jobs.quality_classifier(spark, samples / "sf0.01"),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        row[::2] == (assign_fold(doc_id, 5) == 0, row[1] >= 0.3)
        for doc_id, row in actual.items()
    )
    held_out = [
        row
        for row in read_records(samples / "sf0.01", "labels")
        if actual[row["doc_id"]][0]
    ]
    assert (
        len(actual) == 1000
        and np.mean([actual[row["doc_id"]][2] == row["quality"] for row in held_out])
        > 0.93
    )
