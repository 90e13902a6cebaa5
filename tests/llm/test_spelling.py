"""Tests for spelling variants, checked against an all-pairs comparison. All words and misspellings are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewright.llm import jobs
from gatewright.llm.spelling import find_one_edit_pairs, find_spelling_variants
from gatewright.llm.variable_grams import Rings
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import read_records, rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class ExactDictionary:
    """Exact set of the grams that occur more than ``max_list`` times in ``words``."""

    def __init__(self, words: list[str], max_list: int) -> None:
        grams, counts = np.unique(
            Rings(pa.array(words)).extensible_grams(), return_counts=True
        )
        self.frequent = grams[counts > max_list]

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        return np.isin(grams, self.frequent)


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    shorter, longer = sorted([left, right], key=len)
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        len(longer) == len(shorter) + 1
        and shorter[prefix_len:] == longer[prefix_len + 1 :]
    )


def brute_force(texts: list[str | None]) -> Counter:
    token_counts = Counter(
        token.translate(LOWER)
        for text in texts
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    counts = {
        word: count
        for word, count in token_counts.items()
        if len(word) >= 7 and count >= 2
    }
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) <= 1 and one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word in counts
    )


@given(
    st.lists(st.text("ab\0é", min_size=1, max_size=14), min_size=1, max_size=30),
    st.integers(0, 3),
    st.data(),
)
@settings(deadline=None)
def test_single_edit_respects_affected_gram_bound_and_preserves_a_probe_gram(
    words, max_list, data
):
    word = words[0]
    n_inserted = data.draw(st.integers(0, 1))
    pos = data.draw(st.integers(0, len(word) - 1 + n_inserted))
    edited_word = (
        word[:pos] + data.draw(st.sampled_from("abc")) + word[pos + 1 - n_inserted :]
    )
    dictionary = ExactDictionary([*words, edited_word], max_list)

    original = Rings(pa.array(words)).decompose(dictionary, n_inserted)
    edited = Rings(pa.array([edited_word])).decompose(dictionary, 0)
    is_preserved = np.isin(original.grams, edited.grams) & (original.rings.word == 0)
    assert (
        len(word) + 1 - is_preserved.sum() <= original.most_affected()[0] <= len(word)
    )
    assert is_preserved[original.unbreakable()].any()


def test_posting_lists_stay_short_when_words_share_a_prefix():
    words = [
        "internationali" + "".join(suffix) for suffix in product("abcdef", repeat=5)
    ]
    postings = Rings(pa.array(words)).decompose(ExactDictionary(words, 8), 0)
    assert (
        np.unique(postings.grams, return_counts=True)[1].max() <= 8
        and len(set(postings.lengths)) > 3
    )


def test_one_edit_pairs_match_brute_force(spark, large_plans):
    rng = random.Random(1)
    words = {"".join(rng.choices("ab🙂", k=rng.randint(1, 8))) for _ in range(1200)}
    words |= {
        "a common stem " + "".join(rng.choices("abcd", k=rng.randint(2, 4)))
        for _ in range(400)
    }
    input_df = table(
        spark, enumerate([*words, *sorted(words)[:20], None, ""]), column="word"
    )
    expected = Counter(
        pair for pair in combinations(sorted(words), 2) if one_edit_apart(*pair)
    )
    assert (
        rows(find_one_edit_pairs(with_clashing_columns(input_df), max_list=3))
        == expected
    )


def test_corrections_and_roots_match_brute_force(spark, either_plans):
    long_word = "".join(random.Random(2).choices("ab", k=30_000))
    counts = {
        "spelling": 20_000,
        "speling": 2000,
        "spelink": 200,
        "spelinks": 20,
        "spolinks": 2,
        "spolinky": 1,
    }
    counts |= {
        "tiebreaka": 30,
        "tiebreakb": 30,
        "tiebreaké": 30,
        "tiebreak": 3,
        "tiebreakc": 4,
        "tiebraek": 2,
    }
    counts |= {
        "Étrange": 50,
        "étrange": 5,
        "ÉTRANGE": 1,
        "sixsix": 90,
        "sixsixx": 2,
        "a×b÷cde": 2,
        "ŁódźŁódź": 9,
    }
    counts |= {
        long_word: 20,
        long_word[:17_000] + long_word[17_001:]: 2,
        "a" * 5000: 2,
        "a" * 5001: 2,
    }
    texts = [
        *[f"{word}1" * count for word, count in counts.items()],
        *EDGE_CASE_TEXTS,
        "repeated row",
        "repeated row",
    ]
    actual = rows(
        find_spelling_variants(
            with_clashing_columns(table(spark, [(None, text) for text in texts]))
        )
    )
    assert actual == brute_force(texts)
    assert ("spolinks", "spelinks", "spelling", 2, 1, 20) in actual
    assert ("tiebreak", *["tiebreaka"] * 2, 3, 4, 30) in actual


def test_empty_input(spark):
    assert not rows(find_spelling_variants(table(spark, [])))


def test_job_matches_brute_force(spark, samples):
    texts = [row["text"] for row in read_records(samples / "sf0.001", "documents")]
    assert rows(jobs.spelling_variants(spark, samples / "sf0.001")) == brute_force(
        texts
    )
