"""Tests for the license scan, checked against brute-force template matching. The edited notices are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatewright.llm import jobs, jobs_sql, licenses
from gatewright.llm.license_templates import (
    NOTICES,
    TEMPLATES,
    Template,
    tokenize_words,
)
from gatewright.llm.licenses import with_licenses, compute_idf_weights
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, collect_by_key, get_physical_plan, rows


def brute_force(text: str | None, weights: dict[str, int]) -> tuple:
    words, matches = tokenize_words(text or ""), []

    def occurs_near(phrase: list[str], pos: int, drift: int) -> bool:
        return any(
            words[i : i + len(phrase)] == phrase
            for i in range(max(pos - drift, 0), pos + drift + 1)
        )

    def sum_weights(phrase: list[str]) -> int:
        return sum(weights[word] for word in phrase)

    for template in TEMPLATES:
        offset, anchor = max(
            template.key_phrases, key=lambda phrase: sum_weights(phrase[1])
        )
        for start in (
            pos - offset for pos in range(len(words)) if occurs_near(anchor, pos, 0)
        ):
            matched_words = [
                word
                for pos, word in enumerate(template.words)
                if occurs_near([word], start + pos, template.drift)
            ]
            score = sum_weights(matched_words) / sum_weights(template.words)
            if score >= 0.7 and all(
                occurs_near(key, start + pos, template.drift)
                for pos, key in template.key_phrases
            ):
                matches.append(
                    (
                        max(start, 0),
                        template.label,
                        template.kind,
                        float(f"{score:.12g}"),
                    )
                )
    return len(words), tuple(sorted(matches))


def add_noise(rng: random.Random, words: list[str]) -> str:
    words = list(words)
    for _ in range(rng.randrange(2 + len(words) // 5)):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["the", "license", "other"], k=rng.randint(0, 2)
        )
    return rng.choice([" ", "\n * ", "-"]).join(
        rng.choice([word, word.upper()]) for word in words
    )


def test_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                generate_prose(rng, rng.randrange(3)),
                *[add_noise(rng, rng.choice(TEMPLATES).words) for _ in range(3)],
            ]
        )
        for _ in range(400)
    ]
    documents = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "cc cc by cc by by",
                "MİT License",
                "mit licenseé",
                "license mit",
            ]
        )
    ]
    documents += [documents[0], (1, "MIT License"), (None, "apache_license")]
    input_df = with_clashing_columns(table(spark, documents)).withColumns(
        {"words": F.lit(1), "licenses": F.lit(2)}
    )
    result_df = with_licenses(input_df)
    weights = compute_idf_weights(input_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "words",
        "licenses",
        "n_words",
    ]
    expected = Counter(
        (doc_id, *brute_force(text, weights)) for doc_id, text in documents
    )
    assert rows(result_df, "doc_id", "n_words", "licenses") == expected


def test_notice_match_tolerates_edits_but_requires_key_phrases(spark):
    notice = re.sub(r"[\[\]]", "", NOTICES["gpl-3.0"])
    texts = [
        notice,
        "# "
        + notice.replace("This program", "The Frobnicator toolkit").replace(
            "Foundation", "Foundation, Inc."
        ),
        notice.replace("version 3", "version 2"),
        notice.replace("GNU General", "GNU Lesser General"),
        NOTICES["bsd"].replace("are permitted", "are not permitted"),
    ]
    matches = collect_by_key(
        with_licenses(table(spark, enumerate(texts))), "doc_id", "licenses"
    )
    labels = [[label for _, label, _, _ in matches[n]] for n in range(len(texts))]
    assert labels == [
        ["gpl-3.0", "gpl"],
        ["gpl-3.0", "gpl"],
        ["gpl-2.0", "gpl"],
        ["lgpl"],
        [],
    ]
    assert matches[0][0] == (0, "gpl-3.0", "notice", 1.0) and 0.7 < matches[1][0][3] < 1


def test_recognizes_license_conditions_abbreviations_and_spellings(spark):
    expected = {
        "CC BY-NC-ND 4.0": {"cc-by", "cc-by-nc", "cc-by-nc-nd"},
        "Creative Commons Attribution-NonCommercial-ShareAlike": {
            "cc-by-nc",
            "cc-by-nc-sa",
        },
        "under the GNU General Public Licence, version 3": {"gpl", "gpl-3.0"},
        "GPLv2+ or LGPLv2.1": {"gpl-2.0", "lgpl"},
        "SPDX-License-Identifier: EUPL-1.2": {"eupl"},
        "a driving licence, and the eclipse in public": set(),
    }
    expected |= {
        NOTICES[label]: {label} for label in ("bsl-1.0", "mit", "mpl-2.0", "zlib")
    }
    labels_by_text = collect_by_key(
        with_licenses(table(spark, enumerate(expected))), "text", "licenses.label"
    )
    assert {text: set(labels) for text, labels in labels_by_text.items()} == expected


def test_inverted_index_contains_words_rare_in_corpus(spark):
    templates = [Template("own", "free for all and sundry")]
    weights = compute_idf_weights(
        table(spark, enumerate(["free for all", "for all and", "all for one and"])),
        templates,
    )
    assert set(licenses._build_postings(templates, weights)) == {"sundry", "free"}


def test_long_text_of_repeated_license_words(spark):
    result_df = with_licenses(
        table(spark, [(1, "MIT License " * 100_000 + "license " * 100_000)])
    )
    assert list(rows(result_df.select("n_words", F.size("licenses")))) == [
        (300_000, 100_000)
    ]


def test_accepts_empty_input_and_rejects_empty_key_phrase(spark):
    assert not rows(with_licenses(table(spark, [])))
    with pytest.raises(ValueError, match="no word"):
        Template("none", "some words and [...]")


def test_job_matches_reference_sql_without_shuffles_or_python_udfs(spark, samples):
    result_df = jobs.license_scan(spark, samples / "sf0.01")
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result_df))
    assert get_physical_plan(result_df).count("regexp_extract_all") == 1
    assert_matches_sql(
        result_df.drop("labels", "score"), samples / "sf0.01", jobs_sql.LICENSE_FAMILIES
    )
    expected_subset = {
        ("", "", 0),
        ("", "all-rights-reserved", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("gpl", "gpl,gpl-3.0", 1),
    }
    assert expected_subset < set(rows(result_df, "base_labels", "labels", "score"))
