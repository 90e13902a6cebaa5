"""Tests for line-level deduplication."""

import random
import string
from collections import Counter, defaultdict

from gatewright.llm import jobs, jobs_sql
from gatewright.llm.line_dedup import compute_keep_bitmaps, remove_duplicate_lines
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    rows,
    settings,
    get_shuffle_write_bytes,
)

NOTICE = "Twenty characters: é"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(documents: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    expected = Counter()
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(ids := doc_ids_by_line[normalize(line)]) < 3
            or doc_id in (None, max(ids))
        ]
        expected[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return expected


def test_keep_bitmaps_at_length_and_document_count_thresholds(spark):
    documents = [
        (
            1,
            f"{NOTICE}\n{NOTICE[1:]}\nown\n\t{NOTICE.lower()} \r\nonly two documents have this",
        ),
        (
            2,
            f"own\n{NOTICE}\n{NOTICE}\n{NOTICE[1:]}\n{NOTICE.upper()}\nonly two documents have this",
        ),
        (3, f"{NOTICE}\n{NOTICE[1:]}\n{NOTICE}"),
    ]
    bitmaps = collect_by_key(
        compute_keep_bitmaps(table(spark, documents)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "keep_runs",
    )
    assert bitmaps == {
        1: (5, 2, (0, 0, 1, 3, 4, 5)),
        2: (6, 2, (0, 1, 3, 6)),
        3: (3, 0, (0, 3)),
    }


def test_matches_brute_force_when_lines_span_batches_and_tasks(spark, large_plans):
    rng = random.Random(1)
    line_pool = (
        [generate_prose(rng, 5) for _ in range(150)]
        + [NOTICE] * 70
        + [f" {NOTICE}\r", "", "short"]
    )
    documents = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 5))))
        for n in range(-20, 200)
    ]
    documents += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (400, "\n".join([NOTICE, "x"] * 700)),
        (2**63 - 1, NOTICE),
    ]
    documents += [
        *documents[:9],
        (5, line_pool[0]),
        (None, NOTICE),
        (None, None),
        (401, "y" * 2_000_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduped_df = remove_duplicate_lines(
            with_clashing_columns(table(spark, documents)), with_counts=True
        )
        assert rows(
            deduped_df, "doc_id", "text", "n_lines", "n_dropped"
        ) == brute_force(documents)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]


def test_document_counts_once_when_duplicate_lines_span_batches(spark):
    documents = [(1, "\n".join([NOTICE] * 10)), (2, NOTICE)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_by_key(
            compute_keep_bitmaps(table(spark, documents)), "doc_id", "n_dropped"
        ) == {1: 0, 2: 0}
        assert collect_by_key(
            compute_keep_bitmaps(table(spark, documents), min_documents=2),
            "doc_id",
            "n_dropped",
        ) == {1: 10, 2: 0}


def test_unchanged_texts_are_not_shuffled(spark, large_plans):
    texts = [
        random.Random(n).randbytes(10_000).hex() + f"\n{NOTICE}" * (n < 25)
        for n in range(500)
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    deduped_rows = rows(remove_duplicate_lines(table(spark, enumerate(texts))), "text")
    assert (
        sum(NOTICE in text for (text,) in deduped_rows) == 1
        and get_shuffle_write_bytes(spark) - bytes_before < 0.1 * 500 * 20_000
    )


def test_empty_input(spark):
    assert remove_duplicate_lines(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, samples):
    assert_matches_sql(
        jobs.line_dedup(spark, samples / "sf0.01"),
        samples / "sf0.01",
        jobs_sql.LINE_DEDUP,
    )
