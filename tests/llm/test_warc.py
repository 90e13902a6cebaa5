"""Tests for WARC reading, writing and deduplication. The pages and the truncated archive are synthetic."""

import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatewright.llm import frames, jobs, jobs_sql, warc
from gatewright.llm.task_files import create_whole
from tests.llm.made_up import table, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    get_physical_plan,
    rows,
    get_shuffle_write_bytes,
)

LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40


def pages(spark, page_rows: list[tuple]):
    url = F.when(
        F.col("page_id") != 1,
        F.concat(F.lit("http://example.org/a b\r\nWARC-Type: "), "page_id"),
    )
    return table(spark, page_rows, "page_id", "html").withColumn("url", url)


def test_payloads_and_revisit_references_round_trip(spark, tmp_path, large_plans):
    page_rows = [
        *[(n, LARGE) for n in range(-5, 60)],
        (70, SMALL),
        (71, SMALL),
        (80, TRICKY),
        (81, TRICKY),
    ]
    page_rows += [
        (90, None),
        (91, ""),
        (92, "y" * 9_000_000),
        (3, LARGE),
        (59, LARGE),
        (None, LARGE),
    ]
    archive_dir = warc.write_pages(
        with_clashing_columns(pages(spark, page_rows)), str(tmp_path / "my archive")
    )
    resolved_df = warc.resolve_revisits(
        warc.read_records(spark, archive_dir), with_payload=True
    )

    expected = Counter()
    for page_id, text in page_rows:
        payload = (text or "").encode()
        canonical_id = {LARGE: 59, TRICKY: 81}.get(text)
        type_and_ref = (
            ("response", None)
            if canonical_id is None or page_id in (None, canonical_id)
            else ("revisit", canonical_id)
        )
        expected[
            page_id,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        ] += 1
    assert (
        rows(
            resolved_df,
            "page_id",
            "payload",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
    records = collect_by_key(
        resolved_df, "record_id", "page_id", "refers_to", "refers_to_record"
    )
    assert all(
        records[record_id][0] == page_id
        for _, page_id, record_id in records.values()
        if page_id is not None
    )


@pytest.mark.parametrize(
    "filter_words", [1, frames.ID_FILTER_WORDS], ids=["filters overfull", "as they are"]
)
def test_write_avoids_shuffling_payloads(spark, monkeypatch, large_plans, filter_words):
    monkeypatch.setattr(frames, "ID_FILTER_WORDS", filter_words)
    page_rows = [
        (n, random.Random(n % 450).randbytes(10_000).hex()) for n in range(500)
    ]
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    archive_dir = warc.write_pages(pages(spark, page_rows))
    assert (
        filter_words == 1
        or get_shuffle_write_bytes(spark) - shuffle_bytes_before < 0.03 * 500 * 20_000
    )
    resolved_df = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    assert collect_by_key(resolved_df, "page_id", "refers_to") == {
        n: n + 450 if n < 50 else None for n in range(500)
    }


def test_payload_is_deduplicated_and_revisit_references_response(spark, out):
    warc.write_pages(
        pages(spark, [(1, LARGE), (2, LARGE)]),
        out,
        captured=datetime(2024, 5, 6, 7, tzinfo=UTC),
    )
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(out).glob("*.warc.gz")
    ).decode()
    headers = [
        dict(re.findall(r"(\S+): (.*)\r\n", header))
        for header in re.findall(r"WARC/1.1\r\n((?:.+\r\n)+)", text)
    ]
    by_type = {header["WARC-Type"]: header for header in headers}
    revisit = by_type["revisit"]
    response = by_type["response"]
    assert text.count(LARGE) == 1 and len(
        {header["WARC-Record-ID"] for header in headers}
    ) == len(headers)
    assert (
        revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
        and revisit["WARC-Target-URI"] == "about:blank"
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == "http://example.org/a%20b%0D%0AWARC-Type:%202"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-05-06T07:00:00Z"
    )


def test_merges_with_third_party_archive(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\n\n" + LARGE.encode()
    header = "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    header += f"WARC-Page-ID: 9\r\nContent-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    external_path = tmp_path / "foreign.warc"
    external_path.write_bytes(f"{header}\r\n\r\n".encode() + block + b"\r\n\r\n")
    archive_dir = warc.write_pages(pages(spark, [(1, LARGE), (2, LARGE), (3, SMALL)]))

    merged_df = warc.resolve_revisits(
        warc.read_records(
            spark, warc.merge_archives(spark, [archive_dir, str(tmp_path)])
        )
    )
    assert set(rows(merged_df, "page_id", "refers_to")) == {
        (1, 9),
        (2, 9),
        (3, None),
        (9, None),
    }
    external_path.write_bytes(external_path.read_bytes()[:-20])
    with pytest.raises(Exception, match="cut off"):
        warc.read_records(spark, str(tmp_path)).count()


def test_join_is_salted_for_skewed_payload_below_revisit_threshold(spark, large_plans):
    archive_dir = warc.write_pages(
        pages(
            spark, [*[(n, "Not found") for n in range(200)], (300, LARGE), (301, LARGE)]
        )
    )
    resolved_df = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    assert re.search(r"SortMergeJoin .*_salt.*LeftSemi", get_physical_plan(resolved_df))
    assert rows(resolved_df, "record_type", "refers_to") == {
        ("response", None): 201,
        ("revisit", 301): 1,
    }


def test_resolve_revisits_overwrites_existing_output_columns(spark, large_plans):
    records_df = warc.read_records(
        spark, warc.write_pages(pages(spark, [(1, LARGE), (2, LARGE)]))
    )
    conflicting_df = with_clashing_columns(records_df).withColumns(
        {name: F.lit("?") for name in ("refers_to", "payload_bytes")}
    )
    actual = rows(
        warc.resolve_revisits(conflicting_df),
        "page_id",
        "refers_to",
        "payload_bytes",
        "key",
    )
    assert set(actual) == {(1, 2, 1000, "key"), (2, None, 1000, "key")}


def test_failed_task_leaves_no_visible_partial_file(spark, out):
    with (
        pytest.raises(OSError, match="lost"),
        create_whole(f"file:{out}", "part.warc") as file,
    ):
        file.write(b"WARC/1.1\r\n")
        raise OSError("lost")
    assert not rows(warc.read_records(spark, out))


def test_handles_empty_input(spark):
    assert not rows(
        warc.resolve_revisits(
            warc.read_records(spark, warc.write_pages(pages(spark, [])))
        )
    )


def test_warc_revisits_job_matches_sql(spark, samples):
    assert_matches_sql(
        jobs.warc_revisits(spark, samples / "sf0.01"),
        samples / "sf0.01",
        jobs_sql.WARC_REVISITS,
    )
