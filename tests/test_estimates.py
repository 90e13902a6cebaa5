"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatewright.jobs import estimates
from gatewright.jobs.shared_sql import LOGINS_CTE
from gatewright.operators import sketches
from tests.made_up import NOW
from tests.support import as_multiset, collect_by_key, read_records, rows, run_sql


@pytest.fixture(params=["sample", "hostile", "empty"])
def folder(request, samples) -> str:
    return (
        str(samples / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_active_users(spark, folder, out):
    sql = f"""
        WITH {LOGINS_CTE}
        SELECT grain, date_trunc(grain, date_heure)::DATE, count(*), count(DISTINCT utilisateur_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM logins) GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in as_multiset(run_sql(folder, sql))}
    estimated = {
        row[:3]: row[3]
        for row in rows(estimates.approx_active_users(spark, folder, out))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[period] - user_count) <= max(2, 0.05 * user_count)
        for period, user_count in exact.items()
    )
    assert spark.read.parquet(f"{out}/daily_sketches").count() == sum(
        grain == "day" for grain, _, _ in exact
    )


def assert_heavy_hitters(estimated: dict, exact: Counter) -> None:
    total = exact.total()
    assert {
        email for email, count in exact.items() if count * 500 >= total
    } <= estimated.keys()
    for email, (estimate, reported_total) in estimated.items():
        assert reported_total == total <= exact[email] * 1000
        assert abs(estimate - exact[email]) * 1000 <= total


def test_top_failed_emails(spark, folder):
    exact = Counter(
        row["email_tentative"]
        for row in read_records(folder, "logs_connexion")
        if not row["succes"]
    )
    estimated_df = estimates.approx_top_failed_emails(spark, folder)
    assert_heavy_hitters(collect_by_key(estimated_df, *estimated_df.columns), exact)


def test_top_failed_emails_when_cardinality_exceeds_sketch_capacity(spark):
    exact = Counter({f"busy{n}": 200 * n for n in range(1, 30)}) + Counter(
        map(str, range(1_000_000))
    )
    frequent_df = spark.range(1, 30).select(
        F.explode(F.expr("array_repeat('busy' || id, int(200 * id))"))
    )
    log_df = frequent_df.union(
        spark.range(1_000_000).select(F.col("id").cast("string"))
    ).toDF("email_tentative")
    estimated_df = sketches.find_top_failed_emails(
        log_df.withColumn("succes", F.lit(False))
    )
    assert_heavy_hitters(collect_by_key(estimated_df, *estimated_df.columns), exact)


def test_login_gap_quantiles(spark, folder):
    sql = f"""
        WITH {LOGINS_CTE}
        SELECT date_trunc('month', date_heure)::DATE, list(gap // 1000000 ORDER BY gap)
        FROM (SELECT *, epoch_us(date_heure) - lag(epoch_us(date_heure))
                            OVER (PARTITION BY utilisateur_id ORDER BY date_heure, id) AS gap FROM logins)
        WHERE gap IS NOT NULL GROUP BY ALL"""
    exact = dict(as_multiset(run_sql(folder, sql)).keys())
    estimated = estimates.approx_login_gap_quantiles(spark, folder)
    estimated = collect_by_key(estimated, *estimated.columns)
    assert estimated.keys() == exact.keys()
    for month, (count, within_day, *quantiles) in estimated.items():
        gaps = exact[month]
        assert (count, within_day) == (len(gaps), sum(gap < 86_400 for gap in gaps))
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                gaps[math.ceil((level - 0.005) * count) - 1]
                <= value
                <= gaps[math.ceil((level + 0.005) * count) - 1]
            )


def test_token_prefilter(spark, folder, out):
    active_tokens = {
        row["token"]
        for row in read_records(folder, "sessions")
        if row["actif"] and row["date_expiration"] > NOW
    }
    tokens = {
        row["request_id"]: row["token"]
        for row in read_records(folder, "api_requests")
        if row["token"]
    }
    results = collect_by_key(
        estimates.approx_token_prefilter(spark, folder, out), "request_id", "maybe_live"
    )

    assert results.keys() == tokens.keys()
    assert all(
        results[request_id]
        for request_id, token in tokens.items()
        if token in active_tokens
    )
    false_positives = {
        token for request_id, token in tokens.items() if results[request_id]
    } - active_tokens
    assert len(false_positives) <= max(
        3, 0.01 * len(set(tokens.values()) - active_tokens)
    )
    assert (
        sum(path.stat().st_size for path in Path(out).rglob("*") if path.is_file())
        <= 4 * len(active_tokens) + 4096
    )


def test_token_prefilter_with_many_invalid_tokens(spark, large_plans):
    tokens_df = spark.range(200_000).selectExpr(
        "id AS request_id", "md5(string(id)) AS token"
    )
    sessions_df = tokens_df.selectExpr(
        "token",
        "request_id < 50000 AS actif",
        "timestamp_ntz'2025-01-01' AS date_expiration",
    )
    matched_df = sketches.probe_token_filter(
        sketches.build_token_bloom_filter(sessions_df, NOW), tokens_df
    ).filter("maybe_live")
    counts = collect_by_key(
        matched_df.groupBy((F.col("request_id") < 50_000).alias("live")).count(),
        "live",
        "count",
    )
    assert counts[True] == 50_000 and counts.get(False, 0) < 150
