"""Jobs that compute approximate results from sketches instead of exact counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gatewright.functions.text import is_blank
from gatewright.jobs import SNAPSHOT_TIME
from gatewright.operators import sketches
from gatewright.plans.staging import materialize
from gatewright.schema import API_REQUESTS, SESSIONS
from gatewright.sources.files import resolve_output_dir
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import read_snapshot


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``daily_sketches`` and use them to estimate daily, weekly and monthly active users."""
    daily_sketches = sketches.build_daily_user_sketches(
        read_snapshot(spark, data_dir).log
    )
    return sketches.estimate_active_users(
        materialize(
            daily_sketches, f"{resolve_output_dir(spark, out_dir)}/daily_sketches"
        )
    )


def approx_top_failed_emails(
    spark: SparkSession, data_dir: str, share: float = sketches.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the emails with the most failed logins (heavy hitters), using a bounded number of counters."""
    return sketches.find_top_failed_emails(read_snapshot(spark, data_dir).log, share)


def approx_login_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the time between a user's logins, to assess the 24-hour session lifetime."""
    return sketches.estimate_login_gap_quantiles(read_snapshot(spark, data_dir).log)


def approx_token_prefilter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write ``token_filter``, a Bloom filter for gateways to reject invalid tokens, and check requests against it."""
    bloom_filter = sketches.build_token_bloom_filter(
        read_snapshot(spark, data_dir).read_since(SESSIONS, now.date()), now
    )
    materialized_filter = materialize(
        bloom_filter, f"{resolve_output_dir(spark, out_dir)}/token_filter"
    )
    requests = read_input(spark, feed_dir or data_dir, API_REQUESTS).filter(
        ~is_blank("token")
    )
    return sketches.probe_token_filter(
        materialized_filter, requests.select("request_id", "token").distinct()
    ).drop("token")
