"""Approximate queries using bounded-size sketches, for logs too large to aggregate exactly on every run."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_literal,
    day_of,
    month_of,
    seconds_between,
    week_of,
)
from gatewright.functions.log_events import is_failure, is_login
from gatewright.operators.activity import LOG_ORDER
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import RunningLast, with_running_aggregates

# 2^14 registers take 8 KB and give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 1 / 500
SKETCH_MERGE_GROUPS = 512

# Split-block Bloom filter parameters, sized for a false positive rate of about 1 in 5,000.
FILTER_BITS_PER_TOKEN = 22
FILTER_WORDS_PER_BLOCK = 8
FILTER_BLOCKS_PER_FILE = 2_000_000


def build_daily_user_sketches(log: DataFrame) -> DataFrame:
    """Return one row per ``day`` with an exact count of ``logins`` and a HyperLogLog sketch of ``users``."""
    user_sketch = F.hll_sketch_agg("utilisateur_id", HLL_LOG_REGISTERS)
    logins_by_day = log.filter(is_login()).groupBy(day_of("date_heure").alias("day"))
    return logins_by_day.agg(F.count("*").alias("logins"), user_sketch.alias("users"))


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into login counts and estimated distinct users per day, week and month."""
    periods = F.create_map(
        F.lit("day"),
        "day",
        F.lit("week"),
        week_of("day"),
        F.lit("month"),
        month_of("day"),
    )
    return (
        daily_sketches.select(
            "logins", "users", F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("logins").alias("logins"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def find_top_failed_emails(
    log: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every email with at least ``min_share`` of all failures, and none with less than half that share.

    A frequent-items sketch never undercounts, and with m counters it overcounts by at most 3.5 / m of its rows.
    Each scan task emits one sketch. The sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = (
        log.filter(is_failure())
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(email_tentative, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input produces no rows, unlike a global aggregate.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("n").alias("total_failures"),
        )
    )
    top_emails = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "email_tentative", "failures_estimate"
    )
    return sketch.select(top_emails, "total_failures").filter(
        F.col("failures_estimate") / F.col("total_failures") >= min_share
    )


def estimate_login_gap_quantiles(log: DataFrame) -> DataFrame:
    """Summarize the seconds between a user's consecutive logins by month, with exact counts and estimated quantiles."""
    logins = log.filter(is_login()).select("utilisateur_id", *LOG_ORDER)
    logins = with_running_aggregates(
        logins, ["utilisateur_id"], LOG_ORDER, previous=RunningLast(F.col("date_heure"))
    )
    gap_seconds = seconds_between(F.col("previous"), F.col("date_heure"))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        gap_seconds, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        logins.filter(F.col("previous").isNotNull())
        .groupBy(month_of("date_heure").alias("month_start"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(gap_seconds < SECONDS_PER_DAY).alias("within_day"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def build_token_bloom_filter(sessions: DataFrame, now: datetime) -> DataFrame:
    """Build a Bloom filter of the tokens active at ``now``, as a table of ``blocks``, ``block`` and ``words``.

    Each token hashes to one block and sets one bit in each of that block's words. The filter is built and probed
    by block, so it never has to fit on one machine. Empty blocks are omitted.
    """
    active_sessions = sessions.filter(
        F.col("actif") & (F.col("date_expiration") > timestamp_literal(now))
    )
    num_blocks = max(
        1,
        math.ceil(
            active_sessions.count()
            * FILTER_BITS_PER_TOKEN
            / (64 * FILTER_WORDS_PER_BLOCK)
        ),
    )
    return (
        active_sessions.withColumn("blocks", F.lit(num_blocks).cast("bigint"))
        .groupBy("blocks", _token_block_index().alias("block"))
        .agg(F.array(*[F.bit_or(mask) for mask in _token_bit_masks()]).alias("words"))
        .repartition(math.ceil(num_blocks / FILTER_BLOCKS_PER_FILE), "block")
        .sortWithinPartitions("block")
    )


def probe_token_filter(token_filter: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``maybe_live``, which is false only if the request's token is definitely not in the Bloom filter."""
    num_blocks = token_filter.agg(F.max("blocks")).scalar()
    probes = requests.withColumn("blocks", num_blocks).withColumn(
        "block", _token_block_index()
    )
    bits_unset = [
        F.col("words")[index].bitwiseAND(mask) == 0
        for index, mask in enumerate(_token_bit_masks())
    ]
    maybe_live = F.coalesce(~F.greatest(*bits_unset), F.lit(False)).alias("maybe_live")
    return lookup(probes, token_filter.drop("blocks"), "block", "request_id").select(
        *requests.columns, maybe_live
    )


def _token_block_index() -> Column:
    return F.pmod(F.xxhash64("token"), "blocks")


def _token_bit_masks() -> list[Column]:
    one = F.lit(1).cast("bigint")
    positions = [
        F.pmod(F.xxhash64("token", F.lit(word)), F.lit(64))
        for word in range(FILTER_WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
