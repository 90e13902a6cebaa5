"""Session concurrency metrics and reconciliation of sessions against logins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.clock import hour_of
from gatewright.functions.log_events import is_login
from gatewright.functions.outcomes import first_match
from gatewright.plans.ordered import (
    RunningSum,
    assign_range_blocks,
    with_running_aggregates,
)


def open_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Count open sessions per key before and after each ``instant`` at which a session starts or ends.

    A session is open from creation (inclusive) to expiry (exclusive). Logout times are not stored, so
    revoked sessions count as open until they expire.
    """
    events = _explode_session_events(sessions, keys)
    deltas = events.groupBy(*keys, "instant").agg(
        F.sum("starts").alias("started"), F.sum(2 * F.col("starts") - 1).alias("change")
    )
    running_totals = with_running_aggregates(
        deltas, keys, ["instant"], open_before=RunningSum(F.col("change"))
    )
    return running_totals.withColumn(
        "open_after", F.col("open_before") + F.col("change")
    )


def compute_peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return each user's peak number of concurrent sessions and the time it was first reached.

    Start and end events are range-partitioned into evenly sized blocks to spread a hot user across tasks. Each block
    emits only its total and maximum running sum per user. Ends sort before starts on ties to avoid overcounting.
    """
    user_key = "utilisateur_id"
    sort_keys = ["instant", "starts", "id"]
    delta = 2 * F.col("starts") - 1

    def running_sum(value: Column, keys: list[str], order_by: list[str]) -> Column:
        return F.sum(value).over(
            Window.partitionBy(keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def aggregate_peaks(
        df: DataFrame, keys: list[str], *extra_aggregates: Column
    ) -> DataFrame:
        first_peak_at = F.min_by("instant", F.struct(-F.col("open"), "instant")).alias(
            "instant"
        )
        aggregates = [
            F.sum("starts").alias("starts"),
            F.max("open").alias("open"),
            first_peak_at,
        ]
        return df.groupBy(keys).agg(*aggregates, *extra_aggregates)

    events = assign_range_blocks(
        _explode_session_events(sessions, [user_key, "id"]),
        [user_key, *sort_keys],
        "block",
    )
    events = events.withColumn(
        "open", running_sum(delta, ["block", user_key], sort_keys)
    )
    block_stats = aggregate_peaks(
        events, ["block", user_key], F.sum(delta).alias("change")
    )
    block_offset = running_sum(F.col("change"), [user_key], ["block"]) - F.col("change")
    peaks = aggregate_peaks(
        block_stats.withColumn("open", F.col("open") + block_offset), [user_key]
    )
    return peaks.toDF(user_key, "session_count", "peak", "peak_at")


def compute_hourly_session_load(sessions: DataFrame) -> DataFrame:
    """Return the new session count and the initial and peak concurrency for each hour in which a session starts."""
    is_hour_start = F.col("instant") == hour_of("instant")
    open_at_start = F.min_by(
        F.when(is_hour_start, F.col("open_after")).otherwise(F.col("open_before")),
        "instant",
    )
    return (
        open_sessions(sessions, [])
        .groupBy(hour_of("instant").alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            open_at_start.alias("open_at_start"),
            F.greatest(open_at_start, F.max("open_after")).alias("peak_open"),
        )
        .filter(F.col("started") > 0)
    )


def reconcile_with_log(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Return the (user, timestamp) pairs where the new session count differs from the login count."""
    session_starts = sessions.filter(F.col("date_creation").isNotNull()).select(
        "utilisateur_id",
        F.col("date_creation").alias("instant"),
        F.lit(True).alias("is_session"),
    )
    logins = log.filter(is_login()).select("utilisateur_id", "date_heure", F.lit(False))
    mismatch_type = first_match(
        (F.col("login_count") == 0, "no_login"),
        (F.col("session_count") == 0, "no_session"),
        otherwise="count_mismatch",
    )
    return (
        session_starts.union(logins)
        .groupBy("utilisateur_id", "instant")
        .agg(
            F.count_if("is_session").alias("session_count"),
            F.count_if(~F.col("is_session")).alias("login_count"),
        )
        .filter(F.col("session_count") != F.col("login_count"))
        .withColumn("problem", mismatch_type)
    )


def _explode_session_events(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Explode each session with a positive duration into creation (``starts`` = 1) and expiry (``starts`` = 0) rows."""
    nonempty_sessions = sessions.filter(
        F.col("date_expiration") > F.col("date_creation")
    )
    events = F.posexplode(F.array("date_expiration", "date_creation"))
    return nonempty_sessions.select(*columns, events.alias("starts", "instant"))
