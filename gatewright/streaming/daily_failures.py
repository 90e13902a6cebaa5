"""Failed logins per day: running counts, and a bulletin table with each day's closing count and later corrections.

Read ``DAILY_FAILURES`` for the current counts. Consumers that need immutable records, such as a report
that is sent out, should read the append-only ``FAILURE_BULLETINS``.

A day closes once the watermark passes its event-time window. Spark excludes late rows from the windowed aggregation,
so every row also feeds the running counts directly. Any excess of a closed day's running count over the sum of its
bulletins is emitted as a correction. No late data is lost, and the streaming state is one counter per open day.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import SECONDS_PER_DAY, day_of, event_time
from gatewright.functions.log_events import is_dated, is_failure
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize
from gatewright.schema import (
    BIGINT,
    DATE,
    LOGIN_LOG,
    STRING,
    HashPartitioning,
    Field,
    Table,
)
from gatewright.streaming.runner import StreamRun

WATERMARK_DELAY = timedelta(days=1)
CLOSED, CORRECTION = "closed", "correction"

DAILY_FAILURES = Table(
    "daily_failures", (Field("jour", DATE), Field("tentatives_echouees", BIGINT))
)
# The stream's internal schema for DAILY_FAILURES, which adds the sum of the bulletins emitted for each day.
TRACKED_DAYS = replace(
    DAILY_FAILURES, fields=(*DAILY_FAILURES.fields, Field("announced", BIGINT))
)
FAILURE_BULLETINS = Table(
    "failure_bulletins",
    (Field("jour", DATE), Field("kind", STRING), Field("failures", BIGINT)),
    layout=HashPartitioning("jour", 1),
)


def count_daily_failures(
    config: StreamRun, watermark_delay: timedelta = WATERMARK_DELAY
) -> Database:
    """Maintain ``DAILY_FAILURES`` and ``FAILURE_BULLETINS``, and return the stream's tables.

    A day closes when a failure arrives with an event time ``watermark_delay`` past the end of that day. If all its
    failures arrive after that point, the day gets only corrections. Rows without a timestamp are filtered out.
    """
    failures_df = config.feed(LOGIN_LOG).filter(is_failure() & is_dated())
    increments_df = failures_df.select(
        day_of("date_heure").alias("jour"),
        F.lit(1).cast(BIGINT).alias("tentatives_echouees"),
    )
    stream_df = union_all(
        [increments_df, _aggregate_daily_windows(failures_df, watermark_delay)]
    )
    return config.keep_current(
        "daily failures with bulletins",
        stream_df,
        _apply_batch,
        growing=[FAILURE_BULLETINS],
    )


def _aggregate_daily_windows(
    failures_df: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    window_date = F.date_from_unix_date(
        (F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")
    )
    return (
        failures_df.select(event_time("date_heure").alias("clock"))
        .withWatermark("clock", f"{watermark_delay.total_seconds():f} seconds")
        .groupBy(F.window("clock", "1 day"))
        .agg(F.count("*").alias("closes_with"))
        .select(window_date.alias("jour"), "closes_with")
    )


def _apply_batch(db: Database, batch: DataFrame) -> Database:
    count_cols = ["tentatives_echouees", "announced", "closes_with"]
    daily_counts = union_all([db.read(TRACKED_DAYS), batch]).groupBy("jour")
    daily_counts = materialize(
        daily_counts.agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
        )
    )
    total_count, emitted_count, window_count = map(F.col, count_cols)

    is_closed = (
        F.col("jour")
        <= daily_counts.filter(emitted_count + window_count > 0)
        .agg(F.max("jour"))
        .scalar()
    )
    counts_by_kind = F.create_map(
        F.lit(CLOSED),
        window_count,
        F.lit(CORRECTION),
        total_count - emitted_count - window_count,
    )
    bulletins_df = (
        daily_counts.filter(is_closed)
        .select("jour", F.explode(counts_by_kind).alias("kind", "failures"))
        .filter("failures > 0")
    )
    daily_counts = daily_counts.withColumn(
        "announced", F.when(is_closed, total_count).otherwise(0)
    )
    return db.overwrite(TRACKED_DAYS, daily_counts).append(
        FAILURE_BULLETINS, bulletins_df
    )
