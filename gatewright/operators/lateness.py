"""Measure late-arriving data in each feed to determine the ``lateness`` setting a stream needs.

A feed's ids follow arrival order, and its high-water mark is the maximum event time seen so far. This running maximum
is computed within blocks of consecutive ids, and only each block's maximum is propagated to later blocks. No sort
spans more than one block, and no input rows are materialized.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.clock import (
    MAX_CLOCK_SKEW,
    timestamp_literal,
    interval_literal,
)
from gatewright.plans.joins import union_all
from gatewright.plans.ordered import RunningMax, with_running_aggregates
from gatewright.schema import (
    API_REQUESTS,
    BIGINT,
    LOGIN_LOG,
    PERMISSION_CHECKS,
    ROLE_REQUESTS,
    Table,
)

# The (arrival order, event time) columns of each feed.
ARRIVAL_COLUMNS = {
    API_REQUESTS: ("request_id", "ts"),
    PERMISSION_CHECKS: ("check_id", "ts"),
    ROLE_REQUESTS: ("assignment_id", "ts"),
    LOGIN_LOG: ("id", "date_heure"),
}
# A block has 2^BLOCK_BITS consecutive ids.
BLOCK_BITS = 14
BLOCK = ["feed", "block"]


def compute_arrival_delays(
    feeds: Mapping[Table, DataFrame], now: datetime
) -> DataFrame:
    """Return ``feed``, ``id`` and ``delay`` for each distinct row that has an event time.

    The delay is how far the event time lagged the high-water mark on arrival. As in the streaming jobs, an event
    time more than ``MAX_CLOCK_SKEW`` after ``now`` does not advance the high-water mark.
    """
    arrivals = union_all(
        df.select(F.lit(table.name), *ARRIVAL_COLUMNS[table]).toDF("feed", "id", "time")
        for table, df in feeds.items()
    )
    arrivals = arrivals.dropna().withColumn("block", F.shiftright("id", BLOCK_BITS))
    valid_time = F.when(
        F.col("time") <= timestamp_literal(now + MAX_CLOCK_SKEW), F.col("time")
    )
    blocks = arrivals.groupBy(BLOCK).agg(F.max(valid_time).alias("newest"))
    blocks = with_running_aggregates(
        blocks, ["feed"], ["block"], opening=RunningMax(F.col("newest"))
    )
    high_water_mark = F.greatest(
        "opening",
        F.max(valid_time).over(Window.partitionBy(BLOCK).orderBy("id")),
        "time",
    )
    return (
        arrivals.distinct()
        .join(blocks, BLOCK)
        .select("feed", "id", (high_water_mark - F.col("time")).alias("delay"))
    )


def late_rows(delays: DataFrame, thresholds: Sequence[timedelta]) -> DataFrame:
    """Count, per feed, the rows from ``compute_arrival_delays`` whose delay exceeds each of the ``thresholds``."""
    if not thresholds:
        raise ValueError("Name at least one lateness to count by.")

    def count_late_rows(threshold: timedelta) -> Column:
        limit = interval_literal(threshold)
        late_count = F.count_if(F.col("delay") > limit)
        return F.struct(
            limit.cast(BIGINT).alias("lateness_seconds"), late_count.alias("late_rows")
        )

    by_feed = delays.groupBy("feed").agg(
        F.array(*map(count_late_rows, sorted(set(thresholds)))).alias("counts"),
        F.count("*").alias("dated_rows"),
        F.max("delay").cast(BIGINT).alias("longest_delay_seconds"),
    )
    return by_feed.select(
        "feed", F.inline("counts"), "dated_rows", "longest_delay_seconds"
    )
