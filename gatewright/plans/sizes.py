"""Size estimates for choosing broadcast joins and task counts. They never affect query results.

The estimates use file sizes that Spark already knows and do not trigger a job. The limit is the session's
broadcast threshold, so setting it to -1 forces every join to use its large-data plan.
"""

import math

from pyspark.sql import DataFrame

# Keys take about 20 times more space in task memory than their rows do in compressed files.
INPUT_BYTES_PER_TASK = 8 * 1024**2
MAX_TASKS = 2**15
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``. A source of unknown size is treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the sources of ``rows`` are small enough that key skew cannot overload a task."""
    return estimate_input_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's estimate of the result size is within the broadcast threshold.

    The estimate assumes the worst case for joins but ignores exploded rows. Materialize first if there may be many.
    """
    return int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate how many tasks are needed for each task's share of the keys of ``rows`` to fit in memory.

    The result is at least the session's shuffle partition count. On its own, Spark never splits a shuffle beyond
    that count, and it coalesces partitions by their compressed size.
    """
    input_bytes = estimate_input_bytes(rows)
    required_tasks = (
        math.ceil(input_bytes / INPUT_BYTES_PER_TASK)
        if input_bytes < _UNKNOWN_SIZE
        else 0
    )
    return max(get_shuffle_partitions(rows), min(required_tasks, MAX_TASKS))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
