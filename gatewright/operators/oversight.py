"""Audit how each caller modified and viewed other users' accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.outcomes import has_outcome
from gatewright.operators import accounts, directory, serving
from gatewright.operators.access import is_active
from gatewright.operators.gates import authorize, filter_policy
from gatewright.operators.requests import (
    get_protected_requests,
    is_operation,
    parse_bodies,
)
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.ordered import RunningLast, RunningSum, with_running_aggregates
from gatewright.plans.staging import materialize


def summarize_admin_activity(db: Database, requests: DataFrame) -> DataFrame:
    """Count the accepted and rejected edits, deactivations and deletions of each authenticated caller.

    A deactivation is an edit with a parseable body that does not keep an active user active. It also counts as an edit.
    """
    calls = _get_authenticated_calls(db, requests, "update_user", "delete_user")
    targets = db.users.select(
        F.col("id").alias("target_id"), is_active().alias("target_active")
    )
    edits = lookup(
        parse_bodies(calls.filter(is_operation("update_user"))),
        targets,
        "target_id",
        "request_id",
    ).select(
        "caller_id",
        "operation",
        accounts.update_outcome(F.col("target_active").isNotNull()).alias("outcome"),
        (F.col("target_active") & (F.col("verdict") == "ok") & ~is_active()).alias(
            "deactivates"
        ),
    )
    deletions = accounts.decide_deletions(db, calls.filter(is_operation("delete_user")))
    actions = {
        "edits": is_operation("update_user"),
        "deactivations": F.col("deactivates"),
        "deletions": is_operation("delete_user"),
    }
    statuses = {
        "made": has_outcome("updated", "deleted"),
        "refused": ~has_outcome("updated", "deleted"),
    }
    counts = [
        F.count_if(actions[action] & statuses[status]).alias(f"{action}_{status}")
        for action in actions
        for status in statuses
    ]
    return _get_distinct_callers(calls).join(
        union_all([edits, deletions]).groupBy("caller_id").agg(*counts), "caller_id"
    )


def compute_directory_exposure(db: Database, requests: DataFrame) -> DataFrame:
    """Count the total records and distinct users returned to each caller by user list and detail requests.

    With users ordered by id, each response is an interval of positions. The distinct user count is the length of the
    union of a caller's intervals, computed with a sweep line over their endpoints. Pages are never exploded into
    rows, so the cost is independent of page size.
    """
    calls = _get_authenticated_calls(db, requests, "list_users", "get_user")
    total_users = F.lit(db.users.count()).cast("bigint")
    pages = serving.with_paging(calls.filter(is_operation("list_users"))).filter(
        has_outcome("ok")
    )
    details = calls.filter(is_operation("get_user") & F.col("refusal").isNull())
    positions = directory.assign_user_positions(db).toDF("target_id", "position")
    details = lookup(details, positions, "target_id", "request_id", "inner")
    intervals = materialize(
        pages.select("caller_id", "operation", *serving.page_span(total_users))
        .union(
            details.select("caller_id", "operation", "position", F.col("position") + 1)
        )
        .toDF("caller_id", "operation", "start", "end")
    )

    endpoints = intervals.select(
        "caller_id", F.posexplode(F.array("end", "start")).alias("opens", "position")
    )
    deltas = endpoints.groupBy("caller_id", "position").agg(
        F.sum(2 * F.col("opens") - 1).alias("step")
    )
    running_aggs = {
        "depth": RunningSum(F.col("step")),
        "since": RunningLast(F.col("position")),
    }
    segments = with_running_aggregates(
        deltas, ["caller_id"], ["position"], **running_aggs
    )
    covered_length = F.when(
        F.col("depth") > 0, F.col("position") - F.col("since")
    ).otherwise(0)
    user_counts = segments.groupBy("caller_id").agg(
        F.sum(covered_length).alias("users_seen")
    )
    request_stats = intervals.groupBy("caller_id").agg(
        F.count_if(is_operation("list_users")).alias("page_requests"),
        F.count_if(is_operation("get_user")).alias("detail_requests"),
        F.sum(F.col("end") - F.col("start")).alias("records_shown"),
    )
    exposure = (
        _get_distinct_callers(calls)
        .join(request_stats, "caller_id")
        .join(user_counts, "caller_id")
    )
    return exposure.withColumn("share_seen", F.col("users_seen") / total_users)


def _get_authenticated_calls(
    db: Database, requests: DataFrame, *operations: str
) -> DataFrame:
    """Return the distinct requests for ``operations`` that have an authenticated caller, authorized or not."""
    calls = authorize(
        db,
        get_protected_requests(requests.filter(is_operation(*operations))),
        filter_policy(*operations),
    )
    return materialize(calls.filter(F.col("caller_id").isNotNull()))


def _get_distinct_callers(calls: DataFrame) -> DataFrame:
    return calls.select("caller_id", "caller_email").distinct()
