"""Resolve whether each caller still exists and is active at request time, with requests applied in order.

An attempt is an update, deletion or logout that is accepted if its caller is still authorized. ``subject`` is the
target user, and ``leaves_active`` is that user's active flag after the attempt.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.operators.requests import REQUEST_ORDER, is_operation
from gatewright.plans.graph import connected_components
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.ordered import (
    RunningLast,
    RunningSum,
    assign_range_blocks,
    with_running_aggregates,
)
from gatewright.plans.staging import materialize

ROWS_PER_BLOCK = 250_000
# The grouping keys for replay, and the columns holding the caller's state at the start of the block.
GROUP_KEYS = ["circle", "block"]
ENTRY_STATE_COLUMNS = ["shut_out", "active_now"]


def is_logout() -> Column:
    return is_operation("logout")


def resolve_accepted_attempts(
    attempts: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the attempts that can change an administrator's status and are accepted when replayed in order.

    Each connected component of administrators (``circle``) is replayed independently. A component with more than
    ``rows_per_block`` attempts is split by time into blocks, which are replayed in parallel. A block is replayed again
    only if earlier blocks change its callers' entry state. The result is correct once this reaches a fixed point.
    """
    candidates = materialize(_filter_status_changing_attempts(attempts))
    num_blocks = math.ceil(candidates.count() / rows_per_block)
    if num_blocks == 0:
        return candidates
    blocks = assign_range_blocks(
        with_connected_component(candidates),
        ["circle", *REQUEST_ORDER],
        "block",
        num_blocks,
    )
    initial_state = {"shut_out": F.lit(False), "active_now": F.col("caller_active")}
    replayed = materialize(
        _replay_attempts(materialize(blocks).withColumns(initial_state))
    )

    converged = []
    pending_components = (
        replayed.groupBy("circle")
        .agg((F.min("block") < F.max("block")).alias("cut"))
        .filter("cut")
    )
    while not (
        pending_components := materialize(
            pending_components.select("circle").distinct()
        )
    ).isEmpty():
        converged.append(replayed.join(pending_components, "circle", "left_anti"))
        updated = materialize(
            _update_block_entry_state(
                replayed.join(pending_components, "circle", "left_semi")
            )
        )
        pending_components = stale_blocks = (
            updated.filter("entry_changed").select(GROUP_KEYS).distinct()
        )
        unchanged, to_replay = (
            updated.join(stale_blocks, GROUP_KEYS, how).drop("entry_changed")
            for how in ("left_anti", "left_semi")
        )
        replayed = materialize(
            unchanged.unionByName(_replay_attempts(to_replay.drop("accepted")))
        )
    return union_all([*converged, replayed]).filter("accepted")


def with_connected_component(attempts: DataFrame) -> DataFrame:
    """Add ``circle``, the lowest user ID in the attempt's connected component of the caller-subject graph.

    A caller who is never a subject cannot change status, so their attempts do not connect components.
    """
    subjects = attempts.select(F.col("subject").alias("caller_id")).distinct()
    edges = lookup(attempts, subjects, "caller_id", "request_id", "left_semi").select(
        "caller_id", "subject"
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "subject", "circle"
    )
    return lookup(attempts, components, "subject", "request_id").withColumn(
        "circle", F.coalesce("circle", "subject")
    )


def with_admin_status(
    rows: DataFrame, accepted: DataFrame, order_by: list[str] | None = None
) -> DataFrame:
    """Add ``caller_gone`` and ``active_now`` using an as-of join against earlier ``accepted`` attempts."""
    order_by = order_by or [*REQUEST_ORDER, "is_change"]
    changes = accepted.filter(~is_logout()).select(
        F.col("subject").alias("caller_id"),
        *[column for column in order_by if column != "is_change"],
        F.lit(True).alias("is_change"),
        is_operation("delete_user").cast("int").alias("deletion"),
        F.col("leaves_active").alias("new_flag"),
    )
    timeline = with_running_aggregates(
        union_all([rows.withColumn("is_change", F.lit(False)), changes]),
        ["caller_id"],
        order_by,
        deletions=RunningSum(F.col("deletion")),
        flag=RunningLast(F.col("new_flag")),
    )
    return timeline.filter(~F.col("is_change")).select(
        *rows.columns,
        (F.col("deletions") > 0).alias("caller_gone"),
        F.coalesce("flag", "caller_active", F.lit(False)).alias("active_now"),
    )


def _filter_status_changing_attempts(attempts: DataFrame) -> DataFrame:
    """Keep deletions and logouts of users who modify others, and all updates to them if any changes the active flag."""
    administrators = (
        attempts.filter(~is_logout()).select("caller_id", "caller_active").distinct()
    )
    attempts_on_admins = lookup(
        attempts,
        administrators.toDF("subject", "was_active"),
        "subject",
        "request_id",
        "inner",
    )
    is_update = is_operation("update_user")
    toggled_admins = (
        attempts_on_admins.filter(
            is_update & (F.col("leaves_active") != F.col("was_active"))
        )
        .select("subject")
        .distinct()
    )
    updates = lookup(
        attempts.filter(is_update), toggled_admins, "subject", "request_id", "left_semi"
    )
    return updates.unionByName(attempts_on_admins.filter(~is_update).drop("was_active"))


def _replay_attempts(attempts: DataFrame) -> DataFrame:
    """Add ``accepted`` by replaying each group's attempts sequentially from their entry state."""

    def replay_group(group):
        group = group.sort_by([("ts", "ascending"), ("request_id", "ascending")])
        active_by_user = {}
        deleted_users = set()
        revoked_sessions = set()
        accepted = []
        for row in group.drop_columns("ts").to_pylist():
            caller_id = row["caller_id"]
            session_id = row["session_id"]
            access_revoked = (
                row["shut_out"]
                or caller_id in deleted_users
                or session_id in revoked_sessions
            )
            accepted.append(
                not access_revoked and active_by_user.get(caller_id, row["active_now"])
            )
            if not accepted[-1]:
                continue
            if row["operation"] == "logout":
                revoked_sessions.add(session_id)
            elif row["operation"] == "delete_user":
                deleted_users.add(row["subject"])
            else:
                active_by_user[row["subject"]] = row["leaves_active"]
        return group.append_column("accepted", [accepted])

    return attempts.groupBy(GROUP_KEYS).applyInArrow(
        replay_group, attempts.withColumn("accepted", F.lit(True)).schema
    )


def _update_block_entry_state(replayed: DataFrame) -> DataFrame:
    """Recompute ``ENTRY_STATE_COLUMNS`` from the attempts accepted in earlier blocks, and add ``entry_changed``."""
    accepted = replayed.filter("accepted")
    logout_blocks = (
        accepted.filter(is_logout())
        .groupBy("session_id")
        .agg(F.min("block").alias("ended_in"))
    )
    attempts = replayed.withColumn("entered_as", F.struct(ENTRY_STATE_COLUMNS)).drop(
        *ENTRY_STATE_COLUMNS
    )
    caller_status = with_admin_status(
        attempts, accepted, ["block", "is_change", *REQUEST_ORDER]
    )
    access_revoked = F.col("caller_gone") | F.coalesce(
        F.col("ended_in") < F.col("block"), F.lit(False)
    )
    updated = lookup(
        caller_status, logout_blocks, "session_id", "request_id"
    ).withColumn("shut_out", access_revoked)
    return updated.select(
        *replayed.columns,
        (F.struct(ENTRY_STATE_COLUMNS) != F.col("entered_as")).alias("entry_changed"),
    )
