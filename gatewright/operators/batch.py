"""Process one batch of requests across all service operations.

Every request is evaluated against the pre-batch snapshot, and the changes are merged with deletions
applied last. Use ``replay`` for sequential semantics, where each request sees the effects of all earlier ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database, conform_to_schema
from gatewright.functions.credentials import (
    PasswordVerifier,
    PasswordHasher,
    hash_password,
    password_matches,
)
from gatewright.functions.outcomes import has_outcome, with_outcome
from gatewright.operators import accounts, sessions
from gatewright.operators.gates import DEFAULT_POLICY, Policy, authorize
from gatewright.operators.requests import (
    get_protected_requests,
    is_operation,
    outcomes_to_record,
    get_distinct_requests,
)
from gatewright.operators.serving import read_outcome, with_target
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.staging import materialize_concurrently
from gatewright.schema import (
    LOGIN_LOG,
    USER_ROLES,
    SESSIONS,
    STORED_TABLES,
    USERS,
    Table,
)


@dataclass(frozen=True)
class BatchDecisions:
    """The evaluated requests of one batch, grouped by operation type."""

    signups: DataFrame
    logins: DataFrame
    logouts: DataFrame
    updates: DataFrame
    deletions: DataFrame
    reads: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return union_all(map(outcomes_to_record, vars(self).values()))

    @property
    def visits(self) -> DataFrame:
        return union_all([self.logins, self.logouts])


def decide_batch(
    db: Database,
    requests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    check: PasswordVerifier = password_matches,
    hasher: PasswordHasher = hash_password,
) -> BatchDecisions:
    """Evaluate every distinct request. Authorization runs once for all protected operations."""
    first_stage = materialize_concurrently(
        signups=accounts.decide_signups(
            db, get_distinct_requests(requests, "register"), hasher
        ),
        logins=sessions.decide_logins(
            db, get_distinct_requests(requests, "login"), check
        ),
        calls=authorize(db, get_protected_requests(requests), policy),
    )
    auth_results = first_stage.pop("calls")
    second_stage = materialize_concurrently(
        logouts=sessions.decide_logouts(auth_results.filter(is_operation("logout"))),
        updates=accounts.decide_updates(
            db, auth_results.filter(is_operation("update_user"))
        ),
        deletions=accounts.decide_deletions(
            db, auth_results.filter(is_operation("delete_user"))
        ),
    )
    reads = auth_results.filter(~is_operation("logout", "update_user", "delete_user"))
    reads = with_outcome(with_target(db, reads), read_outcome(F.col("target_stored")))
    return BatchDecisions(**first_stage, **second_stage, reads=reads)


def apply_batch(db: Database, decisions: BatchDecisions) -> Database:
    """Apply the batch, marking every table for a full rewrite. Deletions also cascade to sessions opened in the batch.

    The four mutable tables are merged with a change flag on each affected row, so batch metrics are collected during
    the write. A row counts as updated only if it already existed, is not deleted and has changed.
    """
    new_users = decisions.signups.filter(has_outcome("created"))
    deleted_users = (
        accounts.get_deleted_ids(decisions.deletions)
        .toDF("utilisateur_id")
        .withColumn("gone", F.lit(True))
    )
    revoked_sessions = decisions.logouts.filter(has_outcome("logged_out"))
    revoked_sessions = revoked_sessions.select(
        F.col("session_id").alias("id"), F.lit(True).alias("updated")
    )
    is_user_deleted = F.col("gone").isNotNull()
    change_flags = {
        "deleted": is_user_deleted,
        "updated": F.col("updated") & ~is_user_deleted,
    }

    def append_new_rows(
        table: Table, existing_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        return union_all(
            [
                existing_rows,
                conform_to_schema(table, new_rows, now=F.col("ts")).withColumn(
                    "inserted", F.lit(True)
                ),
            ]
        )

    users = append_new_rows(
        USERS, accounts.merge_latest_edits(db, decisions.updates), new_users
    )
    links = append_new_rows(
        USER_ROLES, db.role_links, accounts.build_default_role_links(db, new_users)
    )
    existing_sessions = db.sessions.join(revoked_sessions, "id", "left").withColumn(
        "actif", F.coalesce(~F.col("updated"), "actif")
    )
    all_sessions = append_new_rows(
        SESSIONS, existing_sessions, sessions.build_new_sessions(db, decisions.logins)
    )
    new_log_rows = sessions.audit_rows(
        db, sessions.get_unlogged_decisions(db, decisions.visits)
    )
    log = append_new_rows(LOGIN_LOG, db.log, new_log_rows)
    log_updates = {
        "utilisateur_id": F.when(~is_user_deleted, F.col("utilisateur_id")),
        "updated": is_user_deleted & F.col("inserted").isNull(),
    }
    merged_tables = {
        USERS: users.join(deleted_users.toDF("id", "gone"), "id", "left").withColumns(
            change_flags
        ),
        USER_ROLES: links.join(deleted_users, "utilisateur_id", "left").withColumn(
            "deleted", is_user_deleted
        ),
        SESSIONS: lookup(
            all_sessions, deleted_users, "utilisateur_id", "id"
        ).withColumns(change_flags),
        LOGIN_LOG: lookup(log, deleted_users, "utilisateur_id", "id").withColumns(
            log_updates
        ),
    }
    for table in STORED_TABLES:
        db = (
            db.merge(table, merged_tables[table])
            if table in merged_tables
            else db.rewrite(table)
        )
    return sessions.record_logged_requests(db, new_log_rows)
