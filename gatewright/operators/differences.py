"""Compute the row-level diff produced by a batch of requests.

The diff is derived from the batch decisions, which avoids a full comparison of two snapshots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.outcomes import has_outcome
from gatewright.operators import accounts, sessions
from gatewright.operators.batch import BatchDecisions
from gatewright.plans.joins import lookup, union_all
from gatewright.schema import LOGIN_LOG, USER_ROLES, SESSIONS, USERS, Table

DIFF_COLUMNS = [
    "user_email",
    "nom",
    "prenom",
    "actif",
    "email_tentative",
    "message",
    "row_time",
]


def compute_row_diff(db: Database, decisions: BatchDecisions) -> DataFrame:
    """Return one row per net change: ``table_name``, ``effect``, ``row_key`` and ``DIFF_COLUMNS`` (null for deletes).

    Inserts are keyed by request id, and updates and deletes by primary key. Rows inserted and then deleted within the
    batch are omitted. ``user_email`` is the email of the user that the final row represents or references.
    """
    deleted_ids = accounts.get_deleted_ids(decisions.deletions)

    def join_deleted_users(
        df: DataFrame, row_id: str, how: str = "left_semi"
    ) -> DataFrame:
        return lookup(
            df,
            deleted_ids.toDF("utilisateur_id").withColumn("gone", F.lit(True)),
            "utilisateur_id",
            row_id,
            how,
        )

    new_users = decisions.signups.filter(has_outcome("created"))
    new_users_with_role = new_users.join(
        accounts.build_default_role_links(db, new_users),
        F.col("id") == F.col("utilisateur_id"),
        "left_semi",
    )
    updated_users = (
        accounts.merge_latest_edits(db, decisions.updates)
        .filter("updated")
        .join(deleted_ids, "id", "left_anti")
    )
    updated_users = updated_users.withColumnRenamed("date_modification", "ts")
    new_sessions = join_deleted_users(
        decisions.logins.filter(has_outcome("ok")), "request_id", "left_anti"
    )
    logouts = join_deleted_users(
        decisions.logouts.filter(has_outcome("logged_out")), "request_id", "left_anti"
    )
    revoked_sessions = logouts.select(F.col("session_id").alias("id"), "email").join(
        db.sessions, "id"
    )
    new_logs = join_deleted_users(
        sessions.audit_rows(db, sessions.get_unlogged_decisions(db, decisions.visits)),
        "request_id",
        "left",
    )
    # email_tentative is the user's email: logins are matched on it, and logouts are logged with the caller's email.
    user_email = F.when(
        F.col("utilisateur_id").isNotNull() & F.col("gone").isNull(),
        F.col("email_tentative"),
    )

    user_columns = {
        "user_email": "email",
        "nom": "nom",
        "prenom": "prenom",
        "row_time": "ts",
    }
    session_columns = {"user_email": "email", "row_time": "date_expiration"}
    log_columns = {
        "email_tentative": "email_tentative",
        "message": "message",
        "row_time": "date_heure",
    }
    diffs = [
        _format_diff_rows(
            new_users, USERS, "inserted", **user_columns, actif=F.lit(True)
        ),
        _format_diff_rows(
            updated_users, USERS, "updated", **user_columns, actif="actif"
        ),
        _format_diff_rows(deleted_ids, USERS, "deleted"),
        _format_diff_rows(
            new_users_with_role,
            USER_ROLES,
            "inserted",
            user_email="email",
            row_time="ts",
        ),
        _format_diff_rows(
            join_deleted_users(db.role_links, "role_id"), USER_ROLES, "deleted"
        ),
        _format_diff_rows(
            new_sessions, SESSIONS, "inserted", **session_columns, actif=F.lit(True)
        ),
        _format_diff_rows(
            revoked_sessions, SESSIONS, "updated", **session_columns, actif=F.lit(False)
        ),
        _format_diff_rows(join_deleted_users(db.sessions, "id"), SESSIONS, "deleted"),
        _format_diff_rows(
            new_logs, LOGIN_LOG, "inserted", **log_columns, user_email=user_email
        ),
        _format_diff_rows(
            join_deleted_users(db.log, "id"), LOGIN_LOG, "updated", **log_columns
        ),
    ]
    return union_all(diffs).select("table_name", "effect", "row_key", *DIFF_COLUMNS)


def _format_diff_rows(
    rows: DataFrame, table: Table, effect: str, **columns: Column | str
) -> DataFrame:
    key = F.array("request_id") if effect == "inserted" else F.array(*table.primary_key)
    diff_df = rows.select(F.lit(table.name), F.lit(effect), key, *columns.values())
    return diff_df.toDF("table_name", "effect", "row_key", *columns)
