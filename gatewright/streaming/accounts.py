"""Streaming jobs that apply sign-ups, updates and deletes to a copy of the users table.

The copy's ``request_id`` column records which request last wrote each row, so a late or duplicate request
cannot overwrite one that takes precedence. The output directory can be read as a snapshot.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database, get_partition_names
from gatewright.functions.credentials import PasswordHasher, hash_password
from gatewright.operators import accounts, gates
from gatewright.operators.requests import (
    REQUEST_ORDER,
    get_protected_requests,
    is_operation,
    parse_bodies,
    request_order,
    get_distinct_requests,
)
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize
from gatewright.schema import API_REQUESTS, BIGINT, USER_ROLES, HashPartitioning, Table
from gatewright.sources import user_changes
from gatewright.sources.user_changes import TRACKED_USERS
from gatewright.streaming.runner import StreamRun


def register_users(
    config: StreamRun, source_db: Database, hasher: PasswordHasher = hash_password
) -> DataFrame:
    """Insert users and assign their default role as sign-ups arrive, and return the users table.

    A late-arriving sign-up with an earlier event time overwrites the account created by a later one, keeping its ID.
    """
    users_table = replace(
        TRACKED_USERS,
        layout=HashPartitioning("email", config.bucket_count("users", source_db.users)),
    )
    links_table = replace(
        USER_ROLES,
        layout=HashPartitioning(
            "utilisateur_id", config.bucket_count("links", source_db.role_links)
        ),
    )

    def process_batch(db: Database, batch: DataFrame) -> Database:
        signups_df = materialize(
            accounts.with_password_hash(_get_first_valid_signups(batch), hasher)
        )
        creation_order = F.when(
            F.col("request_id").isNotNull(),
            F.struct(F.col("date_creation").alias("ts"), "request_id"),
        )
        existing_df = db.read(users_table, get_partition_names(users_table, signups_df))
        existing_df = existing_df.select(
            "email", F.col("id").alias("owner_id"), creation_order.alias("owner_made")
        )
        is_new_email = F.col("owner_id").isNull()
        is_earlier = request_order() < F.col("owner_made")
        accepted_df = lookup(signups_df, existing_df, "email", "request_id").filter(
            is_new_email | is_earlier
        )
        accepted_df = materialize(
            db.with_new_ids(
                users_table, accepted_df, "request_id", is_new_email
            ).withColumns(
                {
                    "id": F.coalesce("owner_id", "id"),
                    "date_creation": F.col("ts"),
                    "date_modification": F.col("ts"),
                }
            )
        )
        new_links_df = accounts.build_default_role_links(source_db, accepted_df)
        if accepted_df.filter(~is_new_email).isEmpty():
            return db.append(users_table, accepted_df).append(links_table, new_links_df)
        return db.upsert(users_table, accepted_df).upsert(links_table, new_links_df)

    initial_db = _copy_users_table(source_db, users_table).overwrite(
        links_table, source_db.role_links
    )
    requests_df = config.feed(API_REQUESTS).filter(is_operation("register"))
    return config.keep_current(
        "registrations",
        requests_df,
        process_batch,
        initial_db,
        growing=[users_table, links_table],
    ).read(users_table)


def apply_user_changes(config: StreamRun, source_db: Database) -> DataFrame:
    """Merge accepted updates and deletes into the users table as they arrive, and return it.

    Requests are authorized against the static ``source_db``, so privileged sessions are computed once at startup.
    Each micro-batch reads only those sessions and its own requests, and appends its changes (``sources.user_changes``).
    """
    policy = gates.filter_policy("update_user", "delete_user")
    privileged_sessions_df = materialize(
        gates.get_privileged_sessions(source_db, policy)
    )

    def process_batch(db: Database, batch: DataFrame) -> Database:
        protected_df = gates.with_prepared_session(
            get_protected_requests(batch), privileged_sessions_df, policy
        )
        protected_df = parse_bodies(
            protected_df.withColumn(
                "refusal", gates.auth_rejection_reason(gates.is_authenticated())
            )
        )
        # No target lookup is needed: a change to a nonexistent user matches no row during the merge.
        update_outcome = accounts.update_outcome(F.lit(True))
        deletion_outcome = accounts.deletion_outcome(F.lit(True))
        is_deletion = is_operation("delete_user")
        accepted_df = protected_df.filter(
            F.when(is_deletion, deletion_outcome)
            .otherwise(update_outcome)
            .isin("updated", "deleted")
        )
        changes_df = accounts.truncate_names(
            accepted_df.dropna(subset="target_id")
        ).withColumn("deleted", is_deletion)
        return user_changes.record_changes(db, changes_df)

    requests_df = config.feed(API_REQUESTS).filter(is_operation(*policy))
    db = config.keep_current(
        "user changes",
        requests_df,
        process_batch,
        _copy_users_table(source_db, TRACKED_USERS),
    )
    return user_changes.merge_pending_changes(db).users


def _get_first_valid_signups(requests_df: DataFrame) -> DataFrame:
    """Return the earliest valid sign-up for each email, without checking whether it is already registered."""
    valid_df = accounts.truncate_names(
        parse_bodies(get_distinct_requests(requests_df, "register")).filter(
            accounts.is_valid_signup()
        )
    )
    first_signup = F.min_by(
        F.struct(*REQUEST_ORDER, "password", "nom", "prenom"), request_order()
    )
    return (
        valid_df.groupBy("email")
        .agg(first_signup.alias("first"))
        .select("email", "first.*")
    )


def _copy_users_table(source_db: Database, users_table: Table) -> Database:
    return source_db.overwrite(
        users_table, source_db.users.withColumn("request_id", F.lit(None).cast(BIGINT))
    )
