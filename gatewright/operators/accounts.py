"""Create, update and delete accounts in bulk.

Each change has two steps. ``decide_*`` evaluates every request against the current snapshot, and
``apply_*`` applies the accepted decisions to produce the next ``Database``. Materialize the decisions in
between: they are read several times, and new password hashes are nondeterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.credentials import (
    PasswordHasher,
    hash_password,
    random_secret,
)
from gatewright.functions.outcomes import (
    first_match,
    has_outcome,
    null_unless,
    with_outcome,
)
from gatewright.functions.strict_json import json_field, parse_json_objects
from gatewright.functions.text import exceeds_max_length, is_email
from gatewright.operators.cascades import delete_rows
from gatewright.operators.gates import authorized_outcome
from gatewright.operators.requests import (
    OUTCOME_COLUMNS,
    REQUEST_ORDER,
    parse_bodies,
    request_order,
    with_earlier_claim,
)
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import RunningLast, RunningSum, with_running_aggregates
from gatewright.plans.staging import materialize
from gatewright.schema import MAX_EMAIL_LENGTH, MAX_NAME_LENGTH, USER_ROLES, USERS

DEFAULT_ROLE = "user"
EDITABLE_COLUMNS = ["nom", "prenom", "actif"]


def is_name_too_long() -> Column:
    return exceeds_max_length("nom", MAX_NAME_LENGTH) | exceeds_max_length(
        "prenom", MAX_NAME_LENGTH
    )


def truncate_names(rows: DataFrame) -> DataFrame:
    """Truncate names to the maximum length. For accepted names, this only removes trailing spaces."""
    return rows.withColumns(
        {name: F.substring(name, 1, MAX_NAME_LENGTH) for name in ("nom", "prenom")}
    )


def is_valid_signup() -> Column:
    """Return whether a sign-up passes validation, without checking email uniqueness."""
    has_valid_fields = (
        is_email("email")
        & ~exceeds_max_length("email", MAX_EMAIL_LENGTH)
        & ~is_name_too_long()
    )
    return (F.col("verdict") == "ok") & has_valid_fields


def signup_outcome(email_taken: Column) -> Column:
    return first_match(
        (F.col("verdict") != "ok", F.col("verdict")),
        (email_taken, "duplicate_email"),
        (~is_valid_signup(), "invalid"),
        otherwise="created",
    )


def update_outcome(target_exists: Column) -> Column:
    """Return an update's outcome. Body parsing errors take precedence over authorization, even without a token."""
    outcome_after_auth = authorized_outcome(
        (~target_exists, "not_found"),
        (is_name_too_long(), "invalid"),
        otherwise="updated",
    )
    return F.when(F.col("verdict") != "ok", F.col("verdict")).otherwise(
        outcome_after_auth
    )


def deletion_outcome(target_exists: Column) -> Column:
    return authorized_outcome(
        (F.col("target_id") == F.col("caller_id"), "self_delete"),
        (~target_exists, "not_found"),
        otherwise="deleted",
    )


def decide_signups(
    db: Database, signups: DataFrame, hasher: PasswordHasher = hash_password
) -> DataFrame:
    """Evaluate distinct sign-ups. The first valid one for an unused email gets an ``id`` and a ``password_hash``."""
    existing_emails = db.users.select("email", F.lit(True).alias("stored"))
    signups = with_earlier_claim(
        parse_bodies(signups), "email", is_valid_signup(), existing_emails
    )
    decisions = with_outcome(
        signups, signup_outcome(F.col("stored").isNotNull() | F.col("claimed"))
    )
    is_created = has_outcome("created")
    new_users = truncate_names(decisions).withColumn("date_creation", F.col("ts"))
    new_users = new_users.select(
        *OUTCOME_COLUMNS,
        *null_unless(is_created, "email", "nom", "prenom", "date_creation", "password")
    )
    return with_password_hash(
        db.with_new_ids(USERS, new_users, "request_id", is_created), hasher
    )


def with_password_hash(
    rows: DataFrame, hasher: PasswordHasher = hash_password
) -> DataFrame:
    """Replace ``password`` with a ``password_hash`` computed with a new random salt."""
    salted_rows = rows.withColumn(
        "salt", F.when(F.col("password").isNotNull(), random_secret())
    )
    return salted_rows.withColumn(
        "password_hash", hasher(F.col("password"), F.col("salt"))
    ).drop("password", "salt")


def apply_signups(db: Database, decisions: DataFrame) -> Database:
    """Insert the created users and link each to the default role."""
    new_users = decisions.filter(has_outcome("created"))
    return db.append(USERS, new_users, now=F.col("ts")).append(
        USER_ROLES, build_default_role_links(db, new_users)
    )


def build_default_role_links(db: Database, new_users: DataFrame) -> DataFrame:
    """Build a link from each new user to the default role. Return no rows if that role does not exist."""
    role_id = db.roles.filter(F.col("nom") == DEFAULT_ROLE).agg(F.min("id")).scalar()
    return new_users.select(
        F.col("id").alias("utilisateur_id"),
        role_id.alias("role_id"),
        F.col("date_creation").alias("date_assignation"),
    ).filter(F.col("role_id").isNotNull())


def decide_updates(db: Database, requests: DataFrame) -> DataFrame:
    """Evaluate updates after authorization. Each sets all ``EDITABLE_COLUMNS``, so omitted fields become null."""
    targets = db.users.select(F.col("id").alias("target_id"), "email")
    edits = lookup(
        parse_bodies(requests).drop("email", "password"),
        targets,
        "target_id",
        "request_id",
    )
    decisions = with_outcome(edits, update_outcome(F.col("email").isNotNull()))
    decisions = truncate_names(decisions).withColumn("date_modification", F.col("ts"))
    result_columns = null_unless(
        has_outcome("updated"), "email", *EDITABLE_COLUMNS, "date_modification"
    )
    return decisions.select(*OUTCOME_COLUMNS, "caller_id", "target_id", *result_columns)


def last_updates(decisions: DataFrame) -> DataFrame:
    """Return the latest accepted ``edit`` for each user ``id``, including its request ordering columns."""
    latest_edit = F.max_by(
        F.struct(*REQUEST_ORDER, "caller_id", *EDITABLE_COLUMNS, "date_modification"),
        request_order(),
    )
    return (
        decisions.filter(has_outcome("updated"))
        .groupBy(F.col("target_id").alias("id"))
        .agg(latest_edit.alias("edit"))
    )


def merge_latest_edits(db: Database, decisions: DataFrame) -> DataFrame:
    """Return all existing users with their latest accepted edit applied, flagging changed rows as ``updated``."""
    columns = [*EDITABLE_COLUMNS, "date_modification"]
    is_edited = F.col("edit").isNotNull()
    has_changed = F.struct(*columns) != F.struct(
        *[F.col("edit")[name].alias(name) for name in columns]
    )
    users = db.users.join(last_updates(decisions), "id", "left").withColumn(
        "updated", is_edited & has_changed
    )
    return overwrite_from_struct(users, "edit", is_edited, columns).drop("edit")


def apply_updates(db: Database, decisions: DataFrame) -> Database:
    """Overwrite each edited user with their latest accepted edit."""
    return db.overwrite(USERS, merge_latest_edits(db, decisions))


def find_accidental_lockouts(db: Database, requests: DataFrame) -> DataFrame:
    """Find active users whose latest accepted edit omits ``actif``, along with that request and its caller.

    An explicit false or null is treated as intentional. A missing field means the client sent only the names.
    """
    requests_without_flag = parse_json_objects(
        requests.select("request_id", "body"), "body"
    ).filter(json_field("body", "actif").isNull())
    return (
        last_updates(decide_updates(db, requests))
        .join(db.users.filter("actif"), "id")
        .select(
            "id",
            "email",
            "edit.request_id",
            "edit.ts",
            F.col("edit.caller_id").alias("edited_by"),
        )
        .join(requests_without_flag, "request_id", "left_semi")
        .select("id", "email", "request_id", "ts", "edited_by")
    )


def overwrite_from_struct(
    rows: DataFrame, struct_col: str, condition: Column, columns: list[str]
) -> DataFrame:
    """Overwrite ``columns`` with the fields of ``struct_col``, including nulls, where ``condition`` is true."""
    return rows.withColumns(
        {
            name: F.when(condition, F.col(struct_col)[name]).otherwise(F.col(name))
            for name in columns
        }
    )


def decide_deletions(db: Database, requests: DataFrame) -> DataFrame:
    """Evaluate deletions after authorization. Only the first accepted request for each target succeeds."""
    targets = db.users.select(F.col("id").alias("target_id"), "email", "nom", "prenom")
    is_accepted = deletion_outcome(target_exists=F.lit(True)) == "deleted"
    requests = with_earlier_claim(requests, "target_id", is_accepted, targets)
    decisions = with_outcome(
        requests, deletion_outcome(F.col("email").isNotNull() & ~F.col("claimed"))
    )
    result_columns = null_unless(has_outcome("deleted"), "email", "nom", "prenom")
    return decisions.select(*OUTCOME_COLUMNS, "caller_id", "target_id", *result_columns)


def get_deleted_ids(decisions: DataFrame) -> DataFrame:
    return decisions.filter(has_outcome("deleted")).select(
        F.col("target_id").alias("id")
    )


def apply_deletions(db: Database, decisions: DataFrame) -> Database:
    """Delete users, cascading to their role links and sessions. Their log rows are kept with a null user id."""
    return delete_rows(db, USERS, get_deleted_ids(decisions))


def build_change_history(db: Database, decisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's ``EDITABLE_COLUMNS`` from the stored row and the accepted edits.

    No-op edits do not create a version. ``valid_to`` is the start of the next version.
    """
    tracked_values = F.struct(*EDITABLE_COLUMNS)
    edits = decisions.filter(has_outcome("updated")).select(
        F.col("target_id").alias("id"), *REQUEST_ORDER, *EDITABLE_COLUMNS
    )
    edits = lookup(
        edits,
        db.users.select("id", tracked_values.alias("stored")),
        "id",
        "request_id",
        "inner",
    )
    edits = with_running_aggregates(
        edits, ["id"], REQUEST_ORDER, previous=RunningLast(tracked_values)
    )
    changes = edits.filter(tracked_values != F.coalesce("previous", "stored")).drop(
        "previous", "stored"
    )
    changes = materialize(
        with_running_aggregates(
            changes, ["id"], REQUEST_ORDER, replaces=RunningSum(F.lit(1))
        )
    )

    initial_versions = db.users.select(
        "id",
        F.lit(0).alias("version"),
        *EDITABLE_COLUMNS,
        F.col("date_modification").alias("ts")
    )
    versions = changes.withColumn("version", F.col("replaces") + 1).unionByName(
        initial_versions, allowMissingColumns=True
    )
    end_timestamps = changes.select(
        "id", F.col("replaces").alias("version"), F.col("ts").alias("valid_to")
    )
    return versions.join(end_timestamps, ["id", "version"], "left").select(
        "id",
        F.col("version").cast("int"),
        "request_id",
        *EDITABLE_COLUMNS,
        F.col("ts").alias("valid_from"),
        "valid_to"
    )
