"""Manage the catalog of roles, permissions and grants, and assign roles to users."""

from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import timestamp_literal
from gatewright.functions.outcomes import first_match, has_outcome
from gatewright.functions.text import exceeds_max_length
from gatewright.operators.accounts import DEFAULT_ROLE
from gatewright.operators.cascades import delete_rows
from gatewright.plans.joins import lookup, lookup_catalog, union_all
from gatewright.plans.staging import materialize, run_concurrently
from gatewright.schema import (
    CATALOG_CHANGES,
    ROLE_PERMISSIONS,
    MAX_NAME_LENGTH,
    PERMISSIONS,
    USER_ROLES,
    ROLES,
    Table,
)
from gatewright.sources.inputs import create_literal_df

# Seed data for a new installation: roles, permissions and the permissions granted to each role.
SEED_ROLES = {
    "admin": "Administrateur avec tous les droits",
    "moderator": "Modérateur de contenu",
    "user": "Utilisateur standard",
}
SEED_PERMISSIONS = {
    "read_users": ("users", "read", "Lire les utilisateurs"),
    "write_users": ("users", "write", "Créer/modifier des utilisateurs"),
    "delete_users": ("users", "delete", "Supprimer des utilisateurs"),
    "read_posts": ("posts", "read", "Lire les posts"),
    "write_posts": ("posts", "write", "Créer/modifier des posts"),
    "delete_posts": ("posts", "delete", "Supprimer des posts"),
}
SEED_GRANTS = {
    "admin": list(SEED_PERMISSIONS),
    "moderator": ["read_users", "read_posts", "write_posts", "delete_posts"],
    "user": ["read_users", "read_posts", "write_posts"],
}


def build_seed_changes(spark: SparkSession) -> DataFrame:
    """Build the changes to pass to ``load_catalog`` to seed a new installation."""
    changes = [
        ("add_role", name, None, None, None, description)
        for name, description in SEED_ROLES.items()
    ]
    changes += [
        ("add_permission", None, name, *details)
        for name, details in SEED_PERMISSIONS.items()
    ]
    changes += [
        ("grant", role, name, None, None, None)
        for role, names in SEED_GRANTS.items()
        for name in names
    ]
    return create_literal_df(
        spark,
        CATALOG_CHANGES.columns,
        [(n, *change) for n, change in enumerate(changes, 1)],
    )


def load_catalog(
    db: Database, changes: DataFrame, now: datetime
) -> tuple[Database, DataFrame]:
    """Insert roles and permissions, then grants, in ``change_id`` order. Rejected changes do not block the rest.

    Returns the updated database and the deduplicated changes of those three kinds, each with its ``outcome``.
    """

    def get_changes_by_kind(kind: str) -> DataFrame:
        return changes.filter(F.col("kind") == kind).distinct()

    decisions = run_concurrently(
        db.spark,
        {
            ROLES: partial(
                _decide_additions,
                db,
                ROLES,
                get_changes_by_kind("add_role"),
                "role_nom",
            ),
            PERMISSIONS: partial(
                _decide_additions,
                db,
                PERMISSIONS,
                get_changes_by_kind("add_permission"),
                "permission_nom",
            ),
        },
    )
    for table, additions in decisions.items():
        db = db.append(
            table, additions.filter(has_outcome("loaded")), now=timestamp_literal(now)
        )
    grants = materialize(_decide_grants(db, get_changes_by_kind("grant")))
    db = db.append(ROLE_PERMISSIONS, grants.filter(has_outcome("loaded")))
    outcomes = union_all(
        df.select("change_id", "outcome") for df in [*decisions.values(), grants]
    )
    return db, changes.distinct().join(outcomes, "change_id")


def resolve_catalog_deletions(
    db: Database, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve the names deleted by ``changes`` to existing role ids and permission ids."""

    def resolve_ids(catalog_df: DataFrame, kind: str, name_column: str) -> DataFrame:
        names = changes.filter(F.col("kind") == kind).select(
            F.col(name_column).alias("nom")
        )
        return catalog_df.join(names, "nom", "left_semi").select("id")

    return resolve_ids(db.roles, "delete_role", "role_nom"), resolve_ids(
        db.permissions, "delete_permission", "permission_nom"
    )


def delete_from_catalog(db: Database, changes: DataFrame) -> Database:
    """Delete roles and permissions, cascading to their memberships and grants."""
    role_ids, permission_ids = resolve_catalog_deletions(db, changes)
    return delete_rows(delete_rows(db, ROLES, role_ids), PERMISSIONS, permission_ids)


def decide_assignments(db: Database, requests: DataFrame) -> DataFrame:
    """Compute each distinct role request's outcome. The earliest request per new user-role pair is ``assigned``."""
    link_key = ["utilisateur_id", "role_id"]
    roles = db.roles.select(
        F.col("nom").alias("role_nom"), F.col("id").alias("role_id")
    )
    requests = requests.distinct().fillna({"role_nom": DEFAULT_ROLE})
    requests = lookup_catalog(requests, roles, "role_nom", "assignment_id", "left")

    users = db.users.select(
        F.col("id").alias("utilisateur_id"), F.lit(True).alias("known_user")
    )
    new_assignments = (
        requests.groupBy(link_key)
        .agg(
            F.min_by("assignment_id", F.struct("ts", "assignment_id")).alias(
                "assignment_id"
            )
        )
        .join(db.role_links, link_key, "left_anti")
        .select("assignment_id", F.lit(True).alias("first_for_pair"))
    )
    outcome = first_match(
        (F.col("known_user").isNull(), "unknown_user"),
        (F.col("role_id").isNull(), "unknown_role"),
        (F.col("first_for_pair").isNull(), "already_held"),
        otherwise="assigned",
    )
    return (
        lookup(requests, users, "utilisateur_id", "assignment_id")
        .join(new_assignments, "assignment_id", "left")
        .select("assignment_id", "ts", *link_key, outcome.alias("outcome"))
    )


def apply_assignments(db: Database, decisions: DataFrame) -> Database:
    """Insert the accepted role assignments, using each request's timestamp."""
    return db.append(
        USER_ROLES, decisions.filter(has_outcome("assigned")), now=F.col("ts")
    )


def _decide_additions(
    db: Database, table: Table, changes: DataFrame, name_column: str
) -> DataFrame:
    """Validate inserts into ``table``, returning each one's outcome, normalized values and new ``id`` if loaded."""
    keys = [list(key) for key in table.unique_keys[1:]]
    key_columns = [column for key in keys for column in key]
    is_invalid = reduce(
        or_,
        [
            F.col(column).isNull() | exceeds_max_length(column, MAX_NAME_LENGTH)
            for column in key_columns
        ],
    )
    df = changes.withColumn("nom", F.col(name_column)).withColumn("invalid", is_invalid)
    df = df.withColumns(
        {column: F.substring(column, 1, MAX_NAME_LENGTH) for column in key_columns}
    )

    accepted = _resolve_unique_key_conflicts(
        df.filter(~F.col("invalid")).select("change_id", *key_columns),
        db.read(table),
        keys,
    )
    ids = db.with_new_ids(table, accepted.select("change_id"), "change_id")
    outcome = first_match(
        (F.col("invalid"), "invalid"),
        (F.col("id").isNull(), "duplicate"),
        otherwise="loaded",
    )
    return materialize(df.join(ids, "change_id", "left").withColumn("outcome", outcome))


def _resolve_unique_key_conflicts(
    candidates: DataFrame, existing: DataFrame, keys: list[list[str]]
) -> DataFrame:
    """Return the candidates that violate none of the unique ``keys`` if inserted sequentially by ``change_id``.

    Each pass accepts candidates with the lowest ``change_id`` on every key and drops those that conflict with them.
    Dropping one can unblock a later candidate, so with multiple keys the pass repeats until none are pending.
    """

    def drop_conflicts(df: DataFrame, reference_df: DataFrame) -> DataFrame:
        return reduce(
            lambda acc, key: lookup(
                acc, reference_df.select(key), key, "change_id", "left_anti"
            ),
            keys,
            df,
        )

    def select_earliest_on_all_keys(df: DataFrame) -> DataFrame:
        earliest_per_key = [
            df.groupBy(key).agg(F.min("change_id").alias("change_id")) for key in keys
        ]
        return reduce(
            lambda left, right: left.join(right, "change_id"), earliest_per_key
        )

    pending = drop_conflicts(candidates, existing)
    if len(keys) == 1:
        return select_earliest_on_all_keys(pending)
    accepted = []
    while not accepted or not pending.isEmpty():
        pending = materialize(pending)
        accepted.append(select_earliest_on_all_keys(pending))
        pending = drop_conflicts(pending, accepted[-1])
    return union_all(accepted)


def _decide_grants(db: Database, changes: DataFrame) -> DataFrame:
    roles = db.roles.select(
        F.col("nom").alias("role_nom"), F.col("id").alias("role_id")
    )
    permissions = db.permissions.select(
        F.col("nom").alias("permission_nom"), F.col("id").alias("permission_id")
    )
    permissions_by_name = permissions.groupBy("permission_nom").agg(
        F.min("permission_id").alias("permission_id")
    )
    grant_key = ["role_nom", "permission_nom"]
    existing_grants = db.grants.join(roles, "role_id").join(
        permissions, "permission_id"
    )
    new_grants = (
        changes.groupBy(grant_key)
        .agg(F.min("change_id").alias("change_id"))
        .join(existing_grants, grant_key, "left_anti")
        .select("change_id", F.lit(True).alias("first_for_pair"))
    )
    outcome = first_match(
        (F.col("role_id").isNull(), "unknown_role"),
        (F.col("permission_id").isNull(), "unknown_permission"),
        (F.col("first_for_pair").isNull(), "duplicate"),
        otherwise="loaded",
    )
    resolved = lookup_catalog(changes, roles, "role_nom", "change_id", "left")
    resolved = lookup_catalog(
        resolved, permissions_by_name, "permission_nom", "change_id", "left"
    )
    return resolved.join(new_grants, "change_id", "left").select(
        "change_id", "role_id", "permission_id", outcome.alias("outcome")
    )
