"""Resolve and check user permissions.

Permissions are granted only through roles. Permission lists include inactive users; permission checks deny them.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.documents import empty_array_if_null, collect_sorted_list
from gatewright.functions.outcomes import first_match
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.schema import USER_ROLES, USERS, get_referencing_tables

PERMISSION_KEY = ["ressource", "action"]


def is_active(flag_col: str = "actif") -> Column:
    """Return whether a user or session is active, treating a null flag as inactive."""
    return F.coalesce(flag_col, F.lit(False))


def select_user_columns(db: Database, *columns: Column | str) -> DataFrame:
    """Select columns from the users table, aliasing ``id`` to ``utilisateur_id`` to match referencing tables."""
    return db.users.select(F.col("id").alias("utilisateur_id"), *columns)


def filter_by_user_ids(db: Database, user_ids: Collection[int] | None) -> Database:
    """Filter users and referencing tables to ``user_ids`` using predicate pushdown. None disables the filter."""
    if user_ids is None:
        return db
    for table, column in [
        (USERS, "id"),
        *[
            (child_table, foreign_key.column)
            for child_table, foreign_key in get_referencing_tables(USERS)
        ],
    ]:
        db = db.overwrite(
            table, db.read(table).filter(F.col(column).isin(list(user_ids)))
        )
    return db


def get_active_user_ids(db: Database) -> DataFrame:
    return select_user_columns(db, "actif").filter("actif").drop("actif")


def get_granted_permissions(db: Database) -> DataFrame:
    """Join grants to their permissions, dropping grants whose permission does not exist."""
    return db.grants.join(
        db.permissions.withColumnRenamed("id", "permission_id"), "permission_id"
    )


def collect_role_sets(links: DataFrame) -> DataFrame:
    """Collect each user's ``role_ids`` in ascending order. Array size is bounded by the size of the role catalog."""
    return links.groupBy("utilisateur_id").agg(
        F.sort_array(F.collect_set("role_id")).alias("role_ids")
    )


def join_links_to_grants(
    links: DataFrame, grants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Expand role links into one row per grant.

    Links are repartitioned by user before the join fans out, so downstream aggregations by user need no shuffle.
    """
    return lookup_catalog(
        links.repartition("utilisateur_id"), grants, "role_id", "utilisateur_id", how
    )


def resolve_link_permissions(db: Database, links: DataFrame) -> DataFrame:
    """Return one row per distinct (user, permission) pair granted through the roles in ``links``."""
    partitioned_links = (
        links
        if db.arrangement(USER_ROLES).bucketed_by
        else links.repartition("utilisateur_id")
    )
    user_grants = lookup_catalog(
        partitioned_links, db.grants, "role_id", "utilisateur_id"
    )
    user_permissions = user_grants.select("utilisateur_id", "permission_id").distinct()
    permissions = db.permissions.withColumnRenamed("id", "permission_id")
    return lookup_catalog(
        user_permissions, permissions, "permission_id", "utilisateur_id"
    )


def get_effective_permissions(db: Database) -> DataFrame:
    """Return the permissions of every existing user, deduplicated across roles."""
    return (
        resolve_link_permissions(db, db.role_links)
        .join(select_user_columns(db, "email"), "utilisateur_id")
        .select(
            "utilisateur_id", "email", F.col("nom").alias("permission"), *PERMISSION_KEY
        )
    )


def get_users_and_links(
    db: Database, user_ids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return users and their role links, optionally filtered to the ``id`` values in ``user_ids``."""
    if user_ids is None:
        return db.users, db.role_links
    user_ids = user_ids.select("id").distinct()
    links = db.role_links.join(
        user_ids.toDF("utilisateur_id"), "utilisateur_id", "left_semi"
    )
    return db.users.join(user_ids, "id", "left_semi"), links


def collect_permission_lists(
    db: Database, user_ids: DataFrame | None = None
) -> DataFrame:
    """Return each existing user's ``id`` and ``permissions`` array (possibly empty), sorted by resource and action."""
    users, links = get_users_and_links(db, user_ids)
    permission_struct = F.struct("nom", *PERMISSION_KEY, "description")
    permission_lists = (
        resolve_link_permissions(db, links)
        .groupBy(F.col("utilisateur_id").alias("id"))
        .agg(
            collect_sorted_list(permission_struct, by=PERMISSION_KEY).alias(
                "permissions"
            )
        )
    )
    return users.join(permission_lists, "id", "left").select(
        "id", empty_array_if_null("permissions")
    )


def explain_checks(db: Database, checks: DataFrame) -> DataFrame:
    """Add a ``reason`` and the granting ``role_ids`` to each distinct permission check.

    Each check compares two small arrays, the user's roles and the roles that grant the permission,
    which avoids fanning out to one row per user and permission.
    """
    users = select_user_columns(db, is_active().alias("user_active")).join(
        collect_role_sets(db.role_links).withColumnRenamed("role_ids", "held_roles"),
        "utilisateur_id",
        "left",
    )
    permissions = (
        db.permissions.join(db.grants, F.col("id") == F.col("permission_id"), "left")
        .groupBy(PERMISSION_KEY)
        .agg(F.collect_list("role_id").alias("granting_roles"))
    )
    enriched_checks = lookup(checks.distinct(), users, "utilisateur_id", "check_id")
    enriched_checks = lookup_catalog(
        enriched_checks, permissions, PERMISSION_KEY, "check_id", "left"
    )
    reason = first_match(
        (F.col("user_active").isNull(), "unknown_user"),
        (~F.col("user_active"), "inactive_user"),
        (F.col("granting_roles").isNull(), "unknown_permission"),
        (F.col("held_roles").isNull(), "no_role"),
        (F.arrays_overlap("held_roles", "granting_roles"), "granted"),
        otherwise="not_granted",
    )
    role_ids = F.when(
        F.col("user_active"), F.array_intersect("held_roles", "granting_roles")
    )
    return enriched_checks.withColumn("role_ids", role_ids).select(
        *checks.columns, reason.alias("reason"), empty_array_if_null("role_ids")
    )


def has_permission(db: Database, checks: DataFrame) -> DataFrame:
    """Add ``a_permission`` to each distinct check: true if the user is active and a role grants the exact permission."""
    is_granted = F.col("reason") == "granted"
    return explain_checks(db, checks).select(
        *checks.columns, is_granted.alias("a_permission")
    )
