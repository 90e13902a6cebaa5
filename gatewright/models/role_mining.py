"""Propose a smaller role catalog that exactly preserves every user's effective permissions.

The proposal reuses familiar roles instead of creating new ones. It drops roles without members or grants,
merges roles with identical members or grants, and retires roles that are covered by other roles. Users
with the same role set are processed as one group throughout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.documents import collect_sorted_list
from gatewright.functions.outcomes import first_match
from gatewright.operators.access import (
    PERMISSION_KEY,
    get_granted_permissions,
    collect_role_sets,
)
from gatewright.operators.governance import count_role_cooccurrence
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.plans.staging import materialize
from gatewright.schema import ROLE_PERMISSIONS, USER_ROLES, ROLES


def propose_catalog(db: Database) -> Database:
    """Return the database with the proposed roles, grants and role links. Retained links keep their assignment date."""
    grants = get_granted_permissions(db).select("role_id", "permission_id")
    candidates = materialize(_merge_roles_with_same_members(db.role_links, grants))
    user_role_sets = collect_role_sets(db.role_links)
    group_roles = (
        user_role_sets.select("role_ids")
        .distinct()
        .withColumn("role_id", F.explode("role_ids"))
    )
    required_permissions = (
        lookup_catalog(group_roles, grants, "role_id", "role_ids")
        .drop("role_id")
        .distinct()
    )
    role_cover = materialize(_find_role_cover(required_permissions, candidates))

    retained_role_ids = role_cover.select("role_id").distinct()
    proposed_links = lookup(
        user_role_sets, role_cover, "role_ids", "utilisateur_id", "inner"
    )
    return (
        db.overwrite(
            ROLES, db.roles.join(retained_role_ids.toDF("id"), "id", "left_semi")
        )
        .overwrite(
            ROLE_PERMISSIONS, candidates.join(retained_role_ids, "role_id", "left_semi")
        )
        .overwrite(
            USER_ROLES,
            proposed_links.join(db.role_links, USER_ROLES.primary_key, "left"),
        )
    )


def describe_proposal(current: Database, proposed: Database) -> DataFrame:
    """Return one row per proposed role with its permissions and its current and proposed member counts."""
    permissions_by_role = get_granted_permissions(proposed).groupBy("role_id")
    return (
        permissions_by_role.agg(
            collect_sorted_list(F.col("nom"), by=PERMISSION_KEY).alias("permissions")
        )
        .join(
            current.roles.select("id", "nom").toDF("role_id", "role"), "role_id", "left"
        )
        .join(_count_per_role(current.role_links, "members_today"), "role_id")
        .join(_count_per_role(proposed.role_links, "members_proposed"), "role_id")
        .select("role_id", "role", "permissions", "members_today", "members_proposed")
    )


def retired_roles(current: Database, proposed: Database) -> DataFrame:
    """Return the roles that the proposal removes, each with a ``reason``."""
    reason = first_match(
        (F.col("members").isNull(), "no_members"),
        (F.col("grants").isNull(), "no_grants"),
        otherwise="covered_by_other_roles",
    )
    return (
        current.roles.join(proposed.roles.select("id"), "id", "left_anti")
        .select(F.col("id").alias("role_id"), F.col("nom").alias("role"))
        .join(_count_per_role(current.role_links, "members"), "role_id", "left")
        .join(
            _count_per_role(get_granted_permissions(current), "grants"),
            "role_id",
            "left",
        )
        .select("role_id", "role", reason.alias("reason"))
    )


def _merge_roles_with_same_members(links: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the grants of assigned roles, merging roles with identical members under the lowest role id."""
    member_counts = [
        F.max("both").over(Window.partitionBy(role_col)) for role_col in ("a", "b")
    ]
    role_mapping = (
        count_role_cooccurrence(links, "utilisateur_id")
        .withColumn("inseparable", F.col("both") == F.greatest(*member_counts))
        .filter("inseparable")
        .groupBy(F.col("a").alias("role_id"))
        .agg(F.min("b").alias("lowest"), F.max("both").alias("members"))
    )
    return (
        grants.join(role_mapping, "role_id")
        .select(F.col("lowest").alias("role_id"), "permission_id", "members")
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy("role_id")))
    )


def _find_role_cover(
    required_permissions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select roles for each group that together grant exactly its required permissions.

    A role is essential if it is some group's only source of a permission. Essential roles must be kept,
    so they are preferred, followed by the roles with the most permissions and then the most members.
    This leaves the remaining roles unused.
    """
    eligible_grants = materialize(
        lookup_catalog(required_permissions, candidates, "permission_id", "role_ids")
        .withColumn(
            "needed", F.count("*").over(Window.partitionBy("role_ids", "role_id"))
        )
        .filter(F.col("needed") == F.col("size"))
        .withColumn(
            "offers", F.count("*").over(Window.partitionBy("role_ids", "permission_id"))
        )
    )
    essential_flags = materialize(
        eligible_grants.groupBy("role_id").agg(
            (F.min("offers") == 1).alias("essential")
        )
    )
    role_priority = F.struct("essential", "size", "members", -F.col("role_id"))
    return (
        lookup_catalog(eligible_grants, essential_flags, "role_id", "role_ids")
        .groupBy("role_ids", "permission_id")
        .agg(F.max_by("role_id", role_priority).alias("role_id"))
        .select("role_ids", "role_id")
        .distinct()
    )


def _count_per_role(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("role_id").agg(F.count("*").alias(output_col))
