"""Access audits: effective permissions, and the roles, role links and grants that are candidates for removal."""

import math
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import timestamp_literal
from gatewright.functions.log_events import is_login
from gatewright.functions.outcomes import has_outcome
from gatewright.operators.access import (
    PERMISSION_KEY,
    get_active_user_ids,
    get_granted_permissions,
    resolve_link_permissions,
    is_active,
    join_links_to_grants,
    collect_role_sets,
    select_user_columns,
)
from gatewright.operators.catalog import resolve_catalog_deletions
from gatewright.operators.directory import user_profiles
from gatewright.plans.joins import lookup_catalog, union_all
from gatewright.plans.staging import materialize
from gatewright.schema import SESSIONS

DORMANT_AFTER = timedelta(days=30)
MIN_BUNDLE_SUPPORT = 0.02


def access_review(
    db: Database, now: datetime, dormant_after: timedelta = DORMANT_AFTER
) -> DataFrame:
    """Return one row per account with its roles, permission summary, open sessions and dormancy status."""
    user_id = F.col("utilisateur_id").alias("id")
    can_modify_users = (F.col("ressource") == "users") & F.col("action").isin(
        "write", "delete"
    )
    permission_summary = (
        resolve_link_permissions(db, db.role_links)
        .groupBy(user_id)
        .agg(
            F.count("*").alias("permission_count"),
            F.max(can_modify_users).alias("privileged"),
        )
    )
    sessions = db.read_since(SESSIONS, now.date()).filter(
        F.col("actif") & (F.col("date_expiration") > timestamp_literal(now))
    )
    logins = db.log.filter(is_login() & (F.col("date_heure") <= timestamp_literal(now)))
    has_recent_login = F.coalesce(
        F.col("last_login") >= timestamp_literal(now - dormant_after), F.lit(False)
    )
    return (
        user_profiles(db)
        .select("id", "email", "actif", "roles")
        .join(permission_summary, "id", "left")
        .join(
            sessions.groupBy(user_id).agg(F.count("*").alias("open_sessions")),
            "id",
            "left",
        )
        .join(
            logins.groupBy(user_id).agg(F.max("date_heure").alias("last_login")),
            "id",
            "left",
        )
        .fillna({"permission_count": 0, "privileged": False, "open_sessions": 0})
        .withColumn("dormant", is_active() & ~has_recent_login)
    )


def count_permission_holders(db: Database) -> DataFrame:
    """Count the roles that grant each permission and the users who hold it.

    Users are pre-aggregated by role set before roles are expanded into permissions.
    """
    role_set_counts = (
        collect_role_sets(db.role_links)
        .join(select_user_columns(db, "actif"), "utilisateur_id")
        .groupBy("role_ids")
        .agg(F.count("*").alias("users"), F.count_if("actif").alias("active_users"))
        .withColumn("role_id", F.explode("role_ids"))
    )
    holder_counts = (
        lookup_catalog(role_set_counts, db.grants, "role_id", "role_ids")
        .drop("role_id")
        .distinct()
        .groupBy("permission_id")
        .agg(
            F.sum("users").alias("holders"),
            F.sum("active_users").alias("active_holders"),
        )
    )
    role_counts = db.grants.groupBy("permission_id").agg(
        F.count("*").alias("granting_roles")
    )
    return (
        db.permissions.select(F.col("id").alias("permission_id"), *PERMISSION_KEY)
        .join(role_counts, "permission_id", "left")
        .join(holder_counts, "permission_id", "left")
        .fillna(0)
    )


def find_redundant_links(db: Database) -> DataFrame:
    """Return the role links that can be removed individually without the user losing a permission."""
    granting_role_count = F.count("*").over(
        Window.partitionBy("utilisateur_id", "permission_id")
    )
    return (
        join_links_to_grants(db.role_links, db.grants, "left")
        .withColumn(
            "only_source",
            F.col("permission_id").isNotNull() & (granting_role_count == 1),
        )
        .groupBy("utilisateur_id", "role_id")
        .agg(
            F.count("permission_id").alias("permission_count"),
            F.max("only_source").alias("needed"),
        )
        .filter(~F.col("needed"))
        .drop("needed")
    )


def compute_role_overlap(db: Database) -> DataFrame:
    """Return shared member and permission counts, with Jaccard similarities, for each pair of overlapping roles."""
    members = _compute_pairwise_jaccard(db.role_links, "utilisateur_id").toDF(
        "a", "b", "shared_members", "member_similarity"
    )
    grants = _compute_pairwise_jaccard(db.grants, "permission_id").toDF(
        "a", "b", "shared_permissions", "permission_similarity"
    )
    role_names = db.roles.select("id", "nom")
    return (
        members.join(grants, ["a", "b"], "full")
        .join(role_names.toDF("a", "name_a"), "a")
        .join(role_names.toDF("b", "name_b"), "b")
        .select(
            F.least("name_a", "name_b").alias("role_a"),
            F.greatest("name_a", "name_b").alias("role_b"),
            *[
                "shared_members",
                "shared_permissions",
                "member_similarity",
                "permission_similarity",
            ],
        )
        .fillna(0)
    )


def count_role_cooccurrence(links: DataFrame, key_col: str) -> DataFrame:
    """Count the ``key_col`` values linked to both roles ``a`` and ``b``. When a = b, ``both`` is that role's total.

    Keys are pre-aggregated by role set, and pair counts are summed map-side before being shuffled. The cost is
    therefore bounded by the distinct role sets in use, regardless of how many keys a role is linked to.
    """
    role_set_counts = (
        links.groupBy(key_col)
        .agg(F.sort_array(F.collect_set("role_id")).alias("role_ids"))
        .groupBy("role_ids")
        .count()
    )
    return (
        role_set_counts.withColumn("a", F.explode("role_ids"))
        .withColumn("b", F.explode("role_ids"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("both"))
    )


def compute_catalog_delete_impact(db: Database, changes: DataFrame) -> DataFrame:
    """Return the permissions that active users would lose if the deletions in ``changes`` were applied."""
    role_ids, permission_ids = resolve_catalog_deletions(db, changes)
    affected_grants = (
        get_granted_permissions(db)
        .join(
            role_ids.select(
                F.col("id").alias("role_id"), F.lit(True).alias("role_goes")
            ),
            "role_id",
            "left",
        )
        .join(
            permission_ids.toDF("permission_id").withColumn("goes", F.lit(True)),
            "permission_id",
            "left",
        )
        .withColumn("survives", F.col("role_goes").isNull() & F.col("goes").isNull())
        .withColumn(
            "at_stake", ~F.min("survives").over(Window.partitionBy("permission_id"))
        )
        .withColumn(
            "cause",
            F.when(F.col("goes"), "permission_deleted").otherwise("role_deleted"),
        )
        .filter("at_stake")
    )
    return (
        join_links_to_grants(db.role_links, affected_grants)
        .groupBy("utilisateur_id", "permission_id", *PERMISSION_KEY, "cause")
        .agg(F.max("survives").alias("survives"))
        .filter(~F.col("survives"))
        .drop("survives")
        .join(get_active_user_ids(db), "utilisateur_id")
    )


def compute_assignment_impact(db: Database, decisions: DataFrame) -> DataFrame:
    """Return the new permissions that users would gain from the accepted role assignments in ``decisions``."""
    new_links = decisions.filter(has_outcome("assigned")).select(
        "utilisateur_id", "role_id", "assignment_id"
    )
    existing_links = db.role_links.join(new_links, "utilisateur_id", "left_semi")
    return (
        join_links_to_grants(
            union_all([new_links, existing_links]), get_granted_permissions(db)
        )
        .groupBy("utilisateur_id", "permission_id", *PERMISSION_KEY)
        .agg(
            F.sort_array(F.collect_list("assignment_id")).alias("assignment_ids"),
            F.count("*").alias("roles"),
        )
        .filter(F.size("assignment_ids") == F.col("roles"))
        .drop("roles")
    )


def compute_grant_usage(db: Database, checks: DataFrame) -> DataFrame:
    """Return each grant with its role's active member count and those members' usage of the permission."""
    active_links = db.role_links.join(
        get_active_user_ids(db), "utilisateur_id", "left_semi"
    )
    member_counts = active_links.groupBy("role_id").agg(F.count("*").alias("members"))
    permissions = (
        get_granted_permissions(db)
        .groupBy("permission_id", *PERMISSION_KEY)
        .agg(F.collect_list("role_id").alias("granting_roles"))
    )
    check_counts = (
        checks.distinct()
        .groupBy("utilisateur_id", *PERMISSION_KEY)
        .agg(F.count("*").alias("uses"), F.max("ts").alias("last_used"))
    )
    usage = (
        lookup_catalog(check_counts, permissions, PERMISSION_KEY, "utilisateur_id")
        .join(collect_role_sets(active_links), "utilisateur_id")
        .withColumn(
            "role_id", F.explode(F.array_intersect("role_ids", "granting_roles"))
        )
        .groupBy("role_id", "permission_id")
        .agg(
            F.count("*").alias("using_members"),
            F.sum("uses").alias("uses"),
            F.max("last_used").alias("last_used"),
        )
    )
    return (
        db.grants.join(member_counts, "role_id", "left")
        .join(usage, ["role_id", "permission_id"], "left")
        .fillna(0)
    )


def find_frequent_role_bundles(
    links: DataFrame, min_support: float = MIN_BUNDLE_SUPPORT
) -> DataFrame:
    """Find every set of two or more roles held by at least two users and a ``min_support`` fraction of role holders."""
    role_sets = materialize(collect_role_sets(links).select("role_ids"))
    user_count = role_sets.count()
    if user_count < 2:
        role_sets = role_sets.filter(F.lit(False))
        user_count = 2
    min_holders = max(2, math.ceil(Fraction(str(min_support)) * user_count))
    # Subtract 0.5 so that floating-point error cannot shift the integer count threshold.
    fp_growth = FPGrowth(
        itemsCol="role_ids", minSupport=(min_holders - 0.5) / user_count
    )
    return (
        fp_growth.fit(role_sets)
        .freqItemsets.filter(F.size("items") >= 2)
        .select(
            F.sort_array("items").alias("role_ids"),
            F.size("items").alias("bundle_size"),
            F.col("freq").alias("holders"),
            (F.col("freq") / user_count).alias("share"),
        )
    )


def _compute_pairwise_jaccard(links: DataFrame, key_col: str) -> DataFrame:
    """Return the number of shared ``key_col`` values and the Jaccard similarity for each role pair a < b."""

    def role_size(role_col: str) -> Column:
        return F.max("both").over(Window.partitionBy(role_col))

    similarity = F.col("both") / (role_size("a") + role_size("b") - F.col("both"))
    return (
        count_role_cooccurrence(links, key_col)
        .withColumn("similarity", similarity)
        .filter(F.col("a") < F.col("b"))
    )
