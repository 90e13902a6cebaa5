"""Jobs that maintain and audit roles, permissions and grants."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.outcomes import has_outcome
from gatewright.jobs import SNAPSHOT_TIME
from gatewright.operators import catalog, governance
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize
from gatewright.schema import (
    CATALOG_CHANGES,
    ROLE_PERMISSIONS,
    PERMISSION_CHECKS,
    USER_ROLES,
    ROLE_REQUESTS,
    STORED_TABLES,
)
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import publish_once, read_snapshot


def start_installation(
    spark: SparkSession, out_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the initial snapshot of a new installation, with the seed roles and permissions and no users."""

    def build():
        db, decisions = catalog.load_catalog(
            Database(spark), catalog.build_seed_changes(spark), now
        )
        return db, {"result": decisions}

    return publish_once(
        spark, f"start_installation at {now}", [], out_dir, build
    ).report("result")


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load new roles, permissions and grants by name. Rejected changes go to ``refused``.

    A missing catalog is treated as empty.
    """

    def build():
        snapshot = read_snapshot(spark, data_dir, optional=STORED_TABLES)
        db, decisions = catalog.load_catalog(
            snapshot, read_input(spark, feed_dir or data_dir, CATALOG_CHANGES), now
        )
        rejected = decisions.filter(~has_outcome("loaded"))
        return db, {
            "result": decisions.select("change_id", "kind", "outcome"),
            "refused": rejected,
        }

    published = publish_once(
        spark,
        f"load_catalog at {now}",
        [data_dir, feed_dir or data_dir],
        out_dir,
        build,
    )
    return published.report("result")


def assign_roles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Assign roles to users in bulk by role name, skipping existing assignments."""

    def build():
        db = read_snapshot(spark, data_dir)
        requests = read_input(spark, feed_dir or data_dir, ROLE_REQUESTS)
        decisions = materialize(catalog.decide_assignments(db, requests))
        return catalog.apply_assignments(db, decisions), {
            "result": decisions.drop("ts")
        }

    return publish_once(
        spark, "assign_roles", [data_dir, feed_dir or data_dir], out_dir, build
    ).report("result")


def role_assignment_impact(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the permissions each user would gain from the requested roles, and the requests that grant them."""
    db = read_snapshot(spark, data_dir)
    requests = read_input(spark, feed_dir or data_dir, ROLE_REQUESTS)
    return governance.compute_assignment_impact(
        db, materialize(catalog.decide_assignments(db, requests))
    )


def cascade_catalog_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Cascade-delete roles and permissions, and return the remaining role assignments and grants."""

    def build():
        changes = read_input(spark, feed_dir or data_dir, CATALOG_CHANGES)
        return catalog.delete_from_catalog(read_snapshot(spark, data_dir), changes), {}

    db = publish_once(
        spark,
        "cascade_catalog_delete",
        [data_dir, feed_dir or data_dir],
        out_dir,
        build,
    ).database
    remaining = union_all(
        df.withColumnRenamed(id_column, "linked_id").withColumn(
            "table_name", F.lit(table.name)
        )
        for table, df, id_column in (
            (USER_ROLES, db.role_links, "utilisateur_id"),
            (ROLE_PERMISSIONS, db.grants, "permission_id"),
        )
    )
    return remaining.select("table_name", "role_id", "linked_id", "date_assignation")


def catalog_delete_impact(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the permissions each active user would lose from the requested role and permission deletions."""
    changes = read_input(spark, feed_dir or data_dir, CATALOG_CHANGES)
    return governance.compute_catalog_delete_impact(
        read_snapshot(spark, data_dir), changes
    )


def access_review(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    dormant_after: timedelta = governance.DORMANT_AFTER,
) -> DataFrame:
    """Return one access audit row per account, with its roles, privileges, open sessions and dormancy flag."""
    return governance.access_review(read_snapshot(spark, data_dir), now, dormant_after)


def permission_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles that grant each permission and the users who hold it."""
    return governance.count_permission_holders(read_snapshot(spark, data_dir))


def redundant_role_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return role assignments that could each be removed without the user losing any permission."""
    return governance.find_redundant_links(read_snapshot(spark, data_dir))


def role_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise member and permission overlap between roles, to find roles that could be merged."""
    return governance.compute_role_overlap(read_snapshot(spark, data_dir))


def grant_usage(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Compare each role's grants with its members' permission checks, to find unused grants."""
    checks = read_input(spark, feed_dir or data_dir, PERMISSION_CHECKS)
    return governance.compute_grant_usage(read_snapshot(spark, data_dir), checks)


def frequent_role_bundles(
    spark: SparkSession, data_dir: str, min_share: float = governance.MIN_BUNDLE_SUPPORT
) -> DataFrame:
    """Find sets of roles that are frequently held together, as candidates for combined roles."""
    return governance.find_frequent_role_bundles(
        read_snapshot(spark, data_dir).role_links, min_share
    )
