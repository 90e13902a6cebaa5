"""Diff the rows and effective user permissions of two snapshots.

Both diffs first find the changed id buckets (``plans.fingerprints``) and join only those, so apart from the
table scans their cost scales with the size of the change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import CHANGE_TYPES, Database
from gatewright.functions.outcomes import first_match
from gatewright.operators.access import (
    PERMISSION_KEY,
    get_granted_permissions,
    select_user_columns,
)
from gatewright.plans.fingerprints import build_diff_bitmap, filter_by_buckets
from gatewright.plans.joins import lookup_catalog, union_all
from gatewright.schema import ROLE_PERMISSIONS, PERMISSIONS, USER_ROLES, USERS, Table

# The tables that determine each user's effective permissions.
ACCESS_TABLES = (USERS, PERMISSIONS, USER_ROLES, ROLE_PERMISSIONS)


def diff_permissions(earlier: Database, later: Database) -> DataFrame:
    """Return one row per user and (``ressource``, ``action``) granted in exactly one of the snapshots.

    ``change`` is ``gained`` or ``lost``. ``email``, ``permission`` (the minimum name if there are several) and the
    sorted granting ``role_ids`` come from the snapshot where the user has the permission. Users are matched by id and
    permissions by (``ressource``, ``action``), so renaming a permission or retaining it through another role is not
    a change. Inactive users are included.
    """
    snapshots = {"lost": earlier, "gained": later}
    grants = union_all(
        get_granted_permissions(db).withColumn("change", F.lit(change))
        for change, db in snapshots.items()
    )
    affected_buckets = find_affected_user_buckets(earlier, later)
    user_roles = (
        union_all(
            filter_by_buckets(df, "utilisateur_id", affected_buckets).withColumn(
                "change", F.lit(change)
            )
            for change, db in snapshots.items()
            for df in (
                select_user_columns(db, "email", F.lit(True).alias("stored")),
                db.role_links,
            )
        )
        .repartition("utilisateur_id")
        .groupBy("utilisateur_id", "change")
        .agg(
            F.min("email").alias("email"),
            F.max("stored").alias("stored"),
            F.collect_set("role_id").alias("roles"),
        )
        .filter("stored")
        .withColumn("role_id", F.explode("roles"))
    )
    return (
        lookup_catalog(user_roles, grants, ["role_id", "change"], "utilisateur_id")
        .groupBy("utilisateur_id", *PERMISSION_KEY)
        .agg(
            F.when(F.min("change") == F.max("change"), F.min("change")).alias("change"),
            F.min("email").alias("email"),
            F.min("nom").alias("permission"),
            F.sort_array(F.collect_set("role_id")).alias("role_ids"),
        )
        .filter(F.col("change").isNotNull())
    )


def find_affected_user_buckets(earlier: Database, later: Database) -> DataFrame:
    """Build the bucket diff bitmap for users who were added or deleted, or whose roles or role grants changed."""
    before, after = (
        get_granted_permissions(db).select("role_id", *PERMISSION_KEY)
        for db in (earlier, later)
    )
    changed_roles = (
        before.subtract(after)
        .union(after.subtract(before))
        .select("role_id")
        .distinct()
    )
    links = [
        db.role_links.select("utilisateur_id", "role_id") for db in (earlier, later)
    ]
    # Tag links to changed roles with their snapshot index so that identical links do not cancel out in the diff.
    tagged_links = [
        lookup_catalog(
            df,
            changed_roles.withColumn("side", F.lit(side)),
            "role_id",
            "utilisateur_id",
            "left",
        )
        for side, df in enumerate(links)
    ]
    tagged_links = tuple(
        df.select("utilisateur_id", "role_id", "side") for df in tagged_links
    )
    return build_diff_bitmap(
        [tagged_links, (earlier.users.select("id"), later.users.select("id"))]
    )


def row_changes(table: Table, earlier: Database, later: Database) -> DataFrame:
    """Return one row per primary key whose data changed, with ``effect``, ``changed_columns`` and the table's columns.

    The table's columns hold the later values, or only the key for ``deleted`` rows. ``changed_columns`` is sorted by
    code point and is empty unless the row was ``updated``. Comparison is exact, null-safe and ignores duplicate rows.
    """
    key = table.primary_key
    before, after = (
        df.distinct().select(F.struct(key).alias("key"), F.struct("*").alias(name))
        for name, df in zip(
            ("before", "after"), _filter_to_changed_buckets(table, earlier, later)
        )
    )
    old, new = F.col("before"), F.col("after")
    effect = first_match(
        (old.isNull(), "inserted"), (new.isNull(), "deleted"), otherwise="updated"
    )
    changed_columns = [
        F.when((effect == "updated") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(table.columns)
    ]
    columns = [
        (F.col("key") if name in key else new)[name].alias(name)
        for name in table.columns
    ]
    return (
        before.join(after, "key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            effect.alias("effect"),
            F.array_compact(F.array(changed_columns)).alias("changed_columns"),
            *columns,
        )
    )


def apply_row_changes(db: Database, table: Table, changes: DataFrame) -> Database:
    """Merge the output of ``row_changes`` into a table. This operation is idempotent."""
    unchanged = db.read(table).join(changes, table.primary_key, "left_anti")
    flagged_changes = changes.select(
        *table.columns,
        *[(F.col("effect") == effect).alias(effect) for effect in CHANGE_TYPES],
    )
    return db.merge(table, union_all([unchanged, flagged_changes]))


def require_same_rows(table: Table, copy: Database, original: Database) -> None:
    """Raise ``ValueError`` unless the two versions of the table have the same distinct rows."""
    copy_df, original_df = _filter_to_changed_buckets(table, copy, original)
    if not copy_df.subtract(original_df).union(original_df.subtract(copy_df)).isEmpty():
        raise ValueError(f"The copy of {table.name} differs from the later table.")


def _filter_to_changed_buckets(
    table: Table, earlier: Database, later: Database
) -> list[DataFrame]:
    versions = earlier.read(table), later.read(table)
    bitmap = build_diff_bitmap([versions])
    return [filter_by_buckets(df, table.columns[0], bitmap) for df in versions]
