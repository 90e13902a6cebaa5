"""Merge-on-read change log of updates and deletes for a stream's copy of the users table.

Each micro-batch writes only the changes it received. Pending changes are periodically compacted to one per user,
and the base table is rewritten only once they exceed a set fraction of its size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.plans.sizes import estimate_input_bytes
from gatewright.schema import BIGINT, BOOLEAN, STRING, TIMESTAMP, USERS, Field, Table

MAX_WAITING_FOLDERS = 32
MAX_WAITING_SHARE = 0.1

# The users table plus the ID of the request that last wrote each row, used to detect late or duplicate requests.
TRACKED_USERS = replace(USERS, fields=(*USERS.fields, Field("request_id", BIGINT)))
USER_CHANGES = Table(
    "user_changes",
    (
        Field("target_id", BIGINT),
        Field("deleted", BOOLEAN),
        Field("ts", TIMESTAMP),
        Field("request_id", BIGINT),
        Field("nom", STRING),
        Field("prenom", STRING),
        Field("actif", BOOLEAN),
    ),
)


def record_changes(db: Database, changes_df: DataFrame) -> Database:
    """Append accepted changes, compacting or merging as needed. They may be out of order or contain duplicates."""
    if (
        not db.holds(USER_CHANGES)
        or len(db.versions[USER_CHANGES.name].folders) < MAX_WAITING_FOLDERS
    ):
        return db.append(USER_CHANGES, changes_df)
    should_merge = estimate_input_bytes(
        db.read(USER_CHANGES)
    ) > MAX_WAITING_SHARE * estimate_input_bytes(db.users)
    db = db.append(USER_CHANGES, changes_df)
    return (
        merge_pending_changes(db)
        if should_merge
        else db.overwrite(USER_CHANGES, _get_effective_changes(db).select("change.*"))
    )


def merge_pending_changes(db: Database) -> Database:
    """Return the database with pending changes applied to the users table and the change log removed."""
    if not db.holds(USER_CHANGES):
        return db
    last_applied = F.struct(F.col("date_modification").alias("ts"), "request_id")
    is_newer = F.col("request_id").isNull() | (
        F.struct("change.ts", "change.request_id") > last_applied
    )
    column_mapping = {
        name: name for name in ("nom", "prenom", "actif", "request_id")
    } | {"date_modification": "ts"}
    update_exprs = {
        target: F.when(
            F.col("change").isNotNull() & is_newer, F.col("change")[source]
        ).otherwise(F.col(target))
        for target, source in column_mapping.items()
    }
    users_df = (
        db.read(TRACKED_USERS)
        .join(_get_effective_changes(db), "id", "left")
        .filter("change.deleted IS NOT TRUE")
    )
    merged_db = db.overwrite(TRACKED_USERS, users_df.withColumns(update_exprs))
    return Database(
        db.spark,
        {
            name: table
            for name, table in merged_db.versions.items()
            if name != USER_CHANGES.name
        },
    )


def _get_effective_changes(db: Database) -> DataFrame:
    """Return one ``change`` struct per user ``id``: the delete if there is one, otherwise the latest update."""
    effective_change = F.max_by(
        F.struct(*USER_CHANGES.columns), F.struct("deleted", "ts", "request_id")
    )
    return (
        db.read(USER_CHANGES)
        .groupBy(F.col("target_id").alias("id"))
        .agg(effective_change.alias("change"))
    )
