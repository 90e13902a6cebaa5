"""Streaming aggregation of denied permission checks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import hour_of
from gatewright.operators.access import has_permission
from gatewright.schema import (
    BIGINT,
    PERMISSION_CHECKS,
    TIMESTAMP,
    DayPartitioning,
    Field,
    Table,
)
from gatewright.streaming.runner import StreamRun, update_running_totals

SEEN_CHECKS = Table(
    "seen_checks",
    (Field("check_id", BIGINT), Field("ts", TIMESTAMP)),
    unique_keys=(("check_id",),),
    layout=DayPartitioning("ts"),
)
HOURLY_DENIALS = Table(
    "hourly_denials",
    (
        Field("utilisateur_id", BIGINT),
        Field("hour_start", TIMESTAMP),
        Field("checks", BIGINT),
        Field("denied", BIGINT),
    ),
    unique_keys=(("utilisateur_id", "hour_start"),),
    layout=DayPartitioning("hour_start"),
)
CHECK_SUBTOTALS = replace(HOURLY_DENIALS, name="check_subtotals", unique_keys=())


def count_denials(config: StreamRun, source_db: Database) -> DataFrame:
    """Maintain ``HOURLY_DENIALS``: check and denial counts for each user and clock hour with at least one denial."""

    def process_batch(db: Database, batch: DataFrame) -> Database:
        new_checks_df = db.unseen(SEEN_CHECKS, batch.distinct())
        batch_totals_df = (
            has_permission(source_db, new_checks_df)
            .groupBy("utilisateur_id", hour_of("ts").alias("hour_start"))
            .agg(
                F.count("*").alias("checks"),
                F.count_if(~F.col("a_permission")).alias("denied"),
            )
        )
        agg_exprs = [F.sum("checks").alias("checks"), F.sum("denied").alias("denied")]
        db = update_running_totals(
            db,
            CHECK_SUBTOTALS,
            HOURLY_DENIALS,
            batch_totals_df,
            agg_exprs,
            F.col("denied") > 0,
        )
        return db.append(SEEN_CHECKS, new_checks_df)

    checks_df = config.feed(PERMISSION_CHECKS).filter(
        F.col("utilisateur_id").isNotNull()
    )
    db = config.keep_current(
        "denials",
        checks_df,
        process_batch,
        growing=[SEEN_CHECKS, CHECK_SUBTOTALS, HOURLY_DENIALS],
    )
    return db.read(HOURLY_DENIALS)
