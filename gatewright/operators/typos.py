"""Fuzzy matching of unknown login emails to accounts within one edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.log_events import UNKNOWN_EMAIL, failed_with
from gatewright.functions.text import ascii_lower
from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize

NO_DELETION = 0


def match_mistyped_emails(users: DataFrame, log: DataFrame) -> DataFrame:
    """Match unknown emails to all accounts within one edit, ignoring surrounding spaces and ASCII case."""
    attempts = materialize(
        log.filter(failed_with(UNKNOWN_EMAIL))
        .groupBy("email_tentative")
        .agg(F.count("*").alias("attempts"))
        .withColumn("typed", ascii_lower(F.trim("email_tentative")))
    )
    accounts = users.select(
        F.col("id").alias("utilisateur_id"),
        "email",
        ascii_lower(F.trim("email")).alias("meant"),
    )
    pairs = join_within_one_edit(
        attempts.select("typed").distinct(), accounts.select("meant").distinct()
    )
    matched = lookup(accounts, materialize(pairs), "meant", "utilisateur_id", "inner")
    return lookup(attempts, matched, "typed", "email_tentative", "inner").select(
        "email_tentative", "utilisateur_id", "email", "distance", "attempts"
    )


def join_within_one_edit(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all pairs of deduplicated ``typed`` and ``meant`` strings with an edit ``distance`` of 0 or 1.

    Uses a deletion index: each target is indexed by its full string and by every single-character deletion,
    paired with the deleted position. Each query probes the keys that a target within one edit would have.
    Only true matches share a key, so a common domain adds no candidates, and only hashes are shuffled until
    the pairs are known. A final Levenshtein check removes false positives from hash collisions.
    """
    position = F.col("position")

    def explode_positions(
        df: DataFrame, column: str, extra_positions: int
    ) -> DataFrame:
        return df.withColumn(
            "position",
            F.explode(
                F.sequence(F.lit(NO_DELETION), F.length(column) + extra_positions)
            ),
        )

    def delete_char(column: str) -> Column:
        return F.concat(
            F.substr(column, F.lit(1), position - 1), F.substr(column, position + 1)
        )

    deletion_index = explode_positions(targets, "meant", 0).select(
        F.xxhash64(delete_char("meant"), position).alias("key"),
        F.xxhash64("meant").alias("meant_hash"),
    )
    substituted_char_key = F.xxhash64(delete_char("typed"), position)
    missing_char_key = F.xxhash64("typed", position)
    extra_char_key = F.xxhash64(delete_char("typed"), F.lit(NO_DELETION))
    probe_keys = explode_positions(queries, "typed", 1).select(
        F.explode(
            F.array(substituted_char_key, missing_char_key, extra_char_key)
        ).alias("key"),
        F.xxhash64("typed").alias("typed_hash"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into dozens of keys, so it might broadcast.
    return (
        probe_keys.join(deletion_index.hint("merge"), "key")
        .select("typed_hash", "meant_hash")
        .distinct()
        .join(queries, F.col("typed_hash") == F.xxhash64("typed"))
        .join(targets, F.col("meant_hash") == F.xxhash64("meant"))
        .select("typed", "meant", F.levenshtein("typed", "meant").alias("distance"))
        .filter(F.col("distance") <= 1)
    )
