"""Recommend the roles a user is likely to need next, based on role co-occurrence."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.clock import timestamp_literal
from gatewright.operators.access import collect_role_sets
from gatewright.operators.governance import count_role_cooccurrence
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.plans.ordered import top_n_per_key
from gatewright.plans.staging import materialize

NUM_SUGGESTIONS = 3
# Smoothing term added to a role's member count to down-weight roles with few members.
SHRINKAGE = 5


def suggest_roles(
    links: DataFrame, num_suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top ``num_suggestions`` new roles for each user in ``links``, ranked by ``position``.

    A candidate's score is the sum, over the user's roles, of the share of their members who also hold it.
    Each distinct role set is scored once. Short lists are padded with the most popular roles.
    """
    member_count = F.max("both").over(Window.partitionBy("a"))
    affinities = materialize(
        count_role_cooccurrence(links, "utilisateur_id").select(
            F.col("a").alias("held"),
            F.col("b").alias("role_id"),
            (F.col("both") / (member_count + SHRINKAGE))
            .cast("decimal(8,7)")
            .alias("affinity"),
            F.max("both").over(Window.partitionBy("b")).alias("popularity"),
        )
    )
    roles = affinities.filter(F.col("held") == F.col("role_id"))
    roles_by_popularity = F.sort_array(
        F.collect_list(F.struct(-F.col("popularity"), "role_id", "popularity"))
    )

    user_role_sets = collect_role_sets(links)
    distinct_role_sets = user_role_sets.select("role_ids").distinct()
    related_roles = lookup_catalog(
        distinct_role_sets.withColumn("held", F.explode("role_ids")),
        affinities,
        "held",
        "role_ids",
    )
    popular_roles = (
        distinct_role_sets.withColumn(
            "popular", roles.agg(roles_by_popularity).scalar()
        )
        .select(
            "role_ids",
            F.inline(
                F.slice("popular", F.lit(1), F.size("role_ids") + num_suggestions)
            ),
        )
        .withColumn("affinity", F.lit(0))
    )
    columns = ["role_ids", "role_id", "popularity", "affinity"]
    scores = (
        related_roles.select(columns)
        .union(popular_roles.select(columns))
        .filter(~F.array_contains("role_ids", F.col("role_id")))
        .groupBy("role_ids", "role_id", "popularity")
        .agg(F.sum("affinity").alias("score"))
    )
    top_roles = top_n_per_key(
        scores,
        ["role_ids"],
        [F.desc("score"), F.desc("popularity"), "role_id"],
        num_suggestions,
    )
    return lookup(
        user_role_sets, top_roles, "role_ids", "utilisateur_id", "inner"
    ).select("utilisateur_id", "position", "role_id")


def backtest_suggestions(
    links: DataFrame, cutoff: datetime, num_suggestions: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Suggest roles from links that are undated or predate ``cutoff``, and flag those assigned later as ``taken``."""
    is_holdout = F.coalesce(
        F.col("date_assignation") >= timestamp_literal(cutoff), F.lit(False)
    )
    holdout_links = links.filter(is_holdout).select(
        "utilisateur_id", "role_id", F.lit(True).alias("taken")
    )
    return (
        suggest_roles(links.filter(~is_holdout), num_suggestions)
        .join(holdout_links, ["utilisateur_id", "role_id"], "left")
        .select(
            "utilisateur_id",
            "position",
            "role_id",
            F.col("taken").isNotNull().alias("taken"),
        )
    )
