"""Score how anomalous each login is for its user, measured as surprisal in bits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.clock import day_of, is_weekend
from gatewright.functions.log_events import is_login
from gatewright.models.habits import block_of_day
from gatewright.operators.activity import LOG_ORDER
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import RunningSum, with_running_aggregates
from gatewright.plans.staging import materialize


def score_login_anomalies(log: DataFrame) -> DataFrame:
    """Score each login by time of week, IP address and user agent. A higher ``score`` is more anomalous.

    For each feature, the probability of the observed value interpolates between the user's login history and the
    value's global frequency on earlier days (Witten-Bell smoothing). The more distinct values a user has, the more
    weight the global frequency gets. A new IP address therefore scores low for a user who travels or if it belongs to
    a busy office, and high if it is globally rare and the user seldom changes address. Features that are null or have
    no history contribute zero. Scores never depend on later logins.
    """
    features = {
        "time": F.struct(block_of_day(), is_weekend("date_heure")),
        "address": F.col("adresse_ip"),
        "client": F.col("user_agent"),
    }
    feature_hashes = [
        F.when(value.isNotNull(), F.xxhash64(value)).alias(feature)
        for feature, value in features.items()
    ]
    day = day_of("date_heure").alias("day")
    login_key = ["utilisateur_id", *LOG_ORDER]
    logins = materialize(
        log.filter(is_login()).select(*login_key, day, *feature_hashes)
    )

    # Unpivot to one row per non-null feature so that one ordered scan and one join cover all features.
    # No login is dropped, because the time feature is never null.
    observations = logins.unpivot(
        [*login_key, "day"], list(features), "trait", "value"
    ).dropna(subset="value")
    value_stats = with_running_aggregates(
        observations,
        ["utilisateur_id", "trait", "value"],
        LOG_ORDER,
        seen=RunningSum(F.lit(1)),
    )
    value_stats = lookup(
        value_stats,
        materialize(_compute_prior_frequencies(observations)),
        ["trait", "value", "day"],
        "id",
    )
    pivot_exprs = [
        F.max(F.when(F.col("trait") == feature, F.col(metric))).alias(
            f"{feature}_{metric}"
        )
        for feature in features
        for metric in ("seen", "share")
    ]
    login_stats = materialize(value_stats.groupBy(login_key).agg(*pivot_exprs))

    running_aggs = {"earlier_logins": RunningSum(F.lit(1))}
    for feature in features:
        running_aggs[f"{feature}_logins"] = RunningSum(
            F.col(f"{feature}_seen").isNotNull().cast("int")
        )
        running_aggs[f"{feature}_values"] = RunningSum(
            (F.col(f"{feature}_seen") == 0).cast("int")
        )
    login_stats = with_running_aggregates(
        login_stats, ["utilisateur_id"], LOG_ORDER, **running_aggs
    )

    surprisals = {f"{feature}_surprise": _surprise(feature) for feature in features}
    return login_stats.withColumns(surprisals).select(
        "id",
        "utilisateur_id",
        "date_heure",
        "earlier_logins",
        *surprisals,
        sum(map(F.col, surprisals)).alias("score"),
    )


def _compute_prior_frequencies(observations: DataFrame) -> DataFrame:
    """Compute the Laplace-smoothed relative frequency over earlier days for each ``trait``, ``value`` and ``day``.

    Counts are pre-aggregated, so each window partition has only one row per day.
    """

    def count_prior_observations(*keys: str) -> DataFrame:
        prior_days_window = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_counts = observations.groupBy(*keys, "day").count()
        return daily_counts.withColumn(
            "count", F.coalesce(F.sum("count").over(prior_days_window), F.lit(0))
        )

    totals = count_prior_observations("trait").withColumnRenamed("count", "total")
    value_counts = lookup(
        count_prior_observations("trait", "value"), totals, ["trait", "day"], "value"
    )
    return value_counts.select(
        "trait",
        "value",
        "day",
        ((F.col("count") + 1) / (F.col("total") + 2)).alias("share"),
    )


def _surprise(feature: str) -> Column:
    n_seen, n_logins, n_distinct, prior = (
        F.col(f"{feature}_{name}") for name in ("seen", "logins", "values", "share")
    )
    return F.coalesce(
        F.log2(F.try_divide(n_logins + n_distinct, n_seen + n_distinct * prior)),
        F.lit(0.0),
    )
