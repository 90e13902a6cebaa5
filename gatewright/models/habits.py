"""Segment users by login time patterns with k-means clustering."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.clock import is_weekend
from gatewright.functions.log_events import is_login
from gatewright.plans.staging import (
    with_columns_evaluated_once,
    materialize,
    run_concurrently,
)

BLOCK_HOURS = 4
BLOCK_SHARE_COLUMNS = [f"share_{hour:02d}h" for hour in range(0, 24, BLOCK_HOURS)]
HABIT_FEATURES = [*BLOCK_SHARE_COLUMNS, "weekend_share"]
MIN_LOGINS = 5
NUM_SEGMENTS = 4
NUM_RESTARTS = 8
TRIAL_SAMPLE_SIZE = 50_000
# Stop at the first iteration that reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.001
HASH_RANGE = 1 << 40

Centroids = list[list[float]]


def block_of_day() -> Column:
    """Return the zero-based index of the four-hour block of the day that a log row falls in."""
    return F.floor(F.hour("date_heure") / BLOCK_HOURS)


def compute_login_habits(log: DataFrame, min_logins: int = MIN_LOGINS) -> DataFrame:
    """Compute the share of logins per time block and on weekends for each user with at least ``min_logins``."""
    conditions = [
        *[block_of_day() == block for block in range(len(BLOCK_SHARE_COLUMNS))],
        is_weekend("date_heure"),
    ]
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(HABIT_FEATURES, conditions, strict=True)
    ]
    habits = (
        log.filter(is_login())
        .groupBy("utilisateur_id")
        .agg(F.count("*").alias("logins"), *shares)
    )
    return habits.filter(F.col("logins") >= min_logins)


def assign_segments(
    habits: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    trial_habits: int = TRIAL_SAMPLE_SIZE,
) -> DataFrame:
    """Assign each user a ``segment`` with k-means, treating users with identical features as one weighted point.

    K-means is sensitive to initialization, so several trials are run, each on a sample of up to roughly
    ``trial_habits`` points. The trial with the lowest cost over all users initializes the final fit on the full data.
    """
    users = materialize(habits)
    points = materialize(
        users.groupBy(HABIT_FEATURES).agg(F.count("*").alias("weight"))
    )
    total_weight, num_points = points.agg(F.sum("weight"), F.count("*")).first()
    if num_points < 2:
        return users.withColumn("segment", F.lit(0))
    # Sample half by weight and half uniformly, so that both common and rare habits are represented.
    sampling_probability = F.least(
        F.lit(1.0), trial_habits * (F.col("weight") / total_weight + 1 / num_points) / 2
    )
    centroids = _refine_centroids(
        points,
        _select_best_centroids(
            points,
            _fit_trials(
                _draw_trial_samples(points, sampling_probability), num_segments
            ),
        ),
    )
    return users.withColumn("segment", _find_nearest_centroid(centroids)["segment"])


def describe_segments(segmented_users: DataFrame) -> DataFrame:
    """Return the number of ``users`` and the feature means for each segment."""
    means = [F.avg(name).alias(name) for name in HABIT_FEATURES]
    return segmented_users.groupBy("segment").agg(F.count("*").alias("users"), *means)


def _draw_trial_samples(points: DataFrame, sampling_probability: Column) -> DataFrame:
    """Sample each ``trial`` independently to avoid shared sampling error, and reweight by inverse probability."""
    uniform_draw = (
        F.pmod(F.xxhash64("trial", *HABIT_FEATURES), F.lit(HASH_RANGE)) / HASH_RANGE
    )
    samples = points.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(NUM_RESTARTS - 1)))
    ).filter(uniform_draw < sampling_probability)
    return materialize(
        samples.withColumn("weight", F.col("weight") / sampling_probability).hint(
            "rebalance"
        )
    )


def _fit_trials(samples: DataFrame, num_segments: int) -> list[Centroids]:
    def fit_trial(trial: int) -> Centroids:
        points = samples.filter(F.col("trial") == trial).withColumn(
            "features", array_to_vector(F.array(*HABIT_FEATURES))
        )
        model = KMeans(k=num_segments, seed=trial, weightCol="weight").fit(points)
        return [centroid.tolist() for centroid in model.clusterCenters()]

    return list(
        run_concurrently(
            samples.sparkSession,
            {trial: partial(fit_trial, trial) for trial in range(NUM_RESTARTS)},
        ).values()
    )


def _select_best_centroids(points: DataFrame, trials: list[Centroids]) -> Centroids:
    """Return the centroids with the lowest cost over all points, evaluating every trial in a single pass."""
    costs = points.agg(
        *[
            F.sum(F.col("weight") * _find_nearest_centroid(centroids)["distance"])
            for centroids in trials
        ]
    ).first()
    return min(zip(costs, trials, strict=True))[1]


def _refine_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Run Lloyd's algorithm to convergence. Each iteration scans the points once and collects one row per segment."""
    weight, previous_cost = F.col("weight"), math.inf
    weighted_mean = F.array(
        *[F.sum(weight * F.col(name)) / F.sum(weight) for name in HABIT_FEATURES]
    )
    while True:
        points_by_segment = with_columns_evaluated_once(
            points, nearest=_find_nearest_centroid(centroids)
        ).groupBy("nearest.segment")
        segment_stats = points_by_segment.agg(
            weighted_mean.alias("centre"),
            F.sum(weight * F.col("nearest.distance")).alias("cost"),
        ).collect()
        centroids = [row.centre for row in sorted(segment_stats)]
        cost = sum(row.cost for row in segment_stats)
        if cost >= (1 - CONVERGENCE_TOLERANCE) * previous_cost:
            return centroids
        previous_cost = cost


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""
    distances = [
        sum(
            (F.col(name) - coordinate) ** 2
            for name, coordinate in zip(HABIT_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(index).alias("segment"))
        for index, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))
