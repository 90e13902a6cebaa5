"""Tests that models beat simple baselines on held-out data and do not leak future data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from gatewright import read_snapshot
from gatewright.functions.log_events import BAD_PASSWORD, LOGGED_IN
from gatewright.jobs import predictions
from gatewright.jobs.shared_sql import LOGINS_CTE
from gatewright.models.habits import HABIT_FEATURES, assign_segments
from gatewright.operators.access import get_effective_permissions
from gatewright.schema import ROLE_PERMISSIONS, LOGIN_LOG, USER_ROLES, ROLES
from gatewright.sources.snapshots import latest_snapshot
from tests.made_up import grants, links, make_log_row
from tests.support import collect_by_key, read_records, rows, run_sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_failure_model_beats_per_email_failure_rate_baseline(spark, samples, out):
    data_dir = samples / "sf0.01"
    sql = f"""
        WITH attempts AS (FROM logs_connexion WHERE NOT succes OR message = '{LOGGED_IN}'),
        training AS (SELECT email_tentative, (NOT succes)::INT AS failed FROM attempts WHERE date_heure < '2024-01-10')
        SELECT id, NOT succes AS failed,
               coalesce((SELECT avg(t.failed) FROM training t WHERE t.email_tentative = a.email_tentative),
                        (SELECT avg(t.failed) FROM training t)) AS share
        FROM attempts a WHERE date_heure >= '2024-01-10' ORDER BY id"""
    baseline = run_sql(data_dir, sql).to_pandas()
    scored = (
        predictions.login_failure_model(spark, data_dir, out).orderBy("id").toPandas()
    )

    assert (
        scored[["id", "failed"]].equals(baseline[["id", "failed"]])
        and scored.risk.between(0, 1).all()
    )
    assert area_under_curve(scored.risk, scored.failed) > area_under_curve(
        baseline.share, baseline.failed
    )
    rescored = (
        predictions.login_failure_model(spark, data_dir, model_dir=f"{out}/model")
        .orderBy("id")
        .toPandas()
    )
    assert rescored.equals(scored)


def test_failure_model_does_not_leak_same_timestamp_or_later_rows(
    spark, hostile, service
):
    cutoff = datetime(2024, 1, 29, 12)
    log = read_records(hostile, "logs_connexion")
    modified_log = [
        (
            {**row, "succes": False, "message": BAD_PASSWORD, "utilisateur_id": None}
            if row["date_heure"] and row["date_heure"] >= cutoff
            else row
        )
        for row in log
    ]
    before, after = (
        collect_by_key(
            predictions.login_failure_model(spark, service({LOGIN_LOG: log_rows})),
            "id",
            "risk",
        )
        for log_rows in (log, modified_log)
    )
    checked_ids = [
        row["id"] for row in log if row["id"] in before and row["date_heure"] <= cutoff
    ]
    assert any(row["date_heure"] == cutoff and row["id"] in checked_ids for row in log)
    assert [after[log_id] for log_id in checked_ids] == pytest.approx(
        [before[log_id] for log_id in checked_ids]
    )


def test_return_model_beats_past_login_count_baseline(spark, samples, out):
    data_dir = samples / "sf0.01"
    sql = f"""
        WITH {LOGINS_CTE}
        SELECT utilisateur_id, count(*) FILTER (date_heure < '2024-01-16') AS past_logins,
               bool_or(date_heure >= '2024-01-16' AND date_heure < '2024-01-30') AS came_back
        FROM logins GROUP BY 1 HAVING past_logins > 0 ORDER BY 1"""
    scored = (
        predictions.account_return_model(spark, data_dir, out)
        .orderBy("utilisateur_id")
        .toPandas()
    )
    assert (
        scored.drop(columns="chance").equals(run_sql(data_dir, sql).to_pandas())
        and scored.chance.between(0, 1).all()
    )
    assert area_under_curve(scored.chance, scored.came_back) > area_under_curve(
        scored.past_logins, scored.came_back
    )
    rescored_df = predictions.account_return_model(
        spark, data_dir, cutoff=datetime(2024, 1, 30), model_dir=f"{out}/model"
    )
    assert rescored_df.where("chance BETWEEN 0 AND 1").count() >= len(scored)


def test_return_model_does_not_leak_rows_at_or_after_cutoff(spark, samples, service):
    log = read_records(samples / "sf0.001", "logs_connexion")
    truncated_log = [
        row
        for row in log
        if row["date_heure"] and row["date_heure"] < datetime(2024, 1, 16)
    ]
    full_scores, truncated_scores = (
        collect_by_key(
            predictions.account_return_model(spark, service({LOGIN_LOG: log_rows})),
            "utilisateur_id",
            "chance",
        )
        for log_rows in (log, truncated_log)
    )
    assert full_scores == pytest.approx(truncated_scores)


@pytest.mark.parametrize("data", ["sample", "hostile"])
def test_role_recommendations_are_eligible_and_beat_popularity_baseline(
    spark, samples, hostile, data
):
    data_dir = samples / "sf0.01" if data == "sample" else hostile
    train_roles = defaultdict(set)
    holdout_pairs = set()
    for row in read_records(data_dir, "utilisateur_roles"):
        if (row["date_assignation"] or datetime.min) < datetime(2023, 12, 1):
            train_roles[row["utilisateur_id"]].add(row["role_id"])
        else:
            holdout_pairs.add((row["utilisateur_id"], row["role_id"]))
    member_counts = Counter(role for roles in train_roles.values() for role in roles)
    by_popularity = sorted(member_counts, key=lambda role: (-member_counts[role], role))
    baseline = {
        uid: [role for role in by_popularity if role not in roles][:3]
        for uid, roles in train_roles.items()
    }

    recommended = sorted(
        rows(predictions.role_recommendations(spark, data_dir)).elements()
    )
    assert [row[:2] for row in recommended] == [
        (uid, n + 1) for uid in sorted(train_roles) for n in range(len(baseline[uid]))
    ]
    assert len({(uid, role) for uid, _, role, _ in recommended}) == len(recommended)
    for uid, _, role, is_hit in recommended:
        assert (
            role in member_counts
            and role not in train_roles[uid]
            and is_hit == ((uid, role) in holdout_pairs)
        )
    if data == "sample":
        assert sum(row[3] for row in recommended) > sum(
            (uid, role) in holdout_pairs for uid in baseline for role in baseline[uid]
        )


def segment_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == k] - points[labels == k].mean(0)) ** 2).sum()
        for k in set(labels)
    )


def lowest_cost(points: np.ndarray, restarts: int = 200) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == k].mean(0) for k in set(labels)])
        costs.append(segment_cost(points, labels))
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_habit_segments_have_near_optimal_kmeans_cost(spark, samples, out, scale):
    hour_buckets = ", ".join(
        f"avg((hour(date_heure) // 4 = {n})::INT) AS {name}"
        for n, name in enumerate(HABIT_FEATURES[:6])
    )
    sql = f"""
        WITH {LOGINS_CTE}
        SELECT utilisateur_id, count(*) AS logins, {hour_buckets}, avg((isodow(date_heure) > 5)::INT) AS weekend_share
        FROM logins GROUP BY 1 HAVING count(*) >= 5 ORDER BY 1"""
    features = run_sql(samples / scale, sql).to_pandas()
    actual = (
        predictions.login_habit_segments(spark, samples / scale, out)
        .orderBy("utilisateur_id")
        .toPandas()
    )

    pd.testing.assert_frame_equal(
        actual.drop(columns="segment"),
        features[["utilisateur_id", "logins", "weekend_share"]],
    )
    assert set(actual.segment) == {0, 1, 2, 3}
    points = features[HABIT_FEATURES].to_numpy()
    assert segment_cost(points, actual.segment.to_numpy()) <= 1.15 * lowest_cost(points)
    saved_segments = spark.read.parquet(f"{out}/segments").orderBy("segment").toPandas()
    assert list(saved_segments.users) == list(actual.groupby("segment").size())
    assert np.allclose(
        saved_segments[HABIT_FEATURES],
        features[HABIT_FEATURES].groupby(actual.segment).mean(),
    )


def compute_segment_labels(spark, points: np.ndarray, trial_habits: int) -> np.ndarray:
    features_df = spark.createDataFrame(
        pd.DataFrame(points, columns=HABIT_FEATURES).reset_index()
    )
    return (
        assign_segments(features_df, trial_habits=trial_habits)
        .orderBy("index")
        .toPandas()
        .segment.to_numpy()
    )


def test_small_sample_only_initializes_full_kmeans_fit(spark):
    rng = np.random.default_rng(1)
    hour_shares = np.concatenate(
        [rng.dirichlet(1 + 6 * np.eye(6)[peak], 200 * (peak + 1)) for peak in range(6)]
    )
    points = np.column_stack([hour_shares, rng.beta(2, 5, len(hour_shares))])
    assert segment_cost(
        points, compute_segment_labels(spark, points, trial_habits=150)
    ) <= 1.05 * lowest_cost(points)


def test_rare_habits_get_own_segments_in_skewed_data(spark):
    labels = compute_segment_labels(
        spark, np.eye(7)[[0] * 5000 + [1, 2, 3]], trial_habits=10
    )
    assert sorted(Counter(labels).values()) == [1, 1, 1, 5000]


def test_users_with_identical_habits_share_segment(spark, service):
    log = [make_log_row(n, n % 3, datetime(2024, 1, 8, 9)) for n in range(15)]
    assert rows(
        predictions.login_habit_segments(spark, service({LOGIN_LOG: log})), "segment"
    ) == {(0,): 3}


def test_account_takeover_scores_higher_than_frequent_traveller_new_ip(
    spark, service, either_plans
):
    login_times = [
        datetime(2024, 1, 1, 9) + timedelta(weeks=week) for week in range(20)
    ]
    log = [
        make_log_row(n, 1, ts, adresse_ip="home", user_agent="laptop")
        for n, ts in enumerate(login_times)
    ]
    log += [
        make_log_row(100 + n, 2, ts, adresse_ip=f"hotel {n}", user_agent="phone")
        for n, ts in enumerate(login_times)
    ]
    log += [
        make_log_row(
            200, 1, datetime(2024, 6, 2, 3), adresse_ip="far away", user_agent="script"
        ),
        make_log_row(
            201, 1, datetime(2024, 6, 3, 9), adresse_ip="cafe", user_agent="laptop"
        ),
        make_log_row(202, 1, datetime(2024, 6, 4, 9)),
    ]
    scores = collect_by_key(
        predictions.login_anomaly_scores(spark, service({LOGIN_LOG: log})),
        "id",
        "score",
    )
    assert len(scores) == len(log) and max(scores, key=scores.get) == 200
    assert scores[201] > scores[119] > 1 > scores[202] > scores[0] == 0


def test_anomaly_scores_match_sequential_reference(spark, hostile, large_plans):
    logins = run_sql(
        hostile, f"WITH {LOGINS_CTE} FROM logins ORDER BY date_heure, id"
    ).to_pylist()
    for row in logins:
        row["time"] = (row["date_heure"].hour // 4, row["date_heure"].weekday() >= 5)
    expected = {row["id"]: 0.0 for row in logins}
    for feature in ("time", "adresse_ip", "user_agent"):
        non_null_rows = [row for row in logins if row[feature] is not None]
        histories = defaultdict(Counter)
        for row in non_null_rows:
            past_values = [
                other[feature]
                for other in non_null_rows
                if other["date_heure"].date() < row["date_heure"].date()
            ]
            history = histories[row["utilisateur_id"]]
            prior = (past_values.count(row[feature]) + 1) / (len(past_values) + 2)
            if history:
                expected[row["id"]] -= np.log2(
                    (history[row[feature]] + len(history) * prior)
                    / (history.total() + len(history))
                )
            history[row[feature]] += 1
    assert collect_by_key(
        predictions.login_anomaly_scores(spark, hostile), "id", "score"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("data", ["sample", "hostile"])
def test_proposed_catalog_is_smaller_and_preserves_effective_permissions(
    spark, samples, hostile, out, data
):
    data_dir = samples / "sf0.01" if data == "sample" else hostile
    proposal_df = predictions.propose_smaller_role_catalog(spark, data_dir, out)
    current_db = read_snapshot(spark, data_dir)
    proposed_db = read_snapshot(spark, out)
    assert rows(get_effective_permissions(proposed_db)) == rows(
        get_effective_permissions(current_db)
    )
    assert proposal_df.count() < current_db.roles.count()


def test_proposed_catalog_is_minimal_for_sample(spark, samples):
    """Check the role count against a lower bound.

    One role can cover two (user, permission) pairs only if each user holds the other's permission,
    so mutually incompatible pairs each require a separate role.
    """
    sql = """
        SELECT DISTINCT list_sort(list(DISTINCT permission_id)) AS held
        FROM utilisateur_roles JOIN role_permissions USING (role_id) JOIN permissions ON id = permission_id
        GROUP BY utilisateur_id ORDER BY len(held), held"""
    permission_sets = run_sql(samples / "sf0.1", sql)["held"].to_pylist()
    permission_counts = Counter(perm for perms in permission_sets for perm in perms)
    incompatible_pairs = []
    for perms in permission_sets:
        for perm in sorted(perms, key=permission_counts.get):
            if not any(
                perm in other_perms and other_perm in perms
                for other_perms, other_perm in incompatible_pairs
            ):
                incompatible_pairs.append((perms, perm))
    assert predictions.propose_smaller_role_catalog(
        spark, samples / "sf0.1"
    ).count() == len(incompatible_pairs)


def test_proposed_catalog_merges_co_occurring_roles_and_retires_redundant_roles(
    spark, service, out, large_plans
):
    role_names = [
        "reader",
        "writer",
        "reader and writer",
        "left",
        "right",
        "unused",
        "hollow",
    ]
    tables = {
        ROLES: [{"id": n, "nom": name} for n, name in enumerate(role_names, 1)],
        ROLE_PERMISSIONS: grants({1: [1], 2: [2], 3: [1, 2], 4: [4], 5: [5], 6: [6]}),
        USER_ROLES: links({1: [1, 7], 2: [2, 7], 3: [3], 4: [4, 5], 5: [1, 4, 5]}),
    }
    proposal_df = predictions.propose_smaller_role_catalog(spark, service(tables), out)
    assert collect_by_key(proposal_df, "role", "permissions", "members_proposed") == {
        "reader": (("read_users",), 3),
        "writer": (("write_users",), 2),
        "left": (("read_posts", "write_posts"), 2),
    }
    assert collect_by_key(
        latest_snapshot(spark, out).report("retired_roles"), "role", "reason"
    ) == {
        "reader and writer": "covered_by_other_roles",
        "right": "covered_by_other_roles",
        "unused": "no_members",
        "hollow": "no_grants",
    }


@pytest.mark.parametrize(
    "job",
    [
        predictions.login_failure_model,
        predictions.account_return_model,
        predictions.role_recommendations,
        predictions.login_habit_segments,
        predictions.login_anomaly_scores,
        predictions.propose_smaller_role_catalog,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
