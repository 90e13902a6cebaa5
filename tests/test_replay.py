"""Tests for in-order request replay. All credentials are synthetic test data."""

from collections import Counter

import pytest

from gatewright import read_input, read_snapshot
from gatewright.jobs.changes import (
    login_users,
    replay_requests_in_order,
    replay_to_snapshot,
)
from gatewright.operators.replay import replay_requests
from gatewright.operators.standing import with_connected_component
from gatewright.schema import API_REQUESTS, LOGIN_LOG, USER_ROLES, SESSIONS, USERS
from tests.made_up import links, make_request, session, user
from tests.one_by_one import compute_changed_rows, request_outcomes
from tests.support import collect_by_key, rows, crash_before_publishing, values


def run_replay(spark, data_dir, **options) -> dict[int, str]:
    outcomes_df = replay_requests(
        read_snapshot(spark, data_dir),
        read_input(spark, data_dir, API_REQUESTS),
        **options,
    )
    return collect_by_key(outcomes_df, "request_id", "outcome")


def test_replay_matches_sequential_reference_on_sample(spark, samples):
    outcomes_df = replay_requests_in_order(spark, str(samples / "sf0.01"))
    assert outcomes_df.columns == ["request_id", "operation", "status", "outcome"]
    assert collect_by_key(outcomes_df, "request_id", "outcome") == request_outcomes(
        samples / "sf0.01"
    )


def test_replay_matches_sequential_reference_on_adversarial_data(
    spark, hostile, large_plans
):
    assert run_replay(spark, hostile, block_rows=8) == request_outcomes(hostile)


def test_replay_of_empty_input_returns_no_outcomes(spark, empty):
    assert run_replay(spark, empty) == {}


def test_replay_account_lifecycle(spark, service):
    scenario = [
        (make_request(1, "update_user", "t1", 2, actif=False), "updated"),
        (make_request(2, "logout", "t2"), "invalid_token"),
        (make_request(3, "login", email="u2@example.org", password="pw2"), "inactive"),
        (make_request(4, "update_user", "t1", 2, actif=True), "updated"),
        (make_request(5, "profile", "t2"), "ok"),
        (
            make_request(6, "register", email="u2@example.org", password="new"),
            "duplicate_email",
        ),
        (make_request(7, "delete_user", "t1", 2), "deleted"),
        (make_request(8, "update_user", "t1", 2, actif=True), "not_found"),
        (make_request(9, "profile", "t2"), "invalid_token"),
        (
            make_request(10, "login", email="u2@example.org", password="pw2"),
            "unknown_email",
        ),
        (
            make_request(11, "register", email="u2@example.org", password="new"),
            "created",
        ),
        (
            make_request(12, "login", email="u2@example.org", password="pw2"),
            "bad_password",
        ),
        (make_request(13, "login", email="u2@example.org", password="new"), "ok"),
        (make_request(14, "logout", "t1"), "logged_out"),
        (make_request(15, "delete_user", "t1", 5), "invalid_token"),
    ]
    data_dir = service(requests=[request for request, _ in reversed(scenario)])
    assert run_replay(spark, data_dir) == {
        request["request_id"]: outcome for request, outcome in scenario
    }


@pytest.mark.parametrize("block_rows", [1000, 75])
def test_replay_resolves_long_chain_of_admin_deletions(spark, service, block_rows):
    admin_ids = range(1, 301)
    tables = {
        USERS: [user(n) for n in admin_ids],
        USER_ROLES: links({n: [1] for n in admin_ids}),
        SESSIONS: [session(n, n) for n in admin_ids],
    }
    data_dir = service(
        tables, [make_request(n, "delete_user", f"t{n}", n + 1) for n in admin_ids[:-1]]
    )
    expected = {n: "deleted" if n % 2 else "invalid_token" for n in admin_ids[:-1]}
    assert run_replay(spark, data_dir, block_rows=block_rows) == expected


def test_independent_admins_are_in_separate_connected_components(spark):
    edges = [(1, 2), (2, 1), (2, 3), (7, 8), (8, 8), (99, 1), (99, 7), (99, 50)]
    attempts_df = spark.createDataFrame(
        [(n, *edge) for n, edge in enumerate(edges)],
        ["request_id", "caller_id", "subject"],
    )
    assert set(rows(with_connected_component(attempts_df), "subject", "circle")) == {
        (1, 1),
        (2, 1),
        (3, 1),
        (7, 7),
        (8, 7),
        (50, 50),
    }


def test_changed_rows_match_sequential_reference_on_adversarial_data(
    spark, hostile, large_plans
):
    assert rows(replay_to_snapshot(spark, hostile)) == Counter(
        compute_changed_rows(hostile)
    )


def test_replay_handles_reregistered_email_after_crash_recovery(spark, service, out):
    requests = [
        make_request(1, "login", email="u2@example.org", password="pw2"),
        make_request(2, "delete_user", "t1", 2),
        make_request(3, "register", email="u2@example.org", password="new"),
        make_request(4, "login", email="u2@example.org", password="new"),
    ]
    data_dir = service(requests=requests)
    with crash_before_publishing():
        replay_to_snapshot(spark, data_dir, out)
    inserted_df = replay_to_snapshot(spark, data_dir, out).filter("effect = 'inserted'")
    assert set(rows(inserted_df, "table_name", "row_key", "user_email")) == {
        ("logs_connexion", (1,), None),
        *[
            (name, (3,), "u2@example.org")
            for name in ("utilisateurs", "utilisateur_roles")
        ],
        *[(name, (4,), "u2@example.org") for name in ("sessions", "logs_connexion")],
    }
    feed_dir = service(
        requests=[
            *requests,
            make_request(5, "login", email="u2@example.org", password="new"),
        ]
    )
    responses = collect_by_key(
        login_users(spark, out, feed_dir=feed_dir), "request_id", "outcome", "token"
    )
    assert responses[1] == responses[4] == ("ok", None) and responses[5][1]
