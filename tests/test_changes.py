"""Tests for the tables published by jobs that modify data. All credentials are synthetic."""

import json
import uuid
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatewright import publish, read_snapshot
from gatewright.jobs import changes, changes_sql
from gatewright.schema import (
    API_REQUESTS,
    LOGIN_LOG,
    REQUEST_OUTCOMES,
    ROLES,
    SESSIONS,
    STORED_TABLES,
)
from gatewright.sources.snapshots import latest_snapshot
from tests.made_up import NOW, make_request, write_table
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    losing_executors,
    rows,
    crash_before_publishing,
    values,
)


def after(minutes: int):
    return NOW + timedelta(minutes=minutes)


def test_registered_user_has_default_role_and_can_log_in(spark, service, out):
    data_dir = service(
        requests=[
            make_request(
                1, "register", email="new@example.org", password="first", nom="x" * 101
            ),
            make_request(
                2,
                "register",
                email="new@example.org",
                password="second",
                nom="N" + " " * 120,
            ),
            make_request(3, "register", email="new@example.org", password="third"),
            make_request(4, "register", email="U2@example.org", password="second"),
        ]
    )
    responses = collect_by_key(
        changes.register_users(spark, data_dir, out), "request_id", "status", "id"
    )
    assert [responses[n][0] for n in (1, 2, 3, 4)] == [500, 201, 409, 201]

    db = read_snapshot(spark, out)
    first_id = responses[2][1]
    second_id = responses[4][1]
    users = collect_by_key(
        db.users, "id", "nom", "actif", "date_creation", "date_modification"
    )
    assert len(users) == 7 and min(first_id, second_id) > 5
    assert users[first_id] == ("N" + " " * 99, True, after(2), after(2))
    assert rows(db.role_links.where("utilisateur_id > 5")) == {
        (first_id, 3, after(2)): 1,
        (second_id, 3, after(4)): 1,
    }
    hashes = collect_by_key(db.users, "id", "password_hash")
    assert hashes[first_id] != hashes[second_id] and "second" not in hashes[first_id]

    attempts = [
        make_request(n, "login", email="new@example.org", password=pw)
        for n, pw in ((8, "second"), (9, "third"))
    ]
    logins_df = changes.login_users(spark, out, feed_dir=service(requests=attempts))
    assert collect_by_key(logins_df, "request_id", "outcome") == {
        8: "ok",
        9: "bad_password",
    }


def test_registration_assigns_no_role_when_default_role_is_missing(spark, service, out):
    data_dir = service(
        {ROLES: []},
        [make_request(1, "register", email="new@example.org", password="pw")],
    )
    changes.register_users(spark, data_dir, out)
    assert rows(read_snapshot(spark, out).role_links) == rows(
        read_snapshot(spark, data_dir).role_links
    )


def test_logins_store_the_tokens_they_return(spark, samples, out):
    original_db = read_snapshot(spark, samples / "sf0.001")
    responses_df = changes.login_users(spark, samples / "sf0.001", out)
    db = read_snapshot(spark, out)
    successful_df = responses_df.where("outcome = 'ok'")
    new_sessions_df = db.sessions.exceptAll(original_db.sessions)
    new_log_df = db.log.exceptAll(original_db.log)

    columns = ["utilisateur_id", "token", "date_expiration"]
    assert rows(
        new_sessions_df.where(
            "actif AND date_creation + INTERVAL 24 HOURS = date_expiration"
        ),
        *columns,
    ) == rows(successful_df, *columns)
    tokens = values(responses_df.dropna(subset="token"), "token")
    assert len(set(tokens)) == successful_df.count() and all(
        uuid.UUID(token).version == 4 for token in tokens
    )
    assert new_log_df.count() == responses_df.where("status IN (200, 401, 403)").count()
    for new_df, old_df, full_df in (
        (new_sessions_df, original_db.sessions, db.sessions),
        (new_log_df, original_db.log, db.log),
    ):
        assert values(full_df, "id") == values(old_df, "id") + sorted(
            set(values(new_df, "id"))
        )


def test_login_returns_token_and_leaves_no_secrets_in_checkpoint_dir(
    spark, service, out
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    data_dir = service(
        requests=[
            make_request(
                1, "login", email="u2@example.org", password="pw2", nom="Ignored"
            )
        ]
    )
    (token,) = values(changes.login_users(spark, data_dir, out), "token")

    (response,) = values(latest_snapshot(spark, out).report("result"), "answer")
    user = {"id": 2, "email": "u2@example.org", "nom": "Two", "prenom": "Bo"}
    session = {"token": token, "user": user, "expiresAt": "2024-01-31T12:01:00.000Z"}
    assert json.loads(response) == {"message": "Connexion réussie", **session}
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_custom_password_check_skips_inactive_and_unknown_users(spark, service):
    @F.pandas_udf("boolean")
    def verify_password(password: pd.Series, stored_hash: pd.Series) -> pd.Series:
        assert "never checked" not in set(password)
        return password == "open sesame"

    attempts = [
        (1, "open sesame"),
        (2, "pw2"),
        (3, "never checked"),
        (9, "never checked"),
    ]
    data_dir = service(
        requests=[
            make_request(n, "login", email=f"u{n}@example.org", password=pw)
            for n, pw in attempts
        ]
    )
    responses_df = changes.login_users(spark, data_dir, check=verify_password)
    assert collect_by_key(responses_df, "request_id", "outcome") == {
        1: "ok",
        2: "bad_password",
        3: "inactive",
        9: "unknown_email",
    }


def test_logout_revokes_one_session_and_is_logged(spark, service, out):
    data_dir = service(
        requests=[
            make_request(2, "logout", "t2", minute=1),
            make_request(1, "logout", "t2", minute=2),
        ]
    )
    assert collect_by_key(
        changes.logout_sessions(spark, data_dir, out), "request_id", "status"
    ) == {2: 200, 1: 401}
    db = read_snapshot(spark, out)
    assert values(db.sessions.where("actif"), "id") == [1, 3, 4, 5, 6]
    assert rows(db.log.where("id > 8").drop("id")) == {
        (2, "u2@example.org", after(1), None, None, True, "Déconnexion"): 1
    }


def test_latest_valid_update_overwrites_all_three_fields(spark, service, out):
    updates = [
        make_request(1, "update_user", "t1", 2, minute=9, nom="Last"),
        make_request(2, "update_user", "t1", 2, actif=True),
    ]
    data_dir = service(
        requests=[
            *updates,
            make_request(3, "update_user", "t1", 2, minute=20, nom="x" * 101),
        ]
    )
    changes.update_users(spark, data_dir, out)
    users_df = read_snapshot(spark, out).users
    assert collect_by_key(
        users_df, "id", "nom", "prenom", "actif", "date_modification"
    )[2] == ("Last", None, None, after(9))
    assert rows(users_df.where("id <> 2")) == rows(
        read_snapshot(spark, data_dir).users.where("id <> 2")
    )


def test_delete_cascades_to_role_links_and_sessions_and_nulls_log_user_id(
    spark, service, out, either_plans
):
    data_dir = service(
        requests=[
            make_request(n, "delete_user", "t1", target_id)
            for n, target_id in enumerate([1, 2, 2, 99])
        ]
    )
    assert collect_by_key(
        changes.delete_users(spark, data_dir, out), "request_id", "status"
    ) == {0: 400, 1: 200, 2: 404, 3: 404}
    db = read_snapshot(spark, out)
    assert values(db.users, "id") == values(db.sessions, "id") == [1, 3, 4, 5]
    assert values(db.role_links, "utilisateur_id") == [1, 1, 1, 3, 4]
    assert values(db.log, "utilisateur_id") == [3, *[None] * 7]
    assert rows(db.log.drop("utilisateur_id")) == rows(
        read_snapshot(spark, data_dir).log.drop("utilisateur_id")
    )


def test_changes_to_partitioned_snapshot_rewrite_only_affected_partitions(
    spark, service, tmp_path, either_plans
):
    feed_dir = service(
        requests=[
            make_request(1, "logout", "t5"),
            make_request(2, "delete_user", "t1", 3),
        ]
    )
    base_dir, first_dir, second_dir = (
        tmp_path / name for name in ("base", "first", "second")
    )
    publish(
        read_snapshot(spark, feed_dir).rewrite(SESSIONS).rewrite(LOGIN_LOG), base_dir
    )
    changes.logout_sessions(spark, base_dir, first_dir, feed_dir)
    changes.delete_users(spark, first_dir, second_dir, feed_dir)

    assert [path.name for path in first_dir.glob("sessions/*/day=*")] == [
        "day=2024-01-31"
    ]
    assert [path.name for path in second_dir.glob("logs_connexion/*/day=*")] == [
        "day=2024-01-30"
    ]
    db = read_snapshot(spark, second_dir)
    assert collect_by_key(db.sessions, "id", "actif") == {
        1: True,
        2: True,
        4: True,
        5: False,
        6: True,
        7: False,
    }
    assert values(db.log, "utilisateur_id") == [*[2] * 6, 5, None, None]


def test_first_change_partitions_plain_data_for_incremental_writes(
    spark, service, tmp_path
):
    first_dir, second_dir, third_dir = (
        tmp_path / name for name in ("first", "second", "third")
    )
    changes.logout_sessions(
        spark, service(requests=[make_request(1, "logout", "t5")]), first_dir
    )
    changes.delete_users(
        spark,
        first_dir,
        second_dir,
        service(requests=[make_request(2, "delete_user", "t1", 4)]),
    )
    changes.delete_users(
        spark,
        second_dir,
        third_dir,
        service(requests=[make_request(3, "delete_user", "t1", 3)]),
    )

    def map_partitions_to_snapshots(table) -> dict[str, str]:
        partition_dirs = map(
            Path, read_snapshot(spark, third_dir).versions[table.name].folders
        )
        return {
            path.name.removeprefix("day="): path.parents[2].name
            for path in partition_dirs
        }

    assert map_partitions_to_snapshots(SESSIONS) == {
        "2024-01-30": "first",
        "2024-01-31": "third",
    }
    unchanged_partitions = dict.fromkeys(
        ["2024-01-22", "2024-01-23", "2024-02-01", "undated"], "second"
    )
    assert map_partitions_to_snapshots(LOGIN_LOG) == unchanged_partitions | {
        "2024-01-30": "third"
    }
    assert values(read_snapshot(spark, third_dir).log, "utilisateur_id") == [
        *[2] * 6,
        5,
        None,
        None,
    ]


def test_audited_requests_are_still_applied_without_duplicate_log_rows(
    spark, service, tmp_path
):
    logins = [
        make_request(n, "login", email="u2@example.org", password=pw)
        for n, pw in ((1, "pw2"), (2, "wrong"))
    ]
    feed_dir = service(
        requests=[
            *logins,
            make_request(3, "logout", "t5"),
            make_request(4, "logout", "t5"),
        ]
    )
    audit_dir, login_dir, logout_dir, replay_dir = (tmp_path / name for name in "abcd")
    events = rows(changes.audit_events(spark, feed_dir, audit_dir))
    login_results = collect_by_key(
        changes.login_users(spark, audit_dir, login_dir, feed_dir),
        "request_id",
        "outcome",
        "token",
    )
    logout_results = collect_by_key(
        changes.logout_sessions(spark, login_dir, logout_dir, feed_dir),
        "request_id",
        "outcome",
    )

    assert (login_results[1][0], login_results[2][0], logout_results) == (
        "ok",
        "bad_password",
        {3: "logged_out", 4: "invalid_token"},
    )
    sessions = collect_by_key(
        read_snapshot(spark, logout_dir).sessions, "token", "actif"
    )
    assert sessions[login_results[1][1]] and not sessions["t5"]
    assert (
        collect_by_key(
            changes.logout_sessions(spark, logout_dir, feed_dir=feed_dir),
            "request_id",
            "outcome",
        )
        == logout_results
    )
    assert rows(changes.audit_events(spark, logout_dir, replay_dir, feed_dir)) == events
    assert events.total() == 3 and read_snapshot(spark, replay_dir).log.count() == 8 + 3


def test_rerun_with_new_feed_files_raises_instead_of_returning_stale_result(
    spark, service, tmp_path, out
):
    data_dir = service()
    requests_dir = tmp_path / "feed" / "api_requests.parquet"
    write_table(
        requests_dir / "morning.parquet",
        API_REQUESTS,
        [make_request(1, "logout", "t5")],
    )
    changes.logout_sessions(spark, data_dir, out, requests_dir.parent)
    write_table(
        requests_dir / "evening.parquet",
        API_REQUESTS,
        [make_request(2, "logout", "t2")],
    )
    with pytest.raises(FileExistsError, match="2 files"):
        changes.logout_sessions(spark, data_dir, out, requests_dir.parent)


def test_audit_rows_are_appended_with_new_ids(spark, hostile, out):
    appended_df = changes.audit_events(spark, hostile, out).drop("request_id")
    existing_df = read_snapshot(spark, hostile).log
    assert rows(read_snapshot(spark, out).log) == rows(existing_df) + rows(appended_df)
    assert (
        min(collect_by_key(appended_df, "id", "succes")) > values(existing_df, "id")[-1]
    )


def test_job_is_atomic_and_idempotent(spark, service, out):
    data_dir = service(
        requests=[make_request(1, "login", email="u1@example.org", password="pw1")]
    )
    with crash_before_publishing():
        changes.login_users(spark, data_dir, out)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_snapshot(spark, out).sessions.count()

    assert rows(changes.login_users(spark, data_dir, out)) == rows(
        changes.login_users(spark, data_dir, out)
    )
    db = read_snapshot(spark, out)
    assert (db.sessions.count(), db.log.count()) == (8, 9)
    with pytest.raises(FileExistsError):
        changes.login_users(spark, service(), out)


def test_consecutive_batches_do_not_reuse_ids_or_reapply_requests(
    spark, service, tmp_path
):
    first_batch = [
        make_request(1, "register", email="a@example.org", password="pw"),
        make_request(2, "login", email="u2@example.org", password="pw2"),
        make_request(3, "get_user", "t2", 99),
        make_request(4, "list_users", "t2") | {"query_page": "-1"},
        make_request(5, "reset_password", "t1"),
        make_request(6, "profile"),
    ]
    first_dir, second_dir, third_dir = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    changes.apply_request_batch(spark, service(requests=first_batch), first_dir)
    db = read_snapshot(spark, first_dir)
    assert all(
        path.startswith(f"file://{first_dir}")
        for table in STORED_TABLES
        for path in db.read(table).inputFiles()
    )
    user_id = values(db.users, "id")[-1]
    session_id = values(db.sessions, "id")[-1]

    second_batch = [
        *first_batch,
        make_request(7, "delete_user", "t1", user_id),
        make_request(8, "delete_user", "t1", 2),
    ]
    counts_df = changes.apply_request_batch(
        spark, first_dir, second_dir, service(requests=second_batch)
    )
    assert collect_by_key(counts_df, "table_name", "inserted", "deleted")[
        "utilisateurs"
    ] == (0, 2)

    third_batch = [
        *second_batch,
        make_request(9, "register", email="a@example.org", password="pw"),
        make_request(10, "login", email="u1@example.org", password="pw1"),
    ]
    changes.apply_request_batch(
        spark, second_dir, third_dir, service(requests=third_batch)
    )
    db = read_snapshot(spark, third_dir)
    assert (
        values(db.users, "id")[-1] > user_id
        and values(db.sessions, "id")[-1] > session_id
    )
    statuses = collect_by_key(db.read(REQUEST_OUTCOMES), "request_id", "status")
    assert statuses == dict(
        enumerate([201, 200, 404, 500, 403, 401, 200, 200, 201, 200], 1)
    )


def test_batch_rows_are_counted_once_on_write_despite_task_retries(spark, hostile, out):
    with losing_executors(spark):
        counts_df = changes.apply_request_batch(spark, hostile, out)
    assert_matches_sql(counts_df, hostile, changes_sql.APPLY_REQUEST_BATCH)
    assert (
        not counts_df.inputFiles()
        and not latest_snapshot(spark, out).manifest["reports"]
    )
    written_counts = {
        table.name: read_snapshot(spark, out).read(table).count()
        for table in STORED_TABLES
    }
    assert (
        collect_by_key(counts_df, "table_name", "rows_after").items()
        <= written_counts.items()
    )


@pytest.mark.parametrize(
    ("job", "ids"),
    [
        (changes.register_users, ["id"]),
        (changes.login_users, ["utilisateur_id"]),
        (changes.logout_sessions, ["session_id", "utilisateur_id"]),
        (changes.update_users, ["target_id"]),
        (changes.delete_users, ["target_id"]),
    ],
)
def test_replayed_request_returns_same_ids(spark, hostile, out, job, ids):
    first_result = rows(job(spark, hostile, out), *changes.DECISION, *ids)
    assert (
        rows(job(spark, out, feed_dir=hostile), *changes.DECISION, *ids) == first_result
    )
