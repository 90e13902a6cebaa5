"""Streams give the same tables however their feed is split and ordered, and wherever they are stopped."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from gatewright import latest_snapshot, read_snapshot
from gatewright.functions.log_events import BAD_PASSWORD
from gatewright.jobs import changes, streams, streams_sql
from gatewright.schema import (
    API_REQUESTS,
    LOGIN_LOG,
    PERMISSION_CHECKS,
    SESSIONS,
    USERS,
)
from gatewright.sources import user_changes
from gatewright.streaming import runner
from gatewright.streaming.daily_failures import DAILY_FAILURES
from gatewright.streaming.logins import LOGIN_AUDIT
from tests.made_up import (
    NOW,
    append_feed_file,
    make_log_row,
    make_request,
    session,
    user,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    read_records,
    rows,
    crash_after_publishing,
    crash_before_publishing,
)

FEEDS_BY_STREAM = {
    streams.stream_login_audit: [API_REQUESTS],
    streams.stream_failed_logins: [LOGIN_LOG],
    streams.stream_failure_alerts: [LOGIN_LOG],
    streams.stream_session_checks: [SESSIONS, API_REQUESTS],
    streams.stream_access_denials: [PERMISSION_CHECKS],
    streams.stream_registrations: [API_REQUESTS],
    streams.stream_user_changes: [API_REQUESTS],
}


@pytest.mark.parametrize("job", FEEDS_BY_STREAM, ids=lambda job: job.__name__)
def test_three_shuffled_deliveries_and_two_stops(spark, hostile, tmp_path, out, job):
    feed = tmp_path / "feed"

    def deliver_third(third: int) -> None:
        for table in FEEDS_BY_STREAM[job]:
            everything = read_records(hostile, table.name)
            append_feed_file(
                feed,
                table,
                random.Random(0).sample(everything, len(everything))[third::3],
            )

    def run():
        return job(spark, hostile, out_dir=out, feed_dir=str(feed), files_per_batch=1)

    deliver_third(0)
    with crash_after_publishing():
        run()
    deliver_third(1)
    with crash_before_publishing():
        run()
    deliver_third(2)
    result = run()
    if job is streams.stream_registrations:
        assert min(collect_by_key(result, "id", "email")) > max(
            row["id"] for row in read_records(hostile, "utilisateurs")
        )
        result = result.drop("id")
    if job is streams.stream_login_audit:
        ids = collect_by_key(
            read_snapshot(spark, out).read(LOGIN_AUDIT), "id", "request_id"
        )
        assert len(ids) == result.count() and min(ids) > max(
            row["id"] for row in read_records(hostile, "logs_connexion")
        )
    assert_matches_sql(result, hostile, getattr(streams_sql, job.__name__.upper()))


def test_a_late_session_and_a_late_logout_revise_decisions(
    spark, service, tmp_path, out
):
    stored, feed = service(), tmp_path / "feed [1]"

    def outcomes() -> dict[int, str]:
        decisions = streams.stream_session_checks(
            spark, stored, out_dir=out, feed_dir=str(feed)
        )
        return collect_by_key(decisions, "request_id", "outcome")

    append_feed_file(feed, SESSIONS, [])
    append_feed_file(
        feed,
        API_REQUESTS,
        [
            make_request(1, "profile", "t1"),
            make_request(3, None, "t1"),
            make_request(4, "logout", "t1"),
        ],
    )
    assert outcomes() == {1: "invalid_token", 3: "invalid_token", 4: "invalid_token"}
    append_feed_file(feed, SESSIONS, [session(1, 1)])
    assert outcomes() == {1: "ok", 3: "ok", 4: "logged_out"}
    append_feed_file(feed, API_REQUESTS, [make_request(2, "logout", "t1")])
    assert outcomes() == {
        1: "ok",
        2: "logged_out",
        3: "invalid_token",
        4: "invalid_token",
    }


def test_an_earlier_signup_that_arrives_late_takes_the_account_over(
    spark, service, tmp_path, out
):
    # The passwords are made up for the test.
    stored, feed = service(), tmp_path / "feed"
    append_feed_file(
        feed,
        API_REQUESTS,
        [
            make_request(
                1, "register", email="a@example.org", password="later", minute=5
            )
        ],
    )
    ids = collect_by_key(
        streams.stream_registrations(spark, stored, out_dir=out, feed_dir=str(feed)),
        "request_id",
        "id",
    )
    append_feed_file(
        feed,
        API_REQUESTS,
        [
            make_request(
                2, "register", email="a@example.org", password="earlier", minute=0
            )
        ],
    )
    created = streams.stream_registrations(
        spark, stored, out_dir=out, feed_dir=str(feed)
    )

    assert collect_by_key(created, "request_id", "id") == {2: ids[1]}
    links = read_snapshot(spark, out).role_links
    assert rows(links) - rows(read_snapshot(spark, stored).role_links) == {
        (ids[1], 3, NOW): 1
    }
    attempts = service(
        requests=[make_request(3, "login", email="a@example.org", password="earlier")]
    )
    assert collect_by_key(
        changes.login_users(spark, out, feed_dir=attempts), "request_id", "outcome"
    ) == {3: "ok"}


@pytest.mark.parametrize(("share", "copies_written"), [(100, 1), (0, 2)])
def test_edits_rewrite_the_users_only_once_they_are_a_share_of_them(
    spark, service, tmp_path, out, monkeypatch, share, copies_written
):
    monkeypatch.setattr(user_changes, "MAX_WAITING_FOLDERS", 2)
    monkeypatch.setattr(user_changes, "MAX_WAITING_SHARE", share)
    deliveries = [
        [make_request(9, "update_user", "t1", 2, nom="Last")],
        [make_request(7, "delete_user", "t1", 5)],
        [make_request(3, "update_user", "t1", 2, nom="Late")],
        [
            make_request(4, "update_user", "t1", 2, nom="Later"),
            make_request(8, "update_user", "t1", 5, nom="Ghost"),
        ],
    ]
    for arriving in deliveries:
        append_feed_file(tmp_path / "feed", API_REQUESTS, arriving)
    streams.stream_user_changes(
        spark,
        service(),
        out_dir=out,
        feed_dir=str(tmp_path / "feed"),
        files_per_batch=1,
    )
    users = collect_by_key(
        read_snapshot(spark, out).users, "id", "nom", "date_modification"
    )
    assert sorted(users) == [1, 2, 3, 4] and users[2] == (
        "Last",
        NOW + timedelta(minutes=9),
    )
    assert len(list(Path(out, USERS.name).iterdir())) == copies_written

    # The password is made up for the test.
    signup = service(
        requests=[make_request(10, "register", email="u5@example.org", password="pw")]
    )
    changes.register_users(spark, out, tmp_path / "next", signup)
    assert (
        len(
            collect_by_key(
                read_snapshot(spark, tmp_path / "next").users, "email", "nom"
            )
        )
        == 5
    )


def test_a_stream_resumes_after_the_stored_table_has_grown(
    spark, service, tmp_path, out, monkeypatch
):
    # The passwords are made up for the test.
    monkeypatch.setattr(runner, "BUCKET_BYTES", 2000)
    stored, feed = service(), tmp_path / "feed"
    append_feed_file(
        feed,
        API_REQUESTS,
        [
            make_request(n, "register", email=f"new{n}@example.org", password="a")
            for n in range(5)
        ],
    )
    streams.stream_registrations(spark, stored, out_dir=out, feed_dir=str(feed))
    write_table(
        Path(stored, "utilisateurs.parquet"), USERS, [user(n) for n in range(1, 900)]
    )
    append_feed_file(
        feed,
        API_REQUESTS,
        [
            make_request(n + 9, "register", email=f"new{n}@example.org", password="b")
            for n in (4, 5)
        ],
    )
    created = streams.stream_registrations(
        spark, stored, out_dir=out, feed_dir=str(feed)
    )
    assert sorted(collect_by_key(created, "request_id", "email")) == [0, 1, 2, 3, 4, 14]


def test_a_running_stream_publishes_each_file_as_it_arrives(
    spark, service, tmp_path, out
):
    feed = tmp_path / "feed"
    append_feed_file(feed, LOGIN_LOG, [make_log_row(1, 1, NOW, BAD_PASSWORD)])

    def counts_in(version: int) -> dict:
        deadline = time.monotonic() + 120
        while (
            not (published := latest_snapshot(spark, out))
            or published.version < version
        ):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)
        return dict(rows(published.database.read(DAILY_FAILURES)).keys())

    with ThreadPoolExecutor(1) as pool:
        options = {"out_dir": out, "feed_dir": str(feed), "every": "200 milliseconds"}
        running = pool.submit(streams.stream_failed_logins, spark, service(), **options)
        try:
            # Version 1 is the empty batch with which Spark acts on the new watermark.
            assert counts_in(0) == counts_in(1) == {NOW.date(): 1}
            append_feed_file(feed, LOGIN_LOG, [make_log_row(2, 1, NOW, BAD_PASSWORD)])
            assert counts_in(2) == {NOW.date(): 2}
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_a_stream_that_lost_its_progress_refuses_to_go_on(
    spark, service, tmp_path, out
):
    folder = service()
    streams.stream_failed_logins(spark, folder, out_dir=out)
    partial_copy = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(FileNotFoundError):
        streams.stream_failed_logins(spark, folder, out_dir=str(partial_copy))
