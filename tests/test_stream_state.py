"""Tests that watermarks bound streaming state without dropping rows. Tokens are synthetic test data."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatewright import read_snapshot
from gatewright.functions.log_events import BAD_PASSWORD
from gatewright.jobs import streams
from gatewright.schema import API_REQUESTS, LOGIN_LOG, SESSIONS
from gatewright.streaming import token_state
from gatewright.streaming.daily_failures import FAILURE_BULLETINS
from gatewright.streaming.runner import StreamRun
from gatewright.streaming.session_checks import (
    ARRIVAL_DECISIONS,
    ISSUED_TOKENS,
    REVISED_TOKENS,
    check_sessions,
    get_session_decisions,
)
from gatewright.streaming.token_state import EVENT_COLUMNS, ISSUE, LOGOUT, NEVER, USE
from tests.made_up import NOW, append_feed_file, make_log_row, make_request, session
from tests.support import (
    collect_by_key,
    rows,
    crash_after_publishing,
    crash_before_publishing,
)

MINUTES_PER_DAY = 24 * 60


class FakeGroupState:
    """Fake of Spark's GroupState that implements only what the state update function uses."""

    exists, watermark = False, 0

    def getCurrentWatermarkMs(self) -> int:
        return self.watermark

    def update(self, value: tuple) -> None:
        self.get, self.exists = value, True

    def remove(self) -> None:
        self.exists = False

    def setTimeoutTimestamp(self, timestamp_ms: int) -> None:
        assert timestamp_ms > self.watermark


@contextmanager
def unreadable_history(out: str, files: str = "*.parquet"):
    """Temporarily corrupt the stream's existing output files that match `files`, so that reading any of them fails."""
    tables = (ARRIVAL_DECISIONS, ISSUED_TOKENS, REVISED_TOKENS)
    originals = {
        path: path.read_bytes()
        for table in tables
        for path in Path(out, table.name).rglob(files)
    }
    for path, content in originals.items():
        path.write_bytes(b"x" * len(content))
    yield list(originals)
    for path, content in originals.items():
        path.write_bytes(content)


@pytest.fixture
def arrive(spark, service, tmp_path, out):
    """Return a function that feeds in sessions and requests and runs the stream with its prior output unreadable."""
    data_dir, feed_dir = service(), tmp_path / "feed"

    def run_batch(sessions: list[dict], requests: list[dict]):
        append_feed_file(feed_dir, SESSIONS, sessions)
        append_feed_file(feed_dir, API_REQUESTS, requests)
        with unreadable_history(out):
            return check_sessions(
                StreamRun(spark, data_dir, out, str(feed_dir)),
                read_snapshot(spark, data_dir),
            )

    return run_batch


def count_tokens_in_state(spark, out: str) -> int:
    state_df = spark.read.format("statestore").load(f"{out}/_progress")
    return state_df.select(F.explode("value.groupState.tokens")).count()


def test_in_order_events_get_final_decisions_and_state_stays_bounded(
    spark, arrive, out
):
    for day in range(3):
        start, base_id = NOW + timedelta(days=2 * day), 1000 * day
        new_session = session(
            day, 1, date_creation=start, date_expiration=start + timedelta(days=1)
        )
        invalid_requests = [
            make_request(
                base_id + n,
                "profile",
                f"guess {base_id + n}",
                minute=2 * day * MINUTES_PER_DAY,
            )
            for n in range(10, 60)
        ]
        db = arrive(
            [new_session],
            [
                make_request(
                    base_id, "profile", f"t{day}", minute=2 * day * MINUTES_PER_DAY
                ),
                *invalid_requests,
            ],
        )
        assert count_tokens_in_state(spark, out) == 51

    next_requests = [
        make_request(2001 + n, operation, "t2", minute=4 * MINUTES_PER_DAY + 1)
        for n, operation in enumerate(["logout", "logs"])
    ]
    db = arrive([], next_requests)
    assert not db.holds(REVISED_TOKENS)
    outcomes = collect_by_key(
        db.read(ARRIVAL_DECISIONS).where("request_id % 1000 < 10"),
        "request_id",
        "outcome",
    )
    assert outcomes == {
        0: "ok",
        1000: "ok",
        2000: "ok",
        2001: "logged_out",
        2002: "invalid_token",
    }
    assert not rows(streams.overturned_session_checks(spark, out))


def test_late_events_revise_decisions_after_state_eviction(spark, arrive, out):
    early_requests = [
        make_request(1, "profile", "t1"),
        make_request(5, "profile", "t1"),
        make_request(3, "logout", "t2"),
    ]
    arrive(
        [session(1, 1)],
        [
            *early_requests,
            make_request(4, None, "t3"),
            make_request(9, "profile", "guess", minute=30 * MINUTES_PER_DAY),
        ],
    )
    assert count_tokens_in_state(spark, out) == 1

    long_lived_session = session(2, 2, date_expiration=NOW + timedelta(days=90))
    late_requests = [
        make_request(2, "logout", "t1"),
        early_requests[1],
        make_request(10, "profile", "t2", minute=31 * MINUTES_PER_DAY),
    ]
    db = arrive([long_lived_session, session(3, 3)], late_requests)
    decisions = collect_by_key(
        get_session_decisions(db), "request_id", "outcome", "utilisateur_id"
    )
    rejected = {n: ("invalid_token", None) for n in (4, 5, 9, 10)}
    assert decisions == {
        1: ("ok", 1),
        2: ("logged_out", 1),
        3: ("logged_out", 2),
        **rejected,
    }


def test_overturned_decisions_are_reported_and_since_prunes_old_partitions(
    spark, arrive, out
):
    def make_day_request(
        day: int, request_id: int, token: str, operation: str = "profile"
    ) -> dict:
        return make_request(
            request_id, operation, token, minute=day * MINUTES_PER_DAY + request_id
        )

    def get_overturned(since: date | None) -> dict:
        overturned_df = streams.overturned_session_checks(spark, out, since)
        return collect_by_key(
            overturned_df,
            "request_id",
            "utilisateur_id",
            "arrival_outcome",
            "outcome",
            "wrongly_admitted",
        )

    validity = {
        "date_creation": NOW + timedelta(days=2),
        "date_expiration": NOW + timedelta(days=9),
    }
    arrive(
        [session(1, 1), session(2, 2, **validity)],
        [
            make_day_request(0, 2, "t1"),
            make_day_request(5, 4, "t2"),
            make_day_request(5, 4, "t2"),
            make_day_request(5, 5, "t5"),
        ],
    )
    db = arrive(
        [session(5, 5, **validity)],
        [
            make_day_request(0, 1, "t1", "logout"),
            make_day_request(3, 3, "t2", "logout"),
            make_day_request(5, 6, "t5"),
        ],
    )

    expected_recent = {
        4: (2, "ok", "invalid_token", True),
        5: (5, "invalid_token", "ok", False),
    }
    expected_old = {
        1: (1, "invalid_token", "logged_out", False),
        2: (1, "ok", "invalid_token", True),
    }
    assert get_overturned(None) == expected_recent | expected_old
    since = NOW.date() + timedelta(days=5)
    with unreadable_history(out, f"day={NOW.date()}/*.parquet") as corrupted_files:
        assert corrupted_files and get_overturned(since) == expected_recent
        outcomes = collect_by_key(
            get_session_decisions(db, since), "request_id", "outcome"
        )
        assert outcomes == {4: "invalid_token", 5: "ok", 6: "ok"}
        assert not get_overturned(since + timedelta(days=30))

    arrive(
        [session(7, 1, date_expiration=validity["date_expiration"])],
        [make_day_request(0, 7, "t7", "logout"), make_day_request(5, 8, "t7")],
    )
    assert (
        collect_by_key(
            get_session_decisions(read_snapshot(spark, out), since),
            "request_id",
            "outcome",
        )[8]
        == "invalid_token"
    )


def test_overturned_session_checks_raises_when_stream_output_is_missing(spark, service):
    with pytest.raises(FileNotFoundError):
        streams.overturned_session_checks(spark, service())


@given(
    st.lists(st.tuples(st.sampled_from([USE, LOGOUT]), st.integers(1, 9)), max_size=6),
    st.data(),
)
@settings(max_examples=600, deadline=None)
def test_decisions_are_correct_unless_token_is_flagged_in_doubt(requests, data):
    issued_at = 1000 * data.draw(st.integers(0, 4))
    expires_at = 1000 * data.draw(st.integers(3, 10))
    events = [
        (kind, 1000 * time, NEVER, event_id)
        for event_id, (kind, time) in enumerate(requests)
    ]
    logouts = [
        (time, event_id)
        for kind, time, _, event_id in events
        if kind == LOGOUT and issued_at <= time < expires_at
    ]
    first_logout = min(logouts, default=(NEVER, 0))
    deliveries = [
        (data.draw(st.integers(0, 3)), event)
        for event in [(ISSUE, issued_at, expires_at, 7), *events, *events[:1]]
    ]

    state, mismatches = FakeGroupState(), []
    for batch_id in range(4):
        batch_events = [
            ("token", *event)
            for arrival_batch_id, event in deliveries
            if arrival_batch_id == batch_id
        ]
        for output_pdf in token_state._update_group_state(
            (0,), [pd.DataFrame(batch_events, columns=EVENT_COLUMNS)], state
        ):
            (token,) = output_pdf.itertuples()
            if token.in_doubt:
                return
            for _, kind, time, _, event_id in batch_events:
                is_accepted = (
                    token.valid_from <= time < token.valid_until
                    and (time, event_id) <= token[5:7]
                )
                mismatches.append(
                    kind != ISSUE
                    and is_accepted
                    != (
                        issued_at <= time < expires_at
                        and (time, event_id) <= first_logout
                    )
                )
        state.watermark += data.draw(st.integers(0, 4))
    assert not any(mismatches)


def test_hot_token_events_are_compacted_to_four_rows_per_batch():
    events = [
        {
            "token_digest": "hot",
            "kind": 1 + n % 2,
            "time": -n,
            "until": 0,
            "id": n,
            "clock": n,
        }
        for n in range(999)
    ]
    (compacted,) = token_state._compact_events([pa.RecordBatch.from_pylist(events)])
    assert (
        compacted["id"].to_pylist() == [998, 0, 997, 1]
        and compacted["clock"].null_count == 4
    )


def test_daily_count_is_emitted_once_and_late_events_emit_corrections(
    spark, service, tmp_path, out
):
    data_dir = service()
    feed_dir = tmp_path / "feed"
    seen = Counter()

    def append_failures(*timestamps: datetime) -> None:
        append_feed_file(
            feed_dir,
            LOGIN_LOG,
            [make_log_row(0, 1, ts, BAD_PASSWORD) for ts in timestamps],
        )

    def run_stream() -> tuple[dict, list]:
        """Run the stream and return the running counts and the newly emitted bulletins."""
        counts_df = streams.stream_failed_logins(
            spark, data_dir, lateness=timedelta(hours=2), out_dir=out, feed_dir=feed_dir
        )
        bulletins = rows(read_snapshot(spark, out).read(FAILURE_BULLETINS))
        assert seen <= bulletins
        unseen = bulletins - seen
        seen.update(unseen)
        return collect_by_key(counts_df, "jour", "tentatives_echouees"), sorted(
            (day.day, *rest) for day, *rest in unseen.elements()
        )

    append_failures(
        datetime(2024, 1, 10),
        datetime(2024, 1, 10, 23, 59, 59, 999_999),
        datetime(2024, 1, 11, 1, 59),
    )
    append_failures(datetime(2999, 1, 1))
    assert run_stream()[1] == []

    append_failures(datetime(2024, 1, 10, 5), datetime(2024, 1, 11, 2))
    with crash_after_publishing():
        run_stream()
    assert run_stream()[1] == [(10, "closed", 3)]

    append_failures(
        datetime(2024, 1, 10, 6),
        datetime(2024, 1, 10, 7),
        datetime(2024, 1, 3),
        datetime(2024, 1, 13),
    )
    with crash_before_publishing():
        run_stream()
    counts, new_bulletins = run_stream()
    assert new_bulletins == [
        (3, "correction", 1),
        (10, "correction", 2),
        (11, "closed", 2),
    ]
    expected_counts = {
        date(2024, 1, day): count for day, count in {3: 1, 10: 5, 11: 2, 13: 1}.items()
    }
    assert counts == expected_counts | {date(2999, 1, 1): 1}
    assert spark.read.format("statestore").load(f"{out}/_progress").count() == 1
