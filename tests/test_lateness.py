"""Tests for feed arrival delays, checked against a row-by-row reference implementation."""

import random
from datetime import timedelta

import pytest

from gatewright.jobs import streams
from gatewright.operators import lateness
from gatewright.schema import LOGIN_LOG
from gatewright.sources.inputs import read_input
from tests.made_up import NOW, make_log_row, make_request
from tests.support import collect_by_key, rows


def test_max_event_time_propagates_across_blocks_and_tasks(
    spark, service, large_plans, monkeypatch
):
    monkeypatch.setattr(lateness, "BLOCK_BITS", 2)
    rng = random.Random(1)
    future_time = NOW + timedelta(days=1, microseconds=1)
    ids = [-(2**63), *sorted(rng.sample(range(-500, 500), 400)), 2**63 - 1]
    event_times = [
        NOW + timedelta(minutes=i - rng.randrange(200), microseconds=i)
        for i in range(len(ids))
    ]
    log_rows = [
        make_log_row(n, 1, rng.choice([event_time] * 8 + [None, future_time]))
        for n, event_time in zip(ids, event_times)
    ]

    max_event_time, expected = min(event_times), {}
    for log_id, event_time in (
        (row["id"], row["date_heure"]) for row in log_rows if row["date_heure"]
    ):
        expected[log_id] = max(max_event_time, event_time) - event_time
        max_event_time = (
            max_event_time
            if event_time == future_time
            else max(max_event_time, event_time)
        )

    input_rows = log_rows + [log_rows[7]] * 200
    feed_df = read_input(
        spark, service({LOGIN_LOG: rng.sample(input_rows, len(input_rows))}), LOGIN_LOG
    )
    assert (
        collect_by_key(
            lateness.compute_arrival_delays({LOGIN_LOG: feed_df}, NOW), "id", "delay"
        )
        == expected
    )


def test_row_is_late_only_when_delay_exceeds_allowed_lateness(spark, service):
    requests = [
        make_request(n, "profile", minute=minute)
        for n, minute in enumerate([10, 70, 69, 10, 71])
    ]
    report_df = streams.feed_lateness(
        spark, service(requests=requests * 2), ("api_requests",), (0, 60, 3600)
    )
    assert rows(report_df) == {
        ("api_requests", threshold, late_count, 5, 3600): 1
        for threshold, late_count in [(0, 2), (60, 1), (3600, 0)]
    }


def test_rejects_unknown_feed(spark, service):
    with pytest.raises(ValueError, match="api_requests"):
        streams.feed_lateness(spark, service(), ("sessions",))
