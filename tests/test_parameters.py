"""Tests that jobs run with non-default parameters match their reference SQL with the same values substituted."""

import importlib
from datetime import datetime, timedelta

import pytest

from gatewright.jobs import activity, roles, streams, threats
from tests.support import assert_matches_sql

LATER_PARAMS = {"now": datetime(2024, 1, 31, 0, 30)}
LATER_SQL_REPLACEMENTS = {"2024-01-30 12:00:00": "2024-01-31 00:30:00"}

CASES = [
    (activity.login_history, {"depth": 3}, {"<= 50": "<= 3"}),
    (
        activity.failed_logins_by_day,
        {**LATER_PARAMS, "days": 1},
        {"2024-01-23": "2024-01-30"},
    ),
    (
        roles.access_review,
        {**LATER_PARAMS, "dormant_after": timedelta(days=2)},
        {**LATER_SQL_REPLACEMENTS, "30 DAY": "2 DAY"},
    ),
    (roles.frequent_role_bundles, {"min_share": 0.1}, {"* 50": "* 10"}),
    (
        threats.brute_force_bursts,
        {"gap": timedelta(seconds=299.5), "min_failures": 2},
        {"5 MINUTE": "299500 MILLISECOND", ">= 5": ">= 2"},
    ),
    (threats.success_after_failures, {"min_failures": 1}, {">= 5": ">= 1"}),
    (threats.linked_account_clusters, {"max_users": 4}, {"<= 20": "<= 4"}),
    (
        threats.attack_exposure_hops,
        {"max_users": 4, "min_emails": 4},
        {"<= 20": "<= 4", ">= 10": ">= 4"},
    ),
    (
        streams.stream_failure_alerts,
        {
            "period": timedelta(minutes=30),
            "slide": timedelta(minutes=10),
            "min_failures": 3,
        },
        {"5 MINUTE": "10 MINUTE", "[0, 5]": "[0, 10, 20]", ">= 5": ">= 3"},
    ),
]


@pytest.mark.parametrize(
    ("job", "parameters", "replacements"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_non_default_parameters_match_sql(
    spark, hostile, job, parameters, replacements
):
    sql = getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper()
    )
    for default, replacement in replacements.items():
        assert default in sql
        sql = sql.replace(default, replacement)
    result_df = job(spark, hostile, **parameters)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, hostile, sql)
