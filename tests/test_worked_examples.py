"""Boundary tests for the report jobs, using small inputs and hand-computed expected results.

All emails, IP addresses, user agents and tokens are dummy test values.
"""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from gatewright.functions.log_events import (
    BAD_PASSWORD,
    INACTIVE_ACCOUNT,
    LOGGED_IN,
    LOGGED_OUT,
    UNKNOWN_EMAIL,
)
from gatewright.jobs import activity, changes, directory, roles, threats
from gatewright.schema import (
    CATALOG_CHANGES,
    ROLE_PERMISSIONS,
    LOGIN_LOG,
    PERMISSION_CHECKS,
    USER_ROLES,
    ROLE_REQUESTS,
    SESSIONS,
    USERS,
)
from tests.made_up import NOW, grants, links, make_log_row, make_request, session, user
from tests.support import rows

MICROSECOND_IN_MINUTES = 1 / 60_000_000
MINUTES_PER_DAY = 24 * 60
_log_ids = count(1000)


def at(minute: float | None) -> datetime | None:
    return None if minute is None else NOW + timedelta(minutes=minute)


def make_log_event(
    user_id: int | None, minute: float | None, message=LOGGED_IN, ip=None, **fields
) -> dict:
    """Build a login log row with an auto-incremented ID, unless `id` is provided."""
    return make_log_row(
        next(_log_ids), user_id, at(minute), message, adresse_ip=ip, **fields
    )


def lasting(
    session_id: int, user_id: int, start: float | None, end: float, **fields
) -> dict:
    return session(
        session_id, user_id, date_creation=at(start), date_expiration=at(end), **fields
    )


def check(
    check_id: int, user_id: int | None, resource: str | None, action: str
) -> dict:
    return {
        "check_id": check_id,
        "ts": at(check_id),
        "utilisateur_id": user_id,
        "ressource": resource,
        "action": action,
    }


def make_spray_events(ip: str, num_emails: int, minute: float = 0) -> list[dict]:
    return [
        make_log_event(None, minute, UNKNOWN_EMAIL, ip, email_tentative=f"guess{n}")
        for n in range(num_emails)
    ]


@pytest.fixture
def gives(spark, service):
    """Return a helper that runs a job on the sample database, with optional table overrides, and checks its full output."""

    def assert_job_output(
        job, expected: list[tuple], tables=None, requests=None, **options
    ) -> None:
        assert rows(job(spark, service(tables, requests), **options)) == Counter(
            expected
        )

    return assert_job_output


def test_burst_continues_after_success_and_ends_on_gap_over_five_minutes(gives):
    log = [
        make_log_event(1, minute, BAD_PASSWORD, ip)
        for minute, ip in [(720, "a"), (710, "a"), (715, None), (725, "b")]
    ]
    log += [
        make_log_event(1, 725, BAD_PASSWORD),
        make_log_event(1, 716),
        make_log_event(1, 730 + MICROSECOND_IN_MINUTES, BAD_PASSWORD),
    ]
    log += [
        make_log_event(1, None, BAD_PASSWORD),
        *[make_log_event(2, 0, BAD_PASSWORD) for _ in range(4)],
    ]
    gives(
        threats.brute_force_bursts,
        [("u1@example.org", at(710), at(725), 5, 2)],
        {LOGIN_LOG: log},
    )


def test_failure_streak_resets_on_login_but_not_logout(gives):
    log = [
        *[make_log_event(1, -MINUTES_PER_DAY * n, BAD_PASSWORD, "a") for n in range(5)],
        make_log_event(1, -9, LOGGED_OUT),
    ]
    log += [
        make_log_event(1, 0, ip="a", id=10**6),
        *[make_log_event(1, 5, BAD_PASSWORD) for _ in range(4)],
        make_log_event(1, 6),
    ]
    log += [
        *[make_log_event(2, 0, INACTIVE_ACCOUNT) for _ in range(5)],
        make_log_event(2, 1, id=1),
    ]
    log += [
        *[make_log_event(3, 0, BAD_PASSWORD) for _ in range(5)],
        make_log_event(3, 0, id=2),
    ]
    expected = [
        (10**6, 1, at(0), 5, at(-4 * MINUTES_PER_DAY), True),
        (1, 2, at(1), 5, at(0), False),
    ]
    gives(threats.success_after_failures, expected, {LOGIN_LOG: log})


def test_password_spray_requires_ten_distinct_emails_in_one_clock_hour(gives):
    log = [
        *make_spray_events("a", 9),
        *make_spray_events("a", 1, 30),
        make_log_event(
            None,
            60 - MICROSECOND_IN_MINUTES,
            BAD_PASSWORD,
            "a",
            email_tentative="GUESS0",
        ),
    ]
    log += [
        make_log_event(7, 1, ip="a"),
        make_log_event(3, 2, ip="a"),
        make_log_event(7, 3, ip="a"),
        make_log_event(8, 60, ip="a"),
    ]
    log += [
        make_log_event(9, 4, LOGGED_OUT, "a"),
        *make_spray_events("b", 9, 59),
        *make_spray_events("b", 10, 60)[9:],
    ]
    log += [*make_spray_events("c", 10), *make_spray_events(None, 10)]
    gives(
        threats.password_spray_sources,
        [("a", NOW, 11, 10, 9, (3, 7)), ("c", NOW, 10, 10, 10, ())],
        {LOGIN_LOG: log},
    )


def test_new_device_requires_both_new_ip_and_new_user_agent(gives):
    logins = [
        (0, "a", "x"),
        (0, "b", "y"),
        (1, "a", "z"),
        (2, "c", "y"),
        (3, "d", None),
        (4, "d", ""),
        (4, "d", ""),
    ]
    log = [
        make_log_event(1, minute, ip=ip, user_agent=agent, id=n)
        for n, (minute, ip, agent) in enumerate(logins)
    ]
    gives(
        threats.new_device_logins,
        [(n, 1, at(4), "d", "", at(2)) for n in (5, 6)],
        {LOGIN_LOG: log},
    )


def test_mistyped_emails_match_within_edit_distance_one_excluding_transpositions(gives):
    users = [user(1, email="ab@x.org"), user(2, False, email="ac@x.org")]
    attempted_emails = [
        " AB@x.org ",
        "ab@x.or",
        "ab@x.or",
        "ab@x.org🙂",
        "ba@x.org",
        "\tab@x.orh",
    ]
    log = [
        make_log_event(None, 0, UNKNOWN_EMAIL, email_tentative=email)
        for email in attempted_emails
    ]
    log += [make_log_event(None, 0, BAD_PASSWORD, email_tentative="a@x.org")]
    expected = [
        (" AB@x.org ", 1, "ab@x.org", 0, 1),
        (" AB@x.org ", 2, "ac@x.org", 1, 1),
    ]
    expected += [("ab@x.or", 1, "ab@x.org", 1, 2), ("ab@x.org🙂", 1, "ab@x.org", 1, 1)]
    gives(threats.mistyped_email_matches, expected, {USERS: users, LOGIN_LOG: log})


def test_clusters_are_transitive_and_ignore_gateways_and_failed_logins(gives):
    users_by_ip = {"a": [9, 5, 7], "b": [7, 2], "gateway": [1, 2, 3, 4], None: [3, 4]}
    log = [
        make_log_event(user_id, 0, ip=ip)
        for ip, user_ids in users_by_ip.items()
        for user_id in user_ids
    ]
    expected = [*[(n, 2, 4) for n in (2, 5, 7, 9)], *[(n, n, 1) for n in (1, 3, 4)]]
    gives(
        threats.linked_account_clusters,
        expected,
        {LOGIN_LOG: [*log, make_log_event(1, 0, BAD_PASSWORD, "a")]},
        max_users=3,
    )


def test_exposure_uses_nearest_source_and_breaks_ties_by_ip(gives):
    users_by_ip = {
        "s2": [1],
        "s1": [5],
        "a": [1, 2],
        "b": [2, 3],
        "c": [3, 4],
        "d": [4, 5],
        "gateway": [1, 6, 7],
    }
    log = [
        make_log_event(user_id, -MINUTES_PER_DAY, ip=ip)
        for ip, user_ids in users_by_ip.items()
        for user_id in user_ids
    ]
    log += [
        *make_spray_events("s1", 10),
        *make_spray_events("s2", 10),
        *make_spray_events("gateway", 10),
    ]
    expected = [(1, 1, "s2"), (2, 2, "s2"), (3, 3, "s1"), (4, 2, "s1"), (5, 1, "s1")]
    gives(threats.attack_exposure_hops, expected, {LOGIN_LOG: log}, max_users=2)


def test_adjacent_sessions_are_not_concurrent(gives):
    sessions = [
        lasting(1, 1, 0, 10),
        lasting(2, 1, 10, 30),
        lasting(3, 1, 20, 25, actif=False),
        lasting(4, 1, 26, 28),
    ]
    sessions += [
        lasting(5, 1, None, 99),
        lasting(6, 2, 5, 5),
        lasting(7, 3, 1, 2),
        lasting(8, 3, 1, 2),
    ]
    gives(
        activity.peak_concurrent_sessions,
        [(1, 4, 2, at(20)), (3, 2, 2, at(1))],
        {SESSIONS: sessions},
    )


def test_hourly_load_counts_open_sessions_started_before_or_on_the_hour(gives):
    sessions = [
        lasting(1, 1, -170, 200),
        lasting(2, 2, -150, 0),
        lasting(3, 3, 0, 30),
        lasting(4, 4, 30, 60),
    ]
    sessions += [lasting(5, 5, 59, 61), lasting(6, 5, 70, 70)]
    gives(
        activity.session_load_by_hour,
        [(at(-180), 2, 0, 2), (NOW, 3, 2, 3)],
        {SESSIONS: sessions},
    )


def test_reconciliation_matches_sessions_and_logins_on_exact_timestamp(gives):
    sessions = [
        lasting(1, 1, 0, 9, actif=False),
        lasting(2, 2, 0, 9),
        lasting(3, 3, 0, 9),
        lasting(4, 4, None, 9),
    ]
    log = [
        make_log_event(1, 0),
        make_log_event(1, 0, LOGGED_OUT),
        make_log_event(2, MICROSECOND_IN_MINUTES),
        make_log_event(3, 0),
        make_log_event(3, 0),
        make_log_event(None, 0),
    ]
    expected = [
        (2, NOW, 1, 0, "no_login"),
        (2, at(MICROSECOND_IN_MINUTES), 0, 1, "no_session"),
        (3, NOW, 1, 2, "count_mismatch"),
    ]
    gives(
        activity.session_log_reconciliation,
        expected,
        {SESSIONS: sessions, LOGIN_LOG: log},
    )


def test_login_history_sorts_null_timestamps_first_and_breaks_ties_by_id(
    spark, service
):
    history_df = activity.login_history(spark, service(), depth=4)
    positions = sorted(rows(history_df, "utilisateur_id", "position", "id"))
    assert positions == [(2, 1, 8), (2, 2, 7), (2, 3, 6), (2, 4, 5), (3, 1, 4)]
    assert list(
        rows(activity.login_history(spark, service(), user_ids=(3, 99)), "id")
    ) == [(4,)]


def test_logout_is_not_counted_as_login_or_failure(gives):
    log = [
        make_log_event(1, 0, message)
        for message in (LOGGED_IN, LOGGED_OUT, BAD_PASSWORD, INACTIVE_ACCOUNT, None)
    ]
    log += [
        make_log_event(None, 720 - MICROSECOND_IN_MINUTES, UNKNOWN_EMAIL),
        make_log_event(1, 720, LOGGED_OUT),
        make_log_event(1, None, BAD_PASSWORD),
    ]
    expected = [
        (date(2024, 1, 30), 1, 1, 4, 1, 1, 1, 0.8),
        (date(2024, 1, 31), 0, 1, 0, 0, 0, 0, None),
    ]
    gives(activity.login_outcomes_daily, expected, {LOGIN_LOG: log})


def test_rolling_windows_span_7_and_30_days_including_current_day(gives):
    log = [
        *[make_log_event(days, -MINUTES_PER_DAY * days) for days in (0, 6, 7, 29, 30)],
        make_log_event(0, 1),
        make_log_event(0, -MINUTES_PER_DAY * 6),
    ]
    counts_by_days_ago = {
        30: (1, 1, 1),
        29: (1, 2, 2),
        7: (1, 1, 3),
        6: (2, 3, 5),
        0: (1, 2, 4),
    }
    expected = [
        (at(-MINUTES_PER_DAY * days).date(), *user_counts)
        for days, user_counts in counts_by_days_ago.items()
    ]
    gives(
        activity.rolling_active_users,
        expected,
        {LOGIN_LOG: [*log, make_log_event(9, 0, LOGGED_OUT)]},
    )


def test_cohort_weeks_start_on_monday_at_midnight(gives):
    monday = -MINUTES_PER_DAY - 720
    users = [
        user(1, date_creation=at(monday - MICROSECOND_IN_MINUTES)),
        user(2, False, date_creation=at(monday - 7 * MINUTES_PER_DAY)),
    ]
    users += [user(3, date_creation=at(monday)), user(4)]
    log = [
        make_log_event(1, monday - MICROSECOND_IN_MINUTES),
        make_log_event(1, monday),
        make_log_event(1, 0),
        make_log_event(2, 0),
        make_log_event(3, monday - MICROSECOND_IN_MINUTES),
        make_log_event(4, 0),
    ]
    expected = [(date(2024, 1, 22), 0, 2, 1, 0.5), (date(2024, 1, 22), 1, 2, 2, 1.0)]
    gives(activity.signup_cohort_retention, expected, {USERS: users, LOGIN_LOG: log})


def test_logout_pairs_only_with_immediately_preceding_login_within_24_hours(gives):
    log = [
        make_log_event(1, -5),
        make_log_event(1, 0, id=1),
        make_log_event(1, 1, BAD_PASSWORD),
        make_log_event(1, MINUTES_PER_DAY - MICROSECOND_IN_MINUTES, LOGGED_OUT, id=2),
    ]
    log += [
        make_log_event(1, MINUTES_PER_DAY, LOGGED_OUT, id=3),
        make_log_event(2, 0),
        make_log_event(2, MINUTES_PER_DAY, LOGGED_OUT, id=4),
    ]
    expected = [
        (2, 1, at(MINUTES_PER_DAY - MICROSECOND_IN_MINUTES), 1, 86_399),
        (3, 1, at(MINUTES_PER_DAY), None, None),
        (4, 2, at(MINUTES_PER_DAY), None, None),
    ]
    gives(activity.login_durations, expected, {LOGIN_LOG: log})


def test_deleted_account_logs_have_null_user_id_and_message_implying_an_account(gives):
    reused_email = {"email_tentative": "u2@example.org"}
    log = [
        make_log_event(None, 1, ip="a", **reused_email),
        make_log_event(None, 5, BAD_PASSWORD, "a", **reused_email),
        make_log_event(2, 9, ip="b"),
    ]
    log += [
        make_log_event(None, 7, UNKNOWN_EMAIL, "c", **reused_email),
        make_log_event(None, None, LOGGED_OUT, email_tentative="gone"),
    ]
    expected = [
        ("u2@example.org", 2, 1, at(1), at(5), 2),
        ("gone", 1, 0, None, None, None),
    ]
    gives(activity.deleted_account_traces, expected, {LOGIN_LOG: log})


def test_cascade_delete_preview_lists_each_dependent_row_once(gives):
    deletions = [
        make_request(n, "delete_user", *args)
        for n, args in enumerate([("t1", 3), ("t1", 3), ("t2", 4)])
    ]
    expected = [
        ("utilisateur_roles", 3, 1, "removed", None),
        ("sessions", 3, 3, "removed", None),
    ]
    expected += [("logs_connexion", 3, 4, "detached", "u3@example.org")]
    gives(changes.cascade_user_delete, expected, None, deletions)


def test_change_history_skips_no_op_updates(gives):
    original_fields = {"nom": "Two", "prenom": "Bo", "actif": True}
    updates = [
        make_request(1, "update_user", "t1", 2, **original_fields),
        make_request(2, "update_user", "t1", 2, nom="two"),
    ]
    updates += [make_request(4, "update_user", "t1", 2, minute=2, **original_fields)]
    updates += [make_request(3, "update_user", "t1", 2, minute=2, nom="two")]
    expected = [
        (1, 0, None, None, None, True, None, None),
        (2, 0, None, "Two", "Bo", True, None, at(2)),
    ]
    expected += [
        (2, 1, 2, "two", None, None, at(2), at(2)),
        (2, 2, 4, "Two", "Bo", True, at(2), None),
    ]
    gives(
        changes.user_change_history,
        expected,
        {USERS: [user(1), user(2, **original_fields)]},
        updates,
    )


def test_lockout_is_accidental_only_if_active_flag_is_omitted(gives):
    bodies = {
        2: {"nom": "N"},
        3: {},
        4: {"actif": None},
        5: {"actif": False},
        6: {"actif": "yes"},
        7: {},
        8: {},
    }
    updates = [
        make_request(n, "update_user", "t1", n, **body) for n, body in bodies.items()
    ]
    updates.append(make_request(9, "update_user", "t1", 7, actif=True))
    expected = [(n, f"u{n}@example.org", n, at(n), 1) for n in (2, 3)]
    gives(
        changes.accidental_lockouts,
        expected,
        {USERS: [user(n, n != 8) for n in range(1, 9)]},
        updates,
    )


def test_permission_lists_are_sorted_by_resource_then_action(spark, service):
    permissions_by_user = dict(
        rows(directory.permission_lists(spark, service())).keys()
    )
    assert permissions_by_user[4] == (
        "delete_posts",
        "read_posts",
        "write_posts",
        "read_users",
    )
    assert (len(permissions_by_user[1]), permissions_by_user[5]) == (6, ())


def test_user_lookup_requires_exact_email_match(gives):
    attempted_emails = [
        "u2@example.org",
        "u2@example.org",
        "u4@example.org",
        "U2@example.org",
        "u2@example.org ",
    ]
    expected = [
        (attempted_emails[0], True, 2, "Two", "Bo", True),
        (attempted_emails[2], True, 4, None, None, None),
    ]
    expected += [
        (email, False, None, None, None, None) for email in attempted_emails[3:]
    ]
    gives(
        directory.find_users,
        expected,
        {
            LOGIN_LOG: [
                make_log_event(None, 0, email_tentative=email)
                for email in attempted_emails
            ]
        },
    )


def test_case_variants_use_ascii_case_folding_and_sort_null_creation_dates_last(gives):
    accounts = [
        (1, "A@x.org", None),
        (3, "a@X.org", NOW),
        (2, "a@x.org", NOW),
        (4, "É@x.org", NOW),
        (5, "é@x.org", NOW),
    ]
    users = [
        user(n, email=email, date_creation=created_at)
        for n, email, created_at in [*accounts, (6, " a@x.org", NOW)]
    ]
    gives(
        directory.case_variant_accounts,
        [(n, email, "a@x.org", 3, 2) for n, email, _ in accounts[:3]],
        {USERS: users},
    )


def test_role_assignment_impact_lists_only_new_permissions(spark, service):
    assignments = [
        (1, 2, "moderator"),
        (2, 1, "auditor"),
        (3, 99, "admin"),
        (4, 4, None),
        (5, 2, "Admin"),
    ]
    requests = [
        {"assignment_id": n, "ts": at(n), "utilisateur_id": user_id, "role_nom": role}
        for n, user_id, role in assignments
    ]
    impact_df = roles.role_assignment_impact(spark, service({ROLE_REQUESTS: requests}))
    assert rows(impact_df, "utilisateur_id", "ressource", "action") == {
        (2, "posts", "delete"): 1
    }


def test_permission_is_lost_only_when_no_remaining_role_grants_it(gives):
    deletions = [{"change_id": 1, "kind": "delete_role", "role_nom": "admin"}]
    deletions += [
        {"change_id": 2, "kind": "delete_permission", "permission_nom": "read_posts"}
    ]
    deletions += [{"change_id": 3, "kind": "delete_role", "role_nom": "User"}]
    expected = [
        (1, 2, "users", "write", "role_deleted"),
        (1, 3, "users", "delete", "role_deleted"),
    ]
    expected += [(n, 4, "posts", "read", "permission_deleted") for n in (1, 2)]
    gives(roles.catalog_delete_impact, expected, {CATALOG_CHANGES: deletions})


def test_permission_holders_counts_distinct_existing_users(gives):
    tables = {
        ROLE_PERMISSIONS: grants({1: [1, 1], 2: [1], 4: [2]}),
        USER_ROLES: links({1: [1, 2], 3: [1], 99: [1]}),
    }
    ungranted_permissions = [
        (3, "users", "delete"),
        (4, "posts", "read"),
        (5, "posts", "write"),
        (6, "posts", "delete"),
    ]
    expected = [
        (1, "users", "read", 2, 2, 1),
        (2, "users", "write", 1, 0, 0),
        *[(*row, 0, 0, 0) for row in ungranted_permissions],
    ]
    gives(roles.permission_holders, expected, tables)


def test_role_assignment_is_redundant_if_union_of_other_roles_covers_it(gives):
    tables = {
        ROLE_PERMISSIONS: grants({1: [1, 2], 2: [1, 5], 3: [2, 6], 5: [1, 2]}),
        USER_ROLES: links({1: [1, 2, 3], 2: [4], 3: [1, 5], 4: [1, 2]}),
    }
    gives(
        roles.redundant_role_assignments,
        [(1, 1, 2), (2, 4, 0), (3, 1, 2), (3, 5, 2)],
        tables,
    )


def test_roles_overlap_by_members_or_by_permissions(gives):
    tables = {
        ROLE_PERMISSIONS: grants({1: [1, 2, 3], 2: [3, 4]}),
        USER_ROLES: links({1: [3, 4], 2: [3], 3: [1]}),
    }
    gives(
        roles.role_overlap,
        [("admin", "moderator", 0, 1, 0.0, 0.25), ("auditor", "user", 1, 0, 0.5, 0.0)],
        tables,
    )


def test_permission_check_counts_toward_every_matching_grant_of_active_user(gives):
    checks = [
        check(1, 1, "users", "read"),
        check(2, 1, "users", "read"),
        check(3, 3, "users", "read"),
    ]
    checks += [check(4, 2, None, "read")]
    tables = {
        ROLE_PERMISSIONS: grants({1: [1, 1, 88], 3: [1], 4: [1]}),
        PERMISSION_CHECKS: checks * 2,
    }
    expected = [
        (1, 1, 1, 1, 2, at(2)),
        (1, 88, 1, 0, 0, None),
        (3, 1, 2, 1, 2, at(2)),
        (4, 1, 0, 0, 0, None),
    ]
    gives(roles.grant_usage, expected, tables)
