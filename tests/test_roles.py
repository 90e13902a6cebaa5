"""Tests for catalog changes and role assignments."""

from collections import Counter
from datetime import timedelta

import pytest

from gatewright import read_snapshot
from gatewright.jobs import roles
from gatewright.schema import CATALOG_CHANGES, USER_ROLES, ROLE_REQUESTS
from gatewright.sources.snapshots import latest_snapshot
from tests.made_up import NOW, links, write_table
from tests.one_by_one import compute_catalog_outcomes
from tests.support import collect_by_key, rows, values


@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
def test_load_catalog_matches_sequential_reference(spark, samples, request, out, data):
    data_dir = samples / "sf0.01" if data == "sample" else request.getfixturevalue(data)
    result_df = roles.load_catalog(spark, data_dir, out)
    expected = compute_catalog_outcomes(data_dir)
    assert collect_by_key(result_df, "change_id", "outcome") == expected

    original_db = read_snapshot(spark, data_dir)
    snapshot = latest_snapshot(spark, out)
    loaded_counts = Counter(values(result_df.filter("outcome = 'loaded'"), "kind"))
    for kind, table in (
        ("add_role", "roles"),
        ("add_permission", "permissions"),
        ("grant", "grants"),
    ):
        assert (
            getattr(snapshot.database, table).count()
            == getattr(original_db, table).count() + loaded_counts[kind]
        )
    assert snapshot.report("refused").count() == len(expected) - loaded_counts.total()
    assert "loaded" not in values(
        roles.load_catalog(spark, out, feed_dir=data_dir), "outcome"
    )


def test_rejected_permission_does_not_reserve_its_other_unique_key(
    spark, tmp_path, large_plans
):
    conflicting_changes = [
        {
            "change_id": n,
            "kind": "add_permission",
            "permission_nom": f"n{n // 2}",
            "ressource": f"r{(n + 1) // 2}",
        }
        for n in range(6)
    ]
    write_table(
        tmp_path / "catalog_changes.parquet",
        CATALOG_CHANGES,
        [{**row, "action": "read"} for row in conflicting_changes],
    )
    assert values(
        roles.load_catalog(spark, tmp_path).filter("outcome = 'loaded'"), "change_id"
    ) == [0, 2, 4]


def test_new_installation_seeds_default_catalog(spark, out):
    assert rows(roles.start_installation(spark, out), "outcome") == {("loaded",): 22}
    db = read_snapshot(spark, out)
    grant_counts_df = (
        db.grants.join(db.roles.withColumnRenamed("id", "role_id"), "role_id")
        .groupBy("nom")
        .count()
    )
    assert collect_by_key(grant_counts_df, "nom", "count") == {
        "admin": 6,
        "moderator": 4,
        "user": 3,
    }
    assert (
        set(values(db.grants, "permission_id")) == set(values(db.permissions, "id"))
        and db.users.count() == 0
    )


def test_role_assignments_are_timestamped_and_idempotent(spark, service, out):
    role_requests = [
        {"assignment_id": n, "ts": NOW - timedelta(hours=n), "utilisateur_id": 5}
        for n in (0, 1, 1)
    ]
    data_dir = service({ROLE_REQUESTS: role_requests})
    outcomes_df = roles.assign_roles(spark, data_dir, out)
    assert collect_by_key(outcomes_df, "assignment_id", "outcome") == {
        0: "already_held",
        1: "assigned",
    }
    new_rows = Counter([(5, 3, NOW - timedelta(hours=1))])
    assert (
        rows(read_snapshot(spark, out).role_links)
        == rows(read_snapshot(spark, data_dir).role_links) + new_rows
    )
    assert (
        values(roles.assign_roles(spark, out, feed_dir=data_dir), "outcome")
        == ["already_held"] * 2
    )


def test_catalog_delete_cascades_to_role_assignments_and_grants(spark, service, out):
    deletions = [
        {"change_id": 1, "kind": "delete_role", "role_nom": "admin"},
        {"change_id": 2, "kind": "delete_permission", "permission_nom": "read_posts"},
    ]
    roles.cascade_catalog_delete(spark, service({CATALOG_CHANGES: deletions}), out)
    db = read_snapshot(spark, out)
    assert (values(db.roles, "id"), values(db.permissions, "id")) == (
        [2, 3, 4],
        [1, 2, 3, 5, 6],
    )
    assert set(rows(db.grants)) == {(2, 1), (2, 5), (2, 6), (3, 1), (3, 5)}
    assert values(db.role_links, "role_id") == [2, 2, 3, 3] and db.users.count() == 5


def test_role_bundle_at_exact_min_support_is_reported(spark, service):
    roles_by_user = {
        n: [1, 2] if n < 7 else [1, 3] if n < 13 else [1] for n in range(350)
    }
    assert rows(
        roles.frequent_role_bundles(spark, service({USER_ROLES: links(roles_by_user)}))
    ) == {((1, 2), 2, 7, 0.02): 1}


def test_single_user_yields_no_role_bundles(spark, service):
    assert (
        roles.frequent_role_bundles(
            spark, service({USER_ROLES: links({1: [1, 2, 3]})})
        ).count()
        == 0
    )
