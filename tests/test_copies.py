"""Tests for snapshot comparison, replication and pseudonymization. All secrets and personal data are synthetic."""

import hashlib
import hmac
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatewright import latest_snapshot, read_snapshot
from gatewright.jobs import changes, copies, roles
from gatewright.operators import comparison, pseudonyms
from gatewright.operators.comparison import ACCESS_TABLES
from gatewright.plans.fingerprints import build_diff_bitmap, filter_by_buckets
from gatewright.schema import (
    ROLE_PERMISSIONS,
    PERMISSIONS,
    USER_ROLES,
    STORED_TABLES,
    USERS,
)
from tests.made_up import grants, links, make_request, make_small_dataset, user
from tests.support import (
    get_physical_plan,
    rows,
    crash_before_publishing,
    values,
)

SECRET = "correct horse"
USER_PERMISSION_COLUMNS = ["utilisateur_id", "ressource", "action"]


def test_bucket_filter_keeps_only_changed_buckets(spark):
    before_df = spark.range(-5000, 100_000).selectExpr(
        "id", "string(NULL) AS a", "'x' AS b"
    )
    swapped_columns = {
        "a": F.when(F.col("id") == 777, "x"),
        "b": F.when(F.col("id") != 777, "x"),
    }
    after_df = (
        before_df.filter("id <> -20")
        .withColumns(swapped_columns)
        .union(before_df.filter("id = 64000"))
        .orderBy(F.rand(1))
    )
    filtered_df = filter_by_buckets(
        before_df, "id", build_diff_bitmap([(before_df, after_df)])
    )
    assert values(filtered_df, "id") == [
        *range(-32, -16),
        *range(768, 784),
        *range(64_000, 64_016),
    ]
    assert "Exchange hash" not in get_physical_plan(filtered_df)


def test_diff_ignores_permissions_renamed_recreated_or_granted_via_another_role(
    spark, service
):
    recreated_permissions = [
        row | {"id": row["id"] + 10, "nom": "new"}
        for row in make_small_dataset()[PERMISSIONS]
    ]
    updated_tables = {
        PERMISSIONS: recreated_permissions,
        ROLE_PERMISSIONS: grants(
            {
                1: [11, 12, 13, 14, 15, 16],
                2: [11, 14, 15],
                3: [11, 14, 15],
                9: [11, 14, 15, 15],
            }
        ),
        USER_ROLES: links({1: [1, 2, 3], 2: [9], 3: [1], 4: [2], 77: [1]}),
    }
    diff_df = copies.compare_snapshots(spark, service(), service(updated_tables))
    assert rows(diff_df) == {
        (4, "posts", "delete", "lost", "u4@example.org", "delete_posts", (2,)): 1
    }


def test_identical_snapshots_have_no_affected_users(spark, samples):
    db = read_snapshot(spark, samples / "sf0.01")
    assert not rows(
        comparison.find_affected_user_buckets(
            db, db.overwrite(USER_ROLES, db.role_links.orderBy(F.rand(1)))
        )
    )


def test_change_feed_syncs_replica_idempotently(spark, hostile, out, tmp_path):
    with crash_before_publishing():
        copies.snapshot_change_feed(spark, hostile, out_dir=out)
    assert not latest_snapshot(spark, out)
    feed_df = copies.snapshot_change_feed(spark, hostile, out_dir=out)

    counts_df = copies.apply_change_feed(spark, hostile, out, tmp_path / "once")
    copies.apply_change_feed(spark, tmp_path / "once", out, tmp_path / "twice")
    for table in ACCESS_TABLES:
        expected = set(
            rows(spark.read.parquet(f"{hostile}/{table.name}_later.parquet"))
        )
        first_result, second_result = (
            rows(read_snapshot(spark, tmp_path / name).read(table))
            for name in ("once", "twice")
        )
        assert set(first_result) == expected and second_result == first_result
    unpivoted_df = counts_df.unpivot(
        "table_name", ["inserted", "updated", "deleted"], "effect", "n"
    ).filter("n > 0")
    assert rows(unpivoted_df) == rows(feed_df.groupBy("table_name", "effect").count())
    assert (
        latest_snapshot(spark, tmp_path / "twice").manifest["tables"][USERS.name][
            "last_id"
        ]
        == 2**62
    )


def test_change_feed_that_fails_reconciliation_is_not_published(
    spark, service, out, monkeypatch
):
    original_row_changes = comparison.row_changes
    monkeypatch.setattr(
        comparison,
        "row_changes",
        lambda *args: original_row_changes(*args).filter("effect <> 'deleted'"),
    )
    with pytest.raises(ValueError, match="The copy of utilisateurs differs"):
        copies.snapshot_change_feed(spark, service(), service({USERS: [user(1)]}), out)
    assert not latest_snapshot(spark, out)


def test_secret_determines_pseudonyms_and_is_not_leaked(spark, service, out, tmp_path):
    data_dir = service()
    (tmp_path / "secret").write_text(SECRET)
    pseudonymized_emails = values(
        copies.pseudonymize_snapshot(spark, data_dir, out, SECRET), "email"
    )
    assert (
        values(
            copies.pseudonymize_snapshot(
                spark, data_dir, secret_file=tmp_path / "secret"
            ),
            "email",
        )
        == pseudonymized_emails
    )
    assert set(values(copies.pseudonymize_snapshot(spark, data_dir), "email")) & set(
        pseudonymized_emails
    ) == {None}
    with pytest.raises(FileExistsError):
        copies.pseudonymize_snapshot(spark, data_dir, out, "another")

    users_df = pseudonyms.pseudonymize(
        read_snapshot(spark, data_dir), pseudonyms.Pseudonymizer(spark, SECRET)
    ).users
    users_df.collect()
    assert "0x" not in users_df._jdf.queryExecution().toString()
    assert not any(
        SECRET.encode() in path.read_bytes()
        for path in Path(out).rglob("*")
        if path.is_file()
    )

    attempts = [
        make_request(n, "login", email=pseudonymized_emails[0], password=pw)
        for n, pw in enumerate(["!", "pw1", "pw2"])
    ]
    assert "ok" not in values(
        changes.login_users(spark, out, feed_dir=service(requests=attempts)), "outcome"
    )
