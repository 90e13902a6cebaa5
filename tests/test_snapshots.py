"""Tests for databases, snapshots, exports and archives."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatewright import Database, publish, read_snapshot
from gatewright.functions.clock import timestamp_literal
from gatewright.functions.log_events import BAD_PASSWORD, UNKNOWN_EMAIL
from gatewright.jobs import activity, threats
from gatewright.schema import LOGIN_LOG, USER_ROLES, STORED_TABLES, USERS
from gatewright.session import get_shared_dir
from gatewright.sources.exports import FORMAT_OPTIONS, read_export, write_exports
from gatewright.sources.files import get_dir_size
from tests.made_up import NOW, links, make_log_row, write_table
from tests.support import rows, settings, values


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = spark.sql(
        "SELECT 1 AS id, 'a@example.org' AS email, 'x' AS password_hash, NULL AS date_creation"
    )
    db = Database(spark).append(USERS, input_df, now=timestamp_literal(NOW))
    assert rows(db.users, "nom", "actif", "date_creation", "date_modification") == {
        (None, True, None, NOW): 1
    }
    with pytest.raises(ValueError, match="email"):
        db.append(USERS, input_df.drop("email"), now=timestamp_literal(NOW))


def test_new_user_ids_do_not_collide_with_orphaned_foreign_keys(spark, service):
    db = read_snapshot(spark, service({USER_ROLES: links({50_000: [1]})}))
    assert (
        min(values(db.with_new_ids(USERS, spark.range(9).toDF("key"), "key"), "id"))
        > 50_000
    )


def test_append_writes_only_new_rows(spark, service, out):
    db = read_snapshot(spark, service())
    updated_db = publish(
        db.append(LOGIN_LOG, db.log.filter("id = 1").withColumn("id", F.lit(9))), out
    ).database
    assert values(updated_db.log, "id") == list(range(1, 10))
    assert [path.parent.name for path in Path(out).rglob("*.parquet")] == [
        "day=2024-01-22"
    ]


def test_published_version_cannot_be_overwritten(spark, service, out):
    db = read_snapshot(spark, service())
    publish(db, out)
    with pytest.raises(FileExistsError):
        publish(db.overwrite(USERS, db.users.filter("id = 1")), out)
    assert read_snapshot(spark, out).users.count() == 5


def test_snapshot_is_relocatable(spark, service, out, tmp_path):
    publish(Database.of(spark, {USERS: read_snapshot(spark, service()).users}), out)
    copied_db = read_snapshot(spark, shutil.copytree(out, tmp_path / "copy"))
    assert copied_db.users.count() == 5 and all(
        "/copy/" in path for path in copied_db.users.inputFiles()
    )


def test_read_since_prunes_older_partitions(spark, service, out):
    db = publish(
        Database.of(spark, {LOGIN_LOG: read_snapshot(spark, service()).log}), out
    ).database
    assert not any(
        "2024-01-22" in path
        for path in db.read_since(LOGIN_LOG, date(2024, 1, 23)).inputFiles()
    )
    daily_counts = [
        tuple(row) for row in activity.failed_logins_by_day(spark, out).collect()
    ]
    assert daily_counts == [
        (date(2024, 2, 1), 1),
        (date(2024, 1, 30), 2),
        (date(2024, 1, 23), 1),
    ]


def test_oversized_partition_is_written_by_multiple_tasks(spark, out):
    large_partition_df = spark.range(200_000, numPartitions=8).select(
        "id",
        F.md5(F.col("id").cast("string")).alias("email_tentative"),
        F.lit(True).alias("succes"),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        log_df = publish(
            Database(spark).append(
                LOGIN_LOG, large_partition_df, now=timestamp_literal(NOW)
            ),
            out,
        ).database.log
    assert log_df.count() == 200_000 and len(log_df.inputFiles()) >= 4


def test_compaction_merges_fragmented_partition_and_preserves_rows(spark, service, out):
    log_df = read_snapshot(spark, service()).log
    db = Database(spark)
    for version, ids in enumerate([(1, 3), (4,), (5,)]):
        db = publish(
            db.append(LOGIN_LOG, log_df.filter(F.col("id").isin(*ids))),
            out,
            version=version,
        ).database
    db = db.append(LOGIN_LOG, log_df.filter("id IN (2, 6, 7, 8)")).compact(
        LOGIN_LOG, max_folders=2
    )
    db = publish(db, out, version=3).database
    assert (
        rows(db.log) == rows(log_df)
        and len(db.read(LOGIN_LOG, {"2024-01-30"}).inputFiles()) == 1
    )


def test_compaction_rereads_stay_bounded_as_partition_grows(spark, out, monkeypatch):
    def make_attempts(start: int, end: int):
        columns = {
            "email_tentative": F.sha2(F.col("id").cast("string"), 256),
            "succes": F.lit(False),
        }
        return spark.range(1000 * start, 1000 * end, numPartitions=1).withColumns(
            columns
        )

    db, reread_counts = Database(spark), []
    for version in range(10):
        existing_files = set(db.log.inputFiles())
        updated_db = db.append(
            LOGIN_LOG, make_attempts(version, version + 1), timestamp_literal(NOW)
        ).compact(LOGIN_LOG, max_folders=2)
        reread_counts.append(
            len(
                existing_files
                & set(updated_db.versions[LOGIN_LOG.name].unwritten.inputFiles())
            )
        )
        db = publish(updated_db, out, version=version).database
        if version == 0:
            (first_dir,) = db.versions[LOGIN_LOG.name].folders
            monkeypatch.setattr(
                "gatewright.database.FULL_FOLDER_BYTES",
                2 * get_dir_size(spark, first_dir),
            )

    assert (
        reread_counts == [0, 0, 0, 3, 0, 0, 0, 3, 0, 0]
        and len(db.log.inputFiles()) == 4
    )
    assert rows(db.log, "id", "email_tentative", "succes") == rows(make_attempts(0, 10))
    assert db.versions[LOGIN_LOG.name].last_id == 9999


def test_export_formats_round_trip_edge_case_strings_and_timestamps(
    spark, hostile, out
):
    db = read_snapshot(spark, hostile)
    write_exports(db, out)
    for file_format in FORMAT_OPTIONS:
        restored_db = read_export(spark, out, file_format)
        assert all(
            rows(restored_db.read(table)) == rows(db.read(table))
            for table in STORED_TABLES
        )
        assert Path(out, file_format, LOGIN_LOG.name, "day=undated").is_dir()


def test_erasure_changes_only_deleted_account_rows(spark, hostile, out):
    erased_df = activity.erase_deleted_account_traces(spark, hostile, out)
    unchanged_df = read_snapshot(spark, hostile).log.join(erased_df, "id", "left_anti")
    assert rows(read_snapshot(spark, out).log) == rows(unchanged_df) + rows(erased_df)


def test_erasure_removes_pii_without_brute_force_false_positives(spark, service, out):
    # The emails, IP addresses and user agents are synthetic test data.
    pii = {
        "email_tentative": "gone@example.org",
        "adresse_ip": "192.0.2.7",
        "user_agent": "gone-browser",
    }
    log = [
        make_log_row(n, None, NOW, message, **pii)
        for n, message in enumerate([BAD_PASSWORD, UNKNOWN_EMAIL, None])
    ]
    log += [
        make_log_row(n, None, NOW, BAD_PASSWORD, email_tentative=f"gone{n}@example.org")
        for n in range(3, 9)
    ]
    unregistered_row = make_log_row(
        9,
        None,
        NOW,
        UNKNOWN_EMAIL,
        email_tentative="never@example.org",
        adresse_ip="192.0.2.9",
    )
    erased_df = activity.erase_deleted_account_traces(
        spark, service({LOGIN_LOG: [*log, unregistered_row]}), out
    )

    log_text = str(rows(read_snapshot(spark, out).log))
    assert values(erased_df, "id") == list(range(9))
    assert (
        "gone" not in log_text
        and "192.0.2.7" not in log_text
        and "never@example.org" in log_text
        and "192.0.2.9" in log_text
    )
    assert not rows(threats.brute_force_bursts(spark, out)) and not rows(
        activity.deleted_account_traces(spark, out)
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_dir(fake_spark) == "hdfs:///shared"
