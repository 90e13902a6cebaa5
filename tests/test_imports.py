"""Tests for the output of the import jobs. All invalid records are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest

from gatewright import read_snapshot
from gatewright.jobs import imports
from gatewright.schema import DUMP_LINES, STORED_TABLES
from gatewright.sources.snapshots import latest_snapshot
from tests.support import collect_by_key, rows, values


def make_dump(lines: list[tuple[str, str | dict]]) -> dict:
    def serialize_row(row: str | dict) -> str:
        return (
            row if isinstance(row, str) else json.dumps(row, default=datetime.isoformat)
        )

    return {
        DUMP_LINES: [
            {"line_id": n, "table_name": name, "line": serialize_row(row)}
            for n, (name, row) in enumerate(lines)
        ]
    }


def test_loads_only_strict_json_with_valid_types(spark, service):
    verdicts = {
        '{"id": -9223372036854775808}': "loaded",
        '\t{"id": null, "ID": "x", "other": 1e999} \n': "loaded",
        '{"date_creation": "2024-02-29T23:59:59.5"}': "loaded",
        '{"date_creation": "0001-01-01T00:00:00"}': "loaded",
        '{"id": 9223372036854775808}': "bad_type",
        '{"id": 1.0}': "bad_type",
        '{"id": 1e2}': "bad_type",
        '{"nom": 5}': "bad_type",
        '{"date_creation": "2023-02-29T00:00:00"}': "bad_type",
        '{"date_creation": "2024-01-01T00:00:60"}': "bad_type",
        '{"date_creation": "2024-01-01T00:00:00\\n"}': "bad_type",
        '{"date_creation": "2024-01-01"}': "bad_type",
        '{"id": 1,}': "malformed",
        '{"id": NaN}': "malformed",
        '{"id": 01}': "malformed",
        '{"id": 1} // one': "malformed",
        '{"id": 1}, "x"]': "malformed",
        '{"nom": "raw\ttab"}': "malformed",
        '{"nom": "\\x41"}': "malformed",
        "{id: 1}": "malformed",
    }
    result_df = imports.load_dump(
        spark, service(make_dump([("app_roles", line) for line in verdicts]))
    )
    assert collect_by_key(result_df, "line_id", "verdict") == dict(
        enumerate(verdicts.values())
    )


@pytest.mark.parametrize("job", [imports.load_dump, imports.restore_valid_snapshot])
def test_every_line_is_loaded_or_quarantined(spark, hostile, out, job):
    verdicts = collect_by_key(
        job(spark, hostile, out), "line_id", "table_name", "verdict"
    )
    rejected = {
        line_id: verdict
        for line_id, (_, verdict) in verdicts.items()
        if verdict not in ("loaded", "kept", "detached")
    }
    snapshot = latest_snapshot(spark, out)
    assert (
        collect_by_key(snapshot.report("quarantine"), "line_id", "verdict") == rejected
    )
    written_counts = Counter(
        {table.name: snapshot.database.read(table).count() for table in STORED_TABLES}
    )
    assert written_counts == Counter(
        name for line_id, (name, _) in verdicts.items() if line_id not in rejected
    )


def test_restored_snapshot_passes_all_validation_checks(spark, hostile, service, out):
    imports.restore_valid_snapshot(spark, hostile, out)
    db = read_snapshot(spark, out)
    dump_dir = service(
        make_dump(
            [
                (t.name, row)
                for t in STORED_TABLES
                for row in db.read(t).toArrow().to_pylist()
            ]
        )
    )
    checks = [
        imports.check_email_format,
        imports.check_columns,
        imports.check_unique_keys,
        imports.check_foreign_keys,
    ]
    assert [check(spark, dump_dir).count() for check in checks] == [0, 0, 0, 0]


def test_names_that_collide_after_truncation_are_duplicates(spark, service):
    lines = [
        ("app_roles", {"id": num_spaces, "nom": "team" + " " * num_spaces})
        for num_spaces in (100, 200, 50)
    ]
    result_df = imports.restore_valid_snapshot(spark, service(make_dump(lines)))
    assert collect_by_key(result_df, "line_id", "verdict") == {
        0: "kept",
        1: "duplicate",
        2: "kept",
    }


def test_log_rows_are_appended_with_new_ids(spark, hostile, out):
    appended_df = imports.append_log_rows(spark, hostile, out).drop("line_id")
    existing_df = read_snapshot(spark, hostile).log
    imports.append_log_rows(spark, hostile, out)
    assert rows(read_snapshot(spark, out).log) == rows(existing_df) + rows(appended_df)
    assert (
        min(collect_by_key(appended_df, "id", "succes")) > values(existing_df, "id")[-1]
    )
    quarantine_df = latest_snapshot(spark, out).report("quarantine")
    assert set(values(quarantine_df, "verdict")) == {"malformed", "bad_type", "invalid"}


def test_upsert_preserves_password_hashes_and_is_idempotent(spark, service, out):
    imported_fields = {
        "password_hash": "imported",
        "date_creation": datetime(2020, 1, 1),
        "nom": "New",
    }
    lines = [
        (
            "utilisateurs",
            {
                **imported_fields,
                "id": 1,
                "email": "u2@example.org",
                "date_modification": datetime(2024, 1, 1),
            },
        ),
        ("utilisateurs", {**imported_fields, "id": 2, "email": "other@example.org"}),
    ]
    data_dir = service(make_dump(lines))
    imports.merge_imported_users(spark, data_dir, out)

    columns = ["email", "id", "password_hash", "date_creation", "nom"]
    before, after = (
        collect_by_key(read_snapshot(spark, path).users, *columns)
        for path in (data_dir, out)
    )
    assert after["u2@example.org"] == (*before["u2@example.org"][:3], "New")
    assert after["other@example.org"][0] > 5 and after["other@example.org"][
        1:
    ] == tuple(imported_fields.values())
    assert rows(
        imports.merge_imported_users(spark, out, feed_dir=data_dir), "effect"
    ) == {("unchanged",): 6}
