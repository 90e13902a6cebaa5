"""Tests for the command-line interface."""

import json
from datetime import date, datetime, timedelta

import pytest

from gatewright import cli
from tests.support import values


def parse_command_line(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_as_job_parameter_types():
    options = parse_command_line(
        "access_review --data-dir d --now 2025-02-03T04:05:06 --dormant-after 3600"
    )
    assert (options["now"], options["dormant_after"]) == (
        datetime(2025, 2, 3, 4, 5, 6),
        timedelta(hours=1),
    )
    assert (
        parse_command_line("stream_failed_logins --data-dir d --files-per-batch 3")[
            "files_per_batch"
        ]
        == 3
    )
    assert parse_command_line(
        "overturned_session_checks --data-dir d --since 2025-02-03"
    )["since"] == date(2025, 2, 3)
    with pytest.raises(SystemExit):
        parse_command_line("user_profiles")


def test_connection_settings_are_loaded_from_file_and_hidden_from_repr(tmp_path):
    # The URL and password are dummy values.
    config_path = tmp_path / "connection.json"
    config_path.write_text(
        json.dumps(
            {
                "url": "jdbc:postgresql://db.example/app",
                "properties": {"password": "hush"},
            }
        )
    )
    connection = parse_command_line(f"extract_database --connection {config_path}")[
        "connection"
    ]
    assert connection.properties == {"password": "hush"}
    assert "hush" not in repr(connection) and "db.example" not in repr(connection)


def test_runs_job_and_writes_result(spark, service, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    cli.main(
        [
            "users_with_all_roles",
            "--data-dir",
            service(),
            "--roles",
            "admin",
            "--result-dir",
            out,
        ]
    )
    assert values(spark.read.parquet(out), "id") == [1, 3]
