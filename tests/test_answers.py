"""Tests for the files and functions that serve client responses. All credentials are synthetic."""

import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from gatewright import read_snapshot
from gatewright.jobs import changes, directory
from gatewright.schema import LOGIN_LOG, USERS
from tests.made_up import make_request, user
from tests.support import collect_by_key, rows, crash_after_publishing, values

PROFILE = {
    "id": 2,
    "email": "u2@example.org",
    "nom": "Two",
    "prenom": "Bo",
    "actif": True,
    "date_creation": None,
    "roles": ["user"],
}


def read_output_lines(output_dir: str) -> list[str]:
    return [
        line
        for path in Path(output_dir).glob("part-*")
        for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def read_responses(output_dir: str) -> dict[int, dict]:
    """Return responses by request ID, concatenating the users of multipart responses in order."""
    records = sorted(
        map(json.loads, read_output_lines(f"{output_dir}/answers")),
        key=lambda record: record.get("part", 0),
    )
    parts = defaultdict(list)
    for record in records:
        assert record.get("part", 0) == len(parts[record["request_id"]])
        parts[record["request_id"]].append(record["answer"])
    assert all(
        record.get("parts", 1) == len(parts[record["request_id"]]) for record in records
    )
    for first_part, *remaining_parts in parts.values():
        for part in remaining_parts:
            assert part["pagination"] == first_part["pagination"]
            first_part["users"] += part["users"]
    return {request_id: first_part for request_id, (first_part, *_) in parts.items()}


def test_user_document_serializes_to_exact_json(spark, service, out):
    created_at = datetime(2024, 1, 2, 3, 4, 5, 678999)
    data_dir = service(
        {USERS: [user(9, None, nom='é/"\\\n\x01', date_creation=created_at)]}
    )
    directory.export_user_documents(spark, data_dir, out)
    assert read_output_lines(f"{out}/documents") == [
        r'{"user":{"id":9,"email":"u9@example.org","nom":"é/\"\\\n\u0001","prenom":null,"actif":null,'
        '"date_creation":"2024-01-02T03:04:05.678Z","date_modification":null,"roles":[]},"permissions":[]}'
    ]


def test_pagination_returns_each_user_once(spark, service):
    data_dir = service()
    pages = [
        [row.id for row in directory.list_users(spark, data_dir, page, 2).collect()]
        for page in (0, 2, 3, 4)
    ]
    assert pages == [[1, 2], [3, 4], [5], []]
    assert rows(directory.page_info(spark, data_dir, 2, 2)) == {(2, 2, 5, 3): 1}
    with pytest.raises(ValueError):
        directory.list_users(spark, data_dir, -1)


def test_roles_are_sorted_by_user_count_descending(spark, service):
    counts = [
        tuple(row) for row in directory.users_per_role(spark, service()).collect()
    ]
    assert counts == [("admin", 2), ("moderator", 2), ("user", 2), ("auditor", 0)]


def test_login_responses_are_written_only_after_sessions_are_published(
    spark, service, out, tmp_path
):
    attempts = [
        make_request(n, "login", email=f"u{n}@example.org", password="pw2")
        for n in (1, 2, 3, 9)
    ]
    other_requests = [
        make_request(4, "logout", "t1"),
        make_request(5, "get_user", "t2", 99),
        make_request(6, "profile", "t2"),
    ]
    data_dir = service(
        requests=[*attempts, *other_requests, make_request(7, "login") | {"body": "{"}]
    )
    with crash_after_publishing():
        changes.serve_access_answers(spark, data_dir, out)
    assert not Path(out, "answers").exists()
    changes.serve_access_answers(spark, data_dir, out)
    results = collect_by_key(
        changes.serve_access_answers(spark, data_dir, out),
        "request_id",
        "new_token",
        "answer",
    )

    responses = read_responses(out)
    auth_error = {"error": "Email ou mot de passe incorrect"}
    login_response = responses.pop(2)
    assert login_response == json.loads(results[2][1]) | {
        "token": results[2][0]
    } and results[7] == (None, None)
    assert values(read_snapshot(spark, out).sessions.filter("id > 7"), "token") == [
        login_response["token"]
    ]
    other_responses = {
        3: {"error": "Compte désactivé"},
        4: {"message": "Déconnexion réussie"},
    }
    assert responses == {
        1: auth_error,
        9: auth_error,
        5: {"error": "Utilisateur non trouvé"},
        **other_responses,
    }

    changes.serve_access_answers(spark, out, tmp_path / "again", data_dir)
    assert read_responses(tmp_path / "again") == responses
    assert rows(read_snapshot(spark, tmp_path / "again").log) == rows(
        read_snapshot(spark, out).log
    )
