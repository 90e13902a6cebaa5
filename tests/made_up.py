"""Builders for small test datasets. All names, passwords, tokens and malformed strings are synthetic."""

import hashlib
import json
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatewright import schema
from gatewright.functions import log_events as events
from gatewright.operators.comparison import ACCESS_TABLES
from gatewright.operators.requests import OPERATION_INPUTS
from gatewright.schema import Table

NOW = datetime(2024, 1, 30, 12)
# A local time that falls in the DST gap of the test session's time zone.
DST_GAP_TIME = datetime(2023, 3, 26, 2, 30, 0, 123456)

LATER_TABLES = {
    table: replace(table, name=f"{table.name}_later") for table in ACCESS_TABLES
}
ALL_TABLES = (*schema.STORED_TABLES, *schema.FEEDS, *LATER_TABLES.values())

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    r"\N",
    "\\",
    r"\\n",
    '"',
    '""',
    'a,"b"',
    "x\ny",
    "x\r\ny\r",
    "\t padded ",
    "#",
]
EDGE_CASE_TEXTS += ["é", "🙂" * 100, "﻿Zoë", " ", "nul\0", "\x01"]
EDGE_CASE_NAMES = [*EDGE_CASE_TEXTS, "x" * 101, "x" * 99 + "    ", "x" * 100 + "\t"]

Tables = dict[Table, list[dict]]


def hash_password(password: str) -> str:
    return "salt$" + hashlib.sha256(f"salt{password}".encode()).hexdigest()


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_data_dir(data_dir: Path, tables: Tables) -> str:
    """Write one Parquet file per table. Omitted tables are empty and omitted columns are null."""
    for table in ALL_TABLES:
        write_table(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


def append_feed_file(feed_dir: Path, table: Table, new_rows: list[dict]) -> None:
    """Atomically add a file to a feed so a running stream never reads a partial write."""
    temp_path = feed_dir / f"{table.name}.parquet" / ".draft"
    write_table(temp_path, table, new_rows)
    temp_path.rename(
        temp_path.with_name(f"{len(list(temp_path.parent.iterdir()))}.parquet")
    )


def user(number: int, actif: bool | None = True, **fields) -> dict:
    """User n has the email un@example.org and the password pwn."""
    defaults = {
        "id": number,
        "email": f"u{number}@example.org",
        "password_hash": hash_password(f"pw{number}"),
    }
    return {**defaults, "actif": actif, **fields}


def session(number: int, user_id: int, **fields) -> dict:
    """Build a session row that by default is active, has token ``t<number>`` and expires a day after ``NOW``."""
    defaults = {
        "id": number,
        "utilisateur_id": user_id,
        "token": f"t{number}",
        "actif": True,
    }
    return {**defaults, "date_expiration": NOW + timedelta(days=1), **fields}


def make_request(
    number: int, operation: str | None, token=None, target_id=None, minute=None, **body
) -> dict:
    """Build an API request row timestamped ``minute`` minutes after ``NOW`` (``number`` minutes by default)."""
    return {
        "request_id": number,
        "ts": NOW + timedelta(minutes=number if minute is None else minute),
        "operation": operation,
        "token": token,
        "target_id": target_id,
        "body": json.dumps(body) if body else None,
    }


def make_log_row(
    number: int,
    user_id: int | None,
    timestamp: datetime | None,
    message=events.LOGGED_IN,
    **fields,
) -> dict:
    defaults = {
        "id": number,
        "utilisateur_id": user_id,
        "email_tentative": f"u{user_id}@example.org",
        "date_heure": timestamp,
    }
    return {
        **defaults,
        "succes": message in (events.LOGGED_IN, events.LOGGED_OUT),
        "message": message,
        **fields,
    }


def links(roles_by_user: dict[int, list[int]]) -> list[dict]:
    return [
        {"utilisateur_id": user_id, "role_id": role}
        for user_id, roles in roles_by_user.items()
        for role in roles
    ]


def grants(permissions_by_role: dict[int, list[int]]) -> list[dict]:
    return [
        {"role_id": role, "permission_id": p}
        for role, permissions in permissions_by_role.items()
        for p in permissions
    ]


def make_small_dataset() -> Tables:
    """Build a dataset with five users.

    User 1 is an admin, 2 is a regular user, 3 and 4 are inactive, and 5 has no role.
    Sessions 1-5 belong to the user with the same ID.
    """
    pairs = [
        (resource, action)
        for resource in ("users", "posts")
        for action in ("read", "write", "delete")
    ]
    return {
        schema.USERS: [
            user(1),
            user(2, nom="Two", prenom="Bo"),
            user(3, False),
            user(4, None),
            user(5),
        ],
        schema.ROLES: [
            {"id": n, "nom": name}
            for n, name in enumerate(["admin", "moderator", "user", "auditor"], 1)
        ],
        schema.PERMISSIONS: [
            {
                "id": n,
                "nom": f"{action}_{resource}",
                "ressource": resource,
                "action": action,
            }
            for n, (resource, action) in enumerate(pairs, 1)
        ],
        schema.ROLE_PERMISSIONS: grants(
            {1: [1, 2, 3, 4, 5, 6], 2: [1, 4, 5, 6], 3: [1, 4, 5]}
        ),
        schema.USER_ROLES: links({1: [1, 2, 3], 2: [3], 3: [1], 4: [2]}),
        schema.SESSIONS: [
            *[session(n, n) for n in range(1, 6)],
            session(6, 2, token="expires-now", date_expiration=NOW),
            session(7, 2, token="revoked", actif=False),
        ],
        schema.LOGIN_LOG: [
            make_log_row(1, 2, datetime(2024, 1, 22, 23, 59, 59), events.BAD_PASSWORD),
            make_log_row(2, 2, datetime(2024, 1, 23), events.BAD_PASSWORD),
            make_log_row(3, None, datetime(2024, 1, 30, 8), events.UNKNOWN_EMAIL),
            make_log_row(4, 3, datetime(2024, 1, 30, 9), events.INACTIVE_ACCOUNT),
            make_log_row(5, 2, datetime(2024, 1, 30, 10)),
            make_log_row(6, 2, datetime(2024, 1, 30, 10), events.LOGGED_OUT),
            make_log_row(7, 2, datetime(2024, 2, 1), events.BAD_PASSWORD),
            make_log_row(8, 2, None, events.BAD_PASSWORD),
        ],
    }


def generate_adversarial_dataset(seed: int) -> Tables:
    """Generate random low-cardinality tables so ties, boundary values, nulls and dangling foreign keys are common."""
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng)
    tables[schema.DUMP_LINES] = _generate_dump_lines(rng, tables)
    feeds = {
        schema.API_REQUESTS: _generate_api_requests(rng),
        schema.PERMISSION_CHECKS: _generate_permission_checks(rng),
        schema.ROLE_REQUESTS: _generate_role_requests(rng),
        schema.CATALOG_CHANGES: _generate_catalog_changes(rng),
    }
    for table, rows in feeds.items():
        ids = rng.sample([-(2**63), 2**63 - 1, *range(-5, len(rows) - 7)], len(rows))
        rows = [{**row, table.columns[0]: row_id} for row, row_id in zip(rows, ids)]
        tables[table] = rows + rng.choices(rows, k=len(rows) // 10)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | _generate_later_tables(rng, tables)


_USER_IDS = [-3, *range(1, 31), 2**53 + 1]
_ROLE_NAMES = ["admin", "moderator", "user", "Admin", "école", "🙂", "￮", "empty"]
_RESOURCE_ACTION_PAIRS = [
    (r, a)
    for r in ("users", "Users", "posts", "leçons")
    for a in ("read", "write", "delete")
]
_NUM_SESSIONS = 150


def _random_user_id(rng: random.Random) -> int:
    """Return a skewed user ID: user 1 about a third of the time, and occasionally a nonexistent user."""
    return 1 if rng.random() < 1 / 3 else rng.choice([*_USER_IDS, 98, 99])


def _random_flag(rng: random.Random) -> bool | None:
    return rng.choice([True] * 6 + [False, None])


def _random_past_time(rng: random.Random) -> datetime | None:
    base_time = rng.choice(
        [
            DST_GAP_TIME,
            datetime(2024, 1, 23),
            *[NOW - timedelta(days=d) for d in (0, 1, 7, 29, 30)],
        ]
    )
    timestamp = base_time + timedelta(
        minutes=5 * rng.randint(-7, 7), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return None if rng.random() < 0.05 else timestamp


def _random_request_time(rng: random.Random) -> datetime:
    return NOW + timedelta(minutes=30 * rng.randrange(48))


def _generate_stored_tables(rng: random.Random) -> Tables:
    email_variants = {
        27: "U1@example.org",
        28: "u1@EXAMPLE.org",
        29: "É@example.org",
        30: "é@example.org",
    }
    users = [
        user(
            n,
            n == 1 or _random_flag(rng),
            nom=rng.choice(EDGE_CASE_TEXTS),
            prenom=EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
        )
        | {
            "date_creation": _random_past_time(rng),
            "date_modification": _random_past_time(rng),
        }
        | ({"email": email_variants[n]} if n in email_variants else {})
        for index, n in enumerate(_USER_IDS)
    ]
    roles_by_user = {
        n: rng.sample([1, 2, 3, 4, 5, 6, 7, 77], rng.randrange(6))
        for n in [*_USER_IDS, 99]
    } | {1: [1, 2]}
    permissions_by_role = {
        role: rng.sample([*range(1, 12), 88], rng.randrange(1, 6))
        for role in (2, 3, 4, 5, 8, 77)
    }
    sessions = []
    for n in range(_NUM_SESSIONS):
        created_at = rng.choice(
            [_random_past_time(rng), _random_past_time(rng), _random_request_time(rng)]
        )
        expires_at = rng.choice(
            [
                _random_request_time(rng),
                NOW + timedelta(days=2),
                _random_past_time(rng) or NOW,
                created_at or NOW,
            ]
        )
        sessions.append(
            session(
                n,
                _random_user_id(rng),
                date_creation=created_at,
                date_expiration=expires_at,
                actif=_random_flag(rng),
            )
        )
    return {
        schema.USERS: users,
        schema.ROLES: [
            {
                "id": n,
                "nom": name,
                "description": rng.choice(EDGE_CASE_TEXTS),
                "date_creation": _random_past_time(rng),
            }
            for n, name in enumerate(_ROLE_NAMES, 1)
        ],
        schema.PERMISSIONS: [
            {
                "id": n,
                "nom": f"p{n % 11}",
                "ressource": r,
                "action": a,
                "description": rng.choice(EDGE_CASE_TEXTS),
            }
            for n, (r, a) in enumerate(_RESOURCE_ACTION_PAIRS, 1)
        ],
        schema.USER_ROLES: [
            {**user_role, "date_assignation": _random_past_time(rng)}
            for user_role in links(roles_by_user)
        ],
        schema.ROLE_PERMISSIONS: grants(
            {1: [1, 2, 3, 3], 6: permissions_by_role[5] * 2, **permissions_by_role}
        ),
        schema.SESSIONS: [*sessions, session(_NUM_SESSIONS, 1, token="")],
        schema.LOGIN_LOG: [_generate_log_row(rng, n) for n in range(-3, 1200)],
    }


def _generate_later_tables(rng: random.Random, stored_tables: Tables) -> Tables:
    """Generate a later snapshot of the access tables with inserts, deletes and subtle updates."""

    def mutate_user(row: dict) -> dict:
        swapped_names = {"nom": row["prenom"], "prenom": row["nom"]}
        shifted_timestamp = {
            "date_creation": (row["date_creation"] or NOW) + timedelta(microseconds=1)
        }
        other_updates = [
            {"nom": rng.choice(EDGE_CASE_TEXTS)},
            {"email": row["email"] + " "},
            {"password_hash": hash_password("new")},
        ]
        return row | rng.choice(
            [
                {},
                {},
                {},
                swapped_names,
                shifted_timestamp,
                {"actif": _random_flag(rng)},
                *other_updates,
            ]
        )

    def sample_rows(table: Table) -> list[dict]:
        return [row for row in stored_tables[table] if rng.random() < 0.85]

    permission_updates = {
        2: {"id": 20},
        3: {"nom": "renamed"},
        7: {"ressource": "Posts"},
    }
    snapshot = {
        schema.USERS: [
            *map(mutate_user, sample_rows(schema.USERS)),
            user(99),
            user(2**62),
        ],
        schema.PERMISSIONS: [
            row | permission_updates.get(row["id"], {})
            for row in stored_tables[schema.PERMISSIONS]
            if row["id"] != 9
        ],
        schema.USER_ROLES: sample_rows(schema.USER_ROLES)
        + links({n: [8, 9] for n in (2, 3, 98, 2**62)}),
        schema.ROLE_PERMISSIONS: sample_rows(schema.ROLE_PERMISSIONS)
        + grants({1: [20], 9: [1, 7, 7, 20, 88]}),
    }
    return {LATER_TABLES[table]: rows for table, rows in snapshot.items()}


def _generate_log_row(rng: random.Random, number: int) -> dict:
    user_id = _random_user_id(rng)
    message = rng.choice([None, *[text for _, text in events.LOGGED_OUTCOMES.values()]])
    ip_addresses = [
        None,
        "10.0.0.1",
        f"10.1.0.{user_id // 2}",
        f"10.1.0.{(user_id + user_id % 3) // 2}",
        f"::{number % 97}",
    ]
    row = make_log_row(
        number,
        user_id,
        _random_past_time(rng),
        message,
        adresse_ip=rng.choice(ip_addresses),
    )
    row["user_agent"] = rng.choice(EDGE_CASE_TEXTS)
    if message == events.UNKNOWN_EMAIL:
        email = row["email_tentative"]
        typo_pos = rng.randrange(16)
        row["email_tentative"] = (
            email[:typo_pos]
            + rng.choice(["", " ", "X", "🙂", "é"])
            + email[typo_pos + rng.randrange(3) :]
        )
        row["adresse_ip"] = rng.choice(["10.0.0.1", "10.1.0.4", "10.1.0.9"])
        row["date_heure"] = rng.choice([row["date_heure"], DST_GAP_TIME])
    if rng.random() < 0.1:
        row["utilisateur_id"] = None
    if rng.random() < 0.05:
        row["succes"] = not row["succes"]
    return row


def _fuzz_json(rng: random.Random, fields: dict) -> str | None:
    """Serialize ``fields`` to JSON, occasionally dropping fields, injecting invalid values or corrupting the output."""
    fields = {name: value for name, value in fields.items() if rng.random() > 0.04}
    if fields and rng.random() < 0.15:
        invalid_values = [
            None,
            7,
            7.0,
            2**63,
            True,
            "true",
            "",
            [],
            {"email": "x"},
            "y" * 256,
            "2023-02-29T10:00:00",
        ]
        invalid_values += [
            "2024-01-30 10:00:00",
            "2024-01-30T24:00:00",
            "2024-01-30T10:00:00Z",
            "2024-01-30T10:00:00.1234567",
        ]
        fields[rng.choice(list(fields))] = rng.choice(invalid_values)
    if rng.random() < 0.1:
        fields |= {"EMAIL": 1, "client": {"email": "app@example.org"}} | (
            {} if "token" in fields else {"token": 5}
        )
    text = json.dumps(
        fields, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
    )
    mutations = [
        None,
        "",
        " ",
        "null",
        "12",
        text[:-1],
        f"{text}}}",
        f"{text}]",
        f"{text},{text}",
        f"[{text}]",
    ]
    mutations += [text.replace('"', "'"), json.dumps(text), f"\n {text}\t"]
    return rng.choice(mutations) if rng.random() < 0.12 else text


def _generate_api_requests(rng: random.Random) -> list[dict]:
    pagination_values = [
        None,
        "",
        "0",
        "-0",
        "-1",
        "1",
        "2",
        "3x",
        " \t+2",
        "2.9",
        "007",
        "x1",
        "٣",
        "2147483647",
        "9" * 30,
    ]
    weights = {name: 3 for name in OPERATION_INPUTS} | {
        "login": 8,
        "update_user": 8,
        "delete_user": 1,
        "logout": 1,
    }
    weights |= {None: 0.5, "Profile": 0.5}
    requests = []
    for operation in rng.choices(list(weights), list(weights.values()), k=1000):
        user_id = rng.choice([_random_user_id(rng), rng.randrange(25, 45)])
        token = f"t{rng.choice([0, rng.randrange(_NUM_SESSIONS), rng.randrange(_NUM_SESSIONS)])}"
        email = f"u{user_id}@example.org"
        body = {
            "email": rng.choice(
                [email] * 12
                + [email.upper(), f"{email}\n", f"{email} ", "a" * 250 + email, "bad"]
            ),
            "password": rng.choice([f"pw{user_id}"] * 3 + ['clé "€"']),
            "nom": rng.choice([*EDGE_CASE_NAMES, *["Same"] * 40]),
            "prenom": rng.choice([*EDGE_CASE_NAMES, *[None] * 40]),
            "actif": _random_flag(rng),
        }
        requests.append(
            {
                "ts": _random_request_time(rng),
                "operation": operation,
                "token": rng.choice(
                    [token] * 20
                    + [None, "", f"Bearer {token}", f"{token} ", token.upper()]
                ),
                "target_id": rng.choice([None, 99, *_USER_IDS]),
                "query_page": rng.choice(pagination_values),
                "query_limit": rng.choice(pagination_values),
                "body": _fuzz_json(rng, body),
            }
        )
    return requests


def _generate_permission_checks(rng: random.Random) -> list[dict]:
    pairs = [
        *_RESOURCE_ACTION_PAIRS,
        (None, "read"),
        ("users", None),
        ("users ", "read"),
        ("users", "*"),
    ]
    return [
        {
            "ts": rng.choice([_random_request_time(rng), DST_GAP_TIME]),
            "ressource": resource,
            "action": action,
        }
        | {"utilisateur_id": rng.choice([None, *[_random_user_id(rng)] * 9])}
        for resource, action in rng.choices(pairs, k=400)
    ]


def _generate_role_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "ts": _random_request_time(rng),
            "utilisateur_id": rng.choice([None, *[_random_user_id(rng)] * 9]),
            "role_nom": name,
        }
        for name in rng.choices([*_ROLE_NAMES, None, "", "user ", "USER"], k=150)
    ]


def _generate_catalog_changes(rng: random.Random) -> list[dict]:
    edge_cases = [None, "", "n" * 101, "n" * 100, "n" * 100 + "  "]
    kinds = (
        ["add_role"] * 20
        + ["add_permission"] * 70
        + ["grant"] * 120
        + ["delete_role", "delete_permission"] * 4
    )
    return [
        {
            "kind": kind,
            "role_nom": rng.choice([*_ROLE_NAMES, "new1", "new2", *edge_cases]),
            "permission_nom": rng.choice([*[f"p{n}" for n in range(18)], *edge_cases]),
            "ressource": rng.choice(
                ["users", "vans", "vans", "desks", "desks", *edge_cases[2:]]
            ),
            "action": rng.choice(["read", "read", "write", "write", None]),
        }
        for kind in kinds
    ]


def _generate_dump_lines(rng: random.Random, stored_tables: Tables) -> list[dict]:
    lines = []
    for table, rows in stored_tables.items():
        for row in rng.choices(rows, k=min(2 * len(rows), 90)):
            if table is schema.USERS:
                email = rng.choice(
                    [row["email"]] * 3 + [f"other{row['id']}@example.org", "no-at-sign"]
                )
                row = {
                    **row,
                    "email": email,
                    "nom": rng.choice(EDGE_CASE_NAMES),
                    "date_modification": _random_past_time(rng),
                }
            if table is schema.LOGIN_LOG and rng.random() < 0.1:
                row = {
                    **row,
                    "adresse_ip": "10.0.0.1" + " " * 50,
                    "email_tentative": "u1@example.org" + " " * 250,
                }
            table_name = rng.choice(
                [table.name] * 30 + [None, table.name.upper(), "api_requests"]
            )
            lines.append({"table_name": table_name, "line": _fuzz_json(rng, row)})
    rng.shuffle(lines)
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, -2)]
