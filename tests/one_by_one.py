"""Sequential pure-Python reference implementation of the service, used to validate the batch jobs."""

import hashlib
import json
import re
from copy import deepcopy
from datetime import timedelta

from tests.made_up import hash_password
from tests.support import read_records

REQUIRED_ACTIONS = {
    "list_users": "read",
    "get_user": "read",
    "update_user": "write",
    "delete_user": "delete",
}
FIELD_TYPES = {"email": str, "password": str, "nom": str, "prenom": str, "actif": bool}
# The message that the service logs for each outcome of a login or logout.
MESSAGES = {
    "ok": "Connexion réussie",
    "logged_out": "Déconnexion",
    "bad_password": "Mot de passe incorrect",
    "inactive": "Compte désactivé",
    "unknown_email": "Email inexistant",
}
TIMESTAMP_COLUMNS = [
    "date_modification",
    "date_assignation",
    "date_expiration",
    "date_heure",
]


def request_outcomes(data_dir) -> dict[int, str]:
    """Process the API requests in order and return their outcomes by request ID."""
    return _ReferenceService(data_dir).serve_all(read_records(data_dir, "api_requests"))


def compute_changed_rows(data_dir) -> set[tuple]:
    """Return the rows inserted, updated or deleted by processing the API requests in order."""
    service = _ReferenceService(data_dir)
    initial_tables = deepcopy(service.tables)
    changes = set()
    service.serve_all(read_records(data_dir, "api_requests"))
    for (name, final_rows), timestamp_col in zip(
        service.tables.items(), TIMESTAMP_COLUMNS
    ):
        changes |= {
            (name, "deleted", key[1:], *[None] * 7)
            for key in initial_tables[name].keys() - final_rows.keys()
        }
        for key, row in final_rows.items():
            if row != initial_tables[name].get(key):
                user = (
                    row
                    if name == "utilisateurs"
                    else service.users.get(row["utilisateur_id"], {})
                )
                values = map(
                    row.get,
                    [
                        "nom",
                        "prenom",
                        "actif",
                        "email_tentative",
                        "message",
                        timestamp_col,
                    ],
                )
                change_type = "inserted" if key[0] == "new" else "updated"
                changes.add((name, change_type, key[1:], user.get("email"), *values))
    return changes


def compute_catalog_outcomes(data_dir) -> dict[int, str]:
    """Apply catalog additions, then grants, in change ID order and return their outcomes by change ID."""
    role_names_by_id = {
        row["id"]: row["nom"] for row in read_records(data_dir, "app_roles")
    }
    permissions_by_id = {
        row["id"]: row for row in read_records(data_dir, "permissions")
    }
    role_names = set(role_names_by_id.values())
    permission_names = {row["nom"] for row in permissions_by_id.values()}
    resource_actions = {
        (row["ressource"], row["action"]) for row in permissions_by_id.values()
    }
    grants = {
        (
            role_names_by_id.get(row["role_id"]),
            permissions_by_id.get(row["permission_id"], {}).get("nom"),
        )
        for row in read_records(data_dir, "role_permissions")
    }

    def insert_if_unique(*entries: tuple[set, object]) -> str:
        if any(key in existing_keys for existing_keys, key in entries):
            return "duplicate"
        for existing_keys, key in entries:
            existing_keys.add(key)
        return "loaded"

    def apply_change(row: dict) -> str:
        role = row["role_nom"]
        permission = row["permission_nom"]
        if row["kind"] == "grant":
            if role not in role_names:
                return "unknown_role"
            return (
                insert_if_unique((grants, (role, permission)))
                if permission in permission_names
                else "unknown_permission"
            )
        required_values = (
            [role]
            if row["kind"] == "add_role"
            else [permission, row["ressource"], row["action"]]
        )
        if any(value is None or _is_too_long(value) for value in required_values):
            return "invalid"
        name, *pair = [value[:100] for value in required_values]
        return (
            insert_if_unique((permission_names, name), (resource_actions, tuple(pair)))
            if pair
            else insert_if_unique((role_names, name))
        )

    changes = {
        row["change_id"]: row
        for row in read_records(data_dir, "catalog_changes")
        if "delete" not in row["kind"]
    }
    sorted_changes = sorted(
        changes.values(), key=lambda row: (row["kind"] == "grant", row["change_id"])
    )
    return {row["change_id"]: apply_change(row) for row in sorted_changes}


def _is_too_long(name: str | None) -> bool:
    return len((name or "").rstrip(" ")) > 100


def _fields(body: str | None) -> dict | None:
    try:
        parsed = json.loads(body or "{}")
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: parsed[name] if isinstance(parsed.get(name), field_type) else None
        for name, field_type in FIELD_TYPES.items()
    }


def _get_updated_fields(request: dict, fields: dict) -> dict:
    truncated_names = {
        name: fields[name] and fields[name][:100] for name in ("nom", "prenom")
    }
    return truncated_names | {
        "actif": fields["actif"],
        "date_modification": request["ts"],
    }


def _is_invalid_pagination(text: str | None) -> bool:
    int_match = re.match(r"\s*([+-]?\d+)", text or "", re.ASCII)
    return bool(int_match) and not 0 <= int(int_match[1]) < 2**31


class _ReferenceService:
    def __init__(self, data_dir):
        self.users = {row["id"]: row for row in read_records(data_dir, "utilisateurs")}
        self.by_email = {row["email"]: row for row in self.users.values()}
        self.sessions = {
            row["token"]: row for row in read_records(data_dir, "sessions")
        }
        self.links = read_records(data_dir, "utilisateur_roles")
        self.log = read_records(data_dir, "logs_connexion")
        self.has_default_role = any(
            row["nom"] == "user" for row in read_records(data_dir, "app_roles")
        )
        actions = {
            row["id"]: row["action"]
            for row in read_records(data_dir, "permissions")
            if row["ressource"] == "users"
        }
        grants = [
            row
            for row in read_records(data_dir, "role_permissions")
            if row["permission_id"] in actions
        ]
        self.rights = {
            (user_role["utilisateur_id"], actions[grant["permission_id"]])
            for user_role in self.links
            for grant in grants
            if grant["role_id"] == user_role["role_id"]
        }

    @property
    def tables(self) -> dict[str, dict[tuple, dict]]:
        """Each table's rows, indexed by primary key. Newly inserted rows use ``("new", request_id)`` as their ID."""

        def get_row_key(row: dict) -> tuple:
            if "id" not in row:
                return "stored", row["utilisateur_id"], row["role_id"]
            return row["id"] if isinstance(row["id"], tuple) else ("stored", row["id"])

        table_names = [
            "utilisateurs",
            "utilisateur_roles",
            "sessions",
            "logs_connexion",
        ]
        table_rows = [self.users.values(), self.links, self.sessions.values(), self.log]
        return {
            name: {get_row_key(row): row for row in rows}
            for name, rows in zip(table_names, table_rows)
        }

    def serve_all(self, requests: list[dict]) -> dict[int, str]:
        unique_requests = {(row["ts"], row["request_id"]): row for row in requests}
        return {
            row["request_id"]: self.serve(row)
            for _, row in sorted(unique_requests.items())
        }

    def serve(self, request: dict) -> str:
        operation = request["operation"]
        fields = _fields(
            request["body"]
            if operation in ("register", "login", "update_user")
            else None
        )
        if fields is None:
            return "malformed_body"
        if operation in ("register", "login"):
            if not fields["email"] or not fields["password"]:
                return "missing_fields"
            return (
                self.register(request, fields)
                if operation == "register"
                else self.login(request, fields)
            )
        if not request["token"]:
            return "missing_token"
        session = self.sessions.get(request["token"], {})
        caller = self.users.get(session.get("utilisateur_id"), {})
        if not (
            caller.get("actif")
            and session["actif"]
            and session["date_expiration"] > request["ts"]
        ):
            return "invalid_token"
        if operation == "logout":
            session["actif"] = False
            return self.logged(request, "logged_out", caller["id"], caller["email"])
        if operation in ("profile", "logs", "user_permissions"):
            return "ok"
        if (caller["id"], REQUIRED_ACTIONS.get(operation)) not in self.rights:
            return "forbidden"
        return self.administer(request, fields, caller)

    def register(self, request: dict, fields: dict) -> str:
        email = fields["email"]
        if email in self.by_email:
            return "duplicate_email"
        is_valid_email = len(email) <= 255 and re.fullmatch(
            r"[\w.%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", email, re.ASCII
        )
        if (
            not is_valid_email
            or _is_too_long(fields["nom"])
            or _is_too_long(fields["prenom"])
        ):
            return "invalid"
        new_id = ("new", request["request_id"])
        user = {
            "id": new_id,
            "email": email,
            "password_hash": hash_password(fields["password"]),
        }
        self.users[new_id] = self.by_email[email] = user | _get_updated_fields(
            request, fields | {"actif": True}
        )
        if self.has_default_role:
            self.links.append(
                {
                    "id": new_id,
                    "utilisateur_id": new_id,
                    "date_assignation": request["ts"],
                }
            )
        return "created"

    def login(self, request: dict, fields: dict) -> str:
        if len(fields["email"]) > 255:
            return "invalid"
        user = self.by_email.get(fields["email"])
        if not user:
            return self.logged(request, "unknown_email", None, fields["email"])
        if not user["actif"]:
            return self.logged(request, "inactive", user["id"], user["email"])
        salt, _, digest = user["password_hash"].partition("$")
        if hashlib.sha256((salt + fields["password"]).encode()).hexdigest() != digest:
            return self.logged(request, "bad_password", user["id"], user["email"])
        new_id = ("new", request["request_id"])
        expires_at = request["ts"] + timedelta(hours=24)
        self.sessions[new_id] = {
            "id": new_id,
            "utilisateur_id": user["id"],
            "actif": True,
            "date_expiration": expires_at,
        }
        return self.logged(request, "ok", user["id"], user["email"])

    def logged(self, request: dict, outcome: str, user_id, email: str) -> str:
        row = {
            "id": ("new", request["request_id"]),
            "utilisateur_id": user_id,
            "email_tentative": email,
        }
        self.log.append(
            row | {"message": MESSAGES[outcome], "date_heure": request["ts"]}
        )
        return outcome

    def delete(self, user: dict) -> None:
        del self.users[user["id"]], self.by_email[user["email"]]
        self.links = [row for row in self.links if row["utilisateur_id"] != user["id"]]
        self.sessions = {
            token: row
            for token, row in self.sessions.items()
            if row["utilisateur_id"] != user["id"]
        }
        self.log = [
            (
                row | {"utilisateur_id": None}
                if row["utilisateur_id"] == user["id"]
                else row
            )
            for row in self.log
        ]

    def administer(self, request: dict, fields: dict, caller: dict) -> str:
        operation = request["operation"]
        target = self.users.get(request["target_id"])
        if operation == "list_users":
            return (
                "invalid"
                if _is_invalid_pagination(request["query_page"])
                or _is_invalid_pagination(request["query_limit"])
                else "ok"
            )
        if target is None:
            return "not_found"
        if operation == "get_user":
            return "ok"
        if operation == "delete_user":
            if target is caller:
                return "self_delete"
            self.delete(target)
            return "deleted"
        if _is_too_long(fields["nom"]) or _is_too_long(fields["prenom"]):
            return "invalid"
        target.update(_get_updated_fields(request, fields))
        return "updated"
