"""Schemas for the user-management database tables and their input feeds.

Types, keys, length limits, defaults and delete rules are declared here once. Readers, integrity checks,
inserts and cascades are all derived from these declarations. Columns keep the French names used in the
service's database, so that an export loads unchanged.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_EMAIL_LENGTH = 255
MAX_NAME_LENGTH = 100
UNDATED_PARTITION = "undated"


class Default(Enum):
    """The default value for a column omitted from an insert."""

    NULL = "null"
    TRUE = "true"
    NOW = "now"


class OnDelete(Enum):
    """The referential action applied to a child row when its parent is deleted."""

    REMOVE = "removed"
    DETACH = "detached"


@dataclass(frozen=True)
class Field:
    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: Default = Default.NULL


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``id`` column of ``parent``."""

    column: str
    parent: "Table"
    on_delete: OnDelete = OnDelete.REMOVE


@dataclass(frozen=True)
class DayPartitioning:
    """Partitions a table by calendar day, with a separate partition for null dates."""

    column: str
    label = "day"

    def part(self) -> Column:
        return F.coalesce(
            F.col(self.column).cast(DATE).cast(STRING), F.lit(UNDATED_PARTITION)
        )


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions a table into a fixed number of directories by the hash of a key."""

    column: str
    buckets: int
    label = "bucket"

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast(STRING)


Partitioning = DayPartitioning | HashPartitioning


@dataclass(frozen=True)
class Table:
    """A table's columns and constraints. The first entry in ``unique_keys`` is the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    layout: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def primary_key(self) -> list[str]:
        return list(self.unique_keys[0])

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


USERS = Table(
    "utilisateurs",
    (
        Field("id", BIGINT, required=True),
        Field("email", STRING, required=True, max_length=MAX_EMAIL_LENGTH),
        Field("password_hash", STRING, required=True, max_length=255),
        Field("nom", STRING, max_length=MAX_NAME_LENGTH),
        Field("prenom", STRING, max_length=MAX_NAME_LENGTH),
        Field("actif", BOOLEAN, default=Default.TRUE),
        Field("date_creation", TIMESTAMP, default=Default.NOW),
        Field("date_modification", TIMESTAMP, default=Default.NOW),
    ),
    unique_keys=(("id",), ("email",)),
)

ROLES = Table(
    "app_roles",
    (
        Field("id", BIGINT, required=True),
        Field("nom", STRING, required=True, max_length=MAX_NAME_LENGTH),
        Field("description", STRING),
        Field("date_creation", TIMESTAMP, default=Default.NOW),
    ),
    unique_keys=(("id",), ("nom",)),
)

PERMISSIONS = Table(
    "permissions",
    (
        Field("id", BIGINT, required=True),
        Field("nom", STRING, required=True, max_length=MAX_NAME_LENGTH),
        Field("ressource", STRING, required=True, max_length=MAX_NAME_LENGTH),
        Field("action", STRING, required=True, max_length=MAX_NAME_LENGTH),
        Field("description", STRING),
    ),
    unique_keys=(("id",), ("nom",), ("ressource", "action")),
)

USER_ROLES = Table(
    "utilisateur_roles",
    (
        Field("utilisateur_id", BIGINT, required=True),
        Field("role_id", BIGINT, required=True),
        Field("date_assignation", TIMESTAMP, default=Default.NOW),
    ),
    unique_keys=(("utilisateur_id", "role_id"),),
    foreign_keys=(ForeignKey("utilisateur_id", USERS), ForeignKey("role_id", ROLES)),
)

ROLE_PERMISSIONS = Table(
    "role_permissions",
    (
        Field("role_id", BIGINT, required=True),
        Field("permission_id", BIGINT, required=True),
    ),
    unique_keys=(("role_id", "permission_id"),),
    foreign_keys=(
        ForeignKey("role_id", ROLES),
        ForeignKey("permission_id", PERMISSIONS),
    ),
)

SESSIONS = Table(
    "sessions",
    (
        Field("id", BIGINT, required=True),
        Field("utilisateur_id", BIGINT, required=True),
        Field("token", STRING, required=True, max_length=255),
        Field("date_creation", TIMESTAMP, default=Default.NOW),
        Field("date_expiration", TIMESTAMP, required=True),
        Field("actif", BOOLEAN, default=Default.TRUE),
    ),
    unique_keys=(("id",), ("token",)),
    foreign_keys=(ForeignKey("utilisateur_id", USERS),),
    layout=DayPartitioning("date_expiration"),
)

LOGIN_LOG = Table(
    "logs_connexion",
    (
        Field("id", BIGINT, required=True),
        Field("utilisateur_id", BIGINT),
        Field("email_tentative", STRING, required=True, max_length=MAX_EMAIL_LENGTH),
        Field("date_heure", TIMESTAMP, default=Default.NOW),
        Field("adresse_ip", STRING, max_length=45),
        Field("user_agent", STRING),
        Field("succes", BOOLEAN, required=True),
        Field("message", STRING),
    ),
    unique_keys=(("id",),),
    foreign_keys=(ForeignKey("utilisateur_id", USERS, OnDelete.DETACH),),
    layout=DayPartitioning("date_heure"),
)

STORED_TABLES = (
    USERS,
    ROLES,
    PERMISSIONS,
    USER_ROLES,
    ROLE_PERMISSIONS,
    SESSIONS,
    LOGIN_LOG,
)


def get_referencing_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return a ``(table, foreign key)`` pair for each reference from a stored table to ``parent``."""
    return [
        (child, key)
        for child in STORED_TABLES
        for key in child.foreign_keys
        if key.parent.name == parent.name
    ]


# Auxiliary table that records each request's outcome. A request listed here is never reapplied.
# Sign-ups, logins and logouts record the user created, matched or logged out. Logouts also record the session.
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    (
        Field("request_id", BIGINT, required=True),
        Field("ts", TIMESTAMP, required=True),
        Field("operation", STRING),
        Field("status", INT, required=True),
        Field("outcome", STRING, required=True),
        Field("utilisateur_id", BIGINT),
        Field("session_id", BIGINT),
    ),
    unique_keys=(("request_id",),),
    layout=DayPartitioning("ts"),
)

# Auxiliary table that maps each request to its log row. A request may be logged before it is applied.
LOGGED_REQUESTS = Table(
    "logged_requests",
    (
        Field("request_id", BIGINT, required=True),
        Field("ts", TIMESTAMP, required=True),
        Field("log_id", BIGINT),
    ),
    unique_keys=(("request_id",),),
    layout=DayPartitioning("ts"),
)

# The next four feeds have at-least-once delivery: an id may be redelivered, always with an identical row.
API_REQUESTS = Table(
    "api_requests",
    (
        Field("request_id", BIGINT, required=True),
        Field("ts", TIMESTAMP, required=True),
        Field("operation", STRING),
        Field("token", STRING),
        Field("target_id", BIGINT),
        Field("query_page", STRING),
        Field("query_limit", STRING),
        Field("body", STRING),
    ),
)

PERMISSION_CHECKS = Table(
    "permission_checks",
    (
        Field("check_id", BIGINT, required=True),
        Field("ts", TIMESTAMP, required=True),
        Field("utilisateur_id", BIGINT),
        Field("ressource", STRING),
        Field("action", STRING),
    ),
)

ROLE_REQUESTS = Table(
    "role_requests",
    (
        Field("assignment_id", BIGINT, required=True),
        Field("ts", TIMESTAMP, required=True),
        Field("utilisateur_id", BIGINT),
        Field("role_nom", STRING),
    ),
)

CATALOG_CHANGES = Table(
    "catalog_changes",
    (
        Field("change_id", BIGINT, required=True),
        Field("kind", STRING, required=True),
        Field("role_nom", STRING),
        Field("permission_nom", STRING),
        Field("ressource", STRING),
        Field("action", STRING),
        Field("description", STRING),
    ),
)

# An unvalidated export from another installation: one JSON object per line, for any of the stored tables.
DUMP_LINES = Table(
    "dump_lines",
    (
        Field("line_id", BIGINT, required=True),
        Field("table_name", STRING),
        Field("line", STRING),
    ),
)

FEEDS = (API_REQUESTS, PERMISSION_CHECKS, ROLE_REQUESTS, CATALOG_CHANGES, DUMP_LINES)
