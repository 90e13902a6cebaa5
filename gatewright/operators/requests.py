"""Parse and validate raw API requests."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.functions.outcomes import first_match, has_outcome, null_unless
from gatewright.functions.strict_json import json_field, parse_json_objects, typed_value
from gatewright.functions.text import is_blank
from gatewright.plans.joins import lookup, narrowed_to
from gatewright.plans.staging import with_columns_evaluated_once
from gatewright.schema import BOOLEAN, STRING

# Input columns used by each of the service's ten operations.
OPERATION_INPUTS = {
    "register": ("body",),
    "login": ("body",),
    "logout": ("token",),
    "profile": ("token",),
    "logs": ("token",),
    "list_users": ("token", "query_page", "query_limit"),
    "get_user": ("token", "target_id"),
    "update_user": ("token", "target_id", "body"),
    "delete_user": ("token", "target_id"),
    "user_permissions": ("token", "target_id"),
}
PUBLIC_OPERATIONS = [
    name for name, inputs in OPERATION_INPUTS.items() if "token" not in inputs
]
BODY_OPERATIONS = [
    name for name, inputs in OPERATION_INPUTS.items() if "body" in inputs
]
BODY_FIELDS = {
    "email": STRING,
    "password": STRING,
    "nom": STRING,
    "prenom": STRING,
    "actif": BOOLEAN,
}

# Requests are applied in event-time order, not arrival order.
REQUEST_ORDER = ["ts", "request_id"]
OUTCOME_COLUMNS = ["request_id", "ts", "operation", "status", "outcome"]


def request_order() -> Column:
    """Return the ``REQUEST_ORDER`` columns as a single comparable struct."""
    return F.struct(*REQUEST_ORDER)


def is_operation(*operations: str) -> Column:
    """Return whether the request's operation is in ``operations``, or false if it is null."""
    return F.col("operation").isNotNull() & F.col("operation").isin(*operations)


def route() -> Column:
    """Return the request's operation, or ``other`` if it is not recognized."""
    return F.when(is_operation(*OPERATION_INPUTS), F.col("operation")).otherwise(
        "other"
    )


def needs_session() -> Column:
    """Return true for every operation except register and login, including unknown operations."""
    return ~is_operation(*PUBLIC_OPERATIONS)


def get_distinct_requests(requests: DataFrame, operation: str) -> DataFrame:
    """Return the deduplicated requests for ``operation``, with only the input columns it uses."""
    columns = ["request_id", "ts", "operation", *OPERATION_INPUTS[operation]]
    return requests.filter(F.col("operation") == operation).select(columns).distinct()


def get_protected_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that require a session, with unused bodies set to null."""
    body = F.when(is_operation(*BODY_OPERATIONS), F.col("body"))
    return requests.filter(needs_session()).withColumn("body", body).distinct()


def parse_bodies(
    requests: DataFrame, field_names: Iterable[str] = tuple(BODY_FIELDS)
) -> DataFrame:
    """Replace ``body`` with its parsed fields and a ``verdict``. ``field_names`` must include email and password.

    The verdict is ``malformed_body`` if the body is not exactly one JSON object, ``missing_fields`` if a
    registration or login lacks an email or password, and ``ok`` otherwise. A field with the wrong JSON type is
    null. All fields are null if the body is empty or the operation takes no body.
    """
    has_body = is_operation(*BODY_OPERATIONS) & ~is_blank("body")
    bodies = requests.withColumns(
        {"has_body": has_body, "body": F.when(has_body, F.col("body"))}
    )
    fields = {
        name: typed_value(json_field("body", name), BODY_FIELDS[name])
        for name in field_names
    }
    verdict = first_match(
        (F.col("has_body") & F.col("body").isNull(), "malformed_body"),
        (is_operation(*PUBLIC_OPERATIONS) & lacks_credentials(), "missing_fields"),
        otherwise="ok",
    )
    parsed_requests = with_columns_evaluated_once(
        parse_json_objects(bodies, "body"), **fields
    )
    return parsed_requests.withColumn("verdict", verdict).drop("body", "has_body")


def lacks_credentials() -> Column:
    return is_blank("email") | is_blank("password")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their bodies, replacing the password with a ``has_password`` flag."""
    return (
        parse_bodies(requests.distinct())
        .withColumn("has_password", ~is_blank("password"))
        .drop("password")
    )


def outcomes_to_record(decided: DataFrame) -> DataFrame:
    """Select the columns stored in ``REQUEST_OUTCOMES``, which include IDs but no token, email or name."""
    decided = decided.withColumnRenamed("id", "utilisateur_id")
    has_ids = is_operation(*PUBLIC_OPERATIONS) | has_outcome("logged_out")
    id_columns = [
        name for name in ("utilisateur_id", "session_id") if name in decided.columns
    ]
    return decided.select(*OUTCOME_COLUMNS, *null_unless(has_ids, *id_columns))


def with_earlier_claim(
    requests: DataFrame,
    key: str,
    claim_condition: Column,
    lookup_table: DataFrame | None = None,
) -> DataFrame:
    """Add ``claimed``, which is true if an earlier request with the same ``key`` satisfies ``claim_condition``.

    This gives a batch the first-writer-wins semantics of sequential processing, as needed to reserve an email,
    end a session or delete a user. The first claim is found by aggregation, which avoids a per-key sort.
    ``lookup_table`` must have one row per key; its columns are added in the same join.
    """
    first_claims = (
        requests.filter(claim_condition)
        .groupBy(key)
        .agg(F.min(request_order()).alias("first_claim"))
    )
    if lookup_table is not None:
        first_claims = first_claims.join(
            narrowed_to(lookup_table, requests, [key]), key, "full"
        )
    claimed = F.coalesce(F.col("first_claim") < request_order(), F.lit(False))
    return (
        lookup(requests, first_claims, key, "request_id")
        .withColumn("claimed", claimed)
        .drop("first_claim")
    )
