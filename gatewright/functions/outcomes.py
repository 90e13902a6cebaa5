"""Request outcomes: stable labels and their HTTP status codes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_STATUS = {
    "ok": 200,
    "logged_out": 200,
    "updated": 200,
    "deleted": 200,
    "created": 201,
    "malformed_body": 400,
    "missing_fields": 400,
    "self_delete": 400,
    "missing_token": 401,
    "invalid_token": 401,
    "unknown_email": 401,
    "bad_password": 401,
    "forbidden": 403,
    "inactive": 403,
    "not_found": 404,
    "duplicate_email": 409,
    "invalid": 500,
}


def first_match(
    *rules: tuple[Column, Column | str | None], otherwise: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching ``(condition, result)`` rule."""
    case_expr = F.when(*rules[0])
    for condition, result in rules[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def map_values(column: str, mapping: Mapping[str, object]) -> Column:
    """Look up each label in ``mapping``. Unmapped labels become null."""
    return first_match(
        *[(F.col(column) == label, F.lit(value)) for label, value in mapping.items()]
    )


def has_outcome(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def with_outcome(requests: DataFrame, outcome: Column) -> DataFrame:
    """Add the ``outcome`` column and its corresponding HTTP ``status``."""
    return requests.withColumn("outcome", outcome).withColumn(
        "status", map_values("outcome", HTTP_STATUS)
    )


def null_unless(condition: Column, *columns: str) -> list[Column]:
    """Return the given columns, set to null where ``condition`` is not true."""
    return [F.when(condition, F.col(column)).alias(column) for column in columns]
