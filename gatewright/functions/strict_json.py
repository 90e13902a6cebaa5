"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive for validation: it ignores trailing text and coerces numbers to strings.
A variant preserves each value's JSON type and distinguishes missing fields from null ones. Objects with
duplicate keys are ambiguous and are treated as malformed.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gatewright.plans.staging import with_columns_evaluated_once
from gatewright.schema import BIGINT, BOOLEAN, STRING, TIMESTAMP

_END_SENTINEL = uuid.uuid4().hex
_JSON_TYPES = {BIGINT: "BIGINT", BOOLEAN: "BOOLEAN", STRING: "STRING"}
_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def parse_json_objects(rows: DataFrame, column: str) -> DataFrame:
    """Parse a string column in place. Values that are not exactly one JSON object become null.

    The parser stops after the first complete value. To detect trailing text, the input is wrapped in an array
    with an unguessable sentinel as the second element. Any trailing text displaces the sentinel or fails to parse.
    """
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), column, F.lit(f',"{_END_SENTINEL}"]'))
    )
    rows = with_columns_evaluated_once(
        rows, **{column: F.when(F.col(column).rlike(r"\A\s*\{"), parsed_array)}
    )
    is_fully_parsed = F.try_variant_get(column, "$[1]", "string") == _END_SENTINEL
    return with_columns_evaluated_once(
        rows, **{column: F.when(is_fully_parsed, F.col(column))}
    )


def json_field(parsed: Column | str, name: str) -> Column:
    """Extract a top-level field from a column parsed by ``parse_json_objects``. Only missing fields yield SQL null."""
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def is_json_non_null(value: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def typed_value(value: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is missing, null or of a different JSON type."""
    if data_type == TIMESTAMP:
        return F.regexp_extract(value.cast("string"), _TIME_PATTERN, 0).try_cast(
            "timestamp_ntz"
        )
    return F.when(
        F.schema_of_variant(value) == _JSON_TYPES[data_type],
        value.cast(data_type.simpleString()),
    )
