"""Expressions for building JSON documents in the format that the service's clients expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def to_json_document(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a compact JSON object, keeping nulls and truncating timestamps to milliseconds."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def empty_array_if_null(column: str) -> Column:
    """Replace a null array with ``[]``."""
    return F.coalesce(column, F.array()).alias(column)


def collect_sorted_list(item: Column, by: list[str]) -> Column:
    """Collect ``item`` into an array in ascending order of ``by``. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*by, item.alias("item"))))["item"]
