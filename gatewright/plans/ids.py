"""Surrogate id generation without a global counter."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_STRIPES = 4096


def assign_surrogate_ids(
    rows: DataFrame, last_id: Column, key: str, condition: Column | None = None
) -> DataFrame:
    """Assign a unique ``id`` greater than ``last_id`` to each row matching ``condition``, and null to the rest.

    Rows are hashed into stripes by ``key``, which must be unique. Each stripe allocates ids in steps of
    ``NUM_STRIPES``. Stripes fill evenly, so the ids are nearly dense for any key distribution. The ids are
    deterministic across task retries.
    """
    needs_id = F.lit(True) if condition is None else condition
    stripe = F.pmod(F.xxhash64(key), F.lit(NUM_STRIPES))
    preceding_rows = (
        Window.partitionBy(stripe)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.when(
        needs_id, F.count_if(needs_id).over(preceding_rows) * NUM_STRIPES + stripe + 1
    )
    return rows.withColumn("id", offset).withColumn("id", last_id + F.col("id"))
