"""Change detection between two versions of a table without shuffling their rows.

Rows are grouped into buckets of a few consecutive ids. A bucket's fingerprint is the sum of its row hashes, which is
order-independent and aggregated map-side. Only buckets with different fingerprints need to be joined. They are stored
in a bounded-size bitmap that filters both scans. The probability of missing a changed bucket is 2^-64.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize

# A bucket covers 2^ID_BITS consecutive ids. Bucket ids wrap around at 2^BUCKET_BITS, which caps the bitmap at about
# half a million rows of 64 buckets each.
ID_BITS = 4
BUCKET_BITS = 25


def build_diff_bitmap(
    version_pairs: Iterable[tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Build a bitmap of the buckets that differ in any of the ``version_pairs``.

    The first column of each DataFrame must be the id. A change in a row's duplicate count is also a difference.
    """

    def compute_signed_hashes(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            _bucket_id(rows.columns[0]).alias("bucket"),
            (sign * row_hash(rows.columns)).alias("hash"),
        )

    bucket = F.col("bucket")
    return materialize(
        union_all(
            compute_signed_hashes(rows, sign)
            for pair in version_pairs
            for rows, sign in zip(pair, (-1, 1))
        )
        .groupBy("bucket")
        .agg(F.sum("hash").alias("difference"))
        .filter(F.col("difference") != 0)
        .groupBy(_word(bucket).alias("_word"))
        .agg(F.bit_or(_bit_mask(bucket)).alias("_bits"))
    )


def filter_by_buckets(rows: DataFrame, id_column: str, bitmap: DataFrame) -> DataFrame:
    """Filter ``rows`` to the buckets set in a bitmap from ``build_diff_bitmap``, without a shuffle."""
    bucket = _bucket_id(id_column)
    is_bit_set = (_word(bucket) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(_bit_mask(bucket)) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def row_hash(columns: list[str], seed: str = "") -> Column:
    """Return a 64-bit row hash, cast to decimal so it can be summed without overflow."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(
        F.lit(seed), *columns, *[F.col(column).isNull() for column in columns]
    ).cast("decimal(20, 0)")


def _bucket_id(id_column: str) -> Column:
    return F.shiftright(F.coalesce(id_column, F.lit(0)), ID_BITS).bitwiseAND(
        2**BUCKET_BITS - 1
    )


def _word(bucket: Column) -> Column:
    return F.shiftright(bucket, 6)


def _bit_mask(bucket: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bucket.bitwiseAND(63).cast("int")
    )
