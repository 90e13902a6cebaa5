"""DataFrame helpers shared by the operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.plans.staging import materialize
from gatewright.sources.files import new_scratch_path, scratch_scope

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of 64-bit words (one per row) in the ``bloom_semi_join`` filter, regardless of input size. The false
# positive rate is about 7% with 10 million ids and 50% with 100 million.
ID_FILTER_WORDS = 1 << 21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_for_python(rows: DataFrame) -> Column:
    """Limit the Arrow batch size and return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    limit_arrow_batch_size(rows.sparkSession)
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(rows: DataFrame, id_column: str) -> DataFrame:
    """Select the id and ``text`` columns, dropping rows with a null id."""
    rows_with_id = rows.filter(F.col(id_column).isNotNull())
    return rows_with_id.select(
        F.col(id_column).cast("long").alias(id_column), text_for_python(rows)
    )


def with_struct_fields(rows: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    return rows.withColumns({name: struct[name] for name in names})


def unpack_row_struct(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``columns``.

    Operators nest the caller's columns in this struct to avoid name collisions with internal columns.
    """
    row_fields = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    # Use a separate select: inside a lambda, Spark would resolve a name to a field unpacked in the same select.
    computed = rows.select(
        "row", *[value.alias(name) for name, value in columns.items()]
    )
    return computed.select(
        *(row_fields | {name: F.col(name) for name in columns}).values()
    )


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Return a fold index that is reproducible outside Spark: the CRC-32 of the id string, modulo ``num_folds``."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this subpackage along with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def bloom_semi_join(
    rows: DataFrame, build_side: DataFrame, id_column: str
) -> DataFrame:
    """Keep the ``rows`` whose id is in ``build_side``, plus some Bloom filter false positives.

    Apply this before a join to reduce the amount of data shuffled.
    """
    return _bloom_join(rows, build_side, id_column, "left_semi")


def bloom_anti_join(
    rows: DataFrame, build_side: DataFrame, id_column: str
) -> DataFrame:
    """Return the ``rows`` that ``bloom_semi_join`` drops. They cannot match, so they can bypass the join."""
    return _bloom_join(rows, build_side, id_column, "left_anti")


def _bloom_join(
    rows: DataFrame, build_side: DataFrame, id_column: str, how: str
) -> DataFrame:
    id_hash = F.xxhash64(id_column)
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(ID_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def run_and_materialize(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``work``, materialize its result in shared storage, and clean up intermediate tables and shuffle files."""
    output_path = new_scratch_path(spark)
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        return materialize(work(), output_path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Every step is materialized, so later steps never need those files."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
