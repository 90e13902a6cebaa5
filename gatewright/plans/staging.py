"""Helpers that control when and how often a plan is evaluated."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.sources.files import new_scratch_path

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back.

    This truncates lineage, freezes nondeterministic values, survives executor loss and gives the optimizer an
    accurate size. ``folder`` defaults to a scratch path in the directory shared by the executors.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_concurrently(**dfs: DataFrame) -> dict[str, DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(materialize, df) for name, df in dfs.items()}
    )


def materialize_shuffle(rows: DataFrame) -> DataFrame:
    """Eagerly run the final shuffle of ``rows`` so that every action on the result reuses its output.

    Each action replans a DataFrame and repeats its shuffles, whereas an RDD reuses the shuffle files. No extra copy
    is stored, lost output is recomputed, and the rows stay in the JVM.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown inlines a regular column's expression into every filter that uses it. It stops at a
    generator, so these columns are produced by a single-row generator.
    """
    fields = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        F.inline(F.array(fields))
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so that small jobs do not wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
