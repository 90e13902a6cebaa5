"""Test helpers for reading and comparing results and for injecting job failures."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gatewright.sources import files


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return as_multiset((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    records = list(rows(df, key, *columns).elements())
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in records}
    assert len(by_key) == len(records)
    return by_key


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column, nulls last."""
    return sorted(
        (value for (value,) in rows(df, column).elements()),
        key=lambda value: (value is None, value),
    )


def as_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *[
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def read_records(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read a table from a plain data directory without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a plain data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that the DataFrame and the DuckDB query result have the same column names, types and rows."""
    actual, expected = df.toArrow(), run_sql(data_dir, sql)
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    actual, expected = as_multiset(actual), as_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return (
        context.statusStore()
        .executorSummary(spark.conf.get("spark.executor.id"))
        .totalShuffleWrite()
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session settings."""
    original = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


@contextmanager
def plans_for_large_data(spark: SparkSession):
    """Force large-table query plans: disable broadcast joins and salt even keys with only a few rows."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf), mock.patch.multiple(
        "gatewright.plans.joins", PROBE_STRIDE=2, ROWS_PER_SALT=2
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession):
    """Simulate executor loss by dropping all shuffle output partway through each job.

    Completed tasks keep their results, while the remaining tasks read recomputed output. A nondeterministic step
    then drops or duplicates rows. Fails if no stage was retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    disrupted_job_ids: set[int] = set()

    def get_stages(job_id: int) -> list:
        return [
            stage
            for stage in map(
                status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
            )
            if stage
        ]

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - disrupted_job_ids:
                if any(stage.numCompletedTasks for stage in get_stages(job_id)):
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    disrupted_job_ids.add(job_id)

    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert any(
        stage.numFailedTasks or stage.currentAttemptId
        for job_id in disrupted_job_ids
        for stage in get_stages(job_id)
    )


def crash_before_publishing():
    """Crash the enclosed job after it writes its tables but before it publishes them."""
    return _simulate_crash(published=False)


def crash_after_publishing():
    """Crash the enclosed job immediately after it publishes its tables."""
    return _simulate_crash(published=True)


@contextmanager
def _simulate_crash(published: bool):
    original_write = files.write_text_once

    def fail_on_manifest_write(spark: SparkSession, path: str, text: str) -> None:
        is_manifest = "/_manifests/" in path
        if published or not is_manifest:
            original_write(spark, path, text)
        if is_manifest:
            raise OSError("power cut")

    with mock.patch.object(
        files, "write_text_once", fail_on_manifest_write
    ), pytest.raises(Exception, match="power cut"):
        yield


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
