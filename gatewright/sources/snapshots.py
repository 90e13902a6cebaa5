"""Snapshots: sets of Parquet tables that are committed atomically.

A job writes its tables to new directories, then commits a small manifest listing the directories of every
table. Readers use the latest manifest, so they never see a partial commit or the orphan files of an
interrupted job. Nothing is overwritten. Unchanged tables, and the existing rows of tables that were only
appended to, are referenced at their current paths.

    <snapshot>/_manifests/0000000000.json
    <snapshot>/<table>/<version>-<attempt>/[day=2024-01-30/]part-*.parquet
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewright.database import CHANGE_TYPES, Database, TableVersion
from gatewright.plans.staging import run_concurrently
from gatewright.schema import FEEDS, STORED_TABLES, Table
from gatewright.sources import files
from gatewright.sources.arrangement import StorageLayout
from gatewright.sources.inputs import (
    INPUT_FORMATS,
    create_literal_df,
    input_path,
    read_parquet,
)
from gatewright.sources.user_changes import merge_pending_changes

logger = logging.getLogger(__name__)

Reports = Mapping[str, DataFrame]

# Table name suffix for an optional second, later export of a table in a plain data directory.
LATER_SUFFIX = "_later"


@dataclass(frozen=True)
class Snapshot:
    """One published version of a snapshot directory."""

    spark: SparkSession
    folder: str
    manifest: dict

    @property
    def version(self) -> int:
        return self.manifest["version"]

    @property
    def database(self) -> Database:
        versions = {
            name: TableVersion(
                self._paths(entry["folders"]),
                last_id=entry["last_id"],
                arrangement=StorageLayout(**entry.get("arrangement", {})),
            )
            for name, entry in self.manifest["tables"].items()
        }
        return Database(self.spark, versions)

    def report(self, name: str) -> DataFrame:
        """Read a report published with the tables, such as the job's outcomes or quarantined rows."""
        entry = self.manifest["reports"][name]
        return read_parquet(
            self.spark,
            StructType.fromJson(entry["schema"]),
            self._paths(entry["folders"]),
        )

    def merge_counts(self) -> DataFrame:
        """Return row counts for each table merged in this version: before, after and for each of ``CHANGE_TYPES``."""
        table_counts = {
            name: entry["counts"]
            for name, entry in self.manifest["tables"].items()
            if entry.get("counts")
        }
        metrics = ["rows_before", *CHANGE_TYPES, "rows_after"]
        rows = [
            (name, *[counts[metric] for metric in metrics])
            for name, counts in table_counts.items()
        ]
        return create_literal_df(self.spark, ["table_name", *metrics], rows)

    def require_origin(self, origin: list[str]) -> None:
        """Raise ``FileExistsError`` if the snapshot was written by a different job or from different inputs."""
        if self.manifest["origin"] != origin:
            raise FileExistsError(
                f"{self.folder} holds the result of {self.manifest['origin']}, not of {origin}."
            )

    def _paths(self, manifest_paths: list[str]) -> tuple[str, ...]:
        return tuple(
            self.folder + path[1:] if path.startswith("./") else path
            for path in manifest_paths
        )


def read_snapshot(
    spark: SparkSession, folder: str, optional: Iterable[Table] = ()
) -> Database:
    """Open a published snapshot, or a plain data directory with one ``<table>.parquet`` per table.

    Tables are read lazily. Any ``optional`` tables missing from a plain directory are treated as empty.
    """
    snapshot = latest_snapshot(spark, folder)
    if snapshot:
        return merge_pending_changes(snapshot.database)
    folder = files.qualify_path(spark, folder)
    missing_tables = [
        table
        for table in optional
        if not files.exists(spark, input_path(folder, table))
    ]
    tables = [table for table in STORED_TABLES if table not in missing_tables]
    return Database(
        spark,
        {table.name: TableVersion((input_path(folder, table),)) for table in tables},
    )


def read_later_tables(spark: SparkSession, folder: str) -> Database:
    """Open the table exports named with ``LATER_SUFFIX`` in a plain data directory."""
    folder = files.qualify_path(spark, folder)
    return Database(
        spark,
        {
            t.name: TableVersion((f"{folder}/{t.name}{LATER_SUFFIX}.parquet",))
            for t in STORED_TABLES
        },
    )


def latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest snapshot published in ``folder``, or ``None`` if there is none."""
    manifest_names = [
        name
        for name in files.list_dir(spark, f"{folder}/_manifests")
        if name.endswith(".json")
    ]
    if not manifest_names:
        return None
    manifest = json.loads(
        files.read_text(spark, f"{folder}/_manifests/{manifest_names[-1]}")
    )
    return Snapshot(spark, files.qualify_path(spark, folder), manifest)


def publish(
    db: Database,
    folder: str,
    reports: Reports | None = None,
    origin: list[str] | None = None,
    version: int = 0,
) -> Snapshot:
    """Write the pending rows in ``db`` and the ``reports``, then commit them atomically."""
    spark, reports = db.spark, reports or {}
    folder = files.qualify_path(spark, folder)
    attempt_id = f"{version}-{uuid.uuid4().hex[:12]}"

    actions = {}
    for name, table in db.versions.items():
        if table.unwritten is not None:
            actions["table", name] = partial(
                _write_table, table, folder, f"{name}/{attempt_id}"
            )
        if table.issued_ids is not None:
            actions["last_id", name] = partial(_get_max_id, table.issued_ids)
    for name, report_df in reports.items():
        actions["report", name] = partial(
            _write_report, report_df, folder, f"{name}/{attempt_id}"
        )
    results = run_concurrently(spark, actions)

    def build_manifest_entry(name: str, table: TableVersion) -> dict:
        existing_paths = [
            f".{path[len(folder):]}" if path.startswith(f"{folder}/") else path
            for path in table.folders
        ]
        written_paths, counts = results.get(("table", name), ([], None))
        return {
            "folders": existing_paths + written_paths,
            "last_id": results.get(("last_id", name), table.last_id),
            "arrangement": asdict(table.arrangement),
            "counts": counts,
        }

    manifest = {
        "version": version,
        "origin": origin,
        "tables": {
            name: build_manifest_entry(name, table)
            for name, table in db.versions.items()
        },
        "reports": {name: results["report", name] for name in reports},
    }
    files.write_text_once(
        spark,
        f"{folder}/_manifests/{version:010d}.json",
        json.dumps(manifest, indent=1),
    )
    logger.info("Published version %d of %s", version, folder)
    return Snapshot(spark, folder, manifest)


def publish_once(
    spark: SparkSession,
    job: str,
    inputs: Iterable[str],
    out_dir: str | None,
    build: Callable[[], tuple[Database, Reports]],
) -> Snapshot:
    """Publish the result of ``build``, unless this job has already published from the same inputs.

    Reruns are idempotent: an interrupted job has committed nothing and restarts from its unmodified inputs, while a
    completed job is skipped. If the input files or the parameters encoded in ``job`` have changed since publishing,
    the published result is stale and ``FileExistsError`` is raised.
    """
    folder = files.resolve_output_dir(spark, out_dir)
    origin = [job, *(_get_input_state(spark, path) for path in dict.fromkeys(inputs))]
    snapshot = latest_snapshot(spark, folder)
    if snapshot:
        snapshot.require_origin(origin)
        logger.info("%s has already finished; returning its published result", job)
        return snapshot
    with files.scratch_scope(spark):
        db, reports = build()
        return publish(db, folder, reports, origin)


def _get_input_state(spark: SparkSession, folder: str) -> str:
    """Fingerprint an input directory by its published version and the file listing of its plain tables and feeds."""
    input_names = {
        f"{table.name}.{file_format}"
        for table in (*STORED_TABLES, *FEEDS)
        for file_format in INPUT_FORMATS
    }
    input_names |= {f"{table.name}{LATER_SUFFIX}.parquet" for table in STORED_TABLES}
    digest = files.compute_listing_digest(
        spark,
        [f"{folder}/{name}" for name in input_names & {*files.list_dir(spark, folder)}],
    )
    snapshot = latest_snapshot(spark, folder)
    return f"{files.qualify_path(spark, folder)}: {digest}" + (
        f", version {snapshot.version}" if snapshot else ""
    )


def _write_table(
    version: TableVersion, folder: str, path: str
) -> tuple[list[str], dict[str, int] | None]:
    """Write a table's pending rows. Return the output directories and the merge counts, if it was merged."""
    layout = version.layout
    storage_layout = version.arrangement
    is_merged = version.marked is not None
    df = storage_layout.distribute(
        version.marked if is_merged else version.unwritten, layout, version.grouped
    )
    observation = Observation()
    storage_layout.write(
        _observe_merge_counts(df, observation) if is_merged else df,
        layout,
        f"{folder}/{path}",
    )
    written_paths = [f"./{path}"]
    if layout:
        names = files.list_dir(df.sparkSession, f"{folder}/{path}")
        written_paths = [
            f"./{path}/{name}" for name in names if name.startswith(f"{layout.label}=")
        ]
    return written_paths, observation.get if is_merged else None


def _observe_merge_counts(flagged_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach merge metrics to be collected during the write, then drop deleted rows and the change flag columns.

    Do not shuffle the result. Spark counts a write task's metrics only once, even with retries, but a task that is
    rerun to recompute lost shuffle output would be double-counted.
    """
    metrics = {
        "rows_before": ~F.col("inserted"),
        **{name: name for name in CHANGE_TYPES},
        "rows_after": ~F.col("deleted"),
    }
    observed_df = flagged_df.observe(
        observation, *[F.count_if(flag).alias(name) for name, flag in metrics.items()]
    )
    return observed_df.filter("NOT deleted").drop(*CHANGE_TYPES)


def _write_report(rows: DataFrame, folder: str, path: str) -> dict:
    rows.write.parquet(f"{folder}/{path}")
    return {"folders": [f"./{path}"], "schema": rows.schema.jsonValue()}


def _get_max_id(ids: DataFrame) -> int | None:
    return ids.agg(F.max("id")).first()[0]
