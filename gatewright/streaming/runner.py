"""Shared streaming runner that publishes one snapshot version per micro-batch.

Late rows must not be dropped and duplicates must not be counted. Each stream therefore stores its permanent state in
its own tables, partitioned by day or by key, and a micro-batch reads only the partitions it has rows for. If a stream
also uses Spark's state store, the watermark only bounds that state and never determines which rows are counted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from gatewright.database import Database, get_partition_names
from gatewright.plans.sizes import estimate_input_bytes
from gatewright.plans.staging import materialize
from gatewright.schema import Table
from gatewright.sources import files
from gatewright.sources.inputs import stream_input
from gatewright.sources.snapshots import latest_snapshot, publish

BatchHandler = Callable[[Database, DataFrame], Database]

BUCKET_BYTES = 256 * 1024**2
MIN_BUCKETS = 4


@dataclass(frozen=True)
class StreamRun:
    """Input, output and trigger settings for a streaming job.

    The feed is read from ``feed_dir``, falling back to ``data_dir``, which holds the source tables. Without ``every``,
    the stream processes the available files and stops; with a trigger interval such as ``"1 minute"`` it keeps
    running. Restarting with the same ``out_dir`` resumes from the checkpoint.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str | None = None
    feed_dir: str | None = None
    files_per_batch: int | None = None
    every: str | None = None

    @cached_property
    def folder(self) -> str:
        return files.resolve_output_dir(self.spark, self.out_dir)

    def bucket_count(
        self, name: str, rows: DataFrame, bucket_bytes: int | None = None
    ) -> int:
        """Return a bucket count for ``rows`` that keeps each bucket cheap to rewrite. It is fixed on the first run."""
        count_path = f"{self.folder}/_buckets/{name}"
        if not files.exists(self.spark, count_path):
            num_buckets = max(
                MIN_BUCKETS,
                math.ceil(estimate_input_bytes(rows) / (bucket_bytes or BUCKET_BYTES)),
            )
            files.write_text_once(self.spark, count_path, str(num_buckets))
        return int(files.read_text(self.spark, count_path))

    def feed(self, table: Table) -> DataFrame:
        return stream_input(
            self.spark, self.feed_dir or self.data_dir, table, self.files_per_batch
        )

    def keep_current(
        self,
        job: str,
        stream_df: DataFrame,
        process_batch: BatchHandler,
        start: Database | None = None,
        growing: Sequence[Table] = (),
    ) -> Database:
        """Apply each micro-batch to the tables with ``process_batch``, using ``start`` as the initial state.

        The batch ID is used as the snapshot version. If Spark replays an already published batch after a
        restart, it is skipped, which gives exactly-once semantics. The ``growing`` tables are compacted
        as small appends accumulate; compaction rereads only the most recent appends.
        """
        spark, folder = self.spark, self.folder
        origin = [
            job,
            files.qualify_path(spark, self.data_dir),
            files.qualify_path(spark, self.feed_dir or self.data_dir),
        ]
        checkpoint_dir = f"{folder}/_progress"

        db, last_batch_id = start or Database(spark), -1
        if snapshot := latest_snapshot(spark, folder):
            snapshot.require_origin(origin)
            if not files.exists(spark, checkpoint_dir):
                raise FileNotFoundError(
                    f"{checkpoint_dir} is gone, so the stream cannot tell which files it has handled."
                )
            db, last_batch_id = snapshot.database, snapshot.version

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal db
            if batch_id <= last_batch_id:
                # A replayed batch must still be executed to update any upstream aggregation state.
                batch.write.format("noop").mode("append").save()
                return
            with files.scratch_scope(spark):
                updated_db = reduce(Database.compact, growing, process_batch(db, batch))
                db = publish(
                    updated_db, folder, origin=origin, version=batch_id
                ).database

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
        writer.foreachBatch(commit_batch).trigger(**trigger).start().awaitTermination()
        return db


def update_running_totals(
    db: Database,
    subtotals: Table,
    totals: Table,
    batch_totals_df: DataFrame,
    agg_exprs: list[Column],
    predicate: Column,
) -> Database:
    """Append ``batch_totals_df`` to ``subtotals`` and upsert the recomputed ``totals`` for the affected keys.

    ``agg_exprs`` combine the subtotals. Only totals that satisfy ``predicate`` are kept; once true for a key, it must stay true.
    """
    key_cols = totals.primary_key
    totals_df = batch_totals_df = materialize(batch_totals_df)
    if db.holds(subtotals):
        existing_df = db.read(
            subtotals, get_partition_names(subtotals, batch_totals_df)
        ).join(batch_totals_df, key_cols, "left_semi")
        totals_df = materialize(
            existing_df.unionByName(batch_totals_df)
            .groupBy(key_cols)
            .agg(*agg_exprs)
            .filter(predicate)
        )
    return db.append(subtotals, batch_totals_df).upsert(
        totals, totals_df.filter(predicate)
    )
