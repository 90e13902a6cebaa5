"""Physical layout of a table's Parquet files: Spark bucketing and data skipping for key lookups.

Two tables bucketed identically by user id can be joined and grouped on it without a shuffle. A lookup key is sorted
and has a Bloom filter in every row group, so a scan for a few values skips nearly all row groups.

A snapshot's manifest records the storage layout, and later writes to the table follow it. The files remain plain
Parquet, compatible with any reader.
"""

import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.schema import Partitioning, Table

ROW_GROUP_ROWS = 250_000
# At this false positive rate, a lookup of 1,000 keys reads 10% of the non-matching row groups that sorting cannot prune.
BLOOM_ERROR_RATE = 1e-4


@dataclass(frozen=True)
class StorageLayout:
    """A table's optional bucketing (``bucketed_by``, ``buckets``) and optional ``lookup_key``.

    Bucketed files are sorted by the bucket column, so lookups in them rely only on the Bloom filters.
    """

    bucketed_by: str | None = None
    buckets: int = 0
    lookup_key: str | None = None
    row_group_rows: int = ROW_GROUP_ROWS

    def distribute(
        self, rows: DataFrame, partitioning: Partitioning | None, grouped: bool
    ) -> DataFrame:
        """Repartition so that each output file's rows are in one task. No later step shuffles.

        Unless the rows are already ``grouped`` by table partition, they are rebalanced. This writes few files per
        partition while still splitting any partition that is too large for one task.
        """
        if partitioning:
            rows = rows.withColumn(partitioning.label, partitioning.part())
            return rows if grouped else rows.hint("rebalance", partitioning.label)
        if self.bucketed_by:
            return rows.repartition(self.buckets, self.bucketed_by)
        return rows.repartitionByRange(self.lookup_key) if self.lookup_key else rows

    def write(
        self, rows: DataFrame, partitioning: Partitioning | None, path: str
    ) -> None:
        """Write the output of ``distribute`` to a new directory."""
        partition_by = [partitioning.label] if partitioning else []
        sort_by = self.bucketed_by or self.lookup_key
        writer = (
            rows.sortWithinPartitions(*partition_by, sort_by) if sort_by else rows
        ).write
        writer = (
            writer.format("parquet")
            .partitionBy(partition_by)
            .options(path=path, **self._parquet_options())
        )
        if not self.bucketed_by:
            return writer.save()
        # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
        table_name = _new_table_name()
        writer.bucketBy(self.buckets, self.bucketed_by).sortBy(
            self.bucketed_by
        ).saveAsTable(table_name)
        rows.sparkSession.sql(f"DROP TABLE {table_name}")

    def read_buckets(
        self, spark: SparkSession, table: Table, folders: tuple[str, ...]
    ) -> DataFrame:
        """Read ``folders`` in a scan that exposes their bucketing to the planner. All must use this bucketing."""
        return spark.table(
            _register_external_table(spark, table, self, folders)
        ).select([F.col(name) for name in table.columns])

    def _parquet_options(self) -> dict[str, object]:
        if not self.lookup_key:
            return {}
        return {
            "parquet.block.row.count.limit": self.row_group_rows,
            f"parquet.bloom.filter.enabled#{self.lookup_key}": True,
            f"parquet.bloom.filter.fpp#{self.lookup_key}": BLOOM_ERROR_RATE,
            f"parquet.bloom.filter.candidates.number#{self.lookup_key}": 8,
            "parquet.bloom.filter.adaptive.enabled": True,
        }


@lru_cache(maxsize=256)
def _register_external_table(
    spark: SparkSession,
    table: Table,
    arrangement: StorageLayout,
    folders: tuple[str, ...],
) -> str:
    """Register ``folders`` in the session catalog as partitions of one external table, and return its name."""
    table_name = _new_table_name()
    bucket_column = arrangement.bucketed_by
    partition_specs = [
        f"PARTITION (_folder = {index}) LOCATION {_quote_sql_string(path)}"
        for index, path in enumerate(folders)
    ]
    spark.sql(
        f"CREATE TABLE {table_name} ({table.schema.toDDL()}, _folder INT) USING parquet PARTITIONED BY (_folder) "
        f"CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {arrangement.buckets} BUCKETS "
        f"LOCATION {_quote_sql_string(folders[0])}"
    )
    spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS NOSCAN")
    return table_name


def _new_table_name() -> str:
    return f"default.gatewright_{uuid.uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
