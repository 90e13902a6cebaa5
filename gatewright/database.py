"""An immutable collection of tables. Every change returns a new ``Database`` without writing to storage."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright import schema
from gatewright.plans.ids import assign_surrogate_ids
from gatewright.plans.joins import narrowed_to, union_all
from gatewright.plans.sizes import estimate_input_bytes
from gatewright.schema import Default, Field, Partitioning, OnDelete, Table
from gatewright.sources.arrangement import StorageLayout
from gatewright.sources.files import exists, get_dir_size
from gatewright.sources.inputs import read_parquet

RowTransform = Callable[[DataFrame], DataFrame]

MAX_SMALL_FOLDERS = 32
FULL_FOLDER_BYTES = 64 * 1024**2
# Limits on the number of lookup keys pushed down to a scan and on the size of the input they are collected from.
MAX_LOOKUP_KEYS = 1000
MAX_LOOKUP_INPUT = 16 * 1024**2

# Boolean flag columns that tell ``merge`` how each row changed.
CHANGE_TYPES = ("inserted", "updated", "deleted")


@dataclass(frozen=True)
class TableVersion:
    """A table's state: rows persisted in Parquet ``folders``, plus pending rows in ``unwritten``.

    Tracking them separately allows daily appends to a large table without a full rewrite. Pending rows are
    partitioned by ``layout`` on write, which needs no shuffle if they are already ``grouped`` by partition.

    ``last_id`` is the id high-water mark as of the last publish, and ``issued_ids`` supersedes it once the
    table changes. Both account for the ids of deleted rows.

    After a ``merge``, ``marked`` holds the pending and deleted rows with their ``CHANGE_TYPES`` flags.
    """

    folders: tuple[str, ...] = ()
    unwritten: DataFrame | None = None
    layout: Partitioning | None = None
    grouped: bool = False
    last_id: int | None = None
    issued_ids: DataFrame | None = None
    arrangement: StorageLayout = StorageLayout()
    marked: DataFrame | None = None


class Database:
    """A collection of tables, accessed by ``Table`` definition. Missing tables are treated as empty."""

    def __init__(
        self, spark: SparkSession, versions: Mapping[str, TableVersion] | None = None
    ):
        self.spark = spark
        self.versions = dict(versions or {})

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[Table, DataFrame]) -> "Database":
        """Create a ``Database`` from arbitrary DataFrames."""
        versions = {
            table.name: TableVersion(unwritten=rows, layout=table.layout)
            for table, rows in tables.items()
        }
        return cls(spark, versions)

    @property
    def users(self) -> DataFrame:
        return self.read(schema.USERS)

    @property
    def roles(self) -> DataFrame:
        return self.read(schema.ROLES)

    @property
    def permissions(self) -> DataFrame:
        return self.read(schema.PERMISSIONS)

    @property
    def role_links(self) -> DataFrame:
        return self.read(schema.USER_ROLES)

    @property
    def grants(self) -> DataFrame:
        """Role-permission grants, deduplicated because an export may list a grant more than once."""
        return self.read(schema.ROLE_PERMISSIONS).distinct()

    @property
    def sessions(self) -> DataFrame:
        return self.read(schema.SESSIONS)

    @property
    def log(self) -> DataFrame:
        return self.read(schema.LOGIN_LOG)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given ``partitions``."""
        rows = self._scan(table, partitions)
        if partitions is None or (
            self._is_laid_out(table) and self._version(table).unwritten is None
        ):
            return rows
        return rows.filter(table.layout.part().isin(list(partitions)))

    def read_since(self, table: Table, start: date) -> DataFrame:
        """Read a date-partitioned table from ``start`` (inclusive), pruning earlier partitions."""
        days = (
            _get_folder_partition(folder, table)
            for folder in self._version(table).folders
        )
        # Years beyond 9999 are written with a plus sign, which sorts before the digits.
        recent_days = {
            day
            for day in days
            if day and (day >= start.isoformat() or day.startswith("+"))
        }
        start_ts = F.lit(start.isoformat()).cast(schema.TIMESTAMP)
        return self._scan(table, recent_days).filter(
            F.col(table.layout.column) >= start_ts
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table may contain rows, without running a Spark job."""
        version = self._version(table)
        return bool(version.folders) or version.unwritten is not None

    def arrangement(self, table: Table) -> StorageLayout:
        return self._version(table).arrangement

    def seeking(self, table: Table, key: str, lookup_df: DataFrame) -> Column:
        """Build a pushdown predicate that matches at least the rows of ``table`` whose ``key`` is in ``lookup_df``.

        If ``key`` is the table's lookup key and ``lookup_df`` is small, this is an IN filter that lets the scan skip
        row groups with no matching values. Otherwise it matches every row.
        """
        if (
            self.arrangement(table).lookup_key != key
            or estimate_input_bytes(lookup_df) > MAX_LOOKUP_INPUT
        ):
            return F.lit(True)
        values = [
            row[key]
            for row in lookup_df.select(key)
            .dropna()
            .distinct()
            .limit(MAX_LOOKUP_KEYS + 1)
            .collect()
        ]
        return (
            F.col(key).isin(values) if len(values) <= MAX_LOOKUP_KEYS else F.lit(True)
        )

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose primary key is not yet in ``table``. Duplicates within ``rows`` are preserved.

        A redelivered row is identical to the original and so belongs to the same partition. Only the partitions
        that ``rows`` map to are read.
        """
        if not self.holds(table):
            return rows
        existing_df = narrowed_to(
            self.read(table, get_partition_names(table, rows)), rows, table.primary_key
        )
        return rows.join(existing_df, table.primary_key, "left_anti")

    def recorded(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the existing records in ``table`` for the ``rows`` that ``unseen`` excludes, by primary key."""
        keys = rows.select(table.primary_key)
        return self.read(table, get_partition_names(table, rows)).join(
            keys, table.primary_key, "left_semi"
        )

    def issued_ids(self, table: Table) -> DataFrame | None:
        """Return ids whose maximum is the table's id high-water mark, or None if it has no ``id`` column."""
        version = self._version(table)
        if "id" not in table.columns or version.issued_ids is not None:
            return version.issued_ids
        if version.last_id is not None:
            return self.spark.range(
                version.last_id, version.last_id + 1, numPartitions=1
            )
        # Tables are exported separately, so a link or session may reference a row that is missing from the export.
        # Reusing that id would attach the orphaned records to the new row.
        referenced_ids = [
            self.read(child).select(F.col(fk.column).alias("id"))
            for child, fk in schema.get_referencing_tables(table)
            if fk.on_delete is OnDelete.REMOVE
            and all(exists(self.spark, f) for f in self._version(child).folders)
        ]
        return union_all([self.read(table).select("id"), *referenced_ids])

    def with_new_ids(
        self, table: Table, rows: DataFrame, key: str, where: Column | None = None
    ) -> DataFrame:
        """Assign a surrogate ``id`` never used in ``table`` to each row matching ``where``. ``key`` must be unique."""
        last_id = self.issued_ids(table).agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        return assign_surrogate_ids(rows, last_id, key, where)

    def append(
        self, table: Table, rows: DataFrame, now: Column | None = None
    ) -> "Database":
        """Insert ``rows``, filling missing columns with their defaults and using ``now`` as the current time."""
        rows = conform_to_schema(table, rows, now)
        pending_df = self._version(table).unwritten
        issued_ids = self.issued_ids(table)
        return self._changed(
            table,
            unwritten=(
                rows
                if pending_df is None
                else pending_df.select(table.columns).union(rows)
            ),
            issued_ids=(
                None if issued_ids is None else issued_ids.union(rows.select("id"))
            ),
        )

    def overwrite(self, table: Table, rows: DataFrame) -> "Database":
        """Replace the table's contents with ``rows``. Rows with new ids must be added with ``append`` instead."""
        rows = rows.select(table.columns)
        return self._changed(
            table,
            folders=(),
            unwritten=rows,
            grouped=False,
            issued_ids=self.issued_ids(table),
        )

    def merge(self, table: Table, flagged_df: DataFrame) -> "Database":
        """Replace the table's contents with the rows of ``flagged_df`` that are not flagged as deleted.

        ``flagged_df`` must contain every row, including inserted and deleted ones, with ``CHANGE_TYPES`` flags.
        Null or missing flags default to false. The flags are counted during the write at no extra cost.
        """
        flags = [
            (
                F.coalesce(name, F.lit(False))
                if name in flagged_df.columns
                else F.lit(False)
            )
            for name in CHANGE_TYPES
        ]
        flagged_df = flagged_df.select(*table.columns, *flags).toDF(
            *table.columns, *CHANGE_TYPES
        )
        issued_ids = self.issued_ids(table)
        issued_ids = (
            None
            if issued_ids is None
            else issued_ids.union(flagged_df.filter("inserted").select("id"))
        )
        return self.overwrite(table, flagged_df.filter("NOT deleted"))._changed(
            table, marked=flagged_df, issued_ids=issued_ids
        )

    def arrange(self, table: Table, **settings) -> "Database":
        """Apply ``settings`` to the table's ``StorageLayout`` and stage a full rewrite."""
        storage_layout = replace(self.arrangement(table), **settings)
        return self.overwrite(table, self.read(table))._changed(
            table, arrangement=storage_layout
        )

    def revise(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: RowTransform,
        unshuffled: bool,
    ) -> "Database":
        """Apply ``transform`` to the table. It must update or delete only the rows in ``affected_df``.

        Unaffected partitions are not rewritten. Any unpartitioned rows are partitioned now, so only the first
        change incurs the cost of rewriting them all. Set ``unshuffled`` only if ``transform`` keeps each row in the
        task that read it.
        """
        folders = self._version(table).folders
        if table.layout is None or not any(
            _get_folder_partition(folder, table) for folder in folders
        ):
            return self.overwrite(table, transform(self.read(table)))
        partitions = get_partition_names(table, affected_df)
        return self._changed(
            table,
            folders=tuple(
                folder
                for folder in folders
                if _get_folder_partition(folder, table) not in {None, *partitions}
            ),
            unwritten=transform(self._scan(table, partitions)).select(table.columns),
            grouped=unshuffled and self._is_laid_out(table),
            issued_ids=self.issued_ids(table),
        )

    def rewrite(self, table: Table) -> "Database":
        """Stage a full rewrite using the table's partitioning, so that it no longer depends on earlier folders."""
        return self.overwrite(table, self.read(table))._changed(
            table, grouped=self._version(table).grouped
        )

    def overwrite_parts(
        self, table: Table, partitions: Collection[str], rows: DataFrame
    ) -> "Database":
        """Overwrite the given ``partitions`` with ``rows``. Other partitions are not rewritten."""
        if not self._is_laid_out(table):
            raise ValueError(f"{table.name} is not laid out in parts yet.")
        version = self._version(table)
        rows = rows.select(table.columns)
        if version.unwritten is not None:
            rows = rows.unionByName(
                version.unwritten.filter(~table.layout.part().isin(list(partitions)))
            )
        folders = tuple(
            folder
            for folder in version.folders
            if _get_folder_partition(folder, table) not in partitions
        )
        return self._changed(
            table, folders=folders, unwritten=rows, issued_ids=self.issued_ids(table)
        )

    def upsert(self, table: Table, rows: DataFrame) -> "Database":
        """Insert ``rows``, replacing existing rows with the same primary key.

        Only partitions that contain a replaced row are rewritten. The others are appended to.
        """
        if not self.holds(table):
            return self.append(table, rows)
        key = table.primary_key
        partitions = get_partition_names(
            table,
            self.read(table, get_partition_names(table, rows)).join(
                rows, key, "left_semi"
            ),
        )
        unchanged_df = self.read(table, partitions).join(rows, key, "left_anti")
        return self.overwrite_parts(table, partitions, unchanged_df).append(table, rows)

    def compact(self, table: Table, max_folders: int = MAX_SMALL_FOLDERS) -> "Database":
        """Compact a partition's newest folders once appends have produced more than ``max_folders`` small ones.

        Compaction skips any folder that has reached ``FULL_FOLDER_BYTES``, along with all older ones. This bounds
        the amount of data read per partition, regardless of the partition's total size.
        """
        version = self._version(table)
        folders_by_partition = defaultdict(list)
        folders_to_compact = set()
        for folder in reversed(version.folders):
            folders_by_partition[_get_folder_partition(folder, table)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > max_folders:
                small_folders = list(
                    takewhile(
                        lambda folder: get_dir_size(self.spark, folder)
                        < FULL_FOLDER_BYTES,
                        folders,
                    )
                )
                folders_to_compact.update(
                    small_folders if len(small_folders) > max_folders else ()
                )
        if not folders_to_compact:
            return self
        rows = read_parquet(self.spark, table.schema, sorted(folders_to_compact))
        return self._changed(
            table,
            folders=tuple(
                folder for folder in version.folders if folder not in folders_to_compact
            ),
            unwritten=(
                rows
                if version.unwritten is None
                else rows.union(version.unwritten.select(table.columns))
            ),
            grouped=False,
            issued_ids=self.issued_ids(table),
        )

    def _scan(self, table: Table, partitions: Collection[str] | None) -> DataFrame:
        version = self._version(table)
        folders = version.folders
        if partitions is not None:
            partitions_to_scan = {None, *partitions}
            folders = [
                folder
                for folder in folders
                if _get_folder_partition(folder, table) in partitions_to_scan
            ]
        if not folders and version.unwritten is not None:
            return version.unwritten.select(table.columns)
        if folders and version.arrangement.bucketed_by:
            stored_df = version.arrangement.read_buckets(
                self.spark, table, tuple(folders)
            )
        else:
            stored_df = read_parquet(self.spark, table.schema, folders)
        return (
            stored_df
            if version.unwritten is None
            else stored_df.union(version.unwritten.select(table.columns))
        )

    def _version(self, table: Table) -> TableVersion:
        return self.versions.get(table.name, TableVersion())

    def _changed(self, table: Table, **changes) -> "Database":
        version = replace(
            self._version(table), **{"layout": table.layout, "marked": None, **changes}
        )
        if table.layout:
            version = replace(
                version,
                arrangement=replace(version.arrangement, bucketed_by=None, buckets=0),
            )
        return Database(self.spark, self.versions | {table.name: version})

    def _is_laid_out(self, table: Table) -> bool:
        return table.layout is not None and all(
            _get_folder_partition(folder, table)
            for folder in self._version(table).folders
        )


def conform_to_schema(
    table: Table, rows: DataFrame, now: Column | None = None
) -> DataFrame:
    """Project and cast ``rows`` to the table's schema, truncating strings to their maximum length.

    Defaults apply only to missing columns and never replace explicit nulls.
    """
    input_columns = set(rows.columns)

    def build_column(field: Field) -> Column:
        if field.name not in input_columns:
            return _default_value(field, now)
        return (
            F.substring(field.name, 1, field.max_length)
            if field.max_length
            else F.col(field.name)
        )

    return rows.select(
        [
            build_column(field).cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )


def get_partition_names(table: Table, rows: DataFrame) -> set[str]:
    """Return the names of the table partitions that ``rows`` map to, at most one per day or bucket."""
    return {
        row.part
        for row in rows.select(table.layout.part().alias("part")).distinct().collect()
    }


def get_earliest_date(rows: DataFrame, column: str = "ts") -> date:
    """Return the earliest date in ``column``, or ``date.max`` if there is none so ``read_since`` selects nothing."""
    day = rows.agg(F.min(column).cast("date").cast("string")).first()[0]
    return date.fromisoformat(day) if day else date.max


def _default_value(field: Field, now: Column | None) -> Column:
    """Return the default value for a column omitted from an insert."""
    if field.required or (field.default is Default.NOW and now is None):
        raise ValueError(f"The inserted rows need a value for {field.name}.")
    return {Default.NULL: F.lit(None), Default.TRUE: F.lit(True), Default.NOW: now}[
        field.default
    ]


def _get_folder_partition(folder: str, table: Table) -> str | None:
    """Return the partition value in a folder's path, or None if the folder may contain rows of any partition."""
    label, _, partition_value = folder.rpartition("/")[2].partition("=")
    return partition_value if label == table.layout.label else None
