"""Versioned Parquet tables stored at ``<root>/<zone>/<name>``.

Nothing is overwritten in place. Each write goes to a new ``version=...`` folder and becomes visible
only once a manifest lists that folder or some of its files. A failed write therefore leaves the
table unchanged, readers never see partial writes, and a merge can safely read its own target table.

Each table supports one writer at a time. Write errors always propagate to the caller.
"""

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, regexp_extract
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from erario.operators.key_filters import KeyFilter
from erario.sources.files import Location
from erario.sources.scratch import get_shared_folder, staged

# Compact a partition's small files once they come from more than this many writes.
MAX_SMALL_WRITES = 8
_SMALL_FILE_BYTES = 4 << 20


@dataclass(frozen=True)
class Table:
    """A table definition.

    Upsert targets have a ``key``. Partition columns have low cardinality, such as calendar periods.
    Within a partition, rows with the same value of the SQL expression ``bucket`` are co-located in
    the same files. ``lineage`` maps each column to its source columns.
    """

    zone: str
    name: str
    description: str
    schema: str
    partition_by: str | None = None
    bucket: str | None = None
    key: tuple[str, ...] = ()
    lineage: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        """The qualified table name, unique across zones."""
        return f"{self.zone}.{self.name}"

    @property
    def columns(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select and cast the columns of ``df`` to match the schema, then append ``extra_cols``."""
        schema_cols = [
            col(column.name).cast(column.dataType) for column in self.columns
        ]
        return df.select(*schema_cols, *extra_cols)


class StoredTable:
    """A table in a warehouse. All changes are atomic."""

    def __init__(self, location: Location, table: Table):
        self.location = location
        self.table = table
        self._version = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._note(1).exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        A table with a key reads as empty before its first write. Any other table must exist.
        """
        if not self.table.key and not self.exists():
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        return self._scan(self._entries(partitions)).select(*self.table.columns.names)

    def version(self) -> int:
        """Return the number of commits, found by exponential search in O(log n) lookups."""
        cached, step = self._version, 1
        while self._note(cached + step).exists():
            step *= 2
        candidates = range(cached + 1, cached + step)
        offset = bisect_left(
            candidates, True, step // 2, key=lambda n: not self._note(n).exists()
        )
        self._version = cached + offset
        return cached + offset

    def partitions(self) -> set[str]:
        """Return the active partition values as strings."""
        return set(map(self._partition_of, self._entries()))

    def paths(self) -> list[str]:
        """Return the active Parquet folders and files, for external readers."""
        return self._addresses(self._entries())

    def superseded_paths(self) -> list[str]:
        """Return the inactive folders and files, for the storage retention policy."""
        versions = [
            name for name in self.location.names() if name.startswith("version=")
        ]
        all_folders = [
            folder for version in versions for folder in self._folders_in(version)
        ]
        return self._addresses(self._without(all_folders, self._entries()))

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, if any. Batch IDs increase monotonically."""
        return self._current_note()["last_batch"]

    def has_applied(self, batch: int) -> bool:
        """Return whether this batch or a later one has been applied."""
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch

    def confirm(self, batch: int) -> None:
        """Record ``batch`` as applied without changing any rows."""
        self._commit(self._entries(), batch)

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite data and schema and record ``batch`` in one commit. Return the new snapshot."""
        self._write(df, kept=[], batch=batch)
        return self.read()

    def replace_and_report(
        self, df: DataFrame, finding: Column, report: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Overwrite an unpartitioned table and send row-level findings to ``report``, in one pass.

        ``finding`` is a struct that is null for most rows. It is stored as an extra column, so the
        report scans only that column. If ``report`` fails, the table is unchanged.
        """
        version = self._new_version()
        output_df = self.table.conform(df, finding.alias("_finding"))
        output_df.write.parquet(path := (self.location / version).path)
        written_df = self.location.spark.read.schema(output_df.schema).parquet(path)
        report(written_df.filter(isnotnull("_finding")).select("_finding.*"))
        self._commit([version], None)
        return self.read()

    def replace_and_divert(
        self, df: DataFrame, is_unfit: Column, divert: Callable[[DataFrame], object]
    ) -> None:
        """Overwrite an unpartitioned table and quarantine invalid rows via ``divert``, in one pass.

        ``divert`` must write the rows before it returns. If it fails, the table is unchanged. Rows
        are staged with a flag column, since partitioning by the flag forces a sort in each task.
        """
        flagged_df = self.table.conform(df, is_unfit.eqNullSafe(True).alias("_unfit"))
        with staged(flagged_df, self.location.spark) as staged_df:
            divert(staged_df.filter("_unfit").drop("_unfit"))
            self.replace(staged_df.filter("NOT _unfit"))

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Drop ``partitions`` and append ``df``. Existing rows in other partitions are retained."""
        retained = [
            entry
            for entry in self._entries()
            if self._partition_of(entry) not in partitions
        ]
        self._write(df, retained)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, kept=self._entries())
        self._join_small_files()

    def upsert(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        batch: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys, and record ``batch``.

        ``replacing`` gives the keys to delete, if they are a superset of the keys in ``df``. Only
        files containing those keys are rewritten, so the cost scales with the change rather than
        the table size. The partition column, if any, must be part of the key.

        Set ``arranged`` if an upstream shuffle already co-located each key's rows. They are then
        written without another shuffle by partition and bucket.
        """
        key_cols = list(self.table.key)
        partition_col = self.table.partition_by
        cast_keys = [
            col(name).cast(self.table.columns[name].dataType) for name in key_cols
        ]
        keys_df = (df if replacing is None else replacing).select(*cast_keys)
        # Pre-filter existing rows so that only possible matches are joined against the keys.
        key_filter = KeyFilter.of(keys_df, key_cols)
        to_scan, to_rewrite = self._entries(), []
        if partition_col and to_scan:
            to_scan = self._entries(
                _collect_distinct_values(keys_df, col(partition_col).cast("string"))
            )
        if to_scan:
            existing_df, _ = key_filter.split(
                self._scan(to_scan).select(*key_cols, "_metadata.file_path")
            )
            to_rewrite = _collect_distinct_values(
                existing_df.join(keys_df, key_cols, "left_semi"),
                _extract_version_path("file_path"),
            )
        df = self.table.conform(df) if arranged else self._arrange(df)
        if to_rewrite:
            candidates_df, unmatched_df = key_filter.split(
                self.table.conform(self._scan(to_rewrite))
            )
            df = unmatched_df.unionByName(
                candidates_df.join(keys_df, key_cols, "left_anti")
            ).union(df)
        self._store(df, self._without(self._entries(), to_rewrite), batch)
        self._join_small_files()

    def _note(self, version: int) -> Location:
        return self.location / "_versions" / f"{version:09d}.json"

    def _current_note(self) -> dict[str, Any]:
        version = self.version()
        return (
            self._note(version).read_json()
            if version
            else {"folders": [], "last_batch": None}
        )

    def _entries(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active folders and files, relative to the table root."""
        entries = self._current_note()["folders"]
        return [
            e
            for e in entries
            if partitions is None or self._partition_of(e) in partitions
        ]

    def _addresses(self, entries: Collection[str]) -> list[str]:
        return [(self.location / entry).path for entry in sorted(entries)]

    def _partition_of(self, entry: str) -> str:
        return entry.split("/")[1].partition("=")[2] if self.table.partition_by else ""

    def _folders_in(self, version: str) -> list[str]:
        return self._children(version) if self.table.partition_by else [version]

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in (self.location / folder).names()]

    def _without(self, entries: list[str], excluded: Collection[str]) -> list[str]:
        """Return ``entries`` minus ``excluded``, expanding partly excluded folders into files."""
        parents = {entry.rpartition("/")[0] for entry in excluded}
        expanded = (
            self._children(entry) if entry in parents else [entry] for entry in entries
        )
        return sorted(set().union(*expanded).difference(excluded))

    def _scan(self, entries: Collection[str]) -> DataFrame:
        reader = self.location.spark.read.schema(self.table.schema)
        if not entries:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.location.path).parquet(
            *self._addresses(entries)
        )

    def _new_version(self) -> str:
        return f"version=v{self.version() + 1:09d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, kept: list[str], batch: int | None = None) -> None:
        self._store(self._arrange(df), kept, batch)

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = self.table.conform(df)
        partition_col = self.table.partition_by
        if not partition_col:
            return df
        # Rebalance to avoid writing many small files or sending a skewed partition to one task.
        bucketed_df = df.withColumn("_bucket", expr(self.table.bucket or "0"))
        return bucketed_df.hint("rebalance", partition_col, "_bucket").drop("_bucket")

    def _store(self, df: DataFrame, kept: list[str], batch: int | None) -> None:
        version = self._new_version()
        df.write.parquet(
            (self.location / version).path, partitionBy=self.table.partition_by
        )
        self._commit(kept + self._folders_in(version), batch)

    def _commit(self, entries: list[str], batch: int | None) -> None:
        manifest = {
            "folders": entries,
            "last_batch": self.last_batch() if batch is None else batch,
        }
        self._note(self.version() + 1).create_json(manifest)

    def _join_small_files(self) -> None:
        """Compact small files so the file count scales with data size, not the number of writes."""

        def filter_fragmented_entries(entries: Collection[str]) -> list[str]:
            versions = defaultdict(set)
            for entry in entries:
                versions[self._partition_of(entry)].add(entry.partition("/")[0])
            return [
                e
                for e in entries
                if len(versions[self._partition_of(e)]) > MAX_SMALL_WRITES
            ]

        if fragmented_entries := filter_fragmented_entries(self._entries()):
            reader = self.location.spark.read.option("recursiveFileLookup", True)
            files_df = reader.load(self._addresses(fragmented_entries), "binaryFile")
            small_files_df = files_df.filter(col("length") < _SMALL_FILE_BYTES)
            if to_compact := filter_fragmented_entries(
                _collect_distinct_values(small_files_df, _extract_version_path("path"))
            ):
                df = self._scan(to_compact).hint("rebalance")
                self._write(df, self._without(self._entries(), to_compact))


def _extract_version_path(path_col: str) -> Column:
    return regexp_extract(path_col, ".*/(version=.*)", 1)


def _collect_distinct_values(df: DataFrame, column: Column) -> set[str]:
    return {value for (value,) in df.select(column).distinct().collect()}


@dataclass(frozen=True)
class StreamSink:
    """A table that one stream appends to through Spark's file sink, with exactly-once semantics."""

    location: Location
    table: Table

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream's rows to the table."""
        writer = self.table.conform(stream_df).writeStream.format("parquet")
        writer = writer.option("path", self.location.path)
        return (
            writer.partitionBy(self.table.partition_by)
            if self.table.partition_by
            else writer
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        df = self.location.spark.read.schema(self.table.schema).parquet(
            self.location.path
        )
        return self.table.conform(df)


class Warehouse:
    """Tables grouped by zone under ``root``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root)
            if root
            else get_shared_folder(spark).new_child("warehouse")
        )
        self._opened: dict[str, StoredTable] = {}

    def open(self, table: Table) -> StoredTable:
        """Return a handle to a table, whether or not it has been written yet."""
        stored_table = self._opened.get(table.full_name)
        if stored_table is None or stored_table.table != table:
            stored_table = StoredTable(self.root / table.zone / table.name, table)
            self._opened[table.full_name] = stored_table
        return stored_table

    def sink(self, table: Table) -> StreamSink:
        """Return the sink for a table that is written only by a stream."""
        return StreamSink(self.root / table.zone / table.name, table)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self.open(table).read()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the new snapshot."""
        return self.open(table).replace(df)
