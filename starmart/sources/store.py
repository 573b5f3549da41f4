"""A store of Parquet tables with atomic commits.

Spark's own append and overwrite leave partial results when a job fails midway. Here every write goes to a new folder
under ``data/`` and becomes visible only once a numbered manifest under ``_versions/`` lists it. Committed files are
never modified or deleted, so readers get snapshot isolation and copying a table is a metadata-only operation.

Model tables stored in the folder as plain ``<name>.parquet`` are read in place.
"""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import null_safe_join
from starmart.schema import SCHEMAS
from starmart.sources.buckets import Buckets
from starmart.sources.filesystem import Folder, FreshFolder, uri_to_path
from starmart.sources.scratch import Scratch, PartitionSpec, write_measured

# The column added by ``read_with_files`` that holds each row's source file.
FILE_COLUMN = "_file"
# Compact a table's latest folders once it ends in this many with fewer than _SMALL_ROW_THRESHOLD rows each.
MOST_SMALL_FOLDERS = 16
_SMALL_ROW_THRESHOLD = 50_000_000

_COMMIT_LOCK = threading.Lock()


class TableNotFoundError(LookupError):
    """The requested table does not exist in the store."""


class ConcurrentModificationError(RuntimeError):
    """Another job modified a table that this job depends on. Nothing was committed; retry the job."""


class WriteResult(NamedTuple):
    """The rows of a write, read back from the output files, and their row count."""

    rows: DataFrame
    row_count: int


class Store:
    """The tables under ``location``. Supports one writing application at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables that is isolated from later commits."""
        return Snapshot(self, self._latest()[1])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits atomically when the ``with`` block exits, or rolls back if it raises."""
        change = self.begin()
        try:
            yield change
        except BaseException:
            change.discard()
            raise
        if change.updates:
            self.publish(change)

    def begin(self) -> "Change":
        return Change(self, self._latest()[1])

    def publish(self, change: "Change") -> None:
        with _COMMIT_LOCK:
            version, tables = self._latest()
            stale = sorted(
                table
                for table in change.used
                if tables.get(table) != change.base.get(table)
            )
            if stale:
                raise ConcurrentModificationError(
                    f"{', '.join(stale)} changed in {self.location} while the job ran"
                )
            # Record the store's own files as relative paths so that the store can be moved.
            tables = _map_table_paths(
                {**tables, **change.updates},
                lambda path: path.removeprefix(f"{self.location}/"),
            )
            self.folder.publish_text(_version_file(version + 1), json.dumps(tables))

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version: superseded data and orphans from aborted jobs.

        They can be deleted while no job is running on the store or a copy of it. Cleanup is left to the operator.
        """
        entries = self._latest()[1].values()
        paths = (
            path.removeprefix(self.folder.path("data/"))
            for entry in entries
            for path in entry["paths"]
        )
        referenced = {path.split("/")[0] for path in paths}
        return [
            self.folder.path(f"data/{name}")
            for name in self.folder.names("data")
            if name not in referenced
        ]

    def _latest(self) -> tuple[int, dict]:
        # Version numbers are contiguous, so binary search finds the latest without a long directory listing.
        low, high = 0, 1
        while self.folder.exists(_version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.folder.exists(_version_file(mid)) else (low, mid)
            )
        tables = json.loads(self.folder.read_text(_version_file(low))) if low else {}
        return low, _map_table_paths(
            tables,
            lambda path: self.folder.path(path) if path.startswith("data/") else path,
        )


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _map_table_paths(tables: dict, convert: Callable[[str], str]) -> dict:
    return {
        table: {**entry, "paths": list(map(convert, entry["paths"]))}
        for table, entry in tables.items()
    }


def _without_files(
    paths: Sequence[str], files: set[str], excluded_files: set[str]
) -> list[str]:
    """Return paths covering ``files`` minus ``excluded_files``. Only affected folders are expanded into files."""
    listed_paths = set(paths)

    def find_listed_path(path: str) -> str:
        return (
            path if path in listed_paths else find_listed_path(path[: path.rindex("/")])
        )

    affected_paths = set(map(find_listed_path, excluded_files))
    remaining_files = sorted(
        file
        for file in files - excluded_files
        if find_listed_path(file) in affected_paths
    )
    return [path for path in paths if path not in affected_paths] + remaining_files


def _manifest_entry(schema: StructType, paths: Sequence[str] = ()) -> dict:
    """Build a table's manifest entry. Writes add ``rows``, ``buckets`` and ``small`` (trailing small folder sizes)."""
    return {
        "schema": schema.toNullable().jsonValue(),
        "paths": list(paths),
        "marks": {},
    }


class Snapshot:
    """One version of a store, with each table's schema, files and load progress markers."""

    def __init__(self, store: Store, tables: dict):
        self.store = store
        self.base = tables

    def _find(self, table: str) -> dict | None:
        if table in self.base:
            return self.base[table]
        if table in SCHEMAS and self.store.folder.exists(f"{table}.parquet"):
            return _manifest_entry(
                SCHEMAS[table], [self.store.folder.path(f"{table}.parquet")]
            )
        return None

    def entry(self, table: str) -> dict:
        entry = self._find(table)
        if entry is None:
            raise TableNotFoundError(
                f"there is no table {table} in {self.store.location}"
            )
        return entry

    def has(self, table: str) -> bool:
        return self._find(table) is not None

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.entry(table)["schema"])

    def paths(self, table: str) -> list[str]:
        """Return the Parquet folders and files that make up the table."""
        return self.entry(table)["paths"]

    def marks(self, table: str) -> dict:
        """Return the progress markers committed with the table's rows, such as the last id or micro-batch written."""
        return self.entry(table)["marks"] if self.has(table) else {}

    def read(self, table: str) -> DataFrame:
        return self.scan(self.schema(table), self.paths(table))

    def read_with_files(self, table: str) -> DataFrame:
        """Read the table with each row's source file, so ``upsert`` and ``rewrite`` can skip the file lookup."""
        file_path = (
            F.lit(None).cast("string")
            if self.is_empty(table)
            else F.col("_metadata.file_path")
        )
        return self.read(table).withColumn(FILE_COLUMN, file_path)

    def buckets(self, table: str) -> Buckets | None:
        """Return the table's bucket spec, or None if the table is missing or not uniformly bucketed."""
        spec = self.entry(table).get("buckets") if self.has(table) else None
        return Buckets(*spec) if spec else None

    def read_bucketed(self, table: str) -> DataFrame:
        """Like ``read``, but use any bucketing so that a join on the bucket key doesn't shuffle the table."""
        buckets = self.buckets(table)
        paths = self.paths(table)
        if buckets is None or len({path.rpartition("/")[0] for path in paths}) != 1:
            return self.read(table)
        return buckets.read(self.store.spark, self.schema(table), paths)

    def split(self, table: str, previous: "Snapshot") -> tuple[DataFrame, DataFrame]:
        """Return the rows present in ``previous`` and the rows appended since. Raise if any files were rewritten."""
        paths = self.paths(table)
        previous_paths = set(previous.paths(table))
        if not previous_paths <= set(paths):
            raise ValueError(f"{table} has been rewritten since that snapshot")
        old_paths = [p for p in paths if p in previous_paths]
        new_paths = [p for p in paths if p not in previous_paths]
        return self.scan(self.schema(table), old_paths), self.scan(
            self.schema(table), new_paths
        )

    def count(self, table: str) -> int:
        """Return the row count. Writes record it in the manifest, so a table scan is rarely needed."""
        known_count = self._known_count(table)
        return self.read(table).count() if known_count is None else known_count

    def _known_count(self, table: str) -> int | None:
        return 0 if self.is_empty(table) else self.entry(table).get("rows")

    def is_empty(self, table: str) -> bool:
        """Return whether the table has no files, using metadata only."""
        return not self.paths(table)

    def scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            ]
            return spark.range(1).selectExpr(*null_exprs).limit(0)
        return (
            spark.read.schema(schema)
            .options(recursiveFileLookup=True, ignoreMissingFiles=False)
            .parquet(*paths)
        )


class Change(Snapshot):
    """A transaction: a snapshot plus its own uncommitted writes, so a job can validate results before committing."""

    def __init__(self, store: Store, tables: dict):
        super().__init__(store, tables)
        self.updates: dict[str, dict] = {}
        self.used: set[str] = set()
        self._folders: list[FreshFolder] = []
        self._counted: dict[str, int] = {}

    def _find(self, table: str) -> dict | None:
        self.used.add(table)
        return self.updates.get(table) or super()._find(table)

    def _update(self, table: str, **fields) -> None:
        self.updates[table] = {**self.entry(table), **fields}
        if self.updates[table] == self.base.get(table):
            del self.updates[table]

    def count(self, table: str) -> int:
        self._counted[table] = super().count(table)
        return self._counted[table]

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(table):
            self.updates[table] = _manifest_entry(schema)

    def create_tables(self, tables: Iterable[str]) -> None:
        """Create the given model tables if they don't exist."""
        for table in tables:
            self.create(table, SCHEMAS[table])

    def mark(self, table: str, **marks) -> None:
        self._update(table, marks={**self.marks(table), **marks})

    def copy(self, source: Snapshot, table: str, name: str | None = None) -> None:
        """Shallow clone a table from ``source``, optionally under a new ``name``. Both share the same data files."""
        self.used.add(name or table)
        self.updates[name or table] = {**source.entry(table), "small": []}

    def keep_columns(self, table: str, columns: Sequence[str]) -> None:
        """Drop all but ``columns`` from the table's schema, without rewriting its files."""
        pruned_schema = StructType([self.schema(table)[name] for name in columns])
        self._update(table, schema=pruned_schema.jsonValue())

    def append(
        self, table: str, rows: DataFrame, split_by: PartitionSpec = None
    ) -> WriteResult:
        """Append rows to a table, creating it if needed. New columns extend the schema and are null in older rows."""
        self.create(table, rows.schema)
        missing_cols = {
            (field.name, field.dataType.simpleString()) for field in self.schema(table)
        } - set(rows.dtypes)
        if missing_cols:
            raise ValueError(
                f"rows for {table} lack the columns {sorted(missing_cols)}"
            )
        small = self.entry(table).get("small", [])
        rows_before = self._counted.get(table, self._known_count(table))
        result = self._write(table, rows, self.paths(table), split_by)
        if result.row_count:
            small = (
                [*small, result.row_count]
                if result.row_count < _SMALL_ROW_THRESHOLD
                else []
            )
            if len(small) >= MOST_SMALL_FOLDERS and not isinstance(split_by, Column):
                small = self._merge_latest(table, small)
            self._update(
                table,
                small=small,
                rows=None if rows_before is None else rows_before + result.row_count,
            )
        return result

    def replace(
        self, table: str, rows: DataFrame, split_by: PartitionSpec = None
    ) -> WriteResult:
        """Overwrite the table's data and schema with ``rows``, partitioned or bucketed according to ``split_by``."""
        self.create(table, rows.schema)
        return self._write(table, rows, [], split_by)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        split_by: PartitionSpec = None,
    ) -> None:
        """Upsert ``rows`` on ``keys``, rewriting only the files that contain matching rows.

        ``rows`` is read several times and should be materialized. If it has no ``FILE_COLUMN``, the table is scanned
        to find the affected files. Without ``split_by``, the new files are range-partitioned by key.
        """
        target = self.read_with_files(table)
        matches = (
            rows
            if FILE_COLUMN in rows.columns
            else null_safe_join(target.select(*keys, FILE_COLUMN), rows, keys, "semi")
        )

        def merge_rows(old_df: DataFrame) -> DataFrame:
            merged_df = null_safe_join(old_df, rows.select(*keys), keys, "anti").union(
                rows.select(*old_df.columns)
            )
            return (
                merged_df.repartitionByRange(*keys) if split_by is None else merged_df
            )

        self.rewrite(table, matches, merge_rows, split_by)

    def rewrite(
        self,
        table: str,
        hits: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        split_by: PartitionSpec = None,
    ) -> None:
        """Rewrite the files listed in the ``FILE_COLUMN`` of ``hits`` by applying ``transform`` to their rows."""
        target = self.read(table)
        touched_files = {
            uri_to_path(uri)
            for (uri,) in hits.select(FILE_COLUMN).dropna().distinct().collect()
        }
        untouched_paths = _without_files(
            self.paths(table), set(map(uri_to_path, target.inputFiles())), touched_files
        )
        self._write(
            table,
            transform(self.scan(target.schema, sorted(touched_files))),
            untouched_paths,
            split_by,
        )

    def discard(self) -> None:
        for folder in self._folders:
            folder.remove()

    def _merge_latest(self, table: str, small: list[int]) -> list[int]:
        """Compact the latest folders. To limit write amplification, stop at one larger than all later ones combined."""
        num_folders = 2
        while num_folders < len(small) and small[-num_folders - 1] <= sum(
            small[-num_folders:]
        ):
            num_folders += 1
        paths = self.paths(table)
        buckets = self.buckets(table)
        row_count = sum(small[-num_folders:])
        rows = self.scan(self.schema(table), paths[-num_folders:])
        self._write(
            table,
            buckets.deal(rows) if buckets else rows,
            paths[:-num_folders],
            buckets,
        )
        return (
            [*small[:-num_folders], row_count]
            if row_count < _SMALL_ROW_THRESHOLD
            else []
        )

    def _write(
        self, table: str, rows: DataFrame, kept: list[str], split_by: PartitionSpec
    ) -> WriteResult:
        folder = FreshFolder(self.store.spark, self.store.folder.path("data"), table)
        self._folders.append(folder)
        row_count = write_measured(
            rows, folder.location, {"rows": F.count("*")}, split_by
        )["rows"]
        if not row_count:
            folder.remove()
        new_paths = [folder.location] if row_count else []
        if kept + new_paths != self.paths(table):
            self._counted.pop(table, None)
            is_bucketed = isinstance(split_by, Buckets) and (
                not kept or split_by == self.buckets(table)
            )
            buckets = list(split_by) if is_bucketed else None
            self._update(
                table,
                paths=kept + new_paths,
                rows=None if kept else row_count,
                small=[],
                buckets=buckets,
            )
        self._update(table, schema=_manifest_entry(rows.schema)["schema"])
        return WriteResult(self.scan(rows.schema, new_paths), row_count)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the latest version of a table under ``location``."""
    return Store(spark, location).read(table)


def create_working_copy(
    spark: SparkSession, location: str | None = None, tables: Iterable[str] = ()
) -> Store:
    """Create a writable scratch store with shallow clones of ``tables`` from ``location``. No data is copied."""
    working_copy = Store(spark, Scratch(spark, "store").location)
    if location is not None:
        source = Store(spark, location).snapshot()
        with working_copy.change() as change:
            for table in tables:
                change.copy(source, table)
    return working_copy
