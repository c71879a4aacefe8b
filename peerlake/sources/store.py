"""A set of Parquet tables with atomic multi-table commits.

Each write goes to a new directory, called a part. A small commit file then lists the parts of every
table, so readers see the state either before or after a job, and an interrupted job leaves no
visible rows. Files are never modified or deleted. A store supports one writer at a time.

Rows are sorted by their lookup columns, so a range filter skips most files. A writer compacts a
table's small parts within its own commit to keep the part count low. Once a table has a layout
key, writers also maintain a copy of each large part partitioned by that key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, lru_cache, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerlake.operators.timeline import fits_one_task
from peerlake.parallel import in_parallel
from peerlake.schema import TABLES
from peerlake.school import School
from peerlake.sources import files
from peerlake.sources.layouts import LAYOUT_COLUMNS, KeySet, Layout, write_partitioned
from peerlake.sources.tables import empty_table, table_path

# A table's latest parts are compacted into one once this many are of comparable size.
PARTS_PER_COMPACTION = 6

_VERSION = "_version"
_REMOVED = "_removed"
_LISTING_CACHE_SIZE = 256
_SORT_COLUMNS = {"p2p": ["check_id"], "verter": ["check_id"], "xp": ["check_id"]}
# Tables that are also range-partitioned, so that each file covers a narrow range.
_RANGE_COLUMNS = {"time_tracking": ["visit_date", "id"]}


@dataclass(frozen=True)
class Append:
    """Append rows. Columns that are new to the table are null in existing rows."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert rows, replacing all existing rows with the same key. Only the new rows are written.

    `removes` names a tombstone flag column, which is excluded from the table's schema. A flagged
    row deletes the existing rows for its key and is not inserted.
    """

    rows: DataFrame
    key: Sequence[str]
    removes: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    rows: DataFrame


Change = Append | Upsert | Replace

# A table name and the key columns that a job uses to look up its rows.
Lookup = tuple[str, Sequence[str]]


@dataclass
class Part:
    """One data directory of a table, with its `layouts` by key.

    `rows` is the row count, or None for linked files that haven't been counted yet.
    """

    path: str
    rows: int | None = None
    highest_id: int | None = None
    layouts: dict[str, Layout] = field(default_factory=dict)

    def __post_init__(self):
        self.layouts = {key: Layout(*layout) for key, layout in self.layouts.items()}


@dataclass
class TableFiles:
    """A table's manifest: its parts, oldest first, and its upsert key.

    `changed_at` is a logical timestamp that orders a store's tables by their last change.
    """

    ddl: str
    parts: list[Part] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    laid_out_by: list[str] = field(default_factory=list)
    changed_at: int = 0

    @property
    def stored_ddl(self) -> str:
        return (
            f"{self.ddl}, {_VERSION} int, {_REMOVED} boolean" if self.key else self.ddl
        )


class Store:
    """The tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.Folder(spark, root).path
        self.log = files.CommitLog(spark, self.root)

        @lru_cache(_LISTING_CACHE_SIZE)
        def read_layout(layout: Layout, ddl: str) -> DataFrame:
            """Read a layout. Files are immutable, so a stream lists its partitions only once."""
            columns = [ddl, *(f"{name} int" for name in LAYOUT_COLUMNS)]
            return spark.read.schema(", ".join(columns)).parquet(layout.path)

        self.read_layout = read_layout

    @classmethod
    def create(cls, spark: SparkSession, root: str, source: str | None = None) -> Store:
        """Create a store with the ten core tables, or open the existing store at `root`.

        The tables start empty, or as a shallow clone of `source`: a directory of Parquet tables or
        another store. The clone links to the source's files, without modifying them, until
        `compact` rewrites them into the store. Logs and derived tables aren't cloned.
        """
        store = cls(spark, root)
        if not store.log.latest_version():
            store.snapshot().publish(_build_initial_tables(spark, source))
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Store:
        """Open the store at `root`. Raises `FileNotFoundError` if there is none."""
        store = cls(spark, root)
        if not store.log.latest_version():
            raise FileNotFoundError(f"{root} is not a store")
        return store

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest one. Later commits don't affect it."""
        version = self.log.latest_version() if version is None else version
        if not version:
            return Snapshot(self, 0, {}, {})
        log_entry = self.log.read(version)
        tables = {
            name: TableFiles(
                **table | {"parts": [Part(**part) for part in table["parts"]]}
            )
            for name, table in log_entry["tables"].items()
        }
        return Snapshot(self, version, tables, log_entry["marks"])

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def compact(self, names: Iterable[str] | None = None) -> None:
        """Rewrite each table as a single part, so that no merge is needed on read."""
        snapshot = self.snapshot()
        rewrites = {
            name: Replace(snapshot.table(name)) for name in names or snapshot.tables
        }
        staged = snapshot.stage_all(rewrites)
        for name, table in staged.items():
            table.changed_at = snapshot.tables[name].changed_at
        snapshot.publish(staged)


@dataclass
class Snapshot:
    """One committed version of a store. `marks` track job progress."""

    store: Store
    version: int
    tables: dict[str, TableFiles]
    marks: dict[str, Any]

    @cached_property
    def school(self) -> School:
        return School(
            self.store.spark, lambda name: self.table(name).select(TABLES[name].columns)
        )

    @property
    def school_state(self) -> str:
        """A fingerprint of the ten core tables. Commits to other tables don't change it."""
        paths = [part.path for name in TABLES for part in self.tables[name].parts]
        return hashlib.sha256("\n".join(paths).encode()).hexdigest()

    def table_or_empty(self, name: str, template: DataFrame) -> DataFrame:
        """Return a table, or an empty DataFrame with the schema of `template` if it is missing."""
        return self.table(name) if name in self.tables else template.limit(0)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise ValueError(f"no table {name} among {', '.join(self.tables)}")
        return _drop_internal_columns(self._merged(self.tables[name]))

    def written_here(self, name: str) -> DataFrame:
        """Return the rows this store wrote to a table, excluding those linked from its source."""
        table = self.tables[name]
        return _drop_internal_columns(
            self._merged(replace(table, parts=list(filter(self._owns, table.parts))))
        )

    def not_shared_with(self, other: Snapshot, name: str) -> DataFrame:
        """Return a table's rows, excluding those that `other` reads from the same files."""
        this_table = self.tables[name]
        other_table = other.tables.get(name, TableFiles(this_table.ddl))
        shared = {part.path for part in this_table.parts} & {
            part.path for part in other_table.parts
        }
        if not shared:
            return self.table(name)
        unshared_dfs = [
            self._scan(
                [part for part in table.parts if part.path not in shared], table.ddl
            )
            for table in (this_table, other_table)
        ]
        if key := this_table.key or other_table.key:
            changed_keys = (
                unshared_dfs[0].select(key).union(unshared_dfs[1].select(key))
            )
            return self.table(name).join(changed_keys, key, "left_semi")
        return unshared_dfs[0]

    def touched_by(self, name: str, batch: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose `key` is in `batch`, if the table exists. See `matching`."""
        if name not in self.tables:
            return batch.limit(0)
        return self.matching(name, KeySet(batch.select(*key)))

    def matching(self, name: str, keys: KeySet) -> DataFrame:
        """Semi-join a table with `keys`, using all columns of `keys` as the join key.

        Only files and pages that may contain the keys are read, and only matching rows are merged
        across parts. The join columns must therefore be the same in every version of a row.
        """

        def scan_matching(parts: Sequence[Part], ddl: str) -> DataFrame:
            if not parts:
                return self._scan(parts, ddl)
            unpruned, pruned = [], []
            for part in parts:
                layout = part.layouts.get(",".join(keys.rows.columns))
                if layout and (predicate := keys.in_layout(layout)) is not None:
                    layout_df = self.store.read_layout(layout, ddl)
                    pruned.append(layout_df.where(predicate).drop(*LAYOUT_COLUMNS))
                else:
                    unpruned.append(part)
            df = reduce(DataFrame.union, pruned, self._scan(unpruned, ddl)).where(
                keys.in_ranges()
            )
            return df.join(keys.rows, keys.rows.columns, "left_semi").select(df.columns)

        return _drop_internal_columns(self._merged(self.tables[name], scan_matching))

    def laid_out(self, lookups: Iterable[Lookup]) -> Snapshot:
        """Return a snapshot whose existing tables maintain layouts for `lookups` from now on.

        Adding a layout copies the table's large parts and commits. Table contents don't change.
        """
        missing: dict[str, list[str]] = {}
        for name, columns in lookups:
            if (
                name in self.tables
                and ",".join(columns) not in self.tables[name].laid_out_by
            ):
                missing.setdefault(name, []).append(",".join(columns))
        if not missing:
            return self
        self._count_linked(missing)

        def add_layouts(name: str) -> TableFiles:
            keys = self.tables[name].laid_out_by + missing[name]
            return self._with_layouts(
                name, replace(self.tables[name], laid_out_by=keys)
            )

        return self.publish(
            dict(zip(missing, in_parallel(self.store.spark, add_layouts, missing)))
        )

    def highest_ids(self, names: Sequence[str]) -> dict[str, int | None]:
        """Return the maximum id of each table, or None if it is empty.

        Maximum ids are recorded at write time. Only linked files need a scan, and the next commit
        persists their statistics. The id of a row deleted by an upsert may still count.
        """
        self._count_linked(names)
        return {
            name: max(
                (p.highest_id for p in self.tables[name].parts if p.rows), default=None
            )
            for name in names
        }

    def commit(
        self, changes: Mapping[str, Change], marks: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Write the changes and commit them atomically with the progress marks.

        Raises `ConcurrentWriteError` if this snapshot is no longer the latest.
        """
        return self.publish(self.stage_all(changes), marks)

    def stage_all(self, changes: Mapping[str, Change]) -> dict[str, TableFiles]:
        staged = in_parallel(
            self.store.spark, lambda item: self.stage(*item), changes.items()
        )
        return dict(zip(changes, staged))

    def stage(self, name: str, change: Change) -> TableFiles:
        """Write one change without committing it, and return the resulting table manifest."""
        existing = self.tables.get(name)
        # A cloned store continues the version sequence of the rows that it links to.
        next_version = 1 + max(
            [self.version, *(table.changed_at for table in self.tables.values())]
        )
        df = schema_df = change.rows
        parts, key = [], []
        if existing and not isinstance(change, Replace):
            parts, key = existing.parts, existing.key
            schema_df = self._scan([], existing.ddl).unionByName(
                df, allowMissingColumns=True
            )
        if isinstance(change, Upsert):
            key = list(change.key)
            if change.removes:
                df = df.withColumnRenamed(change.removes, _REMOVED)
                schema_df = schema_df.drop(change.removes)
            df = df.withColumn(_VERSION, F.lit(next_version))
        preserve_order = isinstance(change, Replace) and name not in TABLES
        part = self._write(
            name, df if preserve_order else _sort_for_lookup(name, df, key)
        )
        table = TableFiles(
            ddl=", ".join(
                f"`{column}` {sql_type}" for column, sql_type in schema_df.dtypes
            ),
            parts=[*parts, part] if part.rows else parts,
            key=key,
            laid_out_by=existing.laid_out_by if existing else [],
            changed_at=next_version,
        )
        return self._with_layouts(name, self._folded(name, table))

    def publish(
        self, staged: Mapping[str, TableFiles], marks: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Commit the staged tables and return the new snapshot."""
        tables = {**self.tables, **staged}
        marks = {**self.marks, **(marks or {})}
        manifests = {name: asdict(table) for name, table in tables.items()}
        self.store.log.write(self.version + 1, {"tables": manifests, "marks": marks})
        return Snapshot(self.store, self.version + 1, tables, marks)

    def _owns(self, part: Part) -> bool:
        return part.path.startswith(f"{self.store.root}/") and part.rows is not None

    def _count_linked(self, names: Iterable[str]) -> None:
        parts = [
            part
            for name in names
            for part in self.tables[name].parts
            if part.rows is None
        ]
        scans = [
            self._scan([part], "id bigint").withColumn("part", F.lit(index))
            for index, part in enumerate(parts)
        ]
        if scans:
            stats_df = (
                reduce(DataFrame.union, scans)
                .groupBy("part")
                .agg(F.count("*"), F.max("id"))
            )
            stats_by_part = {index: stats for index, *stats in stats_df.collect()}
            for index, part in enumerate(parts):
                part.rows, part.highest_id = stats_by_part.get(index, (0, None))

    def _merged(
        self,
        table: TableFiles,
        scan: Callable[[Sequence[Part], str], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest rows per key, including tombstones. `scan` may filter whole keys."""
        scan = scan or self._scan
        df = scan(table.parts, table.stored_ddl)
        if not table.key or len(table.parts) < 2:
            return df
        # The first and usually largest part supersedes nothing, so its keys aren't aggregated.
        latest = scan(table.parts[1:], table.stored_ddl).where(F.isnotnull(_VERSION))
        latest = (
            latest.groupBy(table.key)
            .agg(F.max(_VERSION).alias(_VERSION))
            .alias("newest")
        )
        conditions = [f"rows.{column} <=> newest.{column}" for column in table.key]
        conditions.append(f"zeroifnull(rows.{_VERSION}) < newest.{_VERSION}")
        return df.alias("rows").join(
            latest, F.expr(" AND ".join(conditions)), "left_anti"
        )

    def _folded(self, name: str, table: TableFiles) -> TableFiles:
        """Compact the trailing parts, from the first one no larger than all later ones combined.

        Each earlier part is larger than all its successors combined, so the part count and write
        amplification grow only logarithmically with table size.
        """
        for start, part in enumerate(table.parts[: 1 - PARTS_PER_COMPACTION]):
            later_parts = table.parts[start + 1 :]
            if self._owns(part) and part.rows <= sum(p.rows for p in later_parts):
                df = self._merged(replace(table, parts=table.parts[start:]))
                if table.key and not start:
                    df = df.where(f"{_REMOVED} IS NOT TRUE")
                compacted = self._write(name, _sort_for_lookup(name, df, table.key))
                return replace(table, parts=[*table.parts[:start], compacted])
        return table

    def _with_layouts(self, name: str, table: TableFiles) -> TableFiles:
        """Write any missing layouts for a table's parts, skipping parts that fit in one task."""

        def write_missing_layouts(part: Part) -> Part:
            layouts = dict(part.layouts)
            for key in table.laid_out_by:
                if key not in layouts and not fits_one_task(
                    self.store.spark, part.rows
                ):
                    df = self._scan([part], table.stored_ddl)
                    layouts[key] = write_partitioned(
                        df, key.split(","), part.rows, self._new_path(name)
                    )
            return replace(part, layouts=layouts)

        return replace(table, parts=list(map(write_missing_layouts, table.parts)))

    def _new_path(self, name: str) -> str:
        return files.join(
            self.store.root, name, files.unique_name(f"v{self.version + 1}")
        )

    def _scan(self, parts: Sequence[Part], ddl: str) -> DataFrame:
        if not parts:
            return empty_table(self.store.spark, ddl)
        return self.store.spark.read.schema(ddl).parquet(*[part.path for part in parts])

    def _write(self, name: str, df: DataFrame) -> Part:
        path = self._new_path(name)
        metrics = [F.count("*").alias("rows")]
        if "id" in df.columns:
            metrics.append(F.max("id").alias("highest_id"))
        observation = Observation()
        df.observe(observation, *metrics).write.parquet(path)
        return Part(path, **observation.get)


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    if _REMOVED in df.columns:
        df = df.where(f"{_REMOVED} IS NOT TRUE")
    return df.drop(_VERSION, _REMOVED)


def _sort_for_lookup(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    if columns := _RANGE_COLUMNS.get(name):
        return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return df.sortWithinPartitions(*_SORT_COLUMNS.get(name, key or df.columns[:1]))


def _build_initial_tables(
    spark: SparkSession, source: str | None
) -> dict[str, TableFiles]:
    if source is None:
        return {name: TableFiles(table.ddl) for name, table in TABLES.items()}
    source_snapshot = Store(spark, source).snapshot()
    if source_snapshot.version:
        return {name: source_snapshot.tables[name] for name in TABLES}
    return {
        name: TableFiles(
            table.ddl, [Part(table_path(source_snapshot.store.root, name))]
        )
        for name, table in TABLES.items()
    }


def open_school(spark: SparkSession, path: str) -> School:
    """Load the school at `path` from a store's latest snapshot or a directory of Parquet tables."""
    snapshot = Store(spark, path).snapshot()
    return snapshot.school if snapshot.version else School.read(spark, path)
