"""Copy-on-write Parquet tables that are updated incrementally, one batch at a time.

A keyed table is hash-partitioned into buckets on its first key column, and sorted by key within
each bucket. A batch reads only the buckets its keys fall in, is merged into them with a join or an
aggregation, and rewrites them. A table without a key is append-only.

Files are never overwritten or moved. A commit is published by writing one small manifest that lists
the current directories, so it is atomic across all tables of a store, even on an object store.
"""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmate.functions.keys import hash_bucket
from shelfmate.operators.joins import anti_join, semi_join
from shelfmate.session import BUCKET_BYTES, run_concurrently
from shelfmate.sources.folders import Folder, writer_without_success_marker
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.sizes import union_by_position, known, project, aggregate_by_keys

MANIFEST_NAME_FORMAT = "{:010d}.json"
BUCKET_COLUMN = "_bucket"
# The commit that last wrote a row.
COMMIT_COLUMN = "_commit"
# Caps the directory list in the manifest. Beyond this limit, buckets grow in size instead.
MAX_BUCKETS = 100_000
# Up to this many lookup keys are collected and pushed down to the Parquet reader as a filter.
MAX_FILTER_KEYS = 200
# Approximate ratio of in-memory size to on-disk size.
COMPRESSION_RATIO = 3


class Change(NamedTuple):
    """The changes that one commit applies to a table keyed by ``key``.

    ``upserted`` rows replace all existing rows with the same key, ``removed`` keys have their
    existing rows deleted, and ``appended`` rows are inserted as is. After its initial load, an
    aggregate table accepts only ``increments``, which are added to the row with the same key; a row
    whose totals all reach zero is deleted.
    """

    key: Sequence[str] = ()
    upserted: DataFrame | None = None
    appended: DataFrame | None = None
    increments: DataFrame | None = None
    removed: DataFrame | None = None

    def stored(self) -> "Change":
        return Change(self.key, *(df and materialize(df) for df in self[1:]))

    def keys(self, *dfs: DataFrame | None) -> DataFrame | None:
        key_dfs = [project(df, *self.key) for df in dfs if df]
        return union_by_position(*key_dfs) if key_dfs else None

    def applied_to(self, existing: DataFrame | None, commit: int) -> DataFrame:
        """Merge the change into the existing rows, if any."""
        if existing and (keys_to_delete := self.keys(self.upserted, self.removed)):
            existing = anti_join(existing, keys_to_delete)
        incoming = (self.upserted, self.appended, self.increments)
        dfs = [
            existing,
            *(df and df.withColumn(COMMIT_COLUMN, lit(commit)) for df in incoming),
        ]
        merged = reduce(DataFrame.unionByName, filter(None, dfs))
        if not self.increments:
            return merged
        sum_exprs = {
            name: f"sum({name})"
            for name in merged.drop(*self.key, COMMIT_COLUMN).columns
        }
        totals = aggregate_by_keys(
            merged, *self.key, **sum_exprs, **{COMMIT_COLUMN: f"max({COMMIT_COLUMN})"}
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in sum_exprs))


class TableLayout(NamedTuple):
    """A table's physical layout: a directory per bucket (None if empty), or per batch if unkeyed."""

    schema: dict
    key: list[str]
    folders: list[str | None]
    n_bytes: int = 0

    def first_key(self) -> Column:
        return col(self.key[0]).try_cast(
            StructType.fromJson(self.schema)[self.key[0]].dataType
        )

    def bucket(self) -> Column:
        return hash_bucket(len(self.folders), self.first_key()).alias(BUCKET_COLUMN)

    def buckets_of(self, keys: DataFrame) -> list[int]:
        if len(self.folders) == 1:
            return [0]
        return [row[0] for row in keys.select(self.bucket()).distinct().collect()]


class TableStore:
    """A group of tables under one directory. Supports a single writer at a time.

    A table is rebucketed whenever its average bucket exceeds twice the session's target bucket
    size, so the cost of a small batch does not grow with the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._notes = self.folder / "_commits"

    def has(self, name: str) -> bool:
        return name in self._layouts()

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there is none. Commits are numbered from 1."""
        return max(
            (int(name.removesuffix(".json")) for name in self._notes.names("0")),
            default=0,
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed streaming batch, or -1 if there is none."""
        return self._note()["batch"]

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        like: DataFrame | None = None,
        as_of: int | None = None,
        pending: Change | None = None,
    ) -> DataFrame:
        """Read a table as of a commit (the latest by default), with any ``pending`` change applied.

        The result is semi-joined with ``matching`` on all of its columns, which must be a subset of
        the key and include the first key column. The scan is pruned to the matching buckets and,
        for a small number of keys, to the row groups and pages that can contain them. A table that
        was never written reads as empty with the schema of ``like``.
        """
        layout = self._layouts(as_of).get(name)
        if not layout and not pending:
            if like is None:
                raise FileNotFoundError(f"{self.folder.path} holds no table {name!r}")
            return like.limit(0)
        df = layout and self._scan_for(layout, matching)
        df = pending.applied_to(df, 0) if pending else df
        return (semi_join(df, matching) if matching else df).drop(COMMIT_COLUMN)

    def written_since(self, name: str, commit: int) -> DataFrame:
        """Read the current rows of a table that were inserted or updated after ``commit``."""
        layout = self._layouts()[name]
        old_layout = self._layouts(commit).get(name)
        new_folders = set(layout.folders) - set(
            old_layout.folders if old_layout else ()
        )
        return (
            self._scan(layout, new_folders)
            .filter(col(COMMIT_COLUMN) > commit)
            .drop(COMMIT_COLUMN)
        )

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._scan(self._layouts()[name], []).drop(COMMIT_COLUMN)

    def commit(
        self,
        changes: Mapping[str, Change],
        batch_id: int | None = None,
        after: int | None = None,
    ) -> int:
        """Apply changes to several tables atomically, and return the latest commit number.

        ``after`` is the base commit that the changes were computed from. If another writer has
        committed since then, this fails without changing any table.
        """
        after = self.last_commit() if after is None else after
        if not changes:
            return after
        layouts = self._layouts(after)
        commit_number = after + 1
        commit_dir = f"commit-{commit_number:010d}-{uuid.uuid4().hex[:12]}"
        manifest_name = MANIFEST_NAME_FORMAT.format(commit_number)
        writes = [
            partial(
                self._write,
                layouts.get(name),
                change,
                commit_number,
                f"{commit_dir}/{name}",
            )
            for name, change in changes.items()
        ]
        try:
            layouts.update(zip(changes, run_concurrently(self.spark, writes)))
            (self._notes / manifest_name).refuse_existing()
        except Exception:
            (self.folder / commit_dir).remove()
            raise
        tables = {name: layout._asdict() for name, layout in layouts.items()}
        batch_id = self._note(after)["batch"] if batch_id is None else batch_id
        self._notes.write_note(
            manifest_name, json.dumps({"batch": batch_id, "tables": tables})
        )
        return commit_number

    def obsolete_paths(self) -> list[str]:
        """List the directories the latest commit does not use, for a retention job to delete."""
        live_paths = {
            folder for layout in self._layouts().values() for folder in layout.folders
        }
        ancestors = {
            folder.rsplit("/", n)[0]
            for folder in filter(None, live_paths)
            for n in (1, 2)
        }

        def find_obsolete(path: str) -> list[str]:
            if path in ancestors:
                children = (f"{path}/{name}" for name in (self.folder / path).names())
                return [
                    obsolete for child in children for obsolete in find_obsolete(child)
                ]
            return [] if path in live_paths else [(self.folder / path).path]

        in_flight_prefix = f"commit-{self.last_commit() + 1:010d}"
        commit_dirs = (
            name for name in self.folder.names("commit-") if name < in_flight_prefix
        )
        return [
            obsolete
            for commit_dir in commit_dirs
            for obsolete in find_obsolete(commit_dir)
        ]

    def _write(
        self, layout: TableLayout | None, change: Change, commit_number: int, path: str
    ) -> TableLayout:
        """Write one table's changes for a commit, and return the table's new layout."""
        affected_buckets, existing = [0], None
        if layout and layout.key:
            change = change.stored()
            affected_buckets = layout.buckets_of(change.keys(*change[1:]))
            existing = self._scan(
                layout, (layout.folders[bucket] for bucket in affected_buckets)
            )
        df = change.applied_to(existing, commit_number)
        key = list(change.key)
        schema = df.schema.toNullable().jsonValue()
        layout = layout or TableLayout(
            schema, key, [None] * self._first_buckets(change) if key else []
        )
        df = df.to(StructType.fromJson(layout.schema))
        if not layout.key:
            writer_without_success_marker(df).parquet((self.folder / path).path)
            return layout._replace(folders=[*layout.folders, path])

        layout = self._replace_buckets(layout, affected_buckets, df, path)
        target_buckets = self._buckets_for(layout.n_bytes)
        if target_buckets <= 2 * len(layout.folders):
            return layout
        df = self._scan(layout, layout.folders)
        resized_layout = TableLayout(layout.schema, layout.key, [None] * target_buckets)
        resized_layout = self._replace_buckets(
            resized_layout, [], df, f"{path}-{target_buckets}"
        )
        (self.folder / path).remove()
        return resized_layout

    def _buckets_for(self, n_bytes: float) -> int:
        return min(math.ceil(n_bytes / BUCKET_BYTES.get(self.spark)), MAX_BUCKETS)

    def _first_buckets(self, change: Change) -> int:
        """Choose a new table's bucket count from its measured size, to avoid writing it twice."""
        incoming = filter(None, (change.upserted, change.appended, change.increments))
        measured_bytes = sum(
            stats.ceiling.bytes for stats in map(known, incoming) if stats.exact
        )
        return max(1, self._buckets_for(measured_bytes / COMPRESSION_RATIO))

    def _replace_buckets(
        self, layout: TableLayout, buckets: list[int], df: DataFrame, path: str
    ) -> TableLayout:
        """Replace the given buckets with ``df``. A skewed bucket is written by several tasks."""
        folder = self.folder / path
        folders = list(layout.folders)
        bucketed = df.select("*", layout.bucket()).hint("rebalance", BUCKET_COLUMN)
        writer = writer_without_success_marker(
            bucketed.sortWithinPartitions(BUCKET_COLUMN, *layout.key)
        ).partitionBy(BUCKET_COLUMN)
        writer.parquet(folder.path)
        n_bytes = layout.n_bytes + folder.usage()[1]
        for bucket in filter(folders.__getitem__, buckets):
            n_bytes -= (self.folder / folders[bucket]).usage()[1]
            folders[bucket] = None
        for name in folder.names(BUCKET_COLUMN):
            folders[int(name.partition("=")[2])] = f"{path}/{name}"
        return layout._replace(folders=folders, n_bytes=n_bytes)

    def _scan_for(self, layout: TableLayout, keys: DataFrame | None) -> DataFrame:
        """Scan a table for ``keys`` with bucket pruning and pushdown. May return extra rows."""
        if keys is None or len(layout.folders) == 1:
            return self._scan(layout, layout.folders)
        lookup_keys = keys.select(layout.first_key(), layout.bucket()).distinct()
        bucket_by_key = dict(lookup_keys.limit(MAX_FILTER_KEYS + 1).collect())
        if len(bucket_by_key) > MAX_FILTER_KEYS:
            return self._scan(
                layout, (layout.folders[bucket] for bucket in layout.buckets_of(keys))
            )
        df = self._scan(
            layout, {layout.folders[bucket] for bucket in bucket_by_key.values()}
        )
        return df.filter(_any_of([col(layout.key[0]) == key for key in bucket_by_key]))

    def _scan(self, layout: TableLayout, folders: Iterable[str | None]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{folder}" for folder in sorted(filter(None, folders))
        ]
        reader = self.spark.read.schema(StructType.fromJson(layout.schema))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _note(self, commit_number: int | None = None) -> dict:
        commit_number = self.last_commit() if commit_number is None else commit_number
        if not commit_number:
            return {"batch": -1, "tables": {}}
        return json.loads(
            self._notes.read_note(MANIFEST_NAME_FORMAT.format(commit_number))
        )

    def _layouts(self, commit_number: int | None = None) -> dict[str, TableLayout]:
        return {
            name: TableLayout(**entry)
            for name, entry in self._note(commit_number)["tables"].items()
        }


def _any_of(predicates: list[Column]) -> Column:
    """Combine predicates in a balanced ``OR`` tree.

    ``IN`` is avoided because Parquet would not skip the pages between the keys.
    """
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])


class IncrementalTables(ABC):
    """Base class for tables that are maintained incrementally from a batch or streaming feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)
        # The streaming checkpoint is stored with the tables, as neither is usable without the other.
        self.checkpoint = self.store.folder / "checkpoint"

    @abstractmethod
    def changes(self, batch: DataFrame) -> dict[str, Change]:
        """Compute the changes that a batch makes to each table, given its current rows."""

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> int:
        """Apply a batch to all tables atomically, and return the latest commit number."""
        base_commit = self.store.last_commit()
        with scratch_scope(self.store.spark):
            return self.store.commit(self.changes(batch), batch_id, base_commit)
