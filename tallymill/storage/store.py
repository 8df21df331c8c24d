"""A directory of Parquet tables with atomic multi-table commits.

Data files are never modified or deleted. A commit writes new directories, called *segments*, and then publishes
a versioned JSON manifest that lists the current segments of every table; file listing within segments is left
to Spark. Readers use the latest manifest, so they never see a partial commit, and an interrupted writer leaves
only unreferenced directories.

A manifest also stores *marks*: progress metadata such as the last committed batch ID. Marks are committed
atomically with the data they describe, so a restarted job can skip exactly the work already completed. A store
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.concurrency import run_concurrently
from tallymill.operators.joins import (
    apply_bloom_filter,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tallymill.settings import SHUFFLE_PARTITIONS, SMALL_TABLE_BYTES
from tallymill.storage.files import FileSystem, join, literal
from tallymill.storage.scratch import materialize, new_scratch_path

MAX_SMALL_SEGMENTS = 32

_COMMITS_FOLDER = "_commits"
_TABLES_FOLDER = "tables"
_PARTITION_COLUMN = "part"
_NUM_KEY_RANGES = 32
_MAX_CARRIED_RANGES = 512


class Segment(NamedTuple):
    """A directory of Parquet files belonging to a table. Its path is relative to the store root."""

    path: str
    size: int
    partition: str | None


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table, replacing the segments in `replaces`.

    `partition` is a non-null string expression. Each value gets its own segment, which can be read or replaced
    independently. Without `partition`, `cluster_by` range-partitions the rows on those columns into a few segments.
    `carried` holds unchanged rows from the replaced segments, which are rewritten without a shuffle. With
    `cluster_by`, their `part` column must identify their key range.
    """

    table: str
    rows: DataFrame
    replaces: Sequence[Segment] = ()
    partition: Column | None = None
    cluster_by: Sequence[str] = ()
    carried: DataFrame | None = None


@dataclass(frozen=True)
class KeyLookupResult:
    """The `rows` of a table that matched a lookup on the `keys` columns, and the segments containing them.

    Unmatched rows from those segments are in `carried` if they keep their key range, and in `others` otherwise.
    """

    table: str
    keys: Sequence[str]
    rows: DataFrame
    others: DataFrame
    carried: DataFrame | None
    segments: Sequence[Segment]

    def replace_with(self, df: DataFrame) -> TableChange:
        """Return a change that replaces the matched rows with `df`."""
        recluster_df = df.unionByName(self.others)
        return TableChange(
            self.table,
            recluster_df,
            self.segments,
            cluster_by=self.keys,
            carried=self.carried,
        )


class Store:
    """The tables under `root` as of the latest commit. Creates a new scratch store if `root` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark)
        self._files = FileSystem(spark)
        self._manifest: dict[str, Any] = {"version": 0, "marks": {}, "tables": {}}
        commits_dir = join(self.root, _COMMITS_FOLDER)
        if latest_commit := self._files.last_match(commits_dir, "[0-9]*.json"):
            self._manifest = json.loads(
                self._files.read_text(join(commits_dir, latest_commit))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def marks(self) -> Mapping[str, Any]:
        return self._manifest["marks"]

    @property
    def tables(self) -> list[str]:
        return list(self._manifest["tables"])

    def segments(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[Segment]:
        """Return a table's current segments, oldest first, optionally filtered by partition."""
        if table not in self:
            return []
        segments = map(Segment._make, self._manifest["tables"][table]["segments"])
        return [
            segment
            for segment in segments
            if partitions is None or segment.partition in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, scanning only the given partitions if specified."""
        return self.read_segments(table, self.segments(table, partitions))

    def read_segments(self, table: str, segments: Sequence[Segment]) -> DataFrame:
        if table not in self:
            raise KeyError(f"no table {table!r} in {self.root}")
        return self._scan(
            StructType.fromJson(self._manifest["tables"][table]["schema"]), segments
        )

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> TableChange:
        """Return a change that appends `df` and compacts small segments in partitions that have too many."""
        max_size = SMALL_TABLE_BYTES.of(self.spark)
        small_segments = [
            segment for segment in self.segments(table) if segment.size <= max_size
        ]
        counts = Counter(segment.partition for segment in small_segments)
        to_compact = [
            segment
            for segment in small_segments
            if counts[segment.partition] >= MAX_SMALL_SEGMENTS
        ]
        if to_compact:
            df = df.unionByName(self.read_segments(table, to_compact).hint("rebalance"))
        return TableChange(table, df, to_compact, partition)

    def replace(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> TableChange:
        """Return a change that overwrites the entire table with `df`."""
        return TableChange(table, df, self.segments(table), partition)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> TableChange:
        """Return a change that upserts `df`, replacing all existing rows with matching keys."""
        if not self.segments(table):
            return TableChange(table, df)
        df = materialize(df)
        return self.find(table, df.select(*keys)).replace_with(df)

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> TableChange:
        """Return a change that merges `df` into a table.

        `combine` receives the union of new and existing rows and returns the rows that replace them. It
        must leave an existing row unchanged unless a new row has the same key.
        """
        segments = self.segments(table)
        if not segments:
            return TableChange(table, combine(df))
        if sum(segment.size for segment in segments) <= SMALL_TABLE_BYTES.of(
            self.spark
        ):
            # Rewriting a small table is cheaper than a key lookup and keeps the file count low.
            return self.replace(table, combine(self.read(table).unionByName(df)))
        lookup = self.find(table, df.select(*keys))
        return lookup.replace_with(combine(lookup.rows.unionByName(df)))

    def find(self, table: str, keys: DataFrame) -> KeyLookupResult:
        """Look up the existing rows that match `keys`.

        The search reads only the key columns, prunes row groups by the range of the first key column, and applies a
        Bloom filter before any shuffle. Segments without matches are untouched, and matched key ranges are not re-sorted.
        """
        leading_key = F.col(keys.columns[0])
        in_range = (
            leading_key.between(
                *keys.agg(F.min(leading_key), F.max(leading_key)).first()
            )
            | leading_key.isNull()
        )
        key_paths_df = (
            self.read(table)
            .filter(in_range)
            .select(*keys.columns, F.col("_metadata.file_path").alias("_path"))
        )
        matched_df = semi_join_null_safe(
            apply_bloom_filter(key_paths_df, keys), keys.distinct()
        )
        key_dirs_df = materialize(
            matched_df.withColumn(
                "_path", F.regexp_replace("_path", "/[^/]*$", "")
            ).distinct()
        )

        matched_dirs = [
            unquote(row[0]) for row in key_dirs_df.select("_path").distinct().collect()
        ]
        segments = [
            segment
            for segment in self.segments(table)
            if any(path.endswith(segment.path) for path in matched_dirs)
        ]
        matched_keys_df = key_dirs_df.drop("_path")
        retained_ranges = self._lasting_ranges(segments)
        candidates_df = materialize(
            apply_bloom_filter(self.read_segments(table, segments), matched_keys_df)
        )
        unmatched_df = anti_join_null_safe(candidates_df, matched_keys_df)
        carried_df = None
        if to_recluster := [
            segment for segment in segments if segment not in retained_ranges
        ]:
            unmatched_df = unmatched_df.unionByName(
                apply_bloom_filter(
                    self.read_segments(table, to_recluster),
                    matched_keys_df,
                    "left_anti",
                )
            )
        if retained_ranges:
            segment_dir = F.substring_index(
                F.substring_index("_metadata.file_path", "/", -3), "/", 2
            )
            ranges_df = self.read_segments(table, retained_ranges).withColumn(
                _PARTITION_COLUMN, F.xxhash64(segment_dir)
            )
            carried_df = apply_bloom_filter(ranges_df, matched_keys_df, "left_anti")
        return KeyLookupResult(
            table,
            keys.columns,
            semi_join_null_safe(candidates_df, matched_keys_df),
            unmatched_df,
            carried_df,
            segments,
        )

    def commit(
        self,
        *changes: TableChange,
        marks: Mapping[str, Any] | None = None,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Atomically apply changes, at most one per table, and update marks.

        `check` validates each table's newly written rows before readers can see them, and raises to abort the commit.
        """
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a commit takes one change per table")
        write_tasks = [partial(self._write, change) for change in changes]
        write_results = list(zip(changes, run_concurrently(self.spark, write_tasks)))
        if check:
            check(
                {
                    change.table: self._scan(change.rows.schema, new_segments)
                    for change, new_segments in write_results
                }
            )

        tables = dict(self._manifest["tables"])
        for change, new_segments in write_results:
            replaced_segments = set(change.replaces)
            retained_segments = [
                segment
                for segment in self.segments(change.table)
                if segment not in replaced_segments
            ]
            tables[change.table] = {
                "schema": change.rows.schema.jsonValue(),
                "segments": retained_segments + new_segments,
            }
        version = self.version + 1
        manifest = {
            "version": version,
            "marks": {**self.marks, **(marks or {})},
            "tables": tables,
        }
        self._files.publish_text(
            join(self.root, _COMMITS_FOLDER, f"{version:012d}.json"),
            json.dumps(manifest),
        )
        self._manifest = manifest

    def obsolete_folders(self) -> list[str]:
        """Return segment paths not referenced by the latest commit, for the owner to delete once readers finish."""
        active_paths = {
            segment.path for table in self.tables for segment in self.segments(table)
        }
        table_dirs = (
            self._subfolders(_TABLES_FOLDER)
            if self._files.exists(join(self.root, _TABLES_FOLDER))
            else ()
        )
        all_segments = (
            segment
            for table_dir in table_dirs
            for output_dir in self._subfolders(table_dir)
            for segment in self._segments_in(output_dir)
        )
        return [
            join(self.root, segment.path)
            for segment in all_segments
            if segment.path not in active_paths
        ]

    def _lasting_ranges(self, segments: Sequence[Segment]) -> list[Segment]:
        """Return the key-range segments to retain, excluding the smallest, which would accumulate unless compacted."""
        ranges = sorted(
            (segment for segment in segments if segment.partition is not None),
            key=lambda segment: segment.size,
        )
        cumulative_sizes = accumulate(segment.size for segment in ranges)
        max_compaction_bytes = SMALL_TABLE_BYTES.of(self.spark)
        return [
            segment
            for segment, total in zip(ranges, cumulative_sizes)
            if total > max_compaction_bytes
        ][-_MAX_CARRIED_RANGES:]

    def _scan(self, schema: StructType, segments: Sequence[Segment]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(literal(join(self.root, segment.path)) for segment in segments)
        )

    def _write(self, change: TableChange) -> list[Segment]:
        """Write a change as new segments, repartitioning first so that tasks do not each add a file to every segment."""
        df, output_dir = change.rows, join(
            _TABLES_FOLDER, change.table, uuid.uuid4().hex
        )
        if change.partition is not None:
            df = df.withColumn(_PARTITION_COLUMN, change.partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            if change.carried is not None:
                df = df.unionByName(
                    change.carried.withColumn(_PARTITION_COLUMN, change.partition)
                )
        elif change.cluster_by:
            tasks_per_range = -(-SHUFFLE_PARTITIONS.of(self.spark) // _NUM_KEY_RANGES)
            sorted_df = df.repartitionByRange(*change.cluster_by).sortWithinPartitions(
                *change.cluster_by
            )
            df = sorted_df.withColumn(
                _PARTITION_COLUMN, F.floor(F.spark_partition_id() / tasks_per_range)
            )
            if change.carried is not None:
                df = df.unionByName(change.carried)
        writer = (
            df.write if df is change.rows else df.write.partitionBy(_PARTITION_COLUMN)
        )
        writer.parquet(join(self.root, output_dir))
        return [
            segment
            for segment in self._segments_in(output_dir)
            if df is change.rows or segment.partition is not None
        ]

    def _subfolders(self, directory: str) -> list[str]:
        return [
            join(directory, entry.name)
            for entry in self._files.list(join(self.root, directory))
        ]

    def _segments_in(self, output_dir: str) -> list[Segment]:
        """Return one segment per partition of an output directory, or a single segment if it has no partitions."""
        dir_names = self._files.matches(
            join(self.root, output_dir), f"{_PARTITION_COLUMN}=*"
        )
        partitions = {
            join(output_dir, name): unquote(name.partition("=")[2])
            for name in dir_names
        } or {output_dir: None}
        return [
            Segment(path, self._files.size(join(self.root, path)), value)
            for path, value in partitions.items()
        ]
