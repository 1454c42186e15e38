"""Keyed Parquet tables with atomic writes.

Plain Parquet has no ``MERGE`` and no transactions, so each write goes to a new directory and a
small commit file then lists the directories that make up the table::

    <path>/data/write_id=<id>/period=<day, month or "all">/*.parquet     one "segment"
    <path>/commits/<version>.json

Readers use the latest commit, so a failed write is never visible and needs no cleanup. Data files
are immutable. A table supports one writer at a time, which also compacts small segments as they
accumulate, so a stream can write every minute indefinitely.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.session import cached, get_parallelism
from quoteloom.sources.commits import (
    CommitLog,
    Snapshot,
    period_of,
    get_segment_periods,
    filter_segments,
)
from quoteloom.sources.files import Folder

Precedence = Callable[[Column, Column], Column]
"""Update condition: given incoming and stored row structs, whether to replace the stored row."""

# Partition value for rows with a null period; it sorts after every day and month.
UNDATED = "undated"

_UNPARTITIONED = "all"

# A write compacts a partition's segments under _SMALL_BYTES once there are at least PILE of them.
_SMALL_BYTES = 64 * 1024 * 1024
PILE = 16

# Target number of rows per file after compaction.
ROWS_PER_FILE = 4_000_000

# Partitions of at least this size are filtered with broadcast keys to avoid a shuffle.
# The total size of those keys is capped at _BROADCAST_KEY_BYTES.
_LARGE_BYTES = 64 * 1024 * 1024
_BROADCAST_KEY_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Changes:
    """Incremental changes to a table since the version a consumer last processed.

    Attributes:
        version: the last table version included in the changes.
        rows: each inserted or updated row, once. Revised partitions may include unchanged rows.
        periods: the partitions that changed.
        revised: the changed partitions in which existing rows were updated or deleted.
    """

    version: int
    rows: DataFrame
    periods: set[str]
    revised: set[str]


class Table:
    """A table at ``path`` with a fixed ``schema`` (DDL) and a unique, non-null ``key``.

    ``period`` is the partition expression, usually a date. It must depend only on the key columns,
    so that keyed writes can prune partitions. Before a write, rows are rebalanced into a few large
    files per partition, unless ``prearranged`` indicates they are already distributed that way.
    During auto-compaction, ``merge`` may combine rows into a smaller, equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        period: Column | None = None,
        prearranged: bool = False,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._period = period
        self._prearranged = prearranged
        self._merge = merge
        self._folder = Folder(spark, path)
        self._commits = CommitLog(self._folder)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table for reading, using the schema of its latest commit."""
        latest = cls(spark, path, "").snapshot()
        if not latest.version:
            raise FileNotFoundError(f"no table has been committed at {path}")
        return cls(spark, path, latest.schema)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def extended(self, columns: str) -> Table:
        """Return this table with additional columns, given as DDL."""
        schema = f"{self.schema}, {columns}"
        return Table(
            self.spark, self.path, schema, self.key, self._period, self._prearranged
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        return (
            self._commits.latest() if version is None else self._commits.load(version)
        )

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def is_empty(self) -> bool:
        return not self.snapshot().segments

    def read(
        self, periods: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read some or all partitions. Later commits do not affect the returned DataFrame."""
        return self._conform(
            self._scan(filter_segments(self.snapshot(version).segments, periods))
        )

    def changes_for(self, downstream: Table) -> Changes | None:
        """Return the changes ``downstream`` has not yet processed, or None if it is up to date.

        Pass ``Changes.version`` as ``position`` to the next downstream write. Rows and position
        are then committed atomically, so reruns are idempotent.
        """
        return self.changes_since(downstream.snapshot().position)

    def changes_since(self, since: int) -> Changes | None:
        """Return the changes after version ``since``, or None if that is the latest version."""
        latest = self.snapshot()
        if since > latest.version:
            raise ValueError(f"{self.path} has no version {since}; was it rebuilt?")
        if since == latest.version:
            return None
        if since == 0:
            revised, segments = set(), list(latest.segments)
        else:
            commits = [
                self.snapshot(version)
                for version in range(since + 1, latest.version + 1)
            ]
            revised = {period for commit in commits for period in commit.revised}
            added = {segment for commit in commits for segment in commit.added}
            unprocessed = set(latest.segments) - set(self.snapshot(since).segments)
            segments = filter_segments(
                added, get_segment_periods(added) - revised
            ) + filter_segments(unprocessed, revised)
        rows = self._conform(self._scan(segments))
        return Changes(
            latest.version, rows, get_segment_periods(segments) | revised, revised
        )

    def period(self) -> Column:
        """Return each row's partition value as a string column."""
        if self._period is None:
            return F.lit(_UNPARTITIONED)
        return F.coalesce(self._period.cast("string"), F.lit(UNDATED))

    def periods_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values for the keys in ``rows``."""
        if self._period is None:
            return {_UNPARTITIONED}
        return {period for (period,) in rows.select(self.period()).distinct().collect()}

    def around(self, rows: DataFrame) -> DataFrame:
        """Return join candidates: a superset of the stored rows whose key appears in ``rows``."""
        return self._conform(self._near(self.snapshot(), rows))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``.

        With the table on the left of the join, Spark need not shuffle it when ``rows`` is small.
        """
        return self.around(rows).join(rows.select(*self.key), self.key, "left_semi")

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append rows whose keys are known to be new."""
        self.commit(self._stage(self.snapshot(), rows, [], position))

    def insert_absent(self, rows: DataFrame, position: int | None = None) -> None:
        """Insert new keys without updating existing rows. ``rows`` must be unique by key."""
        if self.is_empty():
            self.append(rows, position)
            return
        with cached(rows):
            self.append(rows.join(self.matching(rows), self.key, "left_anti"), position)

    def upsert(
        self,
        rows: DataFrame,
        precedence: Precedence | None = None,
        drop: DataFrame | None = None,
        position: int | None = None,
    ) -> None:
        """Insert new keys and update changed rows. ``rows`` must be unique by key.

        If ``precedence`` is given, a stored row is updated only when that condition holds.
        ``drop`` contains the keys to delete, none of which may appear in ``rows``.
        """
        self.commit(self.stage_upsert(rows, precedence, drop, position))

    def stage_upsert(
        self,
        rows: DataFrame,
        precedence: Precedence | None = None,
        drop: DataFrame | None = None,
        position: int | None = None,
    ) -> Snapshot:
        """Write an upsert's data files, which are not visible until the snapshot is committed.

        Only segments with updates or deletes are rewritten, so inserts cost no more than an append.
        """
        base, rows = self.snapshot(), self._conform(rows)
        if not base.segments:
            return self._stage(base, rows, [], position)
        source = self._keyed(rows, "_incoming")
        if drop is not None:
            source = source.unionByName(
                drop.select(*self.key), allowMissingColumns=True
            )
        replace_condition = _should_replace(precedence)

        with (
            cached(source.withColumn("_claimed", F.lit(True))) as source,
            cached(self._contested(base, source, replace_condition)) as matched,
        ):
            affected_segments = matched.filter("_beaten").select("_segment").distinct()
            outdated = [segment for (segment,) in affected_segments.collect()]
            unchanged_keys = matched.filter(~F.col("_segment").isin(outdated)).select(
                *self.key
            )
            merged = self._merged(
                outdated,
                source.join(unchanged_keys, self.key, "left_anti"),
                replace_condition,
            )
            return self._stage(base, merged, outdated, position)

    def replace(
        self,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        position: int | None = None,
    ) -> None:
        """Overwrite some or all partitions with ``rows``, leaving the others unchanged."""
        base = self.snapshot()
        staged = self._stage(
            base, rows, filter_segments(base.segments, periods), position
        )
        if periods is not None and (
            unexpected_periods := get_segment_periods(staged.added) - set(periods)
        ):
            raise ValueError(
                f"rows fall outside the periods to replace: {sorted(unexpected_periods)}"
            )
        self.commit(staged)

    def layout(self) -> DataFrame:
        """Return the number of ``rows`` and ``files`` in each ``period``."""
        row_locations = (
            self.read()
            .select(self.period(), F.input_file_name())
            .toDF("period", "file")
        )
        return row_locations.groupBy("period").agg(
            F.count("*").alias("rows"), F.count_distinct("file").alias("files")
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact partitions with more files than needed. Downstream consumers see no changes."""
        base = self.snapshot()
        layout = self.layout().withColumn(
            "needed", F.ceil(F.col("rows") / rows_per_file)
        )
        target_files = dict(
            layout.filter("files > needed").select("period", "needed").collect()
        )
        if not target_files:
            return
        num_files = F.map_from_arrays(
            F.lit(list(target_files)), F.lit(list(target_files.values()))
        )[self.period()]
        to_compact = filter_segments(base.segments, target_files)
        rows = self._scan(to_compact).repartition(
            min(sum(target_files.values()), get_parallelism(self.spark)),
            self.period(),
            F.pmod(F.xxhash64(*self.key), num_files),
        )
        segments = _exclude_segments(base.segments, to_compact) | self._write(
            rows, rebalance=False
        )
        self.commit(Snapshot(base.version + 1, self.schema, segments, base.position))

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List deletable data directories: those unreferenced by the last ``keep_versions`` commits.

        Call only between writes: an in-progress write is indistinguishable from a failed one.
        """
        latest = self.snapshot().version
        retained = map(
            self.snapshot, [*range(max(1, latest - keep_versions + 1), latest), latest]
        )
        referenced = {
            segment
            for snapshot in retained
            for segment in [*snapshot.segments, *snapshot.added]
        }
        write_dirs = self._folder.names("data") if self._folder.exists("data") else []
        all_segments = (
            segment
            for write_dir in write_dirs
            for segment in self._segments_of(write_dir)
        )
        return [
            f"{self.path}/data/{segment}"
            for segment in all_segments
            if segment not in referenced
        ]

    def commit(self, staged: Snapshot) -> None:
        """Commit a staged snapshot; raises ``FileExistsError`` on a concurrent write conflict."""
        self._commits.add(staged)

    def _near(self, base: Snapshot, rows: DataFrame) -> DataFrame:
        """Scan only the partitions that ``rows`` belong to.

        Late-arriving rows are few but span many large partitions. Those partitions are prefiltered
        with a broadcast semi join on the key, so a subsequent join shuffles very little data.
        """
        if self._period is None or not base.segments:
            return self._scan(list(base.segments))
        key_size = F.sum(F.octet_length(F.concat_ws(" ", *self.key)))
        key_bytes = dict(rows.groupBy(self.period()).agg(key_size).collect())
        broadcast_periods = _select_broadcast_periods(base, key_bytes)
        unfiltered = self._scan(
            filter_segments(base.segments, key_bytes.keys() - broadcast_periods)
        )
        if not broadcast_periods:
            return unfiltered
        keys = F.broadcast(
            rows.filter(self.period().isin(broadcast_periods)).select(*self.key)
        )
        filtered = self._scan(filter_segments(base.segments, broadcast_periods)).join(
            keys, self.key, "left_semi"
        )
        return unfiltered.unionByName(filtered)

    def _contested(
        self, base: Snapshot, source: DataFrame, replace_condition: Column
    ) -> DataFrame:
        """Return each matched stored row's key and segment; ``_beaten`` flags updates and deletes."""
        joined = self._keyed(self._near(base, source), "_stored", "_segment").join(
            source, self.key
        )
        return joined.select(*self.key, "_segment", replace_condition.alias("_beaten"))

    def _merged(
        self, segments: Sequence[str], source: DataFrame, replace_condition: Column
    ) -> DataFrame:
        """Apply the inserts, updates and deletes in ``source`` to the rows of ``segments``.

        Each key is resolved once, in this join. Keys therefore stay unique even if an executor
        is lost and ``source`` is recomputed with slightly different floating-point values.
        """
        joined = self._keyed(self._scan(segments), "_stored").join(
            source, self.key, "full"
        )
        row = F.when(replace_condition, F.col("_incoming")).otherwise(F.col("_stored"))
        return (
            joined.select(row.alias("row"))
            .filter(F.col("row").isNotNull())
            .select("row.*")
        )

    def _keyed(
        self, rows: DataFrame, struct_name: str, *extra_columns: str
    ) -> DataFrame:
        """Select the key, the full row as a struct named ``struct_name``, and any extra columns."""
        return rows.select(
            *self.key, F.struct(*self._fields.names).alias(struct_name), *extra_columns
        )

    def _stage(
        self, base: Snapshot, rows: DataFrame, outdated: list[str], position: int | None
    ) -> Snapshot:
        added = self._write(rows, rebalance=not self._prearranged)
        return Snapshot(
            version=base.version + 1,
            schema=self.schema,
            segments=self._packed(_exclude_segments(base.segments, outdated) | added),
            position=base.position if position is None else position,
            added=list(added),
            revised=sorted(get_segment_periods(outdated)),
        )

    def _packed(self, segments: dict[str, int]) -> dict[str, int]:
        """Compact small segments into one in each partition that has at least ``PILE`` of them."""
        small_segments = [
            segment for segment, size in segments.items() if size < _SMALL_BYTES
        ]
        counts = Counter(map(period_of, small_segments))
        to_compact = [
            segment for segment in small_segments if counts[period_of(segment)] >= PILE
        ]
        if not to_compact:
            return segments
        rows = self._merge(self._conform(self._scan(to_compact)))
        return _exclude_segments(segments, to_compact) | self._write(
            rows, rebalance=True
        )

    def _write(self, rows: DataFrame, rebalance: bool) -> dict[str, int]:
        write_dir = f"write_id={uuid.uuid4().hex}"
        rows = self._conform(rows).withColumn("period", self.period())
        if rebalance:
            # Unlike repartition, the rebalance hint splits a skewed partition across tasks.
            rows = rows.hint("rebalance", *([] if self._period is None else ["period"]))
        sorted_rows = rows.sortWithinPartitions("period", *self.key)
        sorted_rows.write.partitionBy("period").parquet(f"{self.path}/data/{write_dir}")
        return {
            name: self._folder.size(f"data/{name}")
            for name in self._segments_of(write_dir)
        }

    def _segments_of(self, write_dir: str) -> list[str]:
        names = self._folder.names(f"data/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if name.startswith("period=")]

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        """Read the given segments, tagging each row with its source ``_segment``."""
        if not segments:
            null_columns = [
                F.lit(None).cast(c.dataType).alias(c.name) for c in self._fields
            ]
            return (
                self.spark.range(1)
                .select(*null_columns, F.lit("").alias("_segment"))
                .limit(0)
            )
        reader = self.spark.read.schema(
            f"{self.schema}, write_id string, period string"
        )
        reader = reader.option("basePath", f"{self.path}/data")
        rows = reader.parquet(*(f"{self.path}/data/{segment}" for segment in segments))
        segment = F.concat(F.lit("write_id="), "write_id", F.lit("/period="), "period")
        return rows.select(*self._fields.names, segment.alias("_segment"))

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select columns by name in schema order and cast them to the table's types."""
        return rows.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self._fields
            )
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


def differs(incoming: Column, stored: Column) -> Column:
    """Return whether the rows differ (null-safe). This is the default update condition."""
    return ~incoming.eqNullSafe(stored)


def _should_replace(precedence: Precedence | None) -> Column:
    """Return whether ``_incoming`` replaces ``_stored``; a null incoming row means a delete."""
    incoming = F.col("_incoming")
    stored = F.col("_stored")
    should_update = (precedence or differs)(incoming, stored)
    return stored.isNull() | (F.col("_claimed") & (incoming.isNull() | should_update))


def _select_broadcast_periods(base: Snapshot, key_bytes: dict[str, int]) -> set[str]:
    """Select the large partitions whose keys fit in one broadcast, smallest key size first."""
    partition_bytes = Counter()
    for segment, size in base.segments.items():
        partition_bytes[period_of(segment)] += size
    large_periods = sorted(
        (p for p in key_bytes if partition_bytes[p] >= _LARGE_BYTES), key=key_bytes.get
    )
    cumulative_bytes = accumulate(map(key_bytes.get, large_periods))
    return {
        period
        for period, total in zip(large_periods, cumulative_bytes)
        if total <= _BROADCAST_KEY_BYTES
    }


def _exclude_segments(sizes: dict[str, int], segments: Iterable[str]) -> dict[str, int]:
    excluded = set(segments)
    return {segment: size for segment, size in sizes.items() if segment not in excluded}
