"""A keyed merge-on-read table that handles frequent updates without rewriting whole partitions.

An upsert appends new and updated rows, plus a tombstone for each deleted key. Reads select the
latest revision of each key, and compaction discards older revisions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.keyed import last_per_key
from quoteloom.session import cached
from quoteloom.sources.commits import Snapshot, period_of, filter_segments
from quoteloom.sources.table import Changes, Precedence, Table, differs


class MergeOnReadTable(Table):
    """A table written only via ``upsert``. ``Table.open`` exposes every ``revision`` of a row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        period: Column,
    ) -> None:
        storage_schema = f"{schema}, revision bigint, dropped boolean"
        super().__init__(spark, path, storage_schema, key, period, merge=self._newest)

    def read(
        self, periods: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the current rows. Periods with a single segment are read without a shuffle."""
        snapshot = self.snapshot(version)
        segment_counts = Counter(
            map(period_of, filter_segments(snapshot.segments, periods))
        )
        periods_to_merge = {
            period for period, count in segment_counts.items() if count > 1
        }
        rows = super().read(segment_counts.keys() - periods_to_merge, snapshot.version)
        if periods_to_merge:
            rows = rows.unionByName(
                self._newest(super().read(periods_to_merge, snapshot.version))
            )
        return _drop_tombstones(rows)

    def matching(self, rows: DataFrame) -> DataFrame:
        return _drop_tombstones(self._newest(super().matching(rows)))

    def changes_since(self, since: int) -> Changes | None:
        """Return only inserted or updated rows. No periods are reported as revised."""
        changes = super().changes_since(since)
        return changes and replace(
            changes, rows=_drop_tombstones(self._newest(changes.rows))
        )

    def stage_upsert(
        self,
        rows: DataFrame,
        precedence: Precedence | None = None,
        drop: DataFrame | None = None,
        position: int | None = None,
    ) -> Snapshot:
        base = self.snapshot()

        def add_metadata(df: DataFrame, is_deleted: bool) -> DataFrame:
            metadata = {
                "revision": F.lit(base.version + 1),
                "dropped": F.lit(is_deleted),
            }
            return df.withColumns(metadata)

        if not base.segments:
            return self._stage(base, add_metadata(rows, False), [], position)
        with cached(
            _drop_tombstones(self._conform(add_metadata(rows, False)))
        ) as incoming:
            row = F.struct(*incoming.columns)
            existing = self.matching(incoming).select(*self.key, row.alias("_stored"))
            should_update = (precedence or differs)(row, F.col("_stored"))
            upserts = incoming.join(existing, self.key, "left").filter(
                F.isnull("_stored") | should_update
            )
            changes = add_metadata(upserts, False)
            if drop is not None:
                tombstones = add_metadata(drop.select(*self.key), True)
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            return self._stage(base, changes, [], position)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.key, "revision")


def _drop_tombstones(latest_rows: DataFrame) -> DataFrame:
    return latest_rows.filter(~F.col("dropped")).drop("revision", "dropped")
