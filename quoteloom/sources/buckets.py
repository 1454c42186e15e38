"""Buckets of single-record bronze objects, backed by a file system or a table.

Listing and fetching are separate, so incremental loads read only the bodies of new objects.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.session import register_pickle_by_value, get_parallelism
from quoteloom.sources.datasets import OBJECT_SCHEMA

register_pickle_by_value(__name__)

_LISTING_SCHEMA = "object_key string, last_modified timestamp"
_PAGE_SIZE = 10_000
# Fetching small objects is latency-bound, so each task issues concurrent requests.
_REQUESTS_PER_TASK = 16


class Bucket(Protocol):
    def listing(self, prefix: str) -> DataFrame:
        """Recursively list ``object_key`` and ``last_modified`` for objects under ``<prefix>/``."""

    def fetch(self, listing: DataFrame) -> DataFrame:
        """Return the listed objects with their ``body``."""

    def read(self, prefix: str) -> DataFrame:
        """Return all objects under ``<prefix>/`` with their ``body``."""
        return self.fetch(self.listing(prefix))


@dataclass(frozen=True)
class TableBucket(Bucket):
    """A bucket backed by a table with ``object_key``, ``last_modified`` and ``body`` columns.

    ``objects`` is called on every access, so long-running jobs see newly added rows.
    """

    objects: Callable[[], DataFrame]

    def listing(self, prefix: str) -> DataFrame:
        return self.read(prefix).drop("body")

    def fetch(self, listing: DataFrame) -> DataFrame:
        # The lower bound is pushed down to the scan, which skips bodies read by earlier runs.
        min_modified = listing.select(F.min("last_modified")).scalar()
        recent_objects = self.objects().filter(F.col("last_modified") >= min_modified)
        return recent_objects.join(
            listing.select("object_key"), "object_key", "left_semi"
        )

    def read(self, prefix: str) -> DataFrame:
        return self.objects().filter(F.col("object_key").startswith(f"{prefix}/"))


@dataclass(frozen=True)
class FileSystemBucket(Bucket):
    """A bucket backed by files under ``root``, a path or a URI such as ``s3://`` or ``hdfs://``.

    Both listing and reading run on executors. Spark's file sources would collect every path on
    the driver and skip empty files and hidden directories such as ``.DJI``.

    Listings of local or mounted directories are streamed in pages. On other stores, PyArrow lists
    a whole directory at once, so pass the store's ``inventory`` table if directories hold millions
    of files.
    """

    spark: SparkSession
    root: str
    inventory: TableBucket | None = None

    def listing(self, prefix: str) -> DataFrame:
        if self.inventory:
            return self.inventory.listing(prefix)
        filesystem, base_path = self._open()

        def list_children(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in batched(
                _list_entries(filesystem, f"{base_path}/{prefix}"), _PAGE_SIZE
            ):
                yield pa.record_batch({"path": [entry.path for entry in page]})

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                files = _walk_files(
                    filesystem, filesystem.get_file_info(batch["path"].to_pylist())
                )
                for page in batched(files, _PAGE_SIZE):
                    keys = [file.path[len(base_path) + 1 :] for file in page]
                    mtimes = pa.array(
                        [file.mtime for file in page], pa.timestamp("us", "UTC")
                    )
                    yield pa.record_batch({"object_key": keys, "last_modified": mtimes})

        paths = self.spark.range(1, numPartitions=1).mapInArrow(
            list_children, "path string"
        )
        return paths.repartition(get_parallelism(self.spark), "path").mapInArrow(
            walk, _LISTING_SCHEMA
        )

    def fetch(self, listing: DataFrame) -> DataFrame:
        filesystem, base_path = self._open()

        def read_body(key: str) -> str:
            with filesystem.open_input_stream(
                f"{base_path}/{key}", compression=None
            ) as stream:
                return stream.read().decode(errors="replace")

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
                for batch in batches:
                    bodies = list(pool.map(read_body, batch["object_key"].to_pylist()))
                    yield batch.append_column("body", pa.array(bodies, pa.string()))

        # Repartition by object key to avoid skew from a high-volume asset's directory.
        repartitioned = listing.repartition(get_parallelism(self.spark), "object_key")
        return repartitioned.select("object_key", "last_modified").mapInArrow(
            download, OBJECT_SCHEMA
        )

    def _open(self) -> tuple[fs.FileSystem, str]:
        uri = self.root if "://" in self.root else os.path.abspath(self.root)
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        return filesystem, base_path.rstrip("/")


def _list_entries(filesystem: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """Yield the immediate children of a directory, or nothing if it does not exist."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
    elif os.path.isdir(directory):
        with os.scandir(directory) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)


def _walk_files(
    filesystem: fs.FileSystem, entries: Iterable[fs.FileInfo]
) -> Iterator[fs.FileInfo]:
    """Yield the files in ``entries``, recursing into directories."""
    for entry in entries:
        if entry.is_file:
            yield entry
        else:
            yield from _walk_files(filesystem, _list_entries(filesystem, entry.path))
