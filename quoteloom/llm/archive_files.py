"""List archive files with Spark, and read and write them as streams within tasks."""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.session import register_pickle_by_value
from quoteloom.sources.files import Folder

register_pickle_by_value(__name__)

_BUFFER_BYTES = 1 << 20
_COMPRESSION_LEVEL = 4


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list plain and gzipped files by extension, as ``path`` and relative ``name``."""
    root = Folder(spark, folder).location
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*.{{{extension},{extension}.gz}}").load(
        root
    )
    return files.select("path", F.substr("path", F.lit(len(root) + 2)).alias("name"))


@contextmanager
def reading(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if its name ends in ``.gz``."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, _BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream
        )


@contextmanager
def writing(uri: str) -> Iterator[Callable[[bytes], object]]:
    """Yield a function that appends a record, as a separate gzip member for ``.gz`` files.

    Output goes to a temporary file that is renamed on completion, so failed or duplicate task
    attempts are safe.
    """
    filesystem, path = _resolve_filesystem(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        if name.endswith(".gz"):
            yield lambda record: stream.write(
                gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
            )
        else:
            yield stream.write
    filesystem.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause over-allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
