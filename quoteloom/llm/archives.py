"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

The archives are streamed file by file in two passes: one to index their records and one to rewrite
them. Only the index is shuffled, never the payloads, and a task holds one record at a time.
"""

from __future__ import annotations

import ipaddress
import posixpath
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.llm.arc import ArcReader, ArcRecord
from quoteloom.llm.archive_files import reading, writing
from quoteloom.llm.frames import join_skewed_aggregate, with_lookup
from quoteloom.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    digest,
    parse,
    serialise,
    split_http,
)
from quoteloom.session import materialize, register_pickle_by_value
from quoteloom.sources.files import Folder

register_pickle_by_value(__name__)

_INDEX_SCHEMA = (
    "path string, number bigint, record_id string, target_uri string, date string, "
    "http_head string, payload_digest string, payload_bytes bigint"
)
_REPORT_SCHEMA = (
    "source string, path string, records bigint, revisits bigint, truncated bigint, "
    "skipped_bytes bigint, broken boolean"
)
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, target_uri string, date string, "
    "payload_digest string, refers_to string, http_head string, payload binary"
)
_RECORD_HEADERS = (
    "record-id",
    "type",
    "target-uri",
    "date",
    "payload-digest",
    "refers-to",
)
_BATCH_BYTES = 8 << 20


def convert_archives(
    files: DataFrame,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC file (``path``, ``name``) to a WARC file in the new folder ``target``.

    File descriptions become warcinfo records, HTTP responses become response records, and all
    others become resource records. Record IDs are deterministic, based on file name and content.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the lowest ``precedence`` is kept and the rest become revisit records that refer to it.
    ``precedence`` is an expression over ``date`` (the default), ``target_uri`` and ``http_head``.
    Ties are broken by the lowest record ID.

    Returns one report row per file: ``source``, ``path``, counts of ``records``, ``revisits``,
    ``truncated`` records and ``skipped_bytes``, and a ``broken`` flag.

    Empty and very large payloads are preserved in full. Duplicate paths are converted once, and
    rows with a null path or name are ignored, as are extra columns. Empty input leaves the folder
    empty. Files whose output names collide each go into a subfolder named by a hash of their path.
    """
    folder = Folder(files.sparkSession, target)
    if folder.exists(".") and folder.names("."):
        raise FileExistsError(f"{folder.location} is not empty")
    folder.make(".")
    root = folder.location

    archives = materialize(_with_unique_names(files), "archives")
    num_partitions = max(archives.count(), 1)
    index = materialize(
        _flat_map_files(archives.repartition(num_partitions), _index, _INDEX_SCHEMA),
        "arc-index",
    )
    dedup_candidates = index.where(F.col("payload_bytes") >= min_revisit_bytes)
    revisits = _find_revisits(
        dedup_candidates, F.col("date") if precedence is None else precedence
    )
    plans = archives.unionByName(revisits, allowMissingColumns=True).repartition(
        num_partitions, "path"
    )
    reports = plans.groupBy("path").applyInArrow(
        lambda plan: _convert_file(plan, root), _REPORT_SCHEMA
    )
    return materialize(reports, "conversion-report")


def read_warc(files: DataFrame) -> DataFrame:
    """Read WARC files (``path``) into one row per record, verifying block digests.

    The columns are ``path``, ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``payload_digest``, ``refers_to``, ``http_head`` and ``payload`` (empty for revisit records).
    """
    return _flat_map_files(
        files.select("path").dropna(), _read_warc_records, _RECORD_SCHEMA
    )


def list_captures(files: DataFrame) -> DataFrame:
    """Return ``read_warc`` responses and revisits, with ``payload_bytes`` instead of the payload.

    Each revisit gets the payload size of the response it refers to, and that response's columns
    in the ``original`` struct.
    """
    records = read_warc(files).where(F.col("record_type").isin("response", "revisit"))
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    captures = materialize(metadata, "captures")
    responses = captures.where("record_type = 'response'")
    originals = responses.select("record_id", F.struct("*")).toDF(
        "refers_to", "original"
    )
    revisits = (
        captures.where("record_type = 'revisit'")
        .join(originals, "refers_to", "left")
        .withColumn("payload_bytes", F.col("original.payload_bytes"))
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _with_unique_names(files: DataFrame) -> DataFrame:
    """Deduplicate files by ``path`` and give each a ``name`` that maps to a unique WARC file."""
    deduped = (
        files.select("path", "name")
        .dropna()
        .groupBy("path")
        .agg(F.min("name").alias("name"))
    )
    name_key = F.regexp_replace("name", r"\.arc(?=(?:\.gz)?$)", "")
    with_counts = with_lookup(
        deduped,
        "namesakes",
        name_key,
        deduped.groupBy(name_key).count().where("count > 1"),
    )
    subfolder = F.when(F.col("namesakes").isNotNull(), F.sha1("path"))
    return with_counts.select("path", F.concat_ws("/", subfolder, "name").alias("name"))


def _index(path: str, name: str) -> Iterator[tuple]:
    """Yield an index row for each non-truncated HTTP response in an ARC file."""
    with reading(path) as stream:
        for record in ArcReader(stream):
            head, payload = split_http(record.block)
            if head and not record.truncated:
                payload_digest = digest(payload)
                identity = _record_identity(name, record, payload_digest)
                yield path, record.number, *identity, head.decode(
                    "latin-1"
                ), payload_digest, len(payload)


def _find_revisits(index: DataFrame, precedence: Column) -> DataFrame:
    """Return ``path``, ``number`` and ``original`` for each record with a duplicate payload."""
    candidate = F.struct(
        precedence.alias("precedence"), "record_id", "target_uri", "date"
    )
    originals = (
        index.groupBy("payload_digest")
        .agg(
            F.min(candidate).dropFields("precedence").alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    duplicates = join_skewed_aggregate(index, originals, "payload_digest")
    return duplicates.where("record_id <> original.record_id").select(
        "path", "number", "original"
    )


def _convert_file(plan: pa.Table, root: str) -> pa.Table:
    """Convert one ARC file to WARC. ``plan`` has one row with the file name and one per revisit."""
    source = plan["path"][0].as_py()
    name = plan["name"].drop_null()[0].as_py()
    originals = dict(zip(plan["number"].to_pylist(), plan["original"].to_pylist()))
    path = f"{root}/{_warc_name(name)}"
    report = {
        "source": source,
        "path": path,
        "records": 0,
        "revisits": 0,
        "truncated": 0,
    }
    with reading(source) as stream, writing(path) as write_record:
        for record in (reader := ArcReader(stream)):
            write_record(_to_warc_record(name, record, originals.get(record.number)))
            report["records"] += 1
            report["revisits"] += record.number in originals
            report["truncated"] += record.truncated
    corruption_stats = {"skipped_bytes": reader.skipped_bytes, "broken": reader.broken}
    return pa.Table.from_pylist([report | corruption_stats])


def _to_warc_record(name: str, record: ArcRecord, original: dict | None) -> bytes:
    head, payload = split_http(record.block)
    payload_digest = digest(payload)
    record_id, uri, date = _record_identity(name, record, payload_digest)
    headers = {
        "WARC-Type": "response" if head else "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if head
            else _normalise_media_type(record.content_type)
        ),
    }
    if record.describes_file:
        headers |= {
            "WARC-Type": "warcinfo",
            "WARC-Filename": posixpath.basename(_warc_name(name)),
        }
        return serialise(headers, record.block)
    headers |= {
        "WARC-Target-URI": uri,
        "WARC-IP-Address": _parse_ip_address(record.ip),
        "WARC-Payload-Digest": payload_digest,
    }
    if not original:
        return serialise(headers, record.block)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return serialise(headers, head)


def _record_identity(
    name: str, record: ArcRecord, payload_digest: str
) -> tuple[str, str, str]:
    """Return the WARC record ID, target URI and date for an ARC record."""
    uri = quote(record.url, safe=string.punctuation)
    date = f"{record.date.isoformat()}Z"
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{name} {record.number} {date} {uri} {payload_digest}"
    )
    return f"<{record_uuid.urn}>", uri, date


def _warc_name(name: str) -> str:
    return re.sub(r"(?:\.arc)?(\.gz)?$", r".warc\1", name, count=1)


def _normalise_media_type(content_type: bytes) -> str:
    """Decode a media type, using a default for ARC's unknown-type values such as "no-type"."""
    return (
        content_type.decode("latin-1")
        if b"/" in content_type
        else "application/octet-stream"
    )


def _parse_ip_address(raw_ip: bytes) -> str | None:
    try:
        address = ipaddress.ip_address(raw_ip.decode("latin-1"))
    except ValueError:
        return None
    return None if address.is_unspecified else str(address)


def _read_warc_records(path: str) -> Iterator[tuple]:
    with reading(path) as stream:
        for headers, block in parse(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            header_values = (headers.get(f"warc-{name}") for name in _RECORD_HEADERS)
            yield path, *header_values, head.decode("latin-1"), payload


def _flat_map_files(
    files: DataFrame, read_file: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``read_file`` over the rows of ``files``, emitting size-bounded Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in read_file(**file):
                rows.append(row)
                buffered_size += sum(
                    len(value) for value in row if isinstance(value, str | bytes)
                )
                if buffered_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_size = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files.mapInArrow(process_partition, schema)
