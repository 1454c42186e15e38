"""Round-trip tests for ARC-to-WARC conversion on hand-written files, some intentionally corrupt."""

from __future__ import annotations

import gzip
import io
import random
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle

from quoteloom.llm import warc
from quoteloom.llm.arc import ArcReader
from quoteloom.llm.archive_files import list_archives
from quoteloom.llm.archives import (
    _convert_file,
    convert_archives,
    list_captures,
    read_warc,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import add_conflicting_columns
from tests.samples import create_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"

# A payload that resembles both ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = b"\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"
LARGE_PAYLOAD = random.Random(0).randbytes(3_000_000)


def make_arc_record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19970101000000 text/plain",
        b"1 0 Example\nURL ...\n",
    ),
    make_arc_record(
        "http://a.example/a b 192.0.2.1 199803041530 text/html; charset=x",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record("dns:a.example - 19970102030405 no-type", b"192.0.2.1"),
    make_arc_record(
        "http://a.example/empty 192.0.2.1 19970102030405 text/html", HTTP_HEADERS
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two", b"2 0 X\n"
    ),
    make_arc_record(
        "http://b.example/ 192.0.2.2 19971231235959 text/html 200 ab - 9 two",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://b.example/big 192.0.2.2 19990101000000 image/gif 200 - - 9 two",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
    make_arc_record(
        "http://b.example/empty 192.0.2.2 19990101000000 text/html 200 - - 9 two",
        HTTP_HEADERS,
    ),
]


@pytest.fixture
def archives(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    (source_dir / "deep").mkdir(parents=True)
    (source_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (source_dir / "deep" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (source_dir / "notes.txt").write_text("no archive")
    return list_archives(spark, str(source_dir), "arc")


def test_parses_headers_using_declared_arc_version():
    records = list(ArcReader(io.BytesIO(b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS))))
    assert [record.version for record in records] == [1] * 4 + [2] * 4
    assert records[1][2:6] == (
        b"http://a.example/a b",
        b"192.0.2.1",
        b"text/html; charset=x",
        datetime(1998, 3, 4, 15, 30),
    )
    assert records[1].block == records[5].block == HTTP_HEADERS + HEADER_LIKE_PAYLOAD


def test_round_trip_preserves_arc_v1_and_v2_records(spark, archives, tmp_path):
    null_path_df = create_df(spark, [(None, "x")], "path string, name string")
    input_df = add_conflicting_columns(
        archives.union(archives).union(null_path_df), "number", "original"
    )
    report_df = convert_archives(input_df, str(tmp_path / "new"))
    assert_rows(report_df.drop("source", "path"), [(4, 1, 0, 0, False)] * 2)

    warc_files_df = list_archives(spark, str(tmp_path / "new"), "warc")
    assert sorted(collect_rows(warc_files_df, "name")) == [
        ("deep/two.warc.gz",),
        ("one.warc",),
    ]
    assert_rows(
        read_warc(warc_files_df).select("record_type", "target_uri", "date", "payload"),
        [
            ("warcinfo", None, "1997-01-01T00:00:00Z", b"1 0 Example\nURL ...\n"),
            ("revisit", "http://a.example/a%20b", "1998-03-04T15:30:00Z", b""),
            ("resource", "dns:a.example", "1997-01-02T03:04:05Z", b"192.0.2.1"),
            ("response", "http://a.example/empty", "1997-01-02T03:04:05Z", b""),
            ("warcinfo", None, "1997-01-01T00:00:00Z", b"2 0 X\n"),
            (
                "response",
                "http://b.example/",
                "1997-12-31T23:59:59Z",
                HEADER_LIKE_PAYLOAD,
            ),
            ("response", "http://b.example/big", "1999-01-01T00:00:00Z", LARGE_PAYLOAD),
            ("revisit", "http://b.example/empty", "1999-01-01T00:00:00Z", b""),
        ],
    )
    revisits_df = list_captures(warc_files_df).filter("record_type = 'revisit'")
    assert_rows(
        revisits_df.select("original.target_uri", "payload_bytes", "payload_digest"),
        [
            (
                "http://b.example/",
                len(HEADER_LIKE_PAYLOAD),
                warc.digest(HEADER_LIKE_PAYLOAD),
            ),
            ("http://a.example/empty", 0, "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"),
        ],
    )

    convert_archives(archives, str(tmp_path / "again"), min_revisit_bytes=1)
    first_output, second_output = (
        (tmp_path / name / "one.warc").read_bytes() for name in ("new", "again")
    )
    assert first_output == second_output and first_output.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert b"revisit" not in gzip.decompress(
        (tmp_path / "again/deep/two.warc.gz").read_bytes()
    )
    with pytest.raises(FileExistsError):
        convert_archives(archives, str(tmp_path / "new"))


def test_reports_corruption_and_reads_remaining_records():
    invalid_headers = (
        b"not a header\nhttp://a.example/ 1.2.3.4 19971399000000 text/html 0\n"
    )
    wrong_length_record = (
        b"http://a.example/cut 1.2.3.4 19970101000000 text/html 99999999999999\nabc"
    )
    reader = ArcReader(
        io.BytesIO(
            ARC_V1_RECORDS[0]
            + invalid_headers
            + ARC_V1_RECORDS[2]
            + wrong_length_record
        )
    )
    assert [(record.block[:3], record.truncated) for record in reader] == [
        (b"1 0", False),
        (b"192", False),
        (b"abc", True),
    ]
    assert reader.skipped_bytes == len(invalid_headers) and not reader.broken

    truncated_gzip = b"".join(map(gzip.compress, ARC_V2_RECORDS))[:-1000]
    reader = ArcReader(gzip.GzipFile(fileobj=io.BytesIO(truncated_gzip)))
    assert len(list(reader)) == 2 and reader.broken


def test_rejects_modified_warc_block():
    serialized = warc.serialise({"WARC-Type": "resource"}, b"payload")
    assert [block for _, block in warc.parse(io.BytesIO(serialized * 2))] == [
        b"payload"
    ] * 2
    with pytest.raises(ValueError):
        list(warc.parse(io.BytesIO(serialized.replace(b"payload", b"paylord"))))


def test_empty_input_produces_empty_output(spark, tmp_path):
    target_dir = str(tmp_path / "new")
    assert convert_archives(
        list_archives(spark, str(tmp_path), "arc"), target_dir
    ).isEmpty()
    assert list_captures(list_archives(spark, target_dir, "warc")).isEmpty()


def test_conversion_task_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['quoteloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(_convert_file),
        check=True,
    )


def test_file_name_collisions_do_not_overwrite_output(spark, tmp_path):
    names = ["a.arc", "a.arc", "a", "b.arc"]
    files = []
    for index, name in enumerate(names):
        source_path = tmp_path / f"crawl-{index}.arc"
        source_path.write_text(
            f"http://example.org/ 192.0.2.1 20010203040506 text/plain 1\n{index}\n"
        )
        files.append((source_path.as_uri(), name))
    target_dir = str(tmp_path / "new")
    convert_archives(
        spark.createDataFrame(files, "path string, name string"), target_dir
    )
    warc_files_df = list_archives(spark, target_dir, "warc")
    assert sorted(row.payload for row in read_warc(warc_files_df).collect()) == [
        b"0",
        b"1",
        b"2",
        b"3",
    ]
    assert (tmp_path / "new" / "b.warc").exists()
