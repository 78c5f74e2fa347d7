"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.fixity import FixityAudit
from daybook.llm.warc import WarcFile, read_records, write_warc
from tests.building import write_files
from tests.comparing import collect_rows
from tests.llm.corpus import generate_text


def record(record_id: int, body: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest())
    header = b"WARC/1.0\r\nWARC-Record-ID: <urn:%d>\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return header % (record_id, digest, len(body)) + body + b"\r\n\r\n"


RECORDS = [
    record(record_id, generate_text(record_id, record_id * 7 % 50).encode())
    for record_id in range(40)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def corrupt_bytes(content: bytes, *offsets: int) -> bytes:
    corrupted = bytearray(content)
    for offset in offsets:
        corrupted[offset] ^= 0xFF
    return bytes(corrupted)


def scan_splits(content: bytes, gzipped: bool, split_size: int) -> list:
    warc_file = WarcFile(pa.BufferReader(content), gzipped)
    return [
        row
        for start in range(0, len(content), split_size)
        for row in warc_file.scan(start, start + split_size)
    ]


@pytest.mark.parametrize("gzipped", [False, True])
@pytest.mark.parametrize("seed", range(6))
def test_scan_covers_each_byte_of_corrupt_file_once_for_any_split_size(gzipped, seed):
    rng = random.Random(seed)
    content = b"".join(map(gzip.compress, RECORDS) if gzipped else RECORDS)
    content = corrupt_bytes(content, *rng.sample(range(len(content)), 3 * seed))[
        seed % 2 : len(content) - seed
    ]
    rows = scan_splits(content, gzipped, len(content))
    assert [row.offset for row in rows] + [len(content)] == [
        0,
        *accumulate(row.length for row in rows),
    ]
    assert all(
        row.digest == hashlib.sha256(content[row.offset :][: row.length]).digest()
        for row in rows
    )
    assert all(row.sound for row in rows) == (seed == 0)
    assert (
        scan_splits(content, gzipped, 97)
        == scan_splits(content, gzipped, OFFSETS[3])
        == rows
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_record_larger_than_read_buffer(pack):
    members = [pack(record(1, random.Random(1).randbytes(3_000_000))), pack(RECORDS[2])]
    rows = scan_splits(b"".join(members), pack is not bytes, 1 << 20)
    assert [(row.length, row.sound) for row in rows] == [
        (len(member), True) for member in members
    ]


def test_warc_write_read_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é", "<p>é\r\n\r\n</p>")] * 2 + [
        (None, None, None),
        (3, "a\nb", ""),
    ]
    pages = spark.createDataFrame(
        pages, "page_id long, url string, html string"
    ).withColumn("record", F.lit("mine"))
    archive_dir = tmp_path / "an archive"
    assert write_warc(pages, archive_dir, datetime(2024, 5, 6)) == 4
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        content.count("Content-Length: 13\r\n\r\n<p>é\r\n\r\n</p>\r\n\r\n".encode())
        == 2
    )
    actual = collect_rows(
        read_records(spark, {"only": archive_dir}).select("target_uri", "sound")
    )
    assert sorted(actual) == [
        ("", True),
        ("a%0Ab", True),
        ("http://a/é", True),
        ("http://a/é", True),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, archive_dir, datetime(2024, 5, 6))


def test_audit_locates_each_corruption_type(spark, tmp_path):
    original = b"".join(RECORDS)
    altered = original.replace(
        RECORDS[20], record(20, generate_text(20, 40).upper().encode())
    )
    replicas = {
        "a": {
            "same.warc": original,
            "hit.warc": corrupt_bytes(original, OFFSETS[6] - 9),
            "lost.warc": RECORDS[1],
        },
        "b": {"same.warc": original, "hit.warc": altered, "lost.warc": RECORDS[2]},
        "c": {
            "same.warc": original,
            "hit.warc": original[: OFFSETS[39]],
            "lost.warc": b"",
        },
    }
    replica_dirs = {
        name: write_files(tmp_path / name, files | {"junk.warc": b"junk"})
        for name, files in replicas.items()
    }
    report = (
        FixityAudit(
            read_records(spark, replica_dirs), "abc", range_bytes=1000, fanout=4
        )
        .report()
        .collect()
    )
    statuses = {}
    for row in sorted(report, key=lambda row: row.replica):
        statuses.setdefault((row.file, row.offset), []).append(row.status)
    assert statuses == {
        ("same.warc", None): ["identical"] * 3,
        ("junk.warc", None): ["corrupt"] * 3,
        ("hit.warc", OFFSETS[5]): ["corrupt", "good", "good"],
        ("hit.warc", OFFSETS[20]): ["good", "altered", "good"],
        ("hit.warc", OFFSETS[39]): ["good", "good", "missing"],
        ("lost.warc", 0): ["disputed", "disputed", "missing"],
    }
    assert [
        len({row.root for row in report if row.file == file})
        for file in ("same.warc", "hit.warc")
    ] == [1, 3]
    assert {row.record_id for row in report if row.offset == OFFSETS[5]} == {"<urn:5>"}


def make_leaves_df(spark, rows):
    leaves = spark.createDataFrame(
        rows, "replica string, file string, offset long, digest binary, sound boolean"
    )
    return leaves.withColumns(
        {
            "length": F.lit(1),
            **dict.fromkeys(["record_id", "target_uri", "node"], F.lit("mine")),
        }
    )


def test_merkle_roots_depend_on_order_but_not_duplicates_or_other_files(spark):
    rows = [
        ("a", "f", 0, b"x", True),
        ("a", "f", 9, None, None),
        ("b", "f", 0, None, None),
        ("b", "f", 9, b"x", True),
    ]
    extra_rows = [("a", "long", 900, b"x", True)]
    extra_rows += [
        (None, "f", 1, b"", True),
        ("a", None, 1, b"", True),
        ("a", "f", None, b"", True),
    ]
    baseline, with_extras = (
        sorted(
            FixityAudit(make_leaves_df(spark, leaves), "ab", range_bytes=8)
            .roots()
            .filter("file = 'f'")
            .collect()
        )
        for leaves in (rows, rows * 2 + extra_rows)
    )
    assert (
        baseline == with_extras
        and baseline[0].root != baseline[1].root
        and not baseline[0].agree
    )


def test_empty_archive_produces_empty_report(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_warc(pages, tmp_path / "a", datetime.min) == 0
    assert (
        FixityAudit(read_records(spark, {"a": tmp_path / "a"}), ["a"])
        .report()
        .collect()
        == []
    )
