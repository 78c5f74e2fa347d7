"""Write pages to WARC files and read WARC records in byte-range splits.

Tasks open files through ``pyarrow.fs``, so directories must be on storage shared by all executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import batched, chain
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.arrays import as_list
from daybook.llm.tasks import ship_library, slice_by_bytes, resolve_uri, sanitize_text
from daybook.operators.sets import union_by_name
from daybook.storage.paths import Location, SharedPath

SPLIT_BYTES = 64 << 20

_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK = 16 << 10
_WINDOW = 1 << 20
_LONGEST_HEADER = 16 << 20
_HEADER_FIELD_PATTERN = re.compile(r"\n([\w-]+):[ \t]*([^\r\n]*)")

_RECORD_SCHEMA = """
    replica string, file string, offset long, length long, digest binary, sound boolean,
    record_id string, target_uri string
"""


class Record(NamedTuple):
    """A byte range of a file and the SHA-256 of its stored bytes. ``sound`` is true if its integrity checks pass."""

    offset: int
    length: int
    digest: bytes
    sound: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def write_warc(
    pages: DataFrame, output_dir: Location, captured_at: datetime, level: int = 6
) -> int:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory as resource records and return the count.

    Each partition is written to one file, with one gzip member per record. A null url or html is treated
    as empty, and line breaks in a url are percent-encoded. All rows are written, including duplicates,
    and other columns are ignored. Files are published atomically, and a retried task overwrites its file.
    """
    spark = pages.sparkSession
    if SharedPath(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already")
    SharedPath(spark, output_dir).make_folder()
    uri = resolve_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            as_list(batch["record"][batch_slice])
            for batch in batches
            for batch_slice in slice_by_bytes(batch["record"])
        )
        if not (first_chunk := next(chunks, None)):
            return
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/_draft-{uuid4().hex}"
        num_written = 0
        with fs.open_output_stream(temp_path) as stream:
            for records in chain([first_chunk], chunks):
                stream.write(
                    b"".join(zlib.compress(record, level, _GZIP) for record in records)
                )
                num_written += len(records)
        fs.move(temp_path, f"{root}/pages-{TaskContext.get().partitionId():06}.warc.gz")
        yield pa.record_batch({"written": [num_written]})

    html = sanitize_text("html")
    url = F.regexp_replace(
        F.regexp_replace(sanitize_text("url"), "\r", "%0D"), "\n", "%0A"
    )
    record_id_hash = F.md5(
        F.concat_ws(" ", "page_id", url, F.lit(captured_at.isoformat()))
    )
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        F.regexp_replace(
            record_id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        url,
        F.sha2(html, 256),
        F.octet_length(html),
    )
    ship_library(spark)
    records = pages.select(
        F.concat(header, html, F.lit(_BLANK_LINE.decode()))
        .cast("binary")
        .alias("record")
    )
    return (
        records.mapInArrow(write_partition, "written long")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def read_records(
    spark: SparkSession,
    replicas: Mapping[str, Location],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all WARC files into rows of ``replica``, relative ``file`` path and the ``Record`` fields.

    Files must be named ``*.warc``, or ``*.warc.gz`` with one gzip member per record. Every byte is covered
    by a row: unparseable data up to the next record becomes a row with ``sound`` set to false. Empty
    files produce no rows. Each task reads the records that start within a split of ``split_bytes``
    and buffers only a fixed-size window in memory, regardless of record size.
    """
    uris = {name: resolve_uri(spark, directory) for name, directory in replicas.items()}
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for replica, file, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            fs, root = FileSystem.from_uri(uris[replica])
            with fs.open_input_file(f"{root}/{file}") as source:
                for records in batched(
                    WarcFile(source, file.endswith(".gz")).scan(
                        start, start + split_bytes
                    ),
                    4096,
                ):
                    yield pa.record_batch(
                        [
                            [replica] * len(records),
                            [file] * len(records),
                            *zip(*records),
                        ],
                        schema,
                    )

    files = union_by_name(
        [_list_files(spark, name, directory) for name, directory in replicas.items()]
    )
    splits = files.selectExpr(
        "replica", "file", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    ship_library(spark)
    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, _RECORD_SCHEMA
    )


def _list_files(spark: SparkSession, replica: str, directory: Location) -> DataFrame:
    root = SharedPath(spark, directory).absolute
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr("path", F.length(F.lit(f"{root}/")) + 1)
    files = reader.load(root.escaped()).where("length > 0")
    return files.select(
        F.lit(replica).alias("replica"), relative_path.alias("file"), "length"
    )


class WarcFile:
    """WARC record scanner that tolerates corruption anywhere in the file."""

    def __init__(self, source: pa.NativeFile, gzipped: bool) -> None:
        self._source = source
        self._size = source.size()
        self._gzipped = gzipped
        self._window_start, self._window = 0, b""

    def scan(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, stop)`` and any corrupt byte range that follows each one."""
        # Except in the first split, bytes before the first record belong to the previous split.
        record = self._next_record(start, stop if start else self._size)
        if start and not record:
            return
        position = record.offset if start else 0
        while True:
            next_offset = record.offset if record else self._size
            if next_offset > position:
                yield Record(
                    position,
                    next_offset - position,
                    self._digest(position, next_offset),
                )
            if not record or next_offset >= stop:
                return
            yield record
            position = next_offset + record.length
            record = self._next_record(position, self._size)

    def _next_record(self, offset: int, stop: int) -> Record | None:
        magic = _GZIP_MAGIC if self._gzipped else _VERSION
        while offset < min(stop, self._size):
            magic_idx = self._read(offset, _CHUNK).find(magic)
            if magic_idx >= 0 and (record := self._record_at(offset + magic_idx)):
                return record
            offset += magic_idx + 1 if magic_idx >= 0 else _CHUNK - len(magic)
        return None

    def _record_at(self, offset: int) -> Record | None:
        parser = _RecordParser()
        decompressor = zlib.decompressobj(_GZIP)
        end = offset
        try:
            for chunk in self._chunks(offset, self._size):
                num_unused = parser.take(
                    decompressor.decompress(chunk) if self._gzipped else chunk
                )
                end += len(chunk) - (
                    len(decompressor.unused_data) if self._gzipped else num_unused
                )
                if decompressor.eof or (parser.is_complete and not self._gzipped):
                    break
        except (zlib.error, ValueError):
            return None
        if not parser.is_complete or (self._gzipped and not decompressor.eof):
            return None
        header_values = (
            parser.fields.get(name) for name in ("warc-record-id", "warc-target-uri")
        )
        return Record(
            offset,
            end - offset,
            self._digest(offset, end),
            parser.matches_digest,
            *header_values,
        )

    def _digest(self, start: int, stop: int) -> bytes:
        digest = hashlib.sha256()
        for chunk in self._chunks(start, stop):
            digest.update(chunk)
        return digest.digest()

    def _chunks(self, start: int, stop: int) -> Iterator[bytes]:
        return (
            self._read(offset, min(_CHUNK, stop - offset))
            for offset in range(start, stop, _CHUNK)
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._window_start or min(
            offset + length, self._size
        ) > self._window_start + len(self._window):
            self._window_start, self._window = offset, self._source.read_at(
                min(_WINDOW, self._size - offset), offset
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + length
        ]


class _RecordParser:
    """Incremental parser for a single WARC record. Raises ``ValueError`` on malformed input."""

    def __init__(self) -> None:
        self.fields: dict[str, str] = {}
        self._head = self._tail = b""
        self._block_left: int | None = None

    @property
    def is_complete(self) -> bool:
        return self._tail == _BLANK_LINE

    @property
    def matches_digest(self) -> bool:
        """Whether the block matches its declared digest. Also true if none is declared or the algorithm is unknown."""
        actual = self._block.digest()
        return self._declared in (
            None,
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        )

    def take(self, data: bytes) -> int:
        """Consume the next chunk and return the number of bytes past the end of the record."""
        if self._block_left is None:
            self._head, separator, data = (self._head + data).partition(_BLANK_LINE)
            if (
                not _VERSION.startswith(self._head[: len(_VERSION)])
                or len(self._head) > _LONGEST_HEADER
            ):
                raise ValueError("no record header")
            if not separator:
                return 0
            self._read_header()
        block = data[: self._block_left]
        trailing = self._tail + data[self._block_left :]
        self._block.update(block)
        self._block_left -= len(block)
        self._tail = trailing[: len(_BLANK_LINE)]
        if not _BLANK_LINE.startswith(self._tail):
            raise ValueError("the block doesn't end where its length says")
        return len(trailing) - len(self._tail)

    def _read_header(self) -> None:
        self.fields = {
            name.lower(): value
            for name, value in _HEADER_FIELD_PATTERN.findall(
                self._head.decode(errors="replace")
            )
        }
        self._block_left = int(self.fields.get("content-length", ""))
        if self._block_left < 0:
            raise ValueError("negative length")
        algorithm, _, declared_digest = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        self._block = hashlib.new(algorithm if is_supported else "sha256")
        self._declared = declared_digest.rstrip("= ") if is_supported else None
