"""Reader and writer for WARC 1.1 files with one gzip member per record.

Tasks stream the files through Arrow filesystems (local, S3, GCS, HDFS). Large files are read in splits, and the
reader recovers from corruption by resuming at the next valid record.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aircheck.llm.frames import stored

FILE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 8 << 10
_HEADER_BYTES = 64 << 10
_BUFFER_BYTES = 4 << 20

_SPAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


class _Span(NamedTuple):
    """A byte range of a file and its SHA-256. ``record`` holds the decompressed bytes, or ``None`` if corrupt."""

    offset: int
    length: int
    digest: bytes
    record: bytes | None


def resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style directory path or URI to an Arrow filesystem and path."""
    if ":/" not in directory:
        return LocalFileSystem(), directory
    return FileSystem.from_uri(
        quote(directory.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_warc(
    pages: DataFrame, directory: str, fetched_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write each row's ``url`` and ``html`` as a response record, and return the ``records`` count per ``file``.

    The record ID is derived from ``page_id``, URL and content, so duplicate rows produce identical records. A null URL
    or page is written as empty, and other columns are ignored. Each file is written to a temporary path and renamed
    once complete. Task retries are idempotent.
    """
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(directory)
        records = (
            _serialize_record(date, *(cell.as_py() for cell in row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for file_index, first_record in zip(count(), records):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            record_count = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as sink:
                for record in chain([first_record], records):
                    sink.write(gzip.compress(record, compresslevel=3, mtime=0))
                    record_count += 1
                    if sink.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    fs, root = resolve_filesystem(directory)
    fs.create_dir(root)
    df = pages.select("page_id", "url", F.col("html").cast("binary"))
    return stored(
        df.sortWithinPartitions(*df.columns).mapInArrow(
            write_partition, "file string, records long"
        )
    )


def read_warc(
    spark: SparkSession,
    directory: str,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a directory's ``.warc.gz`` files into one row per record or corrupt byte range, covering every byte.

    Each row has a ``file`` name, ``offset``, ``length`` and the SHA-256 ``digest`` of its stored bytes. Valid records
    also have ``record_id``, ``record_type``, ``url`` and, if ``payloads`` is set, a ``payload``: the content block
    without HTTP headers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(directory)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_name = unquote(split["file_name"])
            rows = []
            buffered_bytes = 0
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{file_name}"), _BUFFER_BYTES
            ) as source:
                for span in _scan_split(
                    source, split["start"], split["start"] + split_bytes, payloads
                ):
                    rows.append(
                        {
                            "file": file_name,
                            **span._asdict(),
                            **_parse_record(span.record, payloads),
                        }
                    )
                    buffered_bytes += len(span.record or b"")
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SPAN_SCHEMA)

    files = spark.read.load(directory, "binaryFile", pathGlobFilter="*.warc.gz").where(
        F.col("length") > 0
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select(
        "_metadata.file_name", F.explode(split_offsets).alias("start")
    )
    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_SPAN_SCHEMA)
    )


def _serialize_record(
    date: str, page_id: object, url: str | None, html: bytes | None
) -> bytes:
    block = _HTTP_HEAD % len(html or b"") + (html or b"")
    target_uri = quote(url or "", safe=_URL_PUNCTUATION)
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: response\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}"
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes | None, payloads: bool) -> dict:
    if record is None:
        return {}
    raw_header, _, block = record.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_header.decode(errors="replace").split("\r\n")
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    block = block.removesuffix(_BLANK_LINE)
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "payload": (
            (block.partition(_BLANK_LINE)[2] if is_http else block)
            if payloads
            else None
        ),
    }


def _scan_split(
    source: BinaryIO, start: int, end: int, include_payload: bool
) -> Iterator[_Span]:
    """Yield records starting in a split, plus corrupt spans after them or, for the first split, before them."""
    file_size = source.seek(0, io.SEEK_END)
    record = _find_next_record(
        source, start, file_size if start == 0 else min(end, file_size), include_payload
    )
    if start and record is None:
        return
    position = record.offset if start else 0
    while True:
        next_offset = record.offset if record else file_size
        if next_offset > position:
            yield _read_corrupt_span(source, position, next_offset)
        if record is None or record.offset >= end:
            return
        yield record
        position = record.offset + record.length
        record = _find_next_record(source, position, file_size, include_payload)


def _find_next_record(
    source: BinaryIO, offset: int, limit: int, include_payload: bool
) -> _Span | None:
    """Return the first valid record starting in ``[offset, limit)``, or ``None``."""
    while offset < limit:
        source.seek(offset)
        magic_pos = source.read(_CHUNK_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        if magic_pos < 0:
            offset += _CHUNK_BYTES
        elif offset + magic_pos < limit and (
            record := _decompress_record(source, offset + magic_pos, include_payload)
        ):
            return record
        else:
            offset += magic_pos + 1
    return None


def _decompress_record(
    source: BinaryIO, offset: int, include_payload: bool
) -> _Span | None:
    """Decompress the record at ``offset``, or return ``None`` if it is not a valid gzipped WARC record.

    Unless ``include_payload`` is set, only the leading chunks are retained, for header parsing.
    """
    source.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    digest = hashlib.sha256()
    record = bytearray()
    length = 0
    while not decompressor.eof:
        chunk = source.read(_CHUNK_BYTES)
        if not chunk:
            return None
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if include_payload or len(record) < _HEADER_BYTES:
            record += decompressed
        consumed_bytes = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:consumed_bytes])
        length += consumed_bytes
    return (
        _Span(offset, length, digest.digest(), bytes(record))
        if record.startswith(b"WARC/")
        else None
    )


def _read_corrupt_span(source: BinaryIO, start: int, end: int) -> _Span:
    source.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(source.read(min(_BUFFER_BYTES, end - offset)))
    return _Span(start, end - start, digest.digest(), None)
