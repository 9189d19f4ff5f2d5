"""Reader for uncompressed or gzipped WARC (web archive) files."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

MALFORMED = "malformed"

# Maps each output column to its WARC header.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)

_BATCH_BYTES = 8 * 2**20
_BYTES_PER_RECORD = 2048
_HEADER_PATTERN = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)", re.M)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under a path. Tasks load one file at a time; each must be under 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into one row per WARC record.

    Each row has the WARC fields plus the HTTP ``status``, ``headers`` (with lowercase names) and
    raw ``payload``. If a block is not an HTTP response, the whole block is the payload. Unparseable
    dates become null. A corrupt or truncated archive yields the records before the error, followed
    by one record of type ``malformed``. Null and empty files yield no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (value for batch in batches for value in batch["content"]):
            for record in _iter_records(content.as_py() or b""):
                buffer.append(record)
                buffered_bytes += len(record.get("payload", b"")) + _BYTES_PER_RECORD
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)

    records = files.select("content").mapInArrow(parse, from_arrow_schema(_SCHEMA))
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("no record begins here")
    except (ValueError, OverflowError, EOFError, OSError, zlib.error):
        yield {"record_type": MALFORMED}


def _parse_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = dict(_parse_headers(b"".join(header_lines).decode(errors="replace")))
    block = _read_exactly(stream, int(fields.get("content-length", "")))
    record = {
        column: fields[key].strip("<>")
        for column, key in _FIELDS.items()
        if key in fields
    }
    if not (status := _STATUS_LINE_PATTERN.match(block)):
        return record | {"headers": [], "payload": block}
    head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    headers = _parse_headers(head.decode("latin-1"))
    return record | {
        "status": int(status[1]),
        "headers": headers,
        "payload": b"".join(body),
    }


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, _BATCH_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise ValueError("the record is not as long as it says")
    return b"".join(chunks)


def _parse_headers(text: str) -> list[tuple[str, str]]:
    if "\n " in text or "\n\t" in text:
        text = _LINE_FOLD_PATTERN.sub(" ", text)
    return [
        (name.lower(), value.rstrip()) for name, value in _HEADER_PATTERN.findall(text)
    ]
