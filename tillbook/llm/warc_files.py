"""Read and write WARC archives (ISO 28500) as rows of `RECORD_SCHEMA`.

I/O uses Spark's text source and sink, so archives can be on any storage Spark supports and are streamed rather than
loaded into memory. Files become visible only when a task commits, so executor loss leaves no partial files.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.tasks import SLICE_BYTES, as_bytes, map_batches
from tillbook.sources.files import child, escape_glob, matching, resolve_hadoop_path

# A record's content block is `http_head` (HTTP messages only) plus `payload`. `headers` holds all other WARC fields.
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
}
CONCURRENT_TO = "WARC-Concurrent-To"
MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
RECORDS_PER_FILE = 100_000

_COLUMNS_BY_HEADER = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def _serialize_record() -> Column:
    """Serialize a `RECORD_SCHEMA` row to WARC bytes, omitting null fields and escaping line breaks in headers."""

    def format_field(name: Column, value: Column) -> Column:
        line = F.concat(name, F.lit(": "), value)
        return F.replace(
            F.replace(line, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )

    http_head, payload = (
        F.coalesce(column, F.lit(b"")) for column in ("http_head", "payload")
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *[
            format_field(F.lit(name), F.col(column))
            for column, name in HEADER_FIELDS.items()
        ],
        F.transform(
            "concurrent_to",
            lambda linked_id: format_field(F.lit(CONCURRENT_TO), linked_id),
        ),
        F.map_values(F.transform_values("headers", format_field)),
        format_field(
            F.lit("Content-Length"),
            (F.length(http_head) + F.length(payload)).cast("string"),
        ),
    )
    return F.concat(
        header.cast("binary"), F.lit(BLANK_LINE), http_head, payload, F.lit(BLANK_LINE)
    )


def parse_record(header: bytes, block: bytes) -> dict:
    """Parse a record into a `RECORD_SCHEMA` row. Field names may use any case; repeated fields are comma-joined."""
    record = {"concurrent_to": [], "payload": block}
    extra_headers = {}
    for line in _FOLDED_LINE.sub(" ", header.decode("utf-8", "replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        key, value = name.lower(), value.strip(" \t")
        if key in _COLUMNS_BY_HEADER:
            record[_COLUMNS_BY_HEADER[key]] = value
        elif key == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        elif key != "content-length":
            extra_headers[name] = (
                f"{extra_headers[name]}, {value}" if name in extra_headers else value
            )
    if _HTTP_CONTENT_TYPE.search(header):
        payload_start = _END_OF_HTTP_HEADERS.search(block).end()
        record |= {"http_head": block[:payload_start], "payload": block[payload_start:]}
    return record | {"headers": extra_headers}


def split_records(path: str, chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and block from a file split on every `MAGIC`, including those inside records."""
    buffer = bytearray()
    block_start = None
    block_end = 0
    for chunk in chunks:
        if not chunk and not buffer:
            continue
        buffer += MAGIC + chunk
        if block_start is None and (header_end := buffer.find(BLANK_LINE)) >= 0:
            length_match = _CONTENT_LENGTH.search(buffer, 0, header_end)
            if not length_match:
                raise ValueError(f"{path} holds a record without a Content-Length")
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + int(length_match[1])
        if block_start is not None and len(buffer) >= block_end:
            if buffer[block_end:].strip():
                raise ValueError(
                    f"{path} holds a record that is longer than its Content-Length"
                )
            yield bytes(buffer[: block_start - len(BLANK_LINE)]), bytes(
                buffer[block_start:block_end]
            )
            buffer, block_start = bytearray(), None
    if buffer:
        raise ValueError(f"{path} ends within a record")


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), as_bytes(batch["piece"]))
    )
    records, batch_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block in split_records(path, map(itemgetter(1), file_chunks)):
            records.append(parse_record(header, block))
            batch_bytes += len(header) + len(block)
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the `.warc.gz` or `.warc` files at a path, directory or glob. A corrupt file fails the job.

    Spark splits large uncompressed files at WARC version lines, so they must be compressed if payloads contain any.
    """
    raw_df = spark.read.text(path, lineSep=MAGIC.decode())
    chunks = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("piece"),
    )
    return map_batches(chunks, _parse_batches, from_arrow_schema(RECORD_SCHEMA).toDDL())


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as its own seekable gzip member, omitting the trailing zero byte that the sink appends.

    A member ends with the high byte of its uncompressed length. If that byte is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "member": pa.array(
                    map(_gzip_member, as_bytes(batch["record"])), pa.binary()
                )
            }
        )


def conform_to_record_schema(df: DataFrame) -> DataFrame:
    """Cast `df` to `RECORD_SCHEMA`, filling missing columns with null and dropping extra columns."""
    schema = from_arrow_schema(RECORD_SCHEMA)
    missing_columns = {
        field.name: F.lit(None) for field in schema if field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def write_archives(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write records to a new directory of `.warc.gz` files, at least one per task."""
    serialized = conform_to_record_schema(records).select(
        _serialize_record().alias("record")
    )
    members = map_batches(serialized, _compress_batches, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    spark = records.sparkSession
    for part_file in matching(spark, child(escape_glob(path), "part-*.txt")):
        file_system, src_path = resolve_hadoop_path(spark, part_file)
        if not file_system.rename(
            src_path,
            resolve_hadoop_path(spark, f"{part_file.removesuffix('.txt')}.warc.gz")[1],
        ):
            raise OSError(f"could not give {part_file} its .warc.gz ending")
