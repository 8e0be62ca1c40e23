"""Write web pages to WARC archives, and read valid or corrupt archives into DataFrames."""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from staylift import filesystem
from staylift.frames import checkpointed, union_all
from staylift.llm.components import join_checkpointed
from staylift.llm.warc_records import (
    Content,
    FileBytes,
    CorruptRange,
    Record,
    serialise_record,
    recover_records,
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3

# Approximate size of each Arrow batch the reader returns to Spark.
_BATCH_BYTES = 1 << 23

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "quarantined": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_log = logging.getLogger(__name__)


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write pages to a new directory of `.warc.gz` files, with one gzipped record per row.

    Reads the `page_id`, `url` and `html` columns. The payload is `html` encoded as UTF-8, or empty
    if null. Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    `page_id` is stored as a response, and the others, including exact duplicate rows, become
    revisit records that refer to it. A null ID sorts last and gets no `WARC-Page-ID` field. A null
    or empty URL becomes `about:blank`, and spaces and control characters in URLs are
    percent-encoded. An empty DataFrame produces no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members_df = _prepare_capture_rows(pages_df, min_revisit_bytes).mapInArrow(
        partial(_members, date), "member binary"
    )

    def write_members(directory: str) -> None:
        # Spark's text writer preserves raw bytes, supports every file system and commits a retried
        # task only once. The line separator restores the trailing zero byte of each gzip member.
        writer = members_df.selectExpr("string(member)").write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            directory, lineSep="\0"
        )
        filesystem.rename_file_extensions(
            pages_df.sparkSession, directory, ".txt", ".warc.gz"
        )

    filesystem.write_atomically(pages_df.sparkSession, path, write_members)


def read_archives(
    spark: SparkSession,
    path: str,
    member_limit: int = 256 << 20,
    whole_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` as one row per record or corrupt range.

    Every row has the `archive` path and a byte `offset` and `length`. Records also have a
    `record_type`, header `fields` with lower-case names, an optional `http_head` and a `payload`.
    Chunked transfer encoding is decoded, but content encoding is not. Corrupt ranges only have a
    `quarantined` reason: an invalid gzip checksum, version line, header, length or block digest,
    more than `member_limit` bytes of content, or a header over 4 MiB. Reading resumes at the next
    valid record. An empty file produces no rows.

    Spark loads files of up to `whole_bytes` into memory in full. Tasks open larger files directly
    and scan them with buffered reads, with the same result. If Arrow cannot open the file system,
    Spark loads every file in full, which is limited to 2 GB per file.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives_df = files_df.select("path", "content")
    large_files_df = files_df.where(f"length > {whole_bytes}").selectExpr(
        "path", "binary(NULL) AS content"
    )
    if (sample_file := large_files_df.first()) and _can_open(sample_file.path):
        archives_df = (
            files_df.where(f"length <= {whole_bytes}")
            .select("path", "content")
            .union(large_files_df)
        )
    return archives_df.mapInArrow(
        partial(_read_entry_batches, member_limit), from_arrow_schema(_ENTRY_SCHEMA)
    )


def recover_archives(
    spark: SparkSession, path: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the valid records and quarantined byte ranges in one pass, and return both."""
    entries_df = read_archives(spark, path).withColumn(
        "entry", expr("if(quarantined IS NULL, 'record', 'gap')")
    )
    filesystem.write_atomically(
        spark, out_dir, entries_df.write.partitionBy("entry").parquet
    )
    stored_df = spark.read.schema(entries_df.schema).parquet(out_dir)
    quarantined_df = stored_df.where("entry = 'gap'").select(
        "archive", "offset", "length", "quarantined"
    )
    return (
        stored_df.where("entry = 'record'").drop("quarantined", "entry"),
        quarantined_df,
    )


def _prepare_capture_rows(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per output record. Each task deduplicates payloads before the shuffle."""
    payloads_df = pages_df.selectExpr(
        "struct(page_id IS NULL AS unnamed, page_id AS id, make_valid_utf8(url) AS url) AS page",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS digest", "length(payload) AS size")
    # Checkpoint the row IDs before using them so that a task retry cannot change them.
    indexed_df = checkpointed(
        payloads_df.withColumn(
            "payload", expr(f"if(size < {min_revisit_bytes}, payload, NULL)")
        ).withColumn("row", monotonically_increasing_id())
    )
    dedup_candidates_df = indexed_df.where("payload IS NULL").drop("payload")
    originals_df = (
        dedup_candidates_df.groupBy("digest")
        .agg(expr("min(struct(page, row)) AS first"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    revisits_df = (
        join_checkpointed(dedup_candidates_df, originals_df, "digest")
        .where("row != first.row")
        .selectExpr(
            *dedup_candidates_df.columns, "X'' AS payload", "first.page AS original"
        )
    )
    deduplicated_df = (
        payloads_df.where(f"size >= {min_revisit_bytes}")
        .groupBy("digest", "size")
        .agg(F.min("page").alias("page"), first("payload").alias("payload"))
        .withColumn("row", lit(None))
    )
    responses_df = union_all([deduplicated_df, indexed_df.where("payload IS NOT NULL")])
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _members(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each capture into a gzip member, omitting the trailing zero byte."""

    def compress_capture(capture: dict) -> bytes:
        gzipped = zlib.compress(
            _serialise_capture(date, **capture), _COMPRESSION_LEVEL, wbits=31
        )
        # The last byte is the size's high byte. It is non-zero from 16 MiB, so append an empty member.
        return (gzipped + zlib.compress(b"", wbits=31) if gzipped[-1] else gzipped)[:-1]

    for batch in batches:
        for start in range(0, len(batch), 256):
            members = map(compress_capture, batch[start : start + 256].to_pylist())
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialise_capture(
    date: str,
    page: dict,
    digest: bytes,
    size: int,
    payload: bytes,
    row: int | None,
    original: dict | None,
) -> bytes:
    def make_record_id(row_id: int | None) -> str:
        """Build a record ID. Deduplicated responses have no row ID, so revisits can derive theirs."""
        return f"<{uuid5(NAMESPACE_URL, f'{date} {digest.hex()} {row_id}').urn}>"

    def encode_target_uri(target_page: dict) -> str:
        return re.sub(
            "[\0- \x7f]",
            lambda match: quote(match[0]),
            target_page["url"] or "about:blank",
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(None),
            "WARC-Refers-To-Target-URI": encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return serialise_record(fields, _HTTP_HEADER_TEMPLATE % size + payload)


def _open_archive(archive_path: str) -> pa.NativeFile:
    """Open an archive from a Hadoop-style path, which is not percent-encoded."""
    fs, file_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", archive_path), safe=":/@")
    )
    return fs.open_input_file(file_path)


def _can_open(archive_path: str) -> bool:
    try:
        _open_archive(archive_path).close()
    except (pa.ArrowException, OSError) as error:
        _log.warning(
            "Large archives are read whole, as Arrow cannot open %s: %s",
            archive_path,
            error,
        )
        return False
    return True


def _scan_archive(
    archive_path: str, preloaded: bytes | None, member_limit: int
) -> Iterator[Record | CorruptRange]:
    def scan(content: Content) -> Iterator[Record | CorruptRange]:
        compressed = archive_path.endswith(".gz") and content[:5] != b"WARC/"
        return recover_records(content, compressed, member_limit)

    if preloaded is not None:
        yield from scan(preloaded)
        return
    with _open_archive(archive_path) as file:
        yield from scan(FileBytes(file))


def _read_entry_batches(
    member_limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_row(archive_path: str, entry: Record | CorruptRange) -> dict:
        location = {
            "archive": archive_path,
            "offset": entry.offset,
            "length": entry.length,
        }
        if isinstance(entry, CorruptRange):
            return location | {"quarantined": entry.reason}
        header = {"record_type": entry.fields["warc-type"], "fields": entry.fields}
        return (
            location | header | {"http_head": entry.http_head, "payload": entry.payload}
        )

    rows, size = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        archive_path = path.as_py()
        for entry in _scan_archive(archive_path, content.as_py(), member_limit):
            rows.append(build_row(archive_path, entry))
            size += 1024 + (len(entry.block) if isinstance(entry, Record) else 0)
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
