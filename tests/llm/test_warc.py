"""Test WARC round trips and the recovery of intact records from corrupt archives.

All pages and archive corruption in these tests are synthetic.
"""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from staylift.frames import create_small_df
from staylift.llm.queries import warc_round_trip
from staylift.llm.warc import read_archives, recover_archives
from staylift.llm.warc_records import (
    FileBytes,
    CorruptRange,
    Record,
    serialise_record,
    recover_records,
)
from tests.llm.corpora import make_random_text, add_conflicting_columns
from tests.support import assert_rows_equal, configured, rows

PAGES_SCHEMA = "page_id long, url string, html string"
MAX_BYTES = 1 << 20


def record(record_id: int, block: bytes) -> bytes:
    fields = {"WARC-Type": "resource", "WARC-Date": "2020-01-01T00:00:00Z"}
    return serialise_record(
        fields | {"WARC-Record-ID": f"<urn:test:{record_id}>"}, block
    )


def blocks(count: int) -> list[bytes]:
    """Build content blocks containing spurious WARC version lines and gzip magic bytes."""
    rng = random.Random(0)
    return [
        b"WARC/1.1\r\n\r\n\x1f\x8b\x08" + make_random_text(rng, 150).encode()
        for _ in range(count)
    ]


def run_round_trip(spark, data_dir, pages: list[tuple]):
    add_conflicting_columns(create_small_df(spark, pages, PAGES_SCHEMA)).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return warc_round_trip(spark, str(data_dir), str(data_dir / "archives"))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    shared_html = "é" * 50
    small_html = "é" * 49 + "x"
    pages = [
        (3, "https://example.org/a b\r\nWARC-Type: forged", shared_html),
        *((n, "https://example.org/small", small_html) for n in (4, 5)),
        *((6, None, None), (7, "", ""), (None, "https://example.org/", "x" * 100)),
        (8, "https://example.org/large", "WARC/1.1\r\n\r\n" * 1_500_000),
    ]
    revisits = [
        pages[0],
        (9, "https://example.org/b", shared_html),
        (None, None, shared_html),
    ]

    def make_expected_row(page: tuple, *record_fields) -> tuple:
        payload = (page[2] or "").encode()
        return (
            page[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    expected = [make_expected_row(page, "response", None) for page in pages]
    expected += [make_expected_row(page, "revisit", 3) for page in revisits]
    assert_rows_equal(run_round_trip(spark, tmp_path, revisits + pages), expected)

    files = tmp_path.glob("archives/*.warc.gz")
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (
        content.count(shared_html.encode()) == 1
        and b"\nWARC-Type: forged" not in content
    )
    entries_df = read_archives(spark, str(tmp_path / "archives"))
    assert entries_df.selectExpr("fields['warc-record-id']").distinct().count() == len(
        expected
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert run_round_trip(spark, tmp_path, []).isEmpty()


@pytest.mark.parametrize("compressed", [True, False])
@pytest.mark.parametrize("seed", range(20))
def test_recovery_drops_only_corrupt_records(compressed, seed):
    rng, contents = random.Random(seed), blocks(12)
    parts = [record(*indexed_block) for indexed_block in enumerate(contents)]
    parts = [gzip.compress(part, seed % 2) for part in parts] if compressed else parts
    corrupt_ids = rng.sample(range(12), 4)
    for record_id in corrupt_ids:
        part = parts[record_id]
        late_pos = rng.randrange(len(part) // 2, len(part) - 12)
        early_pos = rng.randrange(20, 150)
        flipped = part[:late_pos] + bytes([part[late_pos] ^ 4]) + part[late_pos + 1 :]
        parts[record_id] = rng.choice(
            [flipped, part[:late_pos], part[:early_pos], part[early_pos:]]
        )

    entries = list(recover_records(b"".join(parts), compressed, MAX_BYTES))
    recovered_ids = [
        contents.index(entry.block) for entry in entries if isinstance(entry, Record)
    ]
    # Without a checksum, parts of two adjacent headers can parse as one header for an intact block.
    spliced_ids = [n for n in corrupt_ids if n - 1 in corrupt_ids and not compressed]
    assert [n for n in recovered_ids if n not in spliced_ids] == [
        n for n in range(12) if n not in corrupt_ids
    ]
    offsets = [0, *accumulate(entry.length for entry in entries)]
    assert [entry.offset for entry in entries] + [sum(map(len, parts))] == offsets
    windowed = FileBytes(
        pa.BufferReader(b"".join(parts)), window_bytes=100 + 200 * seed
    )
    assert list(recover_records(windowed, compressed, MAX_BYTES)) == entries


@pytest.mark.parametrize("junk", range(16_372, 16_390))
def test_recovers_record_after_long_corrupt_range(junk):
    corrupt, valid = recover_records(bytes(junk) + record(0, b"fine"), False, MAX_BYTES)
    assert (
        corrupt == CorruptRange(0, junk, "no version line") and valid.block == b"fine"
    )


def test_handles_spurious_version_lines_long_headers_and_oversized_blocks():
    version_lines = b"WARC/1.1\r\n" * 50_000
    long_header = record(0, b"fine").replace(
        b"\r\n", b"\r\nNote: %s\r\n" % (b"x" * 100_000), 1
    )
    oversized = record(1, bytes(MAX_BYTES + 1))
    first, valid, last = recover_records(
        version_lines + long_header + oversized, False, MAX_BYTES
    )
    assert (
        first == CorruptRange(0, len(version_lines), "unterminated header")
        and valid.block == b"fine"
    )
    assert (last.length, last.reason) == (len(oversized), "block over the size limit")


def test_archives_over_binary_file_limit_are_scanned_in_place(spark, tmp_path):
    records = [record(*indexed_block) for indexed_block in enumerate(blocks(40))]
    for name, encode in {
        "a b%20é.warc": bytes,
        "packed.warc.gz": gzip.compress,
    }.items():
        content = b"".join(map(encode, records))
        (tmp_path / name).write_bytes(content[:3000] + content[3100:])
    (tmp_path / "small.warc").write_bytes(records[0])
    expected = read_archives(spark, str(tmp_path)).toArrow()
    assert len(expected) - expected["quarantined"].null_count == 2
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        assert rows(read_archives(spark, str(tmp_path), whole_bytes=5000)) == rows(
            expected
        )


def test_reads_records_from_other_warc_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    external_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    ) % digest
    first, second = recover_records(gzip.compress(external_record * 2), True, MAX_BYTES)
    assert (
        first == second
        and first.payload == b"abc"
        and first.fields["note"] == "folded line"
    )


def test_gzip_bomb_is_quarantined():
    bomb = gzip.compress(bytes(8 * MAX_BYTES))
    corrupt, valid = recover_records(
        bomb + gzip.compress(record(0, b"fine")), True, MAX_BYTES
    )
    assert (
        corrupt == CorruptRange(0, len(bomb), "gzip member over the size limit")
        and valid.block == b"fine"
    )


def test_recovery_returns_records_and_corrupt_ranges(spark, tmp_path):
    first = record(0, b"first")
    second = record(1, b"second")
    (tmp_path / "plain.warc").write_bytes(first + b"junk" + second)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(second) + gzip.compress(first)[:40]
    )
    (tmp_path / "empty.warc").touch()
    records_df, corrupt_ranges_df = recover_archives(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows_equal(
        records_df.select("payload"), [(b"first",), (b"second",), (b"second",)]
    )
    assert_rows_equal(
        corrupt_ranges_df.drop("archive"),
        [
            (len(first), 4, "no version line"),
            (len(gzip.compress(second)), 40, "truncated gzip member"),
        ],
    )


def test_extracts_plain_and_chunked_http_bodies_from_nested_directories(
    spark, tmp_path
):
    # These responses are synthetic.
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    cases = [
        (b"HTTP/1.0 200 OK\nServer: old\n\n", b"one\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (
            chunked,
            b"3\r\none\r\nA;x=y\r\n\r\n0\r\n\r\ntwo\r\n0\r\n\r\n",
            b"one\r\n0\r\n\r\ntwo",
        ),
        (chunked, b"<p>joined by the crawler", b"<p>joined by the crawler"),
        (chunked, b"FFFFFFFFFFFFFFFF\r\ncut off", b"FFFFFFFFFFFFFFFF\r\ncut off"),
        (b"HTTP/1.1 304 Not Modified\r\n", b"", b""),
    ]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2025-01-01T00:00:00Z",
        "Content-Type": "Application/HTTP; msgtype=response",
    }
    for depth, (head, body, _) in enumerate(cases):
        (directory := tmp_path.joinpath(*["segment"] * depth)).mkdir(exist_ok=True)
        (directory / "crawl.warc").write_bytes(serialise_record(fields, head + body))
    actual = (
        read_archives(spark, str(tmp_path)).select("http_head", "payload").collect()
    )
    assert sorted(actual) == sorted((head, payload) for head, _, payload in cases)
