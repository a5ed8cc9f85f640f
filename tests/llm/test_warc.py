"""Tests for reading and writing WARC files. Invalid archives and records are corrupted deliberately."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from roamledger.llm import queries
from roamledger.llm.warc import index_pages, read_warc, write_warc
from roamledger.llm.warc_format import format_record, read_archive, write_archive
from tests.llm.corpus import (
    assert_matches_sql,
    read_fixture_rows,
    generate_text,
    write_table,
    table,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 3, 21, tzinfo=UTC)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2025-03-21T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
PAYLOADS = [generate_text(i).encode() for i in range(200)]
RECORDS = [format_record(HEADERS, payload) for payload in PAYLOADS]


def archive(records, samples=RECORDS):
    sink = io.BytesIO()
    write_archive(sink, samples, records, 3)
    return sink.getvalue()


def read(data, **options):
    return list(read_archive(io.BytesIO(data), **options))


def test_page_round_trip_matches_reference_sql(spark, tmp_path):
    rows = read_fixture_rows("pages", "page_id", "url", "html")
    edge_cases = [
        None,
        "",
        "é" * 49 + "x",
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\x00" * 9,
        generate_text(1, 300_000),
        rows[5][2],
    ]
    rows += [
        (-1 - i, None if i % 2 else "a b\r\nX: é", html)
        for i, html in enumerate(edge_cases * 3)
    ]
    data_dir = write_table(spark, tmp_path, "pages", rows, PAGES_SCHEMA)
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), "archived_pages", data_dir, "pages"
    )


def test_revisits_resolve_across_archives_and_frames_decompress_independently(
    spark, tmp_path
):
    rows = [(n, f"http://example.org/{n}", generate_text(n % 100)) for n in range(300)]
    rows += [rows[0], rows[100], (None, None, generate_text(0))]
    output_dir = tmp_path / "crawl é%20"
    manifest = write_warc(
        table(spark, rows, PAGES_SCHEMA).repartition(3), str(output_dir), CAPTURED_AT
    ).collect()
    assert sorted(row.name for row in manifest) == sorted(
        file.name for file in output_dir.glob("*.warc.zst")
    )
    assert len(manifest) == 3 and sum(row.n_records for row in manifest) == len(rows)

    records = read_warc(spark, str(output_dir))
    assert_same_rows(
        index_pages(records).select("page_id", "payload_bytes", "refers_to"),
        [(n, len(html), n % 100 if n and n >= 100 else None) for n, _, html in rows],
    )
    record = records.first()
    data = (output_dir / record.archive.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    frame = data[record.offset : record.offset + record.frame_bytes]
    assert magic == 0x184D2A5D and zstandard.ZstdDecompressor(dictionary).decompress(
        frame
    ).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(table(spark, rows, PAGES_SCHEMA), str(output_dir), CAPTURED_AT)


def test_corrupt_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(archive(RECORDS[:3])[:-9])
    records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [record.error for record in records] == [None, None, "truncated frame"]
    with pytest.raises(Exception, match="truncated frame"):
        read_warc(spark, str(tmp_path)).collect()


def test_large_archive_is_split_across_tasks_and_matches_sequential_read(
    spark, tmp_path
):
    def archive_without_dict(records):
        return archive(records, samples=[])

    inner_archive = archive_without_dict(RECORDS[:20])
    large_record = format_record(HEADERS, random.Random(1).randbytes(20_000))
    skippable_frame = struct.pack("<II", 0x184D2A50, len(inner_archive)) + inner_archive
    damaged = bytearray(archive_without_dict(RECORDS))
    damaged[-30_000::5_000] = bytes(6)
    files = {
        "sound": archive([*RECORDS, large_record, *RECORDS])
        + skippable_frame
        + archive_without_dict(RECORDS[:30]),
        "damaged": bytes(damaged[:-9]),
        "keyless": archive(RECORDS)[:20] + bytes(30_000),
        "small": archive_without_dict(RECORDS[:2]),
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    records = read_warc(spark, str(tmp_path), strict=False, split_bytes=6_000)
    rows = sorted(
        records.withColumn("task", spark_partition_id()).collect(),
        key=lambda row: row.offset,
    )
    for name, data in files.items():
        assert [
            row[1:-1] for row in rows if row.archive.endswith(f"/{name}.warc.zst")
        ] == read(data)
    assert [record.error for record in read(files["sound"])] == [None] * 431
    assert sum(record.error is not None for record in read(files["damaged"])) == 7
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT).collect()
        == []
    )
    assert index_pages(read_warc(spark, str(tmp_path))).collect() == []


def test_handles_uncompressed_or_missing_dictionary_and_skippable_or_unsized_frames():
    dictionary = zstandard.train_dictionary(4096, RECORDS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    digest = base64.b32encode(hashlib.sha1(b"a" * 500_000).digest()).decode()
    large_record = format_record(
        HEADERS | {"WARC-Block-Digest": f"sha1:{digest}", "Note": "two\r\n lines"},
        b"a" * 500_000,
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    first, second = read(
        dictionary_frame
        + compressor.compress(RECORDS[0])
        + skippable_frame
        + compressor.compress(large_record)
    )
    assert (first.payload, len(second.payload), second.headers["note"]) == (
        PAYLOADS[0],
        500_000,
        "two lines",
    )
    assert [
        record.payload for record in read(archive(RECORDS[:1], RECORDS[:1]))
    ] == PAYLOADS[:1]
    assert read(b"") == []


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9"), "no WARC header"),
        (RECORDS[0].replace(b"WARC-Type:", b"WARC Type"), "malformed header line"),
        (RECORDS[0].replace(b"2025-03-21T", b"yesterday"), "warc-date"),
        (RECORDS[0].replace(b"WARC-Target-URI", b"Other"), "warc-target-uri"),
        (
            RECORDS[0].replace(b"Content-Length: ", b"Content-Length: -"),
            "content-length",
        ),
        (
            RECORDS[0].replace(b"Content-Length: ", b"Content-Length: 1"),
            "doesn't match the block",
        ),
        (RECORDS[0] + RECORDS[1], "doesn't match the block"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": "sha256:00"}, b"x"),
            "warc-payload-digest",
        ),
        (format_record(HEADERS, b"x" * 20_000), "exceeds"),
    ],
    ids=lambda value: value if isinstance(value, str) else "record",
)
def test_reports_invalid_record_and_continues_reading(damaged, error):
    invalid_record, next_record = read(
        archive([damaged, RECORDS[2]]), max_record_bytes=10_000
    )
    assert error in invalid_record.error and next_record.payload == PAYLOADS[2]


def test_flipped_byte_anywhere_in_frame_corrupts_only_that_record():
    data = archive(RECORDS[:3])
    middle = read(data)[1]
    for offset in range(middle.offset, middle.offset + middle.frame_bytes):
        records = read(
            data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]
        )
        assert [record.payload for record in records if not record.error] == [
            PAYLOADS[0],
            PAYLOADS[2],
        ]
    assert "unreadable dictionary" in read(data[:30])[0].error
