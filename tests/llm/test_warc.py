"""Tests for WARC writing and recovery. All pages and archive corruption are synthetic."""

import gzip
import io
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.llm import warc
from riskloom.llm.warc import (
    GZIP_MAGIC,
    CorruptRange,
    Record,
    archived_pages,
    encode_record,
    recover_records,
    sha1_base32,
)
from tests.llm.corpus import as_multiset, generate_prose
from tests.support import create_df

PAGE_SCHEMA = "page_id long, url string, html string, payload int, digest int"
BLOCKS = [
    generate_prose(Random(i), 40 * i).encode() + b"\r\n\r\nWARC/1.1\r\n" + GZIP_MAGIC
    for i in range(8)
]


def encode_blocks(blocks, compress: bool) -> list[bytes]:
    headers = {
        "WARC-Type": "resource",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Record-ID": "<urn:example:1>",
    }
    return [encode_record(headers, block, compress) for block in blocks]


def read(archive: bytes, held_bytes: int = 1 << 24) -> list[Record | CorruptRange]:
    return list(recover_records(io.BytesIO(archive), len(archive), held_bytes))


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("damage", ["flip", "cut", "insert", "truncate"])
def test_skips_only_corrupt_record_and_reports_its_byte_range(compress, damage):
    rng = Random(5)
    for corrupt_index in list(range(len(BLOCKS))) * 10:
        records = encode_blocks(BLOCKS, compress)
        record = records[corrupt_index]
        validated_range = (
            range(20, len(record) - 12)
            if compress
            else range(len(record) - len(BLOCKS[corrupt_index]), len(record))
        )
        offset = rng.choice(validated_range)
        corrupt_tails = {
            "flip": bytes([record[offset] ^ 0x55]) + record[offset + 1 :],
            "cut": record[offset + 3 :],
            "insert": rng.randbytes(50) + record[offset:],
            "truncate": b"",
        }
        records[corrupt_index] = record[:offset] + corrupt_tails[damage]
        entries = read(b"".join(records))
        assert [
            entry.block for entry in entries if isinstance(entry, Record)
        ] == BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
        lengths = list(map(len, records))
        assert [entry[:2] for entry in entries] == list(
            zip(accumulate(lengths, initial=0), lengths)
        )


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Type:", b"WARC-Type", "malformed header"),
        (b"Content-Length: ", b"Content-Length: -", "unusable content length"),
        (
            b"Content-Length: ",
            b"Content-Length: 1",
            "record does not end at its length",
        ),
        (b"first", b"worst", "block digest differs"),
    ],
)
def test_corrupt_range_reports_failure_reason(old, new, reason):
    corrupt_range, record = read(
        b"".join(encode_blocks([b"first", b"second"], False)).replace(old, new, 1)
    )
    assert (corrupt_range.reason, record.block) == (reason, b"second")


def test_handles_long_junk_prefix_large_records_and_multi_record_gzip_members():
    rng = Random(6)
    blocks = [rng.randbytes(3 << 20), b"small"]
    junk = rng.randbytes(2 << 20)
    members = encode_blocks(blocks, True)
    corrupt_range, *records = read(
        junk + b"".join(members) + gzip.compress(b"".join(encode_blocks(blocks, False)))
    )
    assert (
        corrupt_range[:2] == (0, len(junk))
        and [record.block for record in records] == blocks * 2
    )
    large, small = read(b"".join(members), held_bytes=1 << 20)
    assert (
        large[3:] == (None, len(blocks[0]), sha1_base32(blocks[0]))
        and small.block == b"small"
    )


@pytest.mark.parametrize("compress", [True, False])
def test_validates_oversized_record_in_bounded_memory(compress):
    (archive,) = encode_blocks([bytes(80 << 20)], compress)
    tracemalloc.start()
    (record,) = read(archive, held_bytes=0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert record.payload_bytes == 80 << 20 and peak_bytes < 6 * warc.PAGE_BYTES
    (corrupt_range,) = read(archive[:-99] + b"x" + archive[-98:], held_bytes=0)
    assert corrupt_range.length == len(archive) and isinstance(
        corrupt_range, CorruptRange
    )


@pytest.mark.parametrize("page_bytes", [1000, 70_000, warc.PAGE_BYTES])
def test_reads_whole_file_gzip_larger_than_record_size_limit(monkeypatch, page_bytes):
    monkeypatch.setattr(warc, "PAGE_BYTES", page_bytes)
    blocks = [*BLOCKS * 200, Random(8).randbytes(3 << 19), bytes(1 << 20), *BLOCKS]
    entries = read(
        gzip.compress(b"".join(encode_blocks(blocks, False)), 1)
        + encode_blocks([b"last"], True)[0],
        2 << 20,
    )
    assert [entry.block for entry in entries] == [*blocks, b"last"]


def test_streams_large_gzip_member_in_bounded_memory():
    (record,), compressor = encode_blocks([bytes(1 << 19)], False), zlib.compressobj(
        1, wbits=warc.GZIP_WINDOW
    )
    archive = (
        b"".join(compressor.compress(record) for _ in range(300)) + compressor.flush()
    )
    tracemalloc.start()
    n_records = sum(
        isinstance(entry, Record)
        for entry in recover_records(io.BytesIO(archive), len(archive), 1 << 20)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 300 and peak_bytes < 6 * warc.PAGE_BYTES


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("damage", ["truncate", "overwrite"])
def test_recovers_records_before_corruption_in_gzip_member_without_duplicates(
    monkeypatch, level, damage
):
    monkeypatch.setattr(warc, "PAGE_BYTES", 50_000)
    blocks = [generate_prose(Random(seed), 300).encode() for seed in range(400)]
    member = gzip.compress(b"".join(encode_blocks(blocks, False)), level)
    midpoint = len(member) // 2
    corrupt_tail = (
        b""
        if damage == "truncate"
        else Random(9).randbytes(64) + member[midpoint + 64 :]
    )
    archive = member[:midpoint] + corrupt_tail + encode_blocks([b"last"], True)[0]
    entries = read(archive)
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    assert recovered[:180] == blocks[:180] and recovered[-1] == b"last"
    assert len(set(recovered)) == len(recovered) and set(recovered[:-1]) < set(blocks)
    assert "gzip member" in next(
        entry.reason for entry in entries if isinstance(entry, CorruptRange)
    )
    offsets, lengths = zip(*dict.fromkeys(entry[:2] for entry in entries))
    assert [*offsets, len(archive)] == list(accumulate(lengths, initial=0))


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, out, compress):
    long_text = generate_prose(Random(7), 200_000)
    pages = [
        (9, "a", "<p>é</p>"),
        (4, "b\r\nX: y", "<p>é</p>"),
        (None, None, "<p>é</p>"),
        (9, "a", "<p>é</p>"),
    ]
    pages += [
        (1, "c", None),
        (2, "d", ""),
        (5, "e", long_text),
        (6, "f", "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, [(*page, 0, 0) for page in pages])
    entries_df = warc.recover_archives(
        warc.write_archives(pages_df, out / "a folder", 1, compress, archive_bytes=500)
    )
    resolved_df = warc.resolve_revisits(warc.index_records(entries_df))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 4) if page_id in (9, None) else ("response", None)
        expected.append((page_id, len(payload), sha1_base32(payload), *type_and_ref))
    actual = resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ).collect()
    assert as_multiset(actual) == as_multiset(expected)
    stored = entries_df.where(col("payload").isNotNull()).collect()
    assert sorted(row.payload.decode() for row in stored) == sorted(
        ["", "", "<p>é</p>", long_text, pages[-1][2]]
    )
    assert len({row.archive for row in stored}) > 1


def test_recovers_corrupt_archives_with_spark(spark, out):
    records = encode_blocks(BLOCKS, True)
    out.create()
    Path(out.path, "torn.warc.gz").write_bytes(
        records[0] + records[1][:-9] + records[2]
    )
    Path(out.path, "whole.warc").write_bytes(b"".join(encode_blocks(BLOCKS[3:], False)))
    Path(out.path, ".left-by-a-lost-task.warc.gz").write_bytes(records[0])
    entries_df = warc.recover_archives(out)
    recovered = entries_df.where(col("damage").isNull()).collect()
    assert sorted(row.payload for row in recovered) == sorted(BLOCKS[:1] + BLOCKS[2:])
    (corrupt_range,) = warc.quarantine_log(entries_df).collect()
    assert corrupt_range.archive.endswith("torn.warc.gz") and (
        corrupt_range.offset,
        corrupt_range.length,
    ) == (len(records[0]), len(records[1]) - 9)


def test_archived_pages_handles_payload_and_url_larger_than_buffers(spark, tmp_path):
    pages = [
        (1, "x" * 3 * warc.READ_BYTES + "\x00", "é" * 2 * warc.PAGE_BYTES),
        (2, "b", "small"),
    ]
    pd.DataFrame(pages, columns=["page_id", "url", "html"]).to_parquet(
        tmp_path / "pages.parquet"
    )
    expected = [
        (page_id, len(html.encode()), sha1_base32(html.encode()), "response", None)
        for page_id, _, html in pages
    ]
    assert sorted(archived_pages(spark, str(tmp_path)).collect()) == expected


def test_archived_pages_logs_and_raises_on_corruption_after_write(
    spark, small_dir, out, monkeypatch
):
    original_write = warc.write_archives

    def write_and_corrupt(pages_df, output_dir):
        version = original_write(pages_df, output_dir)
        with min(Path(version.path).glob("part-*")).open("r+b") as archive:
            archive.seek(100)
            archive.write(b"damage")
        return version

    monkeypatch.setattr(warc, "write_archives", write_and_corrupt)
    n_pages = len(pd.read_parquet(small_dir / "pages.parquet"))
    with pytest.raises(
        warc.MissingRecordsError, match=f"{n_pages - 1} of {n_pages} records"
    ):
        archived_pages(spark, str(small_dir), out.path)
    (corrupt_range,) = spark.read.parquet((out / "quarantine").current().path).collect()
    assert (
        corrupt_range.offset == 0
        and corrupt_range.length > 100
        and "gzip" in corrupt_range.damage
    )


def test_empty_input_produces_no_records(spark, out):
    entries_df = warc.recover_archives(
        warc.write_archives(create_df(spark, PAGE_SCHEMA, []), out)
    )
    assert (
        entries_df.collect()
        == warc.read_archived_pages(out.current(), out / "quarantine").collect()
        == []
    )


def test_archived_pages_writes_standard_gzip_and_indexes_every_page(
    spark, small_dir, out
):
    pages_pdf = pd.read_parquet(small_dir / "pages.parquet")
    payloads = zip(pages_pdf.page_id, pages_pdf.html.str.encode("utf-8"))
    expected = [
        (page_id, len(payload), sha1_base32(payload), "response", None)
        for page_id, payload in payloads
    ]
    assert as_multiset(
        archived_pages(spark, str(small_dir), out.path).collect()
    ) == as_multiset(expected)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(out.current().path).glob("part-*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(pages_pdf)
