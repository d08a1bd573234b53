"""Tests for lossless WARC round trips with byte-range splits of any size."""

import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest

from muster.llm.kernels.warc_format import (
    ArchiveReader,
    DamagedArchiveError,
    encode_record,
)
from muster.llm.warc import page_inventory, read_archives, write_archives
from tests.llm.corpora import create_df, generate_text
from tests.support.results import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string, digest int"
NOON = datetime(2024, 1, 1, 12)


def build_archive(blocks, level=6):
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_blocks(archive, range_bytes):
    return [
        record.block
        for start in range(0, len(archive), range_bytes)
        for record in ArchiveReader(io.BytesIO(archive), len(archive), "test").records(
            start, min(start + range_bytes, len(archive))
        )
    ]


@pytest.mark.parametrize("range_bytes", [1, 97, 4_096, 10**6])
def test_each_record_belongs_to_one_range(range_bytes):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n", random.Random(0).randbytes(9_000), b"x"]
    assert read_blocks(build_archive(blocks), range_bytes) == blocks


def test_magic_numbers_and_archives_in_payload_are_not_parsed_as_records():
    rng = random.Random(1)
    nested_archive = build_archive([rng.randbytes(3_000) for _ in range(60)])
    blocks = [
        b"\x1f\x8b\x08" * 500,
        nested_archive,
        gzip.compress(b"no record"),
        build_archive([b"inner"]),
    ]
    assert read_blocks(build_archive(blocks, level=0), 5_000) == blocks


@pytest.mark.parametrize(("member", "place"), [(0, 0), (2, 1), (4, 30), (8, -3)])
def test_corrupt_archive_raises_for_any_split_size(member, place):
    # Deliberately corrupt one byte of a gzip magic number, compressed data or length field.
    archive = bytearray(build_archive([b"block"] * 8))
    archive[member * len(archive) // 8 + place] ^= 0xFF
    for range_bytes in (50, 130, 10_000):
        with pytest.raises(DamagedArchiveError):
            read_blocks(bytes(archive), range_bytes)


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    shared_html = "é" * 50
    short_html = "é" * 49 + "x"
    long_html = generate_text(random.Random(2), 300_000)
    expected = {
        (5, "http://a.invalid/5", shared_html): 2,
        (2, "http://a.invalid/é \r\nWARC-Type: revisit", shared_html): None,
        (2, None, shared_html): None,
        (None, None, shared_html): 2,
        (6, "", short_html): None,
        (7, "", short_html): None,
        (8, None, None): None,
        (9, None, ""): None,
        (10, None, long_html): None,
        (11, None, long_html): 10,
    }
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(
        create_df(spark, expected, PAGES_SCHEMA), archive_dir, NOON
    ) == len(expected)

    records_df = read_archives(spark, archive_dir, range_bytes=50_000)
    expected_inventory, expected_payloads = [], []
    for (page_id, _, html), original_id in expected.items():
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected_inventory.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
        expected_payloads.append((b"" if original_id else payload,))
    assert_rows_equal(page_inventory(records_df), expected_inventory)
    assert_rows_equal(records_df, expected_payloads, "payload")

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
    )
    assert decompressed.count(b"WARC-Date: 2024-01-01T12:00:00Z\r\n") == len(expected)
    assert (
        b"WARC-Target-URI: http://a.invalid/%C3%A9%20%0D%0AWARC-Type:%20revisit\r\n"
        in decompressed
    )


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    assert write_archives(pages_df, archive_dir, NOON) == 0
    assert page_inventory(read_archives(spark, archive_dir)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), NOON)
