import hashlib
import random
import struct
from pathlib import Path

import pytest
import zstandard

from tallywell.llm import seekable, warc
from tallywell.sources.inputs import create_local_frame
from tests.llm.corpora import with_placeholder_columns

SCHEMA = "page_id bigint, url string, html string"
# Synthetic test data: a payload and a URL that mimic WARC record boundaries and headers.
FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00é"
FAKE_HEADER_URL = "http://example.org/ä b\r\nWARC-Type: revisit"

PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{random.Random(page_id).random()}</p>" * 20,
        )
        for page_id in range(100, 300)
    ),
    *((page_id, "http://example.org/copy", "é" * 50) for page_id in range(10, 90)),
    (1, "http://example.org/small", "x" * 99),
    (2, "http://example.org/small", "x" * 99),
    (3, None, None),
    (4, "", ""),
    (5, FAKE_HEADER_URL, FAKE_RECORD),
    (-6, "http://example.org/long", "long " * 600_000),
    (None, "http://example.org/anonymous", "é" * 50),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    pages = create_local_frame(spark, PAGES + PAGES[199:202], SCHEMA).repartition(3)
    pages = with_placeholder_columns(
        pages, "payload", "digest", "record_id", "refers_to"
    )
    warc.write_archive(
        pages, f"file://{archive_dir}", frame_bytes=2000, bundle_bytes=20_000
    )
    return archive_dir


def test_pages_round_trip_as_responses_or_revisits_of_first_occurrence(spark, archive):
    records = warc.read_archive(spark, str(archive)).collect()
    by_page_id = {row.page_id: row for row in records}
    by_record_id = {row.record_id: row for row in records}
    assert len(records) == len(by_page_id) == len(by_record_id) == len(PAGES)
    for page_id, _, html in PAGES:
        record = by_page_id[page_id]
        payload = (html or "").encode()
        response = by_record_id[record.refers_to or record.record_id]
        assert (record.record_type, response.page_id) == (
            ("revisit", 10) if page_id in range(11, 90) else ("response", page_id)
        )
        assert (
            response.payload == payload
            and record.payload_digest == hashlib.sha256(payload).hexdigest()
        )
    assert by_page_id[3].url == by_page_id[4].url == "about:blank"
    assert (
        by_page_id[5].url == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    )


def test_bundles_use_seekable_zstd_format_with_valid_index_offsets(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert (
        len({row.bundle for row in index}) > 2
        and max(row.frame for row in index) > warc.FRAMES_PER_READ
    )
    for path in (archive / "bundles").iterdir():
        content = path.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        seek_table = content[-17 - 8 * num_frames :]
        assert magic == 0x8F92EAB1 and struct.unpack("<II", seek_table[:8]) == (
            0x184D2A5E,
            len(seek_table) - 8,
        )
        frames, offset = [], 0
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", seek_table[8:-9]
        ):
            frames.append(
                zstandard.decompress(content[offset : offset + compressed_size])
            )
            assert len(frames[-1]) == decompressed_size
            offset += compressed_size
        assert zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        ).read() == b"".join(frames)
        for row in (row for row in index if row.bundle == path.name):
            record = frames[row.frame][row.offset : row.offset + row.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: {row.record_id}".encode() in record


def test_fetches_records_by_id(spark, archive):
    expected = (
        warc.read_archive(spark, str(archive)).filter("page_id % 37 = 5").collect()
    )
    ids_df = create_local_frame(
        spark,
        [(row.record_id,) for row in expected * 2] + [("unknown",), (None,)],
        "record_id string",
    )
    assert len(expected) > 5 and sorted(
        warc.fetch_records(ids_df, str(archive)).collect()
    ) == sorted(expected)


def test_partial_bundle_from_failed_write_is_rejected_and_skipped(spark, tmp_path):
    warc.write_archive(create_local_frame(spark, PAGES[:3], SCHEMA), str(tmp_path))
    partial_path = f"{tmp_path}/bundles/unfinished.warc.zst"
    with pytest.raises(ConnectionError), seekable.SeekableWriter(
        partial_path, 10, 1
    ) as writer:
        writer.append(b"first record")
        writer.append(b"second record")
        raise ConnectionError
    with pytest.raises(ValueError, match="seek table"):
        seekable.read_seek_table(seekable.open_seekable(partial_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 3


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(create_local_frame(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
