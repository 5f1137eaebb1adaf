"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` contains the ``.warc.zst`` files, and the Parquet table ``index/`` maps
each record id to its bundle, its frame and its offset in that frame. Every task attempt writes bundles
under unique names, and Spark commits the index rows of only one attempt. Readers use the index, so
orphaned files from a lost executor are never read.

Executors access the directory through Arrow filesystems: shared mounts, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote as percent_encode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tallywell.functions.sql import aggregate, project, quote
from tallywell.llm.frames import deduplicate_by_key
from tallywell.llm.seekable import (
    SeekableWriter,
    open_seekable,
    read_frame,
    read_seek_table,
)
from tallywell.operators.partitioning import checkpoint_frame, repartition_across_cores
from tallywell.session import configure_session

FRAMES_PER_READ = 16
BATCH_BYTES = 4 * 2**20

# Values defined by the WARC and HTTP standards.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
DOUBLE_CRLF = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 * 2**10,
    bundle_bytes: int = 256 * 2**20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page into a new archive and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    ``response`` and its duplicates become ``revisit`` records that refer to it. A frame holds up to
    ``frame_bytes`` of records, or one oversized record; a bundle rolls over once it reaches ``bundle_bytes``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. A page without an id is always a response. Rows with the same id, URL
    and HTML are written once. Other columns are ignored, and empty input produces an archive without bundles.
    """
    spark = configure_session(pages.sparkSession)
    columns = {
        "page_id": f"bigint({quote(id_column)})",
        "url": f"binary(coalesce(nullif({quote(url_column)}, ''), 'about:blank'))",
        "payload": f"binary(coalesce({quote(html_column)}, ''))",
    }

    def write_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.warc.zst"
            entries = []
            with SeekableWriter(
                f"{archive_dir}/bundles/{filename}", frame_bytes, compression_level
            ) as writer:
                writer.append(_build_warcinfo_record(filename, date))
                for page in chain([first_row], rows):
                    record = _build_page_record(page, date)
                    entries.append(
                        (
                            page["record_id"],
                            page["page_id"],
                            filename,
                            *writer.append(record),
                            len(record),
                        )
                    )
                    if writer.written >= bundle_bytes:
                        break
            yield pa.record_batch(list(map(list, zip(*entries))), schema=_INDEX_SCHEMA)

    records = _plan_records(project(pages, derived=columns), min_revisit_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{archive_dir}/index"
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index.

    Returns ``record_id``, ``page_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` in the uncompressed frame.
    """
    return (
        configure_session(spark)
        .read.schema(from_arrow_schema(_INDEX_SCHEMA))
        .parquet(f"{archive_dir}/index")
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all page records. Seek tables make each bundle splittable across tasks.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, the ``payload_digest`` from the header,
    and either the ``payload`` of a response or the record id that a revisit ``refers_to``.
    """
    splits = (
        read_index(spark, archive_dir)
        .groupBy("bundle", expr(f"frame div {FRAMES_PER_READ}"))
        .agg(F.min("frame").alias("first"), F.max("frame").alias("last"))
    )

    def read_splits(batches):
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_seekable(f"{archive_dir}/bundles/{split['bundle']}") as file:
                for frame in read_seek_table(file)[split["first"] : split["last"] + 1]:
                    yield from _parse_records(read_frame(file, frame))

    partitioned = repartition_across_cores(splits, ["bundle", "first"])
    return partitioned.mapInArrow(
        lambda batches: _to_record_batches(read_splits(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(ids_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record for each distinct ``ids_df.record_id``, reading only the frames that contain them."""
    locations = read_index(ids_df.sparkSession, archive_dir).join(
        ids_df.select("record_id").distinct(), "record_id", "semi"
    )

    def read_records(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with open_seekable(f"{archive_dir}/bundles/{bundle}") as file:
                frames = read_seek_table(file)
                for frame_idx, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                    content = read_frame(file, frames[frame_idx])
                    for row in frame_rows:
                        yield from _parse_records(
                            content[row["offset"] : row["offset"] + row["length"]]
                        )

    ordered = repartition_across_cores(
        locations, ["bundle", "frame"]
    ).sortWithinPartitions("bundle", "frame")
    return ordered.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record ids and revisit targets. Payloads are compared by digest and partitioned by record id."""
    record_hash = "sha2(to_json(struct(page_id, url, digest)), 256)"
    uuid_regex_args = (
        "'^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>'"
    )
    records = pages.selectExpr("*", "sha2(payload, 256) AS digest").selectExpr(
        "*", f"regexp_replace({record_hash}, {uuid_regex_args}) AS record_id"
    )
    dedup_candidates = records.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    digests = checkpoint_frame(
        dedup_candidates.select("digest", "page_id", "record_id")
    )
    canonical_records = aggregate(
        digests,
        ["digest"],
        {"first": "min(struct(page_id, record_id))", "n": "count(*)"},
    )
    revisits = (
        digests.join(checkpoint_frame(canonical_records.where("n > 1")), "digest")
        .where("record_id <> first.record_id")
        .selectExpr("record_id", "first.record_id AS refers_to")
        .dropDuplicates(["record_id"])
    )
    return deduplicate_by_key(
        records.join(revisits, "record_id", "left"), ["record_id"], ["record_id"]
    )


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + DOUBLE_CRLF
        + block
        + DOUBLE_CRLF
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tallywell\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode(page["url"], URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    return _serialize_record(
        headers, http_headers + DOUBLE_CRLF + (b"" if is_revisit else page["payload"])
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    """Parse the page records in a frame. Blocks are length-delimited, so payloads may contain arbitrary bytes."""
    position = 0
    while position < len(content):
        block_start = content.index(DOUBLE_CRLF, position) + len(DOUBLE_CRLF)
        version, *lines = content[position:block_start].decode().strip().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        block_end = block_start + int(headers["Content-Length"])
        if not (
            version.startswith("WARC/") and content.startswith(DOUBLE_CRLF, block_end)
        ):
            raise ValueError(
                f"There is no whole WARC record at offset {position} of the frame."
            )
        position = block_end + len(DOUBLE_CRLF)
        if headers["WARC-Type"] != "warcinfo":
            is_response = headers["WARC-Type"] == "response"
            yield {
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": headers["WARC-Target-URI"],
                "date": headers["WARC-Date"],
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix(
                    "sha256:"
                ),
                "refers_to": headers.get("WARC-Refers-To"),
                "payload": (
                    content[block_start:block_end].partition(DOUBLE_CRLF)[2]
                    if is_response
                    else None
                ),
            }


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for record in records:
        buffer.append(record)
        estimated_bytes += 512 + len(record["payload"] or b"")
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
