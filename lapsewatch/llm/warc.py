"""Write web pages to indexed WARC 1.1 archives, and read selected records by byte range.

Each record is a separate gzip member, so the archives are standard ``.warc.gz`` files that support
random access. The index is a Parquet table with each record's file, offset, length, URL and digest.
Readers filter that table, and only the selected ranges are sorted, coalesced and fetched.

Executors access the archives through ``pyarrow.fs``, so the directory must be on shared storage.
Each file is written to a temporary path and renamed by content hash once complete. Spark commits the
index, which lists only files from successful tasks, so losing an executor does not duplicate records.

Null html is written as an empty payload. A null id or URL omits its header and is read back as null.
Whitespace and control characters in URLs are percent-encoded. Every row gets a record, including
duplicates. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.arrays import split_batches
from lapsewatch.operators.frames import aggregate, union_by_name
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.sources.storage import Workspace, qualify_path

_TEXT, _LONG = pa.string(), pa.int64()
_METADATA_FIELDS = [
    ("page_id", _LONG),
    ("url", _TEXT),
    ("payload_digest", _TEXT),
    ("record_type", _TEXT),
]
_RECORD_ID_FIELDS = [("record_id", _TEXT), ("response_id", _TEXT)]
INDEX_SCHEMA = pa.schema(
    [
        ("file", _TEXT),
        ("offset", _LONG),
        ("length", _LONG),
        *_METADATA_FIELDS,
        *_RECORD_ID_FIELDS,
    ]
)
RECORD_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        *_RECORD_ID_FIELDS,
        ("payload_bytes", _LONG),
        ("refers_to", _LONG),
        ("payload", pa.binary()),
    ]
)

# The WARC profile URI for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP, _COMPRESSION_LEVEL = 31, 4
_RECORDS_PER_FILE = 200_000
_TASK_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    base_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the stored index.

    Payloads of at least ``min_revisit_bytes`` bytes are deduplicated: the row with the smallest id becomes
    a response record and the rest become revisit records. Null ids sort last, and ties go to the smaller
    URL. Files roll over after ``file_bytes`` bytes. The write fails if ``base_dir`` already has an index.
    """
    spark = pages.sparkSession
    normalized = pages.selectExpr(
        "page_id IS NULL AS unnamed",
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    dedup_eligible = F.length("payload") >= min_revisit_bytes
    hashed = normalized.where(dedup_eligible).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    originals = aggregate(
        hashed, ["content"], first="min(struct(unnamed, page_id, url, payload))"
    )

    with Workspace(spark) as workspace:
        row_key = "struct(unnamed, page_id, url, monotonically_increasing_id() AS number) AS name"
        metadata = workspace.store(
            hashed.selectExpr(
                "content",
                row_key,
                "unhex(sha1(payload)) AS sha1",
                "length(payload) AS size",
            )
        )
        duplicate_groups = aggregate(
            metadata, ["content"], original="min(name)", n="count(*)"
        ).where("n > 1")
        revisits = skew_aware_join(metadata, duplicate_groups, ["content"]).where(
            "name.number <> original.number"
        )
        revisits = revisits.select(
            "content", "name.page_id", "name.url", "sha1", "size", "original"
        ).hint("rebalance")

        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_files,
            location=qualify_path(spark, f"{base_dir}/archives"),
            date=date,
            file_bytes=file_bytes,
        )
        small_pages = normalized.where(~dedup_eligible & lit(min_revisit_bytes > 0))
        records = union_by_name(
            [originals.select("content", "first.*"), small_pages, revisits]
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{base_dir}/index")
    return read_index(spark, base_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the index, one row per record. ``response_id`` is the record holding the payload (itself, for a response)."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{base_dir}/index"
    )


def read_records(
    index_df: DataFrame, base_dir: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read the records of some rows of the index. A payload that does not match its digest is an error.

    A revisit has a null ``payload``, the size and digest of the full one, and in ``refers_to`` the response's
    page id. Records at most ``max_gap`` bytes apart are fetched together, up to ``max_read`` bytes at once.
    """
    # A few index rows can reference many megabytes, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = index_df.select("file", "offset", "length").repartition(
        n_partitions, "file", expr(f"offset DIV {_TASK_BYTES}")
    )
    ranges = ranges.sortWithinPartitions("file", "offset")
    location = qualify_path(index_df.sparkSession, f"{base_dir}/archives")
    read_partition = partial(
        _read_ranges, location=location, max_gap=max_gap, max_read=max_read
    )
    return ranges.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def read_pages(index_df: DataFrame, base_dir: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, reading each required payload once."""
    requested = index_df.select("page_id", "url", "response_id")
    responses = read_index(index_df.sparkSession, base_dir).where(
        "record_type = 'response'"
    )
    payloads = read_records(
        responses.join(requested.select("response_id").distinct(), "response_id"),
        base_dir,
    )
    pages = requested.join(payloads.select("response_id", "payload"), "response_id")
    return pages.selectExpr("page_id", "url", "string(payload) AS html")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_files(
    batches: Iterable[pa.RecordBatch], location: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = _resolve_filesystem(location)
    partition_id = TaskContext.get().partitionId()
    rows = enumerate(
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    for first in rows:
        fs.create_dir(archive_dir)
        temp_path = f"{archive_dir}/.{uuid.uuid4().hex}"
        content_hash = hashlib.sha256()
        entries = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            info_id = _make_record_id(location, date, "info", partition_id, first[0])
            info = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": info_id,
                "WARC-Date": date,
            }
            offset = stream.write(
                _serialize_record(
                    info, "application/warc-fields", b"format: WARC File Format 1.1\r\n"
                )
            )
            for row_idx, row in chain([first], rows):
                headers, block = _record(
                    row,
                    partial(_make_record_id, location, date),
                    (partition_id, row_idx),
                )
                member = _serialize_record(
                    headers | {"WARC-Date": date},
                    "application/http; msgtype=response",
                    block,
                )
                entries.append(
                    {
                        "offset": offset,
                        "length": len(member),
                        **_extract_metadata(headers),
                    }
                )
                content_hash.update(member)
                offset += stream.write(member)
                if offset >= file_bytes or len(entries) >= _RECORDS_PER_FILE:
                    break
        filename = f"pages-{partition_id:05d}-{content_hash.hexdigest()[:20]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{filename}")
        for entry_batch in batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(
                [entry | {"file": filename} for entry in entry_batch], INDEX_SCHEMA
            )


def _record(
    row: dict, make_id: partial[str], position: tuple[int, int]
) -> tuple[dict[str, object], bytes]:
    """Build a row's WARC headers and content block.

    A deduplicated response's id is derived from its content hash, so that revisit records can reference it.
    """
    payload = row["payload"]
    original = row["original"]
    content_id = row["content"] and make_id(row["content"].hex())
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            make_id(*position) if original or not content_id else content_id
        ),
        "WARC-Target-URI": _escape_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": _format_digest(
            row["sha1"] if original else hashlib.sha1(payload).digest()
        ),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": content_id,
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    size = row["size"] if original else len(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )
    return headers, http_headers + (payload or b"")


def _serialize_record(
    headers: Mapping[str, object], content_type: str, block: bytes
) -> bytes:
    fields = {**headers, "Content-Type": content_type, "Content-Length": len(block)}
    raw_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{raw_headers}\r\n".encode() + block + b"\r\n\r\n",
        _COMPRESSION_LEVEL,
        _GZIP,
    )


def _read_ranges(
    batches: Iterable[pa.RecordBatch], location: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = _resolve_filesystem(location)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for filename, ranges in groupby(rows, itemgetter(0)):
        with fs.open_input_file(f"{archive_dir}/{filename}") as archive:
            for group in coalesce_ranges(
                (row[1:] for row in ranges), max_gap, max_read
            ):
                start = group[0][0]
                data = memoryview(archive.read_at(sum(group[-1]) - start, start))
                records = [
                    _parse_record(data[offset - start : offset - start + length])
                    for offset, length in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_record(member: memoryview) -> dict:
    raw_headers, _, body = zlib.decompress(member, _GZIP).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    http_headers, _, payload = body[: int(headers["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    if headers["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        refers_to = _parse_optional_int(headers.get("WARC-Refers-To-Page-ID"))
        return _extract_metadata(headers) | {
            "payload_bytes": size,
            "refers_to": refers_to,
        }
    if _format_digest(hashlib.sha1(payload).digest()) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    return _extract_metadata(headers) | {
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _extract_metadata(headers: Mapping) -> dict:
    return {
        "page_id": _parse_optional_int(headers.get("WARC-Page-ID")),
        "url": headers.get("WARC-Target-URI"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "response_id": headers.get("WARC-Refers-To", headers["WARC-Record-ID"]),
    }


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _escape_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _parse_optional_int(value: str | int | None) -> int | None:
    return None if value is None else int(value)
