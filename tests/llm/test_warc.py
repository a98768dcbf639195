"""Tests for WARC write/read round trips and compatibility with other readers."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from lapsewatch.llm import jobs, warc
from lapsewatch.operators.frames import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic edge cases include a payload that mimics a record boundary and a URL that attempts header injection.
FAKE_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *((k, f"https://example.org/{k}", text) for k, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (21, "https://example.org/é", FAKE_WARC_HEADER),
        (20, None, FAKE_WARC_HEADER),
        (None, "", FAKE_WARC_HEADER),
    ),
    *[(30, "https://example.org/twice", "<p>twice</p>")] * 2,
    *(
        (40, "https://example.org/\r\nWARC-Type: revisit", "<p>forty</p>"),
        (None, None, "<p>unnamed</p>"),
    ),
    *((k, f"https://example.org/{k}", "<p>not found</p>") for k in range(100, 400)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


def payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows, min_bytes=0) -> Counter:
    responses, records = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        size, digest = payload_size_and_digest(html)
        is_revisit = digest in responses and size >= min_bytes
        records[
            page_id,
            size,
            digest,
            *(("revisit", responses[digest]) if is_revisit else ("response", None)),
        ] += 1
        responses.setdefault(digest, page_id)
    return records


def read_indexed_records(index, archive_dir) -> Counter:
    records = warc.read_records(index, archive_dir)
    return Counter(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ).collect()
    )


@pytest.fixture(scope="module")
def folder(large_spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with space")
    warc.write_archives(
        make_pages_df(large_spark, PAGES), archive_dir, file_bytes=20_000
    )
    return archive_dir


def test_duplicate_payloads_refer_to_lowest_page_id(spark, folder):
    assert read_indexed_records(
        warc.read_index(spark, folder), folder
    ) == expected_records(PAGES)


def test_selected_pages_round_trip(spark, folder):
    selected = warc.read_index(spark, folder).filter(
        "page_id IN (1, 5, 7, 21, 30, 399)"
    )
    expected = [
        (page_id, url, html)
        for page_id, url, html in PAGES
        if page_id in (1, 5, 7, 21, 30, 399)
    ]
    assert sorted(warc.read_pages(selected, folder).collect()) == expected


def test_archives_are_valid_gzipped_warc_files(spark, folder):
    headers = []
    for path in Path(folder, "archives").iterdir():
        assert path.name.endswith(".warc.gz") and path.stat().st_size < 22_000
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(archive.readline, b"\r\n")
                headers.append(
                    dict(
                        line.decode().removesuffix("\r\n").split(": ", 1)
                        for line in lines
                    )
                )
                assert archive.read(int(headers[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    by_id = {record["WARC-Record-ID"]: record for record in headers}
    assert len(by_id) == len(headers)
    assert sum(record["WARC-Type"] != "warcinfo" for record in headers) == len(PAGES)
    for revisit in (record for record in headers if record["WARC-Type"] == "revisit"):
        assert (
            by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )
    assert (
        warc.read_index(spark, folder)
        .filter("page_id = 40")
        .first()
        .url.endswith("/%0D%0AWARC-Type:%20revisit")
    )


def test_existing_archive_is_not_overwritten(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(make_pages_df(spark, PAGES[:1]), folder)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    index = warc.write_archives(
        make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=16
    )
    assert read_indexed_records(index, str(tmp_path)) == expected_records(PAGES, 16)
    assert index.select("record_id").distinct().count() == len(PAGES)


def test_corrupted_payload_raises(spark, tmp_path):
    entry = warc.write_archives(
        make_pages_df(spark, [(1, None, "sound")]), str(tmp_path)
    ).first()
    path = tmp_path / "archives" / entry.file
    # Deliberately corrupt the payload so it no longer matches its digest.
    corrupted = gzip.compress(
        gzip.decompress(path.read_bytes()[entry.offset :]).replace(b"sound", b"wrong")
    )
    path.write_bytes(corrupted)
    selected = small_table(
        spark,
        [(entry.file, 0, len(corrupted))],
        "file string, offset long, length long",
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_indexed_records(selected, str(tmp_path))


def test_nearby_byte_ranges_are_coalesced():
    ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 50), (101, 500), (601, 1)]
    expected = [
        [(0, 10), (10, 10), (25, 10)],
        [(41, 10), (51, 50)],
        [(101, 500)],
        [(601, 1)],
    ]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_read=60)) == expected


def test_empty_input(spark, tmp_path):
    assert not read_indexed_records(
        warc.write_archives(make_pages_df(spark, []), str(tmp_path)), str(tmp_path)
    )


def test_archived_pages_job_matches_reference(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "pages", "page_id", "url", "html")
    assert Counter(
        jobs.archived_pages(spark, corpus_dir).collect()
    ) == expected_records(rows)
