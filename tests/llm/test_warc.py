"""Tests for writing and reading WARC files. The pages and archive corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from tests.llm.corpora import with_conflicting_columns
from waybill.llm.archives.records import (
    CorruptArchiveError,
    iter_gzip_members,
    pack_record,
    parse_record,
)
from waybill.llm.archives.warc import read_warc, write_warc
from waybill.llm.binary_files import create_file
from waybill.llm.corpus import read_table
from waybill.llm.queries import warc_round_trip
from waybill.session import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = gzip.decompress(pack_record({"WARC-Type": "resource"}, b"hello"))


def expected_row(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    target = str(tmp_path / "a folder")
    large_html = "é" * 500
    small_html = "x" * 999
    header_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (9, large_html),
        (9, large_html),
        (4, small_html),
        (5, small_html),
        (6, None),
        (7, ""),
        (8, header_like_html),
        (8, "other"),
    ]
    responses += [
        (None, "y" * 2000),
        (None, "y" * 2000),
        (-(2**63), Random(1).randbytes(3_000_000).hex()),
    ]
    revisits = [(0, large_html), (2, large_html), (2, large_html), (None, large_html)]
    urls = {4: None, 5: "http://example.com/a b\r\nWARC-Type: revisit"}
    pages = [
        (page_id, urls.get(page_id, "http://example.com/ü"), html)
        for page_id, html in responses + revisits
    ]
    files = write_warc(
        with_conflicting_columns(
            create_small_dataframe(spark, pages, PAGES_SCHEMA), "digest", "original"
        ).repartition(3),
        target,
    )

    records = read_warc(spark, target).collect()
    actual = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert actual == Counter(
        [expected_row(*page) for page in responses]
        + [expected_row(*page, 9) for page in revisits]
    )
    payloads = Counter(
        row.payload.decode() for row in records if row.payload is not None
    )
    assert payloads == Counter(html or "" for _, html in responses)
    escaped_url = "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    assert {row.url for row in records} == {
        "about:blank",
        "http://example.com/ü",
        escaped_url,
    }
    assert sum(file.records for file in files.collect()) == len(pages)
    for row in records:
        assert gzip.decompress(
            Path(target, Path(row.file).name).read_bytes()[row.offset :]
        ).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize(
    "member, complaint",
    [
        (gzip.compress(RECORD.replace(b"hello", b"jello")), "warc-block-digest"),
        (gzip.compress(RECORD.replace(b"Length: 5", b"Length: 4")), "does not end"),
        (gzip.compress(RECORD.replace(b"Length: 5", b"Length: x")), "no WARC header"),
        (gzip.compress(RECORD + RECORD), "does not end"),
        (
            pack_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"hello"),
            "warc-payload-digest",
        ),
        (gzip.compress(RECORD)[:-3], "ends inside"),
        (b"not gzip", "unreadable gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_corrupt_archives(member, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        for _, content in iter_gzip_members(io.BytesIO(member)):
            parse_record(content)


@pytest.mark.parametrize(
    "start", [RECORD, b"no archive"], ids=["gzipped as a whole", "another format"]
)
def test_buffering_is_bounded_for_oversized_gzip_members(start):
    oversized = gzip.compress(start + Random(2).randbytes(5_000_000), 1)
    (size, buffered), (_, next_record) = iter_gzip_members(
        io.BytesIO(oversized + gzip.compress(RECORD))
    )
    assert (size, next_record) == (len(oversized), RECORD)
    assert len(buffered) < 100_000
    with pytest.raises(CorruptArchiveError):
        parse_record(buffered)


def test_reads_third_party_warc_and_raises_on_corruption_only_in_strict_mode(
    spark, tmp_path
):
    digest = hashlib.sha256(b"info").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nWARC-Block-Digest: sha256:%s\r\ncontent-length: 4"
        % digest
    )
    members = [
        header + b"\r\n\r\ninfo\r\n\r\n",
        RECORD.replace(b"hello", b"jello"),
        RECORD,
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members)) + b"junk"
    )
    records = read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [(row.record_type, row.payload, bool(row.error)) for row in records] == [
        ("warcinfo", b"info", False),
        (None, None, True),
        ("resource", b"hello", False),
        (None, None, True),
    ]
    with pytest.raises(Exception, match="crawl.warc.gz at offset"):
        read_warc(spark, str(tmp_path)).collect()


def test_create_file_is_atomic_and_overwrites_on_retry(tmp_path):
    with pytest.raises(ConnectionError), create_file(tmp_path.as_uri(), "part") as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "part").exists()
    for content in (b"first", b"second"):
        with create_file(tmp_path.as_uri(), "part") as file:
            file.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"second"]


def test_empty_input_returns_no_rows(spark, target):
    write_warc(create_small_dataframe(spark, [], PAGES_SCHEMA), target)
    assert read_warc(spark, target).collect() == []


def test_report_matches_reference_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    pages = read_table(spark, source, "pages").orderBy("page_id").collect()
    max_id_by_html = {
        page.html: page.page_id for page in pages if len(page.html.encode()) >= 1000
    }
    assert Counter(map(tuple, warc_round_trip(spark, source).collect())) == Counter(
        expected_row(
            page_id,
            html,
            (
                max_id_by_html[html]
                if max_id_by_html.get(html, page_id) > page_id
                else None
            ),
        )
        for page_id, _, html in pages
    )
