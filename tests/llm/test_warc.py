import gzip
import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from pricegrove.llm import warc
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, table, texts_by_id

SCHEMA = "page_id long, url string, html string"
# The URLs, the injected header and the nested record are synthetic.
PAGES = [
    (page_id, f"https://example.org/{page_id}", text)
    for page_id, text in EDGE_CASE_ROWS
] + [
    (21, None, "é" * 50),
    (20, "", "é" * 50),
    (22, "https://example.org/a b/é\r\nWARC-Type: metadata", "é" * 50),
    (23, "https://example.org/short", "y" * 99),
    (24, "https://example.org/short", "y" * 99),
    (
        25,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    ),
]
HTML_BY_ID = texts_by_id([(page_id, html) for page_id, _, html in PAGES])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warc") / "crawl")
    warc.write_archives(table(spark, PAGES, SCHEMA), output_dir)
    return output_dir


def test_records_round_trip_and_duplicates_of_at_least_100_bytes_become_revisits(
    spark, folder
):
    records_df = warc.read_records(warc.read_index(spark, folder), folder)
    original_ids = {21: 20, 22: 20, 2**63 - 1: 10}
    expected = {}
    for page_id, payload in (
        (page_id, html.encode()) for page_id, html in HTML_BY_ID.items()
    ):
        record_fields = (
            ("revisit", original_ids[page_id], None)
            if page_id in original_ids
            else ("response", None, payload)
        )
        expected[page_id] = (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )
    assert (
        collect_by_id(
            records_df,
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        )
        == expected
    )


def test_resolves_revisit_payloads_from_records_outside_filtered_index(spark, folder):
    filtered_index_df = warc.read_index(spark, folder).where(
        "page_id IN (2, 21, 22, 25)"
    )
    expected = {
        page_id: (url, HTML_BY_ID[page_id])
        for page_id, url, _ in PAGES
        if page_id in (2, 21, 22, 25)
    }
    assert (
        collect_by_id(warc.read_pages(filtered_index_df, folder), "url", "html")
        == expected
    )


def test_archives_can_be_read_sequentially_without_index(folder):
    records = []
    for archive in Path(folder, "archives").iterdir():
        with gzip.open(archive) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert re.fullmatch(
                    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"]
                )
                records.append(headers)
    types_by_id = {
        headers["WARC-Record-ID"]: headers["WARC-Type"] for headers in records
    }
    assert len(types_by_id) == len(records) and sum(
        record_type != "warcinfo" for record_type in types_by_id.values()
    ) == len(HTML_BY_ID)
    assert [
        types_by_id[headers["WARC-Refers-To"]]
        for headers in records
        if "WARC-Refers-To" in headers
    ] == ["response"] * 3


def test_coalesces_nearby_ranges_up_to_max_bytes():
    byte_ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 60), (111, 500)]
    coalesced = list(warc.coalesce_ranges(byte_ranges, max_gap=5, max_bytes=100))
    assert coalesced == [byte_ranges[:3], byte_ranges[3:5], byte_ranges[5:]]


def test_raises_on_corrupt_record_and_ignores_orphaned_files(spark, tmp_path):
    output_dir = str(tmp_path / "crawl")
    index_df = warc.write_archives(table(spark, PAGES[-2:], SCHEMA), output_dir)
    # Simulate a truncated orphaned file and a flipped byte in an indexed record.
    Path(output_dir, "archives", "000000-lost.warc.gz").write_bytes(b"\x1f\x8b")
    entry = index_df.where("page_id = 25").first()
    corrupted = bytearray(Path(output_dir, "archives", entry.archive).read_bytes())
    corrupted[entry.offset + entry.length // 2] ^= 0xFF
    Path(output_dir, "archives", entry.archive).write_bytes(corrupted)
    assert collect_by_id(
        warc.read_records(index_df.where("page_id = 24"), output_dir), "payload_bytes"
    ) == {24: 99}
    with pytest.raises(Exception, match="zlib"):
        warc.read_records(index_df, output_dir).collect()


def make_warc_record(record_type, record_id, block, *extra_headers):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    headers = [
        f"WARC-Type:{record_type}",
        f"warc-record-id: <urn:x:{record_id}>",
        f"WARC-Target-URI: http://example.org/{record_id}",
    ]
    headers += [
        f"Content-Length: {len(block)}",
        "Content-Type: application/http;msgtype=response",
        *extra_headers,
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_rebuilt_index_matches_original_index(spark, folder, tmp_path):
    rebuilt_df = warc.index_archives(
        spark, f"{folder}/archives/*.warc.gz", str(tmp_path / "again")
    )
    columns = (
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "offset",
        "length",
    )
    assert collect_by_id(rebuilt_df, *columns) == collect_by_id(
        warc.read_index(spark, folder), *columns
    )


def test_indexes_and_reads_third_party_archives_in_place(spark, tmp_path):
    long_page = random.Random(1).randbytes(100_000).hex()
    records = [
        make_warc_record("request", 0, b"GET / HTTP/1.1\r\n\r\n"),
        make_warc_record(
            "response",
            1,
            b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n<p>a\r\n\r\nb",
            "WARC-Payload-Digest: sha1:ABC",
        ),
        make_warc_record(
            "response", 2, b"HTTP/1.0 200 OK\nbroken header\n\n" + long_page.encode()
        ),
        make_warc_record("revisit", 3, b"", "WARC-Refers-To: <urn:x:1>"),
        make_warc_record("revisit", 4, b"", "WARC-Refers-To: <urn:x:elsewhere>"),
    ]
    for name in ("a crawl", "its copy"):
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    index_dir = str(tmp_path / "indexed")
    pages_df = warc.read_pages(
        warc.index_archives(spark, f"{tmp_path}/*.warc.gz", index_dir), index_dir
    )
    expected = {"1": "<p>a\r\n\r\nb", "2": long_page, "3": "<p>a\r\n\r\nb", "4": None}
    assert Counter(
        (row.url[-1], row.html) for row in pages_df.collect()
    ) == dict.fromkeys(expected.items(), 2)


@pytest.mark.parametrize(
    ("records", "end", "message"),
    [(1, -9, "ends inside"), (2, None, "record by record")],
)
def test_rejects_archives_that_do_not_support_range_reads(
    spark, tmp_path, records, end, message
):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", 1, b"HTTP/1.1 200 OK") * records)[
            :end
        ]
    )
    with pytest.raises(Exception, match=message):
        warc.index_archives(spark, f"{tmp_path}/*.warc.gz", str(tmp_path / "indexed"))


def test_returns_empty_index_when_no_archives_match(spark, tmp_path):
    assert (
        warc.index_archives(
            spark, f"{tmp_path}/*.warc.gz", str(tmp_path / "indexed")
        ).collect()
        == []
    )


def test_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "crawl")
    assert (
        warc.read_records(
            warc.write_archives(table(spark, [], SCHEMA), output_dir), output_dir
        ).collect()
        == []
    )
