"""Test WARC archives and their index with round trips and a sequential reference reader. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from landloom.llm.capture_index import lookup_captures, url_key, write_index
from landloom.llm.queries import archived_pages
from landloom.llm.warc import parse_record, read_records, write_archives
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
EDGE_CASE_URLS = [
    None,
    "",
    "no url",
    "http://a.example/\r\nWARC-Type: revisit",
    "http://é.example/Ａ",
    "http://é.example/😀",
]
PAGES = [
    *((n, f"https://h{n % 7}.example.org/{n}", f"<p>{n % 90}</p>") for n in range(100)),
    *((100 + n, "http://hot.example.org/", f"<p>visit {n}</p>") for n in range(60)),
    *(
        (200 + n, url, html)
        for n, (url, html) in enumerate(zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS))
    ),
    (-5, "http://long.example.org/", "WARC/1.1\r\n\r\n" * 200_000),
    (None, "http://anonymous.example.org/", "<p>1</p>"),
    (99, "https://h1.example.org/99", "<p>9</p>"),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        latest_id = max(
            (
                other_id
                for other_id, _, other_html in pages
                if other_id is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if page_id in (None, latest_id)
            else ("revisit", latest_id, None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    return records


@pytest.fixture
def crawl(spark, tmp_path, many_partitions):
    pages = with_conflicting_columns(make_df(spark, SCHEMA, PAGES))
    captures = write_archives(pages, f"{tmp_path}/archives", NOON, archive_bytes=5000)
    write_index(captures, f"{tmp_path}/index", block_lines=5, shard_blocks=4)
    return tmp_path


def test_all_pages_round_trip_through_index(spark, crawl):
    records = read_records(
        lookup_captures(make_df(spark, SCHEMA, PAGES), f"{crawl}/index"),
        f"{crawl}/archives",
    )
    actual = records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(actual, expected_records(PAGES))


def test_archives_can_be_read_sequentially(crawl):
    headers = []
    for archive in (crawl / "archives").iterdir():
        stream = io.BytesIO(gzip.decompress(archive.read_bytes()))
        while version := stream.readline():
            fields = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            assert (
                version == b"WARC/1.1\r\n"
                and fields["WARC-Date"] == "2024-05-01T12:00:00Z"
            )
            assert stream.read(int(fields["Content-Length"]) + 4).endswith(b"\r\n\r\n")
            headers.append(fields)
    warcinfo, responses, revisits = (
        [h for h in headers if h["WARC-Type"] == t]
        for t in ("warcinfo", "response", "revisit")
    )
    assert len(warcinfo) > 4 and len(responses) + len(revisits) == len(PAGES)
    assert {header["WARC-Refers-To"] for header in revisits} < {
        header["WARC-Record-ID"] for header in responses
    }


def test_lookup_reads_only_matching_index_blocks(spark, crawl):
    key, n_matching_blocks = "org,example,hot)/", 0
    for shard in json.loads((crawl / "index/shards.json").read_text()):
        with (crawl / "index" / shard["blocks"]).open("r+b") as stream:
            for block in json.loads((crawl / "index" / shard["directory"]).read_text()):
                n_matching_blocks += (
                    key_in_range := block["first"] <= key <= block["last"]
                )
                stream.seek(block["offset"])
                stream.write(b"" if key_in_range else bytes(block["length"]))
    urls = make_df(
        spark,
        "url string",
        [("HTTPS://www.Hot.example.org:443#top",), ("http://absent.example.zz/",)],
    )
    assert sorted(
        row.page_id for row in lookup_captures(urls, f"{crawl}/index").collect()
    ) == list(range(100, 160))
    assert 12 <= n_matching_blocks <= 16


def test_url_key_reverses_host(spark):
    expected = {
        "https://user@www.Example.com/a?b=1#c": "com,example)/a?b=1",
        "ftp://files.example.com.:2121": "com,example,files:2121)/",
        "example.com?to=a@b c": "com,example)/?to=a@b%20c",
        "http://[::1]:80/x": "[::1])/x",
        None: ")/",
    }
    assert (
        dict(
            make_df(spark, "url string", zip(expected))
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_modified_payload_fails_digest_check(spark, tmp_path):
    capture = write_archives(
        make_df(spark, SCHEMA, [(1, "http://example.org/", "before")]),
        str(tmp_path),
        NOON,
    ).first()
    record = gzip.decompress(
        (tmp_path / capture.archive).read_bytes()[capture.offset :]
    )
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record.replace(b"before", b"after!"))


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        archived_pages(spark, sample_dir),
        [record[:5] for record in expected_records(pages)],
    )


def test_empty_crawl_writes_empty_index(spark, tmp_path):
    pages = make_df(spark, SCHEMA, PAGES[:2])
    with pytest.raises(FileNotFoundError):
        lookup_captures(pages, str(tmp_path))
    write_index(write_archives(pages.limit(0), str(tmp_path), NOON), str(tmp_path))
    assert (
        read_records(lookup_captures(pages, str(tmp_path)), str(tmp_path)).collect()
        == []
    )
