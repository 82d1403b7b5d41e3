"""Write web pages to WARC 1.1 archives, with revisit records for duplicate payloads, and read records back.

Each record is a separate gzip member, so it can be read given only its offset and length.
"""

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_record_stream
from landloom.llm.tables import scratch_tables, stored
from landloom.sources.storage import open_file, qualify_path, replacing

CAPTURE_SCHEMA = "page_id long, url string, archive string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31


def gzip_member(content: bytes, level: int = 1) -> bytes:
    """Compress bytes into a gzip member that can be appended to a file and decompressed independently."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def gunzip_member(member: bytes) -> bytes:
    """Decompress a member produced by :func:`gzip_member`."""
    return zlib.decompress(member, _GZIP_WBITS)


def write_content_addressed(
    directory: str, suffix: str, content: bytes | bytearray
) -> str:
    """Write a file named by its content hash, so a retried task cannot alter another task's output."""
    filename = hashlib.sha256(content).hexdigest()[:32] + suffix
    with replacing(f"{directory}/{filename}") as stream:
        stream.write(content)
    return filename


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to archives of about ``archive_bytes`` in ``directory``.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads, the one with the largest ID is written
    as a response and the rest as revisits of it, with no payload. Returns record locations in :data:`CAPTURE_SCHEMA`.

    Null HTML becomes an empty payload, and a null URL is written as ``about:blank``. Duplicate rows each get a record.
    A page with a null ID is written as a response and is never revisited. Empty input writes no files.
    """
    directory, warc_date = (
        qualify_path(pages.sparkSession, directory),
        f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        for first_page in records:
            archive, captures = (
                bytearray(gzip_member(_build_warcinfo_record(warc_date, first_page))),
                [],
            )
            for page in itertools.chain([first_page], records):
                member = gzip_member(_build_page_record(page, warc_date))
                byte_range = {"offset": len(archive), "length": len(member)}
                captures.append(
                    {"page_id": page["page_id"], "url": page["url"]} | byte_range
                )
                archive += member
                if len(archive) >= archive_bytes:
                    break
            filename = write_content_addressed(directory, ".warc.gz", archive)
            yield from (capture | {"archive": filename} for capture in captures)

    with scratch_tables(pages.sparkSession) as store:
        # Deduplicate on payload hashes alone, and join only the revisits back to the pages.
        payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
        hashes = store(payloads.drop("payload").filter(F.isnotnull("page_id")))
        latest_page = F.max(F.struct("page_id", "url")).alias("original")
        originals = store(
            hashes.groupBy("content")
            .agg(latest_page, F.count("*").alias("n"))
            .filter("n > 1")
        )
        revisits = hashes.join(originals, "content").filter(
            F.col("page_id") < F.col("original.page_id")
        )
        revisits = store(revisits.select("page_id", "content", "original").distinct())
        annotated_pages = payloads.join(revisits, ["page_id", "content"], "left").drop(
            "content"
        )
        return stored(
            map_record_stream(annotated_pages, write_partition, CAPTURE_SCHEMA)
        )


def read_records(captures: DataFrame, directory: str) -> DataFrame:
    """Fetch the record at each ``(archive, offset, length)`` with a range read, returning :data:`RECORD_SCHEMA` rows.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload. A revisit has a null
    ``payload`` and the ID of its original response in ``refers_to``. A checksum or digest mismatch fails the job.
    """
    directory = qualify_path(captures.sparkSession, directory)

    def read_partition(locations: Iterator[Record]) -> Iterator[Record]:
        for archive, ranges in itertools.groupby(locations, itemgetter("archive")):
            with open_file(f"{directory}/{archive}") as stream:
                yield from (
                    parse_record(
                        gunzip_member(stream.read_at(r["length"], r["offset"]))
                    )
                    for r in ranges
                )

    # Rows are tiny but expensive to process, so Spark must not coalesce these partitions by size.
    n_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = captures.select("archive", "offset", "length").repartition(
        n_partitions, "archive", F.shiftright("offset", 20)
    )
    return map_record_stream(
        locations.sortWithinPartitions("archive", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def parse_record(record: bytes) -> Record:
    """Parse an uncompressed response or revisit record."""
    warc_header, _, body = record.partition(_DOUBLE_CRLF)
    headers = _parse_headers(warc_header)
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _DOUBLE_CRLF
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else _parse_page_id(headers["WARC-Refers-To"]),
        "payload_bytes": int(_parse_headers(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int | None, warc_date: str, digest: str) -> str:
    return f"<urn:capture:{warc_date}:{digest}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.removesuffix(">").rpartition(":")[2]
    return int(raw_id) if raw_id else None


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL, which also prevents header injection through line breaks."""
    return quote(url or _PLACEHOLDER_URL, _URL_SAFE_CHARS)


def _build_page_record(page: Record, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], warc_date, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["page_id"], warc_date, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        headers, http_header if original else http_header + payload
    )


def _build_warcinfo_record(warc_date: str, first_page: Record) -> bytes:
    record_id = _format_record_id(first_page["page_id"], warc_date, "warcinfo")
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
    }
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, b"software: landloom\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    return b"".join(
        [
            _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)}),
            block,
            _DOUBLE_CRLF,
        ]
    )


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _DOUBLE_CRLF
    )


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:])
