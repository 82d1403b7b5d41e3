"""A two-level index from URLs to web archive records.

Captures are range-partitioned and sorted by a key that starts with the reversed host, so each site's captures are
contiguous. Each range becomes a shard: a file of compressed blocks of ``KEY JSON`` lines, and a sparse index with the
first key, last key and byte range of each block. A lookup binary-searches the shards and then their blocks, and reads
only the matching blocks. A URL with many captures can span multiple blocks and shards.
"""

import itertools
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_record_stream, map_records
from landloom.llm.warc import (
    CAPTURE_SCHEMA,
    gunzip_member,
    gzip_member,
    write_content_addressed,
)
from landloom.sources.storage import (
    exists,
    open_file,
    qualify_path,
    read_json,
    write_json,
)
from landloom.workers import cache_per_worker

_SHARD_MANIFEST = "shards.json"
# Matches scheme, userinfo, host (group 1), port (group 2), and path and query (group 3).
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::([0-9]*))?([^#]*)"
_DEFAULT_PORTS = ("", "80", "443")


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key: ``https://www.Example.com/a?b#c`` becomes ``com,example)/a?b``.

    The key is lowercase and omits the scheme, userinfo, leading ``www``, default port and fragment. Any string
    produces a key, and null is treated as the empty string.
    """
    cleaned = F.regexp_replace(
        F.lower(F.coalesce(F.make_valid_utf8(url), F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path_and_query = (
        F.regexp_extract(cleaned, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    reversed_host = F.array_join(
        F.reverse(F.split(F.regexp_replace(host, r"^www\.|\.$", ""), r"\.")), ","
    )
    authority = F.concat_ws(
        ":", reversed_host, F.when(~port.isin(*_DEFAULT_PORTS), port)
    )
    return F.concat(authority, F.lit(")/"), F.regexp_replace(path_and_query, "^/", ""))


def write_index(
    captures: DataFrame,
    index_dir: str,
    block_lines: int = 1024,
    shard_blocks: int = 1024,
) -> None:
    """Index rows in :data:`CAPTURE_SCHEMA` by the :func:`url_key` of their URL, preserving duplicates.

    The shard manifest, with one entry per range partition or million captures, is written last and commits the index.
    """
    index_dir = qualify_path(captures.sparkSession, index_dir)

    def write_shards(lines: Iterator[Record]) -> Iterator[Record]:
        blocks = iter(lambda: list(itertools.islice(lines, block_lines)), [])
        for first_block in blocks:
            content, sparse_index = bytearray(), []
            for block in itertools.chain(
                [first_block], itertools.islice(blocks, shard_blocks - 1)
            ):
                member = gzip_member(
                    "".join(
                        f"{line['key']} {line['json']}\n" for line in block
                    ).encode(),
                    level=6,
                )
                byte_range = {"offset": len(content), "length": len(member)}
                sparse_index.append(
                    {"first": block[0]["key"], "last": block[-1]["key"]} | byte_range
                )
                content += member
            yield {
                "first": sparse_index[0]["first"],
                "last": sparse_index[-1]["last"],
                "blocks": write_content_addressed(index_dir, ".cdxj.gz", content),
                "directory": write_content_addressed(
                    index_dir, ".blocks.json", json.dumps(sparse_index).encode()
                ),
            }

    entry = F.to_json(F.struct("archive", "offset", "length", "page_id", "url"))
    lines = captures.select(
        url_key(F.col("url")).alias("key"), entry.alias("json")
    ).orderBy("key", "json")
    shards = map_record_stream(
        lines,
        write_shards,
        "first string, last string, blocks string, directory string",
    )
    write_json(
        f"{index_dir}/{_SHARD_MANIFEST}",
        [shard.asDict() for shard in sorted(shards.collect())],
    )


def lookup_captures(urls: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures, in :data:`CAPTURE_SCHEMA`, matching the key of any ``url``; lookup keys are deduplicated."""
    index_dir = qualify_path(urls.sparkSession, index_dir)
    if not exists(f"{index_dir}/{_SHARD_MANIFEST}"):
        raise FileNotFoundError(f"there is no capture index in {index_dir}")
    get_shards = cache_per_worker(
        urls.sparkSession, lambda: read_json(f"{index_dir}/{_SHARD_MANIFEST}")
    )

    def route(request: Record) -> Iterator[Record]:
        return (
            request | {"shard": shard_id}
            for shard_id in _find_covering_ranges(get_shards(), request["key"])
        )

    def search(requests: Iterator[Record]) -> Iterator[Record]:
        for shard_id, shard_requests in itertools.groupby(
            requests, itemgetter("shard")
        ):
            yield from _search_shard(
                index_dir,
                get_shards()[shard_id],
                map(itemgetter("key"), shard_requests),
            )

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    routed = (
        map_records(keys, route, "shard int, key string")
        .repartition("shard")
        .sortWithinPartitions("shard", "key")
    )
    matches = map_record_stream(routed, search, "json string")
    return matches.select(F.inline(F.array(F.from_json("json", CAPTURE_SCHEMA))))


def _find_covering_ranges(ranges: Sequence[Record], key: str) -> range:
    """Return the indices of the sorted ``[first, last]`` ranges that contain ``key``."""
    return range(
        bisect_left(ranges, key, key=itemgetter("last")),
        bisect_right(ranges, key, key=itemgetter("first")),
    )


def _search_shard(
    index_dir: str, shard: Record, sorted_keys: Iterator[str]
) -> Iterator[Record]:
    sparse_index = read_json(f"{index_dir}/{shard['directory']}")
    with open_file(f"{index_dir}/{shard['blocks']}") as stream:

        @lru_cache(maxsize=1)
        def read_block(idx: int) -> tuple[Sequence[str], ...]:
            text = gunzip_member(
                stream.read_at(sparse_index[idx]["length"], sparse_index[idx]["offset"])
            ).decode()
            return tuple(zip(*(line.split(" ", 1) for line in text.split("\n")[:-1])))

        for key in sorted_keys:
            for keys, entries in map(
                read_block, _find_covering_ranges(sparse_index, key)
            ):
                yield from (
                    {"json": entry}
                    for entry in entries[
                        bisect_left(keys, key) : bisect_right(keys, key)
                    ]
                )
