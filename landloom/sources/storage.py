"""Shared storage utilities: the cluster's working directory, single-file reads and atomic writes."""

import atexit
import hashlib
import json
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

PARTIAL_SUFFIX = ".partial"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a folder that lasts as long as it does.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="landloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    shared_dir = qualify_path(spark, shared_dir)
    if not checkpoint_dir or not urlsplit(checkpoint_dir).path.startswith(
        urlsplit(shared_dir).path
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    filesystem, path = resolve_filesystem(scratch_dir)
    filesystem.create_dir(path)
    try:
        yield scratch_dir
    finally:
        with suppress(OSError):
            filesystem.delete_dir(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified location that Spark and Python code on any executor resolve identically."""
    location = str(location).rstrip("/")
    if _URI_PATTERN.fullmatch(location):
        return location
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"give an absolute location on a cluster, not {location!r}")
    return default_fs.rstrip("/") + location


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified location to its filesystem and path, without percent-decoding."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else location
    base_uri = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + uri["path"]


def exists(location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_dir(directory: str) -> list[fs.FileInfo]:
    """List a directory's entries, or return an empty list if the path is missing or not a directory."""
    filesystem, path = resolve_filesystem(directory)
    try:
        return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    except NotADirectoryError:
        return []


def fingerprint_files(directory: str, suffix: str) -> str:
    """Return a hash that changes whenever a file in ``directory`` ending in ``suffix`` is added, replaced or removed."""
    files = sorted(
        (entry.base_name, entry.size, entry.mtime_ns) for entry in list_dir(directory)
    )
    return hashlib.sha256(
        repr([file for file in files if file[0].endswith(suffix)]).encode()
    ).hexdigest()


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading raw bytes."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read a small file fully into memory."""
    with open_file(location) as stream:
        return stream.read()


@contextmanager
def replacing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, moving it into place only once it is complete.

    Each attempt writes its own hidden temporary file, so retried and speculative tasks cannot interleave
    their writes, and a crash leaves either the previous file or the new one.
    """
    filesystem, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def truncate_if_exists(location: str) -> None:
    """Replace a previous run's output, if any, with an empty file, which all readers treat as zero records."""
    if exists(location):
        with replacing(location):
            pass


def read_json(location: str) -> Any:
    """Read a small JSON document, or return None if the file does not exist."""
    try:
        return json.loads(read_bytes(location))
    except FileNotFoundError:
        return None


def write_json(location: str, document: Any) -> None:
    """Write a small JSON document atomically."""
    with replacing(location) as stream:
        stream.write(json.dumps(document).encode())
