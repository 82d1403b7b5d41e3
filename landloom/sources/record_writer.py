"""Spark writers for sorted record files.

Each row becomes one Example in the file at its ``location``. ``features`` maps Example feature names
to array columns, and ``order`` gives the sort order within a file. Each compressed record is a separate
gzip member, so records can be read independently and files can be concatenated.

The writers return an index with one row per record: all other input columns, ``record_no``,
``frame_end`` (the record's uncompressed end offset in the new file), and ``stored_at`` and
``stored_bytes`` (its offset and length on disk).
"""

import gzip
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.batches import Record, schema_ddl, map_record_stream, map_records
from landloom.functions.arithmetic import alias_columns
from landloom.sources.examples import encode_patch
from landloom.sources.files import spread_by_bytes
from landloom.sources.framing import FRAME_OVERHEAD, frame
from landloom.sources.storage import materialize, open_file, replacing, scratch_folder

_GZIP_LEVEL = 1
_COPY_BUFFER_BYTES = 16 << 20


def write_examples(
    rows: DataFrame, features: Mapping[str, str], order: Sequence[str], compress: bool
) -> DataFrame:
    """Write moderately sized files, each sorted, encoded and written by a single task, one record at a time."""
    return _write_sorted_patches(
        rows.repartition("location").sortWithinPartitions("location", *order),
        features,
        compress,
    )


def write_examples_in_parts(
    rows: DataFrame, features: Mapping[str, str], order: Sequence[str], compress: bool
) -> DataFrame:
    """Write files of any size by writing range-partitioned part files in parallel and concatenating them."""
    sorted_df = rows.repartitionByRange("location", *order).sortWithinPartitions(
        "location", *order
    )
    sliced_df = sorted_df.withColumns(
        {"target": F.col("location"), "slice": F.spark_partition_id()}
    )
    sizes = {
        "record_no": F.count("*"),
        "frame_end": F.max("frame_end"),
        "stored_at": F.sum("stored_bytes"),
    }
    with scratch_folder(rows.sparkSession) as scratch_dir:
        part_location = F.concat_ws(
            "/",
            F.lit(scratch_dir),
            F.sha2("target", 256),
            F.col("slice").cast("string"),
        )
        records_df = _write_sorted_patches(
            sliced_df.withColumn("location", part_location), features, compress
        )
        parts_df = records_df.groupBy("target", "slice", "location").agg(
            *alias_columns(sizes)
        )
        _concat_part_files(parts_df)

    window = Window.partitionBy("target").orderBy("slice")
    offsets_df = parts_df.select(
        "location",
        *((F.sum(n).over(window) - F.col(n)).alias(f"{n}_before") for n in sizes),
    )
    positions = {
        name: (F.col(name) + F.col(f"{name}_before")).cast(
            records_df.schema[name].dataType
        )
        for name in sizes
    }
    index_df = records_df.join(offsets_df, "location").withColumns(
        positions | {"location": F.col("target")}
    )
    return index_df.select(records_df.drop("target", "slice").columns)


def write_sorted_records(
    rows: DataFrame,
    encode: Callable[[Record], bytes],
    encoded_columns: Iterable[str],
    compress: bool,
) -> DataFrame:
    """Write rows that are already grouped by file and sorted. The returned index omits ``encoded_columns``."""

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        # Consecutive blank patches are byte-identical, so cache the last result to pack each run once.
        @lru_cache(maxsize=1)
        def pack_frame(payload: bytes) -> bytes:
            return (
                gzip.compress(frame(payload), _GZIP_LEVEL, mtime=0)
                if compress
                else frame(payload)
            )

        for location, file_records in groupby(records, itemgetter("location")):
            frame_end = file_offset = 0
            with replacing(location) as stream:
                for record_no, record in enumerate(file_records):
                    payload = encode(record)
                    bytes_written = stream.write(pack_frame(payload))
                    frame_end += len(payload) + FRAME_OVERHEAD
                    position = {"record_no": record_no, "frame_end": frame_end}
                    yield record | position | {
                        "stored_at": file_offset,
                        "stored_bytes": bytes_written,
                    }
                    file_offset += bytes_written

    passthrough_ddl = schema_ddl(rows, without=[*encoded_columns, "record_no"])
    schema = f"{passthrough_ddl}, record_no int, frame_end bigint, stored_at bigint, stored_bytes bigint"
    return materialize(map_record_stream(rows, write_partition, schema))


def _write_sorted_patches(
    rows: DataFrame, features: Mapping[str, str], compress: bool
) -> DataFrame:
    return write_sorted_records(
        rows, lambda record: encode_patch(record, features), features.values(), compress
    )


def _concat_part_files(parts_df: DataFrame) -> None:
    def concat_parts(file: Record) -> Iterator[Record]:
        with replacing(file["target"]) as output_stream:
            for location in file["parts"]:
                with open_file(location) as part_stream:
                    shutil.copyfileobj(part_stream, output_stream, _COPY_BUFFER_BYTES)
        yield file

    sorted_parts = F.sort_array(F.collect_list(F.struct("slice", "location")))[
        "location"
    ]
    files_df = parts_df.groupBy("target").agg(
        sorted_parts.alias("parts"), F.sum("stored_at").alias("size_bytes")
    )
    map_records(
        spread_by_bytes(files_df, "size_bytes"), concat_parts, "target string"
    ).count()
