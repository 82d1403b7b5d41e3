"""Versioned Parquet tables with crash-safe read-modify-write updates."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from landloom.functions.geometry import CELL_SCHEMA, grid_block
from landloom.sources.storage import (
    list_dir,
    materialize,
    qualify_path,
    read_json,
    write_json,
)
from landloom.sources.tables import rebalance_by, read_parquet

_SMALL_PARTITION_COUNT = 16


class VersionedTable:
    """A partitioned Parquet table with atomic commits.

    A commit writes its partitions to a new ``version=...`` directory and then replaces the ``_current.json``
    manifest, which records the current version of every partition. Other partitions are neither read nor
    written, and a DataFrame read earlier keeps its snapshot. Only one job may write at a time.

    ``partition`` is a low-cardinality expression, such as a date or a grid block, whose string value
    contains only letters, digits, ``-`` and ``_``. Rows with equal keys must share a partition.
    Set ``cluster`` if every write touches many partitions, to avoid writing one file per task per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column,
        cluster: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema)
        self._partition = partition.cast("string").alias("part")
        self._cluster = cluster

    def versions(self) -> dict[str, str | None]:
        """Return the current version of each partition, with None for partitions known to be empty."""
        return read_json(f"{self.folder}/_current.json") or {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot of the whole table or of the given partitions."""
        versions = self.versions()
        requested = versions if partitions is None else partitions
        locations = [
            self._location(versions[part], part)
            for part in requested
            if versions.get(part)
        ]
        return read_parquet(self.spark, self.schema, *locations)

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> list[str]:
        """Overwrite the partitions present in ``df`` or listed in ``partitions``, and return their names."""
        version = uuid.uuid4().hex
        changed = dict.fromkeys(partitions)
        version_dir = f"{self.folder}/version={version}"
        output_df = df.select(*self.schema.names, self._partition)
        if self._cluster or len(changed) > _SMALL_PARTITION_COUNT:
            output_df = rebalance_by(output_df, "part")
        output_df.write.partitionBy("part").parquet(version_dir)
        changed |= dict.fromkeys(_list_partition_values(version_dir), version)
        write_json(f"{self.folder}/_current.json", self.versions() | changed)
        return list(changed)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None
    ) -> list[str]:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the changed partitions.

        ``replaced`` may hold a superset of those keys; rows matching the extra keys are deleted.
        """

        def apply_upsert(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return old_df.join(
                (replaced or new_df).select(*keys).distinct(), list(keys), "anti"
            ).unionByName(new_df)

        return self.merge(df, apply_upsert, replaced)

    def superseded(self) -> list[str]:
        """List superseded partition directories. A retention job may delete them while the table is not in use."""
        versions = self.versions()
        return [
            self._location(version, part)
            for version in _list_partition_values(self.folder)
            for part in _list_partition_values(f"{self.folder}/version={version}")
            if versions.get(part) != version
        ]

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        scope_df: DataFrame | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in ``scope_df`` (default: ``df``) with ``combine(existing, df)``.

        If the table is new, ``df`` is written as is.
        """
        if not self.versions():
            return self.replace(df)
        df = materialize(df.select(self.schema.names))
        affected_parts = [
            row.part
            for row in (scope_df or df).select(self._partition).distinct().collect()
        ]
        return (
            self.replace(combine(self.read(affected_parts), df), affected_parts)
            if affected_parts
            else []
        )

    def _location(self, version: str, part: str) -> str:
        return f"{self.folder}/version={version}/part={part}"


def open_grid_table(
    spark: SparkSession, folder: str, value_schema: str
) -> VersionedTable:
    """Open a table of cells and value columns, partitioned so that updates rewrite only the affected grid blocks."""
    return VersionedTable(
        spark, folder, f"{CELL_SCHEMA}, {value_schema}", grid_block(), cluster=True
    )


def _list_partition_values(folder: str) -> list[str]:
    return [
        entry.base_name.partition("=")[2]
        for entry in list_dir(folder)
        if "=" in entry.base_name
    ]
