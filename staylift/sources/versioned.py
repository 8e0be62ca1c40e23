"""Versioned Parquet tables with idempotent writes, stored as one directory per version.

Data is never overwritten or deleted. Versions are written atomically and writing an existing
version is a no-op, so at-least-once delivery from a restarted job gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from staylift import filesystem
from staylift.filesystem import PathLike
from staylift.frames import create_small_df
from staylift.functions.sql import partition_by


class AppendTable:
    """An append-only table partitioned by `version`, stored in `version=<n>` directories."""

    def __init__(self, spark: SparkSession, path: PathLike, schema: StructType) -> None:
        self._spark = spark
        self._path = filesystem.join(path)
        self._schema = schema

    def versions(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in filesystem.children(self._spark, self._path)
        )
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == "version"
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version`, skipping the write if that version already exists."""
        if not filesystem.exists(self._spark, folder := self._folder(version)):
            filesystem.write_atomically(
                self._spark, folder, df.select(*self._schema.names).write.parquet
            )

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, defaulting to all that currently exist."""
        folders = [
            self._folder(v) for v in (self.versions() if versions is None else versions)
        ]
        schema = StructType([*self._schema, StructField("version", LongType())])
        if not folders:
            return create_small_df(self._spark, [], schema.toDDL())
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )

    def _folder(self, version: int) -> str:
        return filesystem.join(self._path, f"version={version}")


class KeyedTable:
    """A merge-on-read table. Upserts write only changed rows; reads return the latest row per key.

    A full snapshot is written every `snapshot_every` versions to limit how much a read must merge.
    Reading the current state skips directories older than the latest snapshot, so they may be
    expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self._changes = AppendTable(spark, filesystem.join(path, "changes"), schema)
        self._snapshots = AppendTable(spark, filesystem.join(path, "snapshots"), schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def last_version(self) -> int | None:
        return max(self._changes.versions(), default=None)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` by key, unless `version` already exists."""
        self._changes.append(df, version)
        if version > 0 and version % self._snapshot_every == 0:
            self._snapshots.append(self.read(as_of=version), version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state at version `as_of`."""

        def list_versions(table: AppendTable) -> list[int]:
            return [
                version
                for version in table.versions()
                if as_of is None or version <= as_of
            ]

        snapshot = list_versions(self._snapshots)[-1:]
        change_versions = [
            v for v in list_versions(self._changes) if v > max(snapshot, default=-1)
        ]
        window_spec = f"{partition_by(self._keys)} ORDER BY version DESC"
        return (
            self._snapshots.read(snapshot)
            .unionByName(self._changes.read(change_versions))
            .selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
            .filter("_age = 1")
            .drop("version", "_age")
        )
