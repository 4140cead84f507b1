"""Versioned job outputs with atomic, crash-safe commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and can't overwrite a
table that it is reading from. Every write therefore goes to a new folder, and a small manifest, created
last, lists the folders that make up the new version::

    <output>/_notes/00000002.json
    <output>/00000002-5f3a9c1e/part-00000-....parquet

Nothing is overwritten or deleted. If two concurrent writers conflict, the second commit fails.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.functions.text import quoted
from tillmark.sources import filesystem
from tillmark.sources.csv_files import read_exported_csv, write_csv, write_maps_as_csv
from tillmark.sources.inputs import STRICT_READ_OPTIONS

Audit = Callable[[DataFrame], dict[str, Any] | None]
Merge = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "partition_no"
_CODEC = "zstd"


def partition_by_month(date_column: str) -> str:
    """Return a monthly partition expression for a date column. Suits updates that cluster in time."""
    return f"year({date_column}) * 100 + month({date_column})"


def partition_by_hash(columns: Sequence[str], num_buckets: int) -> str:
    """Return a hash partition expression for the given columns. Suits updates that affect few keys."""
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


def parse_partition_number(folder: str) -> int:
    """Extract the partition number from a partition folder's path."""
    return int(folder.rpartition(f"/{_PARTITION_COLUMN}=")[2])


@dataclass(frozen=True)
class Version:
    """A committed snapshot of an output. Version 0 means that the output has never been written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class Output:
    """A versioned output stored as a folder, such as a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, str(path))

    def current(self) -> Version:
        """Return the latest committed version, using binary search over the consecutively numbered manifests."""

        def is_uncommitted(version_number: int) -> bool:
            return not filesystem.exists(self.spark, self._note(version_number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        return (
            Version(**json.loads(filesystem.read_text(self.spark, self._note(latest))))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the properties committed with the current version."""
        return self.current().properties

    def folders(self) -> list[str]:
        """Return the full paths of the current version's data folders."""
        return [f"{self.path}/{folder}" for folder in self.current().folders]

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and aborted writes, for a retention job to delete."""
        current = self.current()
        in_use = {
            *current.folders,
            *(folder.partition("/")[0] for folder in current.folders),
        }
        # A folder with a higher version number may belong to a write that is still in progress.
        version_folders = filesystem.glob_names(
            self.spark, f"{self.path}/{'[0-9]' * 8}-*"
        )
        folders = [name for name in version_folders if int(name[:8]) <= current.number]
        for name in in_use.intersection(folders):
            folders += self._partition_folders(name)
        return [f"{self.path}/{folder}" for folder in sorted(set(folders) - in_use)]

    def save(self, write_fn: Callable[[str], None], **properties: Any) -> None:
        """Call ``write_fn`` with a new folder path, then commit that folder as the current version."""
        previous = self.current()
        folder = self._new_folder(previous)
        write_fn(f"{self.path}/{folder}")
        self._publish(previous, [folder], properties)

    def _note(self, version_number: int) -> str:
        return f"{self.path}/_notes/{version_number:08d}.json"

    def _new_folder(self, previous: Version) -> str:
        return f"{previous.number + 1:08d}-{uuid4().hex[:8]}"

    def _partition_folders(self, folder: str) -> list[str]:
        names = filesystem.glob_names(
            self.spark, f"{self.path}/{folder}/{_PARTITION_COLUMN}=*"
        )
        return [f"{folder}/{name}" for name in names]

    def _publish(
        self, previous: Version, folders: list[str], properties: dict[str, Any]
    ) -> None:
        version = Version(previous.number + 1, folders, properties)
        filesystem.create_text_file(
            self.spark,
            self._note(version.number),
            json.dumps(asdict(version), indent=1),
        )


class Table(Output):
    """A versioned Parquet table. Every write accepts keyword properties, committed atomically with the data.

    ``partition`` is a SQL expression that maps each row to an integer, such as its month or a hash
    bucket. An upsert then rewrites only the affected partitions. Disabling ``rebalance`` avoids a shuffle on write,
    but each task writes a file to every partition that it has rows for, which suits a few large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        *,
        rebalance: bool = True,
    ):
        super().__init__(spark, path)
        self.partition = partition
        self.rebalance = rebalance

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes don't affect the result."""
        current = self.current()
        if not current.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = (
            current.folders
            if partitions is None
            else self._folders_of(current, partitions)
        )
        return self._load(folders, StructType.fromJson(current.properties["schema"]))

    def replace(
        self, df: DataFrame, *, audit: Audit | None = None, **properties: Any
    ) -> DataFrame:
        """Create or replace the table and return its rows. ``df`` may be derived from the table itself.

        ``audit`` validates the written rows before the commit; if it raises, the table is left unchanged.
        It may return a dict of additional properties.
        """
        previous = self.current()
        folders = self._write(df, previous)
        written_df = self._load(folders, df.schema)
        if audit and isinstance(audit_properties := audit(written_df), dict):
            properties |= audit_properties
        self._publish(previous, folders, properties | self._layout(df))
        return written_df

    def append(
        self,
        df: DataFrame,
        *,
        absorbing: Sequence[str] = (),
        merge: Merge = DataFrame.union,
        **properties: Any,
    ) -> None:
        """Append rows atomically, creating the table if needed. Columns are matched by name.

        ``absorbing`` lists current folders to compact into this write. They are replaced by ``merge(their rows, df)``.
        """
        previous = self.current()
        df = self._conform(df, previous)
        output_df = merge(self._load(absorbing, df.schema), df) if absorbing else df
        folders = sorted(set(previous.folders) - set(absorbing)) + self._write(
            output_df, previous
        )
        self._publish(
            previous, folders, previous.properties | properties | self._layout(df)
        )

    def upsert(self, updates_df: DataFrame, merge: Merge, **properties: Any) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge(their existing rows, updates_df)``.

        ``updates_df`` must have the table's columns. The table is created if needed.
        """
        previous = self.current()
        updates_df = self._conform(updates_df, previous).persist()
        try:
            affected_folders = (
                self._folders_of(previous, self.partitions_of(updates_df))
                if previous.folders
                else []
            )
            merged_df = merge(
                self._load(affected_folders, updates_df.schema), updates_df
            )
            new_folders = self._write(
                merged_df.to(updates_df.schema.toNullable()), previous
            )
        finally:
            updates_df.unpersist()
        unchanged_folders = sorted(set(previous.folders) - set(affected_folders))
        self._publish(
            previous,
            unchanged_folders + new_folders,
            previous.properties | properties | self._layout(updates_df),
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition numbers of the rows in ``df``."""
        return [
            row[0] for row in df.select(self._partition_number()).distinct().collect()
        ]

    def _partition_number(self) -> Column:
        return expr(f"coalesce(BIGINT({self.partition or 0}), -1)")

    def _folders_of(self, version: Version, partitions: Iterable[int]) -> list[str]:
        suffixes = tuple(f"/{_PARTITION_COLUMN}={number}" for number in partitions)
        return [
            folder
            for folder in version.folders
            if not self.partition or folder.endswith(suffixes)
        ]

    def _layout(self, df: DataFrame) -> dict[str, Any]:
        return {
            "schema": df.schema.toNullable().jsonValue(),
            "partition": self.partition,
        }

    def _conform(self, df: DataFrame, version: Version) -> DataFrame:
        if not version.number:
            return df
        if version.properties["partition"] != self.partition:
            raise ValueError(
                f"{self.path} is partitioned by {version.properties['partition']}"
            )
        schema = StructType.fromJson(version.properties["schema"])
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return df.select(*map(quoted, schema.names))

    def _write(self, df: DataFrame, previous: Version) -> list[str]:
        folder = self._new_folder(previous)
        target_path = f"{self.path}/{folder}"
        if not self.partition:
            self._write_files(df, target_path)
            return [folder]
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition_number())
        if self.rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            target_path, compression=_CODEC
        )
        return self._partition_folders(folder)

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(schema.toNullable())
        return self._read_files([f"{self.path}/{folder}" for folder in folders], schema)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, compression=_CODEC)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.options(**STRICT_READ_OPTIONS)
            .schema(schema)
            .parquet(*folders)
        )


class CsvExport(Table):
    """A table stored as CSV files with headers, for tools outside Spark. Values round-trip losslessly."""

    def __init__(self, spark: SparkSession, path: str, compression: str | None = None):
        super().__init__(spark, path)
        self.compression = compression

    def replace_from_maps(self, maps_df: DataFrame, columns: Sequence[str]) -> None:
        """Create or replace the export from a map column, expanded into any number of string ``columns``."""
        schema = StructType(
            [StructField(name, StringType()) for name in columns]
        ).jsonValue()
        self.save(
            lambda folder: write_maps_as_csv(maps_df, columns, folder),
            schema=schema,
            partition=None,
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder, self.compression)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return read_exported_csv(self.spark, folders, schema)
