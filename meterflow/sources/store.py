"""Versioned Parquet output tables with atomic, idempotent writes.

Each write goes to a new version folder and is committed only once its marker file exists. As a result,
partial writes are never read, nothing is overwritten in place, and a retry with an already committed
label is skipped. Concurrent writers are not supported.

This module never deletes data. The Parquet files in the folders listed by ``superseded`` can be removed,
but the commit markers must be kept because they record which writes have been applied.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from meterflow.errors import MissingInputError
from meterflow.sources.folders import Location
from meterflow.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Compact after this many deltas to bound the file count and the merge-on-read cost.
COMPACT_AFTER = 32

COMMIT_MARKER = "_commit.json"
_PART = "part"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_FOLDER_NAME = re.compile(r"version=(\d{10})\.(full|added)\.([^/]*)")


class _Version(NamedTuple):
    number: int
    full: bool
    label: str

    @property
    def folder(self) -> str:
        return f"version={self.number:010d}.{'full' if self.full else 'added'}.{quote(self.label, safe='')}"


class StoredTable:
    """A merge-on-read table consisting of the latest full snapshot and the deltas written since.

    With ``keys``, a delta row replaces the earlier row with the same key. ``partition`` is a low-cardinality
    integer expression over the keys that partitions the stored rows, so incremental reads and compaction
    touch only the affected partitions.

    An instance lists the versions at construction and then tracks its own writes, so micro-batches do not slow
    down as versions accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.keys = list(keys)
        self._partition = partition
        self._versions = self._list(holding=COMMIT_MARKER)
        self._last_number = max((version.number for version in self._list()), default=0)
        self._markers: dict[_Version, dict[str, Any]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions)

    def labels(self, missing_from: StoredTable | None = None) -> list[str]:
        """Return the labels of committed appends and upserts, oldest first, excluding any in ``missing_from``."""
        excluded = set(missing_from.labels()) if missing_from else set()
        return [
            version.label
            for version in self._versions
            if not version.full and version.label not in excluded
        ]

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored result."""
        self._write(rows, True, "snapshot", partition_by, properties)
        return self.read()

    def initialize(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Write ``rows`` only if the table does not exist yet, and return the table."""
        return (
            self.read()
            if self.exists()
            else self.replace(rows, partition_by, properties)
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` using the table's partitioning, unless ``label`` is already committed."""
        if label not in self.labels():
            self._write(
                rows,
                False,
                label,
                self._layout()["partition_by"] if self.exists() else (),
            )
        if len(self._current()) > COMPACT_AFTER:
            self._compact()

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``label`` is already committed."""
        if not self.keys:
            raise ValueError(f"The table at {self.location} needs keys for an upsert.")
        self.append(rows, label)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._merge(*self._current_folders())

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions that ``rows`` map to."""
        partition_values = [
            value for (value,) in rows.select(self._partition).distinct().collect()
        ]
        partition_filter = col(_PART).isin(partition_values) | (
            col(_PART).isNull() & lit(None in partition_values)
        )
        return self._merge(*self._current_folders(), partition_filter)

    def read_label(self, label: str) -> DataFrame:
        """Read the rows written by the append or upsert with this label."""
        return self._merge(
            self._folders(
                [v for v in self._versions if not v.full and v.label == label]
            ),
            [],
        )

    def properties(self) -> dict[str, Any]:
        """Return the table properties set by the latest ``replace``."""
        return self._layout()["properties"]

    def superseded(self) -> list[str]:
        """Return the paths of committed folders that the current table state no longer references."""
        base, deltas = self._current_folders()
        return [
            str(self.location / folder)
            for folder in sorted({*self._folders(self._versions)} - {*base, *deltas})
        ]

    def _list(self, holding: str | None = None) -> list[_Version]:
        matches = filter(
            None,
            map(_FOLDER_NAME.fullmatch, self.location.folders("version=*", holding)),
        )
        return [
            _Version(int(match[1]), match[2] == "full", unquote(match[3]))
            for match in matches
        ]

    def _current(self) -> list[_Version]:
        if not self._versions:
            raise MissingInputError(
                f"No table has been completely written at {self.location}."
            )
        snapshot_index = max(
            (index for index, version in enumerate(self._versions) if version.full),
            default=0,
        )
        return self._versions[snapshot_index:]

    def _marker(self, version: _Version) -> dict[str, Any]:
        if version not in self._markers:
            self._markers[version] = json.loads(
                (self.location / version.folder / COMMIT_MARKER).read_text()
            )
        return self._markers[version]

    def _layout(self) -> dict[str, Any]:
        return self._marker(self._current()[0])

    def _folders(self, versions: Sequence[_Version]) -> list[str]:
        return [
            folder
            for version in versions
            for folder in self._marker(version)["folders"]
        ]

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot and those of the deltas written since."""
        versions = self._current()
        return self._folders(versions[:1]), self._folders(versions[1:])

    def _merge(
        self,
        base: Sequence[str],
        deltas: Sequence[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self._layout()["schema"])

        def scan(folders: Sequence[str]) -> DataFrame:
            if not folders:
                return create_empty_df(self.spark, schema.toNullable())
            reader = self.spark.read.option("basePath", str(self.location))
            paths = [str(self.location / folder) for folder in folders]
            if partition_filter is None:
                return reader.schema(schema).parquet(*paths)
            return (
                reader.schema(StructType([*schema]).add(_PART, "long"))
                .parquet(*paths)
                .filter(partition_filter)
            )

        if not self.keys or not deltas:
            return scan([*base, *deltas]).select(schema.names)
        # Version numbers are zero-padded, so file paths sort in commit order.
        latest_first = Window.partitionBy(*self.keys).orderBy(desc("_file"))
        changes_df = scan(deltas).select(
            *schema.names, col("_metadata.file_path").alias("_file")
        )
        latest_df = changes_df.withColumn(
            "_rank", row_number().over(latest_first)
        ).filter(col("_rank") == 1)
        # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of them.
        unchanged_df = scan(base).join(changes_df.hint("merge"), self.keys, "left_anti")
        return latest_df.select(schema.names).union(unchanged_df.select(schema.names))

    def _compact(self) -> None:
        """Compact the deltas into a new snapshot that references unchanged folders without rewriting them."""
        base, deltas = self._current_folders()
        affected_partitions = set(map(_partition_of, deltas)) if self.keys else set()
        changed_folders = [
            folder for folder in base if _partition_of(folder) in affected_partitions
        ]
        unchanged_folders = [
            folder
            for folder in base
            if _partition_of(folder) not in affected_partitions
        ]
        merged_df = self._merge(changed_folders, deltas)
        self._write(
            merged_df,
            True,
            "snapshot",
            self._layout()["partition_by"],
            self.properties(),
            unchanged_folders,
        )

    def _write(
        self,
        rows: DataFrame,
        is_snapshot: bool,
        label: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        reused_folders: Sequence[str] = (),
    ) -> None:
        self._last_number += 1
        version = _Version(self._last_number, is_snapshot, label)
        schema = rows.schema
        folder = self.location / version.folder
        if self._partition is not None:
            rows = rows.withColumn(_PART, self._partition).hint("rebalance", _PART)
            partition_by = [_PART]
        rows.write.parquet(str(folder), partitionBy=list(partition_by) or None)
        written_folders = [version.folder]
        if partition_by:
            written_folders = [
                f"{version.folder}/{name}" for name in folder.folders("*=*")
            ]
        marker = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": [*reused_folders, *written_folders],
            "properties": dict(properties or {}),
        }
        (folder / COMMIT_MARKER).write_text(json.dumps(marker))
        self._versions.append(version)


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily let each task write up to ``most`` partitions concurrently instead of sorting its rows first."""
    previous_limit = spark.conf.get(_OPEN_FILES, None)
    # Add one because Spark falls back to sorting as soon as it reaches the concurrent writer limit.
    spark.conf.set(_OPEN_FILES, most + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, previous_limit)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


class Outputs:
    """A job's output folder. Defaults to a new folder in shared storage if ``out_dir`` is omitted."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, out_dir)
            if out_dir
            else get_shared_folder(spark) / f"outputs-{uuid.uuid4().hex}"
        )
        log.info("Writing to %s", self.root)

    def path(self, name: str) -> str:
        return str(self.root / name)

    def table(
        self, name: str, keys: Sequence[str] = (), partition: Column | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), keys, partition)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the named table with ``rows`` and return the stored result."""
        return self.table(name).replace(rows, partition_by)
