"""Versioned output tables that an interrupted job cannot corrupt.

Overwriting a Parquet folder deletes the old files before the new ones exist, and fails outright
if the job also reads them. Instead, every write goes to a new subfolder,
``version=<number>.<mode>.<label>.<random>``, and is committed once Spark writes its ``_SUCCESS``
marker. Versions are immutable and never deleted. Each label is committed at most once, which makes
restarts idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from tilth.functions.values import column
from tilth.session import cached
from tilth.sources.files import matching_paths

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_VERSION_PATTERN = re.compile(
    rf"version=(\d+)\.(whole|added|days)\.({_LABEL_PATTERN.pattern})\.[0-9a-f]+"
)
_UNTYPED_METADATA = {"untyped": True}


class Version(NamedTuple):
    """A committed write to a table."""

    number: int
    mode: str
    label: str
    path: str


class Table:
    """A versioned Parquet table, partitioned by its ``date`` column if ``by_day`` is set.

    ``schema`` allows reading an empty table. It defaults to the schema of the last write through this
    instance, or else is inferred from the files. Partitions are sorted by the ``sorted_by`` columns, so
    filters on them skip most row groups. Rows are shuffled by date to avoid small files, unless
    ``clustered`` indicates that each task already holds a contiguous time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        by_day: bool = False,
        sorted_by: Sequence[str] = (),
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.by_day = by_day
        self._sorted_by = sorted_by
        self._clustered = clustered
        self._written_schema: StructType | None = None
        self._versions: list[Version] = []
        self._days_of: dict[Version, dict[str, str]] = {}

    def versions(self) -> list[Version]:
        """Return committed versions, oldest first. They are immutable, so later calls only check for newer ones."""
        while True:
            next_prefix = (
                f"{self._versions[-1].number + 1:08d}." if self._versions else ""
            )
            markers = matching_paths(
                self.spark, f"{self.path}/version={next_prefix}*/_SUCCESS"
            )
            candidates = [
                (
                    _VERSION_PATTERN.fullmatch(marker.split("/")[-2]),
                    marker.rpartition("/")[0],
                )
                for marker in markers
            ]
            if not (
                new_versions := sorted(
                    Version(int(match[1]), match[2], match[3], path)
                    for match, path in candidates
                    if match
                )
            ):
                return list(self._versions)
            self._versions += new_versions

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def read(
        self,
        days: Collection[dt.date] | None = None,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or only the given ``versions``. ``days`` prunes a date-partitioned table."""
        if days is not None and not self.by_day:
            raise ValueError(f"{self.path} is not kept by day")
        schema = self.schema or self._written_schema
        paths = self._paths(self.versions() if versions is None else versions, days)
        if not paths and schema is None:
            raise FileNotFoundError(f"No rows have been published to {self.path}")
        reader = self._reader().schema(schema) if schema else self._reader()
        if self.by_day and paths:
            return reader.option("basePath", self.path).load(paths).drop("version")
        rows = reader.load(paths)
        return rows.withColumns(
            {
                field.name: F.lit(None)
                for field in rows.schema
                if field.metadata == _UNTYPED_METADATA
            }
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the current snapshot, or return ``default_df`` if no version has been committed."""
        return self.read() if self.versions() else default_df

    def publish(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self._write(rows, "whole", label)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "added", label)

    def update_days(
        self,
        updates_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Overwrite the affected date partitions with ``merge(existing rows, updates_df)``; others are not read."""
        if not self.has(label):
            with cached(updates_df):
                self._write(
                    merge(self.read(collect_distinct_dates(updates_df)), updates_df),
                    "days",
                    label,
                )

    def _write(self, rows: DataFrame, mode: str, label: str | None) -> None:
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits, '-' and '_'"
            )
        rows = _cast_null_type_columns(rows)
        self._written_schema = rows.schema
        versions = self.versions()
        if any(version.label == label for version in versions):
            return
        next_number = versions[-1].number + 1 if versions else 1
        self._writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).save(
            f"{self.path}/version={next_number:08d}.{mode}.{label or '_'}.{uuid.uuid4().hex[:12]}"
        )

    def _paths(
        self, versions: Sequence[Version], days: Collection[dt.date] | None
    ) -> list[str]:
        requested_partitions = None if days is None else {f"date={day}" for day in days}
        paths: list[str] = []
        overwritten_partitions: set[str] = set()
        for version in reversed(versions):
            if self.by_day:
                partition_paths = self._day_folders(version)
                paths += [
                    p
                    for day, p in partition_paths.items()
                    if day not in overwritten_partitions
                    and (requested_partitions is None or day in requested_partitions)
                ]
                if version.mode == "days":
                    overwritten_partitions.update(partition_paths)
            else:
                paths.append(version.path)
            if version.mode == "whole" or (
                requested_partitions is not None
                and requested_partitions <= overwritten_partitions
            ):
                break
        return paths

    def _day_folders(self, version: Version) -> dict[str, str]:
        if version not in self._days_of:
            folders = matching_paths(self.spark, f"{version.path}/date=*")
            self._days_of[version] = {
                folder.rpartition("/")[2]: folder for folder in folders
            }
        return self._days_of[version]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.by_day:
            return rows.write.format("parquet")
        # Rebalancing writes a small date partition as one file and splits a large one across many tasks.
        clustered_df = rows if self._clustered else rows.hint("rebalance", "date")
        return (
            clustered_df.sortWithinPartitions("date", *self._sorted_by)
            .write.partitionBy("date")
            .format("parquet")
        )


class CsvTable(Table):
    """A versioned table of RFC 4180 CSV files with headers, in which strings round-trip exactly.

    Null is written as an empty field, and an empty string as a pair of quotes.
    """

    _OPTIONS = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema)

    def _reader(self) -> DataFrameReader:
        # Spark reads any field equal to nullValue as null, so use a sentinel that never occurs in the data.
        return self.spark.read.format("csv").options(
            **self._OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Unlike a format pattern, casting to string includes fractional seconds only when they are non-zero.
        timestamp_columns = [
            name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
        ]
        formatted_df = rows.withColumns(
            {name: column(name).cast("string") for name in timestamp_columns}
        )
        return formatted_df.write.format("csv").options(**self._OPTIONS)


def publish(rows: DataFrame, path: str, label: str | None = None) -> DataFrame:
    """Write ``rows`` as the current version of the Parquet table at ``path``, and read it back."""
    return Table(rows.sparkSession, path).publish(rows, label)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a versioned table, or a plain Parquet file or folder."""
    if not Table(spark, path).versions():
        return spark.read.parquet(path)
    return Table(
        spark, path, by_day=bool(matching_paths(spark, f"{path}/version=*/date=*"))
    ).read()


def collect_distinct_dates(rows: DataFrame) -> list[dt.date]:
    """Collect the distinct ``date`` values to the driver, which is safe because dates have low cardinality."""
    return [row.date for row in rows.select("date").distinct().collect()]


def _cast_null_type_columns(rows: DataFrame) -> DataFrame:
    """Cast NullType columns, such as a sheet's unpopulated ones, to strings tagged with metadata.

    The file formats cannot store NullType.
    """
    null_type_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, NullType)
    }
    if not null_type_columns:
        return rows
    null_string = F.lit(None).cast("string")
    return rows.select(
        *[
            (
                null_string.alias(n, metadata=_UNTYPED_METADATA)
                if n in null_type_columns
                else column(n)
            )
            for n in rows.columns
        ]
    )
