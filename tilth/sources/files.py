"""Whole-file ingestion from folders, such as an inbox of downloads.

Listing is separate from reading. An :class:`Inbox` holds one metadata row per file, which can be matched against
a register, filtered and joined like any table. Each file is then read by the task that holds its row, so unneeded
files are never read and file contents are never shuffled. If only Spark can read the storage, the metadata is
broadcast to Spark's file scan instead, and the scan is pruned to the selected files.
"""

from __future__ import annotations

import dataclasses
import itertools
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tilth.operators.columns import union_all
from tilth.operators.joins import lookup
from tilth.session import resolve_hadoop_path

Decoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_FILES_PER_SUBFOLDER = 1_000
_BYTES_AT_ONCE = 16 << 20
# Reading small files from remote storage is latency-bound, so each task reads several concurrently.
_MAX_OPEN_FILES = 8
# Broadcast threshold for joining entries to Spark's file scan, measured as JSON (about half a million files).
MAX_BROADCAST_ENTRY_BYTES = 128 << 20
# Size of the bitmap used to prune that scan: bits per selected file, and maximum total bits.
_BITS_PER_FILE, _MOST_BITS = 64, 1 << 23
# Register rows are compared as JSON, which by default would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclasses.dataclass(frozen=True)
class Inbox:
    """A listing of files to read lazily. ``entries`` must retain the ``_location`` and ``_length`` columns."""

    entries: DataFrame
    # Spark's binaryFile scan of the folder.
    scan: DataFrame
    # Root URI of the file system, or None if PyArrow cannot open it.
    storage_uri: str | None

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Inbox:
        """Apply ``func`` to the entries without reading the files, mirroring ``DataFrame.transform``."""
        return dataclasses.replace(self, entries=func(self.entries, *args))

    def open(
        self, decoder: Decoder | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Return the entries with their ``content``, or apply ``decoder`` without loading the bytes into the JVM.

        A missing or empty file has null content, so it still reaches validation. A file that has grown since it was
        listed is read up to its listed length. The fallback for storage that only Spark can read returns the same rows.
        """
        if self.storage_uri is None:
            return open_files(self._read_by_spark(), decoder, schema)
        # Entries are tiny compared with the files they reference, so match the partition count of the file scan.
        entries = self.entries.repartition(max(1, self.scan.rdd.getNumPartitions()))
        fetch_contents = _make_content_fetcher(self.storage_uri)
        if decoder:
            return entries.mapInArrow(
                lambda batches: decoder(fetch_contents(batches)), schema
            )
        return entries.mapInArrow(
            fetch_contents,
            entries.drop("_location", "_length").schema.add("content", "binary"),
        )

    def _read_by_spark(self) -> DataFrame:
        """Read the files with Spark's scan. Contents are shuffled only if the entries are too large to broadcast."""
        json_size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        present_df = self.entries.filter(F.isnotnull("_location"))
        missing_df = self.entries.filter(F.isnull("_location"))
        n_files, n_bytes = present_df.agg(
            F.count("*"), F.coalesce(json_size, F.lit(0))
        ).first()
        location = _location(self.storage_uri)
        contents_df = self.scan.filter(
            _build_location_prefilter(location, present_df, n_files)
        ).select(location, "content")
        joined_df = contents_df.join(
            (
                F.broadcast(present_df)
                if n_bytes <= MAX_BROADCAST_ENTRY_BYTES
                else present_df
            ),
            "_location",
        )
        joined_df = joined_df.withColumn(
            "content", F.substring("content", 1, "_length")
        )
        return missing_df.unionByName(joined_df, allowMissingColumns=True).drop(
            "_location", "_length"
        )


# Either a DataFrame with each file's ``content``, or an Inbox of unread files.
Files = DataFrame | Inbox


def open_files(
    files: Files, decoder: Decoder | None = None, schema: StructType | None = None
) -> DataFrame:
    """Return optionally decoded file contents from an Inbox or a DataFrame. See :meth:`Inbox.open`."""
    if isinstance(files, Inbox):
        return files.open(decoder, schema)
    return files.mapInArrow(decoder, schema) if decoder else files


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_folder(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    """Recursively read non-empty files as ``path``, ``modificationTime``, ``length`` and ``content``.

    ``suffix`` is matched case-insensitively, since memory cards often uppercase it.
    """
    glob_filter = "*" + "".join(
        f"[{char.lower()}{char.upper()}]" if char.isalpha() else char for char in suffix
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        reader.format("binaryFile")
        .schema(schema)
        .options(recursiveFileLookup=True, pathGlobFilter=glob_filter)
    )
    return reader.load(folder)


def list_folder(spark: SparkSession, folder: str, suffix: str) -> Inbox:
    """Recursively list the ``path`` and ``modificationTime`` of the non-empty files in a folder."""
    scan = read_folder(spark.read, folder, suffix)
    storage_uri = _resolve_storage_uri(spark, folder)
    entries = scan.select(
        "path",
        "modificationTime",
        _location(storage_uri),
        F.col("length").alias("_length"),
    )
    return Inbox(entries, scan, storage_uri)


def list_registered(
    folder: str, register: DataFrame, id_column: str, suffix: str
) -> Inbox:
    """Match each register row to the file named ``<id><suffix>`` anywhere under ``folder``.

    The register is the source of truth: unregistered files are excluded, and rows without a file are kept. If several
    files share a name, the latest is used. Part files that Spark's text writer put in a folder with that name also
    match, and are read without the trailing newline that the writer adds.

    Rows are deduplicated by id, so no file is read twice. Conflicting rows resolve to the one with the highest
    ``entry_no``. Without that column a conflict cannot be resolved, so the job fails before reading the file.
    """
    scan, storage_uri, files_df = _scan_files_with_ids(
        register.sparkSession, folder, suffix
    )
    register = register.drop("content")
    has_entry_no = "entry_no" in register.columns
    row_json = F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)
    versioned_df = register.select(
        F.col(id_column).try_cast("bigint").alias("id"),
        F.struct("*").alias("row"),
        (F.struct("entry_no", row_json) if has_entry_no else row_json).alias("version"),
    )
    # The second grouping key keeps distinct rows with a null id separate from each other and from files with a null id.
    grouped_by_id = union_all([versioned_df, files_df.select("id", "file")]).groupBy(
        "id", F.when(F.isnull("id"), F.col("version"))
    )
    matched_df = grouped_by_id.agg(
        F.max_by("row", "version").alias("row"),
        (F.lit(not has_entry_no) & (F.min("version") != F.max("version"))).alias(
            "disputed"
        ),
        F.max("file").alias("file"),
    )
    conflict_error = F.raise_error(
        F.format_string(f"The register has different rows for {id_column} %d", "id")
    )
    location = (
        F.when(F.col("disputed"), conflict_error)
        .otherwise(F.col("file._location"))
        .alias("_location")
    )
    return Inbox(
        matched_df.filter(F.isnotnull("row")).select("row.*", location, "file._length"),
        scan,
        storage_uri,
    )


def reconcile_register(
    folder: str, register: DataFrame, id_column: str, suffix: str
) -> DataFrame:
    """Report how :func:`list_registered` handles each file and registered id, without reading file contents.

    Returns the id, ``path``, ``n_bytes`` and ``status``. A file is ``taken``, ``superseded`` by a newer file with the
    same name, or ``unlisted`` if its name is not a registered id. An id whose file is absent or empty is ``missing``.
    """
    entries = list_registered(
        folder, register.select(id_column), id_column, suffix
    ).entries
    entries = entries.select(
        F.col(id_column).try_cast("bigint").alias("id"),
        F.col("_location").alias("taken"),
    )
    status = F.when(F.isnull("taken"), "unlisted").when(
        F.col("taken") == F.col("file._location"), "taken"
    )
    present_df = lookup(
        _scan_files_with_ids(register.sparkSession, folder, suffix)[2], entries, ["id"]
    ).select(
        "id",
        "path",
        F.col("file._length").alias("n_bytes"),
        status.otherwise("superseded").alias("status"),
    )
    missing_df = entries.filter(F.isnull("taken")).select(
        "id", F.lit("missing").alias("status")
    )
    return union_all([present_df, missing_df]).withColumnRenamed("id", id_column)


def read_registered(
    folder: str, register: DataFrame, id_column: str, suffix: str
) -> DataFrame:
    """Return the rows of :func:`list_registered` with each file's ``content``."""
    return list_registered(folder, register, id_column, suffix).open()


def unpack_archive(
    archive: DataFrame, folder: str, id_column: str, suffix: str
) -> DataFrame:
    """Write the ``content`` of an archive table to files named ``<id><suffix>``, and return their register.

    The executors write the files, so ``folder`` must be on shared storage. It must not already exist. If PyArrow
    cannot open the storage, this falls back to Spark's slower text writer, which creates one folder per file.
    """
    file_system, hadoop_path = resolve_hadoop_path(archive.sparkSession, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_name = F.concat(F.col(id_column).cast("string"), F.lit(suffix))
    contents_df = archive.select(
        id_column, file_name.alias("name"), F.col("content").cast("binary")
    )
    contents_df = contents_df.filter(F.length("content") > 0)
    if _resolve_storage_uri(archive.sparkSession, folder):
        _write_files_atomically(contents_df, hadoop_path.toUri().toASCIIString())
    else:
        text_df = contents_df.select("name", F.col("content").cast("string"))
        text_df.write.mode("append").partitionBy("name").text(
            folder, compression="none"
        )
    return archive.drop("content")


def _scan_files_with_ids(
    spark: SparkSession, folder: str, suffix: str
) -> tuple[DataFrame, str | None, DataFrame]:
    """Return a folder's scan, storage URI and file listing.

    The listing has each ``path``, the ``id`` parsed from it and a ``file`` struct that sorts by modification time.
    """
    scan = read_folder(spark.read, folder, f"{{{suffix},.txt}}")
    storage_uri = _resolve_storage_uri(spark, folder)
    file_id = F.regexp_extract(
        "path", rf"(?i)[/=](-?\d+){re.escape(suffix)}(?:/part-[^/]+)?\z", 1
    ).try_cast("bigint")
    has_suffix = F.lower("path").endswith(suffix.lower())
    length = F.col("length") - F.when(has_suffix, 0).otherwise(1)
    file_metadata = F.struct(
        "modificationTime", _location(storage_uri), length.alias("_length")
    ).alias("file")
    return (
        scan,
        storage_uri,
        scan.filter(has_suffix | file_id.isNotNull()).select(
            file_id.alias("id"), "path", file_metadata
        ),
    )


def _resolve_storage_uri(spark: SparkSession, folder: str) -> str | None:
    uri = resolve_hadoop_path(spark, folder)[1].toUri().resolve("/").toASCIIString()
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return None
    return uri


def _location(storage_uri: str | None) -> Column:
    """Return the path column for PyArrow, or else the metadata column that Spark can use for file pruning."""
    return F.col("path" if storage_uri else "_metadata.file_path").alias("_location")


def _build_location_prefilter(
    location: Column, entries: DataFrame, n_files: int
) -> Column:
    """Build a single-hash Bloom filter predicate for the locations in ``entries``. False positives are possible.

    Unlike a join, this is pushed down to the file listing, before Spark creates tasks or opens any file.
    """
    bitmap = np.zeros(min(_BITS_PER_FILE * max(n_files, 1024), _MOST_BITS), bool)

    def hash_to_bit_index(path: Column | str) -> Column:
        return F.pmod(F.xxhash64(path), F.lit(len(bitmap))).cast("int")

    bitmap[
        entries.select(hash_to_bit_index("_location"))
        .distinct()
        .toArrow()
        .column(0)
        .to_numpy()
    ] = True
    byte = F.substring(
        F.lit(np.packbits(bitmap, bitorder="little").tobytes()),
        F.shiftright(hash_to_bit_index(location), 3) + 1,
        1,
    )
    return (
        F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"), hash_to_bit_index(location) % 8
        )
        == 1
    )


def _make_content_fetcher(storage_uri: str) -> Decoder:
    """Build a ``mapInArrow`` function replacing ``_location`` and ``_length`` with ``content``, in chunks by size."""

    def fetch_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(storage_uri)

        def read_file(location: str | None, length: int) -> bytes | None:
            if location is None:
                return None
            path = root.rstrip("/") + re.sub(r"\A[^:/]+:(//[^/]*)?", "", location)
            with file_system.open_input_stream(path, compression=None) as file:
                return file.read(length)

        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            for batch in batches:
                locations, lengths = (
                    batch["_location"].to_pylist(),
                    batch["_length"].fill_null(0).to_pylist(),
                )
                entries, start = batch.drop_columns(["_location", "_length"]), 0
                for _, chunk in itertools.groupby(
                    end_offset // _BYTES_AT_ONCE
                    for end_offset in itertools.accumulate(lengths)
                ):
                    row_slice = slice(start, start := start + len(list(chunk)))
                    contents = pa.array(
                        pool.map(read_file, locations[row_slice], lengths[row_slice]),
                        pa.binary(),
                    )
                    yield entries[row_slice].append_column("content", contents)

    return fetch_contents


def _write_files_atomically(contents_df: DataFrame, uri: str) -> None:
    """Write each file to a temporary path and rename it. Task retries write the same bytes, so they are idempotent."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_ids, file_names = (
                batch.column(0).to_pylist(),
                batch["name"].to_pylist(),
            )
            subfolders = [
                f"{root}/{file_id // _FILES_PER_SUBFOLDER}" for file_id in file_ids
            ]
            for subfolder in set(subfolders):
                file_system.create_dir(subfolder)
            for subfolder, file_name, content in zip(
                subfolders, file_names, batch["content"]
            ):
                temp_path = f"{subfolder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{subfolder}/{file_name}")
            yield batch.select([0])

    contents_df.mapInArrow(write_batches, contents_df.schema[:1]).write.format(
        "noop"
    ).mode("append").save()
