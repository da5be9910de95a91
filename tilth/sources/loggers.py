"""Read and validate data-logger files: four header lines, then one comma-separated line per timestamp.

Line 2 holds the column names. Their order varies between files, so Spark's CSV reader cannot
load a whole folder. Instead, each file is loaded as one row, then validated and parsed with
column expressions, which avoids shuffling the readings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.text import as_number, as_timestamp, parse_as, unquoted
from tilth.operators.columns import computed_once, require_columns
from tilth.operators.joins import lookup
from tilth.sources.files import (
    Files,
    Inbox,
    list_folder,
    list_registered,
    open_files,
    read_folder,
)

TIME_COLUMN = "TIMESTAMP"
# The twelve voltage inputs of a logger.
CHANNELS = tuple(f"SEVolt_Avg({number})" for number in range(1, 13))
SUFFIX = ".dat"
_HEADER_LINES = 4
# Parallel array columns from split_files: the line number, text and timestamp of each line after the header.
LINE_COLUMNS = ("line_nos", "lines", "times")
# Broadcast the channel map up to this many channels across all loggers (eight bytes each) to avoid shuffling files.
MAX_BROADCAST_CHANNELS = 10_000_000


def list_logger_folder(
    spark: SparkSession,
    folder: str,
    register: DataFrame | None = None,
    datalogger: str | None = None,
) -> Inbox:
    """List each logger file's ``file_id``, ``datalogger`` and ``received_at`` without reading it.

    If given, ``register`` supplies these for files named ``<file_id>.dat``, and only its rows are included. Otherwise
    every ``.dat`` file is included, with its modification time as ``received_at``. Its id is a hash of that time and
    its ``path``, so a new download that reuses a name gets a new id. Its logger is ``datalogger``, which defaults
    to the name of the parent folder.
    """
    if register is None:
        return list_folder(spark, folder, SUFFIX).transform(
            _with_file_metadata, datalogger
        )
    if datalogger is not None:
        raise ValueError(
            "A register names the logger of each file, so no datalogger can be given with it"
        )
    require_columns(register, ["file_id", "datalogger", "received_at"], "register")
    return list_registered(folder, register, "file_id", SUFFIX)


def read_logger_folder(
    spark: SparkSession,
    folder: str,
    register: DataFrame | None = None,
    datalogger: str | None = None,
) -> DataFrame:
    """Read the files listed by :func:`list_logger_folder`, with ``content`` as a string."""
    files_df = list_logger_folder(spark, folder, register, datalogger).open()
    return files_df.withColumn("content", F.col("content").cast("string"))


def watch_logger_folder(
    spark: SparkSession,
    folder: str,
    datalogger: str | None = None,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream the same rows as :func:`read_logger_folder`. Each file must arrive atomically and under a new name."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # With the default maxFileAge, Spark ignores files over a week older than the newest one it has seen.
    files_df = _with_file_metadata(
        read_folder(reader.option("maxFileAge", "36500d"), folder, SUFFIX).drop(
            "length"
        ),
        datalogger,
    )
    return files_df.withColumn("content", F.col("content").cast("string"))


def _with_file_metadata(files: DataFrame, datalogger: str | None) -> DataFrame:
    enriched_df = computed_once(
        files,
        file_id=F.xxhash64("path", "modificationTime"),
        datalogger=(
            F.element_at(F.split("path", "/"), -2)
            if datalogger is None
            else F.lit(datalogger)
        ),
        received_at=F.col("modificationTime").cast("timestamp_ntz"),
    )
    return enriched_df.select(
        "file_id", "path", "datalogger", "received_at", *files.columns[2:]
    )


def split_files(files: Files) -> DataFrame:
    """Read the files and replace ``content`` with the header's column ``names`` and the ``LINE_COLUMNS``.

    ``first_bad_line`` is the number of the first non-empty data line without a valid timestamp, if any.
    """
    content = F.coalesce(F.col("content").cast("string"), F.lit(""))
    lines = F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
    time_fields = F.transform(
        "lines", lambda line: F.get(F.split(line, ","), "_time_at")
    )
    invalid_time_flags = F.zip_with(
        "lines", "times", lambda line, time: (line != "") & time.isNull()
    )
    return (
        open_files(files)
        .transform(computed_once, lines=lines)
        .transform(
            computed_once, names=F.transform(F.split(F.get("lines", 1), ","), unquoted)
        )
        .transform(computed_once, _time_at=_find_column_index(TIME_COLUMN))
        .withColumn("lines", F.slice("lines", _HEADER_LINES + 1, F.size("lines")))
        .transform(
            computed_once,
            times=F.transform(F.transform(time_fields, unquoted), as_timestamp),
        )
        .transform(computed_once, _fault_at=F.array_position(invalid_time_flags, True))
        .withColumn(
            "line_nos",
            F.transform("lines", lambda _, offset: offset + _HEADER_LINES + 1),
        )
        .withColumn(
            "first_bad_line", (F.nullifzero("_fault_at") + _HEADER_LINES).cast("int")
        )
        .drop("content", "_time_at", "_fault_at")
    )


def map_channels_to_datasets(
    channel_map: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return a ``datasets`` array per ``datalogger``, holding the dataset id from each channel's latest entry."""
    latest_dataset_ids = [
        F.max_by("dataset_id", F.when(F.col("channel_name") == name, F.col("entry_no")))
        for name in channels
    ]
    return channel_map.groupBy("datalogger").agg(
        F.array(*latest_dataset_ids).alias("datasets")
    )


def validate_files(
    files: Files, channel_map: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Join each file to its logger's ``datasets`` and validate it. An Inbox is joined before its files are read."""
    datasets_df = map_channels_to_datasets(channel_map, channels)
    if (
        isinstance(files, DataFrame)
        and datasets_df.count() * len(channels) <= MAX_BROADCAST_CHANNELS
    ):
        datasets_df = F.broadcast(datasets_df)
    return with_verdicts(files.transform(lookup, datasets_df, ["datalogger"]), channels)


def with_verdicts(files: Files, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Split files already joined to their ``datasets``, and add the validation result as ``verdict``.

    The verdict is the first that applies of ``bad_header`` (missing timestamp or channel column), ``bad_time``
    and ``unmapped_channel``, otherwise ``ok``. ``first_bad_line`` and ``channel`` locate the error.
    A file passes or fails as a whole, because dropping individual lines would hide corruption.
    """
    parsed_df = split_files(files)
    has_required_columns = (
        F.size(F.array_except(F.lit([TIME_COLUMN, *channels]), "names")) == 0
    )
    first_unmapped_channel = F.coalesce(
        F.array_position(F.transform("datasets", lambda d: d.isNull()), True), F.lit(1)
    )
    verdict = (
        F.when(~F.coalesce(has_required_columns, F.lit(False)), "bad_header")
        .when(F.isnotnull("first_bad_line"), "bad_time")
        .when(first_unmapped_channel > 0, "unmapped_channel")
        .otherwise("ok")
    )
    return parsed_df.withColumn("verdict", verdict).withColumns(
        {
            "first_bad_line": F.when(
                F.col("verdict") == "bad_time", F.col("first_bad_line")
            ),
            "channel": F.when(
                F.col("verdict") == "unmapped_channel",
                first_unmapped_channel.cast("int"),
            ),
            "channels": F.lit(list(channels)),
        }
    )


def rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files to quarantine after :func:`validate_files`, with the reason and location of each error."""
    rejected_df = validated_df.filter(F.col("verdict") != "ok").withColumnRenamed(
        "verdict", "reason"
    )
    rejected_df = rejected_df.withColumn(
        "channel_name", F.try_element_at("channels", "channel")
    )
    return rejected_df.drop("names", *LINE_COLUMNS, "datasets", "channels")


def filter_lines_by_time(
    validated_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep only the lines of valid files between ``start`` and ``end`` inclusive, preserving every file's verdict."""
    is_valid = F.col("verdict") == "ok"
    filtered_lines = F.filter(
        F.arrays_zip(*LINE_COLUMNS),
        lambda line: is_valid & line["times"].between(start, end),
    )
    line_exprs = {name: F.col("_kept")[name] for name in LINE_COLUMNS}
    metadata_exprs = {
        name: F.when(F.size("_kept") > 0, F.col(name)) for name in ("names", "datasets")
    }
    return (
        computed_once(validated_df, _kept=filtered_lines)
        .withColumns(line_exprs | metadata_exprs)
        .drop("_kept")
    )


def readings(validated_df: DataFrame) -> DataFrame:
    """Return one row per line and channel, with its ``dataset_id``, for files that passed :func:`validate_files`."""
    values_df = extract_channel_values(
        validated_df.filter(F.col("verdict") == "ok"),
        ["file_id", "received_at", "datasets"],
    )
    dataset_id = F.try_element_at("datasets", "channel").alias("dataset_id")
    return values_df.select(
        "file_id", "received_at", "line_no", "channel", "time", dataset_id, "value"
    )


def extract_channel_values(validated_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode files into ``line_no``, ``channel`` (1-based), ``time`` and ``value``. Non-numeric values become null."""
    indexed_df = validated_df.withColumn(
        "places", F.transform("channels", _find_column_index)
    )
    fields_df = _explode_data_lines(indexed_df, [*keep, "places"]).select(
        "*", F.posexplode("places").alias("index", "place")
    )
    return fields_df.withColumn("field", unquoted(F.get("fields", "place"))).select(
        *keep,
        "line_no",
        (F.col("index") + 1).alias("channel"),
        "time",
        as_number("field").alias("value"),
    )


def parse_wide_rows(
    parsed_df: DataFrame, columns: Mapping[str, tuple[str, str]], keep: Sequence[str]
) -> DataFrame:
    """Convert the output of :func:`split_files` to one typed row per line with a valid timestamp.

    ``columns`` maps each output column to its source column name and kind, such as
    ``{"battery": ("BattV_Min", "number")}``. Fields missing from a file or line are null.
    """
    column_indices = F.transform(
        F.lit([source for source, _ in columns.values()]), _find_column_index
    )
    lines_df = _explode_data_lines(
        parsed_df.withColumn("places", column_indices), [*keep, "places"]
    )
    raw_columns = [
        unquoted(F.get("fields", F.col("places")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    typed_columns = {name: parse_as(kind, name) for name, (_, kind) in columns.items()}
    return lines_df.select(*keep, "line_no", "time", *raw_columns).withColumns(
        typed_columns
    )


def _explode_data_lines(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    lines_df = parsed_df.select(
        *keep, F.explode(F.arrays_zip(*LINE_COLUMNS)).alias("line")
    )
    return lines_df.filter(F.isnotnull("line.times")).select(
        *keep,
        F.col("line.line_nos").alias("line_no"),
        F.col("line.times").alias("time"),
        F.split("line.lines", ",").alias("fields"),
    )


def _find_column_index(name: str | Column) -> Column:
    """Return the 0-based index of the first column with this name, or -1 (which selects no field) if absent."""
    return (F.array_position("names", name) - 1).cast("int")
