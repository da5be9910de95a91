"""Decode workbook files in parallel into a single table of cells."""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilth.functions.times import (
    SECONDS_PER_DAY,
    combine_date_and_seconds,
    format_time_of_day,
)
from tilth.operators.columns import conform_columns
from tilth.operators.ordered import sorted_with_position
from tilth.sources import xlsx
from tilth.sources.files import Files, Inbox, list_folder, list_registered, open_files

# Pickle the xlsx module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SUFFIX = ".xlsx"
# Ids of the built-in date and time number formats (ECMA-376).
_DATE_FORMAT_IDS = [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
# Parts of a format code to ignore when detecting dates: quoted and escaped text, padding, colours and conditions.
_FORMAT_LITERAL_PATTERN = r'(?i)"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]'
_VALID_DATE_RANGE = ("0001-01-01", "9999-12-31")
_INVALID_DATE_TEXT = "#VALUE!"


def list_workbooks(
    spark: SparkSession,
    folder: str,
    register: DataFrame | None = None,
    lasting_ids: bool = False,
) -> Inbox:
    """List each workbook's ``workbook_id`` and ``path`` without reading it.

    If given, ``register`` supplies both for files named ``<workbook_id>.xlsx``, and only its rows are included.
    Otherwise every ``.xlsx`` file is included and numbered in path order. With ``lasting_ids``, each id is instead
    a stable hash of the path and modification time, independent of the other files.
    """
    if register is not None:
        conformed_df = conform_columns(
            register,
            ["workbook_id", "path", *{"entry_no"}.intersection(register.columns)],
        )
        return list_registered(folder, conformed_df, "workbook_id", SUFFIX).transform(
            lambda df: df.drop("entry_no")
        )
    inbox = list_folder(spark, folder, SUFFIX)
    if lasting_ids:
        return inbox.transform(
            lambda df: df.withColumn(
                "workbook_id", F.xxhash64("path", "modificationTime")
            )
        )
    return inbox.transform(sorted_with_position, [F.col("path")], "workbook_id")


def decode_folder(
    spark: SparkSession, folder: str, register: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`decode_workbooks` to the files from :func:`list_workbooks`, each in the task that reads it."""
    return decode_workbooks(list_workbooks(spark, folder, register))


def decode_workbooks(files: Files) -> DataFrame:
    """Return one row per populated cell of every sheet, with its ``kind`` and ``text``.

    Formulas yield their cached result. Numbers keep their stored digits, unless they are formatted
    as a date or time; a date outside the years 1 to 9999 becomes an error cell. An empty sheet yields one
    cell of kind ``empty``, and an unreadable file yields one row with sheet position 0 and a ``problem``.
    """
    raw_cells_df = open_files(
        files, xlsx.decode, from_arrow_schema(xlsx.RAW_CELL_SCHEMA)
    )
    cell_type = F.col("cell_type")
    raw_value = F.col("stored")
    serial = F.col("serial")
    is_date_format = F.col("format_id").isin(_DATE_FORMAT_IDS)
    is_date_format = F.coalesce(
        F.regexp_replace("format_code", _FORMAT_LITERAL_PATTERN, "").rlike(
            "(?i)[ymdhs]"
        ),
        is_date_format,
    )
    # Excel's 1900 date system treats 1900 as a leap year, so its first two months need a different epoch.
    epoch = (
        F.when(F.col("from_1904"), dt.date(1904, 1, 1))
        .when((serial >= 0) & (serial < 60), dt.date(1899, 12, 31))
        .otherwise(dt.date(1899, 12, 30))
    )
    seconds = F.round(serial * SECONDS_PER_DAY).try_cast("bigint")
    min_serial, max_serial = (
        F.date_diff(F.lit(day).cast("date"), epoch) for day in _VALID_DATE_RANGE
    )
    iso_time = raw_value.try_cast("timestamp_ntz").cast("string").substr(1, 19)
    kind = (
        F.when(raw_value.isNull(), "empty")
        .when(cell_type == "b", "boolean")
        .when(cell_type == "e", "error")
        .when((cell_type == "d") & iso_time.isNotNull(), "datetime")
        .when(cell_type != "n", "string")
        .when(serial.isNull(), "number")
        .when((serial >= 0) & (serial < 1), "time")
        .when(
            F.floor(seconds / SECONDS_PER_DAY).between(min_serial, max_serial),
            "datetime",
        )
        .otherwise("error")
    )
    text = (
        F.when(
            F.col("kind") == "boolean",
            F.when(raw_value.isin("1", "true"), "TRUE").otherwise("FALSE"),
        )
        .when(
            F.col("kind") == "time",
            format_time_of_day(F.pmod(seconds, F.lit(SECONDS_PER_DAY))),
        )
        .when((F.col("kind") == "error") & serial.isNotNull(), _INVALID_DATE_TEXT)
        .when(F.col("kind") != "datetime", raw_value)
        .when(cell_type == "d", iso_time)
        .otherwise(combine_date_and_seconds(epoch, seconds).cast("string"))
    )
    return (
        raw_cells_df.withColumn(
            "serial",
            F.when((cell_type == "n") & is_date_format, raw_value.try_cast("double")),
        )
        .withColumn("kind", kind)
        .select(
            "workbook_id",
            "path",
            "sheet_pos",
            "sheet",
            "row_no",
            "col_no",
            "kind",
            text.alias("text"),
            "problem",
        )
    )


def get_readable_cells(decoded_df: DataFrame) -> DataFrame:
    """Return the cells that :func:`decode_workbooks` decoded successfully."""
    return decoded_df.where(F.isnull("problem")).drop("path", "problem")


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files to quarantine because :func:`decode_workbooks` could not read them."""
    return decoded_df.where(F.isnotnull("problem")).select(
        "workbook_id", "path", "problem"
    )
