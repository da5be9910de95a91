"""Column and schema operators. Column names are matched exactly, including case and whitespace."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType

from tilth.functions.times import format_time_of_day
from tilth.functions.values import column, finite_or_null


def require_columns(rows: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any columns in ``names`` that are missing from ``rows``."""
    present = set(rows.columns)
    if missing := [name for name in names if name not in present]:
        raise ValueError(
            f"The {table_name} has no column {', '.join(map(repr, missing))}"
        )


def conform_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select exactly the given columns, in the given order."""
    names = list(names)
    require_columns(rows, names, "table")
    return rows.select(*map(column, names))


def select_common_columns(rows: DataFrame, template: DataFrame) -> DataFrame:
    """Select the columns that also exist in ``template``, preserving their order in ``rows``."""
    template_columns = set(template.columns)
    return conform_columns(
        rows, [name for name in rows.columns if name in template_columns]
    )


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped and renames do not chain."""
    names = [new_names.get(name, name) for name in rows.columns]
    name_counts = Counter(name.lower() for name in names)
    if duplicates := sorted({name for name in names if name_counts[name.lower()] > 1}):
        raise ValueError(
            f"Renaming gives several columns the name {', '.join(map(repr, duplicates))}"
        )
    return rows.toDF(*names)


def normalise_missing(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in floating-point columns."""
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return rows.withColumns({name: finite_or_null(name) for name in float_columns})


def convert_units(rows: DataFrame, factors: Mapping[str, float]) -> DataFrame:
    """Multiply each listed column by its factor, for example 0.01 from centimetres to metres."""
    require_columns(rows, factors, "table to convert")
    return rows.withColumns(
        {
            name: finite_or_null(column(name) * float(factor))
            for name, factor in factors.items()
        }
    )


def format_dates_and_times(rows: DataFrame, time_columns: Iterable[str]) -> DataFrame:
    """Format dates as ``yyyy-MM-dd`` and ``time_columns`` (seconds since midnight) as ``HH:mm:ss``."""
    dates = {
        f.name: column(f.name).cast("string")
        for f in rows.schema
        if isinstance(f.dataType, DateType)
    }
    times = {
        name: format_time_of_day(name) for name in time_columns if name in rows.columns
    }
    return rows.withColumns(dates | times)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def union_tagged(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Like :func:`union_all`, with a leading ``tag_column`` that names each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in tables.items()
    )


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that each is evaluated once per row.

    Spark inlines a plain projection into every filter and lambda that references it. For example,
    an expression that splits a file into lines would be re-evaluated for every line.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
