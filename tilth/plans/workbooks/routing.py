"""Route exported variables to their target sheet and column in each workbook."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import lookup
from tilth.plans.series.directives import Directive, directive_table
from tilth.plans.sheets.layout import SOIL_COLUMNS, WEATHER_COLUMNS
from tilth.plans.workbooks.grids import (
    SHEET,
    columns_by_name,
    header_cells,
    template_cells,
)

DATE_COLUMN_NAMES = (SOIL_COLUMNS.date, WEATHER_COLUMNS.date)


def find_columns(cells: DataFrame, variables: Collection[str]) -> DataFrame:
    """For each workbook and ``variable`` in it, return the column in the last template sheet with that variable."""
    matching_columns = columns_by_name(template_cells(cells)).filter(
        F.col("name").isin(*variables)
    )
    routes = matching_columns.groupBy("workbook_id", F.col("name").alias("variable"))
    routes = routes.agg(
        F.max(F.struct("sheet_pos", "sheet", "col_no")).alias("last"),
        F.count("*").alias("n_sheets"),
    )
    return routes.select("workbook_id", "variable", "last.*", "n_sheets")


def build_routing_table(cells: DataFrame, directives: Sequence[Directive]) -> DataFrame:
    """Return :func:`find_columns` results for every workbook and variable, with ``n_sheets`` 0 if no sheet matches."""
    variables = sorted({directive.variable for directive in directives})
    requested = _distinct_workbook_ids(cells).withColumn(
        "variable", F.explode(F.lit(variables).cast("array<string>"))
    )
    return lookup(
        requested, find_columns(cells, variables), ["workbook_id", "variable"]
    ).fillna({"n_sheets": 0})


def build_skip_report(
    cells: DataFrame,
    directives: Sequence[Directive],
    records: DataFrame,
    datasets: DataFrame,
) -> DataFrame:
    """List the directives that an export would skip in each workbook, with the first applicable reason."""
    steps = F.lit([directive.step for directive in directives]).cast("array<int>")
    requested = _distinct_workbook_ids(cells).withColumn("step", F.explode(steps))
    requested = requested.join(directive_table(cells.sparkSession, directives), "step")
    data_availability = datasets.join(
        records.select("dataset_id").distinct(), "dataset_id", "left_semi"
    )
    data_availability = data_availability.filter(F.isnotnull("site_id")).select(
        "valuetype_id", F.lit(True).alias("has_data")
    )
    return find_skipped_directives(
        lookup(requested, data_availability.distinct(), ["valuetype_id"]),
        cells,
        directives,
    )


def find_skipped_directives(
    requested: DataFrame,
    cells: DataFrame,
    directives: Sequence[Directive],
    date_column_names: Sequence[str] = DATE_COLUMN_NAMES,
) -> DataFrame:
    """Return the skipped (workbook, directive) pairs in ``requested``, whose ``has_data`` must be true or null."""
    sheets_with_date = (
        header_cells(cells)
        .filter(F.col("name").isin(*date_column_names))
        .select(*SHEET, F.lit(True).alias("has_date"))
    )
    requested = lookup(
        requested,
        find_columns(cells, {d.variable for d in directives}),
        ["workbook_id", "variable"],
    )
    requested = lookup(requested, sheets_with_date.distinct(), SHEET)
    fallback_reason = (
        F.when(F.isnull("has_data"), "no_data")
        .when(F.isnull("n_sheets"), "no_sheet")
        .when(F.isnull("has_date"), "no_date_column")
    )
    reason = F.coalesce("problem", fallback_reason).alias("reason")
    return requested.select(
        "workbook_id", "valuetype_id", "position", "variable", reason
    ).filter(F.isnotnull("reason"))


def _distinct_workbook_ids(cells: DataFrame) -> DataFrame:
    return template_cells(cells).select("workbook_id").distinct()
