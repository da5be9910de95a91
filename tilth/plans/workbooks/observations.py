"""Combine the data from all template sheets into one long-format table for cross-trial analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.text import as_number, is_number, parse_as
from tilth.functions.values import finite_or_null
from tilth.operators.joins import join_on, lookup
from tilth.plans.workbooks import grids, merge
from tilth.plans.workbooks.grids import SHEET
from tilth.sources.catalog import empty_table
from tilth.sources.tables import publish

KEYS = {"treatment_number": ["treatment_number"], "rp": ["RP"], **merge.SERIES_KEYS}


def pool_observations(
    cells: DataFrame, unit_factors: DataFrame | None, output: str
) -> DataFrame:
    """Publish one row per non-empty cell in a named non-key column, with the keys of its sheet row.

    Numeric cells go in ``value`` and all others in ``text``. Values and levels are multiplied by their
    column's unit factor, if any. Missing, blank or unparseable keys are null.
    """
    if unit_factors is None:
        unit_factors = empty_table(cells.sparkSession, "unit_factors")
    templates = grids.template_cells(cells)
    layout = merge.with_roles(grids.columns_by_name(templates), KEYS)
    layout = lookup(
        layout, grids.column_factors(unit_factors), ["workbook_id", "sheet", "name"]
    )
    value = finite_or_null(as_number("text") * F.nvl("factor", F.lit(1)))
    # Partition size is bounded by the sheet width, so a window can safely propagate the keys across each row.
    row_window = Window.partitionBy(*SHEET, "row_no")
    parsed_keys = {
        role: parse_as(merge.KIND_OF_ROLE[role], "text") for role in ("site", *KEYS)
    } | {"level": value}
    keys = {
        role: F.max(F.when(F.col("role") == role, parsed_key)).over(row_window)
        for role, parsed_key in parsed_keys.items()
    }
    text = F.when(~is_number("text"), F.col("text"))
    observation_columns = [
        F.col("name").alias("variable"),
        value.alias("value"),
        text.alias("text"),
    ]
    data_cells = join_on(
        grids.data_cells(grids.drop_null_markers(templates)), layout, [*SHEET, "col_no"]
    )
    observations = data_cells.withColumns(keys).filter(F.isnull("role"))
    return publish(
        observations.select(*SHEET, "row_no", "col_no", *keys, *observation_columns),
        output,
    )
