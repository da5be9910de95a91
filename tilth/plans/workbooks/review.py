"""Data quality checks on the headers and contents of template sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.text import normalize_name, is_number
from tilth.operators.joins import join_on, lookup
from tilth.operators.similarity import find_fuzzy_matches
from tilth.plans.workbooks.glossary import DICTIONARY, LookupSheet, read_definitions
from tilth.plans.workbooks.grids import SHEET, data_cells, header_cells, template_cells
from tilth.session import staged


def compute_completeness(cells: DataFrame) -> DataFrame:
    """Count the filled and numeric cells of every named template column, and compute its fill rate."""
    cells = template_cells(cells)
    data = data_cells(cells)
    row_counts = data.groupBy(*SHEET).agg(F.count_distinct("row_no").alias("data_rows"))
    cell_counts = data.groupBy(*SHEET, "col_no")
    cell_counts = cell_counts.agg(
        F.count("*").alias("n_filled"), F.count_if(is_number("text")).alias("n_numeric")
    )
    headers = header_cells(cells).withColumnRenamed("name", "variable_name")
    column_stats = lookup(
        lookup(headers, row_counts, SHEET), cell_counts, [*SHEET, "col_no"]
    )
    column_stats = column_stats.fillna(0, ["data_rows", "n_filled", "n_numeric"])
    return column_stats.withColumn(
        "filled_share", F.try_divide("n_filled", "data_rows")
    )


def find_unit_conflicts(glossary: DataFrame) -> DataFrame:
    """Return one row per unit for variables declared with multiple units; ``usual`` flags the most common one."""
    name_col = "variable_name"
    unit_col = "unit_or_type"
    unit_counts = glossary.dropna(subset=[name_col, unit_col]).groupBy(
        name_col, unit_col
    )
    unit_counts = staged(
        unit_counts.agg(
            F.count("*").alias("n_columns"),
            F.count_distinct("workbook_id").alias("n_workbooks"),
            F.min("workbook_id").alias("first_workbook"),
        )
    )
    most_common_unit = F.min_by(unit_col, F.struct(-F.col("n_columns"), unit_col))
    conflicts = (
        unit_counts.groupBy(name_col)
        .agg(F.when(F.count("*") > 1, most_common_unit).alias("usual"))
        .dropna()
    )
    return join_on(unit_counts, conflicts, [name_col]).withColumn(
        "usual", F.col(unit_col) == F.col("usual")
    )


def suggest_names(cells: DataFrame, source: LookupSheet = DICTIONARY) -> DataFrame:
    """For each header missing from the dictionary, suggest the closest dictionary name within edit distance 2, if any.

    Matching ignores case and leading or trailing spaces. Ties are broken by code point order.
    """
    name_col = "variable_name"
    known_names = staged(read_definitions(cells, source).select(name_col))
    header_counts = (
        header_cells(template_cells(cells))
        .groupBy(F.col("name").alias(name_col))
        .agg(F.count("*").alias("n_columns"))
    )
    unknown_names = staged(
        header_counts.join(known_names, name_col, "left_anti").withColumn(
            "text", normalize_name(name_col)
        )
    )
    candidates = known_names.groupBy(normalize_name(name_col).alias("known")).agg(
        F.min(name_col).alias("suggestion")
    )
    matches = join_on(
        find_fuzzy_matches(unknown_names.select("text"), candidates.select("known")),
        candidates,
        ["known"],
    )
    best_matches = matches.groupBy("text").agg(
        F.min(F.struct("distance", "suggestion")).alias("nearest")
    )
    return lookup(unknown_names, best_matches, ["text"]).select(
        name_col, "n_columns", "nearest.suggestion", "nearest.distance"
    )
