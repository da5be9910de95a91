"""Build glossaries of the variables in template sheets, with their units and definitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.aggregates import first_non_null
from tilth.operators.joins import join_on, lookup
from tilth.plans.workbooks import grids
from tilth.plans.workbooks.grids import NAME_ROW, NON_TEMPLATE_SHEETS, SHEET, UNIT_ROW
from tilth.session import cleans_up, staged
from tilth.sources.tables import CsvTable, Table, publish
from tilth.sources.workbooks import (
    decode_folder,
    get_readable_cells,
    get_unreadable_files,
)


@dataclass(frozen=True)
class LookupSheet:
    """Location of variable codes and descriptions. ``own_workbook`` scopes them to the containing workbook."""

    sheet: str
    header_row: int
    own_workbook: bool
    name_column: str = "Variable_Name"
    code_column: str = "Code_Query"
    description_column: str = "Description"


OLD_GLOSSARY = LookupSheet("Glossary", header_row=4, own_workbook=True)
DICTIONARY = LookupSheet("Dictionary", header_row=1, own_workbook=False)
_COLUMN_KEYS = ["workbook_id", "sheet_pos", "col_no"]


def list_variables(
    cells: DataFrame,
    unit_row: int = UNIT_ROW,
    name_row: int = NAME_ROW,
    excluded: Collection[str] = NON_TEMPLATE_SHEETS,
) -> DataFrame:
    """Return one row per template column with a name or a unit. Sheets that end above the header are skipped."""
    row_no, text = F.col("row_no"), F.col("text")
    non_empty_cells = grids.template_cells(cells, excluded).filter(text.isNotNull())
    variables = non_empty_cells.filter(row_no.isin(unit_row, name_row)).groupBy(
        *SHEET, "col_no"
    )
    variables = variables.agg(
        F.max(F.when(row_no == name_row, text)).alias("variable_name"),
        F.max(F.when(row_no == unit_row, text)).alias("unit_or_type"),
    )
    return join_on(
        variables,
        non_empty_cells.filter(row_no >= max(unit_row, name_row))
        .select(SHEET)
        .distinct(),
        SHEET,
        "left_semi",
    )


def read_definitions(cells: DataFrame, source: LookupSheet) -> DataFrame:
    """Return each variable's first non-null ``code_query`` and ``description``, which may come from different rows."""
    column_mapping = {
        source.name_column: "variable_name",
        source.code_column: "code_query",
        source.description_column: "description",
    }
    entries = grids.read_sheets(
        cells, source.sheet, source.header_row, dict.fromkeys(column_mapping, "text")
    )
    entries = entries.toDF(
        *[column_mapping.get(name, name) for name in entries.columns]
    ).filter(F.isnotnull("variable_name"))
    sort_key = F.struct("workbook_id", "sheet_pos", "row_no")
    aggregates = [
        first_non_null(name, sort_key).alias(name)
        for name in ("code_query", "description")
    ]
    return entries.groupBy(*_definition_join_keys(source)).agg(*aggregates)


def add_definitions(
    glossary: DataFrame, cells: DataFrame, source: LookupSheet = OLD_GLOSSARY
) -> DataFrame:
    """Left-join codes and descriptions on the exact name. Unmatched names get nulls; no rows are added or dropped."""
    return lookup(
        glossary, read_definitions(cells, source), _definition_join_keys(source)
    )


@cleans_up
def publish_from_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    register: DataFrame | None = None,
    unit_row: int = UNIT_ROW,
    name_row: int = NAME_ROW,
    excluded: Collection[str] = NON_TEMPLATE_SHEETS,
    source: LookupSheet = DICTIONARY,
    dictionary: DataFrame | str | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Publish the glossary for a folder of workbooks, sorted by workbook, sheet and column, and read it back.

    The ``source`` sheets are read from the folder unless a separate ``dictionary`` is given, as a cell table or
    a path to workbook files. Writes ``glossary``, ``sheets`` and ``rejected_files`` under ``output``,
    overwriting previous results. Each file is decoded once.
    """
    outline = _outline_folder(
        spark, folder, output, register, max(unit_row, name_row), source
    )
    publish(
        grids.list_sheets(outline).orderBy("workbook_id", "sheet_pos"),
        f"{output}/sheets",
    )
    cells = get_readable_cells(outline)
    definition_cells = (
        cells
        if dictionary is None
        else _read_dictionary_cells(spark, dictionary, output, source)
    )
    glossary = add_definitions(
        list_variables(cells, unit_row, name_row, excluded), definition_cells, source
    )
    glossary = glossary.select(
        *_COLUMN_KEYS,
        "sheet",
        "variable_name",
        "unit_or_type",
        "code_query",
        "description",
    )
    return (CsvTable if as_csv else Table)(spark, f"{output}/glossary").publish(
        glossary.orderBy(*_COLUMN_KEYS)
    )


@cleans_up
def compare_with_dictionary(
    spark: SparkSession,
    folder: str,
    dictionary: DataFrame | str,
    output: str,
    *,
    register: DataFrame | None = None,
    old: LookupSheet = OLD_GLOSSARY,
    source: LookupSheet = DICTIONARY,
) -> DataFrame:
    """Compare each header's definition in its workbook's ``old`` glossary with the one in a separate dictionary.

    ``dictionary`` is a cell table or a path to workbook files. ``status`` is ``unknown`` if the name is missing from
    the dictionary, ``new`` if it is missing from the old glossary, ``recoded`` if the codes differ, and ``kept``
    otherwise. Overwrites ``comparison`` and ``rejected_files`` under ``output``, and reads the comparison back.
    """
    cells = get_readable_cells(
        _outline_folder(spark, folder, output, register, NAME_ROW, old)
    )
    headers = grids.header_cells(
        grids.template_cells(cells, [*NON_TEMPLATE_SHEETS, old.sheet])
    )
    column_mapping = {"code_query": "old_code", "description": "old_description"}
    old_definitions = read_definitions(cells, old).withColumnsRenamed(column_mapping)
    new_definitions = read_definitions(
        _read_dictionary_cells(spark, dictionary, output, source), source
    )
    status = (
        F.when(F.isnull("in_dictionary"), "unknown")
        .when(F.isnull("in_glossary"), "new")
        .when(F.col("old_code") != F.col("code_query"), "recoded")
        .otherwise("kept")
    )
    comparison = (
        headers.withColumnRenamed("name", "variable_name")
        .transform(
            lookup,
            old_definitions.withColumn("in_glossary", F.lit(True)),
            _definition_join_keys(old),
        )
        .transform(
            lookup,
            new_definitions.withColumn("in_dictionary", F.lit(True)),
            _definition_join_keys(source),
        )
        .select(
            *_COLUMN_KEYS,
            "sheet",
            "variable_name",
            *column_mapping.values(),
            *column_mapping,
            status.alias("status"),
        )
    )
    return publish(comparison, f"{output}/comparison")


def _outline_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    register: DataFrame | None,
    last_row: int,
    source: LookupSheet,
) -> DataFrame:
    """Reduce a folder's workbooks to their header rows and lookup sheets, and publish the list of unreadable files."""
    outline = staged(
        grids.build_outline(
            decode_folder(spark, folder, register), last_row, [source.sheet]
        )
    )
    publish(get_unreadable_files(outline), f"{output}/rejected_files")
    return outline


def _read_dictionary_cells(
    spark: SparkSession, dictionary: DataFrame | str, output: str, source: LookupSheet
) -> DataFrame:
    if source.own_workbook:
        raise ValueError("A separate dictionary cannot apply to its own workbook only")
    if isinstance(dictionary, DataFrame):
        return dictionary
    return get_readable_cells(
        _outline_folder(spark, dictionary, f"{output}/dictionary", None, 0, source)
    )


def _definition_join_keys(source: LookupSheet) -> list[str]:
    return (
        ["workbook_id", "variable_name"] if source.own_workbook else ["variable_name"]
    )
