"""Workbook query entry points that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.columns import union_tagged
from tilth.plans.exports.export import Measurements
from tilth.plans.series.directives import Directive, collect_directives
from tilth.plans.sheets.layout import KeyColumns
from tilth.plans.workbooks import (
    archive,
    folders,
    glossary,
    grids,
    inference,
    merge,
    observations,
    review,
    routing,
    samples,
    series,
)
from tilth.session import cleans_up, new_output_dir, staged, new_work_dir
from tilth.sources import workbooks
from tilth.sources.catalog import read_table, read_tables
from tilth.sources.files import unpack_archive

SOIL_SCHEMA = {
    "sampling_location_number": "integer",
    "date_of_measurement": "date",
    "time_of_measurement": "clock",
    "me_soil_layer_top_depth": "number",
    "soil_water": "number",
    "soil_temperature": "number",
    "note": "text",
}
STATION_DAY_KEYS = KeyColumns(
    site="weather_station_id", date="weather_date", time_s=None
)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_cells")


def _load_directives(spark: SparkSession, data_dir: str) -> list[Directive]:
    return collect_directives(read_table(spark, data_dir, "valuetypes"))


def _load_measurements(spark: SparkSession, data_dir: str) -> Measurements:
    return Measurements(
        *read_tables(spark, data_dir, "records", "datasets", "valuetypes")
    )


def _restore_inbox(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    inbox_dir = new_work_dir(spark, "workbook_inbox")
    return inbox_dir, unpack_archive(
        read_table(spark, data_dir, "workbook_files"),
        inbox_dir,
        "workbook_id",
        workbooks.SUFFIX,
    )


def _outline_inbox(spark: SparkSession, data_dir: str, last_row: int) -> DataFrame:
    return grids.build_outline(
        workbooks.decode_folder(spark, *_restore_inbox(spark, data_dir)), last_row
    )


def _read_cells_with_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.with_drafts(
        *read_tables(spark, data_dir, "workbook_cells", "draft_cells")
    )


def _run_sample_import(
    spark: SparkSession, data_dir: str, summarise: bool
) -> DataFrame:
    factors = read_table(spark, data_dir, "unit_factors")
    output_dir = new_output_dir(spark, "workbook_import")
    merged = samples.import_own_samples(
        _read_cells_with_drafts(spark, data_dir),
        output_dir,
        unit_factors=factors,
        summarise=summarise,
    )
    return samples.extract_sheet_values(merged)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox into one table of typed cells, and publish a quarantine list of unreadable files."""
    inbox_dir, manifest = _restore_inbox(spark, data_dir)
    return folders.read_cells(
        spark, inbox_dir, new_output_dir(spark, "workbook_scan"), manifest
    )


@cleans_up
def archive_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise an archive from the archived cells, ingest the inbox, and return each file's ingestion result."""
    (inbox_dir, manifest), output_dir = _restore_inbox(spark, data_dir), new_output_dir(
        spark, "workbook_intake"
    )
    cells = _cells(spark, data_dir)
    archive.open_archive(spark, f"{output_dir}/archive").append(cells, label="initial")
    return archive.archive_folder(
        inbox_dir, f"{output_dir}/archive", cells, output_dir, register=manifest
    ).drop("path")


@cleans_up
def fill_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each inbox workbook with the stored series for its stations and dates, and return the weather variables."""
    (inbox_dir, manifest), output_dir = _restore_inbox(spark, data_dir), new_output_dir(
        spark, "workbook_fill"
    )
    folders.fill_folder(
        _load_measurements(spark, data_dir),
        inbox_dir,
        output_dir,
        STATION_DAY_KEYS,
        register=manifest,
    )
    return series.read_exported_values(spark, output_dir).select(
        *grids.SHEET, "site", "date", "variable", "value", "filled"
    )


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of every file in the inbox."""
    return grids.list_sheets(_outline_inbox(spark, data_dir, last_row=0))


@cleans_up
def publish_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inbox glossary, enriched with codes and descriptions from the inbox's dictionaries."""
    inbox_dir, manifest = _restore_inbox(spark, data_dir)
    return glossary.publish_from_folder(
        spark, inbox_dir, new_output_dir(spark, "glossary"), register=manifest
    )


@cleans_up
def glossary_against_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inbox variable's old glossary entry with the archived dictionaries, and flag mismatches."""
    (inbox_dir, manifest), output_dir = _restore_inbox(spark, data_dir), new_output_dir(
        spark, "glossary"
    )
    return glossary.compare_with_dictionary(
        spark, inbox_dir, _cells(spark, data_dir), output_dir, register=manifest
    )


def pool_workbook_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the data of all archived template sheets into one long-format table in common units."""
    cells, factors = read_tables(spark, data_dir, "workbook_cells", "unit_factors")
    return observations.pool_observations(
        cells, factors, new_output_dir(spark, "observations")
    )


def sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the soil sheets of all archived workbooks into one typed table."""
    return grids.read_sheets(
        _cells(spark, data_dir), "SOIL", grids.NAME_ROW, SOIL_SCHEMA
    )


def infer_sheet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type matching at least 90% of each archived template column's cells, as a basis for a schema."""
    return inference.infer_kinds(
        grids.template_cells(_cells(spark, data_dir)), min_share=0.9
    )


def build_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables and units of all archived workbooks."""
    return glossary.list_variables(_cells(spark, data_dir))


def union_glossaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and inbox glossaries, to compare incoming variables and units with the known ones."""
    inbox_cells = staged(
        workbooks.get_readable_cells(_outline_inbox(spark, data_dir, grids.NAME_ROW))
    )
    cells_by_source = {"archive": _cells(spark, data_dir), "inbox": inbox_cells}
    return union_tagged(
        {
            source: glossary.list_variables(cells)
            for source, cells in cells_by_source.items()
        },
        "source",
    )


def enrich_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived workbook's glossary with the definitions from its old glossary sheet."""
    cells = _cells(spark, data_dir)
    enriched = glossary.add_definitions(
        glossary.list_variables(cells), cells, glossary.OLD_GLOSSARY
    )
    return enriched.select(
        *grids.SHEET,
        "col_no",
        "variable_name",
        "code_query",
        "description",
        "unit_or_type",
    )


def variable_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all archived dictionaries, deduplicated to one code and description per variable."""
    return glossary.read_definitions(_cells(spark, data_dir), glossary.DICTIONARY)


def dictionary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the archive's glossary with codes and descriptions from the archived dictionaries."""
    cells = _cells(spark, data_dir)
    return glossary.add_definitions(
        glossary.list_variables(cells), cells, glossary.DICTIONARY
    )


def route_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target sheet and column of every exported variable in every archived workbook."""
    return routing.build_routing_table(
        _cells(spark, data_dir), _load_directives(spark, data_dir)
    )


def export_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the directives that an export would skip in each archived workbook."""
    store_tables = read_tables(spark, data_dir, "records", "datasets")
    return routing.build_skip_report(
        _cells(spark, data_dir), _load_directives(spark, data_dir), *store_tables
    )


def export_into_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requested series into the archived and draft template sheets, and return all their cells."""
    requests = read_table(spark, data_dir, "export_requests")
    output_dir = new_output_dir(spark, "workbook_export")
    merged = series.export_into_workbooks(
        _load_measurements(spark, data_dir),
        requests,
        _read_cells_with_drafts(spark, data_dir),
        output_dir,
    )
    return merge.sheet_values(merged).select(
        *grids.SHEET, *merge.SERIES_KEYS, "variable", "value", "text"
    )


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every sample column in the archive to its standard name."""
    return samples.standardise_column_names(_cells(spark, data_dir))


def merge_key_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys and data columns for merging each archived workbook's samples into its growth sheet."""
    return samples.build_import_plans(_cells(spark, data_dir))


def import_samples_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each archived or draft workbook's samples into its growth sheet, and return all cells of those sheets."""
    return _run_sample_import(spark, data_dir, summarise=False)


def summarise_workbook_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the growth sheets with sample means, standard deviations and counts, and return all their cells."""
    return _run_sample_import(spark, data_dir, summarise=True).drop("rp")


def sheet_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of every archived template column."""
    return review.compute_completeness(_cells(spark, data_dir))


def glossary_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variables with conflicting units across the archived workbooks."""
    return review.find_unit_conflicts(glossary.list_variables(_cells(spark, data_dir)))


def variable_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for the archive's misspelt headers."""
    return review.suggest_names(_cells(spark, data_dir))
