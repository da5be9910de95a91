"""Sheet validation and CSV export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tilth.functions.values import column
from tilth.operators.columns import format_dates_and_times, union_tagged
from tilth.operators.ordered import sorted_with_position
from tilth.operators.upsert import find_duplicate_keys
from tilth.sources.tables import CsvTable


class CsvExport(NamedTuple):
    """The result of a CSV export: a ``folder`` containing only its files, and the ``rows`` read back from them."""

    folder: str
    rows: DataFrame


def export_csv(
    sheet: DataFrame,
    keys: Sequence[str],
    path: str,
    clock_columns: Sequence[str] = ("time_of_measurement",),
) -> CsvExport:
    """Publish a sheet as a new version of the CSV table at ``path``, with rows sorted by key and numbered.

    The remaining columns break ties and nulls sort last, so the output is deterministic.
    """
    sort_cols = [
        column(name).asc_nulls_last() for name in dict.fromkeys([*keys, *sheet.columns])
    ]
    formatted = format_dates_and_times(
        sorted_with_position(sheet, sort_cols), clock_columns
    )
    table = CsvTable(sheet.sparkSession, path)
    rows = table.publish(formatted)
    return CsvExport(table.versions()[-1].path, rows)


def report_duplicate_keys(
    sheets: Mapping[str, tuple[DataFrame, Mapping[str, str]]],
) -> DataFrame:
    """Return a combined report of the duplicate keys in each sheet.

    Each sheet is paired with a mapping from the report's key columns to its own column names.
    """
    reports = {
        name: find_duplicate_keys(df, list(key_mapping.values())).toDF(
            *key_mapping, "n_rows", "n_variants"
        )
        for name, (df, key_mapping) in sheets.items()
    }
    return union_tagged(reports, "sheet")
