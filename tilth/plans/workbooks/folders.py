"""Run the per-workbook jobs on a folder of files instead of a cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.exports.export import Measurements
from tilth.plans.sheets.layout import KeyColumns
from tilth.plans.workbooks import series
from tilth.session import cleans_up, staged
from tilth.sources import workbooks
from tilth.sources.tables import publish


def read_cells(
    spark: SparkSession, folder: str, output: str, register: DataFrame | None = None
) -> DataFrame:
    """Decode each file once into a staged cell table that any per-workbook job can consume.

    ``<output>/workbooks`` maps each ``workbook_id`` to its file, and ``<output>/rejected_files`` lists
    the unreadable files.
    """
    inbox = workbooks.list_workbooks(spark, folder, register)
    decoded = staged(workbooks.decode_workbooks(inbox))
    publish(inbox.entries.select("workbook_id", "path"), f"{output}/workbooks")
    publish(workbooks.get_unreadable_files(decoded), f"{output}/rejected_files")
    return workbooks.get_readable_cells(decoded)


@cleans_up
def fill_folder(
    store: Measurements,
    folder: str,
    output: str,
    key_columns: KeyColumns | None = None,
    *,
    register: DataFrame | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Populate each file's template sheets with the stored series for the sites and dates it references.

    The merged sheets are published and returned as in :func:`tilth.plans.workbooks.series.export_into_workbooks`.
    The reports from that function and :func:`read_cells` are written alongside them. Input files are not modified.
    """
    cells = read_cells(store.records.sparkSession, folder, output, register)
    return series.export_into_workbooks(
        store, None, cells, output, overwrite, key_columns
    )
