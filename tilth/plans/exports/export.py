"""Export stored series to typed sheets according to their value types' directives.

An export reads the store, converts and aggregates the values, and runs one upsert per sheet.
It publishes under ``output``:

* ``<sheet name>``: the merged sheet, which later exports to the same path use as their base;
* ``skipped_variables``: the directives that were not applied, with the reason;
* ``multiplied_keys/<sheet name>``: the keys that received multiple values from one directive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.values import column
from tilth.operators.joins import outer_join
from tilth.operators.upsert import StepwiseUpsert
from tilth.plans.series.directives import (
    MARKER,
    Directive,
    collect_directives,
    directive_table,
    standard_values,
)
from tilth.plans.series.selection import (
    SELECT_ALL,
    Day,
    Selection,
    select_datasets,
    select_series,
)
from tilth.plans.sheets.layout import (
    SAMPLING_POINT_COLUMNS,
    STATION_COLUMNS,
    KeyColumns,
    Sheet,
)
from tilth.session import cleans_up, create_literal_dataframe, staged
from tilth.sources.tables import Table, publish

_SKIPPED_SCHEMA = "valuetype_id bigint, position int, variable string, reason string"


class Measurements(NamedTuple):
    """The three tables of a measurement store, and the marker that identifies directives in its comments."""

    records: DataFrame
    datasets: DataFrame
    valuetypes: DataFrame
    marker: str = MARKER


@cleans_up
def export_series(
    store: Measurements,
    sheets: Sequence[Sheet],
    output: str,
    selection: Selection = SELECT_ALL,
    *,
    overwrite: bool = False,
    daily_only: bool = False,
    min_count: int = 0,
    run: str | None = None,
) -> dict[str, DataFrame]:
    """Export the selected series and return the current rows of every sheet, keyed by sheet name.

    Each variable is routed to the last sheet with a measure of exactly the same name. Sheets with no
    variables are unchanged. ``daily_only`` skips directives without an aggregation. Retrying an
    interrupted export with the same ``run`` name merges only the remaining sheets.
    """
    spark = store.records.sparkSession
    tables = {sheet.name: Table(spark, f"{output}/{sheet.name}") for sheet in sheets}
    routed, skipped = _route_directives(
        _collect_selected_directives(store, selection), sheets, daily_only
    )
    pending_sheets = [
        sheet
        for sheet in sheets
        if routed[sheet.name] and not tables[sheet.name].has(run)
    ]
    directives = [
        directive for sheet in pending_sheets for directive in routed[sheet.name]
    ]

    series = select_series(store.records, store.datasets, selection)
    values = staged(standard_values(series, directives, min_count))
    upserts = {
        sheet.name: _build_sheet_upsert(sheet, routed[sheet.name], values)
        for sheet in pending_sheets
    }

    steps_with_data = {step for upsert in upserts.values() for step in upsert.steps}
    skipped += [
        (directive, "no_data")
        for directive in directives
        if directive.step not in steps_with_data
    ]
    report = [(d.valuetype_id, d.position, d.variable, reason) for d, reason in skipped]
    publish(
        create_literal_dataframe(spark, report, _SKIPPED_SCHEMA).coalesce(1),
        f"{output}/skipped_variables",
        run,
    )

    directives_df = directive_table(spark, directives).select(
        "step", "valuetype_id", "position", "variable"
    )
    target_columns = {directive.step: directive.variable for directive in directives}
    for sheet in pending_sheets:
        table, upsert = tables[sheet.name], upserts[sheet.name]
        if upsert.steps:
            duplicate_keys = directives_df.join(upsert.multiplying_keys(), "step").drop(
                "step"
            )
            publish(duplicate_keys, f"{output}/multiplied_keys/{sheet.name}", run)
            table.publish(
                upsert.merge_into(
                    table.read_or(sheet.typed_rows), target_columns, overwrite
                ),
                run,
            )
    return {sheet.name: tables[sheet.name].read_or(sheet.rows) for sheet in sheets}


def export_valuetype(
    store: Measurements,
    sheets: Mapping[str, DataFrame],
    output: str,
    valuetype: int,
    project: int | None,
    first_day: Day,
    last_day: Day,
    key_columns: KeyColumns = SAMPLING_POINT_COLUMNS,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Export one value type from all sites of a project."""
    selection = Selection(
        valuetype=valuetype, project=project, first_day=first_day, last_day=last_day
    )
    target_sheets = [Sheet(name, rows, key_columns) for name, rows in sheets.items()]
    return export_series(store, target_sheets, output, selection, overwrite=overwrite)


def export_site(
    store: Measurements,
    sheets: Mapping[str, DataFrame],
    output: str,
    site: int,
    project: int | None,
    first_day: Day,
    last_day: Day,
    key_columns: KeyColumns = STATION_COLUMNS,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Export all value types of one site. Pass ``None`` as ``project`` to include all projects."""
    selection = Selection(
        site=site, project=project, first_day=first_day, last_day=last_day
    )
    target_sheets = [Sheet(name, rows, key_columns) for name, rows in sheets.items()]
    return export_series(store, target_sheets, output, selection, overwrite=overwrite)


def preview_changes(
    store: Measurements,
    sheet: Sheet,
    selection: Selection = SELECT_ALL,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Dry-run the daily directives and return the cells they would change.

    ``change`` is ``new_row``, ``fill``, or ``conflict`` (applied only when overwriting).
    Each directive is compared independently with the current sheet.
    """
    directives = _route_directives(
        _collect_selected_directives(store, selection), [sheet], daily_only=True
    )[0][sheet.name]
    values = standard_values(
        select_series(store.records, store.datasets, selection), directives
    )
    values = staged(values.filter(F.isnotnull("value"))).withColumnRenamed(
        "value", "new_value"
    )
    existing_rows = sheet.typed_rows.select(
        *[column(name).alias(role) for role, name in sheet.keys.items()],
        F.map_from_arrays(
            F.lit(sheet.measures), F.array(*map(column, sheet.measures))
        ).alias("cells"),
    )
    change_type = (
        F.when(F.isnull("cells"), "new_row")
        .when(F.isnull("old_value"), "fill")
        .when(F.abs(F.col("old_value") - F.col("new_value")) > tolerance, "conflict")
    )
    return (
        outer_join([values, existing_rows], list(sheet.keys))
        .join(directive_table(values.sparkSession, directives), "step")
        .withColumn("old_value", F.try_element_at("cells", "variable"))
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            "valuetype_id",
            "position",
            "variable",
            "site",
            "level",
            "date",
            "old_value",
            "new_value",
            "change",
        )
    )


def _collect_selected_directives(
    store: Measurements, selection: Selection
) -> list[Directive]:
    valuetypes = store.valuetypes
    if selection.valuetype is not None:
        valuetypes = valuetypes.filter(F.col("valuetype_id") == selection.valuetype)
    elif selection.site is not None:
        site_valuetype_ids = (
            select_datasets(store.datasets, selection).select("valuetype_id").distinct()
        )
        valuetypes = valuetypes.join(site_valuetype_ids, "valuetype_id", "left_semi")
    return collect_directives(valuetypes, store.marker)


def _route_directives(
    directives: Sequence[Directive], sheets: Sequence[Sheet], daily_only: bool
) -> tuple[dict[str, list[Directive]], list[tuple[Directive, str]]]:
    """Return the directives grouped by target sheet name, and the skipped directives with their reasons."""
    sheet_by_measure = {
        measure: sheet for sheet in sheets for measure in sheet.measures
    }
    routed = {sheet.name: [] for sheet in sheets}
    skipped = []
    for directive in directives:
        sheet = sheet_by_measure.get(directive.variable)
        if directive.problem:
            skipped.append((directive, directive.problem))
        elif sheet is None:
            skipped.append((directive, "no_sheet"))
        elif "date" not in sheet.keys:
            skipped.append((directive, "no_date_column"))
        elif sheet.has_unreadable_keys:
            skipped.append((directive, "unreadable_key"))
        elif daily_only and not directive.aggregation:
            skipped.append((directive, "not_daily"))
        else:
            routed[sheet.name].append(directive)
    return routed, skipped


def _build_sheet_upsert(
    sheet: Sheet, directives: Sequence[Directive], values: DataFrame
) -> StepwiseUpsert:
    """Build an upsert from a sheet's standard values, renaming site, date, time and level to its key columns."""
    sheet_values = values.filter(
        F.col("step").isin([directive.step for directive in directives])
    )
    keys = list(sheet.keys.values())
    return StepwiseUpsert(
        sheet_values.select(*sheet.keys, "step", "value").toDF(*keys, "step", "value"),
        keys,
    )
