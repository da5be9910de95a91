"""Export stored series into the template sheets of every workbook."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.text import parse_as
from tilth.functions.times import format_time_of_day, to_calendar_date
from tilth.operators.columns import computed_once, union_all
from tilth.operators.joins import join_on, lookup
from tilth.operators.upsert import StepwiseUpsert
from tilth.plans.exports.export import Measurements
from tilth.plans.series.directives import (
    Directive,
    collect_directives,
    directive_table,
    standard_values,
)
from tilth.plans.series.rollup import SORT_BASED_AGGREGATIONS
from tilth.plans.series.selection import attach_metadata, select_days
from tilth.plans.sheets.layout import KeyColumns
from tilth.plans.workbooks import grids, merge, routing
from tilth.plans.workbooks.grids import SHEET
from tilth.session import cleans_up, staged
from tilth.sources.tables import publish, read_parquet

_ROLES = list(merge.SERIES_KEYS)
_REQUEST_JOIN_KEYS = ["project_id", "site_id", "valuetype_id"]


@cleans_up
def export_into_workbooks(
    store: Measurements,
    requests: DataFrame | None,
    cells: DataFrame,
    output: str,
    overwrite: bool = False,
    key_columns: KeyColumns | None = None,
) -> DataFrame:
    """Upsert the requested series into each workbook, and publish the affected sheets as ``<output>/cells``.

    A request specifies a ``workbook_id``, ``first_day`` and ``last_day``, a ``site_id`` or a ``valuetype_id`` or both,
    and optionally a ``project_id``. A record selected by several requests of one workbook is counted once. If
    ``requests`` is None, each workbook requests every site in its sheets, from that site's first to last date there.

    In each workbook a variable is routed to the last template sheet with that column, blank or not, and merged on
    whichever of site, date, time and level that sheet has, with the same semantics as :mod:`tilth.operators.upsert`.
    Key column names come from ``key_columns``, and default to the usual soil and weather sheet names.

    Everything skipped is reported under ``output``: ``empty_requests`` lists requests that match no dataset,
    ``skipped_variables`` the skipped variables of the requested value types with their reasons, ``unfilled_sheets``
    the sheets that have a variable but received no rows, and ``multiplied_keys`` the keys that received several
    values from one directive. ``merged_variables`` lists the variables merged into each sheet.
    """
    spark = cells.sparkSession
    directives = collect_directives(store.valuetypes, store.marker)
    directives_df = directive_table(spark, directives)
    key_names = merge.resolve_series_keys(key_columns)
    headers = staged(
        grids.template_cells(cells).filter(F.col("row_no") == grids.NAME_ROW)
    )
    layout = staged(merge.with_roles(grids.columns_by_name(headers), key_names))
    if requests is None:
        requests = staged(_build_site_requests(cells, layout))
    routes = staged(
        _build_routes(headers, layout, directives).join(directives_df, "variable")
    )
    valid_routes = routes.filter(
        F.isnull("problem") & F.isnull("role") & F.isnotnull("date_at")
    )

    matched_requests = staged(_match_requests_to_datasets(requests, store.datasets))
    routable_requests = join_on(
        matched_requests, valid_routes, ["workbook_id", "valuetype_id"], "left_semi"
    )
    values = _compute_workbook_values(
        staged(_load_requested_series(store, routable_requests)), directives
    )
    merge_keys = [
        F.when(F.isnotnull(f"{role}_at"), F.col(role)).alias(role) for role in _ROLES
    ]
    values = staged(
        join_on(values, valid_routes, ["workbook_id", "step"]).select(
            *SHEET, *merge_keys, "step", "value"
        )
    )
    upsert = StepwiseUpsert(values, [*SHEET, *_ROLES])
    exported_steps = staged(values.select(*SHEET, "step").distinct())

    requested_directives = _get_requested_directives(
        requests, matched_requests, directives_df, routes, exported_steps
    )
    variables = directives_df.select("step", "variable")
    reports = {
        "empty_requests": requests.join(
            matched_requests.select("request_no").distinct(), "request_no", "left_anti"
        ),
        "skipped_variables": routing.find_skipped_directives(
            requested_directives, headers, directives, key_names["date"]
        ),
        "unfilled_sheets": routes.select(SHEET).subtract(exported_steps.select(SHEET)),
        "multiplied_keys": upsert.multiplying_keys()
        .join(variables, "step")
        .drop("step"),
        "merged_variables": exported_steps.join(variables, "step")
        .drop("step")
        .distinct(),
    }
    for name, report in reports.items():
        publish(report, f"{output}/{name}")
    layout = join_on(layout, exported_steps, SHEET, "left_semi")
    existing = merge.read_existing_rows(cells, layout)
    incoming = _to_keyed_rows(upsert.offers(), valid_routes, overwrite)
    return publish(
        merge.merge_rows(cells, staged(existing), staged(incoming), layout, overwrite),
        f"{output}/cells",
    )


def read_exported_values(spark: SparkSession, output: str) -> DataFrame:
    """Return :func:`tilth.plans.workbooks.merge.sheet_values` for the variables merged by a completed export."""
    values = merge.sheet_values(read_parquet(spark, f"{output}/cells"))
    return join_on(
        values,
        read_parquet(spark, f"{output}/merged_variables"),
        [*SHEET, "variable"],
        "left_semi",
    )


def _build_site_requests(cells: DataFrame, layout: DataFrame) -> DataFrame:
    key_cells = join_on(
        grids.data_cells(cells),
        layout.filter(F.col("role").isin("site", "date")),
        [*SHEET, "col_no"],
    )
    site_rows = merge.parse_row_keys(key_cells, [*SHEET, "row_no"]).filter(
        F.isnotnull("site")
    )
    date_bounds = F.min("date").alias("first_day"), F.max("date").alias("last_day")
    null_filters = dict.fromkeys(
        ("project_id", "valuetype_id"), F.lit(None).cast("bigint")
    )
    requests = site_rows.groupBy("workbook_id", F.col("site").alias("site_id")).agg(
        *date_bounds
    )
    return requests.withColumns(
        {**null_filters, "request_no": F.monotonically_increasing_id()}
    )


def _build_routes(
    headers: DataFrame, layout: DataFrame, directives: Sequence[Directive]
) -> DataFrame:
    """Return each variable's target column and ``role``, with the sheet's key column numbers as ``<role>_at``."""
    key_positions = [
        F.max(F.when(F.col("role") == role, F.col("col_no"))).alias(f"{role}_at")
        for role in _ROLES
    ]
    return (
        routing.find_columns(headers, {directive.variable for directive in directives})
        .join(layout.drop("name"), [*SHEET, "col_no"])
        .join(layout.groupBy(*SHEET).agg(*key_positions), SHEET)
    )


def _match_requests_to_datasets(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Join requests to datasets. Each dataset is exploded into all its valid key combinations to allow an equi-join."""
    key_combinations = [
        F.struct(
            *[
                F.when(F.lit(is_included), F.col(name)).alias(name)
                for name, is_included in zip(_REQUEST_JOIN_KEYS, key_mask)
            ]
        )
        for key_mask in itertools.product((True, False), repeat=len(_REQUEST_JOIN_KEYS))
        if any(key_mask[1:])
    ]
    join_key = F.explode(F.array_distinct(F.array(*key_combinations))).alias("way")
    keyed_datasets = datasets.filter(F.isnotnull("site_id")).select(
        "dataset_id", "valuetype_id", join_key
    )
    date_range = F.struct("first_day", "last_day").alias("days")
    keyed_requests = requests.filter("first_day <= last_day").withColumn(
        "way", F.struct(*_REQUEST_JOIN_KEYS)
    )
    return (
        keyed_requests.select("request_no", "workbook_id", date_range, "way")
        .join(keyed_datasets, "way")
        .drop("way")
    )


def _load_requested_series(
    store: Measurements, matched_requests: DataFrame
) -> DataFrame:
    """Load the series for the requested datasets and dates, with each record once per requesting workbook."""
    periods = staged(_remove_period_overlaps(matched_requests))
    date_bounds = periods.agg(F.min("first_day"), F.max("last_day")).first()
    records = (
        select_days(store.records, *date_bounds)
        .select("dataset_id", "time", "value")
        .join(periods, "dataset_id")
    )
    records = records.filter(
        to_calendar_date("time").between(F.col("first_day"), F.col("last_day"))
    ).drop("first_day", "last_day")
    return attach_metadata(
        records, store.datasets.join(periods, "dataset_id", "left_semi")
    )


def _remove_period_overlaps(matched_requests: DataFrame) -> DataFrame:
    """Trim each period to exclude days covered by an earlier period for the same workbook and dataset."""
    window = Window.partitionBy("workbook_id", "dataset_id").orderBy("days")
    max_previous_end = F.max("days.last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = F.greatest("days.first_day", F.date_add(max_previous_end, 1)).alias(
        "first_day"
    )
    return matched_requests.select(
        "workbook_id", "dataset_id", first_day, "days.last_day"
    ).filter("first_day <= last_day")


def _compute_workbook_values(
    series: DataFrame, directives: Sequence[Directive]
) -> DataFrame:
    """Compute standard values per workbook. Sort-based aggregations run separately so only their records are sorted."""
    hash_based = [
        directive
        for directive in directives
        if directive.aggregation not in SORT_BASED_AGGREGATIONS
    ]
    sort_based = [
        directive
        for directive in directives
        if directive.aggregation in SORT_BASED_AGGREGATIONS
    ]
    return union_all(
        standard_values(series, group, by=["workbook_id"])
        for group in (hash_based, sort_based)
    )


def _get_requested_directives(
    requests: DataFrame,
    matched_requests: DataFrame,
    directives_df: DataFrame,
    routes: DataFrame,
    exported_steps: DataFrame,
) -> DataFrame:
    """Return the directives of each workbook's requested value types. Only routed directives were checked for data."""
    valuetype_keys = ["workbook_id", "valuetype_id"]
    step_keys = ["workbook_id", "step"]
    requested_directives = (
        requests.select(valuetype_keys)
        .union(matched_requests.select(valuetype_keys))
        .distinct()
        .join(directives_df, "valuetype_id")
    )
    outcomes = routes.select(*step_keys, "role", "date_at").join(
        exported_steps.select(*step_keys, "sheet"), step_keys, "left"
    )
    is_empty = F.isnotnull("date_at") & F.isnull("sheet")
    return lookup(requested_directives, outcomes, step_keys).select(
        *valuetype_keys,
        "position",
        "variable",
        F.coalesce("problem", F.when(F.isnotnull("role"), "key_column")).alias(
            "problem"
        ),
        F.when(~is_empty, True).alias("has_data"),
    )


def _to_keyed_rows(updates: DataFrame, routes: DataFrame, overwrite: bool) -> DataFrame:
    """Convert keys and candidate values to cells, keeping the first value per cell, or the last when overwriting."""

    def build_cell(col_no: Column, text: Column) -> Column:
        return F.struct(col_no.alias("col_no"), text.cast("string").alias("text"))

    column_by_step = F.map_from_entries(
        F.collect_list(F.struct("step", "col_no"))
    ).alias("column_of")
    targets = routes.groupBy(*SHEET, *[f"{role}_at" for role in _ROLES]).agg(
        column_by_step
    )
    candidates = F.reverse("offers") if overwrite else F.col("offers")
    candidate_cells = F.transform(
        candidates,
        lambda candidate: build_cell(
            F.element_at("column_of", candidate["step"]), candidate["value"]
        ),
    )
    deduplicated_cells = F.filter(
        "offered",
        lambda cell, index: F.array_position("offered.col_no", cell["col_no"])
        == index + 1,
    )
    formatted_keys = {role: F.col(role) for role in _ROLES} | {
        "time_s": format_time_of_day("time_s")
    }
    key_cells = F.array(
        *[
            build_cell(F.col(f"{role}_at"), text)
            for role, text in formatted_keys.items()
        ]
    )
    text_by_column = F.map_from_entries(
        F.concat(
            F.filter("key_cells", lambda cell: cell["text"].isNotNull()),
            deduplicated_cells,
        )
    )
    unused_keys = {
        role: parse_as(kind, F.lit(""))
        for role, kind in merge.KIND_OF_ROLE.items()
        if role not in _ROLES
    }
    return (
        lookup(updates, targets, SHEET)
        .transform(computed_once, key_cells=key_cells)
        .withColumn("offered", candidate_cells)
        .select(
            *SHEET,
            *_ROLES,
            F.col("offers").alias("source"),
            text_by_column.alias("texts"),
        )
        .withColumns({**unused_keys, "unreadable": F.lit("")})
    )
