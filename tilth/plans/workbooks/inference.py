"""Type inference for sheet columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.text import parse_as
from tilth.functions.times import to_calendar_date, truncate_to_day
from tilth.functions.values import column
from tilth.operators.joins import lookup
from tilth.plans.workbooks import grids
from tilth.plans.workbooks.grids import NAME_ROW, SHEET, columns_by_name, data_cells

# Standard columns whose kind is fixed and does not need to be inferred.
STANDARD_KINDS = {
    "dataset_id": "integer",
    "number_of_samples": "integer",
    "project_id": "integer",
    "RP": "integer",
    "sampling_location_number": "integer",
    "site_id": "integer",
    "treatment_number": "integer",
    "valuetype_id": "integer",
    "weather_station_id": "integer",
    "date_of_measurement": "date",
    "weather_date": "date",
    "time_of_measurement": "clock",
    "note": "text",
}
_CANDIDATE_KINDS = ("number", "date", "clock")


def infer_kinds(
    cells: DataFrame, header_row: int = NAME_ROW, min_share: float = 1.0
) -> DataFrame:
    """Infer the ``kind`` for each sheet name and column ``name`` across all workbooks.

    A kind must parse at least ``min_share`` of the column's cells. The fallback is ``text``, or null for an empty
    column. ``n_unreadable`` counts the cells that fail to parse as the inferred kind.
    """
    parseable_counts = [
        F.count(parse_as(kind, "text")).alias(kind) for kind in _CANDIDATE_KINDS
    ]
    counts = (
        data_cells(cells, header_row)
        .groupBy(*SHEET, "col_no")
        .agg(F.count("*").alias("n_cells"), *parseable_counts)
    )
    columns = lookup(
        columns_by_name(cells, header_row), counts, [*SHEET, "col_no"]
    ).groupBy("sheet", "name")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_cells", *_CANDIDATE_KINDS)
    ]
    best_match = F.greatest(
        *[
            F.struct(F.col(kind).alias("n"), F.lit(kind).alias("kind"))
            for kind in _CANDIDATE_KINDS
        ]
    )
    meets_threshold = (best_match["n"] > 0) & (
        best_match["n"] >= min_share * F.col("n_cells")
    )
    return columns.agg(F.min("col_no").alias("first_col"), *totals).select(
        "sheet",
        "name",
        "first_col",
        F.when(meets_threshold, best_match["kind"])
        .when(F.col("n_cells") > 0, "text")
        .alias("kind"),
        "n_cells",
        F.when(meets_threshold, F.col("n_cells") - best_match["n"])
        .otherwise(0)
        .alias("n_unreadable"),
    )


def read_inferred(
    cells: DataFrame,
    sheet: str | None,
    header_row: int,
    known_kinds: Mapping[str, str] = STANDARD_KINDS,
) -> DataFrame:
    """Read all columns with :func:`read_sheets`, inferring a lossless kind for any not in ``known_kinds``.

    Null markers such as ``NA`` count as empty cells. An entirely empty column gets Spark's null type, so it takes the
    type of whatever is merged into it. A date column keeps its time component if any value has one.
    """
    cells = grids.drop_null_markers(grids.sheet_cells(cells, sheet), header_row)
    inferred_columns = (
        infer_kinds(cells.withColumn("sheet", F.lit("")), header_row)
        .orderBy("first_col", "name")
        .collect()
    )
    if not inferred_columns:
        raise ValueError(f"Row {header_row} of the sheet {sheet!r} names no column")
    kinds = {
        inferred.name: known_kinds.get(inferred.name, inferred.kind)
        for inferred in inferred_columns
    }
    lossless_kinds = {
        name: {None: "text", "date": "datetime"}.get(kind, kind)
        for name, kind in kinds.items()
    }
    rows = grids.read_sheets(cells, sheet, header_row, lossless_kinds)
    if date_columns := [name for name, kind in kinds.items() if kind == "date"]:
        time_flags = rows.agg(
            *[F.bool_or(column(name) != truncate_to_day(name)) for name in date_columns]
        ).first()
        rows = rows.withColumns(
            {
                name: to_calendar_date(name)
                for name, has_times in zip(date_columns, time_flags)
                if not has_times
            }
        )
    return rows.withColumns(
        {name: F.lit(None) for name, kind in kinds.items() if kind is None}
    )
