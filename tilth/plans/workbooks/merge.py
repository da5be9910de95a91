"""Upsert into thousands of sheets at once, each with its own columns and merge keys.

The sheet *layout* is a DataFrame with one row per named column: ``col_no``, ``name`` and, for merge keys,
``role``. A *keyed row* is a sheet row with one typed column per role (null if the sheet does not use that
role) and a ``texts`` map keyed by column number, whose size is bounded by the sheet width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.text import as_number, parse_as
from tilth.operators.joins import join_on, outer_join
from tilth.operators.ordered import OrderedGroups
from tilth.plans.sheets.layout import SOIL_COLUMNS, WEATHER_COLUMNS, KeyColumns
from tilth.plans.workbooks.grids import NAME_ROW, SHEET, data_cells, drop_null_markers
from tilth.session import staged

KIND_OF_ROLE = {
    "site": "integer",
    "treatment_number": "integer",
    "date": "date",
    "sampled_at": "datetime",
    "time_s": "clock",
    "level": "number",
    "rp": "integer",
}
# Columns identifying where and when a value was measured. Each role uses the first of its names present in the sheet.
SERIES_KEYS = {
    role: [name, WEATHER_COLUMNS.by_role.get(role, name)]
    for role, name in SOIL_COLUMNS.by_role.items()
}
# Unparseable key cells are compared as text, so that "spring" matches neither "autumn" nor an empty cell.
KEYS = [*KIND_OF_ROLE, "unreadable"]


def resolve_series_keys(key_columns: KeyColumns | None) -> dict[str, list[str]]:
    """Return the accepted column names for each role from ``key_columns``, defaulting to ``SERIES_KEYS``."""
    if key_columns is None:
        return SERIES_KEYS
    if len(set(key_columns.by_role.values())) < len(key_columns.by_role):
        raise ValueError("Site, date, time and level need columns of their own")
    return {role: [name] for role, name in key_columns.by_role.items()}


def with_roles(
    columns: DataFrame, names_by_role: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a layout by assigning roles to the sheets' named columns, given the accepted names for each role."""
    role_and_rank_by_name = {
        name: (role, names.index(name))
        for role, names in names_by_role.items()
        for name in names
    }
    role, rank = (
        F.coalesce(
            *[
                F.when(F.col("name") == name, entry[i])
                for name, entry in role_and_rank_by_name.items()
            ]
        )
        for i in (0, 1)
    )
    return columns.withColumn(
        "role", F.when(rank == F.min(rank).over(Window.partitionBy(*SHEET, role)), role)
    )


def is_unreadable_key() -> Column:
    """Return a predicate matching key cells whose ``text`` cannot be parsed as the kind their ``role`` requires."""
    parse_failures = [
        F.when(F.col("role") == role, parse_as(kind, "text").isNull())
        for role, kind in KIND_OF_ROLE.items()
    ]
    return F.coalesce(*parse_failures, F.lit(False))


def parse_row_keys(cells: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
    """Group cells with ``role`` and ``text`` by ``row_id_columns`` and parse the keys. Unparseable keys are null."""
    raw_keys = cells.groupBy(*row_id_columns).agg(*_key_text_aggregates())
    return raw_keys.withColumns(
        {role: parse_as(kind, role) for role, kind in KIND_OF_ROLE.items()}
    )


def build_keyed_rows(cells: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
    """Aggregate cells with ``col_no``, ``role`` and ``text`` into keyed rows, identified by ``row_id_columns``."""
    rows = cells.groupBy(*SHEET, *row_id_columns).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("text"), F.struct("col_no", "text")))
        ).alias("texts"),
        *_key_text_aggregates(),
    )
    parsed_keys = {role: parse_as(kind, role) for role, kind in KIND_OF_ROLE.items()}
    unparseable_keys = [
        F.when(value.isNull(), F.concat(F.lit(f"{role}="), role))
        for role, value in parsed_keys.items()
    ]
    return rows.withColumns(
        {**parsed_keys, "unreadable": F.concat_ws("\n", *unparseable_keys)}
    )


def read_existing_rows(cells: DataFrame, layout: DataFrame) -> DataFrame:
    """Read the sheets in ``layout`` as keyed rows with ``row_no``. Null markers such as ``NA`` count as empty cells."""
    non_empty_cells = data_cells(
        drop_null_markers(_filter_to_layout_sheets(cells, layout))
    )
    return build_keyed_rows(
        join_on(non_empty_cells, layout, [*SHEET, "col_no"], "left"), ["row_no"]
    )


def merge_rows(
    cells: DataFrame,
    existing: DataFrame,
    incoming: DataFrame,
    layout: DataFrame,
    overwrite: bool,
) -> DataFrame:
    """Upsert keyed rows with the semantics of :mod:`tilth.operators.upsert` and return the sheets as a cell table.

    ``incoming`` needs a ``source`` column to distinguish rows with the same key. Each sheet keeps its header and its
    data is sorted by key; a row with no values gets one empty cell. Cells also include their column's
    ``variable_name`` and ``role``. ``origin`` is ``sheet`` for existing cells and ``new`` otherwise.
    """
    sides = [
        existing.withColumnRenamed("texts", "old"),
        incoming.withColumnRenamed("texts", "new"),
    ]
    nulls_last = [
        expr for role in KIND_OF_ROLE for expr in (F.isnull(role), F.col(role))
    ]
    sort_key = F.struct(*nulls_last, "unreadable", "row_no", "source")
    merged = staged(
        outer_join(sides, [*SHEET, *KEYS]).select(
            *SHEET, sort_key.alias("place"), "old", "new"
        )
    )
    numbered = OrderedGroups(merged, SHEET, ["place"]).with_running_sum(
        merged, "number", F.lit(1)
    )
    headers = _filter_to_layout_sheets(
        cells.filter((F.col("row_no") <= NAME_ROW) & F.isnotnull("text")), layout
    )
    headers = headers.select(
        *SHEET, "row_no", "col_no", "text", F.lit("sheet").alias("origin")
    )
    headers = join_on(
        headers,
        layout.withColumnRenamed("name", "variable_name"),
        [*SHEET, "col_no"],
        "left",
    )
    return _resolve_cell_conflicts(numbered, layout, overwrite).unionByName(headers)


def sheet_values(merged: DataFrame) -> DataFrame:
    """Reshape the output of :func:`merge_rows` to one row per sheet row and ``variable`` (a named non-key column).

    Each row has the typed keys by role, and the cell content in ``value`` if numeric or in ``text`` otherwise.
    ``filled`` indicates whether the merge supplied the content.
    """
    variables = merged.filter(
        (F.col("row_no") == NAME_ROW) & F.isnotnull("variable_name") & F.isnull("role")
    )
    variables = variables.select(
        *SHEET, "col_no", F.col("variable_name").alias("variable")
    )
    cell_map = F.map_from_entries(
        F.collect_list(F.struct("col_no", F.struct("text", "origin")))
    ).alias("cells")
    rows = (
        merged.filter(F.col("row_no") > NAME_ROW)
        .groupBy(*SHEET, "row_no")
        .agg(cell_map, *_key_text_aggregates())
    )
    rows = rows.withColumns(
        {role: parse_as(kind, role) for role, kind in KIND_OF_ROLE.items()}
    )
    text, origin = (
        F.try_element_at("cells", "col_no")[field] for field in ("text", "origin")
    )
    return join_on(rows, variables, SHEET).select(
        *SHEET,
        "row_no",
        *KIND_OF_ROLE,
        "variable",
        as_number(text).alias("value"),
        F.when(as_number(text).isNull(), text).alias("text"),
        (text.isNotNull() & (origin == "new")).alias("filled"),
    )


def _key_text_aggregates() -> list[Column]:
    return [
        F.max(F.when(F.col("role") == role, F.col("text"))).alias(role)
        for role in KIND_OF_ROLE
    ]


def _filter_to_layout_sheets(cells: DataFrame, layout: DataFrame) -> DataFrame:
    return join_on(cells, layout.select(SHEET).distinct(), SHEET, "left_semi")


def _resolve_cell_conflicts(
    rows: DataFrame, layout: DataFrame, overwrite: bool
) -> DataFrame:
    """Select the ``old`` or ``new`` value for each cell. Key cells keep their original text even when overwriting."""
    sides = ("old", "new")
    empty_array = F.array().cast("array<int>")
    col_nos = F.array_union(
        *[F.coalesce(F.map_keys(side), empty_array) for side in sides]
    )
    cells = rows.select(
        *SHEET, "number", *sides, F.explode_outer(col_nos).alias("col_no")
    ).fillna({"col_no": 1})
    cells = cells.withColumns(
        {side: F.try_element_at(side, "col_no") for side in sides}
    )
    use_new = F.isnull("old") | (
        F.lit(overwrite) & F.isnull("role") & F.isnotnull("new")
    )
    return join_on(cells, layout, [*SHEET, "col_no"], "left").select(
        *SHEET,
        (F.col("number") + NAME_ROW).cast("int").alias("row_no"),
        "col_no",
        F.col("name").alias("variable_name"),
        "role",
        F.when(use_new, F.col("new")).otherwise(F.col("old")).alias("text"),
        F.when(use_new, "new").otherwise("sheet").alias("origin"),
    )
