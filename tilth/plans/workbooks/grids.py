"""Reading sheets out of a cell table.

A *cell table* has ``workbook_id``, ``sheet_pos``, ``sheet``, ``row_no``, ``col_no`` and ``text``, with
positions counted from 1 and null text for an empty cell. In a *template sheet*, row 3 holds units,
row 4 variable names, and the data follow. Columns and their order differ between workbooks, so
headers are joined to cells as data and no sheet is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tilth.functions.text import is_blank, is_number, parse_as
from tilth.operators.joins import join_on, resolve_mapping
from tilth.session import staged

SHEET = ["workbook_id", "sheet_pos", "sheet"]
UNIT_ROW, NAME_ROW = 3, 4
NON_TEMPLATE_SHEETS = (
    "ReadMe",
    "Glossary",
    "Dictionary",
    "Samples",
    "variables",
    "ids",
)
_KIND_OF_TYPE = {
    IntegralType: "integer",
    FractionalType: "number",
    DateType: "date",
    TimestampNTZType: "datetime",
}


def with_drafts(archive: DataFrame, drafts: DataFrame) -> DataFrame:
    """The cells of the archived workbooks, and of the drafts that the archive does not hold yet."""
    return archive.unionByName(
        join_on(
            drafts,
            archive.select("workbook_id").distinct(),
            ["workbook_id"],
            "left_anti",
        )
    )


def drop_null_markers(cells: DataFrame, header_row: int = NAME_ROW) -> DataFrame:
    """Leave out the cells below the header rows that only say that there is no value, such as ``NA``."""
    return cells.filter((F.col("row_no") <= header_row) | ~is_blank("text"))


def template_cells(
    cells: DataFrame, excluded: Collection[str] = NON_TEMPLATE_SHEETS
) -> DataFrame:
    """The cells of all sheets but the excluded ones."""
    return cells.filter(~F.col("sheet").isin(*excluded))


def sheet_cells(cells: DataFrame, sheet: str | None) -> DataFrame:
    """The cells of the sheets with this name, or of each workbook's first sheet for ``None``."""
    return cells.filter(
        F.col("sheet_pos") == 1 if sheet is None else F.col("sheet") == sheet
    )


def header_cells(cells: DataFrame, header_row: int = NAME_ROW) -> DataFrame:
    """The ``col_no`` and ``name`` of every filled cell in the header rows."""
    filled = cells.filter((F.col("row_no") == header_row) & F.isnotnull("text"))
    return filled.select(*SHEET, "col_no", F.col("text").alias("name"))


def columns_by_name(cells: DataFrame, header_row: int = NAME_ROW) -> DataFrame:
    """The ``col_no`` of every ``name`` in each sheet; of a repeated name the leftmost counts."""
    return (
        header_cells(cells, header_row)
        .groupBy(*SHEET, "name")
        .agg(F.min("col_no").alias("col_no"))
    )


def data_cells(cells: DataFrame, header_row: int = NAME_ROW) -> DataFrame:
    """The filled cells below the header rows."""
    return cells.filter((F.col("row_no") > header_row) & F.isnotnull("text")).select(
        *SHEET, "row_no", "col_no", "text"
    )


def union_sheets(cells: DataFrame, sheet: str, header_row: int = NAME_ROW) -> DataFrame:
    """Each workbook's sheets of one name as a single sheet without blanks, in the place of the first.

    The rows of a later sheet follow below, under the columns of the same names. Its other columns go to the right.
    """
    cells = staged(
        drop_null_markers(sheet_cells(cells, sheet), header_row).filter(
            F.isnotnull("text")
        )
    )
    in_order = Window.partitionBy("workbook_id").orderBy("sheet_pos")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    extents = cells.groupBy(*SHEET).agg(
        F.max("row_no").alias("down"), F.max("col_no").alias("right")
    )
    shifts = {
        name: F.zeroifnull(F.sum(name).over(earlier)).cast("int")
        for name in ("down", "right")
    }
    moves = extents.withColumns(
        {**shifts, "first_pos": F.first("sheet_pos").over(in_order)}
    )
    if moves.filter("right > 0").isEmpty():
        return cells
    row_no = F.col("row_no")
    shifted = F.col("col_no") + F.col("right")
    place = (
        F.min(shifted).over(Window.partitionBy("workbook_id", "name")).alias("place")
    )
    places = join_on(columns_by_name(cells, header_row), moves, SHEET).select(
        *SHEET, "col_no", place
    )
    return staged(
        join_on(join_on(cells, moves, SHEET), places, [*SHEET, "col_no"], "left")
        .withColumn("place", F.coalesce("place", shifted))
        .filter((row_no > header_row) | (F.col("place") == shifted))
        .withColumn(
            "row_no",
            F.when(row_no > header_row, row_no + F.col("down")).otherwise(row_no),
        )
        .withColumns({"sheet_pos": F.col("first_pos"), "col_no": F.col("place")})
        .select(cells.columns)
    )


def column_factors(unit_factors: DataFrame) -> DataFrame:
    """The ``factor`` in force for a ``workbook_id``, ``sheet`` and column ``name``: the last entry's, if it has one."""
    entries = unit_factors.withColumnRenamed("variable_name", "name")
    return resolve_mapping(
        entries, ["workbook_id", "sheet", "name"], "factor", ["entry_no"]
    ).dropna()


def schema_to_kinds(
    schema: StructType, clock_columns: Collection[str | None] = ()
) -> dict[str, str]:
    """How to read text into each column of a typed table, for :func:`read_sheets`."""

    def kind(field: StructField) -> str:
        by_type = next(
            (
                kind
                for family, kind in _KIND_OF_TYPE.items()
                if isinstance(field.dataType, family)
            ),
            "text",
        )
        return "clock" if field.name in clock_columns and by_type != "text" else by_type

    return {field.name: kind(field) for field in schema}


def read_sheets(
    cells: DataFrame, sheet: str | None, header_row: int, schema: Mapping[str, str]
) -> DataFrame:
    """The sheets of one name in all workbooks as one typed table, with a row per non-empty sheet row.

    ``schema`` maps column names to kinds: ``integer``, ``number``, ``date``, ``clock``, ``datetime``,
    ``timestamp`` or ``text``. Missing columns, infinite numbers and unreadable cells are null, and ``bad_cells``
    counts the last.
    """
    cells = sheet_cells(cells, sheet)
    wanted = columns_by_name(cells, header_row).filter(F.col("name").isin(*schema))
    texts = {name: f"_text_{number}" for number, name in enumerate(schema)}
    rows = join_on(
        data_cells(cells, header_row), wanted, [*SHEET, "col_no"], "left"
    ).groupBy(*SHEET, "row_no")
    rows = rows.agg(
        *[
            F.max(F.when(F.col("name") == name, F.col("text"))).alias(texts[name])
            for name in schema
        ]
    )
    typed = {name: parse_as(kind, texts[name]) for name, kind in schema.items()}
    readable = {name: value.isNotNull() for name, value in typed.items()}
    readable |= {
        name: is_number(texts[name])
        for name, kind in schema.items()
        if kind == "number"
    }
    unreadable = [
        (F.isnotnull(texts[name]) & ~readable[name]).cast("int") for name in schema
    ]
    return rows.select(
        "workbook_id",
        "sheet_pos",
        "row_no",
        *[value.alias(name) for name, value in typed.items()],
        sum(unreadable, F.lit(0)).alias("bad_cells"),
    )


def read_mappings(
    cells: DataFrame, sheet: str | None, withdrawable: bool = False
) -> DataFrame:
    """Each workbook's mapping sheet as ``source`` and ``target``.

    Below a title row, column 1 holds the target and column 2 the source. The last row for a source wins.
    Incomplete rows are ignored, unless a mapping is ``withdrawable`` by a later row without a target.
    """
    sides = [
        F.max(F.when(F.col("col_no") == n, F.col("text"))).alias(s)
        for n, s in ((1, "target"), (2, "source"))
    ]
    pairs = (
        data_cells(sheet_cells(cells, sheet), header_row=1)
        .groupBy(*SHEET, "row_no")
        .agg(*sides)
    )
    pairs = pairs if withdrawable else pairs.dropna()
    return resolve_mapping(
        pairs, ["workbook_id", "source"], "target", ["sheet_pos", "row_no"]
    )


def build_outline(
    decoded: DataFrame, last_row: int = NAME_ROW, whole_sheets: Collection[str] = ()
) -> DataFrame:
    """Reduce decoded files to the cells down to ``last_row``, and those of some ``whole_sheets``.

    All other cells of a sheet become one with empty text in their last row and column; ``n_cells`` counts them.
    """
    kept = (F.col("row_no") <= last_row) | F.col("sheet").isin(*whole_sheets)
    cell = F.when(kept, F.struct("row_no", "col_no", "text")).alias("cell")
    groups = decoded.groupBy(*SHEET, "path", "problem", cell).agg(
        F.max("row_no").alias("row_no"),
        F.max("col_no").alias("col_no"),
        F.count("text").alias("n_cells"),
    )
    return groups.withColumn(
        "text", F.coalesce("cell.text", F.when(F.col("n_cells") > 0, ""))
    ).drop("cell")


def list_sheets(outlined: DataFrame) -> DataFrame:
    """The sheets of an :func:`outline` with their extent; an unreadable file has one row at position 0."""
    filled = F.isnotnull("text")
    return outlined.groupBy("workbook_id", "path", "sheet_pos", "sheet").agg(
        F.when(F.col("sheet_pos") > 0, F.sum("n_cells")).alias("n_cells"),
        F.max(F.when(filled, F.col("row_no"))).alias("last_row"),
        F.max(F.when(filled, F.col("col_no"))).alias("last_col"),
    )
