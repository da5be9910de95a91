"""Sheets as plain Python lists, one workbook at a time, to hold the distributed jobs against."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

from tilth.functions.text import NULL_MARKERS
from tilth.plans.workbooks.grids import NON_TEMPLATE_SHEETS

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def integer(text):
    return int(text) if re.fullmatch(r" *[+-]?[0-9]{1,18} *", text or "") else None


def number(text):
    return float(text) if re.fullmatch(NUMBER_PATTERN, text or "") else None


def date(text):
    try:
        return dt.date.fromisoformat(
            re.match(r" *([0-9]{4}-[0-9]{2}-[0-9]{2})( |\Z)|", text or "")[1] or ""
        )
    except ValueError:
        return None


def clock(text):
    found = re.fullmatch(
        r" *([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) *", text or ""
    )
    return found and int(found[1]) * 3_600 + int(found[2]) * 60 + int(found[3])


def date_time(text):
    if day := date(text):
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(
            seconds=clock(text.lstrip(" ")[10:]) or 0
        )
    return None


def is_blank(text):
    return text is None or text in NULL_MARKERS or math.isinf(number(text) or 0)


# For site, date, time and level: how the key is read, and the names that its column may have.
SERIES_KEYS = [
    (integer, "sampling_location_number", "weather_station_id"),
    (date, "date_of_measurement", "weather_date"),
    (clock, "time_of_measurement"),
    (number, "me_soil_layer_top_depth"),
]


class SuppliedCell(str):
    """The text of a cell that a merge has brought."""


def group_cells_by_workbook(cells):
    """Per workbook and sheet (position and name, in order), the texts by row and column number."""
    books = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    for book, position, sheet, row_no, col_no, text in sorted(
        cells, key=lambda cell: cell[:5]
    ):
        books[book][position, sheet][row_no].update(
            {} if text is None else {col_no: text}
        )
    return books


def parse_data_table(grid, header_row=4):
    """The column names, and the rows as texts by name."""
    places = {}
    for col_no, name in grid.get(header_row, {}).items():
        places.setdefault(name, col_no)
    rows = [
        row
        for row_no, row in grid.items()
        if row_no > header_row and not all(map(is_blank, row.values()))
    ]
    return list(places), [
        {name: row[at] for name, at in places.items() if not is_blank(row.get(at))}
        for row in rows
    ]


def templates(book):
    return {
        sheet: parse_data_table(grid)
        for sheet, grid in book.items()
        if sheet[1] not in NON_TEMPLATE_SHEETS
    }


def key_columns(names, keys):
    """Each key's reader, and its column or ``None``."""
    return [
        (read, next((name for name in choices if name in names), None))
        for read, *choices in keys
    ]


def merge_rows(rows, incoming, keys):
    sides = defaultdict(lambda: ([], []))
    for side, own in enumerate((rows, incoming)):
        for row in own:
            readings = [(read(row.get(name)), row.get(name)) for read, name in keys]
            sides[tuple(text if value is None else value for value, text in readings)][
                side
            ].append(row)
    return [
        new | old
        for olds, news in sides.values()
        for old in olds or [{}]
        for new in news or [{}]
    ]


def unpivot_rows(names, rows, keys):
    """Per row and column that is no key: the keys, the name, the number, other text, and whether it was supplied."""
    variables = [name for name in names if name not in [key for _, key in keys]]
    for row in rows:
        typed = [read(row.get(name)) for read, name in keys]
        for name, text in zip(variables, map(row.get, variables)):
            yield *typed, name, number(text), (
                text if number(text) is None else None
            ), isinstance(text, SuppliedCell)


def apply_export_directives(book, values, keys=SERIES_KEYS):
    """Merge directive by directive. Yields each sheet merged into, its variables merged and its :func:`long_rows`."""
    tables, got = templates(book), defaultdict(set)
    home = {name: sheet for sheet, (names, _) in tables.items() for name in names}
    for (_, _, variable), own in sorted(values.items()):
        names, rows = tables.get(home.get(variable), ([], []))
        columns = [name for _, name in key_columns(names, keys)]
        if columns[1] and variable not in columns:
            cells = ([*zip(columns, row), (variable, row[-1])] for row in own)
            incoming = [
                {
                    name: SuppliedCell(cell)
                    for name, cell in row
                    if name and cell is not None
                }
                for row in cells
            ]
            tables[home[variable]] = names, merge_rows(
                rows, incoming, key_columns(names, keys)
            )
            got[home[variable]].add(variable)
    for sheet, variables in got.items():
        yield sheet, variables, unpivot_rows(
            *tables[sheet], key_columns(tables[sheet][0], keys)
        )


def apply_sample_import(book, factors):
    """The :func:`long_rows` of a workbook's growth sheet after the import of its samples, if they can be imported."""

    def pooled(sheet, header_row):
        tables = [
            parse_data_table(grid, header_row)
            for (_, name), grid in book.items()
            if name == sheet
        ]
        return list(dict.fromkeys(n for names, _ in tables for n in names)), [
            r for _, rows in tables for r in rows
        ]

    def entries(sheet):
        return [
            row
            for (_, name), grid in book.items()
            if name == sheet
            for at, row in grid.items()
            if at > 1
        ]

    (sources, samples), (names, rows) = pooled("Samples", 1), pooled("FINAL_GROWTH", 4)
    renamed = {row[2]: row[1] for row in entries("variables") if 1 in row and 2 in row}
    own = {renamed.get(source, source): source for source in reversed(sources)}
    samples = [
        {name: row.get(source) for name, source in own.items()} for row in samples
    ]
    if "id" in own and any(name == "ids" for _, name in book):
        ids, own["treatment_number"] = {
            row[2]: row.get(1) for row in entries("ids") if 2 in row
        }, own.pop("id")
        samples = [row | {"treatment_number": ids.get(row["id"])} for row in samples]
    shared = [name for name in names if name in own]
    if not {"treatment_number", *factors} <= set(shared):
        return []
    keys = key_columns(
        shared,
        [
            (integer, "treatment_number"),
            (date_time, "date_of_measurement"),
            (integer, "RP"),
        ],
    )
    for row in samples:
        scaled = [
            name
            for name in factors
            if number(row[name]) is not None and name not in [key for _, key in keys]
        ]
        row.update({name: str(number(row[name]) * factors[name]) for name in scaled})
    incoming = [
        {name: row[name] for name in shared if not is_blank(row[name])}
        for row in samples
    ]
    return unpivot_rows(names, merge_rows(rows, incoming, keys), keys)
