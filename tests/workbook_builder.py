"""Builders for minimal workbook files containing synthetic test data."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

Grid = Sequence[Sequence[object]]


def grid_to_xml(grid: Grid) -> str:
    """Serialise rows of text and numbers to sheet XML; ``None`` produces an empty cell."""

    def cell_to_xml(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(cell_to_xml, row))}</row>" for row in grid)


def build_workbook(
    sheets: Mapping[str, Grid | str],
    shared_strings: str = "",
    styles: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file from sheets given as grids or raw row XML. Parts are numbered in reverse sheet order."""

    def build_relationships_xml(targets: Mapping[str, str]) -> str:
        elements = (
            f'<Relationship Id="{part}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{part}"/>'
            for part, rel_type in targets.items()
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{path}"/>'
        for name, path in sheet_paths.items()
    )
    rel_types = dict.fromkeys(sheet_paths.values(), "worksheet") | {
        "strings.xml": "sharedStrings",
        "styles.xml": "styles",
    }
    parts = {
        "_rels/.rels": build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(rel_types),
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/strings.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for name, rows in sheets.items():
        rows_xml = rows if isinstance(rows, str) else grid_to_xml(rows)
        parts[f"xl/{sheet_paths[name]}"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_template_grid(
    names: Sequence[str], *rows: Sequence[object], units: Sequence[str] = ()
) -> Grid:
    """Build a template sheet grid: title, blank row, units, column names, then data rows."""
    return [["title"], [], units, names, *rows]


def build_cell_rows(workbook_id: int, sheets: Mapping[str, Grid]) -> list[tuple]:
    """Flatten sheet grids into cell table rows, skipping ``None`` values."""
    return [
        (workbook_id, sheet_pos, name, row_no, col_no, str(value))
        for sheet_pos, (name, grid) in enumerate(sheets.items(), 1)
        for row_no, row in enumerate(grid, 1)
        for col_no, value in enumerate(row, 1)
        if value is not None
    ]
