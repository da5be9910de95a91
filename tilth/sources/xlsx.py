"""Decode XLSX files into raw cells, the only step of reading a workbook that Spark has no built-in for.

This module runs on the executors and depends on nothing else in the package.
"""

from __future__ import annotations

import io
import itertools
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

RAW_CELL_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "path": pa.string(),
        "sheet_pos": pa.int32(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_type": pa.string(),
        "stored": pa.string(),
        "format_id": pa.int32(),
        "format_code": pa.string(),
        "from_1904": pa.bool_(),
        "problem": pa.string(),
    }
)
_MAX_CELLS_PER_BATCH = 100_000
# Exceptions raised when reading a truncated, non-XLSX, encrypted or malformed file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``workbook_id``, ``path`` and ``content`` into ``RAW_CELL_SCHEMA`` rows.

    An empty sheet yields one row with a null ``stored`` value. A file that cannot be fully
    parsed yields a single row, with sheet position 0 and the error message in ``problem``.
    """
    for batch in batches:
        for workbook_id, path, content in zip(
            batch["workbook_id"], batch["path"], batch["content"]
        ):
            file_info = (workbook_id.as_py(), path.as_py())
            try:
                cell_batches = _iter_record_batches(file_info, content)
                first_batch, num_remaining = next(cell_batches), sum(
                    1 for _ in cell_batches
                )
            except _CORRUPT_FILE_ERRORS as error:
                yield _to_record_batch(
                    [(*file_info, 0, *[None] * 8, f"{type(error).__name__}: {error}")]
                )
            else:
                # Parse a multi-batch file a second time instead of buffering it in memory during validation.
                yield from (
                    _iter_record_batches(file_info, content)
                    if num_remaining
                    else [first_batch]
                )


def _iter_record_batches(
    file_info: tuple, content: pa.BinaryScalar
) -> Iterator[pa.RecordBatch]:
    rows = ((*file_info, *cell, None) for cell in _cells(content.as_py() or b""))
    while chunk := list(itertools.islice(rows, _MAX_CELLS_PER_BATCH)):
        yield _to_record_batch(chunk)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(values) for values in zip(*rows)], schema=RAW_CELL_SCHEMA
    )


def _cells(content: bytes) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        parts = dict(rels.values())
        styles = ElementTree.fromstring(
            archive.read(parts["styles"]) if "styles" in parts else "<absent/>"
        )
        shared_strings = (
            list(_iter_shared_strings(archive, parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )
        format_codes = {
            int(f.attrib["numFmtId"]): f.get("formatCode")
            for f in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        format_ids = dict(
            enumerate(
                int(style.get("numFmtId", 0))
                for style in styles.iterfind("{*}cellXfs/{*}xf")
            )
        )
        from_1904 = any(
            setting.get("date1904") in ("1", "true")
            for setting in workbook.iterfind("{*}workbookPr")
        )
        sheets = workbook.findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the file holds no sheets")
        for sheet_pos, sheet in enumerate(sheets, 1):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            with archive.open(rels[attributes["id"]][1]) as sheet_file:
                values = _values(sheet_file, shared_strings)
                for *cell, style_index in itertools.chain(
                    [next(values, (1, 1, None, None, 0))], values
                ):
                    format_id = format_ids.get(style_index, 0)
                    yield sheet_pos, attributes[
                        "name"
                    ], *cell, format_id, format_codes.get(format_id), from_1904


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each of a part's relationship IDs to its type and target path in the archive."""
    directory, filename = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _iter_shared_strings(archive: zipfile.ZipFile, part: str) -> Iterator[str]:
    """Yield shared strings in index order, freeing parsed XML elements, which are many times larger than the text."""
    with archive.open(part) as xml_file:
        events = ElementTree.iterparse(xml_file, ("start", "end"))
        _, root = next(events)
        for event, item in events:
            if event == "end" and item.tag.rpartition("}")[2] == "si":
                yield _text(item)
                root.clear()


def _values(sheet_file: io.IOBase, shared_strings: list[str]) -> Iterator[tuple]:
    row_no = 0
    for _, row in ElementTree.iterparse(sheet_file):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(f"{namespace}c"):
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                raw_value = next(map(_text, cell.findall(f"{namespace}is")), None)
            elif cell_type == "s":
                if raw_value and int(raw_value) < 0:
                    raise IndexError(f"there is no shared text {raw_value}")
                raw_value = shared_strings[int(raw_value)] if raw_value else None
            elif cell_type != "str":
                raw_value = raw_value or None
            if raw_value is not None:
                yield row_no, col_no, cell_type, raw_value, int(cell.get("s", 0))
        row.clear()


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + int(letter, 36) - 9
    return col_no


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and unescaping control characters."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub(
        r"_x(00[01][0-9A-Fa-f]|005[Ff])_", lambda match: chr(int(match[1], 16)), text
    )
