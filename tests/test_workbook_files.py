"""Tests for workbook decoding. All files built here, including the corrupt ones, are synthetic."""

import datetime as dt
import html
import io
import re
import tracemalloc
import zipfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rough_data
from tests.helpers import assert_rows_equal, rows_of
from tests.workbook_builder import build_cell_rows, build_template_grid, build_workbook
from tilth.plans.workbooks import glossary, grids, queries
from tilth.sources import xlsx
from tilth.sources.tables import read_parquet
from tilth.sources.workbooks import (
    decode_workbooks,
    get_readable_cells,
    get_unreadable_files,
)

CUSTOM_NUMBER_FORMATS = {
    164: r"yyyy\-mm\-dd",
    165: "[h]:mm",
    166: "0.0&quot; mm&quot;",
    167: r"[Red]0.0\m_d",
    168: "General",
}
STYLE_FORMAT_IDS = [0, 14, 21, *CUSTOM_NUMBER_FORMATS]
STYLES_XML = "<numFmts>{}</numFmts><cellXfs>{}</cellXfs>".format(
    "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in CUSTOM_NUMBER_FORMATS.items()
    ),
    "".join(f'<xf numFmtId="{format_id}"/>' for format_id in STYLE_FORMAT_IDS),
)
SHARED_STRINGS_XML = "<si><t> plain </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"


def make_formatted_cell(value, format_id):
    return f'<c s="{STYLE_FORMAT_IDS.index(format_id)}"><v>{value}</v></c>'


CELL_CASES = {
    '<c t="s"><v>0</v></c>': ("string", " plain "),
    '<c t="s"><v>1</v></c>': ("string", "rich"),
    '<c t="s"><v>2</v></c>': ("string", ""),
    '<c t="inlineStr"><is><t>a_x000D_\n&amp;_x005F_x000D_</t></is></c>': (
        "string",
        "a\r\n&_x000D_",
    ),
    '<c t="str"><f>A1</f><v>saved</v></c>': ("string", "saved"),
    '<c t="b"><v>0</v></c>': ("boolean", "FALSE"),
    '<c t="e"><f>1/0</f><v>#DIV/0!</v></c>': ("error", "#DIV/0!"),
    '<c t="d"><v>2026-03-29T02:30:00</v></c>': ("datetime", "2026-03-29 02:30:00"),
    "<c><f>1+1</f><v>2.50E-3</v></c>": ("number", "2.50E-3"),
    make_formatted_cell(46110.104166666, 14): ("datetime", "2026-03-29 02:30:00"),
    make_formatted_cell(46110.9999999, 164): ("datetime", "2026-03-30 00:00:00"),
    make_formatted_cell(1, 14): ("datetime", "1900-01-01 00:00:00"),
    make_formatted_cell(61, 14): ("datetime", "1900-03-01 00:00:00"),
    make_formatted_cell(0.5, 21): ("time", "12:00:00"),
    make_formatted_cell(0, 165): ("time", "00:00:00"),
    make_formatted_cell(-0.25, 21): ("datetime", "1899-12-29 18:00:00"),
    make_formatted_cell(-693_593, 14): ("datetime", "0001-01-01 00:00:00"),
    make_formatted_cell(-693_593.00001, 14): ("error", "#VALUE!"),
    make_formatted_cell(2_958_465.99999, 14): ("datetime", "9999-12-31 23:59:59"),
    make_formatted_cell(2_958_465.999999, 14): ("error", "#VALUE!"),
    make_formatted_cell("1E+300", 14): ("error", "#VALUE!"),
    make_formatted_cell("-1E+999", 14): ("error", "#VALUE!"),
    make_formatted_cell(12, 166): ("number", "12"),
    make_formatted_cell(12, 167): ("number", "12"),
    make_formatted_cell(12, 168): ("number", "12"),
    '<c s="1"/>': None,
    "<c><f>NOW()</f><v/></c>": None,
}


@pytest.fixture
def decode(table):
    return lambda *contents: decode_workbooks(
        table("workbook_files", *[(n, "book", c) for n, c in enumerate(contents)])
    )


def test_decodes_all_cell_types(decode):
    decoded_df = decode(
        build_workbook(
            {"Data": f"<row>{''.join(CELL_CASES)}</row>"},
            SHARED_STRINGS_XML,
            STYLES_XML,
        )
    )
    expected = [
        (col_no, *cell) for col_no, cell in enumerate(CELL_CASES.values(), 1) if cell
    ]
    assert_rows_equal(decoded_df.select("col_no", "kind", "text"), expected)


def test_decodes_sparse_cells_empty_sheets_and_1904_date_system(decode):
    sheets = {
        "Leer": "",
        "Bäume & Hecken": '<row r="7"><c r="AB7" s="1"><v>1.5</v></c><c><v>2</v></c></row>',
    }
    assert_rows_equal(
        get_readable_cells(
            decode(build_workbook(sheets, styles=STYLES_XML, from_1904=True))
        ),
        [
            (0, 1, "Leer", 1, 1, "empty", None),
            (0, 2, "Bäume & Hecken", 7, 28, "datetime", "1904-01-02 12:00:00"),
            (0, 2, "Bäume & Hecken", 7, 29, "number", "2"),
        ],
    )


def test_corrupt_files_are_quarantined_without_partial_output(decode):
    valid_file = build_workbook({"Data": [[1]]})
    malformed_sheets = [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row r="99999999999"><c><v>1</v></c></row>',
    ]
    corrupt_files = [
        None,
        b"",
        b"plot;day\n",
        valid_file[:-40],
        *(build_workbook({"Good": [[1]], "Bad": xml}) for xml in malformed_sheets),
    ]
    decoded_df = decode(*corrupt_files, valid_file)
    assert sorted(
        row.workbook_id for row in get_unreadable_files(decoded_df).collect()
    ) == list(range(len(corrupt_files)))
    assert_rows_equal(
        get_readable_cells(decoded_df),
        [(len(corrupt_files), 1, "Data", 1, 1, "number", "1")],
    )


def test_large_file_is_decoded_atomically(decode):
    large_sheets = {"Data": [range(50)] * 2_100}
    decoded_df = decode(
        build_workbook(large_sheets), build_workbook(large_sheets | {"Bad": "<row>"})
    )
    assert dict(decoded_df.groupBy("workbook_id").count().collect()) == {
        0: 105_000,
        1: 1,
    }


def decode_cells_with_regex(content):
    """Yield cells using a naive reference decoder that supports only the sample files' layout."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(r"(?s)<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    epoch = (
        dt.datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else dt.datetime(1899, 12, 30)
    )
    sheets = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    for position, (name, rel_id) in enumerate(sheets, 1):
        cell_matches = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
        )
        if not cell_matches:
            yield position, html.unescape(name), 1, 1, "empty", None
        for col_letters, row_no, attributes, body in cell_matches:
            value = "".join(re.findall(r"<v>(.*)</v>", body))
            if 't="s"' in attributes or "inlineStr" in attributes:
                cell = "string", (
                    shared_strings[int(value)] if value else extract_text(body)
                )
            elif 't="b"' in attributes:
                cell = "boolean", str(value == "1").upper()
            elif re.search('s="[1-5]"', attributes):
                timestamp = epoch + dt.timedelta(seconds=round(float(value) * 86_400))
                cell = (
                    ("time", str(timestamp.time()))
                    if float(value) < 1
                    else ("datetime", str(timestamp))
                )
            else:
                cell = "error" if 't="e"' in attributes else "number", value
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            yield position, html.unescape(name), int(row_no), col_no, *cell


@pytest.fixture(scope="module")
def inbox(sample_data):
    return load_sample_files(sample_data)


def load_sample_files(data_dir):
    """Return ``(workbook_id, path, cells)`` for each sample file. ``cells`` is ``None`` for non-ZIP files."""
    files = pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()
    zip_flags = [
        zipfile.is_zipfile(io.BytesIO(file["content"] or b"")) for file in files
    ]
    return [
        (
            f["workbook_id"],
            f["path"],
            list(decode_cells_with_regex(f["content"])) if is_zip else None,
        )
        for f, is_zip in zip(files, zip_flags)
    ]


def test_workbook_scan_matches_reference(spark, sample_data, inbox):
    expected = [
        (workbook_id, *cell) for workbook_id, _, cells in inbox for cell in cells or ()
    ]
    assert_rows_equal(queries.workbook_scan(spark, sample_data), expected)


def test_sheet_catalog_matches_reference(spark, sample_data, inbox):
    expected = [
        (workbook_id, path, 0, None, None, None, None)
        for workbook_id, path, cells in inbox
        if cells is None
    ]
    for workbook_id, path, cells in inbox:
        for sheet in {cell[:2] for cell in cells or ()}:
            coords = [
                cell[2:4] for cell in cells if cell[:2] == sheet and cell[4] != "empty"
            ]
            expected.append(
                (
                    workbook_id,
                    path,
                    *sheet,
                    len(coords),
                    *(map(max, zip(*coords)) if coords else [None] * 2),
                )
            )
    assert_rows_equal(queries.sheet_catalog(spark, sample_data), expected)


@pytest.fixture
def decoded_data(sample_data, inbox, tmp_path):
    """Return a data directory whose ``workbook_cells`` table holds the decoded inbox cells."""
    columns = ["workbook_id", "sheet_pos", "sheet", "row_no", "col_no", "kind", "text"]
    rows = [
        dict(zip(columns, (workbook_id, *cell)))
        for workbook_id, _, cells in inbox
        for cell in cells or ()
    ]
    data_dir = rough_data.write_empty_copy(sample_data, tmp_path)
    pq.write_table(pa.Table.from_pylist(rows), f"{data_dir}/workbook_cells.parquet")
    return data_dir


def test_dictionary_comparison_reports_all_variable_statuses(
    spark, table, tmp_path, output
):
    header = ["Variable_Name", "Code_Query"]
    old_glossary = build_template_grid(
        header, ["a", "A"], ["c", "C"], ["d", "D"], ["e"]
    )
    sheets = {
        "SOIL": build_template_grid([*"abcde", "A"]),
        "Glossary": old_glossary,
        "Dictionary": [header, ["a", "ignored"]],
    }
    (tmp_path / "trial.xlsx").write_bytes(build_workbook(sheets))
    (tmp_path / "cut.xlsx").write_bytes(b"PK")
    dictionary_df = table(
        "workbook_cells",
        *build_cell_rows(
            9, {"Dictionary": [header, ["b"], ["c", "C2"], ["d", "D"], ["e", "E"]]}
        ),
    )
    comparison_rows = sorted(
        glossary.compare_with_dictionary(
            spark, str(tmp_path), dictionary_df, output
        ).collect()
    )
    assert [row.status for row in comparison_rows] == [
        "unknown",
        "new",
        "recoded",
        "kept",
        "kept",
        "unknown",
    ]
    assert read_parquet(spark, f"{output}/rejected_files").count() == 1


def test_infinite_number_is_not_counted_as_invalid_cell(table):
    cells_df = table(
        "workbook_cells",
        *build_cell_rows(
            1, {"SOIL": build_template_grid(["water"], ["1e999"], ["1,5"])}
        ),
    )
    assert_rows_equal(
        grids.read_sheets(cells_df, "SOIL", 4, {"water": "number"}),
        [(1, 1, 5, None, 0), (1, 1, 6, None, 1)],
    )


def test_glossary_is_ordered_and_overwrites_previous_version(spark, tmp_path, output):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    entries = [
        ["Description", "Variable_Name", "Code_Query"],
        ["Daily rain", "rain"],
        ["Older", "rain", "RAIN"],
        ["No name"],
    ]
    sheets = {
        "Z": build_template_grid(["rain", None, "Rain"], units=["mm", "kg"]),
        "short": [[], [], ["m"]],
        "A": build_template_grid(["rain"]),
    }
    (inbox_dir / "trial.xlsx").write_bytes(build_workbook(sheets))
    (inbox_dir / "words.xlsx").write_bytes(build_workbook({"Dictionary": entries}))
    (inbox_dir / "words2.xlsx").write_bytes(
        build_workbook({"Dictionary": [entries[0], ["Later file", "rain", "R2"]]})
    )
    (inbox_dir / "cut.xlsx").write_bytes(b"PK")
    glossary.publish_from_folder(
        spark, str(inbox_dir), output, unit_row=2, name_row=1, excluded=[]
    )
    glossary.publish_from_folder(spark, str(inbox_dir), output)
    assert [row[3:] for row in read_parquet(spark, f"{output}/glossary").collect()] == [
        ("Z", "rain", "mm", "RAIN", "Daily rain"),
        ("Z", None, "kg", None, None),
        ("Z", "Rain", None, None, None),
        ("A", "rain", None, "RAIN", "Daily rain"),
    ]
    assert (
        read_parquet(spark, f"{output}/rejected_files")
        .first()
        .path.endswith("cut.xlsx")
    )
    assert read_parquet(spark, f"{output}/sheets").count() == 6


def decode_raw_cells(content):
    batch = pa.record_batch(
        {"workbook_id": [1], "path": ["book"], "content": [content]}
    )
    return pa.Table.from_batches(xlsx.decode([batch])).to_pylist()


@pytest.mark.parametrize("number", [-1, 1])
def test_out_of_range_shared_string_index_is_reported_as_error(number):
    (cell,) = decode_raw_cells(
        build_workbook(
            {"Data": f'<row><c t="s"><v>{number}</v></c></row>'},
            "<si><t>other</t></si>",
        )
    )
    assert cell["stored"] is None and cell["problem"].startswith("IndexError")


def test_shared_strings_xml_is_not_held_in_memory():
    run_template = '<r><rPr><b/><sz val="11"/><color theme="1"/><rFont val="Sans"/><family val="2"/></rPr><t>{}</t></r>'
    strings_xml = "".join(
        f"<si>{run_template.format('plot ') * 3}{run_template.format(i)}</si>"
        for i in range(3_000)
    )
    content = build_workbook(
        {"Data": '<row><c t="s"><v>2999</v></c></row>'}, strings_xml
    )
    assert [cell["stored"] for cell in decode_raw_cells(content)] == [
        "plot plot plot 2999"
    ]
    tracemalloc.start()
    try:
        decode_raw_cells(content)
        assert tracemalloc.get_traced_memory()[1] < len(strings_xml)
    finally:
        tracemalloc.stop()
