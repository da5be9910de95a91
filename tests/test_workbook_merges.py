"""Tests for merges into workbook sheets, using hand-computed cases and a per-workbook reference implementation."""

import functools
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests import plain_sheets as plain
from tests.helpers import assert_rows_equal, at, day, rows_of, run_sql, settings
from tests.workbook_builder import build_cell_rows, build_template_grid
from tilth.plans.exports.export import Measurements
from tilth.plans.workbooks import queries
from tilth.plans.workbooks.samples import import_own_samples, extract_sheet_values
from tilth.plans.workbooks.series import export_into_workbooks
from tilth.registry import prepend_shared_sql
from tilth.session import OUTPUT_DIR_CONFIG_KEY
from tilth.sources.tables import read_parquet

TREATMENT = "treatment_number"
DEPTH = "me_soil_layer_top_depth"
DATE = "date_of_measurement"
TIME = "time_of_measurement"
SITE_COLUMN = "sampling_location_number"


def cells_to_grids(cells):
    """Group non-null cells as ``{(workbook_id, sheet): {row_no: {col_no: text}}}``."""
    grids = defaultdict(lambda: defaultdict(dict))
    for cell in cells.sort_by(
        [("row_no", "ascending"), ("col_no", "ascending")]
    ).to_pylist():
        if cell["text"] is not None:
            grids[cell["workbook_id"], cell["sheet"]][cell["row_no"]][
                cell["col_no"]
            ] = cell["text"]
    return grids


def data_rows(merged_df, width):
    grids = cells_to_grids(merged_df.filter("row_no > 4").toArrow())
    assert all(list(grid) == list(range(5, 5 + len(grid))) for grid in grids.values())
    return {
        sheet: [[row.get(n + 1) for n in range(width)] for row in grid.values()]
        for sheet, grid in grids.items()
    }


@pytest.mark.parametrize(
    "overwrite, heights", [(False, ["0.9", "0.9"]), (True, ["1.1", "1.2"])]
)
def test_import_uses_per_workbook_mappings_and_merge_keys(
    spark, table, output, overwrite, heights
):
    with_mappings = {
        "Samples": [
            ["id", "day", "mass", "height"],
            ["A", "2026-04-01 00:00:00", 1.1, 5],
            ["A", "2026-04-01 09:00:00", 1.3, "NA"],
            ["A", "2026-04-01", 1.2],
            ["?", "autumn", 2],
        ],
        "variables": [
            ["to", "from"],
            [DATE, "day"],
            ["height", "mass"],
            ["mass", "height"],
        ],
        "ids": [["to", "from"], [1, "A"], [10, "A"]],
        "FINAL_GROWTH": build_template_grid(
            [TREATMENT, DATE, "height", "mass"],
            [None, "spring"],
            [" 10", "2026-04-01", 0.9],
            [9],
        ),
    }
    without_mappings = {
        "FINAL_GROWTH": build_template_grid(["RP", TREATMENT, "mass"]),
        "Samples": [[TREATMENT, "RP", "mass", DATE], [3, 1, 7, "x"]],
    }
    missing_key = {
        "FINAL_GROWTH": build_template_grid([TREATMENT]),
        "Samples": [["id"], ["A"]],
    }
    cells_df = table(
        "workbook_cells",
        *build_cell_rows(1, with_mappings),
        *build_cell_rows(2, without_mappings),
        *build_cell_rows(3, missing_key),
    )
    assert data_rows(import_own_samples(cells_df, output, overwrite=overwrite), 4) == {
        (1, "FINAL_GROWTH"): [
            ["9", None, None, None],
            [" 10", "2026-04-01", heights[0], "5"],
            [" 10", "2026-04-01", heights[1], None],
            ["10", "2026-04-01 09:00:00", "1.3", None],
            [None, "autumn", "2", None],
            [None, "spring", None, None],
        ],
        (2, "FINAL_GROWTH"): [["1", "3", "7", None]],
    }
    assert read_parquet(spark, f"{output}/skipped_workbooks").first().workbook_id == 3
    assert_rows_equal(read_parquet(spark, f"{output}/unmapped_ids"), [(1, "?", 1)])


def test_import_keeps_all_null_rows_and_treats_unshared_keys_as_variables(
    table, output
):
    samples = [
        [TREATMENT, "mass", "remark"],
        [None, None, "lost"],
        [1, "1e308"],
        [2, "heavy"],
        [3, " 4 "],
    ]
    growth_grid = build_template_grid([TREATMENT, "RP", "mass"], [3, 2])
    cells_df = table(
        "workbook_cells",
        *build_cell_rows(1, {"Samples": samples, "FINAL_GROWTH": growth_grid}),
    )
    merged_df = import_own_samples(
        cells_df,
        output,
        unit_factors=table("unit_factors", (1, 1, "Samples", "mass", 10.0)),
    )
    masses = [
        (None, "mass", None, None),
        (1, "mass", None, None),
        (2, "mass", None, "heavy"),
        (3, "mass", 40.0, None),
    ]
    replicates = [
        (treatment, "RP", 2.0 if treatment == 3 else None, None)
        for treatment, *_ in masses
    ]
    assert_rows_equal(
        extract_sheet_values(merged_df),
        [(1, treatment, None, None, *cell) for treatment, *cell in masses + replicates],
    )


def test_import_converts_units_and_aggregates_replicates_across_sheets(
    spark, table, output
):
    columns = [TREATMENT, DATE, "height", "height_stdev", "number_of_samples", TIME]
    first_grid = [
        ["id", DATE, "height", "height_stdev"],
        ["A", "2026-04-01", 100, 9],
        ["A", "2026-04-01", "NA"],
        ["B", "x"],
    ]
    second_grid = [
        [TIME, "height", DATE, "id"],
        ["9:00:00", 300, "2026-04-01", "A"],
        ["9:00:03", "tall", "2026-04-01", "A"],
    ]
    growth_grid = build_template_grid(columns, [7, "2026-04-01", "n/a"])
    sheets = {
        "Samples": first_grid,
        "ids": [[], [7, "A"]],
        "FINAL_GROWTH": growth_grid,
        "2": second_grid,
    }
    misconfigured = {
        "Samples": [columns[:2]],
        "FINAL_GROWTH": build_template_grid(columns),
    }
    cells_df = table(
        "workbook_cells",
        *build_cell_rows(1, sheets),
        *build_cell_rows(2, misconfigured),
    ).replace("2", "Samples", "sheet")
    factors = [
        (1, 1, "Samples", "height", 9.0),
        (2, 1, "Samples", "height", 0.01),
        (3, 2, "Samples", "height", 1.0),
    ]
    merged_df = import_own_samples(
        cells_df, output, unit_factors=table("unit_factors", *factors), summarise=True
    )
    assert data_rows(merged_df, 6) == {
        (1, "FINAL_GROWTH"): [["7", "2026-04-01", "2.0", str(2**0.5), "2", "09:00:01"]]
    }
    assert_rows_equal(
        read_parquet(spark, f"{output}/skipped_workbooks"),
        [(2, "factor_for_unshared_column")],
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/dropped_samples"), [(1, 4, None, None)]
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/unreadable_cells").drop("row_no"),
        [(1, "height", "tall")],
    )


def test_export_uses_per_workbook_requests_and_merge_keys(spark, table, output):
    noon = at("2026-04-01 12:00")
    first_day = day("2026-04-01")
    readings = [
        (1, 20.0),
        (2, 30.0),
        (3, 40.0),
        (4, 1.5),
        (4, 1.5),
        (5, 1.5),
        (6, None),
    ]
    records_df = table(
        "records",
        *[(n, noon, value, noon) for n, value in readings],
        (3, at("2026-04-02"), 99.0, noon),
    )
    water_datasets = [
        (1, 7, 5, 10, 0.1),
        (2, 7, 5, 10, 0.3),
        (3, 8, 6, 10, None),
        (6, 7, 9, 10, None),
    ]
    datasets_df = table(
        "datasets",
        *water_datasets,
        (4, 7, 6, 13, None),
        (5, 7, 6, 13, None),
        (7, 7, 9, 13, None),
    )
    comments = {
        10: f"STDVAR: water*100, mean\nSTDVAR: n, size\nSTDVAR: {DEPTH}",
        13: "STDVAR: table\nSTDVAR: table*0",
    }
    store = Measurements(
        records_df,
        datasets_df,
        table("valuetype_id bigint, comment string", *comments.items()),
    )
    workbooks = [
        {
            "OLD": build_template_grid([SITE_COLUMN, DATE, "water"]),
            "SOIL": build_template_grid(
                [SITE_COLUMN, DATE, DEPTH, "water"], [5, first_day, ".10", 9]
            ),
        },
        {
            "SOIL": build_template_grid(
                [SITE_COLUMN, DATE, "water", "n"], [5, first_day, "NA"], [4]
            )
        },
        {"SOIL": build_template_grid([TIME, DATE, "table", "n"])},
        {"SOIL": build_template_grid([SITE_COLUMN, "water"])},
        {"SOIL": build_template_grid([SITE_COLUMN, DATE, "water", "table"])},
    ]
    cells_df = table(
        "workbook_cells",
        *[
            cell
            for n, book in enumerate(workbooks)
            for cell in build_cell_rows(n, book)
        ],
    )
    request_rows = [
        (0, 7, 5, None),
        (1, None, 5, 10),
        (2, None, 6, None),
        (2, 8, None, 10),
        (3, 7, 5, 10),
        (4, 7, 9, None),
    ]
    request_rows += [(0, 7, None, None)]
    requests_df = table(
        "export_requests",
        *[
            (n, *request, first_day, first_day)
            for n, request in enumerate(request_rows)
        ],
    )
    actual = data_rows(export_into_workbooks(store, requests_df, cells_df, output), 4)
    assert {book: rows for (book, _), rows in actual.items()} == {
        0: [["5", "2026-04-01", ".10", "9"], ["5", "2026-04-01", "0.3", "0.3"]],
        1: [
            ["4", None, None, None],
            *[
                ["5", "2026-04-01", mean, "1.0"]
                for mean in ("0.2", "0.2", "0.3", "0.3")
            ],
        ],
        2: [["12:00:00", "2026-04-01", "1.5", "1.0"]] * 3,
        4: [["9", "2026-04-01", None, None]],
    }
    skipped = defaultdict(list)
    for row in sorted(read_parquet(spark, f"{output}/skipped_variables").collect()):
        skipped[row.reason].append((row.workbook_id, row.variable))
    assert skipped == {
        "zero_factor": [(2, "table"), (4, "table")],
        "key_column": [(0, DEPTH)],
        "no_sheet": [
            (0, "n"),
            (1, DEPTH),
            (2, "water"),
            (2, DEPTH),
            (3, "n"),
            (3, DEPTH),
            (4, "n"),
            (4, DEPTH),
        ],
        "no_date_column": [(3, "water")],
        "no_data": [(4, "table")],
    }
    assert_rows_equal(
        read_parquet(spark, f"{output}/unfilled_sheets"), [(3, 1, "SOIL")]
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/empty_requests").select("request_no"), [(6,)]
    )
    duplicate_keys_df = read_parquet(spark, f"{output}/multiplied_keys").select(
        "workbook_id", "variable", "n_values"
    )
    assert_rows_equal(
        duplicate_keys_df, [(1, "water", 2), (1, "n", 2), (2, "table", 3)]
    )


def places(grid, header_row=4):
    return {name: col_no for col_no, name in reversed(grid.get(header_row, {}).items())}


def below(grid, header_row):
    return [row for row_no, row in grid.items() if row_no > header_row]


def normalize_cell_value(text, with_time=False):
    """Normalise dates, times and numbers so that equivalent formats compare equal."""
    if text is None:
        return None
    if date_match := re.match(
        r" *(\d{4}-\d\d-\d\d)(?: +(\d?\d:\d\d:\d\d) *$| |$)", text
    ):
        return date_match[1], (
            normalize_cell_value(date_match[2] or "00:00:00") if with_time else None
        )
    if re.fullmatch(r" *\d?\d:\d\d:\d\d *", text):
        return text.strip().zfill(8)
    return (
        f"{float(text) * 1.000123456789:.7g}"
        if re.fullmatch(r" *-?\d*\.?\d+([eE]-?\d+)? *", text)
        else text
    )


def filled(existing_rows, incoming_rows, key_columns, with_time=False):
    def get_merge_key(row):
        return tuple(
            normalize_cell_value(row.get(col_no), with_time) for col_no in key_columns
        )

    rows_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((existing_rows, incoming_rows)):
        for row in rows:
            rows_by_key[get_merge_key(row)][side].append(row)
    return [
        new | old
        for old_rows, new_rows in rows_by_key.values()
        for old in old_rows or [{}]
        for new in new_rows or [{}]
    ]


def assert_sheets_equal(merged_df, grids, expected):
    def to_multiset(rows):
        return Counter(
            frozenset(
                (col_no, normalize_cell_value(text)) for col_no, text in row.items()
            )
            for row in rows
        )

    actual = {
        sheet: to_multiset(grid.values())
        for sheet, grid in cells_to_grids(merged_df.toArrow()).items()
    }
    headers = {
        sheet: [row for row_no, row in grids[sheet].items() if row_no <= 4]
        for sheet in expected
    }
    assert actual and actual == {
        sheet: to_multiset(headers[sheet] + rows) for sheet, rows in expected.items()
    }


def fetch_sql_rows(sql, data_dir):
    return rows_of(run_sql(prepend_shared_sql(sql), data_dir))


@pytest.fixture(scope="module")
def grids(sample_data):
    """Return the grids of archived and draft workbooks, excluding blank cells."""
    return dict(
        cells_to_grids(
            run_sql(
                prepend_shared_sql(
                    "-- uses: read_cells\nFROM read_cells WHERE NOT blank"
                ),
                sample_data,
            )
        )
    )


def load_archive_and_drafts(data_dir):
    return plain.group_cells_by_workbook(
        fetch_sql_rows(
            "-- uses: read_cells\nSELECT #1, #2, #3, #4, #5, #6 FROM read_cells",
            data_dir,
        )
    )


def reference_import(data_dir):
    all_factors = fetch_sql_rows(
        "-- uses: column_factors\nFROM column_factors", data_dir
    )
    for book, sheets in load_archive_and_drafts(data_dir).items():
        factors = {
            name: factor
            for *sheet_key, name, factor in all_factors
            if sheet_key == [book, "Samples"]
        }
        yield from (
            (book, *row[:-1]) for row in plain.apply_sample_import(sheets, factors)
        )


def read_published_cells(spark, output):
    (cells_path,) = Path(output).glob("*/cells")
    return read_parquet(spark, str(cells_path))


def test_sample_workbook_import_matches_reference(spark, sample_data, grids, output):
    all_factors = fetch_sql_rows(
        "-- uses: column_factors\nFROM column_factors", sample_data
    )
    expected = {}
    for book in {book for book, _ in grids}:
        samples, target, *mappings = (
            grids.get((book, name), {})
            for name in ("Samples", "FINAL_GROWTH", "variables", "ids")
        )
        column_map = {
            row[2]: row[1] for row in below(mappings[0], 1) if {1, 2} <= row.keys()
        }
        id_map = {row[2]: row.get(1) for row in below(mappings[1], 1) if 2 in row}
        source_columns = {
            column_map.get(name, name): col_no
            for col_no, name in reversed(samples.get(1, {}).items())
        }
        if use_id_map := id_map and "id" in source_columns:
            source_columns[TREATMENT] = source_columns.pop("id")
        shared_columns = {
            name: col_no
            for name, col_no in places(target).items()
            if name in source_columns
        }
        factors = {
            name: factor
            for *sheet_key, name, factor in all_factors
            if sheet_key == [book, "Samples"]
        }
        if {TREATMENT, *factors} <= shared_columns.keys():
            incoming_rows = []
            for row in below(samples, 1):
                values = {
                    name: row.get(source_columns[name]) for name in shared_columns
                }
                values[TREATMENT] = (
                    id_map.get(values[TREATMENT]) if use_id_map else values[TREATMENT]
                )
                numeric_columns = [
                    name
                    for name in factors
                    if re.fullmatch(r" *-?[\d.]+ *", values[name] or "")
                ]
                values |= {
                    name: str(float(values[name]) * factors[name])
                    for name in numeric_columns
                }
                incoming_rows.append(
                    {
                        shared_columns[name]: text
                        for name, text in values.items()
                        if text is not None
                    }
                )
            key_columns = [
                shared_columns[name]
                for name in (TREATMENT, DATE, "RP")
                if name in shared_columns
            ]
            expected[book, "FINAL_GROWTH"] = [
                *filter(
                    None,
                    filled(
                        below(target, 4), incoming_rows, key_columns, with_time=True
                    ),
                )
            ]
    with settings(spark, {OUTPUT_DIR_CONFIG_KEY: output}):
        assert_rows_equal(
            queries.import_samples_from_workbooks(spark, sample_data),
            list(reference_import(sample_data)),
        )
    assert_sheets_equal(read_published_cells(spark, output), grids, expected)


@functools.cache
def requested_values(book, data_dir):
    filter_columns = ("project_id", "site_id", "valuetype_id")
    predicate = " AND ".join(
        f"(r.{name} IS NULL OR r.{name} = d.{name})" for name in filter_columns
    )
    subquery = f"""FROM export_requests r, datasets d
        WHERE workbook_id = {book} AND d.dataset_id = s.dataset_id AND {predicate}
            AND coalesce(r.site_id, r.valuetype_id) IS NOT NULL AND time::DATE BETWEEN first_day AND last_day"""
    return query_exported_values(subquery, data_dir)


def query_exported_values(subquery, data_dir):
    """Return (site, date, time, level, value) rows per directive for the records (alias ``s``) matching ``subquery``."""
    filtered_records_sql = f"FROM records s WHERE EXISTS ({subquery})"
    time_expr = "TIME '00:00:00' + to_seconds(time_s)"
    sql = f"-- uses: exported\nSELECT valuetype_id, position, variable, site, date, {time_expr}, level, value FROM exported"
    values = defaultdict(list)
    for row in rows_of(
        run_sql(
            prepend_shared_sql(sql).replace("FROM records", filtered_records_sql),
            data_dir,
        )
    ):
        values[row[:3]].append(row[3:])
    return values


def reference_export(data_dir):
    for book, sheets in load_archive_and_drafts(data_dir).items():
        for sheet, _, rows in plain.apply_export_directives(
            sheets, requested_values(book, data_dir)
        ):
            yield from ((book, *sheet, *row[:-1]) for row in rows)
