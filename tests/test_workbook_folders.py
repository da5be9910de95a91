"""Tests for archiving and filling workbook folders. All files built here, including the corrupt ones, are synthetic."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain_sheets as plain
from tests.helpers import assert_rows_equal, day, rows_of, stopping_at_write
from tests.test_workbook_files import load_sample_files
from tests.test_workbook_merges import query_exported_values
from tests.workbook_builder import build_cell_rows, build_template_grid, build_workbook
from tilth.plans.workbooks import archive, queries
from tilth.sources.tables import read_parquet

SITE = "sampling_location_number"
DATE = "date_of_measurement"
TRIAL_SHEETS = {
    "SOIL": build_template_grid(
        [SITE, DATE, "water", "Water", "water"],
        [5, "2026-04-01", 0.5, "wet", 9],
        ["five", "spring", "NA"],
        ["NA", ""],
        [None, None, None, None, None, "beside the table"],
    ),
    "Samples": [["id"], ["A"]],
}
README_ONLY_SHEETS = {"ReadMe": [["nothing yet"]]}


@pytest.fixture
def intake(spark, table, tmp_path, output):
    """Return a function that archives the given workbook IDs, or all files (no manifest) if none are given."""
    (tmp_path / "inbox").mkdir()
    trial = build_workbook(TRIAL_SHEETS)
    readme = build_workbook(README_ONLY_SHEETS)
    for workbook_id, content in {
        1: trial,
        2: b"PK",
        3: trial,
        4: trial,
        5: readme,
        6: b"PK",
        0: readme,
    }.items():
        (tmp_path / "inbox" / f"{workbook_id}.xlsx").write_bytes(content)
    names = [["Variable_Name"], [SITE], [DATE], ["water"]]
    existing_df = table(
        "workbook_cells",
        *build_cell_rows(1, {"Dictionary": names}),
        *build_cell_rows(2, README_ONLY_SHEETS),
    )
    archive.open_archive(spark, f"{output}/archive").append(existing_df)

    def run(*ids):
        manifest_df = (
            table("workbook_id bigint, path string", *[(n, f"book {n}") for n in ids])
            if ids
            else None
        )
        return archive.archive_folder(
            str(tmp_path / "inbox"),
            f"{output}/archive",
            existing_df,
            output,
            register=manifest_df,
        )

    return run


def test_receipts_and_reports_are_idempotent_across_failures_and_reruns(
    spark, intake, output
):
    rows_before = rows_of(read_parquet(spark, f"{output}/archive"))
    for table_name, fail_after_write in [("archived_files", True), ("/archive", True)]:
        with stopping_at_write(table_name, fail_after_write):
            intake(1, 2, 3)
    rejected = [
        (1, "id_taken", None),
        (4, "copy", 3),
        *((n, "unreadable", None) for n in (2, 6, 7)),
    ]
    archived = [
        (3, "archived", None, 19, 3, 1, 2, 1),
        (5, "archived", None, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        intake(*range(1, 8)).drop("path"),
        [*archived, *((*row, *[None] * 5) for row in rejected)],
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/archive"),
        rows_before
        + build_cell_rows(3, TRIAL_SHEETS)
        + build_cell_rows(5, README_ONLY_SHEETS),
    )

    def read_report(name, *columns):
        return read_parquet(spark, f"{output}/{name}").select("workbook_id", *columns)

    assert_rows_equal(read_report("rejected_files", "verdict", "copy_of"), rejected)
    assert_rows_equal(
        read_report("unknown_names", "sheet", "col_no", "name"),
        [(3, "SOIL", 4, "Water")],
    )
    assert_rows_equal(
        read_report("unreadable_keys", "row_no", "col_no", "text"),
        [(3, 6, 1, "five"), (3, 6, 2, "spring")],
    )
    expected_observations = [
        (3, 5, day("2026-04-01"), *cell)
        for cell in (("water", 0.5, None), ("Water", None, "wet"))
    ]
    assert_rows_equal(
        read_report("observations", "site", "date", "variable", "value", "text"),
        expected_observations,
    )
    late_receipts_df = intake(0, 5).select(
        "workbook_id", "verdict", "copy_of", "n_cells"
    )
    assert_rows_equal(
        late_receipts_df, [(0, "copy", 5, None), (5, "archived", None, 1)]
    )
    assert len(archive.open_archive(spark, f"{output}/archive").versions()) == 3


def test_archive_without_manifest_deduplicates_by_content_and_cleans_up_staging(
    spark, intake, output
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert dict(intake().groupBy("verdict").count().collect()) == {
        "archived": 2,
        "copy": 3,
        "unreadable": 2,
    }
    assert (
        read_parquet(spark, f"{output}/archive")
        .select("workbook_id")
        .distinct()
        .count()
        == 4
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def load_inbox_workbooks(data_dir):
    files = load_sample_files(data_dir)
    return plain.group_cells_by_workbook(
        (workbook_id, *cell[:4], cell[5])
        for workbook_id, _, cells in files
        for cell in cells or ()
    )


def reference_receipts(data_dir):
    archived = plain.group_cells_by_workbook(
        rows_of(pq.read_table(f"{data_dir}/workbook_cells.parquet"))
    )
    dictionaries = [
        grid
        for sheets in archived.values()
        for (_, name), grid in sheets.items()
        if name == "Dictionary"
    ]
    known_names = {
        row.get("Variable_Name")
        for grid in dictionaries
        for row in plain.parse_data_table(grid, 1)[1]
    }
    workbooks = load_inbox_workbooks(data_dir)
    first_id_by_content = {}
    for workbook_id, _, content in sorted(
        rows_of(pq.read_table(f"{data_dir}/workbook_files.parquet"))
    ):
        if workbook_id not in workbooks or workbook_id in archived:
            yield workbook_id, (
                "id_taken" if workbook_id in workbooks else "unreadable"
            ), *[None] * 6
        elif first_id_by_content.setdefault(content, workbook_id) != workbook_id:
            yield workbook_id, "copy", first_id_by_content[content], *[None] * 5
        else:
            n_cells = sum(
                len(row)
                for grid in workbooks[workbook_id].values()
                for row in grid.values()
            )
            counts = [
                reference_counts(*table, known_names)
                for table in plain.templates(workbooks[workbook_id]).values()
            ]
            yield workbook_id, "archived", None, n_cells, *map(
                sum, zip([0] * 4, *counts)
            )


def reference_counts(names, rows, known_names):
    keys = plain.key_columns(
        names,
        [
            *plain.SERIES_KEYS,
            (plain.integer, "treatment_number"),
            (plain.integer, "RP"),
        ],
    )
    n_invalid_key_rows = sum(
        any(name in row and parse(row[name]) is None for parse, name in keys)
        for row in rows
    )
    n_observations = sum(len(row.keys() - {name for _, name in keys}) for row in rows)
    return len(rows), n_invalid_key_rows, n_observations, len(set(names) - known_names)


def test_archive_receipts_match_reference(spark, sample_data):
    expected = list(reference_receipts(sample_data))
    assert_rows_equal(queries.archive_workbook_inbox(spark, sample_data), expected)
    assert {"archived", "unreadable"} <= {row[1] for row in expected}


def reference_fill_workbooks(data_dir):
    keys = [(plain.integer, "weather_station_id"), (plain.date, "weather_date")]
    for workbook_id, sheets in load_inbox_workbooks(data_dir).items():
        dates_by_site = defaultdict(list)
        for row in (
            row for _, rows in plain.templates(sheets).values() for row in rows
        ):
            site, date = (parse(row.get(name)) for parse, name in keys)
            if site is not None and date:
                dates_by_site[site].append(date)
        predicates = [
            f"site_id = {site} AND time::DATE BETWEEN '{min(dates)}' AND '{max(dates)}'"
            for site, dates in dates_by_site.items()
        ]
        subquery = f"FROM datasets d WHERE d.dataset_id = s.dataset_id AND ({' OR '.join(['false', *predicates])})"
        for sheet, variables, rows in plain.apply_export_directives(
            sheets,
            query_exported_values(subquery, data_dir) if dates_by_site else {},
            keys,
        ):
            yield from (
                (workbook_id, *sheet, *row[:4], row[5])
                for row in rows
                if row[2] in variables
            )
