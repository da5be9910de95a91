"""End-to-end CLI tests using synthetic versions of the files a field team works with."""

from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, at, day
from tests.test_loggers import CHANNELS, VALID_DOWNLOAD
from tests.test_workbook_merges import data_rows
from tests.workbook_builder import build_template_grid, build_workbook
from tilth.cli import main
from tilth.registry import discover_queries
from tilth.sources.tables import read_parquet


@pytest.fixture
def run(spark, output):
    return lambda *args: main([*map(str, args), "--output", output])


@pytest.fixture
def book(tmp_path):
    path = tmp_path / "trial.xlsx"
    growth_columns = [
        "treatment_number",
        "date_of_measurement",
        "unused",
        "height",
        "height_stdev",
        "number_of_samples",
        "mass",
    ]
    sheets = {
        "Channels": [
            ["Datalogger", "Channel_Name", "dataset_id"],
            ["T2", CHANNELS[0], 1],
            ["T2", CHANNELS[1], 2],
        ],
        "Straw": [["id", "day", "h"], [17, "2026-04-01", 100], [17, "2026-04-01", 140]],
        "Grain": [
            ["treatment_number", "date_of_measurement", "mass"],
            [3, "2026-04-01", 2.5],
        ],
        "variables": [["to", "from"], ["height", "h"], ["date_of_measurement", "day"]],
        "ids": [["to", "from"], [3, 17]],
        "FINAL_GROWTH": build_template_grid(growth_columns),
        "LIGHT": build_template_grid(
            ["weather_station_id", "date_of_measurement", "light"], [5, "2026-05-13", 1]
        ),
        "datasets": [
            ["dataset_id", "project_id", "site_id", "valuetype_id", "level"],
            [1, 7, 5, 15, 0.5],
        ],
        "valuetypes": [["valuetype_id", "comment"], [15, "TO: light*2, max"]],
    }
    path.write_bytes(build_workbook(sheets))
    return path


def read_csv_lines(folder):
    return [
        line
        for file in sorted(Path(folder).glob("version=*/*.csv"))
        for line in file.read_text().splitlines()
    ]


def test_list(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())


def test_run(spark, run, tiny_data, output):
    run("run", "dataset_select", "--data", tiny_data)
    assert_rows_equal(
        read_parquet(spark, output),
        discover_queries()["dataset_select"](spark, tiny_data),
    )


def test_run_retains_reports_and_prints_output_path(
    spark, run, tiny_data, output, capsys
):
    for _ in range(2):
        run("run", "extract_directives", "--data", tiny_data, "--csv")
    latest_result = spark.read.csv(
        capsys.readouterr().out.splitlines()[-1], header=True
    )
    assert (
        latest_result.count()
        == discover_queries()["extract_directives"](spark, tiny_data).count()
    )
    reports = list(Path(output).glob("reports/malformed_directives-*"))
    assert len(reports) == 2 and read_parquet(spark, str(reports[0])).count() > 0


def test_logger_download_is_converted_loaded_and_exported(
    spark, run, book, tmp_path, output
):
    (tmp_path / "minutes.dat").write_text(VALID_DOWNLOAD)
    source_args = [
        tmp_path / "minutes.dat",
        "--channel-map",
        book,
        "--datalogger",
        "T2",
        "--channels",
        *CHANNELS,
    ]
    run(
        "convert-loggers",
        *source_args,
        "--start",
        "2026-05-14 10:02:00",
        "--end",
        "2026-05-15",
    )
    assert read_csv_lines(f"{output}/records")[1:] == [
        "2026-05-14 10:02:00,1,1.9",
        "2026-05-14 10:02:00,2,2.6",
    ]
    run("load-loggers", *source_args, "--store", tmp_path / "store")
    args = [
        "--records",
        tmp_path / "store",
        "--datasets",
        f"{book}#datasets",
        "--valuetypes",
        f"{book}#valuetypes",
    ]
    run("export", *args, "--sheets", f"{book}#LIGHT", "--site", 5, "--marker", "TO:")
    assert_rows_equal(
        read_parquet(spark, f"{output}/LIGHT"),
        [(5, day("2026-05-13"), 1.0), (5, day("2026-05-14"), 0.95)],
    )


def test_deliver_after_two_imports_into_empty_template(run, book, output):
    mapping_args = [
        "--column-map",
        f"{book}#variables",
        "--id-map",
        f"{book}#ids",
        "--units",
        "height=0.5",
    ]
    run(
        "import-samples",
        f"{book}#Straw",
        "--sheet",
        f"{book}#FINAL_GROWTH",
        *mapping_args,
        "--summarise",
    )
    run("import-samples", f"{book}#Grain", "--sheet", f"{book}#FINAL_GROWTH")
    run("deliver", f"{output}/FINAL_GROWTH")
    assert read_csv_lines(output) == [
        "position,treatment_number,date_of_measurement,unused,height,height_stdev,number_of_samples,mass",
        f"1,3,2026-04-01,,60.0,{200**0.5},2,2.5",
    ]


def test_import_treats_null_markers_as_missing_and_preserves_time_of_day(
    spark, run, tmp_path, output
):
    keys = ["treatment_number", "date_of_measurement"]
    path = tmp_path / "marked.xlsx"
    heights = [[3, "2026-04-01", height] for height in (10, 20, "NA", "1e999")] + [
        [3, "2026-04-01 9:30:00", 7]
    ]
    growth_grid = build_template_grid(
        [*keys, "height", "number_of_samples"], [3, "2026-04-01", "#N/A"]
    )
    sheets = {
        "Plants": [[*keys, "height"], *heights],
        "Vague": [[*keys, "height"], [3, "2026-04-01", "tall"]],
    }
    path.write_bytes(build_workbook(sheets | {"GROWTH": growth_grid}))
    with pytest.raises(ValueError, match="'height' cannot be summarised"):
        run(
            "import-samples",
            f"{path}#Vague",
            "--sheet",
            f"{path}#GROWTH",
            "--summarise",
        )
    run("import-samples", f"{path}#Plants", "--sheet", f"{path}#GROWTH", "--summarise")
    expected = [(3, at("2026-04-01"), 15.0, 2), (3, at("2026-04-01 09:30"), 7.0, 1)]
    assert_rows_equal(read_parquet(spark, f"{output}/GROWTH"), expected)


def test_export_fills_cell_containing_null_marker(
    spark, table, run, book, tmp_path, output
):
    days = [day("2026-05-13"), day("2026-05-14")]
    path = tmp_path / "marked.xlsx"
    columns = ["sampling_location_number", "date_of_measurement", "light"]
    path.write_bytes(
        build_workbook(
            {
                "SOIL": build_template_grid(
                    columns, [5, str(days[0]), 1], [5, str(days[1]), "NA"]
                )
            }
        )
    )
    table(
        "records", *[(1, at(str(date)), 8.0, at(str(date))) for date in days]
    ).write.parquet(f"{tmp_path}/records")
    args = [
        "--records",
        tmp_path / "records",
        "--datasets",
        f"{book}#datasets",
        "--valuetypes",
        f"{book}#valuetypes",
    ]
    run("export", *args, "--sheets", f"{path}#SOIL", "--marker", "TO:")
    assert_rows_equal(
        read_parquet(spark, f"{output}/SOIL"), [(5, days[0], 1.0), (5, days[1], 4.0)]
    )


def test_glossary_uses_external_dictionary_with_custom_column_names(
    spark, run, book, tmp_path, output
):
    entries = [["Meaning", "Name", "Code"], ["Daylight", "light", "LUX"]]
    (tmp_path / "words.xlsx").write_bytes(build_workbook({"Words": entries}))
    lookup_args = [
        "--lookup-sheet",
        "Words",
        "--lookup-columns",
        "Name",
        "Code",
        "Meaning",
    ]
    run("glossary", book, "--dictionary", tmp_path / "words.xlsx", *lookup_args)
    glossary = read_parquet(spark, f"{output}/glossary").select(
        "variable_name", "code_query", "description"
    )
    assert_rows_equal(glossary.dropna(), [("light", "LUX", "Daylight")])


def test_glossary(run, book, output):
    run("glossary", book, "--exclude", "FINAL_GROWTH", "--csv")
    assert [
        line.split(",")[4] for line in read_csv_lines(f"{output}/glossary")[1:]
    ] == [
        "weather_station_id",
        "date_of_measurement",
        "light",
    ]


def test_deliver_rejects_unparseable_cells_and_corrupt_workbooks(run, tmp_path):
    (tmp_path / "vague.xlsx").write_bytes(
        build_workbook(
            {"SOIL": build_template_grid(["date_of_measurement"], ["spring"])}
        )
    )
    with pytest.raises(ValueError, match="Row 5"):
        run("deliver", tmp_path / "vague.xlsx")
    (tmp_path / "cut.xlsx").write_bytes(b"PK")
    with pytest.raises(ValueError, match="not a readable workbook"):
        run("deliver", tmp_path / "cut.xlsx")


def read_published_rows(spark, output, width):
    """Return the data rows of the merged sheets, keyed by (file stem, sheet name)."""
    stems = {
        row.workbook_id: Path(row.path).stem
        for row in read_parquet(spark, f"{output}/workbooks").collect()
    }
    rows_by_sheet = data_rows(read_parquet(spark, f"{output}/cells"), width)
    return {
        (stems[workbook_id], sheet): rows
        for (workbook_id, sheet), rows in rows_by_sheet.items()
    }


def test_fill_workbooks_supports_custom_key_columns(
    spark, table, run, book, tmp_path, output
):
    (folder := tmp_path / "templates").mkdir()
    daily_grid = build_template_grid(
        ["Ort", "Tag", "light"],
        [5, "2026-05-13", 1],
        [5, "2026-05-15", "NA"],
        [5, "im Mai"],
    )
    (folder / "days.xlsx").write_bytes(
        build_workbook(
            {"LICHT": daily_grid, "BODEN": build_template_grid(["Ort", "Tag", "water"])}
        )
    )
    all_keys_grid = build_template_grid(
        ["light", "Höhe", "Uhr", "Tag", "Ort"], [None, 0.5, "12:00:00", "2026-05-14", 5]
    )
    (folder / "exact.xlsx").write_bytes(build_workbook({"LICHT": all_keys_grid}))
    default_grid = build_template_grid(
        ["weather_station_id", "date_of_measurement", "light"]
    )
    (folder / "usual.xlsx").write_bytes(
        build_workbook(
            {
                "ORTE": build_template_grid(["Ort", "Tag"], [5, "2026-05-14"]),
                "L": default_grid,
            }
        )
    )
    (folder / "cut.xlsx").write_bytes(b"PK")
    timestamps = [at(f"2026-05-{day_no} 12:00") for day_no in range(12, 17)]
    table("records", *[(1, ts, 2.0 * ts.day, ts) for ts in timestamps]).write.parquet(
        f"{tmp_path}/records"
    )
    args = [
        "--records",
        tmp_path / "records",
        "--datasets",
        f"{book}#datasets",
        "--valuetypes",
        f"{book}#valuetypes",
    ]
    key_args = [
        "--site-column",
        "Ort",
        "--date-column",
        "Tag",
        "--time-column",
        "Uhr",
        "--level-column",
        "Höhe",
    ]
    run("fill-workbooks", folder, *args, *key_args, "--marker", "TO:", "--overwrite")
    filled = [
        ["5", f"2026-05-{day_no}", f"{day_no}.0", None, None] for day_no in (13, 14, 15)
    ]
    assert read_published_rows(spark, output, 5) == {
        ("days", "LICHT"): [*filled, ["5", "im Mai", None, None, None]],
        ("exact", "LICHT"): [["14.0", "0.5", "12:00:00", "2026-05-14", "5"]],
    }
    skipped = read_parquet(spark, f"{output}/skipped_variables").select(
        "workbook_id", "variable", "reason"
    )
    assert_rows_equal(skipped, [(4, "light", "no_date_column")])
    assert (
        read_parquet(spark, f"{output}/rejected_files")
        .first()
        .path.endswith("cut.xlsx")
    )
    with pytest.raises(ValueError, match="--date-column"):
        run("fill-workbooks", folder, *args, *key_args[:2])


def test_pool_observations_reads_cells_from_import_workbooks(
    spark, run, book, tmp_path, output
):
    factors = [
        ["workbook_id", "sheet", "variable_name", "factor"],
        *([1, "Straw", "height", n] for n in (9, 2)),
    ]
    (tmp_path / "units.xlsx").write_bytes(build_workbook({"Factors": factors}))
    run(
        "import-workbooks",
        book,
        "--samples-sheet",
        "Straw",
        "--unit-factors",
        tmp_path / "units.xlsx",
    )
    heights = [["3", "2026-04-01", None, height] for height in ("200.0", "280.0")]
    assert read_published_rows(spark, output, 4) == {("trial", "FINAL_GROWTH"): heights}
    run("pool-observations", f"{output}/cells")
    pooled = read_parquet(spark, f"{output}/observations").select(
        "treatment_number", "variable", "value"
    )
    assert_rows_equal(pooled, [(3, "height", 200.0), (3, "height", 280.0)])


def test_archive_and_compare_glossary_use_external_dictionary(
    spark, run, book, tmp_path, output
):
    (tmp_path / "words.xlsx").write_bytes(
        build_workbook({"Dictionary": [["Variable_Name"], ["light"]]})
    )
    run("scan-workbooks", tmp_path / "words.xlsx")
    run(
        "archive-workbooks",
        book,
        "--archive",
        tmp_path / "archive",
        "--dictionary",
        f"{output}/cells",
    )
    receipt = read_parquet(spark, f"{output}/receipts").first()
    assert (receipt.verdict, receipt.n_cells) == (
        "archived",
        read_parquet(spark, f"{tmp_path}/archive").count(),
    )
    run("compare-glossary", book, "--dictionary", tmp_path / "words.xlsx")
    known = read_parquet(spark, f"{output}/comparison").filter("status <> 'unknown'")
    assert_rows_equal(known.select("variable_name", "status"), [("light", "new")])


def test_registered_downloads_are_scanned_loaded_and_corrected(
    spark, run, book, tmp_path, output
):
    (folder := tmp_path / "inbox").mkdir()
    for file_id in (7, 8):
        (folder / f"{file_id}.dat").write_text(VALID_DOWNLOAD)
    register = [
        ["file_id", "datalogger", "received_at"],
        [7, "T2", "2026-05-15 08:00:00"],
    ]
    corrected = [
        ["Datalogger", "Channel_Name", "dataset_id"],
        ["T2", CHANNELS[0], 1],
        ["T2", CHANNELS[1], 3],
    ]
    (lookup_path := tmp_path / "lists.xlsx").write_bytes(
        build_workbook({"Register": register, "Channels": corrected})
    )
    run("scan-loggers", folder, "--register", lookup_path)
    assert_rows_equal(
        read_parquet(spark, f"{output}/lines").select("file_id"), [(7,)] * 4
    )
    source_args = [
        folder,
        "--register",
        lookup_path,
        "--readings",
        tmp_path / "readings",
        "--channels",
        *CHANNELS,
    ]
    run("load-readings", *source_args, "--channel-map", book)
    run(
        "correct-readings",
        *source_args,
        "--old-map",
        book,
        "--channel-map",
        f"{lookup_path}#Channels",
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/changes").select("old_dataset_id", "dataset_id"),
        [(2, 3)] * 4,
    )
    assert_rows_equal(
        read_parquet(spark, f"{tmp_path}/readings").select("file_id", "dataset_id"),
        [(7, 1), (7, 3)] * 4,
    )


def test_check_register_reconciles_folder_with_register_sheet(
    spark, run, tmp_path, output, capsys
):
    (folder := tmp_path / "handed_in").mkdir()
    for name in ("1.xlsx", "2.XLSX", "7.xlsx"):
        (folder / name).write_bytes(build_workbook({"Data": [[1]]}))
    (register := tmp_path / "register.xlsx").write_bytes(
        build_workbook({"Files": [["workbook_id"], [1], [2], [2], [3]]})
    )
    run("check-register", folder, "--register", register)
    expected = [(1, "taken"), (2, "taken"), (3, "missing"), (7, "unlisted")]
    assert_rows_equal(
        read_parquet(spark, f"{output}/files").select("workbook_id", "status"), expected
    )
    assert capsys.readouterr().out.split() == [
        "missing",
        "1",
        "taken",
        "2",
        "unlisted",
        "1",
    ]
