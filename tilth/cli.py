"""Harmonise field-trial data on Spark.

A TABLE is a Parquet file or folder, a table published by an earlier job, or a sheet written
as book.xlsx#Sheet (the first sheet if none is named). WORKBOOKS are an .xlsx file, a folder of them,
or their cells as a published table or one named *.parquet. Results are published under --output as new
versions; nothing there is ever overwritten.
"""

from __future__ import annotations

import argparse
import dataclasses
import functools
import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.columns import conform_columns, normalise_missing
from tilth.operators.joins import resolve_mapping
from tilth.plans.exports.export import Measurements, export_series
from tilth.plans.loggers import remap
from tilth.plans.loggers.convert import convert_folder, load_new_files, wide_table
from tilth.plans.samples.harmonise import import_into_sheet
from tilth.plans.series.directives import MARKER
from tilth.plans.series.selection import Selection
from tilth.plans.sheets.delivery import export_csv
from tilth.plans.sheets.layout import (
    SAMPLING_POINT_COLUMNS,
    STATION_COLUMNS,
    KeyColumns,
    Sheet,
)
from tilth.plans.workbooks import archive, folders, glossary, grids, observations
from tilth.plans.workbooks.inference import STANDARD_KINDS, read_inferred
from tilth.plans.workbooks.samples import SheetNames, import_own_samples
from tilth.plans.workbooks.series import export_into_workbooks
from tilth.registry import discover_queries
from tilth.session import OUTPUT_DIR_CONFIG_KEY, build_session, cleans_up, staged
from tilth.sources import loggers, workbooks
from tilth.sources.files import Inbox, reconcile_register
from tilth.sources.tables import CsvTable, Table, read_parquet

_LISTED_ID_COLUMN = "_listed_workbook_id"
_SUFFIXES = {"file_id": loggers.SUFFIX, "workbook_id": workbooks.SUFFIX}
_LIST_COLUMN_TYPES = {
    **dict.fromkeys(("file_id", _LISTED_ID_COLUMN, "request_no"), "integer"),
    **dict.fromkeys(("datalogger", "path", "sheet", "variable_name"), "text"),
    **{
        "received_at": "datetime",
        "first_day": "date",
        "last_day": "date",
        "factor": "number",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(argv)
    cleans_up(options.job)(options)


def _list(options: argparse.Namespace) -> None:
    """Show the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{query.__doc__}")


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and publish its result and, under reports, all else that it writes."""
    spark = build_session()
    table = (
        CsvTable(spark, options.output) if options.csv else Table(spark, options.output)
    )
    spark.conf.set(OUTPUT_DIR_CONFIG_KEY, f"{table.path}/reports")
    try:
        table.publish(discover_queries()[options.query](spark, options.data))
    finally:
        spark.conf.unset(OUTPUT_DIR_CONFIG_KEY)
    print(table.versions()[-1].path)


def _convert_loggers(options: argparse.Namespace) -> None:
    """Convert logger downloads into a CSV of long records."""
    spark = build_session()
    channel_map = _read_channel_map(spark, options.channel_map)
    register = _read_optional_table(spark, options.register)
    settings = {
        "register": register,
        "datalogger": options.datalogger,
        "channels": options.channels,
    }
    convert_folder(
        options.folder,
        channel_map,
        options.start,
        options.end,
        options.output,
        **settings,
    )


def _load_loggers(options: argparse.Namespace) -> None:
    """Append to a store the logger downloads that it does not hold yet."""
    spark = build_session()
    channel_map = _read_channel_map(spark, options.channel_map)
    load_new_files(
        _list_downloads(spark, options),
        channel_map,
        options.store,
        options.output,
        options.channels,
    )


def _scan_loggers(options: argparse.Namespace) -> None:
    """Read logger downloads into one typed wide table."""
    wide_table(_list_downloads(build_session(), options), options.output)


def _load_readings(options: argparse.Namespace) -> None:
    """Publish the readings of logger downloads, traceable to file, line and channel."""
    spark = build_session()
    inbox = _list_downloads(spark, options)
    channel_map = _read_channel_map(spark, options.channel_map)
    remap.load_readings(
        inbox, channel_map, options.readings, options.output, options.channels
    )


def _correct_readings(options: argparse.Namespace) -> None:
    """Repair loaded readings after the channel map was corrected, and list every change."""
    spark = build_session()
    maps = [
        _read_channel_map(spark, table)
        for table in (options.old_map, options.channel_map)
    ]
    remap.correct_readings(
        _list_downloads(spark, options),
        options.readings,
        *maps,
        options.output,
        options.channels,
    )


def _check_register(options: argparse.Namespace) -> None:
    """Hold a folder against its register: which files are taken, superseded, unlisted or missing."""
    spark = build_session()
    register = _read_optional_table(spark, options.register)
    if len(ids := [name for name in _SUFFIXES if name in register.columns]) != 1:
        raise ValueError(
            f"A register needs exactly one of the columns {' and '.join(_SUFFIXES)}"
        )
    report = reconcile_register(options.folder, register, ids[0], _SUFFIXES[ids[0]])
    report = Table(spark, f"{options.output}/files").publish(report)
    for status, count in sorted(report.groupBy("status").count().collect()):
        print(f"{status:12}{count}")


def _export(options: argparse.Namespace) -> None:
    """Export stored series into template sheets."""
    spark = build_session()
    site_column = (
        options.site_column
        or (SAMPLING_POINT_COLUMNS if options.site is None else STATION_COLUMNS).site
    )
    key_columns = KeyColumns(
        site_column, options.date_column, options.time_column, options.level_column
    )
    sheets = [
        Sheet(*_read_template(spark, table), key_columns, options.merge_on)
        for table in options.sheets
    ]
    selection = Selection(
        options.valuetype,
        options.site,
        options.project,
        options.first_day,
        options.last_day,
    )
    store = _read_store(spark, options)
    export_series(
        store,
        sheets,
        options.output,
        selection,
        overwrite=options.overwrite,
        run=options.run,
    )


def _import_samples(options: argparse.Namespace) -> None:
    """Import a table of samples into a template sheet."""
    spark = build_session()
    samples = _read_input_table(
        spark, options.samples, known={options.id_column: "text"}
    )
    column_map = None
    id_map = None
    if options.column_map:
        pairs = _read_mapping(spark, options.column_map).filter(
            F.col("source").isin(samples.columns)
        )
        column_map = dict(
            resolve_mapping(
                pairs.dropna(), ["source"], "target", ["entry_no"]
            ).collect()
        )
    if options.id_map:
        id_map = _read_mapping(spark, options.id_map).toDF(
            "entry_no", "treatment_number", "plot_code"
        )
        id_map = id_map.withColumn(
            "treatment_number", F.col("treatment_number").try_cast("bigint")
        )
    name, sheet = _read_template(spark, options.sheet)
    import_into_sheet(
        samples,
        sheet,
        name,
        options.output,
        column_map=column_map,
        id_map=id_map,
        id_column=options.id_column,
        unit_factors=dict(options.units),
        summarise=options.summarise,
        overwrite=options.overwrite,
    )


def _glossary(options: argparse.Namespace) -> None:
    """List the sheets, variables and units of a folder of workbooks, with codes and descriptions."""
    lookup = (
        options.lookup_sheet,
        options.lookup_row,
        options.own_workbook,
        *options.lookup_columns,
    )
    glossary.publish_from_folder(
        build_session(),
        options.folder,
        options.output,
        unit_row=options.unit_row,
        name_row=options.name_row,
        excluded=options.exclude,
        source=glossary.LookupSheet(*lookup),
        dictionary=options.dictionary,
        as_csv=options.csv,
    )


def _compare_glossary(options: argparse.Namespace) -> None:
    """Show where the old glossaries in a folder of workbooks disagree with a dictionary."""
    spark = build_session()
    dictionary = _read_dictionary(spark, options)
    register = _read_optional_table(spark, options.register)
    glossary.compare_with_dictionary(
        spark, options.folder, dictionary, options.output, register=register
    )


def _scan_workbooks(options: argparse.Namespace) -> None:
    """Decode a folder of workbooks into one table of typed cells."""
    spark = build_session()
    cells = folders.read_cells(
        spark,
        options.folder,
        options.output,
        _read_optional_table(spark, options.register),
    )
    Table(spark, f"{options.output}/cells").publish(cells)


def _archive_workbooks(options: argparse.Namespace) -> None:
    """Take a folder of workbooks into an archive, each once, and give every file a receipt."""
    spark = build_session()
    tables = {
        name: _read_optional_table(spark, getattr(options, name))
        for name in ("register", "unit_factors")
    }
    archive.archive_folder(
        options.folder,
        options.archive,
        _read_dictionary(spark, options),
        options.output,
        **tables,
    )


def _fill_workbooks(options: argparse.Namespace) -> None:
    """Fill every workbook's own template sheets with stored series."""
    spark = build_session()
    names = [
        options.site_column,
        options.date_column,
        options.time_column,
        options.level_column,
    ]
    if any(names) and not all(names[:2]):
        raise ValueError("Own key columns must include --site-column and --date-column")
    key_columns = KeyColumns(*names) if any(names) else None
    requests = _read_optional_table(spark, options.requests)
    store = _read_store(spark, options)
    cells = _read_all_workbooks(spark, options)
    export_into_workbooks(
        store, requests, cells, options.output, options.overwrite, key_columns
    )


def _import_workbooks(options: argparse.Namespace) -> None:
    """Import every workbook's samples into its own growth sheet, by its own mapping sheets."""
    spark = build_session()
    import_own_samples(
        _read_all_workbooks(spark, options),
        options.output,
        SheetNames(
            options.samples,
            options.target,
            options.variables,
            options.ids,
            options.id_column,
        ),
        unit_factors=_read_optional_table(spark, options.unit_factors),
        summarise=options.summarise,
        overwrite=options.overwrite,
    )


def _pool_observations(options: argparse.Namespace) -> None:
    """Gather the data of all template sheets into one long table in common units."""
    spark = build_session()
    cells = _read_all_workbooks(spark, options)
    factors = _read_optional_table(spark, options.unit_factors)
    observations.pool_observations(cells, factors, f"{options.output}/observations")


def _deliver(options: argparse.Namespace) -> None:
    """Write a sheet as CSV in key order, with dates and times as text, and print the folder of the files."""
    print(
        export_csv(
            _read_template(build_session(), options.sheet)[1],
            options.keys,
            options.output,
        ).folder
    )


def _read_input_table(
    spark: SparkSession,
    table: str,
    header_row: int = 1,
    known: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a TABLE. The rows of a sheet get their order as ``entry_no``."""
    path, _, sheet = table.partition("#")
    if path.endswith(workbooks.SUFFIX):
        # A sheet's own column of this name must be kept apart from the id of the workbook that it lies in.
        clashes = (F.col("row_no") == header_row) & (F.col("text") == "workbook_id")
        cells = _read_cells(spark, path).withColumn(
            "text", F.when(clashes, _LISTED_ID_COLUMN).otherwise(F.col("text"))
        )
        rows = read_inferred(
            cells, sheet or None, header_row, {**STANDARD_KINDS, **(known or {})}
        )
        if (
            row_no := rows.filter(F.col("bad_cells") > 0)
            .agg(F.min("row_no"))
            .first()[0]
        ) is not None:
            raise ValueError(
                f"Row {row_no} of {table} has an id, date or time that cannot be read"
            )
        rows = rows.drop("workbook_id", "sheet_pos", "bad_cells")
        return rows.withColumnsRenamed(
            {"row_no": "entry_no", _LISTED_ID_COLUMN: "workbook_id"}
        )
    return normalise_missing(read_parquet(spark, path))


def _read_optional_table(spark: SparkSession, table: str | None) -> DataFrame | None:
    """Read a register, requests or unit factors, if given."""
    return _read_input_table(spark, table, known=_LIST_COLUMN_TYPES) if table else None


def _read_store(spark: SparkSession, options: argparse.Namespace) -> Measurements:
    tables = [
        _read_input_table(spark, table)
        for table in (options.records, options.datasets, options.valuetypes)
    ]
    return Measurements(*tables, options.marker)


def _list_downloads(spark: SparkSession, options: argparse.Namespace) -> Inbox:
    register = _read_optional_table(spark, options.register)
    return loggers.list_logger_folder(
        spark, options.folder, register, options.datalogger
    )


def _is_cell_table(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or bool(Table(spark, path).versions())


def _read_all_workbooks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """The cells of a command's WORKBOOKS. Of several cell tables, the first that has a workbook counts."""
    if (
        all(_is_cell_table(spark, path) for path in options.workbooks)
        and not options.register
    ):
        cell = [*grids.SHEET, "row_no", "col_no", "text"]
        tables = [read_parquet(spark, path).select(cell) for path in options.workbooks]
        return functools.reduce(grids.with_drafts, tables)
    if len(options.workbooks) > 1 or _is_cell_table(spark, options.workbooks[0]):
        raise ValueError(
            "Name either cell tables, or one file or folder of workbooks with its register, if any"
        )
    return folders.read_cells(
        spark,
        options.workbooks[0],
        options.output,
        _read_optional_table(spark, options.register),
    )


def _read_dictionary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if _is_cell_table(spark, options.dictionary):
        return read_parquet(spark, options.dictionary)
    return folders.read_cells(spark, options.dictionary, f"{options.output}/dictionary")


def _read_cells(spark: SparkSession, path: str) -> DataFrame:
    decoded = staged(workbooks.decode_folder(spark, path))
    if unreadable := workbooks.get_unreadable_files(decoded).first():
        raise ValueError(f"{path} is not a readable workbook ({unreadable.problem})")
    return workbooks.get_readable_cells(decoded)


def _read_template(spark: SparkSession, table: str) -> tuple[str, DataFrame]:
    path, _, sheet = table.partition("#")
    name = sheet or posixpath.splitext(posixpath.basename(path.rstrip("/")))[0]
    return name, _read_input_table(spark, table, grids.NAME_ROW).drop("entry_no")


def _read_channel_map(spark: SparkSession, table: str) -> DataFrame:
    entries = _read_input_table(
        spark, table, known=dict.fromkeys(("Datalogger", "datalogger"), "text")
    )
    return entries.toDF(*map(str.lower, entries.columns))


def _read_mapping(spark: SparkSession, table: str) -> DataFrame:
    """A mapping with the target in its first column and the source in its second, both as text."""
    path, _, sheet = table.partition("#")
    if path.endswith(workbooks.SUFFIX):
        pairs = grids.read_mappings(_read_cells(spark, path), sheet or None)
        return pairs.select(F.col("workbook_id").alias("entry_no"), "target", "source")
    rows = _read_input_table(spark, table)
    pairs = conform_columns(
        rows, ["entry_no", *rows.drop("entry_no").columns[:2]]
    ).toDF("entry_no", "target", "source")
    return pairs.withColumns(
        {name: F.col(name).cast("string") for name in ("target", "source")}
    )


def _unit_factor(text: str) -> tuple[str, float]:
    name, _, factor = text.rpartition("=")
    return name, float(factor)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilth", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[argparse.Namespace], None]) -> Callable[..., object]:
        own = commands.add_parser(
            job.__name__[1:].replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        own.set_defaults(job=job)
        if job is not _list:
            own.add_argument(
                "--output",
                required=True,
                help="where results and reports are published",
            )
        return own.add_argument

    command(_list)

    add = command(_run)
    add(
        "query",
        choices=discover_queries(),
        metavar="QUERY",
        help="a name shown by the list command",
    )
    add("--data", required=True, help="the folder of Parquet tables")
    add("--csv", action="store_true", help="publish CSV instead of Parquet")

    _add_logger_commands(command)
    _add_workbook_commands(command)

    add = command(_export)
    _add_store_options(add)
    add(
        "--sheets",
        nargs="+",
        required=True,
        metavar="TABLE",
        help="a variable goes to the last one that has it",
    )
    for name in ("--valuetype", "--site", "--project"):
        add(name, type=int, help="by default all")
    for name in ("--first-day", "--last-day"):
        add(name, help="included whole")
    add(
        "--site-column",
        help=f"by default {SAMPLING_POINT_COLUMNS.site}, or {STATION_COLUMNS.site} with --site",
    )
    add("--date-column", default=SAMPLING_POINT_COLUMNS.date)
    add("--time-column", default=SAMPLING_POINT_COLUMNS.time_s)
    add("--level-column")
    add(
        "--merge-on",
        nargs="+",
        metavar="COLUMN",
        help="by default all of those four that a sheet has",
    )
    add(
        "--overwrite",
        action="store_true",
        help="replace values instead of only filling gaps",
    )
    add("--run", help="a name under which a stopped export can be resumed")

    add = command(_import_samples)
    add("samples", metavar="TABLE")
    add("--sheet", required=True, metavar="TABLE")
    add(
        "--column-map",
        metavar="TABLE",
        help="standard names in the first column, own names in the second",
    )
    add(
        "--id-map",
        metavar="TABLE",
        help="treatment numbers in the first column, own ids in the second",
    )
    add("--id-column", default="id", help="the samples' column of own ids")
    add(
        "--units",
        nargs="+",
        type=_unit_factor,
        default=[],
        metavar="COLUMN=FACTOR",
        help="columns to multiply",
    )
    add(
        "--summarise",
        action="store_true",
        help="import means, deviations and counts instead of replicates",
    )
    add(
        "--overwrite",
        action="store_true",
        help="replace values instead of only filling gaps",
    )

    add = command(_glossary)
    add("folder", help="an .xlsx file, or a folder of them")
    add("--unit-row", type=int, default=grids.UNIT_ROW)
    add("--name-row", type=int, default=grids.NAME_ROW)
    add("--exclude", nargs="*", default=grids.NON_TEMPLATE_SHEETS, metavar="SHEET")
    add(
        "--lookup-sheet",
        default=glossary.DICTIONARY.sheet,
        help="the sheet with codes and descriptions",
    )
    add(
        "--lookup-row",
        type=int,
        default=glossary.DICTIONARY.header_row,
        help="its header row",
    )
    columns = dataclasses.astuple(glossary.DICTIONARY)[-3:]
    add(
        "--lookup-columns",
        nargs=3,
        default=columns,
        metavar=("NAME", "CODE", "DESCRIPTION"),
        help="its three columns",
    )
    add(
        "--dictionary",
        metavar="PATH",
        help="other workbooks to take the lookup sheet from",
    )
    add(
        "--own-workbook",
        action="store_true",
        help="apply a lookup sheet only to the workbook that holds it",
    )
    add("--csv", action="store_true", help="publish CSV instead of Parquet")

    add = command(_deliver)
    add("sheet", metavar="TABLE")
    add(
        "--keys",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the columns to sort by first",
    )
    return parser


def _add_store_options(add: Callable[..., object]) -> None:
    for name in ("--records", "--datasets", "--valuetypes"):
        add(name, required=True, metavar="TABLE")
    add("--marker", default=MARKER, help="the word that starts a directive")


def _add_logger_commands(command: Callable[..., Callable[..., object]]) -> None:
    jobs = (
        _scan_loggers,
        _convert_loggers,
        _load_loggers,
        _load_readings,
        _correct_readings,
    )
    scan, convert, load, trace, correct = map(command, jobs)
    for add in (scan, convert, load, trace, correct):
        add("folder", help="a .dat file, or a folder of them")
        add(
            "--datalogger",
            help="the logger of all files; by default the name of each file's folder",
        )
        add(
            "--register",
            metavar="TABLE",
            help="file_id, datalogger and received_at of the <file_id>.dat to take",
        )
    for add in (convert, load, trace, correct):
        add(
            "--channel-map",
            required=True,
            metavar="TABLE",
            help="with datalogger, channel_name and dataset_id",
        )
        add(
            "--channels",
            nargs="+",
            default=loggers.CHANNELS,
            help="by default the twelve voltage inputs",
        )
    convert("--start", required=True, help="the first time to keep")
    convert("--end", required=True, help="the last time to keep")
    load("--store", required=True, help="the store's folder")
    for add in (trace, correct):
        add("--readings", required=True, help="the folder of the table of readings")
    correct(
        "--old-map",
        required=True,
        metavar="TABLE",
        help="the channel map under which they were loaded",
    )


def _add_workbook_commands(command: Callable[..., Callable[..., object]]) -> None:
    check = command(_check_register)
    check("folder", help="a folder of <file_id>.dat or <workbook_id>.xlsx")
    check(
        "--register",
        required=True,
        metavar="TABLE",
        help="with a column file_id or workbook_id",
    )

    scan, intake, compare = map(
        command, (_scan_workbooks, _archive_workbooks, _compare_glossary)
    )
    fill, merge, pool = map(
        command, (_fill_workbooks, _import_workbooks, _pool_observations)
    )
    for add in (scan, intake, compare, fill, merge, pool):
        add(
            "--register",
            metavar="TABLE",
            help="workbook_id and path of the <workbook_id>.xlsx to take",
        )
    for add in (scan, intake, compare):
        add("folder", help="an .xlsx file, or a folder of them")
    for add in (fill, merge, pool):
        add(
            "workbooks",
            nargs="+",
            metavar="WORKBOOKS",
            help="of several cell tables, earlier ones go first",
        )
    for add in (intake, compare):
        add(
            "--dictionary",
            required=True,
            metavar="WORKBOOKS",
            help="their Dictionary sheets list the known names",
        )
    for add in (intake, merge, pool):
        add(
            "--unit-factors",
            metavar="TABLE",
            help="by workbook_id, sheet and variable_name; the last entry wins",
        )
    for add in (fill, merge):
        add(
            "--overwrite",
            action="store_true",
            help="replace values instead of only filling gaps",
        )
    intake("--archive", required=True, help="the archive's folder")

    _add_store_options(fill)
    fill(
        "--requests",
        metavar="TABLE",
        help="by default a workbook gets the sites and days that its sheets name",
    )
    for role in ("site", "date", "time", "level"):
        fill(
            f"--{role}-column",
            help="by default all four are found under their usual names",
        )

    for sheet in ("samples", "target", "variables", "ids"):
        merge(
            f"--{sheet}-sheet",
            dest=sheet,
            default=getattr(SheetNames, sheet),
            help="by default %(default)s",
        )
    merge(
        "--id-column",
        default=SheetNames.id_column,
        help="the samples' column of own ids",
    )
    merge(
        "--summarise",
        action="store_true",
        help="import means, deviations and counts instead of replicates",
    )
