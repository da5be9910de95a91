"""Import of a field crew's sample table into a template sheet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType, NumericType, StringType

from tilth.functions.text import parse_as
from tilth.functions.values import column
from tilth.operators.columns import (
    select_common_columns,
    convert_units,
    rename_columns,
    require_columns,
)
from tilth.operators.upsert import upsert
from tilth.plans.samples.plots import CODE, TREATMENT, with_treatment
from tilth.plans.samples.replicates import COUNT, DEVIATION_SUFFIX, summarise_replicates
from tilth.plans.workbooks.grids import schema_to_kinds
from tilth.session import cached
from tilth.sources.tables import Table, publish

DATE = "date_of_measurement"
TIME = "time_of_measurement"
NOTE = "note"
# The replicate column name is upper case in workbooks and lower case in typed sheets.
REPLICATE_NAMES = ("RP", "rp")


def import_into_sheet(
    samples: DataFrame,
    sheet: DataFrame,
    sheet_name: str,
    output: str,
    *,
    column_map: Mapping[str, str] | None = None,
    id_map: DataFrame | None = None,
    id_column: str = CODE,
    unit_factors: Mapping[str, float] | None = None,
    summarise: bool = False,
    counted: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Harmonise samples, upsert them into a sheet, and publish it to ``<output>/<sheet_name>``.

    ``column_map`` maps source column names to the sheet's. ``id_map`` has the plot map's schema and
    maps ``id_column`` to treatment numbers; counts of unmatched codes are written to
    ``<output>/unknown_codes``. ``unit_factors`` holds multipliers keyed by target column name. With
    ``summarise``, replicates are aggregated to means, plus standard deviations and a count if the sheet
    has those columns; notes are dropped, and any other non-numeric shared column raises an error. Dates
    are cast to timestamps if either table uses timestamps. If a published version already exists at
    the output path, it replaces ``sheet`` as the upsert target.
    """
    table = Table(samples.sparkSession, f"{output}/{sheet_name}")
    sheet = table.read_or(sheet)
    require_columns(sheet, unit_factors or (), f"sheet {sheet_name}")
    samples = rename_columns(samples, column_map or {})
    if id_map is not None:
        samples = with_treatment(samples, id_map, id_column)
    required_columns = {
        *select_common_columns(samples, sheet).columns,
        id_column,
        TREATMENT,
    }
    # Cache so the unknown-code report and the upsert's keys and values share one scan and one lookup.
    with cached(
        samples.drop(
            *(name for name in samples.columns if name not in required_columns)
        )
    ) as samples:
        if id_map is not None:
            unmatched_by_code = samples.filter(F.isnull(TREATMENT)).groupBy(
                column(id_column)
            )
            publish(
                unmatched_by_code.agg(F.count("*").alias("n_samples")),
                f"{output}/unknown_codes",
            )
        incoming = conform_to_sheet(samples, sheet, unit_factors or {})
        if {dict(df.dtypes).get(DATE) for df in (incoming, sheet)} == {
            "date",
            "timestamp_ntz",
        }:
            incoming, sheet = (
                df.withColumn(DATE, F.col(DATE).cast("timestamp_ntz"))
                for df in (incoming, sheet)
            )
        if summarise:
            incoming = _summarise(incoming, sheet, counted)
        return table.publish(
            upsert(sheet, incoming, merge_keys(incoming.columns), overwrite)
        )


def merge_keys(shared_columns: Sequence[str]) -> list[str]:
    """Return the upsert keys: treatment, plus date and replicate number if shared. The time column is never a key."""
    if TREATMENT not in shared_columns:
        raise ValueError(f"Samples and sheet must share the column {TREATMENT!r}")
    return [
        name for name in (TREATMENT, DATE, *REPLICATE_NAMES) if name in shared_columns
    ]


def conform_to_sheet(
    samples: DataFrame, sheet: DataFrame, unit_factors: Mapping[str, float]
) -> DataFrame:
    """Select the columns shared with the sheet, parse strings to the sheet's types, and convert units."""
    projected = select_common_columns(samples, sheet)
    kinds = schema_to_kinds(sheet.schema, [TIME])
    string_columns = [
        field.name
        for field in projected.schema
        if isinstance(field.dataType, StringType)
    ]
    return convert_units(
        projected.withColumns(
            {name: parse_as(kinds[name], name) for name in string_columns}
        ),
        unit_factors,
    )


def _summarise(samples: DataFrame, sheet: DataFrame, counted: str | None) -> DataFrame:
    require_columns(
        samples, [TREATMENT, DATE], "part of the samples that the sheet shares"
    )
    non_measures = {name + DEVIATION_SUFFIX for name in samples.columns} | {
        TREATMENT,
        DATE,
        COUNT,
        *REPLICATE_NAMES,
    }
    measures = [
        name for name in samples.columns if name not in non_measures and name != NOTE
    ]
    for name in measures:
        if not isinstance(samples.schema[name].dataType, (NumericType, NullType)):
            raise ValueError(
                f"The column {name!r} cannot be summarised, as it holds more than numbers"
            )
    summary = summarise_replicates(samples, [TREATMENT, DATE], measures, counted)
    if TIME in measures and isinstance(sheet.schema[TIME].dataType, IntegralType):
        summary = summary.withColumn(TIME, F.floor(TIME))
    return summary
