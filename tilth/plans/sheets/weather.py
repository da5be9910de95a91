"""Aggregation and merge jobs for the daily weather sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.aggregates import first_non_null
from tilth.operators.columns import union_all
from tilth.operators.upsert import upsert
from tilth.plans.sheets.layout import WEATHER_COLUMNS, WEATHER_KEYS, Sheet
from tilth.plans.workbooks.grids import NAME_ROW, schema_to_kinds, read_sheets
from tilth.session import cached
from tilth.sources.tables import Table, publish

STATION, DATE = WEATHER_KEYS


def aggregate_station_days(weather: DataFrame) -> DataFrame:
    """Return one row per station and date, averaging each measure over rows with duplicate keys."""
    means = [
        F.avg(name).alias(name)
        for name in Sheet("weather", weather, WEATHER_COLUMNS).measures
    ]
    return weather.dropna(subset=WEATHER_KEYS).groupBy(*WEATHER_KEYS).agg(*means)


def period_summary(weather: DataFrame) -> DataFrame:
    """Aggregate weather per station and month, per station, per month and overall, as labelled by ``scope``."""
    aggregates = [
        F.count("*").alias("n_days"),
        F.min("t_min").alias("t_min_low"),
        F.max("t_max").alias("t_max_high"),
        F.avg("t_mean").alias("t_mean"),
        F.avg("rain").alias("rain_per_day"),
        F.count_if(F.col("rain") > 0).alias("rain_days"),
        F.count_if(F.isnull("rain")).alias("rain_missing"),
    ]
    station_days = aggregate_station_days(weather).withColumn(
        "month", F.trunc(DATE, "month")
    )
    # Use a global aggregate for the grand total because, unlike a grouping set, it returns a row for empty input.
    subtotals = station_days.groupingSets(
        [[STATION, "month"], [STATION], ["month"]], STATION, "month"
    ).agg(*aggregates)
    grouping_label = F.concat_ws(
        "_",
        F.when(F.isnotnull(STATION), "station"),
        F.when(F.isnotnull("month"), "month"),
    )
    scope = F.when(grouping_label == "", "all").otherwise(grouping_label)
    return union_all([subtotals, station_days.agg(*aggregates)]).select(
        scope.alias("scope"), "*"
    )


def degree_days(weather: DataFrame, base_temperature: float = 5) -> DataFrame:
    """Compute daily and cumulative growing degree days and rainfall for every day in each station's date range.

    The windows operate on one row per station and day, so partition size is bounded by the number of days.
    """
    station_window = Window.partitionBy(STATION).orderBy(DATE)
    cumulative_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    degrees_above_base = (F.col("t_min") + F.col("t_max")) / 2 - base_temperature
    is_observed = F.col("days_after") == 0
    gap_filled = (
        aggregate_station_days(weather)
        .withColumn(
            "hole",
            F.zeroifnull(F.date_diff(F.lead(DATE).over(station_window), DATE) - 1),
        )
        .withColumn("days_after", F.explode(F.sequence(F.lit(0), "hole")))
        .select(
            STATION,
            F.date_add(DATE, "days_after").alias(DATE),
            F.when(
                is_observed & degrees_above_base.isNotNull(),
                F.greatest(degrees_above_base, F.lit(0.0)),
            ).alias("gdd"),
            F.when(is_observed, F.col("rain")).alias("rain"),
        )
    )
    return gap_filled.select(
        *WEATHER_KEYS,
        "gdd",
        F.sum(F.zeroifnull("gdd")).over(cumulative_window).alias("gdd_total"),
        F.sum(F.zeroifnull("rain")).over(cumulative_window).alias("rain_total"),
        F.count_if(F.isnull("gdd")).over(cumulative_window).alias("days_missing"),
    )


def merge_submissions(
    cells: DataFrame, sheet_name: str, target: Sheet, output_dir: str
) -> DataFrame:
    """Upsert the sheets named ``sheet_name`` from all workbooks into ``target`` and publish the result.

    Where workbooks overlap, each cell takes the first non-null value in workbook and row order. Rows
    with a missing or unparseable site or date are written to ``<output_dir>/rejected_rows``.
    """
    table = Table(cells.sparkSession, f"{output_dir}/{target.name}")
    keys = list(target.keys.values())
    has_site_and_date = F.isnotnull(target.key_columns.site) & F.isnotnull(
        target.key_columns.date
    )
    sort_key = F.struct("workbook_id", "sheet_pos", "row_no")
    first_values = [
        first_non_null(name, sort_key).alias(name)
        for name in target.rows.columns
        if name not in keys
    ]
    column_kinds = schema_to_kinds(target.rows.schema, [target.key_columns.time_s])
    with cached(read_sheets(cells, sheet_name, NAME_ROW, column_kinds)) as submitted:
        publish(submitted.filter(~has_site_and_date), f"{output_dir}/rejected_rows")
        incoming = submitted.filter(has_site_and_date).groupBy(*keys).agg(*first_values)
        return table.publish(upsert(table.read_or(target.rows), incoming, keys))
