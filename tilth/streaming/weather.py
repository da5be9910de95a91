"""Streaming jobs that derive weather metrics from sensor records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import (
    MICROS_PER_SECOND,
    to_calendar_date,
    interval_lit,
    micros_between,
    timestamp_lit,
)
from tilth.operators.columns import union_all
from tilth.operators.joins import join_on, outer_join
from tilth.plans.series.selection import attach_metadata
from tilth.plans.series.valuetypes import AIR_TEMPERATURE, HUMIDITY, RAIN
from tilth.plans.sheets.weather import DATE, STATION
from tilth.session import cached
from tilth.sources.catalog import SCHEMAS
from tilth.sources.tables import Table, collect_distinct_dates
from tilth.streaming.batches import for_each_batch, prefilter_by_keys

_TENTHS_PER_DEGREE = 10
_SENSOR_COLUMNS = ("t_min", "t_max", "rain")
# Raw values outside these bounds are sensor faults.
_VALID_RANGES = {AIR_TEMPERATURE: (-600, 600), HUMIDITY: (0, 100)}


def _time_bucket(time: Column, bucket_seconds: float) -> Column:
    """Return the index of the fixed-width bucket that contains ``time``."""
    micros = micros_between(timestamp_lit("0001-01-01"), time)
    return F.call_function(
        "div", micros, F.lit(round(bucket_seconds * MICROS_PER_SECOND))
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(to_calendar_date(start), to_calendar_date(end)))


def _has_valuetype(*valuetypes: int) -> Column:
    return F.col("valuetype_id").isin(*valuetypes)


def keep_sheet_current(
    records: DataFrame,
    datasets: DataFrame,
    sheet: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert running sensor aggregates into the weather sheet's ``t_min``, ``t_max`` and ``rain`` columns.

    Manually entered values must be overwritten rather than accumulated, so the running aggregates
    are stored in separate ``sensed_*`` columns. Each batch rewrites only the affected days.
    """
    table = _sheet(datasets.sparkSession, output)
    stations_df = datasets.filter(
        _has_valuetype(AIR_TEMPERATURE, RAIN) & F.isnotnull("site_id")
    )
    temperature = F.when(
        _has_valuetype(AIR_TEMPERATURE), F.col("value") / _TENTHS_PER_DEGREE
    )
    rain = F.when(_has_valuetype(RAIN), F.zeroifnull("value"))

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        running_aggs = {
            "sensed_t_min": F.least("sensed_t_min", "low"),
            "sensed_t_max": F.greatest("sensed_t_max", "high"),
            "sensed_rain": F.coalesce(
                F.col("sensed_rain") + F.col("fallen"), "sensed_rain", "fallen"
            ),
        }
        sheet_cols = {
            name: F.coalesce(f"sensed_{name}", name) for name in _SENSOR_COLUMNS
        } | {DATE: F.col("date")}
        return (
            outer_join([existing_df, updates_df], [STATION, "date"])
            .withColumns(running_aggs)
            .withColumns(sheet_cols)
            .select(existing_df.columns)
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        by_station_day = attach_metadata(batch_df, stations_df).groupBy(
            F.col("site").alias(STATION), "date"
        )
        updates_df = by_station_day.agg(
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
            F.sum(rain).alias("fallen"),
        )
        table.update_days(updates_df, merge_updates, label)

    null_sensor_cols = {
        f"sensed_{name}": F.lit(None).cast("double") for name in _SENSOR_COLUMNS
    }
    table.publish(
        sheet.withColumns({**null_sensor_cols, "date": F.col(DATE)}), "original"
    )
    return for_each_batch(records, process_batch, output, every)


def weather_sheet(spark: SparkSession, output: str) -> DataFrame:
    """Return the weather sheet maintained by :func:`keep_sheet_current`."""
    return (
        _sheet(spark, output)
        .read()
        .drop("date", *[f"sensed_{name}" for name in _SENSOR_COLUMNS])
    )


def _sheet(spark: SparkSession, output: str) -> Table:
    sensor_ddl = ", ".join(f"sensed_{name} double" for name in _SENSOR_COLUMNS)
    return Table(
        spark,
        f"{output}/weather_sheet",
        f"{SCHEMAS['weather_sheet']}, {sensor_ddl}, date date",
        by_day=True,
    )


def track_rain_events(
    records: DataFrame,
    datasets: DataFrame,
    output: str,
    every: str | None = None,
    dry_hours: float = 6,
) -> StreamingQuery:
    """Sessionise each gauge's positive readings into rain events separated by gaps longer than ``dry_hours``.

    Readings in the same ``dry_hours``-wide time bucket always belong to one event, so each batch is
    pre-aggregated by gauge and bucket. The window that merges these partial events with existing ones
    therefore sees only a few rows per day at any sampling rate. A late reading can merge two events.
    Each batch appends only new or changed events and marks their previous versions as replaced.
    An event is stored under every date it spans, so a batch reads only dates within ``dry_hours`` of its readings.
    """
    table = _events_table(datasets.sparkSession, output)
    gauges_df = datasets.filter(_has_valuetype(RAIN))
    time, value = F.col("time"), F.col("value")
    agg_inputs = {
        "first_time": time,
        "last_time": time,
        "n_rows": F.lit(1),
        "rain_mm": value,
        "peak_mm": value,
    }
    aggregations = {
        "first_time": F.min,
        "last_time": F.max,
        "n_rows": F.sum,
        "rain_mm": F.sum,
        "peak_mm": F.max,
    }
    gauge_window = Window.partitionBy("dataset_id").orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        gauge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_gap = interval_lit(hours=dry_hours)
    lookup_dates = _explode_date_range(time - session_gap, time + session_gap).alias(
        "date"
    )
    event_dates = _explode_date_range(F.col("first_time"), F.col("last_time"))

    def merge_events(
        partials_df: DataFrame, event_key: Column, *extra_aggs: Column
    ) -> DataFrame:
        by_event = partials_df.withColumn("event", event_key).groupBy(
            "dataset_id", "event"
        )
        return by_event.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()],
            *extra_aggs,
        ).drop("event")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rain_df = attach_metadata(batch_df.filter(value > 0), gauges_df).withColumns(
            agg_inputs
        )
        keys_df = rain_df.select("dataset_id", lookup_dates)
        candidates_df = prefilter_by_keys(
            table.read(collect_distinct_dates(keys_df)), keys_df.columns, keys_df
        )
        existing_df = _get_current_events(candidates_df.drop("date")).withColumn(
            "earlier", F.struct(*aggregations, F.lit(True).alias("replaced"))
        )
        partials_df = union_all(
            [existing_df, merge_events(rain_df, _time_bucket(time, dry_hours * 3_600))]
        )
        partials_df = partials_df.withColumn(
            "starts", F.col("first_time") > previous_end + session_gap
        )
        change_aggs = F.collect_list("earlier").alias("earlier"), F.bool_or(
            F.isnull("earlier")
        ).alias("changed")
        changed_df = merge_events(
            partials_df, F.count_if("starts").over(gauge_window), *change_aggs
        ).filter("changed")
        event_versions = F.array_append(
            "earlier", F.struct(*aggregations, F.lit(False).alias("replaced"))
        )
        table.append(
            changed_df.select("dataset_id", F.inline(event_versions)).withColumn(
                "date", event_dates
            ),
            label,
        )

    return for_each_batch(records, process_batch, output, every)


def rain_events(spark: SparkSession, output: str) -> DataFrame:
    """Return the events written by :func:`track_rain_events`, excluding replaced versions."""
    return _get_current_events(_events_table(spark, output).read().drop("date"))


def _get_current_events(events_df: DataFrame) -> DataFrame:
    versions_df = events_df.groupBy(*events_df.drop("replaced").columns).agg(
        F.bool_or("replaced").alias("replaced")
    )
    return versions_df.filter(~F.col("replaced")).drop("replaced")


def _events_table(spark: SparkSession, output: str) -> Table:
    schema = "dataset_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, n_rows bigint"
    schema += ", rain_mm double, peak_mm double, replaced boolean, date date"
    return Table(spark, f"{output}/events", schema, by_day=True)


def derive_vapour_deficit(
    records: DataFrame,
    datasets: DataFrame,
    output: str,
    every: str | None = None,
    max_seconds_apart: float = 60,
) -> StreamingQuery:
    """Append the vapour pressure deficit for each same-site temperature/humidity pair within ``max_seconds_apart``.

    A pair is written by the batch in which its second reading arrives. Previous readings are stored in
    ``<output>/readings``; each batch reads only nearby dates and joins only matching sites and hours.
    """
    spark = datasets.sparkSession
    stations_df = datasets.filter(
        _has_valuetype(*_VALID_RANGES) & F.isnotnull("site_id")
    )
    schema = (
        "site bigint, valuetype_id bigint, time timestamp_ntz, value double, date date"
    )
    history_table = Table(spark, f"{output}/readings", schema, by_day=True)
    deficits_table = _deficits_table(spark, output)
    range_checks = [
        F.when(_has_valuetype(valuetype), F.col("value").between(*bounds))
        for valuetype, bounds in _VALID_RANGES.items()
    ]
    time = F.col("time")
    tolerance = interval_lit(seconds=max_seconds_apart)
    lookup_dates = _explode_date_range(time - tolerance, time + tolerance)
    lookup_hours = F.explode(
        F.sequence(
            _time_bucket(time - tolerance, 3_600), _time_bucket(time + tolerance, 3_600)
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = attach_metadata(batch_df, stations_df).filter(
            F.coalesce(*range_checks)
        )
        with cached(
            valid_df.select("site", "valuetype_id", "time", "value", "date")
        ) as new_df:
            existing_df = history_table.read(
                collect_distinct_dates(new_df.select(lookup_dates.alias("date")))
            )
            existing_df = prefilter_by_keys(
                existing_df,
                ["site", _time_bucket(time, 3_600)],
                new_df.select("site", lookup_hours),
            )
            new_temperature_pairs_df = _join_temperature_humidity(
                new_df, existing_df.unionByName(new_df), max_seconds_apart
            )
            old_temperature_pairs_df = _join_temperature_humidity(
                existing_df, new_df, max_seconds_apart
            )
            # Write deficits before history so a retried batch never treats its own readings as existing ones.
            deficits_table.append(
                new_temperature_pairs_df.unionByName(old_temperature_pairs_df), label
            )
            history_table.append(new_df, label)

    return for_each_batch(records, process_batch, output, every)


def vapour_deficits(spark: SparkSession, output: str) -> DataFrame:
    """Return the vapour pressure deficits written by :func:`derive_vapour_deficit`."""
    return _deficits_table(spark, output).read()


def _deficits_table(spark: SparkSession, output: str) -> Table:
    schema = "site bigint, time timestamp_ntz, temperature double, humidity double, vpd_kpa double"
    return Table(spark, f"{output}/deficits", schema)


def _join_temperature_humidity(
    temperature_source_df: DataFrame,
    humidity_source_df: DataFrame,
    max_seconds_apart: float,
) -> DataFrame:
    """Range join on site and time bucket, exploding each temperature into the two buckets its tolerance spans."""
    time = F.col("time")
    temperature = F.col("temperature")
    tolerance = interval_lit(seconds=max_seconds_apart)
    first_bucket = _time_bucket(time - tolerance, 2 * max_seconds_apart)
    temperature_df = temperature_source_df.filter(
        _has_valuetype(AIR_TEMPERATURE)
    ).select(
        "site",
        "time",
        (F.col("value") / _TENTHS_PER_DEGREE).alias("temperature"),
        F.explode(F.array(first_bucket, first_bucket + 1)).alias("period"),
    )
    humidity_df = humidity_source_df.filter(_has_valuetype(HUMIDITY)).select(
        "site",
        time.alias("read_at"),
        F.col("value").alias("humidity"),
        _time_bucket(time, 2 * max_seconds_apart).alias("period"),
    )
    candidates_df = join_on(temperature_df, humidity_df, ["site", "period"])
    matched_df = candidates_df.filter(
        F.col("read_at").between(time - tolerance, time + tolerance)
    )
    # Tetens' formula for the saturation vapour pressure in kPa.
    saturation_kpa = 0.6108 * F.exp(17.27 * temperature / (temperature + 237.3))
    deficit_kpa = saturation_kpa * (1 - F.col("humidity") / 100)
    return matched_df.select(
        "site", "time", "temperature", "humidity", deficit_kpa.alias("vpd_kpa")
    )
