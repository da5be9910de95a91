"""Enrichment of plant samples with sensor readings from the same site.

Both jobs expect samples with a ``treatment_number`` column, which is also the site ID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.text import as_clock_seconds
from tilth.functions.times import combine_date_and_seconds
from tilth.operators.asof import asof_join
from tilth.operators.joins import join_on, lookup, outer_join
from tilth.operators.medians import aggregate_with_median
from tilth.plans.samples.plots import TREATMENT
from tilth.plans.store.records import get_current_readings
from tilth.session import staged

METRES_PER_CM = 0.01
_DAYS_PER_BLOCK = 16


def with_soil_water(
    samples: DataFrame, soil_water: DataFrame, max_age_hours: float = 24
) -> DataFrame:
    """Return one row per sample and depth with the latest soil water fraction as of the sampling time.

    Ties between probes read at the same time are broken by the highest ``dataset_id``. A sample with
    no reading in the preceding ``max_age_hours`` gets a single row with nulls.
    """
    latest_value = F.max(F.struct("dataset_id", "stored_at", "value"))["value"].alias(
        "value"
    )
    readings = staged(
        soil_water.dropna(subset=["site", "value"])
        .groupBy("site", "level", "time")
        .agg(latest_value)
    )
    sampled_at = combine_date_and_seconds("sampled_on", as_clock_seconds("clock"))
    sample_times = staged(
        samples.select(
            "sample_no", F.col(TREATMENT).alias("site"), sampled_at.alias("time")
        )
    )
    matched = staged(
        asof_join(
            sample_times,
            readings,
            ["site"],
            ["level"],
            dt.timedelta(hours=max_age_hours),
        )
    )
    return outer_join([sample_times, matched], ["site", "time"]).select(
        "sample_no",
        F.col("site").alias(TREATMENT),
        "level",
        F.col("observed_at").alias("reading_time"),
        (F.col("value") / 100).alias("soil_water"),
    )


def growth_intervals(samples: DataFrame, soil_temperature: DataFrame) -> DataFrame:
    """Compute height growth and median soil temperature between each treatment's consecutive sampling dates.

    Each interval is exploded into the blocks of days it overlaps, turning the range join into an equi-join.
    Intervals are disjoint, so a reading has at most ``_DAYS_PER_BLOCK`` candidate intervals and falls in at most one.
    """
    valid_samples = samples.dropna(subset=[TREATMENT, "sampled_on", "h_cm"])
    heights = valid_samples.groupBy(TREATMENT, F.col("sampled_on").alias("from_date"))
    heights = heights.agg((F.avg("h_cm") * METRES_PER_CM).alias("from_height"))
    window = Window.partitionBy(TREATMENT).orderBy("from_date")
    lead_columns = {
        f"to_{name}": F.lead(f"from_{name}").over(window) for name in ("date", "height")
    }
    intervals = staged(heights.withColumns(lead_columns).filter(F.isnotnull("to_date")))

    interval_keys = [TREATMENT, "from_date"]
    block_index = F.explode(
        F.sequence(
            _day_block_index("from_date"), _day_block_index(F.date_sub("to_date", 1))
        )
    )
    # Use a sort-merge join: Spark estimates the exploded size from the source files and would broadcast millions of rows.
    blocks = intervals.select(
        *interval_keys, "to_date", block_index.alias("block")
    ).hint("merge")
    records = soil_temperature.withColumnRenamed("site", TREATMENT).withColumn(
        "block", _day_block_index("date")
    )
    in_interval = (F.col("from_date") <= F.col("date")) & (
        F.col("date") < F.col("to_date")
    )
    records = join_on(records, blocks, [TREATMENT, "block"]).filter(in_interval)
    readings = get_current_readings(records, *interval_keys)
    reading_count = F.count("*").alias("n_readings")
    temperatures = aggregate_with_median(
        readings, interval_keys, "value", [reading_count], like=records
    )
    growth_rate = (F.col("to_height") - F.col("from_height")) / F.date_diff(
        "to_date", "from_date"
    )
    return lookup(intervals, temperatures, interval_keys).select(
        *interval_keys,
        "to_date",
        "from_height",
        "to_height",
        growth_rate.alias("growth_per_day"),
        F.zeroifnull("n_readings").alias("n_readings"),
        F.col("median").alias("soil_temperature"),
    )


def _day_block_index(day: str | Column) -> Column:
    return F.floor(F.unix_date(day) / _DAYS_PER_BLOCK)
