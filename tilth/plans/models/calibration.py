"""Calibration of light sensors against the radiation measured at their site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import truncate_to_hour
from tilth.operators.joins import join_on

PLAUSIBLE_RADIATION = (0, 1500)


def fit_calibration_lines(
    voltages: DataFrame,
    radiation: DataFrame,
    datasets: DataFrame,
    min_pairs: int = 10,
    min_span: float = 0.001,
) -> DataFrame:
    """Fit a linear regression of hourly mean site radiation on hourly mean voltage for each dataset in ``voltages``.

    ``radiation`` is a series table. Sensors are excluded if they have too few overlapping hours, or if
    either quantity is nearly constant over those hours.
    """
    hour = truncate_to_hour("time").alias("hour")
    hourly_voltage = (
        voltages.filter(F.isnotnull("value"))
        .groupBy("dataset_id", hour)
        .agg(F.avg("value").alias("x"))
        .join(
            datasets.select("dataset_id", F.col("site_id").alias("site")).dropna(),
            "dataset_id",
        )
    )
    valid_radiation = radiation.filter(F.col("value").between(*PLAUSIBLE_RADIATION))
    hourly_radiation = valid_radiation.groupBy("site", hour).agg(
        F.avg("value").alias("y")
    )
    return (
        join_on(hourly_voltage, hourly_radiation, ["site", "hour"])
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r2"),
            F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("span"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & (F.col("span") > min_span))
        .drop("span")
    )
