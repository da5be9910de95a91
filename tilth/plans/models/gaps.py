"""Impute missing measurements, holding out a fifth of the observed values as a test set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.operators.joins import lookup
from tilth.operators.regression import fit_linear
from tilth.plans.models.holdout import mask_holdout_labels, role
from tilth.plans.sheets.weather import DATE, STATION, aggregate_station_days
from tilth.session import staged

# Prevents exp() from overflowing on extreme input values.
_MAX_LOG_MASS = 700.0
_TEMPERATURES = ["seen_max", "t_min", "t_mean"]


def estimate_mass(samples: DataFrame) -> DataFrame:
    """Predict each sample's mass with the allometric model ``mass = c * height^a * leaf_area^b``.

    The model is linear in log space. It is fitted once, then refitted without outliers, which are
    mostly caused by misplaced decimal points.
    """
    features_df = (
        samples.filter((F.col("h_cm") > 0) & (F.col("leaf_area") > 0))
        .withColumn("mass", F.when(F.col("mass") > 0, F.col("mass")))
        .withColumn("role", role("mass", F.col("sample_no")))
        .withColumns(
            {
                "x_height": F.log("h_cm"),
                "x_area": F.log("leaf_area"),
                "y": mask_holdout_labels(F.log("mass")),
            }
        )
    )
    initial_fit, residual_scale = fit_linear(features_df, ["x_height", "x_area"], "y")
    refined_fit, _ = fit_linear(
        features_df.filter(F.abs(F.col("y") - initial_fit) <= 3 * residual_scale),
        ["x_height", "x_area"],
        "y",
    )
    log_mass = F.coalesce(refined_fit, initial_fit)
    predicted = F.exp(
        F.when(log_mass > _MAX_LOG_MASS, _MAX_LOG_MASS).otherwise(log_mass)
    )
    return features_df.select(
        "sample_no", "role", "mass", predicted.alias("predicted_mass")
    )


def estimate_maximum_temperature(weather: DataFrame) -> DataFrame:
    """Predict ``t_max`` as the daily mean across stations plus the station's deviation from that mean.

    The deviation is regressed on the station's minimum and mean temperature deviations that day, and on its
    maximum temperature deviations on adjacent days and on all other days. A row's features exclude its own maximum.
    """
    days = aggregate_station_days(weather).withColumn(
        "role", role("t_max", F.col(STATION) % 5 + F.dayofmonth(DATE))
    )
    days = staged(
        days.select(
            STATION,
            DATE,
            "role",
            "t_max",
            "t_min",
            "t_mean",
            mask_holdout_labels("t_max").alias("seen_max"),
        )
    )
    deciles = dict(
        zip(_TEMPERATURES, days.approxQuantile(_TEMPERATURES, [0.1, 0.5, 0.9], 0.001))
    )
    days = days.withColumns(
        {
            name: _mask_error_codes(name, *values)
            for name, values in deciles.items()
            if values
        }
    )

    daily_means = days.groupBy(DATE).agg(
        *[F.avg(name).alias(f"usual_{name}") for name in _TEMPERATURES]
    )
    deviations = [F.col(name) - F.col(f"usual_{name}") for name in _TEMPERATURES]
    features = _temperature_features(*deviations)
    features_df = lookup(days, daily_means, [DATE]).withColumns(
        {**features, "departure": deviations[0]}
    )
    predicted_deviation, _ = fit_linear(features_df, list(features), "departure")
    global_median = F.lit(deciles["seen_max"][1] if deciles["seen_max"] else None)
    predicted = F.coalesce("usual_seen_max", global_median) + predicted_deviation
    return features_df.select(
        STATION, DATE, "role", "t_max", predicted.alias("predicted_t_max")
    )


def _mask_error_codes(name: str, p10: float, median: float, p90: float) -> Column:
    """Null out extreme values such as the sentinel -999.9, which would skew the daily mean used by every station."""
    return F.when(F.abs(F.col(name) - median) <= 10 * (p90 - p10), F.col(name))


def _temperature_features(
    t_max_dev: Column, t_min_dev: Column, t_mean_dev: Column
) -> dict[str, Column]:
    """Build features from a station's maximum, minimum and mean temperature deviations, filling nulls with zero."""
    station_window = Window.partitionBy(STATION).orderBy(F.unix_date(DATE))

    def smoothed_leave_one_out_mean(window: WindowSpec) -> Column:
        n_others = F.count(t_max_dev).over(window) - t_max_dev.isNotNull().cast("int")
        return (F.sum(t_max_dev).over(window) - F.zeroifnull(t_max_dev)) / (
            n_others + 1
        )

    features = {
        "x_low": t_min_dev,
        "x_mean": t_mean_dev,
        # Minimum and mean together predict the maximum better than either does alone.
        "x_low_with_mean": F.when(t_mean_dev.isNotNull(), t_min_dev),
        "x_mean_with_low": F.when(t_min_dev.isNotNull(), t_mean_dev),
        "x_adjacent_days": smoothed_leave_one_out_mean(
            station_window.rangeBetween(-1, 1)
        ),
        "x_all_days": smoothed_leave_one_out_mean(
            station_window.rangeBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return {name: F.zeroifnull(feature) for name, feature in features.items()}
