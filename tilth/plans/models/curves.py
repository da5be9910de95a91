"""Fit a logistic growth curve for each treatment."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import TimestampLike, to_calendar_date, timestamp_lit
from tilth.operators.medians import aggregate_with_median

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Initial search grid. Its endpoints also bound the fitted parameters.
MID_DAYS = np.linspace(0, 120, 25)
RATES = np.linspace(0.02, 0.3, 15)
_REFINEMENTS = 10
_FIT_BATCH_SIZE = 64
_FIT_COLUMNS = ("top_cm", "mid_day", "rate", "rmse")


def fit_growth_curves(
    samples: DataFrame, season_start: TimestampLike, min_dates: int = 5
) -> DataFrame:
    """Fit ``top_cm / (1 + exp(-rate * (day - mid_day)))`` to each treatment's median height per date.

    Spark aggregates the samples to one point per treatment and date, so the input to each fit is bounded
    by the number of days in the season. Days are counted from ``season_start``.
    """
    day = F.date_diff("sampled_on", to_calendar_date(timestamp_lit(season_start)))
    heights = (
        samples.filter(F.col("h_cm") > 0)
        .select("treatment_number", day.alias("day"), "h_cm")
        .dropna()
    )
    points = F.sort_array(F.collect_list(F.struct("day", "median")))
    series = aggregate_with_median(
        heights, ["treatment_number", "day"], "h_cm"
    ).groupBy("treatment_number")
    series = series.agg(
        F.count("*").alias("n_dates"),
        points["day"].alias("days"),
        points["median"].alias("heights"),
    )
    schema = "treatment_number bigint, n_dates bigint, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS
    )
    return series.filter(F.col("n_dates") >= min_dates).mapInArrow(_fit_batches, schema)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group treatments by series length and fit them in vectorized batches, one matrix row per treatment."""
    for batch in batches:
        lengths = batch["n_dates"].to_numpy()
        for length in np.unique(lengths):
            group = batch.filter(lengths == length)
            for start in range(0, len(group), _FIT_BATCH_SIZE):
                rows = group.slice(start, _FIT_BATCH_SIZE)
                days, heights = (
                    rows[name].flatten().to_numpy().reshape(-1, 1, length)
                    for name in ("days", "heights")
                )
                yield pa.record_batch(
                    [*rows.columns[:2], *_fit_logistic_curves(days, heights)],
                    [*rows.column_names[:2], *_FIT_COLUMNS],
                )


def _fit_logistic_curves(days: np.ndarray, heights: np.ndarray) -> list[np.ndarray]:
    """Run a coarse-to-fine grid search, starting with the full grid because noisy series have local minima."""
    best = _select_best_candidates(
        days, heights, *(axis.reshape(1, -1) for axis in np.meshgrid(MID_DAYS, RATES))
    )
    offsets = np.meshgrid(*[np.linspace(-1, 1, 7)] * 2)
    for refinement in range(_REFINEMENTS):
        candidates = [
            np.clip(
                centre[:, None]
                + offset.ravel() * (axis[1] - axis[0]) * 0.6**refinement,
                axis[0],
                axis[-1],
            )
            for centre, offset, axis in zip(best[1:3], offsets, (MID_DAYS, RATES))
        ]
        best = _select_best_candidates(days, heights, *candidates)
    return best


def _select_best_candidates(
    days: np.ndarray, heights: np.ndarray, mid_days: np.ndarray, rates: np.ndarray
) -> list[np.ndarray]:
    """Return the asymptote, midpoint, rate and RMSE of each treatment's best-fitting candidate.

    Array axes are (treatment, candidate, point). Given a midpoint and rate, the optimal asymptote has a closed form.
    """
    sigmoids = 1 / (
        1 + np.exp(np.minimum(rates[..., None] * (mid_days[..., None] - days), 300))
    )
    asymptotes = (sigmoids * heights).sum(axis=2) / np.square(sigmoids).sum(axis=2)
    rmse = np.sqrt(np.square(heights - asymptotes[..., None] * sigmoids).mean(axis=2))
    best_indices = np.arange(len(rmse)), rmse.argmin(axis=1)
    return [
        values[best_indices]
        for values in np.broadcast_arrays(asymptotes, mid_days, rates, rmse)
    ]
