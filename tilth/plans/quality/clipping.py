"""Iterative sigma clipping to estimate the normal range of a series.

Sums use exact rational arithmetic, so the mean and standard deviation do not depend on row order
or partitioning, and the code paths for small and large datasets give identical results.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tilth.operators.columns import union_all
from tilth.plans.store.records import apply_by_dataset_size, get_current_readings
from tilth.session import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Readings are decimals stored as floats. Rounding error must not clip a value that lies exactly on a bound.
_TOLERANCE = 1e-9
_COUNT_FIELDS = {"dataset_id": pa.int64(), "n_kept": pa.int64()}
_STATS_FIELDS = dict.fromkeys(("mean", "stdev", "low", "high"), pa.float64())
_STATS_SCHEMA = pa.schema(_COUNT_FIELDS | _STATS_FIELDS)
_CLIPPED_SCHEMA = pa.schema(
    _COUNT_FIELDS | {"n_removed": pa.int64(), "rounds": pa.int32()} | _STATS_FIELDS
)


def compute_clipped_limits(records: DataFrame, n_sigmas: float = 3.0) -> DataFrame:
    """Summarise each dataset's current values after removing outliers beyond ``n_sigmas`` standard deviations.

    The mean and standard deviation are recomputed after each pass until no outliers remain; ``rounds``
    counts the passes that removed values. A small dataset runs all its passes in a single task. Large
    datasets use a distributed aggregation, with one Spark job per pass.
    """
    if n_sigmas < 1:
        raise ValueError("Below one deviation, clipping can remove every value")
    threshold = n_sigmas * (1 + _TOLERANCE)

    def process_small(subset: DataFrame) -> DataFrame:
        values = (
            get_current_readings(subset)
            .groupBy("dataset_id")
            .agg(F.collect_list("value"))
        )
        return values.mapInArrow(
            functools.partial(_clip_arrays, reach=threshold),
            from_arrow_schema(_CLIPPED_SCHEMA),
        )

    return apply_by_dataset_size(
        records,
        process_small,
        large=lambda subset: _clip_in_passes(get_current_readings(subset), threshold),
    )


class _Moments(NamedTuple):
    count: Fraction
    total: Fraction
    squares: Fraction
    low: Fraction
    high: Fraction

    def joined(self, other: _Moments) -> _Moments:
        sums = (left + right for left, right in zip(self[:3], other))
        return _Moments(*sums, min(self.low, other.low), max(self.high, other.high))

    def described(self) -> dict:
        # Scale by the largest magnitude first so the variance of extreme values fits in a double.
        scale = max(-self.low, self.high) or 1
        mean = self.total / self.count
        scaled_sum_of_squares = (self.squares - mean * self.total) / scale**2
        stdev = (
            math.sqrt(scaled_sum_of_squares / (self.count - 1)) * float(scale)
            if self.count > 1
            else None
        )
        value_range = {"low": float(self.low), "high": float(self.high)}
        return {
            "n_kept": int(self.count),
            "mean": float(mean),
            "stdev": stdev,
            **value_range,
        }


def _compute_moments(values: np.ndarray) -> _Moments:
    unique_values, counts = np.unique(values, return_counts=True)
    mantissas, exponents = np.frexp(unique_values)
    min_exponent = int(exponents.min())
    scaled_ints = np.ldexp(mantissas, 53).astype(np.int64).astype(object) << (
        exponents - min_exponent
    ).astype(object)
    scale = Fraction(2) ** (min_exponent - 53)
    weighted = scaled_ints * counts.astype(object)
    sums = (
        Fraction(len(values)),
        weighted.sum() * scale,
        (weighted @ scaled_ints) * scale**2,
    )
    return _Moments(*sums, Fraction(unique_values[0]), Fraction(unique_values[-1]))


def _clip_arrays(
    batches: Iterator[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    def sigma_clip(values: np.ndarray) -> dict:
        inliers, rounds = values, 0
        while True:
            stats = _compute_moments(inliers).described()
            mean = stats["mean"]
            margin = reach * (stats["stdev"] or 0)
            in_bounds = (inliers >= mean - margin) & (inliers <= mean + margin)
            if in_bounds.all():
                return stats | {
                    "n_removed": len(values) - len(inliers),
                    "rounds": rounds,
                }
            inliers, rounds = inliers[in_bounds], rounds + 1

    for batch in batches:
        rows = [
            {"dataset_id": key.as_py(), **sigma_clip(group.values.to_numpy())}
            for key, group in zip(*batch.columns)
        ]
        yield pa.RecordBatch.from_pylist(rows, _CLIPPED_SCHEMA)


def _clip_in_passes(readings: DataFrame, reach: float) -> DataFrame:
    values = staged(readings.select("dataset_id", "value"))
    margin = reach * F.zeroifnull("stdev")
    lower_bound = F.greatest("low", F.col("mean") - margin)
    upper_bound = F.least("high", F.col("mean") + margin)
    has_converged = (lower_bound == F.col("low")) & (upper_bound == F.col("high"))
    pass_stats = [staged(_compute_stats(values))]
    while not (unconverged := pass_stats[-1].where(~has_converged)).isEmpty():
        inliers = values.join(unconverged, "dataset_id").where(
            F.col("value").between(lower_bound, upper_bound)
        )
        pass_stats.append(staged(_compute_stats(inliers)))
    return (
        union_all(
            stats.where(has_converged).withColumn("rounds", F.lit(n))
            for n, stats in enumerate(pass_stats)
        )
        .join(
            pass_stats[0].select("dataset_id", F.col("n_kept").alias("n_values")),
            "dataset_id",
        )
        .withColumn("n_removed", F.col("n_values") - F.col("n_kept"))
        .select(_CLIPPED_SCHEMA.names)
    )


def _compute_stats(values: DataFrame) -> DataFrame:
    """Compute dataset statistics from per-partition moments, serialised as strings to keep arbitrary precision."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials: dict[int, _Moments] = {}
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by("dataset_id", use_threads=False)
                .aggregate([("value", "list")])
            )
            for key, group in zip(
                grouped["dataset_id"].to_pylist(), grouped["value_list"]
            ):
                moments = _compute_moments(group.values.to_numpy())
                partials[key] = (
                    moments.joined(partials[key]) if key in partials else moments
                )
        if partials:
            yield pa.record_batch(
                {
                    "dataset_id": list(partials),
                    "share": [list(map(str, m)) for m in partials.values()],
                }
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        moments = (
            _Moments(*map(Fraction, partial))
            for partial in partials["share"].to_pylist()
        )
        stats = functools.reduce(_Moments.joined, moments).described()
        return pa.Table.from_pylist(
            [stats | {"dataset_id": partials["dataset_id"][0].as_py()}], _STATS_SCHEMA
        )

    partials = values.select("dataset_id", "value").mapInArrow(
        compute_partials, "dataset_id bigint, share array<string>"
    )
    return partials.groupBy("dataset_id").applyInArrow(
        merge_partials, from_arrow_schema(_STATS_SCHEMA)
    )
