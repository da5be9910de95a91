"""Single-pass linear least squares regression."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[Column, float]:
    """Fit a linear model on complete rows; return the prediction column and the residual standard deviation.

    Only the means and covariance matrix are collected to the driver. Constant or duplicate features
    are supported. If there are no labelled rows, the prediction is null.
    """
    columns = [*features, label]
    index_pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    means, moments = (
        df.dropna(subset=columns)
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in index_pairs]),
        )
        .first()
    )
    if means[-1] is None:
        return F.lit(None).cast("double"), 0.0
    covariance = np.empty((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    coefficients = np.linalg.lstsq(
        covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-10
    )[0]
    intercept = F.lit(float(means[-1] - coefficients @ means[:-1]))
    prediction = sum(
        (F.col(name) * coef for name, coef in zip(features, coefficients.tolist())),
        intercept,
    )
    residual_variance = max(
        covariance[-1, -1] - coefficients @ covariance[:-1, -1], 0.0
    )
    return prediction, float(residual_variance**0.5)
