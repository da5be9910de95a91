"""Estimate treatment effects on height, controlling for sampling date."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.plans.samples.plots import TREATMENT
from tilth.session import cached, create_literal_dataframe, staged


def estimate_adjusted_heights(
    samples: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Return each treatment's geometric mean height, both raw and adjusted for sampling date.

    Mean log height per treatment and date is modelled as a grand mean plus treatment and date effects, with
    a unit ridge penalty on the effects. Given the date effects, the treatment effects have a closed
    form. That leaves one unknown per date, so only vectors with one element per date are collected and
    broadcast, and each conjugate-gradient step is one aggregation over the sampling schedules.
    """
    valid_samples = samples.filter(F.col("h_cm") > 0).dropna(
        subset=[TREATMENT, "sampled_on"]
    )
    log_means = staged(
        valid_samples.groupBy(TREATMENT, "sampled_on").agg(
            F.avg(F.log("h_cm")).alias("y")
        )
    )
    date_stats = (
        log_means.groupBy("sampled_on")
        .agg(F.count("*").alias("n"), F.sum("y").alias("total"))
        .collect()
    )
    counts = np.array([row.n for row in date_stats])
    totals = np.array([row.total for row in date_stats])
    grand_mean = float(totals.sum() / max(counts.sum(), 1))

    # A slot is a date's index in these vectors. A schedule is the list of slots in which a treatment was sampled.
    slots = [(slot, row.sampled_on) for slot, row in enumerate(date_stats)]
    treatments = (
        log_means.join(
            F.broadcast(
                create_literal_dataframe(
                    samples.sparkSession, slots, "slot int, sampled_on date"
                )
            ),
            "sampled_on",
        )
        .groupBy(TREATMENT)
        .agg(
            F.sort_array(F.collect_list("slot")).alias("slots"),
            F.sum(F.col("y") - grand_mean).alias("excess"),
        )
    )
    n_dates = F.size("slots").cast("bigint")
    schedules = treatments.groupBy("slots").agg(
        F.count("*").alias("n_treatments"), F.sum("excess").alias("excess")
    )

    def sum_treatment_effects_by_date(schedule_total: Column) -> np.ndarray:
        contributions = schedules.select(
            (schedule_total / (n_dates + 1)).alias("share"), "slots"
        )
        sums = (
            contributions.select(F.explode("slots").alias("slot"), "share")
            .groupBy("slot")
            .sum("share")
            .collect()
        )
        return np.array([total for _, total in sorted(sums)])

    with cached(schedules):
        date_effects = _conjugate_gradient(
            lambda v: (counts + 1) * v
            - sum_treatment_effects_by_date(F.col("n_treatments") * _sum_over_slots(v)),
            totals
            - counts * grand_mean
            - sum_treatment_effects_by_date(F.col("excess")),
            counts + 1,
            tolerance,
        )
    treatment_effect = (F.col("excess") - _sum_over_slots(date_effects)) / (n_dates + 1)
    return treatments.select(
        TREATMENT,
        n_dates.alias("n_dates"),
        F.exp(grand_mean + F.col("excess") / n_dates).alias("raw_height_cm"),
        F.exp(grand_mean + treatment_effect).alias("adjusted_height_cm"),
    )


def _sum_over_slots(slot_values: np.ndarray) -> Column:
    values = F.expr(
        "array(" + ", ".join(f"{value!r}D" for value in slot_values.tolist()) + ")"
    ).cast("array<double>")
    return F.aggregate("slots", F.lit(0.0), lambda acc, slot: acc + F.get(values, slot))


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite operator, preconditioned by ``diagonal``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    while np.abs(residual / diagonal).max(initial=0) > tolerance:
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + direction * (residual @ (residual / diagonal)) / residual_norm_sq
        )
    return solution
