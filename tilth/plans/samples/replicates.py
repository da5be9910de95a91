"""Statistics over technical replicates: samples with the same treatment and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.values import column
from tilth.operators.columns import normalise_missing
from tilth.operators.joins import join_on
from tilth.operators.medians import aggregate_with_median

DEVIATION_SUFFIX = "_stdev"
COUNT = "number_of_samples"


def summarise_replicates(
    samples: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Compute each measure's mean and sample standard deviation by ``keys``, dropping rows with null keys.

    Means keep the original column names. ``number_of_samples`` is the non-null count of
    ``count_column`` (by default the first measure), not the row count.
    """
    if not measures:
        raise ValueError("There is no numeric column to summarise")
    agg_exprs = [
        agg_func(column(name)).alias(name + suffix)
        for name in measures
        for agg_func, suffix in ((F.avg, ""), (F.stddev_samp, DEVIATION_SUFFIX))
    ]
    grouped = normalise_missing(samples).dropna(subset=list(keys)).groupBy(*keys)
    return normalise_missing(
        grouped.agg(
            *agg_exprs, F.count(column(count_column or measures[0])).alias(COUNT)
        )
    )


def find_outliers(
    samples: DataFrame, keys: Sequence[str], measures: Sequence[str], factor: float = 4
) -> DataFrame:
    """Find values above ``median * factor`` or below ``median / factor`` within each replicate group.

    Groups with fewer than three values are skipped because they are too small to identify an outlier.
    """
    group_keys = [*keys, "measure"]
    value, median = F.col("value"), F.col("median")
    values = samples.unpivot(
        ["sample_no", *keys], list(measures), "measure", "value"
    ).filter(value.isNotNull())
    agg_exprs = [
        F.count("*").alias("n_values"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    stats = aggregate_with_median(values, group_keys, "value", agg_exprs).filter(
        (F.col("n_values") >= 3) & (median > 0)
    )
    outlier_groups = stats.filter(
        (F.col("high") > median * factor) | (F.col("low") < median / factor)
    )
    outliers = join_on(values, outlier_groups, group_keys).filter(
        (value > median * factor) | (value < median / factor)
    )
    return outliers.select("sample_no", "measure", *keys, "value", "median", "n_values")
