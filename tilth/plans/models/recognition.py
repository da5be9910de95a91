"""Classification and clustering of time series using features derived only from their readings."""

from __future__ import annotations

import warnings

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import to_calendar_date
from tilth.plans.models.holdout import role
from tilth.plans.store.records import get_current_readings
from tilth.session import cached, staged

_QUANTILES = [0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97]
_QUANTILE_ACCURACY = 1_000
_MIN_PARTITIONS = 8
_EXAMPLES_PER_PARTITION = 500_000
_QUARTERS = ["q0", "q1", "q2", "q3"]


def fingerprints(records: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` per dataset: a feature array that is robust to spikes and error codes.

    The features capture the level and spread of the values, the sensor's decimal precision, the
    difference between midday and night, and the sampling frequency.
    """
    value = F.col("value")
    hour = F.hour("time")
    day = to_calendar_date("time")

    def fraction_where(condition: Column) -> Column:
        return F.zeroifnull(F.avg(condition.cast("double")))

    def mean_asinh_where(condition: Column) -> Column:
        return F.avg(F.when(condition, F.asinh(value)))

    quantiles = F.transform(
        F.percentile_approx(value, _QUANTILES, _QUANTILE_ACCURACY), F.asinh
    )
    extra_features = F.array(
        quantiles[4] - quantiles[2],
        quantiles[5] - quantiles[1],
        fraction_where(value == 0),
        fraction_where(value < 0),
        *[
            fraction_where(F.abs(value * scale - F.rint(value * scale)) < 1e-6)
            for scale in (1, 10, 100)
        ],
        fraction_where(F.when(hour.between(9, 14), value == 0)),
        F.zeroifnull(
            mean_asinh_where(hour.between(9, 14))
            - mean_asinh_where(~hour.between(5, 19))
        ),
        F.log(F.count("*") / (F.date_diff(F.max(day), F.min(day)) + 1)),
    )
    # Round off floating-point differences caused by summation order, so identical data gives identical features.
    features = F.transform(
        F.concat(quantiles, extra_features), lambda feature: F.round(feature, 6)
    )
    return (
        records.filter(value.isNotNull())
        .groupBy("dataset_id")
        .agg(features.alias("fingerprint"))
    )


def classify_datasets(
    records: DataFrame, datasets: DataFrame, n_trees: int = 30, seed: int = 0
) -> DataFrame:
    """Predict each dataset's value type with a random forest fitted on the fingerprints of the ``train`` split."""
    dataset_features = (
        staged(fingerprints(records))
        .join(datasets.select("dataset_id", "valuetype_id"), "dataset_id", "left")
        .withColumn("role", role("valuetype_id", F.col("dataset_id"), "unlabelled"))
        .withColumn("features", array_to_vector("fingerprint"))
    )
    output_columns = ["dataset_id", "role", "valuetype_id"]
    train = dataset_features.filter(F.col("role") == "train")
    if (n_train := train.count()) == 0:
        return dataset_features.select(
            *output_columns, F.lit(None).cast("bigint").alias("predicted_valuetype_id")
        )
    # The random forest bootstraps per partition. Partitioning only by fingerprint makes training
    # reproducible on any cluster and independent of dataset IDs.
    examples = (
        train.groupBy("fingerprint", "valuetype_id")
        .agg(
            F.count("*").alias("weight"),
            array_to_vector("fingerprint").alias("features"),
        )
        .repartition(
            _MIN_PARTITIONS + n_train // _EXAMPLES_PER_PARTITION, "fingerprint"
        )
        .sortWithinPartitions("fingerprint", "valuetype_id")
    )
    with cached(examples):
        label_indexer = StringIndexer(inputCol="valuetype_id", outputCol="label").fit(
            examples
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=12, maxBins=48, weightCol="weight", seed=seed
        )
        model = classifier.fit(label_indexer.transform(examples))
    predicted = F.get(
        F.lit(list(label_indexer.labelsArray[0])), F.col("prediction").cast("int")
    ).cast("bigint")
    return model.transform(dataset_features).select(
        *output_columns, predicted.alias("predicted_valuetype_id")
    )


def compute_daily_shapes(records: DataFrame) -> DataFrame:
    """Compute each dataset's mean z-score for each six-hour quarter of the day.

    Datasets that are constant or have no readings in one of the quarters are dropped.
    """
    value = F.col("value")
    quarter = F.floor(F.hour("time") / 6)
    stdev = F.when(F.min(value) < F.max(value), F.stddev_samp(value))
    z_scores = [
        F.try_divide(
            F.avg(F.when(quarter == index, value)) - F.avg(value), stdev
        ).alias(name)
        for index, name in enumerate(_QUARTERS)
    ]
    return get_current_readings(records).groupBy("dataset_id").agg(*z_scores).dropna()


def cluster_shapes(
    shapes: DataFrame,
    n_clusters: int = 5,
    max_cost_ratio: float = 0.25,
    restarts: int = 8,
    iterations: int = 200,
) -> DataFrame:
    """Cluster daily shapes with k-means and add a ``cluster`` column.

    K-means can converge to a poor local optimum, so it runs up to ``restarts`` times, stopping once the
    within-cluster sum of squares is at most ``max_cost_ratio`` of the total. The lowest-cost model is used,
    with a warning if it exceeds that ratio or reaches the ``iterations`` limit.
    """
    points = staged(shapes).withColumn("features", array_to_vector(F.array(*_QUARTERS)))
    total_sum_of_squares = points.agg(
        sum(map(F.var_pop, _QUARTERS)) * F.count("*")
    ).first()[0]
    if not total_sum_of_squares:
        return points.drop("features").withColumn("cluster", F.lit(0))
    models = []
    with cached(points):
        for seed in range(restarts):
            models.append(
                KMeans(
                    k=n_clusters, seed=seed, maxIter=iterations, predictionCol="cluster"
                ).fit(points)
            )
            if models[-1].summary.trainingCost <= max_cost_ratio * total_sum_of_squares:
                break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if (
        cost_ratio := best_model.summary.trainingCost / total_sum_of_squares
    ) > max_cost_ratio:
        warnings.warn(
            f"The best of {restarts} clusterings leaves {cost_ratio:.0%} of the scatter",
            stacklevel=2,
        )
    if best_model.summary.numIter >= iterations:
        warnings.warn(
            f"The clusters may not have settled within {iterations} iterations",
            stacklevel=2,
        )
    return best_model.transform(points).drop("features")
