"""Check fitted models against brute force and evaluate trained models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, day, run_sql
from tilth.plans.models import gaps, queries, recognition
from tilth.plans.models.curves import fit_growth_curves
from tilth.registry import load_duckdb_sql
from tilth.sources.catalog import read_table, read_tables

QUARTERS = ["q0", "q1", "q2", "q3"]


@pytest.fixture(params=["sample_data", "damaged_data"])
def data(request):
    return request.getfixturevalue(request.param)


def heights(data):
    samples = run_sql(load_duckdb_sql()["map_custom_ids"], data).to_pandas()
    return samples[samples.h_cm > 0].dropna(subset=["treatment_number", "sampled_on"])


def test_growth_curve_fit_recovers_known_parameters(table):
    dates = pd.date_range("2026-03-01", periods=12, freq="8D").date
    points = [
        (1, date, 140 / (1 + np.exp(-0.087 * (8 * n - 43.3))))
        for n, date in enumerate(dates)
    ]
    samples = table(
        "treatment_number bigint, sampled_on date, h_cm double",
        *points,
        (1, day("1900-01-01"), 1e-9),
    )
    fit = fit_growth_curves(samples, "2026-03-01").first()
    assert (fit.top_cm, fit.mid_day, fit.rate) == pytest.approx(
        (140, 43.3, 0.087), rel=2e-3
    )


def test_mass_estimates_on_held_out_samples(spark, sample_data):
    result = queries.sample_mass_model(spark, sample_data)
    result_pdf = result.toPandas()
    train = result_pdf[result_pdf.role == "train"]
    test = result_pdf[result_pdf.role == "test"]
    assert (test.sample_no % 5 == 0).all() and (train.sample_no % 5 != 0).all()
    assert (
        result_pdf.mass.isna() == (result_pdf.role == "impute")
    ).all() and np.isfinite(result_pdf.predicted_mass).all()
    assert (test.mass - test.predicted_mass).abs().mean() < 0.2 * (
        test.mass - train.mass.median()
    ).abs().mean()
    relabelled_df = read_table(spark, sample_data, "field_samples").withColumn(
        "mass", F.expr("if(sample_no % 5 = 0, 1, mass)")
    )
    assert_rows_equal(
        gaps.estimate_mass(relabelled_df).drop("role", "mass"),
        result.drop("role", "mass"),
    )


def test_temperature_estimates_on_held_out_days(spark, sample_data):
    result = queries.weather_gap_model(spark, sample_data)
    result_pdf = result.toPandas()
    train = result_pdf[result_pdf.role == "train"]
    test = result_pdf[result_pdf.role == "test"]
    date_means = test.weather_date.map(
        train.groupby("weather_date").t_max.mean()
    ).fillna(train.t_max.mean())
    assert (
        np.isfinite(result_pdf.predicted_t_max).all()
        and not result_pdf.duplicated(["weather_station_id", "weather_date"]).any()
    )
    assert (test.t_max - test.predicted_t_max).abs().mean() < 0.92 * (
        test.t_max - date_means
    ).abs().mean()
    masked_t_max = F.expr(
        "if((weather_station_id + day(weather_date)) % 5 = 0, 99, t_max)"
    )
    masked_result = gaps.estimate_maximum_temperature(
        read_table(spark, sample_data, "weather_sheet").withColumn(
            "t_max", masked_t_max
        )
    )
    assert_rows_equal(masked_result.drop("role", "t_max"), result.drop("role", "t_max"))


def test_temperature_estimates_are_robust_to_sentinel_values(spark, sample_data):
    weather = read_table(spark, sample_data, "weather_sheet")
    corrupted_df = weather.withColumn(
        "t_max", F.expr("if(weather_station_id = 1, -999.9, t_max)")
    )
    result_pdf = (
        gaps.estimate_maximum_temperature(corrupted_df)
        .where("role = 'test' AND weather_station_id <> 1")
        .toPandas()
    )
    assert (result_pdf.t_max - result_pdf.predicted_t_max).abs().mean() < 1.2


def test_value_type_predictions_on_held_out_datasets(spark, sample_data):
    result = queries.valuetype_classifier(spark, sample_data)
    result_pdf = result.toPandas()
    train = result_pdf[result_pdf.role == "train"]
    test = result_pdf[result_pdf.role == "test"]
    assert (
        set(result_pdf.predicted_valuetype_id) <= set(train.valuetype_id)
        and (result_pdf.role == "unlabelled").any()
    )
    baseline_errors = (test.valuetype_id != train.valuetype_id.mode()[0]).sum()
    assert (
        test.valuetype_id != test.predicted_valuetype_id
    ).sum() <= 0.15 * baseline_errors
    records, datasets = read_tables(spark, sample_data, "records", "datasets")
    relabelled_df = datasets.withColumn(
        "valuetype_id", F.expr("if(dataset_id % 5 = 0, 99, valuetype_id)")
    )
    prediction_cols = ["dataset_id", "predicted_valuetype_id"]
    assert_rows_equal(
        recognition.classify_datasets(records, relabelled_df).select(prediction_cols),
        result.select(prediction_cols),
    )


@pytest.mark.parametrize("number, learnt", [(5, False), (6, True)])
def test_models_fit_one_training_row_and_predict_null_without_any(
    table, number, learnt
):
    samples = table(
        "sample_no bigint, h_cm double, leaf_area double, mass double",
        (number, 9.0, 9.0, 2.0),
        (7, 1.0, 1.0, -1.0),
    )
    weather = table(
        "weather_sheet",
        (number, day("2026-03-05"), None, 2.0),
        (7, day("2026-04-01"), 1.0, None),
    )
    records = table(
        "records",
        *[
            (dataset_id, at("2026-03-01"), 1.0, at("2026-03-01"))
            for dataset_id in (number, 7)
        ],
    )
    classified_df = recognition.classify_datasets(
        records, table("datasets", (number, None, None, 2, None))
    )
    for result in (
        gaps.estimate_mass(samples),
        gaps.estimate_maximum_temperature(weather),
        classified_df,
    ):
        assert [row[-1] for row in result.collect()] == [
            pytest.approx(2) if learnt else None
        ] * 2


def test_clustering_warns_on_poor_fit_and_non_convergence(spark):
    noise_df = spark.range(200).selectExpr(
        "id AS dataset_id", *[f"hash(id, {n}) / 2e9 AS q{n}" for n in range(4)]
    )
    with pytest.warns(UserWarning) as caught_warnings:
        assert (
            recognition.cluster_shapes(noise_df, restarts=1, iterations=1).count()
            == 200
        )
    assert all(
        any(phrase in str(warning.message) for warning in caught_warnings)
        for phrase in ("of the scatter", "settled")
    )
