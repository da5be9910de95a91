"""Skew-aware operators match their plain Spark equivalents and split hot groups into slices."""

import datetime as dt
import random
from time import monotonic

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, settings
from tilth.operators import hot, ordered
from tilth.operators.asof import asof_join
from tilth.operators.hot import SLICE_ROWS_SETTING, find_hot_groups, join_dimension
from tilth.operators.medians import aggregate_with_median
from tilth.operators.ordered import OrderedGroups, sorted_with_position
from tilth.plans.quality.clipping import compute_clipped_limits


def reference_window():
    return Window.partitionBy("k").orderBy("n")


@pytest.fixture(scope="module")
def rows(table):
    """Skewed data with two large groups (one with a null key) and many small ones."""
    rng = random.Random(1)
    sizes = {None: 900, 0: 3_000} | {key: key for key in range(1, 30)}

    def random_value():
        return rng.choice([None, 0.0, 0.0, round(rng.gauss(0, 50), 1)])

    return table(
        "k int, n int, value double",
        *[(k, n * n, random_value()) for k, size in sizes.items() for n in range(size)],
    )


@pytest.fixture(params=[16, 400])
def small_slices(spark, request):
    with settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


@pytest.mark.parametrize("reach", [1, 20])
def test_lag_and_lead_cross_slice_boundaries(rows, small_slices, reach):
    def build_columns(window):
        return {
            "before": F.lag("n", reach).over(window),
            "after": F.lead("value", reach).over(window),
        }

    sliced_df = OrderedGroups(rows, ["k"], ["n"]).with_neighbours(
        rows, build_columns, reach
    )
    assert_rows_equal(sliced_df, rows.withColumns(build_columns(reference_window())))


def test_running_aggregates_carry_across_empty_slices(rows, small_slices):
    groups = OrderedGroups(rows, ["k"], ["n"])
    sparse_df = rows.filter("n < 2000 OR n > 500000 OR value > 100")
    sliced_df = groups.with_running_max(
        groups.with_running_sum(sparse_df, "sum", F.col("n")), "max", F.col("value")
    )
    assert_rows_equal(
        sliced_df,
        sparse_df.select(
            "*",
            F.sum("n").over(reference_window()),
            F.max("value").over(reference_window()),
        ),
    )


def test_hot_groups_are_split_across_window_partitions(spark, rows):
    with settings(spark, {SLICE_ROWS_SETTING: 160}):
        groups = OrderedGroups(rows, ["k"], ["n"])
    sizes = groups.with_neighbours(
        rows, lambda window: {"size": F.count("*").over(window)}
    )
    assert sizes.agg(F.max("size")).first()[0] < 400


def test_planning_stays_fast_with_thousands_of_slices(spark):
    df = spark.range(80_000).selectExpr("id % 10 = 0 AS k", "id AS n")
    with settings(spark, {SLICE_ROWS_SETTING: 16}):
        groups = OrderedGroups(df, ["k"], ["n"])
    start_time = monotonic()
    ranks = groups.with_running_sum(df, "rank", F.lit(1)).filter("NOT k")
    assert ranks.agg(F.count_distinct("rank"), F.max("rank")).first() == (
        72_000,
        72_000,
    )
    assert monotonic() - start_time < 40


def test_all_hot_groups_are_sliced_above_broadcast_limit(
    spark, rows, monkeypatch, capsys
):
    monkeypatch.setattr(hot, "MAX_BROADCAST_ROWS", 1)
    with settings(
        spark, {SLICE_ROWS_SETTING: 160, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        groups = OrderedGroups(rows, ["k"], ["n"])
        ranked_df = groups.with_running_sum(rows, "rank", F.lit(1))
        medians = aggregate_with_median(rows, ["k"], "n")
        ranked_df.join(medians, "k").explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_rows_equal(
            ranked_df, rows.withColumn("rank", F.row_number().over(reference_window()))
        )
        assert_rows_equal(
            medians, rows.groupBy("k").agg(F.median("n"), F.count_distinct("n"))
        )
    sizes = groups.with_neighbours(
        rows, lambda window: {"size": F.count("*").over(window)}
    )
    assert sizes.agg(F.max("size")).first()[0] < 400


def test_slice_size_grows_when_slice_count_is_capped(rows, small_slices, monkeypatch):
    monkeypatch.setattr(ordered, "SLICES_PER_GROUP", 6)
    groups = OrderedGroups(rows, ["k"], ["n"])
    ranked_df = groups.with_running_sum(rows, "rank", F.lit(1))
    assert_rows_equal(
        ranked_df, rows.withColumn("rank", F.row_number().over(reference_window()))
    )
    sizes = groups.with_neighbours(
        rows, lambda window: {"size": F.count("*").over(window)}
    )
    assert 300 < sizes.agg(F.max("size")).first()[0] < 1_000


def test_clipping_is_invariant_to_slice_size_and_duplicates(spark, table):
    """In the first 60 series, the two extremes lie exactly three standard deviations out and are not clipped."""
    rng = random.Random(3)
    series = [
        [round(centre + offset, 1) for offset in [0] * 17 + [-0.5, 0.5]]
        for centre in (0.7 * n for n in range(60))
    ]
    series += [
        [rng.gauss(1e6, 1) / rng.random() for _ in range(200)],
        [1e300, -1e300, 5e-324],
        [0.1] * 30,
        [4.0],
    ]
    start = at("2026-04-01")
    readings = [
        (n, start + dt.timedelta(hours=h), v, start)
        for n, values in enumerate(series)
        for h, v in enumerate(values)
    ]
    baseline = sorted(compute_clipped_limits(table("records", *readings)).collect())
    with settings(spark, {SLICE_ROWS_SETTING: 16}):
        assert (
            sorted(compute_clipped_limits(table("records", *readings * 20)).collect())
            == baseline
        )
    assert {row[1:4] for row in baseline[:60]} == {(19, 0, 0)} and baseline[
        60
    ].rounds > 2


def test_duplicates_make_group_hot_by_row_count_but_not_by_distinct_count(spark, table):
    df = table(
        "k int, n int", *[(1, 5)] * 2_000, *[(2, n) for n in range(2_000)], (3, 1)
    )
    with settings(spark, {SLICE_ROWS_SETTING: 160}):
        assert_rows_equal(find_hot_groups(df, ["k"]).table, [(1,), (2,)])
        assert_rows_equal(find_hot_groups(df, ["k"], distinct=["n"]).table, [(2,)])
    assert find_hot_groups(df, ["k"]) is None


@pytest.mark.parametrize("threshold", ["-1", "100b", "10MB"])
def test_dimension_join_matches_plain_join_at_any_broadcast_threshold(
    spark, table, rows, small_slices, threshold
):
    dimension = table(
        "k int, level double", *[(key, key / 2) for key in range(0, 40, 2)], (None, 1.0)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(
            join_dimension(rows, dimension, "k"), rows.join(dimension, "k")
        )


@pytest.mark.parametrize("kept", ["true", "value <> 0", "value <> 0 AND n > 0"])
def test_medians_and_distinct_counts_match_builtin_aggregates(rows, small_slices, kept):
    rows = rows.filter(kept)
    expected = rows.groupBy("k").agg(
        F.count("*"), F.median("value"), F.count_distinct("value")
    )
    assert_rows_equal(
        aggregate_with_median(rows, ["k"], "value", [F.count("*")]), expected
    )


def test_positions_follow_sort_order_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sorted_rows = sorted_with_position(
            rows, [F.col("value").asc_nulls_last()]
        ).collect()
    assert [row.position for row in sorted_rows] == list(range(1, rows.count() + 1))
    values = [row.value for row in sorted_rows]
    assert values == sorted(values, key=lambda value: (value is None, value))


def test_asof_join_matches_brute_force(table, small_slices):
    rng = random.Random(2)
    tolerance = dt.timedelta(hours=30)
    hours = [at("2026-03-25") + dt.timedelta(hours=n) for n in range(400)]
    sizes = {(1, None): 200, (1, 0.5): 6, (2, 0.5): 15}
    readings = [
        (*series, time, rng.random())
        for series, size in sizes.items()
        for time in rng.sample(hours, size)
    ]
    lookup_keys = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([*hours, None])) for _ in range(900)
    ]
    expected = [
        (site, level, time, *max(candidates))
        for site, time in set(lookup_keys)
        for level in (None, 0.5)
        if time
        and (
            candidates := [
                row[2:]
                for row in readings
                if row[:2] == (site, level) and time - tolerance <= row[2] <= time
            ]
        )
    ]
    observations = table(
        "site int, level double, time timestamp_ntz, value double", *readings
    )
    actual = asof_join(
        table("site int, time timestamp_ntz", *lookup_keys),
        observations,
        ["site"],
        ["level"],
        tolerance,
    )
    assert_rows_equal(actual, expected)
