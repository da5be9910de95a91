import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tilth.operators import columns
from tilth.operators.joins import resolve_mapping, lookup
from tilth.operators.upsert import StepwiseUpsert, upsert


@pytest.mark.parametrize(
    "overwrite, expected",
    [
        (
            False,
            [
                (1, 10.0),
                (2, 21.0),
                (3, 30.0),
                (4, 40.0),
                (5, 51.0),
                (None, 60.0),
                (7, 70.0),
                (7, 70.0),
            ],
        ),
        (
            True,
            [
                (1, 11.0),
                (2, 21.0),
                (3, 30.0),
                (4, 40.0),
                (5, 51.0),
                (None, 61.0),
                (7, 71.0),
                (7, 72.0),
            ],
        ),
    ],
)
def test_upsert_handles_updates_inserts_nulls_and_duplicate_keys(
    table, overwrite, expected
):
    target_rows = [
        (1, 10.0),
        (2, math.nan),
        (3, 30.0),
        (4, 40.0),
        (None, 60.0),
        (7, 70.0),
    ]
    source_rows = [
        (1, 11.0),
        (2, 21.0),
        (3, None),
        (5, 51.0),
        (None, 61.0),
        (7, 71.0),
        (7, 72.0),
    ]
    target_df = table(
        "`plot no.` bigint, `x (m)` double, note string",
        *[(*row, "kept") for row in target_rows]
    )
    source_df = table(
        "extra string, `plot no.` int, `x (m)` double",
        *[("lost", *row) for row in source_rows]
    )
    merged_df = upsert(target_df, source_df, ["plot no."], overwrite)
    assert merged_df.dtypes == target_df.dtypes
    assert_rows_equal(
        merged_df, [(key, x, None if key == 5 else "kept") for key, x in expected]
    )


def test_void_column_takes_source_type(table):
    target_df = table("k int", (1,)).selectExpr("k", "null AS x")
    assert upsert(target_df, table("k int, x string", (1, "a")), ["k"]).collect() == [
        (1, "a")
    ]


def test_integer_column_is_widened_for_fractional_values(table):
    merged_df = upsert(
        table("k int, x bigint", (1, None)), table("k int, x double", (1, 2.5)), ["k"]
    )
    assert merged_df.collect() == [(1, 2.5)]


def test_invalid_upserts_raise_descriptive_errors(table):
    target_df = table("k int, x double")
    with pytest.raises(TypeError, match="'x' is string"):
        upsert(target_df, table("k int, x string"), ["k"])
    with pytest.raises(ValueError, match="'plot'"):
        upsert(target_df, target_df, ["plot"])
    with pytest.raises(ValueError, match="at least one key"):
        upsert(target_df, target_df, [])


def reference_upsert(target_rows, source_rows, steps, overwrite):
    rows = [dict(zip("kxy", row)) for row in target_rows]
    for step, column in sorted(steps.items()):
        updates = [
            (key, value)
            for key, source_step, value in source_rows
            if source_step == step
        ]
        new_keys = {key for key, _ in updates} - {row["k"] for row in rows}
        rows = [
            row
            | {
                column: (
                    value
                    if value is not None and (overwrite or row[column] is None)
                    else row[column]
                )
            }
            for row in rows + [{"k": key, "x": None, "y": None} for key in new_keys]
            for value in [value for key, value in updates if key == row["k"]] or [None]
        ]
    return [tuple(row.values()) for row in rows]


def assert_upsert_matches_reference(table, target_rows, source_rows, overwrite):
    steps = {0: "x", 1: "y", 2: "x", 3: "x"}
    stepwise_upsert = StepwiseUpsert(
        table("k int, step int, value double", *source_rows), ["k"]
    )
    merged_df = stepwise_upsert.merge_into(
        table("k int, x double, y double", *target_rows), steps, overwrite
    )
    assert_rows_equal(
        merged_df, reference_upsert(target_rows, source_rows, steps, overwrite)
    )


keys = st.sampled_from([None, 1, 2, 3])
cells = st.none() | st.integers(0, 99).map(float)


@given(
    sheet=st.lists(st.tuples(keys, cells, cells), max_size=5),
    values=st.lists(st.tuples(keys, st.integers(0, 3), cells), min_size=8, max_size=16),
    overwrite=st.booleans(),
)
def test_stepwise_upsert_matches_sequential_upserts(table, sheet, values, overwrite):
    assert_upsert_matches_reference(table, sheet, values, overwrite)


@pytest.mark.parametrize("overwrite", [False, True])
def test_stepwise_upsert_preserves_all_rows_for_skewed_key(table, overwrite):
    source_rows = [(1, 2, float(n)) for n in range(150)] + [
        (1, 2, None),
        (1, 0, -1.0),
        (1, 1, 5.0),
        (1, 1, 6.0),
        (2, 0, 7.0),
    ]
    assert_upsert_matches_reference(
        table, [(1, None, None), (3, 1.0, None)], source_rows, overwrite
    )


def test_lookup_uses_last_entry_and_never_matches_null_keys(table):
    mapping_df = table(
        "n int, code string, target int",
        (1, "a", 1),
        (2, "a", 2),
        (3, "b", 3),
        (4, "b", None),
        (5, None, 9),
    )
    codes_df = table("code string", ("a",), ("b",), ("c",), (None,))
    joined_df = lookup(
        codes_df, resolve_mapping(mapping_df, ["code"], "target", ["n"]), ["code"]
    )
    assert dict(joined_df.collect()) == {"a": 2, "b": None, "c": None, None: None}


def test_rename_columns_supports_swaps_and_is_not_transitive(table):
    df = table("a int, b int, c int, d int")
    assert columns.rename_columns(
        df, {"a": "b", "b": "a", "c": "e", "e": "f"}
    ).columns == ["b", "a", "e", "d"]
    with pytest.raises(ValueError, match="'B', 'b'"):
        columns.rename_columns(df, {"a": "B"})


def test_select_common_columns_matches_exact_names_and_preserves_order(table):
    common_df = columns.select_common_columns(
        table("b int, A int, `c ` int, d int"), table("a int, d int, c int, b int")
    )
    assert common_df.columns == ["b", "d"]
