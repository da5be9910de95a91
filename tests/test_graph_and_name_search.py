import random
import string

import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tilth.operators.components import connected_components
from tilth.operators.regression import fit_linear
from tilth.operators.similarity import candidate_pairs, find_fuzzy_matches


def test_connected_components_on_chain_star_and_cycle(table):
    chain = random.Random(3).sample(range(1_000, 1_400), 400)
    star = [(2_500, leaf) for leaf in range(2_000, 2_300)]
    cycle = [(-1, 5), (5, 9), (9, -1), (5, 9)]
    edges = table(
        "a bigint, b bigint",
        *zip(chain, chain[1:]),
        *star,
        *cycle,
        (77, 77),
        (78, None),
    )
    expected = dict.fromkeys(range(1_001, 1_400), 1_000) | dict.fromkeys(
        [*range(2_001, 2_300), 2_500], 2_000
    )
    assert_rows_equal(
        connected_components(edges), [*expected.items(), (5, -1), (9, -1)]
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matches_agree_with_brute_force(table):
    rng, alphabet = random.Random(4), "ab_ö試🌱"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet[:3], alphabet[-1]])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    known_names = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(20), 33, 70]
        for _ in range(3)
    }
    queries = {add_typos(name) for name in sorted(known_names) for _ in range(12)}
    pairs = [
        (a, b, edit_distance(a, b))
        for a in queries
        for b in known_names
        if abs(len(a) - len(b)) <= 2
    ]
    matches = find_fuzzy_matches(
        table("a string", *zip(queries), (None,)), table("b string", *zip(known_names))
    )
    assert_rows_equal(matches, [pair for pair in pairs if pair[2] <= 2])


def test_common_prefix_does_not_cause_all_pairs_comparison(table):
    rng, candidate_counts = random.Random(5), []
    for count in (300, 600):
        queries, known_names = (
            {
                "soil_water_content_"
                + "".join(rng.choices(string.ascii_lowercase, k=5))
                for _ in range(count)
            }
            for _ in range(2)
        )
        queries |= {
            name[:20] + name[21:] + "x" * (len(queries) % 2)
            for name in sorted(known_names)[:: count // 20]
        }
        tables = table("a string", *zip(queries)), table("b string", *zip(known_names))
        candidate_counts.append(candidate_pairs(*tables).count())
        if count == 300:
            pairs = [
                (a, b, edit_distance(a[19:], b[19:]))
                for a in queries
                for b in known_names
            ]
            assert_rows_equal(
                find_fuzzy_matches(*tables), [pair for pair in pairs if pair[2] <= 2]
            )
    assert candidate_counts[0] < 10 * 300 and candidate_counts[1] < 10 * 600


def test_fit_linear_handles_constant_and_collinear_features(table):
    points = [(float(x), float(x), 1.0, 3.0 - 2 * x) for x in range(10)]
    df = table(
        "a double, b double, c double, y double", *points, (20.0, 20.0, 1.0, None)
    )
    prediction, residual_std = fit_linear(df, ["a", "b", "c"], "y")
    assert np.ravel(df.select(prediction).collect()) == pytest.approx(
        [3.0 - 2 * x for x in [*range(10), 20]]
    )
    assert residual_std == pytest.approx(0, abs=1e-6)
