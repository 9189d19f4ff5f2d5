from fractions import Fraction
from random import Random

import pytest

from samplekit.operators.allocation import (
    capped_largest_remainder,
    largest_remainder,
    sample_size,
    sample_size_expr,
)
from tests import brute_force
from tests.support import frame, collect_sorted_tuples


@pytest.mark.parametrize(
    ("weights", "slots", "expected"),
    [
        pytest.param(
            [10, 20, 35, 35], 13, [1, 3, 5, 4], id="tie goes to the smaller key"
        ),
        pytest.param([3, 3, 4], 7, [2, 2, 3], id="plain"),
        pytest.param([3, 3, 4], 0, [0, 0, 0], id="no slots"),
        pytest.param(
            [13, 37, 36, 10, 27, 20], 121, [11, 31, 31, 8, 23, 17], id="lost in floats"
        ),
        pytest.param(
            [10**12, 2 * 10**12],
            10**11,
            [33333333333, 66666666667],
            id="beyond 64 bits",
        ),
    ],
)
def test_known_allocations(spark, weights, slots, expected):
    cells_df = frame(spark, "cell int, size bigint", list(enumerate(weights)))
    quotas_df = largest_remainder(
        cells_df, weight="size", slots=slots, tie_break=["cell"]
    )
    assert collect_sorted_tuples(quotas_df.select("cell", "quota")) == list(
        enumerate(expected)
    )


def test_grouped_allocation_matches_brute_force(spark):
    rng, rows, expected = Random(0), [], []
    for group in range(300):
        weights = {cell: rng.randint(1, 40) for cell in range(rng.randint(1, 9))}
        slots = rng.randint(0, 150)
        rows += [(group, cell, weight, slots) for cell, weight in weights.items()]
        expected += [
            (group, *item) for item in brute_force.apportion(weights, slots).items()
        ]
    cells_df = frame(spark, "team int, cell int, size bigint, slots bigint", rows)
    quotas_df = largest_remainder(
        cells_df, weight="size", slots="slots", tie_break=["cell"], within=["team"]
    )
    assert collect_sorted_tuples(quotas_df.select("team", "cell", "quota")) == sorted(
        expected
    )


@pytest.mark.parametrize("slots", [0, 20, 100, 160, 500])
def test_capped_allocation_redistributes_excess_slots(spark, slots):
    weights = dict(enumerate([50, 20, 10, 10, 5, 5]))
    capacities = dict(enumerate([0, 30, 22, 100, 12, 40]))
    rows = [(cell, weights[cell], capacities[cell]) for cell in weights]
    quotas_df = capped_largest_remainder(
        frame(spark, "cell int, share int, room bigint", rows),
        weight="share",
        capacity="room",
        slots=slots,
        tie_break=["cell"],
    )
    actual = collect_sorted_tuples(quotas_df.select("cell", "quota", "closed_in_round"))
    expected = brute_force.apportion_capped(weights, capacities, slots)
    assert actual == [(cell, *expected[cell]) for cell in weights]
    assert sum(quota for _, quota, _ in actual) == min(slots, sum(capacities.values()))


def test_small_population_uses_fallback_rate(spark):
    expected = {0: 0, 1: 1, 5: 1, 6: 2, 99: 20, 100: 100, 1000: 100}
    rate = Fraction(1, 5)
    assert {
        population: sample_size(population, 100, rate) for population in expected
    } == expected
    populations_df = frame(
        spark, "n bigint", [(population,) for population in expected]
    )
    assert (
        dict(
            collect_sorted_tuples(
                populations_df.selectExpr("n", sample_size_expr("n", 100, rate))
            )
        )
        == expected
    )
