from bisect import bisect_left
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from math import ceil
from random import Random

import numpy as np
import pytest

from samplekit import limits
from samplekit.errors import SampleKitError
from samplekit.operators import profiles
from samplekit.operators import rows as row_operators
from samplekit.operators.components import connected_components
from samplekit.operators.copies import deduplicate_by_id, id_masks
from samplekit.operators.joins import lookup_join
from samplekit.operators.moments import compute_moments
from samplekit.operators.raking import rake
from samplekit.operators.ranks import quantiles, rank_values
from samplekit.operators.timeline import gap_statistics, partial_session_aggregates
from tests import brute_force
from tests.support import LARGE_DATA_SETTINGS, frame, settings, collect_sorted_tuples

NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_first_per_key_sorts_nulls_last(spark):
    rows = [
        ("a", None, 1),
        ("a", "y", 3),
        ("a", "y", 2),
        ("b", None, 9),
        (None, "z", 0),
    ]
    df = frame(spark, "k string, x string, y int", rows)
    result_df = row_operators.first_per_key(df, ["k"], ["x", "y"])
    assert collect_sorted_tuples(result_df) == [
        ("a", "y", 2),
        ("b", None, 9),
        (None, "z", 0),
    ]


@pytest.mark.parametrize(
    "slots", ["1000", "7", "1"], ids=["exact", "false alarms", "full"]
)
def test_removes_duplicates_for_any_filter_size(spark, slots):
    rng = Random(0)
    ids = [-(2**63), *range(-700, 700), 2**63 - 1]
    duplicate_ids = [
        n for n in rng.sample(ids, 60) for _ in range(rng.choice([1] * 30 + [2]))
    ]
    rows = [
        (n, None if n % 3 else "x")
        for n in [*ids, *duplicate_ids, ids[0], *ids[-1:] * 700]
    ]
    rng.shuffle(rows)
    with settings(
        spark, {limits.DEDUP_FILTER_MIN_BYTES: "0", limits.DEDUP_FILTER_ROWS: slots}
    ):
        deduplicated_df = deduplicate_by_id(
            frame(spark, "id bigint, text string", rows), "id"
        )
        assert collect_sorted_tuples(deduplicated_df) == sorted(set(rows))


def test_id_masks_flag_ids_seen_twice_and_fall_back_to_whole_block(spark):
    ids_df = frame(
        spark, "id bigint", [(n,) for n in [0, 1, 64, 65, 65, 128, 129, 129, 129]]
    )
    assert collect_sorted_tuples(id_masks(ids_df, "id")) == [
        (0, 0b11, 0),
        (1, 0b11, 0b10),
        (2, 0b11, 0b11),
    ]


@pytest.mark.parametrize(
    "buckets", [2**25, 100, 1], ids=["exact", "false alarms", "full"]
)
def test_key_counts_are_exact_for_any_filter_size(spark, monkeypatch, buckets):
    monkeypatch.setattr(profiles, "_KEY_BUCKETS", buckets)
    unique_rows = [(f"line {n // 2}", n % 2, ["x"]) for n in range(300)]
    null_keys = [
        (None, 1, ["x"]),
        (None, 1, ["y"]),
        ("line 0", None, None),
        (None, None, None),
    ]
    duplicates = [("", 1, None)] * 2 + [("busy", 1, ["x", None])] * 200
    conflicting_tags = [
        (None, []),
        ([], [None]),
        ([None], [""]),
        (["x", "y"], ["y", "x"]),
    ]
    conflicts = [
        ("split", day, tags)
        for day, pair in enumerate(conflicting_tags)
        for tags in pair
    ]

    def count_keys(rows):
        df = frame(spark, "line string, day int, tags array<string>", rows)
        (counts,) = collect_sorted_tuples(profiles.key_uniqueness(df, ["line", "day"]))
        return counts

    assert count_keys(unique_rows + null_keys + duplicates + conflicts) == (
        514,
        4,
        306,
        6,
        4,
        False,
    )
    assert count_keys(unique_rows) == (300, 0, 300, 0, 0, True)
    assert count_keys(unique_rows * 2) == (600, 0, 300, 300, 0, False)
    assert count_keys(null_keys) == (4, 4, 0, 0, 0, False)
    assert count_keys([]) == (0, 0, 0, 0, 0, True)


def test_collect_summary_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "MAX_SUMMARY_ROWS", 3)
    assert len(row_operators.collect_summary(spark.range(3))) == 3
    with pytest.raises(SampleKitError):
        row_operators.collect_summary(spark.range(4))


@pytest.mark.parametrize(
    "sizing", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_plain_join(spark, sizing, null_safe):
    facts = list(enumerate(["busy"] * 30 + [None] * 20 + ["rare", "unknown"]))
    lookup = {"busy": 1, "rare": 2, None: 3, "unused": 4}
    matched = [
        (n, key, lookup[key])
        for n, key in facts
        if key in lookup and (key or null_safe)
    ]
    unmatched = [fact for fact in facts if fact not in [row[:2] for row in matched]]
    expected = {
        "inner": matched,
        "left": sorted(matched + [(*fact, None) for fact in unmatched]),
        "left_semi": [row[:2] for row in matched],
        "left_anti": unmatched,
    }
    facts_df = frame(spark, "n int, key string", facts)
    lookup_df = frame(spark, "key string, value int", list(lookup.items()))
    with settings(spark, sizing):
        for how, rows in expected.items():
            joined_df = lookup_join(
                facts_df, lookup_df, ["key"], how, spread_by="n", null_safe=null_safe
            )
            assert (
                collect_sorted_tuples(joined_df.selectExpr("n", "* EXCEPT (n)")) == rows
            )


def test_skewed_join_key_is_salted_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key")
    with settings(
        spark, LARGE_DATA_SETTINGS | NO_COALESCING | {limits.ROWS_PER_SHARD: "100"}
    ):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], spread_by="id")
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df.selectExpr("spark_partition_id()"))
        )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 0.2 * 30_000


def test_ranks_and_quantiles_are_exact(spark):
    rng = Random(0)
    pool = [0] * 50 + [None, -(2**63), 2**63 - 1, 2**63 - 2]
    pool += [rng.randint(-(10**n), 10**n) for n in range(1, 12) for _ in range(8)]
    pool += range(10**9, 10**9 + 20)
    rows = [(rng.choice(["a", "b", None]), rng.choice(pool)) for _ in range(1500)]
    df = frame(spark, "team string, x bigint", rows)
    sorted_values = {
        team: sorted(x for row_team, x in rows if row_team == team and x is not None)
        for team in ("a", "b", None)
    }

    assert collect_sorted_tuples(rank_values(df, "x", ["team"])) == [
        (team, x, xs.count(x), bisect_left(xs, x), len(xs))
        for team, xs in sorted_values.items()
        for x in sorted(set(xs))
    ]
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    assert collect_sorted_tuples(quantiles(df, "x", probabilities, ["team"])) == [
        (team, *(xs[ceil(p * len(xs)) - 1] for p in probabilities.values()))
        for team, xs in sorted_values.items()
    ]


def make_events_at_hours(spark, hours_by_key):
    start = datetime(1969, 12, 30, tzinfo=timezone.utc)
    rows = [
        (key, start + timedelta(hours=h))
        for key, hours in hours_by_key.items()
        for h in hours
    ]
    return frame(spark, "key string, time timestamp", rows)


def test_gaps_are_computed_within_and_across_hours(spark):
    hours = {"alone": [5], "brief": [0, 0.25, 0.75], "long": [0, 0, 24, 47.5, 100]}
    gaps_df = gap_statistics(
        make_events_at_hours(spark, hours), "key", "time", short_hours=24
    )
    expected = [
        ("alone", None, None, 0),
        ("brief", 0.375, 0.5, 2),
        ("long", 25, 52.5, 2),
    ]
    assert collect_sorted_tuples(gaps_df.drop("last_time")) == expected


def test_session_ends_only_when_gap_exceeds_timeout(spark):
    events_df = make_events_at_hours(
        spark, {"a": [0, 0, 72, 144, 216.001, 217, 500], "b": [10]}
    )
    partials_df = partial_session_aggregates(
        events_df, "key", "time", 72, {"n": "count(*)"}
    )
    sessions_df = partials_df.groupBy("key", "session_no").sum("n")
    assert collect_sorted_tuples(sessions_df) == [
        ("a", 1, 4),
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 1, 1),
    ]


@pytest.mark.parametrize(
    "sizing",
    [
        {},
        LARGE_DATA_SETTINGS
        | NO_COALESCING
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
    ],
    ids=["one chunk", "many chunks"],
)
def test_connected_components_handles_long_chains_and_hubs(spark, sizing):
    rng = Random(0)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(n, n + 1) for n in range(1000, 1100)]
    edges += [(2999, n) for n in range(2000, 2300)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    edges += [(4000, 4000), *edges[:50]]
    with settings(spark, sizing):
        edges_df = frame(spark, "a bigint, b bigint", edges).repartition(4)
        result = collect_sorted_tuples(connected_components(edges_df, "a", "b"))
    components = brute_force.components(edges)
    assert result == sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )


def test_moments_match_numpy(spark):
    data = np.random.default_rng(0).normal(10, 3, size=(500, 2))
    moments = compute_moments(
        frame(spark, "x double, y double", data.tolist()), {"x": "x", "y": "y"}
    )
    assert moments.n == 500
    np.testing.assert_allclose(moments.means(["y", "x"]), data.mean(axis=0)[::-1])
    np.testing.assert_allclose(
        moments.covariances(["x", "y"]), np.cov(data.T, bias=True)
    )


def test_raking_reports_non_convergence_for_infeasible_margins(spark):
    cells = [
        ("a", "x", True),
        ("b", "y", True),
        ("a", "y", False),
        ("unseen", "x", False),
    ]
    rows = [(n, *cell) for n, cell in enumerate(cells)]
    population_df = frame(
        spark, "id int, one string, two string, answered boolean", rows
    )
    result = rake(population_df, ["one", "two"], responded="answered", key="id")
    assert (result.iterations, result.converged) == (100, False)
    assert collect_sorted_tuples(result.respondents.select("id", "weight")) == [
        (0, 1.0),
        (1, 2.0),
    ]
