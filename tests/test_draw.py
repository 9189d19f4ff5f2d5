from collections import Counter
from hashlib import sha256

import pytest

from samplekit import limits
from samplekit.functions.lottery import sha256_sampling_order, seeded_sampling_order
from samplekit.operators.draw import draw_per_stratum, draw_simple_sample
from tests.support import LARGE_DATA_SETTINGS, frame, settings, collect_sorted_tuples

SIZES = {"huge": 3000, "small": 40, "short": 3, "skipped": 10}
QUOTAS = {"huge": 250, "small": 7, "short": 5, "skipped": 0}
MEMBERS = [
    (stratum, f"{stratum}-{n}") for stratum, size in SIZES.items() for n in range(size)
]


def draw(spark, sampling_order, stratum_sizes=SIZES, partitions=3):
    population_df = frame(spark, "stratum string, id string", MEMBERS).repartition(
        partitions
    )
    rows = [(stratum, QUOTAS[stratum], stratum_sizes[stratum]) for stratum in SIZES]
    quotas_df = frame(spark, "stratum string, quota bigint, stratum_n bigint", rows)
    sample_df = draw_per_stratum(population_df, quotas_df, ["stratum"], sampling_order)
    return collect_sorted_tuples(sample_df.select("stratum", "draw_no", "id"))


def brute_force_stratified_sample(seed):
    sample = []
    for stratum, quota in QUOTAS.items():
        ids = [member for name, member in MEMBERS if name == stratum]
        ids.sort(key=lambda member: sha256(f"{member}||{seed}".encode()).hexdigest())
        sample += [
            (stratum, rank, member) for rank, member in enumerate(ids[:quota], start=1)
        ]
    return sorted(sample)


@pytest.mark.parametrize(
    "sizing", [{}, {limits.ROWS_PER_SHARD: "16"}, LARGE_DATA_SETTINGS]
)
def test_sample_matches_full_sort_regardless_of_sharding(spark, sizing):
    with settings(spark, sizing):
        assert draw(
            spark, sha256_sampling_order("id", "s")
        ) == brute_force_stratified_sample("s")


def test_sample_is_exact_when_prefilter_keeps_too_few_rows(spark):
    inflated_sizes = {stratum: 1000 * size for stratum, size in SIZES.items()}
    assert draw(
        spark, sha256_sampling_order("id", "s"), inflated_sizes
    ) == brute_force_stratified_sample("s")


def test_sample_depends_on_seed_but_not_partitioning(spark):
    first_sample = draw(spark, seeded_sampling_order("id", "one"), partitions=2)
    assert draw(spark, seeded_sampling_order("id", "one"), partitions=5) == first_sample
    second_sample = draw(spark, seeded_sampling_order("id", "two"))
    assert Counter(row[0] for row in second_sample) == {
        "huge": 250,
        "small": 7,
        "short": 3,
    }
    # Independent samples of 250 from 3,000 share 21 members on average.
    assert (
        8
        <= len({row[2] for row in first_sample} & {row[2] for row in second_sample})
        <= 45
    )


def test_selection_probability_is_uniform_across_keys(spark):
    population_df = spark.range(100_000).selectExpr("string(id) AS id")
    sample_pdf = draw_simple_sample(
        population_df, 100_000, 10_000, seeded_sampling_order("id", 1)
    ).toPandas()
    assert sorted(sample_pdf["draw_no"]) == list(range(1, 10_001))
    keys = sample_pdf["id"].astype(int)
    for buckets in (keys // 10_000, keys % 10):
        chi_square = ((buckets.value_counts() - 1000) ** 2 / 1000).sum()
        assert chi_square < 28
