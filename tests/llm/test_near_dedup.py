import random
import re
from collections import Counter
from itertools import combinations
from math import comb
from unittest.mock import patch

import pytest

from samplekit.llm import near_dedup, queries
from samplekit.llm.minhash import MinHash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sentence,
    read_stored_rows,
)
from tests.support import frame, collect_sorted_tuples


def shingles(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_dedup(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and 4 * min_size >= 3 * max_size and groups[a] is not groups[b]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 4 * overlap >= 3 * (min_size + max_size - overlap):
                for member in (merged := groups[a] | groups[b]):
                    groups[member] = merged
    group_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), group_id, row[0] == group_id)
        for row, shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    )


def run_near_dedup(spark, rows):
    groups_df = near_dedup.find_near_duplicate_groups(documents(spark, rows))
    return Counter(collect_sorted_tuples(groups_df.drop("text_hash")))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(60)]
    sizes = {7: 44, 5: 34, 9: 27, 3: 21}
    rows = [(doc_id, " ".join(words[:size])) for doc_id, size in sizes.items()]
    rows += [(20, "Two\x0bWORDS"), (21, " two words "), (22, "É"), (23, "é")]
    assert sorted(run_near_dedup(spark, rows)) == [
        (3, 17, 3, True),
        (5, 30, 5, True),
        (7, 40, 5, False),
        (9, 23, 5, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 23, True),
    ]


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (None, "one id"), (10, sentence(9, 59_000))], []]
)
def test_edge_cases_and_empty_input(spark, rows):
    assert run_near_dedup(spark, rows) == brute_force_near_dedup(rows)


def test_finds_all_duplicates_in_large_lsh_buckets(spark, as_if_large):
    rng = random.Random(1)
    long_text = generate_words(1, 1500)
    rows = [
        (n, f"{sentence(0, 100)} {sentence(n, rng.randint(8, 45))}")
        for n in range(2, 300)
    ]
    starts = [rng.randrange(1400) for _ in range(120)]
    rows += [
        (1000 + n, " ".join(long_text[start : start + 90]))
        for n, start in enumerate(starts)
    ]
    passage_samples = enumerate(rng.sample(range(14), 4) for _ in range(200))
    rows += [
        (
            2000 + n,
            " ".join(
                [sentence(-500, 50), *(sentence(600 + i, 15) for i in passage_ids)]
            ),
        )
        for n, passage_ids in passage_samples
    ]
    assert run_near_dedup(spark, rows) == brute_force_near_dedup(rows)


def test_candidate_pair_count_is_bounded_for_large_groups(spark):
    rows = [(n, f"{sentence(0, 150)} tail{n}") for n in range(1500)]
    rows += [(2000 + n, sentence(1, 50)) for n in range(1500)]
    rows += [
        (4000 + n, f"{sentence(2, 100)} {sentence(10 + n, 25)}") for n in range(1500)
    ]
    with patch.object(
        near_dedup, "_confirmed", wraps=near_dedup._confirmed
    ) as confirmed_spy:
        actual = run_near_dedup(spark, rows)
    assert {row[2] for row in actual} == {0, 2000, *range(4000, 5500)}
    candidate_dfs = [call.args[0] for call in confirmed_spy.call_args_list]
    assert sum(df.count() for df in candidate_dfs) < MinHash().bands * len(rows)
    assert sum(df.distinct().count() for df in candidate_dfs) < 10 * len(rows)


def test_edited_copies_match_brute_force_with_bounded_comparisons(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(1200):
        words = generate_words(0, 150)
        for i in rng.sample(range(150), rng.randint(1, 12)):
            words[i] = rng.choice(["the", "of", f"rare{doc_id}"])
        rows.append((doc_id, " ".join(words)))
    with patch.object(
        near_dedup, "_confirmed", wraps=near_dedup._confirmed
    ) as confirmed_spy:
        assert run_near_dedup(spark, rows) == brute_force_near_dedup(rows)
    n_comparisons = sum(
        call.args[0].distinct().count() for call in confirmed_spy.call_args_list
    )
    assert n_comparisons < 50 * len(rows)


def test_pruning_bounds_miss_probability_and_rejects_dissimilar_pairs(spark):
    minhash = MinHash(miss_probability=1e-4)
    miss_probability = sum(
        comb(n, m) * 0.75**m * 0.25 ** (n - m)
        for n, min_matches in minhash.matches_needed().items()
        for m in range(min_matches)
    )
    assert 0 < miss_probability < 2e-4
    rows = [
        (size, sentence(1, 404), sentence(1, size + 4)) for size in (40, 160, 300, 400)
    ]
    pairs_df = frame(spark, "size int, a string, b string", rows)
    signatures = (minhash.sketch(column)["signature"] for column in "ab")
    candidates_df = pairs_df.filter(minhash.may_be_linked(*signatures))
    assert collect_sorted_tuples(candidates_df.select("size")) == [(300,), (400,)]


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (6, "ONE  ID")])
    assert collect_sorted_tuples(
        near_dedup.drop_near_duplicates(docs)
    ) == collect_sorted_tuples(docs.filter("NOT doc_id <=> 6").distinct())


def test_corpus_results_match_brute_force(spark, small_dir):
    expected = brute_force_near_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(collect_sorted_tuples(queries.near_duplicates(spark, small_dir)))
        == expected
    )
