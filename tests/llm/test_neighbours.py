from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from samplekit.llm import queries
from samplekit.llm.hilbert import hilbert_keys
from samplekit.llm.neighbours import CurveSearchConfig, nearest_neighbours
from tests.llm.corpora import read_stored_rows
from tests.support import collect_sorted_tuples


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    table = pa.table(columns, ["vec_id", "embedding"])
    clashing_columns = (
        f"'extra' AS {name}"
        for name in ("vector", "entry", "score", "rank", "query_id")
    )
    return (
        spark.createDataFrame(table).selectExpr("*", *clashing_columns).repartition(3)
    )


def recall(results, points, query_ids, k):
    """Validate the scores and ranks for each query, then return the mean recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        expected_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        top_k = [row for row in results if row[0] == query_id]
        assert [row[1] for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in top_k] == pytest.approx(
            [scores[row[2]] for row in top_k], rel=1e-12
        )
        hits += len({row[2] for row in top_k}.intersection(expected_ids))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (4, [3, 1]), (2, [3, -5]), (3, [-2]), (9, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, -np.inf],
    ]
    vectors_df = embeddings(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, 20)]
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20"), vectors_df, 10
    )
    assert collect_sorted_tuples(result_df.drop("window_radius")) == [
        (0, 1, 2, 3.0),
        (0, 2, 4, 3.0),
        (0, 3, 9, 1.0),
        (0, 4, 3, -2.0),
    ]


@pytest.mark.parametrize(("asked", "indexed"), [(0, 0), (0, 1), (1, 0)])
def test_empty_queries_or_index_returns_no_rows(spark, asked, indexed):
    input_dfs = (embeddings(spark, [(1, [1.0])] * count) for count in (asked, indexed))
    assert (
        collect_sorted_tuples(
            nearest_neighbours(*input_dfs, 3, CurveSearchConfig(curves=2))
        )
        == []
    )


def test_small_window_recall_on_clusters_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(100, size=9000)] + 0.03 * rng.normal(size=(9000, 24))
    points *= rng.uniform(0.9, 1.1, (9000, 1))
    points[::3] = points[0]
    vectors_df = embeddings(spark, list(enumerate(points)))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results = collect_sorted_tuples(
        nearest_neighbours(queries_df, vectors_df, 10, CurveSearchConfig(8))
    )
    assert recall(results, points, range(0, 9000, 50), 10) >= 0.9
    assert results[0][4] < 100


def test_recall_on_stored_embeddings(spark, medium_dir):
    rows = sorted(read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding"))
    points = np.array([vector for _, vector in rows])
    results = collect_sorted_tuples(queries.hilbert_neighbours(spark, medium_dir))
    assert recall(results, points, range(0, len(points), 20), 20) >= 0.9
