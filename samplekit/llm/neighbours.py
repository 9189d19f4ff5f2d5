"""Approximate maximum inner product search (MIPS) using windows along shifted Hilbert curves.

Each curve orders the vectors by the Hilbert key of its own random projection and shift. A query is
scored against the vectors in a window around its rank on each curve, and the top candidates from
all windows are merged and ranked by exact score. The window radius is calibrated by running
brute-force search on a sample of queries and making it wide enough to cover their true neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from samplekit.functions.sql import named_columns
from samplekit.llm.arrays import build_list_array, concat_ranges
from samplekit.llm.hilbert import hilbert_keys
from samplekit.llm.ordering import with_prefix_sums
from samplekit.operators.rows import collect_aggregates
from samplekit.sources.scratch import materialise, materialise_and_aggregate

_CURVE_DIMENSIONS, _CURVE_BITS = 12, 5
_MAX_SHIFT = 0.25
_MIN_BLOCK, _MAX_BLOCK = 32, 8192
_QUERIES_PER_BATCH = 256

_NEAREST_FIRST = "ORDER BY score DESC, vec_id"
_NORM_EXPR = "sqrt(aggregate(vector, 0D, (squares, x) -> squares + double(x) * x))"
_IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND array_contains(vector, double('NaN')) = false
    AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('inf'))
"""


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. More ``curves`` allow narrower windows, but each shuffles the vectors once.

    The windows are calibrated on at most ``probes`` queries to achieve ``target_recall``. They are
    then widened to whole blocks, which raises recall further.
    """

    curves: int = 32
    target_recall: float = 0.92
    probes: int = 256
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank``,
    ``vec_id``, ``score`` and ``window_radius``. Every vector is indexed, and a query never matches
    its own id. Scores are double-precision inner products, with ties broken by the smaller id.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are excluded. Shorter vectors are zero-padded. Duplicate rows count once, and identical
    vectors are searched and scored only once. Other columns are ignored. A query with fewer than
    ``k`` candidates returns them all, and empty input produces empty output.
    """
    valid_queries = _filter_valid_vectors(queries)
    # Keep k + 1 candidates, since the query's own id may be among them.
    entries, stats = materialise_and_aggregate(
        _build_index_entries(valid_queries, _filter_valid_vectors(vectors), k + 1),
        count="count(*)",
        width="max(size(vector))",
        norm=f"max({_NORM_EXPR}) FILTER (WHERE NOT asks)",
    )
    dim = stats["width"] or 1
    index = _with_curve_ranks(
        entries, stats["count"], _compute_curve_keys(dim, stats["norm"] or 1.0, config)
    )
    radius = _estimate_window_radius(index, dim, k, config)
    scored = _score_windows(index, stats["count"], radius, dim, k + 1)

    rank = f"dense_rank() OVER (PARTITION BY entry {_NEAREST_FIRST})"
    top_candidates = scored.withColumn("place", expr(rank)).filter(f"place <= {k + 1}")
    merged = top_candidates.groupBy("entry").agg(
        *named_columns(found="sort_array(collect_set(struct(place, vec_id, score)))")
    )
    results = valid_queries.withColumnRenamed("vec_id", "query_id").join(
        merged.join(entries, "entry").select("vector", "found"), "vector"
    )
    neighbours_expr = f"slice(filter(found, one -> one.vec_id <> query_id), 1, {k:d})"
    return results.selectExpr(
        "query_id", f"posexplode({neighbours_expr}) AS (at, one)"
    ).selectExpr(
        "query_id",
        "at + 1 AS rank",
        "one.vec_id",
        "one.score",
        f"{radius}L AS window_radius",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.select("embedding").dtypes)["embedding"] == "array<float>"
    vector_expr = "embedding" if is_float32 else "CAST(embedding AS array<double>)"
    vectors = df.selectExpr("bigint(vec_id) AS vec_id", f"{vector_expr} AS vector")
    return vectors.filter(_IS_VALID_VECTOR).distinct()


def _build_index_entries(
    queries: DataFrame, vectors: DataFrame, top_k: int
) -> DataFrame:
    """Return one row per distinct vector in each input, with its ``top_k`` smallest ``ids``."""
    combined = queries.selectExpr("*", "true AS asks").union(
        vectors.selectExpr("*", "false AS asks")
    )
    row_number = expr("row_number() OVER (PARTITION BY asks, vector ORDER BY vec_id)")
    smallest_ids = combined.withColumn("turn", row_number).filter(f"turn <= {top_k}")
    ids = named_columns(ids="sort_array(collect_list(vec_id))")
    distinct = smallest_ids.groupBy("asks", "vector").agg(*ids)
    return distinct.selectExpr(
        "*", "xxhash64(vector) AS lot", "monotonically_increasing_id() AS entry"
    )


def _compute_curve_keys(dim: int, max_norm: float, config: CurveSearchConfig) -> Column:
    """Compute an entry's Hilbert key on each curve.

    Vectors are mapped onto a unit sphere with one extra dimension, where the nearest point has the
    largest inner product. Queries are normalised; other vectors are divided by ``max_norm`` and
    brought to unit norm by the extra coordinate.
    """
    rng = np.random.default_rng(config.seed)
    projections = rng.standard_normal((config.curves, dim + 1, _CURVE_DIMENSIONS))
    shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (config.curves, _CURVE_DIMENSIONS))

    @arrow_udf("array<bigint>")
    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, dim)
        points /= np.where(
            is_query.to_numpy(False), np.linalg.norm(points, axis=1), max_norm
        )[:, None]
        points = np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )
        keys = np.empty((len(points), config.curves), np.int64)
        for curve, (projection, shift) in enumerate(zip(projections, shifts)):
            unit_coords = (1 + np.tanh(points @ projection + shift)) / 2
            cells = np.minimum(unit_coords * 2**_CURVE_BITS, 2**_CURVE_BITS - 1)
            keys[:, curve] = hilbert_keys(cells, _CURVE_BITS)
        return build_list_array(
            np.arange(len(points) + 1) * config.curves, keys.ravel()
        )

    return compute_keys("vector", "asks")


def _with_curve_ranks(entries: DataFrame, n_entries: int, keys: Column) -> DataFrame:
    """Add ``places``, the entry's rank on each curve. Only keys are sorted, not vectors."""
    keyed = materialise(entries.select("entry", "lot", "asks", keys.alias("keys")))
    exploded = keyed.selectExpr(
        "entry", "lot", "asks", "posexplode(keys) AS (curve, key)"
    )
    ranked = with_prefix_sums(exploded, ["curve", "key", "lot", "asks"], place="1")
    sorted_ranks = "sort_array(collect_list(place))"
    curve_ranks = named_columns(
        places=f"transform({sorted_ranks}, place -> place % {max(n_entries, 1)})"
    )
    return materialise(entries.join(ranked.groupBy("entry").agg(*curve_ranks), "entry"))


def _estimate_window_radius(
    index: DataFrame, dim: int, k: int, config: CurveSearchConfig
) -> int:
    """Estimate the radius for the target recall, using each true neighbour's closest curve."""
    probes = index.filter("asks").orderBy("lot").limit(config.probes).toArrow()
    probe_vectors = _to_matrix(probes["vector"].combine_chunks(), dim)
    probe_ranks = _to_matrix(probes["places"].combine_chunks(), config.curves)
    probe_ids = pc.list_element(probes["ids"], 0).to_numpy()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_idx, entry_idx, ids, scores = _find_top_k(probe_vectors, batch, k + 1)
            rank_gaps = np.abs(
                probe_ranks[probe_idx]
                - _to_matrix(batch["places"], config.curves)[entry_idx]
            ).min(axis=1)
            matches = pa.record_batch(
                [probe_idx, ids, scores, rank_gaps], ["probe", "vec_id", "score", "gap"]
            )
            yield matches.filter(pa.array(ids != probe_ids[probe_idx]))

    scored = index.filter("NOT asks").mapInArrow(
        search_brute_force, "probe bigint, vec_id bigint, score double, gap double"
    )
    rank = expr(f"row_number() OVER (PARTITION BY probe {_NEAREST_FIRST})")
    ground_truth = scored.withColumn("rank", rank).filter(f"rank <= {k:d}")
    radius = collect_aggregates(
        ground_truth, gap=f"ceil(percentile(gap, {config.target_recall}))"
    )["gap"]
    return max(radius or 0, 2 * (k + 1))


def _score_windows(
    index: DataFrame, n_entries: int, radius: int, dim: int, top_k: int
) -> DataFrame:
    """Return the top matches in each block that overlaps a query's window.

    The output has ``entry``, ``vec_id`` and ``score``. Blocks are fixed-size rank ranges, so
    clustered vectors do not cause skew.
    """
    block_size = min(max(radius, _MIN_BLOCK), _MAX_BLOCK)
    radius_expr = f"if(asks, {radius}, 0)"
    first = f"greatest(place - {radius_expr}, 0)"
    last = f"least(place + {radius_expr}, {n_entries - 1})"
    columns = ["entry", "asks", "ids", "vector"]
    block_entries = index.selectExpr(
        *columns, "posexplode(places) AS (curve, place)"
    ).selectExpr(
        *columns,
        "curve",
        f"explode(sequence({first} DIV {block_size}, {last} DIV {block_size})) AS block",
    )

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.concat_batches(list(batches))
        queries = block.filter(block["asks"])
        candidates = block.filter(pc.invert(block["asks"]))
        query_idx, _, ids, scores = _find_top_k(
            _to_matrix(queries["vector"], dim), candidates, top_k
        )
        arrays = [queries["entry"].take(query_idx), ids, scores]
        yield pa.record_batch(arrays, ["entry", "vec_id", "score"])

    blocks = block_entries.groupBy("curve", "block")
    return blocks.applyInArrow(score_block, "entry bigint, vec_id bigint, score double")


def _find_top_k(
    queries: np.ndarray, entries: pa.RecordBatch, top_k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, entry index, id and exact score of each query's top matches."""
    points = _to_matrix(entries["vector"], queries.shape[1])
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    for start in range(0, len(queries) if len(points) else 0, _QUERIES_PER_BATCH):
        approx_scores = queries[start : start + _QUERIES_PER_BATCH] @ points.T
        kth = max(len(points) - top_k, 0)
        query_idx, entry_idx = np.nonzero(
            approx_scores >= np.partition(approx_scores, kth, axis=1)[:, kth, None]
        )
        # Sum in a fixed order so that a pair gets exactly the same score in every window.
        scores = np.zeros(len(entry_idx))
        for query_axis, point_axis in zip(queries.T, points.T):
            scores += query_axis[start + query_idx] * point_axis[entry_idx]
        id_lists = entries["ids"].take(entry_idx)
        pair_idx = pc.list_parent_indices(id_lists).to_numpy()
        ids = id_lists.flatten().to_numpy()
        order = np.lexsort((ids, -scores[pair_idx], query_idx[pair_idx]))
        order = order[
            np.arange(len(pair_idx))
            - query_idx[pair_idx].searchsorted(query_idx[pair_idx])
            < top_k
        ]
        pair_idx = pair_idx[order]
        results.append(
            (
                start + query_idx[pair_idx],
                entry_idx[pair_idx],
                ids[order],
                scores[pair_idx],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros(len(vectors) * dim)
    padded[concat_ranges(np.arange(len(vectors)) * dim, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return padded.reshape(-1, dim)
