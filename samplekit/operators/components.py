"""Connected components of a graph with long chains and very high-degree nodes.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither step adds edges, and the number of iterations is logarithmic
in the length of the longest chain. The small-star step is extended to merge all nodes connected
within a task, which ends the loop early once the remaining chains are short.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from samplekit.functions.sql import named_columns, explode_records
from samplekit.operators.joins import lookup_join
from samplekit.sources.scratch import materialise

# Arrow batches that a task holds in memory at once: a million edges under Spark's defaults.
_BATCHES_PER_CHUNK = 100


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node of its component.

    Roots are omitted from the result, including nodes that have only self-loops.
    """
    edges_df = df.where(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    while True:
        edges_df = materialise(_merge_within_tasks(edges_df).distinct())
        if _has_converged(edges_df):
            return edges_df
        edges_df = _large_star(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    parents_df = (
        edges_df.groupBy("node")
        .agg(*named_columns(smaller="min(root)"))
        .toDF("root", "smaller")
    )
    return lookup_join(
        edges_df, parents_df, ["root"], "left", spread_by="node"
    ).selectExpr("node", "coalesce(smaller, root) AS root")


def _merge_within_tasks(edges_df: DataFrame) -> DataFrame:
    """Partition edges by node and collapse each component within a chunk into a star."""

    def collapse_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = []
        while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk = pd.concat(carryover + chunk_batches)
            codes, node_ids = pd.factorize(
                pd.concat([chunk["node"], chunk["root"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            roots = np.arange(len(node_ids))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            is_leaf = roots != np.arange(len(node_ids))
            stars = pd.DataFrame(
                {"node": node_ids[is_leaf], "root": node_ids[roots[is_leaf]]}
            )
            # The last node's edges may continue in the next chunk.
            carryover = [stars.iloc[-1:]]
            yield stars.iloc[:-1]
        yield from carryover

    # A map-side merge before the shuffle reduces a high-degree node to one edge per chunk.
    combined_df = edges_df.mapInPandas(collapse_to_stars, edges_df.schema)
    partitioned_df = combined_df.repartition("node").sortWithinPartitions("node")
    return partitioned_df.mapInPandas(collapse_to_stars, edges_df.schema)


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether the edges form stars: no node has two roots or is both a leaf and a root."""
    endpoints = explode_records(
        [{"name": "node", "is_leaf": "true"}, {"name": "root", "is_leaf": "false"}]
    )
    by_node = edges_df.select(endpoints).groupBy("name")
    return (
        by_node.agg(*named_columns(moves="bool_or(is_leaf) AND count(*) > 1"))
        .where("moves")
        .isEmpty()
    )
