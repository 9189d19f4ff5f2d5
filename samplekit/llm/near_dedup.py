"""Near-duplicate document detection using MinHash LSH banding.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH *bucket* are
candidates, but a bucket may hold a large share of the corpus, so its pairs are never enumerated.
Instead, its members are compared with one *pivot*. The bucket is resolved if the remaining members
are then in one connected component, since no further edge among them could change the result.

Unresolved buckets are mostly clusters of similar documents that fall below the threshold, such as
those sharing one long passage. Their nodes are re-bucketed by an exact prefix filter on their
rarest shingles, then compared with more pivots on each iteration until every bucket is resolved.
No candidate is dropped without being checked.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, monotonically_increasing_id

from samplekit.functions.lottery import seeded_sampling_order
from samplekit.functions.sql import named_columns
from samplekit.llm.corpus import ROW_KEY, with_row_key
from samplekit.llm.minhash import MinHash
from samplekit.operators.components import connected_components
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import first_per_key
from samplekit.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)

_FIRST_PIVOTS, _PIVOT_GROWTH = 8, 16
_OUTSIDERS_PER_PIVOT = 4
_NARROW_ROWS_PER_TASK = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    the one kept. Every edge is verified against the full shingle sets of the untruncated texts.

    A text that is null or has no words has an empty shingle set and matches nothing. Duplicate rows
    are all returned with the same result, and rows that share only an id are evaluated on their own
    texts. A row with a null id is kept only if every id in its component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = with_row_key(docs).drop("row")
    sketched = rows.select(*ROW_KEY, minhash.sketch("text").alias("sketch"))
    sketches = materialise(sketched.select(*ROW_KEY, "sketch.*"))
    distinct = first_per_key(
        sketches.filter("n_shingles > 0"), ["fingerprint"], ROW_KEY
    )
    nodes = materialise(distinct.withColumn("node", monotonically_increasing_id()))

    roots = _find_components(nodes, rows, minhash)
    with_roots = roots.attach(nodes.select("node", "fingerprint", "doc_id"))
    component_ids = materialise(
        with_roots.groupBy("root").agg(*named_columns(component_id="min(doc_id)"))
    )
    component_lookup = with_roots.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return (
        sketches.join(component_lookup, "fingerprint", "left")
        .selectExpr(
            *ROW_KEY, "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with all its columns, from each group of near or exact duplicates."""
    grouped = find_near_duplicate_groups(docs, minhash).groupBy(*ROW_KEY)
    duplicate_keys, stats = materialise_and_aggregate(
        grouped.agg(*named_columns(n_kept="count_if(kept)")).filter("n_kept <> 1"),
        repeats="count_if(n_kept > 1)",
    )
    flagged = lookup_join(
        with_row_key(docs),
        duplicate_keys,
        ROW_KEY,
        "left",
        spread_by="text",
        null_safe=True,
    )
    deduplicated = flagged.filter("n_kept IS NULL")
    if stats["repeats"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("n_kept > 1").dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("row.*")


class _ComponentRoots(NamedTuple):
    """A mapping from each linked ``node`` to its component's ``root``, and its row count."""

    links: DataFrame
    size: int

    def attach(self, rows: DataFrame) -> DataFrame:
        rows = rows.drop("root")
        with_roots = lookup_join(
            rows,
            self.links,
            ["node"],
            "left",
            spread_by="node",
            max_table_rows=self.size,
        )
        return with_roots.withColumn("root", coalesce("root", "node"))


def _find_components(
    nodes: DataFrame, rows: DataFrame, minhash: MinHash
) -> _ComponentRoots:
    banded = nodes.select("node", explode(minhash.buckets("signature")).alias("bucket"))
    shared_buckets = _deduplicate_buckets(banded, min_size=2).select("bucket", "pivot")
    members, _ = _materialise_and_count(banded.join(shared_buckets, "bucket"))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    keys = candidate_nodes.select(*ROW_KEY, "node")
    texts = lookup_join(rows, keys, ROW_KEY, spread_by="text", null_safe=True)
    texts = texts.select("node", "text").dropDuplicates(["node"])
    suspects = materialise(
        candidate_nodes.select("node", "signature").join(texts, "node")
    )

    members = members.filter("node <> pivot")
    roots = _merge_components(
        _confirmed(members.select("node", "pivot"), suspects, minhash)
    )
    suspects, n_unresolved = materialise_and_count(
        suspects.join(_find_unresolved_nodes(members, roots), "node")
    )
    if not n_unresolved:
        return roots
    members = _build_prefix_filter_buckets(suspects, minhash)
    n_pivots = _FIRST_PIVOTS
    while (
        members := _select_bucket_pivots(roots.attach(members), n_pivots)
    ) is not None:
        roots = _merge_components(
            _confirmed(_generate_candidate_pairs(members), suspects, minhash), roots
        )
        members = members.filter("NOT is_pivot")
        n_pivots = n_pivots * _PIVOT_GROWTH
    return roots


def _materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise and count a narrow DataFrame, then coalesce it according to its row count.

    Materialised inputs also let adaptive query execution split skewed join keys.
    """
    materialised, count = materialise_and_count(df)
    return materialised.coalesce(count // _NARROW_ROWS_PER_TASK + 1), count


def _deduplicate_buckets(entries: DataFrame, min_size: int = 1) -> DataFrame:
    """Return one ``bucket`` per member set, with its ``size`` and smallest node as ``pivot``.

    Near duplicates share many buckets; ``weight`` counts the buckets with the same members.
    """
    return (
        entries.groupBy("bucket")
        .agg(
            *named_columns(
                size="count(*)", pivot="min(node)", roll="bit_xor(xxhash64(node))"
            )
        )
        .filter(f"size >= {min_size}")
        .groupBy("size", "pivot", "roll")
        .agg(*named_columns(bucket="min(bucket)", weight="count(*)"))
    )


def _confirmed(pairs: DataFrame, suspects: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the verified pairs. Only pairs that pass the signature check are shuffled with text."""
    pivots = suspects.select(
        *named_columns(pivot="node", pivot_signature="signature", pivot_text="text")
    )
    return (
        pairs.repartition("node")
        .distinct()
        .join(suspects.select("node", "signature"), "node")
        .join(pivots, "pivot")
        .filter(minhash.may_be_linked("pivot_signature", "signature"))
        .select("node", "pivot", "pivot_text")
        .join(suspects.select("node", "text"), "node")
        .filter(minhash.are_linked("pivot_text", "text"))
        .select("node", "pivot")
    )


def _merge_components(
    edges: DataFrame, previous: _ComponentRoots | None = None
) -> _ComponentRoots:
    edges, count = _materialise_and_count(
        edges.union(previous.links) if previous else edges
    )
    if previous and count == previous.size:
        return previous
    components = connected_components(edges, "node", "pivot")
    return _ComponentRoots(components, components.count())


def _find_unresolved_nodes(members: DataFrame, roots: _ComponentRoots) -> DataFrame:
    """Return the nodes in buckets that span multiple components."""
    bucket_status = (
        roots.attach(members)
        .groupBy("bucket")
        .agg(*named_columns(is_open="min(root) < max(root)"))
    )
    buckets, count = _materialise_and_count(bucket_status.filter("is_open"))
    unresolved = lookup_join(
        members, buckets, ["bucket"], spread_by="node", max_table_rows=count
    )
    return unresolved.select("node").distinct()


def _build_prefix_filter_buckets(suspects: DataFrame, minhash: MinHash) -> DataFrame:
    """Re-bucket nodes so each matching pair shares a bucket, sized within each other's ``reach``.

    This is the prefix and positional filter of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). With shingles ordered rarest first, two sets share nothing before
    their first common shingle, so their suffix lengths from there on bound their intersection.
    """
    shingles = suspects.select(
        "node", explode(minhash.shingle_hashes("text")).alias("bucket")
    )
    with_counts = shingles.join(_deduplicate_buckets(shingles), "bucket").selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY node) AS n_shingles",
        "sum(weight) OVER (PARTITION BY node ORDER BY size DESC, bucket DESC) AS remaining",
    )
    pct = minhash.threshold_pct
    in_prefix = with_counts.filter(
        f"size > 1 AND 100 * remaining >= {pct:d} * n_shingles"
    )
    return in_prefix.selectExpr(
        "*", f"(100 + {pct}) * remaining DIV {pct} - n_shingles AS reach"
    )


def _select_bucket_pivots(members: DataFrame, n_pivots: int) -> DataFrame | None:
    """Return the members of unresolved buckets with pivots flagged, or None if all are resolved.

    If few members lie outside a bucket's largest component, they all become pivots, which resolves
    the bucket. Otherwise the pivots are the two members most likely to match all the rest, plus a
    sample of about ``n_pivots`` others.
    """
    columns = ["bucket", "node", "root", "n_shingles", "reach"]
    members, _ = _materialise_and_count(members.select(*columns))
    root_aggs = named_columns(
        size="count(*)",
        smallest="min(struct(n_shingles, -reach, node))",
        widest="max(struct(reach, -n_shingles, node))",
    )
    bucket_aggs = named_columns(
        size="sum(size)",
        n_outside="sum(size) - max(size)",
        largest="max(struct(size, root)).root",
        smallest="min(smallest)",
        widest="max(widest)",
    )
    buckets = (
        members.groupBy("bucket", "root")
        .agg(*root_aggs)
        .groupBy("bucket")
        .agg(*bucket_aggs)
    )
    buckets, count = _materialise_and_count(buckets.filter("n_outside > 0"))
    if not count:
        return None
    sample_position = seeded_sampling_order("node", "pivots").position
    is_sampled = (
        f"node IN (smallest.node, widest.node) OR {sample_position} * size < {n_pivots}"
    )
    is_pivot = f"if(n_outside <= {n_pivots * _OUTSIDERS_PER_PIVOT}, root <> largest, {is_sampled})"
    unresolved = lookup_join(
        members, buckets, ["bucket"], spread_by="node", max_table_rows=count
    )
    eligible = unresolved.filter(
        "reach >= smallest.n_shingles AND n_shingles <= widest.reach"
    )
    return eligible.selectExpr(*columns, f"{is_pivot} AS is_pivot")


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    pivots = members.filter("is_pivot").selectExpr("bucket", "struct(*) AS other")
    return (
        members.join(pivots, "bucket")
        .filter("root <> other.root AND (other.node < node OR NOT is_pivot)")
        .filter("n_shingles <= other.reach AND other.n_shingles <= reach")
        .selectExpr("node", "other.node AS pivot")
    )
