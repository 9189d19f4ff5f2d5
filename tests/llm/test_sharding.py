import zlib
from collections import Counter

import pytest

from samplekit.llm import queries
from samplekit.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows
from tests.support import settings, collect_sorted_tuples

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_shard_layout(rows, n_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    doc_stats = [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded]
    total_bytes = sum(row[1] for row in doc_stats)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for row in sorted(doc_stats, key=lambda row: (row[0] is not None, row)):
        shard = (2 * offset + row[1]) * n_shards // (2 * total_bytes)
        assignments.append((*row, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += row[1]
    return Counter(assignments)


def test_assigns_shards_by_document_byte_midpoint(spark):
    rows = [(1, "x" * 4), (2, "x" * 44), (3, None), (4, "é" * 4)]
    result_df = assign_shards(documents(spark, rows), 2).drop("text_crc32")
    assert collect_sorted_tuples(result_df) == [
        (1, 20, 0, 0),
        (2, 60, 0, 1),
        (3, 16, 1, 0),
        (4, 24, 1, 1),
    ]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, "copy")] * 90, []], ids=["odd", "copies", "none"]
)
def test_assignments_match_sequential_reference(spark, rows):
    with settings(spark, NO_COALESCING):
        assignments = collect_sorted_tuples(assign_shards(documents(spark, rows), 7))
    assert Counter(assignments) == reference_shard_layout(rows, 7)


def test_balances_corpus_shards_without_python_udfs(spark, small_dir, capsys):
    with settings(spark, NO_COALESCING):
        result_df = queries.balanced_shards(spark, small_dir)
        assignments = collect_sorted_tuples(result_df.drop("law", "grown_shard"))
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    assert Counter(assignments) == reference_shard_layout(rows, 40)
    sizes = [
        sum(row[1] for row in assignments if row[3] == shard) for shard in range(40)
    ]
    assert all(
        abs(size - sum(sizes) / 40) <= max(row[1] for row in assignments)
        for size in sizes
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_writes_each_row_exactly_once(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    write_shards(docs.selectExpr("*", "'old' AS shard"), str(tmp_path / "shards"), 3)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    ) == collect_sorted_tuples(docs)
    assert all(
        len(list(shard_dir.glob("*.parquet"))) == 1
        for shard_dir in tmp_path.glob("*/shard=*")
    )
