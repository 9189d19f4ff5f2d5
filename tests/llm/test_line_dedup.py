from collections import Counter

from samplekit.llm import queries
from samplekit.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import (
    assert_same_rows,
    run_reference_query,
    records,
    collect_sorted_tuples,
)

NOTICE = "All rights are reserved by nobody at all"


def run_line_dedup(spark, rows):
    return collect_sorted_tuples(
        drop_repeated_lines(documents(spark, rows)).drop("row")
    )


def test_line_repeated_in_five_documents_is_kept_only_in_last(spark, as_if_large):
    rows = [
        (1, f"a\n{NOTICE}\nb\n{NOTICE}"),
        (2, f" \t\x0b\x0c{NOTICE.upper()}\r\n"),
        (3, NOTICE),
        (4, f"\n{NOTICE}\n"),
        (5, f"{NOTICE}\n{NOTICE}"),
        (None, f"{NOTICE}\nc"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "a\nb", 4, 2),
        (2, "", 2, 1),
        (3, "", 1, 1),
        (4, "\n", 3, 1),
        (5, f"{NOTICE}\n{NOTICE}", 2, 0),
        (None, "c", 2, 1),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, f"  {'é' * 39}  ") for doc_id in range(6)]
    rows += [(doc_id, f"{NOTICE}\n{NOTICE}") for doc_id in (10, 11, 12, 13, 13, None)]
    assert [row[3] for row in run_line_dedup(spark, rows)] == [0] * 12


def test_normalises_only_ascii_case_and_whitespace(spark):
    rows = [(doc_id, f"é {NOTICE}") for doc_id in (6, 7, 8, 9)]
    rows += [(1, f"é {NOTICE.upper()}"), (2, f"É {NOTICE}"), (3, f"é {NOTICE} ")]
    assert [row[0] for row in run_line_dedup(spark, rows) if row[3]] == [1, 6, 7, 8]


def test_drops_lines_per_row_when_ids_are_duplicated(spark):
    rows = [(doc_id, NOTICE) for doc_id in range(2, 6)]
    rows += [(1, "\n".join([NOTICE, "x"] * 20_000)), (1, "first\nsecond")]
    assert run_line_dedup(spark, rows)[:2] == [
        (1, "first\nsecond", 2, 0),
        (1, "\n".join("x" * 20_000), 40_000, 20_000),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = drop_repeated_lines(docs)
    expected = [
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(collect_sorted_tuples(result_df.drop("row"))) == Counter(expected)
    assert collect_sorted_tuples(result_df.select("row.*")) == collect_sorted_tuples(
        docs
    )


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_corpus_results_match_reference_sql(spark, small_dir):
    actual = records(queries.deduplicated_lines(spark, small_dir))
    assert_same_rows(actual, run_reference_query(small_dir, "deduplicated_lines"))
    assert any(row["n_dropped"] for row in actual)
