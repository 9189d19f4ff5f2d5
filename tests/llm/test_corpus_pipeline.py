from hashlib import sha256
from unittest.mock import patch

import pyarrow.parquet as pq

import corpus_pipeline
from samplekit.sources.tables import StoredTable
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS, sentence
from tests.support import (
    arrow_table,
    crash_before_publishing,
    records,
    collect_sorted_tuples,
)

COLUMNS = {"doc_id": "bigint", "text": "string", "n_chars": "bigint"}
COLUMNS |= dict.fromkeys(CLASHING_COLUMNS, "string")
NOTICE = sentence(-1000, 60)
ITEM = sentence(-2000, 30)


def write_sources(data_dir, rows, toxic_ids=()):
    extras = ["extra"] * len(CLASHING_COLUMNS)
    label_rows = [(n, int(n in toxic_ids)) for n, _ in rows]
    tables = {
        "documents": (
            COLUMNS,
            [(n, text, text and len(text) or 0, *extras) for n, text in rows],
        ),
        "labels": ({"doc_id": "bigint", "toxic": "int"}, label_rows),
        "benchmark": ({"item_id": "bigint", "text": "string"}, [(1, ITEM), (2, None)]),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(arrow_table(schema, table_rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_crash(spark, tmp_path, out):
    clean = [(n, sentence(n, 60)) for n in range(100, 400)]
    # "snotrag" is a synthetic toxic term.
    toxic = [(n, f"{sentence(n, 60)} snotrag") for n in range(400, 440)]
    with_boilerplate = [(n, f"{sentence(n, 60)}\n{NOTICE}") for n in range(500, 505)]
    duplicates = [(600, clean[0][1]), (601, clean[1][1] + " more")]
    contaminated = [(700, f"{sentence(700, 90)} {ITEM}")]
    rows = clean + toxic + with_boilerplate + duplicates + contaminated + EDGE_CASE_ROWS
    data_dir = write_sources(tmp_path, rows, dict(toxic))

    with crash_before_publishing("line_dedup/versions/00000001.json"):
        corpus_pipeline.run(spark, data_dir, output_dir=out)
    with patch.object(
        corpus_pipeline.toxicity, "fit", side_effect=AssertionError("fitted again")
    ):
        result_df = corpus_pipeline.run(spark, data_dir, output_dir=out)

    expected = {
        *clean,
        *((n, sentence(n, 60)) for n in range(500, 504)),
        with_boilerplate[-1],
        *EDGE_CASE_ROWS,
    }
    digests = collect_sorted_tuples(result_df.select("doc_id", "decoded_sha256"))
    assert len(digests) == len(expected)
    assert set(digests) == {
        (n, sha256((text or "").encode()).hexdigest()) for n, text in expected
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = StoredTable(spark, f"{out}/{name}").read()
        assert stage_df.dtypes == list(COLUMNS.items())
        assert all(
            row["n_chars"] == len(row["text"] or "") for row in records(stage_df)
        )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_sources(tmp_path, [])).count() == 0
