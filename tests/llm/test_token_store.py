import json
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from samplekit.llm import queries, token_store
from samplekit.llm.corpus import get_tokenizer_path
from samplekit.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_fuzz_rows,
    sentence,
    read_stored_rows,
)
from tests.support import settings, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path(queries.TOKENIZER_FILE)


def encode_whole_documents(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        yield doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_stored_tokens_match_whole_document_encoding_for_edge_cases(spark, out, name):
    rows = EDGE_CASE_ROWS + generate_fuzz_rows(2000)
    write_tokens(documents(spark, rows), out, get_tokenizer_path(name), end_id=2)
    actual = collect_sorted_tuples(read_tokens(spark, out))
    assert all(n_tokens == len(ids) for _, n_tokens, ids in actual)
    expected = Counter(encode_whole_documents(get_tokenizer_path(name), rows))
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in actual) == expected


@pytest.mark.parametrize("remembered_ids", [0, 1000, 10**6])
def test_token_ids_are_independent_of_encoder_cache_state(
    monkeypatch, tokenizer_path, remembered_ids
):
    monkeypatch.setattr(token_store, "_MAX_REMEMBERED_IDS", remembered_ids)
    encoder = token_store._ChunkEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    rows = (
        [(0, "")] * 50
        + generate_fuzz_rows(500) * 2
        + [(n, sentence(n, 20)) for n in range(200)]
    )
    batches = (
        pa.array(text for _, text in rows[i : i + 50]) for i in range(0, len(rows), 50)
    )
    actual = [
        (*ids, 2) for batch in batches for ids in encoder.encode(batch).to_pylist()
    ]
    assert actual == [ids for _, ids in encode_whole_documents(tokenizer_path, rows)]


def test_ignores_tokenizer_truncation_config(spark, tmp_path, out, tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    config["truncation"] = {"max_length": 3, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "short.json").write_text(json.dumps(config))
    write_tokens(
        documents(spark, [(1, "a b c d e")]),
        out,
        str(tmp_path / "short.json"),
        end_id=2,
    )
    assert collect_sorted_tuples(read_tokens(spark, out).select("n_tokens")) == [(6,)]


def test_files_are_sorted_split_by_stripe_and_support_predicate_pushdown(
    spark, out, tokenizer_path
):
    docs = documents(spark, [(2 * n, sentence(n, 200)) for n in range(8000)])
    write_options = {"text_bytes_per_file": 5_000_000, "stripe_bytes": 200_000}
    write_tokens(docs, out, tokenizer_path, end_id=2, **write_options)
    files = [orc.ORCFile(file) for file in sorted(Path(out).glob("*.orc"))]
    stored_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert stored_ids == list(range(0, 16_000, 2))
    assert len(files) == 2 and all(file.nstripes > 1 for file in files)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        n_partitions = (
            read_tokens(spark, out)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
    assert n_partitions > len(files)
    assert collect_sorted_tuples(read_tokens(spark, out, [500]).select("doc_id")) == [
        (500,)
    ]
    assert rows_scanned(read_tokens(spark, out, [500])) == 1000
    # ID 501 is absent but within a row group's min/max range, so only the Bloom filter can skip it.
    assert rows_scanned(read_tokens(spark, out, [501])) == 0


def test_empty_input(spark, out, tokenizer_path):
    write_tokens(documents(spark, []), out, tokenizer_path, end_id=2)
    assert read_tokens(spark, out).count() == 0


def test_corpus_offsets_and_checksums_match_reference(spark, small_dir, tokenizer_path):
    expected, offset = [], 0
    rows = sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    for doc_id, ids in encode_whole_documents(tokenizer_path, rows):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert collect_sorted_tuples(queries.orc_token_files(spark, small_dir)) == expected
