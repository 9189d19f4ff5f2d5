import random
from collections import Counter
from hashlib import sha256
from string import ascii_letters

import pytest
import tiktoken

from samplekit.llm import queries
from samplekit.llm.bpe import Vocabulary, decode, encode
from samplekit.llm.chunks import SPLIT_PATTERN
from samplekit.llm.corpus import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_fuzz_rows,
    read_stored_rows,
)
from tests.support import collect_sorted_tuples

BYTES = [bytes([byte]) for byte in range(256)]
TOY_VOCABULARY = Vocabulary([*BYTES, b"bc", b"ab", b"aa", b"abc", b"a "])


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for token, rank in vocabulary.ranks.items() if token}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.load(get_tokenizer_path(name))
    rows = EDGE_CASE_ROWS + generate_fuzz_rows(2000)
    encoded_df = encode(documents(spark, rows), vocabulary, block_bytes=5000)
    actual = collect_sorted_tuples(
        encoded_df.withColumn("decoded", decode("ids", vocabulary))
    )
    reference = build_tiktoken_encoding(vocabulary)
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_million_character_word_matches_tiktoken(spark):
    vocabulary = queries.load_vocabulary()
    word = "".join(random.Random(0).choices(ascii_letters, k=1_000_000))
    ((_, ids),) = collect_sorted_tuples(
        encode(documents(spark, [(1, word)]), vocabulary)
    )
    assert ids == build_tiktoken_encoding(vocabulary).encode_ordinary(word)


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    docs = documents(spark, [(1, "abc"), (2, "aaa"), (3, "aab"), (4, "a a")])
    actual = [ids for _, ids in collect_sorted_tuples(encode(docs, TOY_VOCABULARY))]
    assert actual == [[259], [258, 97], [97, 257], [97, 32, 97]]


def test_custom_split_pattern_sets_merge_boundaries(spark):
    assert collect_sorted_tuples(
        encode(documents(spark, [(1, "a a")]), TOY_VOCABULARY, pattern=".+")
    ) == [(1, [260, 97])]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, rows):
    assert collect_sorted_tuples(encode(documents(spark, rows), TOY_VOCABULARY)) == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_decode_skips_unknown_ids(spark):
    ids_df = spark.sql("VALUES (array(257, NULL, 999, -1, 200)), (NULL) AS t(ids)")
    assert collect_sorted_tuples(
        ids_df.select(decode("ids", TOY_VOCABULARY).alias("data"))
    ) == [(b"ab\xc8",), (None,)]


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(spark):
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary(BYTES[1:])
    with pytest.raises(ValueError, match="not a merge"):
        encode(documents(spark, []), Vocabulary([*BYTES, b"abc"]))


def test_corpus_digests_match_tiktoken(spark, small_dir):
    reference = build_tiktoken_encoding(
        Vocabulary.load(get_tokenizer_path(queries.RANK_FILE))
    )
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sorted(
        expected
    )
