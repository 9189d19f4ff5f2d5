import math
import re
from collections import Counter

import numpy as np
import pytest

from samplekit.llm import queries
from samplekit.llm.bm25 import InvertedIndex
from samplekit.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sentence, read_stored_rows
from tests.support import frame, records, collect_sorted_tuples

# Synthetic benchmark items.
QUESTION = "Which of the seven moons of Zorblat rises first in the cold season?"
ANSWER = "The small green one called Quib"
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, QUESTION, "None of them does"),
    (3, None, "Émile counted forty purple herons"),
    (4, sentence(77, 300), None),
    (5, "Why?", ""),
    (6, None, None),
]
LEAKY_ROWS = [
    (101, f"{sentence(1, 59)} {QUESTION}\n{ANSWER}. {sentence(2, 40)}"),
    (102, f"{sentence(3, 50_000)} Q:{QUESTION.upper().replace(' ', ' | ')}"),
    (103, "«ÉMILE counted forty purple herons»"),
    (104, " ".join(sentence(77, 300).split()[100:113])),
]
CLEAN_ROWS = [
    (201, f"{ANSWER}, said nobody. Why?"),
    (202, " ".join(reversed(QUESTION.split()))),
    (203, "Which of the seven dwarfs is shy in the cold season?"),
]


def items(spark, rows=ITEMS):
    return frame(spark, "item_id bigint, question string, answer string", rows)


def test_wand_matches_exhaustive_bm25_scoring():
    rng = np.random.default_rng(0)
    item_terms = [rng.zipf(1.3, rng.integers(0, 30)) % 400 for _ in range(300)]
    item_ids = np.repeat(np.arange(300), [len(terms) for terms in item_terms])
    index = InvertedIndex(
        np.concatenate(item_terms).astype(np.uint64), item_ids, np.full(300, 3.3)
    )
    doc_freq = Counter(term for terms in item_terms for term in set(terms))

    def bm25(query, terms):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) * 300 / len(item_ids))
        return sum(
            math.log(1 + (300.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for term, tf in Counter(terms).items()
            if term in query
        )

    n_matches = 0
    for query in (rng.zipf(1.2, 40) % 500 for _ in range(40)):
        list_ids = index.lists_of(query.astype(np.uint64))
        list_ids = list_ids[list_ids >= 0]
        actual = {
            item: score
            for _, item, score in index.search(np.zeros_like(list_ids), list_ids)
        }
        scores = enumerate(bm25(set(query), terms) for terms in item_terms)
        expected = {
            i: score for i, score in scores if score * (1 + 1e-12) > index.thresholds[i]
        }
        assert actual == pytest.approx(expected)
        n_matches += len(actual)
    assert 100 < n_matches < 40 * 200


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(index_bytes=1000)], ids=["one", "many"]
)
def test_detects_leaks_and_preserves_clean_rows_regardless_of_index_count(spark, rules):
    docs = documents(spark, LEAKY_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS)
    actual = records(find_leaks(docs, items(spark), rules))
    assert len(actual) == docs.count()
    overlap_metrics = {
        (row["doc_id"], leak["item_id"]): tuple(leak.values())[2:]
        for row in actual
        for leak in row["leaks"]
    }
    assert sum(len(row["leaks"]) for row in actual) == len(overlap_metrics)
    assert overlap_metrics == {
        (101, 1): (19, 1.0, 1.0),
        (101, 2): (13, 1.0, 0.0),
        (102, 1): (13, 1.0, 0.0),
        (102, 2): (13, 1.0, 0.0),
        (103, 3): (5, None, 1.0),
        (104, 4): (13, 13 / 300, None),
    }
    clean_df = documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        drop_contaminated(docs, items(spark), rules)
    ) == collect_sorted_tuples(clean_df)


def test_detects_items_spanning_passage_boundaries(spark):
    docs = documents(spark, [(n, f"{sentence(n, n)} {QUESTION}") for n in range(200)])
    assert drop_contaminated(docs, items(spark)).count() == 0


def test_empty_corpus_or_benchmark(spark):
    assert find_leaks(documents(spark, []), items(spark)).count() == 0
    assert (
        drop_contaminated(documents(spark, LEAKY_ROWS), items(spark, [])).count() == 4
    )


def test_corpus_leaks_are_consistent_with_brute_force_ngram_search(spark, small_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    benchmark = read_stored_rows(small_dir, "benchmark", "item_id", "text")
    item_ngrams = {
        n: [(item, extract_ngrams(text, n)) for item, text in benchmark]
        for n in (7, 13)
    }
    actual = dict(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, small_dir).select("doc_id", "item_ids")
        )
    )
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        doc_ngrams = {n: extract_ngrams(text, n) for n in item_ngrams}
        allowed, required = (
            {item for item, ngrams in item_ngrams[n] if ngrams & doc_ngrams[n]}
            for n in item_ngrams
        )
        assert required <= set(actual[doc_id]) <= allowed
    assert any(actual.values())
