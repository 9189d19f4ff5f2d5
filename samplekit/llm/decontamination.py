"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word trigrams. Every passage of every document is
used as a query, and each retrieved item is verified by the overlap of its question and answer with
the passage. Case, punctuation and whitespace are ignored. The index is sent to the executors, so
documents are read once and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from pyspark.sql.pandas.types import from_arrow_type

from samplekit.functions.sql import total
from samplekit.llm.arrays import (
    rebatch_texts,
    sizes_to_offsets,
    plain_words,
    hash_ngrams,
)
from samplekit.llm.bm25 import InvertedIndex
from samplekit.llm.corpus import ROW_KEY, with_row_key
from samplekit.operators.joins import null_safe_join
from samplekit.operators.rows import collect_aggregates
from samplekit.sources.scratch import materialise

_TERM_WORDS = 3
_NGRAM_WORDS = 4
_TEXT_BYTES_PER_BATCH = 2 * 2**20

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "matched_words": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Passages are twice ``stride_words`` words long and overlap by half. A passage retrieves an item
    if its BM25 score is equivalent to ``retrieve_share`` of the question's terms, or to
    ``retrieve_terms`` terms. An item's words are *matched* if they fall in a 4-gram shared with
    such a passage. The item has leaked if matched words cover ``min_overlap`` of its question, or
    half that and ``min_overlap`` of its answer, or total at least ``min_matched_words``. A short
    answer alone therefore does not count as a leak.

    Each index holds about ``index_bytes`` of item text. Larger item sets require additional passes.
    """

    stride_words: int = 64
    retrieve_share: float = 0.4
    retrieve_terms: int = 7
    min_overlap: float = 0.7
    min_matched_words: int = 13
    index_bytes: int = 16 * 2**20


def as_completion_items(items: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's ``text`` into a leading ``question`` and a trailing ``answer``."""
    words = items.selectExpr("item_id", r"regexp_extract_all(text, '\\S+', 0) AS words")
    split_index = f"int(ceil(size(words) * {1 - answer_fraction}))"
    return words.selectExpr(
        "item_id",
        f"array_join(slice(words, 1, {split_index}), ' ') AS question",
        f"array_join(slice(words, {split_index} + 1, size(words)), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and an array of its ``leaks``, sorted by item id.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Texts are never
    truncated, and every item above the threshold is verified, including ties.

    Null or empty text has no leaks. A null question or answer is treated as empty and has a null
    overlap. If a question has fewer than three words, the answer is included in the prompt. Items
    with fewer than three words in total never match. Duplicate items count once; duplicate rows
    and null ids are preserved. Other columns are ignored. Empty ``docs`` produces no rows, and
    empty ``items`` produces no leaks.
    """
    keyed_docs = with_row_key(docs)
    final_partition, *other_partitions = _partition_items(items, rules)
    leaks = keyed_docs.select(
        *ROW_KEY, _detect_leaks("text", final_partition, rules).alias("leaks")
    )
    for partition in other_partitions:
        new_leaks = materialise(
            keyed_docs.select(
                *ROW_KEY, _detect_leaks("text", partition, rules).alias("more")
            )
        )
        leaks = null_safe_join(
            leaks, new_leaks.where("size(more) > 0").distinct(), ROW_KEY, "left"
        )
        leaks = leaks.selectExpr(
            *ROW_KEY, "concat(leaks, coalesce(more, array())) AS leaks"
        )
    return leaks.selectExpr("doc_id", "sort_array(leaks) AS leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all input columns."""
    keyed_docs = clean_docs = with_row_key(docs)
    final_partition, *other_partitions = _partition_items(items, rules)
    for partition in other_partitions:
        contaminated = materialise(
            keyed_docs.where(size(_detect_leaks("text", partition, rules)) > 0).select(
                *ROW_KEY
            )
        )
        clean_docs = null_safe_join(clean_docs, contaminated, ROW_KEY, "left_anti")
    return clean_docs.where(
        size(_detect_leaks("text", final_partition, rules)) == 0
    ).select("row.*")


def _partition_items(items: DataFrame, rules: LeakRules) -> list[DataFrame]:
    """Hash-partition the items into DataFrames small enough to send to every task."""
    text_exprs = (
        f"coalesce({column}, '') AS {column}" for column in ("question", "answer")
    )
    items = items.selectExpr("bigint(item_id) AS item_id", *text_exprs)
    total_bytes = collect_aggregates(
        items, size=total("octet_length(question) + octet_length(answer) + 8")
    )["size"]
    n_partitions = total_bytes // rules.index_bytes + 1
    partition_expr = f"pmod(xxhash64(item_id, question, answer), {n_partitions})"
    return [
        items.where(f"{partition_expr} = {i}").distinct() for i in range(n_partitions)
    ]


def _detect_leaks(text_col: str, items: DataFrame, rules: LeakRules) -> Column:
    detector = _LeakDetector(items.toArrow(), rules)

    @arrow_udf(from_arrow_type(pa.list_(_LEAK_TYPE)))
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
            yield pa.array(detector.leaks(batch), pa.list_(_LEAK_TYPE))

    return detect_leaks(text_col)


class _LeakDetector:
    """A BM25 index of benchmark items, plus their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, rules: LeakRules) -> None:
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        questions, answers = (
            items[column].combine_chunks() for column in ("question", "answer")
        )
        words = plain_words(pc.binary_join_element_wise(questions, answers, " "))
        self._words = words.hashes()
        self._offsets = words.offsets(len(items))
        self._question_words = np.diff(plain_words(questions).offsets(len(items)))
        has_question = self._question_words >= _TERM_WORDS
        self._prompt_words = np.where(
            has_question, self._question_words, np.diff(self._offsets)
        )
        n_prompt_terms = np.maximum(self._prompt_words - _TERM_WORDS + 1, 1)
        thresholds = np.minimum(
            rules.retrieve_share * n_prompt_terms, rules.retrieve_terms
        )
        terms, starts = hash_ngrams(self._words, words.owners, _TERM_WORDS)
        self._index = InvertedIndex(terms, words.owners[starts], thresholds)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = plain_words(texts)
        stride = self._rules.stride_words
        hashes = words.hashes()
        offsets = words.offsets(len(texts))
        terms, starts = hash_ngrams(hashes, words.owners, _TERM_WORDS)
        posting_lists = self._index.lists_of(terms)
        starts = starts[posting_lists >= 0]
        posting_lists = posting_lists[posting_lists >= 0]

        # Each term belongs to the passage that starts in its stride and to the previous passage.
        passage_offsets = sizes_to_offsets(np.diff(offsets) // stride + 1)
        doc_indices = words.owners[starts]
        current_passages = (
            passage_offsets[doc_indices] + (starts - offsets[doc_indices]) // stride
        )
        passages = np.concatenate(
            [
                current_passages,
                np.maximum(current_passages - 1, passage_offsets[doc_indices]),
            ]
        )
        candidates = defaultdict(list)
        for passage, item_index, score in self._index.search(
            passages, np.tile(posting_lists, 2)
        ):
            doc_index = passage_offsets.searchsorted(passage, "right") - 1
            start = offsets[doc_index] + (passage - passage_offsets[doc_index]) * stride
            end = min(start + 2 * stride + _TERM_WORDS - 1, offsets[doc_index + 1])
            candidates[doc_index, item_index].append((score, hashes[start:end]))

        leaks_by_doc: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (doc_index, item_index), hits in candidates.items():
            scores, matched_passages = zip(*hits)
            if overlaps := self._verify(item_index, matched_passages):
                leaks_by_doc[doc_index].append(
                    (self._ids[item_index], max(scores), *overlaps)
                )
        return leaks_by_doc

    def _verify(
        self, item_index: int, passages: tuple[np.ndarray, ...]
    ) -> tuple | None:
        """Return the matched word count and question and answer overlaps, or None if not a leak."""
        words = self._words[self._offsets[item_index] : self._offsets[item_index + 1]]
        n = min(_NGRAM_WORDS, self._prompt_words[item_index])
        passage_ngrams = {
            ngram for passage in passages for ngram in _iter_ngrams(passage, n)
        }
        matched = (
            np.convolve(
                [ngram in passage_ngrams for ngram in _iter_ngrams(words, n)],
                np.ones(n),
            )
            > 0
        )
        question_overlap, answer_overlap = (
            part.mean() if len(part) else None
            for part in np.split(matched, [self._question_words[item_index]])
        )
        prompt_overlap = matched[: self._prompt_words[item_index]].mean()
        min_overlap = self._rules.min_overlap
        is_answer_leak = (
            prompt_overlap >= min_overlap / 2
            and answer_overlap is not None
            and answer_overlap >= min_overlap
        )
        if (
            prompt_overlap >= min_overlap
            or is_answer_leak
            or matched.sum() >= self._rules.min_matched_words
        ):
            return matched.sum(), question_overlap, answer_overlap
        return None


def _iter_ngrams(words: np.ndarray, n: int) -> Iterator[tuple[int, ...]]:
    word_list = words.tolist()
    return zip(*(word_list[offset:] for offset in range(n)))
