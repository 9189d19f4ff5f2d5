"""A BM25 inverted index that uses block-max WAND to find all items meeting their score threshold.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011), with a fixed threshold in place of the k-th best score.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd

from samplekit.llm.arrays import distinct_sorted

_K1, _B = 1.2, 0.75
_ITEMS_PER_BLOCK = 32

# Weights are normalised by their item's threshold. The tolerance allows for rounding error.
_THRESHOLD_WITH_TOLERANCE = 1 - 1e-9


class InvertedIndex:
    """Posting lists of hashed terms, with the maximum weight per list and per block.

    ``terms[i]`` occurs in item ``item_ids[i]``. An item's threshold is its mean term weight times
    ``required_terms[item]``, with that count capped at its number of distinct terms.
    """

    def __init__(
        self, terms: np.ndarray, item_ids: np.ndarray, required_terms: np.ndarray
    ) -> None:
        n_items = len(required_terms)
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        postings, term_freqs = np.unique(term_ids << 32 | item_ids, return_counts=True)
        list_ids = postings >> 32
        self._items = postings.astype(np.int32)
        self._vocabulary = pd.Index(vocabulary)
        self._starts = list_ids.searchsorted(np.arange(len(vocabulary) + 1))

        doc_freqs = np.diff(self._starts)[list_ids]
        idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = (
            np.bincount(item_ids)[self._items] * n_items / max(len(item_ids), 1)
        )
        weights = (
            idf
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + _K1 * (1 - _B + _B * relative_lengths))
        )
        n_terms = np.bincount(self._items, minlength=n_items)
        mean_weights = np.bincount(self._items, weights, n_items) / np.maximum(
            n_terms, 1
        )
        self.thresholds = mean_weights * np.minimum(required_terms, n_terms)

        normalised_weights = pd.Series(weights / self.thresholds[self._items])
        blocks = normalised_weights.groupby([list_ids, self._items // _ITEMS_PER_BLOCK])
        self._shares = normalised_weights.to_numpy()
        self._list_max = normalised_weights.groupby(list_ids).max().to_numpy()
        self._block_max = blocks.transform("max").to_numpy()

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, item id, score) for every score at or above the item's threshold.

        Query ``query_ids[i]`` contains the term of posting list ``list_ids[i]``. Duplicate terms
        in a query count once.
        """
        pairs = distinct_sorted(query_ids << 32 | list_ids)
        query_ids = pairs >> 32
        list_ids = pairs.astype(np.int32)
        # Most queries have no pivot even across all their lists; one vectorised sum prunes them.
        for query_id in np.flatnonzero(
            np.bincount(query_ids, self._list_max[list_ids])
            >= _THRESHOLD_WITH_TOLERANCE
        ):
            query_list_ids = list_ids[
                slice(*query_ids.searchsorted([query_id, query_id + 1]))
            ]
            for item_id, normalised_score in self._wand(query_list_ids):
                yield query_id, item_id, normalised_score * self.thresholds[item_id]

    def _wand(self, list_ids: np.ndarray) -> Iterator[tuple[int, float]]:
        item_ids = self._items.data
        weights = self._shares.data
        block_max = self._block_max.data
        spans = (
            self._starts[list_ids],
            self._starts[list_ids + 1],
            self._list_max[list_ids],
        )
        # One cursor per posting list: (current item id, position, end offset, maximum weight).
        cursors = [
            (item_ids[span[0]], *span) for span in zip(*map(np.ndarray.tolist, spans))
        ]
        while True:
            cursors.sort()
            n_leading = bisect_left(
                list(accumulate(cursor[3] for cursor in cursors)),
                _THRESHOLD_WITH_TOLERANCE,
            )
            if n_leading == len(cursors):
                return
            pivot = cursors[n_leading][0]
            n_leading = bisect_left(cursors, (pivot + 1,))
            leading, cursors = cursors[:n_leading], cursors[n_leading:]

            block_end = (pivot // _ITEMS_PER_BLOCK + 1) * _ITEMS_PER_BLOCK
            advanced = (
                (bisect_left(item_ids, pivot, pos, end), end)
                for _, pos, end, _ in leading
            )
            block_positions = [
                pos for pos, end in advanced if pos < end and item_ids[pos] < block_end
            ]
            if (
                sum(block_max[pos] for pos in block_positions)
                < _THRESHOLD_WITH_TOLERANCE
            ):
                target = min(block_end, cursors[0][0]) if cursors else block_end
            else:
                target = pivot + 1
                if (
                    score := sum(
                        weights[pos]
                        for pos in block_positions
                        if item_ids[pos] == pivot
                    )
                ) >= _THRESHOLD_WITH_TOLERANCE:
                    yield pivot, score
            for _, pos, end, max_weight in leading:
                if (pos := bisect_left(item_ids, target, pos, end)) < end:
                    cursors.append((item_ids[pos], pos, end, max_weight))
