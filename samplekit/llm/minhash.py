"""Shingling, MinHash signatures, and pruning and verification of candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from samplekit.llm.arrays import (
    as_bytes,
    rebatch_texts,
    get_string_bytes,
    distinct_sorted,
    combine_hashes,
    build_list_array,
    sizes_to_offsets,
    hash_ngrams,
    split_words,
)

_TEXT_BYTES_PER_BATCH = 2**20
_HASHES_PER_BATCH = 32
_SKETCH_FIELDS = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "signature": "binary",
}


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is a single shingle. Two texts are near duplicates if their Jaccard similarity is
    at least ``threshold_pct`` percent. With the default bands, the false negative rate is about two
    in a million for pairs at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    bands: int = 48
    hashes_per_band: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.bands * self.hashes_per_band

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of shingle count, 128-bit fingerprint and signature (2 bytes per hash)."""
        rng = np.random.default_rng(self.seed)
        masks, multipliers = rng.integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )

        @arrow_udf(", ".join(map(" ".join, _SKETCH_FIELDS.items())))
        def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
                shingle_sets = self._hashed_sets(batch)
                sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
                values = np.concatenate(shingle_sets).astype(np.uint32)
                starts = sizes_to_offsets(sizes)[:-1]
                non_empty = np.flatnonzero(sizes)
                min_hashes = np.zeros((self.n_hashes, len(shingle_sets)), np.uint32)
                for row, mask, multiplier in zip(min_hashes, masks, multipliers | 1):
                    row[non_empty] = np.minimum.reduceat(
                        (values ^ mask) * multiplier, starts[non_empty]
                    )
                fingerprints = [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ]
                signatures = [row.tobytes() for row in min_hashes.T.astype("<u2")]
                columns = [sizes, fingerprints, signatures]
                yield pa.StructArray.from_arrays(columns, list(_SKETCH_FIELDS))

        return compute_sketches(text)

    def buckets(self, signature: str) -> Column:
        """Return the LSH bucket key for each band of a signature."""
        band_bytes = 2 * self.hashes_per_band
        starts = range(1, band_bytes * self.bands, band_bytes)
        keys = (
            f"xxhash64({start}, substring({signature}, {start}, {band_bytes}))"
            for start in starts
        )
        return expr(f"array({', '.join(keys)})")

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return a text's distinct shingles as 64-bit hashes."""

        @arrow_udf("array<bigint>")
        def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
                shingle_sets = self._hashed_sets(batch)
                yield build_list_array(
                    sizes_to_offsets(list(map(len, shingle_sets))),
                    np.concatenate(shingle_sets).view(np.int64),
                )

        return hash_shingles(text)

    def matches_needed(self) -> dict[int, int]:
        """Map the number of hashes compared to the minimum matches needed to remain a candidate.

        This follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
        Similarity Search" (2012). Under a uniform prior, m matches in n hashes give a similarity
        posterior of Beta(m + 1, n - m + 1), whose mass above the threshold is a binomial sum. A
        pair is pruned once that mass falls below its batch's share of ``miss_probability``.
        """
        batch_ends = [
            *range(_HASHES_PER_BATCH, self.n_hashes, _HASHES_PER_BATCH),
            self.n_hashes,
        ]
        t, min_matches = self.threshold_pct / 100, {}
        for n in batch_ends:
            tail_masses = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                mass < self.miss_probability / len(batch_ends) for mass in tail_masses
            )
        return min_matches

    def may_be_linked(self, left: Column | str, right: Column | str) -> Column:
        """Check whether two signatures pass BayesLSH pruning, comparing hashes in batches."""
        min_matches = self.matches_needed()

        @arrow_udf("boolean")
        def is_candidate(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            a, b = (
                get_string_bytes(s).view("<u2").reshape(-1, self.n_hashes)
                for s in (left_batch, right_batch)
            )
            candidates = np.arange(len(a))
            matches = np.zeros(len(a), np.int64)
            for start, stop in pairwise([0, *min_matches]):
                matches[candidates] += (
                    a[candidates, start:stop] == b[candidates, start:stop]
                ).sum(axis=1)
                candidates = candidates[matches[candidates] >= min_matches[stop]]
            return pa.array(np.bincount(candidates, minlength=len(a)) > 0)

        return is_candidate(left, right)

    def are_linked(self, left: Column | str, right: Column | str) -> Column:
        """Check whether two texts meet the Jaccard threshold, using exact shingles, not hashes."""

        @arrow_udf("boolean")
        def is_near_duplicate(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=4)(self._exact_set)
            results = []
            for a, b in zip(
                map(get_shingles, as_bytes(left_batch)),
                map(get_shingles, as_bytes(right_batch)),
            ):
                n_shared = len(a & b)
                results.append(
                    100 * n_shared
                    >= self.threshold_pct * (len(a) + len(b) - n_shared)
                    > 0
                )
            return pa.array(results, pa.bool_())

        return is_near_duplicate(left, right)

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        offsets = words.offsets(len(texts))
        shingles, starts = hash_ngrams(hashes, words.owners, self.shingle_words)
        shingle_sets = [
            distinct_sorted(shingles[a:b])
            for a, b in pairwise(starts.searchsorted(offsets))
        ]
        word_counts = np.diff(offsets)
        for i in np.flatnonzero((word_counts > 0) & (word_counts < self.shingle_words)):
            shingle_sets[i] = combine_hashes(hashes[offsets[i] : offsets[i + 1], None])
        return shingle_sets
