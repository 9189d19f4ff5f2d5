"""Vectorised text handling inside tasks, on Arrow and numpy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASCII_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """The words of some texts in order: ``distinct[codes[i]]`` belongs to text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashed = map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct))
        return np.fromiter(hashed, np.uint64)[self.codes]

    def offsets(self, n_texts: int) -> np.ndarray:
        """Where each text's words begin, and where the last text's end."""
        return np.searchsorted(self.owners, np.arange(n_texts + 1))


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Each string as a ``bytes`` object."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def get_string_bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of all strings, one after the other."""
    return np.frombuffer(b"".join(as_bytes(strings)), np.uint8)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """The size of each string; none for a null."""
    return pc.binary_length(strings).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Zero, followed by the running totals."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of the ranges with these starts and sizes, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which in recent versions hashes first and is much slower on integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """``values`` cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into stretches of like size, each over the limit by less than its last item."""
    offsets = sizes_to_offsets(sizes)
    total = offsets[-1] + 1
    stretch = offsets[:-1] * -(-total // limit) // total
    edges = np.flatnonzero(np.diff(stretch, prepend=-1, append=-1)).tolist()
    return [slice(*ends) for ends in zip(edges, edges[1:])]


def rebatch_texts(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``max_bytes``, with nulls read as empty."""
    for texts in batches:
        for part in balanced_slices(byte_lengths(texts), max_bytes):
            yield texts[part].fill_null("")
        release_memory()


def release_memory() -> None:
    """Return Arrow's freed memory, which a reused worker would otherwise keep for good."""
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    numbered = pieces.values.dictionary_encode()
    owners = np.repeat(np.arange(len(texts)), np.diff(pieces.offsets))
    present = byte_lengths(pieces.values) > 0
    return TokenizedTexts(
        numbered.dictionary, numbered.indices.to_numpy()[present], owners[present]
    )


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits, in lower case."""
    # ASCII is dealt with byte by byte; the slower Unicode rules then see distinct pieces only.
    spaced = pa.array(
        [text.translate(_ASCII_NORMALISATION_TABLE) for text in as_bytes(texts)],
        pa.string(),
    )
    pieces = pc.ascii_split_whitespace(spaced)
    numbered = pieces.values.dictionary_encode()
    lowered = pc.utf8_lower(numbered.dictionary)
    marked = pc.invert(pc.utf8_is_alnum(lowered))
    cleaned = pc.replace_substring_regex(lowered.filter(marked), r"[^\pL\pM\pN]+", " ")
    parts = split_words(pc.replace_with_mask(lowered, marked, cleaned))
    words = build_list_array(parts.offsets(len(lowered)), parts.codes).take(
        numbered.indices
    )
    owners = np.repeat(
        np.arange(len(texts)), np.diff(words.offsets.take(pieces.offsets))
    )
    return TokenizedTexts(parts.distinct, words.values.to_numpy(), owners)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equally long arrays of hashes, element by element; their order matters."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined ^ column) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def hash_ngrams(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first position of every run of ``width`` items with a single owner."""
    count = max(len(hashes) - width + 1, 0)
    starts = np.flatnonzero(owners[:count] == owners[width - 1 :])
    return (
        combine_hashes(hashes[step : step + count] for step in range(width))[starts],
        starts,
    )
