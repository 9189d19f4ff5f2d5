"""Split texts into word-sized chunks that a byte-level tokenizer can encode independently.

The default split pattern always starts a match at a space followed by a non-whitespace character,
and has no lookbehind. Splitting there leaves the tokens unchanged, so expensive work only needs to
run once per distinct chunk.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samplekit.llm.arrays import (
    byte_lengths,
    get_string_bytes,
    build_list_array,
    sizes_to_offsets,
)

# The pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every UTF-8 whitespace character starts with one of the bytes excluded here.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Chunks(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` chunks as bytes and each text's chunk indices."""

    distinct: pa.Array
    texts: pa.ListArray

    def expand(self, per_chunk: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-chunk lists into one list per text."""
        gathered = per_chunk.take(self.texts.values)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.texts.offsets), gathered.values
        )


def safe_cuts(content: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end, that marks where chunks start."""
    is_boundary = np.zeros(len(content) + 1, bool)
    space_positions = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[space_positions] = _IS_NON_SPACE_LEAD_BYTE[content[space_positions + 1]]
    return is_boundary


def split_into_chunks(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray], np.ndarray] | None = safe_cuts,
) -> Chunks:
    """Split and dictionary-encode texts. If ``find_boundaries`` is None, each text is one chunk."""
    content = get_string_bytes(texts)
    text_starts = sizes_to_offsets(byte_lengths(texts))
    is_boundary = (
        find_boundaries(content)
        if find_boundaries
        else np.zeros(len(content) + 1, bool)
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        build_list_array(np.searchsorted(offsets, text_starts), encoded.indices),
    )
