"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A word is encoded by applying the merges to its bytes in rank order, each merge replacing all
matching pairs from left to right. The merges and tokens are literals in the plan, indexed by rank.

An Arrow preprocessing step extracts the distinct words in a block of documents and, for each word,
the ranks of the tokens it contains, since no other merge can apply. Spark then encodes each
distinct word once and reassembles the documents. This needs no shuffle, whereas deduplicating
words across the whole corpus would shuffle every word through a join and back.

Encoding cost is word length times the number of merges. Words are therefore split at byte pairs
that occur in no token: no merge crosses such a boundary, so the token ids are unchanged.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    flatten,
    from_json,
    get,
    inline,
    lit,
    replace,
    rtrim,
    split,
    struct,
    transform,
)

from samplekit.llm.arrays import (
    byte_lengths,
    get_string_bytes,
    distinct_sorted,
    balanced_slices,
    build_list_array,
    sizes_to_offsets,
    release_memory,
)
from samplekit.llm.chunks import SPLIT_PATTERN, split_into_chunks, safe_cuts
from samplekit.llm.corpus import texts

BLOCK_BYTES = 8 * 2**20

_WORD_BYTES_PER_BATCH = 2**18
_BLOCK_SCHEMA = """
    docs array<struct<doc_id: bigint, words: array<int>>>,
    words array<struct<bytes: array<smallint>, ranks: array<int>>>
"""


class Vocabulary:
    """Token byte strings in rank order. A token's rank is both its id and its merge priority."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(pieces)
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a piece for each single byte"
            )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a rank file in which each line has a base64-encoded token, a space and its rank."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        pieces = {int(rank): base64.b64decode(piece) for piece, _, rank in entries}
        return cls([pieces.get(rank, b"") for rank in range(max(pieces) + 1)])

    def parts(self, rank: int) -> list[int]:
        """Return the ids that merge into this token, by applying earlier merges to its bytes."""
        parts = [bytes([byte]) for byte in self.pieces[rank]]
        while len(parts) > 2:
            pair_ranks = [
                self.ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(f"piece {rank} is not a merge of two earlier pieces")
            i = pair_ranks.index(min(pair_ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, returning the ``doc_id`` and token ``ids`` for each row.

    Each match of ``pattern`` is encoded independently. Special tokens are treated as ordinary text.
    Larger blocks deduplicate more words and use more memory, but produce the same ids.

    Null or empty text yields no ids, and texts and words are never truncated. When identical pairs
    overlap, the leftmost is merged. Duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    trie = _PieceTrie(vocabulary.pieces)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in balanced_slices(
                byte_lengths(batch["text"]), block_bytes
            ):
                yield _block(batch[block_slice], pattern, trie)
                release_memory()

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(
                transform(doc["words"], lambda word_index: encoded_words[word_index])
            )
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", assemble_document)

    encoded_words = transform("words", lambda word: _apply_merges(word, vocabulary))
    # Passing the words through a one-element array makes Spark compute them once per block.
    encoded_docs = transform(array(encoded_words), assemble_documents)[0]
    return texts(docs).mapInArrow(to_blocks, _BLOCK_SCHEMA).select(inline(encoded_docs))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array returns null; null and unknown ids are skipped."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    # array_join only accepts strings, but casting between string and binary preserves the bytes.
    pieces = _array_literal(base64_pieces, "binary").cast("array<string>")
    return array_join(transform(ids, lambda token: get(pieces, token)), "").cast(
        "binary"
    )


def _array_literal(values: Sequence[str], element_type: str = "string") -> Column:
    """Build a constant array for indexed lookups, since Spark scans maps linearly."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _apply_merges(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word. Intermediate ids are stored as `` 71, 68,``, so a merge is one replace."""

    def format_ids(ids: Sequence[int]) -> str:
        return "".join(f" {token}," for token in ids)

    ranks = range(len(vocabulary.pieces))
    token_by_byte = _array_literal(
        [format_ids([vocabulary.ranks[bytes([byte])]]) for byte in range(256)]
    )
    pair_by_rank = _array_literal(
        [format_ids(vocabulary.parts(rank)) for rank in ranks]
    )
    token_by_rank = _array_literal([format_ids([rank]) for rank in ranks])
    return aggregate(
        word["ranks"],
        array_join(transform(word["bytes"], lambda byte: token_by_byte[byte]), ""),
        lambda acc, rank: replace(acc, pair_by_rank[rank], token_by_rank[rank]),
        lambda acc: split(rtrim(acc, lit(",")), ",").cast("array<int>"),
    )


class _PieceTrie:
    """A token trie with vectorised traversal from every byte position in a batch of words."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes: dict[int, int] = {}
        terminal_ranks = {}
        for rank, piece in enumerate(pieces):
            node = -1
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes))
            if len(piece) > 1:
                terminal_ranks[node] = rank
        self._edges = pa.array(list(nodes), pa.int64())
        self._ranks = np.full(len(nodes), -1, np.int32)
        self._ranks[list(terminal_ranks)] = list(terminal_ranks.values())
        byte_pairs = {
            left * 256 + right for piece in pieces for left, right in pairwise(piece)
        }
        self._is_seam = ~np.isin(np.arange(256 * 256), list(byte_pairs)).reshape(
            256, 256
        )

    def seams(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, that no merge can cross."""
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_seam[content[:-1], content[1:]]
        return is_boundary

    def describe(self, words: pa.Array) -> pa.StructArray:
        """Return each word's ``bytes`` and the ascending ``ranks`` of its candidate merges."""
        content = get_string_bytes(words)
        lengths = byte_lengths(words)
        word_indices = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        positions = np.arange(len(content))
        nodes = np.int64(-1)
        matches = [np.empty(0, np.int64)]
        while len(positions):
            next_nodes = pc.index_in(
                pa.array(nodes * 256 + content[positions]), self._edges
            )
            nodes = next_nodes.fill_null(-1).to_numpy().astype(np.int64)
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            ranks = self._ranks[nodes]
            matches.append((word_indices[positions] << 32 | ranks)[ranks >= 0])
            has_next_byte = word_indices[positions + 1] == word_indices[positions]
            positions = positions[has_next_byte] + 1
            nodes = nodes[has_next_byte]
        word_rank_pairs = distinct_sorted(np.concatenate(matches))
        offsets = np.searchsorted(word_rank_pairs, np.arange(len(words) + 1) << 32)
        byte_lists = build_list_array(
            sizes_to_offsets(lengths), content.astype(np.int16)
        )
        rank_lists = build_list_array(offsets, word_rank_pairs.astype(np.int32))
        return pa.StructArray.from_arrays([byte_lists, rank_lists], ["bytes", "ranks"])


def _block(batch: pa.RecordBatch, pattern: str, trie: _PieceTrie) -> pa.RecordBatch:
    """Build one row containing the batch's distinct words and each document's word indices."""
    chunks = split_into_chunks(
        batch["text"], safe_cuts if pattern == SPLIT_PATTERN else None
    )
    match_lists = map(
        regex.compile(pattern).findall,
        chunks.distinct.cast(pa.string()).to_numpy(False),
    )
    matches = pa.array(match_lists, pa.list_(pa.string()), size=len(chunks.distinct))
    words, match_words = split_into_chunks(matches.values, trie.seams)
    chunk_words = pa.ListArray.from_arrays(
        match_words.offsets.take(matches.offsets), match_words.values
    )
    doc_words = chunks.expand(chunk_words)
    docs = pa.StructArray.from_arrays([batch["doc_id"], doc_words], ["doc_id", "words"])
    word_slices = balanced_slices(byte_lengths(words), _WORD_BYTES_PER_BATCH) or [
        slice(0)
    ]
    word_structs = pa.concat_arrays(
        [trie.describe(words[word_slice]) for word_slice in word_slices]
    )
    return pa.record_batch(
        {
            "docs": build_list_array([0, len(docs)], docs),
            "words": build_list_array([0, len(word_structs)], word_structs),
        }
    )
