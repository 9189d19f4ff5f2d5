"""ORC storage for token ids, for training loaders that read in parallel or fetch single documents.

ORC stores the ids as run-length encoded integers in stripes that can be read independently. The
files are sorted by ``doc_id`` and have row indexes and Bloom filters on it, so a lookup skips
files, stripes and row groups using metadata alone.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from samplekit.functions.sql import total
from samplekit.llm.arrays import (
    rebatch_texts,
    byte_lengths,
    get_string_bytes,
    build_list_array,
    sizes_to_offsets,
)
from samplekit.llm.chunks import split_into_chunks, safe_cuts
from samplekit.llm.corpus import texts
from samplekit.operators.rows import collect_aggregates

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_MAX_REMEMBERED_IDS = 5_000_000
_CHUNKS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.int32())


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    text_bytes_per_file: int = 64 * 2**20,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Encode documents, append ``end_id`` to each, and write them to a new directory in id order.

    ``tokenizer_path`` is a JSON file from the tokenizers library. No special tokens are added, and
    special-token strings in the input are encoded as ordinary text.

    Null or empty text is stored as just the end id, and no text is truncated. Duplicate rows are
    preserved. Null ids sort first and equal ids are ordered deterministically. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    df = texts(docs)
    order_by = ["doc_id", xxhash64("text")]
    n_files = (
        collect_aggregates(df, size=total("octet_length(text)"))["size"]
        // text_bytes_per_file
        + 1
    )
    # Rows of text are smaller than rows of token ids, so sort before encoding.
    ordered = df.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by)
    encoded = ordered.select(
        "doc_id", token_ids("text", tokenizer_path, end_id).alias("ids")
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")
    tokens.write.options(**orc_options).format("orc").save(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    Tasks read whole stripes, so even a single file is read in parallel.
    """
    tokens = spark.read.schema(SCHEMA).orc(path)
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )


def token_ids(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Return the token ids of the full text, followed by ``end_id``."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_type = (
        _ChunkEncoder if _is_plain_byte_level(json.loads(definition)) else _Encoder
    )

    @arrow_udf("array<int>")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_type(definition)
        for batch in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
            encoded = encoder.encode(batch)
            offsets = encoded.offsets.to_numpy()
            terminated_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield build_list_array(offsets + np.arange(len(offsets)), terminated_ids)

    return tokenise(text)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the default pre-tokenizer regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(token["special"] for token in definition["added_tokens"])
    )


class _Encoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, batch: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        encode_batch = partial(
            self.tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = [
            np.array(encode_batch([text])[0].ids, np.int32)
            for text in batch.to_pylist()
        ]
        return pa.array(ids, _ID_LIST_TYPE)


class _ChunkEncoder(_Encoder):
    """Produces the same ids as ``_Encoder`` several times faster by caching encoded chunks."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, batch: pa.Array) -> pa.ListArray:
        if len(self._ids.values) > _MAX_REMEMBERED_IDS:
            self._forget()
        chunks = split_into_chunks(batch)
        cache_indices = self._places_of(chunks.distinct)
        if len(uncached := chunks.distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(uncached)
            )
            self._known = pa.concat_arrays([self._known, uncached])
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(uncached)])
        return chunks.expand(self._ids.take(cache_indices))

    def _forget(self) -> None:
        # Arrow arrays hold the cache in a fraction of the memory that a dict would need.
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def _places_of(self, distinct: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, or -1. The hash table is built only on the batch."""
        batch_indices = pc.index_in(self._known, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode many chunks per call, joined at safe boundaries, and split ids by byte length."""
        content = get_string_bytes(chunks)
        offsets = sizes_to_offsets(byte_lengths(chunks))
        can_concat = safe_cuts(content)[offsets]
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::_CHUNKS_PER_CALL] = False
        segments = [
            content[start:end].tobytes()
            for start, end in pairwise(offsets[~can_concat])
        ]
        ids = super().encode(pa.array(segments, pa.large_string())).values.to_numpy()
        return build_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )
