"""Compression-based toxicity classifier, with one zstandard dictionary per class.

Each window of a text is compressed with a dictionary trained on toxic text and with one trained
on non-toxic text. A window is flagged if its compressed size with the toxic dictionary is small,
and smaller than with the other. A logistic regression maps the flag counts to a probability.

A window is a single word. Abuse is usually a few words in an otherwise non-toxic document, and in
a wider window their compression savings are lost in the noise. For the same reason, the toxic
dictionary is trained only on windows that discriminate toxic documents from non-toxic ones.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from samplekit.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    rebatch_texts,
    distinct_sorted,
    plain_words,
    release_memory,
)
from samplekit.llm.corpus import sample_training_texts

REJECT_THRESHOLD = 0.3

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_DICTIONARY_BYTES = 128 * 2**10
_WINDOWS_PER_DICTIONARY = 8000
_N_FOLDS = 5
_MODEL_SCHEMA = """
    toxic_dictionary binary, ordinary_dictionary binary, max_length bigint, min_saving bigint,
    weights array<double>
"""

# With few labels, the weights stay near this prior: toxicity is rare, and flags raise the score.
_PRIOR_WEIGHTS = np.array([-3.0, 1, 1, 1, 1])
_PRIOR_STRENGTH = 0.3

# Threshold search grids, in bytes. A window fully matched in a dictionary compresses to about 12.
_MAX_LENGTH_GRID = range(11, 17)
_MIN_SAVING_GRID = range(1, 9)

# A stem (word prefix) is a toxicity marker if it is frequent in toxic documents, has high lift
# over non-toxic ones, and is attributed enough credit for the toxic labels.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 32)
_MIN_OCCURRENCES = 3
_MIN_LIFT = 10
_MIN_CREDIT = 0.6
_MIN_SHARE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, window flagging thresholds and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_length: int = 0
    min_saving: int = 1
    weights: tuple[float, ...] = (-np.inf, 0, 0, 0, 0)

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is toxic.

        All windows are compressed, regardless of text length. Null or empty text scores the same
        as text with no flagged windows. The score depends only on the text, so identical texts get
        identical scores, and duplicate rows, null ids and other columns have no effect.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
                stats = _compute_window_stats(
                    self, plain_words(batch), len(batch), self.max_length
                )
                features = stats.features(self.max_length, self.min_saving)
                yield pa.array(_sigmoid((features * self.weights).sum(axis=1)))

        return toxicity(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 3000,
    max_bytes: int = 8000,
) -> ToxicityModel:
    """Train a model on ``docs``, using the ``toxic`` flag (1 or 0) per ``doc_id`` in ``labels``.

    Samples at most ``rows_per_label`` documents per class, then drops those over ``max_bytes``.
    Thresholds and weights are calibrated on out-of-fold statistics. Null labels are ignored and
    duplicates count once. If either class has no examples, as with empty tables, the model scores
    every text as 0.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (all_batches := list(batches)) and (
            model := _fit_sample(pa.concat_batches(all_batches))
        ):
            yield pa.RecordBatch.from_pylist([asdict(model)])
        release_memory()

    binary_labels = labels.selectExpr("doc_id", "toxic <> 0 AS label")
    sample_df = sample_training_texts(docs, binary_labels, rows_per_label)
    # Train on the bounded sample in a single task and collect only the model to the driver.
    train_df = sample_df.filter(f"octet_length(text) <= {max_bytes:d}").repartition(1)
    if not (
        model_rows := train_df.mapInArrow(train_partition, _MODEL_SCHEMA).collect()
    ):
        return ToxicityModel(b"", b"")
    *dictionaries, max_length, min_saving, weights = model_rows[0]
    return ToxicityModel(
        *map(bytes, dictionaries), max_length, min_saving, tuple(weights)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold. Preserves all columns and does not shuffle."""
    return docs.filter(model.score("text") < threshold)


def _fit_sample(sample: pa.RecordBatch) -> ToxicityModel | None:
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    is_toxic = sample["label"].to_numpy(zero_copy_only=False)
    if is_toxic.all() or not is_toxic.any():
        return None
    words = _tokenize_in_batches(sample["text"])
    trainer = _DictionaryTrainer(words, is_toxic)
    folds = np.arange(len(sample)) % _N_FOLDS
    fold_stats = []
    for fold in range(_N_FOLDS):
        is_held_out = (folds == fold)[words.owners]
        vocab_indices, codes = np.unique(words.codes[is_held_out], return_inverse=True)
        held_out_words = TokenizedTexts(
            words.distinct.take(vocab_indices), codes, words.owners[is_held_out]
        )
        fold_stats.append(
            _compute_window_stats(
                trainer.train(folds != fold),
                held_out_words,
                len(sample),
                _MAX_LENGTH_GRID[-1],
            )
        )
    return _calibrate(trainer.train(np.ones(len(sample), bool)), fold_stats, is_toxic)


def _tokenize_in_batches(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words, in batches to limit peak memory."""
    chunks, word_counts = [], []
    for batch in rebatch_texts([texts], _TEXT_BYTES_PER_BATCH):
        words = plain_words(batch)
        chunks.append(pa.DictionaryArray.from_arrays(words.codes, words.distinct))
        word_counts.extend(np.diff(words.offsets(len(batch))))
    combined = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    return TokenizedTexts(
        combined.dictionary,
        combined.indices.to_numpy(),
        np.repeat(range(len(texts)), word_counts),
    )


class _WindowStats(NamedTuple):
    """Stats for candidate toxic windows, deduplicated per text, and each text's window count."""

    owners: np.ndarray
    repeats: np.ndarray
    lengths: np.ndarray
    savings: np.ndarray
    per_text: np.ndarray

    def features(self, max_length: int, min_saving: int) -> np.ndarray:
        is_flagged = (self.lengths <= max_length) & (self.savings >= min_saving)
        doc_indices = self.owners[is_flagged]
        n_texts = len(self.per_text)
        n_distinct = np.bincount(doc_indices, minlength=n_texts)
        n_flagged = np.bincount(doc_indices, self.repeats[is_flagged], n_texts)
        density = np.sqrt(100 * n_flagged / np.maximum(self.per_text, 1))
        columns = [
            np.ones(n_texts),
            n_distinct > 0,
            n_distinct > 1,
            np.log1p(n_distinct),
            np.minimum(density, 2),
        ]
        return np.column_stack(columns)


def _compute_window_stats(
    model: ToxicityModel, words: TokenizedTexts, n_texts: int, max_length: int
) -> _WindowStats:
    padded_windows = _delimit_and_pad(words.distinct)
    lengths = _compressed_lengths(padded_windows, model.toxic_dictionary)
    is_candidate = lengths <= max_length
    savings = np.zeros_like(lengths)
    savings[is_candidate] = (
        _compressed_lengths(padded_windows[is_candidate], model.ordinary_dictionary)
        - lengths[is_candidate]
    )
    mask = is_candidate[words.codes]
    pairs, counts = np.unique(
        words.owners[mask] << 32 | words.codes[mask], return_counts=True
    )
    codes = pairs.astype(np.int32)
    windows_per_text = np.diff(words.offsets(n_texts))
    return _WindowStats(
        pairs >> 32, counts, lengths[codes], savings[codes], windows_per_text
    )


def _delimit_and_pad(windows: pa.Array) -> np.ndarray:
    """Wrap each window in delimiters and pad it so it is long enough for zstandard to compress."""
    return as_bytes(pc.binary_join_element_wise("<<", windows, ">>----", ""))


def _compressed_lengths(padded_windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=19,
        hash_log=17,
        chain_log=18,
        search_log=6,
        min_match=4,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(
        map(len, map(compress, padded_windows)), np.int64, len(padded_windows)
    )


class _DictionaryTrainer:
    """Trains the toxic and non-toxic dictionaries on any subset of the sample."""

    def __init__(self, words: TokenizedTexts, is_toxic: np.ndarray) -> None:
        self._distinct = words.distinct
        self._is_toxic = is_toxic
        self._owners, self._codes = _distinct_pairs(words.owners, words.codes)
        terminated_words = pc.binary_join_element_wise(words.distinct, " ", "")
        toxic_counts = self._word_counts(is_toxic)
        self._n_stems = 1
        # Stem ids, with one row per stem length and one column per word. Rare stems all map to 0.
        self._stems = np.zeros((len(_STEM_LENGTHS), len(terminated_words)), np.int32)
        for row, length in zip(self._stems, _STEM_LENGTHS):
            stems = (
                pc.utf8_slice_codeunits(terminated_words, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_frequent = np.bincount(stems, toxic_counts) >= _MIN_OCCURRENCES
            row[:] = (is_frequent * (self._n_stems - 1 + is_frequent.cumsum()))[stems]
            self._n_stems += is_frequent.sum()

    def train(self, train_mask: np.ndarray) -> ToxicityModel:
        toxic = train_mask & self._is_toxic
        non_toxic = train_mask & ~self._is_toxic
        toxic_counts = self._word_counts(toxic)
        non_toxic_counts = self._word_counts(non_toxic)
        has_min_lift = (
            toxic_counts * non_toxic.sum()
            >= _MIN_LIFT / 2 * non_toxic_counts * toxic.sum()
        )
        is_marker = self._has_toxic_stem(toxic, non_toxic) & has_min_lift
        return ToxicityModel(
            self._dictionary(toxic_counts * is_marker),
            self._dictionary(non_toxic_counts * ~is_marker),
        )

    def _has_toxic_stem(self, toxic: np.ndarray, non_toxic: np.ndarray) -> np.ndarray:
        toxic_counts = self._stem_counts(toxic)
        non_toxic_counts = self._stem_counts(non_toxic)
        has_min_lift = (
            toxic_counts * non_toxic.sum()
            >= _MIN_LIFT * (non_toxic_counts + 0.5) * toxic.sum()
        )
        stem_scores = (
            toxic_counts
            / np.sqrt(non_toxic_counts + 1)
            * (has_min_lift & (toxic_counts >= _MIN_OCCURRENCES))
        )
        longest_first = self._stems[::-1]
        best_stems = np.take_along_axis(
            longest_first, stem_scores[longest_first].argmax(axis=0)[None], 0
        )[0]
        # Split one unit of credit per toxic document among its stems, so the hundreds of benign
        # words shared by near-duplicates of a toxic document each get negligible credit.
        mask = toxic[self._owners] & (stem_scores[best_stems] > 0)[self._codes]
        doc_indices, stems = _distinct_pairs(
            self._owners[mask], best_stems[self._codes[mask]]
        )
        shares = (
            stem_scores[stems]
            / np.bincount(doc_indices, stem_scores[stems])[doc_indices]
        )
        credit = np.bincount(stems, shares, self._n_stems)
        has_min_credit = credit >= np.maximum(_MIN_CREDIT, _MIN_SHARE * toxic_counts)
        return has_min_credit[self._stems].any(axis=0)

    def _word_counts(self, documents: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._codes[documents[self._owners]], minlength=len(self._distinct)
        )

    def _stem_counts(self, documents: np.ndarray) -> np.ndarray:
        word_counts = self._word_counts(documents)
        return sum(
            np.bincount(row, word_counts * (row > 0), self._n_stems)
            for row in self._stems
        )

    def _dictionary(self, counts: np.ndarray) -> bytes:
        most_frequent = np.argsort(counts, kind="stable")[-_WINDOWS_PER_DICTIONARY:]
        samples = _delimit_and_pad(
            self._distinct.take(most_frequent[counts[most_frequent] > 0])
        ).tolist()
        try:
            zstd_dict = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples * 2, k=256, d=8, level=6, split_point=1.0
            )
        except zstandard.ZstdError:
            # Too few windows to train on; fall back to using them as a raw content dictionary.
            return b"".join(samples)
        return zstd_dict.as_bytes()


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct_sorted(doc_indices.astype(np.int64) << 32 | codes)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _calibrate(
    model: ToxicityModel, fold_stats: list[_WindowStats], is_toxic: np.ndarray
) -> ToxicityModel:
    """Grid-search the thresholds, fitting weights for each pair, and keep the lowest-loss fit."""
    *columns, windows_per_text = zip(*fold_stats)
    stats = _WindowStats(*map(np.concatenate, columns), sum(windows_per_text))
    results = [
        (*_fit_logistic(stats.features(length, saving), is_toxic), length, saving)
        for length, saving in product(_MAX_LENGTH_GRID, _MIN_SAVING_GRID)
    ]
    _, weights, length, saving = min(results, key=lambda result: result[0])
    return replace(
        model, max_length=length, min_saving=saving, weights=tuple(weights.tolist())
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit logistic regression with a Gaussian prior by Newton's method; return (loss, weights)."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = features.T * (probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
    margins = features @ weights * np.where(labels, 1, -1)
    penalty = _PRIOR_STRENGTH / 2 * ((weights - _PRIOR_WEIGHTS) ** 2).sum()
    return np.logaddexp(0, -margins).sum() + penalty, weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
