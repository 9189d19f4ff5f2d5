"""Language identification for web pages by Bayesian fusion of their text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

Only the text model needs labels. Declaration reliability and per-host language distributions are
estimated from the text model's predictions over all pages. Priors are smoothed hierarchically:
host towards domain, domain towards suffix, and suffix towards its known dominant language.
"""

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, substring_index

from samplekit.functions.sql import first_match, is_in, literal, named_columns
from samplekit.llm.arrays import (
    rebatch_texts,
    byte_lengths,
    get_string_bytes,
    plain_words,
    hash_ngrams,
)
from samplekit.llm.corpus import sample_training_texts
from samplekit.llm.urls import extract_host, registered_domain
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import collect_summary
from samplekit.sources.scratch import materialise

UNDETERMINED = "und"

# Country-code TLDs with a single dominant language.
SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "id": ("id",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_N_FEATURES = 2**17
_NGRAM_SIZES = (2, 3, 4)
_TEXT_BYTES_PER_BATCH = 6 * 2**20

# Any word may be a name or a quotation, so limit the evidence a single word can contribute.
_FOREIGN_WORD_SHARE = 0.1
# Prior probability that a language declaration or country suffix is correct.
_ASSUMED_RELIABILITY = 0.8
# Weight of the parent level's prior, as a pseudocount of child-level votes.
_SMOOTHING = 4.0
_SMOOTHED_VOTES_EXPR = (
    f"zip_with(votes, prior, (own, share) -> own + {_SMOOTHING}D * share)"
)

_MARKUP_PATTERN = re.compile(
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\Z)|!--.*?(?:-->|\Z)|[^<>]*>)"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Per-language log probabilities of hashed byte n-grams within words."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, markup: Column | str) -> Column:
        """Return per-language log-likelihoods of the visible text, relative to the maximum.

        The result is null if the text has no words.
        """

        @arrow_udf("array<double>")
        def score_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in rebatch_texts(batches, _TEXT_BYTES_PER_BATCH):
                visible_texts = [
                    html.unescape(_MARKUP_PATTERN.sub(" ", page))
                    for page in pages.to_pylist()
                ]
                yield pa.array(
                    self._score(pa.array(visible_texts, pa.string())),
                    pa.list_(pa.float64()),
                )

        return score_pages(markup)

    def _score(self, texts: pa.Array) -> list[np.ndarray | None]:
        words = plain_words(texts)
        features, word_indices = _extract_ngram_features(words.distinct)
        n_words = len(words.distinct)
        # Overlapping n-grams of several sizes count each byte many times.
        log_probs = np.array(
            [
                np.bincount(word_indices, p[features], n_words)
                for p in self.log_probabilities
            ]
        )
        odds = np.exp((log_probs - log_probs.max(axis=0)) / sum(_NGRAM_SIZES))
        log_probs = np.log(
            (1 - _FOREIGN_WORD_SHARE) * odds + _FOREIGN_WORD_SHARE * odds.mean(axis=0)
        )
        per_word = (
            row[words.codes]
            for row in (*log_probs, np.bincount(word_indices, minlength=n_words))
        )
        *scores, ngram_counts = (
            np.bincount(words.owners, row, len(texts)) for row in per_word
        )
        return [
            row - row.max() if n else None
            for row, n in zip(np.transpose(scores), ngram_counts)
        ]


def fit(docs: DataFrame, *, rows_per_language: int = 1000) -> TextModel:
    """Train a text model on at most ``rows_per_language`` full documents per ``lang``.

    Rows with a null ``lang`` or ``doc_id`` are ignored. If the training data has no words, the
    model's only language is ``und``.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                counts = np.zeros(_N_FEATURES)
                label_texts = batch["text"].filter(pc.equal(batch["label"], label))
                for words in map(
                    plain_words, rebatch_texts([label_texts], _TEXT_BYTES_PER_BATCH)
                ):
                    features, word_indices = _extract_ngram_features(words.distinct)
                    word_counts = np.bincount(
                        words.codes, minlength=len(words.distinct)
                    )
                    counts += np.bincount(
                        features, word_counts[word_indices], _N_FEATURES
                    )
                seen_features = np.flatnonzero(counts)
                columns = [
                    pa.repeat(label, len(seen_features)),
                    seen_features,
                    counts[seen_features],
                ]
                yield pa.record_batch(columns, ["label", "feature", "n"])

    sample = sample_training_texts(
        docs, docs.selectExpr("doc_id", "lang AS label"), rows_per_language
    )
    partial_counts = sample.mapInArrow(
        count_ngrams, "label string, feature bigint, n double"
    )
    totals = (
        partial_counts.groupBy("label", "feature")
        .agg(*named_columns(n="sum(n)"))
        .toArrow()
    )
    languages = sorted(totals["label"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), _N_FEATURES))
    language_indices = pc.index_in(totals["label"], pa.array(languages)).to_numpy()
    counts[language_indices, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    # Use a shared probability floor so unseen n-grams don't favour the language with the least text.
    probabilities = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + 0.1 / _N_FEATURES
    )
    return TextModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict ``language`` and ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    The output also includes ``text_language``, ``declared_language``, ``host`` and ``host_prior``,
    the prior probability of the predicted language. A page is excluded from its own prior. Each
    host contributes one vote to its domain, and each domain one vote to its suffix.

    Pages are never truncated. A page that is null or has no words is classified by its declaration
    and host, and a null or malformed URL gets a uniform prior. Declared languages unknown to the
    model are reported but not used. If all languages tie, the result is ``und``; other ties are
    broken alphabetically. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    languages = model.languages
    declared_exprs = (
        f"nullif(regexp_extract(html, {literal(pattern)}), '')"
        for pattern in _DECLARATION_PATTERNS
    )
    scored = pages.select(
        "page_id",
        *named_columns(
            host=extract_host("url"),
            declared=f"lower(coalesce({', '.join(declared_exprs)}))",
        ),
        model.log_likelihoods("html").alias("text_logs"),
    )
    zero_vector = _array_literal([0.0] * len(languages))
    scored = _with_normalised_vector(
        scored, vote="transform(text_logs, value -> exp(value))"
    )
    evidence = materialise(
        scored.withColumn("vote", F.expr(f"coalesce(vote, {zero_vector})"))
    )

    host_votes = _aggregate_host_votes(evidence, languages)
    joined = lookup_join(evidence, host_votes, ["host"], "left", spread_by="page_id")
    leave_one_out = (
        "zip_with(host_votes, vote, (everyone, own) -> greatest(everyone - own, 1e-12))"
    )
    joined = _with_normalised_vector(
        joined,
        prior=f"coalesce({leave_one_out}, {_array_literal([1.0] * len(languages))})",
    )
    text_likelihoods = (
        f"if(text_logs IS NULL, {_array_literal([1.0] * len(languages))}, vote)"
    )
    markup_likelihoods = _declaration_likelihoods(evidence, languages)
    posterior_expr = f"zip_with(zip_with({text_likelihoods}, {markup_likelihoods}, (a, b) -> a * b), prior, (a, b) -> a * b)"

    def argmax(scores: str) -> str:
        return f"int(array_position({scores}, array_max({scores})))"

    languages_expr = f"array({', '.join(map(literal, languages))})"
    is_uniform = "array_max(posterior) - array_min(posterior) < 1e-12"
    return _with_normalised_vector(joined, posterior=posterior_expr).selectExpr(
        "page_id",
        f"if({is_uniform}, '{UNDETERMINED}', element_at({languages_expr}, {argmax('posterior')})) AS language",
        "array_max(posterior) AS confidence",
        f"element_at({languages_expr}, {argmax('text_logs')}) AS text_language",
        "declared AS declared_language",
        "host",
        f"element_at(prior, {argmax('posterior')}) AS host_prior",
    )


def _extract_ngram_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's feature and word index. Numbers are language-neutral and skipped."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    padded = pc.if_else(pc.utf8_is_numeric(words), "", padded)
    content = get_string_bytes(padded).astype(np.uint64)
    word_indices = np.repeat(np.arange(len(words)), byte_lengths(padded))
    hashes, starts = zip(*(hash_ngrams(content, word_indices, n) for n in _NGRAM_SIZES))
    return (np.concatenate(hashes) % _N_FEATURES).astype(np.int32), word_indices[
        np.concatenate(starts)
    ]


def _array_literal(values: Iterable[float]) -> str:
    return f"array({', '.join(map(literal, values))})"


def _sum_vectors(vector: str, languages: tuple[str, ...]) -> str:
    return f"array({', '.join(f'sum({vector}[{i}])' for i in range(len(languages)))})"


def _with_normalised_vector(df: DataFrame, /, **named_expr: str) -> DataFrame:
    """Add one named vector column, normalised to sum to 1. Zero vectors are left unchanged."""
    ((name, expr),) = named_expr.items()
    df = df.selectExpr("*", f"{expr} AS _values")
    df = df.selectExpr("*", "aggregate(_values, 0D, (a, b) -> a + b) AS _sum")
    normalised = F.expr("transform(_values, value -> if(_sum > 0, value / _sum, 0D))")
    return df.withColumn(name, normalised).drop("_values", "_sum")


def _prior_from_hint(language: str | None, languages: tuple[str, ...]) -> np.ndarray:
    """Return the prior distribution over languages given an optional language hint."""
    is_hinted = np.array([name == language for name in languages])
    probabilities = is_hinted * _ASSUMED_RELIABILITY + (1 - _ASSUMED_RELIABILITY) / len(
        languages
    )
    return probabilities / probabilities.sum()


def _aggregate_host_votes(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Sum page votes per host into ``host_votes``, adding pseudocounts from the domain prior."""

    def sum_votes(df: DataFrame, group_key: str) -> DataFrame:
        votes = df.groupBy(group_key).agg(
            *named_columns(votes=_sum_vectors("vote", languages))
        )
        return _with_normalised_vector(votes, vote="votes")

    def smooth_votes(
        children: DataFrame, parents: DataFrame, parent_key: str, child_key: str
    ) -> DataFrame:
        parent_votes = parents.selectExpr(parent_key, "votes AS inherited")
        joined = lookup_join(children, parent_votes, [parent_key], spread_by=child_key)
        leave_one_out = "zip_with(inherited, vote, (everyone, own) -> greatest(everyone - own, 1e-12))"
        return _with_normalised_vector(joined, prior=leave_one_out).withColumn(
            "votes", F.expr(_SMOOTHED_VOTES_EXPR)
        )

    hosts = sum_votes(evidence.filter("host IS NOT NULL"), "host")
    hosts = materialise(hosts.withColumn("domain", F.expr(registered_domain("host"))))
    domains = sum_votes(hosts, "domain").withColumn(
        "suffix", substring_index("domain", ".", -1)
    )
    domains = materialise(domains)
    suffix_languages = [name for name in languages if name in SUFFIXES]
    hint_index = first_match(
        {
            i: is_in("suffix", SUFFIXES[name])
            for i, name in enumerate(suffix_languages, 1)
        },
        0,
    )
    priors = ", ".join(
        _array_literal(_prior_from_hint(name, languages))
        for name in (None, *suffix_languages)
    )
    suffixes = sum_votes(domains, "suffix").withColumn(
        "prior", F.expr(f"array({priors})[{hint_index}]")
    )
    suffixes = suffixes.withColumn("votes", F.expr(_SMOOTHED_VOTES_EXPR))
    domains = smooth_votes(domains, suffixes, "suffix", "domain")
    return smooth_votes(hosts, domains, "domain", "host").selectExpr(
        "host", "votes AS host_votes"
    )


def _declaration_likelihoods(evidence: DataFrame, languages: tuple[str, ...]) -> str:
    """Build SQL for P(declared | language), estimated from agreement with the text predictions."""
    counts = _SMOOTHING * np.array(
        [_prior_from_hint(name, languages) for name in languages]
    )
    by_declared = evidence.filter(is_in("declared", languages)).groupBy("declared")
    for row in collect_summary(
        by_declared.agg(*named_columns(votes=_sum_vectors("vote", languages)))
    ):
        counts[languages.index(row["declared"])] += row["votes"]
    likelihoods = zip(languages, counts / counts.sum(axis=0))
    cases = " ".join(
        f"WHEN {literal(name)} THEN {_array_literal(row)}" for name, row in likelihoods
    )
    return f"CASE declared {cases} ELSE {_array_literal([1.0] * len(languages))} END"
