"""Identify the languages of a document and estimate the share of each.

A document is modelled as a mixture in which each word comes from one language, and a word's
likelihood is that of its byte n-grams. Expectation-maximisation (EM) estimates the mixture weights,
and a language is selected only if its likelihood gain exceeds a penalty. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).

A uniform background component absorbs text that matches no trained language. It detects unseen
scripts, but not unseen languages in a known script, where a trained language still scores higher.
Such text can be recognised by a likelihood far below that of its predicted languages' training data.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    rebatch_by_size,
    lengths_to_offsets,
    to_flat_buffer,
    to_list_array,
    tokens_of,
)
from tillbook.llm.tables import with_computed_columns

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# N-grams are hashed into a fixed-size table, so a model takes 1 MB per language for any corpus.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
SMOOTHING = 0.01
# Lower bound on a word's relative likelihood, since names and typos occur in any language.
MIN_LIKELIHOOD = 1e-3
EM_ITERATIONS = 10
# Smooths the familiar share, so that one or two names cannot make a very short text look foreign.
FAMILIARITY_PSEUDOCOUNT = 3
# Scoring stores one value per word and component, so more languages require smaller batches.
BATCH_BYTES_ALL_COMPONENTS = 20 << 20

PREDICTION_SCHEMA = (
    "lang_pred string, score double, known_share double,"
    " languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket, with one row per language.

    A word is *familiar* in a language if its mean n-gram log probability is at least that
    language's threshold in `floors`.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class _WordScores:
    """Per-component log likelihoods (`logs`) and n-gram counts (`ngrams`) of a batch's vocabulary.

    `codes` holds the vocabulary index of each word occurrence that contains a letter, and `counts`
    holds the number of such occurrences per text.
    """

    logs: np.ndarray
    ngrams: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit an n-gram model on all rows with a `lang` and a `text`. Rows are not deduplicated.

    Without such rows the model has no languages. Over `MAX_LANGUAGES` labels raise `ValueError`.
    """
    labelled = documents.select(
        *(F.col(name).cast("string") for name in ("lang", "text"))
    )
    labelled = labelled.where(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The documents have more than {MAX_LANGUAGES} values of lang."
        )
    totals = (
        labelled.mapInArrow(
            _count_ngrams, "lang string, bucket bigint, occurrences double"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.full((len(languages), BUCKETS), SMOOTHING, np.float32)
    indices = (
        pc.index_in(totals["lang"], languages).to_numpy(),
        totals["bucket"].to_numpy(),
    )
    counts[indices] += totals["occurrences"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(1, keepdims=True))
    return LanguageModel(
        languages.to_pylist(),
        log_probabilities,
        np.array([*map(_compute_familiarity_threshold, counts)]),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 4.0,
    familiarity: bool = False,
) -> DataFrame:
    """Add language prediction columns to each row, based only on its full `text`.

    - `languages`: the selected languages and their shares of the words, in descending order.
    - `lang_pred`: the top selected language, or the most likely one if none is selected. Ties are
      broken alphabetically.
    - `score`: its share, times the probability that no unselected language should replace it.
    - `known_share`: the share of words attributed to any trained language.
    - `familiar_share`, only with `familiarity`: the share of words that are familiar in a
      selected language, smoothed by adding `FAMILIARITY_PSEUDOCOUNT` familiar words.

    Each additional language must raise the log likelihood by `penalty * log(1 + words)`. The result
    is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Duplicate rows are preserved, and input columns with these names are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    log_probs_broadcast = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    thresholds = model.floors

    def predict_batch(batch):
        shares = np.zeros((len(batch), len(labels) - 1))
        primary = np.full(len(batch), len(labels) - 1)
        scores = np.zeros(len(batch))
        words = _score_words(batch["text"], log_probs_broadcast.value)
        if len(labels) > 1 and (has_words := words.counts > 0).any():
            shares[has_words], primary[has_words], scores[has_words] = _infer_languages(
                _compute_word_likelihoods(words), words.counts[has_words], penalty
            )
        predictions = (
            labels.take(primary),
            scores,
            shares.sum(1).clip(0, 1),
            _to_language_lists(shares, labels),
        )
        return (
            (*predictions, _compute_known_shares(words, thresholds, shares.T > 0))
            if familiarity
            else predictions
        )

    schema = (
        f"{PREDICTION_SCHEMA}, familiar_share double"
        if familiarity
        else PREDICTION_SCHEMA
    )
    return with_computed_columns(
        documents, schema, predict_batch, BATCH_BYTES_ALL_COMPONENTS // len(labels)
    )


def _compute_familiarity_threshold(counts: np.ndarray) -> float:
    """Return the mean log probability of the training n-grams minus one standard deviation.

    Uses leave-one-out estimates, as a small sample would otherwise set it too high for new text.
    """
    observed = counts[counts > 1].astype(float)
    log_probs = np.log((observed - 1) / (counts.sum(dtype=float) - 1))
    weights = observed - SMOOTHING
    mean = np.average(log_probs, weights=weights)
    return mean - np.sqrt(np.average((log_probs - mean) ** 2, weights=weights))


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash bucket for each order and byte position, and the word offsets.

    Words are lowercased, stripped of non-letters and padded with a space on each side. N-grams that
    run past the end of a word, or whose word has no letters, get the sentinel bucket `BUCKETS`.
    """
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^\PL+|[^\pL\pM]\PL*", ""
    )
    padded = pc.binary_join_element_wise(" ", letters.cast(pa.string()), " ", "")
    data, offsets = to_flat_buffer(padded)
    lengths = np.diff(offsets)
    bytes_left = np.repeat(np.where(lengths > 2, offsets[1:], 0), lengths) - np.arange(
        len(data)
    )
    ngrams, buckets = data.astype(np.uint32), []
    for order in NGRAM_ORDERS:
        ngrams = ngrams << 8 | np.roll(data, 1 - order)
        hashed = ngrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
        buckets.append(np.where(bytes_left >= order, hashed, BUCKETS))
    return np.array(buckets, np.intp), offsets


def _count_ngrams(batches):
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1))
    for batch in rebatch_by_size(batches, "text"):
        for language in pc.unique(batch["lang"]):
            words = tokens_of(batch["text"].filter(pc.equal(batch["lang"], language)))
            buckets, offsets = _hash_ngrams(words.vocabulary)
            frequencies = np.repeat(np.bincount(words.codes), np.diff(offsets))
            for order_buckets in buckets:
                totals[language.as_py()] += np.bincount(
                    order_buckets, frequencies, BUCKETS + 1
                )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts[:BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "occurrences": counts[observed],
            }
        )


def _score_words(texts: pa.Array, log_probabilities: np.ndarray) -> _WordScores:
    words = tokens_of(texts)
    buckets, offsets = _hash_ngrams(words.vocabulary)
    background = np.full(BUCKETS, -np.log(BUCKETS), np.float32)
    log_likelihoods = np.array(
        [
            np.add.reduceat(
                np.pad(component, (0, 1)).take(buckets).sum(0), offsets[:-1]
            )
            for component in (*log_probabilities, background)
        ]
    )
    has_letter = (buckets[0, offsets[:-1]] != BUCKETS)[words.codes]
    counts = np.diff(lengths_to_offsets(has_letter)[words.bounds])
    ngram_counts = sum((np.diff(offsets) - order + 1).clip(0) for order in NGRAM_ORDERS)
    return _WordScores(log_likelihoods, ngram_counts, words.codes[has_letter], counts)


def _compute_word_likelihoods(words: _WordScores) -> np.ndarray:
    """Return the per-component relative likelihood of each word that contains a letter."""
    # All n-gram orders cover the same bytes, so average their log likelihoods instead of summing.
    likelihoods = np.exp((words.logs - words.logs.max(0)) / len(NGRAM_ORDERS)).clip(
        MIN_LIKELIHOOD
    )
    return likelihoods.take(words.codes, axis=1)


def _compute_known_shares(
    words: _WordScores, thresholds: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Return each text's smoothed share of words that are familiar in a `selected` language."""
    is_familiar = (words.logs[:-1] >= np.outer(thresholds, words.ngrams)).take(
        words.codes, axis=1
    )
    is_familiar &= np.repeat(selected, words.counts, axis=1)
    familiar_counts = np.diff(
        lengths_to_offsets(is_familiar.any(0))[lengths_to_offsets(words.counts)]
    )
    return (familiar_counts + FAMILIARITY_PSEUDOCOUNT) / (
        words.counts + FAMILIARITY_PSEUDOCOUNT
    )


def _infer_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return each text's trained language shares, primary language index and confidence score."""
    text_indices = np.arange(len(counts))
    component_loglik = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(counts)[:-1], axis=1
    ).astype(float)
    shares = _select_components(likelihoods, counts, component_loglik, penalty)
    primary = np.where(
        shares[:-1].any(0), shares[:-1].argmax(0), component_loglik[:-1].argmax(0)
    )
    likelihood_ratios = np.exp(
        (component_loglik - component_loglik[primary, text_indices]).clip(max=50)
    )
    scores = shares[primary, text_indices] / (
        1 + likelihood_ratios.sum(0, where=shares == 0)
    )
    return shares[:-1].T, primary, scores.clip(0, 1)


def _select_components(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    component_loglik: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily add components to each text's best one while the gain exceeds the penalty.

    Components are tried in descending order of their share in the full mixture. That mixture also
    gives an upper bound on the log likelihood, so most texts need no further fitting.
    """
    full_shares, max_loglik = _fit_mixture_weights(
        likelihoods, counts, np.ones(component_loglik.shape, bool)
    )
    min_gain = penalty * np.log1p(counts)
    shares = np.eye(len(component_loglik))[:, component_loglik.argmax(0)]
    best_loglik = component_loglik.max(0)
    active = np.ones(len(counts), bool)
    while (
        active := active & (max_loglik - best_loglik > min_gain) & (shares == 0).any(0)
    ).any():
        text_indices = np.flatnonzero(active)
        selected = shares[:, text_indices] > 0
        selected[
            np.where(selected, -1, full_shares[:, text_indices]).argmax(0),
            range(len(text_indices)),
        ] = True
        active_likelihoods = likelihoods.compress(np.repeat(active, counts), axis=1)
        new_shares, new_loglik = _fit_mixture_weights(
            active_likelihoods, counts[text_indices], selected
        )
        active[text_indices] = accepted = (
            new_loglik - best_loglik[text_indices] > min_gain[text_indices]
        )
        shares[:, active], best_loglik[active] = (
            new_shares[:, accepted],
            new_loglik[accepted],
        )
    return shares


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's `selected` components and return its shares and log likelihood."""
    starts = lengths_to_offsets(counts)[:-1]
    shares = selected / selected.sum(0)
    for _ in range(EM_ITERATIONS):
        responsibilities = np.repeat(shares.astype(np.float32), counts, axis=1)
        responsibilities *= likelihoods
        mixture_likelihoods = responsibilities.sum(0)
        responsibilities /= mixture_likelihoods
        shares = np.add.reduceat(responsibilities, starts, axis=1) / counts
    return shares, np.add.reduceat(np.log(mixture_likelihoods), starts)


def _to_language_lists(shares: np.ndarray, labels: pa.Array) -> pa.Array:
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    selected = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[selected]), sorted_shares[selected]], ["lang", "share"]
    )
    return to_list_array(entries, lengths_to_offsets(selected.sum(1)))
