"""Score document quality using random-indexing word vectors and a small MLP.

Each token has a sparse random index vector derived from its hash. Its word vector is the sum of its
neighbours' index vectors across the corpus, so tokens used in similar contexts get similar vectors.
See Sahlgren, "An Introduction to Random Indexing" (2005). A document's word vectors are pooled and
scored by a two-layer network. The probabilities are calibrated with temperature scaling, as in
Guo et al., "On Calibration of Modern Neural Networks" (2017).

Tokens are case-sensitive words and runs of punctuation, since case and punctuation signal quality.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    rebatch_by_size,
    hash_strings,
    to_list_array,
    tokens_of,
    build_byte_classes,
)
from tillbook.llm.fitting import optimize_adam
from tillbook.llm.tables import sample_at_most, materialize_compressed, texts_by_id

TOKEN_BYTE_CLASSES = build_byte_classes()
# Tokens are hashed into a fixed number of vectors, which take 8 MB regardless of corpus size.
VECTORS, DIMENSIONS = 1 << 16, 32
NONZEROS = 4
NEIGHBOURS_PER_SIDE = 2
TOKENS_PER_BATCH = 1 << 15
# Mean and standard deviation of a document's vectors, plus three summary statistics: the norm of
# the mean, adjacent-token similarity and log token count.
FEATURE_COUNT = 2 * DIMENSIONS + 3

MAX_LABELS = 50_000
HIDDEN_UNITS = 32
STEPS = 2000
ROWS_PER_STEP = 256
WEIGHT_DECAY = 1e-3
# One in this many labelled rows is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 16, 121)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    seed: int = 42,
) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability that the full `text` is labelled 1.

    `labels` has `doc_id` and `quality`. Word vectors are trained on all documents, and the
    classifier on a deterministic sample of at most `max_labels` labelled ones. Labels other than 0
    and 1 are ignored, and multiple labels for a document are averaged. With no labels, every score
    is 0.5. Null text is treated as empty. Rows with a null `doc_id` are dropped, rows are
    deduplicated by `doc_id` keeping the minimum text, and other columns are ignored.
    """
    texts = texts_by_id(documents)
    pooled = materialize_compressed(
        pool_documents(texts, fit_word_vectors(texts)), "pooled-vectors"
    )
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(pooled, "doc_id", "left_semi")
    )
    sample = pooled.join(
        F.broadcast(sample_at_most(targets, max_labels, "doc_id")), "doc_id"
    )
    sample = sample.toArrow().sort_by("doc_id")
    model = fit_mlp(_to_matrix(sample["features"]), sample["target"].to_numpy(), seed)

    def score_batches(batches):
        for batch in batches:
            scores = model.probabilities(_to_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return pooled.mapInArrow(score_batches, "doc_id bigint, score double")


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Fit L2-normalized vectors for hashed tokens. Tokens with no neighbours get a zero vector."""
    context_sums = F.array(*(F.sum(F.col("context")[dim]) for dim in range(DIMENSIONS)))
    context_table = (
        documents.select("text")
        .mapInArrow(_sum_contexts, "row bigint, context array<bigint>")
        .groupBy("row")
        .agg(context_sums.alias("context"))
        .toArrow()
        .sort_by("row")
    )
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    if len(context_table):
        contexts = _l2_normalize(_to_matrix(context_table["context"], DIMENSIONS))
        # Subtract the mean: all tokens co-occur with the most frequent ones, so it has no signal.
        vectors[context_table["row"].to_numpy()] = _l2_normalize(
            contexts - contexts.mean(axis=0)
        )
    return vectors


def pool_documents(documents: DataFrame, word_vectors: np.ndarray) -> DataFrame:
    """Return `doc_id` and `features` pooled over all token vectors, or zeros if there are none."""
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batches(batches):
        for batch in rebatch_by_size(batches, "text"):
            tokens = tokens_of(batch["text"], TOKEN_BYTE_CLASSES)
            indices = _hashes_to_vector_indices(hash_strings(tokens.vocabulary))[
                tokens.codes
            ]
            pooled = [
                _pool_vectors(broadcast_vectors.value, indices[start:end])
                for start, end in pairwise(tokens.bounds)
            ]
            bounds = np.arange(len(batch) + 1) * FEATURE_COUNT
            features = to_list_array(np.concatenate(pooled, dtype=np.float32), bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return documents.select("doc_id", "text").mapInArrow(
        pool_batches, "doc_id bigint, features array<float>"
    )


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardized inputs, one hidden layer and a logistic output."""

    centre: np.ndarray
    spread: np.ndarray
    # In order: hidden weights, hidden biases, output weights, output bias.
    weights: list[np.ndarray]
    temperature: float = 1.0

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the standardized inputs, hidden activations and uncalibrated logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.spread
        hidden = np.tanh(np.einsum("nf,fh->nh", inputs, hidden_weights) + hidden_bias)
        return inputs, hidden, (hidden * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.forward(features)[2] / self.temperature)


def fit_mlp(features: np.ndarray, targets: np.ndarray, seed: int = 42) -> MLPClassifier:
    """Train the weights with cross-entropy loss, then fit the temperature on held-out rows."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    weights = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(targets):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), weights)
    model = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    calibration_rows, train_rows = np.split(
        rng.permutation(len(targets)), [len(targets) // CALIBRATION_STRIDE]
    )

    def compute_gradients():
        batch_rows = rng.choice(train_rows, ROWS_PER_STEP)
        inputs, hidden, logits = model.forward(features[batch_rows])
        errors = (_sigmoid(logits) - targets[batch_rows]) / len(batch_rows)
        hidden_errors = np.outer(errors, weights[2]) * (1 - hidden**2)
        return (
            np.einsum("nf,nh->fh", inputs, hidden_errors) + WEIGHT_DECAY * weights[0],
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * weights[2],
            errors.sum(keepdims=True),
        )

    optimize_adam(weights, compute_gradients, STEPS, rate=0.005)
    logits = model.forward(features[calibration_rows])[2]
    return replace(
        model, temperature=fit_temperature(logits, targets[calibration_rows])
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if either class is missing.

    Targets are smoothed as in Platt (1999), so that a small, perfectly classified sample does not
    produce overconfident probabilities.
    """
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    if not n_positive or not n_negative:
        return 1.0
    smoothed = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )
    scaled = logits / TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1)
    return float(TEMPERATURES[losses.argmin()])


def _hashes_to_vector_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int32) % VECTORS


def _sum_contexts(batches):
    """Sum the index vectors of neighbouring tokens for each hash bucket within a partition.

    Each low byte of a token's hash selects a dimension and a sign of its index vector. Texts are
    separated by padding tokens, whose signs are zero and whose own context goes to a discarded row.
    """
    sums = np.zeros((VECTORS + 1, DIMENSIONS), np.int64)
    for batch in rebatch_by_size(batches, "text"):
        tokens = tokens_of(batch["text"], TOKEN_BYTE_CLASSES)
        hashes = hash_strings(tokens.vocabulary)
        codes = np.insert(
            tokens.codes, np.repeat(tokens.bounds, NEIGHBOURS_PER_SIDE), len(hashes)
        )
        row_starts = (
            np.append(_hashes_to_vector_indices(hashes), VECTORS)[codes] * DIMENSIONS
        )
        for byte_index in range(NONZEROS):
            byte = (hashes >> 8 * byte_index & 0xFF).astype(np.int64)
            dimensions = np.append(byte % DIMENSIONS, 0)[codes]
            signs = np.append(np.where(byte < 128, 1, -1), 0)[codes]
            for distance in range(1, NEIGHBOURS_PER_SIDE + 1):
                np.add.at(
                    sums.ravel(),
                    row_starts[distance:] + dimensions[:-distance],
                    signs[:-distance],
                )
                np.add.at(
                    sums.ravel(),
                    row_starts[:-distance] + dimensions[distance:],
                    signs[distance:],
                )
    rows = np.flatnonzero(sums[:VECTORS].any(axis=1))
    contexts = to_list_array(sums[rows].ravel(), np.arange(len(rows) + 1) * DIMENSIONS)
    yield pa.record_batch({"row": rows, "context": contexts})


def _pool_vectors(word_vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    total = np.zeros(DIMENSIONS)
    sum_squares = np.zeros(DIMENSIONS)
    similarity_sum = 0.0
    for start in range(0, len(indices), TOKENS_PER_BATCH):
        with_lookahead = word_vectors.take(
            indices[start : start + TOKENS_PER_BATCH + 1], axis=0
        )
        vectors = with_lookahead[:TOKENS_PER_BATCH]
        total += np.einsum("nd->d", vectors)
        sum_squares += np.einsum("nd,nd->d", vectors, vectors)
        similarity_sum += np.einsum("nd,nd->", with_lookahead[1:], with_lookahead[:-1])
    count = max(len(indices), 1)
    mean = total / count
    variance = (sum_squares / count - mean**2).clip(0)
    summary = [np.sqrt(mean @ mean), similarity_sum / count, np.log1p(len(indices))]
    return np.concatenate([mean, np.sqrt(variance), summary])


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int = FEATURE_COUNT
) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), float).reshape(-1, width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
