"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Every sequence has an
implicit `OUTSIDE` token before and after it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.arrays import find_run_offsets
from tillbook.llm.fitting import optimize_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Tag for positions that pad training sequences to a common length.
PADDING = -1
TRAINING_STEPS = 120


@dataclass(frozen=True)
class CRFModel:
    """Emission weights indexed by (tag, feature), and transition weights by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per tag and token. `features` has one row of ids per template."""
        scores = np.zeros((len(TAGS), *features.shape[1:]), self.weights.dtype)
        for template in features:
            feature_ids = template.astype(np.intp)
            for tag in (BEGIN, INSIDE):
                scores[tag] += (self.weights[tag] - self.weights[OUTSIDE]).take(
                    feature_ids
                )
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the concatenated sequences delimited by `offsets`.

        Viterbi runs only on tokens that could be part of a span. All others are `OUTSIDE` on the
        best path, so the result is the same as decoding each sequence in full.
        """
        scores = self.scores(features)
        tags = np.full(features.shape[1], OUTSIDE, np.int8)
        candidates = np.flatnonzero(self._could_lie_in_span(scores))
        sequence_ids = np.searchsorted(offsets, candidates, side="right")
        run_offsets = find_run_offsets(
            sequence_ids, candidates - np.arange(len(candidates))
        )
        for start, end in pairwise(run_offsets):
            positions = candidates[start:end]
            tags[positions] = viterbi(scores[:, positions].T, self.transitions)
        return tags

    def _could_lie_in_span(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any segment that could score at least as high tagged as left `OUTSIDE`."""
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_entry = relative_transitions.max(axis=0)
        max_exit = relative_transitions[BEGIN:, OUTSIDE].max()
        gains = np.maximum(
            scores[BEGIN] + max_entry[BEGIN], scores[INSIDE] + max_entry[INSIDE]
        )
        prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + max_exit > -1e-3


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag sequence, given one row of emission scores per token."""
    best_scores = transitions[OUTSIDE] + scores[0]
    backpointers = []
    for token_scores in scores[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + token_scores
    tags = [(best_scores + transitions[:, OUTSIDE]).argmax()]
    for previous_tags in reversed(backpointers):
        tags.append(previous_tags[tags[-1]])
    return tags[::-1]


def fit_crf(
    features: np.ndarray, tags: np.ndarray, feature_count: int, l2_penalty: float = 0.1
) -> CRFModel:
    """Fit a CRF by maximising the L2-regularised log likelihood of tagged sequences.

    `tags` is indexed by (position, sequence), and `features` by (template, position, sequence).
    """
    model = CRFModel(
        np.zeros((len(TAGS), feature_count)), np.zeros((len(TAGS), len(TAGS)))
    )
    is_padding, tags = tags == PADDING, tags.clip(OUTSIDE)
    observed = np.array([tags == tag for tag in TAGS], float)
    padded_tags = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE)
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)
    templates = features.reshape(len(features), -1).astype(np.intp)

    def compute_gradients():
        scores = model.scores(features)
        scores[BEGIN:, is_padding] = -np.inf
        expected, expected_transitions = _compute_marginals(scores, model.transitions)
        weight_gradients = [
            sum(np.bincount(template, errors, feature_count) for template in templates)
            for errors in (expected - observed).reshape(len(TAGS), -1)
        ]
        return (
            weight_gradients + l2_penalty * model.weights,
            expected_transitions
            - observed_transitions
            + l2_penalty * model.transitions,
        )

    optimize_adam(
        [model.weights, model.transitions], compute_gradients, TRAINING_STEPS, rate=0.2
    )
    return CRFModel(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts using forward-backward."""
    boundary = np.zeros((len(TAGS), 1, scores.shape[2]))
    boundary[OUTSIDE] = 1
    potentials = np.concatenate(
        [boundary, np.exp(scores - scores.max(axis=0)), boundary], axis=1
    )
    potentials = potentials.swapaxes(0, 1)
    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for t in range(1, len(potentials)):
        forward[t] *= np.einsum("as,ab->bs", forward[t - 1], transition_potentials)
        forward[t] /= forward[t].sum(axis=0)
        backward[-1 - t] *= np.einsum("ab,bs->as", transition_potentials, backward[-t])
        backward[-1 - t] /= backward[-1 - t].sum(axis=0)
    pair_marginals = (
        forward[:-1, :, None] * transition_potentials[:, :, None] * backward[1:, None]
    )
    pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
    return pair_marginals[:-1].sum(axis=1).swapaxes(0, 1), pair_marginals.sum(
        axis=(0, 3)
    )
