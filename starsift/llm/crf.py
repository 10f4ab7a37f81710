"""A linear-chain conditional random field, vectorized across sequences with NumPy."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from starsift.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)


class Lockstep:
    """Packed sequence layout: tokens are ordered by time step, then by descending sequence length.

    The sequences that continue past a time step form a prefix of it, so no padding is needed.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        seq_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        self.tokens = offsets[seq_ids] + parent_indices(batch_sizes)
        steps = list(pairwise(sizes_to_offsets(batch_sizes).tolist()))
        self.first = slice(*steps[0]) if steps else slice(0, 0)
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(steps)
        ]


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission weights per feature and state, and state transition scores.

    In the methods, ``features`` has one row per feature template holding each token's feature
    index, and ``offsets`` delimits the sequences.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        templates = iter(features)
        scores = self.weights.take(next(templates), axis=0)
        for template in templates:
            scores += self.weights.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's state on the Viterbi path of its sequence.

        Tokens that are provably in state 0 are pruned; only the segments between them are decoded.
        """
        seq_ids = parent_indices(np.diff(offsets))
        tolerance = self._rounding(len(features), offsets)
        is_candidate = _in_nonnegative_run(
            self._gain_limits(features) + tolerance[seq_ids], offsets
        )
        # Extend each segment by one pruned token on either side to score the boundary transitions.
        padded = np.pad(is_candidate, 1)
        tokens = np.flatnonzero(padded[:-2] | is_candidate | padded[2:])
        seq_ids = seq_ids[tokens]
        segment_offsets = find_run_offsets(seq_ids, tokens - np.arange(len(tokens)))
        starts = segment_offsets[:-1]
        sizes = np.diff(segment_offsets)
        states = np.zeros(len(is_candidate), np.intp)
        states[tokens], margins = self._viterbi(
            features, tokens, segment_offsets, is_candidate
        )

        # Scores accumulated from mid-sequence have different rounding errors. Where that could flip
        # a near tie, decode the whole sequence so that pruning never changes the path.
        segment_seq_ids = seq_ids[starts]
        is_near_tie = (
            np.minimum.reduceat(margins, starts) <= sizes * tolerance[segment_seq_ids]
        )
        retry_ids = np.unique(
            segment_seq_ids[is_near_tie & (tokens[starts] > offsets[segment_seq_ids])]
        )
        lengths = np.diff(offsets)[retry_ids]
        tokens = concat_ranges(offsets[retry_ids], lengths)
        states[tokens], _ = self._viterbi(
            features, tokens, sizes_to_offsets(lengths), is_candidate
        )
        return states

    def expectations(
        self, features: np.ndarray, layout: Lockstep
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts by forward-backward.

        The features and the marginals are in the layout's order.
        """
        scores = self.emissions(features)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = exp_emit.copy()
        backward = np.ones_like(exp_emit)
        forward[layout.first] /= forward[layout.first].sum(axis=1, keepdims=True)
        for prev, curr in layout.moves:
            incoming = forward[prev] @ exp_trans
            exp_emit[curr] /= (incoming * exp_emit[curr]).sum(axis=1, keepdims=True)
            forward[curr] = incoming * exp_emit[curr]
        pair_sums = np.zeros_like(exp_trans)
        for prev, curr in reversed(layout.moves):
            weighted_backward = exp_emit[curr] * backward[curr]
            backward[prev] = weighted_backward @ exp_trans.T
            pair_sums += forward[prev].T @ weighted_backward
        return forward * backward, pair_sums * exp_trans

    def _viterbi(
        self,
        features: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        is_candidate: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best state of each given token and its margin over the second best.

        ``offsets`` delimits segments of ``tokens``. Non-candidates are constrained to state 0.
        """
        layout = Lockstep(offsets)
        packed_tokens = tokens[layout.tokens]
        scores = self.emissions(
            template[packed_tokens] for template in features
        ).T.copy()
        scores[1:, ~is_candidate[packed_tokens]] = -np.inf
        for prev, curr in layout.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = scores.argmax(axis=0)
        for prev, curr in reversed(layout.moves):
            prev_scores = scores[:, prev]
            prev_scores += self.transitions.take(path[curr], axis=1)
            path[prev] = prev_scores.argmax(axis=0)
        best_scores = scores.max(axis=0)
        scores[path, np.arange(len(path))] = -np.inf
        states = np.empty_like(path)
        margins = np.empty_like(best_scores)
        states[layout.tokens], margins[layout.tokens] = path, best_scores - scores.max(
            axis=0
        )
        return states, margins

    def _gain_limits(self, features: np.ndarray) -> np.ndarray:
        """Return a per-token upper bound on the path score gained by assigning a nonzero state."""
        # A transition outscores staying in state 0 by at most ``exit_bound`` plus ``entry_bound``.
        trans_gains = self.transitions - self.transitions[0, 0]
        exit_bound = np.maximum(trans_gains[:, 0], 0)
        entry_bound = (trans_gains - exit_bound[:, None]).max(axis=0, initial=0)
        gains = (
            self.weights
            - self.weights[:, :1]
            + (exit_bound + entry_bound) / len(features)
        )
        max_gains = gains[:, 1:].max(axis=1, initial=gains.min() - 1)
        # All feature indices are in range; "wrap" is used only because it is the fastest mode.
        return sum(max_gains.take(template, mode="wrap") for template in features)

    def _rounding(self, n_templates: int, offsets: np.ndarray) -> np.ndarray:
        """Bound the per-token rounding error between two path scores, for each sequence."""
        max_step_score = (
            n_templates * np.abs(self.weights).max() + np.abs(self.transitions).max()
        )
        return (
            4
            * np.finfo(self.weights.dtype).eps
            * max_step_score
            * (np.diff(offsets) + n_templates)
        )


def _in_nonnegative_run(gains: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each token lies in a run of its sequence with a nonnegative total gain.

    The best path leaves state 0 only for such a run, as staying would otherwise score higher.
    """
    offsets = np.unique(offsets)
    # Penalize entering and leaving a sequence by its total positive gain, so that no run benefits
    # from crossing a sequence boundary.
    penalties = np.add.reduceat(np.maximum(gains, 0), offsets[:-1])
    prefix_sums = np.cumsum(gains) - np.repeat(
        2 * np.cumsum(penalties) - penalties, np.diff(offsets)
    )
    return np.maximum.accumulate(prefix_sums[::-1])[::-1] >= np.minimum.accumulate(
        prefix_sums - gains
    )


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    states: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.1,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood with AdaGrad.

    ``shape`` is ``(n_features, n_states)``.
    """
    layout, (n_features, n_states) = Lockstep(offsets), shape
    features, states = (
        features.take(layout.tokens, axis=1).astype(np.intp),
        states[layout.tokens],
    )
    model = Crf(np.zeros(shape), np.zeros((n_states, n_states)))
    observed_transitions = np.zeros_like(model.transitions)
    for prev, curr in layout.moves:
        np.add.at(observed_transitions, (states[prev], states[curr]), 1)

    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(iterations):
        residuals, expected_transitions = model.expectations(features, layout)
        residuals[np.arange(len(states)), states] -= 1
        state_gradients = [
            sum(
                np.bincount(template, state_residuals, n_features)
                for template in features
            )
            for state_residuals in residuals.T.copy()
        ]
        gradients = (
            np.stack(state_gradients, axis=1),
            expected_transitions - observed_transitions,
        )
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            gradient = gradient + l2_penalty * param
            accumulator += gradient**2
            param -= 0.5 * gradient / np.sqrt(accumulator)
    return Crf(*(param.astype(np.float32) for param in parameters))
