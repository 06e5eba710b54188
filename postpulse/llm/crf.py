"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

A label sequence scores ``features @ weights`` at each position labelled 1, plus
``transitions[a, b]`` for each label ``a`` followed by ``b``. Training marginalizes over unknown
labels (Tsuboi et al., "Training Conditional Random Fields Using Incomplete Annotations", 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

UNKNOWN_LABEL = -1

# Rprop: a step size grows while its gradient keeps the same sign and shrinks when the sign flips.
_FIRST_STEP = 0.2
_GROWTH = 1.2
_SHRINKAGE = 0.5
_LAST_STEP = 0.01
# Clip scores to avoid overflow in exp; probabilities are already saturated at this value.
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class Chains:
    """A batch of sequences padded to equal length, indexed by position and then by sequence."""

    features: np.ndarray
    labels: np.ndarray
    is_real: np.ndarray

    @classmethod
    def of(
        cls, features: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> "Chains":
        """Pad feature and label sequences into a batch. Labels are 0, 1 or ``UNKNOWN_LABEL``."""
        lengths = np.array([len(sequence) for sequence in labels])
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded_features = np.zeros((*mask.shape, features[0].shape[1]))
        padded_labels = np.full(mask.shape, UNKNOWN_LABEL)
        padded_features[mask], padded_labels[mask] = np.vstack(
            features
        ), np.concatenate(labels)
        return cls(
            np.ascontiguousarray(padded_features.swapaxes(0, 1)),
            padded_labels.T,
            mask.T,
        )


@dataclass(frozen=True)
class ChainModel:
    """The feature weights and transition scores of a CRF."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence of rows delimited by ``offsets``. Ties resolve to 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With binary labels, each position only needs the margin of the best path ending in 1 over
        # the best path ending in 0.
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(np.unique(offsets).tolist()):
            for pos in range(start + 1, end):
                prev_margin = margins[pos - 1]
                margins[pos] += max(prev_margin + trans_11, trans_01) - max(
                    prev_margin + trans_10, trans_00
                )
            transition_margin = 0.0
            for pos in range(end - 1, start - 1, -1):
                labels[pos] = margins[pos] + transition_margin >= 0
                transition_margin = (
                    trans_11 - trans_01 if labels[pos] else trans_10 - trans_00
                )
        return np.array(labels, bool)

    def _expected_counts(self, chains: Chains, labels: np.ndarray | int) -> np.ndarray:
        """Compute expected feature and transition counts given ``labels``, by forward-backward."""
        odds = np.exp(np.clip(chains.features @ self.weights, -_MAX_SCORE, _MAX_SCORE))
        emissions = np.stack(
            [np.ones_like(odds) * (labels != 1), odds * (labels != 0)], axis=1
        )
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        forward[0] /= forward[0].sum(axis=0)
        for pos in range(1, len(emissions)):
            forward[pos] *= exp_transitions.T @ forward[pos - 1]
            forward[pos] /= forward[pos].sum(axis=0)
        backward = np.ones_like(forward[0])
        marginals = np.empty_like(odds)
        transition_counts = 0 * exp_transitions
        for pos in range(len(emissions) - 1, -1, -1):
            joint = forward[pos] * backward
            marginals[pos] = joint[1] / joint.sum(axis=0)
            if pos:
                weighted_backward = emissions[pos] * backward
                weighted_backward /= (
                    forward[pos - 1] * (exp_transitions @ weighted_backward)
                ).sum(axis=0)
                transition_counts += exp_transitions * (
                    forward[pos - 1] @ (weighted_backward * chains.is_real[pos]).T
                )
                backward = np.where(
                    chains.is_real[pos], exp_transitions @ weighted_backward, 1.0
                )
        return np.append(np.tensordot(marginals, chains.features, 2), transition_counts)

    def gradient(self, chains: Chains) -> np.ndarray:
        """Return the log-likelihood gradient for the known labels: weights, then transitions."""
        return self._expected_counts(chains, chains.labels) - self._expected_counts(
            chains, UNKNOWN_LABEL
        )

    def moved(self, delta: np.ndarray) -> "ChainModel":
        """Return a copy with ``delta``, ordered as in ``gradient``, added to the parameters."""
        return ChainModel(
            self.weights + delta[:-4], self.transitions + delta[-4:].reshape(2, 2)
        )

    def fitted(self, chains: Chains, prior_strength: float) -> "ChainModel":
        """Return the MAP estimate for ``chains`` under a Gaussian prior centred on this model."""
        delta = np.zeros(len(self.weights) + self.transitions.size)
        step_sizes = np.full_like(delta, _FIRST_STEP)
        direction = np.zeros_like(delta)
        while True:
            grad = self.moved(delta).gradient(chains) - prior_strength * delta
            # The prior's curvature alone puts a parameter with a near-zero gradient within one step
            # of its optimum.
            if np.all(
                (step_sizes < _LAST_STEP) | (abs(grad) < prior_strength * _LAST_STEP)
            ):
                return self.moved(delta)
            sign_agreement = np.sign(grad) * direction
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [_GROWTH, _SHRINKAGE], 1.0
            )
            direction = np.where(sign_agreement < 0, 0.0, np.sign(grad))
            delta += step_sizes * direction
