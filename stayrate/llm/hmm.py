"""A hidden Markov model over integer symbols, vectorized across batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``initial[state]``, ``transitions[state, next]``, ``emissions[symbol, state]``.

    Expected counts have the same three parts, stacked row-wise in that order in one matrix.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def near(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with sticky transitions and randomly perturbed frequencies as emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), num_states)
        )
        emissions = frequencies[:, None] * noise
        transitions = 0.99 * np.eye(num_states) + 0.01 / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray, backoff: float
    ) -> "HiddenMarkovModel":
        """Run the M-step, interpolating emissions with ``frequencies`` at weight ``backoff``."""
        num_states = counts.shape[1]
        state_probs = counts[: num_states + 1] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission_counts = counts[num_states + 1 :] + frequencies[:, None]
        emissions = (1 - backoff) * emission_counts / emission_counts.sum(
            axis=0
        ) + backoff * frequencies[:, None]
        return cls(state_probs[0], state_probs[1:], emissions)

    def no_counts(self) -> np.ndarray:
        """Return an all-zero expected counts matrix."""
        num_symbols, num_states = self.emissions.shape
        return np.zeros((1 + num_states + num_symbols, num_states))

    def _forward(
        self, steps: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's filtered state probabilities and conditional symbol likelihoods."""
        predicted = self.initial[None, :]
        ones = np.ones_like(self.initial)
        for symbols in steps:
            filtered = self.emissions.take(symbols, axis=0)
            filtered *= predicted[: len(symbols)]
            scale = filtered @ ones
            filtered /= scale[:, None]
            predicted = filtered @ self.transitions
            yield filtered, scale

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm."""
        order, steps = _iter_time_steps(sequences)
        totals = np.zeros(len(sequences))
        for _, scale in self._forward(steps):
            totals[: len(scale)] += np.log10(scale)
        return totals[order.argsort()]

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Run the Baum-Welch E-step on a batch of non-empty sequences."""
        steps = list(_iter_time_steps(sequences)[1])
        num_states = len(self.initial)
        counts = self.no_counts()
        forward = list(self._forward(steps))
        weighted_backward = np.empty((0, num_states))
        for symbols, (filtered, scale) in zip(reversed(steps), reversed(forward)):
            num_continuing = len(weighted_backward)
            counts[1 : num_states + 1] += (
                filtered[:num_continuing].T @ weighted_backward
            )
            backward = weighted_backward @ self.transitions.T
            weighted_backward = self.emissions.take(symbols, axis=0)
            weighted_backward /= scale[:, None]
            weighted_backward[:num_continuing] *= backward
            filtered[:num_continuing] *= backward
        counts[0] = forward[0][0].sum(axis=0)
        counts[1 : num_states + 1] *= self.transitions
        observations = np.concatenate(steps).astype(np.intp)
        posteriors = np.concatenate([smoothed.T for smoothed, _ in forward], axis=1)
        for state, weights in enumerate(posteriors):
            counts[num_states + 1 :, state] = np.bincount(
                observations, weights, len(self.emissions)
            )
        return counts


def _iter_time_steps(
    sequences: list[np.ndarray],
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the longest-first sort order and an iterator of active sequences' symbols per step."""
    lengths = np.array([len(sequence) for sequence in sequences])
    order = np.argsort(-lengths, kind="stable")
    symbols = np.concatenate(sequences)
    starts = (lengths.cumsum() - lengths)[order]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    return order, (
        symbols[starts[:count] + step] for step, count in enumerate(active_counts)
    )
