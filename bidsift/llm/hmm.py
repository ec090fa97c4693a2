"""Scaled forward-backward recursions for a hidden Markov model (Rabiner, 1989), vectorised across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bidsift.llm.arrays import RaggedArray, positions_within_rows

# Training splits long sequences into segments of this length and batches them. This affects speed, not the counts.
SEGMENT_LENGTH = 512


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM probabilities or expected counts, stored in a single table with one column per state.

    The rows hold the start distribution, the transitions from each state, and the emissions of each symbol. A single
    table can be split into blocks and summed across tasks without handling these parts separately.
    """

    table: np.ndarray

    @classmethod
    def zeros(cls, n_states: int, n_symbols: int) -> HiddenMarkov:
        return cls(np.zeros((1 + n_states + n_symbols, n_states)))

    @property
    def n_states(self) -> int:
        return self.table.shape[1]

    @property
    def start(self) -> np.ndarray:
        return self.table[0]

    @property
    def transitions(self) -> np.ndarray:
        return self.table[1 : 1 + self.n_states]

    @property
    def emissions(self) -> np.ndarray:
        return self.table[1 + self.n_states :]

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each non-empty sequence, marginalised over all state paths."""
        order, steps = _to_time_major(sequences)
        scales = np.empty(len(steps.values))
        ones = np.ones(self.n_states)
        prior = self.start[None, :]
        for start, stop in zip(steps.bounds[:-1], steps.bounds[1:]):
            joint = prior[: stop - start] * self.emissions.take(
                steps.values[start:stop], axis=0
            )
            scale = np.dot(joint, ones, out=scales[start:stop])
            prior = (joint / scale[:, None]) @ self.transitions
        return np.bincount(
            order[positions_within_rows(steps.lengths)],
            np.log10(scales),
            len(sequences),
        )

    def add_expected_counts(
        self,
        sequences: RaggedArray,
        counts: HiddenMarkov,
        stretch: int = SEGMENT_LENGTH,
    ) -> None:
        """Run the Baum-Welch E-step (forward-backward) over whole non-empty sequences, updating ``counts`` in place."""
        segments = sequences.cut(stretch)
        order, steps = _to_time_major(segments)
        is_first, is_last = (
            np.isin(offsets, sequences.bounds)
            for offsets in (segments.bounds[:-1], segments.bounds[1:])
        )
        prior, end_messages = (
            vectors[order] for vectors in self._borders(segments, is_first, is_last)
        )
        is_first, has_next = is_first[order], ~is_last[order, None]

        spans = list(zip(steps.bounds[:-1].tolist(), steps.bounds[1:].tolist()))
        transitions = self.transitions
        ones = np.ones((self.n_states, 1))
        scaled_emissions = self.emissions.take(steps.values, axis=0)
        posteriors = np.empty_like(scaled_emissions)
        for start, stop in spans:
            prior = prior[: stop - start]
            step_emissions = scaled_emissions[start:stop]
            step_emissions /= (prior * step_emissions) @ ones
            prior = (
                np.multiply(prior, step_emissions, out=posteriors[start:stop])
                @ transitions
            )

        messages = np.empty((0, self.n_states))
        transition_sums = np.zeros_like(transitions)
        for start, stop in reversed(spans):
            forward = posteriors[start:stop]
            ending_rows = slice(len(messages), stop - start)
            transition_sums += forward[: ending_rows.start].T @ messages
            if ending_rows.start < ending_rows.stop:
                transition_sums += forward[ending_rows].T @ (
                    end_messages[ending_rows] * has_next[ending_rows]
                )
                messages = np.vstack([messages, end_messages[ending_rows]])
            backward = messages @ transitions.T
            forward *= backward
            messages = scaled_emissions[start:stop] * backward

        counts.start[:] += posteriors[: len(segments)][is_first].sum(axis=0)
        counts.transitions[:] += transition_sums * transitions
        for state, weights in enumerate(np.ascontiguousarray(posteriors.T)):
            counts.emissions[:, state] += np.bincount(
                steps.values, weights, len(self.emissions)
            )

    def normalised(self, unigram: np.ndarray) -> HiddenMarkov:
        """Run the M-step: normalise these counts into smoothed, non-zero probabilities.

        Each state backs off to the unigram distribution, weighted by its number of distinct symbols (Witten-Bell).
        """
        transitions = self.table[: 1 + self.n_states] + 1 / self.n_states
        emissions = self.emissions + np.outer(
            unigram, 1 + np.minimum(self.emissions, 1).sum(axis=0)
        )
        return HiddenMarkov(
            np.vstack(
                [
                    transitions / transitions.sum(axis=1, keepdims=True),
                    emissions / emissions.sum(axis=0),
                ]
            )
        )

    def _borders(
        self, segments: RaggedArray, is_first: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's initial forward vector and the backward message from the rest of its sequence.

        Each segment of a split sequence is reduced to a transfer matrix, which propagates either vector in one step.
        """
        priors = np.tile(self.start, (len(segments), 1))
        end_messages = np.ones((len(segments), self.n_states))
        split_idx = np.flatnonzero(~(is_first & is_last))
        if not len(split_idx):
            return priors, end_messages
        order, steps = _to_time_major(segments.take(split_idx))
        # Axes: (end state, start state, segment).
        products = np.repeat(np.eye(self.n_states)[:, :, None], len(split_idx), axis=2)
        for symbols in steps:
            active = products[:, :, : len(symbols)]
            weighted = (
                active
                * (self.emissions.take(symbols, axis=0).T / active.sum(axis=(0, 1)))[
                    :, None
                ]
            )
            active[:] = (
                self.transitions.T @ weighted.reshape(self.n_states, -1)
            ).reshape(active.shape)
        transfer_matrices = dict(zip(split_idx[order].tolist(), products.T))

        non_final_idx = np.flatnonzero(~is_last).tolist()
        for i in non_final_idx:
            forward = priors[i] @ transfer_matrices[i]
            priors[i + 1] = forward / forward.sum()
        for i in reversed(non_final_idx):
            backward = transfer_matrices[i + 1] @ end_messages[i + 1]
            end_messages[i] = backward / (priors[i + 1] @ backward)
        return priors, end_messages


def _to_time_major(sequences: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the sequence indices by descending length, and the symbols of the active sequences at each time step."""
    order = np.argsort(-sequences.lengths, kind="stable")
    n_active = len(sequences) - np.cumsum(np.bincount(sequences.lengths))[:-1]
    positions = sequences.bounds[order][positions_within_rows(n_active)] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    return order, RaggedArray.of_lengths(
        sequences.values[positions].astype(np.intp), n_active
    )
