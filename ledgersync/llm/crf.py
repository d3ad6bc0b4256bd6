"""Batched forward-backward inference for a linear-chain conditional random field.

Sequences are packed in time-major order, longest first. Each step of the recursion is then a single
matrix multiplication over all active sequences, with no padding.
"""

import numpy as np

from ledgersync.llm import arrays


class Chains:
    """A packed batch of sequences; ``codes[i]`` is the observation ID of flattened item ``i``."""

    def __init__(self, offsets: np.ndarray, codes: np.ndarray):
        lengths = np.diff(offsets)
        steps = arrays.positions_in_list(offsets)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = arrays.sizes_to_offsets(np.bincount(steps))
        self._slots = step_offsets[steps] + np.repeat(length_rank, lengths)
        self._codes = np.empty_like(codes)
        self._codes[self._slots] = codes
        self._step_offsets = step_offsets.tolist()
        self.followers = np.flatnonzero(steps)

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each item's label marginals, given the emission ``scores`` per observation ID."""
        return self._forward_backward(scores, np.exp(transitions))[1].take(
            self._slots, axis=0
        )

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `marginals` and the expected transition count for each pair of labels."""
        exp_transitions = np.exp(transitions)
        forward, marginals = self._forward_backward(scores, exp_transitions)
        marginals = marginals.take(self._slots, axis=0)
        prev_forward = forward.take(self._slots[self.followers - 1], axis=0)
        posterior_ratio = marginals.take(self.followers, axis=0) / (
            prev_forward @ exp_transitions
        )
        return marginals, exp_transitions * (prev_forward.T @ posterior_ratio)

    def _forward_backward(
        self, scores: np.ndarray, exp_transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward messages and the marginals in packed order.

        Messages are normalized at every step to avoid underflow and overflow on long sequences.
        """
        ones = np.ones((len(exp_transitions), 1))
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            self._codes, axis=0
        )
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        steps = range(1, len(self._step_offsets) - 1)
        for curr, prev in map(self._slots_of, steps):
            message = forward[prev].dot(exp_transitions) * emissions[curr]
            forward[curr] = message / message.dot(ones)
        for curr, prev in map(self._slots_of, reversed(steps)):
            message = (backward[curr] * emissions[curr]).dot(exp_transitions.T)
            backward[prev] = message / message.dot(ones)
        backward *= forward
        backward /= backward @ ones
        return forward, backward

    def _slots_of(self, step: int) -> tuple[slice, slice]:
        """Return the packed slices for ``step`` and for the same sequences at the previous step."""
        prev_start, start, end = self._step_offsets[step - 1 : step + 2]
        return slice(start, end), slice(prev_start, prev_start + end - start)
