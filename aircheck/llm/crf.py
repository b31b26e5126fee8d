"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np

_LANE_STEPS = 96
_TOLERANCE = 1e-6


class Posterior(NamedTuple):
    """Normalised forward, backward and marginal probabilities, indexed by position and label.

    Both ``forward`` and ``backward`` include the emission at the position itself.
    """

    forward: np.ndarray
    backward: np.ndarray
    marginals: np.ndarray

    def expected_transitions(
        self, is_start: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        factors = np.exp(transitions - transitions.max())
        alpha = self.forward[:-1][~is_start[1:]]
        beta = self.backward[1:][~is_start[1:]]
        normalizers = ((alpha @ factors) * beta).sum(axis=1, keepdims=True)
        return factors * ((alpha / normalizers).T @ beta)


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior of concatenated sequences from log ``scores`` by position and label and log transitions."""
    scores = np.ascontiguousarray(scores.T, np.float32)
    emissions = np.exp(scores - scores.max(axis=0))
    factors = np.exp(transitions - transitions.max(), dtype=np.float32)
    forward_msgs = _compute_incoming_messages(emissions, is_start, factors.T)
    backward_msgs = _compute_incoming_messages(
        emissions[:, ::-1], np.roll(is_start, -1)[::-1], factors
    )[:, ::-1]
    forward = forward_msgs * emissions
    return Posterior(
        *(
            (p / p.sum(axis=0)).T
            for p in (forward, emissions * backward_msgs, forward * backward_msgs)
        )
    )


def _compute_incoming_messages(
    emissions: np.ndarray, is_start: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute the message each position receives from the preceding positions, indexed by label and position.

    The chain is split into fixed-length chunks (lanes) processed in parallel, so the steps per sweep don't depend on
    text length. Each lane's last message is passed to the next lane, and the sweep repeats until these boundary
    messages converge. This takes at most one sweep per lane, and usually two in total.
    """
    num_labels, length = emissions.shape
    num_lanes = length // _LANE_STEPS + 1
    padding = num_lanes * _LANE_STEPS - length
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    lane_emissions = np.ascontiguousarray(
        padded.reshape(num_labels, num_lanes, _LANE_STEPS).transpose(2, 0, 1)
    )
    start_mask = np.ascontiguousarray(
        np.pad(is_start, (0, padding), constant_values=True).reshape(num_lanes, -1).T
    )

    incoming = np.empty_like(lane_emissions)
    boundary_msgs = np.full((num_labels, num_lanes), 1 / num_labels, np.float32)
    for _ in range(num_lanes):
        message = boundary_msgs
        for step in range(_LANE_STEPS):
            incoming[step] = np.where(start_mask[step], 1, factors @ message)
            message = incoming[step] * lane_emissions[step]
            message /= message.sum(axis=0)
        prev_boundary_msgs = boundary_msgs
        boundary_msgs = np.roll(message, 1, axis=1)
        if np.abs(boundary_msgs - prev_boundary_msgs).max() <= _TOLERANCE:
            break
    return incoming.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
