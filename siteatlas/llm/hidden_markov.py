"""A hidden Markov model over symbol sequences, vectorised over many sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Model:
    """Start (states), transition (states x states) and emission (symbols x states) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _by_length(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenated symbols, first positions from the longest sequence on, how many reach each step, and the order."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return np.concatenate(sequences), begins, active, order


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each non-empty sequence, by the scaled forward recursion."""
    symbols, begins, active, order = _by_length(sequences)
    total = np.zeros(len(sequences))
    state = np.broadcast_to(model.start, (len(sequences), len(model.start)))
    for t, n in enumerate(active):
        state = state[:n] @ model.move if t else state[:n]
        state = state * model.emit[symbols[begins[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts, moves and emissions over all sequences (the E-step of Baum-Welch), and their log likelihood."""
    symbols, begins, active, _ = _by_length(sequences)
    states = len(model.start)
    forward, scales = [], []
    state = np.broadcast_to(model.start, (len(sequences), states))
    for t, n in enumerate(active):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[symbols[begins[:n] + t]]
        scale = state.sum(axis=1, keepdims=True)
        state = state / scale
        forward.append(state)
        scales.append(scale)
    weights = np.empty((len(symbols), states))
    moves = np.zeros((states, states))
    ahead = np.empty((0, states))  # emission times backward value, scaled, of the next step
    for t in range(len(active) - 1, -1, -1):
        n, later = active[t], len(ahead)
        back = np.ones((n, states))
        if later:
            moves += forward[t][:later].T @ ahead
            back[:later] = ahead @ model.move.T
        at = begins[:n] + t
        weights[at] = forward[t] * back
        ahead = model.emit[symbols[at]] * back / scales[t]
    emissions = np.stack([np.bincount(symbols, weights[:, k], len(model.emit)) for k in range(states)], axis=1)
    likelihood = sum(float(np.log(s).sum()) for s in scales)
    return weights[begins].sum(axis=0), moves * model.move, emissions, likelihood


def maximise(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, prior: float = 1.0) -> Model:
    """The model that fits expected counts best (the M-step).

    Each state also sees ``prior`` symbols drawn from the overall frequencies,
    so that no symbol is impossible in any state.
    """
    overall = emissions.sum(axis=1) + 1e-3
    emit = emissions + prior * (overall / overall.sum())[:, None]
    start, move = starts + 0.1, moves + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def starting_model(frequencies: np.ndarray, states: int, lean: float = 4.0) -> Model:
    """Starting values from the symbols' frequencies: each state leans towards its own share of the symbols.

    Symbols are dealt out in turn. If they are numbered by a hash, the shares
    differ only by chance, and Baum-Welch finds out what sets them apart.
    """
    turn = np.arange(len(frequencies))[:, None] % states == np.arange(states)
    return maximise(np.ones(states), np.eye(states) * 50 + 1, frequencies[:, None] * np.where(turn, lean, 1.0))
