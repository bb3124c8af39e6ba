"""A linear-chain conditional random field with two line states, bad (0) and good (1).

Lines of many documents lie one after another in one array. Each step of a
recursion handles the t-th line of all documents that have one, so its cost in
Python depends on the longest document only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LineChain:
    """Weights of the standardised line features and scores for passing from state to state."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    passing: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        good = (features - self.mean) / self.spread @ self.weights[1:] + self.weights[0]
        return np.stack((np.zeros_like(good), good), axis=1)


def _steps(counts: np.ndarray) -> list[np.ndarray]:
    """For each t the rows of the t-th lines, documents with most lines first."""
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    more = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    return [first[:n] + t for t, n in enumerate(more)]


def _log_sums(emit: np.ndarray, passing: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log sums of every line and state."""
    steps = _steps(counts)
    ahead, back = emit.copy(), np.zeros_like(emit)
    for before, rows in zip(steps, steps[1:]):
        left = ahead[before[: len(rows)]]
        ahead[rows] += np.logaddexp(left[:, :1] + passing[0], left[:, 1:] + passing[1])
    for before, rows in zip(steps[-2::-1], steps[:0:-1]):
        right = back[rows] + emit[rows]
        back[before[: len(rows)]] = np.logaddexp(right[:, :1] + passing[:, 0], right[:, 1:] + passing[:, 1])
    return ahead, back


def good_marginals(model: LineChain, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of the good state of every line, given all lines of its document."""
    ahead, back = _log_sums(model.emissions(features), model.passing, counts)
    gap = np.clip((ahead + back) @ [1.0, -1.0], -500, 500)
    return 1 / (1 + np.exp(gap))


def best_states(model: LineChain, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The likeliest sequence of states of each document, by Viterbi decoding."""
    emit, steps = model.emissions(features), _steps(counts)
    score, came = emit.copy(), np.zeros(emit.shape, np.int8)
    for before, rows in zip(steps, steps[1:]):
        ways = score[before[: len(rows)], :, None] + model.passing
        came[rows] = ways.argmax(axis=1)
        score[rows] += ways.max(axis=1)
    state = score.argmax(axis=1)  # right for last lines; the others follow from the line after
    for before, rows in zip(steps[-2::-1], steps[:0:-1]):
        state[before[: len(rows)]] = came[rows, state[rows]]
    return state


def fit_chain(features: np.ndarray, states: np.ndarray, counts: np.ndarray, rounds: int = 200, ridge: float = 1e-3) -> LineChain:
    """The model under which the given states are likeliest, less a ridge penalty, by Adam steps."""
    spread = features.std(axis=0)
    model = LineChain(features.mean(axis=0), np.where(spread > 0, spread, 1.0), np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    inputs = np.column_stack((np.ones(len(features)), (features - model.mean) / model.spread))
    later = np.ones(len(features), bool)
    later[np.cumsum(counts) - counts] = False
    later = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[later - 1], states[later]), 1)
    moment, square = np.zeros(inputs.shape[1] + 4), np.zeros(inputs.shape[1] + 4)
    for step in range(1, rounds + 1):
        emit = model.emissions(features)
        ahead, back = _log_sums(emit, model.passing, counts)
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        good = np.exp(both[:, 1] - total)
        pairs = ahead[later - 1, :, None] + model.passing + (emit + back)[later, None, :] - total[later, None, None]
        slope = np.concatenate((inputs.T @ (states - good), (seen - np.exp(pairs).sum(axis=0)).ravel())) / len(features)
        slope -= ridge * np.concatenate((model.weights, model.passing.ravel()))
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights + move[:-4]
        model.passing = model.passing + move[-4:].reshape(2, 2)
    return model
