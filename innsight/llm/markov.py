"""Hidden Markov model over word classes: fitting by counts and exact likelihoods, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tokens of the texts that advance together, and of the steps whose states are held at once.
GROUP = 2_000_000
PART = 60_000
#: Steps between two scalings, few enough that no chance becomes too small for a float.
SCALED = 8


@dataclass(frozen=True)
class Markov:
    """Chances of the first state, of each next state, and of each class by state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def start(cls, states: int, classes: int, frequency: np.ndarray, seed: int = 5) -> Markov:
        """States that tend to last and differ at random around the class frequencies."""
        noise = np.random.default_rng(seed).gamma(1.0, size=(states, classes))
        return cls.from_counts(np.ones(states), np.ones((states, states)) + 9 * states * np.eye(states), noise * (frequency + 1e-3))

    @classmethod
    def from_counts(cls, first: np.ndarray, move: np.ndarray, emit: np.ndarray, smoothing: float = 1e-2) -> Markov:
        """Chances in proportion to expected counts, none of them zero."""
        rows = [np.asarray(c, float) + smoothing for c in (first, move, emit)]
        return cls(*[c / c.sum(-1, keepdims=True) for c in rows])


class _Group:
    """Sequences that advance together, the longest first, laid out step by step.

    At each step only the sequences that go on have a row: the first ``width[step]``.
    """

    def __init__(self, sequences: list[np.ndarray], places: list[int]):
        self.places = places
        lengths = np.array([len(sequences[i]) for i in places])
        self.width = len(places) - np.cumsum(np.bincount(lengths))[:-1]
        self.begin = np.r_[0, np.cumsum(self.width)]
        self.codes = np.empty(self.begin[-1], np.int32)
        for column, i in enumerate(places):
            self.codes[self.begin[: lengths[column]] + column] = sequences[i]

    def parts(self) -> list[tuple[int, int]]:
        """Ranges of steps with few enough tokens to hold their states."""
        ranges, step = [], 0
        while step < len(self.width):
            end = max(step + 1, int(np.searchsorted(self.begin, self.begin[step] + PART, "right")) - 1)
            ranges.append((step, end))
            step = end
        return ranges

    def rows(self, part: tuple[int, int]) -> tuple[np.ndarray, list[slice]]:
        """Codes of a part, and where each of its steps lies in them."""
        begin = self.begin[part[0] : part[1] + 1]
        bounds = (begin - begin[0]).tolist()
        return self.codes[begin[0] : begin[-1]], list(map(slice, bounds, bounds[1:]))


def _groups(sequences: list[np.ndarray]):
    """Groups of sequences of similar length; empty ones are in none."""
    group, tokens = [], 0
    for i in sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: -len(sequences[i])):
        if group and tokens + len(sequences[i]) > GROUP:
            yield _Group(sequences, group)
            group, tokens = [], 0
        group.append(i)
        tokens += len(sequences[i])
    if group:
        yield _Group(sequences, group)


def _forward(model: Markov, chance: np.ndarray, steps: list[slice], state: np.ndarray | None, logs: np.ndarray):
    """Chances of the states along some steps, given those before them, and the scales taken out.

    Adds the log10 of the scales to ``logs``, and for sequences that end the log10 of what
    is left, so that each sum of logs becomes the log10 probability of the sequence.
    """
    found, scales = np.empty_like(chance), np.ones(len(chance))
    for number, rows in enumerate(steps):
        here = found[rows]
        if state is None:
            np.multiply(model.first, chance[rows], out=here)
        else:
            np.matmul(state[: len(here)], model.move, out=here)
            here *= chance[rows]
        state = here
        if number % SCALED == 0 or number == len(steps) - 1:
            scale = scales[rows] = here.sum(1)
            here /= scale[:, None]
            logs[: len(here)] += np.log10(scale)
    width = np.array([rows.stop - rows.start for rows in steps])
    ended = np.arange(width[-1], width[0])
    last = np.searchsorted(-width, -ended) - 1
    logs[ended] += np.log10(found[(np.cumsum(width) - width)[last] + ended].sum(1))
    return found, scales


def log10_likelihoods(model: Markov, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each class sequence, by the scaled forward recursion.

    Texts of similar length advance together; states are held for a part of the steps only.
    """
    result, chances = np.zeros(len(sequences)), np.ascontiguousarray(model.emit.T)
    for group in _groups(sequences):
        state, logs = None, np.zeros(len(group.places))
        for part in group.parts():
            codes, steps = group.rows(part)
            found, _ = _forward(model, chances.take(codes, 0), steps, state, logs)
            state = found[steps[-1]]
        result[group.places] = logs
    return result


def expected_counts(model: Markov, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of first states, moves and emissions (the Baum-Welch sums)."""
    return counts_and_likelihood(model, sequences)[:3]


def counts_and_likelihood(model: Markov, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """The expected counts, and the log10 probability of all sequences together.

    Texts are gone through in parts, forwards once to find the state before each part,
    then part by part from the end.
    """
    states, classes = model.emit.shape
    likelihood, chances, back = 0.0, np.ascontiguousarray(model.emit.T), np.ascontiguousarray(model.move.T)
    first, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((classes, states))
    for group in _groups(sequences):
        parts, logs, before = group.parts(), np.zeros(len(group.places)), [None]
        for part in parts[:-1]:
            codes, steps = group.rows(part)
            before.append(_forward(model, chances.take(codes, 0), steps, before[-1], logs)[0][steps[-1]].copy())
        later = np.ones((len(group.places), states))
        for part, state in zip(parts[::-1], before[::-1]):
            codes, steps = group.rows(part)
            ahead = chances.take(codes, 0)
            # The first pass has added the logs of all parts but the last.
            both, scales = _forward(model, ahead, steps, state, logs if part is parts[-1] else np.zeros_like(logs))
            width = group.width[part[0] : part[1]]
            # Each row's state one step earlier, for all steps but the first.
            earlier = both[np.arange(width[0], len(codes)) - np.repeat(width[:-1], width[1:])]
            for number in range(len(steps) - 1, -1, -1):
                rows = steps[number]
                behind = later[: width[number]]
                both[rows] *= behind
                ahead[rows] *= behind
                np.matmul(ahead[rows], back, out=behind)
                if number % SCALED == 0:
                    behind /= behind.sum(1)[:, None]
            total = both @ np.ones(states)
            both /= total[:, None]
            if state is None:
                first += both[steps[0]].sum(0)
            cells = codes[:, None] * states + np.arange(states)
            emit += np.bincount(cells.ravel(), both.ravel(), classes * states).reshape(classes, states)
            ahead /= (total * scales)[:, None]
            move += earlier.T @ ahead[width[0] :]
            if state is not None:
                move += state[: width[0]].T @ ahead[steps[0]]
        likelihood += float(logs.sum())
    return first, move * model.move, emit.T, likelihood
