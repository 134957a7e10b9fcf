"""A small gated recurrent network over word numbers, in numpy.

Many documents run side by side in lanes. A lane reads one document after another; the
state is carried from window to window and cleared where a document begins, so a document
of any length is read whole. The output is factored: first the class of the next word, then
the word within its class. The last class stands for all words without a number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CLASSES, IN_CLASS = 32, 64
NUMBERED = CLASSES * IN_CLASS  # words with a number; this number itself means any other word
UNITS, INPUTS, WINDOW = 16, 16, 16
LANES, LEAST_STEPS = 256, 200
LEARNING_RATE, LARGEST_GRADIENT = 0.05, 1.0

_SHAPES = {
    "input": (NUMBERED + 1, INPUTS), "gate_input": (INPUTS, 3 * UNITS), "gate_state": (UNITS, 3 * UNITS),
    # A last unit that is always 1 carries what words and classes score by themselves.
    "class": (UNITS + 1, CLASSES + 1), "word": (CLASSES, UNITS + 1, IN_CLASS),
}
_SIZES = {name: int(np.prod(shape)) for name, shape in _SHAPES.items()}
# A model is one vector: the weights, then the squared gradients seen so far.
WEIGHTS = sum(_SIZES.values())


def _views(vector: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        out[name] = vector[at:at + _SIZES[name]].reshape(shape)
        at += _SIZES[name]
    return out


def new_model(counts: np.ndarray, others: float, seed: int = 1) -> np.ndarray:
    """A model that starts from word frequencies: ``counts`` of the numbered words, and of all others."""
    model = np.zeros(2 * WEIGHTS, np.float32)
    p, rng = _views(model), np.random.default_rng(seed)
    for name in ("input", "gate_input", "gate_state"):
        p[name][:] = rng.normal(0, 1 / np.sqrt(p[name].shape[-2] if name != "input" else 4), p[name].shape)
    n = np.full(NUMBERED, 0.01)
    n[:len(counts)] += counts
    by_class = n.reshape(CLASSES, IN_CLASS)
    p["class"][-1] = np.log(np.r_[by_class.sum(axis=1), others + 0.5] / (n.sum() + others + 0.5))
    p["word"][:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    return model


class Window(NamedTuple):
    """A stretch of every running lane; all arrays are steps x lanes."""
    before: np.ndarray  # the word before each one
    word: np.ndarray
    begins: np.ndarray  # whether a document begins there
    real: np.ndarray  # False past a lane's end
    place: np.ndarray  # of each word in the documents as given


def windows(documents: list[np.ndarray], lanes: int) -> Iterator[Window]:
    """Deal ``documents`` (word numbers, each ending with 0) to lanes and cut the lanes into windows."""
    size = np.array([len(d) for d in documents])
    start = np.cumsum(size) - size
    words = np.concatenate(documents).astype(np.int64)
    heads = np.zeros(len(words), bool)
    heads[start] = True
    load = [(0, lane) for lane in range(min(lanes, len(documents)))]
    held: list[list[int]] = [[] for _ in load]
    for i in np.argsort(-size, kind="stable").tolist():
        total, lane = heapq.heappop(load)
        held[lane].append(i)
        heapq.heappush(load, (total + int(size[i]), lane))
    order = [lane for _, lane in sorted(load, reverse=True)]
    places = [np.concatenate([np.arange(start[i], start[i] + size[i]) for i in held[lane]]) for lane in order]
    length = np.array([len(p) for p in places])
    place, first = np.concatenate(places), np.cumsum(length) - length
    for at in range(0, int(length[0]), WINDOW):
        running = int(np.searchsorted(-length, -at))
        step = at + np.arange(min(WINDOW, int(length[0]) - at))[:, None]
        real = step < length[:running]
        here = place[first[:running] + np.minimum(step, length[:running] - 1)]
        begins = heads[here]
        yield Window(np.where(begins, 0, words[np.maximum(here - 1, 0)]), words[here], begins, real, here)


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _forward(p: dict, w: Window, state: np.ndarray) -> tuple:
    """States after each step (units and the 1, x steps x lanes), and what the way back needs.

    Units come first, so that what is done to one kind of gate runs over one block of memory.
    """
    steps, lanes = w.word.shape
    into = p["input"][w.before.ravel()]
    gates = (p["gate_input"].T @ into.T).reshape(-1, steps, lanes)
    kept, own_weights = (~w.begins).astype(np.float32), np.ascontiguousarray(p["gate_state"].T)
    trace, states = [], np.ones((UNITS + 1, steps, lanes), np.float32)
    for t in range(steps):
        last = state * kept[t]
        own = own_weights @ last
        both = _logistic(own[:2 * UNITS] + gates[:2 * UNITS, t])
        fresh = both[:UNITS] * own[2 * UNITS:]
        fresh += gates[2 * UNITS:, t]
        np.tanh(fresh, out=fresh)
        state = last - fresh
        trace.append((last, own[2 * UNITS:], both, fresh, state.copy()))
        state *= both[UNITS:]
        state += fresh
        states[:UNITS, t] = state
    return states, trace, into, kept


def _shares(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of the ``wanted`` column of each row, and exponentials with their row sums."""
    out = scores[np.arange(len(wanted)), wanted]
    np.minimum(scores, 80, out=scores)  # states are within 1, so this is far above any trained score
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], np.float32)
    return np.minimum(out, 80) - np.log(total), scores, total


def _error(scores: np.ndarray, total: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Gradient at the scores, from their exponentials."""
    scores *= (real / total)[:, None]
    scores[np.arange(len(wanted)), wanted] -= real
    return scores


def _output(p: dict, states: np.ndarray, words: np.ndarray, real: np.ndarray, grad: dict | None = None):
    """Natural-log probability of each word; with ``grad``, also the gradient at the states."""
    kind = (words // IN_CLASS).astype(np.uint8)
    out, scores, total = _shares(states @ p["class"], kind)
    back = None
    if grad is not None:
        error = _error(scores, total, kind, real)
        grad["class"] += states.T @ error
        back = error @ p["class"].T
    order = np.argsort(kind, kind="stable")
    cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[c]:cuts[c + 1]]
        own, word = states[rows], words[rows] % IN_CLASS
        found, scores, total = _shares(own @ p["word"][c], word)
        out[rows] += found
        if grad is not None:
            error = _error(scores, total, word, real[rows])
            grad["word"][c] += own.T @ error
            back[rows] += error @ p["word"][c].T
    return out, back


def log_likelihood(model: np.ndarray, documents: list[np.ndarray], lanes: int = LANES) -> np.ndarray:
    """Natural-log probability of each whole document."""
    p = _views(model[:WEIGHTS])
    size = np.array([len(d) for d in documents])
    each = np.zeros(size.sum())
    state = np.zeros((UNITS, min(lanes, len(documents))), np.float32)
    for w in windows(documents, lanes):
        states, *_ = _forward(p, w, state[:, :w.word.shape[1]])
        state = states[:UNITS, -1]
        real = w.real.ravel()
        found, _ = _output(p, np.ascontiguousarray(states.reshape(UNITS + 1, -1).T), w.word.ravel(), real)
        each[w.place.ravel()[real]] = found[real]
    return np.add.reduceat(each, np.cumsum(size) - size)


def gradient(p: dict, w: Window, state: np.ndarray, grad: dict) -> tuple[np.ndarray, np.ndarray]:
    """Add the gradient of the window's negative log-likelihood to ``grad``; the last state, and each word's log-probability."""
    steps, lanes = w.word.shape
    states, trace, into, kept = _forward(p, w, state)
    real = w.real.ravel().astype(np.float32)
    found, back = _output(p, np.ascontiguousarray(states.reshape(UNITS + 1, -1).T), w.word.ravel(), real, grad)
    back = np.ascontiguousarray(back.T[:UNITS]).reshape(UNITS, steps, lanes)
    at_gates = np.empty((3 * UNITS, steps, lanes), np.float32)
    later = np.zeros((UNITS, lanes), np.float32)
    for t in range(steps - 1, -1, -1):
        last, own, both, fresh, moved = trace[t]
        d = back[:, t] + later
        slope = 1 - both
        d_fresh = d * slope[UNITS:]
        fresh *= fresh
        d_fresh *= 1 - fresh
        slope *= both
        slope[:UNITS] *= d_fresh * own
        slope[UNITS:] *= d * moved
        at_gates[:2 * UNITS, t] = slope
        at_gates[2 * UNITS:, t] = d_fresh
        at_own = np.concatenate([slope, d_fresh * both[:UNITS]])
        grad["gate_state"] += last @ at_own.T
        later = p["gate_state"] @ at_own
        later += d * both[UNITS:]
        later *= kept[t]
    flat = at_gates.reshape(3 * UNITS, -1)
    grad["gate_input"] += (flat @ into).T
    at_input, before = flat.T @ p["gate_input"].T, w.before.ravel()
    order = np.argsort(before.astype(np.uint16), kind="stable")
    number, begin = np.unique(before[order], return_index=True)
    grad["input"][number] += np.add.reduceat(at_input[order], begin)
    return states[:UNITS, -1], found * real


def learn(model: np.ndarray, documents: list[np.ndarray]) -> None:
    """One pass over ``documents`` by truncated backpropagation, in place: one step per window.

    Few words run in fewer lanes, which leaves enough steps to learn from. Windows in which only
    the longest documents are still running make smaller steps.
    """
    lanes = int(np.clip(sum(map(len, documents)) // (WINDOW * LEAST_STEPS), 8, LANES))
    p, seen = _views(model[:WEIGHTS]), model[WEIGHTS:]
    flat = np.zeros(WEIGHTS, np.float32)
    grad = _views(flat)
    state = np.zeros((UNITS, min(lanes, len(documents))), np.float32)
    for w in windows(documents, lanes):
        state, _ = gradient(p, w, state[:, :w.word.shape[1]], grad)
        flat /= WINDOW * min(lanes, len(documents))
        size = float(np.sqrt(flat @ flat))
        if size > LARGEST_GRADIENT:
            flat *= LARGEST_GRADIENT / size
        seen += flat * flat
        model[:WEIGHTS] -= LEARNING_RATE * flat / (np.sqrt(seen) + 1e-6)
        flat[:] = 0
