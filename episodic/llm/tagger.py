"""A small bidirectional LSTM with CRF transitions over character classes, in numpy."""

from __future__ import annotations

import numpy as np

# Marks that have a class of their own; other characters are told apart by kind.
MARKS = " \n.-+()@_%:/,;=\"'#*"
DIGIT, LOWER, UPPER, LETTER, OTHER = range(len(MARKS), len(MARKS) + 5)
CLASSES = len(MARKS) + 6
PADDING = CLASSES - 1

_ASCII = np.array([MARKS.index(c) if c in MARKS else DIGIT if c.isdigit() else LOWER if c.islower()
                   else UPPER if c.isupper() else OTHER for c in map(chr, range(128))], dtype=np.int64)


def char_classes(text: str) -> np.ndarray:
    """Class of every character; letters beyond ASCII share one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], np.where(codes >= 0xC0, LETTER, OTHER))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Lstm:
    """One direction; remembers what it needs for the backward pass."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.3, (CLASSES, 4 * hidden)).astype(np.float32)
        self.inputs[:, hidden:2 * hidden] += 1.0  # remember by default
        self.recurrent = rng.normal(0, 0.3 / np.sqrt(hidden), (hidden, 4 * hidden)).astype(np.float32)

    def forward(self, classes: np.ndarray) -> np.ndarray:
        """(steps, batch) classes to (steps, batch, hidden) states."""
        steps, batch = classes.shape
        n = self.hidden
        self.classes = classes
        self.gates = np.empty((steps, batch, 4 * n), np.float32)
        self.cells = np.zeros((steps + 1, batch, n), np.float32)
        self.states = np.zeros((steps + 1, batch, n), np.float32)
        for t in range(steps):
            z = self.inputs[classes[t]] + self.states[t] @ self.recurrent
            gates = self.gates[t]
            gates[:, :3 * n] = _sigmoid(z[:, :3 * n])
            gates[:, 3 * n:] = np.tanh(z[:, 3 * n:])
            self.cells[t + 1] = gates[:, n:2 * n] * self.cells[t] + gates[:, :n] * gates[:, 3 * n:]
            self.states[t + 1] = gates[:, 2 * n:3 * n] * np.tanh(self.cells[t + 1])
        return self.states[1:]

    def backward(self, grad: np.ndarray) -> list[np.ndarray]:
        """Gradients of (inputs, recurrent) for the gradient of the states."""
        steps, batch, n = grad.shape
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        d_state, d_cell = np.zeros((batch, n), np.float32), np.zeros((batch, n), np.float32)
        one_hot = np.eye(CLASSES, dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            i, f, o, new = np.split(self.gates[t], 4, axis=1)
            squashed = np.tanh(self.cells[t + 1])
            d_state = d_state + grad[t]
            d_cell = d_cell + d_state * o * (1 - squashed ** 2)
            dz = np.concatenate((d_cell * new * i * (1 - i), d_cell * self.cells[t] * f * (1 - f),
                                 d_state * squashed * o * (1 - o), d_cell * i * (1 - new ** 2)), axis=1)
            d_inputs += one_hot[self.classes[t]].T @ dz
            d_recurrent += self.states[t].T @ dz
            d_state, d_cell = dz @ self.recurrent.T, d_cell * f
        return [d_inputs, d_recurrent]


class Tagger:
    """Labels every character of fixed-length windows; label 0 means nothing."""

    def __init__(self, labels: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(hidden, rng), Lstm(hidden, rng)
        self.output = rng.normal(0, 0.2, (2 * hidden, labels)).astype(np.float32)
        self.bias = np.zeros(labels, np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.ahead.inputs, self.ahead.recurrent, self.back.inputs, self.back.recurrent,
                self.output, self.bias, self.transitions]

    def emissions(self, classes: np.ndarray) -> np.ndarray:
        self.features = np.concatenate((self.ahead.forward(classes), self.back.forward(classes[::-1])[::-1]), axis=2)
        return self.features @ self.output + self.bias

    def gradients(self, classes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean negative log-likelihood of (steps, batch) labels."""
        scores = self.emissions(classes)
        steps, batch, kinds = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + self.transitions, axis=1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(self.transitions + (scores[t + 1] + back[t + 1])[:, None, :], axis=2)
        total = _logsumexp(ahead[-1], axis=1)
        d_scores = np.exp(ahead + back - total[None, :, None])
        rows = np.arange(batch)
        d_transitions = np.zeros_like(self.transitions)
        for t in range(steps):
            d_scores[t, rows, labels[t]] -= 1
            if t:
                pairs = np.exp(ahead[t - 1][:, :, None] + self.transitions
                               + (scores[t] + back[t])[:, None, :] - total[:, None, None])
                d_transitions += pairs.sum(axis=0)
                np.subtract.at(d_transitions, (labels[t - 1], labels[t]), 1)
        d_scores /= batch
        d_features = d_scores @ self.output.T
        half = self.ahead.hidden
        flat = self.features.reshape(-1, 2 * half)
        return [*self.ahead.backward(d_features[:, :, :half]), *self.back.backward(d_features[::-1, :, half:]),
                flat.T @ d_scores.reshape(-1, kinds), d_scores.sum(axis=(0, 1)), d_transitions / batch]

    def fit(self, classes: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 96,
            rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches of (window, step) arrays."""
        rng = np.random.default_rng(seed)
        means = [np.zeros_like(p) for p in self.parameters()]
        squares = [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(classes), batch)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, s in zip(self.parameters(), self.gradients(classes[rows].T, labels[rows].T), means, squares):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)

    def decode(self, classes: np.ndarray) -> np.ndarray:
        """Best label sequence of every window of a (window, step) array."""
        scores = self.emissions(classes.T)
        steps, batch, _ = scores.shape
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, steps):
            paths = best[:, :, None] + self.transitions
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        labels = np.empty((steps, batch), np.int64)
        labels[-1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            labels[t - 1] = came[t][np.arange(batch), labels[t]]
        return labels.T
