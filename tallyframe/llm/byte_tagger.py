"""A bidirectional gated recurrent network that labels every byte of a text.

Written and trained in numpy. Arrays hold one column for each piece of text, so
a step works on all pieces side by side.
"""

from __future__ import annotations

import numpy as np

#: Bytes read in one go; a longer text is read in several pieces.
PIECE = 128
#: Stands for the places after the end of a piece.
PAD = 256


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def tanh(x: np.ndarray) -> np.ndarray:
    return 2 * sigmoid(2 * x) - 1


class ByteTagger:
    """Reads pieces, given as byte codes (places, pieces), from both ends."""

    def __init__(self, n_labels: int, hidden: int = 8, seed: int = 11):
        draw = np.random.default_rng(seed).normal
        self.hidden, self.n_labels = hidden, n_labels
        self.p = {"k": np.zeros((n_labels, 1))}
        for way in "fb":  # update gate, reset gate and candidate one below the other
            self.p["w" + way] = draw(0, 0.3, (3 * hidden, PAD + 1))
            self.p["u" + way] = draw(0, 0.3, (3 * hidden, hidden))
            self.p["o" + way] = draw(0, 0.3, (n_labels, hidden))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, codes: np.ndarray, way: str, odds: np.ndarray, kept: list | None) -> None:
        """Add what one direction tells about each place to its log-odds."""
        n, w, u, o = self.hidden, *(self.p[k + way] for k in "wuo")
        state = np.zeros((n, codes.shape[1]), np.float32)
        for t in range(len(codes)) if way == "f" else range(len(codes) - 1, -1, -1):
            given, fed = np.take(w, codes[t], axis=1, mode="clip"), u @ state
            gates = sigmoid(given[: 2 * n] + fed[: 2 * n])
            new = tanh(given[2 * n :] + gates[n:] * fed[2 * n :])
            before, state = state, new + gates[:n] * (state - new)
            odds[t] += o @ state
            if kept is not None:
                kept.append((t, before, gates, fed[2 * n :], new, state))

    def probabilities(self, codes: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Of each label at each place: (places, labels, pieces)."""
        odds = np.empty((len(codes), self.n_labels, codes.shape[1]), np.float32)
        odds[:] = self.p["k"]
        for way in "fb":
            self._read(codes, way, odds, None if kept is None else kept.setdefault(way, []))
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all places, by backpropagation through time."""
        kept, n = {}, self.hidden
        error = self.probabilities(codes, kept)
        error[:, labels, np.arange(len(labels))] -= 1
        real = codes != PAD
        error *= real[:, None] / max(real.sum(), 1)
        g = {"k": error.sum(axis=(0, 2))[:, None]}
        for way in "fb":
            u, o = self.p["u" + way], self.p["o" + way]
            g["u" + way], g["o" + way] = np.zeros_like(u), np.zeros_like(o)
            of_given = np.zeros((3 * n, *codes.shape), np.float32)
            back = np.zeros((n, codes.shape[1]), np.float32)
            for t, before, gates, fed, new, state in reversed(kept[way]):
                g["o" + way] += error[t] @ state.T
                back = back + o.T @ error[t]
                update, reset = gates[:n], gates[n:]
                of_new = back * (1 - update) * (1 - new**2)
                of_given[:n, t] = back * (before - new) * update * (1 - update)
                of_given[n : 2 * n, t] = of_new * fed * reset * (1 - reset)
                of_given[2 * n :, t] = of_new
                recurrent = np.concatenate([of_given[: 2 * n, t], of_new * reset])
                g["u" + way] += recurrent @ before.T
                back = back * update + u.T @ recurrent
            g["w" + way] = np.stack([np.bincount(codes.ravel(), row.ravel(), PAD + 1) for row in of_given])
        return g

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 11) -> None:
        """Adam over random batches that hold the labels in equal shares."""
        draw = np.random.default_rng(seed)
        of_label = [np.flatnonzero(labels == k) for k in range(self.n_labels)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            picked = np.array([draw.choice(of_label[k % self.n_labels]) for k in range(batch)])
            for k, g in self.gradients(codes[:, picked], labels[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                slower = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.p[k] -= (slower * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
