"""A small bidirectional gated recurrent network with attention pooling.

Written and trained in numpy. It gives each sequence of ``steps`` inputs the
probability of label 1.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class RecurrentNetwork:
    def __init__(self, inputs: int, hidden: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.p = {}
        for way in "fb":  # forwards and backwards; update gate, reset gate and candidate side by side
            self.p["w" + way] = draw(0, 0.4, (inputs, 3 * hidden))
            self.p["u" + way] = draw(0, 0.3, (hidden, 3 * hidden))
            self.p["c" + way] = np.zeros(3 * hidden)
        self.p |= {"a": draw(0, 0.3, (2 * hidden, hidden)), "v": draw(0, 0.3, hidden), "o": draw(0, 0.3, 2 * hidden), "k": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _pass(self, x: np.ndarray, way: str, kept: list | None) -> np.ndarray:
        """States (steps, batch, hidden) of one direction over (steps, batch, inputs)."""
        n, u = self.hidden, self.p["u" + way]
        given = x @ self.p["w" + way] + self.p["c" + way]
        state = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((len(x), x.shape[1], n), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            fed = state @ u
            gates = sigmoid(given[t, :, : 2 * n] + fed[:, : 2 * n])
            new = np.tanh(given[t, :, 2 * n :] + gates[:, n:] * fed[:, 2 * n :])
            if kept is not None:
                kept.append((t, state, gates, fed[:, 2 * n :], new))
            state = new + gates[:, :n] * (state - new)
            out[t] = state
        return out

    def forward(self, x: np.ndarray, real: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Log-odds of label 1 for inputs (steps, batch, inputs); ``real``
        (steps, batch) is false where a sequence is padded."""
        ways = {way: [] if kept is not None else None for way in "fb"}
        states = np.concatenate([self._pass(x, way, ways[way]) for way in "fb"], axis=2)
        inner = np.tanh(states @ self.p["a"])
        weight = np.where(real, inner @ self.p["v"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if kept is not None:
            kept.update(ways=ways, states=states, inner=inner, weight=weight, pooled=pooled)
        return pooled @ self.p["o"] + self.p["k"]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every parameter."""
        kept, p, n = {}, self.p, self.hidden
        error = ((sigmoid(self.forward(x, real, kept)) - labels) / len(labels)).astype(np.float32)
        weight, states, inner = kept["weight"], kept["states"], kept["inner"]
        g = {"o": kept["pooled"].T @ error, "k": error.sum(keepdims=True)}
        pooled = error[:, None] * p["o"]
        of_weight = (states * pooled).sum(axis=2)
        of_score = weight * (of_weight - (weight * of_weight).sum(axis=0))
        g["v"] = np.tensordot(of_score, inner, 2)
        of_inner = of_score[:, :, None] * p["v"] * (1 - inner**2)
        g["a"] = np.tensordot(states, of_inner, ((0, 1), (0, 1)))
        of_states = weight[:, :, None] * pooled + of_inner @ p["a"].T
        for k, way in enumerate("fb"):
            g["w" + way], g["u" + way], g["c" + way] = (np.zeros_like(p[x + way]) for x in "wuc")
            back = np.zeros((x.shape[1], n), np.float32)
            for t, before, gates, fed, new in reversed(kept["ways"][way]):
                back = back + of_states[t, :, k * n : (k + 1) * n]
                update, reset = gates[:, :n], gates[:, n:]
                of_new = back * (1 - update) * (1 - new**2)
                of_update = back * (before - new) * update * (1 - update)
                of_reset = of_new * fed * reset * (1 - reset)
                given = np.concatenate([of_update, of_reset, of_new], axis=1)
                recurrent = np.concatenate([of_update, of_reset, of_new * reset], axis=1)
                g["w" + way] += x[t].T @ given
                g["u" + way] += before.T @ recurrent
                g["c" + way] += given.sum(axis=0)
                back = back * update + recurrent @ p["u" + way].T
        return g

    def train(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01, seed: int = 5) -> None:
        """Adam over random batches."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(labels), batch)
            for k, g in self.gradients(x[:, rows], real[:, rows], labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
