"""A small sequence tagger in numpy: a bidirectional LSTM over character classes with a CRF.

It takes arrays of windows (one row of character classes each) and is trained by plain
back-propagation on the CRF's log likelihood.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 1):
        r = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"emit": r.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for side in "fb":
            self.weights[side + "x"] = r.normal(0, 0.5, (classes, 4 * hidden))
            self.weights[side + "h"] = r.normal(0, 0.25, (hidden, 4 * hidden))
            self.weights[side + "x"][:, hidden:2 * hidden] += 1  # remember at first

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states (window, place, unit) in reading direction, and what the gradient needs."""
        n, length, k = *x.shape, self.hidden
        h, c, kept, out = np.zeros((n, k)), np.zeros((n, k)), [], np.empty((n, length, k))
        for t in range(length):
            g = self.weights[side + "x"][x[:, t]] + h @ self.weights[side + "h"]
            i, f, o, new = sigmoid(g[:, :k]), sigmoid(g[:, k:2 * k]), sigmoid(g[:, 2 * k:3 * k]), np.tanh(g[:, 3 * k:])
            before, c_before = h, c
            c = f * c + i * new
            h = o * np.tanh(c)
            kept.append((i, f, o, new, c, c_before, before))
            out[:, t] = h
        return out, kept

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Each tag's score at each place: (window, place, tag)."""
        both = np.concatenate([self._run(x, "f")[0], self._run(x[:, ::-1], "b")[0][:, ::-1]], axis=2)
        return both @ self.weights["emit"] + self.weights["bias"]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log likelihood of the tags `y` and its gradient."""
        w, k, (n, length) = self.weights, self.hidden, x.shape
        (hf, kf), (hb, kb) = self._run(x, "f"), self._run(x[:, ::-1], "b")
        both = np.concatenate([hf, hb[:, ::-1]], axis=2)
        e = both @ w["emit"] + w["bias"]
        ahead, back = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0]
        for t in range(1, length):
            ahead[:, t] = e[:, t] + logsum(ahead[:, t - 1, :, None] + w["step"], 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = logsum(w["step"] + (e[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = logsum(ahead[:, -1], 1)
        true = np.take_along_axis(e, y[..., None], 2)[..., 0].sum(1) + w["step"][y[:, :-1], y[:, 1:]].sum(1)
        de = np.exp(ahead + back - total[:, None, None])
        np.put_along_axis(de, y[..., None], np.take_along_axis(de, y[..., None], 2) - 1, 2)
        pairs = np.exp(ahead[:, :-1, :, None] + w["step"] + (e + back)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        out = {"emit": np.einsum("ntk,ntj->kj", both, de), "bias": de.sum((0, 1)), "step": pairs}
        dh_all = de @ w["emit"].T
        for side, kept, codes, dh_side in (("f", kf, x, dh_all[..., :k]), ("b", kb, x[:, ::-1], dh_all[:, ::-1, k:])):
            dx, dw, dh, dc = np.zeros_like(w[side + "x"]), np.zeros_like(w[side + "h"]), np.zeros((n, k)), np.zeros((n, k))
            for t in range(length - 1, -1, -1):
                i, f, o, new, c, c_before, before = kept[t]
                dh = dh + dh_side[:, t]
                bent = np.tanh(c)
                dc = dc + dh * o * (1 - bent ** 2)
                g = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                np.add.at(dx, codes[:, t], g)
                dw += before.T @ g
                dh, dc = g @ w[side + "h"].T, dc * f
            out[side + "x"], out[side + "h"] = dx, dw
        return float((total - true).mean()), {name: g / n for name, g in out.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 1) -> None:
        """Adam over random batches."""
        r = np.random.default_rng(seed)
        mean, square = ({name: np.zeros_like(v) for name, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = r.integers(0, len(x), batch)
            for name, g in self.gradient(x[at], y[at])[1].items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                self.weights[name] -= rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)

    def best_path(self, e: np.ndarray) -> np.ndarray:
        """The most likely tags for the scores (place, tag) of one stretch of text."""
        score, came = e[0], np.zeros(e.shape, np.int8)
        for t in range(1, len(e)):
            by = score[:, None] + self.weights["step"]
            came[t] = by.argmax(0)
            score = by.max(0) + e[t]
        tags = np.empty(len(e), np.int8)
        tags[-1] = score.argmax()
        for t in range(len(e) - 1, 0, -1):
            tags[t - 1] = came[t, tags[t]]
        return tags
