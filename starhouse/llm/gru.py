"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Both directions run as one stacked batch; the second reads the windows
backwards. Padding steps leave the state as it is and get no attention.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class AttentiveGRU:
    """Scores windows ``x`` (window, step, feature) with ``mask`` (window, step) from 0 to 1.

    Inside, windows are the last axis, so that every slice of gates is contiguous.
    """

    def __init__(self, features: int, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
        self.weights = {
            "wx": draw(2, 3 * hidden, features), "wh": draw(2, 3 * hidden, hidden),
            "b": np.zeros((2, 3 * hidden, 1), np.float32), "att": draw(1, 2 * hidden),
            "out": draw(1, 2 * hidden), "bias": np.full(1, -1, np.float32)}

    def score(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(x, mask)[0])

    def _forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        w, h = self.weights, self.hidden
        steps_first = np.ascontiguousarray(x.transpose(1, 2, 0))
        both = np.stack([steps_first, steps_first[::-1]], axis=1)  # step, direction, feature, window
        on = np.stack([mask.T, mask.T[::-1]], axis=1)[:, :, None].astype(np.float32)
        padded = ~mask.all(axis=0)
        padded |= padded[::-1]
        state = np.zeros((2, h, len(x)), np.float32)
        states = np.empty((len(both), *state.shape), np.float32)
        steps = []
        for t, xt in enumerate(both):
            a = w["wx"] @ xt
            a += w["b"]
            u = w["wh"] @ state
            gates = _sigmoid(a[:, :2 * h] + u[:, :2 * h])
            z, r = gates[:, :h], gates[:, h:]
            n = np.tanh(a[:, 2 * h:] + r * u[:, 2 * h:])
            if keep:
                steps.append((xt, state, z, r, n, u[:, 2 * h:]))
            change = (1 - z) * (n - state)
            state = np.add(state, on[t] * change if padded[t] else change, out=states[t])
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)  # step, 2 * hidden, window
        e = (w["att"] @ joined)[:, 0] + np.where(mask.T, 0, -1e9).astype(np.float32)
        e = np.exp(e - e.max(axis=0))
        attention = (e / e.sum(axis=0))[:, None]
        pooled = (attention * joined).sum(axis=0)
        return (w["out"] @ pooled)[0] + w["bias"], (on, steps, joined, attention, pooled)

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        w, h = self.weights, self.hidden
        logit, (on, steps, joined, attention, pooled) = self._forward(x, mask, keep=True)
        d = ((_sigmoid(logit) - label) / len(x)).astype(np.float32)[None]
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["bias"][0], g["out"] = d.sum(), d @ pooled.T
        d_pooled = w["out"].T @ d
        d_att = (joined * d_pooled).sum(axis=1, keepdims=True)
        d_e = attention * (d_att - (attention * d_att).sum(axis=0))
        g["att"] = (joined * d_e).sum(axis=(0, 2))[None]
        d_joined = attention * d_pooled + d_e * w["att"].T
        d_states = np.stack([d_joined[:, :h], d_joined[::-1, h:]], axis=1)
        later = np.zeros_like(d_states[0])
        for t in range(len(steps) - 1, -1, -1):
            xt, before, z, r, n, u = steps[t]
            ds = d_states[t] + later
            active = ds * on[t]
            dn = active * (1 - z) * (1 - n * n)
            dz = active * (before - n) * z * (1 - z)
            dr = dn * u * r * (1 - r)
            da = np.concatenate([dz, dr, dn], axis=1)
            du = np.concatenate([dz, dr, dn * r], axis=1)
            g["wx"] += da @ xt.transpose(0, 2, 1)
            g["b"] += da.sum(axis=2, keepdims=True)
            g["wh"] += du @ before.transpose(0, 2, 1)
            later = ds - active * (1 - z) + w["wh"].transpose(0, 2, 1) @ du
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int,
            batch: int = 256, rate: float = 0.01, seed: int = 11) -> None:
        """Adam over random batches."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            at = rng.integers(0, len(x), min(batch, len(x)))
            for k, g in self.gradients(x[at], mask[at], label[at]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)
