"""A small bidirectional LSTM that labels each item of a sequence, in NumPy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM layer over (time, sequence, feature) arrays.

    The mask holds 0 for padding, where state passes through unchanged.
    """

    def __init__(self, rng: np.random.Generator, inputs: int, hidden: int):
        self.hidden = hidden
        self.wx = rng.normal(0, inputs**-0.5, (inputs, 4 * hidden)).astype(np.float32)
        self.wh = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden)).astype(np.float32)
        self.b = np.zeros(4 * hidden, np.float32)
        self.b[hidden : 2 * hidden] = 1

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, n, h = len(x), x.shape[1], self.hidden
        inputs = x @ self.wx + self.b
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out = np.empty((steps, n, h), np.float32)
        self.kept = []
        for t in range(steps):
            z = inputs[t] + state @ self.wh
            gates = _sigmoid(z[:, : 3 * h])
            i, f, o, g = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :], np.tanh(z[:, 3 * h :])
            m = mask[t][:, None]
            new = f * cell + i * g
            curve = np.tanh(new)
            if keep:
                self.kept.append((i, f, o, g, cell, curve, state, m))
            cell = m * new + (1 - m) * cell
            state = m * (o * curve) + (1 - m) * state
            out[t] = state
        return out

    def backward(self, x: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Gradients of the inputs and of the weights, given those of the outputs."""
        steps, n, h = change.shape
        dz = np.zeros((steps, n, 4 * h), np.float32)
        dwh = np.zeros_like(self.wh)
        dstate, dcell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        for t in reversed(range(steps)):
            i, f, o, g, before, curve, state, m = self.kept[t]
            dstate = dstate + change[t]
            dout, passed = m * dstate, (1 - m) * dstate
            dnew = m * dcell + dout * o * (1 - curve**2)
            dz[t] = np.concatenate([dnew * g * i * (1 - i), dnew * before * f * (1 - f), dout * curve * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
            dcell = dnew * f + (1 - m) * dcell
            dwh += state.T @ dz[t]
            dstate = dz[t] @ self.wh.T + passed
        flat = dz.reshape(-1, 4 * h)
        return dz @ self.wx.T, [x.reshape(-1, x.shape[-1]).T @ flat, dwh, flat.sum(0)]


class Labeller:
    """Reads a sequence both ways and gives each item the probability of label 1."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.ways = [Direction(rng, inputs, hidden), Direction(rng, inputs, hidden)]
        self.w = rng.normal(0, 0.1, 2 * hidden).astype(np.float32)
        self.b = np.zeros(1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [w for way in self.ways for w in (way.wx, way.wh, way.b)] + [self.w, self.b]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        self.read = np.concatenate([self.ways[0].forward(x, mask, keep), self.ways[1].forward(x[::-1], mask[::-1], keep)[::-1]], axis=2)
        return _sigmoid(self.read @ self.w + self.b)

    def backward(self, x: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Gradients of the inputs and of ``weights()``; ``error`` is probability minus label."""
        change, h = error[:, :, None] * self.w, self.ways[0].hidden
        dx, there = self.ways[0].backward(x, change[:, :, :h])
        back, here = self.ways[1].backward(x[::-1], change[::-1, :, h:])
        return dx + back[::-1], there + here + [np.tensordot(error, self.read, ([0, 1], [0, 1])), np.array([error.sum()], np.float32)]


class Adam:
    """Adaptive gradient steps for a list of arrays, changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.turn += 1
        scale = self.rate * (1 - 0.999**self.turn) ** 0.5 / (1 - 0.9**self.turn)
        for w, m, s, g in zip(self.weights, self.mean, self.square, gradients, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= scale * m / (np.sqrt(s) + 1e-8)
