"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]
DIRECTIONS = ("forward", "backward")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    """Random starting weights. Columns of the gate matrices: update, reset, candidate."""
    p = {}
    for d in DIRECTIONS:
        p[f"{d}_in"] = rng.normal(0, 0.5 / np.sqrt(inputs), (inputs, 3 * hidden))
        p[f"{d}_state"] = rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden))
        p[f"{d}_bias"] = np.zeros(3 * hidden)
    p["attention"] = np.zeros(2 * hidden)
    p["out"] = rng.normal(0, 0.5, 2 * hidden)
    p["out_bias"] = np.zeros(1)
    return {name: value.astype(np.float32) for name, value in p.items()}


def _order(direction: str, steps: int) -> range:
    return range(steps) if direction == "forward" else range(steps - 1, -1, -1)


def forward(p: Parameters, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, tuple]:
    """Logits for windows ``x`` (windows, steps, inputs); ``mask`` is 1 where there is a word.

    Steps without a word leave the state alone and get no attention. What the
    gradient needs is appended to ``trace`` if one is given.
    """
    n, steps, _ = x.shape
    hidden = len(p["attention"]) // 2
    states = np.zeros((n, steps, 2 * hidden), np.float32)
    for side, d in enumerate(DIRECTIONS):
        h = np.zeros((n, hidden), np.float32)
        for t in _order(d, steps):
            fed = x[:, t] @ p[f"{d}_in"] + p[f"{d}_bias"]
            kept = h @ p[f"{d}_state"]
            gates = sigmoid(fed[:, : 2 * hidden] + kept[:, : 2 * hidden])
            update, reset = gates[:, :hidden], gates[:, hidden:]
            candidate = np.tanh(fed[:, 2 * hidden :] + reset * kept[:, 2 * hidden :])
            change = (1 - update) * mask[:, t, None]
            if trace is not None:
                trace.append((d, t, h, update, reset, candidate, kept[:, 2 * hidden :]))
            h = h + change * (candidate - h)
            states[:, t, side * hidden : (side + 1) * hidden] = h
    focus = np.exp(np.clip(states @ p["attention"], -30, 30)) * mask
    focus /= np.maximum(focus.sum(axis=1, keepdims=True), 1e-30)
    pooled = np.einsum("nt,nth->nh", focus, states)
    return pooled @ p["out"] + p["out_bias"][0], (states, focus, pooled)


def gradient(p: Parameters, x: np.ndarray, mask: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Parameters:
    """Gradient of the weighted mean logistic loss, by backpropagation through time."""
    trace: list = []
    logit, (states, focus, pooled) = forward(p, x, mask, trace)
    hidden = states.shape[2] // 2
    g = {name: np.zeros_like(value) for name, value in p.items()}
    error = ((sigmoid(logit) - target) * weight / weight.sum()).astype(np.float32)
    g["out"] = pooled.T @ error
    g["out_bias"][0] = error.sum()
    to_pooled = error[:, None] * p["out"]
    to_focus = focus * np.einsum("nth,nh->nt", states - pooled[:, None], to_pooled)
    g["attention"] = np.einsum("nt,nth->h", to_focus, states)
    to_states = focus[:, :, None] * to_pooled[:, None] + to_focus[:, :, None] * p["attention"]
    carried = np.zeros((len(x), hidden), np.float32)
    for d, t, h, update, reset, candidate, recalled in reversed(trace):
        side = DIRECTIONS.index(d) * hidden
        if t == _order(d, x.shape[1])[-1]:
            carried = np.zeros_like(carried)
        to_h = carried + to_states[:, t, side : side + hidden]
        seen = mask[:, t, None]
        to_candidate = to_h * seen * (1 - update) * (1 - candidate**2)
        to_update = to_h * seen * (h - candidate) * update * (1 - update)
        to_reset = to_candidate * recalled * reset * (1 - reset)
        to_fed = np.concatenate((to_update, to_reset, to_candidate), axis=1)
        to_kept = np.concatenate((to_update, to_reset, to_candidate * reset), axis=1)
        g[f"{d}_in"] += x[:, t].T @ to_fed
        g[f"{d}_bias"] += to_fed.sum(axis=0)
        g[f"{d}_state"] += h.T @ to_kept
        carried = to_h * (1 - seen * (1 - update)) + to_kept @ p[f"{d}_state"].T
    return g


class Adam:
    """Adam steps on a set of parameters, in place."""

    def __init__(self, p: Parameters, rate: float):
        self.p, self.rate, self.steps = p, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in p.items()}
        self.square = {name: np.zeros_like(value) for name, value in p.items()}

    def step(self, g: Parameters) -> None:
        self.steps += 1
        for name, value in g.items():
            self.mean[name] += 0.1 * (value - self.mean[name])
            self.square[name] += 0.01 * (value**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            square = self.square[name] / (1 - 0.99**self.steps)
            self.p[name] -= (self.rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
