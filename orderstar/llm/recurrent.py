"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentiveRecurrentNetwork:
    """Maps windows of inputs (step, window, feature) to one logit per window.

    Two gated recurrent layers read each window forwards and backwards. Weights
    that depend on the joined states pool these over the steps.
    """

    def __init__(self, features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {
            "attend": np.zeros(2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN),
            "bias": np.zeros(1)}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.5, (features, 3 * HIDDEN))
            self.weights[f"{side}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.weights[f"{side}_bias"] = np.zeros(3 * HIDDEN)
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _read(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step, and what the way back needs."""
        entry = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        recurrent = self.weights[f"{side}_state"]
        state = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((len(x), *state.shape), np.float32), []
        for step in range(len(x)):
            moved = state @ recurrent
            gates = _sigmoid(entry[step, :, :2 * HIDDEN] + moved[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(entry[step, :, 2 * HIDDEN:] + reset * moved[:, 2 * HIDDEN:])
            kept.append((state, update, reset, new, moved[:, 2 * HIDDEN:]))
            state = new + update * (state - new)
            states[step] = state
        return states, kept

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heed = states @ self.weights["attend"]
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", heed, states)
        return pooled @ self.weights["out"] + self.weights["bias"][0], heed, pooled

    def logits(self, x: np.ndarray) -> np.ndarray:
        ahead, back = self._read("ahead", x)[0], self._read("back", x[::-1])[0][::-1]
        return self._pool(np.concatenate([ahead, back], axis=2))[0]

    def gradients(self, x: np.ndarray, target: np.ndarray
                  ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean logistic loss over the windows, by backpropagation through time:
        for each weight, and for the inputs."""
        ahead, kept_ahead = self._read("ahead", x)
        back, kept_back = self._read("back", x[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        logit, heed, pooled = self._pool(states)
        error = (_sigmoid(logit) - target) / len(target)
        to_pooled = error[:, None] * self.weights["out"]
        to_heed = heed * (np.einsum("bh,tbh->tb", to_pooled, states)
                          - np.einsum("bh,bh->b", to_pooled, pooled))
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True),
                 "attend": np.einsum("tb,tbh->h", to_heed, states)}
        to_states = heed[..., None] * to_pooled + to_heed[..., None] * self.weights["attend"]
        found, to_x = self._read_back("ahead", x, kept_ahead, to_states[..., :HIDDEN])
        found_back, to_reversed = self._read_back(
            "back", x[::-1], kept_back, to_states[::-1, :, HIDDEN:])
        return grads | found | found_back, to_x + to_reversed[::-1]

    def _read_back(self, side: str, x: np.ndarray, kept: list, to_states: np.ndarray
                   ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        recurrent = self.weights[f"{side}_state"]
        to_recurrent, carried = np.zeros_like(recurrent), np.zeros_like(to_states[0])
        to_entry = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
        for step in range(len(x) - 1, -1, -1):
            state, update, reset, new, moved = kept[step]
            to_state = to_states[step] + carried
            to_new = to_state * (1 - update) * (1 - new * new)
            to_update = to_state * (state - new) * update * (1 - update)
            to_reset = to_new * moved * reset * (1 - reset)
            to_entry[step] = np.concatenate([to_update, to_reset, to_new], axis=1)
            to_moved = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            to_recurrent += state.T @ to_moved
            carried = to_state * update + to_moved @ recurrent.T
        return {f"{side}_in": np.tensordot(x, to_entry, ((0, 1), (0, 1))),
                f"{side}_bias": to_entry.sum(axis=(0, 1)),
                f"{side}_state": to_recurrent}, to_entry @ self.weights[f"{side}_in"].T


class Adam:
    """Updates named weights, in place of the old ones, by their gradients."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            step = self.mean[k] / (1 - 0.9 ** self.steps)
            size = np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-8
            self.weights[k] = (self.weights[k] - self.rate * step / size).astype(np.float32)
