"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads a word's bytes from both ends and gives every byte a probability for each
class. Training is backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np

SPAN = 24  # bytes read at once; longer words are read in several spans
HIDDEN = 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def spans_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words as rows of up to ``SPAN``, their lengths, and the word of each row."""
    parts = [(i, word[at:at + SPAN]) for i, word in enumerate(words) for at in range(0, len(word), SPAN)]
    lengths = np.array([len(part) for _, part in parts], np.int64)
    data = np.frombuffer(b"".join(part.ljust(SPAN, b"\0") for _, part in parts), np.uint8).reshape(-1, SPAN)
    return data, lengths, np.array([i for i, _ in parts], np.int64)


class ByteGRU:
    def __init__(self, classes: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * (0.3 if len(shape) > 1 else 0)).astype(np.float32)

        self.weights = {"out": normal(2 * HIDDEN, classes), "bias": normal(classes)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": normal(256, 3 * HIDDEN), f"{way}_gates": normal(HIDDEN, 2 * HIDDEN),
                             f"{way}_new": normal(HIDDEN, HIDDEN)}

    def _run(self, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, rows, HIDDEN) of one direction; ``keep`` gets what training needs."""
        inputs, gates, new = (self.weights[f"{way}_{k}"] for k in ("in", "gates", "new"))
        state = np.zeros((len(data), HIDDEN), np.float32)
        states = np.empty((data.shape[1], len(data), HIDDEN), np.float32)
        for t in range(data.shape[1]):
            x = inputs[data[:, t]]
            g = sigmoid(x[:, :2 * HIDDEN] + state @ gates)
            update, reset = g[:, :HIDDEN], g[:, HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ new)
            if keep is not None:
                keep.append((state, update, reset, fresh))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    @staticmethod
    def _mirror(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Index that turns each row's first ``lengths`` places around."""
        t = np.arange(data.shape[1])
        return np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        out = self.weights["out"]
        scores = ahead @ out[:HIDDEN] + back @ out[HIDDEN:] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def label_bytes(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, rows, classes) of every byte."""
        data = data[:, :int(lengths.max(initial=1))]
        mirror = self._mirror(data, lengths)
        back = self._run("back", np.take_along_axis(data, mirror, 1))
        return self._probabilities(self._run("ahead", data), np.take_along_axis(back, mirror.T[:, :, None], 0))

    def gradients(self, data: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross entropy over all bytes, and its gradient by backpropagation through time."""
        data = data[:, :int(lengths.max())]
        mirror = self._mirror(data, lengths)
        turned, kept = np.take_along_axis(data, mirror, 1), {"ahead": [], "back": []}
        ahead = self._run("ahead", data, kept["ahead"])
        back = np.take_along_axis(self._run("back", turned, kept["back"]), mirror.T[:, :, None], 0)
        error = self._probabilities(ahead, back)
        mask = (np.arange(data.shape[1])[:, None] < lengths) / lengths.sum()
        rows = np.arange(len(data))
        loss = float(-(np.log(error[:, rows, labels] + 1e-9) * mask).sum())
        error[:, rows, labels] -= 1
        error = (error * mask[:, :, None]).astype(np.float32)
        out = self.weights["out"]
        grads = {"out": np.concatenate([np.tensordot(s, error, ((0, 1), (0, 1))) for s in (ahead, back)]),
                 "bias": error.sum(axis=(0, 1))}
        for way, seen, part in (("ahead", data, out[:HIDDEN]), ("back", turned, out[HIDDEN:])):
            down = error @ part.T
            if way == "back":
                down = np.take_along_axis(down, mirror.T[:, :, None], 0)
            grads |= self._backward(way, seen, kept[way], down)
        return loss, grads

    def _backward(self, way: str, data: np.ndarray, kept: list, down: np.ndarray) -> dict:
        gates, new = self.weights[f"{way}_gates"], self.weights[f"{way}_new"]
        d_in = np.zeros_like(self.weights[f"{way}_in"])
        d_gates, d_new = np.zeros_like(gates), np.zeros_like(new)
        d_state = np.zeros((len(data), HIDDEN), np.float32)
        for t in range(data.shape[1] - 1, -1, -1):
            state, update, reset, fresh = kept[t]
            d_state = d_state + down[t]
            d_fresh = d_state * (1 - update) * (1 - fresh * fresh)
            d_reset_state = d_fresh @ new.T
            d_g = np.concatenate([d_state * (state - fresh) * update * (1 - update),
                                  d_reset_state * state * reset * (1 - reset)], axis=1)
            d_new += (reset * state).T @ d_fresh
            d_gates += state.T @ d_g
            np.add.at(d_in, data[:, t], np.concatenate([d_g, d_fresh], axis=1))
            d_state = d_state * update + d_reset_state * reset + d_g @ gates.T
        return {f"{way}_in": d_in, f"{way}_gates": d_gates, f"{way}_new": d_new}

    def train(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray, steps: int = 500, rows: int = 512,
              rate: float = 0.01, seed: int = 2) -> float:
        """Fit to labelled words, drawn in proportion to ``weights``; returns the last mean loss."""
        rng = np.random.default_rng(seed)
        data, lengths, owner = spans_of(words)
        chance = weights[owner] / weights[owner].sum()
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        recent = 0.0
        for step in range(1, steps + 1):
            some = rng.choice(len(data), rows, p=chance)
            loss, grads = self.gradients(data[some], lengths[some], labels[owner[some]])
            recent = loss if step == 1 else 0.95 * recent + 0.05 * loss
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9 ** step) / scale).astype(np.float32)
        return recent
