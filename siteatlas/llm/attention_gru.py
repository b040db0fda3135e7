"""A bidirectional gated recurrent network with attention pooling, in NumPy.

Inputs are sequences of words; a word is the sum of learned vectors of its
character n-grams and a learned vector of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8
VECTOR = 8


@dataclass
class Vocabulary:
    """Distinct words of some texts: the n-gram slots of word ``i`` are ``grams[offsets[i]:offsets[i + 1]]``."""

    grams: np.ndarray
    offsets: np.ndarray
    own: np.ndarray  # slot of the word itself


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentionGru:
    """``weights`` holds every learned array; index 0 of the last axis pair is the forward direction."""

    def __init__(self, gram_values: np.ndarray, word_values: np.ndarray, seed: int = 0):
        """The first component of each n-gram's and word's vector starts at the given values."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "gram": draw(len(gram_values), VECTOR, scale=0.02),
            "word": draw(len(word_values), VECTOR, scale=0.02),
            "into": draw(2, 2 * VECTOR, 3 * HIDDEN),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "loop": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN),
            "out": draw(2 * HIDDEN),
            "shift": np.zeros(1, np.float32),
        }
        self.weights["gram"][:, 0] = gram_values
        self.weights["word"][:, 0] = word_values

    def vectors(self, words: Vocabulary) -> np.ndarray:
        """Input vector of each word; one more, all zero, stands for padding."""
        out = np.zeros((len(words.own) + 1, 2 * VECTOR), np.float32)
        if len(words.own):
            out[:-1, :VECTOR] = np.add.reduceat(self.weights["gram"][words.grams], words.offsets[:-1])
            out[:-1, VECTOR:] = self.weights["word"][words.own]
        return out

    def _run(self, inputs: np.ndarray, tokens: np.ndarray, side: int, keep: list | None) -> np.ndarray:
        """Hidden states (steps, sequences, HIDDEN) of one direction."""
        steps = tokens.shape[1]
        projected = inputs @ self.weights["into"][side] + self.weights["bias"][side]
        loop, h = self.weights["loop"][side], np.zeros((len(tokens), HIDDEN), np.float32)
        states = np.empty((steps, len(tokens), HIDDEN), np.float32)
        for t in (range(steps) if side == 0 else range(steps - 1, -1, -1)):
            x, back = projected[tokens[:, t]], h @ loop
            gates = _sigmoid(x[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, update, reset, fresh, back[:, 2 * HIDDEN:]))
            h = h + update * (fresh - h)
            states[t] = h
        return states

    def logits(self, inputs: np.ndarray, tokens: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each row of ``tokens`` (indexes into ``inputs``)."""
        kept = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._run(inputs, tokens, side, kept[side]) for side in (0, 1)], axis=2)
        attention = np.exp(np.clip(states @ self.weights["look"], -30, 30))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if keep is not None:
            keep.update(runs=kept, states=states, attention=attention, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["shift"]

    def gradients(self, inputs: np.ndarray, tokens: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean logistic loss by weight, and by input vector."""
        w, keep = self.weights, {}
        error = (_sigmoid(self.logits(inputs, tokens, keep)) - labels) / len(labels)
        states, attention = keep["states"], keep["attention"]
        grads = {"out": keep["pooled"].T @ error, "shift": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_attention = np.einsum("tnh,nh->tn", states, to_pooled)
        to_look = attention * (to_attention - (attention * to_attention).sum(axis=0))
        grads["look"] = np.einsum("tn,tnh->h", to_look, states)
        to_states = attention[:, :, None] * to_pooled + to_look[:, :, None] * w["look"]
        to_inputs = np.zeros_like(inputs)
        grads |= {name: np.zeros_like(w[name]) for name in ("into", "bias", "loop")}
        for side in (0, 1):
            to_projected = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            to_h = np.zeros((len(tokens), HIDDEN), np.float32)
            for t, h, update, reset, fresh, back in reversed(keep["runs"][side]):
                to_h = to_h + to_states[t, :, side * HIDDEN:(side + 1) * HIDDEN]
                to_fresh = to_h * update * (1 - fresh * fresh)
                to_gates = np.concatenate([to_h * (fresh - h) * update * (1 - update),
                                           to_fresh * back * reset * (1 - reset)], axis=1)
                to_back = np.concatenate([to_gates, to_fresh * reset], axis=1)
                np.add.at(to_projected, tokens[:, t], np.concatenate([to_gates, to_fresh], axis=1))
                grads["loop"][side] += h.T @ to_back
                to_h = to_h * (1 - update) + to_back @ w["loop"][side].T
            grads["into"][side] = inputs.T @ to_projected
            grads["bias"][side] = to_projected.sum(axis=0)
            to_inputs += to_projected @ w["into"][side].T
        return grads, to_inputs

    def fit(self, words: Vocabulary, tokens: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 256,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam on shuffled batches; word and n-gram vectors move only where a batch uses them."""
        rng, padding = np.random.default_rng(seed), len(words.own)
        small = [n for n in self.weights if n not in ("gram", "word")]
        mean = {n: np.zeros_like(self.weights[n]) for n in small}
        square = {n: np.zeros_like(self.weights[n]) for n in small}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(tokens))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                used, own = np.unique(tokens[rows], return_inverse=True)
                used = used[used != padding]
                sizes = np.diff(words.offsets)[used]
                places = np.repeat(words.offsets[used] - np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64), sizes) + np.arange(sizes.sum())
                part = Vocabulary(words.grams[places], np.r_[0, np.cumsum(sizes)].astype(np.int64), words.own[used])
                own = own.reshape(len(rows), -1)  # the largest index is padding, if there is any
                grads, to_inputs = self.gradients(self.vectors(part), own, labels[rows])
                step += 1
                for name in small:
                    mean[name] += 0.1 * (grads[name] - mean[name])
                    square[name] += 0.001 * (grads[name] ** 2 - square[name])
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                np.add.at(self.weights["gram"], part.grams, -20 * rate * np.repeat(to_inputs[:-1, :VECTOR], sizes, axis=0))
                np.add.at(self.weights["word"], part.own, -20 * rate * to_inputs[:-1, VECTOR:])
