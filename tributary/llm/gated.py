"""A small gated recurrent language model in numpy, with a class-factored softmax.

A word's probability is that of its class times its own within the class, so an output costs about twice the square
root of the vocabulary. Texts are read in step, one word of each at a time. The output layer works on a window of steps at once, and the
state is carried from window to window, so a text's likelihood covers all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in a class, state size, and steps over which errors are carried back.
CLASS_WORDS, STATE, WINDOW = 32, 16, 32


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedModel:
    """Predicts symbols 0 to len(counts) - 1; symbol 0 ends a text and stands before it.

    Symbols are classed in the given order, CLASS_WORDS each. The untrained model predicts every symbol by its count.
    """

    def __init__(self, counts: np.ndarray):
        rng = np.random.default_rng(7)
        self.size = len(counts)
        self.classes = -(-self.size // CLASS_WORDS)
        padded = np.full(self.classes * CLASS_WORDS, 1e-9)
        padded[:self.size] = counts + 0.5
        table = padded.reshape(self.classes, CLASS_WORDS)
        shapes = {"read": (self.size, 3 * STATE), "gates": (STATE, 2 * STATE), "fresh": (STATE, STATE),
                  "to_class": (STATE, self.classes), "to_word": (self.classes, STATE, CLASS_WORDS)}
        self.parts = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
        self.parts["to_word"][:] = 0
        self.parts["to_class"][:] = 0
        self.parts["class_bias"] = np.log(table.sum(axis=1) / table.sum()).astype(np.float32)
        self.parts["word_bias"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)

    def flat(self) -> np.ndarray:
        """All parameters as one row."""
        return np.concatenate([p.ravel() for p in self.parts.values()])

    def set_flat(self, values: np.ndarray) -> None:
        at = 0
        for name, part in self.parts.items():
            self.parts[name] = values[at:at + part.size].reshape(part.shape).astype(np.float32)
            at += part.size

    def _windows(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """The states of texts, longest first, window by window, with what is needed to carry errors back."""
        p = self.parts
        state = np.zeros((len(starts), STATE), np.float32)
        before = np.zeros(len(starts), np.int64)
        for begin in range(0, int(lengths.max(initial=0)), WINDOW):
            steps = []
            for step in range(begin, min(begin + WINDOW, int(lengths[0]))):
                n = int(np.searchsorted(-lengths, -step, side="left"))
                old, word = state[:n], before[:n]
                given = p["read"][word]
                gates = _sigmoid(given[:, :2 * STATE] + old @ p["gates"])
                keep, reset = gates[:, :STATE], gates[:, STATE:]
                inner = old @ p["fresh"]
                fresh = np.tanh(given[:, 2 * STATE:] + reset * inner)
                new = fresh + keep * (old - fresh)
                target = symbols[starts[:n] + step]
                steps.append((old, word, keep, reset, inner, fresh, new, target))
                state, before = state.copy(), before.copy()  # the steps keep the old ones
                state[:n], before[:n] = new, target
            yield steps

    def _by_class(self, target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        of = target // CLASS_WORDS
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(self.classes + 1))
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            yield k, order[bounds[k]:bounds[k + 1]]

    def score(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log-probability of each text, the symbols from its start on."""
        order, p = np.argsort(-lengths, kind="stable"), self.parts
        total = np.zeros(len(starts))
        for steps in self._windows(symbols, starts[order], lengths[order]):
            states, target = np.concatenate([s[6] for s in steps]), np.concatenate([s[7] for s in steps])
            found = _log_softmax(states @ p["to_class"] + p["class_bias"])[np.arange(len(target)), target // CLASS_WORDS].astype(np.float64)
            for k, rows in self._by_class(target):
                inner = _log_softmax(states[rows] @ p["to_word"][k] + p["word_bias"][k])
                found[rows] += inner[np.arange(len(rows)), target[rows] % CLASS_WORDS]
            text = np.concatenate([np.arange(len(s[7])) for s in steps])
            total += np.bincount(text, found, len(total))
        result = np.zeros(len(total))
        result[order] = total
        return result

    def gradients(self, steps: list[tuple]) -> dict[str, np.ndarray]:
        """How the window's log-probability changes with each parameter."""
        p = self.parts
        slope = {name: np.zeros_like(part) for name, part in p.items()}
        states, target = np.concatenate([s[6] for s in steps]), np.concatenate([s[7] for s in steps])
        miss = -np.exp(_log_softmax(states @ p["to_class"] + p["class_bias"]))
        miss[np.arange(len(target)), target // CLASS_WORDS] += 1
        slope["to_class"], slope["class_bias"] = states.T @ miss, miss.sum(axis=0)
        back = miss @ p["to_class"].T
        for k, rows in self._by_class(target):
            miss = -np.exp(_log_softmax(states[rows] @ p["to_word"][k] + p["word_bias"][k]))
            miss[np.arange(len(rows)), target[rows] % CLASS_WORDS] += 1
            slope["to_word"][k], slope["word_bias"][k] = states[rows].T @ miss, miss.sum(axis=0)
            back[rows] += miss @ p["to_word"][k].T
        ends = np.cumsum([len(s[7]) for s in steps])
        later = np.zeros((0, STATE), np.float32)
        read, words = [], []
        for (old, word, keep, reset, inner, fresh, new, _), end in zip(reversed(steps), reversed(ends.tolist()), strict=True):
            d = back[end - len(new):end].copy()
            d[:len(later)] += later
            d_fresh = d * (1 - keep) * (1 - fresh * fresh)
            d_inner = d_fresh * reset
            d_gates = np.concatenate([d * (old - fresh) * keep * (1 - keep), d_fresh * inner * reset * (1 - reset)], axis=1)
            slope["gates"] += old.T @ d_gates
            slope["fresh"] += old.T @ d_inner
            read.append(np.concatenate([d_gates, d_fresh], axis=1))
            words.append(word)
            later = d * keep + d_gates @ p["gates"].T + d_inner @ p["fresh"].T
        order = np.argsort(words := np.concatenate(words), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) > 0]))
        slope["read"][words[order][first]] = np.add.reduceat(np.concatenate(read)[order], first)
        return slope

    def learn(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rate: float = 0.01) -> None:
        """One pass over texts by truncated backpropagation; steps adapt to each parameter's past gradients."""
        order = np.argsort(-lengths, kind="stable")
        if not hasattr(self, "past"):
            self.past = {name: np.full(part.shape, 1e-2, np.float32) for name, part in self.parts.items()}
        for steps in self._windows(symbols, starts[order], lengths[order]):
            for name, slope in self.gradients(steps).items():
                self.past[name] += slope * slope
                self.parts[name] += 10 * rate * slope / np.sqrt(self.past[name])
