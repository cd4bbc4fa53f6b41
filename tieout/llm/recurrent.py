"""A small gated recurrent language model in numpy with a class-factored softmax."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

GROUP = 64
WINDOW = 64
STREAMS = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _within_exp(weights: np.ndarray) -> bool:
    """Whether scores of states, which lie between -1 and 1, are small enough to be raised to e as they are."""
    return float(np.abs(weights).sum(axis=-2).max()) < 60


class RecurrentModel:
    """Predicts a token's class, and within the first ``heads`` classes the token itself.

    Tokens 0 to ``heads * GROUP - 1`` belong to class ``token // GROUP``.  Each
    later token is a class of its own.  The state after a document's last token
    is dropped: every document starts from zero and from token ``end``.
    """

    def __init__(self, heads: int, others: int, end: int, hidden: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.heads, self.end, self.hidden = heads, end, hidden
        self.weights = {
            "enter": draw(heads * GROUP + others, 3 * hidden), "recur": draw(hidden, 3 * hidden),
            "classes": draw(hidden + 1, heads + others), "words": draw(heads, hidden + 1, GROUP),
        }

    def start_from(self, counts: np.ndarray) -> None:
        """Set output biases so that the untrained model gives tokens their share in ``counts``."""
        logs = np.log(counts[:self.heads * GROUP] + 0.5).reshape(self.heads, GROUP)
        self.weights["words"][:, -1] = logs - logs.mean(axis=1, keepdims=True)
        whole = np.concatenate([np.exp(logs).sum(axis=1), counts[self.heads * GROUP:] + 0.5])
        self.weights["classes"][-1] = np.log(whole / whole.sum())

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.heads * GROUP, tokens // GROUP, tokens - self.heads * (GROUP - 1))

    def _run(self, before: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: bool = False):
        """States over a window of preceding tokens ``before (steps, streams)``; ``fresh`` marks document starts."""
        enter, recur, h = self.weights["enter"], self.weights["recur"], self.hidden
        states, parts = np.empty((*before.shape, h + 1), dtype=np.float32), []
        states[..., -1] = 1
        for t in range(len(before)):
            if fresh[t].any():
                state = state * ~fresh[t][:, None]
            a, u = enter[before[t]], state @ recur
            gates = _sigmoid(a[:, :2 * h] + u[:, :2 * h])
            z, r = gates[:, :h], gates[:, h:]
            n = np.tanh(a[:, 2 * h:] + r * u[:, 2 * h:])
            if keep:
                parts.append((state, z, r, n, u[:, 2 * h:]))
            state = n + z * (state - n)
            states[t, :, :h] = state
        return states, state, parts

    def _predict(self, states: np.ndarray, tokens: np.ndarray, grads: dict | None = None):
        """Natural-log probability of each token given its state; with ``grads``, also fill them and give d(states)."""
        classes = self.classes_of(tokens)
        rows = np.arange(len(tokens))
        scores = states @ self.weights["classes"]
        if not _within_exp(self.weights["classes"]):
            scores -= scores.max(axis=1, keepdims=True)
        logs = scores[rows, classes]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        logs = logs - np.log(total)
        back = None
        if grads is not None:
            scores /= total[:, None]
            scores[rows, classes] -= 1
            grads["classes"] += states.T @ scores
            back = scores @ self.weights["classes"].T
        order, small = np.argsort(classes.astype(np.int16), kind="stable"), _within_exp(self.weights["words"])
        bounds = np.searchsorted(classes[order], np.arange(self.heads + 1))
        for c in range(self.heads):
            at = order[bounds[c]:bounds[c + 1]]
            if not len(at):
                continue
            own, within, words = states[at], tokens[at] - c * GROUP, self.weights["words"][c]
            scores = own @ words
            if not small:
                scores -= scores.max(axis=1, keepdims=True)
            picked = scores[np.arange(len(at)), within]
            np.exp(scores, out=scores)
            total = scores.sum(axis=1)
            logs[at] += picked - np.log(total)
            if grads is not None:
                scores /= total[:, None]
                scores[np.arange(len(at)), within] -= 1
                grads["words"][c] += own.T @ scores
                back[at] += scores @ words.T
        return logs, back

    def fit(self, docs: list[np.ndarray], passes: int = 2, window: int = 32, streams: int = 128,
            rate: float = 0.008) -> None:
        """Adam steps on truncated backpropagation: state runs on from window to window, gradients don't.

        The streams are stretches of the joined documents, fewer for a short text so
        that there are steps enough.  They overlap by a token where needed, so that
        every token is learned from.
        """
        tokens = np.concatenate([[self.end], *docs]).astype(np.int64)
        size = len(tokens) - 1
        if not size:
            return
        streams = min(streams, math.ceil(math.sqrt(size / window)))
        length = -(-size // streams)
        at = np.arange(length)[:, None] + np.arange(streams) * (size - length) // max(streams - 1, 1)
        before, tokens = tokens[at], tokens[at + 1]
        fresh, h = before == self.end, self.hidden
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for turn in range(passes):
            state = np.zeros((streams, h), dtype=np.float32)
            for lo in range(0, length, window):
                x, new = before[lo:lo + window], fresh[lo:lo + window]
                grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
                states, state, parts = self._run(x, new, state, keep=True)
                _, back = self._predict(states.reshape(-1, h + 1), tokens[lo:lo + window].ravel(), grads)
                back = back.reshape(*x.shape, h + 1)[..., :h]
                entered, carry = np.empty((*x.shape, 3 * h), dtype=np.float32), np.zeros_like(state)
                passed, recur = np.empty_like(entered), self.weights["recur"].T.copy()
                for t in range(len(x) - 1, -1, -1):
                    old, z, r, n, u = parts[t]
                    d = back[t] + carry
                    rest = d * (1 - z)
                    dn = rest * (1 - n * n)
                    into, through = entered[t], passed[t]
                    np.multiply(rest * (old - n), z, out=into[:, :h])
                    np.multiply(dn * u, r * (1 - r), out=into[:, h:2 * h])
                    into[:, 2 * h:] = dn
                    through[:, :2 * h] = into[:, :2 * h]
                    np.multiply(dn, r, out=through[:, 2 * h:])
                    carry = d * z + through @ recur
                    if new[t].any():
                        carry *= ~new[t][:, None]
                grads["recur"] += np.concatenate([p[0] for p in parts]).T @ passed.reshape(-1, 3 * h)
                order = np.argsort(x, axis=None, kind="stable")
                own = x.ravel()[order]
                first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                grads["enter"][own[first]] = np.add.reduceat(entered.reshape(-1, 3 * h)[order], first, axis=0)
                step += 1
                pace = rate * (1 - turn / passes) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                for k, g in grads.items():
                    # In place, as these arrays are large next to a window's.
                    g *= 0.1 / x.size
                    mean[k] *= 0.9
                    mean[k] += g
                    g *= g
                    square[k] *= 0.99
                    square[k] += g
                    np.sqrt(square[k], out=g)
                    g += 1e-6
                    np.divide(mean[k], g, out=g)
                    g *= pace
                    self.weights[k] -= g

    def _learned_from(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        """How many of the tokens in ``counts`` each of the weights has learned from."""
        classes = counts[:self.heads * GROUP].reshape(self.heads, GROUP).sum(axis=1)
        return {"enter": counts[:, None], "recur": counts.sum(), "classes": counts.sum(), "words": classes[:, None, None]}

    def weighed(self, counts: np.ndarray) -> np.ndarray:
        """``counts`` and the weights times the tokens they learned from, as one vector to be summed over models."""
        sizes = self._learned_from(counts)
        return np.concatenate([counts, *[(w * sizes[k]).ravel() for k, w in self.weights.items()]])

    def average(self, total: np.ndarray) -> None:
        """Take the mean of the models whose ``weighed`` vectors add up to ``total``; what none learned stays."""
        at = len(self.weights["enter"])
        sizes = self._learned_from(total[:at])
        for k, w in self.weights.items():
            sums, at = total[at:at + w.size].reshape(w.shape), at + w.size
            self.weights[k] = np.where(sizes[k] > 0, sums / np.maximum(sizes[k], 1), w).astype(np.float32)

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Natural-log probability of each whole document; longer ones run on alone when the others have ended."""
        total = np.zeros(len(docs))
        for rows in self._batches(docs):
            sizes = np.array([len(docs[i]) for i in rows])
            state = np.zeros((len(rows), self.hidden), dtype=np.float32)
            last = np.full(len(rows), self.end)
            for lo in range(0, int(sizes[0]), WINDOW):
                live = int((sizes > lo).sum())
                steps = min(WINDOW, int(sizes[0]) - lo)
                tokens = np.full((steps, live), self.end)
                for j in range(live):
                    part = docs[rows[j]][lo:lo + steps]
                    tokens[:len(part), j] = part
                before = np.vstack([last[None, :live], tokens[:-1]])
                fresh = np.zeros(before.shape, dtype=bool)
                states, state, _ = self._run(before, fresh, state[:live])
                real = np.arange(lo, lo + steps)[:, None] < sizes[None, :live]
                logs, _ = self._predict(states[real], tokens[real])
                total[rows[:live]] += np.bincount(np.nonzero(real)[1], logs, live)
                last = tokens[-1]
        return total

    @staticmethod
    def _batches(docs: list[np.ndarray]) -> Iterator[np.ndarray]:
        order = np.argsort([-len(d) for d in docs], kind="stable")
        for i in range(0, len(order), STREAMS):
            yield order[i:i + STREAMS]
