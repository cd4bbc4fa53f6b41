"""Periodic runs: stretches of a text in which the same few words repeat over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tieout.llm.common import strings

LEAST, TIMES = 6, 4
# Primes with a primitive root; each has a root of unity of order 2**25.
PRIMES = ((2013265921, 31), (469762049, 3), (167772161, 3))
GROUP_WORDS, CELLS = 1 << 20, 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


@lru_cache(maxsize=256)
def _powers(prime: int, root: int, half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half`` (or of its inverse)."""
    base = pow(root, (prime - 1) // (2 * half), prime)
    base = pow(base, prime - 2, prime) if inverse else base
    out = np.ones(1, dtype=np.uint64)
    while len(out) < half:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


def _transform(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    p, half = np.uint64(prime), rows.shape[1] // 2
    while half:
        v = rows.reshape(len(rows), -1, 2, half)
        low, high = v[:, :, 0], v[:, :, 1]
        rows = np.stack([(low + high) % p, (low + p - high) * _powers(prime, root, half, False) % p], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _restore(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Inverse of ``_transform``."""
    p, size, half = np.uint64(prime), rows.shape[1], 1
    while half < size:
        v = rows.reshape(len(rows), -1, 2, half)
        low, high = v[:, :, 0], v[:, :, 1] * _powers(prime, root, half, True) % p
        rows = np.stack([(low + high) % p, (low + p - high) % p], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, prime - 2, prime)) % p


def mismatches(windows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Sum of squared differences, modulo ``prime``, between the first half of each row and the row ``d`` symbols on.

    Column ``d - 1`` stands for distance ``d``, from 1 to half the row's length.
    """
    p, size = np.uint64(prime), windows.shape[1] // 2
    rows = windows.astype(np.uint64) % p
    block = np.zeros_like(rows)
    block[:, :size] = rows[:, size - 1::-1]
    both = _restore(_transform(rows, prime, root) * _transform(block, prime, root) % p, prime, root)[:, size:]
    # Distance ``size`` ends at the row's last symbol, one before it the others.
    sums = np.cumsum(rows * rows % p, axis=1)
    own = sums[:, size - 1:size]
    return (own + (sums[:, size:] - sums[:, :size]) + np.uint64(2) * (p - both)) % p


def _recurrences(x: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` symbols that recur within ``size`` symbols, each with the smallest such distance.

    The sum of squared differences is below the product of the primes used, so
    it is zero exactly when it is zero modulo each of them.
    """
    largest, found = size * (int(x.max()) + 1) ** 2, []
    for lo in range(0, len(starts), max(1, CELLS // (2 * size))):
        at, product, zero = starts[lo:lo + max(1, CELLS // (2 * size))], 1, None
        for prime, root in PRIMES:
            now = mismatches(x[at[:, None] + np.arange(2 * size)], prime, root) == 0
            zero = now if zero is None else zero & now
            hit = zero.any(axis=1)
            at, zero, product = at[hit], zero[hit], product * prime
            if product > largest or not len(at):
                break
        found.append((at, zero.argmax(axis=1) + 1))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many symbols two stretches share from their start."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        same = a[done:done + step][:most - done] == b[done:done + step][:most - done]
        if not same.all():
            return done + int(same.argmin())
        done, step = done + len(same), 2 * step
    return most


def find_runs(x: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``(start, length, period)`` of every run in the symbols ``x`` (whole numbers from 0), by start, then period.

    A run has its smallest period ``q`` throughout, holds at least
    ``max(LEAST, TIMES * q)`` symbols and can't be extended.  ``longest`` limits
    the length of runs to look for, where ``x`` joins texts that share no run.

    For each power of two ``size`` there are blocks of that many symbols, each
    starting half a block after the one before.  A run with a period from
    ``size / 2`` to ``size`` holds one of them together with its next
    occurrence, and as the block is no shorter than the period, that occurrence
    is exactly one period on.  Convolution finds it; the run is then extended
    from there.  Only blocks whose symbols all recur within ``size`` symbols are
    convolved, and not those inside a run that is already known.
    """
    longest, n = longest or len(x), len(x)
    order = np.argsort(x, kind="stable")
    again = x[order[1:]] == x[order[:-1]]
    gaps = np.full(n, n + 1)
    gaps[order[:-1][again]] = (order[1:] - order[:-1])[again]
    padded = None
    found: set[tuple[int, int, int]] = set()
    size = 2
    while 2 * size <= max(longest, LEAST) and len(gaps) > 1:
        half = size // 2
        starts = np.flatnonzero(np.maximum(gaps[:-1], gaps[1:]) <= size) * half
        if found and len(starts):
            begins, ends = np.array(sorted((s, e - q) for s, e, q in found)).T
            reach = np.maximum.accumulate(ends)
            before = np.searchsorted(begins, starts, side="right") - 1
            starts = starts[(before < 0) | (starts + size > reach[before])]
        if len(starts):
            if padded is None or len(padded) < n + 2 * size:
                padded = np.concatenate([x, np.full(n + 2 * size, x.max() + 1)])
            at, period = _recurrences(padded, starts, size)
            order = np.lexsort((at, period))
            at, period = at[order], period[order]
            # Neighbouring blocks with one period lie in one run.
            cuts = np.flatnonzero((np.diff(at) != half) | (np.diff(period) != 0)) + 1
            for own, same in zip(np.split(at, cuts), np.split(period, cuts), strict=True):
                if not len(own):
                    continue
                lo, hi, q = int(own[0]), int(own[-1]) + size, int(same[0])
                hi += _agreeing(x[hi:], x[hi + q:]) + q
                lo -= _agreeing(x[:lo][::-1], x[:lo + q][::-1])
                found.add((lo, hi, q))
        gaps = np.maximum(gaps[:len(gaps) // 2 * 2:2], gaps[1::2])
        size *= 2
    runs = sorted((s, e - s, q) for s, e, q in found if e - s >= max(LEAST, TIMES * q))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def _groups(texts: list[list[bytes]]) -> Iterator[range]:
    """Neighbouring texts with about ``GROUP_WORDS`` words together."""
    start, size = 0, 0
    for i, words in enumerate(texts):
        size += len(words)
        if size >= GROUP_WORDS:
            yield range(start, i + 1)
            start, size = i + 1, 0
    yield range(start, len(texts))


def runs_of(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text, given as its words."""
    for group in _groups(texts):
        # Texts are joined with a symbol after each that stands nowhere else.
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        x = np.fromiter((numbers[w] for i in group for w in [*texts[i], i]), dtype=np.int64)
        ends = np.cumsum([len(texts[i]) + 1 for i in group])
        runs = find_runs(x, max((len(texts[i]) for i in group), default=0)) if len(x) else np.zeros((0, 3), np.int64)
        bounds = np.searchsorted(runs[:, 0], ends)
        for end, i, lo, hi in zip(ends, group, [0, *bounds], bounds, strict=False):
            yield runs[lo:hi] - [end - len(texts[i]) - 1, 0, 0]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside all runs and in the first period of those that no other run repeats."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs``.

    Words are cut at ASCII white space and compare exactly; NULL and empty texts
    have none.  ``runs`` are all runs (see ``find_runs``) by start, then period,
    with words numbered from 0.  ``collapsed`` is the text with one period left
    of each run, its words joined by one blank.  There is no shuffle.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [(t or "").encode("utf-8", "replace").split() for t in b.text]
            runs = list(runs_of(texts))
            yield pd.DataFrame({
                "doc_id": b.doc_id.astype("Int64"), "n_words": [len(t) for t in texts],
                "runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()] for own in runs],
                "collapsed": strings([b" ".join(without_repeats(t, own)).decode() for t, own in zip(texts, runs, strict=True)]),
            })

    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
