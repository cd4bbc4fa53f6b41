"""Periodic runs against a search that tries every period at every word; all texts are made up."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm import jobs, periodic_runs


def _all_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start:i + q]
            if len(run) >= max(6, 4 * q) and all(any(a != b for a, b in zip(run, run[p:])) for p in range(1, q)):
                found.add((start, len(run), q))
            i += 1
    return sorted(found)


def _found(words):
    return [tuple(r) for r in next(periodic_runs.runs_of([words])).tolist()]


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 9)), max_size=7))
def test_runs_equal_a_full_search(parts):
    words = [c.encode() for part, times in parts for c in part * times]
    assert _found(words) == _all_runs(words)


def test_symbols_beyond_one_prime_stay_exact():
    # Squared differences here exceed the first modulus, so its zeros alone would not do.
    x = np.random.default_rng(3).integers(0, 60_000, 5000)
    x[1000:1800] = np.tile(x[1000:1100], 8)
    x[-1] = 40_000_000
    assert periodic_runs.find_runs(x).tolist() == [[1000, 800, 100]]


@pytest.mark.parametrize("prime, root", periodic_runs.PRIMES)
def test_convolution_gives_squared_differences(prime, root):
    rows = np.random.default_rng(4).integers(0, 1000, (3, 16))
    want = [[int(((r[:8] - r[d:d + 8]) ** 2).sum()) % prime for d in range(1, 9)] for r in rows]
    assert periodic_runs.mismatches(rows, prime, root).tolist() == want


TEXTS = [
    None, "", " \n", "one two three", "na " * 40, "x y " * 3 + "z", "a b c " * 9 + "d " + "e f " * 8, "A a " * 5,
    " ".join(map(str, range(300))) * 5, "spam eggs " * 60_000, "na " * 40, "ha\xa0ha " * 6, "a a a a a a b " * 5,
]


def test_job_digests_follow_from_the_runs(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in jobs.run_digests(docs.repartition(3)).collect()}
    assert len(rows) == len(TEXTS) and jobs.run_digests(docs.limit(0)).count() == 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        runs = _all_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        r = rows[i]
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *best)
        assert r.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert r.collapsed_sha256 == digest(b" ".join(w for k, w in enumerate(words) if k not in gone).decode())


def test_texts_of_one_batch_share_no_run(monkeypatch):
    texts = [[b"a"] * n for n in (3, 3, 0, 7, 2, 6)]
    for size in (1, 8, 1 << 20):
        monkeypatch.setattr(periodic_runs, "GROUP_WORDS", size)
        assert [r.tolist() for r in periodic_runs.runs_of(texts)] == [[], [], [], [[0, 7, 1]], [], [[0, 6, 1]]]
