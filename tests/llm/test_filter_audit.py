"""The filter audit against applying five filters one after another; documents and labels are made up."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tieout.llm import filter_audit, term_matrix

RNG = np.random.default_rng(8)
VOCABULARY = [f"w{i}" for i in range(500)]


def _text(words, pool=500, end=""):
    return " ".join(RNG.choice(VOCABULARY[:pool], words)) + end


DOCS = [
    (1, None, "en"), (2, "", None), (3, "", ""), (4, _text(120), "en"), (5, _text(300, 20), "en"), (6, _text(120, end=" $"), "de"),
    (7, _text(110).upper(), "de"), (8, "SHOUT & run", "en"), (None, "SHOUT & run", "en"), (9, "SHOUT & run", "de"),
    (10, "twice", "en"), (10, "twice", "en"), (11, "twice", "de"), (12, _text(40_000), "en"), (13, "one\xa0word only", "en"),
    *[(100 + i, _text(int(RNG.integers(60, 200)), int(RNG.integers(50, 500))), "en") for i in range(30)],
    *[(200 + i, "a group of copies", "fr") for i in range(20)],
]
LABELS = [(4, 1, 0), (7, 0, 1), (8, 1, 1), (9, 1, None), (10, 1, 0), (10, 0, 0), (12, None, None), (201, 1, 0), (999, 1, 1), (None, 1, 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*d, "clash") for d in DOCS], "doc_id long, text string, lang string, same string").repartition(4)


def _fails(doc_id, text, everything):
    text = text or ""
    words = text.encode().split()
    smaller = [i for i, t, _ in everything if i is not None and (t or "") == text and doc_id is not None and i < doc_id]
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
             any(c in "#$%&*|" for c in text), bool(smaller)]
    return "".join(f for f, x in zip("ABCDE", tests) if x)


def test_every_order_equals_filtering_step_by_step(spark, docs):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(filter_audit.failed_filters(spark, docs), labels).collect()}
    good, toxic = ({i for i, *marks in LABELS if i is not None and marks[k] == 1} for k in (0, 1))
    rows = [(i, lang or "", _fails(i, t, DOCS)) for i, t, lang in DOCS]
    parts = {p for _, p, _ in rows}
    assert len(got) == len(parts) * 600
    removed_in_all = Counter()
    for part in parts:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[1] == part]
            for step, f in enumerate(order, 1):
                out = [r for r in left if f in r[2]]
                left = [r for r in left if f not in r[2]]
                removed_in_all[part, f] += len(out)
                r = got[part, "".join(order), step]
                failing = [x for x in rows if x[1] == part and f in x[2]]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(out), len(failing) - len(out))
                assert r.unique_fails == sum(x[2] == f for x in failing)
                assert (r.good_lost, r.toxic_lost) == (sum(x[0] in good for x in out), sum(x[0] in toxic for x in out))
    assert all(r.shapley == removed_in_all[part, order[step - 1]] for (part, order, step), r in got.items())


def test_empty_corpus_gives_no_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failed_filters(spark, docs.limit(0)), labels).count() == 0


@pytest.mark.parametrize("known", [1, 60, 1 << 18])
def test_matrix_holds_every_word_once(spark, docs, known):
    rows, others = term_matrix.term_matrix(spark, docs.select("doc_id", "text"), known)
    numbers = {r.term: bytes(r.word) for r in term_matrix.build_dictionary(spark, docs).collect()}
    assert sorted(numbers) == list(range(len(numbers))) and len(set(numbers.values())) == len(numbers)
    entries = Counter(r.n for r in others.collect())
    for r in rows.collect():
        assert len(set(r.terms)) == len(r.terms) == len(r.counts)
        entries.update(r.counts)
    assert entries == Counter(n for _, t, _ in DOCS for n in Counter((t or "").encode().split()).values())
    sums = term_matrix.word_counts(spark, docs, known).collect()
    want = Counter((i, len(w), len(set(w))) for i, w in ((i, (t or "").encode().split()) for i, t, _ in DOCS))
    assert Counter((r.doc_id, r.n_words, r.n_distinct) for r in sums) == want
