"""Corpus operators against plain recounts on small made-up rows.

The texts hold NULLs, empty and very long ones, repeats and repeated ids.
"""

import base64
import hashlib
import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tieout.llm import (boosting, decontaminate, exact_dedup, language_model, licenses, line_dedup, packing, quality,
                        recurrent, sharding, simhash, warc)
from tieout.llm.license_texts import TEXTS

RNG = np.random.default_rng(5)
VOCABULARY = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(RNG.choice(VOCABULARY, 30))


def _prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


LONG = _prose(30_000)
ROWS = [
    (1, "Hello World, hello WORLD"), (2, "hello world, hello world"), (3, None), (4, ""), (5, "É Hello"),
    (6, "é hello"), (7, LONG), (8, LONG.upper()), (9, LONG + "x"), (9, "same id, other text"), (10, "one"), (10, "one"),
    (None, "no id at all here"), (11, " \n\t"), (12, "one page <|endoftext|> and the next"), *[(100 + i, _prose(60)) for i in range(40)],
    *[(200 + i, f"a line that several documents share\n{_prose(8)}\n  A LINE that several documents share ") for i in range(5)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _lower(text):
    return (text or "").encode().lower().decode()


def test_differencing_beats_largest_first():
    sizes = [int(x) for x in RNG.integers(1, 10_000, 300)]
    sums = np.bincount(sharding.differencing(sizes, 7), sizes, 7)
    greedy = np.zeros(7)
    for s in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += s
    assert np.ptp(sums) <= np.ptp(greedy) and sharding.differencing([], 3) == []


def test_shards_keep_equal_texts_together(spark, docs, empty):
    rows = sharding.balanced_shards(spark, docs, shards=4).collect()
    assert len(rows) == len(ROWS)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    places = {r.doc_id: r.shard for r in rows}
    assert places[3] == places[4] and len({r.shard for r in rows if r.doc_id == 10}) == 1
    assert sharding.balanced_shards(spark, empty, shards=4).count() == 0


def test_exact_duplicates_equal_a_recount(spark, docs, empty):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[_lower(text)].append(i)
    rows = exact_dedup.exact_duplicates(spark, docs).collect()
    want = Counter((i, max((x for x in groups[_lower(t)] if x is not None), default=None), len(groups[_lower(t)]),
                    hashlib.sha256(_lower(t).encode()).hexdigest()) for i, t in ROWS)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0


def test_blocks_that_share_a_slot_get_different_names(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: F.lit(1 << 20).cast("long"))
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c")], "id int, block string")
    names = {r.id: r.name for r in exact_dedup._named(spark, rows, "block").collect()}
    assert names[1] == names[3] and len(set(names.values())) == 3


def test_fingerprint_equals_a_bit_by_bit_count():
    text = _prose(50)
    words = text.split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(48)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 48)
    assert simhash.fingerprint_of(text) % 2**64 == want
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0
    assert simhash.fingerprint_of("A b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_pairs_equal_all_pairs_compared(spark, bits):
    prints = [int(x) for x in RNG.integers(-2**63, 2**63 - 1, 60)] + [0, -1]
    for f in list(prints):
        flips = RNG.choice(64, 3, replace=False)
        for n in (1, 2, 3):
            g = f % 2**64
            for b in flips[:n]:
                g ^= 1 << int(b)
            prints.append(g - 2**64 if g >= 2**63 else g)
    prints = sorted(set(prints))
    near = lambda a, b: bin((a ^ b) % 2**64).count("1") <= bits
    want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and near(a, b)}
    table = spark.createDataFrame(list(enumerate(prints)), "id long, f long")
    assert {(r.a, r.b) for r in simhash.close_pairs(table, bits).collect()} == want


def test_unrelated_fingerprints_rarely_share_a_cell(spark):
    prints = [(i, int(f)) for i, f in enumerate(RNG.integers(-2**63, 2**63 - 1, 20000))]
    cells = simhash._cells(spark.createDataFrame(prints, "id long, f long"), 2)
    met = cells.groupBy("plane", "cell").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert met <= 60  # about 16 of 200 million pairs are expected


def test_near_duplicates_name_the_smallest_id(spark, docs, empty):
    rows = simhash.near_duplicates(spark, docs).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ROWS) and found[2] == 1 and found[8] == 7 and found[4] == found[11] == 3
    assert next(r for r in rows if r.doc_id is None).component_id is None
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_boosting_learns_held_out_rows_and_odd_inputs():
    x = RNG.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = boosting.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert boosting.fit(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_every_text(spark, docs, empty):
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.score(F.col("text"), model)).collect()]
    assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)
    assert empty.select(quality.score(F.col("text"), quality.train(empty, labels))).count() == 0


def test_repeated_lines_equal_a_recount(spark, docs, empty):
    key = lambda line: _lower(line.strip(line_dedup.SPACE))
    own = defaultdict(set)
    for i, text in ROWS:
        for line in (text or "").split("\n"):
            own[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(own[k]) >= 3 and max(x for x in own[k] if x is not None) != i
    want = Counter((i, "\n".join(x for x in (t or "").split("\n") if not gone(i, key(x))), (t or "").count("\n") + 1)
                   for i, t in ROWS)
    for bits in (28, 16):
        rows = line_dedup.drop_repeated_lines(spark, docs, max_log_bits=bits).collect()
        assert Counter((r.row.doc_id, r.text, r.n_lines) for r in rows) == want
        assert sum(r.n_dropped for r in rows) == 8
    assert line_dedup.drop_repeated_lines(spark, empty).count() == 0


def test_pieces_rebuild_every_document(spark, docs, empty):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, packing.default_tokenizer(), capacity=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    padded = sum(256 - sum(n for _, n in p) for p in sequences.values())
    assert padded < 0.02 * 256 * len(sequences)
    for i, text in ROWS:
        if i not in (9, 10):
            assert [t for _, ids in sorted(texts[i]) for t in ids] == exact.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack(empty, packing.default_tokenizer()).count() == 0


def test_the_added_token_is_one_id():
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bpe = packing.load_tokenizer(packing.default_tokenizer())
    # Made-up texts around the marker.
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n b", "<|endoftext| >", "x  <|endoftext|>  "):
        ids = bpe.encode(text, allowed_special=set(packing.ADDED), disallowed_special=())
        assert ids == exact.encode(text, add_special_tokens=False).ids


def test_packing_takes_very_long_white_space(spark):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000 + "end", "start" + "\n" * 2_000_000]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.default_tokenizer()).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        want = np.array([*exact.encode(text, add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert b"".join(ids for _, ids in pieces) == want


def test_texts_that_share_an_id_stay_apart(spark):
    rows = [(1, _prose(50)), (9, _prose(50)), (9, _prose(50)), (4, _prose(50)), (None, _prose(50))]
    rows += [(5, rows[1][1]), (6, rows[2][1])]
    found = simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(
        [(1, 1), (9, 5), (9, 6), (4, 4), (None, None), (5, 5), (6, 6)])


def test_archives_give_back_what_was_written(spark):
    rows = [(3, "http://a.example/ü x", "<p>é</p>"), (1, None, None), (2, "", ""), (5, "http://a.example", "<p>é</p>"),
            (4, "http://b.example", LONG), (6, "http://c.example", "<p>é</p>")]
    folder = "file://" + tempfile.mkdtemp(prefix="warc-")
    index = warc.write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert index.count() == 6
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    first = {"": 1, "<p>é</p>": 3, LONG: 4}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        lead = first[html or ""]
        assert got[i].refers_to == (None if lead == i else lead) and got[i].payload == (raw if lead == i else None)
    some = warc.read_records(index.filter("page_id = 4"), folder).collect()
    assert [r.page_id for r in some] == [4]
    assert warc.read_records(index.limit(0), folder).count() == 0


def test_benchmark_items_are_found_despite_replaced_words(spark, docs, empty):
    words = PASSAGE.split()
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    far = [w if i % 2 else "other" for i, w in enumerate(words)]
    leaks = [(1, _prose(20) + " " + PASSAGE.upper()), (2, " ".join(changed)), (3, " ".join(far)), (4, None), (5, ""),
             (None, PASSAGE), (6, _prose(500)), (1, "repeated id")]
    items = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(
        spark, spark.createDataFrame(leaks, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7), (None, 7)}
    assert next(r.start for r in found if r.doc_id == 1) >= 20
    assert decontaminate.benchmark_overlaps(spark, empty, items).count() == 0
    assert decontaminate.benchmark_overlaps(spark, docs, items.limit(0)).count() == 0


def test_every_seed_set_survives_three_replaced_words_of_fifteen():
    from itertools import combinations
    for bad in combinations(range(15), 3):
        assert any(not {i + d for d in seed} & set(bad) for seed in decontaminate.SEEDS for i in range(15 - seed[-1]))


@pytest.mark.parametrize("size", range(5, 16))
def test_items_of_any_length_are_found_whatever_words_are_replaced(size):
    from itertools import combinations
    seeds = decontaminate.SEEDS + (decontaminate.SHORT_SEEDS if size < decontaminate.SHORT else ())
    for bad in combinations(range(size), size // 5):
        assert any(not {i + d for d in seed} & set(bad) for seed in seeds for i in range(size - seed[-1]))


def test_short_items_are_found(spark):
    items = [(1, "what is up"), (2, "five words are this item"), (3, "Yes!"), (4, "one two three four five six seven eight nine ten")]
    texts = [(1, "a line\nWhat is up?\nmore"), (2, "so what is up here"), (3, "see five words OTHER this item now"), (4, "yes"),
             (5, "no\n\n yes \nyes"), (6, "one x three four five six x eight nine ten"), (7, "x two x four five six x eight nine ten"), (8, None)]
    found = decontaminate.benchmark_overlaps(spark, spark.createDataFrame(texts, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start, r.words, r.matched) for r in found} == {
        (1, 1, 2, 3, 3), (3, 2, 1, 5, 4), (4, 3, 0, 1, 1), (5, 3, 1, 1, 1), (6, 4, 0, 10, 8)}


def test_licenses_in_other_spelling(spark, empty):
    whole = "MIT Licence\n\nCopyright (c) 2020 Somebody Made-Up\n" + TEXTS[0][1].split("\n", 1)[1].replace("\n", "  \n")
    rows = [(1, whole), (2, "text\nreleased under the MIT licence\nmore"), (3, None), (4, ""), (5, "MIT")]
    found = {r.doc_id: (r.license, r.notices) for r in
             licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licenses.find_licenses(spark, empty).count() == 0


def test_whole_license_texts_are_known(spark):
    from importlib.resources import files
    body = TEXTS[0][1].split("\n", 1)[1]
    texts = [("MIT", body), ("MIT", "The MIT License (MIT)\n\n" + body)]
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0",
                 "Unlicense"):
        texts.append((name, (files("tieout.llm") / "spdx" / f"{name}.txt").read_text("utf-8")))
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(spark, rows).collect()}
    assert [found[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_copyright_lines_make_no_difference(spark):
    # Made-up copyright lines.
    holders = ["Copyright (c) Jane Doe", "Copyright (c) Made-Up Corporation.", "Copyright <YEAR> <COPYRIGHT HOLDER>",
               "© 2020 Jane Doe", "Copyright © 2020 Jane Doe", "Copyright Jane Doe"]
    title, body = TEXTS[0][1].split("\n", 1)
    rows = spark.createDataFrame([(i, f"{title}\n\n{h}\n\n{body}") for i, h in enumerate(holders)], "doc_id long, text string")
    assert [r.license for r in licenses.find_licenses(spark, rows).collect()] == ["MIT"] * len(holders)


def test_recurrent_model_gives_a_distribution():
    model = recurrent.RecurrentModel(2, 3, end=0, hidden=8)
    every = np.arange(2 * recurrent.GROUP + 3)
    scores = model.score([np.array([5, t]) for t in every])
    assert np.exp(scores - model.score([np.array([5])])[0]).sum() == pytest.approx(1, abs=1e-3)
    whole = RNG.integers(0, 131, 300)
    state, total, last = np.zeros((1, 8), np.float32), 0.0, 0
    for t in whole:
        states, state, _ = model._run(np.array([[last]]), np.zeros((1, 1), bool), state)
        total += model._predict(states.reshape(1, -1), np.array([t]))[0][0]
        last = t
    assert model.score([whole])[0] == pytest.approx(total, rel=1e-4)


def test_recurrent_model_learns_order():
    docs = [np.array([*(np.arange(40) % 5 + 1), 0]) for _ in range(400)]
    model = recurrent.RecurrentModel(1, 1, end=0, hidden=16)
    before = model.score(docs[:1])[0]
    model.fit(docs, passes=20, streams=16)
    assert model.score(docs[:1])[0] > before / 4


def test_weights_learn_from_texts_outside_the_first_sample(spark):
    text = " ".join(["a b c d e"] * 40)
    texts = spark.createDataFrame([(i, text) for i in range(400)], "doc_id long, text string").repartition(2)
    row = language_model.score_documents(spark, texts, F.lit(False), heads=1, sample=0).first()
    assert row.score > 0.8 * row.base_score


def test_base_scores_equal_a_recount(spark, docs, empty):
    held = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    rows = language_model.score_documents(spark, docs, held, heads=2, known=150).collect()
    words = lambda t: (t or "").encode().lower().split() + [b""]
    counts = Counter(w for i, t in ROWS if i is None or i % 2 == 0 for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda t: sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words(t))
    want = Counter((i, len(words(t)), sum(w in counts for w in words(t)), round(base(t), 4)) for i, t in ROWS)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert all(r.train_tokens == total and np.isfinite(r.score) for r in rows)
    assert language_model.score_documents(spark, empty, held).count() == 0
