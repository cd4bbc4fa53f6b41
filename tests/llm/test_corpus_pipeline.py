"""Each pipeline stage on small made-up documents, with ids that repeat or are missing."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tieout.llm.common import stage

RNG = np.random.default_rng(11)
WORDS = [f"w{i}" for i in range(900)]


def _prose(n):
    return " ".join(RNG.choice(WORDS, n))


ITEM, COPY, SHARED = _prose(20), _prose(200), "a line that several documents share"
ROWS = [
    (1, COPY), (2, COPY), (None, COPY.upper()), (3, _prose(80)), (3, COPY), (3, _prose(90)), (4, _prose(30) + " " + ITEM),
    (4, _prose(60)), (None, ITEM), (None, _prose(70)), (5, None), (6, ""), *[(10 + i, f"{_prose(40)}\n{SHARED}") for i in range(4)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return stage(spark, rows.repartition(3), "test-documents")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    labels = [(i, int(i % 2), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    return at


def _texts(rows):
    return Counter((r.doc_id, r.text) for r in rows.collect())


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, folder)
    assert kept.columns == docs.columns
    gone = Counter(ROWS) - _texts(kept)
    # Of the four copies that without an id stays; the empty texts are a group too.
    assert gone == Counter([(1, COPY), (2, COPY), (3, COPY), (6, "")])


def test_leaks_go_and_their_namesakes_stay(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert Counter(ROWS) - _texts(kept) == Counter([ROWS[6], (None, ITEM)])


def test_repeated_lines_go_from_all_but_one(spark, docs, folder):
    kept = corpus_pipeline.cut_repeated_lines(spark, docs, folder)
    rows = kept.collect()
    assert kept.columns == docs.columns and len(rows) == len(ROWS)
    assert [r.doc_id for r in rows if SHARED in r.text] == [13]
    assert all(r.n_chars == len(r.text) for r in rows)


def test_quality_stage_drops_what_looks_like_bad_documents(spark, folder, tmp_path):
    text = lambda i: _prose(80) if i % 2 else "$$$ !!! ### " * 40
    rows = spark.createDataFrame([(i, text(i)) for i in range(60)] + [(None, text(1)), (1, text(0))], "doc_id long, text string")
    docs = stage(spark, rows, "test-quality")
    kept = Counter(r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, folder).collect())
    assert kept == Counter([*range(1, 60, 2), None])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_stage_keeps_every_document(spark, docs, folder):
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    starts = Counter(r.doc_id for r in packed.filter("start = 0").collect())
    assert starts == Counter(i for i, _ in ROWS)


def test_stages_take_an_empty_table(spark, folder):
    none = stage(spark, spark.createDataFrame([], "doc_id long, text string, n_chars long"), "test-empty")
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, none, folder).count() == 0, name
    assert none.select(F.count("*")).first()[0] == 0
