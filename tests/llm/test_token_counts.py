"""Token counts by lookup against the tokenizer itself, on made-up texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tieout.llm import token_counts

BLANKS = " \t\n\r\x0b\x85\xa0 　"
TEXTS = [
    None, "", " ", "  ", "\n", "Hello world", "it's  two   blanks\n\nand lines \n end ", "<|endoftext|>",
    "before  <|endoftext|>\n after", "a" * 5000, " " * 300_000 + "x" + "\n" * 300_000, "naïve Straße 東京 عربي \U0001f600!",
    "\x1c\x1d not white space", "12345 a1b2 don't 'll 's", "same text", "same text",
]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.default_tokenizer()


def _expected(tokenizer, text):
    return len(token_counts.load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False))


def test_counts_are_the_tokenizers_own(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    rows = docs.select("doc_id", token_counts.token_count(spark, docs, tokenizer).alias("n")).collect()
    assert [r.n for r in sorted(rows)] == [_expected(tokenizer, t) for t in TEXTS]
    none = docs.limit(0)
    assert none.select(token_counts.token_count(spark, none, tokenizer)).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(BLANKS + "ab'st,.1"))))
def test_pieces_never_split_a_token(tokenizer, text):
    counter = token_counts.TokenCounter({" a": 1}, tokenizer)
    assert counter.count(text) == counter.count(text) == _expected(tokenizer, text)


def test_long_texts_and_full_caches_change_nothing(monkeypatch, tokenizer):
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    monkeypatch.setattr(token_counts, "CACHED", 3)
    counter = token_counts.TokenCounter({}, tokenizer)
    text = " ".join(f"word{i}" for i in range(50))
    assert counter.count(text) == _expected(tokenizer, text) and len(counter) <= 3


def test_frequent_pieces_come_from_all_texts(spark):
    docs = spark.createDataFrame([(f"often {i}",) for i in range(200)] + [(None,)], "text string").repartition(5)
    found = token_counts.frequent_pieces(spark, docs, most=10)
    assert found == ["often"]
    assert docs.filter(F.lit(False)).transform(lambda none: spark.createDataFrame(
        [(w,) for w in token_counts.frequent_pieces(spark, none)], "w string")).count() == 0
