"""Whole-document log-likelihood under a recurrent language model and a word-count baseline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import is_frequent, stage, strings, words_of
from tieout.llm.recurrent import GROUP, RecurrentModel

FLUSH = 500_000
FIT_TOKENS = 1 << 21
PIECES = 64

# Words outside the model's own vocabulary are told apart by their last byte: a
# letter, a full stop, a comma, a digit, other ASCII, or part of a longer character.
ENDINGS = np.full(256, 29)
ENDINGS[97:123] = range(26)
ENDINGS[[46, 44]] = 26, 27
ENDINGS[48:58] = 28
ENDINGS[128:] = 30
KINDS = 31


class _Known(dict):
    """Numbers of known words; an unknown one is noted and gives -1 minus its last byte."""

    def __init__(self, words):
        super().__init__((w, i) for i, w in enumerate(words))
        self.rare: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.rare.append(word)
        return -1 - word[-1]


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over the texts of ``docs``; every text ends with the word ''."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        table = lambda: pd.DataFrame({"word": strings([w.decode("utf-8", "replace") for w in found]), "n": list(found.values())})
        for b in batches:
            for text in b.text:
                found.update(words_of(text))
            found[b""] += len(b)
            if len(found) > FLUSH:
                yield table()
                found.clear()
        yield table()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _gathered(docs: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of documents with about ``FIT_TOKENS`` tokens each."""
    held, size = [], 0
    for doc in docs:
        held.append(doc)
        size += len(doc)
        if size >= FIT_TOKENS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(vectors: DataFrame) -> np.ndarray | None:
    """Sum of vectors given as ``(piece, part)`` rows; each piece is added up in one place."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for b in batches:
            for piece, part in zip(b.piece, b.part, strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(part)
        if sums:
            yield pd.DataFrame({"piece": list(sums), "part": [s.tobytes() for s in sums.values()]})

    rows = sorted(vectors.repartition("piece").mapInPandas(add, vectors.schema).collect())
    return np.concatenate([np.frombuffer(r["part"]) for r in rows]) if rows else None


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column, heads: int = 32,
                    known: int = 1 << 18, sample: int = 2000) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the text's words and one end; NULL texts are empty.  Rows where
    ``held_out`` is true are scored but not learned from.  ``base_score`` sums
    log10 of the tokens' smoothed shares in the training texts.

    ``score`` is the recurrent model's log10 probability of the whole text.  It
    predicts the ``heads * GROUP`` most frequent words one by one, and for any
    other word its kind; within a kind words have their smoothed shares.  All
    word counts come from all training texts, and so do the network's weights:
    every task goes on from the same first weights over all its training texts,
    and the mean of the results counts, by the tokens that each weight learned
    from.  The first weights come from about ``sample`` texts, chosen by a hash of
    their id; from there the tasks' results stay close enough to be averaged.

    The ``known`` most frequent words travel to every task.  Rarer ones are
    looked up by a join, so memory does not grow with the vocabulary.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learn = rows.filter(~F.col("held_out"))
    counts = stage(spark, count_words(learn), "word-counts")
    n_all, v_all = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.filter((F.col("word") == "") | is_frequent(counts, known)).toPandas()
    top = top.assign(other=top.word != "").sort_values(["other", "n", "word"], ascending=[True, False, True])
    listed = [w.encode() for w in top.word] or [b""]
    number = np.array(top.n.tolist() or [0], dtype=float)
    head = min(len(listed), heads * GROUP)
    # The end comes first.  Tokens of the model: frequent words, then one per kind of other words.
    token = np.array([i if i < head else heads * GROUP + ENDINGS[w[-1]] for i, w in enumerate(listed)])
    last = F.conv(F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10).cast("int")
    sums, sizes = np.zeros(KINDS), np.zeros(KINDS)
    for r in counts.filter("word <> ''").groupBy(last.alias("byte")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sums[ENDINGS[r["byte"]]] += r["n"]
        sizes[ENDINGS[r["byte"]]] += r["v"]
    for w, n in zip(listed[:head], number, strict=False):
        if w:
            sums[ENDINGS[w[-1]]] -= n
            sizes[ENDINGS[w[-1]]] -= 1
    whole = np.log10(n_all + 0.5 * (v_all + 1))
    kind = np.log10(sums + 0.5 * (sizes + 1))
    logs = np.log10(number + 0.5)
    within = np.where(np.arange(len(listed)) < head, 0.0, logs - kind[np.clip(token - heads * GROUP, 0, KINDS - 1)])

    def tokens_of(text: str | None, words: _Known) -> tuple[np.ndarray, np.ndarray]:
        """Known-word numbers (negative if rare) and model tokens, with the end."""
        at = np.fromiter(map(words.__getitem__, [*words_of(text), b""]), dtype=np.int64)
        return at, np.where(at >= 0, token[np.maximum(at, 0)], heads * GROUP + ENDINGS[(-1 - at) & 255])

    model = RecurrentModel(heads, KINDS, end=0)
    shares = np.zeros(heads * GROUP + KINDS)
    shares[:head], shares[heads * GROUP:] = number[:head], sums
    model.start_from(shares)
    part = min(1.0, sample / max(learn.count(), 1))
    chosen = learn.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(part * 1_000_000))
    texts = chosen.select("doc_id", "text").toPandas().sort_values("doc_id")
    words = _Known(listed)
    model.fit([tokens_of(t, words)[1] for t in texts.text])
    sent, first = spark.sparkContext.broadcast(listed), spark.sparkContext.broadcast(model)

    def learn_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, own, counts = _Known(sent.value), deepcopy(first.value), np.zeros(len(shares))
        for docs in _gathered(tokens_of(t, words)[1] for b in batches for t in b.text):
            own.fit(docs, passes=1, window=16, streams=512, rate=0.004)
            counts += np.bincount(np.concatenate(docs), minlength=len(counts))
            words.rare = []
        if counts.any():
            parts = np.array_split(own.weighed(counts), PIECES)
            yield pd.DataFrame({"piece": range(PIECES), "part": [p.tobytes() for p in parts]})

    total = _summed(learn.select("text").mapInPandas(learn_on, "piece int, part binary"))
    if total is not None:
        model.average(total)
    fitted = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = fitted.value
        words = _Known(sent.value)
        for b in batches:
            out, tokens = [], []
            for doc_id, text, apart in zip(b.doc_id, b.text, b.held_out, strict=True):
                words.rare = []
                at, own = tokens_of(text, words)
                tokens.append(own)
                seen = at[at >= 0]
                rare = ENDINGS[-1 - at[at < 0]]
                out.append((doc_id, apart, len(at), int((number[seen] > 0).sum()), logs[seen].sum() - len(at) * whole,
                            within[seen].sum() - kind[rare].sum(), b" ".join(words.rare).decode("utf-8", "replace")))
            table = pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])
            table["rare"] = strings(table["rare"].tolist())
            table["score"] += model.score(tokens) / np.log(10)
            yield table.astype({"doc_id": "Int64"})

    scored = rows.mapInPandas(score, "doc_id long, held_out boolean, n_tokens long, known long, base double, "
                                     "score double, rare string")
    scored = stage(spark, scored.select(F.monotonically_increasing_id().alias("row"), "*"), "document-scores")
    rare = scored.filter("rare <> ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
    more = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"), F.count("n").alias("found"))
    logs_more = F.coalesce("logs", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"), (F.col("base") + logs_more).alias("base_score"),
        (F.col("score") + logs_more).alias("score"))
