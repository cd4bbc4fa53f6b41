"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.boosting import Trees, fit

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
STOP = np.zeros(256, dtype=bool)
STOP[[33, 39, 44, 46, 58, 59, 63]] = True
BEYOND = np.zeros(256, dtype=bool)
BEYOND[128:] = True
SYMBOL = ~(LETTER | DIGIT | SPACE | STOP | BEYOND)

KEEP_FROM = 0.3


def text_statistics(text: str | None) -> list[float]:
    """Shares of character classes, word lengths and repetition in one text; NULL counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    chars = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    size, count = max(len(raw), 1), max(len(words), 1)
    letters = max(int(chars[LETTER].sum()), 1)
    shares = [float(chars[c].sum()) / size for c in (LETTER, DIGIT, SPACE, STOP, BEYOND, SYMBOL)]
    return [
        float(np.log1p(len(raw))), float(np.log1p(len(words))), *shares,
        float(chars[UPPER].sum()) / letters,
        float(chars[33]) / count, float(chars[124]) / count, float(chars[SYMBOL].max()) / size,
        float(chars.max()) / size,
        len(raw) / count,
        len(set(words)) / count,
        len(set(words)) / count**0.8,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / count,
        len(set(lines)) / len(lines),
        size / len(lines),
    ]


def _table(texts) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on ``docs (doc_id, text)`` joined to ``labels (doc_id, label)``.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    their id so that the choice repeats.  NULL labels and ids are ignored.
    """
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    part = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(part * 1_000_000))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "label": b.label, "x": [text_statistics(t) for t in b.text]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(measure, "doc_id long, label double, x array<double>").toPandas()
            .sort_values(["doc_id", "label"]))
    width = len(text_statistics(""))
    x = np.array(rows.x.tolist(), dtype=float).reshape(-1, width)
    return fit(x, rows.label.to_numpy(dtype=float))


def score(text: Column, model: Trees) -> Column:
    """Probability, 0 to 1, that a text is of good quality; NULL and empty texts are scored alike."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(_table(texts))) if len(texts) else pd.Series([], dtype=float)

    return scored(text)
