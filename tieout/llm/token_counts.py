"""Token counts of whole texts without encoding every text."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm.common import is_frequent, stage, strings

# Unicode white space, as the tokenizer's splitting rule sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the blank before it, or white space up to the last character before a word.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LONG_TEXT = 1 << 20
CACHED, LONGEST = 1 << 18, 64


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer, whose tokens never reach across the pieces that ``PIECE`` finds."""
    bpe = Tokenizer.from_file(path)
    if bpe.normalizer or "ByteLevel(add_prefix_space=False" not in repr(bpe.pre_tokenizer) or bpe.truncation or bpe.padding:
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    return bpe


def pieces(text: str) -> Iterator[str] | list[str]:
    """The text cut into pieces; a long text is cut as it is read, to hold few pieces at a time."""
    return PIECE.findall(text) if len(text) < LONG_TEXT else (m[0] for m in PIECE.finditer(text))


class TokenCounter(dict):
    """Token counts of pieces: those of a given table, then those this worker has encoded itself.

    Own entries go when there are more than ``CACHED``; pieces of over
    ``LONGEST`` characters are encoded every time.  So memory stays bounded
    whatever the texts hold.
    """

    def __init__(self, known: dict[str, int], tokenizer: str):
        super().__init__(known)
        self.known, self.bpe = known, load_tokenizer(tokenizer)
        self.added = [t.content for t in self.bpe.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        n = len(self.bpe.encode(piece, add_special_tokens=False))
        if len(piece) <= LONGEST:
            if len(self) >= len(self.known) + CACHED:
                self.clear()
                self.update(self.known)
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of one text; the rare text that holds an added token's string is encoded whole."""
        if not text:
            return 0
        if any(a in text for a in self.added):
            return len(self.bpe.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, pieces(text)))


def frequent_pieces(spark: SparkSession, docs: DataFrame, most: int = 1 << 16, per_task: int = 1 << 12) -> list[str]:
    """About ``most`` of the most frequent pieces in all texts of ``docs``.

    Every task counts the pieces of its own texts and passes on only its
    ``per_task`` most frequent ones, so that pieces of texts are never shuffled.
    """

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for b in batches:
            for text in b.text:
                found.update(p for p in pieces(text or "") if len(p) <= LONGEST)
                if len(found) > 2 * CACHED:
                    found = Counter(dict(found.most_common(CACHED)))
        best = found.most_common(per_task)
        yield pd.DataFrame({"word": strings([w for w, _ in best]), "n": pd.Series([n for _, n in best], dtype="int64")})

    counts = docs.select("text").mapInPandas(top, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stage(spark, counts, "frequent-pieces")
    return [r["word"] for r in counts.filter(is_frequent(counts, most)).select("word").collect()]


def token_count(spark: SparkSession, docs: DataFrame, tokenizer: str) -> Column:
    """Number of tokens of ``docs.text`` as a column: what ``tokenizer`` gives for the whole text.

    No tokens are added at the ends.  NULL and empty texts have none.  A text is
    looked up piece by piece, first in a table of the corpus's frequent pieces
    that every task gets, then in what the worker has encoded before.  The table
    only saves time: counts don't depend on what is in it.  ``tokenizer`` is a
    byte-level ``.json`` file that every executor can read.
    """
    bpe = load_tokenizer(tokenizer)
    frequent = frequent_pieces(spark, docs)
    known = dict(zip(frequent, map(len, bpe.encode_batch(frequent, add_special_tokens=False)), strict=True))
    sent = spark.sparkContext.broadcast(known)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = TokenCounter(sent.value, tokenizer)
        for texts in batches:
            yield pd.Series([lengths.count(t) for t in texts], dtype="int64")

    return counted(F.col("text"))
