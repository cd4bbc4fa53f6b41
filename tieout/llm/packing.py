"""Harmonic packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tieout.llm.token_counts import load_tokenizer as load_exact

# How the vocabulary's tokenizer cuts text before merging bytes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# The vocabulary's one added token: where a text has it, it is a single id.
ADDED = {"<|endoftext|>": 50256}
YIELD_TOKENS = 1 << 20


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file: a token in base64 and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED)


def token_ids(text: str, path: str) -> list[int]:
    """Token ids of a text.

    The fast tokenizer gives up on about a million white-space characters in a
    row.  The slower one with the same vocabulary, in the ``.json`` file beside
    the rank file, then takes over.
    """
    try:
        return load_tokenizer(path).encode(text, allowed_special=set(ADDED), disallowed_special=())
    except ValueError:
        return load_exact(path.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens class by class.

    Class ``j`` holds pieces of ``capacity // j`` tokens and fills a sequence
    with exactly ``j`` of them.  Documents are cut into the largest such pieces
    that fit, so a full sequence lacks fewer than ``j`` tokens.  Each class has
    at most one sequence open.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list] = {}

    def add(self, doc: tuple, ids: np.ndarray) -> list[tuple]:
        """Cut one document; return the pieces of the sequences that it completes."""
        out, start = [], 0
        while start < len(ids):
            count = -(-self.capacity // (len(ids) - start)) if len(ids) - start < self.capacity else 1
            size = self.capacity // count
            waiting = self.open.setdefault(count, [])
            waiting.append((doc, start, ids[start:start + size]))
            start += size
            if len(waiting) == count:
                out += self._place(self.open.pop(count))
        return out

    def finish(self) -> list[tuple]:
        """Chain what is left, cutting at sequence ends; the last sequence may stay short."""
        out, row, free = [], [], self.capacity
        for doc, start, ids in (piece for count in sorted(self.open) for piece in self.open[count]):
            while len(ids):
                row.append((doc, start, ids[:free]))
                start, ids, free = start + len(row[-1][2]), ids[free:], free - len(row[-1][2])
                if not free:
                    out += self._place(row)
                    row, free = [], self.capacity
        self.open = {}
        return out + self._place(row)

    def _place(self, pieces: list) -> list[tuple]:
        out, offset = [], 0
        for doc, start, ids in pieces:
            out.append((*doc, start, self.next, offset, ids.tobytes()))
            offset += len(ids)
        self.next += 1
        return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 0) -> DataFrame:
    """``(doc_id, doc_tokens, start, sequence_id, offset, ids)``: one row per piece of a document.

    A document's tokens are those of its text, NULL counting as empty, and then
    the id ``end``.  ``ids`` are the piece's token ids as little-endian 32-bit
    integers; ``start`` and ``offset`` are its places in document and sequence.
    ``tokenizer`` is a rank file that every executor can read.

    Every task packs its own documents as they stream by, holding at most one
    open sequence per class, so there is no shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "doc_tokens", "start", "sequence_id", "offset", "ids"]
        table = lambda rows: pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        rows, held = [], 0
        for b in batches:
            for doc_id, text in zip(b.doc_id, b.text, strict=True):
                ids = np.array([*token_ids(text or "", tokenizer), end], dtype="<u4")
                rows += packer.add((None if pd.isna(doc_id) else int(doc_id), len(ids)), ids)
                held += len(ids)
                if held >= YIELD_TOKENS:
                    yield table(rows)
                    rows, held = [], 0
        yield table(rows + packer.finish())

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, doc_tokens long, start long, sequence_id long, offset long, ids binary")
