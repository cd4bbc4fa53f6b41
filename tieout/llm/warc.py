"""WARC archives written and read through an index of record positions."""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.common import stage

GAP, READ, TASK = 1 << 16, 1 << 25, 1 << 27
WRITTEN_AT = "1970-01-01T00:00:00Z"
INDEX = "page_id long, url string, digest string, kind string, file string, at long, length long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to=None) -> bytes:
    """One gzipped WARC record: a response, or a revisit without payload if it refers to another page."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": WRITTEN_AT,
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzipped record."""
    fields = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    head, rest = zlib.decompress(data, 31).split(b"\r\n\r\n", 1)
    head = fields(head)
    http, payload = rest[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    return head, fields(http), payload


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages (page_id, url, html)`` under ``folder``; return the index.

    Of rows with equal html (NULL counts as empty) the one with the smallest
    page_id becomes a response, the others revisits that name it; rows that
    share that id are responses too.  The index holds each record's URL, SHA-1
    payload digest, kind, file, offset and length.

    A task writes a file under a new name, so the index lists only files of
    tasks that succeeded.  ``folder`` must be one that pyarrow can open on
    every executor.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    same = F.sha2("html", 256)
    marks = stage(spark, pages.select("page_id", same.alias("same")), "payload-digests")
    firsts = marks.groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = marks.join(firsts, "same").filter("page_id > first").select("page_id", "same", "first").distinct()
    again = stage(spark, again, "revisits")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            at = 0
            for b in batches:
                rows = []
                for page_id, url, html, first in zip(b.page_id, b.url, b.html, b["first"], strict=True):
                    page_id = None if pd.isna(page_id) else int(page_id)
                    payload, first = html.encode("utf-8", "replace"), None if pd.isna(first) else int(first)
                    data = record(page_id, url, payload, first)
                    out.write(data)
                    rows.append((page_id, url, _digest(payload), "response" if first is None else "revisit",
                                 name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"page_id": "Int64"})

    joined = pages.withColumn("same", same).join(again, ["page_id", "same"], "left")
    return stage(spark, joined.select("page_id", "url", "html", "first").mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``(page_id, url, kind, digest, payload_bytes, refers_to, payload)`` of the records in ``index``.

    Index rows are sorted by file and offset; neighbouring records up to
    ``GAP`` bytes apart are fetched in one read of at most about ``READ`` bytes.
    A response's digest is worked out anew from its payload; a revisit has no
    payload and gives the digest and length that it was written with.  The
    number of tasks follows from the records' bytes, about ``TASK`` for each.
    """

    def number(urn: str | None) -> int | None:
        text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return None if text in ("", "None") else int(text)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for b in batches:
            start = 0
            ends = b["at"] + b["length"]
            for i in range(1, len(b) + 1):
                if i < len(b) and b.file.iat[i] == b.file.iat[start] and b["at"].iat[i] - ends.iat[i - 1] <= GAP \
                        and ends.iat[i] - b["at"].iat[start] <= READ:
                    continue
                first = int(b["at"].iat[start])
                with store.open_input_file(f"{path}/{b.file.iat[start]}") as source:
                    data = source.read_at(int(ends.iat[i - 1]) - first, first)
                rows = []
                for at, end in zip(b["at"].iloc[start:i], ends.iloc[start:i], strict=True):
                    head, http, payload = parse(data[at - first:end - first])
                    full = head["WARC-Type"] == "response"
                    rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"],
                                 _digest(payload) if full else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 len(payload) if full else int(http["Content-Length"]),
                                 number(head.get("WARC-Refers-To")), payload if full else None))
                yield pd.DataFrame(rows, columns=["page_id", "url", "kind", "digest", "payload_bytes", "refers_to",
                                                  "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})
                start = i

    size = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK))
    ordered = index.select("file", "at", "length").repartitionByRange(tasks, "file", "at").sortWithinPartitions("file", "at")
    return ordered.mapInPandas(read, "page_id long, url string, kind string, digest string, payload_bytes long, "
                                     "refers_to long, payload binary")
