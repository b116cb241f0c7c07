"""Removing long strings that occur more than once, by sorting suffixes one bucket at a time.

Every byte covered by a string of ``length`` bytes that also starts elsewhere
is removed. Sorting all suffixes of a corpus would move each byte hundreds of
times, so suffixes are handled through a cover sample: positions chosen such
that every window of ``length`` bytes holds one, and equal windows hold it at
the same place. The sampled position with the smallest hash of the string
that starts there serves; it depends on the window's content alone. (A
difference cover, which samples by position modulo a period, has the same
property for pairs of positions but needs ten times the samples.)

Neighbouring windows with the same sample form one stretch of text. The
sample's hash is the bucket: windows can only be equal within a bucket.
Buckets with one stretch are done at once, and so are buckets whose stretches
are all the same. Only in the others, which are contested, are windows
compared one by one, once for each distinct stretch. Strings count as equal
if the hashes of their samples and their own hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.tables import checkpointed, read, spread_join

FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
CHUNK = 1 << 22  # bytes of a text handled at once
ROWS = 200_000  # rows that a task passes on at once
STRETCH = "bucket long, content long, row long, start int, windows int"


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, and a random number for each byte."""
    inverse = np.full(count, pow(FACTOR, -1, 1 << 64), np.uint64)
    factor = np.full(count, FACTOR, np.uint64)
    inverse[0] = factor[0] = 1
    return np.cumprod(factor), np.cumprod(inverse), np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any substring of one text from two array lookups."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(16, int(len(text)).bit_length())
        powers, self.inverse, random = _powers(size)
        self.sums = np.append(np.uint64(0), np.cumsum(random[text] * powers[: len(text)]))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket, content hash, start and number of windows of every stretch of a text."""
    for offset in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - offset), offset)
        sample, hashes = length // 2, Hashes(part)
        start = np.arange(len(part) - sample + 1)
        value = hashes.of(start, start + sample)
        # The leftmost smallest hash of each window: the place fills the low bits, so that it breaks ties.
        least = value >> np.uint64(24) << np.uint64(24) | start.astype(np.uint64)
        width, reach = length - sample + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        count = np.diff(np.append(first, len(at)))
        content = hashes.of(first, first + count + length - 1) + count.astype(np.uint64)
        yield value[at[first]].view(np.int64), content.view(np.int64), first + offset, count


def _frames(parts: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Data frames of about ``ROWS`` rows from small parts, each a tuple of arrays and single values."""
    held, rows = [], 0
    for part in parts:
        held.append(np.broadcast_arrays(*part))
        rows += len(held[-1][0])
        if rows >= ROWS:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
            held, rows = [], 0
    if held:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))


def _stretches_of(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = (row for batch in batches for row in zip(batch["row"], batch["text"]))
        parts = ((b, c, row, s, n) for row, text in texts for b, c, s, n in stretches(text, length))
        return _frames(parts, ["bucket", "content", "row", "start", "windows"])

    return docs.select("row", "text").mapInPandas(cut, STRETCH)


def _repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``row`` and ``start`` of the windows of contested stretches that occur in another stretch."""

    def windows(row: int, text: bytes, wanted: dict) -> tuple:
        start = np.arange(wanted["windows"])
        part = Hashes(np.frombuffer(text, np.uint8, wanted["windows"] + length - 1, wanted["start"]))
        return row, start + wanted["start"], wanted["bucket"], part.of(start, start + length).view(np.int64)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in zip(batch["row"], batch["text"], batch["wanted"]) if r[2] is not None)
        return _frames((windows(row, text, w) for row, text, wanted in rows for w in wanted), ["row", "start", "bucket", "hash"])

    found = texts.mapInPandas(hashes, "row long, start int, bucket long, hash long")
    return found.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("hash", "bucket"))).where("times > 1")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    Texts count as UTF-8 bytes, NULL as empty; strings do not cross
    documents. Overlapping repeats count, and all copies go, the first one
    too. Repeated rows are copies of each other; rows without doc_id, and
    different texts under one doc_id, are documents of their own. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs) and
    ``kept`` (binary).
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    cut = _stretches_of(rows, length)
    buckets = cut.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("total"), (F.min("content") != F.max("content")).alias("contested")
    )
    shared = checkpointed(spread_join(cut, checkpointed(buckets.where("total > 1")), ["bucket"]))

    contested = shared.where("contested").drop("contested")
    kinds = contested.groupBy("bucket", "content").agg(
        F.count(F.lit(1)).alias("total"), F.min(F.struct("row", "start", "windows")).alias("at")
    )
    kinds = checkpointed(kinds)
    copied = spread_join(contested, kinds.where("total > 1").drop("at"), ["bucket", "content"])

    wanted = kinds.select(F.col("at.row").alias("_row"), F.struct("bucket", "at.start", "at.windows").alias("w"))
    wanted = wanted.groupBy("_row").agg(F.collect_list("w").alias("wanted"))
    # All columns of rows, so that one shuffle of the texts serves this join and the last one.
    texts = rows.join(wanted, rows["row"] == wanted["_row"], "left").drop("_row")
    single = _repeated_windows(texts, length).select("row", "start", F.lit(1).alias("windows"))

    whole = shared.where("not contested").select("row", "start", "windows").union(copied.select("row", "start", "windows"))
    # Sets, as rows that are equal in id and text bring the same places.
    hits = whole.union(single).groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "windows")).alias("hits"))
    marked = rows.join(hits, rows["row"] == hits["_row"], "left")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, hits):
            edge = np.zeros(len(text) + 1, np.int32)
            for hit in found if found is not None else ():
                edge[hit["start"]] += 1
                edge[hit["start"] + hit["windows"] + length - 1] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
            out.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    return marked.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), keep("text", "hits").alias("k")).select(
        "doc_id", "n_bytes", "k.*"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes removed as part of a repeated string of 400 bytes, and a digest of the rest."""
    out = remove_repeats(read(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
