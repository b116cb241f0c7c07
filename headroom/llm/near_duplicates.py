"""Near duplicates by SimHash fingerprints compared bit plane by bit plane.

A document's fingerprint holds, for each of 64 bits, whether the bit is set
in over half of its shingles' hashes. Documents whose fingerprints differ in
at most ``max_distance`` bits are linked.

Comparing all pairs is out of the question, so the 64 bits are cut into
``max_distance + agreeing`` blocks: two close fingerprints agree on at least
``agreeing`` whole blocks, and each choice of that many blocks is a bucket
key. Only distinct fingerprints enter the buckets, so thousands of copies are
one row. Inside a task whole buckets are compared together: the bits are
stored vertically (one array of 64-candidate words per bit), carry-save
counters add up 64 distances at once, and candidates that all exceed the
radius are abandoned early. A bucket yields a spanning set of links, never
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import spare_name
from headroom.llm.components import connected_components
from headroom.llm.tables import checkpointed, read

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK = 2048  # fingerprints compared at once


def simhash(text: bytes, words: int) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = zip(*(tokens[i:] for i in range(size)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64, len(tokens) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of ``text`` over shingles of ``words`` words (NULL counts as empty)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of 64-bit ``values`` stored vertically: row b holds bit b of every value, 64 values to a word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(values) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) with ``a[i]`` and ``b[j]`` at most ``radius`` bits apart; with ``same`` only i < j."""
    planes, full = bit_planes(b), ~np.uint64(0)
    outside = np.ones((len(a), planes.shape[1] * 64), bool)
    outside[:, : len(b)] = np.tri(len(a), len(b), dtype=bool) if same else False
    over = np.packbits(outside, axis=1, bitorder="little").view("<u8")
    # Counters start so that the difference after the last allowed one overflows.
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counts = [np.full(over.shape, full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    rows, left = np.arange(len(a)), a.astype(np.uint64)
    for bit in range(64):
        carry = planes[bit] ^ np.where(left >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))[:, None]
        for d, count in enumerate(counts):
            counts[d], carry = count ^ carry, count & carry
        over = over | carry
        if bit % 8 == 7:
            alive = (over != full).any(axis=1)
            if not alive.all():
                rows, left, over, counts = rows[alive], left[alive], over[alive], [c[alive] for c in counts]
            if not len(rows):
                break
    i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")) if len(rows) else (rows, rows)
    return rows[i], j


def merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of every i and j in ``parent`` (each entry points to the first member of its group)."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def spanning_links(values: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of each key wherever chains of close values do."""
    parent = np.arange(len(values))
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    start = 0
    while start < len(values):
        # As many whole buckets as fit in a block, or one larger bucket block by block.
        whole = ends[max(np.searchsorted(ends, start + BLOCK, "right") - 1, np.searchsorted(ends, start, "right"))]
        for x in range(start, whole, BLOCK):
            for y in range(x, whole, BLOCK):
                i, j = close_pairs(values[x : min(x + BLOCK, whole)], values[y : min(y + BLOCK, whole)], radius, x == y)
                merge(parent, i + x, j + y)
        start = whole
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return values[linked], values[parent[linked]]


def close_fingerprints(values: DataFrame, max_distance: int = 3, agreeing: int = 2) -> DataFrame:
    """Links ``u``, ``v`` that connect the distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    cuts = np.linspace(0, 64, max_distance + agreeing + 1).astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, agreeing)]
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key")) for t, m in enumerate(masks)])
    buckets = values.select("fingerprint", F.inline(keys))
    buckets = buckets.repartition("t", "key").sortWithinPartitions("t", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("t", "key", "fingerprint")]))
                rows = np.concatenate(held, axis=1)
                # The last bucket may go on in the next batch.
                open_at = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
                cut = open_at[-1] + 1 if len(open_at) else 0
            elif held:
                rows = np.concatenate(held, axis=1)
                cut = rows.shape[1]
            else:
                return
            if not cut:
                held = [rows]
                continue
            done, held = rows[:, :cut], [rows[:, cut:]]
            bucket = np.cumsum(np.append(0, (done[:2, 1:] != done[:2, :-1]).any(axis=0)))
            u, v = spanning_links(done[2].view(np.uint64), bucket, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return buckets.mapInArrow(link, "u long, v long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document with its fingerprint and the smallest doc_id it is linked to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL
    and empty texts have fingerprint 0 and are linked like any other. Rows
    that repeat a doc_id each get a row. A row without doc_id takes part, but
    never names a group. Returns ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(close_fingerprints(classes.select("fingerprint"), max_distance))
    parts = classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    parts = parts.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = parts.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows are known by id and text, so different texts that share a doc_id are
    separate documents, and of rows equal in both one stays. A row without
    doc_id counts as the last of its group, so it stays only if no other row of
    the group has one.
    """
    number = spare_name(docs, "_number")
    known_by = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.withColumn(number, known_by)
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"), words, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(number)).distinct()
    return rows.join(kept, number, "left_semi").dropDuplicates([number]).select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
