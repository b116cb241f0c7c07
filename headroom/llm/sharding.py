"""Uniformly shuffled shards of exactly equal row counts.

A uniform shuffle fixes, for every partition of the input, how many of its
rows go to each shard. These counts form a matrix whose rows add up to the
partition sizes and whose columns add up to the shard sizes; it is drawn from
the exact distribution, one hypergeometric draw for each entry. Each
partition then deals its rows in a random order by its own row of the matrix,
the rows are exchanged, and every shard puts what it received into a random
order. Sizes are exact, and no task ever sees more than one partition or one
slice of a shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.columns import spare_name
from headroom.llm.tables import checkpointed, read

PARTITIONS = 1 << 16  # rows of the matrix at most; a table with more partitions has them merged
SLICE = 10_000  # rows of a shard that one task puts in order, about
REACH = 12.0  # standard deviations around the mean that a draw looks at


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, taken without replacement from ``good`` and ``bad`` ones.

    Inverts the distribution around its mean, so the urn may hold any number
    of balls (numpy's own sampler stops at a billion).
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    share = good / total
    spread = REACH * math.sqrt(drawn * share * (1 - share)) + REACH
    first, last = max(low, int(drawn * share - spread)), min(high, int(drawn * share + spread) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    summed = np.cumsum(np.exp(weights - weights.max()))
    return first + int(min(np.searchsorted(summed, rng.random() * summed[-1], "right"), last - first))


def communication_matrix(sizes: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Rows that each partition sends to each shard in a uniform shuffle.

    Shard sizes differ by at most one row, larger ones first.
    """
    rng = np.random.default_rng(seed)
    left = [sum(sizes) // shards + (s < sum(sizes) % shards) for s in range(shards)]
    matrix = np.zeros((len(sizes), shards), np.int64)
    for p, size in enumerate(sizes):
        others = sum(left)
        for s in range(shards):
            others -= left[s]
            matrix[p, s] = hypergeometric(rng, left[s], others, size)
            size -= matrix[p, s]
            left[s] -= int(matrix[p, s])
    return matrix


def uniform_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with each row's ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0, without gaps).

    Every order of the rows is equally likely, and shard sizes differ by at
    most one row. Contents play no part: NULLs, empty texts and repeated rows
    are rows like any other, and equal texts may go to different shards. An
    empty table stays empty. Columns of these two names are replaced. The
    input is stored once in the shared folder, so that a lost executor cannot
    change what a row's partition and place are.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    row, place, part, cuts, piece = (spare_name(docs, f"_{name}") for name in ("row", "place", "part", "cuts", "piece"))
    stored = checkpointed(docs.coalesce(PARTITIONS)).withColumn(row, F.monotonically_increasing_id())
    partition = F.shiftright(row, 33).cast("int")
    counts = sorted(tuple(r) for r in stored.groupBy(partition.alias(part)).count().collect())
    matrix = communication_matrix([count for _, count in counts], shards, seed)
    ends = [(p, row_ends.tolist()) for (p, _), row_ends in zip(counts, np.cumsum(matrix, axis=1))]
    # At most PARTITIONS rows of one number a shard.
    ends = F.broadcast(spark.createDataFrame(ends, f"{part} int, {cuts} array<long>"))

    # Each partition in a random order, cut where its row of the matrix says.
    dealt = stored.sortWithinPartitions(F.xxhash64(F.lit(seed), row))
    dealt = dealt.withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    dealt = dealt.withColumn(part, partition).join(ends, part)
    dealt = dealt.withColumn("shard", F.size(F.filter(cuts, lambda end: end <= F.col(place)))).drop(place, part, cuts)

    # Each shard in a random order: slices by one random number, places within a slice by another.
    total = sum(count for _, count in counts)
    slices = total // shards // SLICE + 1
    dealt = dealt.withColumn(piece, F.pmod(F.xxhash64(F.lit(seed + 1), row), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", piece).count()
    starts = starts.select("shard", piece, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(cuts))
    within = Window.partitionBy("shard", piece).orderBy(F.xxhash64(F.lit(seed + 2), row))
    placed = dealt.withColumn(place, F.row_number().over(within)).join(starts, ["shard", piece])
    return placed.select(*docs.columns, "shard", (F.col(cuts) + F.col(place) - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write ``docs`` to the new folder ``path`` as uniform shards, one folder ``shard=<n>`` each."""
    uniform_shards(docs, shards, seed).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return uniform_shards(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
