"""Text quality by histogram gradient-boosted trees over document statistics.

Statistics (character classes, repetition, word and line shape) are computed
for every document. Trees are fitted on a bounded sample of labelled
documents: values are binned once, and each split is chosen from histograms
of gradients per bin. The fitted trees are flattened into arrays, so a batch
of documents descends all trees with a few numpy gathers.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.tables import read

STATISTICS = [
    "log_bytes", "upper", "lower", "digit", "space", "newline", "symbol", "non_ascii", "log_words",
    "distinct_words", "word_bytes", "top_word", "distinct_lines", "words_per_line", "edge_symbols",
]
BINS = 64


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; zeros for a NULL or empty text."""
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(STATISTICS)
    counts, n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(raw)
    upper, lower, digit = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    space, other = counts[32] + counts[9:14].sum(), counts[128:].sum()
    words, lines = raw.split(), raw.split(b"\n")
    distinct = Counter(words)
    top = max(distinct.values(), default=0)
    edges = sum(w[-1] in b"!#$%&*|<>=~^" for w in words)
    return [
        np.log1p(n), upper / n, lower / n, digit / n, space / n, counts[10] / n,
        (n - upper - lower - digit - space - other) / n, other / n, np.log1p(len(words)),
        len(distinct) / max(1, len(words)), n / max(1, len(words)), top / max(1, len(words)),
        len(set(lines)) / len(lines), len(words) / len(lines), edges / max(1, len(words)),
    ]


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; a leaf's children are itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray  # values up to the threshold go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``."""
        node, rows = np.tile(self.roots, (len(x), 1)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smallest: int = 10) -> Trees:
    """Fit boosted trees to 0/1 labels by logistic loss; without both labels present, a constant."""
    mean = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T] if len(y) else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) if len(y) else x
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, margin = [], np.full(len(y), base)
    offsets = np.arange(x.shape[1]) * BINS

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int) -> int:
        me, total_g, total_h = len(nodes), g[rows].sum(), h[rows].sum()
        nodes.append([0, 0.0, me, me, rate * total_g / (total_h + 1)])
        if level == depth or len(rows) < 2 * smallest:
            return me
        slots = (binned[rows] + offsets).ravel()
        size = x.shape[1] * BINS
        sums = [np.bincount(slots, np.repeat(v, x.shape[1]), size).reshape(-1, BINS).cumsum(axis=1) for v in (g[rows], h[rows], np.ones(len(rows)))]
        left_g, left_h, left_n = sums
        gain = left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1) - total_g**2 / (total_h + 1)
        gain[(left_n < smallest) | (len(rows) - left_n < smallest)] = 0
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, cut] <= 1e-6:
            return me
        goes_left = binned[rows, feature] <= cut
        children = [grow(rows[side], g, h, level + 1) for side in (goes_left, ~goes_left)]
        nodes[me] = [feature, cuts[feature][cut], *children, 0.0]
        return me

    for _ in range(trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-margin))
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), 0))
        one = _flat(0.0, [0], [[a, t, left - first, right - first, v] for a, t, left, right, v in nodes[first:]], depth)
        q = one.probability(x)
        margin += np.log(q / (1 - q))
    return _flat(base, roots, nodes, depth)


def _flat(base: float, roots: list[int], nodes: list[list[float]], depth: int) -> Trees:
    columns = np.array(nodes, float).reshape(-1, 5).T
    feature, left, right = (columns[i].astype(np.int64) for i in (0, 2, 3))
    return Trees(base, np.array(roots, np.int64), feature, columns[1], left, right, columns[4], depth)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out.

    A document is held out when crc32 of its id modulo ``folds`` is 0; a NULL
    id is held out. About ``sample`` labelled documents, picked by a hash of
    their ids, are fitted; only ``text`` enters a score. NULL labels are
    ignored. Every row of ``docs`` gives one row: ``doc_id``, ``held_out``,
    ``score`` (0 to 1, higher: better text) and ``predicted``.
    """
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    usable = labels.where(F.col("quality").isin(0, 1) & ~apart).select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = sample / max(sample, usable.count())
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "quality", measure("text").alias("x"))
    fitted = rows.toPandas().sort_values("doc_id", kind="stable", ignore_index=True)
    x = np.array(fitted["x"].tolist(), float).reshape(-1, len(STATISTICS))
    model = fit_trees(x, fitted["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
        return pd.Series(model.probability(x))

    scored = docs.select("doc_id", apart.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
