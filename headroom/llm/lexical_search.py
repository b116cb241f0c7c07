"""Exact ranked search for texts that share rare words, through ball trees.

A document's score for a query is an inner product: the weights of the
query's terms times the document's saturated term counts. Only terms that
some query holds can score, so documents are sparse vectors over the queries'
vocabulary. Each task arranges blocks of documents in a ball tree. Every ball
has a centroid and a radius, and by the Cauchy-Schwarz inequality no document
in it can score more than ``query . centroid + |query| * radius``. Balls are
opened best first; those whose bound, rounded up, is below the score that a
query needs are left out with all they hold, and the documents of opened
leaves get their exact scores.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.llm.tables import checkpointed, read

# ASCII letters in lower case, digits, and all bytes of other characters make terms; the rest separates them.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
SATURATION = 1_000_000_000
LEAF = 64  # documents of a leaf
CELLS = 1 << 22  # documents times terms of a block, which takes some 100 MB
SAMPLE = 20_000  # documents that the first scores are taken from
SLACK = 1 + 1e-6  # far above the rounding errors of a bound


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return text.encode("utf-8", "surrogatepass").translate(TERMS).split() if text else []


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` (all terms of the text), and the ``terms`` of ``vocabulary`` in it with their ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths, numbers, counts, ends = [], [], [], [0]
                for text in part.column(1):
                    found = terms(text.as_py())
                    of_text = Counter(filter(None, map(number.get, found)))
                    lengths.append(len(found))
                    numbers.extend(of_text)
                    counts.extend(of_text.values())
                    ends.append(len(numbers))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((numbers, pa.int32()), (counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, length long, terms array<int>, counts array<long>"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


class BallTree:
    """Balls over the rows of ``points``; ``nodes`` holds (centroid, radius, children or rows)."""

    def __init__(self, points: np.ndarray):
        self.nodes: list[tuple[np.ndarray, float, tuple[int, int] | np.ndarray]] = []
        self._build(points, np.einsum("ij,ij->i", points, points), np.arange(len(points)))

    def _build(self, points: np.ndarray, squares: np.ndarray, rows: np.ndarray) -> int:
        def distances(centre: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares - 2 * (points @ centre) + centre @ centre, 0))

        centre = points.mean(axis=0)
        away = distances(centre)
        number, radius = len(self.nodes), float(away.max()) * SLACK + 1
        self.nodes.append((centre, radius, rows))
        if len(rows) > LEAF and radius > 2:
            # Two poles far apart; each half of the documents is closer to its own.
            first = distances(points[away.argmax()])
            nearer = first - distances(points[first.argmax()])
            order = np.argsort(nearer, kind="stable")
            cut = min(max(int((nearer < 0).sum()), LEAF // 2), len(rows) - LEAF // 2)
            self.nodes[number] = centre, radius, tuple(self._build(points[half], squares[half], rows[half]) for half in (order[:cut], order[cut:]))
        return number


class Queries:
    """Term weights of all queries, and the score that a document needs to be among a query's best."""

    def __init__(self, weights: np.ndarray, floors: np.ndarray, k: int):
        self.weights, self.k = weights.astype(np.float64), k
        self.norms = np.sqrt((self.weights**2).sum(axis=0)) * SLACK
        # Whole numbers up to 2^53 stay exact in doubles, whose products are much faster.
        exact = weights.sum(axis=0).max(initial=0) * (SATURATION // 1000) < 1 << 53
        self.exact = self.weights if exact else weights
        self.best = np.zeros((weights.shape[1], k))
        self.best[:, -1] = floors

    def search(self, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, document ids and scores of the documents that may be among a query's best."""
        tree = BallTree(points)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        queue: list[tuple[float, int, np.ndarray]] = []

        def enqueue(node: int, asking: np.ndarray) -> None:
            centre, radius, _ = tree.nodes[node]
            bounds = ((centre @ self.weights)[asking] + radius * self.norms[asking]) * SLACK + 1
            heapq.heappush(queue, (-float((bounds - self.best[asking].min(axis=1)).max(initial=-1)), node, np.stack([asking, bounds])))

        enqueue(0, np.arange(self.weights.shape[1]))
        while queue:
            _, node, (asking, bounds) = heapq.heappop(queue)
            asking = asking.astype(int)
            asking = asking[bounds >= np.maximum(self.best[asking].min(axis=1), 1)]
            inside = tree.nodes[node][2]
            if not len(asking):
                continue
            if isinstance(inside, tuple):
                for child in inside:
                    enqueue(child, asking)
                continue
            used = np.flatnonzero(points[inside].any(axis=0))
            scores = points[np.ix_(inside, used)].astype(self.exact.dtype, copy=False) @ self.exact[np.ix_(used, asking)]
            document, query = np.nonzero(scores >= np.maximum(self.best[asking].min(axis=1), 1))
            if len(query):
                found.append((asking[query], ids[inside[document]], scores[document, query].astype(np.int64)))
                hit = np.unique(query)
                both = np.concatenate([self.best[asking[hit]], scores[:, hit].T], axis=1)
                self.best[asking[hit]] = np.partition(both, -self.k, axis=1)[:, -self.k :]
        query, document, score = (np.concatenate(part) if found else np.zeros(0, np.int64) for part in (zip(*found) if found else ((), (), ())))
        return self._first(query, document, score)

    def _first(self, query: np.ndarray, document: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best documents of each query, equal scores by id."""
        order = np.lexsort([document, -score, query])
        query, document, score = query[order], document[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < self.k], document[place < self.k], score[place < self.k]


def _search(vectors: DataFrame, weights: np.ndarray, lengths: tuple[int, int], floors: np.ndarray, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each task's best documents, over the vectors given."""
    known = vectors.sparkSession.sparkContext.broadcast((weights, floors))
    documents, total = lengths
    size = max(LEAF, CELLS // max(1, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(*known.value, k)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids, length = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1))
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term, count = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                m = 100 - 50 + 50 * length * documents // total
                points = np.zeros((len(ids), len(weights)))
                points[row, term] = SATURATION * count // (1000 * count + 20 * m[row])
                found = queries.search(ids, points)
                yield pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50, slice_queries: int = 2000) -> DataFrame:
    """The ``k`` documents that match each query text best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of any other characters
    beyond ASCII, with A to Z in lower case. A query's terms count once each:
    the rarer in ``docs``, the heavier. A document scores more the more often
    it holds them, with diminishing returns, and less the longer it is. All
    scores are whole numbers and exact. Fewer rows are returned where fewer
    documents score above 0; equal scores are ordered by ``doc_id``.

    NULL and empty texts, and texts without a term, are no documents. Repeated
    rows are documents of their own. A row without ``doc_id`` counts in the
    statistics, but is never returned. A NULL query finds nothing, and so does
    an empty table on either side. ``docs`` needs whole numbers as ``doc_id``;
    other columns are ignored. Queries are held in memory, ``slice_queries`` at
    a time, with one pass over the documents' vectors for each slice.
    """
    slices = queries.count() // slice_queries + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    return reduce(DataFrame.unionByName, [_ranked(docs, queries.select("item_id", "text").where(part == n), k) for n in range(slices)])


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    queries = items.orderBy("item_id", "text").collect()
    held = [sorted(set(terms(q.text))) for q in queries]
    vocabulary = {term: number for number, term in enumerate(sorted({t for h in held for t in h}), 1)}
    vectors = checkpointed(term_vectors(docs, vocabulary))
    documents, total = vectors.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    with_term = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(vocabulary) + 1, len(queries)), np.int64)
    for number, terms_held in enumerate(held):
        for term in (vocabulary[t] for t in terms_held):
            weights[term, number] = math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term.get(term, 0) + 1)))

    # The k-th best score of any part of the documents is one that the whole has to reach.
    named, floors, lengths = vectors.where("doc_id is not null and size(terms) > 0"), np.zeros(len(queries)), (documents, max(1, total))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")).alias("rank")
    sample = _search(named.sample(min(1.0, SAMPLE / max(1, documents)), seed=1), weights, lengths, floors, k)
    for row in sample.select("query", "score", rank).where(F.col("rank") == k).collect():
        floors[row.query] = row.score
    best = _search(named, weights, lengths, floors, k).select("query", "doc_id", "score", rank).where(F.col("rank") <= k)
    id_type = items.schema["item_id"].dataType.simpleString()
    names = docs.sparkSession.createDataFrame([(number, q.item_id) for number, q in enumerate(queries)], f"query long, item_id {id_type}")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
