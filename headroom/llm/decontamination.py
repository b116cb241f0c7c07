"""Finding benchmark passages in documents, small edits included.

A document is searched in windows as long as the benchmark items. The CGK
random walk copies a sequence while a random function of the symbol under its
pointer decides whether the pointer moves on; two sequences at a small edit
distance then agree in most places of their copies. Sampling a few places
gives a signature, and repeated signatures retrieve the items that a window
may hold. An exact edit distance decides.

Windows that share too few runs of words with the items of their length to be
within the allowed distance are left out before they are embedded; this never
loses a match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import spare_name
from headroom.llm.tables import read

# Chinese, Japanese, Thai, Lao, Burmese and Khmer letters and vowel signs: written without spaces, each is a word of its own.
UNSPACED = (
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3105-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ebd\u0ec0-\u0ece\u0edc-\u0edf"
    "\u1000-\u103f\u1050-\u108f\u109a-\u109d\ua9e0-\ua9ef\ua9fa-\ua9fe\uaa60-\uaa7f\u1780-\u17d3\u17d7\u17dc\u17dd"
)
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
WALKS = 8  # embeddings of each window
TABLES = 24  # signatures from each embedding
PLACES = 3  # places sampled for a signature
STRETCH = 6  # they lie this close together, as copies differ in stretches
CHUNK = 8192  # windows embedded at once


def allowed_edits(words: int, similarity: float) -> int:
    """Most word insertions, deletions and replacements in a match of an item of ``words`` words."""
    return int(words * (1 - similarity) + 1e-9)


def embed(rows: np.ndarray, walk: int) -> np.ndarray:
    """CGK copies of ``rows`` (word numbers, 0 at the end) under random walk ``walk``."""
    size = rows.shape[1]
    factors = np.random.default_rng([walk, size]).integers(1, 1 << 62, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
    at, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    copy = np.empty((2 * size, len(rows)), np.uint64)
    for step, factor in enumerate(factors):
        copy[step] = rows[every, np.minimum(at, size - 1)]
        at += ((copy[step] + np.uint64(1)) * factor >> np.uint64(63)).astype(np.int64)
    return copy


def signatures(copy: np.ndarray, walk: int) -> Iterator[np.ndarray]:
    """One 64-bit signature per row and table, from places sampled out of its CGK copy."""
    rng = np.random.default_rng([walk, len(copy), 1])
    for _ in range(TABLES):
        places = rng.integers(0, max(1, len(copy) * 3 // 4 - STRETCH)) + rng.choice(STRETCH, PLACES, replace=False)
        places = np.minimum(places, len(copy) - 1)
        yield sum((copy[p] + np.uint64(1)) * f for p, f in zip(places, rng.integers(1, 1 << 63, PLACES, np.uint64)))


def infix_distance(item: list[int], text: list[int]) -> int:
    """Smallest edit distance between ``item`` and any run of words in ``text`` (bit-parallel)."""
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for word in text:
        equal = masks.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & top) - bool(less & top)
        best = min(best, distance)
        more, less, steady = more << 1 & full, less << 1 & full, equal | down
        up, down = less | ~(steady | more) & full, more & steady
    return best


def runs(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A number for every run of ``length`` words; -1 where a word is 0."""
    count = max(0, len(words) - length + 1)
    code, known = np.zeros(count, np.int64), np.ones(count, bool)
    for place in range(length):
        part = words[place : count + place]
        code, known = code * base + part, known & (part > 0)
    return np.where(known, code, -1)


class Items:
    """Benchmark items as word numbers, with their runs of words and their signatures by length."""

    def __init__(self, texts: list[tuple[int, str]], similarity: float):
        self.words: dict[str, int] = {}
        self.items = [(i, [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(t.lower())]) for i, t in texts]
        self.edits = [allowed_edits(len(words), similarity) for _, words in self.items]
        self.base = len(self.words) + 1
        by_size = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            if len(words) > 1:
                by_size[len(words)].append(number)
        self.by_size = {size: np.array(numbers) for size, numbers in sorted(by_size.items())}
        self.tables = {size: list(self._sign(np.array([self.items[n][1] for n in numbers]))) for size, numbers in self.by_size.items()}
        # An edit breaks as many runs as they are long, so short items are known by pairs, others by triples.
        self.run = {size: 3 if size - 2 > 3 * allowed_edits(size, similarity) else 2 for size in self.by_size}
        self.runs = {
            size: np.unique(np.concatenate([runs(np.array(self.items[n][1]), self.run[size], self.base) for n in numbers]))
            for size, numbers in self.by_size.items()
        }
        self.any_run = {length: np.unique(np.concatenate([r for s, r in self.runs.items() if self.run[s] == length] or [[]])) for length in (2, 3)}

    @staticmethod
    def _sign(rows: np.ndarray) -> Iterator[np.ndarray]:
        for walk in range(WALKS):
            yield from signatures(embed(rows.astype(np.uint64), walk), walk)

    def windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each item length with the starts of the windows that share enough runs with items of that length."""
        hits = {}
        for length, known in self.any_run.items():
            code = runs(words, length, self.base) if len(known) else np.zeros(0, np.int64)
            places = np.flatnonzero(code >= 0)
            places = places[np.isin(code[places], known)]
            hits[length] = places, code[places]
        for size, numbers in self.by_size.items():
            length = self.run[size]
            places, code = hits[length]
            places = places[np.isin(code, self.runs[size])]
            needed = size - length + 1 - length * self.edits[numbers[0]]
            if needed < 1:  # so many edits are allowed that a copy may share no run
                yield size, np.arange(len(words))
                continue
            if len(places) < needed:
                continue
            # Windows that hold the needed runs start between the last one's reach and the first one.
            low = np.maximum(places[needed - 1 :] - (size - length), 0)
            count = np.maximum(places[: len(places) - needed + 1] - low + 1, 0)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield size, np.unique(np.repeat(low, count) + offset)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of windows and the items that their signatures retrieve."""
        for size, starts in self.windows(words):
            numbers = self.by_size[size]
            for part in np.split(starts, range(CHUNK, len(starts), CHUNK)) if len(starts) else []:
                places = part[:, None] + np.arange(size)
                rows = np.where(places < len(words), words[np.minimum(places, len(words) - 1)], 0)
                for mine, theirs in zip(self._sign(rows), self.tables[size]):
                    order = np.argsort(theirs, kind="stable")
                    low, high = (np.searchsorted(theirs[order], mine, side) for side in ("left", "right"))
                    for step in range((high - low).max(initial=0)):
                        hit = np.flatnonzero(low + step < high)
                        yield part[hit], numbers[order[low[hit] + step]]

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """(text number, item number, edits) of every benchmark item found in a text."""
        found = [[self.words.get(w, 0) for w in WORD.findall(t.lower())] if t else [] for t in texts]
        first = np.cumsum([0, *(len(f) + 1 for f in found)])
        words = np.fromiter(chain.from_iterable(chain(f, (0,)) for f in found), np.int64, first[-1])
        if len(words) < 2 or not self.by_size:
            return
        hits = [np.unique(s * len(self.items) + n) for s, n in self.candidates(words)]
        start, number = np.divmod(np.unique(np.concatenate(hits)) if hits else np.zeros(0, np.int64), len(self.items))
        owner = np.searchsorted(first, start, "right") - 1
        spans: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for o, n, s in zip(owner.tolist(), number.tolist(), start.tolist()):
            slack = self.edits[n] + len(self.items[n][1]) // 4
            low, high = max(0, s - first[o] - slack), s - first[o] + len(self.items[n][1]) + slack
            if spans[o, n] and spans[o, n][-1][1] >= low:
                spans[o, n][-1][1] = high
            else:
                spans[o, n].append([low, high])
        for (o, n), regions in spans.items():
            edits = min(infix_distance(self.items[n][1], found[o][low:high]) for low, high in regions)
            if edits <= self.edits[n]:
                yield o, n, edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, slice_chars: int = 32_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a copy or an edited copy.

    An item counts as held when some run of the document's words (case and
    punctuation aside) can be turned into it with at most ``1 - similarity``
    of its length in word edits. In scripts written without spaces each
    character is a word. NULL and empty texts, and items of fewer
    than two words, match nothing; repeated rows each count. The benchmark is
    held in memory in slices of about ``slice_chars`` characters, with one
    pass over the documents for each. Returns ``doc_id``, ``item_id``,
    ``item_words`` and ``edits``.
    """
    benchmark = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = int(chars // slice_chars) + 1
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, item_words int, edits int"

    def search(part: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part).orderBy("item_id", "text").collect()
        items = docs.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in rows], similarity))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = items.value
            for batch in batches:
                out = [(batch["doc_id"].iat[o], known.items[n][0], len(known.items[n][1]), e) for o, n, e in known.matches(batch["text"].tolist())]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "item_words", "edits"])

        return docs.select("doc_id", "text").mapInPandas(find, schema)

    found = search(0)
    for part in range(1, slices):
        found = found.unionByName(search(part))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    id_found = spare_name(docs, "_found")
    found = find_benchmark_passages(docs, benchmark, similarity).select(F.col("doc_id").alias(id_found)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(id_found)), "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
