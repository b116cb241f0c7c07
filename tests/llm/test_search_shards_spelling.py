"""Ranked search, shards and spelling variants against plain versions of what they compute."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from headroom.llm import lexical_search, sharding, spelling

DOCS = "doc_id long, text string, rank string, shard string, word string"
WORDS = "the of and river stone cloud window paper garden light winter table music copper Äpfel naïve 日本 x1 42".split()


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "other", "other", "other") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    return [None, "", " \n\t ", "The, THE; the!", "river" * 2000, prose(1), prose(1), prose(1), prose(2, 5000), "\x00paper\x7fstone", "of"]


def plain_search(texts, queries, k):
    """Scores of all pairs by the formula, in whole numbers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [Counter(pattern.findall((t or "").translate(lower))) for t in texts]
    n, total = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(t for c in held for t in c)
    rows = []
    for item, query in queries:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(pattern.findall((query or "").translate(lower)))}
        scores = []
        for doc, c in enumerate(held):
            m = 50 + 50 * c.total() * n // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_pair(spark):
    texts = odd_texts() + [prose(s, 5 + s % 90) for s in range(400)]
    queries = [(1, "river Stone"), (2, prose(7, 12)), (3, None), (4, ""), (5, "unknown words"), (6, "日本 NAÏVE naïve äpfel"), (7, "the the of"), (None, "copper 42")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.ranked_documents(table(spark, texts).repartition(5), items, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = plain_search(texts, [(item or 0, query) for item, query in queries], 7)
    assert sorted((item or 0, *rest) for item, *rest in got.collect()) == expected
    sliced = lexical_search.ranked_documents(table(spark, texts), items, k=7, slice_queries=3)
    assert sorted((item or 0, *rest) for item, *rest in sliced.collect()) == expected


def test_search_of_empty_tables_and_rows_without_id(spark):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.ranked_documents(table(spark, []), items).count() == 0
    assert lexical_search.ranked_documents(table(spark, ["river"]), items.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "river river"), (4, "river"), (4, "river"), (5, "stone")], "doc_id long, text string")
    assert [r.doc_id for r in lexical_search.ranked_documents(docs, items).orderBy("rank").collect()] == [4, 4]


def test_every_ball_holds_its_points_and_bounds_their_scores():
    rng = np.random.default_rng(3)
    points = np.where(rng.random((700, 40)) < 0.1, rng.integers(0, 10**6, (700, 40)), 0).astype(float)
    points[300:500] = points[300]
    weights = rng.integers(0, 9000, 40)

    def rows(node):
        inside = tree.nodes[node][2]
        return np.concatenate([rows(c) for c in inside]) if isinstance(inside, tuple) else inside

    tree = lexical_search.BallTree(points)
    assert sorted(rows(0)) == list(range(700))
    for node, (centre, radius, _) in enumerate(tree.nodes):
        bound = centre @ weights + radius * np.sqrt((weights**2).sum())
        assert (points[rows(node)] @ weights).max() <= bound * lexical_search.SLACK + 1


def test_shards_are_exact_and_keep_every_row(spark):
    texts = odd_texts() + ["copied text"] * 90
    docs = table(spark, texts).repartition(7)
    rows = sharding.uniform_shards(docs, shards=8, seed=3).collect()
    assert sorted((r.doc_id, r.text, r.word) for r in rows if r.text) == [(i, t, "other") for i, t in enumerate(texts) if t]
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert sharding.uniform_shards(docs.limit(0), shards=8).count() == 0
    assert sorted(r.shard for r in sharding.uniform_shards(docs.limit(3), shards=8).collect()) == [0, 1, 2]


def test_shards_are_uniform(spark):
    """Each row is equally likely in every shard, and neighbours are not kept together."""
    rows = sharding.uniform_shards(spark.range(0, 40_000, numPartitions=10), shards=4, seed=8).collect()
    first = Counter(r.shard for r in rows if r.id < 4000)
    assert all(abs(first[s] - 1000) < 5 * 27 for s in range(4))
    together = sum(a.shard == b.shard for a, b in pairwise(sorted(rows, key=lambda r: r.id)))
    assert abs(together - 10_000) < 5 * 87
    slots = np.corrcoef([r.slot for r in rows], [r.id for r in rows])[0, 1]
    assert abs(slots) < 5 / 200


def test_hypergeometric_draws_follow_the_distribution():
    rng = np.random.default_rng(1)
    for good, bad, drawn in ((5, 7, 4), (1000, 3000, 800), (3, 100_000, 50_000)):
        draws = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(4000)]
        share, total = good / (good + bad), good + bad
        spread = math.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
        assert abs(np.mean(draws) - drawn * share) < 5 * spread / math.sqrt(4000)
        assert abs(np.std(draws) / spread - 1) < 0.1
        assert max(draws) <= min(good, drawn) and min(draws) >= max(0, drawn - bad)
    assert abs(sharding.hypergeometric(rng, 10**11, 3 * 10**11, 10**6) - 250_000) < 3000
    matrix = sharding.communication_matrix([10, 0, 5, 1000, 3], 4, seed=2)
    assert matrix.sum(axis=1).tolist() == [10, 0, 5, 1000, 3] and matrix.sum(axis=0).tolist() == [255, 255, 254, 254]


def test_shards_are_written_as_files(spark, scratch):
    sharding.write_shards(table(spark, odd_texts()), f"{scratch}/shards", shards=3)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == len(odd_texts()) and back.select("shard").distinct().count() == 3


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


@pytest.mark.parametrize("block", [5_000, 3])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "LIST", block)
    rng = random.Random(4)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 9)))
        counts[word] = rng.randint(1, 200)
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            counts.setdefault(word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :], rng.randint(1, 30))
    counts |= {"aaaaaaaa": 50, "aaaaaaa": 7, "aaaaaab": 900, "chained": 5, "chainedd": 30, "chaineddd": 200}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in kept.items():
        near = sorted((-m, other) for other, m in kept.items() if one_edit(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        expected[word] = (form[1], n, len(near), form[0] and -form[0])
    words = spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)] * 9, "word string, n int")
    rows = spelling.spelling_variants(words).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == expected and len(rows) == len(expected)
    for row in rows:
        root = row.word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root
    assert any(expected[expected[w][0]][0] for w in expected if expected[w][0])


def test_words_of_odd_texts(spark):
    words = [r.word for r in spelling.document_words(table(spark, [None, "", "ÀÉ Straße's x²y 日本 ÿ", "don't-STOP"])).collect()]
    assert words == ["ÀÉ", "straße", "s", "x", "y", "ÿ", "don", "t", "stop"]
    assert spelling.spelling_variants(spelling.document_words(table(spark, []))).count() == 0
