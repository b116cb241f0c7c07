"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds
(multiplies) the vectors of its letters, each permuted (rotated) by its place,
and a text's vector bundles (adds) those of its n-grams. A language's
prototype bundles its training texts; a text gets the language whose prototype
has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import spare_name
from headroom.llm.tables import read

UNKNOWN = "und"
DIMENSIONS = 1024
NGRAM = 3
ROWS = 256  # texts bundled together
GAPS = re.compile(r"[\W\d_]+")
LETTERS = 1 << 18  # letters whose n-grams are counted at once, some 20 MB
GRAMS = 2048  # n-grams whose vectors are held at once, some 10 MB
CONFIDENT = 0.2  # cosine that no text without a prototype reaches: noise is about 0.03


@cache
def numerals() -> frozenset[str]:
    """Fractions, Roman numerals and the like, which Python counts among the characters of words."""
    return frozenset(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())


def letters(text: str | None) -> str:
    """The lower-cased letters of a text, with one space for anything between them."""
    words = GAPS.sub(" ", (text or "").lower())
    if not words.isascii() and not numerals().isdisjoint(words):
        words = GAPS.sub(" ", "".join(" " if c in numerals() else c for c in words))
    return words.strip()


@cache
def letter_vector(point: int) -> np.ndarray:
    """The fixed random +1/-1 vector of a code point, equal on every machine."""
    return np.random.default_rng(point).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def ngram_vectors(grams: np.ndarray) -> np.ndarray:
    """Vectors of n-grams given as rows of code points."""
    points, places = np.unique(grams, return_inverse=True)
    vectors = np.stack([letter_vector(p) for p in points.tolist()])
    places = places.reshape(grams.shape)
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(NGRAM):
        bound *= np.roll(vectors, NGRAM - 1 - place, axis=1)[places[:, place]]
    return bound


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One bundled vector per text over its lower-cased letters and word gaps; all zero without letters."""
    words = [letters(t) for t in texts]
    joined = "".join(f"\0 {w} " if w else "\0" for w in words)
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    begun = 0  # texts that begin before the letters at hand
    for start in range(0, len(joined), LETTERS):
        # The last n-grams reach into the letters that follow.
        points = np.frombuffer(joined[start : start + LETTERS + NGRAM - 1].encode("utf-32-le"), "<u4")
        first = max(0, begun - 1)
        owner = np.cumsum(points == 0) + (begun - 1 - first)
        begun += np.count_nonzero(points[:LETTERS] == 0)
        add_ngrams(bundled[first : first + owner[-1] + 1], points, owner)
    return bundled


def add_ngrams(bundled: np.ndarray, points: np.ndarray, owner: np.ndarray) -> None:
    """Add the vectors of the n-grams in ``points`` to the rows of ``bundled`` that ``owner`` names; code point 0 parts texts."""
    seen = np.zeros(0x110000, bool)
    seen[points] = seen[0] = True
    alphabet = np.flatnonzero(seen)  # code point 0 comes first
    signs = (np.cumsum(seen) - 1)[points]
    starts = max(0, len(signs) - NGRAM + 1)
    code, whole = owner[:starts].copy(), np.ones(starts, bool)
    for place in range(NGRAM):
        code = code * len(alphabet) + signs[place : starts + place]
        whole &= signs[place : starts + place] > 0
    code, times = np.unique(code[whole], return_counts=True)
    owner, gram = np.divmod(code, len(alphabet) ** NGRAM)
    order = np.argsort(gram, kind="stable")
    owner, times = owner[order], times[order]
    gram, column = np.unique(gram[order], return_inverse=True)
    for first in range(0, len(gram), GRAMS):
        some = gram[first : first + GRAMS]
        held = slice(*np.searchsorted(column, (first, first + GRAMS)))
        counts = np.zeros((len(bundled), len(some)), np.float32)
        counts[owner[held], column[held] - first] = times[held]
        places = [some // len(alphabet) ** (NGRAM - 1 - place) % len(alphabet) for place in range(NGRAM)]
        bundled += counts @ ngram_vectors(alphabet[np.stack(places, axis=1)]).astype(np.float32)


def language_prototypes(docs: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """Unit-length prototype vector of each non-NULL ``lang`` in ``docs``.

    Each prototype bundles about ``per_language`` distinct texts, picked by a
    hash of their content, so copies carry no weight and what is fitted and collected stays bounded: one vector
    per language and fitting task.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.texts for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return {}
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items()])
    sample = known.select("lang", "text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share).distinct()

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), ROWS):
                    sums[lang] = sums.get(lang, 0) + text_vectors(texts.iloc[start : start + ROWS].tolist()).sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    totals: dict[str, np.ndarray] = {}
    for row in sample.repartition(8).mapInPandas(bundle, "lang string, vector array<double>").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.array(row.vector)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(totals.items()) if v.any()}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score``, the cosine with the best prototype (0 at least).

    A NULL text, or one without letters, gives ``und`` and 0, as does any
    text when there are no prototypes. Equal cosines give the first language
    in alphabetical order.
    """
    names = list(prototypes)
    profile = np.stack(list(prototypes.values())).astype(np.float32) if names else None

    def of_some(texts: list[str | None]) -> pa.StructArray:
        vectors = text_vectors(texts)
        length = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ profile.T / np.maximum(length, 1e-9)[:, None] if names else np.zeros((len(vectors), 1))
        langs = [names[b] if names and n else UNKNOWN for b, n in zip(cosines.argmax(axis=1), length)]
        scores = np.clip(np.where(length > 0, cosines.max(axis=1), 0), 0, 1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                yield of_some(batch.slice(start, ROWS).to_pylist())

    return of(text)


def predict_languages(docs: DataFrame, per_language: int = 2000, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Language of every document, learned from ``text`` and ``lang`` of the documents that are not held out.

    A document is held out when crc32 of its id modulo ``folds`` is
    ``held_out``; a NULL id is not held out. Every row of ``docs`` gives one
    row: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", apart.alias("held_out"))
    prototypes = language_prototypes(docs.where(~F.col("held_out")), per_language)
    return docs.select("doc_id", "held_out", identify(F.col("text"), prototypes).alias("p")).select("doc_id", "held_out", "p.*")


def drop_unidentified(docs: DataFrame, per_language: int = 2000) -> DataFrame:
    """``docs`` with the language of each text as ``lang``, without texts that are in no language.

    Texts that are NULL or have no letter of any script go. Languages are
    learned from the texts whose ``lang`` is known. A text that is like none of
    them keeps the ``lang`` that it had, and stays: in a script that no
    labelled text uses, the best writing scores like noise.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    prototypes = language_prototypes(written, per_language)
    if not prototypes:
        return written
    found = spare_name(docs, "_found")
    written = written.withColumn(found, identify(F.col("text"), prototypes))
    sure = F.col(found)["score"] >= CONFIDENT
    return written.withColumn("lang", F.when(sure, F.col(found)["lang_pred"]).otherwise(F.col("lang"))).select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(read(spark, data_dir, "documents"))
