"""Finding licence notices in texts with MinHash over text windows.

Words are compared in shingles of five. A text is cut into overlapping
windows as long as the notices, each window gets MinHash signatures, and the
bands of a signature retrieve the notices that may be there. The share of a
notice's shingles that the window holds decides. Notices under five words are
matched exactly as whole phrases. Everything runs as native column expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import bound
from headroom.llm.tables import read

SHINGLE = 5
# With two hashes a band, 24 bands retrieve a window at similarity 0.6 with probability 1 - 0.64^24, over 0.9999.
BANDS, ROWS = 24, 2

# Notices as projects and pages state them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Other usual wordings.
WORDINGS = {
    "MIT": ["Licensed under the MIT License", "The MIT License (MIT)", "MIT licensed", "Licensed under MIT", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": ["Licensed under Apache 2.0", "Released under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-3.0": ["Licensed under the GPLv3", "Released under the GPLv3", "SPDX-License-Identifier: GPL-3.0"],
    "GPL-2.0": ["Licensed under the GPLv2", "Released under the GPLv2", "SPDX-License-Identifier: GPL-2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "ISC": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "MPL-2.0": ["SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "All-Rights-Reserved": ["All rights reserved"],
}


def all_notices() -> dict[str, list[str]]:
    """Every known wording by licence: short notices, full texts, standard file headers, and the openings of long licences."""
    out = {name: [notice] for name, notice in NOTICES.items()}
    for name, wordings in WORDINGS.items():
        out.setdefault(name, []).extend(wordings)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        out.setdefault(re.sub(r"\.(header|opening)$", "", path.stem), []).append(path.read_text())
    return out


def notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def telling_phrases(notices: list[list[str]], containment: float) -> list[str]:
    """Three-word phrases of which every text that holds ``containment`` of a notice's shingles has at least one."""
    out: set[str] = set()
    for words in sorted(notices, key=len):
        phrases = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
        parts = {tuple(words[i : i + SHINGLE]): set(phrases[i : i + 3]) for i in range(len(words) - SHINGLE + 1)}
        if len(parts) > 20:
            # More shingles than may be missing need a phrase; take phrases already chosen, then long ones, as they are rare.
            for phrase in sorted(set(phrases), key=lambda p: (p not in out, -len(p), p)):
                if sum(not out.isdisjoint(held) for held in parts.values()) > (1 - containment) * len(parts) + 1:
                    break
                out.add(phrase)
            continue
        # A shingle has three phrases, so every third one is enough; take those without short ones.
        out |= set(max((phrases[first::3] for first in range(3)), key=lambda some: min(map(len, some))))
    return sorted(out)


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words."""
    last = F.size(words) - SHINGLE + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))


def band_keys(hashes: Column) -> Column:
    """Number and key of each MinHash band of a set of shingles."""

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))))

    return F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(*[smallest(b * ROWS + r) for r in range(ROWS)]).alias("key")) for b in range(BANDS)])


def plain_words(text: Column) -> Column:
    """Lower-cased words with one space before, between and after them."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def short_notices(docs: DataFrame, notices: list[tuple[str, list[str]]]) -> DataFrame:
    """The notices that documents hold word for word, as ``find_licenses`` gives them."""

    def places(text: Column) -> Column:
        """Licence and first word of each notice, NULL where it is not held."""
        found = []
        for name, words in notices:
            before = F.trim(F.substring_index(text, f" {' '.join(words)} ", 1))
            word = F.when(before == "", 0).otherwise(F.size(F.split(before, " ")))
            found.append(F.when(F.contains(text, F.lit(f" {' '.join(words)} ")), F.struct(F.lit(name).alias("license"), word.alias("word"))))
        return F.array_compact(F.array(*found)).cast("array<struct<license:string,word:int>>")

    held = docs.select("doc_id", F.inline(bound(plain_words(F.col("text")), places)))
    return held.groupBy("doc_id", "license").agg(F.min("word").alias("word")).select("doc_id", "license", F.lit(1.0).alias("containment"), "word")


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.8) -> DataFrame:
    """Licence notices that documents hold: ``doc_id``, ``license``, ``containment`` and the ``word`` it starts at.

    A notice is held where a window has at least ``containment`` of its
    shingles, case and punctuation aside; of several places the best, then
    the first, is given. Notices under five words are held where the text has
    exactly these words in a row. ``word`` is the number, from 0, of the first
    word that text and notice share. NULL texts hold none. Rows with the same
    ``doc_id``, or with none, are reported together. ``notices`` has the wordings by licence, by default all known.
    """
    wordings = [(name, notice_words(n)) for name, some in (all_notices() if notices is None else notices).items() for n in some]
    short, long = ([w for w in wordings if (len(w[1]) < SHINGLE) == under] for under in (True, False))
    exact = short_notices(docs, short)
    if not long:
        return exact
    spark, telling = docs.sparkSession, telling_phrases([words for _, words in long], containment)
    known = spark.createDataFrame(long, "license string, words array<string>")
    known = known.select("license", shingles(F.col("words")).alias("parts")).withColumn("size", F.size("parts"))
    known = known.select("license", "parts", "size", F.inline(band_keys(F.col("parts"))))

    # A shingle in common means a telling phrase in common, so other texts and windows can be left out.
    may = bound(plain_words(F.col("text")), lambda t: F.when(reduce(or_, [F.contains(t, F.lit(f" {p} ")) for p in telling]), F.split(F.trim(t), " ")))
    texts = docs.select("doc_id", may.alias("words")).where(F.size("words") >= SHINGLE)
    phrase_here = F.filter(
        F.sequence(F.lit(1), F.size("words") - 2),
        lambda i: F.array_join(F.slice("words", i, 3), " ").isin(telling),
    )
    texts = texts.select("doc_id", shingles(F.col("words")).alias("hashes"), phrase_here.alias("told"))

    def windows(size: int) -> Column:
        """Windows of ``size`` shingles that hold a telling phrase."""
        starts = F.flatten(
            F.transform("told", lambda at: F.sequence(F.greatest(at - size - 1, F.lit(1)), F.greatest(F.least(at, F.size("hashes")), F.lit(1))))
        )
        starts = F.filter(F.array_distinct(starts), lambda start: start % max(1, size // 8) == 0)
        return F.transform(starts, lambda start: F.struct(F.lit(size).alias("size"), start.alias("start")))

    sizes = sorted({len(words) - SHINGLE + 1 for _, words in long})
    cut = texts.select("doc_id", "hashes", F.inline(F.concat(*map(windows, sizes))))
    near = F.slice("hashes", F.greatest(F.col("start") - F.ceil(F.col("size") / 4).cast("int"), F.lit(1)), F.col("size") + 2 * F.ceil(F.col("size") / 4).cast("int"))
    cut = cut.select("doc_id", "size", "start", near.alias("near"), F.slice("hashes", F.col("start"), F.col("size")).alias("window"))
    keyed = cut.select("doc_id", "size", "start", "near", F.inline(band_keys(F.col("window"))))
    # The notices came with the call, so they are small; the windows are many and stay where they are.
    met = keyed.join(F.broadcast(known), ["size", "band", "key"]).withColumn("shared", F.array_intersect("near", "parts"))
    met = met.withColumn("containment", F.size("shared") / F.size(F.array_distinct("parts"))).where(F.col("containment") >= containment)
    before = F.greatest(F.col("start") - F.ceil(F.col("size") / 4).cast("int"), F.lit(1)) - 1
    held = met.select("doc_id", "license", "start", "size", "containment", (before + F.array_position("near", F.col("shared")[0])).cast("int").alias("first"))
    best = held.groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("start")).alias("start"), "size", "first")).alias("best"))
    # Notices that differ in a word meet at the same place; the one that fits best is meant.
    fits = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "best.*")).alias("fits"))

    def meant(one: Column) -> Column:
        return ~F.exists("fits", lambda other: (other["containment"] > one["containment"]) & (F.abs(other["start"] - one["start"]) < F.least(one["size"], other["size"]) + SHINGLE))

    found = fits.select("doc_id", F.inline(F.filter("fits", meant))).select("doc_id", "license", "containment", (F.col("first") - 1).alias("word"))
    both = found.unionByName(exact).groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("word"))).alias("best"))
    return both.select("doc_id", "license", "best.containment", (-F.col("best.word")).alias("word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return find_licenses(read(spark, data_dir, "documents"))
