"""Groups of spelling variants: rare words one edit away from a much more frequent one.

Two words at most one edit apart share most of their letter pairs. The pairs
of each word are ordered from the rarest to the commonest in the vocabulary.
Its first three are its prefix, and two of them that do not overlap are its
pivots, chosen by dynamic programming to be as rare as possible. One edit
cannot break both pivots, so of two near words, the pivots of the one whose
prefix ends earlier meet the prefix of the other, at the same place or one
letter further. Words meet by equal pair, place and length, and only words
that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headroom.llm.tables import checkpointed

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3  # letter pairs: one edit breaks at most two of them
COPIES = 64  # of each pair's frequency
LIST = 5_000  # words of one pair, place and length that meet in one task


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``, A to Z in lower case, repeats kept.

    NULL and empty texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of enough letters and rows; a NULL word is none."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def with_grams(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``n`` with the word's ``grams``: its letter pairs, rarest first, as structs of frequency, pair and place."""
    pairs = vocabulary.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at"))
    pairs = pairs.withColumn("gram", F.substring("word", F.col("at"), F.lit(2)))
    # A few letter pairs are in most words, so each frequency is handed out in several copies.
    frequency = pairs.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    frequency = frequency.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    pairs = pairs.withColumn("copy", F.pmod(F.xxhash64("word"), F.lit(COPIES)).cast("int"))
    rated = pairs.join(frequency, ["gram", "copy"]).groupBy("word", "n")
    return rated.agg(F.array_sort(F.collect_list(F.struct("df", "gram", "at"))).alias("grams"))


def pivots(prefix: Column) -> Column:
    """The two letter pairs of ``prefix`` that do not overlap and are rarest together.

    Goes through the pairs by place and keeps, up to each, the rarest single
    pair and the rarest couple that ends there or before.
    """
    pair = "struct<df:bigint,gram:string,at:int>"
    start = F.lit(None).cast(f"struct<single:{pair},last:{pair},couple:struct<cost:bigint,a:{pair},b:{pair}>>")

    def step(best: Column, gram: Column) -> Column:
        # The pair just before may overlap this one; all earlier ones are free.
        free = F.when(best["last"]["at"] <= gram["at"] - 2, F.least(best["single"], best["last"])).otherwise(best["single"])
        couple = F.when(free.isNotNull(), F.struct((free["df"] + gram["df"]).alias("cost"), free.alias("a"), gram.alias("b")))
        single = F.least(best["single"], best["last"])
        return F.struct(single.alias("single"), gram.alias("last"), F.least(best["couple"], couple).alias("couple"))

    by_place = F.array_sort(prefix, lambda x, y: x["at"] - y["at"])
    return F.aggregate(by_place, start, step, lambda best: F.array(best["couple"]["a"], best["couple"]["b"]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of ``vocabulary`` words that differ by exactly one inserted, deleted or replaced letter.

    Each pair appears once in either direction, as ``word``, ``n``, ``near``
    and ``near_n``. Words need at least four letters.
    """
    rated = with_grams(vocabulary).withColumn("size", F.length("word"))
    last = F.struct(F.col("grams")[PREFIX - 1]["df"].alias("df"), F.col("grams")[PREFIX - 1]["gram"].alias("gram"))
    rated = checkpointed(rated.withColumn("last", last))
    # A pair that a word repeats is in its prefix at every place.
    listed = F.filter("grams", lambda g: F.struct(g["df"].alias("df"), g["gram"].alias("gram")) <= F.col("last"))
    listed = rated.select(F.inline(listed), "size", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last")).drop("df")

    # One edit leaves a later pair where it is (replacement), or moves it with the length (or not, if the edit comes later).
    moves = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved")) for longer, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    chosen = rated.select("word", "n", "last", "size", F.explode(pivots(F.slice("grams", 1, PREFIX))).alias("g"))
    chosen = chosen.select("word", "n", "last", F.col("g.gram").alias("gram"), "size", F.col("g.at").alias("at"), F.explode(moves).alias("m"))
    chosen = chosen.select("word", "n", "last", "gram", (F.col("at") + F.col("m.moved")).alias("at"), (F.col("size") + F.col("m.longer")).alias("size"))

    # Long lists are cut into blocks, each of which meets all pivots of its key.
    key = ["gram", "at", "size"]
    blocks = listed.groupBy(*key).agg((F.count(F.lit(1)) / LIST).cast("int").alias("blocks")).where("blocks > 0")
    listed = listed.join(blocks, key, "left").withColumn("block", F.pmod(F.xxhash64("near"), F.coalesce("blocks", F.lit(0)) + 1).cast("int")).drop("blocks")
    chosen = chosen.join(blocks, key, "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(0))))).drop("blocks")
    met = chosen.join(listed, [*key, "block"]).where((F.col("last") <= F.col("near_last")) & (F.levenshtein("word", "near", 1) == 1))
    ways = [F.struct(*[F.col(c).alias(name) for c, name in zip(order, ("word", "n", "near", "near_n"))]) for order in (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))]
    return met.select(F.inline(F.array(*ways))).distinct()


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of a table of occurrences with the more frequent word that it is a variant of.

    ``words`` has one row for each occurrence of a ``word``; other columns are
    ignored. Words of fewer letters or occurrences take no part, nor do NULLs.
    A word's ``form`` is the most frequent of the words one edit away (the
    first in code-point order, if several are), provided that it is at least
    ``ratio`` times as frequent; ``root`` is where the chain of forms ends, or
    the word itself. Also returns the occurrences ``n``, the number of words
    one edit away ``n_near`` and the form's occurrences ``form_n``. ``ratio``
    must be over 1, so that chains end. An empty table gives an empty table.
    """
    vocabulary = checkpointed(word_counts(words, max(min_length, PREFIX + 1), min_count))
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top")
    )
    frequent = -F.col("top.n") >= ratio * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("top.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("top.n")).alias("form_n"),
    )
    forms = checkpointed(forms)
    # Every step doubles the distance that a word has followed its chain.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = checkpointed(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if not followed.where("moved").take(1):
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
