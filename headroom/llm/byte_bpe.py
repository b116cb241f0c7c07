"""Byte-level BPE encoding and decoding.

A text is cut into pieces by the vocabulary's split pattern, and each piece's
bytes are merged pairwise, lowest rank first. Spark merges the common distinct
pieces once: a higher-order function folds ranked merges over a piece's bytes,
looking pairs up in a literal map. The resulting dictionary has a bounded
number of entries and is broadcast; tasks look pieces up in it. Those that it
lacks are merged in the tasks, or by the same fold where their text is.
Decoding joins the byte strings of the ids.

Byte strings travel through Spark's string functions as text with one
character (U+0000 to U+00FF) per byte.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import bound, spare_name
from headroom.llm.tables import read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLOTS = 1 << 14
NO_TOKEN = "\U0010FFFF"  # comes after the character of any token
TEXTS = 200  # texts whose ids are handed back at once
LONGEST = 64  # characters of a remembered piece, and bytes of a folded one
MEMORY = 120_000  # pieces that a Python worker remembers, some 30 MB

# The split pattern in the standard library's faster terms. They mean the same but for the characters in ``stand_ins``.
FAST = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")

# First and last code point of each run of letters that Unicode 16 added; Python's own tables may be older.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
# The same for numerals.
NEW_NUMERALS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)


@cache
def stand_ins() -> dict[str, str]:
    """For each character that ``FAST`` would take for another kind, one of its own kind."""
    numerals = (c for c in map(chr, range(0x110000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
    known = dict.fromkeys(numerals, "1") | dict.fromkeys("\x1c\x1d\x1e\x1f", "!")
    for runs, kind in ((NEW_LETTERS, "a"), (NEW_NUMERALS, "1")):
        known |= {chr(c): kind for first, last in runs for c in range(first, last + 1)}
    return known


@cache
def _unlike() -> tuple[frozenset[str], dict[int, str]]:
    return frozenset(stand_ins()), str.maketrans(stand_ins())


def split(text: str) -> list[str]:
    """The pieces of ``text`` that are merged on their own, as ``PATTERN`` cuts them by Unicode 16."""
    unlike, kinds = _unlike()
    if unlike.isdisjoint(text):
        return FAST.findall(text)
    return [text[slice(*piece.span())] for piece in FAST.finditer(text.translate(kinds))]


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token in a rank file: one base64 token and its rank to a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _character(token: int) -> str:
    """The character that stands for a token id while pieces are merged; surrogates are left out."""
    return chr(token + 0x100 if token < 0xD700 else token + 0x900)


def pair_slots(ranks: dict[bytes, int]) -> Column:
    """The merged token of each pair of tokens as one literal: an array of short strings, so that a lookup scans a few pairs.

    A string has four characters to a pair and the token that it gives, as
    ``found_in`` reads them. A map would hold two strings for each pair, in the
    driver and in every task.
    """
    slots = ["\1\1\1\1" + NO_TOKEN] * SLOTS
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                pair = _character(left) + _character(right)
                slots[xxhash.xxh64_intdigest(pair.encode(), 42) % SLOTS] += f"\1{pair}\2{_character(rank)}"
    return F.split(F.lit("\3".join(slots)), "\3")


def found_in(slot: Column, pair: Column) -> Column:
    """The token that ``pair`` gives; ``NO_TOKEN``, which the slot begins with, for none."""
    place = F.call_function("instr", slot, F.concat(F.lit("\1"), pair, F.lit("\2")))
    return F.substring(slot, F.greatest(place, F.lit(1)) + 4, F.lit(1))


def merging(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a piece of text to its token ids, by folding the lowest-ranked merge over its bytes.

    On its way a piece is a string with one character per token. Characters
    are in the order of the ranks, so the least merged pair is the next merge.
    """
    table = pair_slots(ranks)
    every_byte = "".join(map(chr, range(256))), "".join(_character(ranks[bytes([b])]) for b in range(256))

    def merged_pair(tokens: Column, at: Column) -> Column:
        pair = F.substring(tokens, at, F.lit(2))
        return found_in(F.get(table, F.pmod(F.xxhash64(pair), F.lit(SLOTS)).cast("int")), pair)

    def merge(tokens: Column, _: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.length(tokens)), lambda at: merged_pair(tokens, at))
        return bound(
            pairs,
            lambda p: F.when(
                F.array_min(p) < NO_TOKEN, F.overlay(tokens, F.array_min(p), F.array_position(p, F.array_min(p)).cast("int"), F.lit(2))
            ).otherwise(tokens),
        )

    def token_id(character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 0xD800, code - 0x100).otherwise(code - 0x900)

    def ids(piece: Column) -> Column:
        tokens = F.translate(F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1"), *every_byte)
        steps = F.sequence(F.lit(1), F.greatest(F.octet_length(piece), F.lit(1)))
        return F.aggregate(steps, tokens, merge, lambda merged: F.transform(F.split(merged, ""), token_id))

    return ids


def merged_ids(piece: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a piece of text, merged by Spark."""
    return merging(ranks)(piece)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece; the time grows little faster than its length."""
    if piece in ranks:
        return [ranks[piece]]
    size, find = len(piece), ranks.get
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # A pair is known by its start and end; a queued pair whose parts have changed no longer fits.
    queue = [(rank, i, i + 2) for i in range(size - 1) if (rank := find(piece[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue
        end[middle], end[start] = 0, stop
        if stop < size:
            before[stop] = start
            if (rank := find(piece[start : end[stop]])) is not None:
                heapq.heappush(queue, (rank, start, end[stop]))
        if start and (rank := find(piece[before[start] : stop])) is not None:
            heapq.heappush(queue, (rank, before[start], stop))
    return [ranks[piece[start:stop]] for start, stop in enumerate(end) if stop]


class Pieces(dict):
    """Token ids of pieces, as packed 32-bit numbers; merges and remembers a piece when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int], common: dict[str, list[int]]):
        super().__init__({piece: np.array(ids, np.int32).tobytes() for piece, ids in common.items()})
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_bytes(piece.encode(), self.ranks), np.int32).tobytes()
        if len(piece) <= LONGEST and len(self) < MEMORY:
            self[piece] = ids
        return ids

    def __reduce__(self):
        return _restored, (self.ranks, dict(self))


def _restored(ranks: dict[bytes, int], packed: dict[str, bytes]) -> Pieces:
    pieces = Pieces(ranks, {})
    pieces.update(packed)
    return pieces


def common_pieces(docs: DataFrame, ranks: dict[bytes, int], most: int, sample: int = 2000) -> dict[str, list[int]]:
    """Token ids of the ``most`` most frequent pieces in a sample of about ``sample`` texts."""
    texts = docs.select("text").sample(min(1.0, sample / max(1, docs.count())), seed=1)
    pieces = texts.select(F.explode(F.regexp_extract_all("text", F.lit("(?U)" + PATTERN), F.lit(0))).alias("piece"))
    counts = pieces.where(F.length("piece") <= LONGEST).groupBy("piece").count()
    top = counts.orderBy(F.desc("count"), "piece").limit(most).repartition(8)
    return {row.piece: row.ids for row in top.select("piece", merged_ids(F.col("piece"), ranks).alias("ids")).collect()}


def looked_up(text: str, known: Pieces) -> tuple[bytes, list[str]]:
    """Packed ids of a text, and its pieces that are still to be merged; -1, -2 and so on stand for these."""
    pieces, rare = split(text), {}
    packed = list(map(known.get, pieces))
    for place, ids in enumerate(packed):
        if ids is None:
            piece = pieces[place]
            raw = piece.encode()
            if len(raw) > LONGEST or raw in known.ranks:
                packed[place] = known[piece]
            else:
                packed[place] = (~rare.setdefault(piece, len(rare))).to_bytes(4, sys.byteorder, signed=True)
    return b"".join(packed), list(rare)


def in_runs(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The ids of each text, cut into runs so that every negative one is a run of its own."""
    alone = np.flatnonzero(ids < 0)
    cuts = np.unique(np.concatenate([ends, alone, alone + 1]))
    runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, ends), pa.int32()), runs)


def encode(docs: DataFrame, ranks_path: str, dictionary: int = 20_000) -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in a new column ``ids`` (array of int).

    NULL and empty texts give an empty array. Special tokens are not
    recognised. ``dictionary`` bounds the broadcast dictionary of common
    pieces; it changes the speed, never the ids. A column named ``ids`` is
    replaced.
    """
    ranks = load_ranks(ranks_path)
    known = docs.sparkSession.sparkContext.broadcast(Pieces(ranks, common_pieces(docs, ranks, dictionary)))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                packed = [b"".join(map(known.value.__getitem__, split(text.as_py() or ""))) for text in batch.slice(start, TEXTS)]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(packed), np.int32))

    return docs.withColumn("ids", ids("text"))


def encode_by_folds(docs: DataFrame, ranks_path: str, dictionary: int = 60_000) -> DataFrame:
    """As ``encode``, but Spark's fold merges the uncommon pieces too, each once for a text.

    Python tasks only split texts and look pieces up. This takes more CPU time.
    Spark puts the merged pieces in their places, so a task needs one Python
    worker: a second one would keep its memory for the steps that follow.
    A fold's time grows with the cube of a piece's length, so pieces of over
    ``LONGEST`` bytes are merged in the tasks.
    """
    ranks = load_ranks(ranks_path)
    known = docs.sparkSession.sparkContext.broadcast(Pieces(ranks, common_pieces(docs, ranks, dictionary, sample=5000)))

    @F.arrow_udf("struct<runs:array<array<int>>,rare:array<string>>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                packed, rare = zip(*(looked_up(text.as_py() or "", known.value) for text in batch.slice(start, TEXTS)))
                ends = np.cumsum([0, *map(len, packed)]) // 4
                runs = in_runs(np.frombuffer(b"".join(packed), np.int32), ends)
                yield pa.StructArray.from_arrays([runs, pa.array(rare, pa.list_(pa.string()))], ["runs", "rare"])

    def filled_in(runs: Column, merged: Column) -> Column:
        return F.flatten(F.transform(runs, lambda run: F.when(run[0] < 0, F.get(merged, -1 - run[0])).otherwise(run)))

    found = spare_name(docs, "_found")
    rows = docs.drop("ids").withColumn(found, look_up("text"))
    merged = F.transform(F.col(found)["rare"], merging(ranks))
    return rows.withColumn("ids", bound(merged, lambda m: filled_in(F.col(found)["runs"], m))).drop(found)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that the token ids stand for; NULL for NULL."""
    ranks = load_ranks(ranks_path)
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def default_ranks() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the decoded bytes."""
    path = default_ranks()
    encoded = encode(read(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
