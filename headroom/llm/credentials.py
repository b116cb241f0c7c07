"""Finding credentials in texts through an inverted index of trigrams.

Each rule is a regular expression. The trigrams that any match must contain
are derived from it as a Boolean query. Documents are indexed by the trigrams
that the rules mention, the postings are intersected by the queries, and only
the documents that remain are searched with the expression itself. Rules
without mandatory trigrams search every document. Everything runs as native
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as kind
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.llm.columns import bound, spare_name
from headroom.llm.tables import read

MOST_STRINGS = 64  # exact strings followed through a pattern
SPAN = "array<struct<start:int,place:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# A private key goes on to its END line. Without one, to the end of its encryption headers and base64 lines, of which
# the last may be short. Line breaks may be written as \n, and lines may be quoted. Possessive repeats keep the stack flat.
BREAK = r"""(?:[\s>#"'+,]|\\[nr])*+"""
KEY_TO_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
KEY_LINES = rf"""(?:{BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{BREAK}[A-Za-z0-9+/]{{24,}}+=*+)*+(?:{BREAK}[A-Za-z0-9+/]++=*+(?![^\s\\"']|[\x20\t]+\S))?+"""
MORE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{KEY_TO_END}|{KEY_LINES})"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _strings(nodes) -> set[str] | None:
    """All strings that a piece of pattern matches, lower-cased, or None if there are many."""
    found = {""}
    for op, value in nodes:
        if op is kind.LITERAL:
            more = {chr(value).lower()}
        elif op is kind.IN and all(o is kind.LITERAL for o, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif op is kind.SUBPATTERN:
            more = _strings(value[-1])
        elif op is kind.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is kind.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more and more | {""}
        elif op is kind.MAX_REPEAT and value[0] == value[1]:
            more = _strings(list(value[2]) * value[0])
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a match must contain: for every clause, all trigrams of one of its sets. Empty if nothing is mandatory."""

    def flat(nodes):
        for op, value in nodes:
            if op is kind.SUBPATTERN:
                yield from flat(value[-1])
            else:
                yield op, value

    clauses, run = [], []
    for node in [*flat(parser.parse(pattern)), None]:
        if node is not None and _strings([*run, node]) is not None:
            run.append(node)
            continue
        grams = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in _strings(run)}
        if all(grams):
            clauses.append(sorted((g for g in grams if not any(h < g for h in grams)), key=sorted))
        run = [node] if node is not None and _strings([node]) is not None else []
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: a row ``trigram``, ``doc_id`` for each of the given trigrams that a document holds in any case."""
    held = bound(F.lower("text"), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(text, g)))
    return docs.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules with mandatory trigrams that a document may match."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({g for query in queries.values() for clause in query for grams in clause for g in grams})
    index = trigram_index(docs, trigrams)

    def holds(grams: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "held")) == 0

    kinds = [
        F.when(reduce(and_, [reduce(or_, map(holds, clause)) for clause in query]), F.lit(name)) for name, query in queries.items()
    ]
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of the leftmost non-overlapping matches of one rule, in characters."""
    # Each match is taken with the text since the one before, so lengths add up to positions.
    whole = rf"\G((?s:.*?))({rule.pattern})"
    gaps, found, valued = (F.regexp_extract_all(text, F.lit(whole), F.lit(g)) for g in (1, 2, 2 + rule.group))
    steps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"), F.transform(valued, F.length).alias("value"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), (start + step["size"]).alias("end"))
        kept = F.when(step["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + step["size"]).alias("at"), kept.alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with a new column ``secrets``: spans (``start``, ``place`` of the rule, ``kind``, ``end``) by start, then rule.

    Positions count characters from 0, ends are exclusive. NULL and empty
    texts have no spans. Repeated rows and rows without doc_id are searched
    like any other.
    """
    number, kinds = spare_name(docs, "_id"), spare_name(docs, "_kinds")
    found = candidates(docs, rules).select(F.col("doc_id").alias(number), F.col("kinds").alias(kinds))
    rows = docs.join(found, F.col("doc_id").eqNullSafe(F.col(number)), "left")
    spans = []
    for place, rule in enumerate(rules):
        here = rule_spans(F.col("text"), rule, place)
        if trigram_query(rule.pattern):
            here = F.when(F.array_contains(kinds, rule.kind), here)
        spans.append(F.coalesce(here, F.array().cast(SPAN)))
    return rows.withColumn("secrets", F.array_sort(F.concat(*spans))).drop(number, kinds)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars``, if there, brought up to date."""

    def cut(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def join(state: Column) -> Column:
        rest = F.substring(F.col("text"), state["at"] + 1, F.length("text"))
        return F.concat(F.array_join(state["parts"], ""), rest)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, join)).otherwise(F.col("text"))
    kept = spare_name(docs, "_secrets")
    renamed = docs.withColumnRenamed("secrets", kept)  # a column of that name is the caller's own
    out = find_secrets(renamed, rules).withColumn("text", clean)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*[F.col(kept if name.lower() == "secrets" else name).alias(name) for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of secrets of each basic kind, and where all secrets are."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
