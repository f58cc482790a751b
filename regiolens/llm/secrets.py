"""Secret scans that start from an index of character trigrams.

A regular expression that can only match where certain trigrams occur is turned into
a query over trigrams: alternatives, each a set that must be complete.  The index lists,
for each trigram that any rule asks for, the documents that contain it.  Rules are run
on the documents that the index leaves; a rule without a mandatory trigram is run on all.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.operators.relational import broadcast_if_small
from regiolens.session import materialize

# More alternatives than this are not worth looking up one by one.
MOST_ALTERNATIVES = 64
# Matches are placed in chunks of this size, as adding to an array copies it.
CHUNK_MATCHES = 256
# Candidates are sent to every executor up to this number, and joined by a shuffle beyond it.
BROADCAST_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds it, and ``group`` of the match has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, shortest=12,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", r"[0-9a-f]{16,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which is complete in every text that ``pattern`` matches.

    Empty if the pattern can match without any mandatory trigram.
    """
    alternatives = {_trigrams(pieces) for pieces in _literals(regex.parse(pattern))}
    if frozenset() in alternatives:
        return frozenset()
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _trigrams(pieces: tuple[str, ...]) -> frozenset[str]:
    return frozenset(piece[i : i + 3] for piece in pieces for i in range(len(piece) - 2))


def _literals(parsed) -> set[tuple[str, ...]]:
    """All ways to match, each as the literal pieces in order; between two pieces anything may stand."""
    ways = {("",)}
    for kind, value in parsed:
        if kind is op.LITERAL:
            step = {(chr(value).lower(),)}
        elif kind is op.SUBPATTERN:
            step = _literals(value[3])
        elif kind is op.BRANCH:
            step = set().union(*map(_literals, value[1]))
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            step = {("",)} | _literals(value[2])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            step = {(*way, "") for way in _literals(value[2])}
        elif kind is op.AT:
            step = {("",)}
        else:
            step = {("", "")}
        if len(ways) * len(step) > MOST_ALTERNATIVES:
            step = {("", "")}
        ways = {(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, step)}
    return ways


def trigram_index(docs: DataFrame, id_col: str, text_col: str, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, id``: the documents that contain each of ``trigrams``, in either case."""
    text = F.lower(F.col(text_col))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        F.explode(present).alias("trigram"), "id"
    )


def candidates(postings: DataFrame, rules: dict[str, frozenset[frozenset[str]]]) -> DataFrame:
    """``id, kinds``: the rules that each document may match, by intersecting the postings of each alternative.

    Documents with the same id, or none, count as one here: each may match what any of them may.
    """
    terms = [
        (trigram, kind, number, len(needed))
        for kind, query in rules.items() for number, needed in enumerate(sorted(query, key=sorted)) for trigram in needed
    ]
    asked = postings.sparkSession.createDataFrame(terms, "trigram string, kind string, alternative int, needed int")
    # One row per trigram that the rules ask for.
    complete = (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("id", "kind", "alternative", "needed").agg(F.size(F.collect_set("trigram")).alias("found"))
        .filter("found = needed")
    )
    return complete.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches: an array of ``start, end`` in characters, end exclusive."""
    pattern, none = F.lit(rule.pattern), F.array().cast("array<struct<start:int,end:int>>")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found

    def place(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["between"])
        end = start + F.length(step["found"])
        spans = F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))
        keep = F.length(step["value"]) >= rule.shortest
        return F.struct(end.alias("at"), F.when(keep, spans).otherwise(state["spans"]).alias("spans"))

    def place_all(steps: Column) -> Column:
        def place_chunk(state: Column, number: Column) -> Column:
            chunk = F.slice(steps, number * CHUNK_MATCHES + 1, F.lit(CHUNK_MATCHES))
            return F.aggregate(
                chunk, F.struct(state["at"].alias("at"), none.alias("spans")), place,
                lambda own: F.struct(own["at"].alias("at"), F.array_append(state["chunks"], own["spans"]).alias("chunks")),
            )

        numbers = F.sequence(F.lit(0), (F.size(steps) / CHUNK_MATCHES).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("chunks"))
        return F.flatten(F.aggregate(numbers, start, place_chunk, lambda state: state["chunks"]))

    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    steps = F.arrays_zip(between.alias("between"), found.alias("found"), value.alias("value"))
    # Inside the array, the matches are looked for once and not for each chunk.
    placed = F.transform(F.array(steps), place_all)[0]
    return F.when(F.rlike(text, pattern), placed).otherwise(none)


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Spans of all rules in each document.

    Returns one row per input row: ``id_col`` and ``spans``, an array of ``start, rule, end,
    kind`` in that order, where ``rule`` is the rule's place in ``rules``.  Positions count
    characters from 0, the end is exclusive.  A null or empty text has no spans.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for needed in query for t in needed})
    left = materialize(candidates(trigram_index(docs, id_col, text_col, trigrams), queries), "secret_candidates")
    left = broadcast_if_small(left.withColumnRenamed("id", "found_id"), BROADCAST_CANDIDATES)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = texts.join(left, F.col("id").eqNullSafe(F.col("found_id")), "left")

    def listed(number: int, rule: Rule) -> Column:
        found = F.transform(find_spans(F.col("text"), rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("rule"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))
        wanted = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
        return F.when(wanted, found).otherwise(none)

    spans = F.concat(*[listed(number, rule) for number, rule in enumerate(rules)])
    return joined.select(F.col("id").alias(id_col), F.array_sort(spans).alias("spans"))
