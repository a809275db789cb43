"""Secrets in texts: a trigram index picks candidates for each pattern, which then verifies them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product
from re import _constants as codes
from re import _parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.store import unused
from tabkit.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of the match's ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # a run of these characters is one match, so its length can stand in the pattern
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# formats that the issuers publish for scanners
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)
MOST_STRINGS = 64


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    kind, value = node
    if kind is codes.LITERAL:
        return {chr(value).lower()}
    if kind is codes.IN and all(k is codes.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(c).lower() for _, c in value}
    if kind is codes.SUBPATTERN:
        return _sequence(value[-1])
    if kind is codes.BRANCH:
        each = [_sequence(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if kind is codes.MAX_REPEAT and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence(nodes: list) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What every match of ``pattern`` contains, in lower case: all clauses, each by one of its trigram sets.

    An empty list means that the pattern has no mandatory trigram.
    """
    clauses: list[set[frozenset[str]]] = []
    found = {""}

    def close() -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in found}
        if all(sets):
            clauses.append({s for s in sets if not any(other < s for other in sets)})  # the others follow from these

    for node in patterns.parse(pattern):
        more = _strings(node)
        if more is not None and len(found) * len(more) <= MOST_STRINGS:
            found = {a + b for a, b in product(found, more)}
            continue
        close()
        found = more if more is not None else {""}
    close()
    return clauses


def build_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``docs`` (``row``, ``text``): which ``row`` holds which of the ``trigrams``."""
    lowered = docs.select("row", F.lower("text").alias("lowered"))
    held = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]
    return lowered.select("row", F.explode(F.array_compact(F.array(*held))).alias("trigram"))


def candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Intersect the postings: one boolean column per rule for every ``row`` in them."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({t for query in queries.values() for clause in query for each in clause for t in each})
    place = {t: i for i, t in enumerate(wanted)}
    held = postings.groupBy("row").agg(*(F.bool_or(F.col("trigram") == t).alias(f"t{i}") for t, i in place.items()))

    def meets(query: list[set[frozenset[str]]]) -> Column:
        either = [
            reduce(Column.__or__, [reduce(Column.__and__, [F.col(f"t{place[t]}") for t in sorted(each)]) for each in sorted(clause, key=sorted)])
            for clause in query
        ]
        return reduce(Column.__and__, either)

    kept = held.select("row", *(meets(query).alias(f"may_{kind}") for kind, query in queries.items()))
    return kept.where(reduce(Column.__or__, [F.col(f"may_{kind}") for kind in queries]))


def with_running(df: DataFrame, columns: dict[str, str], merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``df`` with the running totals of arrays of numbers; ``columns`` gives each result's name and its array.

    Totals of blocks of about the array's root in length come first, as a
    column of their own, so no number adds up more than one block and the
    blocks before it.  Missing and empty arrays give missing ones.

    The planner repeats a column's expression wherever it is used just once,
    here for each number; the test of its size is a second use that prevents this.
    """
    side = {name: F.ceil(F.sqrt(F.size(values))).cast("int") for name, values in columns.items()}
    total = lambda part, start: F.aggregate(part, start, merge)

    def by_block(name: str, each: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), side[name] - 1), each)

    def sums(name: str, values: str) -> Column:
        return F.when(F.size(values) > 0, by_block(name, lambda b: total(F.slice(values, b * side[name] + 1, side[name]), F.lit(0))))

    def ends(name: str, values: str) -> Column:
        def block(b: Column) -> Column:
            part = F.slice(values, b * side[name] + 1, side[name])
            return F.transform(
                part, lambda _, i: total(F.slice(values, b * side[name] + 1, i + 1), total(F.slice(f"{name}_blocks", F.lit(1), b), F.lit(0)))
            )

        return F.when(F.size(f"{name}_blocks") > 0, F.flatten(by_block(name, block)))

    summed = df.withColumns({f"{name}_blocks": sums(name, values) for name, values in columns.items()})
    return summed.withColumns({name: ends(name, values) for name, values in columns.items()})


def spans_of(rule: Rule, order: int, matches: str, ends: str) -> Column:
    """The rule's ``matches`` with their ``ends``: start, order, end (code points, end exclusive) and kind."""

    def span(match: Column, i: Column) -> Column:
        end = F.get(ends, i)
        good = F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least if rule.least > 1 else F.lit(True)
        return F.when(
            good, F.struct((end - F.length(match)).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        )

    return F.array_compact(F.transform(matches, span))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, name: str = "secrets") -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) plus column ``name``: every match of the ``rules``, by start, then rule.

    Trigrams that each pattern can't do without are looked up in an inverted
    index of the texts; only rows in the intersection of the postings are
    matched against the pattern.  Patterns without such trigrams are matched
    against all rows.  A missing text has no secrets.  All other columns stay;
    one called ``name`` is replaced.
    """
    own = unused(docs, "scan")
    row, may = f"{own}_row", f"{own}_may"
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))  # rows that share it just share their candidates
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    wanted = sorted({t for rule in indexed for clause in trigram_query(rule.pattern) for each in clause for t in each})
    likely = candidates(build_postings(keyed.select(F.col(row).alias("row"), "text"), wanted), indexed)
    likely = likely.select(F.col("row").alias(row), F.struct(*likely.columns[1:]).alias(may))
    known = {rule.kind: F.coalesce(F.col(f"{may}.may_{rule.kind}"), F.lit(False)) for rule in indexed}
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = keyed.join(likely, row, "left")
    # a pattern cuts a text into pieces; the lengths of pieces and matches so far give each match's end.
    # matches, lengths and ends are columns of their own, so each is computed once
    matches, sizes, ends = ([f"{own}_{part}_{rule.kind}" for rule in rules] for part in ("match", "size", "end"))
    found = found.withColumns(
        {m: F.when(known.get(rule.kind, F.lit(True)), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))) for m, rule in zip(matches, rules)}
    )
    found = found.withColumns(
        {
            s: F.when(F.size(m) > 0, F.zip_with(m, F.slice(F.split("text", rule.pattern, -1), F.lit(1), F.size(m)), lambda x, y: F.length(x) + F.length(y)))
            for s, m, rule in zip(sizes, matches, rules)
        }
    )
    found = with_running(found, dict(zip(ends, sizes)), lambda a, b: a + b)
    each = [F.when(F.size(e) > 0, spans_of(rule, i, m, e)).otherwise(nothing) for i, (rule, m, e) in enumerate(zip(rules, matches, ends))]
    return found.withColumn(name, F.array_sort(F.concat(*each))).select(*(c for c in docs.columns if c != name), name)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; overlapping ones by one mark.  Other columns stay."""
    own = unused(docs, "redact")
    spans, ends, reach, blocks = (f"{own}_{part}" for part in ("spans", "ends", "reach", "blocks"))
    length = 1000

    def cut(start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, out of the blocks that hold it."""
        first = F.floor(start / length).cast("int")
        held = F.slice(blocks, first + 1, F.floor((F.greatest(end, start + 1) - 1) / length).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * length + 1, end - start)

    def kept(span: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
        return F.when(span["start"] >= before, F.concat(cut(before, span["start"]), F.lit(mark))).otherwise("")

    found = find_secrets(docs, name=spans).withColumn(ends, F.transform(spans, lambda s: s["end"]))
    found = with_running(found, {reach: ends}, lambda a, b: F.greatest(a, b))
    found = found.withColumn(blocks, F.when(F.size(spans) > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{length}}}"), F.lit(0))))
    cleaned = F.concat(F.array_join(F.transform(spans, kept), ""), cut(F.element_at(reach, -1), F.length("text")))
    return found.withColumn("text", F.when(F.size(spans) > 0, cleaned).otherwise(F.col("text"))).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and all places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs)
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )
