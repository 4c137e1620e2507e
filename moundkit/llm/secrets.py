"""Secrets in texts, found by regular expressions behind a trigram inverted index.

From each expression follows which trigrams any match must contain. The index
holds, for every such trigram, the documents that contain it. Intersecting
these postings leaves few documents to run an expression on. An expression
without mandatory trigrams runs on every document. All work on the data is
done by Spark SQL functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moundkit.llm.tables import ROW, read_documents, stored, whole_text, with_row_identity
from moundkit.operators.joins import bounded_broadcast


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; others are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
# A rule must not start anew at each place of a long run that it can't match: its time would grow with the run's square.
MORE_RULES = [
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
]
RULES = BASE_RULES + MORE_RULES


def _runs(items, found: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Each way through a parsed expression as its runs of fixed characters; the last run is still open."""
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            found = [(*runs[:-1], runs[-1] + chr(value).lower()) for runs in found]
        elif name == "SUBPATTERN":
            found = _runs(value[-1], found)
        elif name == "BRANCH":
            found = [runs for branch in value[1] for runs in _runs(branch, found)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and str(value[2][0][0]) == "LITERAL":
            found = found + _runs(value[2], found)
        elif name == "MAX_REPEAT" and value[0]:
            found = [(*runs, "") for runs in _runs(value[2], found)]
        elif name != "AT":
            found = [(*runs, "") for runs in found]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams, in lower case: a text with a match contains all those of one alternative.

    Empty if some match needs no trigram at all.
    """
    ways = {frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)) for runs in _runs(re._parser.parse(pattern), [("",)])}
    return [] if frozenset() in ways else sorted(sorted(way) for way in ways if not any(other < way for other in ways))


def trigram_postings(rows: DataFrame, text: Column, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram``, and the identity of each row whose lower-cased text contains it."""
    rows = rows.select(*ROW, F.explode(F.array(F.lower(text))).alias("_low"))  # exploded, so that it is made once and not for each trigram
    return rows.select(*ROW, F.explode(F.array_compact(F.array(
        *(F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams)))).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Rows whose postings satisfy a rule's query, with the kinds of these rules."""
    terms = [(kind, way, len(trigrams), t) for kind, ways in queries.items() for way, trigrams in enumerate(ways) for t in trigrams]
    terms = postings.sparkSession.createDataFrame(terms, "kind string, way int, needed int, trigram string")
    met = postings.join(F.broadcast(terms), "trigram").groupBy(*ROW, "kind", "way", "needed").count().where("count = needed")
    return met.groupBy(*ROW).agg(F.collect_set("kind").alias("kinds"))


def _matches_of(text: Column, rule: Rule) -> Column:
    """All matches of a rule in turn: the length of the text since the last one, and the match's own."""
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    return F.transform(parts, lambda x, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("turn"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
        (F.length(x["value"]) >= rule.least).alias("valid")))


def _matches(text: Column, rules: list[Rule], wanted: Column | None = None) -> Column:
    """The matches of all rules, or of those whose kind is in ``wanted``."""
    found = []
    for rule in rules:
        parts, applies = _matches_of(text, rule), text.rlike(rule.pattern)
        if wanted is not None:
            applies = F.array_contains(wanted, rule.kind) & applies
        found.append(F.when(applies, parts).otherwise(F.array().cast("array<struct<kind:string,turn:int,gap:int,size:int,valid:boolean>>")))
    return F.concat(*found)


def secret_spans(docs: DataFrame, text_column: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Every secret as ``kind``, ``start`` and ``end`` (code points, end exclusive) with its row's identity.

    Of each kind, the leftmost matches that don't overlap, as Java's expressions
    find them. Null and empty texts have none.
    """
    _, rows = with_row_identity(docs)
    text = whole_text(text_column)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    scanned = [rule for rule in rules if not queries[rule.kind]]
    indexed = [rule for rule in rules if queries[rule.kind]]
    trigrams = sorted({t for ways in queries.values() for way in ways for t in way})
    found = []
    if scanned:
        found.append(rows.select(*ROW, F.explode(_matches(text, scanned)).alias("match")))
    if indexed:
        index = stored(trigram_postings(rows, text, trigrams), "trigrams")
        few = stored(candidates(index, {k: q for k, q in queries.items() if q}), "candidates")
        rows = rows.select(*ROW, text.alias("_text")).join(bounded_broadcast(few), ROW)
        found.append(rows.select(*ROW, F.explode(_matches(F.col("_text"), indexed, F.col("kinds"))).alias("match")))
    spans = found[0] if len(found) == 1 else found[0].union(found[1])
    so_far = Window.partitionBy(*ROW, "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.select(*ROW, "match.*").where("size IS NOT NULL").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    return spans.where("valid").select(*ROW, "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts of the base kinds, their digest, and all spans as text.

    Rows with null or repeated ids are reported one by one.
    """
    docs, rows = with_row_identity(docs)
    order = F.coalesce(*(F.when(F.col("kind") == rule.kind, F.lit(i)) for i, rule in enumerate(RULES)))
    base = len(BASE_RULES)
    spans = secret_spans(docs, text_column).groupBy(*ROW).agg(
        *(F.count_if(F.col("kind") == rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return rows.select(*ROW, F.col(id_column).alias("doc_id")).join(spans, ROW, "left").select(
        "doc_id", *(F.coalesce(f"n_{rule.kind}", F.lit(0)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(F.filter(found, lambda s: s["order"] < base)), 256).alias("base_sha256"), listed(found).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return scan_secrets(read_documents(spark, data_dir))
