"""Page audits for unsupported product claims.

An automaton finds all phrases in one pass over a page, overlapping hits
included, inside the task that reads the page.  Verification, segment and cause reports are joins and grouped aggregates
over the findings.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ..functions.ordering import global_position
from ..functions.passages import Passage, phrase_automaton, phrase_hits

# Claim phrases with their issue category and severity.
DEFAULT_PHRASES = [
    ("push data back", "Explicit push language", "CRITICAL"),
    ("write back", "Explicit push language", "CRITICAL"),
    ("push to", "Explicit push language", "CRITICAL"),
    ("import to", "Explicit push language", "CRITICAL"),
    ("bulk update", "Bulk update operations", "CRITICAL"),
    ("bulk edit", "Bulk update operations", "CRITICAL"),
    ("mass update", "Bulk update operations", "CRITICAL"),
    ("journal entry creation", "Journal entry operations", "CRITICAL"),
    ("purchase order import", "Purchase order operations", "CRITICAL"),
    ("two-way sync", "Bidirectional/two-way sync", "MEDIUM"),
    ("two-way", "Bidirectional/two-way sync", "MEDIUM"),
    ("bidirectional", "Bidirectional/two-way sync", "MEDIUM"),
]
CONTEXT_CHARS = 200
ROUND_SIZE = 250
# Cues of the false-positive causes in a claim's sentence, tested in this order.
FALSE_POSITIVE_CUES = [
    ("export from", r"(?i)\b(export(s|ed|ing)? from|pull(s|ed)? from|extract(s|ed)? from)\b"),
    ("data preparation", r"(?i)\b(prepar(e|es|ed|ing|ation)|template|format(ted)? (the )?data)\b"),
    ("api documentation", r"(?i)\b(suitescript|api reference|api documentation|endpoint|sdk)\b"),
]
BOILERPLATE_SHARE = 0.5
# Default segments of URL position as (name, first share, last share) of the list.
DEFAULT_SEGMENTS = [("A", 0.0, 0.30), ("B", 0.30, 0.73), ("C", 0.73, 1.0)]


def phrase_table(spark, phrases: Sequence[tuple[str, str, str]] = tuple(DEFAULT_PHRASES)) -> DataFrame:
    return spark.createDataFrame(list(phrases), "phrase string, category string, severity string")


def audit_rounds(pages: DataFrame, round_size: int = ROUND_SIZE) -> DataFrame:
    """(page_id, url, position, round): pages in page_id order, in rounds of ``round_size``."""
    placed = global_position(pages.select("page_id", "url"), [F.col("page_id").asc()])
    return placed.select("page_id", "url", "position",
                         F.ceil(F.col("position") / F.lit(round_size)).cast("int").alias("round"))


def claim_scan(pages: DataFrame, phrases: Sequence[tuple[str, str, str]] = tuple(DEFAULT_PHRASES),
               text_col: str = "html", for_verdict: bool = False) -> DataFrame:
    """Every hit of every phrase: page_id, line, offset, phrase, category, severity, context.

    With ``for_verdict`` also ``sentence`` and ``quoted``, the visible sentence
    around the hit and whether somebody is quoted with it, and ``line_key``.

    Each page is read once, whatever the number of phrases, and nothing is
    shuffled.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    extra = ", sentence string, quoted boolean, line_key string" if for_verdict else ""
    schema = _parse_datatype_string(f"page_id {kind}, line int, offset int, phrase string, category string, severity string, "
                                    f"context string{extra}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton([p if "\n" not in p else "" for p, _, _ in phrases])
        for batch in batches:
            found = []
            for page, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                number, start, line, passage = 1, 0, None, None
                for at, which in sorted(phrase_hits(automaton, text or "")):
                    first = text.rfind("\n", 0, at) + 1
                    if line is None or first != start:
                        number += text.count("\n", start, first)
                        start, end = first, text.find("\n", at)
                        line = text[first:end if end >= 0 else None]
                        passage = Passage(line) if for_verdict else None
                    hit = [page, number, at - start, *phrases[which], line.strip(" ")[:CONTEXT_CHARS]]
                    if passage:
                        span = at - start, at - start + len(phrases[which][0])
                        hit += [passage.sentence(*span), passage.quoted(*span), hashlib.md5(line.strip(" ").encode()).hexdigest()]
                    found.append(hit)
            if found:
                arrow = to_arrow_schema(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), arrow, strict=True)],
                                                 schema=arrow)

    return pages.select("page_id", text_col).mapInArrow(scan, schema)


def line_key(line: Column) -> Column:
    """Identifies a whole line, however long, by its trimmed text."""
    return F.md5(F.trim(line))


def claim_verify(findings: DataFrame, pages: DataFrame, capabilities: Sequence[str] = (),
                 text_col: str = "html") -> DataFrame:
    """Give each finding a verdict: supported, a false-positive cause, or critical.

    ``findings`` come from ``claim_scan`` with ``for_verdict``.  A claim is a
    testimonial if it stands inside a quotation or its passage ends with a
    speaker's name; quotation marks elsewhere in the sentence don't excuse it.
    The other causes are read from the claim's own sentence.

    A line that appears on more than half of all pages is boilerplate and
    counts as a generic testimonial.  ``capabilities`` lists categories the
    product really supports.
    """
    n_pages = pages.select("page_id").distinct().count()
    # Only lines that carry a finding can make it boilerplate, so page lines
    # meet the (far smaller) set of finding lines before any counting.
    keys = findings.select("line_key").distinct()
    lines = (pages.select("page_id", F.explode(F.split(F.col(text_col), "\n")).alias("l"))
             .select("page_id", line_key(F.col("l")).alias("line_key"))
             .join(keys, "line_key", "left_semi"))
    boiler = (lines.groupBy("line_key").agg(F.count_distinct("page_id").alias("n"))
              .filter(F.col("n") > F.lit(n_pages * BOILERPLATE_SHARE))
              .select("line_key", F.lit(True).alias("__boiler")))
    f = findings.join(boiler, "line_key", "left")
    verdict = F.when(F.col("category").isin(list(capabilities)), F.lit("supported")) \
               .when(F.coalesce(F.col("__boiler"), F.lit(False)) | F.col("quoted"), F.lit("generic testimonial"))
    for name, cue in FALSE_POSITIVE_CUES:
        verdict = verdict.when(F.col("sentence").rlike(cue), F.lit(name))
    verdict = verdict.otherwise(F.lit("critical"))
    return f.withColumn("verdict", verdict).withColumn(
        "false_positive", ~F.col("verdict").isin("critical", "supported")).drop("__boiler", "line_key", "sentence", "quoted")


def segment_of(position: Column, total: Column, segments=tuple(DEFAULT_SEGMENTS)) -> Column:
    out = F.lit(None).cast("string")
    for name, lo, hi in reversed(segments):
        out = F.when((position > total * F.lit(lo)) & (position <= total * F.lit(hi)), F.lit(name)).otherwise(out)
    return out


def audit_segment_report(rounds: DataFrame, verified: DataFrame, segments=tuple(DEFAULT_SEGMENTS)) -> DataFrame:
    """Per segment of URL position and overall (segment NULL): audited,
    flagged, critical and clean pages with their rates."""
    per_page = (verified.groupBy("page_id")
                .agg(F.lit(True).alias("flagged"), F.bool_or(F.col("verdict") == "critical").alias("critical")))
    total = rounds.count()
    p = (rounds.join(per_page, "page_id", "left")
         .withColumn("segment", segment_of(F.col("position"), F.lit(total), segments)))
    agg = (p.rollup("segment")
           .agg(F.count(F.lit(1)).alias("audited"),
                F.count_if(F.coalesce(F.col("flagged"), F.lit(False))).alias("flagged"),
                F.count_if(F.coalesce(F.col("critical"), F.lit(False))).alias("critical"),
                F.grouping_id().alias("__g")))
    return agg.select(F.when(F.col("__g") == 1, F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
                      "audited", "flagged", "critical",
                      (F.col("audited") - F.col("flagged")).alias("clean"),
                      (F.col("flagged") / F.col("audited")).alias("flagged_rate"),
                      (F.col("critical") / F.col("audited")).alias("critical_rate"),
                      ((F.col("audited") - F.col("flagged")) / F.col("audited")).alias("clean_rate"))


def audit_cause_report(verified: DataFrame) -> DataFrame:
    """Distinct pages per issue category and per false-positive cause, each
    with its share of the pages counted in its kind."""
    cats = verified.select(F.lit("category").alias("kind"), F.col("category").alias("name"), "page_id")
    causes = verified.filter("false_positive").select(F.lit("cause").alias("kind"), F.col("verdict").alias("name"),
                                                      "page_id")
    counts = cats.unionByName(causes).groupBy("kind", "name").agg(F.count_distinct("page_id").alias("pages"))
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("__t"))
    return counts.join(totals, "kind").select("kind", "name", "pages",
                                              (F.col("pages") / F.col("__t")).alias("share"))


def audit_export(rounds: DataFrame, verified: DataFrame, path: str) -> None:
    """Write findings as JSON partitioned by round and critical findings as text."""
    f = verified.join(rounds.select("page_id", "url", "round"), "page_id")
    f.write.partitionBy("round").json(f"{path}/findings")
    (f.filter(F.col("verdict") == "critical")
     .select(F.concat_ws("\t", F.col("url"), F.col("line").cast("string"), F.col("phrase"), F.col("context"))
             .alias("value"))
     .write.text(f"{path}/critical"))


def fetch_fallback(fetches: DataFrame, min_chars: int = 500) -> DataFrame:
    """Per URL the cheapest successful fetch, or the next tier to try.

    ``fetches`` holds (url, tier, fetch_id, text).  A fetch succeeds when its
    text is at least ``min_chars`` long.  URLs with no success get
    ``next_tier`` one above the highest tier tried.
    """
    ok = F.coalesce(F.length(F.col("text")) >= min_chars, F.lit(False))
    per = (fetches.groupBy("url")
           .agg(F.min_by(F.struct("tier", "fetch_id"), F.when(ok, F.struct("tier", "fetch_id"))).alias("best"),
                F.max("tier").alias("__top"), F.count(F.lit(1)).alias("attempts")))
    return per.select("url", F.col("best.tier").alias("tier"), F.col("best.fetch_id").alias("fetch_id"), "attempts",
                      F.col("best").isNull().alias("to_refetch"),
                      F.when(F.col("best").isNull(), F.col("__top") + 1).alias("next_tier"))


# Phrases of product claims whose passages are to be rewritten.
REWRITE_PHRASES = ["push data back", "write back", "two-way sync", "bulk update", "bulk edit", "mass update",
                   "import to ERP", "push to ERP", "journal entry creation", "purchase order import", "bidirectional",
                   "two-way"]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def claiming_passages(pages: DataFrame, phrases: Sequence[str] = tuple(REWRITE_PHRASES)) -> DataFrame:
    """(page_id, url, passage, alone): each distinct passage of a page that makes a listed claim.

    A passage is a line with its white space made even; ``alone`` says that
    the page holds no other one.
    """
    even = F.transform(F.split("content", "\n"), lambda x: F.trim(F.regexp_replace(x, r"[ \t\r]+", " ")))
    claims = F.array_distinct(F.filter(even, lambda x: reduce(
        Column.__or__, [F.contains(_ascii_lower(x), F.lit(p.lower())) for p in phrases])))
    return (pages.select("page_id", "url", claims.alias("claims"))
            .select("page_id", "url", F.explode("claims").alias("passage"), (F.size("claims") == 1).alias("alone")))


def remediation_list(passages: DataFrame, phrases: Sequence[str] = tuple(REWRITE_PHRASES)) -> DataFrame:
    """(passage, phrases, pages, pages_cleared): what each passage claims, and how many pages rewriting it clears."""
    said = F.array_compact(F.array(*[F.when(F.contains(_ascii_lower(F.col("passage")), F.lit(p.lower())), F.lit(p))
                                     for p in sorted(phrases)]))
    return (passages.groupBy("passage").agg(F.count(F.lit(1)).alias("pages"), F.count_if("alone").alias("pages_cleared"))
            .select("passage", said.alias("phrases"), "pages", "pages_cleared"))
