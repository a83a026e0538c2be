"""Page-audit queries over the landed pages: rounds, claim scan, verdicts,
segment and cause reports, exports and the fetch fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as ops
from ..session import checkpoint_root, run_folder
from ..sources.tables import read_table


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pages")


def _verified(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages = _pages(spark, base)
    findings = ops.claim_scan(pages)
    verified = ops.claim_verify(ops.claim_scan(pages, for_verdict=True), pages)
    checkpoint_root(spark)
    return pages, findings, verified.checkpoint()


def run_claim_scan(spark: SparkSession, base: str) -> DataFrame:
    return ops.claim_scan(_pages(spark, base))


def _claim_scan_sql() -> str:
    values = ", ".join(f"('{p}', '{c}', '{s}')" for p, c, s in ops.DEFAULT_PHRASES)
    return f"""
WITH ph(phrase, category, severity) AS (VALUES {values}),
l AS (SELECT page_id, unnest(string_split(html, chr(10))) AS text,
             generate_subscripts(string_split(html, chr(10)), 1) AS line FROM pages),
c AS (SELECT l.*, ph.* FROM l JOIN ph ON contains(lower(l.text), lower(ph.phrase))),
o AS (SELECT c.*, unnest(range(0, length(text) - length(phrase) + 1)) AS off FROM c)
SELECT page_id, CAST(line AS INTEGER) AS line, CAST(off AS INTEGER) AS "offset", phrase, category, severity,
       substr(trim(text), 1, 200) AS context
FROM o WHERE substr(lower(text), off + 1, length(phrase)) = lower(phrase)
"""


CLAIM_SCAN_SQL = _claim_scan_sql()


def run_claim_verify(spark: SparkSession, base: str) -> DataFrame:
    return _verified(spark, base)[2]


def run_audit_export(spark: SparkSession, base: str) -> DataFrame:
    """Rounds of the URL list; findings are written per round beside them."""
    pages, _, verified = _verified(spark, base)
    rounds = ops.audit_rounds(pages)
    ops.audit_export(rounds, verified, run_folder(spark, "audit_export"))
    return rounds


AUDIT_EXPORT_SQL = """
SELECT page_id, url, row_number() OVER (ORDER BY page_id) AS position,
       CAST(ceil(row_number() OVER (ORDER BY page_id) / 250.0) AS INTEGER) AS round
FROM pages
"""


def run_audit_segment_report(spark: SparkSession, base: str) -> DataFrame:
    pages, _, verified = _verified(spark, base)
    return ops.audit_segment_report(ops.audit_rounds(pages), verified)


def run_audit_cause_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.audit_cause_report(_verified(spark, base)[2])


def run_content_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole audit: rounds, scan, verdicts, exports and reports; returns the
    segment report, with the cause report written beside the exports."""
    pages, _, verified = _verified(spark, base)
    rounds = ops.audit_rounds(pages)
    out = run_folder(spark, "content_audit")
    ops.audit_export(rounds, verified, out)
    ops.audit_cause_report(verified).write.json(f"{out}/causes")
    return ops.audit_segment_report(rounds, verified)


def run_fetch_fallback(spark: SparkSession, base: str) -> DataFrame:
    """The landed pages as first-tier fetches, keyed by URL without its fragment."""
    pages = _pages(spark, base)
    fetches = pages.select(F.regexp_replace(F.lower(F.trim(F.col("url"))), r"#.*$", "").alias("url"),
                           F.lit(1).alias("tier"), F.col("page_id").alias("fetch_id"),
                           F.regexp_replace(F.col("html"), r"<[^>]*>", " ").alias("text"))
    return ops.fetch_fallback(fetches)


def run_audit_remediation_job(spark: SparkSession, base: str) -> DataFrame:
    """Passages to rewrite; the pages that carry each are written to the job's folder."""
    path = run_folder(spark, "remediation_pages")
    site = read_table(spark, base, "web_pages").filter("kind = 'site'")
    ops.claiming_passages(site).write.parquet(path)
    return ops.remediation_list(spark.read.parquet(path))


AUDIT_REMEDIATION_JOB_SQL = r"""
WITH p(phrase) AS (VALUES ('push data back'), ('write back'), ('two-way sync'), ('bulk update'), ('bulk edit'),
                          ('mass update'), ('import to ERP'), ('push to ERP'), ('journal entry creation'),
                          ('purchase order import'), ('bidirectional'), ('two-way')),
l AS (SELECT DISTINCT page_id, trim(regexp_replace(line, '[ \t\r]+', ' ', 'g')) AS passage
      FROM (SELECT page_id, unnest(string_split(content, chr(10))) AS line FROM web_pages WHERE kind = 'site')),
h AS (SELECT page_id, passage, list(phrase ORDER BY phrase) AS phrases
      FROM l JOIN p ON contains(lower(passage), lower(phrase)) GROUP BY ALL),
n AS (SELECT page_id, count(*) AS n FROM h GROUP BY 1)
SELECT passage, any_value(phrases) AS phrases, count(*) AS pages, count(*) FILTER (WHERE n = 1) AS pages_cleared
FROM h JOIN n USING (page_id) GROUP BY passage
"""
