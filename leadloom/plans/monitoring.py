"""Competitor outage queries.  The run date is the newest ``found_at`` day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import monitoring as ops
from ..session import run_folder
from ..sources.tables import read_table
from .common import latest_date


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mentions")


def run_issue_screen(spark: SparkSession, base: str) -> DataFrame:
    m = _mentions(spark, base)
    return ops.issue_screen(m, latest_date(m, "found_at"))


_CONNECTORS_CTE = """
k(connector) AS (VALUES ('Ledgerline'), ('Quorabooks'), ('Vantastore'), ('Plexicloud'), ('Orbitpay'),
                        ('Tessellate CRM'), ('Northwind ERP')),
s AS (SELECT CAST(max(found_at) AS DATE) AS as_of FROM mentions),
scr AS (
  SELECT m.*, k.connector FROM mentions m, s, k
  WHERE m.issue_date IS NOT NULL AND m.issue_date >= s.as_of - 60 AND m.issue_date <= s.as_of
    AND m.source_type NOT IN ('docs', 'release_notes', 'tutorial', 'blog')
    AND contains(lower(m.title || ' ' || m.description), lower(k.connector)))
"""

ISSUE_SCREEN_SQL = "WITH " + _CONNECTORS_CTE + """
SELECT mention_id, connector, issue_date, url, source_type FROM scr
"""


def run_issue_corroborate(spark: SparkSession, base: str) -> DataFrame:
    return ops.issue_corroborate(_mentions(spark, base))


ISSUE_CORROBORATE_SQL = """
WITH a AS (
  SELECT lower(trim(title)) AS title_key, issue_date, count(DISTINCT source_type) AS n_sources,
         count(*) AS n_mentions,
         min(CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 END) AS best
  FROM mentions WHERE issue_date IS NOT NULL GROUP BY 1, 2)
SELECT title_key, issue_date, n_sources, n_mentions,
  CASE best WHEN 1 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'LOW' END AS labelled,
  CASE WHEN best = 1 AND n_sources < 2 THEN 'MEDIUM'
       ELSE CASE best WHEN 1 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'LOW' END END AS severity
FROM a
"""


def run_issue_report(spark: SparkSession, base: str) -> DataFrame:
    m = _mentions(spark, base)
    return ops.issue_report(ops.issue_screen(m, latest_date(m, "found_at"), keep_columns=True))


ISSUE_REPORT_SQL = "WITH " + _CONNECTORS_CTE + """
SELECT connector,
  row_number() OVER (PARTITION BY connector ORDER BY
    CASE severity WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, issue_date DESC, mention_id) AS position,
  mention_id, issue_date, severity, source_type, url, title
FROM scr WHERE severity IN ('HIGH', 'MEDIUM', 'LOW')
"""


def run_issue_severity_learn(spark: SparkSession, base: str) -> DataFrame:
    labelled, _ = ops.issue_severity_learn(_mentions(spark, base))
    return labelled


def issue_scan(mentions: DataFrame, seen: DataFrame, as_of, days_back: int = ops.DEFAULT_DAYS_BACK
               ) -> tuple[DataFrame, DataFrame]:
    """Whole outage scan: screen, corroborate, keep issues not seen before, report.

    Returns (report, next_seen).  Severity in the report is the corroborated
    severity of the mention's issue, falling back to its own label.
    """
    screened = ops.issue_screen(mentions, as_of, days_back, keep_columns=True)
    corroborated = ops.issue_corroborate(screened).select(
        "title_key", "issue_date", F.col("severity").alias("__issue_sev"), "n_sources")
    new, next_seen = ops.issue_new_only(screened.select("mention_id", "url", "issue_date", "found_at")
                                        .dropDuplicates(["mention_id"]), seen)
    rows = (screened.join(new.select("mention_id"), "mention_id", "left_semi")
            .withColumn("title_key", F.lower(F.trim(F.col("title"))))
            .join(corroborated, ["title_key", "issue_date"], "left")
            .withColumn("severity", F.coalesce(F.col("__issue_sev"), F.col("severity"))))
    return ops.issue_report(rows), next_seen


def run_issue_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """First scan over the landed mentions: nothing seen before; the extended
    seen set is written to the job's folder for the next run."""
    m = _mentions(spark, base)
    seen = spark.createDataFrame([], "url string, issue_date date")
    report, next_seen = issue_scan(m, seen, latest_date(m, "found_at"))
    next_seen.write.mode("errorifexists").parquet(run_folder(spark, "issue_seen"))
    return report


#: Files of mentions read at once, so a backlog is worked off in several batches.
FILES_PER_BATCH = 100


def run_issue_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Read mentions as a stream, append each new issue once, return the table written."""
    from ..sources.tables import read_stream
    from ..streaming import issues as stream
    from ..streaming.state import read_all_batches
    root = run_folder(spark, "issue_stream")
    stream.start(read_stream(spark, base, "mentions", FILES_PER_BATCH), f"{root}/issues", f"{root}/checkpoint").awaitTermination()
    return read_all_batches(spark, root, "issues", ops.EMISSION_SCHEMA)


ISSUE_STREAM_DEDUP_SQL = """
WITH RECURSIVE m AS (
  SELECT mention_id, url, issue_date, found_at,
         row_number() OVER (PARTITION BY url, issue_date ORDER BY found_at, mention_id) AS rn
  FROM mentions),
nxt AS (
  SELECT a.mention_id, arg_min(b.mention_id, (b.found_at, b.mention_id)) AS next_id
  FROM m a JOIN m b ON a.url = b.url AND a.issue_date IS NOT DISTINCT FROM b.issue_date
   AND b.found_at > a.found_at + INTERVAL 60 DAY
  GROUP BY a.mention_id),
chain(mention_id) AS (
  SELECT mention_id FROM m WHERE rn = 1
  UNION ALL
  SELECT n.next_id FROM chain c JOIN nxt n ON n.mention_id = c.mention_id WHERE n.next_id IS NOT NULL)
SELECT m.mention_id, m.url, m.issue_date, m.found_at FROM chain JOIN m USING (mention_id)
"""
