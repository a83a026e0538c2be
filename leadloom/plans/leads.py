"""Lead-form queries: intake, the per-IP flag, per-email admission and the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import leads as ops
from ..session import run_folder
from ..sources.tables import read_stream, read_table
from ..streaming import email_limit


def run_lead_intake(spark: SparkSession, base: str) -> DataFrame:
    return ops.lead_intake(read_table(spark, base, "submissions"))


LEAD_INTAKE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (submission_id) * FROM submissions WHERE form = 'lead'),
q AS (SELECT lead_ref, arg_max(answer, (ts, submission_id)) AS answer
      FROM submissions WHERE form = 'qualifier' AND lead_ref IS NOT NULL GROUP BY lead_ref)
SELECT l.submission_id,
  coalesce(trim(name) <> '' AND length(trim(name)) <= 100
           AND regexp_matches(lower(trim(email)), '^[^@]+@[^@]*\.[^@]*$'), false) AS valid,
  coalesce(trim(honeypot) <> '', false) AS bot,
  replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS name_html,
  replace(replace(replace(replace(replace(company, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS company_html,
  replace(replace(replace(replace(replace(goal, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS goal_html,
  q.answer
FROM l LEFT JOIN q ON q.lead_ref = l.submission_id
"""


def run_ip_rate_limit(spark: SparkSession, base: str) -> DataFrame:
    return ops.ip_rate_limit(read_table(spark, base, "submissions"))


IP_RATE_LIMIT_SQL = """
WITH d AS (SELECT DISTINCT ON (submission_id) submission_id, ip, ts FROM submissions)
SELECT a.submission_id, a.ip, count(*) AS n_in_window, count(*) > 5 AS over_limit
FROM d a JOIN d b
  ON a.ip = b.ip AND b.ts > a.ts - INTERVAL 60 SECOND AND b.ts <= a.ts
 AND (b.ts < a.ts OR b.submission_id <= a.submission_id)
GROUP BY a.submission_id, a.ip
"""


def run_email_rate_limit(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Decide every lead that has arrived since the last run, and return all decisions.

    ``state`` is a folder that the caller keeps between runs: it holds the
    decisions and each email's accepted leads.  Without it, a run starts anew.
    """
    root = state or run_folder(spark, "email_limit")
    email_limit.start(read_stream(spark, base, "submissions"), root).awaitTermination()
    return email_limit.result(spark, root)


def run_lead_intake_stream(spark: SparkSession, base: str) -> DataFrame:
    """Read submissions as a stream, admit leads batch by batch, return the accepted leads."""
    from ..streaming import leads as stream
    root = run_folder(spark, "lead_intake")
    stream.start(read_stream(spark, base, "submissions"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return stream.result(spark, f"{root}/out")


def run_lead_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    """Where leads are lost between request and saved lead, per month and source."""
    return ops.lead_funnel(ops.lead_outcomes(read_table(spark, base, "submissions")))
