"""Community queries: triage, top comments, thread profiles and the
relevance report.  The run date is the newest post date in the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import community as ops
from ..sources.tables import read_table
from .common import latest_date


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "community_posts")


def run_post_triage(spark: SparkSession, base: str) -> DataFrame:
    posts = _posts(spark, base)
    return ops.post_triage(posts, latest_date(posts, "posted"))


_TRIAGE_CTE = """
s AS (SELECT max(posted) AS as_of FROM community_posts),
t AS (
  SELECT p.*, CASE
    WHEN NOT coalesce(platform IN ('reddit', 'community'), false) THEN 'unsupported platform'
    WHEN NOT coalesce(on_topic, false) THEN 'off topic'
    WHEN coalesce(answered, false) THEN 'already answered'
    WHEN posted IS NULL OR (s.as_of - posted) > 30 THEN 'too old'
    WHEN coalesce(locked, false) THEN 'locked' END AS removal_reason
  FROM community_posts p, s)
"""

POST_TRIAGE_SQL = "WITH " + _TRIAGE_CTE + """
SELECT post_id, removal_reason, removal_reason IS NULL AS kept FROM t
"""


def run_top_comments(spark: SparkSession, base: str) -> DataFrame:
    return ops.top_comments(read_table(spark, base, "comments"), 5)


TOP_COMMENTS_SQL = """
SELECT post_id, rank, comment_id, upvotes FROM (
  SELECT post_id, comment_id, upvotes,
         CAST(row_number() OVER (PARTITION BY post_id ORDER BY upvotes DESC NULLS LAST, comment_id) AS INTEGER) AS rank
  FROM comments) WHERE rank <= 5
"""


def run_relevance_report(spark: SparkSession, base: str) -> DataFrame:
    posts = _posts(spark, base)
    triaged = ops.post_triage(posts, latest_date(posts, "posted"), keep_columns=True)
    return ops.relevance_report(triaged)


RELEVANCE_REPORT_SQL = "WITH " + _TRIAGE_CTE + """,
u AS (SELECT forum, coalesce(use_case, 'unknown') AS uc, count(*) FILTER (WHERE removal_reason IS NULL) AS n
      FROM t GROUP BY 1, 2),
m AS (SELECT forum, map_from_entries(list(struct_pack(k := uc, v := n) ORDER BY uc) FILTER (WHERE n > 0)) AS kept_by_use_case
      FROM u GROUP BY forum),
f AS (SELECT forum, count(*) AS analysed,
        count(*) FILTER (WHERE removal_reason IS NULL) AS kept,
        count(*) FILTER (WHERE removal_reason = 'unsupported platform') AS removed_platform,
        count(*) FILTER (WHERE removal_reason = 'off topic') AS removed_off_topic,
        count(*) FILTER (WHERE removal_reason = 'already answered') AS removed_answered,
        count(*) FILTER (WHERE removal_reason = 'too old') AS removed_old,
        count(*) FILTER (WHERE removal_reason = 'locked') AS removed_locked
      FROM t GROUP BY forum)
SELECT f.*, coalesce(m.kept_by_use_case, MAP {}) AS kept_by_use_case,
       kept / analysed AS relevance,
       CAST(dense_rank() OVER (ORDER BY kept / analysed DESC) AS INTEGER) AS rank
FROM f LEFT JOIN m USING (forum)
"""


def run_thread_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.thread_profile(_posts(spark, base), read_table(spark, base, "comments"))


def run_community_triage_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole community run: triage, thread profiles of kept posts, and the
    forum's relevance rank beside each kept post."""
    posts = _posts(spark, base)
    as_of = latest_date(posts, "posted")
    triaged = ops.post_triage(posts, as_of, keep_columns=True)
    report = ops.relevance_report(triaged).select("forum", "relevance", F.col("rank").alias("forum_rank"))
    kept = triaged.filter(F.col("kept"))
    profiles = ops.thread_profile(kept, read_table(spark, base, "comments"))
    return (profiles.join(kept.select("post_id", "use_case", "connector", "url"), "post_id")
            .join(report, "forum", "left"))
