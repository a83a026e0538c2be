"""Queries over ads and articles under review, with plain SQL for those that SQL can state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import content_review as ops
from ..session import run_folder
from ..sources.tables import read_table
from .common import latest_date


def _items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_items")


def run_outline_check(spark: SparkSession, base: str) -> DataFrame:
    return ops.outline_check(_items(spark, base))


def _outline_sql() -> str:
    required = " UNION ALL ".join(f"SELECT '{name}' AS format, '{section}' AS section"
                                  for name, sections in ops.FORMAT_SECTIONS.items() for section in sections)
    return rf"""
WITH l AS (SELECT item_id, unnest(string_split(body, chr(10))) AS t, generate_subscripts(string_split(body, chr(10)), 1) AS line
           FROM review_items WHERE kind = 'article'),
h AS (SELECT item_id, line, length(regexp_extract(t, '^(#{{1,6}}) ', 1)) AS level,
             trim(regexp_replace(t, '^#{{1,6}} ', '')) AS section
      FROM l WHERE regexp_matches(t, '^#{{1,6}} ')),
n AS (SELECT *, coalesce(lag(level) OVER (PARTITION BY item_id ORDER BY line), 0) AS before FROM h),
r AS ({required})
SELECT item_id AS article_id, CAST(line AS INTEGER) AS line, 'nesting' AS problem, section FROM n WHERE level > before + 1
UNION ALL
SELECT i.item_id, 0, 'missing', r.section FROM review_items i JOIN r ON i.format = r.format
WHERE i.kind = 'article' AND NOT EXISTS (SELECT 1 FROM h WHERE h.item_id = i.item_id AND lower(h.section) = lower(r.section))
"""


OUTLINE_CHECK_SQL = _outline_sql()


def run_rubric_gate(spark: SparkSession, base: str) -> DataFrame:
    return ops.rubric_gate(_items(spark, base))


_MARKS_CTE = """
m AS (SELECT item_id, kind, unnest(marks) AS m FROM review_items WHERE kind IN ('campaign', 'batch', 'article')),
c AS (SELECT item_id, kind, m.section AS section, arg_max(m.points, (m.marked_at, m.points)) AS points
      FROM m WHERE m.section IS NOT NULL AND m.points IS NOT NULL AND m.marked_at IS NOT NULL GROUP BY ALL),
need AS (SELECT * FROM (VALUES ('campaign', 'best_practices', 6), ('campaign', 'messaging', 6), ('campaign', 'brand', 7),
                               ('campaign', 'production', 8), ('campaign', 'connector', 3), ('campaign', 'research', 4),
                               ('article', 'format', 1), ('article', 'tone', 1), ('article', 'criticism', 1),
                               ('article', 'positioning', 1), ('article', 'proof', 1), ('article', 'balance', 1)
                       ) AS v(kind, section, points)),
f AS (SELECT i.item_id, list(need.section ORDER BY need.section) AS failed
      FROM review_items i JOIN need USING (kind) LEFT JOIN c ON c.item_id = i.item_id AND c.section = need.section
      WHERE coalesce(c.points, 0) < need.points GROUP BY i.item_id)
"""

RUBRIC_GATE_SQL = f"""
WITH {_MARKS_CTE},
t AS (SELECT item_id, kind, CAST(sum(points) AS BIGINT) AS total FROM c GROUP BY ALL)
SELECT item_id, CASE kind WHEN 'campaign' THEN 'ad' WHEN 'batch' THEN 'messaging' ELSE 'article' END AS rubric, total,
       CASE kind WHEN 'campaign' THEN total >= 31 WHEN 'batch' THEN total > 80 ELSE failed IS NULL END AS passed,
       coalesce(failed, []) AS failed_sections
FROM t LEFT JOIN f USING (item_id)
"""


def run_citation_check(spark: SparkSession, base: str) -> DataFrame:
    return ops.citation_check(_items(spark, base), read_table(spark, base, "insights"))


_CITATIONS_CTE = r"""
w AS (SELECT item_id AS asset_id, parent_id,
             list_distinct(list_filter(regexp_split_to_array(upper(coalesce(body, '')), '[^A-Z0-9_]+'),
                                       lambda x: regexp_full_match(x, 'BP_[0-9]+'))) AS ids
      FROM review_items WHERE kind = 'asset'),
known AS (SELECT DISTINCT upper(p) AS id FROM (SELECT unnest(practice_ids) AS p FROM insights) WHERE p IS NOT NULL),
cit AS (SELECT asset_id, parent_id, '' AS citation, 'none' AS problem FROM w WHERE len(ids) = 0
        UNION ALL
        SELECT asset_id, parent_id, id, 'unknown' FROM (SELECT asset_id, parent_id, unnest(ids) AS id FROM w)
        WHERE id NOT IN (SELECT id FROM known))
"""

CITATION_CHECK_SQL = f"WITH {_CITATIONS_CTE} SELECT asset_id, citation, problem FROM cit"


def run_asset_coverage(spark: SparkSession, base: str) -> DataFrame:
    return ops.asset_coverage(_items(spark, base))


_COVERAGE_CTE = """
cov AS (SELECT c.item_id AS concept_id, c.parent_id AS campaign_id, s.size, v.version
        FROM review_items c CROSS JOIN (VALUES ('1080x1080'), ('1200x628'), ('1080x1920')) AS s(size)
        CROSS JOIN (VALUES (1), (2)) AS v(version)
        WHERE c.kind = 'concept' AND NOT EXISTS (
          SELECT 1 FROM review_items a WHERE a.kind = 'asset' AND a.parent_id = c.item_id AND a.version = v.version
            AND lower(replace(a.size, ' ', '')) = s.size))
"""

ASSET_COVERAGE_SQL = f"WITH {_COVERAGE_CTE} SELECT concept_id, size, version FROM cov"


def run_insight_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Research behind each best practice, from videos of the newest year."""
    insights = read_table(spark, base, "insights")
    newest = latest_date(insights, "published")
    return ops.insight_rollup(insights, newest.year if newest else 0)


INSIGHT_ROLLUP_SQL = """
WITH v AS (SELECT video_id, count(*) NOT BETWEEN 10 AND 15 AS uneven FROM insights WHERE video_id IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT insight_id, video_id, upper(trim(p)) AS practice_id,
        CASE lower(trim(category)) WHEN 'hook' THEN 'Hook' WHEN 'visual' THEN 'Visual' WHEN 'copy' THEN 'Copy'
             WHEN 'cta' THEN 'CTA' WHEN 'format' THEN 'Format' ELSE 'Other' END AS category
      FROM (SELECT *, unnest(practice_ids) AS p FROM insights
            WHERE on_topic AND (coalesce(user_supplied, false)
                                OR year(published) = (SELECT max(year(published)) FROM insights)))
      WHERE p IS NOT NULL)
SELECT practice_id, category, count(*) AS insights, count(DISTINCT video_id) AS videos,
       count(DISTINCT video_id) FILTER (WHERE uneven) AS uneven_videos
FROM k LEFT JOIN v USING (video_id) GROUP BY ALL
"""


def run_ad_campaign_review_job(spark: SparkSession, base: str) -> DataFrame:
    """Approve each campaign or send it back.

    The report with the points per section, and the sections below full
    points of each campaign sent back, is written to the job's folder.
    """
    path = run_folder(spark, "campaign_report")
    reviewed = ops.campaign_review(_items(spark, base), read_table(spark, base, "insights"))
    back = F.when(F.col("verdict") != "APPROVED", F.col("failed_sections"))
    reviewed.withColumn("failed_sections", back).write.parquet(path)
    return spark.read.parquet(path).drop("marks", "failed_sections")


AD_CAMPAIGN_REVIEW_JOB_SQL = f"""
WITH {_MARKS_CTE}, {_CITATIONS_CTE}, {_COVERAGE_CTE},
t AS (SELECT item_id, sum(points) AS total FROM c GROUP BY ALL),
p AS (SELECT con.parent_id AS id, count(DISTINCT citation) FILTER (WHERE problem = 'unknown') AS u,
             count(*) FILTER (WHERE problem = 'none') AS n
      FROM cit JOIN review_items con ON con.kind = 'concept' AND con.item_id = cit.parent_id GROUP BY ALL)
SELECT i.item_id AS campaign_id, (SELECT count(*) FROM cov WHERE cov.campaign_id = i.item_id) AS missing_assets,
       coalesce(u, 0) AS unknown_citations, coalesce(n, 0) AS uncited_assets, CAST(coalesce(total, 0) AS BIGINT) AS score,
       CASE WHEN total >= 31 THEN 'APPROVED' ELSE 'NEEDS REVISION' END AS verdict
FROM review_items i LEFT JOIN t USING (item_id) LEFT JOIN p ON p.id = i.item_id WHERE i.kind = 'campaign'
"""


def run_article_review_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish each article or send it back.

    Passed articles are written for publishing, the others with the phases
    they failed, both below the job's folder.
    """
    root = run_folder(spark, "article_review")
    items = _items(spark, base)
    ops.article_review(items).write.parquet(f"{root}/verdicts")
    verdicts = spark.read.parquet(f"{root}/verdicts")
    passed = verdicts.filter("verdict = 'PUBLISH'").select(F.col("article_id").alias("item_id"))
    (items.filter("kind = 'article'").select("item_id", "title", "format", "body").join(passed, "item_id", "left_semi")
     .write.parquet(f"{root}/to_publish"))
    verdicts.filter("verdict = 'REVISE'").select("article_id", "failed").write.parquet(f"{root}/to_revise")
    return verdicts


ARTICLE_REVIEW_JOB_SQL = rf"""
WITH {_MARKS_CTE}, o AS ({OUTLINE_CHECK_SQL}),
a AS (SELECT item_id, format, coalesce(failed, []) AS failed,
        len(list_filter(regexp_split_to_array(coalesce(body, ''), '\s+'), lambda x: x <> '')) AS words,
        len(list_filter(string_split(coalesce(body, ''), chr(10)), lambda x: starts_with(x, '>'))) AS testimonials,
        len(list_filter(regexp_extract_all(coalesce(body, ''), '!\[([^\]]*)\]\(', 1), lambda x: trim(x) <> '')) AS images
      FROM review_items LEFT JOIN f USING (item_id) WHERE kind = 'article'),
g AS (SELECT *, list_sort(list_distinct(failed
        || CASE WHEN words BETWEEN 3500 AND 4500 AND coalesce(format IN ('direct', 'third_party'), false)
                     AND item_id NOT IN (SELECT article_id FROM o) THEN [] ELSE ['format'] END
        || CASE WHEN testimonials BETWEEN 3 AND 5 AND images BETWEEN 5 AND 9 THEN [] ELSE ['proof'] END)) AS bad FROM a)
SELECT item_id AS article_id, words, testimonials, images, bad AS failed,
       CASE WHEN len(bad) = 0 THEN 'PUBLISH' ELSE 'REVISE' END AS verdict FROM g
"""
