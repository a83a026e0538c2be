"""Prospect queries: company sharing, completeness, scoring, search keys,
headline tags, the message gate and the whole qualification run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prospects as ops
from ..sources.tables import read_table


def _prospects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prospects")


def run_icp_score(spark: SparkSession, base: str) -> DataFrame:
    return ops.icp_score(_prospects(spark, base))


def _level_sql(criterion: str) -> str:
    return (f"coalesce(list_filter(coalesce(signals, []), lambda s: s.criterion = '{criterion}')[-1].level, 'none')")


def _points_sql(criterion: str, full: int) -> str:
    lv = _level_sql(criterion)
    return f"(CASE {lv} WHEN 'full' THEN {full} WHEN 'partial' THEN {full // 2} ELSE 0 END)"


def _icp_sql() -> str:
    parts = {}
    for c, part, full in ops.ICP_CRITERIA:
        parts.setdefault(part, []).append(_points_sql(c, full))
    maxima = {p: sum(f for _, pp, f in ops.ICP_CRITERIA if pp == p) for p in ops.ICP_PARTS}
    part_cols = ",\n    ".join(f"({' + '.join(v)}) AS p{i}" for i, (k, v) in enumerate(parts.items()))
    shares = [f"p{i} / {maxima[p]}.0" for i, p in enumerate(ops.ICP_PARTS)]
    weakest = ("CASE " + " ".join(
        f"WHEN {shares[i]} <= least({', '.join(shares)}) THEN '{p}'" for i, p in enumerate(ops.ICP_PARTS))
        + " END")
    return f"""
WITH s AS (
  SELECT prospect_id, engagement,
    {part_cols}
  FROM prospects)
SELECT prospect_id, CAST(p0 + p1 + p2 + p3 AS INTEGER) AS score,
  CASE WHEN p0 + p1 + p2 + p3 >= 90 THEN 'HOT' WHEN p0 + p1 + p2 + p3 >= 80 THEN 'WARM'
       WHEN p0 + p1 + p2 + p3 >= 70 THEN 'QUALIFIED' WHEN p0 + p1 + p2 + p3 >= 60 THEN 'MARGINAL'
       ELSE 'DEPRIORITIZE' END AS tier,
  {weakest} AS weakest,
  CASE WHEN engagement = 'active' THEN 'expansion' ELSE 'new' END AS approach
FROM s
"""


ICP_SCORE_SQL = _icp_sql()


def run_prospect_company_join(spark: SparkSession, base: str) -> DataFrame:
    return ops.prospect_company_join(_prospects(spark, base))


PROSPECT_COMPANY_JOIN_SQL = """
WITH p AS (SELECT *, lower(trim(company_domain)) AS company_key FROM prospects),
rec AS (SELECT company_key, arg_max(struct_pack(employees := employees, industry := industry),
                                    (researched_at, prospect_id)) AS r
        FROM p WHERE employees IS NOT NULL GROUP BY company_key),
f AS (SELECT company_key, min(prospect_id) AS first_id FROM p GROUP BY company_key)
SELECT p.prospect_id, p.company_key, rec.r.employees AS employees, rec.r.industry AS industry,
       rec.r IS NULL AS to_research, rec.r IS NULL AND p.prospect_id = f.first_id AS first_for_company
FROM p LEFT JOIN rec USING (company_key) JOIN f USING (company_key)
"""


def run_research_completeness(spark: SparkSession, base: str) -> DataFrame:
    return ops.research_completeness(_prospects(spark, base), read_table(spark, base, "research_facts"))


RESEARCH_COMPLETENESS_SQL = """
WITH f AS (SELECT p.prospect_id, r.field, r.kind, lower(trim(r.value)) AS v
           FROM prospects p JOIN research_facts r
             ON r.prospect_id = p.prospect_id
             OR (r.prospect_id IS NULL AND lower(trim(r.company_domain)) = lower(trim(p.company_domain)))
           WHERE trim(r.value) <> ''),
c AS (SELECT prospect_id, count(DISTINCT field) AS fields_filled,
        count(DISTINCT v) FILTER (WHERE kind = 'trigger') AS triggers,
        count(DISTINCT v) FILTER (WHERE kind = 'pain_point') AS pain_points,
        count(DISTINCT v) FILTER (WHERE kind = 'executive') AS executives,
        count(DISTINCT v) FILTER (WHERE kind = 'use_case') AS use_cases
      FROM f GROUP BY 1)
SELECT prospect_id, coalesce(fields_filled, 0) AS fields_filled, coalesce(triggers, 0) AS triggers,
       coalesce(pain_points, 0) AS pain_points, coalesce(executives, 0) AS executives, coalesce(use_cases, 0) AS use_cases,
       coalesce(fields_filled >= 26 AND triggers >= 1 AND pain_points >= 2 AND executives >= 1 AND use_cases >= 1, false)
         AS complete
FROM prospects LEFT JOIN c USING (prospect_id)
"""


def run_prospect_search_keys(spark: SparkSession, base: str) -> DataFrame:
    return ops.prospect_search_keys(_prospects(spark, base))


def run_headline_tag(spark: SparkSession, base: str) -> DataFrame:
    return ops.headline_tag(_prospects(spark, base))


def run_message_gate(spark: SparkSession, base: str) -> DataFrame:
    return ops.message_gate(read_table(spark, base, "outreach_messages"))


def _gate_sql() -> str:
    banned = "leverage|synergy|game\\-changer|circle back"
    pat = f"(^|[^A-Za-z0-9_])({banned})([^A-Za-z0-9_]|$)"
    cols = []
    for v in (1, 2):
        s = f"trim(coalesce(v{v}_subject, ''))"
        o = f"trim(coalesce(v{v}_opener, ''))"
        prod = (f"contains(lower({o}), 'ourtool')" if v == 1
                else f"NOT (contains(lower({o}), 'ourtool') OR contains(lower({s}), 'ourtool'))")
        cols.append(f"""
    (len(list_filter(regexp_split_to_array({s}, '\\s+'), lambda w: w <> '')) = 7
       AND regexp_matches(substr({s}, 1, 1), '^\\p{{Lu}}$')
       AND right({s}, 1) NOT IN ('.', '!', '?', ',', ';', ':')) AS s{v},
    (length({o}) BETWEEN 100 AND 150 AND right({o}, 1) IN ('.', '!', '?')) AS o{v},
    ({prod}) AS p{v},
    (regexp_matches({s}, '{pat}', 'i') OR regexp_matches({o}, '{pat}', 'i')) AS b{v}""")
    return f"""
WITH g AS (SELECT message_id, {','.join(cols)} FROM outreach_messages)
SELECT message_id, s1 AND o1 AND p1 AND NOT b1 AS v1_ok, s2 AND o2 AND p2 AND NOT b2 AS v2_ok,
  list_sort(list_filter([CASE WHEN NOT s1 THEN 'v1_subject' END, CASE WHEN NOT o1 THEN 'v1_opener' END,
                         CASE WHEN NOT p1 THEN 'v1_product' END, CASE WHEN b1 THEN 'v1_banned' END,
                         CASE WHEN NOT s2 THEN 'v2_subject' END, CASE WHEN NOT o2 THEN 'v2_opener' END,
                         CASE WHEN NOT p2 THEN 'v2_product' END, CASE WHEN b2 THEN 'v2_banned' END],
                        lambda x: x IS NOT NULL)) AS violations,
  CASE WHEN s1 AND o1 AND p1 AND NOT b1 AND s2 AND o2 AND p2 AND NOT b2 THEN 'pass' ELSE 'fail' END AS verdict
FROM g
"""


MESSAGE_GATE_SQL = _gate_sql()


def run_prospect_qualification_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole prospect run: shared company research, completeness, fit score
    and tier, with how many of the prospect's messages there are and pass the gate."""
    prospects = _prospects(spark, base)
    shared = ops.prospect_company_join(prospects)
    complete = (ops.research_completeness(prospects, read_table(spark, base, "research_facts"))
                .select("prospect_id", "fields_filled", "complete"))
    messages = read_table(spark, base, "outreach_messages")
    gated = (messages.select("prospect_id", "message_id")
             .join(ops.message_gate(messages), "message_id").groupBy("prospect_id")
             .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("verdict") == "pass").alias("messages_passed")))
    return (shared.join(complete, "prospect_id").join(ops.icp_score(prospects), "prospect_id")
            .join(gated, "prospect_id", "left").fillna(0, ["messages", "messages_passed"]))
