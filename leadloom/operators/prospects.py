"""Prospect qualification: shared company research, research completeness,
the 100-point fit score, email formats and search strategies, headline tags
and the outreach message gate.

Per-prospect rules are narrow projections over array columns (``filter``
and ``try_element_at`` on the signals list), so nothing is exploded or
shuffled except the one company-level aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Criteria of the fit score: (criterion, part, full points).
ICP_CRITERIA = [
    ("employee_count", "company fit", 15),
    ("industry_match", "company fit", 10),
    ("tech_stack_fit", "company fit", 15),
    ("leadership_change", "triggers", 8),
    ("funding_growth", "triggers", 5),
    ("migration_initiative", "triggers", 4),
    ("mna_activity", "triggers", 3),
    ("direct_pain", "pain", 12),
    ("inferred_pain", "pain", 8),
    ("persona_quality", "individual", 10),
    ("product_engagement", "individual", 10),
]
ICP_PARTS = ["company fit", "triggers", "pain", "individual"]
# Lower bounds of the score tiers, highest first.
ICP_TIERS = [(90, "HOT"), (80, "WARM"), (70, "QUALIFIED"), (60, "MARGINAL")]
BELOW_TIERS = "DEPRIORITIZE"

# Kinds of research findings that are counted, and the names of their counts.
RESEARCH_KINDS = {"trigger": "triggers", "pain_point": "pain_points", "executive": "executives", "use_case": "use_cases"}
RESEARCH_FIELD_TOTAL = 32
COMPLETE_SHARE = 0.8

# Email local-part formats with their profile-search success tier.
EMAIL_FORMATS = [
    ("first.last", "high"),
    ("first_last", "high"),
    ("f.last", "medium"),
    ("first", "low"),
    ("custom", "manual"),
]
# Profile search strategies, in the order they are tried.
SEARCH_STRATEGIES = [
    "email search",
    "name and company search",
    "name and domain search",
    "company people list",
    "job posting and community search",
]

DEFAULT_PRODUCT = "ourtool"
DEFAULT_BANNED = ["leverage", "synergy", "game-changer", "circle back"]
SUBJECT_WORDS = 7
OPENER_MIN, OPENER_MAX = 100, 150


def partial_points(full: int) -> int:
    """Points for a partial level: half, rounded down (strictly between 0 and full)."""
    return full // 2


def criterion_level(criterion: str) -> Column:
    """Level of a criterion in ``signals``: the last entry wins, absent is none."""
    hits = F.filter(F.coalesce(F.col("signals"), F.array()), lambda s: s["criterion"] == criterion)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["level"], F.lit("none"))


def icp_score(prospects: DataFrame) -> DataFrame:
    """(prospect_id, score, tier, weakest, approach) on the 100-point profile."""
    pts = {}
    for crit, _, full in ICP_CRITERIA:
        lvl = criterion_level(crit)
        pts[crit] = (F.when(lvl == "full", F.lit(full))
                     .when(lvl == "partial", F.lit(partial_points(full))).otherwise(F.lit(0)))
    parts = {}
    for part in ICP_PARTS:
        crits = [c for c, p, _ in ICP_CRITERIA if p == part]
        maximum = sum(f for c, p, f in ICP_CRITERIA if p == part)
        parts[part] = (sum(pts[c] for c in crits), maximum)
    score = sum(pts.values())
    tier = F.lit(BELOW_TIERS)
    for bound, name in reversed(ICP_TIERS):
        tier = F.when(score >= bound, F.lit(name)).otherwise(tier)
    shares = F.array(*[F.struct((got / F.lit(float(mx))).alias("share"), F.lit(i).alias("i"),
                                F.lit(part).alias("part"))
                       for i, (part, (got, mx)) in enumerate(parts.items())])
    weakest = F.array_min(shares)["part"]
    approach = F.when(F.col("engagement") == "active", F.lit("expansion")).otherwise(F.lit("new"))
    return prospects.select("prospect_id", score.cast("int").alias("score"), tier.alias("tier"),
                            weakest.alias("weakest"), approach.alias("approach"))


def prospect_company_join(prospects: DataFrame) -> DataFrame:
    """Share one company record among its prospects; flag companies still to research.

    One grouped aggregate per company key (partial aggregation first, so a
    domain holding many prospects is combined map-side), joined back.
    """
    key = F.lower(F.trim(F.col("company_domain")))
    p = prospects.withColumn("company_key", key)
    researched = F.col("employees").isNotNull()
    companies = (p.groupBy("company_key")
                 .agg(F.max_by(F.struct("employees", "industry"),
                               F.when(researched, F.struct("researched_at", "prospect_id"))).alias("rec"),
                      F.min("prospect_id").alias("__first")))
    j = p.select("prospect_id", "company_key").join(companies, "company_key", "left")
    to_research = F.col("rec").isNull()
    return j.select("prospect_id", "company_key", F.col("rec.employees").alias("employees"),
                    F.col("rec.industry").alias("industry"), to_research.alias("to_research"),
                    (to_research & (F.col("prospect_id") == F.col("__first"))).alias("first_for_company"))


def research_completeness(prospects: DataFrame, facts: DataFrame, fields_total: int = RESEARCH_FIELD_TOTAL) -> DataFrame:
    """Complete when over 80% of ``fields_total`` fields are filled, with a
    trigger, two pain points, an executive and a use case.

    Facts without a prospect belong to every prospect of their company.
    Company findings are counted once per company, and of a prospect's own
    findings only those its company lacks, so company facts are never copied
    to its prospects.
    """
    filled = facts.filter(F.trim("value") != "")
    tags = F.array_compact(F.array(
        F.when(F.col("field").isNotNull(), F.struct(F.lit("fields_filled").alias("measure"), F.col("field").alias("item"))),
        *[F.when(F.col("kind") == kind, F.struct(F.lit(measure).alias("measure"), F.lower(F.trim("value")).alias("item")))
          for kind, measure in RESEARCH_KINDS.items()]))
    found = filled.select("prospect_id", F.lower(F.trim("company_domain")).alias("company_key"),
                          F.explode(tags).alias("t")).select("prospect_id", "company_key", "t.*")
    company = (found.filter("prospect_id is null and company_key is not null")
               .select("company_key", "measure", "item").distinct())
    keys = prospects.select("prospect_id", F.lower(F.trim("company_domain")).alias("company_key"))
    own = (found.filter("prospect_id is not null").select("prospect_id", "measure", "item").distinct()
           .join(keys, "prospect_id").join(company, ["company_key", "measure", "item"], "left_anti"))
    measures = ["fields_filled", *RESEARCH_KINDS.values()]

    def counts(items: DataFrame, key: str, prefix: str) -> DataFrame:
        return items.groupBy(key).agg(*[F.count_if(F.col("measure") == m).alias(prefix + m) for m in measures])
    out = (keys.join(counts(company, "company_key", "c_"), "company_key", "left")
           .join(counts(own, "prospect_id", "p_"), "prospect_id", "left")
           .select("prospect_id", *[(F.coalesce(F.col("c_" + m), F.lit(0)) + F.coalesce(F.col("p_" + m), F.lit(0))).alias(m)
                                    for m in measures]))
    complete = ((F.col("fields_filled") > COMPLETE_SHARE * fields_total) & (F.col("triggers") >= 1)
                & (F.col("pain_points") >= 2) & (F.col("executives") >= 1) & (F.col("use_cases") >= 1))
    return out.withColumn("complete", complete)


def email_format(local: Column, first: Column, last: Column) -> Column:
    f = F.lower(first)
    l_ = F.lower(last)
    loc = F.lower(local)
    return (F.when((f != "") & (l_ != "") & (loc == F.concat(f, F.lit("."), l_)), F.lit("first.last"))
            .when((f != "") & (l_ != "") & (loc == F.concat(f, F.lit("_"), l_)), F.lit("first_last"))
            .when((f != "") & (l_ != "") & (loc == F.concat(F.substring(f, 1, 1), F.lit("."), l_)), F.lit("f.last"))
            .when((f != "") & (loc == f), F.lit("first"))
            .otherwise(F.lit("custom")))


def prospect_search_keys(prospects: DataFrame) -> DataFrame:
    """(prospect_id, format, tier, priority, strategy, search_key): the email's
    format and success tier, then the five search strategies in order."""
    name = F.trim(F.coalesce(F.col("name"), F.lit("")))
    first = F.split_part(name, F.lit(" "), F.lit(1))
    last = F.element_at(F.split(name, " "), -1)
    last = F.when(F.size(F.split(name, " ")) > 1, last).otherwise(F.lit(""))
    email = F.lower(F.trim(F.col("email")))
    local = F.split_part(email, F.lit("@"), F.lit(1))
    domain = F.split_part(email, F.lit("@"), F.lit(2))
    fmt = email_format(local, first, last)
    tier = F.lit(None).cast("string")
    for f_name, t in reversed(EMAIL_FORMATS):
        tier = F.when(fmt == f_name, F.lit(t)).otherwise(tier)
    company = F.regexp_extract(F.coalesce(F.col("headline"), F.lit("")), r" at ([^|]+)", 1)
    keys = F.array(
        F.struct(F.lit(1).alias("priority"), F.lit(SEARCH_STRATEGIES[0]).alias("strategy"), email.alias("key")),
        F.struct(F.lit(2).alias("priority"), F.lit(SEARCH_STRATEGIES[1]).alias("strategy"),
                 F.concat_ws(" ", name, F.trim(company)).alias("key")),
        F.struct(F.lit(3).alias("priority"), F.lit(SEARCH_STRATEGIES[2]).alias("strategy"),
                 F.concat_ws(" ", name, domain).alias("key")),
        F.struct(F.lit(4).alias("priority"), F.lit(SEARCH_STRATEGIES[3]).alias("strategy"),
                 F.lower(F.trim(F.col("company_domain"))).alias("key")),
        F.struct(F.lit(5).alias("priority"), F.lit(SEARCH_STRATEGIES[4]).alias("strategy"),
                 F.concat_ws(" ", F.trim(company), F.lit("jobs")).alias("key")),
    )
    return (prospects.select("prospect_id", fmt.alias("format"), tier.alias("tier"), F.explode(keys).alias("s"))
            .select("prospect_id", "format", "tier", F.col("s.priority").alias("priority"),
                    F.col("s.strategy").alias("strategy"), F.col("s.key").alias("search_key")))


# Role families found in headline titles (first match wins).
ROLE_FAMILIES = [
    (r"(?i)\b(cfo|chief financial|finance|controller|accounting|fp&a|treasur)", "finance"),
    (r"(?i)\b(data|analytics|bi\b|business intelligence)", "data"),
    (r"(?i)\b(revops|revenue operations|sales ops|operations)", "operations"),
    (r"(?i)\b(cto|engineer|developer|it\b|technology)", "engineering"),
    (r"(?i)\b(ceo|founder|president|owner)", "leadership"),
]
SENIORITY = [
    (r"(?i)\b(chief|ceo|cfo|cto|coo|founder|president)\b", "c-level"),
    (r"(?i)\b(vp|vice president|head of)\b", "vp"),
    (r"(?i)\bdirector\b", "director"),
    (r"(?i)\b(manager|lead)\b", "manager"),
]
# Likely pains by role family (and for any industry).
ROLE_PAINS = [
    ("finance", "manual month-end reporting"),
    ("finance", "spreadsheet reconciliation errors"),
    ("data", "brittle pipelines between systems"),
    ("data", "stale dashboards"),
    ("operations", "disconnected tools and duplicate entry"),
    ("engineering", "maintaining custom integrations"),
    ("leadership", "slow access to trustworthy numbers"),
]
# Pains that come with an industry, whatever the role.
INDUSTRY_PAINS = [
    ("software", "recurring revenue spread over several systems"),
    ("retail", "stock and sales figures that disagree"),
    ("manufacturing", "material costs known only after month end"),
    ("logistics", "shipment costs missing from margins"),
    ("financial services", "audit trails kept by hand"),
    ("education", "budgets of many departments merged by hand"),
    ("healthcare", "billing data locked in clinical systems"),
]


def headline_tag(prospects: DataFrame) -> DataFrame:
    """Role, seniority, company, industry and keywords from each headline,
    with pains mapped from the role family, then the industry.  Patterns are literal arrays
    filtered per row; no join and no shuffle."""
    h = F.coalesce(F.col("headline"), F.lit(""))
    role = F.trim(F.regexp_extract(h, r"^(.*?) at ", 1))
    company = F.trim(F.regexp_extract(h, r" at ([^|]+)", 1))
    keywords = F.filter(F.split(F.lower(F.trim(F.regexp_extract(h, r"\|(.*)$", 1))), r"\s+"),
                        lambda w: w.rlike(r"[\p{L}\p{N}]{2}"))

    def first_match(table):
        out = F.lit(None).cast("string")
        for pat, name in reversed(table):
            out = F.when(role.rlike(pat), F.lit(name)).otherwise(out)
        return out
    family = first_match(ROLE_FAMILIES)

    def pains_of(table, value):
        pains = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(p).alias("p")) for f, p in table])
        return F.transform(F.filter(pains, lambda x: x["f"] == value), lambda x: x["p"])
    mapped = F.array_distinct(F.concat(pains_of(ROLE_PAINS, family),
                                       pains_of(INDUSTRY_PAINS, F.lower(F.trim("industry")))))
    return prospects.select(
        "prospect_id", F.when(role != "", role).alias("role"), first_match(SENIORITY).alias("seniority"),
        family.alias("role_family"), F.when(company != "", company).alias("company"),
        F.col("industry").alias("industry"), F.array_distinct(keywords).alias("keywords"),
        mapped.alias("pains"))


def _banned_pattern(banned: Sequence[str]) -> str:
    import re
    alts = "|".join(re.escape(b).replace(r"\ ", " ") for b in banned)
    return rf"(?i)(^|[^A-Za-z0-9_])({alts})([^A-Za-z0-9_]|$)"


def message_gate(messages: DataFrame, product: str = DEFAULT_PRODUCT,
                 banned: Sequence[str] = tuple(DEFAULT_BANNED)) -> DataFrame:
    """(message_id, v1_ok, v2_ok, violations, verdict) under the subject,
    opener, product and banned-word rules."""
    pattern = _banned_pattern(banned)
    out = {}
    codes = []
    for v in (1, 2):
        subj = F.trim(F.coalesce(F.col(f"v{v}_subject"), F.lit("")))
        opener = F.trim(F.coalesce(F.col(f"v{v}_opener"), F.lit("")))
        words = F.size(F.filter(F.split(subj, r"\s+"), lambda w: w != ""))
        subject_ok = ((words == SUBJECT_WORDS) & F.substring(subj, 1, 1).rlike(r"^\p{Lu}$")
                      & ~F.substring(subj, -1, 1).isin(".", "!", "?", ",", ";", ":"))
        opener_ok = (F.length(opener).between(OPENER_MIN, OPENER_MAX)
                     & F.substring(opener, -1, 1).isin(".", "!", "?"))
        has_product_opener = F.lower(opener).contains(product.lower())
        has_product_subject = F.lower(subj).contains(product.lower())
        product_ok = has_product_opener if v == 1 else ~(has_product_opener | has_product_subject)
        banned_hit = subj.rlike(pattern) | opener.rlike(pattern)
        out[v] = subject_ok & opener_ok & product_ok & ~banned_hit
        codes += [F.when(~subject_ok, F.lit(f"v{v}_subject")), F.when(~opener_ok, F.lit(f"v{v}_opener")),
                  F.when(~product_ok, F.lit(f"v{v}_product")), F.when(banned_hit, F.lit(f"v{v}_banned"))]
    violations = F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda c: c.isNotNull())))
    return messages.select("message_id", out[1].alias("v1_ok"), out[2].alias("v2_ok"),
                           violations.alias("violations"),
                           F.when(out[1] & out[2], F.lit("pass")).otherwise(F.lit("fail")).alias("verdict"))
