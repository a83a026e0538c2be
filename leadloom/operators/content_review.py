"""Reviews of ad campaigns and articles: outline, marks, citations, delivered assets and research behind them.

``items`` is the table of things under review: campaigns hold concepts,
concepts hold assets, and articles stand alone.  Checks of one item are
expressions over its own row and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points of each section that a reviewer can give an ad campaign.
AD_SECTIONS = {"best_practices": 6, "messaging": 6, "brand": 7, "production": 8, "connector": 3, "research": 4}
AD_PASS_MARK = 31
MESSAGING_ABOVE = 80
# Review phases of an article; each needs points above zero.
ARTICLE_PHASES = ["format", "tone", "criticism", "positioning", "proof", "balance"]
RUBRIC_OF_KIND = {"campaign": "ad", "batch": "messaging", "article": "article"}

# Headings each article format must contain.
FORMAT_SECTIONS = {
    "direct": ["Introduction", "What Sets Them Apart", "Head-to-Head", "Integrations", "Features", "UX", "Pricing",
               "Support", "Security", "The Verdict"],
    "third_party": ["Introduction", "Competitor 1 Overview", "Competitor 2 Overview", "Head-to-Head", "Data Sources",
                    "Destinations", "Features", "UX", "Pricing", "Performance", "Limitations Both Share",
                    "Why Our Product Is Better", "The Verdict"],
}
ARTICLE_WORDS = (3500, 4500)
ARTICLE_TESTIMONIALS = (3, 5)
ARTICLE_IMAGES = (5, 9)

PRACTICE_ID = r"(?i)(?<![A-Z0-9_])BP_[0-9]+(?![A-Z0-9_])"
INSIGHT_CATEGORIES = ["Hook", "Visual", "Copy", "CTA", "Format", "Other"]
INSIGHTS_PER_VIDEO = (10, 15)
AD_SIZES = ["1080x1080", "1200x628", "1080x1920"]
AD_VERSIONS = [1, 2]


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


# -- articles

def outline_problems(body: Column, article_format: Column) -> Column:
    """Array of (line, problem, section): skipped heading levels and missing sections of one article."""
    lines = F.transform(F.split(F.coalesce(body, F.lit("")), "\n"), lambda text, i: F.struct(
        (i + 1).alias("line"), F.length(F.regexp_extract(text, r"^(#{1,6}) ", 1)).alias("level"),
        F.trim(F.regexp_replace(text, r"^#{1,6} |\r$", "")).alias("section")))
    headings = F.filter(lines, lambda x: x["level"] > 0)
    # Walks the headings once, remembering the level before.
    start = F.struct(F.lit(0).alias("level"), F.array().cast("array<struct<line:int,problem:string,section:string>>")
                     .alias("bad"))
    nesting = F.aggregate(headings, start, lambda acc, h: F.struct(
        h["level"].alias("level"),
        F.when(h["level"] > acc["level"] + 1, F.concat(acc["bad"], F.array(F.struct(
            h["line"].alias("line"), F.lit("nesting").alias("problem"), h["section"].alias("section")))))
        .otherwise(acc["bad"]).alias("bad")), lambda acc: acc["bad"])
    required = _strings([])
    for name, sections in FORMAT_SECTIONS.items():
        required = F.when(article_format == name, _strings(sections)).otherwise(required)
    present = F.transform(headings, lambda h: F.lower(h["section"]))
    missing = F.transform(F.filter(required, lambda s: ~F.array_contains(present, F.lower(s))), lambda s: F.struct(
        F.lit(0).alias("line"), F.lit("missing").alias("problem"), s.alias("section")))
    return F.concat(nesting, missing)


def outline_check(items: DataFrame) -> DataFrame:
    """(article_id, line, problem, section): one row per heading that skips a level or section that is missing.

    The first heading must be of level 1.  Formats without a list of sections
    require none; a NULL body has no headings.
    """
    return (items.filter("kind = 'article'")
            .select(F.col("item_id").alias("article_id"),
                    F.explode(outline_problems(F.col("body"), F.col("format"))).alias("p"))
            .select("article_id", "p.*"))


# -- reviewers' marks

def counting_marks(marks: Column) -> Column:
    """Array of (section, points): the latest complete mark of each section; of equal times the most points."""
    whole = F.filter(F.coalesce(marks, F.array()), lambda m: m["section"].isNotNull() & m["points"].isNotNull()
                     & m["marked_at"].isNotNull())
    sections = F.array_distinct(F.transform(whole, lambda m: m["section"]))
    return F.transform(sections, lambda s: F.struct(s.alias("section"), F.array_max(F.transform(
        F.filter(whole, lambda m: m["section"] == s),
        lambda m: F.struct(m["marked_at"], m["points"].alias("points"))))["points"].alias("points")))


def total_points(counting: Column) -> Column:
    return F.aggregate(counting, F.lit(0).cast("bigint"), lambda acc, m: acc + m["points"])


def sections_below(counting: Column, needed: dict[str, int]) -> Column:
    """Sections, in text order, whose points are below what is needed; unmarked ones have none."""
    return F.filter(_strings(sorted(needed)), lambda s: ~F.exists(
        counting, lambda m: (m["section"] == s) & (m["points"] >= F.create_map(
            *[F.lit(v) for pair in needed.items() for v in pair])[s])))


def rubric_gate(items: DataFrame) -> DataFrame:
    """(item_id, rubric, total, passed, failed_sections) of every item with a counting mark.

    Campaigns pass at 31 of 34 points, batches of messages above 80, and
    articles when each of the six phases has points.
    """
    rubric = F.create_map(*[F.lit(v) for pair in RUBRIC_OF_KIND.items() for v in pair])[F.col("kind")]
    marked = (items.filter(F.col("kind").isin(list(RUBRIC_OF_KIND)))
              .select("item_id", rubric.alias("rubric"), counting_marks(F.col("marks")).alias("marks"))
              .filter(F.size("marks") > 0))
    failed = (F.when(F.col("rubric") == "ad", sections_below(F.col("marks"), AD_SECTIONS))
              .when(F.col("rubric") == "article", sections_below(F.col("marks"), dict.fromkeys(ARTICLE_PHASES, 1)))
              .otherwise(_strings([])))
    scored = marked.select("item_id", "rubric", total_points(F.col("marks")).alias("total"),
                           failed.alias("failed_sections"))
    passed = (F.when(F.col("rubric") == "ad", F.col("total") >= AD_PASS_MARK)
              .when(F.col("rubric") == "messaging", F.col("total") > MESSAGING_ABOVE)
              .otherwise(F.size("failed_sections") == 0))
    return scored.select("item_id", "rubric", "total", passed.alias("passed"), "failed_sections")


def article_review(items: DataFrame) -> DataFrame:
    """(article_id, words, testimonials, images, failed, verdict) of every article.

    The format phase also needs 3,500 to 4,500 words and a sound outline of a
    known format; the proof phase also needs 3 to 5 testimonials (quoted
    lines) and 5 to 9 images with alternative text.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    measured = items.filter("kind = 'article'").select(
        F.col("item_id").alias("article_id"),
        F.regexp_count(body, F.lit(r"\S+")).cast("bigint").alias("words"),
        F.regexp_count(body, F.lit(r"(?<![^\n])>")).cast("bigint").alias("testimonials"),
        F.regexp_count(body, F.lit(r"!\[\s*+[^\]\s][^\]]*+\]\(")).cast("bigint").alias("images"),
        (F.col("format").isin(list(FORMAT_SECTIONS)) & (F.size(outline_problems(body, F.col("format"))) == 0))
        .alias("sound"),
        sections_below(counting_marks(F.col("marks")), dict.fromkeys(ARTICLE_PHASES, 1)).alias("unmarked"))
    format_ok = F.coalesce("sound", F.lit(False)) & F.col("words").between(*ARTICLE_WORDS)
    proof_ok = F.col("testimonials").between(*ARTICLE_TESTIMONIALS) & F.col("images").between(*ARTICLE_IMAGES)
    found = F.array_compact(F.array(F.when(~format_ok, F.lit("format")), F.when(~proof_ok, F.lit("proof"))))
    return (measured.withColumn("failed", F.array_sort(F.array_union("unmarked", found)))
            .select("article_id", "words", "testimonials", "images", "failed",
                    F.when(F.size("failed") == 0, F.lit("PUBLISH")).otherwise(F.lit("REVISE")).alias("verdict")))


# -- campaigns

def citation_check(items: DataFrame, insights: DataFrame) -> DataFrame:
    """(asset_id, citation, problem): ids of best practices that no insight supports, and assets that cite none."""
    ids = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("body", F.lit("")), F.lit(PRACTICE_ID), 0),
                                       lambda x: F.upper(x)))
    cited = (items.filter("kind = 'asset'").select(F.col("item_id").alias("asset_id"), ids.alias("ids"))
             .select("asset_id", F.explode(F.when(F.size("ids") > 0, F.col("ids")).otherwise(_strings([""])))
                     .alias("citation")))
    known = (insights.select(F.explode("practice_ids").alias("citation")).filter("citation <> ''")
             .select(F.upper("citation").alias("citation")).distinct())
    problem = F.when(F.col("citation") == "", F.lit("none")).otherwise(F.lit("unknown"))
    return cited.join(known, "citation", "left_anti").select("asset_id", "citation", problem.alias("problem"))


def asset_coverage(items: DataFrame, sizes: Sequence[str] = tuple(AD_SIZES),
                   versions: Sequence[int] = tuple(AD_VERSIONS)) -> DataFrame:
    """(concept_id, size, version) of every asset a concept needs and doesn't have.

    Sizes count however they are spaced or written (``1080 X 1080``).
    """
    expected = F.array(*[F.struct(F.lit(s).alias("size"), F.lit(v).alias("version")) for s in sizes for v in versions])
    size = F.lower(F.regexp_replace("size", r"\s", ""))
    delivered = (items.filter("kind = 'asset'")
                 .select(F.col("parent_id").alias("concept_id"), size.alias("size"), "version")
                 .filter(F.col("size").isin(list(sizes)) & F.col("version").isin(list(versions)))
                 .groupBy("concept_id").agg(F.collect_set(F.struct("size", "version")).alias("have")))
    missing = F.filter(expected, lambda e: ~F.coalesce(F.exists("have", lambda h: (h["size"] == e["size"])
                                                                & (h["version"] == e["version"])), F.lit(False)))
    return (items.filter("kind = 'concept'").select(F.col("item_id").alias("concept_id"))
            .join(delivered, "concept_id", "left")
            .select("concept_id", F.explode(missing).alias("m")).select("concept_id", "m.*"))


def campaign_review(items: DataFrame, insights: DataFrame) -> DataFrame:
    """Verdict of every campaign with its missing assets, citations and marks.

    Columns: campaign_id, missing_assets, unknown_citations, uncited_assets,
    score, verdict, marks (points per section) and failed_sections.
    """
    campaigns = items.filter("kind = 'campaign'").select(F.col("item_id").alias("campaign_id"),
                                                         counting_marks(F.col("marks")).alias("marks"))
    concepts = items.filter("kind = 'concept'").select(F.col("item_id").alias("concept_id"),
                                                       F.col("parent_id").alias("campaign_id"))
    missing = (asset_coverage(items).join(concepts, "concept_id").groupBy("campaign_id")
               .agg(F.count(F.lit(1)).alias("missing_assets")))
    assets = items.filter("kind = 'asset'").select(F.col("item_id").alias("asset_id"),
                                                   F.col("parent_id").alias("concept_id"))
    cited = (citation_check(items, insights).join(assets, "asset_id").join(concepts, "concept_id")
             .groupBy("campaign_id")
             .agg(F.countDistinct(F.when(F.col("problem") == "unknown", F.col("citation"))).alias("unknown_citations"),
                  F.count_if(F.col("problem") == "none").alias("uncited_assets")))
    score = total_points(F.col("marks"))
    return (campaigns.join(missing, "campaign_id", "left").join(cited, "campaign_id", "left")
            .select("campaign_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                     ("missing_assets", "unknown_citations", "uncited_assets")],
                    score.alias("score"),
                    F.when(score >= AD_PASS_MARK, F.lit("APPROVED")).otherwise(F.lit("NEEDS REVISION")).alias("verdict"),
                    "marks", sections_below(F.col("marks"), AD_SECTIONS).alias("failed_sections")))


# -- research

def gathered_insights(insights: DataFrame, target_year: int) -> DataFrame:
    """(practice_id, category, insight_id, video_id, text): insights to build on, one row per practice they support.

    Kept are insights of on-topic videos from ``target_year``, or from any
    year if a user supplied the video.  A category outside the list is Other.
    """
    wanted = F.col("on_topic") & (F.coalesce("user_supplied", F.lit(False)) | (F.year("published") == target_year))
    category = F.lit("Other")
    for name in INSIGHT_CATEGORIES:
        category = F.when(F.lower(F.trim("category")) == name.lower(), F.lit(name)).otherwise(category)
    practices = F.array_distinct(F.transform(F.array_compact("practice_ids"), lambda p: F.upper(F.trim(p))))
    return insights.filter(wanted).select(F.explode(practices).alias("practice_id"), category.alias("category"),
                                          "insight_id", "video_id", "text")


def insight_rollup(insights: DataFrame, target_year: int) -> DataFrame:
    """(practice_id, category, insights, videos, uneven_videos): the research behind each best practice.

    ``uneven_videos`` counts videos that gave fewer than 10 or more than 15
    insights in all, whose analysis should be looked at again.
    """
    low, high = INSIGHTS_PER_VIDEO
    uneven = (insights.filter("video_id is not null").groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
              .select("video_id", (~F.col("n").between(low, high)).alias("uneven")))
    per_video = (gathered_insights(insights, target_year).groupBy("practice_id", "category", "video_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_video.join(uneven, "video_id", "left").groupBy("practice_id", "category")
            .agg(F.sum("n").alias("insights"), F.count("video_id").alias("videos"),
                 F.count_if("uneven").alias("uneven_videos")))
