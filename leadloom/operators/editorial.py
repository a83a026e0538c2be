"""Editorial checks on written content: sentence rhythm, article metrics and keywords.

Every per-document check is a row-wise expression over arrays derived from
the text (sentences, words), so it runs inside the scan's stage
with no shuffle, whatever the number of documents.  Only keyword statistics
across documents aggregate, and they combine map-side before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentence bands (words): short under 10, medium 10 to 25, long over 25,
# with target shares of 20%, 50% and 30%.
SHORT_MAX_WORDS = 9
MEDIUM_MAX_WORDS = 25
TARGET_MIX = {"short": 0.20, "medium": 0.50, "long": 0.30}
# How far a share may stray from its target before the mix fails (ours).
MIX_TOLERANCE = 0.10

# Comparison posts: word range, testimonials and images with alt text.
COMPARISON_WORDS = (3500, 4500)
COMPARISON_TESTIMONIALS = (3, 5)
COMPARISON_IMAGES = (5, 9)
# Stock transitions a post must not use.
STOCK_CLOSINGS = ["in conclusion", "to summarize"]
# Finance posts: primary keyword density (percent), secondary keyword
# mentions, and the share of words of one or two syllables.
PRIMARY_DENSITY = (0.5, 1.5)
SECONDARY_MENTIONS = (2, 4)
SHORT_WORD_SHARE = (0.80, 0.90)

WORD = r"[\p{L}\p{N}][\p{L}\p{N}'’-]*"
VOWELS = "aeiouyàáâãäåæèéêëìíîïòóôõöøùúûüýÿœ"
# A syllable is a group of vowels; a word of three or more is not short.
LONG_WORD = f"(?:^| )(?:[^ {VOWELS}]*+[{VOWELS}]++){{3}}"


def words_of(text: Column) -> Column:
    """Word tokens (letters or digits, inner apostrophes and hyphens kept)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), 1)


def sentences_of(text: Column) -> Column:
    """Sentences: split after '.', '!' or '?' followed by space, and at line breaks."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?])\s+|\s*\n+\s*")
    return F.filter(parts, lambda s: F.regexp_like(s, F.lit(r"[\p{L}\p{N}]")))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.round(part / whole, 4)).otherwise(F.lit(0.0))


def sentence_rhythm(articles: DataFrame, tolerance: float = MIX_TOLERANCE, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: sentence counts by band, their shares against 20/50/30%,
    and runs of three short or two long sentences in a row.

    A run is counted once however long it grows; ``passed`` needs the mix
    within ``tolerance`` of every target and no run.  ``keep`` columns pass through.
    """
    keep = list(keep)
    lengths = F.transform(sentences_of(F.col("text")), lambda s: F.size(words_of(s)))
    band = F.transform(lengths, lambda n: F.when(n <= SHORT_MAX_WORDS, F.lit(0))
                       .when(n <= MEDIUM_MAX_WORDS, F.lit(1)).otherwise(F.lit(2)))
    start = F.struct(F.lit(0).alias("s"), F.lit(0).alias("l"), F.lit(0).alias("sr"), F.lit(0).alias("lr"))

    def step(acc, b):
        s = F.when(b == 0, acc["s"] + 1).otherwise(F.lit(0))
        l_ = F.when(b == 2, acc["l"] + 1).otherwise(F.lit(0))
        return F.struct(s.alias("s"), l_.alias("l"),
                        (acc["sr"] + F.when(s == 3, 1).otherwise(0)).alias("sr"),
                        (acc["lr"] + F.when(l_ == 2, 1).otherwise(0)).alias("lr"))

    d = (articles.select("doc_id", *keep, band.alias("b"))
         .select("doc_id", *keep, F.size("b").alias("sentences"),
                 F.size(F.filter("b", lambda x: x == 0)).alias("short"),
                 F.size(F.filter("b", lambda x: x == 1)).alias("medium"),
                 F.size(F.filter("b", lambda x: x == 2)).alias("long"),
                 F.aggregate("b", start, step).alias("runs")))
    d = d.select("doc_id", *keep, "sentences", "short", "medium", "long",
                 *[_share(F.col(k), F.col("sentences")).alias(f"{k}_share") for k in TARGET_MIX],
                 F.col("runs.sr").alias("three_short_runs"), F.col("runs.lr").alias("two_long_runs"))
    off = [F.when(F.abs(F.col(f"{k}_share") - F.lit(t)) > F.lit(tolerance),
                  F.format_string(f"{k} share %.0f%% vs {t * 100:.0f}%%", F.col(f"{k}_share") * 100))
           for k, t in TARGET_MIX.items()]
    violations = F.filter(F.array(*off,
                                  F.when(F.col("three_short_runs") > 0, F.lit("three short in a row")),
                                  F.when(F.col("two_long_runs") > 0, F.lit("two long in a row")),
                                  F.when(F.col("sentences") == 0, F.lit("no sentences"))),
                          lambda v: v.isNotNull())
    return d.withColumn("violations", violations).withColumn("passed", F.size("violations") == 0)


def _phrase_pattern(phrase: Column) -> Column:
    """Case-insensitive whole-phrase pattern for a keyword column."""
    quoted = F.concat(F.lit(r"\Q"), phrase, F.lit(r"\E"))
    return F.concat(F.lit(r"(?iU)(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))


def _count_phrase(text: Column, phrase: Column) -> Column:
    return F.when(phrase.isNull() | (phrase == ""), F.lit(None)).otherwise(
        F.regexp_count(F.coalesce(text, F.lit("")), _phrase_pattern(phrase)))


def _in_range(c: Column, lo, hi) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def article_metrics(articles: DataFrame, keywords: DataFrame | None = None, key: str = "source",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Per document: word count, testimonials, images, stock closings, FAQ
    questions, keyword density and short-word share, each checked against
    the comparison-post and finance-post limits.

    ``keywords`` holds (key, primary, secondary array) and joins on ``key``.  Testimonials are quoted passages of 20+
    characters; images are Markdown images or ``img`` tags, with alt text
    when the alt is not blank; FAQ questions are sentences ending in '?'.
    ``keep`` columns pass through.
    """
    keep = [c for c in keep if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = words_of(text)
    # Words of three or more vowel groups, counted by one regular expression
    # over the space-joined words rather than one call per word; possessive
    # quantifiers keep a run of vowels from being split into several groups.
    long_words = F.regexp_count(F.lower(F.array_join(words, " ")), F.lit(LONG_WORD))
    closing = "|".join(re.escape(p) for p in STOCK_CLOSINGS)
    base = articles.select(
        "doc_id", *keep, *([key] if key in articles.columns and key not in ("doc_id", *keep) else []),
        text.alias("text"),
        F.size(words).alias("words"),
        (F.size(words) - long_words).alias("__short_words"),
        F.regexp_count(text, F.lit(r"\"[^\"\n]{20,}\"|“[^”\n]{20,}”")).alias("testimonials"),
        (F.regexp_count(text, F.lit(r"!\[[^\]]*\]\(")) + F.regexp_count(text, F.lit(r"(?i)<img\b"))).alias("images"),
        (F.regexp_count(text, F.lit(r"!\[[^\]\s][^\]]*\]\("))
         + F.regexp_count(text, F.lit(r"(?i)<img\b[^>]*\balt\s*=\s*[\"'][^\"'\s][^\"']*[\"']"))).alias("images_with_alt"),
        F.regexp_count(text, F.lit(f"(?i)\\b({closing})\\b")).alias("stock_closings"),
        F.size(F.filter(sentences_of(text), lambda x: F.endswith(x, F.lit("?")))).alias("faq_questions"))
    if keywords is not None:
        # One row per key; adaptive execution broadcasts it when it is small.
        base = base.join(keywords.select(key, "primary", "secondary"), key, "left")
    else:
        base = base.withColumn("primary", F.lit(None).cast("string")) \
                   .withColumn("secondary", F.lit(None).cast("array<string>"))
    m = base.select(
        "doc_id", *keep, "words", "testimonials", "images", "images_with_alt", "stock_closings", "faq_questions",
        "primary", "secondary",
        F.round(F.when(F.col("words") > 0, _count_phrase(F.col("text"), F.col("primary")) * 100.0 / F.col("words")),
                4).alias("primary_density"),
        F.transform(F.coalesce("secondary", F.array().cast("array<string>")),
                    lambda k: _count_phrase(F.col("text"), k)).alias("secondary_mentions"),
        _share(F.col("__short_words"), F.col("words")).alias("short_word_share"))
    comparison = F.filter(F.array(
        F.when(~_in_range(F.col("words"), *COMPARISON_WORDS), F.format_string("words %d", F.col("words"))),
        F.when(~_in_range(F.col("testimonials"), *COMPARISON_TESTIMONIALS),
               F.format_string("testimonials %d", F.col("testimonials"))),
        F.when(~_in_range(F.col("images"), *COMPARISON_IMAGES), F.format_string("images %d", F.col("images"))),
        F.when(F.col("images_with_alt") < F.col("images"), F.lit("image without alt text")),
        F.when(F.col("stock_closings") > 0, F.lit("stock closing phrase"))), lambda v: v.isNotNull())
    finance = F.filter(F.array(
        F.when(F.col("primary").isNull(), F.lit("no primary keyword")),
        F.when(F.col("primary").isNotNull() & ~_in_range(F.col("primary_density"), *PRIMARY_DENSITY),
               F.format_string("primary density %.2f%%", F.col("primary_density"))),
        F.when(F.exists("secondary_mentions", lambda n: ~_in_range(n, *SECONDARY_MENTIONS)),
               F.lit("secondary mentions out of range")),
        F.when(F.col("short_word_share") < F.lit(SHORT_WORD_SHARE[0]),
               F.format_string("short words %.0f%%", F.col("short_word_share") * 100))), lambda v: v.isNotNull())
    return (m.withColumn("comparison_violations", comparison)
            .withColumn("finance_violations", finance)
            .withColumn("finance_warnings", F.filter(F.array(
                F.when(F.col("short_word_share") > F.lit(SHORT_WORD_SHARE[1]),
                       F.format_string("short words %.0f%%", F.col("short_word_share") * 100))),
                lambda v: v.isNotNull())))


def top_keywords(articles: DataFrame, key: str = "source", min_letters: int = 6, secondary: int = 2) -> DataFrame:
    """(key, primary, secondary): the most frequent long words per key.

    Words are counted per (key, word) with map-side partial aggregation, so
    the shuffle carries one row per distinct word and key, not per word.
    """
    # Whole words of letters only, at least ``min_letters`` long; extracting
    # just these keeps the exploded rows few.
    pattern = r"(?<![\p{L}\p{N}'’-])(\p{L}{%d,})(?![\p{L}\p{N}'’-])" % min_letters
    long_words = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(pattern), 1)
    counts = (articles.select(key, F.explode(long_words).alias("w"))
              .groupBy(key, F.lower("w").alias("w")).agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn("r", F.row_number().over(
        Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("w"))))
    top = ranked.filter(F.col("r") <= secondary + 1)
    return top.groupBy(key).agg(
        F.min_by("w", "r").alias("primary"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("r") > 1, F.struct("r", "w")))),
                    lambda s: s["w"]).alias("secondary"))
