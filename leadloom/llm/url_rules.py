"""URL filtering by rules over host and path, and by rules mined from labels.

Written rules (host and path) come first.  Where none fits, association rules
decide: FP-growth finds combinations of URL tokens that go with bad documents,
and an inverted index from token to rule finds the rules whose tokens a URL
has all of.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.tables import stored

_BAD = "label:bad"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?``, ``#`` or end; else empty."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_replace(after, r"(?s)[/?#].*$", "")
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest]
    return F.coalesce(*[F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for fit, r in zip(fits, longest, strict=True)],
                      F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host names, each with the domains above it, and path parts without digits."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    parts = F.filter(F.split(path, "/"), lambda p: p.rlike(r"^\D+$"))
    return F.array_distinct(F.concat(domains, F.transform(parts, lambda p: F.concat(F.lit("path:"), p))))


def mine_rules(urls: DataFrame, bad: Column, url: str = "url", min_support: float = 0.002,
               min_confidence: float = 0.5, min_bad: int = 5, min_lift: float = 1.5) -> DataFrame:
    """(rule_id, tokens, confidence, support): token combinations whose URLs are mostly ``bad``.

    A rule needs at least ``min_bad`` bad URLs, and ``min_lift`` times the share
    of bad ones that all URLs have.  It is dropped if one with fewer of its
    tokens is at least as confident.
    No labelled URL, or none that is bad often enough, gives no rule.  Each URL
    of at most t tokens supports 2^t combinations, so there are at most
    2^t / ``min_support`` of them, however many URLs there are.
    """
    baskets = (urls.filter(F.col(url).isNotNull() & bad.isNotNull())
               .select(url_tokens(host_of(F.col(url)), path_of(F.col(url))).alias("items"), bad.alias("bad"))
               .select(F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items")))
    baskets = stored(baskets, "url-tokens")
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_bad / max(n, 1))),
                     minConfidence=min_confidence).fit(baskets)
    found = (model.associationRules.filter(F.col("consequent")[0] == _BAD)
             .filter((F.round(F.col("support") * n) >= min_bad) & (F.col("lift") >= min_lift))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))
    rules = stored(found.withColumn("rule_id", F.xxhash64("tokens")), "url-rules")
    wide = rules.select("rule_id", F.col("confidence").alias("c"), F.size("tokens").alias("n"),
                        F.explode("tokens").alias("token"))
    narrow = rules.select(F.col("rule_id").alias("within"), F.col("confidence").alias("narrow_c"),
                          F.size("tokens").alias("narrow_n"), F.explode("tokens").alias("token"))
    needless = (wide.join(narrow, "token").filter("narrow_n < n and narrow_c >= c")
                .groupBy("rule_id", "within", "narrow_n").count().filter("count = narrow_n").select("rule_id"))
    return rules.join(needless, "rule_id", "left_anti")


def judge_urls(pages: DataFrame, written: list[Rule], mined: DataFrame, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict, confidence.

    ``rule`` is the written rule that fits, else null; ``verdict`` is its, else
    ``block`` where a mined rule fits and ``allow`` where none does.
    ``confidence`` is that of the surest mined rule.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
              .withColumn("fit", written_rule(F.col("host"), F.col("path"), written)))
    open_tokens = (judged.filter("fit is null and host != ''")
                   .select(url_tokens(F.col("host"), F.col("path")).alias("tokens")).distinct()
                   .withColumn("key", F.xxhash64("tokens")))
    index = mined.select("rule_id", "confidence", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    hits = (open_tokens.select("key", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("key", "rule_id", "confidence", "n").count().filter("count = n")
            .groupBy("key").agg(F.max("confidence").alias("confidence")))
    # Pages that no mined rule may judge get keys of their own, which spread them over the join's tasks.
    is_open = F.col("fit").isNull() & (F.col("host") != "")
    key = F.when(is_open, F.xxhash64(url_tokens(F.col("host"), F.col("path")))).otherwise(F.xxhash64("page_id", "path"))
    return (judged.withColumn("key", key).join(hits, "key", "left")
            .withColumn("confidence", F.when(is_open, F.col("confidence")))
            .select("page_id", "host", "path", "fit.rule",
                    F.coalesce("fit.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict"), "confidence"))
