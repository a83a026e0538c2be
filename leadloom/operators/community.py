"""Community forum work: triage of collected posts, top comments, thread
profiles and the per-forum relevance report.

Comments are heavily skewed towards a few posts, so top-k runs in two
stages: a partial top-k inside salted sub-groups of each post, then the
final top-k over at most ``k * salts`` candidates per post.  Thread profiles
are plain grouped aggregates, which Spark combines map-side before the
shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PLATFORMS = ["reddit", "community"]
MAX_POST_AGE_DAYS = 30

# Removal reasons, in the order they are tested.
REMOVAL_REASONS = ["unsupported platform", "off topic", "already answered", "too old", "locked"]

# What to do in a thread of each type, unless the caller has a playbook of their own.
THREAD_STRATEGIES = [
    ("ACTIVE_ENGAGED", "join: answer the author's last question"),
    ("TECHNICAL_DEEP", "explain: give steps that can be tried out"),
    ("CASUAL_BRIEF", "answer: two sentences at most"),
    ("PROMOTIONAL_SENSITIVE", "help: name no product"),
    ("SOLUTION_CROWDED", "compare: say when the accepted fix is not enough"),
    ("DEAD_THREAD", "skip"),
]
SOLUTION_CROWDED_MIN = 3
TECHNICAL_MEAN_WORDS = 80


def removal_reason(as_of: _dt.date | Column, platforms: Sequence[str] = tuple(DEFAULT_PLATFORMS)) -> Column:
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return (F.when(~F.coalesce(F.col("platform").isin(list(platforms)), F.lit(False)), F.lit("unsupported platform"))
            .when(~F.coalesce(F.col("on_topic"), F.lit(False)), F.lit("off topic"))
            .when(F.coalesce(F.col("answered"), F.lit(False)), F.lit("already answered"))
            .when(F.col("posted").isNull() | (F.datediff(as_of_c, F.col("posted")) > MAX_POST_AGE_DAYS),
                  F.lit("too old"))
            .when(F.coalesce(F.col("locked"), F.lit(False)), F.lit("locked")))


def post_triage(posts: DataFrame, as_of: _dt.date, platforms: Sequence[str] = tuple(DEFAULT_PLATFORMS),
                keep_columns: bool = False) -> DataFrame:
    """(post_id, removal_reason, kept): the first removal reason, NULL when kept."""
    out = posts.withColumn("removal_reason", removal_reason(as_of, platforms)) \
               .withColumn("kept", F.col("removal_reason").isNull())
    return out if keep_columns else out.select("post_id", "removal_reason", "kept")


def top_k_per_key(df: DataFrame, key: str, order: Sequence[Column], k: int, salt_col: str,
                  salts: int = 16, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per ``key`` in ``order`` (a total order).

    Stage one ranks inside (key, salt) sub-groups, so a hot key is split over
    ``salts`` tasks; stage two ranks the surviving candidates per key.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    w1 = Window.partitionBy(key, "__salt").orderBy(*order)
    cand = salted.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= k)
    w2 = Window.partitionBy(key).orderBy(*order)
    return (cand.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)
            .drop("__salt", "__r1"))


def top_comments(comments: DataFrame, k: int = 5) -> DataFrame:
    """(post_id, rank, comment_id, upvotes): top k per post by upvotes, NULL last, then id."""
    order = [F.col("upvotes").desc_nulls_last(), F.col("comment_id").asc()]
    return (top_k_per_key(comments.select("post_id", "comment_id", "upvotes"), "post_id", order, k,
                          "comment_id")
            .select("post_id", F.col("rank").cast("int").alias("rank"), "comment_id", "upvotes"))


def relevance_report(triaged: DataFrame) -> DataFrame:
    """Per forum: analysed, kept, removals by reason, kept posts by use case,
    relevance and its dense rank.  ``triaged`` carries forum, use_case,
    removal_reason and kept."""
    uc = F.coalesce(F.col("use_case"), F.lit("unknown"))
    reason = F.col("removal_reason")
    per_uc = (triaged.groupBy("forum", uc.alias("use_case"))
              .agg(F.count(F.lit(1)).alias("analysed"),
                   F.count_if(F.col("kept")).alias("kept"),
                   *[F.count_if(reason == r).alias(f"r{i}") for i, r in enumerate(REMOVAL_REASONS)]))
    per_forum = (per_uc.groupBy("forum")
                 .agg(F.sum("analysed").alias("analysed"), F.sum("kept").alias("kept"),
                      *[F.sum(f"r{i}").alias(f"r{i}") for i in range(len(REMOVAL_REASONS))],
                      F.map_from_entries(F.array_sort(F.collect_list(
                          F.when(F.col("kept") > 0, F.struct("use_case", "kept"))))).alias("kept_by_use_case")))
    names = ["removed_platform", "removed_off_topic", "removed_answered", "removed_old", "removed_locked"]
    # One row per forum: ranking over this small table needs no partitioning.
    return per_forum.select(
        "forum", F.col("analysed").cast("bigint").alias("analysed"), F.col("kept").cast("bigint").alias("kept"),
        *[F.col(f"r{i}").cast("bigint").alias(n) for i, n in enumerate(names)],
        "kept_by_use_case",
        (F.col("kept") / F.col("analysed")).cast("double").alias("relevance"),
    ).withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("relevance").desc())).cast("int"))


def thread_profile(posts: DataFrame, comments: DataFrame,
                   strategies: Sequence[tuple[str, str]] = tuple(THREAD_STRATEGIES)) -> DataFrame:
    """Summarise all comments of each thread and assign a thread type and its strategy.

    ``strategies`` pairs thread types with what to do in them.

    First match wins: no comments is DEAD_THREAD; any pushback is
    PROMOTIONAL_SENSITIVE; three or more solutions is SOLUTION_CROWDED; an
    author reply is ACTIVE_ENGAGED; a mean reply of 80+ words is
    TECHNICAL_DEEP; anything else is CASUAL_BRIEF.
    """
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"\S+")), F.lit(0))
    stats = (comments.filter("post_id is not null").groupBy("post_id")
             .agg(F.count(F.lit(1)).alias("n_comments"),
                  F.avg(words).alias("mean_words"),
                  F.count_if(F.coalesce(F.col("is_solution"), F.lit(False))).alias("n_solutions"),
                  F.bool_or(F.coalesce(F.col("is_author"), F.lit(False))).alias("author_replied"),
                  F.bool_or(F.coalesce(F.col("is_pushback"), F.lit(False))).alias("pushback")))
    prof = posts.select("post_id", "forum").join(stats, "post_id", "left")
    n = F.coalesce(F.col("n_comments"), F.lit(0))
    ttype = (F.when(n == 0, F.lit("DEAD_THREAD"))
             .when(F.col("pushback"), F.lit("PROMOTIONAL_SENSITIVE"))
             .when(F.col("n_solutions") >= SOLUTION_CROWDED_MIN, F.lit("SOLUTION_CROWDED"))
             .when(F.col("author_replied"), F.lit("ACTIVE_ENGAGED"))
             .when(F.col("mean_words") >= TECHNICAL_MEAN_WORDS, F.lit("TECHNICAL_DEEP"))
             .otherwise(F.lit("CASUAL_BRIEF")))
    playbook = posts.sparkSession.createDataFrame(list(strategies), "thread_type string, strategy string")
    return (prof.withColumn("n_comments", n.cast("bigint"))
            .withColumn("thread_type", ttype)
            .join(F.broadcast(playbook), "thread_type", "left")
            .select("post_id", "forum", "n_comments", "mean_words", "n_solutions", "author_replied",
                    "pushback", "thread_type", "strategy"))
