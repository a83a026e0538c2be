"""Lead-form intake: validation, bot screening, HTML escaping, the late
qualifier answer and the two rate limits.

One address may send a large share of all events, so the per-IP limit is
computed per (ip, time bucket): the events of a bucket's last minute are also
copied into the next one, so a bucket sees every event that can fall inside a
60-second window ending in it.  A hot IP is therefore spread over as many
tasks as it has active buckets.  The per-email limit is inherently sequential
(a rejected lead does not use quota), so each email's leads stream in time
order through a constant-size admission state.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import html_escape

EMAIL_SHAPE = r"^[^@]+@[^@]*\.[^@]*$"
MAX_NAME_CHARS = 100
#: Windows that a time bucket of a rate limit spans; one in so many events is copied to the next bucket.
BUCKET_WINDOWS = 10


LEAD_COLUMNS = ["submission_id", "ts", "ip", "name", "email", "company", "goal", "honeypot"]


def distinct_events(submissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Repeated deliveries of one event (same submission_id) counted once.

    Repeated deliveries are identical rows, so a hash ``distinct`` over just
    the needed ``columns`` removes them: it combines map-side and keeps
    string columns out of a sort-based aggregate.
    """
    return (submissions.select(*columns) if columns else submissions).distinct()


def normalized_email(c="email"):
    return F.lower(F.trim(F.col(c)))


def valid_lead(name="name", email="email"):
    n = F.trim(F.col(name))
    e = normalized_email(email)
    return F.coalesce((n != "") & (F.length(n) <= MAX_NAME_CHARS) & e.rlike(EMAIL_SHAPE), F.lit(False))


def bot_hit(honeypot="honeypot"):
    return F.coalesce(F.trim(F.col(honeypot)) != "", F.lit(False))


def latest_answers(submissions: DataFrame) -> DataFrame:
    """Per answered lead, the answer of its latest qualifier (ts, then id)."""
    return (submissions.filter((F.col("form") == "qualifier") & F.col("lead_ref").isNotNull())
            .groupBy(F.col("lead_ref").alias("submission_id"))
            .agg(F.max_by("answer", F.struct("ts", "submission_id")).alias("answer")))


def lead_intake(submissions: DataFrame) -> DataFrame:
    """One row per distinct lead: valid, bot, escaped fields and the qualifier answer."""
    leads = distinct_events(submissions.filter(F.col("form") == "lead"),
                            ["submission_id", "name", "email", "honeypot", "company", "goal"])
    return (leads.select("submission_id", valid_lead().alias("valid"), bot_hit().alias("bot"),
                         html_escape("name").alias("name_html"),
                         html_escape("company").alias("company_html"),
                         html_escape("goal").alias("goal_html"))
            .join(latest_answers(submissions), "submission_id", "left"))


def window_counts(events: DataFrame, key: str, window_seconds: int, order_tie: str = "submission_id",
                  ts: str = "ts") -> DataFrame:
    """Append ``n_in_window``: events of the same key in (ts - window, ts].

    Events with an equal ts count only up to this one (ties ordered by
    ``order_tie``).  Events of the last window in a time bucket also land in
    the next bucket as neighbour copies, so windows never cross a bucket's
    boundary and the work of a hot key spreads over its buckets.
    """
    width = window_seconds * 1_000_000
    span = F.lit(BUCKET_WINDOWS * width)
    e = events.withColumn("__us", F.unix_micros(F.col(ts).cast("timestamp")))
    home = F.floor(F.col("__us") / span)
    reach = F.floor((F.col("__us") + (width - 1)) / span)
    both = (e.withColumn("__b", F.explode(F.array_distinct(F.array(home, reach))))
            .withColumn("__home", F.col("__b").eqNullSafe(home)))
    frame = Window.partitionBy(key, "__b").orderBy("__us").rangeBetween(-(width - 1), 0)
    peers = Window.partitionBy(key, "__b", "__us")
    # The rank comes first: its sort order also serves the two counts.
    counted = (both
               .withColumn("__rank", F.row_number().over(peers.orderBy(order_tie)))
               .withColumn("__peers", F.count(F.lit(1)).over(peers))
               .withColumn("__n", F.count(F.lit(1)).over(frame))
               .filter(F.col("__home")))
    return (counted.withColumn("n_in_window", (F.col("__n") - (F.col("__peers") - F.col("__rank"))).cast("bigint"))
            .drop("__us", "__b", "__home", "__n", "__peers", "__rank"))


def ip_rate_limit(submissions: DataFrame, limit: int = 5, window_seconds: int = 60) -> DataFrame:
    """(submission_id, ip, n_in_window, over_limit) for every distinct event of any form."""
    events = distinct_events(submissions.select("submission_id", "ip", "ts"))
    counted = window_counts(events, "ip", window_seconds)
    return counted.select("submission_id", "ip", "n_in_window",
                          (F.col("n_in_window") > limit).alias("over_limit"))


ADMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])


def _admit_sorted(limit: int, window_us: int, columns: list[str]):
    """Scan rows sorted by (email, ts, id) and decide each lead; state is at most ``limit`` times.

    Rows flagged ``seed`` are leads accepted earlier (carried over from a
    previous batch): they fill the quota but are not decided or emitted.
    Rows flagged ``out`` are emitted as not accepted and use no quota.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        accepted: deque = deque()
        for pdf in batches:
            decisions = []
            for email, us, seed, out in zip(pdf["email"], pdf["us"], pdf["seed"], pdf["out"]):
                if out:
                    decisions.append(False)
                    continue
                if email != current:
                    current = email
                    accepted.clear()
                while accepted and us - accepted[0] >= window_us:
                    accepted.popleft()
                ok = seed or len(accepted) < limit
                if ok:
                    accepted.append(us)
                decisions.append(ok)
            yield pdf.assign(accepted=pd.Series(decisions, dtype="bool")).loc[~pdf["seed"], columns]
    return run


def admit_per_key(leads: DataFrame, limit: int, window_seconds: int, num_partitions: int | None = None,
                  history: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """Decide admission for rows (submission_id, email, ts): accept unless ``limit``
    accepted rows of the key lie within the window before; rejections use no quota.

    ``history`` holds (email, ts) of leads accepted before these rows; it
    fills the quota without being decided again.

    ``carry`` names columns to pass on with each lead's time ``us`` in
    microseconds, which saves a join with the leads.  Leads that name a reason
    in a column ``stopped`` can then come along: they aren't accepted, use no
    quota, and are spread by id, however many share an email.

    Rows are hash-partitioned by key and sorted inside each partition, then
    streamed through ``mapInPandas`` in Arrow batches; memory per task stays
    constant whatever the size of a key.
    """
    key, out = F.col("email"), F.lit(False)
    if "stopped" in leads.columns:
        out = F.col("stopped").isNotNull()
        key = F.when(F.col("out"), F.col("submission_id").cast("string")).otherwise(key)
    staged = leads.select("submission_id", "email", F.unix_micros(F.col("ts").cast("timestamp")).alias("us"),
                          F.lit(False).alias("seed"), out.alias("out"), *carry or [])
    if history is not None:
        staged = staged.unionByName(history.select(
            F.lit(0).cast("bigint").alias("submission_id"), "email",
            F.unix_micros(F.col("ts").cast("timestamp")).alias("us"), F.lit(True).alias("seed"), F.lit(False).alias("out")),
            allowMissingColumns=True)
    parts = staged.repartition(num_partitions, key) if num_partitions else staged.repartition(key)
    # Seeds sort before undecided rows at the same instant: they were decided first.
    ordered = parts.sortWithinPartitions("email", "us", F.col("seed").desc(), "submission_id")
    schema = ADMISSION_SCHEMA
    if carry:
        schema = T.StructType([*schema.fields, T.StructField("us", T.LongType()), *[leads.schema[c] for c in carry]])
    return ordered.mapInPandas(_admit_sorted(limit, window_seconds * 1_000_000, schema.fieldNames()), schema)


def leads_with_email(submissions: DataFrame) -> DataFrame:
    """(submission_id, email, ts) of distinct leads with a non-empty email."""
    return (distinct_events(submissions.filter(F.col("form") == "lead"), ["submission_id", "email", "ts"])
            .select("submission_id", normalized_email().alias("email"), "ts")
            .filter(F.col("email").isNotNull() & (F.col("email") != "")))


def email_rate_limit(submissions: DataFrame, limit: int = 3, window_seconds: int = 3600) -> DataFrame:
    """(submission_id, email, accepted) for distinct leads with a non-empty email."""
    return admit_per_key(leads_with_email(submissions), limit, window_seconds)


def screened_leads(leads: DataFrame, ip_history: DataFrame | None = None, ip_limit: int = 5,
                   ip_window_seconds: int = 60) -> DataFrame:
    """Distinct lead rows with ``ip_blocked``, ``valid`` and ``bot``.

    ``ip_blocked`` counts every lead attempt of the IP in the window ending at
    the lead, valid or not; ``ip_history`` holds (submission_id, ip, ts) of
    earlier attempts that still fall inside the window of these rows.
    """
    attempts = leads.withColumns({"valid": valid_lead(), "bot": bot_hit(), "__new": F.lit(True)})
    if ip_history is not None:
        attempts = attempts.unionByName(ip_history.select("submission_id", "ip", "ts", F.lit(False).alias("__new")),
                                        allowMissingColumns=True)
    return (window_counts(attempts, "ip", ip_window_seconds).filter("__new and submission_id is not null")
            .withColumn("ip_blocked", F.col("n_in_window") > ip_limit).drop("n_in_window", "__new"))


def lead_candidates(leads: DataFrame, ip_history: DataFrame | None = None, ip_limit: int = 5,
                    ip_window_seconds: int = 60) -> DataFrame:
    """Distinct lead rows that pass the per-IP limit, validation and the bot trap."""
    return (screened_leads(leads, ip_history, ip_limit, ip_window_seconds)
            .filter("not ip_blocked and valid and not bot")
            .select("submission_id", "ts", normalized_email().alias("email")))


def accepted_leads(submissions: DataFrame, ip_limit: int = 5, ip_window_seconds: int = 60,
                   email_limit: int = 3, email_window_seconds: int = 3600) -> DataFrame:
    """Batch form of the lead intake: one row per accepted lead with the
    answer of its latest qualifier (submission_id, ts, email, answer)."""
    leads = distinct_events(submissions.filter(F.col("form") == "lead"), LEAD_COLUMNS)
    cands = lead_candidates(leads, None, ip_limit, ip_window_seconds)
    decided = admit_per_key(cands, email_limit, email_window_seconds).filter("accepted")
    return (cands.join(decided.select("submission_id"), "submission_id")
            .join(latest_answers(submissions), "submission_id", "left")
            .select("submission_id", "ts", "email", "answer"))


FUNNEL_STAGES = ["blocked", "invalid", "bots", "limited", "accepted"]


def lead_outcomes(submissions: DataFrame, email_limit: int = 3, email_window_seconds: int = 3600) -> DataFrame:
    """(submission_id, ts, source, stage, qualified) per distinct lead.

    ``stage`` is the first check that stops the lead (see ``FUNNEL_STAGES``),
    else ``accepted``; ``qualified`` marks accepted leads with an answer.
    """
    leads = distinct_events(submissions.filter(F.col("form") == "lead"),
                            ["submission_id", "ts", "ip", "name", "email", "honeypot", "source"])
    stopped = (F.when(F.col("ip_blocked"), "blocked").when(~F.col("valid"), "invalid").when(F.col("bot"), "bots"))
    screened = screened_leads(leads).select("submission_id", "ts", "source", normalized_email().alias("email"),
                                            stopped.alias("stopped"))
    decided = admit_per_key(screened, email_limit, email_window_seconds, carry=["source", "stopped"])
    stage = F.coalesce("stopped", F.when(F.col("accepted"), "accepted").otherwise("limited"))
    answered = F.coalesce(F.trim("answer") != "", F.lit(False))
    return (decided.select("submission_id", F.timestamp_micros("us").alias("ts"), "source", stage.alias("stage"))
            .join(latest_answers(submissions), "submission_id", "left")
            .select("submission_id", "ts", "source", "stage",
                    ((F.col("stage") == "accepted") & answered).alias("qualified")))


def lead_funnel(outcomes: DataFrame) -> DataFrame:
    """Per month and source: leads, how many end at each stage, and how many are qualified."""
    source = F.coalesce(F.nullif(F.lower(F.trim("source")), F.lit("")), F.lit("unknown"))
    return (outcomes.groupBy(F.trunc("ts", "month").alias("month"), source.alias("source"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 *[F.count_if(F.col("stage") == s).alias(s) for s in FUNNEL_STAGES],
                 F.count_if("qualified").alias("qualified")))
