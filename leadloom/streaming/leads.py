"""Lead intake as a stream.

Submissions arrive as files.  Each micro-batch drops events already seen
(repeated deliveries share submission_id and ts), keeps every lead attempt in
a history table partitioned by month, and decides leads from the earliest new
lead onward: per-IP attempts over the last minute, validation, the bot trap,
then at most three admissions an hour per email.  A lead cannot change any
decision made before its own time, so decisions before that point stand;
the history of the minute before and the leads accepted in the hour before
seed the recomputation.  Decisions are written per batch id and the latest
decision of a lead wins, so a lead that arrives late corrects the leads after
it, and the result equals the batch job over the same events in time order.
Qualifier answers are written per batch and joined at the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import leads as ops
from .state import path_exists, read_all_batches, write_batch

#: What the intake reads of a submission.
EVENT_COLUMNS = ["submission_id", "ts", "form", "ip", "name", "email", "honeypot", "answer", "lead_ref"]
LEADS = T.StructType([T.StructField("submission_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                      T.StructField("ip", T.StringType()), T.StructField("name", T.StringType()),
                      T.StructField("email", T.StringType()), T.StructField("honeypot", T.StringType()),
                      T.StructField("month", T.DateType())])
QUALIFIERS = T.StructType([T.StructField("lead_ref", T.LongType()), T.StructField("ts", T.TimestampType()),
                           T.StructField("submission_id", T.LongType()), T.StructField("answer", T.StringType())])
SEEN = T.StructType([T.StructField("submission_id", T.LongType()), T.StructField("month", T.DateType())])


def _since(spark: SparkSession, root: str, name: str, schema: T.StructType, lo, before: int) -> DataFrame:
    """Rows of the batches below ``before`` of ``name`` with ts >= ``lo``, pruned by month partition."""
    path = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    got = spark.read.schema(schema).parquet(path).filter(F.col("batch") < before)
    # One day of margin keeps the pruning safe whatever the local time zone.
    floor = (lo.date() - _dt.timedelta(days=1)).replace(day=1)
    return got.filter((F.col("month") >= F.lit(floor)) & (F.col("ts") >= F.lit(lo)))


def process_batch(batch: DataFrame, batch_id: int, root: str, ip_limit: int = 5, ip_window_seconds: int = 60,
                  email_limit: int = 3, email_window_seconds: int = 3600) -> None:
    """Decide one micro-batch and write its decisions and history under ``root``."""
    spark = batch.sparkSession
    fresh = (ops.distinct_events(batch, EVENT_COLUMNS)
             .withColumn("ts", F.col("ts").cast("timestamp"))
             .withColumn("month", F.trunc(F.to_date("ts"), "month")))
    if path_exists(spark, f"{root.rstrip('/')}/seen"):
        # Repeated deliveries carry the same ts, so earlier ids are looked up in their month only.
        months = [r["month"] for r in fresh.select("month").distinct().collect()]
        seen = read_all_batches(spark, root, "seen", SEEN, before=batch_id).filter(F.col("month").isin(months))
        fresh = fresh.join(seen, ["submission_id", "month"], "left_anti")
    fresh = fresh.persist()
    # A batch may lie in one month, so each task writes its own part of the months.
    first = Observation()
    new_leads = fresh.filter(F.col("form") == "lead").select(*LEADS.fieldNames()).observe(first, F.min("ts").alias("ts"))
    write_batch(new_leads, root, "leads", batch_id, partition_by=["month"])
    write_batch(fresh.filter((F.col("form") == "qualifier") & F.col("lead_ref").isNotNull())
                .select("lead_ref", "ts", "submission_id", "answer"), root, "qualifiers", batch_id)
    write_batch(fresh.select("submission_id", "month"), root, "seen", batch_id, partition_by=["month"])
    fresh.unpersist()

    first = first.get.get("ts")
    if first is None:
        return
    to_decide = _since(spark, root, "leads", LEADS, first, batch_id + 1)
    # Attempts of the minute before the first new lead give the IP window its context; only earlier batches hold them.
    context = (_since(spark, root, "leads", LEADS, first - _dt.timedelta(seconds=ip_window_seconds), batch_id)
               .filter(F.col("ts") < F.lit(first)))
    cands = ops.lead_candidates(to_decide, context, ip_limit, ip_window_seconds)
    # Leads accepted in the hour before, by their latest decision, seed the email quota.
    prior = _since(spark, root, "decisions", DECISIONS, first - _dt.timedelta(seconds=email_window_seconds), batch_id)
    seeds = (_latest(prior).filter(F.col("accepted") & (F.col("ts") < F.lit(first))).select("email", "ts"))
    decided = ops.admit_per_key(cands, email_limit, email_window_seconds, history=seeds)
    out = (to_decide.select("submission_id", "ts", ops.normalized_email().alias("email"), "month")
           .join(decided.select("submission_id", "accepted"), "submission_id", "left")
           .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False))))
    # Few files for each month, yet no task has to write a large month alone.
    write_batch(out.hint("rebalance", F.col("month")), root, "decisions", batch_id, partition_by=["month"])


DECISIONS = T.StructType([T.StructField("submission_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                          T.StructField("email", T.StringType()), T.StructField("accepted", T.BooleanType()),
                          T.StructField("month", T.DateType())])


def _latest(decisions: DataFrame) -> DataFrame:
    """The decision of the latest batch per lead."""
    if "batch" not in decisions.columns:
        return decisions.select(*DECISIONS.fieldNames())
    return (decisions.groupBy("submission_id")
            .agg(F.max_by(F.struct("ts", "email", "accepted", "month"), "batch").alias("d"))
            .select("submission_id", "d.*"))


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, **limits) -> StreamingQuery:
    """Start the intake over a stream of submission rows."""
    # A micro-batch reads every column of its stream, so the others are left out here.
    writer = (stream.select(*EVENT_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, root, **limits)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """Accepted leads so far, each with its latest qualifier answer
    (submission_id, ts, email, answer)."""
    path = f"{root.rstrip('/')}/decisions"
    decisions = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DECISIONS)
    accepted = _latest(decisions).filter("accepted")
    quals = read_all_batches(spark, root, "qualifiers", QUALIFIERS)
    answers = (quals.groupBy(F.col("lead_ref").alias("submission_id"))
               .agg(F.max_by("answer", F.struct("ts", "submission_id")).alias("answer")))
    return accepted.join(answers, "submission_id", "left").select("submission_id", "ts", "email", "answer")
