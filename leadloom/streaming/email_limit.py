"""The hourly limit of leads per email as a stream.

Every micro-batch writes its decisions to a folder of its own.  The next one,
also of a restarted query, takes the leads accepted before it from there, so
it goes on from the decisions made before.  Leads are decided as they arrive,
those of one batch in time order.  A lead that arrives late is held against
the leads accepted in the hour before it.

A batch is one pass over its leads sorted by email and time.  It looks up
earlier decisions only between its own first and last lead and the hour
before, and a second delivery of a lead, which carries the time of the first,
is found there too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.leads import ADMISSION_SCHEMA, admit_per_key, leads_with_email
from .state import read_all_batches, write_batch

DECISIONS = T.StructType([*ADMISSION_SCHEMA.fields, T.StructField("ts", T.TimestampType())])


def process_batch(batch: DataFrame, batch_id: int, root: str, limit: int = 3, window_seconds: int = 3600) -> None:
    """Decide the leads of one micro-batch and write the decisions below ``root``."""
    leads = leads_with_email(batch).withColumn("ts", F.col("ts").cast("timestamp")).persist()
    first, last = leads.agg(F.min("ts"), F.max("ts")).first()
    if first is not None:
        earlier = (read_all_batches(batch.sparkSession, root, "decisions", DECISIONS, before=batch_id)
                   .filter(F.col("ts").between(F.lit(first - dt.timedelta(seconds=window_seconds)), F.lit(last))))
        fresh = leads.join(earlier.select("submission_id"), "submission_id", "left_anti")
        accepted = earlier.filter("accepted").select("email", "ts")
        decided = admit_per_key(fresh, limit, window_seconds, history=accepted)
        write_batch(decided.join(leads.select("submission_id", "ts"), "submission_id"), root, "decisions", batch_id)
    leads.unpersist()


def start(submissions: DataFrame, root: str, available_now: bool = True, **limits: int) -> StreamingQuery:
    """Decide new leads below ``root``, going on from the decisions that an earlier query left there."""
    writer = (submissions.writeStream.option("checkpointLocation", f"{root}/state")
              .foreachBatch(lambda df, bid: process_batch(df, bid, root, **limits)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """All decisions made so far below ``root``."""
    return read_all_batches(spark, root, "decisions", DECISIONS).select(*ADMISSION_SCHEMA.fieldNames())
