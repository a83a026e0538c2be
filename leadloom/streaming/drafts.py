"""Draft publishing as a stream.

Draft files land in an inbox.  Each micro-batch publishes the drafts that
arrived plus those still waiting from earlier batches, against the CMS posts
overlaid with the posts earlier batches created or updated.  Successes are
archived and never published again; drafts with a missing image, author,
tag or category stay in the inbox and are tried again with the next batch.
Outputs are written per batch id, so a replayed batch rewrites only itself,
and gathered into snapshots from time to time, so a batch reads the newest
snapshot and the changes since, not all that was ever published.
The CMS posts and lookups may be given as functions that read them, so each
batch sees lookups added since the last one and a retried draft can succeed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.corpus import publish
from .state import latest_rows, previous_state, snapshot_rows, write_batch


ARCHIVED = T.StructType([T.StructField("doc_id", T.LongType())])


Table = DataFrame | Callable[[], DataFrame]


def _current(table: Table) -> DataFrame:
    return table() if callable(table) else table


def process_batch(batch: DataFrame, batch_id: int, root: str, cms_posts: Table, lookups: Table) -> None:
    spark = batch.sparkSession
    cms_posts, lookups = _current(cms_posts), _current(lookups)
    arrived = batch.select("doc_id", "file_name", "html", "landed_at")
    waiting = previous_state(spark, root, "inbox", batch_id, spark.createDataFrame([], arrived.schema))
    archived = latest_rows(spark, root, "archived", ARCHIVED, "doc_id", batch_id)
    inbox = (waiting.unionByName(arrived).dropDuplicates(["doc_id"])
             .join(archived, "doc_id", "left_anti").persist())
    earlier = latest_rows(spark, root, "posts", cms_posts.schema, "id", batch_id)
    existing = cms_posts.join(earlier.select("id"), "id", "left_anti").unionByName(earlier)
    outcome, merged = publish(inbox, existing, lookups)
    outcome = outcome.withColumn("batch_id", F.lit(batch_id)).persist()
    write_batch(outcome, root, "outcomes", batch_id)
    done = outcome.filter("archived")
    write_batch(merged.join(done.select(F.col("post_id").alias("id")), "id", "left_semi"), root, "posts", batch_id)
    write_batch(done.select("doc_id"), root, "archived", batch_id)
    write_batch(inbox.join(done.select("doc_id"), "doc_id", "left_anti"), root, "inbox", batch_id)
    snapshot_rows(spark, root, "archived", ARCHIVED, "doc_id", batch_id)
    snapshot_rows(spark, root, "posts", cms_posts.schema, "id", batch_id)
    outcome.unpersist()
    inbox.unpersist()


def start(drafts: DataFrame, cms_posts: Table, lookups: Table, root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (drafts.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, root, cms_posts, lookups)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome per draft: published (archived) once, or still in the
    inbox with the number of attempts so far."""
    got = spark.read.parquet(f"{root}/outcomes")
    latest = Window.partitionBy("doc_id").orderBy(F.col("batch_id").desc())
    return (got.withColumn("attempts", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
            .withColumn("__r", F.row_number().over(latest)).filter("__r = 1")
            .select("doc_id", "file_name", "slug", "action", "post_id", "missing", "archived",
                    F.col("batch_id").alias("last_batch"), "attempts"))
