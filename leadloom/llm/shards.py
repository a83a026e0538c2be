"""Deal a corpus into shards in random order.

The corpus is too large for one task to shuffle, so it is shuffled in two
passes.  The first scatters documents uniformly into buckets that fit a task's
memory, by a seeded hash of id and text.  The second gives each bucket a
Fisher-Yates shuffle of its own and writes it.  The buckets, one after the
other, are a random order of all documents, which is cut into shards of equal
length.

The hash and the generators' seeds depend on the documents alone, so a retried
task or a second run writes the same files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text of one bucket, on average.
BUCKET_BYTES = 16 << 20
#: Buckets whose sizes one task adds up.
_SPAN = 4_096


def _bucket_starts(buckets: DataFrame) -> DataFrame:
    """bucket and the number of documents in all buckets before it."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.expr(f"bucket div {_SPAN}"))
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    spans = sizes.groupBy("span").agg(F.sum("n").alias("n")).withColumn("start", F.sum("n").over(before("span"))).drop("n")
    return (sizes.withColumn("within", F.sum("n").over(before("span", "bucket"))).join(spans, "span")
            .select("bucket", (F.coalesce("start", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("start")))


def write_shards(documents: DataFrame, path: str, shards: int, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows in random order to ``shards`` shards in the new folder ``path``.

    Shards differ by one row at most.  The files hold every column of
    ``documents`` and ``slot``, a row's place in its shard from 0; columns of
    ``documents`` that are named ``shard`` or ``slot`` are left out.  Null ids
    and texts are dealt out like any other; rows equal in both come into one
    bucket, each with a slot of its own, and may swap places in another run.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("shard", "slot")]
    total = documents.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(text)).alias("size")).first()
    n, buckets = total["n"], 1 + (total["size"] or 0) // bucket_bytes
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    dealt = documents.select(key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"), F.struct(*columns).alias("row"))
    starts = _bucket_starts(dealt)

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("key").combine_chunks()
        order = np.random.default_rng([seed & 0xFFFFFFFF, bucket["bucket"][0].as_py()]).permutation(len(bucket))
        at = bucket["start"][0].as_py() + np.arange(len(bucket))
        shard = at * shards // n
        return pa.table({"shard": shard.astype(np.int32), "slot": at + (-shard * n // shards), "row": bucket["row"].take(order)})

    schema = f"shard int, slot long, row {dealt.schema['row'].dataType.simpleString()}"
    (dealt.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)
     .select("shard", "slot", "row.*").write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """Rows of the shards under ``path``, with the columns of ``documents`` besides ``shard`` and ``slot``."""
    kept = documents.select(F.lit(0).cast("long").alias("slot"),
                            *(F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("shard", "slot")),
                            F.lit(0).alias("shard"))
    return spark.read.schema(kept.schema).parquet(path)
