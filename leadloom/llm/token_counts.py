"""Tokens per document without moving pre-tokens between executors.

Two tiers answer how many tokens a white-space-separated piece has.  A table
of the pieces that are frequent in a bounded sample goes to every executor;
each worker remembers what it had to ask the tokenizer for beyond that.  The
sample decides only how fast a piece is found, never its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.encoder import worker_encoder
from leadloom.llm.textarrays import chunks


def frequent_pieces(texts: DataFrame, text: str = "text", one_in: int = 64, rows: int = 2_000,
                    keep: int = 30_000) -> list[bytes]:
    """The ``keep`` commonest pieces of at most ``rows`` texts, from about one text in ``one_in``."""
    sampled = texts.select(text).filter(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0).limit(rows)
    piece = F.explode(F.split(F.col(text), r"[ \t-\r]+")).alias("piece")
    top = (sampled.select(piece).filter("piece != ''").groupBy("piece").count()
           .orderBy(F.desc("count"), "piece").limit(keep))
    return [r["piece"].encode() for r in top.select("piece").collect()]


def token_counts(documents: DataFrame, tokenizer: str, max_tokens: int = 2048,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``max_tokens``).

    ``tokenizer`` is the path of a ``tokenizer.json``, read where this is
    called and sent to the workers.  No special tokens are added; their
    strings inside a text count as the library's default treats them.  A null
    or empty text has no bytes and no tokens.  Repeated rows and ids are
    counted row by row; other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((Path(tokenizer).read_text("utf-8"), frequent_pieces(documents, text)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_encoder(*shared.value) as encoder:
            for batch in batches:
                for texts in chunks(batch.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(texts.first, texts.n), pa.array(texts.offsets[1:] - texts.offsets[:-1]),
                         pa.array(encoder.counts(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    over: Column = F.col("n_tokens") > max_tokens
    kind = documents.schema[doc_id].dataType.simpleString()
    return (documents.select(F.col(doc_id).alias("doc_id"), text)
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", over))
