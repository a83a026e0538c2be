"""Bytes of a corpus that stand in passages which occur elsewhere too.

Whether a passage of ``length`` bytes has an earlier or another match is what
a longest-previous-factor array over the whole corpus would tell.  As only
matches of that length count, suffixes need to be told apart by their first
``length`` bytes alone, and those with equal ones are neighbours in suffix
order: the earliest position of such a class is its first copy.  Classes are
formed by hash, in two steps, so that the corpus is never sorted byte by byte:

1. Every passage has an anchor, its smallest short piece by hash, so equal
   passages have equal anchors at the same place.  A run of passages with one
   anchor is one row.  Rows with an anchor of their own cannot match; runs
   that are equal as a whole match in all their passages.
2. Only where runs share an anchor but differ, at the edges of copied text,
   are passages compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.tables import stored
from leadloom.llm.textarrays import Texts, chunks, prefix_hash, runs, span_hash


def anchored_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, whole run's hash, first passage, end of passages) of each run, as positions in the chunk."""
    n, piece = len(texts.data), max(1, length // 2)
    if n < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    prefix = prefix_hash(texts.data)
    at = np.arange(n - piece + 1)
    bits = np.uint64(n.bit_length())
    key = (span_hash(prefix, at, at + piece) >> bits << bits) | at.astype(np.uint64)  # ties: the leftmost piece
    width = length - piece + 1
    blocks = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(key)] = key
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(onward[:n - length + 1], upto[width - 1:len(key)])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fits = np.arange(n - length + 1) + length <= np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:n - length + 1]
    first, end = runs(np.where(fits, anchor + 1, 0), texts.offsets)
    own = anchor[first]
    return span_hash(prefix, own, own + piece), span_hash(prefix, first, end - 1 + length), first, end


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                anchor, whole, first, end = anchored_runs(texts, length)
                row = np.searchsorted(texts.offsets, first, "right") - 1
                begin = texts.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + texts.first)), pa.array(anchor.view(np.int64)),
                     pa.array(whole.view(np.int64)), pa.array((first - begin).astype(np.int32)),
                     pa.array((end - begin).astype(np.int32))], names=["key", "anchor", "whole", "first", "end"])

    return documents.select("key", "text").mapInArrow(find, "key long, anchor long, whole long, first int, end int")


def _passages(documents: DataFrame, length: int) -> DataFrame:
    """(key, start, passage hash, repeated) of each passage in the ``edges`` of the documents."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = batch.column(2)
            for texts in chunks(batch.column(1)):
                edges = where.slice(texts.first, texts.n)
                rows, flat = np.repeat(np.arange(texts.n), edges.value_lengths().to_numpy()), edges.flatten()
                first, end = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                sizes = end - first
                start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
                owner = np.repeat(rows, sizes)
                at = start + texts.offsets[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + texts.first)), pa.array(start.astype(np.int32)),
                     pa.array(span_hash(prefix_hash(texts.data), at, at + length).view(np.int64)),
                     pa.array(np.repeat(flat.field(2).to_numpy(zero_copy_only=False), sizes))],
                    names=["key", "start", "passage", "repeated"])

    return documents.select("key", "text", "edges").mapInArrow(
        find, "key long, start int, passage long, repeated boolean")


def repeated_spans(documents: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """(key, spans): byte ranges of the texts, which may overlap, that passages found elsewhere cover.

    ``documents`` has a ``key`` for each row and its ``text``.  With
    ``keep_first`` the earliest copy, by key and place, is not listed.
    """
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    found = (_runs(documents, length)
             .withColumn("copies", F.count(F.lit(1)).over(same_run))
             .withColumn("copy", F.row_number().over(same_run.orderBy("key", "first")))
             .withColumn("related", F.count(F.lit(1)).over(same_anchor)).filter("related > 1"))
    found = stored(found.withColumn("repeated", F.col("copy") > 1 if keep_first else F.col("copies") > 1)
                   .withColumn("edge", (F.col("copy") == 1) & (F.col("related") > F.col("copies")))
                   .select("key", "first", "end", "repeated", "edge").filter("repeated or edge"), "runs")
    edges = found.filter("edge").groupBy("key").agg(F.collect_list(F.struct("first", "end", "repeated")).alias("edges"))
    alike = Window.partitionBy("passage")
    passages = _passages(documents.join(edges, "key"), length)
    if keep_first:
        matched = passages.withColumn("copy", F.row_number().over(alike.orderBy("key", "start"))).filter("copy > 1")
    else:
        matched = passages.withColumn("copies", F.count(F.lit(1)).over(alike)).filter("copies > 1 and not repeated")
    covered = (found.filter("repeated").select("key", "first", (F.col("end") - 1 + length).alias("end"))
               .unionByName(matched.select("key", F.col("start").alias("first"), (F.col("start") + length).alias("end"))))
    return covered.groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, length: int = 200, keep_first: bool = False,
                             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, removed (ranges of bytes), kept (the other bytes, binary).

    Removes each UTF-8 byte in a string of ``length`` bytes that starts
    anywhere else in the corpus too, the same text included; with
    ``keep_first``, of each such string the first copy stays.  Matches never
    cross texts and are judged on the input.  Null and short texts lose
    nothing; a row that repeats another in id and text is a copy of it, and
    ``keep_first`` then treats both alike.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.xxhash64(doc_id, text).alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for texts in chunks(batch.column(1)):
                kept, removed = [], []
                for i in range(texts.n):
                    data = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                    own = spans[texts.first + i].values
                    if own is None:
                        kept.append(data.tobytes())
                        removed.append([])
                        continue
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, own.field(0).to_numpy(), 1)
                    np.add.at(change, own.field(1).to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept.append(data[~gone].tobytes())
                    removed.append([{"start": int(a), "end": int(b)} for a, b in
                                    zip(*runs(gone, np.array([0, len(gone)])), strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.n), pa.array(np.diff(texts.offsets)),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return (rows.join(repeated_spans(rows, length, keep_first), "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
