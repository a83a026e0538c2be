"""Token ids of a corpus in grammar-compressed files with random access.

Documents are written in ascending id order, in blocks of about a million
token ids.  Each block has a grammar in the manner of Re-Pair: frequent pairs
of neighbouring symbols are replaced by a new symbol, again and again, many
pairs in each pass.  A pair never reaches over a document's end, so with the
stored expansion lengths any document can be decoded alone.

The files are Parquet with binary columns, so Spark's committer keeps output
whole when a task is retried, on every file system that Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.encoder import Encoder, worker_encoder
from leadloom.llm.textarrays import chunks, span_items

BLOCK_IDS = 1 << 20
#: Bytes of text to encode at a time; more texts share more words.
ENCODE_BYTES = 2 << 20
PASSES = 4
_SLOTS = 20

BLOCK_SCHEMA = ("shard int, block int, n_ids long, doc_ids array<{doc_id}>, ends array<long>, terminals int, "
                "pairs binary, lengths binary, width int, symbols binary")


@dataclass
class Grammar:
    """``symbols`` below ``terminals`` are token ids; the others stand for the two symbols of their pair."""

    terminals: int
    pairs: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expansions(self) -> np.ndarray:
        """The ids that each pair's symbol stands for, one symbol after the other."""
        symbols = np.arange(self.terminals, self.terminals + len(self.pairs))
        while (made := symbols >= self.terminals).any():
            at = np.cumsum(1 + made) - 1
            opened = np.empty(at[-1] + 1, np.int64)
            opened[at] = symbols
            opened[at[made] - 1], opened[at[made]] = self.pairs[symbols[made] - self.terminals].T
            symbols = opened
        return symbols

    def decode(self, start: int = 0, end: int | None = None) -> bytes:
        """Ids ``start`` to ``end`` of the block, both at document ends, as little-endian 4-byte integers."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        length = lengths[self.symbols]
        a, b = np.searchsorted(np.cumsum(length) - length, [start, length.sum() if end is None else end])
        ids = np.concatenate([np.arange(self.terminals), self.expansions()]).astype("<u4")
        return ids[span_items((np.cumsum(lengths) - lengths)[self.symbols[a:b]], length[a:b])].tobytes()


def compress(ids: np.ndarray, ends: np.ndarray, terminals: int, passes: int = PASSES,
             least: int = 8) -> Grammar:
    """Grammar for ``ids``; ``ends`` are the documents' ends, ``terminals`` is above every id.

    Each pass replaces the pairs that occur ``least`` times or more, the
    commonest first.  Symbols stay within 16 bits if the ids do.
    """
    symbols = ids.astype(np.uint32)
    closed = np.zeros(len(ids), bool)
    closed[ends[ends > 0] - 1] = True
    room = max((1 << 16) - terminals, 0) // passes if terminals < 1 << 16 else 1 << 14
    pairs, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    for _ in range(passes):
        if len(symbols) < 2:
            break
        slot = (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _SLOTS)
        slot[closed[:-1]] = 0
        counts = np.bincount(slot, minlength=1 << _SLOTS)
        counts[0] = 0
        top = np.flatnonzero(counts >= least)
        top = top[np.argsort(-counts[top], kind="stable")[:room]]
        if not len(top):
            break
        rule = np.full(1 << _SLOTS, -1, np.int32)
        rule[top] = np.arange(len(top))
        which = rule[slot]
        at = np.flatnonzero(which >= 0)
        which = which[at]
        # Pairs that share a slot with a chosen one stay as they are.
        chosen = np.zeros((len(top), 2), np.uint32)
        chosen[which[::-1], 0], chosen[which[::-1], 1] = symbols[at[::-1]], symbols[at[::-1] + 1]
        same = (chosen[which, 0] == symbols[at]) & (chosen[which, 1] == symbols[at + 1])
        at, which = at[same], which[same]
        # In "aaa" the pairs overlap: of each row of neighbours, take every second.
        opens = np.concatenate([[True], np.diff(at) > 1])
        first = np.maximum.accumulate(np.where(opens, at, 0))
        take = (at - first) % 2 == 0
        at, which = at[take], which[take]
        symbols[at] = (terminals + len(pairs) + which).astype(np.uint32)
        closed[at] = closed[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, closed = symbols[keep], closed[keep]
        known = np.concatenate([np.ones(terminals, np.uint32), lengths])
        pairs = np.concatenate([pairs, chosen])
        lengths = np.concatenate([lengths, known[chosen].sum(axis=1, dtype=np.uint32)])
    return Grammar(terminals, pairs, lengths, symbols)


def _row(shard: int, block: int, docs: list[pa.Array], ids: list[np.ndarray], sizes: list[np.ndarray],
         terminals: int) -> pa.RecordBatch:
    ends = np.cumsum(np.concatenate(sizes))
    made = compress(np.concatenate(ids), ends, terminals)
    width = 2 if terminals + len(made.pairs) <= 1 << 16 else 4
    doc_ids = pa.concat_arrays(docs)
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([ends[-1]], pa.int64()), whole(doc_ids),
         whole(pa.array(ends, pa.int64())), pa.array([terminals], pa.int32()), pa.array([made.pairs.tobytes()], pa.binary()),
         pa.array([made.lengths.tobytes()], pa.binary()), pa.array([width], pa.int32()),
         pa.array([made.symbols.astype(f"<u{width}").tobytes()], pa.binary())],
        names=["shard", "block", "n_ids", "doc_ids", "ends", "terminals", "pairs", "lengths", "width", "symbols"])


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each, and write the files to the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizer.json``.  Rows go in ascending
    ``doc_id`` order, those without an id first, equal ids in the order of
    their texts' hashes.  A null or empty text is the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_encoder(shared.value) as encoder:
            yield from blocks_of(batches, encoder)

    def blocks_of(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
        terminals = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        shard, block, held = TaskContext.get().partitionId(), 0, 0
        docs, ids, sizes = [], [], []
        for batch in batches:
            for texts in chunks(batch.column(1), ENCODE_BYTES):
                found, first = encoder.encode(texts)
                ids.append(np.insert(found, first[1:], end_id))
                sizes.append(np.diff(first) + 1)
                docs.append(batch.column(0).slice(texts.first, texts.n))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield _row(shard, block, docs, ids, sizes, terminals)
                    docs, ids, sizes, held, block = [], [], [], 0, block + 1
        if held:
            yield _row(shard, block, docs, ids, sizes, terminals)

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = documents.schema[doc_id].dataType.simpleString()
    ordered.mapInArrow(pack, BLOCK_SCHEMA.format(doc_id=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids of all documents before it), n_tokens, ids (binary).

    ``ids`` are little-endian 4-byte integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", "n_ids")
    before, shards = 0, []
    for row in sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect():
        shards.append((row["shard"], before))
        before += row["n"]
    base = spark.createDataFrame(shards, "shard int, shard_start long")
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("in_shard", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(base, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("block_start")))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                made = Grammar(row["terminals"].as_py(), np.frombuffer(row["pairs"].as_py(), np.uint32).reshape(-1, 2),
                               np.frombuffer(row["lengths"].as_py(), np.uint32),
                               np.frombuffer(row["symbols"].as_py(), f"<u{row['width'].as_py()}"))
                ends = row["ends"].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                bounds = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32)).buffers()[1]
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, bounds, pa.py_buffer(made.decode())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["shard"].as_py()), pa.int32()),
                     pa.array(np.full(len(ends), row["block"].as_py()), pa.int32()), row["doc_ids"].values,
                     pa.array(starts), pa.array(ends - starts), ids],
                    names=["shard", "block", "doc_id", "in_block", "n_tokens", "ids"])

    rows = blocks.drop("n_ids").mapInArrow(
        unpack, f"shard int, block int, doc_id {kind}, in_block long, n_tokens long, ids binary")
    return (rows.join(F.broadcast(starts), ["shard", "block"])
            .select("doc_id", (F.col("block_start") + F.col("in_block")).alias("start"), "n_tokens", "ids"))

