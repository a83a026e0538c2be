"""Near-duplicate documents through an inverted index of MinHash coordinates.

Every distinct set of word shingles gets a signature of ``COORDINATES``
minima.  The set is posted under each (coordinate, value) pair.  Two sets of
the wanted similarity agree in at least ``MIN_MATCHES`` coordinates, save for
a few in a million, which allows two short cuts instead of counting every
pair's collisions:

- a pair that only one set has cannot collide and is dropped, and a set left
  with fewer than ``MIN_MATCHES`` pairs is dropped with it;
- sets that share ``MIN_MATCHES`` of their pairs share one of their rarest
  ones, so only this prefix is merged and the long lists are skipped.

Links are confirmed on the full shingle sets.  A large group of copies is
linked through its most central member first.  Afterwards only sets that are
still in different groups are compared, and of those only such as have few
shingles that no other group has: a copy too far from the centre through edits
of its own is as far from every other copy.  So a group's pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.tables import stored
from leadloom.llm.textarrays import FOLDED, NOT_SPACE, chunks, mix, ngrams, words
from leadloom.operators.reviews import connected_components

COORDINATES, MIN_MATCHES = 48, 24
SKETCH_WORDS = 8

_MULTIPLIERS = mix(np.arange(1, 64 * SKETCH_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text); a text of fewer words is one shingle."""
    for texts in chunks(column):
        found = words(texts, NOT_SPACE, FOLDED)
        grams, at = ngrams(found, size)
        bounds = np.searchsorted(at, found.offsets)
        sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        for row in np.flatnonzero((found.counts() > 0) & (found.counts() < size)):
            own = found.hashes[found.offsets[row]:found.offsets[row + 1]]
            place = np.arange(1, len(own) + 1, dtype=np.uint64)
            sets[row] = mix(np.sum(mix(own + place), dtype=np.uint64, keepdims=True))
        yield texts.first, sets


def minima(shingles: np.ndarray, functions: int) -> np.ndarray:
    """Smallest hash of a set under each of ``functions`` hash functions."""
    least = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(least, (_MULTIPLIERS[:functions, None] * shingles[None, k:k + 1024]).min(axis=1), out=least)
    return least


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows), kind))


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole shingle set, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                     pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                     _lists([(minima(s, COORDINATES) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                             for s in sets], pa.int32())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return documents.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                                     "n_shingles long, set_a long, set_b long, signature array<int>")


def full_sets(documents: DataFrame, size: int) -> DataFrame:
    """node (the doc_id), its whole shingle set, and a sketch of one bit for each of many minima."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), size):
                bits = [np.packbits(((minima(s, 64 * SKETCH_WORDS) >> np.uint64(20)) & np.uint64(1)).astype(bool))
                        .view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), _lists([s.view(np.int64) for s in sets], pa.int64()),
                     _lists(bits, pa.int64())], names=["node", "shingles", "sketch"])

    return documents.mapInArrow(run, f"node {documents.schema['doc_id'].dataType.simpleString()}, "
                                     "shingles array<long>, sketch array<long>")


def rarest_postings(sets: DataFrame) -> DataFrame:
    """(node, key, weight, keys): each set under its rarest coordinate-value pairs.

    ``weight`` says how many sets share the node's pairs, all told: it is
    largest for the centre of a group of copies.
    """
    posted = (sets.select("node", F.posexplode("signature").alias("place", "value"))
              .select("node", (F.shiftleft(F.col("place").cast("long"), 32)
                               + F.col("value").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key")))
    repeated = posted.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    own = (posted.join(repeated, "key").groupBy("node")
           .agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("pairs"), F.sum("sets").alias("weight"))
           .filter(F.size("pairs") >= MIN_MATCHES))
    keys = F.slice("pairs", F.lit(1), F.size("pairs") - (MIN_MATCHES - 1))["key"]
    return own.select("node", "weight", keys.alias("keys")).withColumn("key", F.explode("keys"))


def _differing_bits() -> Column:
    return sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS))


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow the similarity (misses 3 in a million)."""
    bits, agree = 64 * SKETCH_WORDS, (1 + percent / 100) / 2
    most_different = int(bits * (1 - agree) + 4.5 * (bits * agree * (1 - agree)) ** 0.5)
    return ((100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & (_differing_bits() <= most_different))


def own_shingles(grouped: DataFrame) -> DataFrame:
    """(node, own): how many shingles of a set are in no set of another ``component``."""
    held = grouped.select("node", "component", F.explode("shingles").alias("shingle"))
    own = (held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
           .filter("low = high").select("shingle"))
    return held.join(own, "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("own"))


def _can_share_enough(percent: int) -> Column:
    """Whether ``a`` and ``b`` could be similar if they shared all that is not their own."""
    most = F.least(F.expr("a.size - a.own"), F.expr("b.size - b.own"))
    return 100 * most >= percent * (F.col("a.size") + F.col("b.size") - most)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs whose full sets have ``percent`` or more of their union in common."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "src").join(right, "dst")
            .filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("src", "dst"))


def _joined(between: DataFrame, pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """(src, dst) components that are linked by one of the ``pairs``."""
    links = between.join(confirm(pairs, full, percent), ["src", "dst"])
    return links.select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of ``shingle_words``-word shingles share
    ``percent`` or more of their union; a component is all that links reach,
    named after its smallest doc_id, whose row is ``kept``.  Words are split at
    ASCII white space, A-Z lower-cased.  A text of fewer words is one shingle;
    a null text or one without words has none and is linked with nothing.  Rows
    that repeat a document are in one component and all kept with it, and a row
    without an id is kept and links nothing.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = stored(signatures(rows, shingle_words), "signatures")
    whole_set = ["set_a", "set_b", "n_shingles"]
    sets = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*whole_set)
            .agg(F.min("doc_id").alias("node"), F.min_by("signature", "doc_id").alias("signature")))
    sets = stored(sets, "shingle-sets")
    postings = stored(rarest_postings(sets), "postings")

    candidates = postings.select("node").distinct()
    full = stored(full_sets(rows.join(candidates, rows.doc_id == candidates.node, "left_semi"), shingle_words), "sets")
    posted = stored(postings.join(full.select("node", "sketch", F.size("shingles").alias("size")), "node"), "sketched")

    hubs = posted.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    spokes = (posted.alias("a").join(hubs, "key").filter("node != hub").select("node", "hub", "size", "sketch").distinct()
              .alias("a").join(full.select("node", "sketch", F.size("shingles").alias("size")).alias("b"),
                               F.expr("a.hub = b.node"))
              .filter(_may_be_similar(percent)).select(F.col("a.node").alias("src"), F.col("hub").alias("dst")))
    first = stored(connected_components(confirm(spokes, full, percent)), "components")

    grouped = (posted.join(first, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = stored(grouped.join(mixed.filter("low < high").select("key"), "key"), "apart")
    own = own_shingles(full.join(apart.select("node", "component").distinct(), "node"))
    apart = apart.join(own, "node", "left").fillna(0, ["own"])
    first_shared = F.col("a.key") == F.array_min(F.array_intersect("a.keys", "b.keys"))
    between = (apart.alias("a").join(apart.alias("b"), (F.col("a.key") == F.col("b.key"))
                                     & (F.col("a.component") < F.col("b.component"))
                                     & _can_share_enough(percent) & _may_be_similar(percent) & first_shared)
               .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"),
                       F.col("a.component").alias("from"), F.col("b.component").alias("to"),
                       _differing_bits().alias("apart")))
    between = stored(between, "between")
    # The likeliest pair of two groups goes first; if it joins them, their other pairs need no look.
    likeliest = between.groupBy("from", "to").agg(F.min(F.struct("apart", "src", "dst")).alias("pair"))
    joined = stored(_joined(between, likeliest.select("pair.src", "pair.dst"), full, percent), "joined")
    second = stored(connected_components(joined), "components")
    one, other = (second.select(F.col("node").alias(side), F.col("component").alias(f"{side}_now")) for side in ("from", "to"))
    rest = (between.join(one, "from", "left").join(other, "to", "left")
            .filter(F.coalesce("from_now", "from") != F.coalesce("to_now", "to")))
    last = connected_components(joined.unionByName(_joined(between, rest.select("src", "dst"), full, percent)))
    last = last.select(F.col("node").alias("component"), F.col("component").alias("larger"))

    merged = (sets.select(*whole_set, "node").join(first, "node", "left")
              .withColumn("component", F.coalesce("component", "node"))
              .join(last, "component", "left").select(*whole_set, F.coalesce("larger", "component").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.drop("signature").join(merged, whole_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
