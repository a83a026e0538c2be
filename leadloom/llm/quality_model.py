"""Text quality by logistic regression on hashed word n-grams.

Words, runs of punctuation and pairs of them are hashed into a fixed number of
weights.  Training walks labelled texts one by one with
follow-the-regularised-leader updates, which leave weights of uninformative
features at exactly zero.  Scoring is a sparse dot product for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.samples import bounded
from leadloom.llm.textarrays import ALPHANUMERIC, FOLDED, NOT_SPACE, Texts, chunks, ngrams, words

BITS = 18
#: 1 for letters and digits, 2 for punctuation, 0 for white space: where the kind changes, a word ends.
_KINDS = np.where(ALPHANUMERIC, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)


#: Most labelled rows that a model is fitted on.
SAMPLE_ROWS = 6_000


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, value, first feature of each text): distinct n-grams, values of unit length per text."""
    found = words(texts, _KINDS, FOLDED)
    owners = found.owners()
    pairs, at = ngrams(found, 2)
    shift = np.uint64(64 - BITS)
    keys = np.concatenate([(owners << BITS) | (found.hashes >> shift).astype(np.int64),
                           (owners[at] << BITS) | (pairs >> shift).astype(np.int64)])
    keys, counts = np.unique(keys, return_counts=True)
    first = np.searchsorted(keys, np.arange(texts.n + 1) << BITS)
    value = np.sqrt(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    length = np.sqrt(np.maximum(total[first[1:]] - total[first[:-1]], 1))
    return keys & ((1 << BITS) - 1), value / np.repeat(length, np.diff(first)), first


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, alpha: float = 1.0, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (the last is the intercept) after FTRL-proximal updates over (buckets, values, label) rows."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for buckets, values, label in rows:
            at, x = np.append(buckets, size - 1), np.append(values, 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None)).astype(np.float32)


def fit(labelled: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit on at most about ``rows`` whole texts labelled 0 or 1, in their natural proportion.

    Executors make the sparse features; the driver, which trains, receives
    those of the sample only.  Without labelled rows every weight is zero.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(2)):
                at, x, first = features(texts)
                cut = list(zip(first, first[1:], strict=False))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.n), batch.column(1).slice(texts.first, texts.n),
                     pa.array([at[a:b].astype(np.int32).tobytes() for a, b in cut], pa.binary()),
                     pa.array([x[a:b].astype(np.float32).tobytes() for a, b in cut], pa.binary())],
                    names=["place", "label", "buckets", "value"])

    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"), text)
    sample = bounded(known.filter("label in (0, 1)"), [], rows)
    got = (sample.select(F.xxhash64("doc_id", text).alias("place"), "label", text)
           .mapInArrow(extract, "place long, label int, buckets binary, value binary").toArrow().sort_by("place"))
    return train_ftrl([(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32), y) for b, v, y in
                       zip(*(got[c].to_pylist() for c in ("buckets", "value", "label")), strict=True)])


def score_quality(documents: DataFrame, weights: np.ndarray, accept_from: float = 0.7, doc_id: str = "doc_id",
                  text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns of ``keep``, score (0 to 1, higher is better) and predicted of each input row.

    ``predicted`` is 1 from a score of ``accept_from``.  A null or empty text
    has no features and gets the score of the intercept alone; repeated rows
    score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, first_kept = shared.value, 0 if text in keep else 1
        for batch in batches:
            for texts in chunks(batch.column(0)):
                at, x, first = features(texts)
                total = np.concatenate([[0.0], np.cumsum(w[at] * x)])
                margin = total[first[1:]] - total[first[:-1]] + w[-1]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, texts.n) for c in batch.columns[first_kept:]), pa.array(1 / (1 + np.exp(-margin)), pa.float64())],
                    names=[*batch.schema.names[first_kept:], "score"])

    # The text goes to Python once, also where it is kept.
    others = [c for c in keep if c != text]
    rows = documents.select(F.col(text), F.col(doc_id).alias("doc_id"), *others)
    kept = rows.schema.fields if text in keep else rows.schema.fields[1:]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (rows.mapInArrow(score, f"{schema}, score double").select("doc_id", *keep, "score")
            .withColumn("predicted", (F.col("score") >= accept_from).cast("int")))
