"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, over
hashed three-byte letter sequences, predicts how surely the bit is set; a text
gets the language whose codeword costs the least logistic loss against all
bits together, so a few wrong bits do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.samples import bounded
from leadloom.llm.textarrays import ALPHANUMERIC, FOLDED, byte_set, chunks

BUCKETS = 2048
_LETTERS = ALPHANUMERIC & ~byte_set((0x30, 0x39))
UNDETERMINED = "und"


def letter_profile(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, unit vectors) of hashed three-byte sequences, white space and symbols read as one gap."""
    codes = np.where(_LETTERS, FOLDED, np.uint64(0))
    for texts in chunks(column, 1 << 19):
        code = codes[texts.data]
        owner = np.repeat(np.arange(texts.n), np.diff(texts.offsets))
        h = code[:-2] * np.uint64(3) + code[1:-1] * np.uint64(5) + code[2:] * np.uint64(7)
        use = (code[1:-1] != 0) & (owner[:-2] == owner[2:]) if len(code) > 2 else np.zeros(0, bool)
        bucket = ((h[use] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(53)).astype(np.int64)
        for low in range(0, texts.n, 512):
            high = min(texts.n, low + 512)
            own = owner[:-2][use] if len(code) > 2 else owner[:0]
            part = slice(*np.searchsorted(own, [low, high]))
            counts = np.bincount((own[part] - low) * BUCKETS + bucket[part], minlength=(high - low) * BUCKETS)
            x = np.sqrt(counts.reshape(-1, BUCKETS)).astype(np.float32)
            yield texts.first + low, x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of +1 and -1, far apart: the best of random codes by smallest distance."""
    rng = np.random.default_rng(seed)
    bits = 7 if n <= 4 else 4 * int(np.ceil(np.log2(n))) + 3
    best, best_distance = None, -1
    for _ in range(400):
        code = rng.choice([-1, 1], (max(n, 1), bits))
        apart = (bits - code @ code.T) // 2 + bits * np.eye(len(code), dtype=int)
        split = n < 2 or (np.abs(code.sum(axis=0)) < n).all()
        if split and apart.min() > best_distance:
            best, best_distance = code, apart.min()
    return best.astype(np.float32)


@dataclass
class LanguageModel:
    """Bit classifiers (``weights``: buckets + 1 by bits) and the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """Mean logistic loss of each text's bit scores against each codeword."""
        scores = x @ self.weights[:-1] + self.weights[-1]
        return np.logaddexp(0, -scores[:, None, :] * self.code[None]).mean(axis=2)


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        rows_per_language: int = 600, steps: int = 150) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` texts of each non-null language.

    The vectors of the sample are made on the executors; the driver receives
    ``BUCKETS`` numbers for each of its rows.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in letter_profile(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(x)), pa.array([v.tobytes() for v in x], pa.binary())],
                    names=["lang", "x"])

    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), text).filter("lang is not null")
    sample = bounded(rows, ["lang"], rows_per_language).select("lang", text).mapInArrow(vectors, "lang string, x binary")
    got = sample.toArrow().to_pydict()
    languages = sorted(set(got["lang"]))
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS + 1, code.shape[1]), np.float32)
    if len(languages) > 1:
        order = np.lexsort([np.array(got["x"], object), np.array(got["lang"], object)])
        x = np.stack([np.frombuffer(got["x"][i], np.float32) for i in order])
        which = np.array([languages.index(got["lang"][i]) for i in order])
        share = 1 / np.bincount(which)[which] / len(languages)
        y, speed = code[which], np.zeros_like(weights)
        for _ in range(steps):
            pull = -y / (1 + np.exp(y * (x @ weights[:-1] + weights[-1]))) * share[:, None]
            slope = np.vstack([x.T @ pull, pull.sum(axis=0)]) + 1e-5 * weights
            speed = 0.9 * speed - 8 * slope
            weights = (weights + speed).astype(np.float32)
    return LanguageModel(languages, code, weights)


def identify(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text",
             margin: float = 0.1) -> DataFrame:
    """One row per input row: doc_id, lang_pred, score (0 to 1), ambiguous.

    ``score`` is the winner's share of the languages' likelihoods;
    ``ambiguous`` says that the two best codewords differ in mean loss by less
    than ``margin``.  A null text, or one without a letter, gets ``und``, score
    0 and is ambiguous; so does every text if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, x in letter_profile(batch.column(1)):
                has = lettered[first:first + len(x)] & bool(known.languages)
                loss = np.sort(known.losses(x), axis=1)
                best = np.argmin(known.losses(x), axis=1)
                odds = np.exp(-known.code.shape[1] * (loss - loss[:, :1]))
                close = loss[:, 1] - loss[:, 0] < margin if loss.shape[1] > 1 else np.zeros(len(x), bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(x)), pa.array(names[np.where(has, best, -1)], pa.string()),
                     pa.array(np.where(has, 1 / odds.sum(axis=1), 0.0), pa.float64()), pa.array(~has | close)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = documents.schema[doc_id].dataType.simpleString()
    folded = F.lower(F.col(text))
    return (documents.select(F.col(doc_id).alias("doc_id"), folded.alias("text"),
                             F.coalesce(folded.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
            .mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"))
