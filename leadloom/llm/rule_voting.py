"""Quality filtering by rules that vote, weighted by how often they are right.

Each rule looks at one measure of a text and votes good, bad or abstains.
No labels are needed: expectation-maximisation over the votes of the whole
corpus estimates each rule's accuracy, and a text stays if its posterior
probability of being good is high enough, rather than only if it passes
every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.tables import stored
from leadloom.llm.textarrays import EXACT, NOT_SPACE, Texts, byte_set, chunks, mix, ngrams, per_text, prefix_hash
from leadloom.llm.textarrays import runs, span_hash, words

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_UPPER, _LETTER = byte_set((65, 90)), byte_set((65, 90), (97, 122), (128, 255))
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_DIGIT = byte_set((48, 57))
_STARTS_CHARACTER = ~byte_set((0x80, 0xBF))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper",
            "n_digits", "n_marks", "n_lines")

#: Rule name, SQL measure, at most this votes good, above this votes bad, between them abstains.
RULES = (
    ("few_symbols", "n_symbols / greatest(n_words, 1)", 0.05, 0.2),
    ("mostly_letters", "1 - n_letters / greatest(word_chars, 1)", 0.08, 0.1),
    ("few_marks", "n_marks / greatest(n_words, 1)", 0.35, 0.6),
    ("mostly_lower_case", "n_upper / greatest(n_letters, 1)", 0.2, 0.5),
    ("few_digits", "n_digits / greatest(word_chars, 1)", 0.15, 0.3),
    ("few_repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    ("few_repeated_words", "n_repeat_words / greatest(n_words, 1)", 0.2, 0.4),
    ("usual_word_length", "abs(word_chars / greatest(n_words, 1) - 6.0)", 2.5, 5.0),
)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurs more than once, is its value's first occurrence) for each key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, first = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    many[order[1:][same]] = many[order[:-1][same]] = True
    first[order[1:][same]] = False
    return many, first


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text of a chunk."""
    data, offsets = texts.data, texts.offsets
    count = lambda table: per_text(table[data], offsets)
    found = words(texts)
    salt = mix(np.arange(texts.n, dtype=np.uint64))
    grams, at = ngrams(found, 3)
    owners = found.owners()
    again, _ = _repeated(grams + salt[owners[at]]) if len(at) else (np.zeros(0, bool), None)
    covered = np.zeros(len(found.hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True

    starts, ends = runs(data != 10, offsets)  # lines; an empty one has no word
    before = np.concatenate([[0], np.cumsum(NOT_SPACE[data])])
    worded = before[ends] > before[starts]
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(offsets, starts, "right") - 1
    _, first = _repeated(span_hash(prefix_hash(data, EXACT), starts, ends) + salt[owner])
    return {
        "n_words": found.counts(), "word_chars": count(NOT_SPACE & _STARTS_CHARACTER), "n_symbols": count(SYMBOLS),
        "n_dup_lines": np.bincount(owner[~first], minlength=texts.n),
        "n_repeat_words": per_text(covered, found.offsets),
        "n_letters": count(_LETTER & _STARTS_CHARACTER), "n_upper": count(_UPPER), "n_digits": count(_DIGIT),
        "n_marks": count(_SENTENCE_END), "n_lines": np.bincount(owner, minlength=texts.n),
    }


def text_measures(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the ``MEASURES`` of each input row; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                got = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.n), *(pa.array(got[m], pa.int64()) for m in MEASURES)],
                    names=["doc_id", *MEASURES])

    kind = documents.schema[doc_id].dataType.simpleString()
    return (documents.select(F.col(doc_id).alias("doc_id"), text)
            .mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{m} long" for m in MEASURES)])))


#: Before seeing votes: a bad text breaks about one rule in three or four, a good one hardly any.
EXPECTED_RIGHT = np.array([0.3, 0.999])


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200,
                        faith: float = 0.1) -> tuple[float, np.ndarray]:
    """(share of good texts, right votes of each rule for [bad, good] texts) by expectation-maximisation.

    ``votes`` has a row for each combination of 1 (good), 0 (bad) and -1
    (abstains), which ``counts`` texts share.  Rules start at
    ``EXPECTED_RIGHT``, which counts like ``faith`` times as many texts as there
    are.  Kinds of bad text break different rules, so votes alone would let
    "bad" come to mean one kind; the prior keeps the meaning for all.
    """
    good, accuracy = 0.8, np.tile(EXPECTED_RIGHT, (votes.shape[1], 1))
    held = max(1.0, faith * counts.sum()) * np.array([1 - good, good])
    for _ in range(rounds):
        before = accuracy
        q = posterior(votes, good, accuracy)
        weight = np.stack([(1 - q) * counts, q * counts])
        good = float((weight[1].sum() + held[1]) / (counts.sum() + held.sum()))
        accuracy = np.stack([(weight[k] @ (votes == k) + EXPECTED_RIGHT[k] * held[k]) / (weight[k] @ (votes >= 0) + held[k])
                             for k in (0, 1)], axis=1)
        accuracy = np.clip(accuracy, 0.02, 0.9999)
        if np.abs(accuracy - before).max() < 1e-7:
            break
    return good, accuracy


def posterior(votes: np.ndarray, good: float, accuracy: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    right = np.log(accuracy)
    wrong = np.log1p(-accuracy)
    for_good = np.where(votes == 1, right[:, 1], np.where(votes == 0, wrong[:, 1], 0)).sum(axis=1) + np.log(good)
    for_bad = np.where(votes == 0, right[:, 0], np.where(votes == 1, wrong[:, 0], 0)).sum(axis=1) + np.log1p(-good)
    return 1 / (1 + np.exp(for_bad - for_good))


def vote_on_quality(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                    keep_from: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, votes' posterior ``p_good``, ``base_failed`` and ``kept`` for each input row.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in three-word sequences that the text repeats.
    Such texts go, and accuracies are estimated from the others, which stay with ``p_good`` of ``keep_from`` or more.
    A null or empty text fails the base.  Rows that repeat are judged alike.
    The measures are written once to the shared folder; the driver receives
    one count for each combination of votes, at most 3 to the number of rules.
    """
    measured = text_measures(documents, doc_id, text)
    vote = [F.when(F.expr(m) <= good, 1).when(F.expr(m) > bad, 0).otherwise(-1).cast("byte").alias(name)
            for name, m, good, bad in RULES]
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    voted = stored(measured.withColumn("base_failed", failed)
                   .select("*", F.when(F.col("n_words") > 0, F.array(*vote))
                           .otherwise(F.array(*[F.lit(-1).cast("byte")] * len(RULES))).alias("votes")), "votes")
    seen = voted.groupBy("votes").agg(F.count_if(~F.col("base_failed")).alias("count")).collect()
    table = np.array([r["votes"] for r in seen], int).reshape(-1, len(RULES))
    good, accuracy = estimate_accuracies(table, np.array([r["count"] for r in seen], float))
    score = voted.sparkSession.createDataFrame(
        [(r["votes"], float(p)) for r, p in zip(seen, posterior(table, good, accuracy), strict=True)],
        "votes array<byte>, p_good double")
    return (voted.join(F.broadcast(score), "votes")
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)))
