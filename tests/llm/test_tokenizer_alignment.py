"""Tokenizer alignment against a comparison of all token pairs of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadloom.llm.tables import FEW_ROWS_AT_ONCE, stored
from leadloom.llm.tokenizer_alignment import TokenizerPair, align_tokenizers

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
_ODD = [" ", "  ", "\n", "\r", "\r\n", "\t", "'s", "'", "''", "²", ".", ",", "a", "Word", "é", "ł", "Ω", "12", "_", "▁", "🎉",
        "<|endoftext|>", "<s>", "»", "́", "\xa0", "　", "中文", ";", "don't", "'re", "red", "   ", "x²."]


def _spans(ids, tokens):
    end, found = 0, []
    for i in ids:
        found.append((end, end := end + len(tokens[i]), i))
    return found


def _expected(texts):
    pair, docs, counts = TokenizerPair(Path(A).read_text("utf-8"), Path(B).read_bytes()), [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = _spans(pair.a.encode(raw.decode(), add_special_tokens=False).ids, pair.a_bytes)
        b = _spans(pair.b.encode(text or ""), pair.b_bytes)
        if not text or any(b"".join(t[i] for *_, i in s) != raw for s, t in ((a, pair.a_bytes), (b, pair.b_bytes))):
            docs.append(None)
            continue
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(x[2]) for x in side if start < x[1] <= end) for side in (a, b)))
            start = end
        docs.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*d[:3], len(d[3]), sum(counts[x] == best[x[1]] for x in d[3]), sum(counts[x] for x in d[3]), d[4])
            if d else (0, 0, 0, 0, 0, 0, "") for d in docs]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return [*("".join(rng.choices(_ODD, k=rng.randint(1, 14))) for _ in range(600)), None, "", " ", "word " * 3_000]


def test_links_and_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in align_tokenizers(documents, A, B).collect()}
    assert [got[i] for i in range(len(texts))] == _expected(texts)


def test_only_texts_without_tokens_and_no_rows(spark):
    documents = spark.createDataFrame([(None, None), (None, "▁"), (3, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align_tokenizers(documents, A, B).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert align_tokenizers(documents.limit(0), A, B).count() == 0


def test_large_rows_are_held_a_few_at_a_time(spark, texts):
    rows = spark.range(0, 60, 1, 1).select("id", F.expr(
        "array_join(transform(sequence(1, 15000), i -> sha2(concat(id, ' ', i), 256)), '')").alias("large"))
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in stored(rows, "large", FEW_ROWS_AT_ONCE).inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 60 and max(groups) < 30
    # Blocks reach Python one by one, not as a batch of all that lie in a partition.
    documents = spark.createDataFrame(list(enumerate(texts[:20])), "doc_id long, text string")
    plan = align_tokenizers(documents, A, B)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "MapInArrow " not in plan
