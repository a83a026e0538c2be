"""Shards hold every row once, in equal numbers and in an order that repeats only with its seed."""

from __future__ import annotations

from collections import Counter

import pytest

from leadloom.llm.shards import read_shards, write_shards
from leadloom.session import run_folder


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(None if i % 3 == 0 else i, None if i % 50 == 0 else "text" * (i % 9), 5, "own", i) for i in range(1_003)]
    return spark.createDataFrame([*rows, *rows[:7], *[(1, "copy", 0, "own", -1)] * 200],
                                 "doc_id long, text string, bucket int, Shard string, row long").repartition(5)


def _dealt(spark, documents, **options):
    path = run_folder(spark, "test_shards")
    write_shards(documents, path, shards=7, **options)
    return read_shards(spark, path, documents).collect()


@pytest.mark.parametrize("bucket_bytes", [500, 1 << 20])
def test_every_row_has_its_own_slot(spark, documents, bucket_bytes):
    got = _dealt(spark, documents, bucket_bytes=bucket_bytes)
    kept = ("doc_id", "text", "bucket", "row")
    assert Counter(tuple(r[c] for c in kept) for r in got) == Counter(map(tuple, documents.select(*kept).collect()))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_order_depends_on_rows_and_seed_alone(spark, documents):
    place = lambda rows: {(r.doc_id, r.text, r.row): (r.shard, r.slot) for r in rows if r.doc_id and r.row > 6}
    first = place(_dealt(spark, documents, seed=1))
    assert first == place(_dealt(spark, documents.repartition(2), seed=1))
    assert sum(first[k] == v for k, v in place(_dealt(spark, documents, seed=2)).items()) < 20
    # Neighbours in the input are no neighbours in a shard.
    order = [row for _, row in sorted((at, key[2]) for key, at in first.items())]
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:], strict=False)) < 20


def test_no_rows(spark, documents):
    assert _dealt(spark, documents.limit(0)) == []
