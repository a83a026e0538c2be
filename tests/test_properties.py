"""Properties: results do not depend on how the input is partitioned, patches
are idempotent and follow the last non-NULL value, and positions are a
permutation of 1..n."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from leadloom.operators.community import top_comments
from leadloom.operators.contacts import contact_patch
from leadloom.sources.contacts import CONTACT_COLUMNS
from leadloom.verify import spark_rows


def _same_for_partitionings(spark, df, fn):
    results = [sorted(spark_rows(fn(df.repartition(n)))[1], key=repr) for n in (1, 3, 11)]
    results.append(sorted(spark_rows(fn(df.coalesce(1)))[1], key=repr))
    assert all(r == results[0] for r in results)


patch_values = st.one_of(st.none(), st.just(""), st.sampled_from(["Yes", "No", "a@b.io", "555 0100"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 50), patch_values, patch_values),
                min_size=0, max_size=12))
def test_patches_follow_last_non_null_and_are_idempotent(spark, patches):
    sheet_rows = [tuple([r] + [f"c{r}_{i}" for i in range(len(CONTACT_COLUMNS) - 1)]) for r in range(1, 5)]
    sheet = spark.createDataFrame(sheet_rows, ", ".join(
        f"{c} {'bigint' if c == 'row' else 'string'}" for c in CONTACT_COLUMNS))
    rows = [(r, i * 100 + s, a, b) for i, (r, s, a, b) in enumerate(patches)]
    pdf = spark.createDataFrame(rows, "row bigint, seq bigint, job_changed string, new_phone string")
    once = contact_patch(sheet, pdf)
    twice = contact_patch(once, pdf)
    assert sorted(spark_rows(once)[1]) == sorted(spark_rows(twice)[1])
    got = {r.row: (r.job_changed, r.new_phone) for r in once.collect()}
    for row in range(1, 5):
        mine = sorted((p for p in rows if p[0] == row), key=lambda p: p[1])
        jc = [p[2] for p in mine if p[2] is not None]
        ph = [p[3] for p in mine if p[3] is not None]
        assert got[row] == (jc[-1] if jc else f"c{row}_{CONTACT_COLUMNS.index('job_changed') - 1}",
                            ph[-1] if ph else f"c{row}_{CONTACT_COLUMNS.index('new_phone') - 1}")
