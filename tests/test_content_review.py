"""Reviews of ads and articles on hand-built items; the table-wide results are compared with SQL elsewhere."""

from __future__ import annotations

import datetime as dt

import pytest

from leadloom.operators import content_review as ops

ITEMS = ("item_id bigint, kind string, parent_id bigint, title string, size string, version int, format string, "
         "body string, marks array<struct<section:string,points:int,marked_at:timestamp>>")
EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def item(item_id, kind, parent=None, size=None, version=None, fmt=None, body=None, marks=None):
    return item_id, kind, parent, "", size, version, fmt, body, marks


def test_latest_mark_of_each_section_counts(spark):
    full = [(s, p, EARLY) for s, p in ops.AD_SECTIONS.items()]
    rows = [item(1, "campaign", marks=full + [("brand", 4, LATE), ("brand", 3, LATE), ("brand", 9, None)]),
            item(2, "campaign", marks=full + [("brand", 3, LATE)]),
            item(3, "batch", marks=[("tone", 80, EARLY)]), item(4, "batch", marks=[("tone", 81, EARLY)]),
            item(5, "article", marks=[(p, 2, EARLY) for p in ops.ARTICLE_PHASES[:-1]]),
            item(6, "article", marks=[]), item(7, "asset", marks=full)]
    got = {r.item_id: (r.total, r.passed, r.failed_sections) for r in
           ops.rubric_gate(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got == {1: (31, True, ["brand"]), 2: (30, False, ["brand"]), 3: (80, False, []), 4: (81, True, []),
                   5: (10, False, ["balance"])}


def article(words, quotes, images, sections):
    headings = ["# Title"] + [f"## {s.upper()}" for s in sections]
    extras = ["> quote"] * quotes + ["![chart](a.png)"] * images + ["![ ](blank.png)"]
    used = len(" ".join(headings + extras).split())
    return "\n".join(headings + extras + ["word " * (words - used)])


@pytest.mark.parametrize("words,quotes,images,drop,failed", [
    (3500, 3, 5, 0, []), (4500, 5, 9, 0, []), (3499, 3, 5, 0, ["format"]), (3500, 2, 5, 0, ["proof"]),
    (3500, 3, 10, 0, ["proof"]), (3500, 3, 5, 1, ["format"])])
def test_article_verdicts(spark, words, quotes, images, drop, failed):
    marks = [(p, 1, EARLY) for p in ops.ARTICLE_PHASES]
    sections = ops.FORMAT_SECTIONS["direct"][drop:]
    row = item(1, "article", fmt="direct", body=article(words, quotes, images, sections), marks=marks)
    got = ops.article_review(spark.createDataFrame([row], ITEMS)).first()
    assert (got.words, got.failed, got.verdict) == (words, failed, "REVISE" if failed else "PUBLISH")


def test_outline_names_skipped_levels(spark):
    rows = [item(1, "article", body="## Late title\n#### Deep \r\n# Fine\n#no heading\n####### neither"), item(2, "article")]
    got = [tuple(r) for r in ops.outline_check(spark.createDataFrame(rows, ITEMS)).collect()]
    assert sorted(got) == [(1, 1, "nesting", "Late title"), (1, 2, "nesting", "Deep")]


def test_campaign_review_counts_each_unknown_id_once(spark):
    insights = spark.createDataFrame([(["BP_001", None, "bp_002"],), (None,)], "practice_ids array<string>")
    rows = [item(1, "campaign"), item(2, "concept", 1), item(3, "concept", 99),
            item(10, "asset", 2, "1080 X 1080", 1, body="bp_001, BP_1 and BP_1; XBP_7 BP_8x DS_005"),
            item(11, "asset", 2, "1080x1080", 1, body="BP_1, bp_002"), item(12, "asset", 2, "900x900", 1),
            item(13, "asset", 3, "1200x628", 2), item(14, "asset", 77, "1200x628", 2)]
    got = ops.campaign_review(spark.createDataFrame(rows, ITEMS), insights).collect()
    assert [tuple(r)[:6] for r in got] == [(1, 5, 1, 1, 0, "NEEDS REVISION")]
