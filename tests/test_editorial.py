"""Editorial checks on hand-built articles and against plain Python."""

from __future__ import annotations

import re

from leadloom.operators import editorial as ed
from leadloom.sources.tables import read_table

SHORT = "This is short."
MEDIUM = "This sentence has exactly twelve words in it for the medium band test."
LONG = ("This sentence is deliberately long so that it passes the twenty five word limit and lands "
        "firmly in the long band of the sentence rhythm check here.")


def _py_rhythm(text):
    sents = [s for s in re.split(r"(?<=[.!?])\s+|\s*\n+\s*", text or "") if re.search(r"\w", s)]
    bands = []
    for s in sents:
        n = len(re.findall(r"[^\W_][\w'’-]*", s))
        bands.append(0 if n <= 9 else 1 if n <= 25 else 2)
    sr = lr = run_s = run_l = 0
    for b in bands:
        run_s = run_s + 1 if b == 0 else 0
        run_l = run_l + 1 if b == 2 else 0
        sr += run_s == 3
        lr += run_l == 2
    return len(bands), bands.count(0), bands.count(1), bands.count(2), sr, lr


def test_rhythm_runs_and_bands(spark):
    rows = [(1, " ".join([SHORT] * 4 + [MEDIUM, LONG, LONG, MEDIUM])),
            (2, None), (3, ""), (4, "\n\n   \n"),
            (5, " ".join([SHORT, MEDIUM, MEDIUM, LONG, MEDIUM, SHORT, MEDIUM, LONG, MEDIUM, MEDIUM]))]
    got = {r.doc_id: r for r in ed.sentence_rhythm(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[1].short, got[1].three_short_runs, got[1].two_long_runs) == (4, 1, 1)
    assert not got[1].passed
    assert got[2].sentences == 0 and "no sentences" in got[2].violations
    assert got[5].passed, got[5].violations


def test_rhythm_matches_python_on_tables(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    got = {r.doc_id: (r.sentences, r.short, r.medium, r.long, r.three_short_runs, r.two_long_runs)
           for r in ed.sentence_rhythm(docs).collect()}
    want = {r.doc_id: _py_rhythm(r.text) for r in docs.collect()}
    assert got == want


def test_article_metrics_counts(spark):
    text = ('# Title\n"This tool saved our finance team hours every week." said a user. '
            "![chart of sync](a.png) ![](b.png) <img src='c.png' alt='dash'> Is it fast? Yes. "
            "In conclusion, it works. Budget budget planning.")
    rows = [(1, text, "s"), (2, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kw = spark.createDataFrame([("s", "budget", ["planning", "missing"])], "source string, primary string, secondary array<string>")
    got = {r.doc_id: r for r in ed.article_metrics(docs, kw).collect()}
    r = got[1]
    assert (r.testimonials, r.images, r.images_with_alt, r.stock_closings, r.faq_questions) == (1, 3, 2, 1, 1)
    assert r.secondary_mentions == [1, 0]
    assert r.primary_density == round(2 * 100 / r.words, 4)
    assert "image without alt text" in r.comparison_violations
    assert got[2].words == 0 and got[2].primary_density is None


def test_top_keywords(spark):
    rows = [(1, "Ledger ledger LEDGER planning planning reconcile-tool cafés cafés cafés cafés", "a"),
            (2, "ledger short words only", "a"), (3, None, "b")]
    got = {r.source: (r.primary, r.secondary) for r in
           ed.top_keywords(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got == {"a": ("ledger", ["planning"])}


def test_short_word_share_matches_python(spark, small_dir, odd_dir):
    vowel_groups = re.compile(f"[{ed.VOWELS}]+")
    word = re.compile(r"[^\W_][\w'’-]*")
    for base in (small_dir, odd_dir):
        docs = read_table(spark, base, "documents")
        got = {r.doc_id: (r.words, r.short_word_share) for r in ed.article_metrics(docs).collect()}
        for r in docs.collect():
            words = word.findall(r.text or "")
            short = sum(1 for w in words if max(1, len(vowel_groups.findall(w.lower()))) <= 2)
            want = short / len(words) if words else 0.0
            n, share = got[r.doc_id]
            # The share is rounded half up to four places.
            assert n == len(words) and abs(share - want) <= 0.00005 + 1e-12, r.doc_id
