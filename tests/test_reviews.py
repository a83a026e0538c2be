"""Duplicate detection on reviews, checked against brute force."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from leadloom.operators.reviews import (_unchanged_parts, content_tokens, lsh_candidate_probability, near_date_links,
                                        review_fuzzy_dups, review_fuzzy_dups_approx, review_near_date_dups,
                                        review_survivors)
from leadloom.sources.tables import read_table

ODD_ROWS = [
    (1, "Great tool for syncing our CRM data every single day"),
    (2, "Great tool for syncing our CRM data every single day!"),
    (3, "great TOOL for syncing our crm data every single day"),
    (4, "Great tool for syncing our CRM data every single night"),
    (5, None),
    (6, ""),
    (7, "   "),
    (8, "Completely different text about billing and support"),
    (9, "Great tool for syncing our CRM data every single day and more"),
]


def _brute_force(rows, threshold):
    by_set = {}
    for rid, toks in rows:
        if toks:
            by_set.setdefault(tuple(toks), []).append(rid)
    pairs = set()
    reps = {}
    for toks, ids in by_set.items():
        rep = min(ids)
        reps[toks] = rep
        pairs |= {(rep, i) for i in ids if i != rep}
    for (ta, ra), (tb, rb) in combinations(reps.items(), 2):
        sa, sb = set(ta), set(tb)
        if len(sa & sb) / len(sa | sb) > threshold:
            pairs.add((min(ra, rb), max(ra, rb)))
    return pairs


def _tokens(df):
    return [(r.review_id, r.toks) for r in
            df.select("review_id", content_tokens(F.col("content")).alias("toks")).collect()]


def _pairs(df):
    return {(r.review_id_a, r.review_id_b) for r in df.collect()}


def test_fuzzy_dups_equal_brute_force_on_made_up_rows(spark):
    df = spark.createDataFrame(ODD_ROWS, "review_id bigint, content string")
    for t in (0.5, 0.8, 0.9):
        assert _pairs(review_fuzzy_dups(df, t)) == _brute_force(_tokens(df), t)


def test_fuzzy_dups_equal_brute_force_on_tables(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        df = read_table(spark, base, "reviews")
        assert _pairs(review_fuzzy_dups(df)) == _brute_force(_tokens(df), 0.9)


def test_unlike_reviews_that_share_common_words_are_not_compared(spark, monkeypatch):
    from leadloom.operators import reviews as ops
    common = "the app is very good"
    rows = [(i, common + "".join(f" own{i}x{j}" for j in range(6))) for i in range(600)]
    rows += [(1000, common + " " + " ".join(f"w{j}" for j in range(20))),
             (1001, common + " " + " ".join(f"w{j}" for j in range(21)))]
    compared = []
    confirmed = ops._confirmed

    def counted(candidates, *args):
        compared.append(candidates.count())
        return confirmed(candidates, *args)
    monkeypatch.setattr(ops, "_confirmed", counted)
    df = spark.createDataFrame(rows, "review_id bigint, content string")
    assert _pairs(ops.review_fuzzy_dups(df)) == {(1000, 1001)}
    assert compared == [1]


def test_approx_pairs_are_exact_and_recall_is_high(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        df = read_table(spark, base, "reviews")
        exact = _pairs(review_fuzzy_dups(df))
        approx = _pairs(review_fuzzy_dups_approx(df))
        assert approx <= exact
        assert len(approx) >= 0.95 * len(exact)


def test_approx_handles_empty_and_null_content(spark):
    df = spark.createDataFrame(ODD_ROWS, "review_id bigint, content string")
    assert _pairs(review_fuzzy_dups_approx(df, 0.5)) <= _brute_force(_tokens(df), 0.5)


def test_candidate_probability():
    assert lsh_candidate_probability(0.9, 10, 12) > 0.99
    assert lsh_candidate_probability(0.3, 10, 12) < 1e-4


def test_exact_dups_emit_every_pair_of_a_group(spark):
    from leadloom.operators.reviews import exact_duplicate_links, review_exact_dups
    rows = [(1, "https://x.io/r/1", "Great", "Ann", "2024-01-02"),
            (2, "https://x.io/r/1", "Great", "Ann", "2024-01-02"),
            (3, "https://x.io/r/1", "Other", "Bob", "2024-01-03"),
            (4, "https://x.io/r/9", "Great", "Ann", "2024-01-02"),
            (5, "", "Great", "Ann", None),
            (6, None, "", "Ann", "2024-01-02"),
            (7, None, "", "Ann", "2024-01-02")]
    df = spark.createDataFrame(rows, "review_id bigint, review_link string, content string, "
                                     "reviewer_name string, review_date string")
    got = {(r.review_id_a, r.review_id_b): (r.same_link, r.same_text) for r in review_exact_dups(df).collect()}
    assert got == {(1, 2): (True, True), (1, 3): (True, False), (2, 3): (True, False),
                   (1, 4): (False, True), (2, 4): (False, True)}
    links = {(r.review_id_a, r.review_id_b) for r in exact_duplicate_links(df).collect()}
    assert links == {(1, 2), (1, 3), (1, 4)}


def test_connected_components_on_long_chains(spark):
    from leadloom.operators.reviews import connected_components
    edges = [(i, i + 1) for i in range(1, 300)]          # one chain of 300 nodes
    edges += [(1000 + i, 1000 + i + 1) for i in range(50)][::-1]
    edges += [(5000, 4000), (4000, 3000), (7, 7)]         # reversed ids and a self loop
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_normalisation_rules(spark):
    import datetime as dt

    from leadloom.operators.reviews import review_normalize
    d = dt.datetime(2024, 3, 10, 12, 0)
    long_text = "word " * 700
    rows = [
        (1, "2024-03-05", "4", "<b>Great</b> &amp; fast", "", "http://shop.io/r/1?utm_source=x&page=2&gclid=9#top"),
        (2, "03/05/2024", "4/5", "Use code SAVE10 for 10% off. Works well", "  Ann   Lee ", "https://shop.io/r/2?ref=abc"),
        (3, "05.03.2024", "3.5", None, "verified user", ""),
        (4, "March 5, 2024", "4 out of 5 stars", long_text, None, None),
        (5, "3 days ago", "8/10", "ok", "x" * 80, " https://shop.io/r/5 "),
        (6, "yesterday", "", "ok", "Bo", "https://shop.io/r/6"),
        (7, "13/13/2024", "0", "ok", "Bo", "https://shop.io/r/7"),
        (8, "", "2.5", "ok", "Bo", "https://shop.io/r/8"),
    ]
    df = spark.createDataFrame(
        [(i, "product", dte, rt, c, n, "US", "store", "tool", link, d) for i, dte, rt, c, n, link in rows],
        "review_id bigint, dataset string, review_date string, rating string, content string, reviewer_name string, "
        "reviewer_location string, marketplace string, tool string, review_link string, collected_at timestamp")
    got = {r.review_id: r for r in review_normalize(df).collect()}
    assert [got[i].review_date for i in range(1, 9)] == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5),
        dt.date(2024, 3, 7), dt.date(2024, 3, 9), None, None]
    day_first = {r.review_id: r.review_date for r in review_normalize(df, day_first=True).collect()}
    assert day_first[2] == dt.date(2024, 5, 3) and day_first[3] == dt.date(2024, 3, 5)
    assert [got[i].rating for i in range(1, 9)] == [4, 4, 4, 4, 4, None, None, 3]
    assert got[1].content == "Great & fast"
    assert got[2].content == "Works well"
    assert got[3].content == ""
    assert len(got[4].content) > 2000 and not got[4].content.endswith("…")
    assert [got[i].reviewer_name for i in (1, 2, 3, 4)] == ["Anonymous", "Ann Lee", "Anonymous", "Anonymous"]
    assert len(got[5].reviewer_name) == 80
    assert got[1].review_link == "https://shop.io/r/1?page=2#top"
    assert got[2].review_link == "https://shop.io/r/2"
    assert got[3].review_link is None and got[4].review_link is None
    assert got[5].review_link == "https://shop.io/r/5"


def test_keyword_rating_takes_harshest_phrase(spark):
    from leadloom.operators.reviews import review_keyword_rating
    rows = [(1, "Okay but sync is AWFUL at times", "community", ""),
            (2, "It has issues, disappointing", "community", None),
            (3, "Love it", "community", " "),
            (4, "Terrible", "community", "4"),
            (5, "terrible", "store", "")]
    df = spark.createDataFrame([(i, "product", "tool", c, m, r) for i, c, m, r in rows],
                               "review_id bigint, dataset string, tool string, content string, marketplace string, "
                               "rating string")
    got = {r.review_id: (r.keyword_rating, r.matched_phrase) for r in review_keyword_rating(df).collect()}
    assert got == {1: (1, "awful"), 2: (2, "disappointing"), 3: (None, None)}


def test_stage_reconcile_reports_lost_and_double_keys(spark):
    from leadloom.operators.reviews import stage_reconcile
    before = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "review_id bigint")
    kept = spark.createDataFrame([(1,), (2,)], "review_id bigint")
    removed = spark.createDataFrame([(2,), (4,), (9,)], "review_id bigint")
    got = sorted((r.review_id is None, r.review_id, r.lost, r.double)
                 for r in stage_reconcile(before, kept, removed).collect())
    assert got == [(False, 2, False, True), (False, 3, True, False), (True, None, True, False)]


def _groups(edges):
    """Components with more than one member, by plain merging."""
    groups = []
    for pair in edges:
        touched = [g for g in groups if g & set(pair)]
        groups = [g for g in groups if g not in touched] + [set(pair).union(*touched)]
    return sorted(map(sorted, groups))


def test_near_date_links_join_the_same_groups_as_all_pairs(spark, small_dir, odd_dir):
    days = ["2024-02-28", "2024-03-01", "2024-03-01", "2024-03-04", "2024-03-08", "2024-03-11", "2024-13-01", "", None]
    made_up = spark.createDataFrame([(90 - i, "Ann", "5", "store", d) for i, d in enumerate(days)]
                                    + [(100 + i, "Ann", "4", None, days[0]) for i in range(3)],
                                    "review_id bigint, reviewer_name string, rating string, marketplace string, review_date string")
    for reviews in (made_up, read_table(spark, small_dir, "reviews"), read_table(spark, odd_dir, "reviews")):
        links = [(r.review_id_a, r.review_id_b) for r in near_date_links(reviews).collect()]
        pairs = [(r.review_id_a, r.review_id_b) for r in review_near_date_dups(reviews).collect()]
        assert _groups(links) == _groups(pairs) and len(links) <= len(pairs)


def test_survivor_is_the_fullest_copy(spark):
    """Most filled fields, then the longest text, then the lowest id; links reach across further copies."""
    reviews = spark.createDataFrame([(1, "text", None), (2, "text", "Ann"), (3, "longer text", "Ann"), (4, "longer text", "Ann"),
                                     (5, None, "")], "review_id bigint, content string, reviewer_name string")
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "review_id_a bigint, review_id_b bigint")
    got = sorted(map(tuple, review_survivors(reviews, links).collect()))
    assert got == [(1, 1, 3, False), (2, 1, 3, False), (3, 1, 3, True), (4, 1, 3, False), (5, 5, 5, True)]
    assert {r.is_survivor for r in review_survivors(reviews, links.limit(0)).collect()} == {True}


def test_common_words_make_no_candidates(spark):
    """Reviews that share most words, but are not similar, don't meet in the join."""
    words = [f"w{i}" for i in range(400)]
    rng = random.Random(3)
    sets = spark.createDataFrame([(i, sorted(rng.sample(words, rng.randint(20, 40)))) for i in range(3_000)],
                                 "rep long, toks array<string>")
    shared = _unchanged_parts(sets, 0.9).groupBy("key").count().filter("count > 1")
    assert shared.selectExpr("coalesce(sum(count * (count - 1) / 2), 0)").first()[0] < 3_000
