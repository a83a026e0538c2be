"""Thread types on made-up threads, one per rule, in first-match order."""

from __future__ import annotations

from leadloom.operators.community import thread_profile, top_comments

LONG = " ".join(["word"] * 90)


def test_thread_types(spark):
    posts = spark.createDataFrame([(p, "f") for p in range(1, 8)], "post_id bigint, forum string")
    # Made-up comments: post 1 has none, 2 pushback, 3 three solutions, 4 an author reply,
    # 5 long replies, 6 short replies, 7 a pushback outside its top five.
    c = [(10, 2, 5, "hmm", False, False, True), (11, 2, 9, "ok", True, None, None),
         (20, 3, 1, "a", False, True, False), (21, 3, 2, "b", False, True, None), (22, 3, 3, "c", True, True, False),
         (30, 4, 4, "thanks", True, False, False),
         (40, 5, 4, LONG, False, False, False), (41, 5, 3, LONG, None, None, None),
         (50, 6, 1, "nice", False, False, False)]
    c += [(70 + i, 7, 100 - i, "fine", False, False, False) for i in range(5)] + [(79, 7, 1, "meh", False, False, True)]
    comments = spark.createDataFrame(c, "comment_id bigint, post_id bigint, upvotes int, text string, "
                                        "is_author boolean, is_solution boolean, is_pushback boolean")
    got = {r.post_id: (r.thread_type, r.n_comments) for r in thread_profile(posts, comments).collect()}
    assert got == {1: ("DEAD_THREAD", 0), 2: ("PROMOTIONAL_SENSITIVE", 2), 3: ("SOLUTION_CROWDED", 3),
                   4: ("ACTIVE_ENGAGED", 1), 5: ("TECHNICAL_DEEP", 2), 6: ("CASUAL_BRIEF", 1),
                   7: ("PROMOTIONAL_SENSITIVE", 6)}


def test_top_comments_ties_and_nulls(spark):
    c = [(1, 1, 5), (2, 1, None), (3, 1, 5), (4, 1, 7), (5, 1, None), (6, 1, 1), (7, 1, 0), (8, 2, None)]
    df = spark.createDataFrame(c, "comment_id bigint, post_id bigint, upvotes int")
    got = sorted((r.post_id, r.rank, r.comment_id) for r in top_comments(df, 5).collect())
    assert got == [(1, 1, 4), (1, 2, 1), (1, 3, 3), (1, 4, 6), (1, 5, 7), (2, 1, 8)]
