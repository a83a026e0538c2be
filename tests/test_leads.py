"""Lead admission and the per-IP flag, checked against a sequential walk."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from leadloom.operators.leads import email_rate_limit, ip_rate_limit, lead_outcomes, screened_leads
from leadloom.plans.leads import run_email_rate_limit
from leadloom.session import run_folder
from leadloom.sources.tables import read_stream, read_table
from leadloom.streaming import email_limit

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)
SCHEMA = ("submission_id bigint, ts timestamp, received_at timestamp, form string, ip string, "
          "name string, email string, company string, goal string, source string, honeypot string, "
          "answer string, lead_ref bigint")


def _lead(sid, minutes, email, ip="10.0.0.1", form="lead"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (sid, ts, ts, form, ip, "Ann", email, "Co", "goal", "web", "", None, None)


def test_email_limit_example(spark):
    rows = [_lead(i + 1, m, " Ann@Example.com ") for i, m in enumerate([0, 1, 2, 50, 55, 61])]
    rows.append(rows[0])  # the same event delivered twice
    rows.append(_lead(99, 3, ""))  # blank email takes no part
    got = {r.submission_id: r.accepted for r in email_rate_limit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True}


def _walk(events, limit, window_s):
    out = {}
    accepted = defaultdict(list)
    for sid, email, ts in sorted(events, key=lambda e: (e[1], e[2], e[0])):
        recent = [t for t in accepted[email] if (ts - t).total_seconds() < window_s]
        ok = len(recent) < limit
        if ok:
            accepted[email].append(ts)
        out[sid] = ok
    return out


def test_email_limit_matches_sequential_walk(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        subs = read_table(spark, base, "submissions")
        seen = {}
        for r in subs.filter("form = 'lead'").collect():
            e = (r.email or "").strip().lower()
            if e:
                seen[r.submission_id] = (r.submission_id, e, r.ts)
        want = _walk(seen.values(), 3, 3600)
        got = {r.submission_id: r.accepted for r in email_rate_limit(subs).collect()}
        assert got == want


def test_ip_flag_counts_every_attempt(spark):
    rows = [_lead(i + 1, i / 10, f"a{i}@x.io") for i in range(7)]
    rows.append(_lead(50, 5, "late@x.io"))
    got = {r.submission_id: (r.n_in_window, r.over_limit)
           for r in ip_rate_limit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[5] == (5, False)
    assert got[6] == (6, True)
    assert got[7] == (7, True)
    assert got[50] == (1, False)


def test_ip_counts_across_time_buckets(spark):
    """Made-up bursts of two addresses and of leads without one, over an hour; equal times are told apart by id."""
    rng = random.Random(5)
    rows = [_lead(i, rng.randrange(0, 3600, 5) / 60, "a@b.io", rng.choice(["10.0.0.1", "10.0.0.2", None])) for i in range(900)]
    leads = spark.createDataFrame([*rows, _lead(None, 1, "a@b.io")], SCHEMA)
    screened = screened_leads(leads)
    want = {i: sum(r[4] == ip and ts - r[1] < dt.timedelta(minutes=1) and (r[1], r[0]) <= (ts, i) for r in rows) > 5
            for i, ts, _, _, ip, *_ in rows if ip != "10.0.0.1"}
    got = {r.submission_id: r.ip_blocked for r in screened.collect()}
    assert len(got) == len(rows) and {i: got[i] for i in want} == want and {*want.values()} == {True, False}
    assert "Join" not in screened._jdf.queryExecution().executedPlan().toString()  # leads are read once


def test_each_lead_ends_at_one_stage(spark):
    """Made-up leads of one email: stopped ones use no quota, and all are counted and decided in a single pass."""
    rows = [_lead(i, i / 10, "a@b.io") for i in range(8)]  # the last three are blocked
    rows += [_lead(20 + i, 10 + i, "a@b.io") for i in range(2)]
    rows += [(*_lead(30, 61, "a@b.io")[:10], "filled", None, None), _lead(31, 61, None), _lead(32, 70, "A@b.io "), rows[0]]
    rows += [(*_lead(40, 90, None, form="qualifier")[:11], answer, lead) for answer, lead in (("yes", 0), (" ", 32))]
    outcomes = lead_outcomes(spark.createDataFrame(rows, SCHEMA).withColumn("source", F.expr("nullif(source, 'web')")))
    stages = {r.submission_id: r.stage for r in outcomes.collect()}
    assert stages == {0: "accepted", 1: "accepted", 2: "accepted", 3: "limited", 4: "limited", 5: "blocked", 6: "blocked",
                      7: "blocked", 20: "limited", 21: "limited", 30: "bots", 31: "invalid", 32: "accepted"}
    assert {(r.submission_id, r.ts, r.source) for r in outcomes.filter("qualified").collect()} == {(0, T0, None)}
    assert outcomes._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


def test_email_limit_goes_on_from_earlier_batches(spark, odd_dir):
    """Three batches, each by a query started anew, decide like one batch."""
    subs = read_table(spark, odd_dir, "submissions").withColumn("received_at", F.col("ts"))  # nothing arrives late
    first, second = subs.agg(F.percentile_approx("ts", [0.3, 0.7])).first()[0]
    root = run_folder(spark, "test_email_limit")
    for part in (subs.filter(F.col("ts") <= F.lit(first)), subs.filter(F.col("ts").between(F.lit(first), F.lit(second))),
                 subs.filter(F.col("ts") > F.lit(second))):
        part.write.mode("append").parquet(f"{root}/submissions.parquet")
        run_email_rate_limit(spark, root, f"{root}/limit")
    got = run_email_rate_limit(spark, root, f"{root}/limit")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, email_rate_limit(subs).collect()))


def test_late_and_repeated_leads(spark):
    """A late lead counts the leads accepted before it; a repeated one is decided once."""
    root = run_folder(spark, "test_late_leads")
    arrived = lambda row, minutes: (*row[:2], T0 + dt.timedelta(minutes=minutes), *row[3:])
    leads = [arrived(_lead(i, m, "a@b.io"), 100) for i, m in enumerate([0, 10, 20, 90])]
    batches = [leads, [arrived(_lead(7, 30, "a@b.io"), 101), arrived(_lead(8, 75, "a@b.io"), 101), leads[0]]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/submissions.parquet")
        got = run_email_rate_limit(spark, root, f"{root}/limit")
    assert sorted((r.submission_id, r.accepted) for r in got.collect()) == [
        (0, True), (1, True), (2, True), (3, True), (7, False), (8, True)]


def test_email_limit_keeps_no_state_per_email(spark):
    """Earlier decisions are joined to a batch in one pass; large ids survive beside them."""
    root, big = run_folder(spark, "test_email_ids"), 2 ** 60
    for first in (0, 5):
        rows = [_lead(big + first + i, first + i, "a@b.io") for i in range(2)]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{root}/submissions.parquet")
        query = email_limit.start(read_stream(spark, root, "submissions"), f"{root}/limit")
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
    got = {r.submission_id - big: r.accepted for r in email_limit.result(spark, f"{root}/limit").collect()}
    assert got == {0: True, 1: True, 5: True, 6: False}
