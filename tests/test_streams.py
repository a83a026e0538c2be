"""Streams fed in several files with a restart in between must equal a
brute-force walk of their rules over the whole table."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from leadloom.session import run_folder
from leadloom.sources.tables import read_stream, read_table
from leadloom.streaming import leads as lead_stream

EMAIL = re.compile(r"^[^@]+@[^@]*\.[^@]*$")


def _land_in_parts(spark, src_dir, name, order_col, parts, dest):
    """Copy a table into ``parts`` files cut by ``order_col`` quantiles; returns the cuts."""
    df = read_table(spark, src_dir, name)
    ordered = df.withColumn("__q", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ordered.filter(F.col("__q") == i + 1).drop("__q") for i in range(parts)], f"{dest}/{name}.parquet"


def _brute_issues(rows, days=60):
    by_id = defaultdict(list)
    for r in rows:
        by_id[(r.url, r.issue_date)].append(r)
    out = set()
    for group in by_id.values():
        last = None
        for r in sorted(group, key=lambda r: (r.found_at, r.mention_id)):
            if last is None or r.found_at - last > dt.timedelta(days=days):
                out.add(r.mention_id)
                last = r.found_at
    return out


def _brute_leads(rows):
    events = {}
    for r in rows:
        events.setdefault(r.submission_id, r)
    ordered = sorted(events.values(), key=lambda r: (r.ts, r.submission_id))
    ip_hist = defaultdict(list)
    accepted_at = defaultdict(list)
    answers = {}
    for r in ordered:
        if r.form == "qualifier" and r.lead_ref is not None:
            answers[r.lead_ref] = r.answer
    out = {}
    for r in ordered:
        if r.form != "lead":
            continue
        ip_hist[r.ip].append(r.ts)
        blocked = sum(1 for t in ip_hist[r.ip] if r.ts - t < dt.timedelta(seconds=60)) > 5
        name = (r.name or "").strip()
        email = (r.email or "").strip().lower()
        valid = bool(name) and len(name) <= 100 and bool(EMAIL.match(email))
        bot = bool((r.honeypot or "").strip())
        if blocked or not valid or bot:
            continue
        recent = [t for t in accepted_at[email] if r.ts - t < dt.timedelta(seconds=3600)]
        if len(recent) < 3:
            accepted_at[email].append(r.ts)
            out[r.submission_id] = (email, answers.get(r.submission_id))
    return out


def test_lead_stream_in_several_batches_matches_rules(spark, data_root):
    for folder in ("sf0.001", "odd"):
        src = os.path.join(data_root, folder)
        root = run_folder(spark, "test_lead_stream")
        parts, landing = _land_in_parts(spark, src, "submissions", "ts", 3, root)
        parts[0].write.parquet(landing)
        lead_stream.start(read_stream(spark, root, "submissions"), f"{root}/out", f"{root}/ck").awaitTermination()
        for p in parts[1:]:
            p.write.mode("append").parquet(landing)
        lead_stream.start(read_stream(spark, root, "submissions", max_files_per_trigger=1),
                          f"{root}/out", f"{root}/ck").awaitTermination()
        got = {r.submission_id: (r.email, r.answer) for r in lead_stream.result(spark, f"{root}/out").collect()}
        assert got == _brute_leads(read_table(spark, src, "submissions").collect())


def test_lead_stream_with_late_arrivals_matches_rules(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    root = run_folder(spark, "test_lead_stream_late")
    # Files cut by arrival time, so late events land after newer ones.
    parts, landing = _land_in_parts(spark, src, "submissions", "received_at", 4, root)
    parts[0].write.parquet(landing)
    lead_stream.start(read_stream(spark, root, "submissions"), f"{root}/out", f"{root}/ck").awaitTermination()
    for p in parts[1:]:
        p.write.mode("append").parquet(landing)
    lead_stream.start(read_stream(spark, root, "submissions", max_files_per_trigger=1),
                      f"{root}/out", f"{root}/ck").awaitTermination()
    got = {r.submission_id: (r.email, r.answer) for r in lead_stream.result(spark, f"{root}/out").collect()}
    assert got == _brute_leads(read_table(spark, src, "submissions").collect())


def test_the_lead_stream_reads_submissions_once(spark, small_dir):
    """One pass over the source feeds leads, qualifiers and ids; a batch without leads decides nothing."""
    root = run_folder(spark, "test_lead_reads")
    subs = read_table(spark, small_dir, "submissions")
    want = _brute_leads(subs.collect())
    query = lead_stream.start(read_stream(spark, small_dir, "submissions"), f"{root}/out", f"{root}/ck")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == subs.count()
    for batch_id, part in enumerate([subs.filter("form <> 'lead'"), subs.filter("form = 'lead'"), subs.limit(0)]):
        lead_stream.process_batch(part, batch_id, f"{root}/parts")
    for out in ("out", "parts"):
        assert {r.submission_id: (r.email, r.answer) for r in lead_stream.result(spark, f"{root}/{out}").collect()} == want


def test_a_lead_batch_run_again_changes_nothing(spark, small_dir):
    root = run_folder(spark, "test_lead_replay")
    parts, _ = _land_in_parts(spark, small_dir, "submissions", "received_at", 2, root)
    for batch_id, part in enumerate(parts):
        lead_stream.process_batch(part, batch_id, root)
        first = sorted(map(tuple, lead_stream.result(spark, root).collect()), key=str)
        lead_stream.process_batch(part, batch_id, root)
        assert sorted(map(tuple, lead_stream.result(spark, root).collect()), key=str) == first
    assert first
