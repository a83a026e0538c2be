"""Severity learning: held-out accuracy where the text carries the label, and
analyst labels kept as they are."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadloom.operators.monitoring import issue_severity_learn
from leadloom.sources.tables import read_table

CUES = {"HIGH": ["outage", "down", "data loss"], "MEDIUM": ["slow", "delayed sync", "retries"],
        "LOW": ["typo", "cosmetic", "tooltip"]}
FILLER = ["connector", "customers", "report", "today", "after", "update", "warehouse", "dashboard"]


def _made_up_mentions(n=900, seed=3):
    # Made-up issue mentions for the test: each label has its own cue words.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.choice(list(CUES))
        words = rng.sample(FILLER, 4) + [rng.choice(CUES[label])]
        rng.shuffle(words)
        rows.append((i, " ".join(words), " ".join(rng.sample(FILLER, 3)), "sync", "forum", label))
    return rows


def test_held_out_accuracy_with_signal(spark):
    df = spark.createDataFrame(_made_up_mentions(), "mention_id bigint, title string, description string, "
                                                    "error_type string, source_type string, severity string")
    held = F.col("mention_id") % 5 == 0
    out, _ = issue_severity_learn(df.withColumn("severity", F.when(held, F.lit(None)).otherwise(F.col("severity"))))
    j = df.filter(held).select("mention_id", F.col("severity").alias("truth")).join(out, "mention_id")
    n = j.count()
    right = j.filter(F.col("truth") == F.col("predicted")).count()
    assert n == 180 and right / n > 0.9


def test_labels_kept_and_predictions_valid(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        m = read_table(spark, base, "mentions")
        out, _ = issue_severity_learn(m)
        rows = {r.mention_id: r for r in out.collect()}
        assert len(rows) == m.count()
        for r in m.select("mention_id", "severity").collect():
            got = rows[r.mention_id]
            assert got.predicted in ("HIGH", "MEDIUM", "LOW")
            if r.severity in ("HIGH", "MEDIUM", "LOW"):
                assert got.severity == r.severity
            else:
                assert got.severity == got.predicted
