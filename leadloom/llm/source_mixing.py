"""Rates at which documents enter a mixture whose domains have target weights.

Documents belong to domains softly: a classifier fitted on labelled rows gives
each document a probability for each domain.  Projected gradient descent then
finds non-negative document rates for which the expected tokens of each domain
match its target, starting from one copy of everything, so that rates change
no more than needed.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.samples import bounded
from leadloom.llm.tables import stored


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), ""), F.array().cast("array<string>"))


def domain_posteriors(documents: DataFrame, label: str, rows_per_domain: int = 1_000, buckets: int = 4096,
                      doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], DataFrame]:
    """(domains, rows of doc_id, n_tokens and ``posterior``, a probability for each domain).

    Logistic regression over hashed words, fitted on at most about
    ``rows_per_domain`` rows of each non-null ``label``.  Tokens are words
    split at ASCII white space; a null text has none.  With a single domain
    every posterior is 1; without any the list of domains is empty.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("domain"), _words(F.col(text)).alias("words"))
    tokens = F.size("words").cast("long").alias("n_tokens")
    sample = stored(bounded(rows.filter("domain is not null"), ["domain"], rows_per_domain), "labelled-sample")
    domains = sorted(r["domain"] for r in sample.select("domain").distinct().collect())
    if len(domains) < 2:
        return domains, rows.select("doc_id", tokens, F.array(*[F.lit(1.0)] * len(domains)).alias("posterior"))
    steps = [HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets),
             Normalizer(inputCol="counts", outputCol="features")]
    index = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc")
    fitted = Pipeline(stages=[*steps, index, LogisticRegression(maxIter=40, regParam=1e-4)]).fit(sample)
    for stage in (*fitted.stages[:2], fitted.stages[3]):
        rows = stage.transform(rows)
    return domains, rows.select("doc_id", tokens, vector_to_array("probability").alias("posterior"))


#: Steps after which the rates reached are written down, so that a pass takes no more than these at once.
STEPS_AT_ONCE = 60


def _rate(steps: list[np.ndarray], least: float, most: float) -> Column:
    """A document's ``rate`` after the given further gradient steps, each a number for each domain."""
    if not steps:
        return F.col("rate")
    taken = F.array(*[F.array(*[F.lit(float(v)) for v in step]) for step in steps])
    pull = lambda step: F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(taken, F.col("rate"), lambda w, step: F.least(F.lit(float(most)), F.greatest(F.lit(float(least)), w - pull(step))))


def mix_to_targets(posteriors: DataFrame, domains: list[str], targets: dict[str, float], keep_all: bool = False,
                   tolerance: float = 1e-3, most_copies: float = math.inf) -> DataFrame:
    """``posteriors`` with ``rate``, ``copies`` and ``gap``, so that expected domain tokens match ``targets``.

    ``targets`` are weights, scaled to 1; a domain without one is to have no
    tokens.  The mixture has as many tokens as the documents, or with
    ``keep_all``, where no rate falls below 1, as few as the scarcest domain
    allows.  Steps end when every domain is within ``tolerance`` of the total,
    or when they bring the domains no closer, as where no document is clearly
    of a wanted domain.  ``gap``, the same in all rows, is the share of the total
    by which the worst domain then misses its target; over ``tolerance`` it is
    also given as a warning.
    No rate exceeds ``most_copies``, so a scarce domain may miss its target by a gap.
    A target for a domain without documents cannot be met and is left out.
    ``copies`` is the rate, rounded up or down by chance with the id as seed.
    Only one sum for each domain reaches the driver in a step.
    """
    weighed = stored(posteriors.withColumn("rate", F.lit(1.0)), "posteriors")
    least = 1.0 if keep_all else 0.0

    def expected(rate: Column) -> np.ndarray:
        sums = [F.sum(rate * F.col("n_tokens") * F.col("posterior")[k]) for k in range(len(domains))]
        return np.array([v or 0.0 for v in weighed.select(*sums).first()]) if domains else np.zeros(0)

    now = expected(F.col("rate"))
    want = np.array([targets.get(d, 0.0) for d in domains]) * (now > 0)
    steps: list[np.ndarray] = []
    gap = 0.0
    if want.sum() > 0:
        want = want / want.sum()
        total = (now[want > 0] / want[want > 0]).max() if keep_all else now.sum()
        scale = np.maximum(now, 1e-9)
        over, before = now - want * total, np.inf
        # The steps descend on this distance, which never rises; a single domain's gap may for a while.
        distance = lambda: float(np.sqrt((over ** 2 / scale).sum() / total))
        while (gap := np.abs(over).max() / total) > tolerance and before - distance() > tolerance / 1000:
            before = distance()
            if len(steps) == STEPS_AT_ONCE:
                weighed, steps = stored(weighed.withColumn("rate", _rate(steps, least, most_copies)), "posteriors"), []
            steps.append(over / scale)
            over = expected(_rate(steps, least, most_copies)) - want * total
        if gap > tolerance:
            warnings.warn(f"the mixture misses its targets by up to {gap:.2%} of its tokens", stacklevel=2)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (weighed.withColumn("rate", _rate(steps, least, most_copies))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).withColumn("gap", F.lit(float(gap))))
