"""Competitor outage monitoring over scanned issue mentions.

Mentions are assigned to connectors by keyword with a narrow array filter
(no join), screened to a recent window and to first-hand sources,
corroborated by the number of independent source types, reduced to issues
not reported before, and ranked per connector for the report.  A connector
can hold a large share of all mentions, so report positions come from one
range-partitioned sort instead of a window per connector.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordering import global_position

# Connectors watched by default; each is its own keyword.
DEFAULT_CONNECTORS = ["Ledgerline", "Quorabooks", "Vantastore", "Plexicloud", "Orbitpay",
                      "Tessellate CRM", "Northwind ERP"]
# Source types that describe products rather than report incidents.
EXCLUDED_SOURCE_TYPES = ["docs", "release_notes", "tutorial", "blog"]
SEVERITY_ORDER = ["HIGH", "MEDIUM", "LOW"]
DEFAULT_DAYS_BACK = 60


def severity_rank(c: Column) -> Column:
    return (F.when(c == "HIGH", F.lit(1)).when(c == "MEDIUM", F.lit(2)).when(c == "LOW", F.lit(3)))


def _connector_table(connectors: Sequence[str] | Sequence[tuple[str, str]]) -> Column:
    pairs = [(c, c) if isinstance(c, str) else tuple(c) for c in connectors]
    return F.array(*[F.struct(F.lit(name).alias("connector"), F.lit(kw.lower()).alias("keyword"))
                     for name, kw in pairs])


def issue_screen(mentions: DataFrame, as_of: _dt.date, days_back: int = DEFAULT_DAYS_BACK,
                 connectors: Sequence = tuple(DEFAULT_CONNECTORS), keep_columns: bool = False) -> DataFrame:
    """One row per kept mention and connector it names.

    ``connectors`` holds names (their own keyword) or (name, keyword) pairs.
    """
    if not 2 <= days_back <= 60:
        raise ValueError("days_back must lie between 2 and 60")
    as_of_c = F.lit(as_of).cast("date")
    text = F.lower(F.concat(F.col("title"), F.lit(" "), F.col("description")))
    kept = mentions.filter(F.col("issue_date").isNotNull()
                           & (F.col("issue_date") >= F.date_sub(as_of_c, days_back))
                           & (F.col("issue_date") <= as_of_c)
                           & ~F.col("source_type").isin(EXCLUDED_SOURCE_TYPES))
    hits = F.filter(_connector_table(connectors), lambda c: F.contains(text, c["keyword"]))
    out = kept.withColumn("__c", F.explode(hits)).withColumn("connector", F.col("__c.connector")).drop("__c")
    if keep_columns:
        return out
    return out.select("mention_id", "connector", "issue_date", "url", "source_type")


def issue_corroborate(mentions: DataFrame) -> DataFrame:
    """Per issue (lower-trimmed title, issue date): sources, mentions, the
    strongest label, and severity with HIGH kept only for 2+ source types."""
    ranked = mentions.filter(F.col("issue_date").isNotNull()).select(
        F.lower(F.trim(F.col("title"))).alias("title_key"), "issue_date", "source_type",
        severity_rank(F.col("severity")).alias("__r"))
    agg = (ranked.groupBy("title_key", "issue_date")
           .agg(F.count_distinct("source_type").alias("n_sources"),
                F.count(F.lit(1)).alias("n_mentions"),
                F.min("__r").alias("__best")))
    labelled = (F.when(F.col("__best") == 1, F.lit("HIGH")).when(F.col("__best") == 2, F.lit("MEDIUM"))
                .when(F.col("__best") == 3, F.lit("LOW")))
    return agg.select(
        "title_key", "issue_date", F.col("n_sources").cast("bigint").alias("n_sources"),
        F.col("n_mentions").cast("bigint").alias("n_mentions"), labelled.alias("labelled"),
        F.when((labelled == "HIGH") & (F.col("n_sources") < 2), F.lit("MEDIUM")).otherwise(labelled)
        .alias("severity"))


def issue_report(screened: DataFrame) -> DataFrame:
    """Rank labelled screened mentions per connector: HIGH first, then newest
    issue date, then lowest mention id.

    ``screened`` carries connector, mention_id, issue_date, severity,
    source_type, url and title.
    """
    rows = screened.filter(severity_rank(F.col("severity")).isNotNull()).select(
        "connector", "mention_id", "issue_date", "severity", "source_type", "url", "title",
        severity_rank(F.col("severity")).alias("__sev"))
    order = [F.col("connector"), F.col("__sev"), F.col("issue_date").desc(), F.col("mention_id")]
    placed = global_position(rows, order, "__g")
    # One row per connector; the offsets table is bounded by the connector list.
    firsts = placed.groupBy("connector").agg(F.min("__g").alias("__first"))
    return (placed.join(F.broadcast(firsts), "connector")
            .select("connector", (F.col("__g") - F.col("__first") + 1).cast("bigint").alias("position"),
                    "mention_id", "issue_date", "severity", "source_type", "url", "title"))


def issue_new_only(mentions: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New issues and the extended seen set.

    Identity is (url, issue_date), NULL dates equal to each other.  The
    earliest mention (found_at, mention_id) of each identity not in ``seen``
    is new.  The next seen set is ``seen`` plus the new identities.
    """
    firsts = (mentions.groupBy("url", "issue_date")
              .agg(F.min_by(F.col("mention_id"), F.struct("found_at", "mention_id")).alias("mention_id")))
    s = seen.select(F.col("url").alias("__su"), F.col("issue_date").alias("__sd"))
    new = (firsts.join(s, (firsts["url"] == s["__su"]) & firsts["issue_date"].eqNullSafe(s["__sd"]), "left_anti")
           .select("mention_id", "url", "issue_date"))
    next_seen = seen.select("url", "issue_date").unionByName(new.select("url", "issue_date"))
    return new, next_seen


def issue_severity_learn(mentions: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0,
                         seed: int = 7) -> tuple[DataFrame, object]:
    """Learn severity from the analyst-labelled mentions and label the rest.

    A multinomial naive Bayes model over hashed words of the title,
    description, error type and source type, trained with Spark ML on the
    labelled rows (training is distributed: one pass of per-class counts).
    Returns (mention_id, labelled, predicted, severity) for every mention,
    where severity keeps the analyst label when present, and the fitted
    pipeline model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    text = F.lower(F.concat_ws(" ", F.col("title"), F.col("description"),
                               F.concat(F.lit("err_"), F.coalesce(F.col("error_type"), F.lit("none"))),
                               F.concat(F.lit("src_"), F.coalesce(F.col("source_type"), F.lit("none")))))
    data = mentions.select("mention_id", F.col("severity").alias("labelled"), text.alias("__text"))
    train = data.filter(F.col("labelled").isin(SEVERITY_ORDER))
    indexer = StringIndexer(inputCol="labelled", outputCol="__label", handleInvalid="skip").fit(train)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="__text", outputCol="__tok", pattern=r"[^\p{L}\p{N}_]+"),
        HashingTF(inputCol="__tok", outputCol="__tf", numFeatures=num_features),
        indexer,
        NaiveBayes(featuresCol="__tf", labelCol="__label", predictionCol="__pred",
                   smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="__pred", outputCol="predicted", labels=indexer.labels),
    ])
    model = pipe.fit(train)
    scored = model.stages[-1].transform(
        model.stages[-2].transform(model.stages[1].transform(model.stages[0].transform(data))))
    out = scored.select("mention_id", "labelled", "predicted",
                        F.coalesce(F.when(F.col("labelled").isin(SEVERITY_ORDER), F.col("labelled")),
                                   F.col("predicted")).alias("severity"))
    return out, model


EMISSION_SCHEMA = T.StructType([
    T.StructField("mention_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("found_at", T.TimestampType()),
])


def _walk_sorted(lookback_us: int):
    """Scan rows sorted by identity and time; a ``seed`` row is an identity's last emission before these rows."""
    def run(batches):
        key, last = None, None
        for pdf in batches:
            picked = []
            for i, (url, day, us, seed) in enumerate(zip(pdf["url"], pdf["__d"], pdf["__us"], pdf["seed"])):
                if (url, day) != key:
                    key, last = (url, day), None
                if seed:
                    last = us
                elif last is None or us - last > lookback_us:
                    picked.append(i)
                    last = us
            yield pdf.iloc[picked][["mention_id", "url", "issue_date", "found_at"]]
    return run


def issue_stream_dedup_batch(mentions: DataFrame, lookback_days: int = DEFAULT_DAYS_BACK,
                             emitted: DataFrame | None = None) -> DataFrame:
    """Batch form of the streaming new-issue filter: per (url, issue_date),
    the earliest mention, then each mention more than ``lookback_days`` after
    the previous emission.

    ``emitted`` holds (url, issue_date, found_at) of mentions emitted before
    these; the last one of each identity counts.

    Rows are partitioned by identity and sorted within partitions, then
    walked in Arrow batches; a task holds one identity's last emission time,
    however many mentions the identity has.
    """
    staged = mentions.select("mention_id", "url", "issue_date", F.col("found_at").cast("timestamp").alias("found_at"),
                             F.lit(False).alias("seed"))
    if emitted is not None:
        staged = staged.unionByName(
            emitted.groupBy("url", "issue_date").agg(F.max("found_at").alias("found_at"))
            .withColumns({"mention_id": F.lit(0).cast("bigint"), "seed": F.lit(True)}))
    staged = (staged.withColumn("__us", F.unix_micros("found_at"))
              .withColumn("__d", F.coalesce(F.col("issue_date").cast("string"), F.lit("")))
              .repartition("url", "issue_date")
              .sortWithinPartitions("url", "__d", F.col("seed").desc(), "__us", "mention_id"))
    return staged.mapInPandas(_walk_sorted(lookback_days * 86_400_000_000), EMISSION_SCHEMA)
