"""From raw documents to token files, in five stages.

Each stage is a function of (spark, docs, folder of tables) that calls one
corpus operator and applies its decision.  All but the last return the columns
of ``docs``.  ``run`` writes each stage's result as Parquet to the shared job
folder and starts the next one from there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.decontamination import benchmark_hits, text_key
from leadloom.llm.near_duplicates import near_duplicates
from leadloom.llm.quality_model import score_quality
from leadloom.llm.queries import LANGUAGE_WEIGHTS, fit_quality, tokenizer_path
from leadloom.llm.source_mixing import domain_posteriors, mix_to_targets
from leadloom.llm.tables import stored
from leadloom.llm.token_files import read_token_files, write_token_files
from leadloom.session import run_folder
from leadloom.sources.tables import read_table


#: Columns that stages read; any others are only handed on.
READ = ("doc_id", "text", "lang")
#: Most times that a document of a scarce language is repeated; more would be learnt by heart.
MOST_COPIES = 4

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def hands_on_other_columns(stage: Stage) -> Stage:
    """Rename columns that a stage doesn't read while it runs, so that none clashes with those it adds."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        names = [c if c in READ else f"_other_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), base).toDF(*docs.columns)
    return apart


@hands_on_other_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, takes for poor."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, base, "labels")), keep=others)
    return scored.filter("predicted = 1").select(*docs.columns)


@hands_on_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near-duplicates, and one of repeated rows.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, are judged each for itself.
    """
    keyed = docs.withColumn("_row", text_key("doc_id", "text"))
    groups = near_duplicates(keyed, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = (keyed.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(lowest.alias("lowest"))
            .select("lowest._row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


@hands_on_other_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    return benchmark_hits(docs, read_table(spark, base, "benchmark"), keep=others).filter("n_hit = 0").select(*docs.columns)


@hands_on_other_columns
def mix_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents of scarce languages until each has its share of the tokens; none is dropped.

    No document is repeated more than ``MOST_COPIES`` times.  Where that leaves
    a language short of its share, the gap is given as a warning.  Rows with a
    shared id get the largest number of copies among them, rows without an id
    one.
    """
    domains, posteriors = domain_posteriors(docs, "lang")
    rates = (mix_to_targets(posteriors, domains, LANGUAGE_WEIGHTS, keep_all=True, most_copies=MOST_COPIES)
             .groupBy("doc_id").agg(F.max("copies").alias("copies")))
    repeats = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return docs.join(rates, "doc_id", "left").withColumn("copies", repeats).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    path = run_folder(spark, "token-files")
    write_token_files(docs, tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_languages),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name}")
    return docs
