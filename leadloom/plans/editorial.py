"""Editorial queries over the document corpus.

Each document is checked as an article: sentence rhythm, and word and proof
counts with keyword density.  Keywords are the most frequent long words of
each document's source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import editorial as ops
from ..session import run_folder
from ..sources.tables import read_table


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text", "source")


def run_sentence_rhythm(spark: SparkSession, base: str) -> DataFrame:
    return ops.sentence_rhythm(_documents(spark, base))


def run_article_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Keywords are written first, so that Spark knows their size before it plans the join: a small table is
    broadcast, and the texts stay where they are."""
    docs, path = _documents(spark, base), run_folder(spark, "keywords")
    ops.top_keywords(docs).write.parquet(path)
    return ops.article_metrics(docs, spark.read.parquet(path))
