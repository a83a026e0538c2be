"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds``; null ids go to fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def bounded(rows: DataFrame, by: list[str], most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each group of equal ``by`` columns, or of all rows; smaller groups are whole.

    A row's place in the sample depends only on its id, so a rerun or a retried
    task picks the same rows.
    """
    by = by or ["_all"]
    rows = rows.withColumn("_all", F.lit(1))
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
    share = F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(sizes), by).filter(share * F.col("_size") < most).drop("_size", "_all")
