"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadloom.session import run_folder


#: Writer options for rows of several megabytes: Parquet holds a row group in memory when it writes or reads one, and by
#: default looks at its size after a hundred rows only.
FEW_ROWS_AT_ONCE = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(rows: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``rows`` once as Parquet below the shared checkpoint folder and read them back.

    Later steps then start from files that outlive any executor, instead of
    computing ``rows`` again for each use.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
