"""Reading the landed tables.

Every table is one Parquet dataset named after the table under a base folder.
Reading is lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``.

    The tables' times and dates are in UTC, so the session is set to it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base, name))


def stream_path(base: str, name: str) -> str:
    """Path a file stream watches for table ``name``.

    A file stream needs a folder or a pattern; the pattern form below matches
    exactly the table's own entry, whether that is one file or a folder of
    part files, and new files landing in such a folder are picked up.
    """
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a file stream with the table's schema."""
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base, name))
