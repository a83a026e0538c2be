"""The CRM contact sheet export.

A contact is identified by its sheet ``row``.  Eleven input columns describe
the person; ten output columns hold what earlier refresh runs wrote.  Short
sheet rows leave trailing cells NULL; the scan pads them to ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_COLUMNS = [
    "contact_id", "email", "first_name", "last_name", "company_name", "job_title",
    "number_of_imports", "connected_data_sources", "paid_seat", "linkedin_url",
    "phone_number",
]
OUTPUT_COLUMNS = [
    "confirmed_linkedin", "job_changed", "new_company", "new_job_title",
    "last_processed_date", "new_email", "new_phone", "enrichment_status",
    "linkedin_validation_date", "ready_for_outreach",
]
CELL_COLUMNS = INPUT_COLUMNS + OUTPUT_COLUMNS
CONTACT_COLUMNS = ["row"] + CELL_COLUMNS

# The refresh may write only these cells.
WRITABLE_COLUMNS = OUTPUT_COLUMNS + ["linkedin_url"]


def contact_scan(contacts: DataFrame, start_row: int | None = None,
                 end_row: int | None = None) -> DataFrame:
    """Keep rows in ``[start_row, end_row]`` (either bound optional), NULL cells as ''.

    The row filter is a plain comparison on ``row`` and reaches the Parquet
    scan as a pushed filter.
    """
    df = contacts
    if start_row is not None:
        df = df.filter(F.col("row") >= F.lit(start_row))
    if end_row is not None:
        df = df.filter(F.col("row") <= F.lit(end_row))
    return df.select(F.col("row").cast("bigint").alias("row"),
                     *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CELL_COLUMNS])
