"""Helpers shared by the query modules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, column: str) -> _dt.date | None:
    """The newest date in a column: the run date of a job over landed data.

    One aggregate value reaches the driver; the scan itself stays distributed.
    """
    got = df.agg(F.max(F.to_date(F.col(column))).alias("d")).first()
    return None if got is None else got["d"]


#: Table expressions that unnest responses to records, for the SQL statements of several queries.
UNNEST_RESPONSES_SQL = """
r AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS t FROM responses),
s AS (
  SELECT *, CASE
    WHEN t = 'ARRAY' THEN json_extract(payload, '$[*]')
    WHEN t = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY' THEN json_extract(payload, '$.results[*]')
    WHEN t = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data[*]')
    WHEN t = 'OBJECT' AND coalesce(lower(json_extract_string(payload, '$.status')) IN ('running', 'in_progress'), false)
      THEN CAST([] AS JSON[])
    WHEN t = 'OBJECT' THEN [json(payload)]
    ELSE CAST([] AS JSON[]) END AS recs
  FROM r),
u AS (SELECT seq, provider, kind, attempt, received_at, request, unnest(recs) AS rec,
             CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS ord FROM s)
"""
