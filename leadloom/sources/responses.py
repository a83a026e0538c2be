"""Landed provider responses.

Each landed response carries a raw JSON payload: a bare array of records, an
object with an array under ``results`` or ``data``, a lone record, or an
envelope whose ``status`` says the job is still running.  Unnesting keeps
each record as minified JSON text in its original key order (Spark's JSON
reader returns nested values read as strings as their raw text), and uses a
variant only to test shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNNING_STATUSES = ["running", "in_progress"]


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _payload_shape(payload: Column) -> Column:
    """0 unparsable or nothing to yield, 1 array, 2 results array, 3 data array, 4 lone record."""
    v = F.try_parse_json(payload)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    status = F.lower(F.try_variant_get(v, "$.status", "string"))
    return (F.when(v.isNull(), F.lit(0))
            .when(_is_array(v), F.lit(1))
            .when(is_object & F.try_variant_get(v, "$.results", "array<variant>").isNotNull(), F.lit(2))
            .when(is_object & F.try_variant_get(v, "$.data", "array<variant>").isNotNull(), F.lit(3))
            .when(is_object & F.coalesce(status.isin(RUNNING_STATUSES), F.lit(False)), F.lit(0))
            .when(is_object, F.lit(4))
            .otherwise(F.lit(0)))


def payload_records(payload: Column, shape: Column | None = None) -> Column:
    """Array of raw JSON record texts in a payload; empty when it holds none."""
    shape = _payload_shape(payload) if shape is None else shape
    raw = F.from_json(payload, "struct<results:string,data:string>", {"mode": "PERMISSIVE"})
    empty = F.array().cast("array<string>")
    return (F.when(shape == 1, F.from_json(payload, "array<string>"))
            .when(shape == 2, F.from_json(raw["results"], "array<string>"))
            .when(shape == 3, F.from_json(raw["data"], "array<string>"))
            .when(shape == 4, F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>"))
            .otherwise(empty))


def is_running_envelope(payload: Column) -> Column:
    """Payload is an object whose status is running or in progress (any case)."""
    v = F.try_parse_json(payload)
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    status = F.lower(F.try_variant_get(v, "$.status", "string"))
    return F.coalesce(is_object & status.isin(RUNNING_STATUSES), F.lit(False))


def response_scan(responses: DataFrame) -> DataFrame:
    """One row per result record: seq, ord, provider, kind, attempt, received_at, record.

    A narrow transformation: every response explodes inside its own task, so
    the scan parallelises with the input files and never shuffles.
    """
    shaped = responses.select("seq", "provider", "kind", "attempt",
                              F.col("received_at").cast("timestamp").alias("received_at"), "request",
                              "payload", _payload_shape(F.col("payload")).alias("shape"))
    return (shaped
            .select("seq", "provider", "kind", "attempt", "received_at", "request",
                    F.posexplode(payload_records(F.col("payload"), F.col("shape"))).alias("ord", "record"))
            .filter(F.col("record").isNotNull())
            .select("seq", F.col("ord").cast("int").alias("ord"), "provider", "kind", "attempt",
                    "received_at", "record", "request"))
