"""Landed forecast payloads: one JSON document per row, flattened to one row per point.

A payload looks like ``{"curve", "issued", "tag", "frequency", "points": [[epoch_ms,
value|null], ...]}``.  Parsing is JVM-side, and flattening is an ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "struct<curve:string, issued:string, tag:string, frequency:string, points:array<array<double>>>"


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON document and nothing else.

    Spark's readers stop where a document ends, whatever follows.  Only a text that is a
    single document fits both into an array and into an object.
    """
    fits = lambda start, end: F.get_json_object(F.concat(F.lit(start), text, F.lit(end)), "$").isNotNull()
    return F.coalesce(fits("[", "]") & fits('{"only":', "}"), F.lit(False))


def with_validity(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_valid_json``: whether the payload text parses as JSON."""
    return payloads.withColumn("_valid_json", is_json(F.col(payload_col)))


def flatten_points(
    payloads: DataFrame,
    payload_col: str = "payload",
    keep: tuple[str, ...] = ("payload_id", "tag", "issued_at", "curve_name"),
) -> DataFrame:
    """One row per point of every payload that parses: the ``keep`` columns, then
    ``value_at`` (the point's instant) and ``value`` (NULL when null).

    Payloads that do not parse, or have no points, give no rows.
    """
    valid = payloads.where(is_json(F.col(payload_col)))
    parsed = valid.select(*keep, F.from_json(F.col(payload_col), PAYLOAD_SCHEMA).alias("__p"))
    points = parsed.select(*keep, F.explode("__p.points").alias("__pt"))
    return points.select(
        *keep,
        F.timestamp_millis(F.try_element_at("__pt", F.lit(1)).cast("bigint")).alias("value_at"),
        F.try_element_at("__pt", F.lit(2)).alias("value"),
    )


def invalid_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Payloads whose text is not valid JSON."""
    return payloads.where(~is_json(F.col(payload_col)))
