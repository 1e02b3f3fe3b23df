"""Literal value lookups, compiled to one map-literal expression."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(column: Column, mapping: Mapping[str, str | None]) -> Column:
    """Look ``column`` up in ``mapping``; unmapped values and values mapped to NULL pass through."""
    if not mapping:
        return column
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast("string")]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), column), column)


def map_values(
    df: DataFrame, input_col: str, output_col: str, mapping: Mapping[str, str | None] | str
) -> DataFrame:
    """Add ``output_col`` holding the looked-up value of ``input_col``.

    ``mapping`` may be given as JSON text.
    """
    if isinstance(mapping, str):
        mapping = json.loads(mapping)
    return df.withColumn(output_col, lookup(F.col(input_col), mapping))
