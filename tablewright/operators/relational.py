"""Joins and unions by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join on named columns; Spark picks the strategy (broadcast, hash or sort-merge)."""
    return left.join(right, on=on if isinstance(on, str) else list(on), how=how)


def union_by_name(first: DataFrame, second: DataFrame, allow_missing_columns: bool = False) -> DataFrame:
    """Union by column name keeping duplicates; the first input's columns come first."""
    return first.unionByName(second, allowMissingColumns=allow_missing_columns)
