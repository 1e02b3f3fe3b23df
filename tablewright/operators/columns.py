"""Projections, filters and renames driven by names and SQL text.

These take configuration as plain strings so jobs can be described in data; all of them
stay declarative, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_column(df: DataFrame, select_statement: str) -> DataFrame:
    """Select one column by name or star pattern, such as ``s.*``."""
    return df.select(select_statement)


def select_expressions(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Project SQL expressions."""
    return df.selectExpr(*output_cols)


def reorder_columns(df: DataFrame, output_cols: Sequence[str] | str) -> DataFrame:
    """Order columns by name; a single comma-separated string is split into names."""
    if isinstance(output_cols, str):
        output_cols = [output_cols]
    if len(output_cols) == 1:
        output_cols = [c.strip() for c in output_cols[0].split(",") if c.strip()]
    return df.select(*[F.col(c) for c in output_cols])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns; unknown names are ignored."""
    return df.drop(*list(columns))


def add_missing_columns(df: DataFrame, column_definitions: Mapping[str, str]) -> DataFrame:
    """Add SQL-defined columns in order, skipping names that already exist.

    Later definitions may refer to earlier ones.
    """
    out = df
    for name, sql in column_definitions.items():
        if name not in out.columns:
            out = out.withColumn(name, F.expr(sql))
    return out


def filter_rows(df: DataFrame, predicate: str | None) -> DataFrame:
    """Keep rows where a SQL predicate is true; a blank predicate keeps every row."""
    if predicate is None or not predicate.strip():
        return df
    return df.where(F.expr(predicate))


def alias_relation(df: DataFrame, alias: str) -> DataFrame:
    return df.alias(alias)


def rename_columns(
    df: DataFrame,
    input_col: str | None = None,
    output_col: str | None = None,
    rename_map: Mapping[str, str] | str | None = None,
) -> DataFrame:
    """Rename one pair, or by a mapping (JSON text allowed), which wins over the pair.

    Renames chain in order; missing columns are ignored.
    """
    if isinstance(rename_map, str):
        rename_map = json.loads(rename_map)
    if not rename_map:
        rename_map = {input_col: output_col} if input_col and output_col else {}
    out = df
    for old, new in rename_map.items():
        if old in out.columns:
            out = out.withColumnRenamed(old, new)
    return out
