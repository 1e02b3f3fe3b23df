"""SQL given as text, and chains of named transforms given as configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import columns


def bind_placeholders(sql: str, params: Mapping[str, Any]) -> str:
    """Turn ``$name`` and ``{name}`` placeholders of known parameters into named
    parameter markers (``:name``), so values are bound as literals, never spliced in as
    SQL text."""
    out = sql
    for name in sorted(params, key=len, reverse=True):
        out = re.sub(r"\$" + re.escape(name) + r"\b", f":{name}", out)
        out = out.replace("{" + name + "}", f":{name}")
    return out


def sql_transform(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL over named frames after binding its placeholders to parameter values.

    Frames are exposed to the statement as temporary views under their names.
    """
    for name, df in (frames or {}).items():
        df.createOrReplaceTempView(name)
    params = dict(params or {})
    text = bind_placeholders(sql, params)
    used = {k: v for k, v in params.items() if f":{k}" in text}
    return spark.sql(text, args=used) if used else spark.sql(text)


# Transforms that a chain may name, with keyword arguments as configuration.
TRANSFORMS: dict[str, Callable[..., DataFrame]] = {
    "filter_rows": columns.filter_rows,
    "add_missing_columns": columns.add_missing_columns,
    "rename_columns": columns.rename_columns,
    "drop_columns": columns.drop_columns,
    "select_expressions": columns.select_expressions,
    "reorder_columns": columns.reorder_columns,
}


def transform_chain(
    df: DataFrame,
    steps: Sequence[tuple[str, Mapping[str, Any]]],
    registry: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> DataFrame:
    """Apply named transforms in order, each to the previous one's output."""
    registry = dict(TRANSFORMS if registry is None else registry)
    out = df
    for name, kwargs in steps:
        if name not in registry:
            raise KeyError(f"unknown transform {name!r}")
        out = out.transform(registry[name], **dict(kwargs))
    return out
