"""Table scans, whole or incremental.

Incremental reads compare against a single high-water mark.  The mark is one scalar
(read with an aggregate), and the filter is a comparison with a literal, so Spark
pushes it into the Parquet scan and skips row groups below the mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_scan(
    spark: SparkSession,
    table: str,
    format_type: str | None = None,
    options: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a whole table by catalog name, or a path when ``format_type`` is given."""
    if format_type is None:
        return spark.read.options(**(options or {})).table(table)
    reader = spark.read.format(format_type).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.load(table)


def high_water_mark(target: DataFrame, column: str, back: dt.timedelta = dt.timedelta(0)):
    """The greatest value of ``column`` in ``target`` (None when empty), less ``back``.

    A timestamp comes back as a literal made from its microseconds: as a Python value it
    would pass through the local time of the machine, which repeats an hour every autumn.
    """
    if isinstance(target.schema[column].dataType, T.TimestampType):
        micros = target.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
        return None if micros is None else F.timestamp_micros(F.lit(micros - back // dt.timedelta(microseconds=1)))
    top = target.agg(F.max(column).alias("m")).first()["m"]
    return top - back if top is not None and back else top


def incremental_scan(
    source: DataFrame,
    column: str,
    target: DataFrame | None = None,
    fallback_mark: dt.datetime | int | None = None,
    enabled: bool = True,
) -> DataFrame:
    """Rows of ``source`` strictly above the target's high-water mark on ``column``.

    Without a target the fallback mark is used; without either (or when ``enabled`` is
    false) every row is read.
    """
    if not enabled:
        return source
    mark = high_water_mark(target, column) if target is not None else fallback_mark
    if mark is None:
        return source
    return source.where(F.col(column) > F.lit(mark))


def lookback_scan(df: DataFrame, column: str, days: float) -> DataFrame:
    """Rows with ``column >= max(column) - days``: inclusive, anchored on the data."""
    cutoff = high_water_mark(df, column, dt.timedelta(days=days))
    if cutoff is None:
        return df.limit(0)
    return df.where(F.col(column) >= F.lit(cutoff))


def incremental_union(
    sources: Sequence[DataFrame | None],
    column: str,
    mark=None,
    drop_duplicates: bool = True,
) -> DataFrame:
    """Union, by column name, the rows of several sources above a mark.

    Missing sources (None) are skipped; a column a source lacks is NULL; the first
    source's columns come first.  With ``drop_duplicates`` exact repeats are removed.
    """
    frames = [s for s in sources if s is not None]
    if not frames:
        raise ValueError("no sources to read")
    if mark is not None:
        frames = [f.where(F.col(column) > F.lit(mark)) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct() if drop_duplicates else out
