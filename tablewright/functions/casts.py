"""Type conversions that never fail a job on one bad value.

Spark runs with ANSI mode on, where a bad cast throws.  Loading code wants a NULL
instead, so these helpers use ``try_cast`` / ``try_to_date`` unless told otherwise.
All of them build one ``select`` so Catalyst collapses them into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_schema(df: DataFrame, ddl: str) -> T.StructType:
    """Parse a DDL string such as ``"a string, b decimal(18,4)"`` into a ``StructType``."""
    return df.sparkSession.createDataFrame([], ddl).schema


def _cast(c: Column, data_type: T.DataType | str, safe: bool) -> Column:
    return c.try_cast(data_type) if safe else c.cast(data_type)


def cast_column(df: DataFrame, column: str, data_type: T.DataType | str, safe: bool = False) -> DataFrame:
    """Cast one column in place."""
    return df.withColumn(column, _cast(F.col(column), data_type, safe))


def cast_to_schema(
    df: DataFrame, ddl: str | T.StructType, select_target_columns: bool = False, safe: bool = True
) -> DataFrame:
    """Cast the columns named in a schema; optionally keep exactly those columns, in order.

    A value that does not fit its type becomes NULL (``safe``).  Keeping the target
    columns fails when one of them is missing from the input.
    """
    schema = ddl if isinstance(ddl, T.StructType) else parse_schema(df, ddl)
    wanted = {f.name: f.dataType for f in schema.fields}
    if select_target_columns:
        missing = [n for n in wanted if n not in df.columns]
        if missing:
            raise ValueError(f"declared columns missing from the input: {missing}")
        return df.select(*[_cast(F.col(n), t, safe).alias(n) for n, t in wanted.items()])
    return df.select(
        *[_cast(F.col(c), wanted[c], safe).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def cast_date_columns(df: DataFrame, marker: str = "_date") -> DataFrame:
    """Cast to date every column whose name contains ``marker`` (case-sensitive).

    Timestamps give their calendar date in the session time zone; text is parsed as a
    date or date-time and becomes NULL when it does not parse.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if marker in field.name:
            if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                c = F.to_date(c)
            elif isinstance(field.dataType, T.StringType):
                c = F.try_to_date(c)
            else:
                c = c.try_cast(T.DateType())
        out.append(c.alias(field.name))
    return df.select(*out)


def cast_timestamp_columns(
    df: DataFrame, timestamp_type: str = "timestamp_ntz", columns: Iterable[str] | None = None
) -> DataFrame:
    """Cast all (or the listed) columns of type ``timestamp`` to ``timestamp_type``.

    ``timestamp_type`` is a type name such as ``timestamp_ntz``; the conversion uses
    the session time zone.
    """
    chosen = None if columns is None else set(columns)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType) and (chosen is None or field.name in chosen):
            c = c.cast(timestamp_type)
        out.append(c.alias(field.name))
    return df.select(*out)


def decimal_to_bigint(df: DataFrame) -> DataFrame:
    """Cast every ``decimal(38,0)`` column to ``bigint``; values out of range become NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dt = field.dataType
        if isinstance(dt, T.DecimalType) and dt.precision == 38 and dt.scale == 0:
            c = c.try_cast(T.LongType())
        out.append(c.alias(field.name))
    return df.select(*out)


def regex_replace(df: DataFrame, column: str, pattern: str, replacement: str) -> DataFrame:
    """Cast a column to text and replace every regular-expression match."""
    return df.withColumn(column, F.regexp_replace(F.col(column).cast("string"), pattern, replacement))
