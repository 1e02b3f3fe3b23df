"""Surrogate keys.

The default key is deterministic: 60 bits of the MD5 of the key columns, each encoded
with a NULL marker or its length before its text, so NULL differs from empty text and
moving characters between columns changes the key.  Timestamps are encoded as epoch
microseconds so the key does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_BITS = 60


def _encoded(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.TimestampType):
        text = F.unix_micros(c).cast("string")
    elif isinstance(dt, T.StringType):
        text = c
    elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def hash_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """A deterministic bigint in ``[0, 2**60)`` from the values of ``columns``."""
    if not columns:
        raise ValueError("a surrogate key needs at least one column")
    digest = F.md5(F.concat_ws("|", *[_encoded(df, c) for c in columns]))
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("bigint")


def surrogate_key(
    df: DataFrame, columns: Sequence[str], key_col: str = "abs_hash_value", random: bool = False
) -> DataFrame:
    """Add a surrogate key column.

    ``random=True`` gives a fresh key on every run (hash of the values and a UUID),
    for callers that want run-unique rather than reproducible keys.
    """
    if not columns:
        raise ValueError("a surrogate key needs at least one column")
    if random:
        salted = F.xxhash64(*[F.col(c) for c in columns], F.uuid())
        key = F.pmod(salted, F.lit(1 << KEY_BITS))
    else:
        key = hash_key(df, columns)
    return df.withColumn(key_col, key)
