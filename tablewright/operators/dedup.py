"""Deduplication: one row per key.

``dedup_latest`` keeps the greatest row of each key under an ordering of columns where
NULL is lowest and NaN highest (Spark's ordering).  It is an aggregate of ``max`` over a
struct, not a window: Spark aggregates partially on the map side, so a key that holds a
large share of the rows is reduced to one row per input partition before the shuffle,
and no task ever sees all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PACKED = "__latest"
# Groups of keys, by hash, that rows are counted in to find keys with very many.
KEY_PLACES = 1 << 16


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType) or isinstance(dt, T.VariantType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def as_list(keys: Sequence[str] | str | None) -> list[str]:
    """Keys may be a list or a comma-separated string."""
    if keys is None:
        return []
    if isinstance(keys, str):
        return [k.strip() for k in keys.split(",") if k.strip()]
    return list(keys)


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Keep an arbitrary row per key (NULL keys form one group)."""
    return df.dropDuplicates(as_list(keys))


def distinct_keys(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """The distinct values of the key columns (a partial + final hash aggregate)."""
    return df.select(*as_list(keys)).distinct()


def latest_struct(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Struct of the ordering columns followed by the remaining columns, for ``max``."""
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    return F.struct(*[F.col(c) for c in list(order_cols) + rest])


def dedup_latest(
    df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str
) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order_cols`` (compared in turn).

    Each ordering column compares with NULL lowest and NaN highest, so a NULL time
    loses to any time.  Remaining ties are broken by the other columns, which makes
    the result deterministic.  Key parts compare null-safely.
    """
    keys = as_list(keys)
    order_cols = as_list(order_cols)
    if not keys:
        return df
    if all(_orderable(f.dataType) for f in df.schema.fields):
        packed = F.max(latest_struct(df, keys, order_cols)).alias(_PACKED)
        out = df.groupBy(*keys).agg(packed)
        return out.select(*[F.col(k) for k in keys], f"{_PACKED}.*").select(*df.columns)
    # Columns such as maps cannot be compared; fall back to a ranked window.
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def dedup_before_write(
    df: DataFrame, keys: Sequence[str] | str | None, order_by_col: str | None = "updated_at"
) -> DataFrame:
    """No keys: unchanged.  Order column present: latest per key.  Otherwise: any row per key."""
    keys = as_list(keys)
    if not keys:
        return df
    if order_by_col and order_by_col in df.columns:
        return dedup_latest(df, keys, [order_by_col])
    return dedup_by_key(df, keys)


def _null_safe(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def late_arrivals(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str = "ingested_at",
    version_col: str = "updated_at",
    bucket_seconds: int = 3_600,
    crowded_rows: int = 1_000_000,
) -> DataFrame:
    """Rows that arrived after a newer version of the same key had already landed.

    For a row R, the earlier arrivals S of its key (``S.arrival < R.arrival``) with a
    newer version (``S.version > R.version``) give ``newer_updated_at``, their greatest
    version, and ``lag_seconds``, R's arrival minus the earliest of theirs, in whole seconds.

    The rows are shuffled once, by key.  Keys that could hold more than ``crowded_rows`` rows
    are left out of that, since each would be a single task's work: their rows are searched
    per bucket of ``bucket_seconds``, which takes several shuffles.
    """
    keys = list(keys)
    dated = df.where(F.col(version_col).isNotNull())
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_PLACES))
    counts = dated.groupBy(place.alias("place")).count()
    crowded = [r["place"] for r in counts.where(F.col("count") > crowded_rows).collect()]
    if not crowded:
        return _late_by_key(dated, keys, arrival_col, version_col)
    few = _late_by_key(dated.where(~place.isin(crowded)), keys, arrival_col, version_col)
    return few.unionByName(_late_by_bucket(dated.where(place.isin(crowded)), keys, arrival_col, version_col, bucket_seconds))


def _lag_seconds(arrival: Column, first_newer: Column) -> Column:
    return F.floor((F.unix_micros(arrival) - F.unix_micros(first_newer)) / 1_000_000).cast("bigint").alias("lag_seconds")


def _late_by_key(dated: DataFrame, keys: list[str], arr: str, ver: str) -> DataFrame:
    """``late_arrivals`` with a window over all rows of a key.

    A late row has a newer version before it, so the earliest arrival of any newer version
    is the earliest of those before it too.
    """
    before = Window.partitionBy(*keys).orderBy(F.unix_micros(arr)).rangeBetween(Window.unboundedPreceding, -1)
    newer = Window.partitionBy(*keys).orderBy(F.unix_micros(ver).desc()).rangeBetween(Window.unboundedPreceding, -1)
    late = dated.withColumn("__prior", F.max(ver).over(before)).withColumn("__first_newer", F.min(arr).over(newer))
    return late.where(F.col("__prior") > F.col(ver)).select(
        *dated.columns, F.col("__prior").alias("newer_updated_at"), _lag_seconds(F.col(arr), F.col("__first_newer"))
    )


def _late_by_bucket(df: DataFrame, keys: list[str], arr: str, ver: str, bucket_seconds: int) -> DataFrame:
    """``late_arrivals`` without a task that sees all rows of a key.

    * ``newer_updated_at``: the greatest version among arrivals strictly before R.  R is
      late exactly when that exceeds R's version.
    * The earliest such S is the first arrival instant whose greatest version exceeds
      R's version.  Those instants form a staircase (arrival and version both rising),
      found as the nearest step above R's version.

    All windows run over distinct (key, instant) or (key, version) values, partitioned by
    key and time bucket, with the maxima of earlier buckets (or the lowest step of
    higher buckets) carried in from one-row-per-bucket summaries; so neither a key with
    a large share of the rows nor many copies of one row make a task hot.
    """
    # Greatest version per key and arrival instant, and the greatest before it.
    instants = df.groupBy(*keys, arr).agg(F.max(ver).alias("__g")).withColumn(
        "__ab", F.floor(F.unix_seconds(F.col(arr)) / F.lit(bucket_seconds))
    )
    in_bucket = Window.partitionBy(*keys, "__ab").orderBy(arr).rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy(*keys).orderBy("__ab").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = instants.groupBy(*keys, "__ab").agg(F.max("__g").alias("__bmax"))
    carry = bucket_max.select(*keys, "__ab", F.max("__bmax").over(earlier_buckets).alias("__carry"))
    prior = (
        instants.withColumn("__in", F.max("__g").over(in_bucket)).alias("i")
        .join(carry.alias("c"), _null_safe("i", "c", keys + ["__ab"]), "left")
        .select(*[F.col(f"i.{k}").alias(k) for k in keys], F.col(f"i.{arr}").alias(arr), "i.__g",
                F.greatest(F.col("i.__in"), F.col("c.__carry")).alias("__prior"))
    )
    stairs = prior.where(F.col("__prior").isNull() | (F.col("__g") > F.col("__prior"))).select(
        *keys, F.col("__g").alias("__v"), F.lit(1).alias("__kind"), F.col(arr).alias("__step_at")
    )

    late = (
        df.alias("r")
        .join(prior.alias("p"), _null_safe("r", "p", keys + [arr]), "inner")
        .where(F.col("p.__prior") > F.col(f"r.{ver}"))
        .select(*[F.col(f"r.{c}").alias(c) for c in df.columns], F.col("p.__prior").alias("__prior"))
    )

    # Nearest step above each distinct late version, searched per value bucket.
    queries = late.select(*keys, F.col(ver).alias("__v")).distinct().select(
        *keys, "__v", F.lit(0).alias("__kind"), F.lit(None).cast("timestamp").alias("__step_at")
    )
    both = queries.unionByName(stairs).withColumn(
        "__vb", F.floor(F.unix_seconds(F.col("__v")) / F.lit(bucket_seconds))
    )
    downwards = (
        Window.partitionBy(*keys, "__vb")
        .orderBy(F.col("__v").desc(), F.col("__kind").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    both = both.withColumn("__near", F.last("__step_at", ignorenulls=True).over(downwards))
    lowest = both.groupBy(*keys, "__vb").agg(
        F.min_by("__step_at", F.when(F.col("__kind") == 1, F.col("__v"))).alias("__lowest")
    )
    higher_buckets = Window.partitionBy(*keys).orderBy(F.col("__vb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = lowest.select(*keys, "__vb", F.last("__lowest", ignorenulls=True).over(higher_buckets).alias("__above"))
    answers = (
        both.where(F.col("__kind") == 0).alias("q")
        .join(above.alias("a"), _null_safe("q", "a", keys + ["__vb"]), "left")
        .select(*[F.col(f"q.{k}").alias(k) for k in keys], F.col("q.__v").alias("__v"),
                F.coalesce(F.col("q.__near"), F.col("a.__above")).alias("__first_newer"))
    )
    out = late.alias("l").join(
        answers.alias("n"), _null_safe("l", "n", keys) & (F.col(f"l.{ver}") == F.col("n.__v")), "inner"
    )
    return out.select(
        *[F.col(f"l.{c}").alias(c) for c in df.columns],
        F.col("l.__prior").alias("newer_updated_at"),
        _lag_seconds(F.col(f"l.{arr}"), F.col("n.__first_newer")),
    )
