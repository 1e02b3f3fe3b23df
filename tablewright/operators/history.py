"""Type-2 history (slowly changing dimension) as DataFrame operations.

A history row is a version: key, tracked attributes, ``valid_from``, ``valid_to`` and
``is_current``.  Intervals are half-open and adjoin: a version ends where the next one
starts.  A change that restates the current version opens nothing, and changes not
later than the key's current ``valid_from`` are ignored (a NULL ``valid_from`` counts as
the distant past), so applying the same batch twice changes nothing and applying a feed
day by day gives the same history as applying it at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.dedup import as_list, dedup_latest


def initial_history(
    current: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
) -> DataFrame:
    """One open version per row of a current-state table, with unknown start."""
    return current.select(
        *[F.col(c) for c in list(keys) + list(tracked)],
        F.lit(None).cast("timestamp").alias(valid_from),
        F.lit(None).cast("timestamp").alias(valid_to),
        F.lit(True).alias(is_current),
    )


def reduce_changes(
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    tie_break: Sequence[str] = ("updated_at",),
) -> DataFrame:
    """One change per key and ``valid_from``: greatest tie-break columns, then greatest
    tracked values in column order (NULL lowest)."""
    cols = list(keys) + list(tracked) + [valid_from] + [c for c in tie_break if c in changes.columns]
    reduced = dedup_latest(
        changes.select(*cols),
        list(keys) + [valid_from],
        [c for c in tie_break if c in changes.columns] + list(tracked),
    )
    return reduced.select(*keys, *tracked, valid_from)


def scd2_merge(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] | str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
    tie_break: Sequence[str] = ("updated_at",),
    bucket_seconds: int | None = 86_400,
) -> DataFrame:
    """Apply a batch of changes to a history table and return the history afterwards.

    Closed versions pass through untouched.  Per key, the current version and the
    batch's accepted changes are walked in ``valid_from`` order; a change equal
    (null-safely) in every tracked column to the version before it is dropped, and each
    remaining version is closed by the start of the next.

    The walk never puts all versions of one key on one task: rows are windowed per key
    and ``valid_from`` bucket (a day by default), and the row before a bucket and the
    first version after it come from per-bucket summaries (one row per key and bucket)
    carried across buckets with a window over those summaries.  A batch that is small enough
    for one task is merged several times faster with ``bucket_seconds=None``, which walks all
    of a key's rows in one window; the result is the same.
    """
    keys = as_list(keys)
    tracked = list(tracked)
    cols = keys + tracked
    batch = reduce_changes(changes, keys, tracked, valid_from, tie_break)

    current = history.where(F.col(is_current))
    closed = history.where(~F.col(is_current))

    marks = current.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(valid_from).alias("__cur_from"),
        F.lit(True).alias("__has_cur"),
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys])
    accepted = (
        batch.join(marks, on=cond, how="left")
        .where(
            F.col("__has_cur").isNull()
            | (F.col(valid_from).isNotNull() & F.col("__cur_from").isNull())
            | (F.col(valid_from) > F.col("__cur_from"))
        )
        .select(*cols, valid_from, F.lit(1).alias("__src"))
    )
    seq = current.select(*cols, valid_from, F.lit(0).alias("__src")).unionByName(accepted)
    if bucket_seconds is None:
        versions = _walk_keys(seq, keys, tracked, valid_from, valid_to, is_current)
        return closed.select(*cols, valid_from, valid_to, is_current).unionByName(versions)
    seq = seq.withColumn(
        "__b",
        F.when(F.col(valid_from).isNull(), F.lit(_BEFORE_ALL)).otherwise(
            F.floor(F.unix_seconds(F.col(valid_from)) / F.lit(bucket_seconds))
        ).cast("bigint"),
    )
    part = keys + ["__b"]
    position = F.struct(F.col(valid_from), F.col("__src"))
    in_bucket = Window.partitionBy(*part).orderBy(F.col(valid_from).asc_nulls_first(), F.col("__src"))
    by_bucket = Window.partitionBy(*keys).orderBy("__b")

    def carried(frame: DataFrame, summary: DataFrame) -> DataFrame:
        on = [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in part]
        picked = [F.col(f"r.{c}").alias(c) for c in frame.columns]
        extra = [F.col(f"c.{c}").alias(c) for c in summary.columns if c not in part]
        return frame.alias("r").join(summary.alias("c"), on, "left").select(*picked, *extra)

    # The last row of each bucket, handed to the next bucket of the key.
    last_rows = seq.groupBy(*part).agg(F.max_by(F.struct(*tracked), position).alias("__last"))
    before = last_rows.select(
        *part,
        F.lag("__last").over(by_bucket).alias("__carry_prev"),
        F.lag(F.lit(1)).over(by_bucket).isNotNull().alias("__carry_has_prev"),
    )
    walked = carried(seq, before)
    has_prev_in = F.lag(F.lit(1)).over(in_bucket).isNotNull()
    same = F.lit(True)
    for c in tracked:
        prev = F.when(has_prev_in, F.lag(F.col(c)).over(in_bucket)).otherwise(F.col("__carry_prev")[c])
        same = same & prev.eqNullSafe(F.col(c))
    has_prev = has_prev_in | F.coalesce(F.col("__carry_has_prev"), F.lit(False))
    kept = walked.withColumn("__repeat", has_prev & same).where((F.col("__src") == 0) | ~F.col("__repeat"))
    kept = kept.select(*cols, valid_from, "__src", "__b")

    # The first kept version of each bucket, handed to the previous bucket of the key.
    first_rows = kept.groupBy(*part).agg(F.min_by(F.col(valid_from), position).alias("__first_from"))
    after = first_rows.select(
        *part,
        F.lead("__first_from").over(by_bucket).alias("__carry_next"),
        F.lead(F.lit(1)).over(by_bucket).isNotNull().alias("__carry_has_next"),
    )
    linked = carried(kept, after)
    has_next_in = F.lead(F.lit(1)).over(in_bucket).isNotNull()
    versions = linked.select(
        *cols,
        valid_from,
        F.when(has_next_in, F.lead(F.col(valid_from)).over(in_bucket)).otherwise(F.col("__carry_next")).alias(valid_to),
        (~has_next_in & ~F.coalesce(F.col("__carry_has_next"), F.lit(False))).alias(is_current),
    )
    return closed.select(*cols, valid_from, valid_to, is_current).unionByName(versions)


def _walk_keys(
    seq: DataFrame, keys: list[str], tracked: list[str], valid_from: str, valid_to: str, is_current: str
) -> DataFrame:
    """The versions of each key that stay, linked, from its current version and accepted changes."""
    by_key = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc_nulls_first(), F.col("__src"))
    values = F.struct(*tracked)
    kept = seq.withColumn("__repeat", F.lag(values).over(by_key).eqNullSafe(values)).where((F.col("__src") == 0) | ~F.col("__repeat"))
    return kept.select(
        *keys, *tracked, valid_from,
        F.lead(valid_from).over(by_key).alias(valid_to),
        F.lead(F.lit(1)).over(by_key).isNull().alias(is_current),
    )


# Bucket of versions without a start (the distant past), before every real bucket.
_BEFORE_ALL = -(2**62)


def check_history(history: DataFrame, keys: Sequence[str], valid_from: str = "valid_from",
                  valid_to: str = "valid_to", is_current: str = "is_current") -> DataFrame:
    """Violations of the history laws per key: current-row count other than one, or a
    version whose end is not the next version's start."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc_nulls_first())
    gaps = history.withColumn("__next", F.lead(valid_from).over(order)).where(
        ~F.col(valid_to).eqNullSafe(F.col("__next"))
    )
    currents = history.groupBy(*keys).agg(F.count_if(F.col(is_current)).alias("__n")).where("__n <> 1")
    return gaps.select(*keys).withColumn("problem", F.lit("gap")).unionByName(
        currents.select(*keys).withColumn("problem", F.lit("current_rows"))
    )
