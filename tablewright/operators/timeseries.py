"""Time-series operators: frequency lists, load ranges, time blocks and gap filling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_frequency(df: DataFrame, key: str = "curve_name", frequency: str = "frequency") -> DataFrame:
    """Each series' frequency labels as a table (one row per distinct pair)."""
    return df.select(key, frequency).distinct()


def split_time_ranges(
    df: DataFrame,
    start_col: str,
    end_col: str,
    width_days_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cut each row's ``[start, end)`` range into adjoining blocks of a width in days.

    Block k starts at ``start + k*w`` and ends at the earlier of ``start + (k+1)*w`` and
    ``end``; blocks continue while they start before ``end``, so none is empty.
    ``delta_days`` is the block length in days; ``write_mode`` is ``overwrite`` for
    block 0 and ``append`` after.  Rows without a valid range or width give no rows.
    """
    start_us = F.unix_micros(F.col(start_col))
    end_us = F.unix_micros(F.col(end_col))
    width_us = F.col(width_days_col) * F.lit(86_400_000_000)
    n_blocks = F.ceil((end_us - start_us) / width_us).cast("int")
    valid = df.where(
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
        & (F.col(end_col) > F.col(start_col)) & (F.col(width_days_col) > 0)
    )
    blocks = valid.select(
        *keep, start_col, end_col, width_days_col,
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block_num"),
    )
    b_start = F.floor(F.unix_micros(F.col(start_col)) + F.col("block_num") * width_us).cast("bigint")
    b_end = F.least(
        F.floor(F.unix_micros(F.col(start_col)) + (F.col("block_num") + 1) * width_us).cast("bigint"),
        F.unix_micros(F.col(end_col)),
    )
    out = blocks.select(
        *keep,
        F.col("block_num").cast("int").alias("block_num"),
        F.timestamp_micros(b_start).alias("start_time"),
        F.timestamp_micros(b_end).alias("end_time"),
        ((b_end - b_start) / F.lit(86_400_000_000)).alias("delta_days"),
        F.when(F.col("block_num") == 0, F.lit("overwrite")).otherwise(F.lit("append")).alias("write_mode"),
    )
    return out.where(F.col("start_time") < F.col("end_time"))


def catchup_ranges(
    requests: DataFrame,
    catalog: DataFrame,
    facts: DataFrame,
    today: dt.datetime,
    configured_start: dt.datetime,
    *,
    id_col: str = "curve_id",
    name_col: str = "curve_name",
    time_col: str = "delivery_start",
) -> DataFrame:
    """Per load request, the range to download: explicit dates, a full reload, or a delta.

    * explicit: ``from_date`` and ``to_date`` both set;
    * full: ``full_load`` true, from ``configured_start`` to ``today``;
    * delta: ends ``today``, starts ``window_days`` (NULL as 0) before the series' last
      loaded day (UTC midnight of its latest fact); an unknown or empty series counts
      as loaded up to yesterday.

    The latest fact per series is one grouped aggregate (partial on the map side, so a
    series with most of the rows does not make one task hot).
    """
    last = facts.groupBy(name_col).agg(F.date_trunc("day", F.max(time_col)).alias("__last_day"))
    names = catalog.select(id_col, name_col)
    yesterday = today - dt.timedelta(days=1)
    joined = requests.join(names, id_col, "left").join(last, name_col, "left")
    last_day = F.coalesce(F.col("__last_day"), F.lit(yesterday).cast("timestamp"))
    explicit = F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
    full = F.coalesce(F.col("full_load"), F.lit(False))
    delta_start = F.timestamp_add("DAY", -F.coalesce(F.col("window_days"), F.lit(0)), last_day)
    return joined.select(
        "request_id",
        id_col,
        F.when(explicit, F.lit("explicit")).when(full, F.lit("full")).otherwise(F.lit("delta")).alias("mode"),
        F.when(explicit, F.col("from_date"))
        .when(full, F.lit(configured_start).cast("timestamp"))
        .otherwise(delta_start)
        .alias("range_start"),
        F.when(explicit, F.col("to_date")).otherwise(F.lit(today).cast("timestamp")).alias("range_end"),
    )


def _grid(bounds: DataFrame, keys: Sequence[str], time_col: str, step_seconds: int, chunk: int) -> DataFrame:
    """Every grid instant from each series' first to last point, in bounded chunks.

    Long grids are exploded in two levels (chunk starts, then the steps of one chunk), so
    no single array holds more than ``chunk`` instants.
    """
    step = F.make_dt_interval(secs=F.lit(step_seconds))
    span = F.make_dt_interval(secs=F.lit(step_seconds * chunk))
    starts = bounds.select(
        *keys, "__last", F.explode(F.sequence(F.col("__first"), F.col("__last"), span)).alias("__chunk")
    )
    chunk_end = F.least(
        F.col("__last"), F.col("__chunk") + F.make_dt_interval(secs=F.lit(step_seconds * (chunk - 1)))
    )
    return starts.select(*keys, F.explode(F.sequence(F.col("__chunk"), chunk_end, step)).alias(time_col))


def interpolate_linear(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    step_seconds: int = 86_400,
    chunk: int = 1024,
) -> DataFrame:
    """Fill each series onto its regular time grid and interpolate missing values.

    Each series gets one row per step from its first to its last point.  For each value
    column ``v``, ``v`` keeps the observed value (NULL on added rows) and
    ``interpolated_v`` holds the observed value when not NULL, else the time-weighted
    linear estimate between the nearest earlier and later non-NULL values, NULL when
    either side is missing (no extrapolation).  Observed points off the grid serve only
    as anchors.

    A long series is never handled by one task: rows are windowed per series and time
    chunk of ``chunk`` steps, and the nearest points outside a chunk come from a small
    table of per-chunk first and last points (one row per series and chunk), carried
    across chunks with a window over that table.  Neighbours come from running windows,
    one per direction, which cost one sort each.
    """
    keys = list(keys)
    bounds = df.where(F.col(time_col).isNotNull()).groupBy(*keys).agg(
        F.min(time_col).alias("__first"), F.max(time_col).alias("__last")
    )
    grid = _grid(bounds, keys, time_col, step_seconds, chunk).withColumn("__on_grid", F.lit(True))
    obs = df.where(F.col(time_col).isNotNull()).select(*keys, time_col, *value_cols)
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys] + [
        F.col(f"g.{time_col}") == F.col(f"o.{time_col}")
    ]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    t_sec = F.unix_micros(F.col(time_col)) / F.lit(1_000_000)
    merged = grid.alias("g").join(obs.alias("o"), on, "full_outer").select(
        *[F.coalesce(F.col(f"g.{k}"), F.col(f"o.{k}")).alias(k) for k in keys],
        F.coalesce(F.col(f"g.{time_col}"), F.col(f"o.{time_col}")).alias(time_col),
        F.coalesce(F.col("g.__on_grid"), F.lit(False)).alias("__on_grid"),
        *[F.col(f"o.{v}").alias(v) for v in value_cols],
    ).withColumn("__chunk", F.floor(F.unix_seconds(F.col(time_col)) / F.lit(step_seconds * chunk)))

    def point(v: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct(t_sec.alias("t"), F.col(v).alias("v")))

    part = keys + ["__chunk"]
    fwd = Window.partitionBy(*part).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*part).orderBy(F.col(time_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = merged
    for v in value_cols:
        out = out.withColumn(f"__prev_{v}", F.last(point(v), ignorenulls=True).over(fwd))
        out = out.withColumn(f"__next_{v}", F.last(point(v), ignorenulls=True).over(bwd))

    # First and last observed point of every chunk, carried to the chunks after / before.
    observed_t = {v: F.when(F.col(v).isNotNull(), F.col(time_col)) for v in value_cols}
    summary = merged.groupBy(*part).agg(
        *[F.max_by(point(v), observed_t[v]).alias(f"__last_{v}") for v in value_cols],
        *[F.min_by(point(v), observed_t[v]).alias(f"__first_{v}") for v in value_cols],
    )
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("__chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[F.last(f"__last_{v}", ignorenulls=True).over(before).alias(f"__carry_prev_{v}") for v in value_cols],
        *[F.last(f"__first_{v}", ignorenulls=True).over(after).alias(f"__carry_next_{v}") for v in value_cols],
    )
    result = out.where("__on_grid").alias("r").join(
        carry.alias("c"),
        [F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in part],
        "left",
    )
    cols: list[Column] = [F.col(f"r.{k}").alias(k) for k in keys] + [F.col(f"r.{time_col}").alias(time_col)]
    for v in value_cols:
        p = F.coalesce(F.col(f"r.__prev_{v}"), F.col(f"c.__carry_prev_{v}"))
        n = F.coalesce(F.col(f"r.__next_{v}"), F.col(f"c.__carry_next_{v}"))
        span = n["t"] - p["t"]
        estimate = F.when(span == 0, p["v"]).otherwise(p["v"] + (n["v"] - p["v"]) * (t_sec - p["t"]) / span)
        cols += [
            F.col(f"r.{v}").alias(v),
            F.when(F.col(f"r.{v}").isNotNull(), F.col(f"r.{v}"))
            .when(p.isNotNull() & n.isNotNull(), estimate)
            .alias(f"interpolated_{v}"),
        ]
    return result.select(*cols)


def missing_hours(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """The unbroken runs of UTC hours without a row between a key's first and last hour.

    One row per run: ``key``, ``from_date`` (start of its first hour), ``to_date`` (end of
    its last hour) and ``missing_hours``.  Rows are reduced to one per key and hour before
    the window, so a key's window holds at most the hours of its time span.
    """
    seconds = F.unix_seconds(time_col)
    hours = df.where(F.col(time_col).isNotNull()).select(key, (seconds - F.pmod(seconds, F.lit(3600))).alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(key).orderBy("hour"))
    gaps = hours.withColumn("next", following).where(F.col("next") - F.col("hour") > 3600)
    return gaps.select(
        key,
        F.timestamp_seconds(F.col("hour") + 3600).alias("from_date"),
        F.timestamp_seconds("next").alias("to_date"),
        F.expr("(next - hour) div 3600 - 1").alias("missing_hours"),
    )
