"""Change-aware upserts expressed as joins.

Parquet tables have no ``MERGE INTO``, so a merge is computed as a DataFrame: a
null-safe full outer join of the target and the (already deduplicated) source on the
key, followed by one projection of ``when`` expressions.  Nothing is ever deleted.

Every column plays one role:

==========  ===============================  ============  =========================
role        members                          on update     on insert
==========  ===============================  ============  =========================
key         ``keys``                         target        source
ignored     ``ignore_columns``               target        insert default, else NULL
created     ``created_columns``              target        source, else insert default
updated     ``updated_columns``              source, else  source, else insert default
                                             update default
data        other target columns the         source        source
            source also has (compared)
target-only other target columns             target        insert default, else NULL
source-only columns only the source has      source with schema evolution, else dropped
==========  ===============================  ============  =========================

A matched row is updated when a data column differs (null-safe) or, with schema
evolution, a source-only column is not NULL, and the optional guard holds.  A NULL
guard does not update.  Matches are detected with marker columns, never by testing a
key for NULL, because NULL keys match each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.dedup import as_list

IGNORED_COLUMNS = ("table_id", "_source_file")
CREATED_COLUMNS = ("created_at", "created_by")
UPDATED_COLUMNS = ("updated_at", "updated_by")

INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"
ACTION = "_action"


def _value(v: Any, data_type: T.DataType) -> Column:
    if isinstance(v, Column):
        return v.cast(data_type)
    return F.lit(v).cast(data_type)


def _null(data_type: T.DataType) -> Column:
    return F.lit(None).cast(data_type)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | str,
    *,
    smart_update: bool = True,
    guard: str | Column | None = None,
    schema_evolution: bool = False,
    ignore_columns: Sequence[str] = IGNORED_COLUMNS,
    created_columns: Sequence[str] = CREATED_COLUMNS,
    updated_columns: Sequence[str] = UPDATED_COLUMNS,
    insert_defaults: Mapping[str, Any] | None = None,
    update_defaults: Mapping[str, Any] | None = None,
    with_action: bool = True,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` and return the whole table afterwards.

    ``source`` must hold at most one row per key (deduplicate it first).  ``guard`` is a
    SQL predicate over the aliases ``s`` (source) and ``t`` (target), such as
    ``"s.updated_at > t.updated_at"``.  With ``with_action`` the result carries
    ``_action``: inserted, updated, unchanged or kept.
    """
    keys = as_list(keys)
    if not keys:
        raise ValueError("an upsert needs key columns")
    insert_defaults = dict(insert_defaults or {})
    update_defaults = dict(update_defaults or {})
    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_types = {f.name: f.dataType for f in source.schema.fields}
    missing = [k for k in keys if k not in t_types or k not in s_types]
    if missing:
        raise ValueError(f"key columns missing from target or source: {missing}")

    special = set(keys) | set(ignore_columns) | set(created_columns) | set(updated_columns)
    data_cols = [c for c in target.columns if c in s_types and c not in special]
    new_cols = [c for c in source.columns if c not in t_types] if schema_evolution else []

    t = target.withColumn("__t_present", F.lit(True)).alias("t")
    s = source.withColumn("__s_present", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = t.join(s, on=reduce(lambda a, b: a & b, cond), how="full_outer")

    t_in = F.col("t.__t_present").isNotNull()
    s_in = F.col("s.__s_present").isNotNull()
    if smart_update and (data_cols or new_cols):
        diffs = [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in data_cols]
        diffs += [F.col(f"s.{c}").isNotNull() for c in new_cols]
        changed = reduce(lambda a, b: a | b, diffs)
    else:
        changed = F.lit(True)
    if guard is not None:
        g = F.expr(guard) if isinstance(guard, str) else guard
        changed = changed & F.coalesce(g, F.lit(False))

    action = (
        F.when(~s_in, F.lit(KEPT))
        .when(~t_in, F.lit(INSERTED))
        .when(changed, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    flagged = joined.withColumn("__action", action)
    act = F.col("__action")
    is_ins = act == INSERTED
    is_upd = act == UPDATED

    def src_or(c: str, defaults: Mapping[str, Any], dtype: T.DataType) -> Column:
        fallback = _value(defaults[c], dtype) if c in defaults else _null(dtype)
        if c in s_types:
            return F.coalesce(F.col(f"s.{c}").cast(dtype), fallback)
        return fallback

    out = []
    for c in target.columns:
        dtype = t_types[c]
        tc = F.col(f"t.{c}")
        if c in keys:
            e = F.when(t_in, tc).otherwise(F.col(f"s.{c}").cast(dtype))
        elif c in ignore_columns:
            ins = _value(insert_defaults[c], dtype) if c in insert_defaults else _null(dtype)
            e = F.when(is_ins, ins).otherwise(tc)
        elif c in created_columns:
            e = F.when(is_ins, src_or(c, insert_defaults, dtype)).otherwise(tc)
        elif c in updated_columns:
            e = (
                F.when(is_ins, src_or(c, insert_defaults, dtype))
                .when(is_upd, src_or(c, update_defaults, dtype))
                .otherwise(tc)
            )
        elif c in s_types:
            e = F.when(is_ins | is_upd, F.col(f"s.{c}").cast(dtype)).otherwise(tc)
        else:
            ins = _value(insert_defaults[c], dtype) if c in insert_defaults else _null(dtype)
            e = F.when(is_ins, ins).otherwise(tc)
        out.append(e.alias(c))
    for c in new_cols:
        out.append(F.when(is_ins | is_upd, F.col(f"s.{c}")).otherwise(_null(s_types[c])).alias(c))
    if with_action:
        out.append(act.alias(ACTION))
    return flagged.select(*out)


def repeated_keys(source: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Keys that several source rows share, with their number as ``source_rows``; NULLs are equal."""
    return source.groupBy(*as_list(keys)).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")


def conform_to(
    source: DataFrame,
    schema: T.StructType,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Shape source rows like ``schema``: shared columns from the source, NULLs replaced
    by ``defaults``; absent columns take their default, else NULL."""
    defaults = dict(defaults or {})
    s_cols = set(source.columns)
    out = []
    for f in schema.fields:
        d = _value(defaults[f.name], f.dataType) if f.name in defaults else None
        if f.name in s_cols:
            e = F.col(f.name).cast(f.dataType)
            if d is not None:
                e = F.coalesce(e, d)
        else:
            e = d if d is not None else _null(f.dataType)
        out.append(e.alias(f.name))
    return source.select(*out)


def new_key_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | str,
    insert_defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """The source rows whose key equals no target key, shaped like the target.

    Keys compare with plain ``=``: a NULL key part never matches, so such rows are always
    new, as are repeated rows of one new key.
    """
    new = source.join(target.select(*as_list(keys)), on=as_list(keys), how="left_anti")
    return conform_to(new, target.schema, insert_defaults)


def insert_new_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | str,
    insert_defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """The target with the source's ``new_key_rows`` appended; nothing is updated."""
    return target.unionByName(new_key_rows(target, source, keys, insert_defaults))


def assign_identity(df: DataFrame, id_col: str, start_after: int | None) -> DataFrame:
    """Give rows whose ``id_col`` is NULL the values ``start_after + 1 .. start_after + n``.

    Distributed, without a global window: the input is checkpointed once so partitions
    are stable, rows are counted per partition, and each partition gets the running
    offset of the partitions before it.  The offsets table has one row per partition,
    so broadcasting it is bounded by the partition count, not the data.
    """
    base = df.checkpoint(eager=True)
    start = int(start_after or 0)
    fresh = base.where(F.col(id_col).isNull()).withColumn("__m", F.monotonically_increasing_id())
    fresh = fresh.withColumn("__pid", F.shiftright("__m", 33)).withColumn(
        "__idx", F.col("__m").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = fresh.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(running), F.lit(0))).drop("__n")
    numbered = fresh.join(F.broadcast(offsets), "__pid").withColumn(
        id_col, (F.lit(start) + F.col("__off") + F.col("__idx") + 1).cast(df.schema[id_col].dataType)
    )
    kept = base.where(F.col(id_col).isNotNull())
    return kept.unionByName(numbered.select(*df.columns))


def action_counts(merged: DataFrame) -> DataFrame:
    """Rows per merge action, one row per action that occurs."""
    return merged.groupBy(ACTION).agg(F.count(F.lit(1)).alias("row_count"))
