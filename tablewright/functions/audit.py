"""Audit columns: who wrote a row and when."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import AUDIT_COLUMNS

TIME_COLUMNS = ("created_at", "updated_at")
USER_COLUMNS = ("created_by", "updated_by")


def time_literal(now: dt.datetime | None) -> Column:
    """The run time: a fixed instant when given (replays stay identical), else the clock."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def user_literal(user: str | None) -> Column:
    return F.current_user() if user is None else F.lit(user)


def audit_columns(
    df: DataFrame,
    include_cols: Iterable[str] | None = None,
    now: dt.datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Set the chosen audit columns to the run time and user; drop the others.

    With ``include_cols=None`` all four are set.  Unknown names are ignored.
    """
    chosen = set(AUDIT_COLUMNS if include_cols is None else include_cols) & set(AUDIT_COLUMNS)
    values = {}
    for c in AUDIT_COLUMNS:
        if c in chosen:
            values[c] = time_literal(now) if c in TIME_COLUMNS else user_literal(user)
    out = df.drop(*[c for c in AUDIT_COLUMNS if c not in chosen])
    return out.withColumns(values) if values else out


def business_columns(df: DataFrame) -> DataFrame:
    """Project away the four audit columns (``table_id`` stays)."""
    return df.drop(*AUDIT_COLUMNS)
