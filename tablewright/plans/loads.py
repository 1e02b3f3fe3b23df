"""Generic load jobs: bring a feed into a stored table and report what happened."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from tablewright.operators.dedup import dedup_latest
from tablewright.operators.merge import action_counts
from tablewright.sinks.tables import upsert_table


def load_feed_with_summary(
    feed: DataFrame,
    table: str,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("updated_at",),
    **merge_options: Any,
) -> DataFrame:
    """Keep the latest feed row per key, merge it into ``table`` with change detection,
    write the table, and return the number of rows per merge action
    (inserted, updated, unchanged, kept)."""
    latest = dedup_latest(feed, keys, order_cols)
    merged = upsert_table(latest, table, keys, drop_duplicates=False, unique_keys=True, **merge_options)
    return action_counts(merged)
