"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unpivot_columns(
    df: DataFrame,
    id_col_name: str,
    value_col_name: str,
    value_cols: Sequence[str] | None = None,
    value_col_prefix: str | None = None,
) -> DataFrame:
    """Turn value columns into rows: ``id_col_name`` holds the column's name and
    ``value_col_name`` its value; the other columns are kept, NULL values too.

    The value columns are listed, or picked by name prefix; an explicit list wins.
    Mixed numeric types are widened to a common type.
    """
    if value_cols:
        chosen = list(value_cols)
    elif value_col_prefix:
        chosen = [c for c in df.columns if c.startswith(value_col_prefix)]
    else:
        raise ValueError("give value columns or a prefix")
    ids = [c for c in df.columns if c not in chosen]
    return df.unpivot(ids, chosen, id_col_name, value_col_name)
