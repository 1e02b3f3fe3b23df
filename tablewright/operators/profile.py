"""Column profiles for quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++): 2%
# keeps estimates well inside a 5% error while the sketch stays small (4096 registers).
DISTINCT_RSD = 0.0125


def profile_columns(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row per column, in table order: ``row_count``, exact ``null_count`` (NaN is not
    NULL) and ``distinct_estimate`` of the non-NULL values.

    One pass: a single aggregate of counts and HyperLogLog sketches, merged partially on
    the map side, so the cost is a scan plus a tiny shuffle whatever the data size.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        target = F.col(c)
        if isinstance(df.schema[c].dataType, (T.MapType,)):
            target = F.to_json(target)
        aggs.append(F.approx_count_distinct(target, rsd).alias(f"d{i}"))
    row = df.agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("null_count"),
                    F.col(f"d{i}").cast("double").alias("distinct_estimate"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return row.select(F.col("__rows").alias("row_count"), per_col.alias("p")).select(
        "p.column_name", "row_count", "p.null_count", "p.distinct_estimate"
    )
