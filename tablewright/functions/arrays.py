"""Array, map and struct reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element, in a column named ``_<column>``; all other columns are dropped.

    NULL and empty arrays give no rows.
    """
    return df.select(F.explode(F.col(column)).alias(f"_{column}"))


def zip_arrays(df: DataFrame, output_col: str) -> DataFrame:
    """Zip every array column into an array of structs named after the columns.

    NULL arrays are first replaced by ``[NULL]`` (in the input columns too); shorter
    arrays are padded with NULL.
    """
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    if not arrays:
        return df
    filled = df.select(
        *[
            F.coalesce(F.col(c), F.array(F.lit(None).cast(df.schema[c].dataType.elementType))).alias(c)
            if c in arrays
            else F.col(c)
            for c in df.columns
        ]
    )
    return filled.withColumn(output_col, F.arrays_zip(*[F.col(c) for c in arrays]))


def unwrap_content(df: DataFrame, field: str = "content") -> DataFrame:
    """Replace every struct or map column by its ``content`` field or entry."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            out.append(F.col(f.name).getField(field).alias(f.name))
        elif isinstance(f.dataType, T.MapType):
            out.append(F.try_element_at(F.col(f.name), F.lit(field)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
