"""Files laid out so that a filter on any of several columns skips most of them.

Each column's values are cut into ranges of about as many rows.  Interleaving the bits of a
row's range numbers gives a number that stays close for rows that are close in every column,
and files are cut along it.  Each file then covers a small part of each column's values, which
Parquet's statistics show to any reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # a column has up to 2^6 ranges
#: Rows from which the ranges are chosen.  They decide how rows are laid out, not which are written.
SAMPLE_ROWS = 10_000
_CURVE = "__curve"


def range_edges(values: Sequence[Any], ranges: int) -> list[Any]:
    """Values that cut ``values`` into about equal parts; a frequent one is an edge once."""
    ordered = sorted(v for v in values if v is not None)
    return sorted({ordered[len(ordered) * i // ranges] for i in range(1, ranges)}) if ordered else []


def range_number(column: Column, edges: Sequence[Any], before: int = 0) -> Column:
    """How many edges are at or below a value, by halving the list; NULL comes last."""
    if not edges:
        return F.lit(before)
    middle = len(edges) // 2
    return F.when(column < F.lit(edges[middle]), range_number(column, edges[:middle], before)).otherwise(
        range_number(column, edges[middle + 1 :], before + middle + 1)
    )


def interleaved(numbers: Sequence[Column], bits: int = BITS) -> Column:
    """One number whose bits are taken from each of ``numbers`` in turn, highest first."""
    out = F.lit(0).cast("bigint")
    for bit in range(bits):
        for place, number in enumerate(reversed(numbers)):
            taken = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint")
            out = out.bitwiseOR(F.shiftleft(taken, bit * len(numbers) + place))
    return out


def cluster_rows(df: DataFrame, columns: Sequence[str], files: int | None = None) -> DataFrame:
    """Deal rows to tasks, and sort them there, so that each written file is narrow in every column.

    ``files`` is the number of files a write gives, by default the session's shuffle
    partitions, merged where they are small.  The input is read once more to choose ranges.
    A value held by many rows may fill several files.
    """
    sample = df.select(*columns).orderBy(F.rand(0)).limit(SAMPLE_ROWS).collect()
    numbers = [range_number(F.col(c), range_edges([r[i] for r in sample], 1 << BITS)) for i, c in enumerate(columns)]
    order = [F.col(_CURVE), *map(F.col, columns)]
    placed = df.withColumn(_CURVE, interleaved(numbers))
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).drop(_CURVE)
