"""Landed text turned into typed columns, with the rows that don't convert set apart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_COLUMNS = "failed_columns"


@dataclass(frozen=True)
class TextColumn:
    """How the text of a column becomes a value of ``data_type``.

    ``unit`` is text that follows every value and is removed first.  ``time_format`` is the
    pattern of a date and time in UTC.
    """

    name: str
    data_type: str
    unit: str | None = None
    time_format: str | None = None

    def value(self) -> Column:
        """The value, or NULL for empty text and for text that doesn't convert."""
        text = F.col(self.name)
        if self.unit is not None:
            text = F.when(F.endswith(text, F.lit(self.unit)), F.expr(f"left(`{self.name}`, length(`{self.name}`) - {len(self.unit)})"))
        if self.time_format is not None:
            # The zone is part of the text, so that the session's zone has no say.
            return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(self.time_format + "X")).cast(self.data_type)
        if self.data_type in ("double", "float"):
            text = F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text)  # 5d is no number outside of programs
        return text.try_cast(self.data_type)


def convert_text(df: DataFrame, columns: Sequence[TextColumn]) -> tuple[DataFrame, DataFrame]:
    """Convert the listed columns; return the converted rows, and those that don't convert.

    A row with a text that isn't empty and doesn't convert is returned whole, as text, with
    the names of the columns in ``failed_columns``.  Every input row is in exactly one of the
    two results.  Empty text becomes NULL; other columns stay as they are.
    """
    failed = [F.when((F.col(c.name) != "") & c.value().isNull(), F.lit(c.name)) for c in columns]
    checked = df.withColumn(FAILED_COLUMNS, F.array_compact(F.array(*failed)))
    whole = F.size(FAILED_COLUMNS) == 0
    return checked.where(whole).withColumns({c.name: c.value() for c in columns}).drop(FAILED_COLUMNS), checked.where(~whole)
