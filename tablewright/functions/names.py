"""Column-name clean-up.

Each helper maps one name to another; the ``*_columns`` functions apply a helper to
every column of a DataFrame in a single ``toDF`` (one projection, no data movement)
and refuse to produce two equal names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

AUDIT_COLUMNS = ("created_at", "created_by", "updated_at", "updated_by")

# Characters that are unsafe in a column name: space, tab, newline and ; { } ( ) [ ] = - % < / +
UNSAFE_NAME_CHARACTERS = " \t\n;{}()[]=-%</+"
# The same set without % and <, used by the lenient single-name helpers.
UNSAFE_NAME_CHARACTERS_LENIENT = " \t\n;{}()[]=-/+"

_UNSAFE = re.compile("[" + re.escape(UNSAFE_NAME_CHARACTERS) + "]")
_UNSAFE_LENIENT = re.compile("[" + re.escape(UNSAFE_NAME_CHARACTERS_LENIENT) + "]")
_RUNS = re.compile("_+")


def strip_quotes(name: str) -> str:
    """Remove single and double quotes from a name."""
    return name.replace("'", "").replace('"', "")


def sanitize(name: str) -> str:
    """Replace unsafe characters by ``_`` and collapse runs of ``_``."""
    return _RUNS.sub("_", _UNSAFE.sub("_", name))


def sanitize_lenient(name: str) -> str:
    """Replace unsafe characters other than ``%`` and ``<`` by ``_``, without collapsing."""
    return _UNSAFE_LENIENT.sub("_", name)


def sanitize_lenient_collapsed(name: str) -> str:
    """As :func:`sanitize_lenient`, then collapse runs of ``_``."""
    return _RUNS.sub("_", sanitize_lenient(name))


def snake_case(name: str, acronyms: Iterable[str] = ()) -> str:
    """``_`` before every capital that does not start the name, lower-case, collapse ``_`` runs.

    Listed acronyms, split letter by letter by the first step (``i_d``), are joined again
    (``id``) where they stand as whole ``_``-separated segments.  Trailing ``_`` stays.
    """
    out = re.sub(r"(?<!^)([A-Z])", r"_\1", name).lower()
    out = _RUNS.sub("_", out)
    for acronym in acronyms:
        letters = acronym.lower()
        if len(letters) < 2:
            continue
        spaced = re.escape("_".join(letters))
        out = re.sub(rf"(?:(?<=_)|^){spaced}(?=_|$)", letters, out)
    return out


def pascal_case(name: str) -> str:
    """Capitalise each word after a non-letter, make every ``Id`` ``ID`` and remove ``_``."""
    return name.title().replace("Id", "ID").replace("_", "")


def lower_case(name: str) -> str:
    return name.lower()


def rename_all(df: DataFrame, rename: Callable[[str], str], keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column except those in ``keep`` with ``rename``, in one projection."""
    keep = set(keep)
    new = [c if c in keep else rename(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} would both be named {n!r}")
        seen[n] = old
    return df.toDF(*new)


def names_strip_quotes(df: DataFrame) -> DataFrame:
    return rename_all(df, strip_quotes)


def names_sanitize(df: DataFrame) -> DataFrame:
    return rename_all(df, sanitize)


def names_lower_case(df: DataFrame, exception_columns: Iterable[str] = ()) -> DataFrame:
    return rename_all(df, lower_case, keep=exception_columns)


def names_snake_case(
    df: DataFrame, exception_columns: Iterable[str] = (), acronyms: Iterable[str] = ()
) -> DataFrame:
    acronyms = tuple(acronyms)
    return rename_all(df, lambda n: snake_case(n, acronyms), keep=exception_columns)


def names_pascal_case(df: DataFrame) -> DataFrame:
    """Pascal-case every column except the four audit columns."""
    return rename_all(df, pascal_case, keep=AUDIT_COLUMNS)


def clean_staging_names(df: DataFrame, acronyms: Iterable[str] = ()) -> DataFrame:
    """Strip quotes, replace unsafe characters, then snake-case, keeping ``acronyms`` whole."""
    acronyms = tuple(acronyms)
    return rename_all(df, lambda n: snake_case(sanitize(strip_quotes(n)), acronyms))
