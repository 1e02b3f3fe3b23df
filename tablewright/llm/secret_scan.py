"""Find credentials in text: known shapes, and strings too random to be words.

Known shapes are found by pattern.  Beyond them, a window slides over every long unbroken
string of a character class; the entropy of the characters in it is kept up to date by
counting the one that enters and the one that leaves, and windows that are too random for
text are reported unless an allow-list knows the string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random_hex", "random_text")  # in the order of spans that start together

# Per character class: the strings looked at, the window, and the entropy in bits per
# character from which a window counts as random.
CLASSES = (
    ("random_hex", re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{16,}(?![0-9A-Za-z])"), 16, 2.6),
    ("random_text", re.compile(r"[0-9A-Za-z+/_=-]{16,}"), 16, 3.4),
)
# Strings that look random but are not secret: plain numbers, rules of repeated signs, UUIDs.
# Words, and paths and identifiers made of words, are told by ``made_of_words``.
ALLOWED = (r"[0-9_/+=-]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Where one word or number ends and the next begins without a sign between them.
JOINTS = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[A-Z][a-z]|[0-9])|[0-9](?=[A-Za-z])")
LETTERS, VOWELS = re.compile(r"[A-Za-z]"), re.compile(r"[AEIOUaeiou]")

Span = tuple[str, int, int]


def random_windows(text: str, width: int, least: float) -> Iterable[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of ``width`` characters with entropy ``least`` or more."""
    weigh = [0.0] + [n * log2(n) for n in range(1, width + 2)]  # one more enters before one leaves
    counts: dict[str, int] = {}
    total, begun, end = 0.0, None, 0
    for i, letter in enumerate(text):
        n = counts.get(letter, 0)
        counts[letter] = n + 1
        total += weigh[n + 1] - weigh[n]
        if i >= width:
            n = counts[text[i - width]]
            counts[text[i - width]] = n - 1
            total += weigh[n - 1] - weigh[n]
        if i >= width - 1 and log2(width) - total / width >= least - 1e-9:
            start = i - width + 1
            if begun is not None and start > end:
                yield begun, end
                begun = None
            begun, end = start if begun is None else begun, i + 1
    if begun is not None:
        yield begun, end


def made_of_words(string: str) -> bool:
    """Whether the letters of a string form words: with vowels, and four or more characters a piece on average."""
    if 4 * len(JOINTS.findall(string)) > len(string):
        return False
    return len(VOWELS.findall(string)) >= 0.28 * len(LETTERS.findall(string))


def find_secrets(text: str | None, allowed: Sequence[str] = ALLOWED) -> list[Span]:
    """``(kind, start, end)`` of every finding, by start and then kind; offsets in code points."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    for kind, pattern, width, least in CLASSES:
        for m in pattern.finditer(text):
            if not made_of_words(m[0]) and not any(re.fullmatch(known, m[0]) for known in allowed):
                found += [(kind, m.start() + a, m.start() + b) for a, b in random_windows(m[0], width, least)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_documents(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``, for every document.

    Whole texts are searched.  NULL and empty texts have no secrets; repeated rows are
    searched each; other columns are left out.  ``allowed`` are patterns of whole strings
    that the entropy search must not report; it doesn't affect the known shapes.
    """

    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, allowed)] for t in texts])

    schema = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", F.pandas_udf(scan, schema)("text").alias("secrets"))
