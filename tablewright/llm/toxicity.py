"""Score text for toxicity by a linear classifier on character n-grams.

An n-gram counts as present or absent in a text.  Presence is scaled by the n-gram's naive
Bayes log-count ratio (how much likelier it is in toxic texts), and a logistic regression
is fitted on the scaled values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BITS = 20
BUCKETS = 1 << HASH_BITS  # n-grams are numbered by a hash
SIZES = (2, 3, 4, 5)
BLOCK = 1 << 18  # characters of a text that are hashed at a time
BLANK = ord(" ")


def gram_numbers(text: str | None, counted: np.ndarray | None = None) -> np.ndarray:
    """The distinct character n-grams inside the words of a text, in ascending order.

    A blank marks either end of a word.  With ``counted``, a flag per number, only the
    flagged ones are returned.
    """
    words = set((text or "").lower().split())
    if not words:
        return np.zeros(0, np.int32)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for start in range(0, len(letters), BLOCK):
        part = letters[start : start + BLOCK + SIZES[-1] - 1]
        hashed, inside = part, np.ones(len(part), bool)
        for size in SIZES:  # each hash continues that of the n-gram one shorter
            last = part[size - 1 :]
            hashed = hashed[: len(last)] * np.uint32(0x9E3779B1) + last
            inside = inside[: len(last)]
            if size > 2:
                inside = inside & (part[size - 2 : -1] != BLANK)
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77)
            numbers = (mixed >> np.uint32(32 - HASH_BITS)).astype(np.int32)
            found.append(numbers[inside if counted is None else inside & counted[numbers]])
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per n-gram: its log-count ratio times its coefficient
    bias: float

    def score(self, texts: Iterable[str | None]) -> list[float]:
        counted = self.weights != 0
        margins = [self.bias + float(self.weights[gram_numbers(t, counted)].sum()) for t in texts]
        return [float(1 / (1 + np.exp(-np.clip(m, -50, 50)))) for m in margins]


def fit(texts: list[np.ndarray], toxic: np.ndarray, seen: int = 4, strength: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit on texts given as their distinct n-gram numbers.

    N-grams in fewer than ``seen`` texts don't count.  Both classes weigh the same.
    ``strength`` is the penalty on squared coefficients.
    """
    none = ToxicityModel(np.zeros(BUCKETS, np.float32), -3.0)
    if not toxic.any() or toxic.all():
        return none
    p, q = np.ones(BUCKETS, np.int64), np.ones(BUCKETS, np.int64)
    for numbers, bad in zip(texts, toxic):
        (p if bad else q)[numbers] += 1
    ratio = np.log((p / (toxic.sum() + 2)) / (q / ((~toxic).sum() + 2)))
    ratio[(p + q - 2 < seen) | (np.abs(ratio) < 0.5)] = 0
    kept = np.flatnonzero(ratio)
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    counted = [numbers[place[numbers] >= 0] for numbers in texts]
    owner = np.repeat(np.arange(len(texts)), [len(numbers) for numbers in counted])
    gram = place[np.concatenate(counted)]
    value = ratio[kept][gram]
    weigh = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()) * len(toxic)
    # Gradient descent with momentum; the step follows from the largest row and column sums.
    size = np.abs(value)
    bound = np.bincount(owner, size).max(initial=1) * np.bincount(gram, size).max(initial=1)
    rate = 1 / (0.25 * weigh.max() * min(bound, (value**2).sum()) + strength)
    w, previous, bias = np.zeros(len(kept)), np.zeros(len(kept)), 0.0
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        margin = bias + np.bincount(owner, ahead[gram] * value, len(texts))
        off = weigh * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic)
        previous, w = w, ahead - rate * (np.bincount(gram, off[owner] * value, len(kept)) + strength * ahead)
        bias -= off.sum() / (0.25 * weigh.sum())
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = w * ratio[kept]
    return ToxicityModel(weights, float(bias))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 2_000) -> ToxicityModel:
    """Fit on the texts of about ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); of several labels of a document the
    highest counts, and of several texts the first in order.  Labels are drawn evenly by a
    hash of the id before any text is read, so only the drawn ones, whose number is bounded,
    are sent to the tasks that read texts.  Documents without a text or label are left out.
    With texts of one class only, every score is low.
    """
    marks = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = {k: int(1_000_000 * min(1.0, per_class / n)) for k, n in sizes.items()}
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1_000_000))
    chosen = marks.filter(drawn < F.when(F.col("toxic"), share.get(True, 0)).otherwise(share.get(False, 0)))
    texts = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    examples = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")).select("text", "toxic")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [gram_numbers(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.record_batch([pa.array(numbers, pa.binary()), batch.column(1)], ["grams", "toxic"])

    rows = examples.mapInArrow(run, "grams binary, toxic boolean").collect()
    return fit([np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["toxic"] for r in rows], bool))


def score_documents(documents: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add a column with the toxicity of each whole text, from 0 to 1.

    NULL and empty texts get the score of a text without any known n-gram.  Repeated rows
    get equal scores, and all other columns stay.
    """
    weights, bias = model.weights, model.bias
    used = np.flatnonzero(weights).astype(np.int32)
    values = weights[used]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        full = np.zeros(BUCKETS, np.float32)
        full[used] = values
        own = ToxicityModel(full, bias)
        for texts in batches:
            yield pd.Series(own.score(texts), dtype=float)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return documents.withColumn(score, F.pandas_udf(run, "double")("text"))
