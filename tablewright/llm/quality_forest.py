"""Reject documents whose rule statistics are anomalous, by an isolation forest.

Statistics of fixed quality rules are computed per document.  A forest of random splits
isolates unusual documents after few splits; from which path length on a document is
rejected is set by all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
WINDOW = 8
TREES = 200
TREE_ROWS = 256  # documents whose statistics a tree splits
DECIMALS = 4  # of an anomaly, so that labelled documents can be counted for each value there is
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_caps")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    size = 1
    while size < WINDOW:  # code of twice as many words: the rank of the pair of codes
        pairs = codes[:-size] * (codes.max() + 1) + codes[size:]
        _, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        size *= 2
        if len(counts) == len(codes):  # all different already
            return 0
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(counts[codes] > 1)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; words are what ASCII white space separates."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), sum(map(bytes.isupper, words)),
    )


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the rule statistics of every document's whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    columns = ", ".join(f"{c} bigint" for c in STATISTICS)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id bigint, {columns}")


def features(statistics: np.ndarray) -> np.ndarray:
    """Shares that don't depend on a text's length, and its mean word length."""
    return statistics[:, 1:] / np.maximum(statistics[:, :1], 1)


@dataclass
class IsolationForest:
    """Random trees in arrays: per tree and node the feature, the split, and the path length at leaves.

    Each tree splits a few rows of its own, which is what lets it tell unusual rows apart.
    """

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    depth: int
    sample: int

    @staticmethod
    def fit(rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7) -> "IsolationForest":
        """Grow the trees on rows in random order; they have rows in common only if there are too few."""
        rng = np.random.default_rng(seed)
        enough = len(rows) >= trees * sample
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        shape = (trees, 2 ** (depth + 1))
        feature, split, length = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for tree in range(trees):
            own = slice(tree * sample, (tree + 1) * sample) if enough else rng.choice(len(rows), sample, replace=False)
            todo = [(1, 0, rows[own])]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    length[tree, node] = level + expected_path(len(part))
                    continue
                chosen = rng.choice(varied)
                at = rng.uniform(low[chosen], high[chosen])
                feature[tree, node], split[tree, node] = chosen, at
                below = part[:, chosen] <= at
                todo += [(2 * node, level + 1, part[below]), (2 * node + 1, level + 1, part[~below])]
        return IsolationForest(feature, split, length, depth, sample)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf that every row ends at."""
        every = np.arange(len(rows))
        for feature, split in zip(self.feature, self.split):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                inner = feature[node] >= 0
                right = rows[every, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + right, node)
            yield node

    def weigh(self, counts: np.ndarray) -> None:
        """Set the path lengths by how many of all rows end at each leaf of each tree."""
        levels = np.floor(np.log2(np.maximum(np.arange(counts.shape[1]), 1)))
        expected = counts * self.sample / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        further = np.array([expected_path(n) for n in expected.ravel()]).reshape(counts.shape)
        self.length = np.where(counts > 0, levels + further, self.length)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1: near 1 when few splits isolate a row."""
        total = np.zeros(len(rows))
        for length, leaf in zip(self.length, self.leaves(rows)):
            total += length[leaf]
        return 2.0 ** (-total / len(self.feature) / max(expected_path(self.sample), 1e-9))


def expected_path(n: float) -> float:
    """Mean number of splits that isolate one of ``n`` rows in a random tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649015329 if n > 2 else 0.5) - 2 * (n - 1) / n


def threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray, lost: float) -> float:
    """The anomaly above which a row is rejected, from the good and bad rows at each anomaly, in order.

    Of the thresholds that reject at most the share ``lost`` of the good rows, the one that
    rejects the largest share of bad rows beyond the share of good ones.
    """
    if not good.sum() or not bad.sum():
        return 1.0
    good_cut, bad_cut = 1 - good.cumsum() / good.sum(), 1 - bad.cumsum() / bad.sum()
    gain = np.where(good_cut <= lost, bad_cut - good_cut, -1)
    return float(steps[int(np.argmax(gain))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return features(np.column_stack([batch.column(c).to_numpy() for c in STATISTICS]))


def fit_forest(statistics: DataFrame) -> IsolationForest | None:
    """A forest for rule statistics: rows for its splits come from anywhere, its leaves count all rows."""
    drawn = statistics.orderBy(F.xxhash64("doc_id", F.lit("drawn")), *STATISTICS).limit(TREES * TREE_ROWS)
    rows = np.array([tuple(r) for r in drawn.select(*STATISTICS).collect()], float)
    if not len(rows):
        return None
    forest = IsolationForest.fit(features(rows))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(forest.length.shape, np.int64)
        for batch in batches:
            for tree, leaf in zip(counts, forest.leaves(_matrix(batch))):
                tree += np.bincount(leaf, minlength=len(tree))
        place = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(place), pa.array(counts.ravel()[place])], ["place", "n"])

    counts = np.zeros(forest.length.size)
    for place, n in statistics.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    forest.weigh(counts.reshape(forest.length.shape))
    return forest


def judge_documents(documents: DataFrame, labels: DataFrame, lost: float = 0.01) -> DataFrame:
    """``doc_id``, the rule statistics, ``anomaly`` (0 to 1) and ``usual`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  The forest weighs its leaves by all
    documents, and the threshold is set by all labelled ones.  At most the share ``lost`` of
    good labelled documents is given up.  NULL texts count as empty; without labels of both
    kinds nothing is unusual.  Rows that repeat are judged each; other columns are left out.
    """
    found = rule_statistics(documents).checkpoint()
    forest = fit_forest(found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.score(_matrix(batch)) if batch.num_rows else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(scores.round(DECIMALS))], [*batch.schema.names, "anomaly"])

    columns = ", ".join(f"{c} bigint" for c in STATISTICS)
    scored = found.mapInArrow(run, f"doc_id bigint, {columns}, anomaly double").checkpoint()
    marks = labels.filter("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("good"))
    steps = scored.join(marks, "doc_id").groupBy("anomaly").agg(F.sum("good"), F.sum(1 - F.col("good"))).orderBy("anomaly").collect()
    limit = threshold(*np.array([tuple(r) for r in steps], float).reshape(-1, 3).T, lost)
    return scored.withColumn("usual", F.col("anomaly") <= limit)
