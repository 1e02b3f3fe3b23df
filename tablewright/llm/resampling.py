"""Draw documents that resemble a target text collection, by importance weights.

Words and runs of words are hashed into buckets by CRC-32.  A bucket that is more frequent in
the target than in the corpus has a positive gain, and a document's weight is the mean gain
of its features.  Adding noise from a Gumbel distribution to the weights and taking the
highest sums draws documents without replacement, in proportion to their importance.

The checksum of a piece of text is the exclusive or of what each of its bytes contributes,
which depends only on the byte and its distance from the end, and of a constant for its
length.  So all features of many texts are hashed at once from one table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import ensure_checkpoint_dir

REACH = 64  # distances from the end in the table; longer spans are folded in blocks of this length
ONES = 0xFFFFFFFF
TEXT_BYTES = 1 << 22  # bytes of text, and of features, worked on at a time
SCORE_STEP = 16  # scores that are ranked together


def _contributions() -> np.ndarray:
    """What byte b contributes to the checksum at each distance from the end, as a flat table."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    for _ in range(REACH - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ last[rows[-1] & np.uint32(255)])
    return np.concatenate(rows)


CONTRIBUTIONS = _contributions()
LENGTHS = np.array([zlib.crc32(bytes(n)) ^ ONES for n in range(REACH + 1)], np.uint32)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def span_checksums(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start:stop]`` of an array of bytes; spans aren't empty."""
    blocks = -(-(stops - starts) // REACH)
    first = np.cumsum(blocks) - blocks
    later = np.repeat(first + blocks, blocks) - np.arange(blocks.sum()) - 1  # blocks that follow in the span
    end = np.repeat(stops, blocks) - later * REACH
    size = np.minimum(end - np.repeat(starts, blocks), REACH)
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) + np.repeat(end - size - begin, size)
    away = np.repeat(end - 1, size) - place
    sums = np.bitwise_xor.reduceat(CONTRIBUTIONS[(away << 8) + data[place]], begin)
    out = sums[first] ^ LENGTHS[size[first]]
    long, step = np.flatnonzero(blocks > 1), 1
    while len(long):
        # The checksum so far moves on by a block as if its four bytes were text with zeros behind.
        places = [((REACH - 1 - i) << 8) + (out[long] >> np.uint32(8 * i) & np.uint32(255)).astype(np.int64) for i in range(4)]
        out[long] = np.bitwise_xor.reduce(CONTRIBUTIONS[places], axis=0) ^ sums[first[long] + step]
        step += 1
        long = long[blocks[long] > step]
    return out ^ np.uint32(ONES)


def text_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: one line in lower case with a space after each, their ends in it, their texts.

    ``data`` holds the texts in UTF-8 one after another, from each of ``edges`` to the next.
    A word is a run of digits, letters a to z in either case and characters beyond ASCII.
    """
    data = LOWER[data]
    inside = IN_WORD[data]
    turns = np.diff(inside.astype(np.int8), prepend=0, append=0)
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[inside[cuts - 1] & inside[cuts]])  # texts that touch with a word on either side
    starts = np.sort(np.concatenate([np.flatnonzero(turns == 1), cuts]))
    stops = np.sort(np.concatenate([np.flatnonzero(turns == -1), cuts]))
    sizes = stops - starts + 1
    ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    line = np.append(data, np.uint8(32))[place]
    line[ends - 1] = 32
    return line, ends, np.searchsorted(edges, starts, "right") - 1


def feature_buckets(data: np.ndarray, edges: np.ndarray, buckets: int, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number of the text and bucket of every run of 1 to ``words`` words, piece by piece."""
    line, ends, text = text_words(data, edges)
    begins = np.r_[0, ends[:-1]]
    for more in range(min(words, len(ends))):
        of = text[: len(text) - more]
        same = np.flatnonzero(of == text[more:])
        starts, stops = begins[same], ends[same + more] - 1
        at = np.searchsorted(np.cumsum(stops - starts), np.arange(0, (stops - starts).sum(), TEXT_BYTES), "right")
        for low, high in zip(at, [*at[1:], len(same)]):
            if low < high:
                yield of[same[low:high]], span_checksums(line, starts[low:high], stops[low:high]) % buckets


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows of a string column in blocks of bounded size: first and last row, bytes, edges of the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(edges, edges[at] + TEXT_BYTES, "right")) - 1)
        yield at, stop, data[edges[at] : edges[stop]], edges[at : stop + 1] - edges[at]
        at = stop


def bucket_counts(texts: DataFrame, buckets: int = 10_000, words: int = 2) -> DataFrame:
    """How many features of the column ``text`` fall into each bucket: ``bucket``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, edges in text_blocks(batch.column(0)):
                for _, found in feature_buckets(data, edges, buckets, words):
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    return rows.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000, words: int = 2) -> np.ndarray:
    """Gain of every bucket: 1000 times the log of how much likelier it is in the target, rounded down.

    Every bucket counts one feature more than it has, so that none has a share of zero.
    Gathers one number per bucket.
    """
    gains = np.zeros(buckets, np.int64)
    s, t = (bucket_counts(texts, buckets, words).withColumnRenamed("n", n) for texts, n in ((corpus, "s"), (target, "t")))
    both = s.join(t, "bucket", "full").select("bucket", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("t", F.lit(0)).alias("t"))
    rows = both.collect()
    corpus_size, target_size = (np.float64(sum(r[c] for r in rows) + buckets) for c in "st")
    own = np.zeros((2, buckets))
    for r in rows:
        own[:, r["bucket"]] = r["s"], r["t"]
    gains[:] = np.floor(1000 * np.log((own[1] + 1) * corpus_size / ((own[0] + 1) * target_size)))
    return gains


def weigh_documents(documents: DataFrame, gains: np.ndarray, words: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features rounded down."""
    buckets = len(gains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for low, high, data, edges in text_blocks(batch.column(1)):
                for number, (of, found) in enumerate(feature_buckets(data, edges, buckets, words)):
                    n_features[low:high] += np.bincount(of, minlength=high - low)
                    total[low:high] += np.bincount(of, gains[found], high - low).astype(np.int64)
                # Runs of w words number w - 1 fewer than words, which are counted apart.
                n_words[low:high] += np.bincount(text_words(data, edges)[2], minlength=high - low)
            weight = total // np.maximum(n_features, 1)
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def noisy_score(weight: Column, doc_id: Column, seed: int) -> Column:
    """``weight`` plus 1000 times Gumbel noise, rounded down, that depends on the seed and the id only."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    share = (drawn.cast("double") + 0.5) / 4294967296.0
    return weight + F.floor(-1000 * F.log(-F.log(share)))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, words: int = 2, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more so that they resemble ``target``.

    Returns a row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which numbers the drawn documents from 1 in descending order of
    score, ties by ``doc_id``, and is NULL for the others.  Features are runs of 1 to
    ``words`` words.  NULL and empty texts have no words and weight 0.  Repeated rows are each
    drawn or not; a missing ``doc_id`` counts as an empty one and comes first among equal
    scores.  An empty target favours features that are rare in the corpus.  Columns but
    ``doc_id`` and ``text`` are ignored.

    The corpus is read twice, to count its features and to weigh documents.  Ranks need no
    order over all documents at once: scores are counted in steps, whose number is bounded by
    the logarithms they come from, and documents are numbered within their step.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    gains = bucket_gains(documents, target, buckets, words)
    scored = weigh_documents(documents, gains, words).withColumn("score", noisy_score(F.col("weight"), F.col("doc_id"), seed)).checkpoint()

    long_enough = F.col("n_words") >= min_words
    eligible = scored.filter(long_enough).withColumn("step", F.floor(F.col("score") / SCORE_STEP))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = eligible.groupBy("step").agg(F.count("*").alias("n"))
    steps = steps.select("step", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    drawn = eligible.count() * percent // 100
    place = F.row_number().over(Window.partitionBy("step").orderBy(F.desc("score"), "doc_id"))
    rank = F.col("above") + F.col("place")
    ranked = eligible.withColumn("place", place).join(F.broadcast(steps), "step").withColumn("rank", F.when(rank <= drawn, rank))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
