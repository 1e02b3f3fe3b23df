"""Cut a corpus into shards whose largest is as small as possible.

Documents are ordered by a hash of their text, so equal texts are neighbours and form one
group that is never split.  The smallest capacity with which a greedy cut of that order
fits into the shards is found by binary search.  The search works on sums of size over
ranges of hashes: a few thousand at first, and wherever a cut may fall inside a range, that
range is summed in finer steps until single groups are told apart.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import ensure_checkpoint_dir

FIRST_BITS, MORE_BITS = 12, 6
SLOT_ROWS = 20_000  # rows numbered together in a shard


@dataclass(frozen=True, order=True)
class Range:
    """Groups whose hash, counted from the smallest, starts with ``path`` (``bits`` long)."""

    start: int
    bits: int
    size: int
    single: bool  # one group only


def _rank(key: Column) -> Column:
    """The signed hash as 64 bits that sort from the smallest hash to the largest."""
    return key.bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))


def _sums(sizes: DataFrame, bits: int, within: list[Range]) -> list[Range]:
    rows = sizes
    if within:
        old = within[0].bits
        rows = sizes.filter(F.shiftrightunsigned(_rank(F.col("key")), 64 - old).isin([r.start >> (64 - old) for r in within]))
    path = F.shiftrightunsigned(_rank(F.col("key")), 64 - bits) if bits < 64 else _rank(F.col("key"))
    found = rows.groupBy(path.alias("path")).agg(
        F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single")
    )
    return [Range((r["path"] % (1 << 64)) << (64 - bits), bits, r["size"], r["single"]) for r in found.collect()]


def greedy_cuts(ends: list[int], capacity: int, shards: int, fluid: bool = False) -> list[int]:
    """Where shards end when each takes as much of the order as fits into ``capacity``.

    ``ends`` are running sums of size.  With ``fluid`` a shard may end anywhere.
    """
    cuts, at = [], 0
    for _ in range(shards):
        limit = at + capacity
        at = min(limit, ends[-1]) if fluid else ends[i - 1] if (i := bisect_right(ends, limit)) else 0
        cuts.append(at)
    return cuts


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The smallest capacity with which greedy cuts of whole ranges take everything in."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def shard_starts(sizes: DataFrame, shards: int) -> list[int]:
    """The smallest hash of each shard but the first, for ``sizes`` with ``key`` and ``size``.

    A shard that stays empty starts beyond the largest hash and has no entry.
    """
    ranges = sorted(_sums(sizes, FIRST_BITS, []))
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        enough = smallest_capacity(ends, shards)
        # No cut lies before that of whole ranges with the least thinkable capacity, or
        # after that of the capacity that is enough.
        least = max([-(-ends[-1] // shards), *(r.size for r in ranges if r.single)])
        early, late = greedy_cuts(ends, least, shards), greedy_cuts(ends, enough, shards, fluid=True)
        inside = lambda r, end: not r.single and any(a < end and end - r.size < b for a, b in zip(early, late) if a < b)
        unsure = [r for r, end in zip(ranges, ends) if inside(r, end)]
        if not unsure:
            cuts = greedy_cuts(ends, enough, shards)
            starts = [ranges[bisect_right(ends, cut)].start for cut in cuts if cut < ends[-1]]
            return [s - (1 << 63) for s in starts]
        coarse = min(r.bits for r in unsure)
        chosen = [r for r in unsure if r.bits == coarse]
        ranges = sorted({*ranges} - {*chosen} | {*_sums(sizes, min(64, coarse + MORE_BITS), chosen)})
    return []


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into a shard, with the largest shard as small as can be.

    Returns ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``, ``shard``
    from 0 and ``slot``, which numbers the documents of a shard from 0 without gaps.  Equal
    texts share a shard; a NULL text counts as empty.  Repeated rows each get a slot; other
    columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
    ).checkpoint()
    starts = shard_starts(sizes, shards)
    shard = sum((F.when(F.col("key") >= F.lit(s).cast("bigint"), 1).otherwise(0) for s in starts), F.lit(0))

    # Slots: rows are numbered within small parts of a shard, after those of the parts before.
    parts = max(1, sizes.count() // SLOT_ROWS // shards)
    placed = sizes.withColumn("shard", shard.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id"))
    return placed.withColumn("place", place).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )
