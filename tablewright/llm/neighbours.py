"""Find fingerprints within a few bits of each other by the blocks of bits they share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are compared in cells by several tasks.
CELL_ROWS = 4096
# Which keys are that large is estimated from one index row in so many.  It only decides
# how rows are dealt to tasks; every row is compared in any case.
PROBE = 16
# Keys with more rows than this are walked instead of compared pair by pair.
LONG_RUN = 64
# A table of this many rows of two numbers or fewer is broadcast.
BROADCAST_ROWS = 500_000


def block_keys(fingerprint: Column, blocks: int, shared: int, among: int | None = None) -> Column:
    """Index keys of a 64-bit fingerprint: one per choice of ``shared`` of its blocks.

    The 64 bits are cut into ``blocks`` blocks.  Two fingerprints that differ in d bits
    agree on at least ``blocks - d`` blocks, so for ``shared <= blocks - d`` they have a
    key in common.  With ``among`` only the first that many blocks are used.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])][: among or blocks]
    keys = []
    for number, chosen in enumerate(combinations(masks, shared)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(signed).cast("bigint"))))
    return F.array(*keys)


def small(table: DataFrame) -> DataFrame:
    """Mark a table for broadcast when a count shows that it is small, else leave the join to Spark."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def by_key(index: DataFrame, member: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Deal index rows to tasks so that all rows of a key meet, sorted by key.

    ``index`` has a bigint ``key``.  The rows of a very frequent key are split into chunks
    by the column ``member``, and every two chunks of it meet in a cell of their own.
    """
    seen = (
        index.filter(F.pmod(F.xxhash64(F.col(member), F.lit("probe")), F.lit(PROBE)) == 0)
        .groupBy("key").agg((F.count("*") * PROBE).alias("n")).filter(F.col("n") > cell_rows)
        .select("key", F.ceil(F.col("n") / cell_rows).cast("int").alias("chunks")).checkpoint()
    )
    if not seen.isEmpty():
        own = F.pmod(F.xxhash64(F.col(member)), F.col("chunks"))
        cells = F.transform(
            F.sequence(F.lit(0), F.col("chunks") - 1),
            lambda other: F.xxhash64(F.col("key"), F.least(own, other), F.greatest(own, other)),
        )
        index = (
            index.join(small(seen), "key", "left")
            .withColumn("key", F.explode(F.when(F.col("chunks").isNull(), F.array("key")).otherwise(cells)))
            .drop("chunks")
        )
    return index.repartition("key").sortWithinPartitions("key")


def whole_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no value of it is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def close_pairs(keys: np.ndarray, prints: np.ndarray, distance: int, equal_bytes: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs with the same key whose fingerprints differ in at most ``distance`` bits.

    Both arrays are sorted by key.  Pairs are first tallied by the bytes they have in
    common at the same place; only those with ``equal_bytes`` or more are compared bit by bit.
    """
    left = np.arange(len(keys) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        differing = prints[left] ^ prints[left + step]
        near = np.ones(len(left), bool)
        if equal_bytes:
            near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= equal_bytes
        near &= np.bitwise_count(differing) <= distance
        yield left[near], left[near] + step
        step += 1


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the rows of one key exactly as all their close pairs would.

    Walks the graph of close pairs without listing it: each row taken from the queue is
    compared with the rows not reached yet.
    """
    waiting = np.arange(len(prints))
    queue: list[int] = []
    while len(waiting):
        if not queue:
            queue.append(int(waiting[0]))
            waiting = waiting[1:]
        row = queue.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[row]) <= distance
        for other in waiting[near].tolist():
            yield row, other
            queue.append(other)
        waiting = waiting[~near]


def _link_batches(distance: int, equal_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            keys = table.column(0).to_numpy()
            prints = table.column(1).to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            pairs = []
            for start, size in zip(starts[sizes > LONG_RUN].tolist(), sizes[sizes > LONG_RUN].tolist()):
                linked = np.array(list(spanning_links(prints[start : start + size], distance)), np.int64).reshape(-1, 2)
                pairs.append(linked + start)
            short = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LONG_RUN), sizes))
            for a, b in close_pairs(keys[short], prints[short], distance, equal_bytes):
                pairs.append(np.stack([short[a], short[b]], axis=1))
            found = prints.view(np.int64)[np.concatenate(pairs)] if pairs else np.empty((0, 2), np.int64)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return run


def link_fingerprints(prints: DataFrame, keys: Column, distance: int, equal_bytes: int = 0) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``fingerprint`` within ``distance`` bits.

    ``keys`` are the index keys of the column ``fingerprint``, made so that close values have
    one in common; close pairs must also agree on ``equal_bytes`` bytes.  Values that many
    others are close to get enough links to connect them, not all pairs.
    """
    index = prints.select("fingerprint").distinct().select(F.explode(keys).alias("key"), "fingerprint")
    return by_key(index, "fingerprint").mapInArrow(_link_batches(distance, equal_bytes), "a bigint, b bigint").distinct()
