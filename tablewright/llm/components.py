"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import ensure_checkpoint_dir

# Once no more links than this are left, one task joins them directly.
LAST_LINKS = 100_000


def _join_directly(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    columns = [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())]
    yield pa.record_batch(columns, ["node", "root"])


def connected_components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """Give every linked node a representative of its component: ``(node, root)``.

    ``links`` has two bigint columns ``a`` and ``b``; repeated links and loops do no harm,
    and nodes without a link to another node don't appear in the result.  In every round
    each node joins the neighbour (or itself) that comes first in an order drawn anew for
    the round, and the joined nodes are merged.  That shrinks long chains by a constant
    share, so the number of rounds grows with the logarithm of the number of links.  A
    round is one partial minimum per node and two joins; no neighbourhood is gathered.
    When ``last_links`` or fewer links are left, a single task joins them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    live = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    turn = 0
    while True:
        last = live.limit(last_links + 1).count() <= last_links
        if last:
            chosen = live.coalesce(1).mapInArrow(_join_directly, "node bigint, root bigint")
        else:
            rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)), F.col(c).alias("to"))
            ends = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
            chosen = live.select(F.inline(ends)).groupBy("a").agg(F.min(rank("b")).alias("best"))
            chosen = chosen.select(F.col("a").alias("node"), F.least(rank("a"), "best")["to"].alias("root"))
        chosen = chosen.checkpoint()
        if labels is None:
            labels = chosen
        else:
            step = chosen.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        if last:
            return labels
        left = chosen.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = chosen.select(F.col("node").alias("b"), F.col("root").alias("y"))
        live = (
            live.join(left, "a").join(right, "b").filter("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
        )
        turn += 1
