"""Compare two replicas of a web archive by hash trees and locate damaged records.

The leaves of a tree are hashes of records, gathered by ranges of their offset in an
archive file; each level above hashes sixteen neighbouring ranges.  Replicas are compared
from the roots down, and only ranges whose hashes differ are looked into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import ensure_checkpoint_dir

RANGE_BYTES = 1 << 16
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``digest`` (SHA-256 of the record) and ``copies`` of the records."""
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    return records.groupBy("archive", F.col("offset").cast("bigint").alias("offset"), digest.alias("digest")).agg(
        F.count("*").alias("copies")
    )


def _node(*ordered: str) -> Column:
    """Hash of a group's rows in the order of the named columns."""
    row = F.struct(*ordered)
    return F.sha2(F.to_json(F.array_sort(F.collect_list(row))), 256).alias("hash")


def _tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of the tree, offset ranges first, roots last: ``archive``, ``branch``, ``hash``."""
    branch = F.floor(F.coalesce(F.col("offset"), F.lit(-1)) / RANGE_BYTES).alias("branch")
    tree = [hashes.groupBy("archive", branch).agg(_node("offset", "digest", "copies")).checkpoint()]
    for _ in range(levels):
        up = F.floor(F.col("branch") / FANOUT).alias("up")
        tree.append(tree[-1].groupBy("archive", up).agg(_node("branch", "hash")).withColumnRenamed("up", "branch"))
    return tree


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """List the records in which ``replica`` differs from ``primary``.

    Both have ``archive`` (file name), ``offset`` and ``record`` (text or bytes).  Returns
    ``archive``, ``offset``, ``problem`` (``changed``, ``missing`` in the replica or
    ``extra`` in it) and the SHA-256 of the record on either side.  Equal replicas, also
    two empty ones, give no rows.  A NULL record counts as empty and a NULL file name or
    offset as a value of its own.  Of records that repeat at one offset the number counts
    too.  Other columns are ignored.
    """
    ensure_checkpoint_dir(primary.sparkSession)
    ours, theirs = record_hashes(primary).checkpoint(), record_hashes(replica).checkpoint()
    last = ours.select("offset").union(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while RANGE_BYTES * FANOUT**levels <= last:
        levels += 1
    left, right = _tree(ours, levels), _tree(theirs, levels)

    differing = None
    for a, b in zip(reversed(left), reversed(right)):
        if differing is not None:
            below = lambda t: t.join(
                differing, t["archive"].eqNullSafe(differing["in"]) & (F.floor(t["branch"] / FANOUT) == differing["up"]), "left_semi"
            )
            a, b = below(a), below(b)
        a, b = a.alias("a"), b.alias("b")
        same = F.expr("a.archive <=> b.archive and a.branch = b.branch")
        differing = a.join(b, same, "full_outer").filter("not (a.hash <=> b.hash)").select(
            F.expr("if(a.hash is null, b.archive, a.archive)").alias("in"), F.coalesce("a.branch", "b.branch").alias("up")
        ).checkpoint()

    def suspects(hashes: DataFrame) -> DataFrame:
        branch = F.floor(F.coalesce(hashes["offset"], F.lit(-1)) / RANGE_BYTES)
        inside = hashes["archive"].eqNullSafe(differing["in"]) & (branch == differing["up"])
        return hashes.join(differing, inside, "left_semi")

    # Records found on both sides are fine; what is left over at an offset was changed.
    whole = ["archive", "offset", "digest", "copies"]
    sides = suspects(ours).withColumn("ours", F.lit(True)).unionByName(suspects(theirs).withColumn("ours", F.lit(False)))
    odd = sides.groupBy(*whole).agg(F.count("*").alias("n"), F.max("ours").alias("ours")).filter("n = 1")
    problem = F.expr("case when replica_digest is null then 'missing' when primary_digest is null then 'extra' else 'changed' end")
    return odd.groupBy("archive", "offset").agg(
        F.min(F.when(F.col("ours"), F.col("digest"))).alias("primary_digest"),
        F.min(F.when(~F.col("ours"), F.col("digest"))).alias("replica_digest"),
    ).select("archive", "offset", problem.alias("problem"), "primary_digest", "replica_digest")
