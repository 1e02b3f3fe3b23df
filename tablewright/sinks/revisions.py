"""A type-2 history kept from every revision of many keys, whatever order they arrive in.

Two tables hold it.  One has every revision, so that a late one can be put in its place even
where an earlier load saw nothing new.  The other has the versions.  Both are partitioned by
a hash of the key and by period: revisions by the time of the change, versions by the time
they ended, with open ones in a partition of their own.  A load rewrites the versions that
ended in or after the period of its oldest revision, in the key buckets it touches; files of
all earlier versions stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.history import scd2_merge
from tablewright.sinks.tables import TableSpec, create_table, stage, swap_partitions, write_append

BUCKET, PERIOD, ENDED = "key_bucket", "changed_period", "ended_period"
OPEN = (1 << 31) - 1  # the period of versions that have not ended
ALWAYS = -(1 << 31)  # the period of revisions without a time, which come before all others


@dataclass(frozen=True)
class RevisionHistory:
    """Names and layout of the two tables.

    ``order`` is unique per revision; of a key's revisions at one time the one with the
    greatest counts.
    """

    revisions: str
    versions: str
    keys: Sequence[str]
    tracked: Sequence[str]
    changed_at: str = "updated_at"
    order: str = "revision_id"
    key_buckets: int = 8
    period_seconds: int = 30 * 86_400

    @property
    def version_columns(self) -> list[str]:
        return [*self.keys, *self.tracked, "valid_from", "valid_to", "is_current"]

    def period(self, time: Column, missing: int) -> Column:
        return F.coalesce(F.floor(F.unix_seconds(time) / self.period_seconds).cast("int"), F.lit(missing))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.key_buckets)).cast("int")


def create_history(spark: SparkSession, history: RevisionHistory, schema: T.StructType) -> None:
    """Create both tables where they are missing; ``schema`` is that of the revisions."""
    whole = lambda name: T.StructField(name, T.IntegerType())
    columns = [*history.keys, *history.tracked, history.changed_at, history.order]
    create_table(spark, TableSpec(
        history.revisions, T.StructType([*(schema[c] for c in columns), whole(BUCKET), whole(PERIOD)]),
        keys=(history.order,), partition_cols=(BUCKET, PERIOD),
    ))
    times = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    fields = [*(schema[c] for c in [*history.keys, *history.tracked]), *times, T.StructField("is_current", T.BooleanType())]
    create_table(spark, TableSpec(
        history.versions, T.StructType([*fields, whole(BUCKET), whole(ENDED)]),
        keys=(*history.keys, "valid_from"), partition_cols=(BUCKET, ENDED),
    ))


def load_revisions(incoming: DataFrame, history: RevisionHistory) -> None:
    """Store new revisions and bring the versions they affect up to date.

    The history afterwards is that of all revisions loaded so far, in whatever parts and
    order.  Loading revisions again changes nothing, also after a load that broke off.
    """
    spark = incoming.sparkSession
    columns = [*history.keys, *history.tracked, history.changed_at, history.order]
    placed = incoming.select(*columns).withColumns(
        {BUCKET: history.bucket(), PERIOD: history.period(F.col(history.changed_at), ALWAYS)}
    )
    oldest = placed.groupBy(BUCKET).agg(F.min(PERIOD).alias("start")).collect()  # a row per bucket
    if not oldest:
        return

    def touched(period: str) -> Column:
        """Partitions of a touched bucket from its oldest revision on."""
        found = F.lit(False)
        for row in oldest:
            found = found | ((F.col(BUCKET) == row[BUCKET]) & (F.col(period) >= row["start"]))
        return found

    known = spark.table(history.revisions).where(touched(PERIOD)).select(history.order)
    new = placed.join(known, history.order, "left_anti").dropDuplicates([history.order])
    write_append(stage(new, "revisions").hint("rebalance", BUCKET, PERIOD), history.revisions)

    start = F.coalesce(*(F.when(F.col(BUCKET) == row[BUCKET], row["start"]) for row in oldest))
    rewritten = spark.table(history.versions).where(touched(ENDED))
    # Versions from before the oldest revision that it, or a later one, may end.
    standing = rewritten.where(history.period(F.col("valid_from"), ALWAYS) < start).select(
        *history.keys, *history.tracked, "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")
    )
    changes = spark.table(history.revisions).where(touched(PERIOD)).withColumnRenamed(history.changed_at, "valid_from")
    versions = scd2_merge(standing, changes, history.keys, history.tracked, tie_break=(history.order,))
    versions = versions.withColumns({BUCKET: history.bucket(), ENDED: history.period(F.col("valid_to"), OPEN)})
    swap_partitions(versions.hint("rebalance", BUCKET, ENDED), history.versions, touched(ENDED))
