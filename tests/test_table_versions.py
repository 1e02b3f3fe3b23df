"""Streamed tables rewrite only the partitions they touch, and keep few old versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablewright.sinks.tables import TableVersions, replace_rows, swap_partitions
from tablewright.workspace import run_database


def _files(spark, name, column):
    """The files of each partition of a table."""
    rows = spark.table(name).select(column, F.input_file_name().alias("f")).distinct().collect()
    return {r[0]: {q["f"] for q in rows if q[0] == r[0]} for r in rows}


def test_folders_in_use_and_those_of_others_stay(spark):
    db, _ = run_database(spark, "kept_folders")
    name = f"{db}.parts"
    spark.sql(f"CREATE TABLE {name} (v int, p int) USING parquet PARTITIONED BY (p)")
    other = swap_partitions(spark.createDataFrame([(0, 1), (0, 2), (0, 3)], "v int, p int"), name)
    versions = TableVersions(spark, keep=1)
    written = []
    for v, parts in enumerate([(1, 2), (1,), (1,), (1,)], start=1):
        written.append(swap_partitions(spark.createDataFrame([(v, p) for p in parts], "v int, p int"), name))
        versions.wrote(written[-1])
    # The first still holds partition 2, the last is in use, and one replaced folder is kept.
    assert [os.path.exists(w.folder) for w in written] == [True, False, True, True]
    assert os.path.exists(other.folder)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(0, 3), (1, 2), (4, 1)]


def test_a_replaced_table_of_one_folder_can_be_read_from(spark):
    db, _ = run_database(spark, "one_folder")
    spark.sql(f"CREATE TABLE {db}.t (v bigint) USING parquet")
    versions = TableVersions(spark, keep=0)
    for _ in range(3):
        versions.wrote(replace_rows(spark.table(f"{db}.t").union(spark.range(1)), f"{db}.t"))
    assert spark.table(f"{db}.t").count() == 3 and len(versions.read) == 1
