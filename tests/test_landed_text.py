"""Text conversion, clustered files and forecasts in two shapes, on small made-up rows."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.functions.conversion import TextColumn, convert_text
from tablewright.plans import runs
from tablewright.sinks.clustering import range_edges
from tablewright.sinks.tables import TableSpec, create_table, table_location, write_append
from tablewright.workspace import run_database

NAMES = ["Run_ID", "SERIES_KEY", "Delivery_Start_UTC", "FILE_CREATION_UTC", "UPDATED_AT", "VALUE_MW"]
TIME = "2026-03-29 01:30:00.000001"


@pytest.mark.parametrize("zone", ["UTC", "Europe/Zurich", "America/New_York"])
def test_every_landed_row_is_loaded_or_quarantined(spark, zone):
    good = [("r1", "s", TIME, TIME, TIME, v) for v in ("1.1 MW", "-0.1234567890123456789 MW", "NaN MW", "", None, "1e-7 MW")]
    bad = [("r2", "s", TIME, TIME, "pending", "1 MW"), ("r3", "s", "2026-02-30 00:00:00.000000", TIME, "", "1 MW"),
           ("r4", "s", TIME, TIME, None, "1 kW"), ("r5", "s", TIME, TIME, TIME, "5d MW"), ("r6", "s", "29.03.2026", TIME, TIME, "x")]
    db, _ = run_database(spark, "landed_text")
    table, quarantine = f"{db}.runs", f"{db}.failed"
    runs.landed_runs_tables(spark, table, quarantine)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        landed = spark.createDataFrame(good + good[:2] + bad, ", ".join(f"{n} string" for n in NAMES))
        runs.load_landed_runs(landed, table, quarantine)
        loaded = spark.table(table).select("run_id", F.unix_micros("delivery_start_utc").alias("t"), F.col("value_mw").cast("string").alias("v"))
        loaded, failed = loaded.collect(), spark.table(quarantine).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    moment = int(dt.datetime(2026, 3, 29, 1, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 1
    assert {r["t"] for r in loaded} == {moment}
    # Empty and missing text are both NULL, and repeated rows are loaded once.
    assert sorted(str(r["v"]) for r in loaded) == ["-0.12345678901234568", "1.0E-7", "1.1", "NaN", "None"]
    assert {r["run_id"]: r["failed_columns"] for r in failed} == {
        "r2": ["updated_at"], "r3": ["delivery_start_utc"], "r4": ["value_mw"], "r5": ["value_mw"], "r6": ["delivery_start_utc", "value_mw"],
    }
    assert {tuple(r)[:6] for r in failed} == set(bad)


def test_names_that_become_equal_are_refused(spark):
    landed = spark.sql("SELECT 'a' AS RUN_ID, 'b' AS run_id")
    with pytest.raises(ValueError, match="both be named"):
        runs.load_landed_runs(landed, "unused", "unused")


def test_whole_numbers_and_dates_convert(spark):
    rows = spark.createDataFrame([("7", "2026-01-02"), ("7.5", "2026-01-02"), ("99999999999", "soon"), ("", "")], "n string, d string")
    good, bad = convert_text(rows, [TextColumn("n", "int"), TextColumn("d", "date")])
    assert sorted(map(str, good.collect())) == ["Row(n=7, d=datetime.date(2026, 1, 2))", "Row(n=None, d=None)"]
    assert sorted(r["failed_columns"] for r in bad.collect()) == [["n"], ["n", "d"]]


def test_a_filter_on_either_cluster_column_skips_most_files(spark):
    rows = spark.range(40_000).select(
        F.format_string("series %03d", F.pmod(F.xxhash64("id"), F.lit(200))).alias("series"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10_000_000))).alias("at"), "id",
    )
    rows = rows.unionByName(rows.limit(3).withColumn("series", F.lit(None).cast("string")))
    db, _ = run_database(spark, "clustered")
    create_table(spark, TableSpec(f"{db}.t", rows.schema, cluster_cols=("series", "at")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        write_append(rows, f"{db}.t")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.table(f"{db}.t")
    assert written.count() == 40_003 and written.exceptAll(rows).isEmpty()
    parts = list(pq.ParquetDataset(table_location(spark, f"{db}.t").removeprefix("file:")).fragments)
    for column in (0, 1):
        found = [p.metadata.row_group(0).column(column).statistics for p in parts]
        ranges = [(s.min, s.max) for s in found if s.has_min_max]
        value = sorted(low for low, _ in ranges)[len(ranges) // 2]
        read = sum(low <= value <= high for low, high in ranges)
        assert len(ranges) > 50 and 0 < read <= len(parts) / 3  # at least two thirds are skipped


def test_range_edges_of_frequent_and_missing_values():
    assert range_edges([None, None], 4) == []
    assert range_edges(["b"] * 90 + ["a", None, "c"], 4) == ["b"]


def test_arrays_of_unequal_length_keep_their_tail(spark):
    t = [dt.datetime(2026, 1, 1, h) for h in range(3)]
    documents = spark.createDataFrame(
        [(1, "s", "m", t[0], (t,), ([1.0],)), (2, "s", None, None, (t[:1],), (None,)), (3, "s", "m", t[0], ([],), ([],)),
         (4, "s", "m", t[0], (None,), ([1.0],)), (5, "s", "m", t[0], (t[:1],), ([None, 2.0],))],
        "payload_id bigint, series string, member string, issued_at timestamp, times struct<content: array<timestamp>>, "
        "values struct<content: array<double>>",
    )
    quantiles = spark.createDataFrame([("r", "s", t[0], 1.0, None, 3.0)], "run_id string, series string, delivery_start_utc timestamp, p10 double, p50 double, p90 double")
    out = [(r["source"], r["payload_id"] or r["run_id"], r["member"], r["value_at"], r["value"]) for r in runs.unify_forecasts(documents, quantiles).collect()]
    assert sorted(out, key=str) == sorted([
        ("payload", 1, "m", t[0], 1.0), ("payload", 1, "m", t[1], None), ("payload", 1, "m", t[2], None), ("payload", 2, None, t[0], None),
        ("payload", 5, "m", t[0], None), ("model_run", "r", "p10", t[0], 1.0), ("model_run", "r", "p50", t[0], None), ("model_run", "r", "p90", t[0], 3.0),
    ], key=str)
