import datetime as dt
import io
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from tablewright.sources.payloads import flatten_points, invalid_payloads, with_validity
from tablewright.sources.tables import incremental_scan, incremental_union, lookback_scan

SCHEMA = "name string, unit string, ts timestamp, value double"
ROWS = [(" lead", "trail ", dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 1.5), ("", None, None, float("nan")),
        ('say "hi", twice', "x", dt.datetime(2024, 1, 2), None)]


def _same(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
    return sorted(map(norm, a), key=repr) == sorted(map(norm, b), key=repr)


def test_payloads(spark):
    # Made-up payloads: a valid one, a truncated one and one without points.
    df = spark.createDataFrame(
        [(1, "c", "t", dt.datetime(2024, 1, 1), '{"curve":"c","points":[[0,1.5],[3600000,null]]}'),
         (2, "c", None, dt.datetime(2024, 1, 1), '{"curve":"c","points":[[0,1'),
         (3, "c", None, dt.datetime(2024, 1, 1), '{"curve":"c","points":[]}')],
        "payload_id long, curve_name string, tag string, issued_at timestamp, payload string",
    )
    pts = [tuple(r) for r in flatten_points(df).orderBy("value_at").collect()]
    assert pts == [(1, "t", dt.datetime(2024, 1, 1), "c", dt.datetime(1970, 1, 1), 1.5),
                   (1, "t", dt.datetime(2024, 1, 1), "c", dt.datetime(1970, 1, 1, 1), None)]
    assert [r["payload_id"] for r in invalid_payloads(df).collect()] == [2]


def test_incremental_reads(spark):
    src = spark.createDataFrame([(i,) for i in range(10)], "id bigint")
    target = spark.createDataFrame([(i,) for i in range(5)], "id bigint")
    assert incremental_scan(src, "id", target).count() == 5
    assert incremental_scan(src, "id", None, fallback_mark=5).count() == 4
    assert incremental_scan(src, "id").count() == 10
    days = spark.createDataFrame([(i, dt.datetime(2024, 1, 1 + i)) for i in range(5)], "id int, updated_at timestamp")
    assert lookback_scan(days, "updated_at", 2).count() == 3
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, value string")
    b = spark.createDataFrame([(2, "y", "z"), (3, "w", "z")], "id bigint, value string, other string")
    union = incremental_union([a, None, b], "id", 1)
    assert union.columns == ["id", "value", "other"] and union.count() == 3


def test_incremental_scan_pushes_filter_to_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).write.parquet(path)
    plan = incremental_scan(spark.read.parquet(path), "id", spark.range(50))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,49)]" in plan


def test_json_that_a_variant_refuses_is_still_json(spark):
    texts = ['{"a": 1, "a": 2, "points": []}', '{"points": [[1', "{}", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, payload string")
    assert [r["id"] for r in with_validity(rows).where("_valid_json").collect()] == [0, 2]


def test_marks_hold_in_the_repeated_hour(spark, monkeypatch):
    before = os.environ.get("TZ", "UTC")
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        # Four half hours around the end of summer time, 2026-10-25 01:00 UTC.
        rows = spark.range(4).select(F.timestamp_seconds(F.lit(1792887000) + F.col("id") * 1800).alias("at"))
        for seen in range(4):
            assert incremental_scan(rows, "at", rows.orderBy("at").limit(seen + 1)).count() == 3 - seen
        assert lookback_scan(rows, "at", 1 / 24).count() == 3
    finally:
        monkeypatch.setenv("TZ", before)
        time.tzset()
