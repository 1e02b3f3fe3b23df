"""Tags of published views, days when the clocks change, and rule templates, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.functions.zones import hours_in_day, local_time
from tablewright.operators.quality import check_templates
from tablewright.sinks.tables import create_table, licensed_view, spec_from_frame, table_comment, table_tags
from tablewright.sources.archives import split_records
from tablewright.sources.payloads import is_json
from tablewright.workspace import run_database


def test_view_inherits_comment_and_tags(spark):
    db, _ = run_database(spark, "tags")
    spec, _ = spec_from_frame(spark.range(1), f"{db}.t", comment="It's a table", tags={"domain": "power", "owner": "desk"})
    create_table(spark, spec)
    licensed_view(spark, spec.name, f"{db}.v", "free", {"tag.owner": "sales"})
    assert table_comment(spark, f"{db}.v") == "It's a table"
    assert table_tags(spark, f"{db}.v") == {"domain": "power", "owner": "sales"}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_local_days_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = spark.sql("SELECT explode(array(DATE'2026-03-29', DATE'2026-10-25', DATE'2026-07-01')) AS d")
        assert [r[0] for r in days.select(hours_in_day(F.col("d"), "Europe/Zurich")).collect()] == [23, 25, 24]
        instant = spark.range(1).select(local_time(F.timestamp_seconds(F.lit(1_774_740_600)), "Europe/Zurich")).first()[0]
        assert instant == dt.datetime(2026, 3, 29, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_templates_count_bad_text_as_failing(spark):
    rows = spark.createDataFrame([("5", "2026-01-01 00:00:00.000"), ("x", "01/01/2026"), (None, None), ("-1", "")], "n string, t string")
    templates = spark.createDataFrame(
        [("set", "Not_Null", "n, t", None), ("time", "valid_timestamp_format", "t", " "), ("positive", "OWN", "n", "n > 0"), ("none", "OTHER", "n", None)],
        "Name string, Rule string, Column string, Constraint string",
    )
    assert sorted(map(tuple, check_templates(rows, templates).collect())) == [("positive", 1, 3, 4), ("set", 3, 1, 4), ("time", 1, 3, 4)]
    assert check_templates(rows, templates.limit(0)).count() == 0
    assert sorted(map(tuple, check_templates(rows.limit(0), templates).collect()))[0] == ("positive", 0, 0, 0)


def test_json_is_one_document_and_nothing_else(spark):
    good = ['{"a": 1}', ' {"a": 1, "a": 2}\n', "[1, 2]", '{"a": "}]"}']
    bad = ['{"a": 1} junk}', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}] [1]', '{"a": 1', "", None, '{"a": 1}, "b": {}']
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, valid boolean")
    assert rows.where(is_json(F.col("t")) != F.col("valid")).collect() == []


def test_quotes_inside_values_do_not_join_records():
    lines = ['"5\\" pipe",1\n', '"a\n', 'b",2\n', '"c ""d""",3\n', '"back\\\\",4']
    assert list(split_records(lines)) == ['"5\\" pipe",1', '"a\nb",2', '"c ""d""",3', '"back\\\\",4']
