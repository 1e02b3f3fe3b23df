import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.functions.audit import audit_columns, business_columns
from tablewright.functions.casts import cast_column, cast_timestamp_columns, regex_replace
from tablewright.functions.reshape import unpivot_columns
from tablewright.operators import columns
from tablewright.operators.quality import read_rules_file, rules_for_table
from tablewright.operators.relational import join_on_keys, union_by_name
from tablewright.operators.sqltext import bind_placeholders, sql_transform, transform_chain
from tablewright.plans.points import curve_points_json_export
from tablewright.sinks import tables as sinks
from tablewright.workspace import run_database, run_folder

T0 = dt.datetime(2027, 1, 1)


def test_curve_points_are_projected_by_configuration(spark, small_dir):
    points = spark.read.parquet(f"{small_dir}/curve_points.parquet")
    spikes = columns.filter_rows(points, "value > 90000 and not isnan(value)")
    assert 0 < spikes.count() < columns.filter_rows(points, "").count() == points.count()
    wide = columns.add_missing_columns(spikes, {"unit": "'none'", "kilo": "value / 1000", "mega": "kilo / 1000"})
    first = wide.select("value", "kilo", "mega").first()
    assert wide.columns == [*points.columns, "kilo", "mega"] and first["mega"] == first["value"] / 1000 / 1000
    assert columns.reorder_columns(points, "value, tag").columns == ["value", "tag"]
    assert "source_file" not in columns.drop_columns(points, ["source_file", "not there"]).columns
    assert columns.rename_columns(points.select("tag"), rename_map={"tag": "member", "member": "ensemble"}).columns == ["ensemble"]
    assert columns.select_expressions(points, ["upper(frequency) AS step"]).columns == ["step"]
    assert columns.select_column(columns.alias_relation(points, "p"), "p.*").columns == points.columns


def test_audit_and_casts(spark):
    df = spark.createDataFrame([(1, "x", T0)], "id int, created_by string, ts timestamp")
    stamped = audit_columns(df, ["created_at", "updated_by", "unknown"], T0, "me")
    assert stamped.columns == ["id", "ts", "created_at", "updated_by"]
    assert stamped.first()["updated_by"] == "me"
    assert business_columns(audit_columns(df, now=T0, user="u")).columns == ["id", "ts"]
    assert dict(cast_timestamp_columns(df).dtypes)["ts"] == "timestamp_ntz"
    assert cast_column(df, "id", "string").dtypes[0] == ("id", "string")
    bad = spark.createDataFrame([("12x",)], "v string")
    assert cast_column(bad, "v", "int", safe=True).first()["v"] is None
    assert regex_replace(df, "id", "[0-9]", "n").first()["id"] == "n"


def test_unpivot_of_catalogue_times(spark, small_dir):
    curves = spark.read.parquet(f"{small_dir}/curves.parquet").select("curve_id", "created_at", "created_by", "region")
    listed = unpivot_columns(curves.drop("created_at"), "field", "text", ["created_by", "region"])
    assert listed.count() == 2 * curves.count() and listed.columns == ["curve_id", "field", "text"]
    by_prefix = unpivot_columns(curves.drop("created_at"), "field", "text", value_col_prefix="created_")
    assert {r["field"] for r in by_prefix.select("field").distinct().collect()} == {"created_by"}
    with pytest.raises(ValueError):
        unpivot_columns(curves, "field", "text")


def test_sql_placeholders_and_chain(spark):
    text = "select * from t where a = $a and b >= {b} and c = '$other'"
    assert bind_placeholders(text, {"a": 1, "b": 2}) == "select * from t where a = :a and b >= :b and c = '$other'"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "a int, s string")
    # A value that looks like SQL stays a value.
    out = sql_transform(spark, "select * from t where s = $s or a = {a}", {"s": "x' or '1'='1", "a": 2}, {"t": df})
    assert [r["a"] for r in out.collect()] == [2]
    with pytest.raises(KeyError):
        transform_chain(df, [("no_such_transform", {})])
    assert transform_chain(df, [("filter_rows", {"predicate": "a = 1"})]).count() == 1


def test_catalogue_and_feed_share_one_relation(spark, small_dir):
    curves, feed = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("curves", "curve_feed"))
    both = union_by_name(curves, feed, allow_missing_columns=True)
    assert both.count() == curves.count() + feed.count()
    assert both.columns == [*curves.columns, "resolution_minutes", "valid_from"]
    assert join_on_keys(feed, curves.select("curve_name").distinct(), "curve_name").count() <= feed.count()


def test_rules_file_keys_ignore_case(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text('[{"Layer": "silver", "Schema": " Market ", "Table": "T", "Name": "n", "Constraint": "x > 0",'
                    ' "Enabled": true}, {"Schema": "market", "Table": "t", "Name": "off", "Constraint": "1=1",'
                    ' "Enabled": false}]')
    rules = rules_for_table(read_rules_file(spark, str(path)), "market", "t").collect()
    assert [r["rule_name"] for r in rules] == ["n"]


def test_table_sinks(spark):
    db, folder = run_database(spark, "sink_tests")
    schema = spark.createDataFrame([], "id bigint, name string, created_at timestamp, created_by string").schema
    name = f"{db}.t"
    spec = sinks.TableSpec(name=name, schema=schema, keys=("id",), comment="a table",
                           defaults={"created_at": dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc), "created_by": "loader"})
    assert sinks.create_table(spark, spec) and not sinks.create_table(spark, spec)
    assert sinks.table_keys(spark, name) == ["id"]
    sinks.write_append(spark.createDataFrame([(1, "a")], "id bigint, name string"), name)
    with pytest.raises(ValueError):
        sinks.write_append(spark.createDataFrame([(2, "b", 1)], "id bigint, name string, extra int"), name)
    sinks.write_append(spark.createDataFrame([(2, "b", 1)], "id bigint, name string, extra int"), name, schema_evolution=True)
    assert spark.table(name).columns == ["id", "name", "created_at", "created_by", "extra"]
    sinks.write_insert_overwrite(spark.createDataFrame([(3, "c")], "id bigint, name string"), name, ["id", "name"])
    row = spark.table(name).collect()
    assert len(row) == 1 and row[0]["created_by"] == "loader" and row[0]["created_at"] == T0
    with pytest.raises(ValueError):
        sinks.write_overwrite(spark.createDataFrame([(1,)], "id bigint"), name)
    sinks.write_overwrite(spark.table(name).where("id = 3"), name)
    assert spark.table(name).count() == 1
    view = sinks.licensed_view(spark, name, f"{db}.v", None)
    assert view.columns[-1] == "license" and view.first()["license"] is None
    assert sinks.table_comment(spark, f"{db}.v") == "a table"
    copy = sinks.table_copy(spark, name, f"{db}.c", {"owner": "team"}, f"{folder}/copy")
    sinks.write_append(spark.createDataFrame([(9, "z")], "id bigint, name string"), name)
    assert copy.count() == 1 and spark.table(name).count() == 2
    exported = sinks.json_export(spark.table(name), run_folder(spark, "export"), "t", now=T0)
    assert exported.endswith("t_20270101T000000") and spark.read.json(exported).count() == 2


def test_overwrite_replaces_schema_only_on_request(spark):
    db, _ = run_database(spark, "overwrite_schema")
    name = f"{db}.t"
    sinks.create_table(spark, sinks.TableSpec(name=name, schema=spark.createDataFrame([], "id bigint").schema,
                                              comment="kept"))
    sinks.write_append(spark.createDataFrame([(1,)], "id bigint"), name)
    wider = spark.createDataFrame([(2, "b")], "id bigint, name string")
    with pytest.raises(ValueError):
        sinks.write_overwrite(wider, name)
    sinks.write_overwrite(wider, name, overwrite_schema=True)
    assert spark.table(name).columns == ["id", "name"] and spark.table(name).count() == 1
    assert sinks.table_comment(spark, name) == "kept"


def test_replace_rows_switches_location_and_keeps_previous_files(spark):
    db, _ = run_database(spark, "replace_rows")
    name = f"{db}.t"
    sinks.create_table(spark, sinks.TableSpec(name=name, schema=spark.createDataFrame([], "id bigint").schema))
    sinks.write_append(spark.createDataFrame([(1,), (2,)], "id bigint"), name)
    before = sinks.table_location(spark, name)
    old_rows = spark.read.parquet(before).count()
    sinks.replace_rows(spark.table(name).where("id = 2"), name)
    after = sinks.table_location(spark, name)
    assert after != before
    assert [r["id"] for r in spark.table(name).collect()] == [2]
    assert spark.read.parquet(before).count() == old_rows == 2


def test_a_replaced_schema_keeps_the_declaration(spark):
    db, _ = run_database(spark, "replace_declared")
    name = f"{db}.declared"
    schema = spark.createDataFrame([], "id int, day string, unit string").schema
    sinks.create_table(spark, sinks.TableSpec(
        name=name, schema=schema, keys=("id",), partition_cols=("day",), comment="c", defaults={"unit": "MW"},
        cluster_cols=("unit",), tags={"owner": "a"},
    ))
    sinks.write_append(spark.createDataFrame([(1, "x", "kW")], schema), name)
    sinks.write_overwrite(spark.table(name).withColumn("more", F.lit(2)), name, overwrite_schema=True)
    assert [r.asDict() for r in spark.table(name).collect()] == [{"id": 1, "day": "x", "unit": "kW", "more": 2}]
    assert (sinks.table_keys(spark, name), sinks.table_tags(spark, name), sinks.table_comment(spark, name)) == (["id"], {"owner": "a"}, "c")
    assert sinks.is_partitioned(spark, name)
    spark.sql(f"INSERT INTO {name} (id, more, day) VALUES (2, 3, 'y')")
    assert spark.table(name).where("id = 2").first()["unit"] == "MW"
    sinks.write_overwrite(spark.table(name).select("day", "more"), name, overwrite_schema=True)
    assert sinks.table_keys(spark, name) == [] and spark.table(name).count() == 2


def test_points_are_exported_compressed_and_read_back_whole(spark, tmp_path):
    """Lines of JSON repeat the column names, so an export takes several times the space of its table."""
    points = spark.range(3000).select(
        F.lit(" a b ").alias("curve_name"), F.lit(None).cast("string").alias("tag"), F.timestamp_seconds("id").alias("issued_at"),
        F.timestamp_micros("id").alias("delivery_start"), F.lit("H").alias("frequency"), (F.col("id") / 7).alias("value"),
        F.lit("MW").alias("unit"), F.timestamp_seconds("id").alias("updated_at"), F.timestamp_seconds("id").alias("ingested_at"),
        F.lit("a.csv").alias("source_file"),
    )
    points.write.parquet(f"{tmp_path}/curve_points.parquet")
    exported = curve_points_json_export(spark, str(tmp_path))
    assert exported.exceptAll(points).isEmpty() and exported.count() == 3000
    assert all(f.endswith(".json.gz") for f in exported.inputFiles())
