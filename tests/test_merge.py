import pytest
from pyspark.sql import functions as F

from tablewright.operators.merge import action_counts, assign_identity, insert_new_keys, upsert
from tablewright.plans import catalog
from tablewright.sinks.tables import TableSpec, create_table, upsert_table, write_append
from tablewright.workspace import run_database

AUDIT = "created_at string, created_by string, updated_at string, updated_by string"


CURVE = "vendor string, curve_name string, unit string, region string, table_id bigint, " + AUDIT


def curve(name, unit, stamp, vendor="north", region="NO1", table_id=None):
    return (vendor, name, unit, region, table_id, stamp, f"maker of {stamp}", stamp, f"editor of {stamp}")


def test_catalogue_merge_touches_changed_curves_only(spark):
    stored = [curve("spot", "EUR/MWh", "spring", table_id=1), curve("wind", "MW", "spring", table_id=2),
              curve("load", "MW", "spring", vendor=None, table_id=3), curve("hydro", None, "spring", table_id=4)]
    landed = [curve("spot", "EUR/MWh", "summer"), curve("wind", "GW", "summer"),
              curve("load", "MW", "summer", vendor=None, region=None), curve("solar", "MW", "summer")]
    merged = upsert(spark.createDataFrame(stored, CURVE), spark.createDataFrame(landed, CURVE), ["vendor", "curve_name"])
    found = {r["curve_name"]: r for r in merged.collect()}
    assert {k: r["_action"] for k, r in found.items()} == {
        "spot": "unchanged", "wind": "updated", "load": "updated", "hydro": "kept", "solar": "inserted"
    }
    assert (found["wind"]["unit"], found["wind"]["created_at"], found["wind"]["updated_by"]) == ("GW", "spring", "editor of summer")
    assert found["load"]["region"] is None and found["load"]["table_id"] == 3
    assert found["spot"]["updated_at"] == "spring" and found["solar"]["table_id"] is None


def test_stamps_fall_back_to_the_declared_ones(spark):
    stored = spark.createDataFrame([curve("spot", "EUR/MWh", "spring")], CURVE)
    landed = spark.createDataFrame([("north", "spot", "ct/kWh"), ("north", "gas", "EUR/MWh")], "vendor string, curve_name string, unit string")
    merged = upsert(stored, landed, ["vendor", "curve_name"], insert_defaults={"created_by": "first load"}, update_defaults={"updated_by": "daily load"})
    found = {r["curve_name"]: (r["created_by"], r["updated_by"]) for r in merged.collect()}
    assert found == {"spot": ("maker of spring", "daily load"), "gas": ("first load", None)}


def test_a_source_that_repeats_a_key_is_refused(spark):
    db, _ = run_database(spark, "repeated_keys")
    stored = spark.createDataFrame([curve("spot", "EUR/MWh", "spring")], CURVE)
    create_table(spark, TableSpec(name=f"{db}.curves", schema=stored.schema, keys=("vendor", "curve_name")))
    write_append(stored, f"{db}.curves")
    twice = spark.createDataFrame([curve("spot", "GW", "summer")] * 2, CURVE)
    with pytest.raises(ValueError):
        upsert_table(twice, f"{db}.curves", drop_duplicates=False)
    assert [r["unit"] for r in spark.table(f"{db}.curves").collect()] == ["EUR/MWh"]


def test_a_merge_that_breaks_a_constraint_leaves_the_catalogue(spark, small_dir):
    curves = spark.read.parquet(f"{small_dir}/curves.parquet")
    name = catalog.catalog_table(spark, curves, "constraint_test")
    row = curves.limit(1).withColumn("curve_name", F.lit("new curve"))
    broken = catalog.checked_merge(row.withColumn("curve_id", F.lit(None).cast("bigint")), name)
    assert not broken.where("violating_rows > 0").isEmpty() and spark.table(name).count() == curves.count()


def test_guard_and_evolution(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "a", 5)], "id int, name string, v int")
    source = spark.createDataFrame([(1, "b", 6, None), (2, "b", 4, 30)], "id int, name string, v int, age int")
    guarded = {r["id"]: r["_action"] for r in upsert(target, source, ["id"], guard="s.v > t.v").collect()}
    assert guarded == {1: "updated", 2: "unchanged"}
    same = spark.createDataFrame([(1, "a", 5, 40), (2, "a", 5, None)], "id int, name string, v int, age int")
    evolved = upsert(target, same, ["id"], schema_evolution=True)
    got = {r["id"]: (r["_action"], r["age"]) for r in evolved.collect()}
    assert got == {1: ("updated", 40), 2: ("unchanged", None)}
    assert evolved.columns == ["id", "name", "v", "age", "_action"]


def test_upsert_all_updates_every_match(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, value string")
    source = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "id int, value string")
    counts = {r["_action"]: r["row_count"] for r in action_counts(upsert(target, source, ["id"], smart_update=False)).collect()}
    assert counts == {"updated": 2, "inserted": 1, "kept": 1}


def test_insert_new_keys_plain_equality(spark):
    target = spark.createDataFrame([(None, "k1", "t"), ("v", "k2", "t")], "vendor string, name string, x string")
    source = spark.createDataFrame(
        [(None, "k1", "s"), ("v", "k2", "s"), ("v", "k3", "s"), ("v", "k3", "s2")], "vendor string, name string, x string"
    )
    out = insert_new_keys(target, source, ["vendor", "name"])
    assert out.count() == 5  # the NULL-vendor row and both rows of the new key insert
    assert out.where(F.col("x") == "s").count() == 2


def test_identity_continues_sequence(spark):
    df = spark.createDataFrame(
        [(i, i if i % 3 else None) for i in range(1, 40)], "k int, table_id bigint"
    ).repartition(5)
    out = assign_identity(df, "table_id", 100)
    ids = [r["table_id"] for r in out.collect()]
    assert len(ids) == len(set(ids)) == 39 and None not in ids
    new = sorted(i for i in ids if i > 100)
    assert new == list(range(101, 101 + 13))
