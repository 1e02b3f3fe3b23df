"""Laws for jobs whose exact output is partly open (identity values, sampled rows,
estimates), checked on the small tables and on the tables with odd rows."""

import json
import os

import pytest

from compare import engine
from tablewright.plans import catalog, points

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_assigned_identities_continue_the_sequence(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = catalog.curve_catalog_assign_table_id(spark, data_dir).collect()
    top = engine(data_dir).execute("SELECT max(table_id) FROM curves").fetchone()[0] or 0
    inserted = [r["table_id"] for r in out if r["_action"] == "inserted"]
    ids = [r["table_id"] for r in out]
    assert None not in ids and len(set(ids)) == len(ids)
    assert sorted(inserted) == list(range(top + 1, top + 1 + len(inserted)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_surrogate_keys_follow_version_keys(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = points.curve_points_surrogate_key(spark, data_dir).collect()
    by_key: dict = {}
    for r in rows:
        by_key.setdefault((r["curve_name"], r["tag"], r["issued_at"], r["delivery_start"]), set()).add(r["point_key"])
    assert all(len(v) == 1 for v in by_key.values())
    assert len({next(iter(v)) for v in by_key.values()}) == len(by_key)
    assert all(0 <= r["point_key"] < 2 ** 60 for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_split(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    split = points.curve_points_quality_split(spark, data_dir).collect()
    failing = [r for r in split if r["_errors"] or r["_warnings"]]
    quarantined = points.curve_points_quarantine(spark, data_dir).collect()
    assert len(quarantined) == len(failing)
    for r in quarantined:
        doc = json.loads(r["json_data"])
        assert set(doc) == {"curve_name", "tag", "issued_at", "delivery_start", "frequency", "value", "unit",
                            "updated_at", "ingested_at", "source_file"}
        assert r["schema"] == "market_curves" and r["table"] == "curve_points" and r["created_by"] == "loader"
    got = sorted((r["errors"] or "", r["warnings"] or "") for r in quarantined)
    want = sorted((",".join(r["_errors"]), ",".join(r["_warnings"])) for r in failing)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_counts_exact_and_estimates_close(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = engine(data_dir)
    cols = [d[0] for d in con.execute("SELECT * FROM curve_points LIMIT 0").description]
    out = {r["column_name"]: r for r in points.curve_points_profile_approx(spark, data_dir).collect()}
    assert list(out) == cols
    total = con.execute("SELECT count(*) FROM curve_points").fetchone()[0]
    for c in cols:
        nulls, distinct = con.execute(f"SELECT count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}) FROM curve_points").fetchone()
        if c == "value":
            distinct = con.execute("SELECT count(DISTINCT CASE WHEN isnan(value) THEN 'nan' ELSE CAST(value AS VARCHAR) END) "
                                   "FROM curve_points WHERE value IS NOT NULL").fetchone()[0]
        assert out[c]["row_count"] == total and out[c]["null_count"] == nulls
        assert abs(out[c]["distinct_estimate"] - distinct) <= 0.05 * max(distinct, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_summary_counts_and_samples(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = engine(data_dir)
    predicates = {1: "value IS NULL", 2: "value < 0", 3: "delivery_start IS NULL"}
    names = {1: "null_value", 2: "negative_value", 3: "missing_delivery"}
    out = {r["alert_no"]: r for r in points.quality_alert_summary(spark, data_dir).collect()}
    assert set(out) == {1, 2, 3}
    for n, pred in predicates.items():
        count = con.execute(f"SELECT count(*) FROM curve_points WHERE {pred}").fetchone()[0]
        assert out[n]["title"] == f"Alert {n}: {names[n]}_curve_points"
        assert out[n]["match_count"] == count
        assert len(out[n]["sample"]) == min(5, count)
        assert all(len(json.loads(s)) == 10 for s in out[n]["sample"])


def test_model_run_load_is_incremental(spark, data_root):
    from tablewright.functions.names import clean_staging_names
    from tablewright.plans.runs import (
        NAME_ACRONYMS, load_model_runs, model_runs_table, model_runs_to_bronze, with_creation_stamp,
    )
    from tablewright.workspace import run_database

    data_dir = os.path.join(data_root, "sf0.001")
    staged = spark.read.parquet(os.path.join(data_dir, "model_runs.parquet"))
    first = staged.where("file_creation_utc < timestamp'2026-07-01'")
    db, _ = run_database(spark, "model_runs_law")
    name = model_runs_table(spark, f"{db}.model_runs", with_creation_stamp(clean_staging_names(staged, NAME_ACRONYMS)).schema)
    load_model_runs(first, name)
    load_model_runs(staged, name)
    spark.catalog.refreshTable(name)
    in_two = sorted(tuple(r) for r in spark.table(name).drop("delivery_month").collect())
    at_once = sorted(tuple(r) for r in model_runs_to_bronze(spark, data_dir).collect())
    assert in_two == at_once
    again = load_model_runs(staged, name)
    assert {r["_action"] for r in again.collect()} <= {"kept", "unchanged"}
    spark.catalog.refreshTable(name)
    assert sorted(tuple(r) for r in spark.table(name).drop("delivery_month").collect()) == in_two
