import dataclasses
import datetime as dt

from pyspark.sql import functions as F
from tablewright.operators.quality import (
    Alert,
    Constraint,
    QualityRule,
    alert_summary,
    append_if_present,
    check_and_split,
    constraint_violations,
    generate_constraints,
    quality_metrics,
    quarantine_rows,
    valid_rows,
)

RULES = (
    "mapping_id int, mapping_ref_group string, mapping_ref_col string, mapping_ref_value string, "
    "source_column string, source_value string, match_expression string, mode string, description string, "
    "valid_to timestamp"
)


def _rules(spark):
    expired = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [
            (1, "unit", "unit", "EUR/MWh", "unit", "eur/mwh", None, "replace", None, None),
            (2, "unit", "unit", "MW", "unit", None, "unit LIKE '%w'", "REPLACE", None, None),
            (3, "unit", "unit", "XX", "unit", "eur/mwh", None, "replace", None, None),  # overlaps 1, loses
            (4, "unit", "unit", "OLD", "unit", "mw", None, "replace", None, expired),  # expired
            (5, "unit", "unit", "??", "unit", None, "unit ==== 1", "replace", None, None),  # does not parse
            (6, "unit", "unit", "??", "missing", "a", None, "replace", None, None),  # missing column
            (7, "unit", "unit", "KW", "unit", "kw", None, "replace", None, None),
            (0, "unit", "unit", "FIRST", "unit", None, "unit = 'kw'", "replace", None, None),  # lower id wins
            (10, "area", "area", "EU", None, None, "unit = 'EUR/MWh'", "enrich", None, None),  # sees replaced values
            (11, "area", "area", "ANY", None, None, "unit IS NOT NULL", "enrich", None, None),
        ],
        RULES,
    )


def _checked_rules():
    return [
        QualityRule(1, "id_present", "id IS NOT NULL", "error"),
        QualityRule(2, "positive", "v > 0", "warn"),
        QualityRule(3, "unique", "count(*) OVER (PARTITION BY id) = 1", "warn"),
    ]


def test_quality_split_metrics_quarantine(spark):
    df = spark.createDataFrame([(1, 1.0), (1, -1.0), (None, None), (2, float("nan"))], "id int, v double")
    rules = _checked_rules()
    checked = check_and_split(df, rules)
    by_v = {(r["id"], None if r["v"] is None or r["v"] != r["v"] else r["v"]): (r["_errors"], r["_warnings"]) for r in checked.collect()}
    assert by_v[(1, 1.0)] == ([], ["unique"])
    assert by_v[(1, -1.0)] == ([], ["positive", "unique"])
    assert by_v[(None, None)] == (["id_present"], ["positive"])
    assert valid_rows(checked).count() == 3
    metrics = {r["name"]: r for r in quality_metrics(df, rules, "s", "t", dt.datetime(2027, 1, 1), "u").collect()}
    for r in metrics.values():
        assert r["passing_records"] + r["failing_records"] == r["total_number_of_records"] == 4
    assert metrics["positive"]["failing_records"] == 2
    assert metrics["unique"]["evaluation"] == "20270101_0000"
    q = quarantine_rows(checked, "s", "t").collect()
    assert len(q) == 3
    assert {r["errors"] for r in q} == {None, "id_present"}


def test_constraints_and_templates(spark):
    df = spark.createDataFrame([(1, "A"), (1, "B"), (None, "Z"), (2, None)], "id int, kind string")
    got = {
        r["constraint_name"]: r["violating_rows"]
        for r in constraint_violations(
            df,
            [
                Constraint("id_nn", "not_null", ("id",)),
                Constraint("id_unique", "unique", ("id",)),
                Constraint("kind_ok", "check", sql="kind IN ('A', 'B')"),
            ],
        ).collect()
    }
    assert got == {"id_nn": 1, "id_unique": 2, "kind_ok": 1}
    tmpl = spark.createDataFrame(
        [("not_null", "a, b", None), ("VALID_TIMESTAMP_FORMAT", "t", ""), ("other", "x", None), ("NOT_NULL", "c", "keep")],
        "Rule string, Column string, Constraint string",
    )
    out = [r["Constraint"] for r in generate_constraints(tmpl).collect()]
    assert out[0] == "a IS NOT NULL AND b IS NOT NULL"
    assert out[1].startswith("try_to_timestamp(t")
    assert out[2] == "" and out[3] == "keep"


def test_alert_summary_sample_bound(spark):
    df = spark.createDataFrame([(i, None if i % 2 else float(i)) for i in range(20)], "id int, value double")
    out = {r["alert_no"]: r for r in alert_summary(df, [Alert(1, "null_value", "t", "value IS NULL"),
                                                        Alert(2, "big", "t", "value > 100")]).collect()}
    assert out[1]["title"] == "Alert 1: null_value_t" and out[1]["match_count"] == 10
    assert len(out[1]["sample"]) == 5 and out[2]["match_count"] == 0 and out[2]["sample"] == []


def test_gate_skips_missing_audit_tables(spark, caplog):
    from tablewright.plans.points import audit_tables, quality_gate

    df = spark.createDataFrame([(1, 1.0), (None, -1.0)], "id int, v double")
    metrics, quarantine = audit_tables(spark, "gate_test")
    with caplog.at_level("WARNING"):
        passed = quality_gate(df, _checked_rules(), metrics, "no_such_db_table_x")
    assert passed.count() == 1
    assert spark.table(metrics).count() == 3
    assert "does not exist" in caplog.text
    assert quality_gate(df, [], metrics, quarantine).count() == 2


def test_unique_columns_equal_the_window_they_stand_for(spark):
    rows = [(i % 7 if i % 5 else None, "a" if i % 3 else None, i) for i in range(30)] + [(99, "b", 1), (None, "c", 2)] + [(1, "hot", 3)] * 500
    df = spark.createDataFrame(rows, "k int, `s` string, `odd.name` int")
    sql = "count(*) OVER (PARTITION BY k, S) = 1"
    checked = check_and_split(df, [QualityRule(1, "unique", sql, "error"), QualityRule(2, "small", "k < 50", "warn")])
    assert "Window" not in checked._jdf.queryExecution().optimizedPlan().toString()
    assert checked.columns == [*df.columns, "_errors", "_warnings"]
    plain = df.withColumn("unique", F.expr(sql)).withColumn("small", F.expr("coalesce(k < 50, false)"))
    found = checked.select(*[f"`{c}`" for c in df.columns], F.size("_errors") == 0, F.size("_warnings") == 0)
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_quality_rows_keep_columns_their_table_lacks(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS narrow_findings (errors string) USING parquet")
    try:
        rows = spark.createDataFrame([("e", "w")], "errors string, warnings string")
        assert append_if_present(rows, "narrow_findings") and not append_if_present(rows, "no_such_findings")
        assert [tuple(r) for r in spark.table("narrow_findings").collect()] == [("e", "w")]
    finally:
        spark.sql("DROP TABLE narrow_findings")
