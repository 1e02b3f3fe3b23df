"""Plan shape of the core operators on the curve tables: no Python row evaluation, no
cross products or nested-loop joins, filters in the scan, partial aggregation before the
shuffle of the latest-version step."""

import os

import pytest

from tablewright.operators.dedup import dedup_latest, late_arrivals
from tablewright.operators.history import initial_history, scd2_merge
from tablewright.operators.merge import upsert
from tablewright.operators.quality import check_and_split, collect_rules, rules_for_table
from tablewright.operators.timeseries import catchup_ranges, interpolate_linear
from tablewright.plans.common import CATALOG_ATTRIBUTES, CATALOG_KEY, POINT_KEY, POINT_ORDER, RUN_TIME

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark, data_dir):
    def read(name):
        return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

    points, curves, feed = read("curve_points"), read("curves"), read("curve_feed")
    rules = collect_rules(rules_for_table(read("quality_rules"), "market_curves", "curve_points"))
    return {
        "latest": dedup_latest(points, POINT_KEY, POINT_ORDER),
        "late": late_arrivals(points, POINT_KEY),
        "upsert": upsert(curves, dedup_latest(feed, CATALOG_KEY, ["valid_from", "updated_at"]), CATALOG_KEY),
        "history": scd2_merge(initial_history(curves, CATALOG_KEY, CATALOG_ATTRIBUTES), feed, CATALOG_KEY,
                              CATALOG_ATTRIBUTES),
        "interpolation": interpolate_linear(points.where("frequency = 'D'"), ["curve_name", "tag", "issued_at"],
                                            "delivery_start", ["value"]),
        "quality": check_and_split(points, rules),
        "catchup": catchup_ranges(read("load_requests"), curves, points, RUN_TIME, RUN_TIME),
    }


@pytest.mark.parametrize("name", ["latest", "late", "upsert", "history", "interpolation", "quality", "catchup"])
def test_no_python_or_pairwise_joins(spark, small_dir, name):
    text = plan(_frames(spark, small_dir)[name])
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_latest_version_aggregates_before_shuffle(spark, small_dir):
    text = plan(_frames(spark, small_dir)["latest"])
    assert "partial_max" in text
    assert "Window" not in text


def test_point_filters_reach_the_scan(spark, small_dir):
    from tablewright.plans.points import curve_points_parameterized_extract

    text = plan(curve_points_parameterized_extract(spark, small_dir))
    assert "PushedFilters: [IsNotNull(curve_name), IsNotNull(delivery_start), EqualTo(curve_name,eu.pwr.spot.price.fc.h)" in text
