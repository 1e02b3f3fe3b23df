import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablewright.functions.arrays import explode_array, unwrap_content, zip_arrays
from tablewright.functions.casts import cast_date_columns, cast_to_schema, decimal_to_bigint
from tablewright.functions.durations import add_iso_duration, iso_duration_between
from tablewright.functions.keys import surrogate_key
from tablewright.functions.lookup import map_values
from tablewright.operators.timeseries import interpolate_linear, split_time_ranges

D = dt.datetime


def test_iso_duration_add(spark):
    base = D(2024, 1, 31, 10, 0)
    cases = {
        "PT30S": D(2024, 1, 31, 10, 0, 30), "PT15M": D(2024, 1, 31, 10, 15), "PT2H": D(2024, 1, 31, 12),
        "P1D": D(2024, 2, 1, 10), "P1M": D(2024, 2, 29, 10), "P1Y": D(2025, 1, 31, 10),
        "PT1H30M": None, "P1W": None, "pt1h": None, "": None, None: None, " P1D": None,
    }
    df = spark.createDataFrame([(base, k) for k in cases], "t timestamp, d string")
    got = {r["d"]: r["e"] for r in df.select("d", add_iso_duration(F.col("t"), F.col("d")).alias("e")).collect()}
    assert got == cases


def test_iso_duration_up_to_the_last_year(spark):
    days = (D(9998, 12, 31) - D(2024, 1, 31)).days
    cases = {
        f"P{days}D": D(9998, 12, 31, 10), f"P{days + 1}D": None, f"P{7975 * 12 - 1}M": D(9998, 12, 31, 10),
        f"P{7975 * 12}M": None, "P7974Y": D(9998, 1, 31, 10), "P7975Y": None, "P2147483647M": None, "P99999999999D": None,
    }
    df = spark.createDataFrame([(D(2024, 1, 31, 10), k) for k in cases], "t timestamp, d string")
    got = df.select("d", F.date_format(add_iso_duration(F.col("t"), F.col("d")), "yyyy-MM-dd HH").alias("e")).collect()
    assert {r["d"]: r["e"] for r in got} == {k: v and v.strftime("%Y-%m-%d %H") for k, v in cases.items()}


def test_iso_duration_between(spark):
    s = D(2024, 1, 1)
    ends = {s + dt.timedelta(seconds=59.9): "PT59S", s + dt.timedelta(seconds=61): "PT1M",
            s + dt.timedelta(hours=5, minutes=59): "PT5H", s + dt.timedelta(days=29): "P29D",
            s + dt.timedelta(days=61): "P2M", s + dt.timedelta(days=800): "P2Y", s - dt.timedelta(seconds=5): "PT-5S"}
    df = spark.createDataFrame([(s, e) for e in ends] + [(None, s)], "a timestamp, b timestamp")
    got = {r["b"]: r["d"] for r in iso_duration_between(df, "a", "b", "d").collect()}
    for e, text in ends.items():
        assert got[e] == text
    assert got[s] is None


def test_casts(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-05", "2024-01-05 10:30:00", decimal.Decimal(12), 1.23456),
         (2, "nope", None, decimal.Decimal(10) ** 30, None)],
        "id bigint, invoice_date string, due_date string, big decimal(38,0), v double",
    )
    dates = cast_date_columns(df).collect()
    assert dates[0]["invoice_date"] == dt.date(2024, 1, 5) and dates[0]["due_date"] == dt.date(2024, 1, 5)
    assert dates[1]["invoice_date"] is None
    narrowed = decimal_to_bigint(df).collect()
    assert narrowed[0]["big"] == 12 and narrowed[1]["big"] is None
    conformed = cast_to_schema(df, "id string, v decimal(18,4)", select_target_columns=True)
    assert conformed.columns == ["id", "v"] and conformed.first()["v"] == decimal.Decimal("1.2346")


def test_arrays_and_lookup(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a"]), (2, None, ["b", "c"])], "id int, xs array<int>, ys array<string>")
    assert explode_array(df, "xs").columns == ["_xs"] and explode_array(df, "xs").count() == 2
    zipped = {r["id"]: r["z"] for r in zip_arrays(df, "z").collect()}
    assert [tuple(e) for e in zipped[2]] == [(None, "b"), (None, "c")]
    assert zipped[1][0]["xs"] == 1
    m = spark.createDataFrame([({"content": "v", "x": "y"},)], "m map<string,string>")
    assert unwrap_content(m).first()["m"] == "v"
    freq = spark.createDataFrame([("h",), ("H",), (None,), ("x",)], "f string")
    assert [r["c"] for r in map_values(freq, "f", "c", {"h": "H", "x": None}).collect()] == ["H", "H", None, "x"]


def test_surrogate_key_laws(spark):
    # Made-up keys where text moves between columns or is empty versus NULL.
    df = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("ab", "c")], "a string, b string"
    )
    keys = [r["k"] for r in surrogate_key(df, ["a", "b"], "k").collect()]
    assert keys[0] == keys[5]
    assert len(set(keys[:5])) == 5
    assert all(0 <= k < 2 ** 60 for k in keys)


def test_time_blocks(spark):
    df = spark.createDataFrame(
        [(1, D(2024, 1, 1), D(2024, 1, 5, 12), 3.0), (2, D(2024, 1, 1), D(2024, 1, 1), 1.0), (3, D(2024, 1, 1), None, 1.0)],
        "request_id long, from_date timestamp, to_date timestamp, block_width_days double",
    )
    out = [tuple(r) for r in split_time_ranges(df, "from_date", "to_date", "block_width_days", ["request_id"]).collect()]
    assert out == [
        (1, 0, D(2024, 1, 1), D(2024, 1, 4), 3.0, "overwrite"),
        (1, 1, D(2024, 1, 4), D(2024, 1, 5, 12), 1.5, "append"),
    ]


def test_interpolation(spark):
    df = spark.createDataFrame(
        [("s", D(2024, 1, 1), 1.0), ("s", D(2024, 1, 4), 4.0), ("s", D(2024, 1, 5), None), ("s", D(2024, 1, 2, 12), 9.0),
         ("t", D(2024, 1, 1), 5.0)],
        "k string, ts timestamp, value double",
    )
    out = {(r["k"], r["ts"]): (r["value"], r["interpolated_value"]) for r in interpolate_linear(df, ["k"], "ts", ["value"]).collect()}
    assert out[("s", D(2024, 1, 1))] == (1.0, 1.0)
    assert out[("s", D(2024, 1, 2))][0] is None
    # Between 1.0 on day 1 and the off-grid 9.0 at day 2 noon: two thirds of the way.
    assert abs(out[("s", D(2024, 1, 2))][1] - (1.0 + 8.0 / 1.5)) < 1e-9
    assert out[("s", D(2024, 1, 5))] == (None, None)
    assert ("s", D(2024, 1, 2, 12)) not in out
    assert out[("t", D(2024, 1, 1))] == (5.0, 5.0)
    assert len(out) == 6


def test_interpolation_across_chunks_equals_one_chunk(spark):
    # A sparse series whose neighbours lie several chunks away, and a series with a NULL tag.
    rows = [("s", None, D(2024, 1, 1), 1.0), ("s", None, D(2024, 1, 9), None), ("s", None, D(2024, 1, 17), 17.0),
            ("s", None, D(2024, 1, 20, 6), 3.0), ("s", None, D(2024, 1, 23), float("nan")), ("s", None, D(2024, 1, 26), 0.0),
            ("u", "t", D(2024, 2, 1), 2.0), ("u", "t", D(2024, 2, 7), 8.0)]
    df = spark.createDataFrame(rows, "k string, tag string, ts timestamp, value double")

    def norm(x):
        return None if x is None else ("NaN" if x != x else round(x, 9))

    def run(chunk):
        out = interpolate_linear(df, ["k", "tag"], "ts", ["value"], chunk=chunk).collect()
        return sorted(
            ((r["k"], r["tag"] or "", r["ts"], norm(r["value"]), norm(r["interpolated_value"])) for r in out), key=repr
        )

    assert run(2) == run(3) == run(1024)
    assert len(run(2)) == 26 + 7
