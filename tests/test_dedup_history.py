import datetime as dt
import itertools
import math

from tablewright.operators.dedup import dedup_before_write, dedup_latest, late_arrivals
from tablewright.operators.history import check_history, initial_history, scd2_merge

D = dt.datetime


def test_latest_nulls_lose_nan_wins(spark):
    df = spark.createDataFrame(
        [
            ("k", D(2024, 1, 2), 1.0),
            ("k", None, 9.0),  # NULL time loses
            ("k", D(2024, 1, 2), float("nan")),  # NaN is above every number
            ("k", D(2024, 1, 2), None),
            (None, D(2024, 1, 1), 3.0),  # NULL key is a key of its own
            (None, D(2024, 1, 1), 3.0),
        ],
        "id string, updated_at timestamp, value double",
    )
    got = {r["id"]: r for r in dedup_latest(df, ["id"], ["updated_at", "value"]).collect()}
    assert math.isnan(got["k"]["value"])
    assert got[None]["value"] == 3.0
    assert dedup_latest(df, ["id"], ["updated_at", "value"]).count() == 2


def test_dedup_before_write_modes(spark):
    df = spark.createDataFrame([(1, "a", D(2024, 1, 1)), (1, "b", D(2024, 1, 2))], "id int, val string, updated_at timestamp")
    assert dedup_before_write(df, None).count() == 2
    assert dedup_before_write(df, "id").first()["val"] == "b"
    assert dedup_before_write(df.drop("updated_at"), ["id"]).count() == 1


def test_late_arrivals_match_brute_force(spark):
    # Made-up versions of two keys, with ties, NULL versions and repeats.
    raw = [
        ("a", 1, 5), ("a", 2, 3), ("a", 3, 4), ("a", 3, 6), ("a", 4, None), ("a", 5, 2), ("a", 5, 2),
        ("a", 6, 7), ("a", 7, 6), (None, 1, 2), (None, 2, 1), (None, 2, 3), (None, 4, 1),
    ]
    rows = [(k, D(2024, 1, 1, a), None if v is None else D(2024, 1, v)) for k, a, v in raw]
    df = spark.createDataFrame(rows, "k string, ingested_at timestamp, updated_at timestamp")
    got = sorted(
        (r["k"] or "", r["ingested_at"], r["updated_at"], r["newer_updated_at"], r["lag_seconds"])
        for r in late_arrivals(df, ["k"]).collect()
    )
    want = []
    for k, a, v in rows:
        if v is None:
            continue
        newer = [(a2, v2) for k2, a2, v2 in rows if k2 == k and v2 is not None and a2 < a and v2 > v]
        if newer:
            first = min(a2 for a2, _ in newer)
            want.append((k or "", a, v, max(v2 for _, v2 in newer), int((a - first).total_seconds())))
    assert got == sorted(want)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "k string, attr string, valid_from timestamp, updated_at timestamp")


def test_scd2_laws_and_batches(spark):
    current = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "k string, attr string")
    start = initial_history(current, ["k"], ["attr"])
    feed_rows = [
        ("a", "y", D(2024, 1, 1), D(2024, 1, 1)),
        ("a", "y", D(2024, 1, 2), D(2024, 1, 2)),  # restates the current version: skipped
        ("a", "z", D(2024, 1, 3), D(2024, 1, 3)),
        ("a", "w", D(2024, 1, 3), D(2024, 1, 1)),  # same start, older update: loses
        ("b", "x", D(2024, 1, 5), None),  # equal to current: nothing
        ("d", "n", D(2024, 1, 4), D(2024, 1, 4)),  # new key
        ("d", "n", D(2024, 1, 4), D(2024, 1, 4)),  # exact repeat
    ]
    at_once = scd2_merge(start, _feed(spark, feed_rows), ["k"], ["attr"])
    assert check_history(at_once, ["k"]).count() == 0
    versions = {(r["k"], r["attr"], r["valid_from"], r["valid_to"], r["is_current"]) for r in at_once.collect()}
    assert ("a", "x", None, D(2024, 1, 1), False) in versions
    assert ("a", "z", D(2024, 1, 3), None, True) in versions
    assert ("b", "x", None, None, True) in versions
    assert ("d", "n", D(2024, 1, 4), None, True) in versions
    assert len(versions) == 6
    # Day by day, and with a replayed day, gives the same history.
    hist = start
    for day in sorted({r[2] for r in feed_rows}):
        batch = _feed(spark, [r for r in feed_rows if r[2] == day])
        once = spark.createDataFrame(scd2_merge(hist, batch, ["k"], ["attr"]).collect(), hist.schema)
        hist = spark.createDataFrame(scd2_merge(once, batch, ["k"], ["attr"]).collect(), hist.schema)
    assert {tuple(r) for r in hist.collect()} == {tuple(r) for r in at_once.select(*hist.columns).collect()}


def test_permutations_of_day_batches_agree(spark):
    current = spark.createDataFrame([("a", "x")], "k string, attr string")
    start = initial_history(current, ["k"], ["attr"])
    changes = [("a", v, D(2024, 1, d), D(2024, 1, d)) for d, v in [(1, "p"), (2, "q"), (3, "p")]]
    expected = {tuple(r) for r in scd2_merge(start, _feed(spark, changes), ["k"], ["attr"]).collect()}
    for cut in itertools.combinations(range(1, 3), 1):
        hist = start
        for part in (changes[: cut[0]], changes[cut[0]:]):
            hist = spark.createDataFrame(scd2_merge(hist, _feed(spark, part), ["k"], ["attr"]).collect(), hist.schema)
        assert {tuple(r) for r in hist.collect()} == expected


def test_scd2_buckets_do_not_change_history(spark):
    # Many versions of one key spread over days, some restating the previous one.
    current = spark.createDataFrame([("hot", "v0"), (None, "n0")], "k string, attr string")
    start = initial_history(current, ["k"], ["attr"])
    rows = [("hot", f"v{i // 3}", D(2024, 1, 1) + dt.timedelta(hours=7 * i), D(2024, 1, 1)) for i in range(40)]
    rows += [(None, "n1", D(2024, 1, 2), None), (None, "n1", D(2024, 1, 9), None), (None, "n0", D(2024, 1, 20), None)]
    feed = _feed(spark, rows)

    def hist(bucket):
        return sorted((tuple(r) for r in scd2_merge(start, feed, ["k"], ["attr"], bucket_seconds=bucket).collect()), key=repr)

    one_bucket = hist(10 ** 9)
    assert hist(86_400) == one_bucket == hist(3_600)
    result = scd2_merge(start, feed, ["k"], ["attr"], bucket_seconds=3_600)
    assert check_history(result, ["k"]).count() == 0
    assert result.where("k = 'hot'").count() == 1 + 13


def test_small_batches_walk_each_key_in_one_window(spark):
    start = initial_history(spark.createDataFrame([("a", "x"), (None, None)], "k string, attr string"), ["k"], ["attr"])
    rows = [("a", "xxyyz"[i], D(2024, 1, 1 + i), None) for i in range(5)] + [(None, None, D(2024, 1, 1), None), ("b", None, None, None)]
    merged = [scd2_merge(start, _feed(spark, rows), ["k"], ["attr"], bucket_seconds=b) for b in (None, 86_400)]
    assert {tuple(r) for r in merged[0].collect()} == {tuple(r) for r in merged[1].collect()}
    exchanges = [m._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for m in merged]
    assert exchanges[0] < exchanges[1]


def test_late_arrivals_with_small_buckets_match_brute_force(spark):
    # Versions spread over many hour buckets, so answers must be carried between buckets.
    raw = [(a, (a * 7) % 11) for a in range(1, 30)] + [(5, 3), (5, 3), (12, 20), (13, 1)]
    rows = [("k", D(2024, 1, 1) + dt.timedelta(minutes=37 * a), D(2024, 2, 1) + dt.timedelta(hours=5 * v))
            for a, v in raw]
    df = spark.createDataFrame(rows, "k string, ingested_at timestamp, updated_at timestamp")
    want = []
    for k, a, v in rows:
        newer = [(a2, v2) for _, a2, v2 in rows if a2 < a and v2 > v]
        if newer:
            want.append((a, v, max(v2 for _, v2 in newer), int((a - min(a2 for a2, _ in newer)).total_seconds())))
    for bucket in (600, 3_600, 10 ** 8):
        got = sorted((r["ingested_at"], r["updated_at"], r["newer_updated_at"], r["lag_seconds"])
                     for r in late_arrivals(df, ["k"], bucket_seconds=bucket).collect())
        assert got == sorted(want)


def test_late_arrivals_shuffle_once_unless_a_key_is_crowded(spark):
    # Made-up versions of one key with many rows and of several with few, repeats among them.
    raw = [("many", a, (a * 7) % 23) for a in range(60)] + [(k, a, v) for k in ("x", None) for a, v in [(1, 3), (2, 1), (2, 1), (3, 5), (4, None)]]
    rows = [(k, D(2024, 1, 1) + dt.timedelta(minutes=37 * a), v if v is None else D(2024, 2, 1) + dt.timedelta(hours=5 * v)) for k, a, v in raw]
    df = spark.createDataFrame(rows, "k string, ingested_at timestamp, updated_at timestamp")
    want = []
    for k, a, v in rows:
        newer = [(a2, v2) for k2, a2, v2 in rows if k2 == k and None not in (v, v2) and a2 < a and v2 > v]
        if newer:
            want.append((k, a, v, max(v2 for _, v2 in newer), int((a - min(a2 for a2, _ in newer)).total_seconds())))
    for limit, bucket in ((0, 600), (0, 3_600), (0, 10**8), (20, 3_600), (1_000, 3_600)):
        late = late_arrivals(df, ["k"], bucket_seconds=bucket, crowded_rows=limit)
        assert sorted(map(tuple, late.collect()), key=repr) == sorted(want, key=repr)
    assert late_arrivals(df, ["k"])._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
