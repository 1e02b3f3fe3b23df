"""A history loaded in parts, in any order, against one computed at once, on made-up revisions."""

import datetime as dt
import random

import pytest

from tablewright.sinks.revisions import RevisionHistory, create_history, load_revisions
from tablewright.workspace import run_database

START = dt.datetime(2026, 1, 1)
SCHEMA = "revision_id bigint, name string, tag string, value double, updated_at timestamp, extra string"


def revisions():
    """A third of the rows belong to one key; values repeat often, and times tie."""
    rng = random.Random(11)
    rows = []
    for i in range(300):
        name, tag = ("hot", "live") if i % 3 == 0 else (rng.choice("abcdef"), rng.choice([None, "t"]))
        at = START + dt.timedelta(days=rng.randrange(200), hours=rng.randrange(3))
        rows.append((i, name, tag, rng.choice([1.0, 2.0, None, float("nan"), 0.0, -0.0]), at, "x"))
    return rows


def plain_history(rows):
    same = lambda a, b: repr(a + 0.0 if a is not None else a) == repr(b + 0.0 if b is not None else b)
    counting = {}
    for i, name, tag, value, at, _ in sorted(rows, key=lambda r: r[0]):
        counting[name, tag, at] = value
    out = []
    for key in {k[:2] for k in counting}:
        versions = []
        for at, value in sorted((k[2], v) for k, v in counting.items() if k[:2] == key):
            if not versions or not same(versions[-1][0], value):
                versions.append((value, at))
        ends = [at for _, at in versions[1:]] + [None]
        out += [(*key, str(None if v is None else v + 0.0), at, end, end is None) for (v, at), end in zip(versions, ends)]
    return sorted(out, key=str)


def new_history(spark):
    db, _ = run_database(spark, "revision_history")
    history = RevisionHistory(f"{db}.revisions", f"{db}.versions", ("name", "tag"), ("value",), key_buckets=2)
    create_history(spark, history, spark.createDataFrame([], SCHEMA).schema)
    return history


def stored(spark, history):
    rows = spark.table(history.versions).select(*history.version_columns).collect()
    text = lambda v: str(None if v is None else v + 0.0)
    return sorted(((r["name"], r["tag"], text(r["value"]), r["valid_from"], r["valid_to"], r["is_current"]) for r in rows), key=str)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_any_parts_in_any_order_give_the_same_history(spark, seed):
    rows, parts = revisions(), 1
    if seed is not None:
        random.Random(seed).shuffle(rows)
        parts = 3
    history = new_history(spark)
    for i in range(parts):
        load_revisions(spark.createDataFrame(rows[i::parts], SCHEMA), history)
    assert stored(spark, history) == plain_history(rows)
    load_revisions(spark.createDataFrame(rows[:50] + rows[:5], SCHEMA), history)
    assert stored(spark, history) == plain_history(rows) and spark.table(history.revisions).count() == len(rows)


def test_earlier_versions_keep_their_files_and_emptied_partitions_stay_empty(spark):
    at = lambda days: START + dt.timedelta(days=days)
    rows = [(1, "a", None, 1.0, at(0), "x"), (2, "a", None, 2.0, at(40), "x"), (3, "a", None, 3.0, at(100), "x")]
    history = new_history(spark)
    load_revisions(spark.createDataFrame([], SCHEMA), history)
    assert stored(spark, history) == []
    load_revisions(spark.createDataFrame(rows, SCHEMA), history)
    files = lambda: set(spark.table(history.versions).inputFiles())
    before = files()
    late = (4, "a", None, 2.0, at(100), "x")  # takes back the change of that time, so no version ends there
    load_revisions(spark.createDataFrame([late], SCHEMA), history)
    assert stored(spark, history) == plain_history([*rows, late])
    first = {f for f in before if "ended_period=" in f and f in files()}
    assert len(before) == 3 and len(first) == 1
