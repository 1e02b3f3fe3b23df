"""Checksums against zlib, weights and draws against a plain count, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score string, step string, n string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def features(text):
    words = WORD.findall(lower(text))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(documents, target, percent=25, least=20, buckets=10_000):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in documents for f in features(t)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    size_s, size_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size_s + buckets) / ((s[b] + 1) * (size_t + buckets))))
    out = {}
    for i, text in documents:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    eligible = sorted((-row[2], i) for i, row in out.items() if row[4] >= least)
    for rank, (_, i) in enumerate(eligible[: percent * len(eligible) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row[:4]) for i, row in out.items()}


def test_span_checksums_equal_zlib():
    rng = random.Random(4)
    data = bytes(rng.randrange(256) for _ in range(5000))
    spans = [(a, a + n) for n in [1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 192, 700, 4000] for a in (0, 17, 1000)]
    starts, stops = np.array(spans).T
    found = resampling.span_checksums(np.frombuffer(data, np.uint8), starts, stops)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


@pytest.mark.parametrize("block", [1 << 22, 50])
def test_draw_equals_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "TEXT_BYTES", block)
    rng = random.Random(8)
    words = ["Ka", "lo", "MI", "né", "東京", "x1", "ta" * 50, "Ärger", "ab-cd", "o'k", "K", "İ"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [texts[0]] * 60 + ["", None, " \n", "--", "a", "b", "é", " ".join(rng.choice(words) for _ in range(20_000))]
    rows = list(enumerate(texts))
    target = [" ".join(["né", "東京", "lo"] * 20), None, "", "new words"]
    frame = spark.createDataFrame([(i, t, "s", "s", "n") for i, t in rows], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    out = resampling.resample(frame, wanted).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in out} == plain_resample(rows, target)
    assert len(out) == len(rows)


def test_odd_tables(spark):
    text = "ka lo mi " * 10
    frame = spark.createDataFrame([(1, text, "s", "s", "n")] * 4 + [(None, text, "s", "s", "n")] * 4, SCHEMA)
    empty = frame.select("text").limit(0)
    out = resampling.resample(frame, empty, percent=50).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(frame.limit(0), empty).count() == 0
