"""Groups of equal texts against a plain grouping, on small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, length string, print string, variant string, row string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "l", "p", "v", "r") for i, t in rows], SCHEMA)


def plain_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


def test_hashes_of_chunks_add_up():
    text = random.Random(1).randbytes(1000)
    whole = [exact_dedup.powers(*field, 250) for field in exact_dedup.FIELDS]
    part = [exact_dedup.powers(*field, 16) for field in exact_dedup.FIELDS]
    hashes = [exact_dedup.chunk_hash(text[a : a + 64], max(0, 250 - a // 4 - 16), exact_dedup.FIELDS, part) for a in range(0, 1000, 64)]
    joined = [sum(h[i] for h in hashes) % prime for i, (prime, _) in enumerate(exact_dedup.FIELDS)]
    plain = [
        sum(int.from_bytes(text[4 * i : 4 * i + 4], "little") * pow(base, 249 - i, prime) for i in range(250)) % prime
        for prime, base in exact_dedup.FIELDS
    ]
    assert joined == plain == exact_dedup.chunk_hash(text, 0, exact_dedup.FIELDS, whole)


# With a field of three elements nearly all texts of a length share a fingerprint, so that
# only the comparison of chunks tells them apart.
@pytest.mark.parametrize("options", [{}, {"chunk": 8}, {"chunk": 8, "fields": ((3, 2),)}])
def test_groups_equal_plain_grouping(spark, options):
    rng = random.Random(3)
    words = ["ab", "cd", "é", "東京", "x"]
    texts = [rng.choice([" ", "\n", "\t \x0b"]).join(rng.choice(words) for _ in range(rng.randrange(1, 7))) for _ in range(200)]
    long = " ".join(rng.choice(words) for _ in range(30_000 if not options else 300))
    texts += ["ab  cd"] * 80 + ["", None, " ", "\n\n", " ", " ab cd", "ab cd ", long, long.replace(" ", "\n"), long + "x", long[:-1] + "y"]
    rows = list(enumerate(texts, 5))
    out = exact_dedup.equal_texts(frame(spark, rows), **options)
    assert sorted(map(tuple, out.collect())) == plain_groups(rows)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b"), (4, "a  b"), (4, "a  b"), (4, "c"), (None, "d"), (None, "d"), (9, "a b")]
    out = exact_dedup.drop_equal_texts(frame(spark, rows))
    assert out.columns == frame(spark, rows).columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out.collect()) == [(0, "d"), (0, "d"), (4, "a  b"), (4, "a  b"), (4, "c")]
    empty = frame(spark, rows).filter(F.lit(False))
    assert exact_dedup.equal_texts(empty).count() == 0 == exact_dedup.drop_equal_texts(empty).count()
