"""Find passages of benchmark items in documents.

A document is compared with an item through windows as long as the item.  A passage that is
similar enough shares word shingles with its item, so windows are only placed where a
document has a shingle of some benchmark item, lined up with it.  Windows and items get a
SimHash of their words; all fingerprints within a number of bits are found through blocks of
bits, and the candidates are verified by the exact similarity of their weighted shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.neighbours import block_keys, small
from tablewright.workspace import ensure_checkpoint_dir

WORD_BREAKS = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """Lower-case words, without punctuation."""
    return F.filter(F.split(F.lower(F.col(text).cast("string")), WORD_BREAKS), lambda w: w != "")


def _shingles(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words; of all words together when there are fewer."""
    at = lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(length)])  # places past the end don't count
    last = F.greatest(F.size(words) - length, F.lit(0))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<bigint>"))


def _simhash(words: Column) -> Column:
    """64 bits, each set when it is set in over half of the words' hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    ones = lambda bit: F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
    place = lambda bit: F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    add = lambda value, bit: F.when(2 * ones(bit) > F.size(words), value.bitwiseOR(place(bit))).otherwise(value)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), add)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, shingle: int = 5, distance: int = 12, similarity: float = 0.8, phrase: int = 3
) -> DataFrame:
    """Passages of ``documents`` that repeat an item of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``, the
    passage's first word (``word_start``, from 0) and its ``similarity`` to the item: shared
    over all shingles, each weighted by how often it occurs.  Per document and item the most
    similar passage is given, the first one on a tie.  Rows of ``benchmark`` with the same
    ``item_id`` and different texts are all looked for.  Case and punctuation don't matter.
    Items of fewer than ``shingle`` words must occur word for word, and those of fewer than
    ``phrase`` words must be the whole document, since any text may hold them by chance.
    NULL and empty texts match nothing; rows without an id are left out, and rows that
    repeat are reported once.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = (
        benchmark.select("item_id", _words("text").alias("words")).filter("item_id is not null and size(words) > 0").distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))  # an item may have several texts
        .withColumn("shingles", _shingles(F.col("words"), shingle)).withColumn("length", F.size("words"))
        .withColumn("fingerprint", _simhash(F.col("words"))).checkpoint()
    )
    marks = items.select("length", F.posexplode("shingles").alias("item_at", "shingle")).distinct().checkpoint()

    texts = documents.filter("doc_id is not null and text is not null").select("doc_id", _words("text").alias("words"))
    short = items.filter(F.col("length").between(phrase, shingle - 1)).select("length").distinct()
    runs = [shingle, *sorted(row["length"] for row in short.collect())]  # at most one length for each up to a shingle's
    seen = reduce(DataFrame.unionByName, [
        texts.select("doc_id", F.posexplode(_shingles(F.col("words"), length)).alias("doc_at", "shingle")) for length in runs
    ])
    windows = seen.join(small(marks), "shingle").select(
        "doc_id", F.greatest(F.col("doc_at") - F.col("item_at"), F.lit(0)).alias("start"), "length"
    ).distinct().checkpoint()

    held = texts.join(small(windows.select("doc_id").distinct()), "doc_id", "left_semi")
    cut = windows.join(held, "doc_id").select(
        "doc_id", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("words")
    ).distinct()
    cut = cut.repartition("doc_id", "start", "length").select(
        "doc_id", "start", "length", _shingles(F.col("words"), shingle).alias("shingles"), _simhash(F.col("words")).alias("fingerprint")
    ).checkpoint()

    keys = F.explode(block_keys(F.col("fingerprint"), distance + 1, 1)).alias("key")
    left = cut.select("doc_id", "start", "length", "fingerprint", keys)
    right = items.select("item", "item_id", "length", F.col("fingerprint").alias("other"), keys)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    candidates = left.join(small(right), ["length", "key"]).filter(near).select("doc_id", "start", "length", "item", "item_id").distinct()

    counted = lambda rows, *ids: rows.select(*ids, F.explode("shingles").alias("shingle")).groupBy(*ids, "shingle").count()
    place = ["doc_id", "start", "length"]
    ours = candidates.join(cut.select(*place, "shingles"), place)
    total = F.size("shingles").alias("own")
    sizes = ours.select(*place, "item", "item_id", total)
    theirs = counted(items, "item").withColumnRenamed("count", "theirs")
    shared = counted(ours, *place, "item").join(theirs, ["item", "shingle"]).groupBy(*place, "item").agg(
        F.sum(F.least("count", "theirs")).alias("shared")
    )
    full = items.select("item", F.size("shingles").alias("full"))
    alike = F.col("shared") / (F.col("own") + F.col("full") - F.col("shared"))
    found = shared.join(sizes.distinct(), [*place, "item"]).join(full, "item").withColumn("similarity", alike)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return found.filter(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("word_start"), "best.similarity"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, shingle: int = 5, distance: int = 12, similarity: float = 0.8, phrase: int = 3
) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``; columns stay as they are.

    Rows that share a ``doc_id`` go together, and rows without one stay.
    """
    hits = find_passages(documents, benchmark, shingle, distance, similarity, phrase)
    hits = hits.select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hits, documents["doc_id"] == hits["_hit"], "left_anti")
