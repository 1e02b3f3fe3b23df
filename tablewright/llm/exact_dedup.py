"""Find documents whose texts are equal but for white space.

A text is hashed in chunks.  The hash of a chunk is a polynomial in its bytes, and the hash of
a text is the sum of its chunks' hashes, each shifted by what follows it, so the chunks of a
huge text are hashed by several tasks and put together afterwards.  Texts with equal
fingerprints are then compared chunk by chunk, so that no two different texts are ever taken
for the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.neighbours import small
from tablewright.workspace import ensure_checkpoint_dir

CHUNK = 1 << 16  # bytes hashed and compared at a time, a multiple of four
#: Primes just under 2^31, each with the base of its polynomial.  Products of a coefficient
#: (32 bits) and a power of the base fit into 64 bits.
FIELDS = ((2147483647, 1103515245), (2147483629, 1664525))


def powers(prime: int, base: int, count: int) -> np.ndarray:
    """``base`` to the powers count - 1 down to 0, modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out[len(out) - count :]


def chunk_hash(chunk: bytes, after: int, fields: tuple[tuple[int, int], ...], tables: list[np.ndarray]) -> list[int]:
    """Hash of a chunk with ``after`` coefficients (four bytes each) behind it, in each field.

    Zeros fill up the last coefficient of a text, so texts are only told apart together
    with their length.
    """
    values = np.frombuffer(chunk + bytes(-len(chunk) % 4), "<u4").astype(np.uint64)
    out = []
    for (prime, base), table in zip(fields, tables):
        own = int((values * table[len(table) - len(values) :] % np.uint64(prime)).sum()) % prime
        out.append(own * pow(base, after, prime) % prime)
    return out


def shifted_hashes(chunk: Column, after: Column, size: int, fields: tuple[tuple[int, int], ...]) -> Column:
    """``chunk_hash`` of a binary column, as an array with one number per field; NULL stays NULL."""

    def run(chunks: pa.Array, behind: pa.Array) -> pa.Array:
        tables = [powers(*field, -(-size // 4)) for field in fields]
        pairs = zip(chunks, behind.to_pylist())
        return pa.array([None if c.as_py() is None else chunk_hash(c.as_py(), n, fields, tables) for c, n in pairs], pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<bigint>")(chunk, after)


def normal_text(text: Column) -> Column:
    """The text in UTF-8 with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")


def chunks_of(body: Column, size: int) -> Column:
    """The chunks of a binary column in order; an empty one has one empty chunk."""
    last = F.greatest(F.floor((F.octet_length(body) - 1) / size), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * size + 1, F.lit(size)))


def fingerprint_texts(documents: DataFrame, chunk: int = CHUNK, fields: tuple[tuple[int, int], ...] = FIELDS) -> DataFrame:
    """``doc_id``, ``row`` (hash of id and text), ``length``, ``print`` and ``text_sha256`` of every row.

    ``print`` has the text's hash in each field.  Texts of one chunk are hashed where they
    are read; the chunks of longer ones are dealt to all tasks.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text",
        normal_text(F.col("text")).alias("body"),
    )
    length = F.octet_length("body")
    whole = shifted_hashes(F.when(length <= chunk, F.col("body")), F.lit(0), chunk, fields)
    rows = texts.select("doc_id", "row", length.alias("length"), F.sha2("body", 256).alias("text_sha256"), whole.alias("whole"))

    words = lambda bytes_: F.ceil(bytes_ / 4).cast("bigint")
    long = texts.filter(F.octet_length("text") > chunk).filter(length > chunk)
    pieces = long.select("doc_id", "row", length.alias("length"), F.posexplode(chunks_of(F.col("body"), chunk)).alias("n", "piece"))
    after = F.greatest(words(F.col("length")) - (F.col("n") + 1) * (chunk // 4), F.lit(0)).cast("bigint")
    pieces = pieces.repartition(F.xxhash64("row", "n")).select(
        F.col("doc_id").alias("of"), "row", "n", shifted_hashes(F.col("piece"), after, chunk, fields).alias("part")
    )
    pieces = pieces.dropDuplicates(["of", "row", "n"])  # rows that repeat have the same chunks
    joined = F.array(*(F.sum(F.col("part")[i]) % prime for i, (prime, _) in enumerate(fields)))
    built = small(pieces.groupBy("of", "row").agg(joined.alias("built")).checkpoint())
    own = F.col("doc_id").eqNullSafe(F.col("of")) & (rows["row"] == built["row"])
    return rows.join(built, own, "left").select(
        "doc_id", rows["row"], "length", F.coalesce("whole", "built").alias("print"), "text_sha256"
    )


def differing_texts(documents: DataFrame, repeated: DataFrame, chunk: int) -> DataFrame:
    """Tell different texts with equal fingerprints apart: ``doc_id``, ``row`` and ``variant``.

    ``repeated`` has the rows whose ``length`` and ``print`` others share.  Their texts are
    compared chunk by chunk: where all agree, as they nearly always do, equal chunks melt
    into one before anything is shuffled.  Only rows whose fingerprint stands for several
    texts are returned; ``variant`` numbers the chunks they have, in order, and is equal for
    equal texts.
    """
    key = ["length", "print"]
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("of"), F.xxhash64("doc_id", "text").alias("at"), normal_text(F.col("text")).alias("body")
    )
    members = small(repeated.select("doc_id", "row", *key).distinct())
    bodies = texts.join(members, (F.col("at") == F.col("row")) & F.col("of").eqNullSafe(F.col("doc_id")))
    pieces = bodies.select("doc_id", "row", *key, F.posexplode(chunks_of(F.col("body"), chunk)).alias("n", "piece"))
    several = pieces.groupBy(*key, "n").agg(F.countDistinct("piece").alias("texts")).filter("texts > 1")
    several = several.select(*key).distinct().checkpoint()
    if several.isEmpty():
        return repeated.select("doc_id", "row", F.lit("").alias("variant")).limit(0)
    pieces = pieces.join(small(several), key)
    number = F.dense_rank().over(Window.partitionBy(*key, "n").orderBy("piece"))
    numbered = pieces.select(*key, "n", "piece").distinct().withColumn("number", number)
    parts = pieces.join(numbered, [*key, "n", "piece"]).groupBy("doc_id", "row").agg(F.collect_set(F.struct("n", "number")).alias("parts"))
    return parts.select("doc_id", "row", F.to_json(F.sort_array("parts")["number"]).alias("variant"))


def equal_texts(documents: DataFrame, chunk: int = CHUNK, fields: tuple[tuple[int, int], ...] = FIELDS) -> DataFrame:
    """Name for every document the one that stays of all with an equal text.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of the group), ``group_size``
    (its rows), ``kept`` and ``text_sha256`` (of the text with each run of white space as one
    space).  NULL texts count as empty, and empty texts equal each other.  Rows that share a
    ``doc_id`` and a text stay or go together.  A row without a ``doc_id`` stays only if no
    row of its group has one.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprint_texts(documents, chunk, fields).checkpoint()
    key = ["length", "print"]
    shared = prints.groupBy(*key).agg(F.count("*").alias("rows")).filter("rows > 1").select(*key).checkpoint()
    variants = differing_texts(documents, prints.join(small(shared), key), chunk)
    variants = variants.select(F.col("doc_id").alias("of"), F.col("row").alias("at"), "variant")
    rows = prints.join(variants, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("at")), "left")
    rows = rows.select("doc_id", *key, F.coalesce("variant", F.lit("")).alias("variant"), "text_sha256")

    groups = rows.groupBy(*key, "variant").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    keep = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return rows.join(small(groups.checkpoint()), [*key, "variant"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def drop_equal_texts(documents: DataFrame) -> DataFrame:
    """Keep one document of each group with an equal text, with its columns as they were."""
    gone = equal_texts(documents).filter("NOT kept").select(F.col("doc_id").alias("_equal_copy"), F.col("text_sha256").alias("_equal_text"))
    sha = F.sha2(normal_text(documents["text"]), 256)
    return documents.join(gone.distinct(), documents["doc_id"].eqNullSafe(F.col("_equal_copy")) & (sha == F.col("_equal_text")), "left_anti")
