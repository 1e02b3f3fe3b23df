"""Near-duplicate documents by SimHash of word shingles.

Fingerprints are found through an inverted index on their bytes by position: two
fingerprints within ``distance`` bits agree on at least ``8 - distance`` of their eight
bytes, so they also agree on three of the first seven or so, which is what the index is
keyed by.  Pairs that meet are kept when their tally of equal bytes reaches that minimum
and their bit distance is in range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.fingerprints import simhashes
from tablewright.llm.neighbours import block_keys, link_fingerprints
from tablewright.workspace import ensure_checkpoint_dir

SEED = 42
KEY_BYTES = 3
BLOCK = 1_000_000  # shingle hashes held at a time


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every shingle of ``words`` words (ASCII lower case, space-joined), repeats included."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(tokens) <= words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens), SEED)] if tokens else [], np.uint64)
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[:-words].tolist()]
    stops = (ends[words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)


def _fingerprint_batches(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, hashes, held = [], [], 0
            for text in batch.column(1):
                hashes.append(shingle_hashes(text.as_py(), words))
                held += len(hashes[-1])
                if held > BLOCK or len(hashes) >= 256:
                    prints.append(simhashes(np.concatenate(hashes), [len(h) for h in hashes]))
                    hashes, held = [], 0
            if hashes:
                prints.append(simhashes(np.concatenate(hashes), [len(h) for h in hashes]))
            values = np.concatenate(prints) if prints else np.array([], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprint_documents(documents: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint, the 64 bits as they are) of each document."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_fingerprint_batches(words), "doc_id bigint, fingerprint bigint")


def byte_keys(distance: int) -> Column:
    """Keys of the index on bytes by position for fingerprints within ``distance`` bits."""
    needed = 8 - distance
    if needed < 1:
        raise ValueError("the byte index finds distances of up to 7 bits")
    shared = min(KEY_BYTES, needed)
    return block_keys(F.col("fingerprint"), 8, shared, among=distance + shared)


def near_duplicate_groups(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that chains of links of at most ``distance`` differing bits reach.
    A NULL or empty text has fingerprint zero and is linked like any other.  Rows that
    repeat are each returned; a NULL ``doc_id`` is never the smallest unless a group has no
    other.  Other columns of ``documents`` are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprint_documents(documents, words).checkpoint()
    roots = connected_components(link_fingerprints(prints, byte_keys(distance), distance, equal_bytes=8 - distance))
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = joined.join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Drop all near duplicates but the document with the smallest ``doc_id`` of each group.

    Columns stay as they are.  Rows that share a ``doc_id`` are one document and stay or go
    together; rows without a ``doc_id`` stay, as nothing can name them.
    """
    groups = near_duplicate_groups(documents, words, distance)
    extra = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_near_copy")).distinct()
    return documents.join(extra, documents["doc_id"] == extra["_near_copy"], "left_anti")
