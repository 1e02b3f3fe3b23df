"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are normalised and given a long SimHash, made of several blocks of 64 bits.  Each block
is the SimHash of a part of the line's words, and a hash of the word says which part it
belongs to.  An edit changes the blocks of the words it touches and no others, so by the
pigeonhole principle lines that differ in few words have a block in common.  Lines with a
common block are compared by edit similarity, and of every group of lines connected that way
one occurrence is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.fingerprints import simhashes
from tablewright.llm.neighbours import by_key, small, whole_keys
from tablewright.sinks.tables import stage
from tablewright.workspace import ensure_checkpoint_dir

LONG_WORDS = 12  # characters a word from which a line counts as written without spaces; its characters are its words
CELL_LINES = 2048  # lines with a run in common that a task compares with as many others
PROFILE = 2048  # places that runs of characters are counted in
HELD_WORDS = 100_000  # words held at a time, or characters of lines without spaces
BROADCAST_LINES = 4_000_000  # numbers of removed lines, four bytes each, that are broadcast together
MIX = np.uint64(0xD6E8FEB86659FD93)


def line_words(line: str) -> list[str]:
    """The words of a normalised line: lower case, white space of any length between them."""
    return line.lower().split()


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """1 - edit distance / length of the longer text; 0.0 when it is clear that it is under ``least``.

    What the texts have in common at both ends is skipped.  The distance of the rest is
    computed with bit vectors: one step per character of one text for all of the other.
    """
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    if min(len(a), len(b)) < least * longest:
        return 0.0
    start, stop = 0, min(len(a), len(b))
    while start < stop:
        middle = (start + stop + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            stop = middle - 1
    a, b = a[start:], b[start:]
    start, stop = 0, min(len(a), len(b))
    while start < stop:
        middle = (start + stop + 1) // 2
        if a[len(a) - middle :] == b[len(b) - middle :]:
            start = middle
        else:
            stop = middle - 1
    a, b = a[: len(a) - start], b[: len(b) - start]
    if not a or not b:
        return 1 - max(len(a), len(b)) / longest
    if len(a) < len(b):
        a, b = b, a
    places: dict[str, int] = {}
    bit = 1
    for letter in a:
        places[letter] = places.get(letter, 0) | bit
        bit <<= 1
    # The distance is read along the diagonal that ends at both texts' ends, where it never falls.
    every, up, down, distance = bit - 1, bit - 1, 0, len(a) - len(b)
    at, most, found = 1 << distance, (1 - least) * longest + 1e-6, places.get
    for letter in b:
        match = found(letter, 0)
        level = (((match & up) + up) ^ up) | match | down
        if not level & at:
            distance += 1
            if distance > most:
                return 0.0
        at <<= 1
        right, left = (down | (every & ~(level | up))) << 1 | 1, (up & level) << 1
        up, down = (left | ~(level | right)) & every, right & level & every
    return 1 - distance / longest


@dataclass(frozen=True)
class Blocks:
    """Blocks of the SimHash for lines of ``low`` words or more and under ``high``.

    The words are dealt to ``parts``, and each choice of ``joined`` parts makes a block, if it
    has ``least`` words or more: fewer are shared by lines that aren't alike.
    """

    low: int
    high: float
    parts: int
    joined: int
    least: int

    def line_keys(self, words: np.ndarray, owner: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
        """Line number and key of every block, for the hashes of words and the line each belongs to."""
        choices = list(combinations(range(self.parts), self.joined))
        within = np.array([[i for i, c in enumerate(choices) if part in c] for part in range(self.parts)])
        of = within[(words >> np.uint64(40)) % np.uint64(self.parts)]
        block = (owner[:, None] * len(choices) + of).ravel()
        order = np.argsort(block, kind="stable")
        counts = np.bincount(block, minlength=lines * len(choices))
        keys = simhashes(np.repeat(words, of.shape[1])[order], counts)
        salts = np.array([xxhash.xxh64_intdigest(f"{self.parts} {c}") for c in choices], np.uint64)
        enough = np.flatnonzero(counts >= self.least)
        return enough // len(choices), keys[enough] ^ salts[enough % len(choices)]


# Ranges overlap, so that similar lines of different length have blocks of the same kind.
# Blocks of five words or so are rarely shared by chance, however many lines there are.
BLOCKS = (Blocks(90, math.inf, 14, 1, 5), Blocks(44, 112, 10, 1, 4), Blocks(22, 56, 7, 1, 4), Blocks(10, 28, 6, 2, 4))
SHORT = 14  # lines of fewer words have a block for each word, of all words but that one, and one of all


def short_line_keys(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and key of every block of short lines, of which ``counts`` says how many words each has."""
    lines = np.repeat(np.arange(len(counts)), counts + 1)
    left_out = np.arange(len(lines)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    sizes, first = counts[lines], (np.cumsum(counts) - counts)[lines]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    stays = place != np.repeat(left_out, sizes)  # in the last block of a line nothing is left out
    kept = sizes - (left_out < sizes)
    keys = simhashes(words[(np.repeat(first, sizes) + place)[stays]], kept)
    enough = kept >= np.minimum(3, sizes)
    return lines[enough], (keys * MIX)[enough]


def numbered_words(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that also tell the first, second and later occurrences of a word in a line apart.

    Without that, the words a line repeats would outvote its others in the SimHash.  Of a word
    that makes up much of its line, such as the bar between the cells of a table, only two
    occurrences count: more would give lines that aren't alike a block in common.
    """
    # The line and as many bits of the hash as fit beside it, since one column sorts much faster than two.
    order = np.argsort((owner.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    words, owner = words[order], owner[order]
    starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])
    times = np.diff(np.r_[starts, len(words)])
    again, times = np.arange(len(words)) - np.repeat(starts, times), np.repeat(times, times)
    stays = (again < 2) | (times < 5) | (5 * times <= np.bincount(owner)[owner])
    words, owner = words[stays], owner[stays]
    words = (words + again[stays].astype(np.uint64) * MIX) * MIX
    words = (words ^ (words >> np.uint64(32))) * MIX
    return words ^ (words >> np.uint64(29)), owner


def line_keys(lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which near-identical lines have one in common: the number of the line and the key."""
    if not lines:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    units = [list(text) if len(text := " ".join(words)) > LONG_WORDS * len(words) else words for words in lines]
    counts = np.array([len(u) for u in units])
    words = np.frombuffer(b"".join(map(xxhash.xxh64_digest, chain.from_iterable(units))), ">u8").astype(np.uint64)
    words, owner = numbered_words(words, np.repeat(np.arange(len(lines)), counts))
    counts = np.bincount(owner, minlength=len(lines))
    found = []
    for blocks in BLOCKS:
        chosen = (blocks.low <= counts) & (counts < blocks.high)
        if chosen.any():
            place = np.cumsum(chosen) - 1
            of, keys = blocks.line_keys(words[chosen[owner]], place[owner[chosen[owner]]], int(chosen.sum()))
            found.append((np.flatnonzero(chosen)[of], keys))
    short = counts < SHORT
    of, keys = short_line_keys(words[short[owner]], counts[short])
    found.append((np.flatnonzero(short)[of], keys))
    return np.concatenate([of for of, _ in found]), np.concatenate([keys for _, keys in found])


def _line_batches(min_words: int, min_letters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, line, first, words, held = [], [], [], [], [], 0
            keyed: set[int] = set()  # lines of this batch that have their keys

            def done() -> pa.RecordBatch:
                of, keys = line_keys(words)
                of = np.array(first, np.int64)[of]
                keys = keys[np.argsort(of, kind="stable")].view(np.int64)
                ends = np.cumsum(np.bincount(of, minlength=len(line)))
                rows = pa.array(row, pa.int64())
                columns = [
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(number, pa.int32()),
                    pa.array(np.array(line, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(keys)),
                ]
                return pa.record_batch(columns, ["doc", "doc_id", "line_no", "line", "keys"])

            for i, text in enumerate(batch.column(2)):
                for n, raw in enumerate((text.as_py() or "").split("\n")):
                    found = line_words(raw)
                    if found:
                        normal = " ".join(found)
                        value = xxhash.xxh64_intdigest(normal)
                        if value not in keyed and (len(found) >= min_words or len(normal) >= min_letters):
                            keyed.add(value)
                            first.append(len(line))
                            words.append(found)
                            held += len(found) if len(normal) <= LONG_WORDS * len(found) else len(normal)
                        row.append(i)
                        number.append(n)
                        line.append(value)
                if held + len(line) > HELD_WORDS:
                    yield done()
                    row, number, line, first, words, held = [], [], [], [], [], 0
            yield done()

    return run


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every key that several have, under a number that is equal for equal sets of lines."""
    for table in whole_keys(batches):
        keys, lines = table.column(0).to_numpy(), table.column(1).to_numpy().view(np.uint64)
        order = np.lexsort((lines, keys))
        keys, lines = keys[order], lines[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])]
        keys, lines = keys[new], lines[new]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        groups, several = np.repeat(np.add.reduceat(lines, starts), sizes), np.repeat(sizes > 1, sizes)
        yield pa.record_batch([pa.array(groups[several].view(np.int64)), pa.array(lines[several].view(np.int64))], ["key", "line"])


def word_steps(left: list[str], right: list[str], most: float = math.inf) -> float:
    """Characters changed on one way from a list of words to another, taken word by word.

    Where words differ, one is left out or put in if that makes the next ones equal, else
    replaced.  The edit distance is at most this.  Infinite as soon as it exceeds ``most``.
    """
    i = j = steps = 0
    while i < len(left) and j < len(right):
        a, b = left[i], right[j]
        if a != b:
            if i + 1 < len(left) and left[i + 1] == b:
                steps, j = steps + len(a) + 1, j - 1
            elif j + 1 < len(right) and right[j + 1] == a:
                steps, i = steps + len(b) + 1, i - 1
            else:
                steps += max(len(a), len(b))
            if steps > most:
                return math.inf
        i, j = i + 1, j + 1
    return steps + sum(len(w) + 1 for w in left[i:]) + sum(len(w) + 1 for w in right[j:])


def letter_profiles(texts: list[str]) -> np.ndarray:
    """How many runs of three characters of each text fall into each of ``PROFILE`` places."""
    out = np.zeros((len(texts), PROFILE), np.uint32)
    for row, text in zip(out, texts):
        c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        if len(c) > 2:
            row += np.bincount((c[:-2] * np.uint32(961) + c[1:-1] * np.uint32(31) + c[2:]) % PROFILE, minlength=PROFILE).astype(np.uint32)
    return out


def _similar_lines(texts: list[str], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect the texts exactly as all pairs of similar ones would.

    A change of one character takes away three runs of three characters at most, so texts with
    too few runs in common aren't measured.
    """
    words, sizes, profiles = [t.split(" ") for t in texts], np.array([len(t) for t in texts]), letter_profiles(texts)
    waiting, queue = np.arange(len(texts)), []
    while len(waiting):
        if not queue:
            queue.append(int(waiting[-1]))
            waiting = waiting[:-1]
        row = queue.pop()
        longest = np.maximum(sizes[row], sizes[waiting])
        least = longest - 2 - 3 * np.ceil((1 - similarity) * longest)
        common = np.concatenate([
            np.minimum(profiles[row], profiles[waiting[i : i + 64]]).sum(axis=1, dtype=np.int64) for i in range(0, len(waiting), 64)
        ] or [np.empty(0, np.int64)])
        linked = np.zeros(len(waiting), bool)
        for at in np.flatnonzero(common >= least).tolist():
            other = int(waiting[at])
            most = (1 - similarity) * longest[at]
            near = word_steps(words[row], words[other], most) <= most
            if near or edit_similarity(texts[row], texts[other], similarity) >= similarity:
                yield row, other
                queue.append(other)
                linked[at] = True
        waiting = waiting[~linked]


def _verify_batches(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            keys, lines = table.column(0).to_numpy(), table.column(1).to_numpy()
            texts = [" ".join(line_words(t)) for t in table.column(2).to_pylist()]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]).tolist()
            found = []
            for start, stop in zip(starts, [*starts[1:], len(keys)]):
                found += [(start + i, start + j) for i, j in _similar_lines(texts[start:stop], similarity)]
            pairs = lines[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def repeated_lines(documents: DataFrame, min_words: int = 5, min_letters: int = 20, similarity: float = 0.8) -> DataFrame:
    """The occurrences of lines to remove: ``doc`` (hash of id and text) and ``line_no`` from 0.

    See ``dedup_lines`` for what counts as a repeat.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    schema = "doc bigint, doc_id bigint, line_no int, line bigint, keys array<bigint>"
    seen = stage(texts.mapInArrow(_line_batches(min_words, min_letters), schema), "lines")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "doc", "line_no")
    lines = stage(seen.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")), "lines")

    index = by_key(seen.select(F.explode("keys").alias("key"), "line"), "line", CELL_LINES)
    groups = index.mapInArrow(_group_batches, "key bigint, line bigint")
    groups = stage(groups.groupBy("line").agg(F.collect_set("key").alias("groups")), "lines")
    members = stage(lines.join(small(groups), "line").select("line", "groups", "first.doc", "first.line_no"), "lines")
    raw = texts.select("doc", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "text"))
    members = raw.join(small(members), ["doc", "line_no"]).select("line", "text", "groups").dropDuplicates(["line"])
    together = members.select(F.explode("groups").alias("key"), "line", "text").repartition("key").sortWithinPartitions("key")
    linked = connected_components(together.mapInArrow(_verify_batches(similarity), "a bigint, b bigint"))

    # Few lines are like another one, so the others need no joins but by themselves.
    linked = small(linked.withColumnRenamed("node", "line"))
    named = stage(lines.join(linked, "line"), "lines")
    kept = named.groupBy("root").agg(F.min("first").alias("kept"))
    kept = named.select("line", "root").join(kept, "root").select("line", "kept")
    copied = lines.filter("first < last").join(linked, "line", "left_anti").select("line", F.col("first").alias("kept"))
    return seen.join(kept.unionByName(copied), "line").filter(place != F.col("kept")).select("doc", "line_no")


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for text, numbers in zip(texts, dropped):
        if text is not None and numbers is not None:
            gone = set(numbers.tolist())
            text = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
        out.append(text)
    return pd.Series(out, dtype=object)


def dedup_lines(
    documents: DataFrame, min_words: int = 5, min_letters: int = 20, similarity: float = 0.8, count: str | None = None
) -> DataFrame:
    """Remove repeated lines from ``text`` and return the documents with their columns as they were.

    Lines count as the same when they differ only in case and white space, or when their edit
    similarity is ``similarity`` or more, also through other lines.  Of lines barely that
    similar a few are missed, when their changes touch every block.  The first occurrence stays: the one
    in the document with the smallest ``doc_id``, and there the one nearest the top.  Lines
    of fewer than ``min_words`` words and fewer than ``min_letters`` characters must be equal
    to count as the same, since a small change gives them another meaning.  Blank lines are
    left alone.  A document that loses all its lines stays, with an empty text.  NULL and empty texts stay as they are, rows without a
    ``doc_id`` come last in the order, and rows that are equal in ``doc_id`` and text count
    as one document.  ``count`` names an extra column for the number of lines removed.
    """
    gone = repeated_lines(documents, min_words, min_letters, similarity)
    gone = gone.distinct().groupBy("doc").agg(F.collect_list("line_no").alias("_gone")).withColumnRenamed("doc", "_doc").checkpoint()
    if (gone.agg(F.sum(F.size("_gone"))).first()[0] or 0) <= BROADCAST_LINES:
        gone = F.broadcast(gone)
    cut = F.pandas_udf(_without_lines, "string")
    joined = documents.join(gone, F.xxhash64(documents["doc_id"], documents["text"]) == gone["_doc"], "left")
    shorter = F.when(F.col("_gone").isNull(), documents["text"]).otherwise(
        cut(F.when(F.col("_gone").isNotNull(), documents["text"]), F.col("_gone"))
    )
    columns = [shorter.alias("text") if c == "text" else documents[c] for c in documents.columns]
    if count:
        columns.append(F.greatest(F.size("_gone"), F.lit(0)).alias(count))
    return joined.select(*columns)
