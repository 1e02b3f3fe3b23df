"""Byte-pair encoding and decoding as streams, in memory that doesn't grow with the text.

Merges are applied in their learned order, so a merge further right can undo a token only
through a chain of later and later merges that each reach further left.  The longest such
chain is computed from the merge list: tokens that end at least that many bytes before the
end of what has been read can't change any more and are given out.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's byte-level pre-tokenizer cuts text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that continue a pre-token, by kind; white space comes first.
KINDS = (r"\s*", r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*")
LONG = 256  # characters from which a pre-token is encoded piece by piece
PIECE = 1 << 16
ROWS = 256  # texts encoded and decoded before they are given out
CACHED = 500_000
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte, mapped to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    hidden = [b for b in range(256) if b not in set(shown)]
    return letters | {chr(256 + n): b for n, b in enumerate(hidden)}


class _Uncut(Exception):
    """A piece between spaces starts with white space, so the spaces don't separate pre-tokens."""


class _Pieces(dict):
    """Ids (as bytes) of pieces of text seen before, for a bounded number of pieces."""

    def __init__(self, encode, lead: str = ""):
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        if self.lead and (not piece or piece[0].isspace()):
            raise _Uncut
        value = self.encode(self.lead + piece)
        if len(piece) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[piece] = value
        return value


class ByteBpe:
    """A byte-level BPE vocabulary as the ``tokenizers`` library stores it (JSON)."""

    def __init__(self, definition: str | bytes):
        spec = json.loads(definition)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of: dict[int, bytes] = {
            i: bytes(map(letters.__getitem__, t)) for t, i in vocab.items() if t not in self.special
        }
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab.get(letter, 0)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.pattern = regex.compile(PRETOKENS)
        self.kinds = [regex.compile(k) for k in KINDS]
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.tokens = _Pieces(self._pretoken)
        self.first = _Pieces(self._pretokens)
        self.spaced = _Pieces(self._pretokens, " ")

    def forget(self) -> None:
        """Drop the pieces seen so far, so that a process kept for other work doesn't hold them."""
        for pieces in (self.tokens, self.first, self.spaced):
            pieces.clear()

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the ids of single bytes: lowest rank first, from left to right."""
        rank, made = self.rank.get, self.made
        ranks = list(map(rank, zip(symbols, symbols[1:]), repeat(NEVER)))
        while ranks and (best := min(ranks)) != NEVER:
            i, token = ranks.index(best), made[best]
            symbols[i : i + 2] = [token]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], token), NEVER)
            if i < len(ranks):
                ranks[i] = rank((token, symbols[i + 1]), NEVER)
        return symbols

    def _pretoken(self, text: str) -> bytes:
        if len(text) > LONG:
            window = _Window(self)
            return window.feed(text) + window.close()
        ids = self.merge(list(map(self.byte_ids.__getitem__, text.encode())))
        return pack(f"<{len(ids)}I", *ids)

    def _pretokens(self, text: str) -> bytes:
        return b"".join(map(self.tokens.__getitem__, self.pattern.findall(text)))

    def whole(self, text: str) -> bytes:
        """Ids of text whose pre-tokens don't depend on what surrounds it."""
        first, *rest = text.split(" ")
        try:
            return (self.first[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))
        except _Uncut:
            return self._pretokens(text)

    def encode(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids of a text that arrives in pieces, as little-endian 32-bit numbers, once they are final."""
        segment, held = _Segment(self), ""
        for piece in pieces:
            held += piece
            if self.marks is None:
                parts = [held]
            else:
                parts = self.marks.split(held)
            for text, mark in zip(parts[::2], parts[1::2]):
                yield segment.feed(text) + segment.close()
                yield np.array([self.special[mark]], "<u4").tobytes()
            held = parts[-1]
            keep = max((n for m in self.special for n in range(1, len(m)) if held.endswith(m[:n])), default=0)
            yield segment.feed(held[: len(held) - keep])
            held = held[len(held) - keep :]
        yield segment.feed(held) + segment.close()


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes that must follow a token before no later text can change it.

    ``merges`` are pairs of symbols, one letter per byte, in rank order.  Text that follows
    decides whether a merge (x, y) happens only if it decides what y is; then the start of
    x is the next place in doubt, and only merges of higher rank can carry the doubt on.
    ``reach`` holds, per left symbol, how far the merges so far can carry it.
    """
    reach: dict[str, int] = {}
    left_part: dict[str, str] = {}
    for left, right in merges:
        far, symbol = 0, right
        while symbol:
            far = max(far, reach.get(symbol, 0))
            symbol = left_part.get(symbol, "")
        reach[left] = max(reach.get(left, 0), len(left) + far)
        left_part.setdefault(left + right, left)
    return max(reach.values(), default=0)


class _Window:
    """Encodes one pre-token of any length, holding back what later bytes may still change."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.held = bpe, b""

    def feed(self, text: str) -> bytes:
        out, data, step = [], self.held + text.encode(), max(2 * self.bpe.lookahead, 64)
        while len(data) > step:
            done, size = [], 0
            for token in self.bpe.merge([self.bpe.byte_ids[b] for b in data[:step]]):
                if size + len(self.bpe.bytes_of[token]) > step - self.bpe.lookahead:
                    break
                done.append(token)
                size += len(self.bpe.bytes_of[token])
            if not size:  # one token is longer than half a window
                step *= 2
                continue
            out += done
            data = data[size:]
        self.held = data
        return np.array(out, "<u4").tobytes()

    def close(self) -> bytes:
        data, self.held = self.held, b""
        return np.array(self.bpe.merge([self.bpe.byte_ids[b] for b in data]), "<u4").tobytes()


class _Segment:
    """Text between special tokens: gives out pre-tokens once what follows can't move their ends."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.held, self.open = bpe, "", None

    def feed(self, text: str) -> bytes:
        self.held += text
        out = b""
        if self.open:
            out = self._continue(final=False)
            if self.open:
                return out
        # A space between two other characters always starts a pre-token.
        cut = len(self.held) - 1
        while (cut := self.held.rfind(" ", 1, cut)) > 0:
            if not self.held[cut - 1].isspace() and not self.held[cut + 1].isspace():
                out += self.bpe.whole(self.held[:cut])
                self.held = self.held[cut:]
                break
        if len(self.held) > LONG:
            found = self.bpe.pattern.findall(self.held)
            if len(found[-1]) > LONG:
                out += self._known(found[:-1])
                kind = next(k for k in self.bpe.kinds if k.fullmatch(self.held[-1]))
                self.open = (kind, _Window(self.bpe))
                if self.held[0] == " " and kind is not self.bpe.kinds[0]:
                    out += self.open[1].feed(" ")
                    self.held = self.held[1:]
                out += self._continue(final=False)
            elif len(found) > 2:  # the end of the last but one may still move, as in 'r and 're
                out += self._known(found[:-2])
        return out

    def _known(self, pretokens: list[str]) -> bytes:
        self.held = self.held[sum(map(len, pretokens)) :]
        return b"".join(map(self.bpe.tokens.__getitem__, pretokens))

    def _continue(self, final: bool) -> bytes:
        """Pass on what belongs to the open long pre-token, and close it when something else follows."""
        kind, window = self.open
        end = kind.match(self.held).end()
        ended = end < len(self.held) or final
        if kind is self.bpe.kinds[0] and not (final and end == len(self.held)):
            end -= 1  # the last white space before other text is a pre-token of its own
        out = window.feed(self.held[: max(end, 0)])
        self.held = self.held[max(end, 0) :]
        if ended:
            self.open = None
            out += window.close()
        return out

    def close(self) -> bytes:
        out = self._continue(final=True) if self.open else b""
        out += self.bpe.whole(self.held) if self.held.strip() == self.held else self.bpe._pretokens(self.held)
        self.held = ""
        return out


class ByteDecoder:
    """Turns token ids back into text, holding back the bytes of an unfinished character."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of, self.held = bytes_of, b""

    def feed(self, ids: Iterable[int]) -> str:
        data = self.held + b"".join(map(self.bytes_of.__getitem__, ids))
        keep = 0
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                keep = back if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4) else 0
            if byte >= 0xC0 or byte < 0x80:
                break
        self.held = data[len(data) - keep :]
        return data[: len(data) - keep].decode("utf-8", "replace")

    def close(self) -> str:
        data, self.held = self.held, b""
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(definition: bytes) -> ByteBpe:
    return ByteBpe(definition)


def encode_documents(documents: DataFrame, definition: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``token_ids`` of every document.

    ``definition`` is the content of a tokenizer file of byte-level BPE.  ``token_ids`` is
    binary: the ids as little-endian unsigned 32-bit numbers.  A NULL or empty text has no
    ids.  Rows that repeat are encoded each; other columns are left out.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(definition)
        cut = lambda t: (t[i : i + PIECE] for i in range(0, len(t), PIECE))
        try:
            for texts in batches:
                yield pd.Series([b"".join(bpe.encode(cut(t or ""))) for t in texts], dtype=object)
        finally:
            bpe.forget()

    return documents.select("doc_id", "text", F.pandas_udf(encode, "binary")("text").alias("token_ids"))


def decode_ids(ids: bytes | None, bytes_of: dict[int, bytes]) -> str:
    """Text of token ids held as little-endian unsigned 32-bit numbers."""
    decoder, numbers = ByteDecoder(bytes_of), np.frombuffer(ids or b"", "<u4")
    text = [decoder.feed(numbers[i : i + PIECE].tolist()) for i in range(0, len(numbers), PIECE)]
    return "".join(text) + decoder.close()


def decode_tokens(tokens: DataFrame, definition: bytes) -> DataFrame:
    """Add ``decoded``, the text of the column ``token_ids``; bytes that are no text become U+FFFD."""

    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(ids, load(definition).bytes_of) for ids in column], dtype=object)

    return tokens.withColumn("decoded", F.pandas_udf(decode, "string")("token_ids"))


def encode_and_decode(documents: DataFrame, definition: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``decoded`` and ``exact``: whether decoding gave the text back.

    As ``encode_documents`` and ``decode_tokens`` one after the other, but each task needs one
    vocabulary in memory and holds a few texts at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition)
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    few = batch.slice(at, ROWS)
                    texts = [t or "" for t in few.column(1).to_pylist()]
                    ids = [b"".join(bpe.encode(t[i : i + PIECE] for i in range(0, len(t), PIECE))) for t in texts]
                    decoded = [decode_ids(i, bpe.bytes_of) for i in ids]
                    exact = pa.array([a == b for a, b in zip(texts, decoded)], pa.bool_())
                    columns = [few.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()), exact]
                    yield pa.record_batch(columns, ["doc_id", "token_ids", "decoded", "exact"])
        finally:
            bpe.forget()

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, token_ids binary, decoded string, exact boolean")
