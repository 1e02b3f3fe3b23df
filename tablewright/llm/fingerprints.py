"""SimHash fingerprints of many feature lists at once."""

from __future__ import annotations

import numpy as np

# Entry b holds the eight bits of byte b, each in a byte of its own (lowest bit first), so
# that one addition advances eight bit counters.
_COUNTERS = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)
_FULL = 255  # hashes that an 8-bit counter can take


def simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per list of feature hashes.

    ``hashes`` (unsigned 64-bit) holds the lists one after another, ``counts`` their
    lengths.  A bit is set when it is set in over half of a list's hashes; an empty list
    gives zero.
    """
    counts = np.asarray(counts, np.int64)
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    size, end = counts[filled], np.cumsum(counts)[filled]
    pieces = -(-size // _FULL)
    first = np.cumsum(pieces) - pieces
    start = np.repeat(end - size, pieces) + _FULL * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    stop = np.minimum(start + _FULL, np.repeat(end, pieces))
    columns = np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = np.empty((len(filled), 64), np.int64)
    running = np.zeros(len(hashes) + 1, np.uint64)
    for byte in range(8):
        np.cumsum(_COUNTERS[columns[:, byte]], out=running[1:])  # wraps around; differences stay right
        piece = (running[stop] - running[start]).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones[:, 8 * byte : 8 * byte + 8] = (
            piece if len(piece) == len(filled) else np.add.reduceat(piece, first, axis=0, dtype=np.int64)
        )
    out[filled] = np.packbits(2 * ones > size[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out
