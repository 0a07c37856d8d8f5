"""Vectorised word hashing over Arrow text columns, for use inside Spark tasks.

A word is a run of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z. Hashes are 64 bits wide, so two different words of one corpus
practically never share one. Work goes chunk by chunk, so memory follows the chunk and
the longest single text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(_LOWER + np.uint64(1))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64; kept up to the chunk size."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def text_chunks(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets) of consecutive rows; null reads as empty.

    A chunk ends before the row that would take it over ``max_bytes``, so a longer text
    forms a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each row the index of its first word.

    The second array has one more entry than there are rows: the number of words.
    """
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    first = ~blank[1:-1] & blank[:-2]
    last = ~blank[1:-1] & blank[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    first[inner] = ~blank[1:-1][inner]
    last[inner - 1] = ~blank[1:-1][inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[raw] * _power(_ODD, len(raw)), out=total[1:])
    codes = (total[ends] - total[starts]) * _power(_ODD_INVERSE, len(raw) + 1)[starts]
    return mix(codes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashed runs of ``size`` words, ascending; fewer words form one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    code = np.full(n, size, np.uint64)
    for k in range(size):
        code = code * _ODD + words[k:k + n]
    return np.unique(mix(code))
