"""Words of Arrow string columns as numpy arrays.

UTF-8 keeps every byte of a non-ASCII character above 0x7F, so classes made of
ASCII characters and "everything else" can be told apart byte by byte.  That
lets a whole batch of texts be split and hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20
#: Most texts handled at once.
CHUNK_ROWS = 1 << 15

_BYTES = np.arange(256)
#: Bytes of words made of letters, digits and non-ASCII characters.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128)
#: Bytes of words separated by ASCII white space.
NON_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1 + (seed << 32), 1 + (seed << 32) + n, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)


_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
BYTE_CODES = constants(256)
LOWER_CODES = BYTE_CODES[_LOWER]
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Sums of ``codes[i] * base**i`` over every prefix (one more than codes)."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes) + 1)[0][:len(codes)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[starts, ends)``, equal for equal content."""
    return mix((prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1][starts])


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them (one
    offset more than texts).  NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``CHUNK_ROWS`` rows, and ``column``
    at most ``limit`` bytes or a single row."""
    for batch in batches:
        offsets = raw_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), start + CHUNK_ROWS, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  #: of each word
    texts: np.ndarray  #: number of the text that each word stands in
    firsts: np.ndarray  #: words firsts[i] to firsts[i + 1] are those of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether all of them
        stand in the same text."""
        size = max(len(self.hashes) - n + 1, 0)
        total = np.full(size, n + (seed << 16), np.uint64)
        for i, c in enumerate(constants(n, seed + 1)):
            total += self.hashes[i:i + size] * c
        return mix(total), self.texts[:size] == self.texts[n - 1:n - 1 + size]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; none spans two texts."""
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    before[cuts], after[cuts - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split texts into runs of ``word_bytes`` (a mask over byte values) and
    hash each run with A-Z in lower case."""
    data, offsets = raw_bytes(texts)
    starts, ends = runs(word_bytes[data], offsets)
    hashes = span_hashes(prefix_hashes(LOWER_CODES[data]), starts, ends)
    firsts = np.searchsorted(starts, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)), firsts)
