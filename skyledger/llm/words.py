"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with NumPy over the UTF-8 bytes.

Word separators are ASCII, so bytes can be classified one by one and the texts never become Python
strings. A word's hash is a polynomial in its bytes modulo 2**64, taken from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Text bytes worked on at once, so that arrays stay in the processor's cache; a longer single text is one block."""
BLOCK_ROWS = 1 << 10
SHINGLE_BITS = 54
"""Bits of a shingle's hash. The other ten number the texts of a block, so that one sort orders all its sets."""

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def byte_classes(separators: bytes) -> np.ndarray:
    """Table from byte to A-Z lower-cased byte, with 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # a byte that UTF-8 never has
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


SPACE = byte_classes(b" \t\n\v\f\r")
"""White space of ASCII separates words."""
NOT_ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
"""Every ASCII character but letters and digits separates words."""


@dataclass
class Words:
    """Words of several texts: hashes in order, and text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES, most_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text and ``most_rows`` rows, one row at least."""
    _, offsets = text_bytes(texts)
    start, rows = 0, len(texts)
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + most_rows, rows)
        yield start, end
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without copying, and the offset of each text in them. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers.up) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = pow(_MULTIPLIER, -1, 2**64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(_powers, name, np.multiply.accumulate(steps))
    return _powers.up, _powers.down


_powers.up = _powers.down = np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """Words of all texts. Keep texts to one of ``blocks`` to bound memory."""
    data, offsets = text_bytes(texts)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = classes[data]
    inside = data != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, width: int) -> Words:
    """Distinct hashes of ``width`` consecutive words per text, sorted. A shorter text is one shingle, unless empty."""
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    out = padded[:total].copy()
    for k in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += padded[k : k + total]
    out = mix(out)
    whole = np.ones(total, bool)
    ends = words.bounds[1:]
    for k in range(1, width):
        whole[(ends - k)[counts >= k]] = False
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        start, value = words.bounds[text], np.uint64(counts[text])
        for word in words.hashes[start : ends[text]]:
            value = mix(np.array([value]) ^ word)[0]
        out[start], whole[start] = value, True
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort(((out >> np.uint64(64 - SHINGLE_BITS)) | (owner << np.uint64(SHINGLE_BITS)))[whole])
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    keys = keys[new]
    bounds = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return Words(keys & np.uint64((1 << SHINGLE_BITS) - 1), np.append(bounds, len(keys)))
