"""Words and word windows of a batch of texts as flat numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return.  Texts are read as UTF-8, whose multi-byte characters never hold those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000  # texts are worked on in slices of about this size, so temporary arrays stay small
_SEPARATOR = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """The first `n` powers of `base` modulo 2**64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of `values[start:end]` for every range, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(pow(base, -1, 2**64), len(values) + 1)[starts])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes."""
    return _range_hashes(_BYTE_VALUES[data], starts, ends, _BASE)


@dataclass
class Words:
    """Words of consecutive texts: their byte ranges in `data`, and where each text's words start."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i owns the words first[i] to first[i + 1]

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; `lower` reads A-Z as a-z."""
        table = _LOWER_VALUES if lower else _BYTE_VALUES
        return _range_hashes(table[self.data], self.starts, self.ends, _BASE)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words within one text, and the word at which each starts."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        begins = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        return _range_hashes(hashes, begins, begins + size, _WINDOW_BASE), begins


def slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES, also: bytes = b"") -> Iterator[tuple[int, int, Words]]:
    """Split texts (NULL reads as empty) into words, slice by slice: first row, end row, words.

    The ASCII characters in `also` separate words too.
    """
    separator = _SEPARATOR | np.isin(np.arange(256), np.frombuffer(also, np.uint8))
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, end, split_words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], separator)
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> Words:
    """Words of the texts that lie end to end in `data`; `separator` tells which bytes separate them."""
    inside = ~separator[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # a separator or the edge of a text stands before this byte
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    after[offsets[(offsets > 0)] - 1] = True
    return Words(data, starts, np.flatnonzero(inside & after) + 1, np.searchsorted(starts, offsets))


def join_kept(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    kept = np.flatnonzero(keep)
    last = np.ones(len(kept), dtype=bool)  # the last kept word of its text takes no blank
    last[:-1] = owner[kept][1:] != owner[kept][:-1]
    spans = words.ends[kept] + ~last
    steps = np.zeros(len(words.data) + 2, dtype=np.int8)
    np.add.at(steps, words.starts[kept], 1)
    np.add.at(steps, spans, -1)
    taken = np.cumsum(steps[: len(words.data)], dtype=np.int8).astype(bool)
    out = np.where(_SEPARATOR[words.data], np.uint8(0x20), words.data)[taken]
    lengths = np.bincount(owner[kept], weights=spans - words.starts[kept], minlength=len(words.first) - 1)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes()))
