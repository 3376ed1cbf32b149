"""Find fingerprints that occur in more than one place of a corpus, without a row per fingerprint.

Documents are dealt into chunks of a few MB.  Each chunk sends every distinct fingerprint once, as
packed sorted numbers cut into ranges; the task of a range counts them and answers each chunk with
those that other places hold too.  A fingerprint found in a third of all documents thus costs one
number per chunk, and no task or driver ever holds more than a chunk or a range.

A large corpus has as many ranges as chunks, so chunks do not write to all of them.  They write to a fixed
number of wide ranges, whose tasks put the rows of many chunks together before they cut them further.
Answers go back the same way.  The rows sent thus grow with the corpus and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000
MOST_RANGES = 2_048  # rows that a chunk sends at most
HELD_KEYS = 4_000_000  # fingerprints put together before they are cut further
REPEATED, INDEXED = 1, 2  # flags of a sent fingerprint: seen more than once in its chunk; part of the index
SENT = "range_id int, chunk int, keys binary, flags binary"
ANSWER = "chunk int, keys binary, counts binary"
_SENT = pa.schema([("range_id", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("flags", pa.binary())])
_MIXED = "range_id int, keys binary, chunks binary, flags binary"
_ANSWER = pa.schema([("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """`doc_id, text, chunk` and the number of chunks, which follows the size of all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // chunk_bytes) + 1
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk")), chunks


def pack(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as steps of the least width that holds them all."""
    if not len(values):
        return b""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(steps[1:].max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values[:1].tobytes() + steps[1:].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype=np.uint64)
    width = data[0]
    rest = np.frombuffer(data, np.uint8, offset=9).reshape(-1, width)
    steps = np.zeros((len(rest) + 1, 8), dtype=np.uint8)
    steps[1:, :width] = rest
    steps = steps.reshape(-1).view(np.uint64)
    steps[0] = np.frombuffer(data, np.uint64, 1, 1)[0]
    return np.cumsum(steps, dtype=np.uint64)


def distinct(values: np.ndarray, indexed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and their flags; without `indexed`, all belong to the index."""
    if not len(values):
        return values, np.zeros(0, dtype=np.uint8)
    order = np.argsort(values) if indexed is not None else None
    values = np.sort(values) if order is None else values[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    flags = np.where(np.diff(first, append=len(values)) > 1, REPEATED, 0).astype(np.uint8)
    flags |= np.uint8(INDEXED) if order is None else np.where(np.logical_or.reduceat(indexed[order], first), INDEXED, 0).astype(np.uint8)
    return values[first], flags


def send(chunk: int, values: np.ndarray, flags: np.ndarray, ranges: int, bits: int) -> pa.Table:
    """Cut a chunk's sorted fingerprints of `bits` bits into one packed row per range."""
    bounds = np.array([(r << bits) // ranges for r in range(1, ranges)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(values, bounds).tolist(), len(values)]
    rows = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    two_bits = lambda f: np.packbits(np.stack([f & 1, f >> 1], 1).reshape(-1).astype(bool)).tobytes()
    return pa.table(
        [[r for r, _, _ in rows], [chunk] * len(rows), [pack(values[a:b]) for _, a, b in rows], [two_bits(flags[a:b]) for _, a, b in rows]],
        schema=_SENT,
    )


def _flags(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=2 * count).reshape(-1, 2) @ np.array([REPEATED, INDEXED], np.uint8)


def _weights(values: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """For each sent fingerprint the number of chunks that sent it, or 0 if it has no second place or is not indexed."""
    order = np.argsort(values, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], values[order][1:] != values[order][:-1])))
    count = np.diff(first, append=len(values))
    seen = np.bitwise_or.reduceat(flags[order], first)
    shared = ((count > 1) | (seen & REPEATED > 0)) & (seen & INDEXED > 0)
    weight = np.zeros(len(values), dtype=np.uint16)
    weight[order] = np.repeat(np.where(shared, np.minimum(count, 65_535), 0), count)
    return weight


def _answer(sent: pa.Table) -> pa.Table:
    """Of one range: the indexed fingerprints with a second place, for each chunk that sent them."""
    keys = [unpack(k) for k in sent["keys"].to_pylist()]
    if not keys:
        return _ANSWER.empty_table()
    weight = _weights(np.concatenate(keys), np.concatenate([_flags(f, len(k)) for f, k in zip(sent["flags"].to_pylist(), keys)]))
    rows = []
    for chunk, part, w in zip(sent["chunk"].to_pylist(), keys, np.split(weight, np.cumsum([len(k) for k in keys])[:-1])):
        if w.any():
            rows.append((chunk, pack(part[w > 0]), w[w > 0].tobytes()))
    return pa.table([list(c) for c in zip(*rows)], schema=_ANSWER) if rows else _ANSWER.empty_table()


def wide_ranges(chunks: int) -> int:
    """The number of ranges into which each chunk cuts its fingerprints."""
    return min(chunks, MOST_RANGES)


def answers(sent: DataFrame, chunks: int, bits: int) -> DataFrame:
    """For every chunk, packed fingerprints that have a second place, with the number of chunks that hold them."""
    wide = wide_ranges(chunks)
    if chunks == wide:
        return sent.groupBy("range_id").applyInArrow(_answer, ANSWER)
    narrow = -(-chunks // wide)  # ranges in a wide one, and chunks in a group of chunks

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one wide range from many chunks, as one row for each narrow range."""
        for wide_id, rows in _gathered(batches, "range_id", narrow):
            keys = [unpack(k) for k in rows["keys"].to_pylist()]
            flags = np.concatenate([_flags(f, len(k)) for f, k in zip(rows["flags"].to_pylist(), keys)])
            owner = np.repeat(rows["chunk"].to_numpy().astype(np.int32), [len(k) for k in keys])
            keys = np.concatenate(keys)
            order = np.argsort(keys, kind="stable")
            bounds = np.array([((wide_id * narrow + j) << bits) // (wide * narrow) for j in range(1, narrow)], dtype=np.uint64)
            yield _cut_rows([keys[order], owner[order], flags[order]], np.searchsorted(keys[order], bounds), wide_id * narrow, ["range_id", "keys", "chunks", "flags"])

    def answer(rows: pa.Table) -> pa.Table:
        keys, owner, flags = (np.concatenate([np.frombuffer(x, t) for x in rows[c].to_pylist()]) for c, t in (("keys", np.uint64), ("chunks", np.int32), ("flags", np.uint8)))
        weight = _weights(keys, flags)
        order = np.flatnonzero(weight)
        order = order[np.argsort(owner[order], kind="stable")]
        groups = np.arange(1, -(-chunks // narrow)) * narrow
        return pa.Table.from_batches([_cut_rows([keys[order], owner[order], weight[order]], np.searchsorted(owner[order], groups), 0, ["range_id", "keys", "chunks", "flags"])])

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers for a group of chunks from many ranges, as one row for each chunk."""
        for _, rows in _gathered(batches, "range_id", narrow):
            keys, owner, weight = (np.concatenate([np.frombuffer(x, t) for x in rows[c].to_pylist()]) for c, t in (("keys", np.uint64), ("chunks", np.int32), ("flags", np.uint16)))
            order = np.lexsort((keys, owner))
            keys, owner, weight = keys[order], owner[order], weight[order]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            ends = [*first[1:].tolist(), len(owner)]
            yield pa.RecordBatch.from_arrays([
                pa.array(owner[first]), pa.array([pack(keys[a:b]) for a, b in zip(first.tolist(), ends)], pa.binary()),
                pa.array([weight[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary()),
            ], schema=_ANSWER)

    together = lambda rows: rows.repartition("range_id").sortWithinPartitions("range_id")
    return together(together(sent).mapInArrow(cut, _MIXED).groupBy("range_id").applyInArrow(answer, _MIXED)).mapInArrow(deliver, ANSWER)


def _gathered(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[tuple[int, pa.Table]]:
    """Sorted rows put together by `key`, `least` or more at a time unless they hold very many fingerprints."""
    held, size, now = [], 0, None
    for batch in batches:
        column = batch.column(key).to_numpy()
        for a, b in zip(*(lambda f: (f, [*f[1:], len(column)]))(np.flatnonzero(np.diff(column, prepend=-1)).tolist())):
            if held and now != column[a]:
                yield int(now), pa.Table.from_batches(held)
                held, size = [], 0
            now = column[a]
            held.append(batch.slice(a, b - a))
            size += held[-1].nbytes // 4
            if sum(h.num_rows for h in held) >= least and size >= HELD_KEYS or size >= 4 * HELD_KEYS:
                yield int(now), pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield int(now), pa.Table.from_batches(held)


def _cut_rows(columns: list[np.ndarray], cuts: np.ndarray, first: int, names: list[str]) -> pa.RecordBatch:
    """One row of bytes for each part between `cuts` that holds anything, numbered from `first`."""
    ends = [0, *cuts.tolist(), len(columns[0])]
    parts = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    ids = pa.array([first + i for i, _, _ in parts], pa.int32())
    return pa.RecordBatch.from_arrays([ids, *(pa.array([c[a:b].tobytes() for _, a, b in parts], pa.binary()) for c in columns)], names=names)


def received(answer: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's answers from all ranges as one sorted array, with the counts."""
    parts = [(unpack(k), np.frombuffer(c, np.uint16)) for k, c in zip(answer["keys"].to_pylist(), answer["counts"].to_pylist())]
    parts.sort(key=lambda p: int(p[0][0]))
    if not parts:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint16)
    keys, counts = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    return keys, counts


def places(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value its place in `sorted_keys` and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return at, sorted_keys[at] == values
