"""Pack tokenised documents into sequences of equal length: concatenate all of them, then cut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trellis.llm.words import hash_ranges
from trellis.sources.sinks import stage

KNOWN_IDS = 8_000_000  # ids a task keeps for units it has met; beyond it the store starts afresh
CHUNK_BYTES = 50_000  # new units go to the tokenizer in texts of about this size
ROW_IDS = 1_000_000  # ids that go into one batch of pieces
SLICE_BYTES = 500_000  # texts are encoded in slices of about this size, so temporary arrays stay small
_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_tokenizers: dict[str, "_Units"] = {}


class _Units:
    """A byte-level BPE tokenizer that meets every unit of text once.

    A unit ends where white space follows something else.  The tokenizer never joins letters across such
    a place, so the ids of a text are those of its units in turn.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        tokens = (self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size()))
        self.widths = np.array([len(t) for t in tokens])  # each letter of a token stands for one byte
        self._reset()

    def _reset(self) -> None:
        self.known, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.store = np.zeros(0, np.int32)

    def _learn(self, units: list[bytes], alone: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new units, many in one text; a unit that is `alone` can't follow the one before it."""
        ends = np.cumsum([len(u) for u in units])
        cuts = np.flatnonzero(alone | (np.diff(ends // CHUNK_BYTES, prepend=-1) > 0))
        texts = [b"".join(units[a:b]).decode() for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(units)])]
        ids = [np.array(e.ids, dtype=np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        stops = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        starts = np.concatenate(([0], stops[:-1]))
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begins = np.concatenate([self.begins, len(self.store) + starts])[order]
        self.lengths = np.concatenate([self.lengths, stops - starts])[order]
        self.store = np.concatenate([self.store, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the UTF-8 texts that lie end to end in `data`, and the number of ids of each text."""
        starts, closing = unit_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.store) > KNOWN_IDS:
            self._reset()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            a, b, text = starts[first[new]], ends[first[new]], data.tobytes()
            alone = ~_BLANK[data[a]] | np.concatenate(([True], ~closing[b[:-1] - 1]))
            self._learn([text[x:y] for x, y in zip(a.tolist(), b.tolist())], alone, hashes[new])
            at = np.searchsorted(self.known, hashes)
        begins, lengths = self.begins[at][which], self.lengths[at][which]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.store[np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin: at the start of each text, and at white space behind anything else; and which bytes may end one there.

    Bytes that may end a white-space character beyond ASCII count as white space, which only makes a unit longer.
    """
    closing = data > 0x20
    closing[1:] &= (data[1:] < 0x80) | (data[:-1] != 0xC2)
    closing[2:] &= (data[2:] < 0x80) | ~(np.isin(data[1:-1], [0x80, 0x81, 0x9A]) & np.isin(data[:-2], [0xE1, 0xE2, 0xE3]))
    begin = np.zeros(len(data) + 1, dtype=bool)
    begin[1:-1] = _BLANK[data[1:]] & closing[:-1]
    begin[offsets] = True
    return np.flatnonzero(begin[:-1]), closing


def _encoded(texts: pa.Array, definition: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a column of texts: first row, end row, ids end to end, ids of each text."""
    if definition not in _tokenizers:
        _tokenizers[definition] = _Units(definition)
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        ids, counts = _tokenizers[definition].encode(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        yield row, end, ids, counts
        row = end


def _binary(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two `bounds`, one after the other."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1_024, end_id: int = 0) -> DataFrame:
    """Lay all documents end to end, each closed by `end_id`, and cut them into sequences of `length` ids.

    `tokenizer` is the definition of a byte-level BPE tokenizer as JSON, so executors need no file.  Texts are
    encoded once.  The first pass writes their ids, as bytes and in 16 bits each if all ids of the vocabulary fit,
    because readers need far less memory for those than for lists of numbers.  Totals of the
    partitions, summed in order, then give every document its place in the whole, and the second pass cuts it
    where a sequence ends.  All sequences but the last are full, so no more than one needs padding.

    `docs` has `doc_id, text`; other columns are ignored.  A NULL or empty text is its closing id alone.  Rows that
    share a `doc_id` are documents of their own.  Returns one row per piece: `doc_id, start` (ids of the document
    before it), `length, doc_tokens, sequence_id, offset` (place in the sequence) and `ids`, unsigned 32-bit
    numbers, low byte first.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    width = "<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 2**16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for row, end, ids, counts in _encoded(batch.column("text"), tokenizer):
                ends = np.cumsum(counts + 1)
                closed = np.full(int(ends[-1]), end_id, dtype=width)
                inside = np.ones(len(closed), dtype=bool)
                inside[ends - 1] = False
                closed[inside] = ids
                packed = _binary(np.concatenate(([0], ends)), closed)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("part"), pa.array(before + ends - counts - 1), pa.array(before + ends), packed],
                    names=["doc_id", "part", "before", "after", "ids"],
                )
                before += int(ends[-1])

    numbered = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    encoded = stage(spark, numbered.mapInArrow(encode, "doc_id long, part int, before long, after long, ids binary"), "token_ids")

    # one row per partition; written first, so that its size is known and the ids need no shuffle
    totals = encoded.groupBy("part").agg(F.max("after").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stage(spark, totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("origin")), "partition_origins")
    placed = encoded.join(totals, "part").select("doc_id", (F.col("origin") + F.col("before")).alias("place"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, place = batch.column("ids").cast(pa.large_binary()), batch.column("place").to_numpy()
            ids = np.frombuffer(column.buffers()[2] or b"", width)
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // ids.itemsize
            sizes = np.diff(bounds)
            pieces = (place + sizes - 1) // length - place // length + 1
            owner = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[owner] // length + number
            start = np.maximum(sequence * length - place[owner], 0)
            end = np.minimum((sequence + 1) * length - place[owner], sizes[owner])
            # pieces of a batch follow each other without gaps, so their bytes can be cut in place
            edges = np.append(bounds[owner] + start, bounds[-1]) - bounds[0]
            for a in range(0, len(owner), 1 + ROW_IDS // length):
                b = min(len(owner), a + 1 + ROW_IDS // length)
                column = _binary(edges[a : b + 1] - edges[a], ids[bounds[0] + edges[a] : bounds[0] + edges[b]].astype("<u4"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(owner[a:b])), *(pa.array(c[a:b]) for c in (start, end - start, sizes[owner], sequence, (place[owner] + start) % length)), column,
                ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
