"""Removal of passages that occur more than once in a corpus, found through fixed-block anchors.

Every document is cut into non-overlapping blocks, which form the index.  Every rolling window of a
block's length probes it.  A repeat of `min_words` words always covers a whole block of either
copy, so it leaves a hit in both.  Hits are then extended word by word: a run of `min_words` words
around a hit counts as repeated when the same run starts in a second place, and overlapping
repeated runs merge into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trellis.llm import shared
from trellis.llm.words import join_kept, slices

MIN_WORDS = 35
ANCHOR_BITS = 48  # anchors only propose places, so a chance match costs time and no words
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])


def _anchors(table: pa.Table, block: int):
    """Slice by slice: words, word hashes, anchor fingerprints, their first words, and which are index blocks."""
    for row, end, words in slices(table["text"]):
        hashes = words.hashes()
        prints, begins = words.windows(hashes, block)
        text_start = words.first[np.searchsorted(words.first, begins, "right") - 1]
        yield row, end, words, hashes, prints >> np.uint64(64 - ANCHOR_BITS), begins, (begins - text_start) % block == 0


def _spread(flags: np.ndarray, before: int, after: int) -> np.ndarray:
    """True wherever a True lies from `before` places earlier to `after` places later."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    at = np.arange(len(flags))
    return sums[np.minimum(at + after + 1, len(flags))] > sums[np.maximum(at - before, 0)]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, chunk_bytes: int = shared.CHUNK_BYTES) -> DataFrame:
    """Words of each document that lie in a repeated run of `min_words` words, and the text without them.

    Returns one row per row of `docs` (`doc_id`, `text`; other columns are ignored): `doc_id, n_words,
    n_removed, repeats, kept_text`.  `repeats` lists the maximal repeats as word ranges with exclusive
    end, `kept_text` joins the other words by one blank.  All copies of a passage go, the first
    included, and a passage repeated within one document counts too.  A NULL or empty text has no
    words and an empty `kept_text`; a text under `min_words` words is kept whole.  An empty table gives
    an empty result.  Runs are compared by 64-bit fingerprints of their words.
    """
    block = (min_words + 1) // 2
    texts, chunks = shared.chunked(docs, chunk_bytes)
    ranges = shared.wide_ranges(chunks)

    def probe(table: pa.Table) -> pa.Table:
        found = [(prints, indexed) for *_, prints, _, indexed in _anchors(table, block)]
        values, flags = shared.distinct(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
        return shared.send(table["chunk"][0].as_py(), values, flags, ranges, ANCHOR_BITS)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return shared._SENT.empty_table()
        hit_keys, runs = shared.received(hits)[0], []
        for _, _, words, hashes, prints, begins, _ in _anchors(table, block):
            hit = np.zeros(len(hashes), dtype=bool)
            hit[begins[shared.places(hit_keys, prints)[1]]] = True
            run_prints, run_begins = words.windows(hashes, min_words)
            runs.append(run_prints[_spread(hit, 0, min_words - block)[run_begins]])
        values, flags = shared.distinct(np.concatenate(runs))
        return shared.send(table["chunk"][0].as_py(), values, flags, ranges, 64)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _OUT.empty_table()
        repeated, out = shared.received(found)[0], []
        for row, end, words in slices(table["text"]):
            prints, begins = words.windows(words.hashes(), min_words)
            steps = np.zeros(len(words.starts) + 1, dtype=np.int32)
            begins = begins[shared.places(repeated, prints)[1]]
            np.add.at(steps, begins, 1)
            np.add.at(steps, begins + min_words, -1)
            gone = np.cumsum(steps[:-1]) > 0
            sums = np.concatenate(([0], np.cumsum(gone)))
            out.append(pa.table([table["doc_id"][row:end].combine_chunks(), pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first])),
                                 _ranges(gone, words.first), join_kept(words, ~gone)], schema=_OUT))
        return pa.concat_tables(out)

    by_chunk = texts.groupBy("chunk")
    hits = shared.answers(by_chunk.applyInArrow(probe, shared.SENT), chunks, ANCHOR_BITS)
    runs = shared.answers(by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, shared.SENT), chunks, 64)
    return by_chunk.cogroup(runs.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"
    )


def _ranges(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Ranges of removed words per text, counted from the text's first word."""
    previous = np.concatenate(([False], gone[:-1]))
    following = np.concatenate((gone[1:], [False]))
    edges = np.zeros(len(gone) + 1, dtype=bool)
    edges[first] = True
    starts = np.flatnonzero(gone & (~previous | edges[:-1]))
    ends = np.flatnonzero(gone & (~following | edges[1:])) + 1
    at = np.searchsorted(starts, first)
    origin = np.repeat(first[:-1], np.diff(at))
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays([pa.array(starts - origin), pa.array(ends - origin)], ["start", "end"]))
