"""Exact similarity join of documents on their sets of word n-grams.

The document by n-gram incidence matrix is cut down before it is multiplied with its transpose.
Equal sets become one row.  Columns with a single document go, and with them every document whose
shared n-grams are too few for any partner of any size.  Ordered from rare to common, two linked sets
must meet within a short prefix, so documents are grouped by a shared prefix n-gram.  The rest is a
blocked sparse product within each group, whose overlap counts are held against the bound that
follows from both sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm import shared
from trellis.llm.words import Words, slices
from trellis.operators.graph import connected_components
from trellis.sources.sinks import stage

COUNT_BITS = 48  # these fingerprints only order and filter n-grams; overlaps are counted on 64 bits
BLOCK_ROWS, BLOCK_GRAMS = 1_500, 1_000_000  # documents and n-grams on each side of one block product
COMMON_COLUMN = 24  # from so many documents on, a column is multiplied as part of a dense matrix
PAIRS, DENSE_COLUMNS = 2_000_000, 1_024  # pairs counted at once, and columns multiplied at once
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("prefix", pa.list_(pa.int64())), ("grams", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text under `size` words gives its whole sequence."""
    hashes = words.hashes(lower=True)
    grams, begins = words.windows(hashes, size)
    cuts = np.searchsorted(begins, words.first)
    counts = np.diff(words.first)
    out = [np.unique(grams[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for n in range(1, size):
        for i in np.flatnonzero(counts == n):
            whole = Words(words.data, words.starts, words.ends, words.first[i : i + 2])
            out[i] = whole.windows(hashes, n)[0] ^ np.uint64(n)
    return out


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each distinct set."""
    with np.errstate(over="ignore"):
        return np.array([int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64) ^ np.uint64(len(s))) for s in sets], dtype=np.uint64)


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, chunk_bytes: int = shared.CHUNK_BYTES,
    block_rows: int = BLOCK_ROWS, block_grams: int = BLOCK_GRAMS,
) -> DataFrame:
    """Group documents linked by `100 * |A and B| >= percent * |A or B|` over their sets of `words`-word n-grams.

    A-Z read as a-z.  A text under `words` words forms a set of one, its whole sequence; a NULL or empty
    text has an empty set and links with nothing.  Returns one row per row of `docs` (`doc_id`, `text`;
    other columns are ignored): `doc_id, n_shingles, component_id`, the smallest `doc_id` that links
    reach, the document itself included.  Equal texts always share a component.  An empty table gives an
    empty result.  No link is missed: the bounds used to skip pairs follow from the threshold alone.
    """
    spark = docs.sparkSession
    texts, chunks = shared.chunked(docs, chunk_bytes)
    ranges = shared.wide_ranges(chunks)

    def count(table: pa.Table) -> pa.Table:
        distinct: dict[int, np.ndarray] = {}
        for _, _, part in slices(table["text"]):
            sets = _sets(part, words)
            distinct.update(zip(_set_ids(sets).tolist(), [s >> np.uint64(64 - COUNT_BITS) for s in sets]))
        values, flags = shared.distinct(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]))
        return shared.send(table["chunk"][0].as_py(), values, flags, ranges, COUNT_BITS)

    def reduce(table: pa.Table, answer: pa.Table) -> pa.Table:
        common, weights = shared.received(answer)
        ids, sizes, names, prefixes, grams = table["doc_id"].to_pylist() if table.num_rows else [], [], [], [], []
        for _, _, part in slices(table["text"]) if table.num_rows else []:
            sets = _sets(part, words)
            names += _set_ids(sets).view(np.int64).tolist()
            for s in sets:
                sizes.append(len(s))
                at, known = shared.places(common, s >> np.uint64(64 - COUNT_BITS))
                s, lonely = s[known], len(s) - int(known.sum())
                # a partner shares at least `percent` of this set, so this many n-grams must hold one of them
                reach = sizes[-1] - -(-percent * sizes[-1] // 100) + 1 - lonely
                if reach < 1 or not len(s):
                    prefixes.append(None)
                    grams.append(None)
                    continue
                order = np.lexsort((s, weights[at[known]]))[:reach]
                prefixes.append(s[order].view(np.int64))
                grams.append(shared.pack(s))
        return pa.table([ids, sizes, names, pa.array(prefixes, pa.list_(pa.int64())), grams], schema=_SETS)

    by_chunk = texts.groupBy("chunk")
    counted = shared.answers(by_chunk.applyInArrow(count, shared.SENT), chunks, COUNT_BITS)
    sets = by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(
        reduce, "doc_id long, n_shingles long, set_id long, prefix array<long>, grams binary"
    )
    sets = stage(spark, sets, "sets")

    entries = sets.where("prefix IS NOT NULL").select("set_id", F.explode("prefix").alias("gram")).distinct()
    leaders = entries.groupBy("gram").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    groups = stage(spark, entries.join(leaders, "gram").select("set_id", "leader").distinct(), "groups")
    rows = sets.where("grams IS NOT NULL").groupBy("set_id").agg(F.max(F.struct("n_shingles", "grams")).alias("row"))
    links = _products(rows.select("set_id", "row.*"), groups, percent, block_rows, block_grams)
    found = connected_components(links).toDF("set_id", "class")

    classes = sets.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    alone = F.struct(F.lit(1).alias("kind"), F.col("doc_id").alias("id"))  # an empty set equals no other
    classes = classes.withColumn("class", F.when(F.col("n_shingles") == 0, alone).otherwise(
        F.struct(F.lit(0).alias("kind"), F.coalesce("class", "set_id").alias("id"))))
    # written first: a join of two plain shuffles can be split where one class holds many documents
    least = stage(spark, classes.groupBy("class").agg(F.min("doc_id").alias("component_id")), "least")
    return classes.join(least, "class").select("doc_id", "n_shingles", "component_id")


def _products(rows: DataFrame, groups: DataFrame, percent: int, block_rows: int, block_grams: int) -> DataFrame:
    """Links between the sets of each group, as trees: enough links to connect all that are linked.

    A group over the block limits is dealt into parts, and every two parts meet in a task of their own.
    """
    sizes = groups.join(rows.select("set_id", "n_shingles"), "set_id").groupBy("leader").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("n_shingles") / block_grams)).cast("int").alias("parts")
    )
    dealt = groups.join(sizes, "leader").withColumn("part", F.pmod(F.xxhash64("set_id", "leader"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = dealt.select("set_id", "leader", "part", other.alias("other")).select(
        "set_id", "part", F.struct("leader", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")).alias("cell")
    )
    schema = "a long, b long"
    return cells.join(rows, "set_id").groupBy("cell").applyInArrow(lambda table: _block(table, percent), schema)


def _block(table: pa.Table, percent: int) -> pa.Table:
    """Links between the two parts of a cell, or within its only part."""
    ids, sizes, part = (table[c].to_numpy() for c in ("set_id", "n_shingles", "part"))
    packed, p, q = table["grams"], table["cell"][0]["p"].as_py(), table["cell"][0]["q"].as_py()
    left, right = np.flatnonzero(part == p), np.flatnonzero(part == q)
    if not len(left) or not len(right):
        return _LINKS.empty_table()
    sets = [[shared.unpack(packed[i].as_py()) for i in side.tolist()] for side in ((left,) if p == q else (left, right))]
    overlap = overlaps(sets[0], sets[-1])
    a, b = spanning_links(100 * overlap >= percent * (sizes[left][:, None] + sizes[right] - overlap))
    return pa.table([ids[left[a]], ids[right[b]]], schema=_LINKS)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of enough links in a matrix to connect all that are linked."""
    todo, free = linked.any(axis=1), np.ones(linked.shape[1], dtype=bool)
    rows, columns = [], []
    for root in np.flatnonzero(todo).tolist():
        frontier = [root] if todo[root] else []
        todo[root] = False
        while frontier:
            row = frontier.pop()
            reached = np.flatnonzero(linked[row] & free)
            free[reached] = False
            rows.append(np.full(len(reached), row))
            columns.append(reached)
            for column in reached.tolist():
                more = np.flatnonzero(linked[:, column] & todo)
                todo[more] = False
                rows.append(more)
                columns.append(np.full(len(more), column))
                frontier += more.tolist()
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of two lists: one incidence matrix times the transpose of the other."""
    n, m = len(left), len(right)
    grams, owner = np.concatenate(left), np.repeat(np.arange(n), [len(s) for s in left])
    other = np.concatenate(right)
    order = np.argsort(other, kind="stable")
    other, holder = other[order], np.repeat(np.arange(m), [len(s) for s in right])[order]
    begin, end = np.searchsorted(other, grams, "left"), np.searchsorted(other, grams, "right")
    out = np.zeros(n * m, dtype=np.int32)
    few = np.flatnonzero((end > begin) & (end - begin < COMMON_COLUMN))  # rare columns: count each pair of their documents
    ends = np.cumsum((end - begin)[few])
    for pairs in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        some = few[np.searchsorted(ends, pairs, "right") : np.searchsorted(ends, pairs + PAIRS, "right")]
        count = (end - begin)[some]
        at = np.repeat(begin[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
        np.add.at(out, np.repeat(owner[some], count) * m + holder[at], 1)
    out = out.reshape(n, m)
    common = np.flatnonzero(end - begin >= COMMON_COLUMN)  # common columns: dense matrices
    columns, which = np.unique(grams[common], return_inverse=True)
    held = np.searchsorted(columns, other)
    of = np.flatnonzero(columns[np.minimum(held, len(columns) - 1)] == other) if len(columns) else []
    by_column = np.argsort(which, kind="stable")
    common, which, held, holder = common[by_column], which[by_column], held[of], holder[of]
    for at in range(0, len(columns), DENSE_COLUMNS):
        a, b = np.searchsorted(which, (at, at + DENSE_COLUMNS)), np.searchsorted(held, (at, at + DENSE_COLUMNS))
        one, two = np.zeros((n, DENSE_COLUMNS), dtype=np.float32), np.zeros((m, DENSE_COLUMNS), dtype=np.float32)
        one[owner[common[a[0] : a[1]]], which[a[0] : a[1]] - at] = 1
        two[holder[b[0] : b[1]], held[b[0] : b[1]] - at] = 1
        out += (one @ two.T).astype(np.int32)
    return out
