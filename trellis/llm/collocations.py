"""Phrases whose words keep together, mined by dynamic itemset counting."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.shared import CHUNK_BYTES, places
from trellis.llm.words import Words, mix, slices
from trellis.sources.sinks import stage

SHARDS = 2
SLOT_BITS = 25  # the table of active phrases has this many bits as its index: 32 MB, whatever the corpus
NEVER = 255
CHUNK_MASK = (1 << 30) - 1
FLUSH = 2_000_000  # phrases a task gathers before it adds up equal ones
UNKNOWN = "und"
_SPELLED = ["lang", "phrase", "key", "lefts", "rights", "inner", "n"]
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "key long, size int, since int, n long, chunk int"


class _Phrases:
    """Keys of all phrases of up to `longest` words in a slice of texts: `keys[size - 1][i]` starts at word `i`."""

    def __init__(self, words: Words, langs: np.ndarray, longest: int):
        owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        breaks = np.concatenate(([0], np.cumsum(_BREAK[words.data])))
        together = (owner[1:] == owner[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
        self.owner, self.keys, self.whole = owner, [mix(words.hashes(lower=True) ^ langs[owner])], [np.ones(len(owner), dtype=bool)]
        for size in range(2, longest + 1):
            before, rest = self.keys[-1], max(len(owner) - size + 1, 0)
            self.keys.append(mix(before[:rest] * _NEXT + self.keys[0][size - 1 :]))
            self.whole.append(self.whole[-1][:rest] & together[size - 2 :][:rest])


def _since(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The scan from which each key is active; a chance match may name an earlier one, never a later one."""
    low = np.uint64(len(table) - 1)
    return np.maximum(table[keys & low], table[keys >> np.uint64(32) & low])


def _split(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[_Phrases, Words, pa.RecordBatch]]:
    """Slices of the texts, their phrases and their rows, with `,;:` and the like as ends of phrases; the words hold none of them."""
    known: dict[str, int] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in set(langs) - set(known):
            known[lang] = int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
        for row, end, words in slices(batch.column("text"), also=b".,;:!?"):
            yield _Phrases(words, np.array([known[x] for x in langs[row:end]], dtype=np.uint64), longest), words, batch.slice(row, end - row)


def _send(docs: DataFrame, table: np.ndarray) -> Broadcast[bytes]:
    return docs.sparkSession.sparkContext.broadcast(zlib.compress(table, 1))


def _received(shared: Broadcast[bytes]) -> np.ndarray:
    return np.frombuffer(zlib.decompress(shared.value), np.uint8)


def _count(docs: DataFrame, shared: Broadcast[bytes], scan: int, shards: int, longest: int) -> DataFrame:
    """Occurrences of all active phrases in one shard that have not been counted in it before."""

    def total(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]) -> pa.RecordBatch:
        keys, since, chunk = (np.concatenate([p[i] for p in parts]) for i in range(3))
        sizes = np.repeat(np.array([p[3] for p in parts], dtype=np.int32), [len(p[0]) for p in parts])
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        # mixed with the key, so that the smallest number is another chunk for each phrase and none spells most of them
        mixed = chunk[first] ^ (keys & np.uint64(CHUNK_MASK)).astype(np.int32)
        columns = keys.view(np.int64), sizes[first], since[first].astype(np.int32), n, mixed
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "size", "since", "n", "chunk"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, parts, held = _received(shared), [], 0
        for found, _, rows in _split(batches, longest):
            chunk = rows.column("chunk").to_numpy()[found.owner]
            if scan < shards:
                parts.append((found.keys[0], np.zeros(len(found.owner), dtype=np.uint8), chunk, 1))
                held += len(found.owner)
            since = _since(active, found.keys[0])
            for size in range(2, longest + 1):
                rest = len(found.keys[size - 1])
                both = np.maximum(since[:rest], since[1 : rest + 1])  # active once both shorter phrases in it are
                due = np.flatnonzero(found.whole[size - 1] & (both <= scan) & (both + np.int64(shards) > scan))
                parts.append((found.keys[size - 1][due], both[due], chunk[due], size))
                held += len(due)
                if size < longest:
                    since = _since(active, found.keys[size - 1])
            if held > FLUSH:
                yield total(parts)
                parts, held = [], 0
        if held:
            yield total(parts)

    return docs.where(F.col("chunk") % shards == scan % shards).mapInArrow(run, _COUNTS)


def _mark(table: np.ndarray, keys: DataFrame, scan: int) -> int:
    """Enter `keys` as active from `scan` on.  The driver receives one bit per slot, however many keys there are."""
    low = len(table) - 1
    slots = keys.select(F.explode(F.array(F.col("key").bitwiseAND(low), F.shiftrightunsigned("key", 32).bitwiseAND(low))).alias("slot"))
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bits).alias("bits")).toArrow()
    found = np.flatnonzero(np.unpackbits(words["bits"].to_numpy().view(np.uint8), bitorder="little"))
    slots = words["at"].to_numpy()[found >> 6] * 64 + (found & 63)
    new = slots[table[slots] == NEVER]
    table[new] = scan
    return len(new)


def frequent_phrases(docs: DataFrame, least: int, longest: int, shards: int = SHARDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """`key, size, n, chunk` of all phrases with `n >= least` occurrences; `chunk` is one that holds the phrase.

    The corpus is scanned shard by shard, round and round.  Words are counted from the first scan on.  A
    longer phrase joins as soon as both phrases that lack its first or last word have `least` occurrences
    in what has been seen, and is counted until every shard has been seen once since.  Then it is kept or
    dropped.  No phrase can be frequent before its parts are, so none is missed.
    """
    spark, table = docs.sparkSession, np.full(1 << slot_bits, NEVER, dtype=np.uint8)
    counting, done, new, scan = None, [], [0], 0
    chunk = F.col("chunk").bitwiseXOR(F.col("key").bitwiseAND(CHUNK_MASK).cast("int"))
    while scan < shards or any(new[-shards:]):
        shared = _send(docs, table)
        counts = _count(docs, shared, scan, shards, longest)
        if counting is not None:
            counts = counts.unionByName(counting)
        counts = counts.groupBy("key", "size", "since").agg(F.sum("n").alias("n"), F.min("chunk").alias("chunk"))
        ended = F.col("since") <= scan + 1 - shards
        counts = stage(spark, counts.where((F.col("n") >= least) | ~ended), "phrase_counts")
        shared.destroy()
        done.append(counts.where(ended).select("key", "size", "n", chunk.alias("chunk")))
        counting = counts.where(~ended)
        scan += 1
        new.append(_mark(table, counts.where((F.col("n") >= least) & (F.col("size") < longest)), scan))
    return reduce(DataFrame.union, done)


def _spell(docs: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Text of every phrase in `frequent`, read from its chunk, with the keys of the phrases inside it.

    `lefts` and `rights` hold the two sides of each cut, `inner` all shorter phrases of two words or more.  A
    row without `phrase` gives the number of words of a language in a chunk.
    """

    def run(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        totals, out = {}, []
        left = np.sort(wanted["key"].to_numpy().view(np.uint64))
        for found, words, rows in _split(texts.combine_chunks().to_batches(), longest):
            langs = rows.column("lang").to_pylist()
            for lang, n in zip(langs, np.diff(words.first).tolist()):
                totals[lang] = totals.get(lang, 0) + n
            for size in range(2, longest + 1):
                at = np.flatnonzero(found.whole[size - 1] & places(left, found.keys[size - 1])[1])
                new, first = np.unique(found.keys[size - 1][at], return_index=True)
                out.append(_spelled(found, words, langs, at[first], size))
                left = np.setdiff1d(left, new, assume_unique=True)
        nothing = [pa.nulls(len(totals), t) for t in (pa.string(), pa.int64(), *[pa.list_(pa.int64())] * 3)]
        out.append(pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), *nothing, pa.array(list(totals.values()), pa.int64())], names=_SPELLED))
        return pa.Table.from_batches(out)

    schema = "lang string, phrase string, key long, lefts array<long>, rights array<long>, inner array<long>, n long"
    return docs.groupBy("chunk").cogroup(frequent.where("size > 1").select("key", "chunk").groupBy("chunk")).applyInArrow(run, schema)


def _spelled(found: _Phrases, words: Words, langs: list[str], at: np.ndarray, size: int) -> pa.RecordBatch:
    """Texts and inner keys of the phrases of `size` words that start at the words `at`."""
    bounds = [(words.starts[at + j].tolist(), words.ends[at + j].tolist()) for j in range(size)]
    data = words.data.tobytes()
    parts = [[data[a:b] for a, b in zip(*ends)] for ends in bounds]
    texts = pa.array([b" ".join(p).lower() for p in zip(*parts)], pa.binary()).cast(pa.string())  # bytes: only A-Z change

    def keys(places: list[tuple[int, int]]) -> pa.Array:
        """For each phrase the keys of the phrases inside it, given by first word and size."""
        columns = [found.keys[n - 1][at + j].view(np.int64) for j, n in places]
        flat = np.stack(columns, axis=1).reshape(-1) if columns else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(places)), pa.array(flat))

    cuts = range(1, size)
    inner = [(j, n) for n in range(2, size) for j in range(size - n + 1)]
    return pa.RecordBatch.from_arrays([
        pa.array([langs[i] for i in found.owner[at].tolist()], pa.string()), texts, pa.array(found.keys[size - 1][at].view(np.int64)),
        keys([(0, c) for c in cuts]), keys([(c, size - c) for c in cuts]), keys(inner), pa.nulls(len(at), pa.int64()),
    ], names=_SPELLED)


def collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, top: int = 2_000,
    shards: int = SHARDS, slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart.

    Texts end phrases at `.,;:!?` and line ends, and A-Z read as a-z.  Candidates are phrases of 2 to `longest`
    words with `a >= least` occurrences, overlapping ones included.  A cut into a left and a right part that
    occur `l` and `r` times scores `floor(1000000 * a * a / (l * r))`; the lowest cut counts, ties to the
    shortest left part.  A phrase goes when a longer candidate around it has `covered_percent` of its
    occurrences or more.

    `docs` has `doc_id, text, lang`; other columns are ignored.  A NULL `lang` reads as `und`, a NULL text
    as empty.  Returns the `top` best of each language by score, `a` and phrase: `lang, rank, phrase, a, l,
    r, n, score`, with `n` the number of words of the language.  An empty table gives an empty result.
    Phrases are told apart by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    lang, text = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + shards
    docs = docs.select(lang, text, F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)).cast("int").alias("chunk"))
    frequent = frequent_phrases(docs, least, longest, shards, slot_bits)
    spelled = stage(spark, _spell(docs, frequent, longest), "phrases")
    counts = frequent.select("key", "n")
    phrases = spelled.where("phrase IS NOT NULL").drop("n").join(counts.withColumnRenamed("n", "a"), "key")
    phrases = stage(spark, phrases, "frequent_phrases")

    around = phrases.select(F.explode("inner").alias("key"), "a").groupBy("key").agg(F.max("a").alias("around"))
    free = phrases.join(around, "key", "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    cuts = free.select("lang", "phrase", "key", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "sides"))
    cuts = cuts.join(counts.toDF("left", "l"), F.col("sides.lefts") == F.col("left")).join(counts.toDF("right", "r"), F.col("sides.rights") == F.col("right"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)))")
    cuts = cuts.withColumn("score", F.call_function("div", score, wide("l") * wide("r")))
    scored = cuts.groupBy("lang", "phrase", "key", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    scored = scored.select("lang", "phrase", "a", "low.l", "low.r", "low.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    number = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    # first within parts of a language, so that no task ranks more than `top` phrases of each part
    short = scored.withColumn("part", F.spark_partition_id()).withColumn("rank", number("lang", "part")).where(F.col("rank") <= top)
    ranked = short.withColumn("rank", number("lang")).where(F.col("rank") <= top)
    totals = spelled.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
