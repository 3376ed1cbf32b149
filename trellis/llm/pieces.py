"""SentencePiece encoding and decoding of whole tables, with merges done in vectorised rounds."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a blank in pieces
SLICE_CHARS = 2_000_000
KNOWN_WORDS = 400_000  # encoded words a task keeps; beyond it the store starts afresh
LONG_WORD = 100  # letters; longer words are cut where no piece can span
_NONE = np.iinfo(np.int64).max
_models: dict[bytes, "PieceModel"] = {}


class PieceModel:
    """Tables for byte-pair encoding with a SentencePiece model that keeps texts as they are.

    `data` is the content of a BPE model file with byte fallback, without text normalisation and with a
    blank put before each text.
    """

    def __init__(self, data: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=data)
        probe = "AＡ  ﬁ "
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep texts unchanged are supported")
        count = library.get_piece_size()
        text = [library.id_to_piece(i) for i in range(count)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(count)]
        score = {text[i]: library.get_score(i) for i in range(count) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in score):
            raise ValueError("only models whose pieces stay within words are supported")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ids = {t: i for i, t in enumerate(text) if not special[i]}
        for t in list(ids):
            for char in t:
                ids.setdefault(char, len(text) + len(ids))  # letters that only longer pieces hold
        self.size = 2 * len(text) + len(ids)
        self.vocabulary = count
        self.char_ids = np.full(0x110000, -1, dtype=np.int64)
        for t, i in ids.items():
            if len(t) == 1:
                self.char_ids[ord(t)] = i
        self.char_ids[ord(" ")] = ids[SPACE]
        self.loose_letters = {i: t for t, i in ids.items() if i >= count}

        order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        shared, merges, single = defaultdict(int), [], set()
        for s in score.values():
            shared[s] += 1
        for t, s in score.items():
            if shared[s] > 1:
                single.add(ids[t])
            for cut in range(1, len(t)):
                a, b = t[:cut], t[cut:]
                if a in ids and b in ids:
                    merges.append((ids[a] * self.size + ids[b], order[s], ids[t]))
                    single |= {ids[x] for x in (a, b) if len(x) > 1 and s > score[x]}
        merges.sort()
        self.pairs, self.ranks, self.merged = (np.array(c, dtype=np.int64) for c in zip(*merges))
        # After such a piece forms, a better merge may open beside it, so its other places must wait a round.
        self.single = np.zeros(self.size, dtype=bool)
        self.single[list(single)] = True

        beside = {(ids[a], ids[b]) for t in score for a, b in zip(t, t[1:])}
        self.beside = np.array(sorted(a * self.size + b for a, b in beside), dtype=np.int64)

        shown = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i) else bytes([int(t[3:5], 16)]) if library.is_byte(i)
                 else t.replace(SPACE, " ").encode() for i, t in enumerate(text)]
        self.is_byte = np.array([library.is_byte(i) for i in range(count)])
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_lengths = np.array([len(b) for b in shown])
        self.shown_starts = np.cumsum(self.shown_lengths) - self.shown_lengths
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.store, self.store_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words end to end after the last merge, and each symbol's word.

        All words take part in each round as one flat array.  Every word merges its best pair, at all
        places that do not overlap, from the left.  Words without a pair leave the array.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbols = self.char_ids[points]
        symbols = np.where(symbols < 0, -1 - points, symbols)  # letters without a piece become bytes later
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            pair = np.where((owner[:-1] == owner[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * self.size + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.append(np.where(self.pairs[at] == pair, self.ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(first, append=len(owner))
            place = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank < _NONE))
            new = self.merged[at[place]]
            begins_word = np.concatenate(([True], owner[place][1:] != owner[place][:-1]))[: len(place)]
            run = np.concatenate(([True], np.diff(place) != 1))[: len(place)] | begins_word
            offset = np.arange(len(place)) - np.maximum.accumulate(np.where(run, np.arange(len(place)), 0))
            chosen = (offset % 2 == 0) & (begins_word | ~np.repeat(self.single[new[begins_word]], np.diff(np.flatnonzero(begins_word), append=len(place))))
            place, new = place[chosen], new[chosen]
            symbols = symbols.copy()
            symbols[place] = new
            active = np.repeat(best < _NONE, lengths)
            done.append((owner[~active], symbols[~active]))
            active[place + 1] = False
            owner, symbols = owner[active], symbols[active]
        owner = np.concatenate([d[0] for d in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([d[1] for d in done])[order], owner[order]

    def _cut(self, word: str) -> list[str]:
        """Parts of a long word, cut between letters that no piece holds side by side, where no merge can cross."""
        letters = self.char_ids[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)]
        pairs = letters[:-1] * self.size + letters[1:]
        apart = (letters[:-1] < 0) | (letters[1:] < 0) | (self.beside[np.minimum(np.searchsorted(self.beside, pairs), len(self.beside) - 1)] != pairs)
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _letter(self, symbol: int) -> str:
        return chr(-1 - symbol) if symbol < 0 else self.loose_letters[symbol]

    def _learn(self, words: list[str]) -> None:
        symbols, owner = self._merge(words)
        bare = np.flatnonzero((symbols < 0) | (symbols >= self.vocabulary))
        if len(bare):  # letters without a piece are spelled as bytes
            spelled = [self.byte_ids[np.frombuffer(self._letter(s).encode("utf-8", "replace"), np.uint8)] for s in symbols[bare].tolist()]
            lengths = np.ones(len(symbols), dtype=np.int64)
            lengths[bare] = [len(s) for s in spelled]
            owner, symbols, is_bare = np.repeat(owner, lengths), np.repeat(symbols, lengths), np.zeros(len(symbols), dtype=bool)
            is_bare[bare] = True
            symbols[np.repeat(is_bare, lengths)] = np.concatenate(spelled)
        for word in words:
            self.known[word] = len(self.known)
        ends = self.store_ends[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))
        self.store = np.concatenate([self.store, symbols.astype(np.int32)])
        self.store_ends = np.concatenate([self.store_ends, ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        found = [re.findall(" +[^ ]*", " " + t.replace(SPACE, " ")) if t else [] for t in texts]
        found = [[p for w in words for p in (self._cut(w) if len(w) > LONG_WORD else (w,))] if len(t) > LONG_WORD else words for t, words in zip(texts, found)]
        if len(self.known) > KNOWN_WORDS:
            self._reset()
        new = list(dict.fromkeys(w for words in found for w in words if w not in self.known))
        if new:
            self._learn(new)
        get = self.known.__getitem__
        words = np.fromiter((get(w) for ws in found for w in ws), np.int64, sum(map(len, found)))
        starts, lengths = self.store_ends[words], self.store_ends[words + 1] - self.store_ends[words]
        total = np.concatenate(([0], np.cumsum(lengths)))
        counts = np.diff(total[np.concatenate(([0], np.cumsum([len(w) for w in found])))])
        return self.store[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])], counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of the ids that lie end to end in `ids`.  Bytes that form no letter each become U+FFFD."""
        lengths = self.shown_lengths[ids]
        total = np.concatenate(([0], np.cumsum(lengths)))
        data = self.shown[np.repeat(self.shown_starts[ids] - total[:-1], lengths) + np.arange(total[-1])].tobytes()
        ends = np.cumsum(counts)
        out = []
        for a, b in zip((ends - counts).tolist(), ends.tolist()):
            text = data[total[a] : total[b]]
            skip = b > a and text[:1] == b" " and not self.is_byte[ids[a]] and self.shown_lengths[ids[a]] and text[:5] != " ⁇ ".encode()
            try:
                text = text.decode()
            except UnicodeDecodeError:
                text = _decode_bytes(text)
            out.append(text[1:] if skip else text)
        return out


def _decode_bytes(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                out.append(data[at : at + size].decode())
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            at += 1
    return "".join(out)


def _model(data: bytes) -> PieceModel:
    """The tables of a model, built once per Python process."""
    if data not in _models:
        _models[data] = PieceModel(data)
    return _models[data]


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    row, ends = 0, np.cumsum(sizes)
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
        yield row, end
        row = end


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids`, the SentencePiece ids of `text` without begin or end marks.

    `model` is the content of the model file, so executors need no access to it.  NULL and empty texts
    give an empty array.  All rows and other columns stay; an existing column `ids` is replaced.
    """
    docs = docs.drop(ids)
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{ids}` array<int>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for a, b in _slices(np.array([len(t) for t in texts]), SLICE_CHARS):
                flat, counts = pieces.encode(texts[a:b])
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, lists], names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, out)


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column `decoded`, the text that the ids stand for; a NULL or empty array gives an empty text."""
    encoded = encoded.drop(text)
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), f"`{text}` string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        for batch in batches:
            counts = np.array([0 if n is None else n for n in pc.list_value_length(batch.column(ids)).to_pylist()], dtype=np.int64)
            flat = batch.column(ids).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(counts)))
            for a, b in _slices(counts, SLICE_CHARS):
                texts = pieces.decode(flat[ends[a] : ends[b]], counts[a:b])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return encoded.mapInArrow(run, out)
