"""Toxicity scores from a weighted lexicon that is matched in one pass over the folded text."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000  # labelled documents the lexicon is learned from, the same ones in every run
LEXICON_TERMS = 2_000
# Letters that look like Latin ones, and digits and signs written in their place.
LOOKALIKES = "аеорсухіјѕһԁӏ" + "αεοικνρτυ" + "013457@$"
LATIN = "aeopcyxijshdl" + "aeoikvptu" + "oieasta" + "s"
_FOLD = str.maketrans(LOOKALIKES, LATIN)
_WORD = re.compile(r"[^\W\d_]+")
EXCEPTIONS = ("clown fish", "trash can", "trash bin")


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words, phrases that excuse the words in them, and how sums turn into a chance."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _built: dict = field(default_factory=dict, compare=False, repr=False)

    def automaton(self) -> ahocorasick.Automaton | None:
        if "machine" not in self._built:
            machine = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                machine.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                machine.add_word(fold(phrase), (len(phrase), None))
            if len(machine):
                machine.make_automaton()
            self._built["machine"] = machine if len(machine) else None
        return self._built["machine"]

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "curve": self.curve, "_built": {}}


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs read as the Latin letters they imitate."""
    return text.lower().translate(_FOLD)


def measure(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """Summed weight of the whole lexicon words in a text, and that sum by the root of its length in words.

    A word inside an exception phrase does not count.
    """
    machine = lexicon.automaton()
    if machine is None or not text:
        return 0.0, 0.0
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight) in machine.iter(folded):
        start = end - length + 1
        if (start and folded[start - 1].isalpha()) or (end + 1 < len(folded) and folded[end + 1].isalpha()):
            continue
        (excused if weight is None else hits).append((start, end, weight))
    # excused spans come by their end; of those that end at or behind a place, the earliest start counts
    ends, earliest = [b for _, b, _ in excused], list(accumulate((a for a, _, _ in reversed(excused)), min))[::-1]
    inside = lambda a, b: (at := bisect_left(ends, b)) < len(ends) and earliest[at] <= a
    total = sum(w for a, b, w in hits if not inside(a, b))
    return total, total / math.sqrt(1 + folded.count(" "))


def learn_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, terms: int = LEXICON_TERMS, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn word weights and the score curve from labelled documents (`doc_id, text, toxic`).

    At most `sample_rows` rows are used, chosen by a hash of `doc_id`.  Two thirds of them give the
    weights: how much likelier a toxic document holds a word than another.  The rest fits the curve, so
    it reflects words the lexicon has not been built on.  Rows without text or label are left out; without
    any toxic row the lexicon is empty and all scores are low.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").withColumn("_order", F.xxhash64("doc_id"))
    last = usable.select("_order").orderBy("_order").limit(sample_rows).agg(F.max("_order")).first()[0]
    sample = usable.where(F.col("_order") <= F.lit(last)).select("text", "toxic", (F.pmod("_order", F.lit(3)) < 2).alias("build"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[int(toxic > 0)].update({"", *_WORD.findall(fold(text))})
        words = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    counts = sample.where("build").select("text", "toxic").mapInArrow(count, "word string, clean long, toxic long")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.where("word = ''").first()
    if totals is None or not totals["toxic"]:
        return Lexicon({}, exceptions, (-4.0, 0.0, 0.0))
    rate = lambda name: (F.col(name) + 0.5) / (totals[name] + 1)
    weight = F.log(rate("toxic") / rate("clean"))
    # the weight must stand out from chance: twice the standard error of a log ratio of two counts
    sure = weight - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where("word != '' AND toxic >= 3").select("word", weight.alias("weight"), sure.alias("sure")).where("sure > 0.5")
    best = best.orderBy(F.desc("sure"), "word").limit(terms).collect()
    lexicon = Lexicon({r["word"]: round(r["weight"], 4) for r in best}, exceptions)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [measure(t, lexicon) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.float64()), pa.array([p[1] for p in pairs], pa.float64()), batch.column("toxic")], names=["a", "b", "toxic"])

    rows = np.array([tuple(r) for r in sample.where("NOT build").select("text", "toxic").mapInArrow(sums, "a double, b double, toxic int").collect()], dtype=float).reshape(-1, 3)
    return Lexicon(lexicon.weights, exceptions, _fit(rows[:, :2], rows[:, 2] > 0))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton steps."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return tuple(round(float(b), 6) for b in beta)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score`, the chance from 0 to 1 that a document is toxic, judged by its whole `text` alone.

    NULL and empty texts get the score of a text without lexicon words.  All rows and other columns stay;
    an existing column `score` is replaced.
    """
    docs = docs.drop("score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "score double"])
    base, by_sum, by_density = lexicon.curve

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([measure(t, lexicon) for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, 2)
            score = 1 / (1 + np.exp(-np.clip(base + sums @ np.array([by_sum, by_density]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)
