"""Language identification with hyperdimensional profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1_024
UNKNOWN = "und"
SLICE_CHARS, GROUP = 2_000_000, 256
KINDS = 16_384  # n-grams whose vectors are held at once
_letters: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class Profiles:
    """One unit vector per language, and the seed and size of the letter vectors they were built from."""

    languages: list[str]
    vectors: np.ndarray
    seed: int


def _letter_table() -> np.ndarray:
    """For every code point its number, or 0 if it is no letter."""
    if "table" not in _letters:
        _letters["table"] = np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)
    return _letters["table"]


def _letter_vectors(points: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """A fixed random vector of -1 and 1 for every code point (0 stands for what lies between words)."""
    return np.stack([np.random.default_rng((seed, int(p))).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1 for p in points])


def document_vectors(texts: list[str], dimensions: int, seed: int) -> np.ndarray:
    """The bundle of each text's n-gram vectors, with length 1; zero for a text without letters.

    An n-gram vector binds the vectors of three neighbouring letters: each is rotated by its place, then
    all are multiplied.  Case is ignored, and whatever stands between words counts as one mark.
    """
    low = [t.lower() for t in texts]
    marks = np.frombuffer(("\0" + "\0\0".join(low) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = _letter_table()[marks]
    owner = np.repeat(np.arange(len(low)), [len(t) + 2 for t in low])
    middle = np.flatnonzero(marks[1:-1]) + 1
    points, ids = np.unique(marks, return_inverse=True)
    size = len(points)
    grams = (ids[middle - 1] * size + ids[middle]) * size + ids[middle + 1]
    if size**3 <= 4_000_000:
        held = np.bincount(grams, minlength=size**3) > 0
        kinds, grams = np.flatnonzero(held), (np.cumsum(held) - 1)[grams]
    else:
        kinds, grams = np.unique(grams, return_inverse=True)
    letter = _letter_vectors(points, dimensions, seed)
    turned = np.roll(letter, 2, axis=1), np.roll(letter, 1, axis=1), letter
    out, owner = np.zeros((len(low), dimensions), dtype=np.float32), owner[middle]
    order = np.argsort(grams // KINDS, kind="stable") if len(kinds) > KINDS else slice(None)
    grams, owner = grams[order], owner[order]
    for first in range(0, len(kinds), KINDS):  # bind some n-grams, then add them up: counts per text, times their vectors
        of = kinds[first : first + KINDS]
        bound = (turned[0][of // size**2] * turned[1][of // size % size] * turned[2][of % size]).astype(np.float32)
        a, b = np.searchsorted(grams // KINDS, (first // KINDS, first // KINDS + 1)) if len(kinds) > KINDS else (0, len(grams))
        for at in range(0, len(low), GROUP):
            c, d = a + np.searchsorted(owner[a:b], (at, at + GROUP))
            rows = min(GROUP, len(low) - at)
            if d > c:
                counts = np.bincount((owner[c:d] - at) * len(of) + grams[c:d] - first, minlength=rows * len(of))
                out[at : at + rows] += counts.reshape(rows, -1).astype(np.float32) @ bound
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=np.zeros_like(out), where=norm > 0)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[str]]]:
    texts = [t or "" for t in batch.column("text").to_pylist()]
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size + len(texts[end]) <= SLICE_CHARS):
            size += len(texts[end])
            end += 1
        yield row, end, texts[row:end]
        row = end


def learn_profiles(labelled: DataFrame, dimensions: int = DIMENSIONS, seed: int = 7) -> Profiles:
    """Bundle the vectors of all labelled documents (`text`, `lang`) into one profile per language.

    Every document counts alike, whatever its length.  Rows without `lang` or letters are left out.  Tasks
    add up their own documents first, so only one vector per task and language is shuffled, and the driver
    receives one vector per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for a, b, texts in _parts(batch):
                vectors = document_vectors(texts, dimensions, seed)
                for lang in set(langs[a:b]):
                    sums[lang] = sums.get(lang, 0) + vectors[langs[a:b] == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "vector"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, vector array<double>")
    total = rows.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    found = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("vector")).orderBy("lang").collect()
    vectors = np.array([[v["value"] for v in r["vector"]] for r in found]).reshape(len(found), dimensions)
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r["lang"] for r in found], np.round(vectors / np.where(norm > 0, norm, 1), 7).astype(np.float32), seed)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `lang_pred`, the language whose profile is nearest by cosine, and `score`, that cosine from 0 to 1.

    Only `text` is used.  A NULL text or one without letters gives `und` and score 0, as does an empty
    set of profiles.  Equal cosines go to the first language in code point order.  All rows and other
    columns stay; existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string", "score double"])
    names = np.array([*profiles.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in _parts(batch):
                vectors = document_vectors(texts, profiles.vectors.shape[1], profiles.seed)
                cosines = np.concatenate([vectors @ profiles.vectors.T, np.full((len(texts), 1), -2, np.float32)], axis=1)
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
                score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"]
                )

    return docs.mapInArrow(run, schema)
