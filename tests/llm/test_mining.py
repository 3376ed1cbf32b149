"""Packing, phrase mining and the filter audit against direct re-computations."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trellis.llm.collocations import collocations
from trellis.llm import filter_audit, packing
from trellis.llm.filter_audit import filter_interactions, text_filters
from trellis.llm.packing import pack_documents

SCHEMA = "doc_id long, text string, lang string, source string, ids string, part string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: few words, so phrases repeat; odd blanks, marks, letters and a very long one."""
    rng = random.Random(9)
    words = ["on", "Off", "New", "York", "city", "the", "été", "漢字", "a,b", "don't", "x y", "1999", "end.", "why?", "q "]
    prose = lambda n: rng.choice([" ", " ", "\n", "\t", "  "]).join(rng.choice(words) for _ in range(n))
    base = [None, "", " ", "word", "<|endoftext|> x", "A" * 3_000, "\x1c a　 b", "#1 fail " * 150]
    return [*base, *(prose(rng.randint(1, 60)) for _ in range(150)), prose(20_000), "same text", "same text", "same text"]


def _docs(spark, texts):
    rows = [(i, t, [None, "und", "en"][i % 3], [None, "", "s1", "s2"][i % 4], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    for length in (64, 1_024):
        rows = pack_documents(_docs(spark, texts), definition, length).collect()
        found = {}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert r.length == len(ids) > 0 and r.start == len(found.setdefault(r.doc_id, [])) and r.offset + r.length <= length
            found[r.doc_id] += ids
        expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
        assert found == expected and all(r.doc_tokens == len(expected[r.doc_id]) for r in rows)
        filled = Counter()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == filled[r.sequence_id]
            filled[r.sequence_id] += r.length
        assert sorted(filled) == list(range(len(filled))) and all(filled[i] == length for i in range(len(filled) - 1))
    assert pack_documents(_docs(spark, texts).limit(0), definition).count() == 0


def test_encoding_holds_little_beside_the_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(12)
    column = pa.array([" ".join(rng.choice(["on", "off", "city", "the"]) for _ in range(500)) for _ in range(3_000)])
    for _ in packing._encoded(column[:2_000], definition):  # tables kept for all later slices
        pass
    tracemalloc.start()
    rows = sum(len(counts) for _, _, _, counts in packing._encoded(column, definition))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(column) and peak < 30_000_000


@pytest.mark.parametrize("shards, slot_bits", [(2, 25), (3, 8)])
def test_collocations(spark, texts, shards, slot_bits):
    count, totals = Counter(), Counter()
    for i, text in enumerate(texts):
        lang = [None, "und", "en"][i % 3] or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            count.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    held = {p: a for p, a in count.items() if a >= 10 and len(p) > 2}
    expected = {}
    for p, a in held.items():
        inside = lambda q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))
        if any(len(q) > len(p) and q[0] == p[0] and inside(q) and 100 * b >= 50 * a for q, b in held.items()):
            continue
        cuts = []
        for k in range(1, len(p) - 1):
            l, r = count[p[: k + 1]], count[(p[0], *p[k + 1 :])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        expected.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    rows = collocations(_docs(spark, texts), shards=shards, slot_bits=slot_bits, top=40).orderBy("lang", "rank").collect()
    assert {r.lang for r in rows} == set(expected) and len(expected["und"]) > 40
    for lang, best in expected.items():
        mine = [(-r.score, -r.a, r.phrase.encode(), r.l, r.r) for r in rows if r.lang == lang]
        assert mine == sorted(best)[:40] and {r.n for r in rows if r.lang == lang} == {totals[lang]}
        assert [r.rank for r in rows if r.lang == lang] == list(range(1, len(mine) + 1))


def test_no_collocations(spark, texts):
    assert collocations(_docs(spark, texts).limit(0)).count() == 0
    assert collocations(_docs(spark, ["all different words here", None])).count() == 0


def test_filter_audit(spark, texts):
    docs = _docs(spark, texts).union(_docs(spark, texts[-3:]))  # rows that share a doc_id with others
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)] + [(0, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    given = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    quality, toxic = ({r.doc_id for r in labels.collect() if r[c] == 1} for c in (1, 2))
    fails, smallest = [], {}
    for i, t, _ in given:
        smallest[t] = min(i, smallest.get(t, i))
    for i, t, _ in given:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        checks = {"A": len(words) < 20, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                  "D": bool(re.search(r"[#$%&*|]", t)), "E": smallest[t] < i}
        fails.append({c for c, bad in checks.items() if bad})
    assert {c for f in fails for c in f} == set("ABCDE")
    expected = {}
    for part in {s for *_, s in given}:
        mine = [(i, f) for (i, _, s), f in zip(given, fails) if s == part]
        taken = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, c in enumerate(order, 1):
                gone = [(i, f) for i, f in left if c in f]
                left = [(i, f) for i, f in left if c not in f]
                taken[c] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(c in f for _, f in mine) - len(gone), sum(f == {c} for _, f in mine),
                    sum(i in quality for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(taken[order[step - 1]])
    out = filter_interactions(docs, labels, text_filters(least_words=20))
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in out.collect()} == expected
    assert out.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert filter_interactions(docs.limit(0), labels, text_filters()).count() == 0


def test_failing_rows_are_never_collected_for_a_join(spark, texts, monkeypatch):
    plans, real = {}, {name: getattr(filter_audit, name) for name in ("stage", "publish")}
    for name, write in real.items():
        def kept(spark, df, table, write=write, **options):
            plans[table] = df._jdf.queryExecution().executedPlan().toString()
            return write(spark, df, table, **options)
        monkeypatch.setattr(filter_audit, name, kept)
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    filter_interactions(_docs(spark, texts), labels, text_filters(least_words=20))
    for table in ("failing_rows", "filter_counts"):
        joins = re.findall(r"\w+Join (?:\[.*?\], ){2}Left\w+", plans[table])
        assert joins and all(j.startswith("SortMergeJoin") for j in joins)
