"""Text operators against direct re-computations, on small tables with NULLs, repeats and extreme texts."""

import os
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
import sentencepiece

from corpus_pipeline import known_language
from trellis.llm import shared
from trellis.llm.language import identify_languages, learn_profiles
from trellis.llm.mixing import mix_sources
from trellis.llm.ngram_join import similar_documents
from trellis.llm.pieces import decode_ids, encode_texts
from trellis.llm.pseudonyms import pseudonymise
from trellis.llm.repeats import repeated_passages
from trellis.llm.secrets import BASE_RULES, find_secrets, trigram_query
from trellis.llm.toxicity import learn_lexicon, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, ids string, score string"


def _docs(spark, texts, lang=None, source="a"):
    """Rows with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, lang, source, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, copies with one word changed, repeats, odd blanks, a very long one."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base = prose(12), prose(60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 60, 7)]
    shared = [" ".join(prose(20) + passage + prose(5)) for _ in range(6)]
    return [None, "", " \t\n", "one", "One", "two words", *near, *shared, " ".join(base), " ".join(base),
            "\x0b".join(passage * 2), " ".join(prose(30_000)), "x" * 50_000, " ".join(["same"] * 40)]


@pytest.mark.parametrize("wide", [shared.MOST_RANGES, 4])
def test_repeated_passages(spark, texts, wide, monkeypatch):
    monkeypatch.setattr(shared, "MOST_RANGES", wide)  # chunks beyond this number exchange fingerprints in two steps
    size = 9
    out = {r.doc_id: r for r in repeated_passages(_docs(spark, texts), size, chunk_bytes=20_000).collect()}
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    for doc, words in enumerate(split):
        gone = set()
        for i in range(len(words) - size + 1):
            if seen[tuple(words[i : i + size])] > 1:
                gone |= set(range(i, i + size))
        row = out[doc]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert {i for a, b in row.repeats for i in range(a, b)} == gone


@pytest.mark.parametrize("block_rows, wide", [(1_500, shared.MOST_RANGES), (3, 4)])
def test_similar_documents(spark, texts, block_rows, wide, monkeypatch):
    monkeypatch.setattr(shared, "MOST_RANGES", wide)
    got = similar_documents(_docs(spark, texts), 3, 85, chunk_bytes=20_000, block_rows=block_rows).collect()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_rows_exchanged_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(shared, "MOST_RANGES", 4)
    sent = {}
    for chunks in (16, 32):
        rng = np.random.default_rng(3)
        own = [np.unique(rng.integers(0, 2**48, 300).astype(np.uint64)) for _ in range(chunks)]
        rows = [r for c, v in enumerate(own) for r in shared.send(c, v, np.full(len(v), shared.INDEXED, np.uint8), shared.wide_ranges(chunks), 48).to_pylist()]
        sent[chunks] = len(rows)
        assert shared.answers(spark.createDataFrame(rows, shared.SENT), chunks, 48).count() == 0  # nothing has a second place
    assert sent[32] == 2 * sent[16]


def test_piece_round_trip_matches_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["  two  blanks ", "▁mark▁", "😀 𝔸 \x00", "aaaaaaa", "training" * 30, " " * 40 + "x", "".join(random.Random(6).choices("abcdeghilmnorstu漢é", k=5_000))]
    docs = _docs(spark, texts + odd)
    for row in decode_ids(encode_texts(docs, model), model).collect():
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.decoded == library.decode(ids) and row.lang is None
    stray = spark.createDataFrame([([3 + 0xE2, 3 + 0x28, 0, 1, 5000],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in decode_ids(stray, model).collect()] == [library.decode([3 + 0xE2, 3 + 0x28, 0, 1, 5000]), "", ""]


def test_languages(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "vwxyzé"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))
    train = spark.createDataFrame([(text(l), l) for l in ["aa", "bb"] * 20] + [("abc", None), (None, "aa")], "text string, lang string")
    docs = _docs(spark, [text("aa"), text("bb"), None, "", "123 !?", "漢字"], lang="bb")
    out = {r.doc_id: r for r in identify_languages(docs, learn_profiles(train)).collect()}
    assert [out[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert out[5].lang_pred in letters and all(0 <= r.score <= 1 for r in out.values())
    nothing = identify_languages(docs, learn_profiles(train.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_unlabelled_documents_stay(spark):
    docs = _docs(spark, ["some words", "漢字", None, "", "123 !?"])
    assert [(r.doc_id, r.lang) for r in known_language(spark, docs, "").orderBy("doc_id").collect()] == [(0, None), (1, None)]
    labelled = known_language(spark, docs.union(_docs(spark, ["some words"], lang="en")), "").collect()
    assert [r.lang for r in labelled] == ["en"] * 3


def test_toxicity(spark):
    # made-up labels: texts with the invented insult "zorgle" are toxic
    rows = [(i, f"word{i % 7}x and " + ("zorgle you" if i % 4 == 0 else "fine day"), int(i % 4 == 0)) for i in range(600)]
    lexicon = learn_lexicon(spark.createDataFrame([*rows, (900, None, 1), (901, "a", None)], "doc_id long, text string, toxic int"), exceptions=("zorgle park",))
    docs = _docs(spark, ["a Z0rglе here", "a fine day", "the zorgle park", "zorgles", None, ""])  # a zero and a Cyrillic letter
    score = {r.doc_id: r.score for r in score_toxicity(docs, lexicon).collect()}
    assert score[0] > 0.5 and all(score[i] < 0.3 for i in range(1, 6))


def test_pseudonyms(spark):
    # made-up personal data; the first card number has a valid check digit, the second does not
    card, wrong = "4111111111111111", "4111111111111112"
    docs = _docs(spark, [f"Pay {card}, call +1 (201) 555-0123!", f"{card} {wrong} 2020-02-30", "a.b@mail.example.com 10.1.2.3 1999-12-31", None, "", "clean 12 text"])
    rows = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    assert rows[0].replaced == ["card", "phone"] and rows[1].replaced == ["card"] and rows[2].replaced == ["email", "ip", "date"]
    new = re.fullmatch(r"Pay (4\d{15}), call \+1 \(\d{3}\) \d{3}-\d{4}!", rows[0].text)[1]
    assert new != card and rows[1].text == f"{new} {wrong} 2020-02-30"
    assert "10.1.2.3" not in rows[2].text and re.search(r"\d{4}-\d\d-\d\d$", rows[2].text)
    assert (rows[3].text, rows[4].text, rows[5].text) == (None, "", "clean 12 text")


def test_cards_beside_other_numbers(spark):
    # made-up personal data around a card number with a valid check digit
    plain, spaced = "4111111111111111", "4111 1111 1111 1111"
    cases = {
        f"{plain} 12/27": ["card"], f"{spaced} 123": ["card"], f"{spaced} 10.1.2.3": ["card", "ip"], f"{plain} 2027-12-01": ["card", "date"],
        f"{plain} 201-555-0123": ["card", "phone"], f"123 {plain}": ["card"], f"{spaced} 12 {spaced} 7": ["card", "card"],
        f"10.1.2.3 {plain} 12 a@mail.example.com": ["ip", "card", "email"], f"{plain}x": [], f"x{plain}": [], "1 " * 5_000 + "and " + spaced: ["card"], "7" * 50_000: [],
    }
    new = {}
    for row, (text, kinds) in zip(pseudonymise(_docs(spark, list(cases)), "key").orderBy("doc_id").collect(), cases.items()):
        assert row.replaced == kinds, text[:60]
        assert (row.text == text) == (not kinds) and len(row.text) >= len(text) - 9
        if kinds and "card" in kinds:
            assert plain not in row.text and spaced not in row.text
        new[text] = row.text
    assert new[f"{plain} 12/27"].endswith(" 12/27") and new[f"{spaced} 123"].endswith(" 123") and new[f"123 {plain}"].startswith("123 4")


def test_dates_with_the_month_first(spark):
    # made-up dates: all days after the 12th in some years at both ends and in the middle of the range
    days = [date(y, 1, 1) + timedelta(n) for y in (1800, 1801, 1999, 2000, 2199) for n in range(365)]
    texts = [f"{d:%m/%d/%Y}" for d in days if d.day > 12]
    rows = pseudonymise(_docs(spark, [*texts, "13/13/1990", "02/30/1990"]), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows[:-2]]
    assert all(r.replaced == ["date"] for r in rows[:-2]) and len(set(new)) == len(texts) and sum(a == b for a, b in zip(new, texts)) < 3
    assert all(datetime.strptime(t, "%m/%d/%Y").day > 12 for t in new)
    assert [r.text for r in rows[-2:]] == ["13/13/1990", "02/30/1990"]


def test_mixing(spark):
    rows = [(i, "w " * (i % 50), s) for i, s in enumerate(["hot"] * 900 + ["b"] * 300 + [None] * 300)] + [(5_000, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs, [3, 1, 2]).collect()
    assert len(out) == len(rows) and sorted(out) == sorted(mix_sources(docs.repartition(7), [3, 1, 2]).collect())
    for source in {r.source for r in out}:
        mine = [r for r in out if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.01 * mine[0].target + 1
        assert mine[0].target <= 2 * mine[0].source_size and all(0 <= r.copies <= 2 for r in mine)
    assert abs(sum({r.source: r.target for r in out}.values()) - 1.5 * sum(r.size for r in out)) < 1
    assert mix_sources(docs.limit(0), [3, 1, 2]).count() == 0


def test_secrets(spark):
    # made-up credentials
    found = ['token = "abcdefgh1"', "é AKIAABCDEFGHIJKL", "PassWd:'short'", "f" * 40 + "g" + "0" * 31, None, "", "api_key=12345678 secret: abcdefgh"]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(_docs(spark, found)).collect()}
    assert rows == {0: [("assign", 0, 18)], 1: [("access", 2, 18)], 2: [], 3: [("hex", 0, 40)], 4: [], 5: [], 6: [("assign", 0, 16), ("assign", 17, 33)]}
    assert trigram_query(BASE_RULES[2].pattern) == [] and trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    for result in (repeated_passages(docs), similar_documents(docs), find_secrets(docs), pseudonymise(docs, "k")):
        assert result.count() == 0
