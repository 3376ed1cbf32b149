"""Every stage of the corpus pipeline, with repeated rows, NULLs and columns whose names clash."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, _id int, _row int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(60))
    # made-up texts: each row twice, one text under three ids, one id with two texts, a made-up phone number
    rows = [(i, prose(), "en", f"s{i % 3}") for i in range(20)]
    rows += [(30, rows[0][1], "en", "s0"), (31, rows[0][1] + " more", None, None), (32, "call 201-555-0123 now", "en", "s1"), (33, None, "en", "s1"), (34, "", "en", "s1")]
    rows += rows + [(5, prose(), "en", "s1"), (None, prose(), "en", "s1")]
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, 2, 3) for r in rows], SCHEMA)


def test_near_copies(spark, docs):
    kept = [(r.doc_id, r.text) for r in pipeline.without_near_copies(spark, docs, "").collect()]
    expected = [*range(20), 5, 32, 33, 34, None]
    assert sorted((i for i, _ in kept), key=str) == sorted(expected, key=str) and len({t for _, t in kept if t}) == 23


def test_personal_data(spark, docs):
    out = pipeline.without_personal_data(spark, docs, "")
    assert out.columns == docs.columns and out.count() == docs.count()
    texts = [r.text for r in out.where("doc_id = 32").collect()]
    assert texts[0] == texts[1] != "call 201-555-0123 now" and {r.n_chars for r in out.where("doc_id = 33").collect()} == {None}


def test_mix_keeps_the_number_of_copies(spark, docs):
    out = pipeline.mixed_sources(spark, docs, "")
    words = lambda rows: sum(len((r.text or "").split()) for r in rows.collect())
    assert out.columns == docs.columns and abs(words(out) - 1.5 * words(docs)) <= 0.05 * words(docs)


def test_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "ids", "n_tokens"] and all(r.n_tokens == len(r.ids) > 0 for r in out.collect())
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert pipeline.run(spark, str(tmp_path / "none")).count() == 0
