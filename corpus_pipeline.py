"""Prepare the table `documents` for training: five stages, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.llm.language import UNKNOWN, identify_languages, learn_profiles
from trellis.llm.mixing import mix_sources
from trellis.llm.ngram_join import similar_documents
from trellis.llm.pieces import encode_texts
from trellis.llm.pseudonyms import pseudonym_key, pseudonymise
from trellis.sources.sinks import stage
from trellis.sources.tables import table_path

SOURCE_WEIGHTS = [3, 1, 2]


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any language and fill in a missing `lang`.

    Texts that are NULL, empty or without letters go; all others stay.  Where no row has a `lang` to learn
    from, it stays NULL.
    """
    found = identify_languages(docs, learn_profiles(docs)).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def _repeated_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The `doc_id`s that several rows share, with the number of those rows."""
    return stage(spark, docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1"), "repeated_ids")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest `doc_id` of each group of near copies.

    Near copies share 80 percent of their five-word shingles.  Rows that share a `doc_id` go together; where
    they stay, one row of each text does.  Rows without a `doc_id` stay.
    """
    copies = similar_documents(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id").distinct()
    kept, repeated = docs.join(copies, "doc_id", "left_anti"), _repeated_ids(spark, docs)
    if not repeated.isEmpty():
        again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(again)
    return kept.select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by pseudonyms; the key comes from `spark.trellis.pseudonym.key`, else it is random."""
    out = pseudonymise(docs, pseudonym_key(spark))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target share of the words.

    Rows without a `doc_id` go.
    """
    ident, copies, place = ("_" * n + max(docs.columns, key=len) for n in (1, 2, 3))  # longer than any column's name, so no column has them
    mix = mix_sources(docs, weights=SOURCE_WEIGHTS).select(F.col("doc_id").alias(ident), "copies")
    repeated = _repeated_ids(spark, docs)
    single, more = docs, None
    if not repeated.isEmpty():  # rows that share an id share its copies, one row more than the next at most
        total = stage(spark, mix.groupBy(ident).agg(F.sum("copies").alias("total")).join(repeated, F.col(ident) == F.col("doc_id")).drop("doc_id"), "shared_copies")
        ranked = docs.join(repeated, "doc_id", "left_semi").withColumn(place, F.row_number().over(Window.partitionBy("doc_id").orderBy("text", "source")))
        share = F.floor(total["total"] / total["rows"]) + (F.col(place) <= total["total"] % total["rows"]).cast("long")
        more = ranked.join(total, ranked["doc_id"] == total[ident]).select(ranked["*"], share.alias(copies)).drop(place)
        single = docs.join(repeated, "doc_id", "left_anti")
    mixed = single.join(mix.where("copies > 0"), single["doc_id"] == F.col(ident)).select(single["*"], mix["copies"].alias(copies))
    mixed = mixed if more is None else mixed.unionByName(more.where(F.col(copies) > 0))
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids of each text, with the model `piece_bpe_32k.model` in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return encode_texts(docs, file.read()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `documents` under `root` and return the encoded corpus."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, root), f"corpus_{name}")
    return docs
