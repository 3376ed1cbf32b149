"""Jobs over the corpus tables `documents`, `labels` and `embeddings` under a root folder.

Each takes `(spark, root)` and returns one row per document or vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.collocations import collocations
from trellis.llm.filter_audit import filter_interactions, text_filters
from trellis.llm.language import identify_languages, learn_profiles
from trellis.llm.mixing import mix_sources
from trellis.llm.near_vectors import near_duplicate_vectors
from trellis.llm.ngram_join import similar_documents
from trellis.llm.packing import pack_documents
from trellis.llm.pieces import decode_ids, encode_texts
from trellis.llm.pseudonyms import pseudonym_key, pseudonymise
from trellis.llm.repeats import repeated_passages
from trellis.llm.secrets import BASE_RULES, find_secrets, span_text
from trellis.llm.toxicity import learn_lexicon, score_toxicity
from trellis.llm.vector_search import nearest_vectors
from trellis.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles overlap by 85 percent or more."""
    return similar_documents(_read(spark, root, "documents"), words=4, percent=85)


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside passages of 35 words that occur elsewhere, and a digest of the rest."""
    found = repeated_passages(_read(spark, root, "documents"), min_words=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document so that sources weigh 3, 1 and 2 in turn in a mix of 150 percent of all words."""
    mix = mix_sources(_read(spark, root, "documents"), weights=[3, 1, 2], share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def pseudonymised_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text with its personal data replaced; the key comes from `spark.trellis.pseudonym.key`, else it is random."""
    found = pseudonymise(_read(spark, root, "documents"), pseudonym_key(spark))
    return found.select("doc_id", "text", F.size("replaced").cast("long").alias("n_replaced"), F.array_join("replaced", ",").alias("kinds"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of likely credentials in every text, with counts of the three basic kinds."""
    found = find_secrets(_read(spark, root, "documents"))
    base = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[count(k) for k in base], F.sha2(span_text(basic), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def piece_digests(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every text and the text decoded from them, as counts and digests.

    `model_file` defaults to `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names on the driver.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_texts(_read(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    digest = encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(F.array_join("ids", ","), 256)})
    return decode_ids(digest, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> F.Column:
    """A quarter of the documents, kept from learning to measure what was learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text, by profiles learned from the labelled documents that are not held out."""
    docs = _read(spark, root, "documents")
    profiles = learn_profiles(docs.where(~_held_out()))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text, by a lexicon learned from the labelled documents that are not held out."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    labels = _read(spark, root, "labels").select("doc_id", "toxic")
    lexicon = learn_lexicon(docs.where(~_held_out()).join(labels, "doc_id"))
    found = score_toxicity(docs, lexicon)
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(_read(spark, root, "embeddings"), least=0.9)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    return nearest_vectors(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_pieces(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens, with digests in place of the token ids.

    `tokenizer_file` defaults to `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names on the driver.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        packed = pack_documents(_read(spark, root, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    found = collocations(_read(spark, root, "documents"), least=10, longest=3, covered_percent=50, top=2_000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of the filters."""
    return filter_interactions(_read(spark, root, "documents"), _read(spark, root, "labels"), text_filters())
