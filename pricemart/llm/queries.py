"""The corpus operators applied to whole tables, each a function of (spark, root).

``root`` is the folder of the tables ``documents``, ``pages``, ``benchmark``
and ``embeddings``, one Parquet table each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import bpe, decontaminate, language, lengths, licences, mixing, neighbours, phrases, private, repeats, similar


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its text, declaration, address and host."""
    pages = _table(spark, root, "pages")
    text = F.regexp_replace("html", language.MARKUP, " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)
    model = language.fit_letters(_table(spark, root, "documents"))
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)
    empty_as_null = lambda c: F.when(c != "", c)
    return language.identify_language(pages.withColumn("_text", text), model, "page_id", "_text", empty_as_null(host), empty_as_null(declared))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a benchmark item holds too."""
    found = decontaminate.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by encoded length, for every context limit."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return lengths.length_histogram(_table(spark, root, "documents"), ranks)


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return phrases.remove_repeated_phrases(_table(spark, root, "documents"), keep_text=False).drop("kept_text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order of all documents that mixes the sources, small ones raised."""
    docs = _table(spark, root, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.group_similar(_table(spark, root, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors to every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return repeats.remove_repeated_bytes(_table(spark, root, "documents"), keep_text=False).drop("kept")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_notices(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and words that give it away."""
    return private.summarise(private.find_private(_table(spark, root, "documents")))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of them and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    found = bpe.decode_documents(bpe.encode_documents(_table(spark, root, "documents"), vocabulary), vocabulary)
    # An array as text is "[1, 2]": without brackets and commas, its numbers have one space between them.
    ids = F.translate(F.col("ids").cast("string"), "[],", "")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
