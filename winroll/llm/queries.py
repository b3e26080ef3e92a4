"""Ready-made corpus queries over a folder of tables: each is a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winroll.llm import bpe, exact_search, language, language_model, lines, near_duplicates, near_search, packing, quality, repeats, samples, sharding


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return near_search.near_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal counts."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), shards=8)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of at most 2,048 words in batches of similar lengths."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded with the word-end BPE tokenizer in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return bpe.encode_documents(_table(spark, data_dir, "documents"), file.read())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once.

    Repeated passages of more than 50 words are mostly shorter. They stay, and n_repeated counts their bytes too.
    """
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), length=400, shorter=repeats.FIFTY_WORDS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    documents = _table(spark, data_dir, "documents")
    return language_model.score_texts(documents, held_out=samples.fold(F.col("doc_id"), 7) == 2)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines of 40 characters and more that five documents share."""
    cut = lines.drop_common_lines(_table(spark, data_dir, "documents"), least_length=40, least_documents=5)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
