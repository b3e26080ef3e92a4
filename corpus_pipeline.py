"""From raw documents to training batches: quality, language, near duplicates, repeated passages, packing.

Each stage takes the documents its predecessor kept and returns those that stay, with the columns of the
documents table. The last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winroll.llm import language, near_duplicates, packing, quality, repeats
from winroll.llm.storage import stored

#: Documents whose chance of being good is lower are rejected. Lower than one half, so that good ones stay.
LEAST_QUALITY = 0.3
#: Bytes from which a repeated passage is cut.
PASSAGE_BYTES = repeats.FIFTY_WORDS


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that compress like bad ones. Texts without any character are rejected too."""
    score = quality.scorer(spark, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(F.length("text") > 0).where(score("text") >= LEAST_QUALITY)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the learned language that fits best, and reject documents without any letter.

    Text in a language that was not learned gets the nearest one. Texts are parsed once: what is rejected follows
    from their letters alone.
    """
    guess = language.guesser(docs, language.fit(docs))
    lettered = docs.where(language.has_letters(F.col("text")))
    return lettered.select(*[guess(F.col("text"))["lang_pred"].alias("lang") if c == "lang" else c for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once however often it is stored."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES and more that occur more than once; documents that have nothing left go."""
    texts = repeats.remove_repeats(docs, PASSAGE_BYTES, with_text=True).where("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    text = F.when(F.col("kept_text").isNull(), F.col("text")).otherwise(F.col("kept_text"))
    cut = docs.join(texts, "doc_id", "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns).where(F.length(F.trim("text")) > 0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange the documents in training batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
