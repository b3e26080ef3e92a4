"""Text quality by compression: which of two dictionaries, good or bad, shortens a text more."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winroll.llm.samples import first_per_label, fold

#: Labelled rows per class that a model is fitted on, and how many characters of each are used.
SAMPLE_ROWS = 2_000
SAMPLE_TEXT_CHARS = 20_000
DICTIONARY_BYTES = 400_000
#: Texts are compressed in parts of this many bytes, so a long text does not become its own dictionary.
PART_BYTES = 1_024
LEVEL = 6
#: Texts that a task turns into Python objects at a time.
TEXTS_AT_ONCE = 500


class CompressionClassifier:
    """Scores texts by their compressed sizes under a good and a bad dictionary.

    Two figures go into the score: the difference of the sizes over their sum, and the bits that the
    smaller one spends on a byte, which shows text that repeats itself.
    """

    def __init__(self, good: list[bytes], bad: list[bytes]) -> None:
        """Build the dictionaries from two thirds of the examples and calibrate on the rest."""
        empty = [sum(not text for text in texts) for texts in (good, bad)]
        self._empty = (empty[0] + 1) / (sum(empty) + 2)  # an even chance where no empty text is labelled
        good, bad = ([text for text in texts if text] for texts in (good, bad))
        cuts = [(2 * len(texts) + 2) // 3 for texts in (good, bad)]
        self._dictionaries = [self._dictionary(texts[:cut]) for texts, cut in zip((good, bad), cuts, strict=True)]
        self._weights = np.zeros(3)
        held = [texts[cut:] for texts, cut in zip((good, bad), cuts, strict=True)]
        if all(held):
            self._calibrate(self._figures(held[0] + held[1]), np.repeat([1.0, 0.0], [len(texts) for texts in held]))

    @staticmethod
    def _dictionary(texts: list[bytes]) -> bytes:
        """Up to DICTIONARY_BYTES of the examples' own text, the same from each."""
        share = max(512, DICTIONARY_BYTES // max(1, len(texts)))
        return b"".join(text[:share] for text in texts)[:DICTIONARY_BYTES]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def _sizes(self, parts: list[bytes]) -> list[list[int]]:
        if not hasattr(self, "_compressors"):
            self._compressors = []
            for content in self._dictionaries:
                shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                shared.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False))
        return [[len(c.compress(part)) for part in parts] for c in self._compressors]

    def _figures(self, texts: list[bytes]) -> np.ndarray:
        """Per text, over all its parts: relative size difference, bits per byte, and 1. Zeros when empty."""
        counts = [-(-len(text) // PART_BYTES) for text in texts]
        parts = [text[k : k + PART_BYTES] for text in texts for k in range(0, len(text), PART_BYTES)]
        owner = np.repeat(np.arange(len(texts)), counts)
        good, bad = (np.bincount(owner, weights=sizes, minlength=len(texts)) for sizes in self._sizes(parts))
        lengths = np.fromiter(map(len, texts), float, len(texts))
        return np.stack([(bad - good) / np.maximum(good + bad, 1), 8 * np.minimum(good, bad) / np.maximum(lengths, 1), np.ones(len(texts))], 1)

    def _calibrate(self, figures: np.ndarray, label: np.ndarray) -> None:
        """Logistic regression of the label on the figures, both classes weighing the same."""
        weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
        scale = np.maximum(np.abs(figures).max(axis=0), 1e-9)
        x, ridge = figures / scale, 1e-5
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ (self._weights * scale), -30, 30)))
            slope = x.T @ (weight * (label - p)) - ridge * self._weights * scale
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
            self._weights = self._weights + np.linalg.solve(curve, slope) / scale

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The calibrated chance that each text is good, 0 to 1; for an empty text, what the labels of empty ones say."""
        filled = np.fromiter(map(len, texts), float, len(texts)) > 0
        return np.where(filled, 1 / (1 + np.exp(-np.clip(self._figures(texts) @ self._weights, -30, 30))), self._empty)


def fit(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1) -> CompressionClassifier:
    """Fit on labelled documents outside the held-out fold: SAMPLE_ROWS per class at most, chosen by hash.

    A long text gives its beginning. `labels` has doc_id and quality (1 good, 0 bad; rows with a null are left out). With no example of
    a class, every score is 0.5.
    """
    known = labels.where(fold(F.col("doc_id"), folds) != held_out_fold).where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = first_per_label(known, "quality", "doc_id", SAMPLE_ROWS)
    texts = (
        documents.select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, SAMPLE_TEXT_CHARS).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .select("quality", "text")
        .toArrow()
        .to_pylist()
    )
    good, bad = ([row["text"].encode() for row in texts if row["quality"] == q] for q in (1, 0))
    return CompressionClassifier(good, bad)


def scorer(spark: SparkSession, model: CompressionClassifier) -> Callable[[Column], Column]:
    """The model as a column function: text to score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (texts.slice(k, TEXTS_AT_ONCE).to_pylist() for k in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.scores([(text or "").encode() for text in part]) for part in parts)]))

    return score


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Nulls count as empty texts. Their score follows from labelled empty texts, and is 0.5 without any. Other columns are ignored, and repeated rows get equal
    results.
    """
    score = scorer(documents.sparkSession, fit(documents, labels, folds, held_out_fold))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
