"""Stages of the corpus pipeline on small made-up documents, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"]}


def test_passage_of_51_words_is_cut_from_otherwise_different_documents(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(451)]
    passage, first, second = " ".join(words[:51]), " ".join(words[51:251]), " ".join(words[251:])
    docs = spark.createDataFrame([(1, f"{first} {passage}", 0), (2, f"{passage} {second}", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text.strip() for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert found == {1: first, 2: second}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents in two invented languages, good and bad; some stored twice, copied or without letters."""
    rng = random.Random(6)
    rows = []
    for n in range(240):
        lang = ("aa", "bb")[n % 2]
        words = ["".join(rng.choices(PARTS[lang], k=3)) for _ in range(60)]
        rows.append((n, " ".join(words) if n % 3 else "!! ".join(words).upper(), lang, "s", 0))
    good = [row for row in rows if row[0] % 3]
    rows += [(900, good[0][1], "aa", "s", 0), (901, good[1][1].upper(), "aa", None, None), (902, "12 .. 34", None, "s", 8), (903, None, "aa", "s", 0), (904, "", "bb", "s", 0)]
    rows += [good[2], good[2]]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(240)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_and_the_whole_run(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = {n for n in range(240) if n % 3}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert good <= set(kept["quality"]) and len(set(kept["quality"]) & set(range(240)) - good) < 8
    assert good <= set(kept["language"]) and not {902, 903, 904} & set(kept["language"])
    assert all(r.lang == ("aa", "bb")[r.doc_id % 2] for r in docs.collect() if r.doc_id < 240)
    # Copies go, and a document that is stored three times stays once.
    near = [n for n in kept["near_duplicates"] if n in good or n >= 900]
    assert near == sorted(good)
    assert good <= set(kept["repeated_passages"])
    packed = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in packed} == set(kept["repeated_passages"])


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "...", None, "s", 3)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()] == [1]
