"""Operators on documents against brute-force versions over small rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from winroll.llm import bpe, language, language_model, near_duplicates, packing, quality, repeats, samples, sharding

SCHEMA = "doc_id long, text string, lang string, place int, score string, row_no int"


def frame(spark, texts, lang=None):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, t, lang, 7, "x", 1) for n, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    # Random words made up for the test, with copies, near copies and shared passages.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    long = " ".join(rng.choices(words, k=150))
    for _ in range(20):
        changed = long.split(" ")
        changed[rng.randrange(150)] = "changed"
        found.append(" ".join(changed))
    found += [found[0], found[0], found[3].upper(), found[1] + "\n" + long, long + " " + found[2], None, None, "", " \t\n", "one", "One", "a b c d", "x" * 1500]
    return found


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def drifting_texts():
    """Made-up texts that each differ a little from the one before, so that the first and last share nothing, in mixed order."""
    rng = random.Random(11)
    words = [f"w{k}" for k in range(100)]
    found = []
    for step in range(45):
        words[2 * step : 2 * step + 2] = [f"new{step}", f"other{step}"]
        found.append(" ".join(words))
    # Copies of one text with so many changes that most are linked with nothing.
    for copy in range(40):
        changed = [f"v{k}" for k in range(120)]
        for place in rng.sample(range(120), copy % 8):
            changed[place] = f"c{copy}x{place}"
        found.append(" ".join(changed))
    rng.shuffle(found)
    return found


def expected_groups(texts):
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return [(n, len(s), component[n], component[n] == n) for n, s in enumerate(sets)]


@pytest.mark.parametrize("drifting", [False, True])
def test_near_duplicates(spark, texts, drifting):
    texts = drifting_texts() if drifting else texts
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == expected_groups(texts)


def test_near_duplicates_compares_few_pairs_of_a_large_group(spark, monkeypatch):
    # Made-up copies of one text with so many changes that a third are linked with nothing.
    rng = random.Random(3)
    texts = []
    for _ in range(700):
        changed = [f"w{k}" for k in range(150)]
        for place in rng.sample(range(150), rng.randint(1, 6)):
            changed[place] = f"changed{rng.randrange(1000)}"
        texts.append(" ".join(changed))
    compared = []
    confirmed = near_duplicates._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == expected_groups(texts)
    assert sum(compared) < 10 * len(texts)


def test_repeats(spark, texts):
    length = 60
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    expected = []
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if times[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected.append((n, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.remove_repeats(frame(spark, texts), length).collect())) == expected


def test_repeats_counts_shorter_passages_that_stay(spark, texts):
    rng = random.Random(5)
    passage, own = ("".join(rng.choices("abcdefgh ", k=n)) for n in (90, 700))
    texts = [*texts, own[:300] + passage + own[300:350], own[350:] + passage]  # made up: they share 90 bytes only
    data = [(t or "").encode() for t in texts]

    def covered(length):
        times = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
        return [len({b for k in range(len(d) - length + 1) if times[d[k : k + length]] > 1 for b in range(k, k + length)}) for d in data]

    found = repeats.remove_repeats(frame(spark, texts), 120, shorter=60).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == covered(120)
    assert [r.n_repeated for r in found] == covered(60)
    assert [(r.n_removed, r.n_repeated) for r in found[-2:]] == [(0, 90)] * 2


def test_language_model(spark, texts):
    rows = language_model.score_texts(frame(spark, texts), samples.fold(F.col("doc_id"), 7) == 2).orderBy("doc_id").collect()
    tokens = [[*words_of(t), None] for t in texts]
    held = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    seen = Counter(w for words, h in zip(tokens, held, strict=True) if not h for w in words)
    assert [(r.n_tokens, r.n_known, r.held_out, r.train_tokens) for r in rows] == [
        (len(w), sum(x in seen for x in w), h, seen.total()) for w, h in zip(tokens, held, strict=True)
    ]
    assert all(r.score < 0 for r in rows)


def test_language_model_beats_single_counts_where_new_words_occur(spark):
    # Words are made up of syllables, so each text brings some that no other has.
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "sa"], k=rng.choice([1, 1, 1, 2, 5]))) for _ in range(80)) for _ in range(70)]
    out = language_model.score_texts(frame(spark, texts), samples.fold(F.col("doc_id"), 7) == 2).where("held_out").collect()
    assert out and sum(r.score for r in out) > sum(r.base_score for r in out)


def test_language_model_scores_words_after_those_before_them(spark):
    # Made-up texts that all go round the same circle of words, and the same words in mixed order.
    rng = random.Random(4)
    circle = [f"w{k}" for k in range(50)]
    texts = [" ".join((circle * 3)[k : k + 60]) for k in range(50)]
    mixed = [" ".join(rng.sample(t.split(" "), 60)) for t in texts[:5]]
    rows = language_model.score_texts(frame(spark, texts + texts[:5] + mixed), F.col("doc_id") >= 50).orderBy("doc_id").collect()
    for straight, shuffled in zip(rows[50:55], rows[55:], strict=True):
        assert straight.base_score == pytest.approx(shuffled.base_score) and straight.score > shuffled.score + 20


def test_language_model_does_not_depend_on_the_number_of_segments(spark, texts, monkeypatch):
    # The segments differ in their false hits only.
    scores = []
    for segments in (1, 500):
        monkeypatch.setattr(language_model, "LEAST_SEGMENTS", segments)
        rows = language_model.score_texts(frame(spark, texts), samples.fold(F.col("doc_id"), 7) == 2).collect()
        scores.append(sum(r.score for r in rows))
    assert scores[0] == pytest.approx(scores[1], rel=0.01)


def test_count_filter_finds_every_gram():
    grams = language_model.mix(np.arange(1, 300_001, dtype=np.uint64))
    assert (language_model.CountFilter(grams, np.ones(len(grams), int), 20).levels(grams) > 0).all()


def test_chances_of_all_words_add_up_to_one_at_most():
    # Made-up texts in which some words follow others far more often than by chance.
    rng = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words[int(rng.paretovariate(0.4)) % rng.choice([5, 3000])] for _ in range(300)) for _ in range(150)]
    grams, inside = language_model.word_grams(*language_model.text_words(pa.array(texts)))
    distinct, counts = np.unique(grams[inside], return_counts=True)
    counted = language_model.CountFilter(distinct, counts, language_model.filter_probes(sum(map(len, texts))))
    single = counts[distinct & np.uint64(1) == 1]
    for _ in range(60):
        before = " ".join(rng.choice(texts).split(" ")[k] for k in (7, 8)[: rng.randint(0, 2)])
        follow = [before, *(f"{before} {word}" for word in [*words, "never met"])]  # the text can also end here
        follow_words, bounds = language_model.text_words(pa.array(follow))
        grams, inside = language_model.word_grams(follow_words, bounds)
        known = np.isin(grams[0], distinct)
        chances = language_model.word_chances(counted.levels(grams.ravel()).reshape(grams.shape), inside, known, single.sum(), (single == 1).sum())
        place = bounds[:-1] + len(before.split()) + 1
        met = known[place]
        assert 0.7 < chances[place][met].sum() + chances[place][~met].max() < 1.01


def test_language_model_scores_repeated_rows_one_by_one(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "a"), (2, "b d")]
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in out) == [(1, 2, 2, 10), (1, 4, 4, 10), (1, 4, 4, 10), (2, 3, 2, 10)]
    assert len({r.score for r in out if r.n_tokens == 4}) == 1


def test_count_filter_gives_counts_back(spark):
    rows = spark.range(3000).select(F.xxhash64("id").alias("gram"), (F.col("id") % 50 + 1).alias("times")).toPandas()
    grams = rows.gram.to_numpy().view("uint64")
    least, most = language_model.level_counts(language_model.CountFilter(grams, rows.times.to_numpy(), 20).levels(grams))
    assert ((least <= rows.times) & (rows.times <= most) & (most <= least * language_model.STEP)).all()


def test_bpe_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [*texts, "aaaaaaa!!!! it's WE'LL 12 <|endoftext|>É́ Σς", "<|startoftext|>", "tab\x1cfile"]
    with open(path, encoding="utf-8") as file:
        rows = bpe.encode_documents(frame(spark, odd), file.read(), with_ids=True).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(rows, odd, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_shards(spark, texts):
    rows = sharding.shard_documents(frame(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    again = sharding.shard_documents(frame(spark, texts).repartition(7), shards=5).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)


def test_packing_keeps_every_token(spark, texts):
    rows = packing.pack_documents(frame(spark, texts), window=64, buckets=4, batch_tokens=256).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
        assert r.n_tokens == 0 or r.n_tokens <= r.padded_to <= 64
    assert dict(total) == {n: len(words_of(t)) for n, t in enumerate(texts)}
    batches = Counter((r.bucket, r.batch) for r in rows if r.n_tokens)
    width = {r.bucket: r.padded_to for r in rows}
    assert all(count * width[bucket] <= 256 for (bucket, _), count in batches.items())


def test_bucket_bounds_are_the_best():
    assert packing.bucket_bounds({1: 10, 2: 4, 9: 5, 10: 5}, 2) == [2, 10]
    assert packing.bucket_bounds({3: 1}, 4) == [3] and packing.bucket_bounds({}, 4) == []


def test_languages_and_quality_of_held_out_documents(spark):
    # Two invented languages and two invented kinds of text.
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"]}
    rows = []
    for n in range(400):
        lang = ("aa", "bb")[n % 2]
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(40)]
        rows.append((n, " ".join(words) if n % 3 else "!! ".join(words).upper(), lang))
    rows += [(400, None, "aa"), (401, "12 ..", None), (402, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[n].lang_pred == rows[n][2] for n in range(400) if found[n].held_out)
    assert [found[n].lang_pred for n in (400, 401, 402)] == ["und"] * 3
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scored = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    held = [n for n in range(400) if scored[n].held_out]
    assert sum(scored[n].predicted == (n % 3 != 0) for n in held) > 0.95 * len(held)
    assert scored[400].score == scored[402].score == 0.5


def test_language_with_long_texts_only(spark):
    # Two invented languages; every text of the second is long.
    rng = random.Random(8)
    parts = {"aa": (["ka", "lo", "mi", "tu"], 40), "bb": (["sch", "er", "ung", "ein"], 1500)}
    rows = [(n, " ".join("".join(rng.choices(parts[lang][0], k=3)) for _ in range(parts[lang][1])), lang) for n, lang in enumerate(["aa", "bb"] * 20)]
    assert min(len(text) for _, text, lang in rows if lang == "bb") > 8000
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicates, repeats.remove_repeats, sharding.shard_documents, packing.pack_documents, language.identify_languages, lambda docs: language_model.score_texts(docs, F.lit(False))])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
