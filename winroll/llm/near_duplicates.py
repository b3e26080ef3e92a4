"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures.

A document's signature holds, for each of COORDINATES hash functions, the smallest hash of its shingles.
Two documents agree in a coordinate with a chance equal to their similarity. Each document is posted under
its coordinate-value pairs, and documents that meet under enough of them are compared in full.

Two rules keep the join small without losing a pair. A pair must agree in MATCHES coordinates, so it must
also meet under one of the rarest postings of each side once MATCHES - 1 of the most frequent are set aside
(the prefix); the frequent lists are never walked through, their collisions are counted on the signatures
(the skip). And documents meet in steps. First each meets one pivot of its list, the document closest to all
others, which joins large groups of copies into components. Then documents that share enough lists with other
components meet those under the rarest shingles they share. Where many share one, they meet under their rarest
differences from a pivot instead: copies of one text have nearly all shingles in common, but are similar only
if their changes are few or the same. Again each meets one pivot at first, and then all that are left in other
components. Their collisions are counted on the signatures again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winroll.llm.components import connected_components
from winroll.llm.storage import discard, stored
from winroll.llm.textbytes import mix, shingle_sets, text_blocks, word_fingerprints

COORDINATES = 32
#: Coordinates in which a pair must agree. A pair of similarity 0.75 misses it with a chance of 1.5 in a million.
MATCHES = 12
#: Documents that share a rare shingle and are still compared one by one. In longer lists they are told apart first.
LONG_LIST = 32


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, bounds in text_blocks(texts):
        yield first, *shingle_sets(*word_fingerprints(data, bounds), shingle)


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document: n_shingles, two fingerprints of its whole set, and its signature (null for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        for batch in batches:
            for first, values, bounds in _sets(batch.column("text"), shingle):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                starts = bounds[full]
                lowest = np.zeros((len(full), COORDINATES), np.uint64)
                prints = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    for k, multiplier in enumerate(multipliers):
                        lowest[:, k] = np.minimum.reduceat(values * multiplier, starts)
                    prints[0, full] = np.add.reduceat(mix(values), starts)
                    prints[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5DEECE66D)), starts)
                offsets = np.append(0, np.cumsum(np.where(sizes > 0, COORDINATES, 0))).astype(np.int32)
                signature = pa.ListArray.from_arrays(pa.array(offsets), pa.array(lowest.ravel().view(np.int64)), mask=pa.array(sizes == 0))
                ids = batch.column("doc_id").slice(first, len(sizes))
                columns = [ids, pa.array(sizes.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints), signature]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print_a", "print_b", "signature"])

    schema = "doc_id long, n_shingles long, print_a long, print_b long, signature array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _shingle_arrays(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document, its whole set of shingles as an array."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column("text"), shingle):
                shingles = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(bounds) - 1), shingles], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the distinct `pairs` (a, b), those that agree in MATCHES coordinates and are similar in full."""
    one, other = (signed.select(F.col("doc_id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    agreeing = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    close = stored(pairs.join(one, "a").join(other, "b").where(agreeing >= MATCHES).select("a", "b"), "close-pairs")
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return close.join(other, "b").join(one, "a").where(100 * both >= percent * union).select("a", "b")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest members of each of `sets` (doc_id, members, need, floor): doc_id, member, need, `common` and `left`.

    `left` counts the set's members that other sets hold too, from this one on to the most frequent; `common`
    is their share of the whole set. Two sets have at least their intersection left at the rarest member they
    share. Documents are similar only if it reaches the `need` of both together, in units of a member's
    weight. Members with less left than `floor`, what any partner asks for, are not returned.
    """
    numbered = sets.select("doc_id", "need", "floor", F.xxhash64("members").alias("text"), F.size("members").alias("size"), "members")
    held = numbered.select("doc_id", "need", "floor", "text", "size", F.explode("members").alias("member"))
    shared = held.groupBy("member").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("doc_id", "text")
    left = (
        held.join(shared, "member")
        .withColumn("left", F.row_number().over(own.orderBy(F.desc("holders"), F.desc("member"))))
        .withColumn("common", F.count("*").over(own) / F.col("size"))
    )
    return left.where(_weight(percent) * F.col("left") >= F.col("floor")).select("doc_id", "member", "need", "common", "left")


def _weight(percent: int) -> int:
    return 2 * (100 + percent)


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each document. A partner has at least `percent` of its size."""
    size = F.size("shingles").cast("long")
    needs = (2 * percent * size).alias("need"), (_weight(percent) * percent * size / 100).alias("floor")
    return _rarest(sets.select("doc_id", F.col("shingles").alias("members"), *needs), percent)


def _differences(rarest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the documents of each long list of `rarest` differ from its pivot, the one most like the others.

    Returns doc_id, pivot, `near` (whether the two are similar), members, need and floor. The members are the
    shingles that only one of the two has, marked with the pivot. Two documents are similar if their
    differences are short or largely the same. If they are so short that nothing must be shared, both
    documents are near the pivot. So of two that are not linked over it, one is not near, and they share
    members.
    """
    lists = rarest.groupBy("member").agg(F.count("*").alias("documents"), F.max(F.struct("common", "doc_id"))["doc_id"].alias("pivot"))
    met = rarest.join(lists.where(F.col("documents") > LONG_LIST), "member").where("doc_id <> pivot").select("doc_id", "pivot").distinct()
    both = met.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    apart = F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles"))
    print_of_pivot = F.xxhash64("others")
    found = both.select(
        "doc_id",
        "pivot",
        F.transform(apart, lambda x: x.bitwiseXOR(print_of_pivot)).alias("members"),
        ((100 - percent) * F.size("shingles").cast("long")).alias("own"),
        ((100 - percent) * F.size("others").cast("long")).alias("other"),
    )
    found = found.withColumn("need", (100 + percent) * F.size("members") - F.col("own")).withColumn("near", F.col("need") <= F.col("other"))
    return found.withColumn("floor", F.when(F.col("near"), F.col("need") + F.col("other")).otherwise(F.col("need") - F.col("other"))).drop("own", "other")


def _short_lists(rarest: DataFrame) -> DataFrame:
    short = rarest.groupBy("member").agg(F.count("*").alias("documents")).where(F.col("documents") <= LONG_LIST)
    return rarest.join(short.select("member"), "member", "left_semi")


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _enough_left(percent: int) -> Column:
    return _weight(percent) * F.least("left_a", "left_b") >= F.col("need_a") + F.col("need_b")


def _with_pivots(rarest: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different parts, of which one has most to spare at a member they share.

    There is at most one pair for each row of `rarest`, however many documents share a member.
    """
    columns = ("doc_id", "part", "need", "left")
    spare = (_weight(percent) * F.col("left") - F.col("need")).alias("spare")
    pivots = rarest.groupBy("member").agg(F.max(F.struct(spare, (-F.col("need")).alias("least"), *columns)).alias("pivot"))
    pivots = pivots.select("member", *(F.col(f"pivot.{c}").alias(f"{c}_b") for c in columns))
    met = rarest.select("member", *(F.col(c).alias(f"{c}_a") for c in columns)).join(pivots, "member")
    return _pairs(met.where("part_a <> part_b").where(_enough_left(percent)))


def _across(rarest: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different parts that can be similar, by what is `left` at a member they share.

    The one of a pair that needs less has at least twice its own need left, which keeps the frequent members
    of a large group out of its list. Documents of one part and need meet the others as one row before they
    are told apart.
    """
    lesser = rarest.where(_weight(percent) * F.col("left") >= 2 * F.col("need"))
    one, other = (side.select("member", *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "part", "need", "left"))) for side, x in ((lesser, "a"), (rarest, "b")))
    groups, others = (side.groupBy("member", f"part_{x}", f"need_{x}").agg(F.max(f"left_{x}").alias(f"left_{x}")) for side, x in ((one, "a"), (other, "b")))
    enough = _enough_left(percent)
    met = groups.join(others, "member").where("part_a <> part_b and need_a <= need_b").where(enough).drop("left_a", "left_b")
    return _pairs(met.join(one, ["member", "part_a", "need_a"]).join(other, ["member", "part_b", "need_b"]).where(enough))


def _postings(signed: DataFrame) -> DataFrame:
    """Each document's postings that others share: `posting`, `doc_id`, `company` and `prefix`.

    `prefix` marks the rarest ones, in one of which a pair with MATCHES collisions must meet. `company` counts
    the documents met in all of a document's postings. It is highest in the middle of a group of copies.
    """
    postings = signed.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select("doc_id", F.xxhash64("coordinate", "value").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("documents")).where("documents > 1")
    own = Window.partitionBy("doc_id")
    ranked = (
        postings.join(shared, "posting")
        .withColumn("place", F.row_number().over(own.orderBy("documents", "posting")))
        .withColumn("all", F.count("*").over(own))
        .withColumn("company", F.sum("documents").over(own))
    )
    return ranked.where(F.col("all") >= MATCHES).select("posting", "doc_id", "company", (F.col("place") <= F.col("all") - (MATCHES - 1)).alias("prefix"))


def _placed(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """Add to each row the `part` of its document, which is the document itself if it is linked with nothing."""
    placed = documents.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return placed.withColumn("part", F.coalesce("component", "doc_id")).drop("component")


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components `parts` (id, component) after `links` between documents of different ones are added.

    Only the parts are walked through, not their documents.
    """
    for end in "ab":
        links = _placed(links.withColumnRenamed(end, "doc_id"), parts).drop("doc_id").withColumnRenamed("part", end)
    wider = connected_components(links.select("a", "b"))
    moved = parts.join(wider.toDF("component", "wider"), "component", "left").select("id", F.coalesce("wider", "component").alias("component"))
    return moved.unionAll(wider.join(parts, "id", "left_anti"))


def _open_documents(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """Documents (doc_id) that may still be similar to one of another part.

    They meet documents of other parts in MATCHES postings at least.
    """
    placed = _placed(postings.select("posting", "doc_id"), parts)
    mixed = placed.groupBy("posting").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("posting")
    return placed.join(mixed, "posting").groupBy("doc_id").agg(F.count("*").alias("meetings")).where(F.col("meetings") >= MATCHES).drop("meetings")


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are similar: 100 * intersection >= percent * union.

    Words are runs of characters other than space, tab and line breaks, with A-Z as a-z. A set holds the
    distinct runs of `shingle` words, or the whole sequence of a shorter text. Returns doc_id, n_shingles,
    component_id (the smallest doc_id that can be reached over links, or its own) and kept (whether the
    two are equal). Texts without words and nulls have empty sets and are linked with nothing. Equal sets
    are linked and compared once. Rows that repeat a doc_id are one document in links. Other columns are
    ignored.
    """
    signed = stored(signatures(documents, shingle), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(signed.select("doc_id", *same).join(firsts, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")
    distinct = signed.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    postings = stored(_postings(distinct), "postings")
    prefixes = postings.where("prefix")
    meeting = stored(postings.select("doc_id").distinct(), "meeting")
    candidates = stored(distinct.join(meeting, "doc_id", "left_semi").select("doc_id", "signature"), "candidates")
    # The only step that reads texts again. All comparisons use these sets.
    sets = stored(_shingle_arrays(documents.join(meeting, "doc_id", "left_semi"), shingle), "shingle-sets")

    pivots = prefixes.groupBy("posting").agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("b"))
    pairs = prefixes.withColumnRenamed("doc_id", "a").join(pivots, "posting").where("a <> b").select("a", "b").distinct()
    links = stored(_confirmed(pairs, candidates, sets, percent), "links")

    parts = stored(connected_components(links), "parts")
    rarest = stored(_rarest_shingles(sets.join(_open_documents(postings, parts), "doc_id"), percent), "rarest-shingles")
    differences = stored(_differences(rarest, sets, percent), "differences")
    near = differences.where("near").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    if not near.isEmpty():
        parts = stored(_merged(parts, near), "parts")
    lists = stored(_short_lists(rarest).unionByName(_rarest(differences, percent)), "rarest-members")
    for meet in (_with_pivots, _across):
        untested = meet(_placed(lists, parts), percent).join(pairs.unionAll(pairs.select("b", "a")), ["a", "b"], "left_anti")
        more = stored(_confirmed(untested, candidates, sets, percent), "links")
        if not more.isEmpty():
            parts = stored(_merged(parts, more), "parts")
    discard(signed, postings, candidates, sets, rarest, differences, lists)
    found = members.join(parts.withColumnRenamed("id", "first_id"), "first_id", "left").withColumn("component_id", F.coalesce("component", "first_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
