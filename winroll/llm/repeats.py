"""Removal of long passages that occur more than once anywhere in a corpus.

A byte goes when a string of `length` bytes over it also starts somewhere else. Testing every such string
against all others would shuffle a row per byte of text. Instead, strings are told apart only as far as
needed, in blocks that get finer:

1. Every string has an anchor, the spot near its start whose surroundings hash lowest. Equal strings have it
   at the same place. The bytes that all strings of one anchor share are its core. An anchor whose core is
   found once has no repeated string; this settles most of the text with one short row per anchor.
2. Anchors with equal cores whose strings are all equal too are settled together, however many there are.
3. What is left are the edges of repeated passages. There the anchors are chosen again among fewer starts, and
   the first two steps repeat until every string is compared by itself.

All comparisons are counts per fingerprint, combined before the shuffle, so a passage that a third of all
documents share costs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winroll.llm.storage import discard, stored
from winroll.llm.textbytes import Fingerprints, mix, text_blocks

#: Bytes that are hashed to choose an anchor, and starts among which one is chosen.
GRAM = 16
REACH = 128
#: The same for strings that are told apart more and more finely; at last each is compared by itself.
REACHES = (REACH, 16, 1)
#: Bytes that nearly all passages of more than 50 words have.
FIFTY_WORDS = 244
_PLACE_BITS = 23
_PLACE = ["doc_id", "text_print", "length", "start", "count"]


def _lowest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each place, where the first smallest of the next `reach` hashes is."""
    places = (1 << _PLACE_BITS) - reach
    if len(hashes) > places + reach - 1:
        parts = [_lowest(hashes[k : k + places + reach - 1], reach) + k for k in range(0, len(hashes) - reach + 1, places)]
        return np.concatenate(parts)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    least = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(hashes) - reach + 1
    return (np.minimum(least[:count], least[reach - span : reach - span + count]) & mask).astype(np.int64)


def anchors(data: np.ndarray, bounds: np.ndarray, length: int, reach: int = REACH, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of `length` bytes in the texts of a block, or of those that start where `wanted` is true.

    Returns, per anchor: the text, the first start of its strings and their number (starts follow one
    another), the fingerprint of its core, and one of all its strings. With a reach of 1 each string has its own.
    """
    reach = min(reach, length - GRAM)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prints = Fingerprints(data)
    at = _lowest(prints.all_of(GRAM), reach)[: len(data) - length + 1]
    inside = np.zeros(len(data) + 1, np.int32)
    full = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, bounds[1:][full] - length + 1, -1)
    usable = np.cumsum(inside)[: len(at)] > 0
    if wanted is not None:
        usable &= wanted[: len(at)]
    first = usable.copy()
    first[1:] &= (at[1:] != at[:-1]) | ~usable[:-1]
    last = usable.copy()
    last[:-1] &= (at[1:] != at[:-1]) | ~usable[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    text = np.searchsorted(bounds, start, "right") - 1
    anchor = at[start]
    core = prints(anchor, anchor + length - reach + 1)
    shape = ((anchor - start) * (reach + 1) + (end - start)).astype(np.uint64)
    return text, start, end - start + 1, core, mix(prints(start, end + length) + shape)


def _core_counts(documents: DataFrame, length: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cores = [anchors(data, bounds, length)[3] for _, data, bounds in text_blocks(batch.column("text"))]
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *cores]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["core", "times"])

    return documents.select("text").mapInArrow(count, "core long, times long")


def _core_places(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                text, start, count, core, _ = anchors(data, bounds, length)
                owner = pa.array(first + text)
                columns = [batch.column("doc_id").take(owner), batch.column("text_print").take(owner)]
                columns += [pa.array((start - bounds[text]).astype(np.int64)), pa.array(count.astype(np.int64)), pa.array(core.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_print", "start", "count", "core"])

    return documents.mapInArrow(find, "doc_id long, text_print long, start long, count long, core long")


def _anchor_table(texts: DataFrame, lengths: tuple[int, ...], reach: int) -> DataFrame:
    """The anchors of the strings of each length in the `ranges` of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges")
            for first, data, bounds in text_blocks(batch.column("text")):
                part = ranges.slice(first, len(bounds) - 1)
                offset = np.repeat(bounds[:-1], np.asarray(part.value_lengths()))
                size, start, count = (np.asarray(part.flatten().field(k)) for k in range(3))
                for length in lengths:
                    wanted = _marked(len(data), (start + offset)[size == length], count[size == length])
                    text, begin, number, core, strings = anchors(data, bounds, length, reach, wanted)
                    owner = pa.array(first + text)
                    columns = [batch.column("doc_id").take(owner), batch.column("text_print").take(owner), pa.array(np.full(len(text), length, np.int32))]
                    columns += [pa.array((begin - bounds[text]).astype(np.int64)), pa.array(number.astype(np.int64))]
                    columns += [pa.array(core.view(np.int64)), pa.array(strings.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, [*_PLACE, "core", "strings"])

    return texts.mapInArrow(find, "doc_id long, text_print long, length int, start long, count long, core long, strings long")


def _ranges(places: DataFrame) -> DataFrame:
    """All places of a text in one row. Rows that are stored twice have the same places, which count once."""
    return places.groupBy("doc_id", "text_print").agg(F.collect_set(F.struct("length", "start", "count")).alias("ranges"))


def _repeated_starts(documents: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Where strings of each length begin that occur more than once: per text, `ranges` of length, start and how many follow on.

    `lengths` ascend. A string is repeated only if its first `lengths[0]` bytes are, so these choose the texts to look at.
    """
    repeated = stored(_core_counts(documents, lengths[0]).groupBy("core").agg(F.sum("times").alias("times")).where("times > 1").select("core"), "cores")
    places = _core_places(documents, lengths[0]).join(repeated, "core", "left_semi")
    ranges = _ranges(places.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))))
    texts = stored(documents.join(ranges, ["doc_id", "text_print"]), "texts")
    discard(repeated)

    settled = []
    for reach in REACHES:
        found = stored(_anchor_table(texts, lengths, reach), "anchors")
        kinds = found.groupBy("length", "core", "strings").agg(F.count("*").alias("times"), F.min(F.struct(*_PLACE)).alias("example"))
        kinds = stored(kinds, "anchor-kinds")
        alike = kinds.where("times > 1").select("length", "core", "strings")
        settled.append(stored(found.join(alike, ["length", "core", "strings"], "left_semi").select(*_PLACE), "repeated"))
        discard(found)
        if reach > 1:
            edges = kinds.groupBy("length", "core").agg(F.count("*").alias("kinds"), F.min("times").alias("fewest")).where("kinds > 1 and fewest = 1")
            doubtful = kinds.join(edges, ["length", "core"], "left_semi").select("example.*")
            finer = stored(texts.drop("ranges").join(_ranges(doubtful), ["doc_id", "text_print"]), "texts")
            discard(texts)
            texts = finer
        discard(kinds)
    discard(texts)
    return _ranges(reduce(DataFrame.unionAll, settled))


def _marked(size: int, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count, -1)
    return np.cumsum(change)[:-1] > 0


def _covered(spans: pa.StructArray, length: int, n_bytes: int) -> np.ndarray:
    """Which bytes of a text lie in its repeated strings of `length` bytes."""
    size, start, count = (np.asarray(spans.field(k)) for k in range(3))
    return _marked(n_bytes, start[size == length], count[size == length] + length - 1)


def remove_repeats(documents: DataFrame, length: int = 400, with_text: bool = False, shorter: int | None = None) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, strings do not reach over the end of a text, and overlapping occurrences
    count. Returns doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and kept_sha256 (of the bytes
    left), and with `with_text` also kept_text, without characters that were cut in part. A null text has
    no bytes (and its kept_text is null). Repeated rows are occurrences of their own, so their long
    passages go. Other columns are ignored.

    With `shorter`, a length below `length`, there is also n_repeated: the bytes covered by strings of that
    many bytes that also start anywhere else, whether they were removed or are too short for it.
    """
    if shorter is not None and not GRAM < shorter < length:
        raise ValueError(f"shorter must be between {GRAM} and {length}, not {shorter}")
    lengths = (length,) if shorter is None else (shorter, length)
    named = documents.select("doc_id", "text", F.xxhash64("text").alias("text_print"))
    spans = _repeated_starts(named, lengths).withColumnRenamed("ranges", "spans")
    fields = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
    fields |= {"kept_text": pa.string()} if with_text else {}
    fields |= {"n_repeated": pa.int64()} if shorter is not None else {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans"), strict=True):
                data = (text.as_py() or "").encode()
                row = {"doc_id": doc_id, "n_bytes": len(data), "n_removed": 0, "n_spans": 0, "n_repeated": 0}
                kept = data
                if found.is_valid:
                    gone = _covered(found.values, length, len(data))
                    row["n_removed"], row["n_spans"] = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    row["n_repeated"] = int(_covered(found.values, lengths[0], len(data)).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                row["kept_sha256"] = hashlib.sha256(kept).hexdigest()
                row["kept_text"] = kept.decode(errors="ignore") if with_text and text.is_valid else None
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields.items()))

    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in fields.items())
    return named.join(spans, ["doc_id", "text_print"], "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
