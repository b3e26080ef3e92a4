"""Detection of periodic runs: stretches of a text where the same words come round again and again.

The runs are found by internal pattern matching. The words of a block of texts are cut into dyadic blocks, of
2, 4, 8 and more words. For each block, the occurrences right before and after it are looked up: all of them
are neighbours in the suffix array, and a wavelet matrix over it tells the next smaller and larger position.
Within a run, the occurrences of a block form a progression whose step is the run's period. So a distance of
at most the block's length is a candidate period, and the run around it is measured by comparing prefixes.

A run that repeats its period EXPONENT times holds a dyadic block at least as long as the period, with one
of its neighbours, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from winroll.llm.textbytes import text_blocks
from winroll.llm.wavelet import WaveletMatrix

EXPONENT = 4


class SuffixOrder:
    """The suffixes of a sequence in order, by prefixes of 1, 2, 4 and more symbols up to `longest`.

    `ranks[k]` tells, for every place, how many suffixes begin with smaller 2**k symbols. Suffixes that are
    alone with their beginning are not sorted again, which settles most of an ordinary text at once.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        size = len(symbols)
        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        slots, keys = np.arange(size), symbols[self.order]
        self.ranks = [np.zeros(size, np.int32)]
        self.sizes: list[np.ndarray] = []  # by rank: suffixes with the same beginning
        width = 1
        while True:
            new = np.ones(len(slots), bool)
            new[1:] = keys[1:] != keys[:-1]
            first = np.flatnonzero(new)
            members = np.diff(np.append(first, len(slots)))
            self.ranks[-1][self.order[slots]] = np.repeat(slots[first], members)
            sizes = np.ones(size, np.int32)
            sizes[slots[first]] = members
            self.sizes.append(sizes)
            slots = slots[np.repeat(members > 1, members)]
            if not len(slots) or width >= longest:
                break
            ranks, at = self.ranks[-1], self.order[slots]
            after = at + width
            keys = ranks[at].astype(np.int64) * (size + 1) + np.where(after < size, ranks[np.minimum(after, size - 1)] + 1, 0)
            sort = np.argsort(keys, kind="stable")
            self.order[slots], keys = at[sort], keys[sort]
            self.ranks.append(ranks.copy())
            width *= 2

    def common(self, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
        """For how many symbols the sequence goes on alike from two different places, or with `back` up to them."""
        length = np.zeros(len(one), np.int64)
        size = len(self.order)
        for level in reversed(range(len(self.ranks))):
            ranks, step = self.ranks[level], 1 << level
            a, b = (one - length - step, other - length - step) if back else (one + length, other + length)
            inside = np.minimum(a, b) >= 0 if back else np.maximum(a, b) < size
            length += step * (inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)]) & (a != b))
        return length


def _candidates(suffixes: SuffixOrder) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of blocks that occur again within their own length."""
    places, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(suffixes.ranks) > 1:
        held = suffixes.sizes[1][suffixes.ranks[1][suffixes.order]] > 1  # only these suffixes can answer
        matrix = WaveletMatrix(suffixes.order[held].astype(np.int64))
        slot = np.append(0, np.cumsum(held))
        for level in range(1, len(suffixes.ranks)):
            width = 1 << level
            at = np.arange(0, len(held), width)
            rank = suffixes.ranks[level][at]
            alike = suffixes.sizes[level][rank]
            at, rank, alike = (x[alike > 1] for x in (at, rank, alike))
            low = slot[rank]
            before = matrix.below(low, low + alike, at)
            for step in (-1, 1):
                there = (before + step >= 0) & (before + step < alike)
                other = matrix.smallest(low[there], (low + alike)[there], (before + step)[there])
                distance = np.abs(other - at[there])
                near = distance <= width
                places.append(np.minimum(other, at[there])[near])
                distances.append(distance[near])
    return np.concatenate(places), np.concatenate(distances)


def periodic_runs(symbols: np.ndarray, longest: int, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs of a sequence, by start, then period.

    A run has at least `least_length` symbols and EXPONENT periods, and no neighbouring symbol continues it.
    No run may be longer than `longest`.
    """
    suffixes = SuffixOrder(symbols, longest)
    place, period = _candidates(suffixes)
    before = suffixes.common(place, place + period, back=True)
    length = before + period + suffixes.common(place, place + period)
    long = length >= np.maximum(least_length, EXPONENT * period)
    runs = np.unique(np.stack([(place - before)[long], period[long], length[long]], 1), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def find_periodic_runs(documents: DataFrame, least_length: int = 6) -> DataFrame:
    """Find the periodic runs of every text and cut them down to one period.

    Words are longest runs of characters other than space, tab and line breaks. A run is a stretch of words
    in which each equals the one `period` words before it, with the smallest such period, at least
    `least_length` words and EXPONENT periods long, and not to be extended on either side. Returns doc_id, runs
    (an array of start, length and period in words, by start, then period) and collapsed_text: the words that
    no run contains after its first period, joined by single spaces.

    A null or empty text has no runs and an empty collapsed text. Repeated rows get equal results, and other
    columns are ignored. Every text is handled whole, in one task; nothing is shuffled.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                texts = [data[a:b].tobytes().split() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                words = [word for text in texts for word in text]
                numbers: dict[bytes, int] = {}
                symbols = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
                symbols += np.repeat(np.arange(len(texts)), sizes) * len(words)  # no text repeats another's words
                start, length, period = periodic_runs(symbols, int(sizes.max(initial=0)), least_length)

                begins = np.append(0, np.cumsum(sizes))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                of_text = np.searchsorted(start, begins)
                for k in np.flatnonzero(np.diff(of_text)).tolist():
                    texts[k] = [word for word, keep in zip(texts[k], kept[begins[k] : begins[k + 1]].tolist(), strict=True) if keep]
                start = start - begins[np.searchsorted(begins, start, "right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)], ["start", "length", "period"])
                columns = [
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), runs),
                    pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed_text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    return documents.select("doc_id", "text").mapInArrow(find, schema)
