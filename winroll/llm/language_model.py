"""Scoring texts with a word n-gram model whose counts sit in log-frequency Bloom filters.

Each word is predicted from the words before it. Counts of n-grams of all orders are sorted into levels that
grow by STEP, and an n-gram of level q is entered in a filter q times, as (n-gram, 1) to (n-gram, q). Probing for
one level after the other until one is missing gives the level back.

The scores are probabilities: after any words, the chances of all words that can follow add up to 1 at most.
A level stands for its smallest count where a word is predicted and for its greatest where it is the
condition, and the filter has so many probes that false hits stay rare among all words of the corpus together.

The filter grows with the corpus, so it is never held in one place. It is cut into segments by the n-grams'
fingerprints, and each segment is filled and probed in one task:

1. Texts are gathered in blocks. A block sends each segment its distinct n-grams there, and how often they
   occur in texts to learn from.
2. A segment adds up the counts, enters them in its filter and sends back the level of every n-gram asked for.
   For single words it also sends the exact count.
3. Each block puts the answers together and scores its texts.

N-grams travel as packed arrays, in the order of their fingerprints, so the answers need no keys. Texts do
not travel at all: a block keeps its distinct words' fingerprints and the numbers of its words among them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from winroll.llm.storage import stored
from winroll.llm.textbytes import mix, text_blocks, word_fingerprints

ORDER = 3
STEP = 1.2
#: Weight of the next lower order, as a number of observations.
BACKOFF = 64.0
#: Bits of the filter for each probe of an entry: half of the bits are set.
BITS_PER_PROBE = 1 / math.log(2)
#: Text in a block, and text whose n-grams share a segment. There are LEAST_SEGMENTS at least, to keep all tasks busy.
BLOCK_BYTES = 5 << 20
SEGMENT_BYTES = 8 << 20
LEAST_SEGMENTS = 256

_START, _END = np.uint64(1), np.uint64(2)
_ONE = np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of an n-gram's fingerprint. Equal ones of different n-grams are far rarer than the filter's false hits.
_GRAM_BITS = 56


def _packed(values: np.ndarray) -> bytes:
    """Compress whole numbers, all their first bytes before all their second ones."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[_unpacked(x, kind) for x in column.to_pylist()]])


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of all texts, each text between a start and an end mark, and the bounds of the texts."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, bounds in text_blocks(texts):
        found, limits = word_fingerprints(data, bounds)
        words.append(found)
        counts.append(np.diff(limits))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts) + 2)])
    marked = np.full(bounds[-1], _END)
    inner = np.ones(len(marked), bool)
    inner[bounds[:-1]] = inner[bounds[1:] - 1] = False
    marked[inner] = np.concatenate(words)
    marked[bounds[:-1]] = _START
    return marked, bounds


def word_grams(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the n-grams that end at each word, by order (rows), and which of them lie within their text.

    The lowest bit tells single words and end marks, which are predicted, from all else.
    """
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.zeros((ORDER, len(words)), np.uint64)
    grams[0] = mix(words)
    for order in range(1, ORDER):
        grams[order, 1:] = mix(grams[order - 1, :-1] * _BASE + words[1:])
    grams >>= np.uint64(64 - _GRAM_BITS)
    grams &= ~_ONE
    grams[0] |= (place > 0).astype(np.uint64)
    return grams, place >= np.arange(ORDER)[:, None]


def segment_bounds(grams: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment begins and ends among sorted n-grams."""
    return np.searchsorted((grams >> np.uint64(_GRAM_BITS - 32)) * np.uint64(segments) >> np.uint64(32), np.arange(segments + 1, dtype=np.uint64))


def _level_bounds() -> np.ndarray:
    """The smallest count of each level, from level 1."""
    bounds = [1]
    while bounds[-1] < 2**62:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * STEP)))
    return np.array(bounds[:-1])


_LEVELS = _level_bounds()


def level_counts(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the greatest count that each level stands for; both are 0 for level 0."""
    return np.append(0, _LEVELS)[levels], np.append(0, np.append(_LEVELS[1:] - 1, 2**62))[levels]


class CountFilter:
    """A log-frequency Bloom filter, sized for the n-grams entered in it.

    Of n-grams never entered, about one in 2**`probes` is found.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, probes: int) -> None:
        grams, counts = grams[counts > 0], counts[counts > 0]
        levels = np.searchsorted(_LEVELS, counts, "right")
        self._probes = probes
        self._size = np.uint64(max(64, int(levels.sum() * probes * BITS_PER_PROBE)))
        bits = np.zeros(int(self._size), bool)
        step = 0
        while len(grams):
            step += 1
            for places in self._places(grams, step):
                bits[places(slice(None))] = True
            grams, levels = grams[levels > step], levels[levels > step]
        self._bits = np.packbits(bits, bitorder="little")

    def _places(self, grams: np.ndarray, step: int) -> Iterator[Callable[[slice | np.ndarray], np.ndarray]]:
        """For each probe of the entries (n-gram, step), a function that gives the bits it looks at for some of them."""
        first = mix(grams + np.uint64(0x9E3779B97F4A7C15 * step % 2**64))
        stride = mix(first) | _ONE
        for probe in range(self._probes):
            yield lambda chosen, n=np.uint64(probe): ((first[chosen] + n * stride[chosen]) % self._size).astype(np.int64)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Levels of n-grams; 0 for those never entered, but for false hits."""
        levels = np.zeros(len(grams), np.uint8)
        found = np.arange(len(grams))
        for step in range(1, len(_LEVELS) + 1):
            alive = np.arange(len(found))
            for places in self._places(grams[found], step):
                at = places(alive)
                alive = alive[(self._bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            found = found[alive]
            if not len(found):
                break
            levels[found] = step
        return levels


def _text_blocks(rows: DataFrame) -> DataFrame:
    """Gather rows in blocks under ids of their own: their other columns as an Arrow stream, and their words."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, limits in text_blocks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(first, len(limits) - 1)
                words, bounds = text_words(part.column("text"))
                distinct, back, times = np.unique(words, return_inverse=True, return_counts=True)
                common = np.argsort(-times, kind="stable")  # frequent words get small numbers, which take less space
                number = np.empty(len(common), np.uint32)
                number[common] = np.arange(len(common), dtype=np.uint32)
                documents = pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds))], ["doc_id", "held_out", "size"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(documents)
                columns = [pa.array([x], pa.binary()) for x in (sink.getvalue().to_pybytes(), _packed(distinct[common]), _packed(number[back]))]
                yield pa.RecordBatch.from_arrays([part.column("row").slice(0, 1), *columns], ["block", "documents", "words", "numbers"])

    return rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(gather, "block long, documents binary, words binary, numbers binary")


def _read_block(block: dict) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """A block's documents, their words and the bounds of the texts."""
    documents = pa.ipc.open_stream(block["documents"]).read_next_batch()
    words = _unpacked(block["words"], np.uint64)[_unpacked(block["numbers"], np.uint32)]
    return documents, words, np.append(0, np.cumsum(np.asarray(documents.column("size"))))


def _questions(blocks: DataFrame, segments: int) -> DataFrame:
    """The distinct n-grams of each block by segment, and how often each is learned there."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                documents, words, bounds = _read_block(block)
                grams, inside = word_grams(words, bounds)
                learned = np.repeat(~documents.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds))
                every = np.sort(grams[inside])
                distinct = every[np.append(True, every[1:] != every[:-1])]
                used = np.sort(grams[inside & learned])
                new = np.flatnonzero(np.append(True, used[1:] != used[:-1])[: len(used)])
                times = np.zeros(len(distinct), np.int32)
                times[np.searchsorted(distinct, used[new])] = np.diff(np.append(new, len(used)))
                limits = segment_bounds(distinct, segments)
                asked = np.flatnonzero(np.diff(limits))
                spans = [(limits[k], limits[k + 1]) for k in asked]
                columns = [pa.array([block["block"]] * len(asked), pa.int64()), pa.array(asked, pa.int64())]
                columns.append(pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()))
                columns.append(pa.array([_packed(times[a:b]) for a, b in spans], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["block", "segment", "grams", "times"])

    return blocks.mapInArrow(ask, "block long, segment long, grams binary, times binary")


def _answers(questions: DataFrame, probes: int) -> DataFrame:
    """Per block and segment the levels of the n-grams and the exact counts of the single words.

    The first row of a segment also has its distinct words, those learned once, and all words learned.
    """

    def answer(asked: pa.Table) -> pa.Table:
        times = _joined(asked.column("times"), np.int32)
        parts = [np.cumsum(_unpacked(steps, np.uint64)) for steps in asked.column("grams").to_pylist()]
        distinct, back = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(back, weights=times, minlength=len(distinct)).astype(np.int64)
        levels = CountFilter(distinct, counts, probes).levels(distinct)[back]
        word = distinct & _ONE == 1
        exact, single = counts[back], word[back]
        ends = np.cumsum([len(part) for part in parts]).tolist()
        spans = list(zip([0, *ends[:-1]], ends, strict=True))
        rest = [0] * (len(spans) - 1)
        totals = [(counts[word] > 0).sum(), (counts[word] == 1).sum(), counts[word].sum()]
        columns = [asked.column("block"), asked.column("segment")]
        columns += [pa.array([_packed(levels[a:b]) for a, b in spans], pa.binary()), pa.array([_packed(exact[a:b][single[a:b]]) for a, b in spans], pa.binary())]
        columns += [pa.array([int(total), *rest], pa.int64()) for total in totals]
        return pa.table(columns, ["block", "segment", "levels", "seen", "kinds", "once", "tokens"])

    schema = "block long, segment long, levels binary, seen binary, kinds long, once long, tokens long"
    return questions.groupBy("segment").applyInArrow(answer, schema)


def word_chances(levels: np.ndarray, inside: np.ndarray, known: np.ndarray, tokens: int, once: int) -> np.ndarray:
    """The chance of each word after the words before it, from the levels of the n-grams that end there.

    Each order is mixed with the next lower one. Words never met share the chance of one event.
    """
    least, most = level_counts(levels)
    new = (once + 0.5) / (tokens + 1)
    chance = np.where(known, (1 - new) * np.maximum(least[0], 1) / max(tokens, 1), new)
    joint = np.where(known, least[0], 0)
    for order in range(1, ORDER):
        context = np.append(0, most[order - 1, :-1])
        joint = np.where(inside[order], np.minimum(np.minimum(least[order], joint), context), 0)
        chance = np.where(inside[order], (joint + BACKOFF * chance) / (context + BACKOFF), chance)
    return chance


def filter_probes(text_bytes: int) -> int:
    """Probes with which false hits add less than 1 % to the chances of all words after a context.

    A text has at most one word for two bytes, and a false hit adds one count to BACKOFF or more.
    """
    return math.ceil(math.log2(max(text_bytes, 2) / 2 / BACKOFF / 0.01 * (ORDER - 1))) + 1


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of the texts that are not `held_out`.

    Tokens are words (runs of characters other than space, tab and line breaks, A-Z as a-z) and one end per
    text. Returns doc_id, held_out, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (log10 probability with add-one counts of single tokens) and score (log10 probability under
    the model, each token after those before it). In both, all words not met in training are one event. The
    model gives that event the share of words met once. A null text is empty: one token, the end. Repeated
    rows are scored and learned one by one. With nothing to learn from, every word is the unknown one. Other
    columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = stored(_text_blocks(rows), "text-blocks")
    answers = stored(_answers(_questions(blocks, max(LEAST_SEGMENTS, size // SEGMENT_BYTES)), filter_probes(size)), "gram-levels")
    kinds, once, tokens = answers.agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("kinds", "once", "tokens")]).first()
    id_type = to_arrow_type(rows.schema["doc_id"].dataType)
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        texts, words, bounds = _read_block(block.to_pylist()[0])
        grams, inside = word_grams(words, bounds)
        found = found.sort_by("segment")
        levels = _joined(found.column("levels"), np.uint8)
        distinct, back = np.unique(grams[inside], return_inverse=True)
        found_levels = np.zeros(grams.shape, np.uint8)
        found_levels[inside] = levels[back]
        exact = np.zeros(len(distinct), np.int64)
        exact[distinct & _ONE == 1] = _joined(found.column("seen"), np.int64)
        seen = exact[back[: len(words)]]
        predicted = inside[1]
        chance = word_chances(found_levels, inside, seen > 0, tokens, once)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[predicted]
        n_tokens, n_known = np.diff(bounds) - 1, np.bincount(text, weights=seen[predicted] > 0).astype(np.int64)
        base = np.bincount(text, weights=np.log10(seen[predicted] + 1)) - n_tokens * math.log10(tokens + kinds + 1)
        model = np.bincount(text, weights=np.log10(chance[predicted]))
        columns = [texts.column("doc_id").cast(id_type), texts.column("held_out"), n_tokens, n_known, np.full(len(n_tokens), tokens), base, model]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    answered = answers.select("block", "segment", "levels", "seen")
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, schema)
