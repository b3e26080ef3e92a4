"""Language identification by cross-parsing against suffix automata of labelled text.

A text is cut greedily into the longest phrases that occur in a language's sample. The better the
language fits, the longer the phrases and the fewer of them. The automaton of each sample is a table
from state and symbol to the next state, so a task moves thousands of pieces of text through all
languages' automata at once, one symbol a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winroll.llm.samples import first_per_label, fold
from winroll.llm.textbytes import text_blocks

#: Labelled texts per language in the sample, how many characters each gives, and how many bytes are used in all.
SAMPLE_ROWS = 60
SAMPLE_TEXT_CHARS = 8_000
SAMPLE_BYTES = 40_000
#: Texts are parsed in pieces of this many symbols; a phrase ends where its piece ends.
PIECE = 512
UNDETERMINED = "und"

_GAP = 32


def symbols(data: np.ndarray) -> np.ndarray:
    """Letters' bytes in lower case; any other ASCII byte becomes a gap."""
    table = np.full(256, _GAP, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    found = table[data]
    capital = np.zeros(len(data), bool)  # capitals of Latin-1 letters, C3 80 to C3 9E
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    found[capital] += 32
    return found


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of `text`; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


class CrossParser:
    """The automata of all languages in one table."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.languages = sorted(samples)
        texts = {k: symbols(np.frombuffer(samples[k], np.uint8)) for k in self.languages}
        seen = np.unique(np.concatenate([np.array([_GAP], np.uint8), *texts.values()]))
        self._class = np.zeros(256, np.int32)  # symbols in no sample share class 0
        self._class[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1
        tables, self._roots, before = [], [], 0
        for language in self.languages:
            moves = suffix_automaton(texts[language][self._kept(texts[language])].tobytes())
            table = np.full((len(moves), width), -1, np.int32)
            for state, row in enumerate(moves):
                if row:
                    table[state, self._class[list(row)]] = list(row.values())
            start = np.where(table[0] >= 0, table[0], 0)
            broken = table < 0
            table = np.where(broken, start[None, :], table)
            tables.append(((table + before) * width) << 1 | broken)
            self._roots.append(before * width << 1)
            before += len(moves)
        if before * width << 1 >= 1 << 31:
            raise ValueError(f"{len(samples)} languages are too many for one table")
        self._table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)

    @staticmethod
    def _kept(found: np.ndarray) -> np.ndarray:
        """All but gaps that follow a gap."""
        kept = np.ones(len(found), bool)
        kept[1:] = (found[1:] != _GAP) | (found[:-1] != _GAP)
        return kept

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per language (rows) and text (columns), and the symbols parsed of each text."""
        found = symbols(data)
        kept = self._kept(found)
        stream = self._class[found[kept]]
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        lengths = np.diff(bounds)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = bounds[:-1][owner] + nth * PIECE
        size = np.minimum(PIECE, bounds[1:][owner] - start)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        state = np.repeat(np.array(self._roots, np.int32)[:, None], len(owner), 1)
        count = np.ones(state.shape, np.int32)
        running = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), "right")
        for step, active in enumerate(running.tolist()):
            moved = self._table[(state[:, :active] >> 1) + stream[start[:active] + step]]
            count[:, :active] += moved & 1
            state[:, :active] = moved
        totals = [np.bincount(owner, weights=row, minlength=len(lengths)) for row in count]
        return np.array(totals).reshape(len(self.languages), len(lengths)), lengths

    def best(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language with the fewest phrases, and how far it is ahead of the next, 0 to 1."""
        phrases, _ = self.phrases(data, bounds)
        order = np.sort(phrases, axis=0)
        ahead = 1 - order[0] / np.maximum(order[1], 1) if len(order) > 1 else np.ones(phrases.shape[1])
        return phrases.argmin(axis=0), ahead


def fit(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> CrossParser:
    """Build the automata from labelled documents outside the held-out fold.

    Each language gives SAMPLE_ROWS texts at most, chosen by a hash of their ids, and SAMPLE_BYTES of them
    are used. A long text gives its beginning. The number of languages bounds the table's size.
    """
    known = documents.where(fold(F.col("doc_id"), folds) != held_out_fold).where(F.octet_length("text") > 0)
    known = known.select("doc_id", F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("text"), "lang")
    samples: dict[str, bytes] = {}
    for row in first_per_label(known, "lang", "doc_id", SAMPLE_ROWS).orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect():
        samples[row["lang"]] = (samples.get(row["lang"], b"") + row["text"].encode() + b"\n")[:SAMPLE_BYTES]
    return CrossParser(samples)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; the others, and nulls, are in no language."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def guesser(documents: DataFrame, model: CrossParser):
    """The model as a column function: text to a struct of lang_pred and score.

    A text without letters, or null, is `und` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = shared.value
        names = np.array([*parser.languages, UNDETERMINED], object)
        for texts in batches:
            found = [(np.zeros(0, int), np.zeros(0))]
            for _, data, bounds in text_blocks(texts):
                found.append(parser.best(data, bounds) if parser.languages else (np.zeros(len(bounds) - 1, int), np.zeros(len(bounds) - 1)))
            best, ahead = (np.concatenate(parts) for parts in zip(*found, strict=True))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(ahead, pa.float64())], ["lang_pred", "score"])

    def column(text: Column) -> Column:
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        return F.when(has_letters(text), guess(text)).otherwise(nothing)

    return column


def identify_languages(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred and score (0 to 1).

    The score says how many fewer phrases the language needs than the next one. Texts without letters
    and nulls are `und`. Only the sample reads `lang`. Other columns are ignored; equal texts get equal
    results.
    """
    guess = guesser(documents, fit(documents, folds, held_out_fold))
    guessed = documents.select("doc_id", (fold(F.col("doc_id"), folds) == held_out_fold).alias("held_out"), guess(F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.lang_pred", "guess.score")
