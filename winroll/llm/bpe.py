"""Byte-pair encoding with a pair occurrence index over the distinct words of a partition.

Merging word by word repeats the same search for the lowest-ranked pair in every word. Here the words of
a partition are laid out in one array of symbols, and an index maps each pair to all its positions. The
ranks present are applied in ascending order; each one rewrites all its positions at once and adds the
pairs that arise to the index. A word's own lowest rank is always the next that touches it, so the result
is that of merging the word alone.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Chunks of text whose encodings a task keeps between batches; when more are known it starts afresh.
KEPT_CHUNKS = 150_000
#: Characters of text encoded at a time.
BLOCK_CHARS = 4_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordBpe:
    """A tokenizer file's byte-level BPE with word ends, as a function of texts."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        size = max([*vocabulary.values(), *added.values()]) + 1
        self.tokens = [""] * size
        for token, number in (*vocabulary.items(), *added.items()):
            self.tokens[number] = token
        self._size = size
        letters = byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], np.int64)
        self._last = np.array([vocabulary[c + self._end] for c in letters], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self._left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        self._right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        codes = self._left * size + self._right
        self._by_code = np.argsort(codes, kind="stable")
        self._codes = codes[self._by_code]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"])
        self._special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._added = added
        self._between_spaces = regex.compile(r"\S+")
        self._digits = [str(i) for i in range(size)]
        self._known: dict[str, tuple[str, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the pair has no merge."""
        codes = left * self._size + right
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return np.where(self._codes[at] == codes, self._by_code[at], -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all `words` (none empty), one after the other, and the bounds of each word's ids."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        n = len(symbols)
        word = np.repeat(np.arange(len(words)), lengths)
        word = np.append(word, -1)  # position n, and -1 as seen from position 0, belong to no word
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive = np.ones(n + 1, bool)
        alive[n] = False
        symbols = np.append(symbols, 0)

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(starts: np.ndarray) -> None:
            """Index the pairs that begin at `starts`, all within words."""
            ranks = self._ranks(symbols[starts], symbols[after[starts]])
            there = ranks >= 0
            ranks, starts = ranks[there], starts[there]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, starts = ranks[order], starts[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, positions in zip(ranks[np.append(0, cuts)].tolist(), np.split(starts, cuts), strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions)

        enter(np.flatnonzero(word[:-1] == word[1:]))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = index.pop(rank)
            left, right = self._left[rank], self._right[rank]
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            then = after[at]
            at = at[alive[at] & (symbols[at] == left) & (symbols[then] == right) & (word[at] == word[then])]
            if left == right and len(at) > 1:
                at = self._leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self._merged[rank]
            alive[gone] = False
            after[at] = after[gone]
            inner = after[at] < n
            before[after[at][inner]] = at[inner]
            ahead = at[word[after[at]] == word[at]]
            behind = before[at]
            behind = behind[(behind >= 0) & (word[behind] == word[at])]
            enter(np.unique(np.concatenate([ahead, behind])))
        kept = np.flatnonzero(alive)
        return symbols[kept], np.searchsorted(kept, np.append(0, ends))

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one symbol (as in `aaa`), those that merging from the left takes."""
        taken, busy = [], -1
        for position, following in zip(at.tolist(), after[at].tolist(), strict=True):
            if position != busy:
                taken.append(position)
                busy = following
        return np.array(taken, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before; keep their ids in decimal and their tokens, joined by spaces."""
        words: list[str] = []
        ends = []
        for chunk in chunks:
            words += self._words.findall(chunk)
            ends.append(len(words))
        if not words:
            self._known.update(dict.fromkeys(chunks, ("", "")))
            return
        ids, bounds = self.merge_words([w.encode() for w in words])
        numbers = ids.tolist()
        digits, tokens = [self._digits[i] for i in numbers], [self.tokens[i] for i in numbers]
        start = 0
        for chunk, end in zip(chunks, bounds[ends].tolist(), strict=True):
            self._known[chunk] = " ".join(digits[start:end]), " ".join(tokens[start:end])
            start = end

    def _normal(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # capital sigma, everywhere alike
        return text.lower()

    def _chunks(self, text: str) -> list[str]:
        """The text between white space. No word reaches over white space, so chunks are encoded alone."""
        text = self._normal(text)
        if any(separator in text for separator in "\x1c\x1d\x1e\x1f"):  # white space to str.split only
            return self._between_spaces.findall(text)
        return text.split()

    def split(self, text: str) -> list[str]:
        """The text's chunks in order; an added token is a chunk of its own, marked by a space."""
        if self._special is None or not any(token in text for token in self._added):
            return self._chunks(text)
        chunks, start = [], 0
        for found in self._special.finditer(text):
            chunks += [*self._chunks(text[start : found.start()]), " " + found.group()]
            start = found.end()
        return chunks + self._chunks(text[start:])

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Of each text, its token ids in decimal joined by spaces, and the text decoded from them."""
        split = [self.split(text) for text in texts]
        if len(self._known) > KEPT_CHUNKS:
            self._known.clear()
        for token, number in self._added.items():
            self._known[" " + token] = str(number), token
        self._learn(list(set().union(*split) - self._known.keys()))
        known = self._known
        for chunks in split:
            pairs = [known[chunk] for chunk in chunks]
            yield " ".join([ids for ids, _ in pairs if ids]), " ".join([tokens for ids, tokens in pairs if ids])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_documents(documents: DataFrame, tokenizer_json: str, with_ids: bool = False) -> DataFrame:
    """Encode each whole text with a byte-level BPE tokenizer and decode it again.

    `tokenizer_json` is the tokenizer's definition (a `tokenizers` file with NFC and lower-case
    normalisation, a split pattern and word-end marks). Returns doc_id, n_tokens, ids_sha256 (of the
    decimal ids joined by one space) and decoded_sha256 (of the decoded text), and with `with_ids` the ids
    themselves. A null text counts as empty: no tokens, and the digests of no bytes. Other columns are
    ignored; repeated rows give repeated results.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                last, chars, texts = first, 0, []
                while last < batch.num_rows and chars < BLOCK_CHARS:
                    texts.append(batch.column("text")[last].as_py() or "")
                    chars += len(texts[-1])
                    last += 1
                encoded = list(encoder.encode_texts(texts))
                columns = [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in encoded], pa.int64()),
                    pa.array([digest(ids) for ids, _ in encoded], pa.string()),
                    pa.array([digest(text) for _, text in encoded], pa.string()),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([[int(i) for i in ids.split()] for ids, _ in encoded], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                first = last

    return documents.select("doc_id", "text").mapInArrow(encode, schema)
