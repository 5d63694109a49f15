"""Byte-pair encoding and decoding with a public vocabulary file.

The file is a tokenizer definition in JSON whose model is BPE with a word-end
suffix and whose texts are normalised (NFC, white space to blanks, lower case)
and cut by a pattern before merging.  Ids equal those of the tokenizers library
for the same file without added special tokens.

Each distinct word is merged once per worker: a heap holds the ranks of adjacent
pairs, symbols form a doubly linked list, and heap entries whose symbols have
changed meanwhile are skipped.  Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

CACHED_WORDS = 400_000
PART_ROWS = 500


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable Latin-1, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Bpe:
    """One vocabulary file, with caches of the words met so far."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        steps = tokenizer["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.characters = byte_characters()
        self.strings = {i: s for s, i in {**self.vocabulary, **self.added}.items()}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, list[int]] = {}

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece, merging the pair of lowest rank (leftmost first) until none is left."""
        symbols: list[str | None] = [self.characters[b] for b in piece.encode()]
        symbols[-1] += self.suffix
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != pair[0] or j >= n or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(new := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, new))
            if (h := before[i]) >= 0 and (r := ranks.get(new := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h, new))
        return [self.vocabulary[s] for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without blanks."""
        ids: list[int] = []
        for part in self.special.split(word) if self.special and "<" in word else (word,):
            if part in self.added:
                ids.append(self.added[part])
                continue
            text = unicodedata.normalize("NFC", part)
            text = text.lower() if text.isascii() else "".join(c.lower() for c in text)
            for piece in self.pattern.findall(text):
                known = self.pieces.get(piece)
                if known is None:
                    known = self.pieces[piece] = self.merge(piece)
                ids += known
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        words = text.encode().split()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        known = self.words
        for word in {w for w in words if w not in known}:
            known[word] = np.array(self.encode_word(word.decode()), "<u4").tobytes()
        return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined by blanks as a vocabulary without a decoder has it."""
        return " ".join([self.strings[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def load_bpe(path: str) -> Bpe:
    """The vocabulary of a file, kept by the worker between tasks."""
    with open(path, encoding="utf-8") as file:
        return Bpe(file.read())


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text.

    `docs` needs doc_id and text (null: empty, no tokens); `path` names the
    vocabulary file on every machine.  Returns a row per row: doc_id, n_tokens and
    ids (binary, little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                ids = [bpe.encode(t or "") for t in part.column("text").to_pylist()]
                sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """Add `decoded_text` to rows with doc_id, n_tokens and ids as `encode` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(path)
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                texts = pa.array([bpe.decode(i or b"") for i in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded_text"])

    rows = tokens.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded_text string")
