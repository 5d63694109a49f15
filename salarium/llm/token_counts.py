"""Token counts of documents under a unigram segmentation, without encoding them.

A word's tokens are the pieces of its most likely segmentation, where a piece's
log-probability comes from its place in a public piece vocabulary (Zipf's law, as
the file holds an order and no counts).  The distinct words of a batch are taken
in sorted order, which walks the trie of their characters depth first: the best
score and token count up to a character are computed once for all words that
share the prefix, and a word's count is read off at its last character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
CACHED_WORDS = 500_000
PART_ROWS = 2000


class UnigramCounter:
    """Best segmentations over pieces with log-probabilities, with a cache of words."""

    def __init__(self, pieces: dict[str, float], byte_score: float):
        self.pieces, self.byte_score = pieces, byte_score
        self.longest = max(map(len, pieces), default=1)
        self.words: dict[bytes, tuple[int, float]] = {}

    def add(self, words: set[bytes]) -> None:
        """Count the tokens of new words."""
        pieces, longest = self.pieces, self.longest
        previous, best = "", [(0.0, 0)]
        for text, word in sorted((WORD_START + w.decode(), w) for w in words):
            shared = len(commonprefix((previous, text)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                # An unknown character costs one token per byte.
                size = len(text[end - 1].encode())
                score, count = best[end - 1]
                top = (score + size * self.byte_score, count - size)
                for start in range(max(0, end - longest), end):
                    value = pieces.get(text[start:end])
                    if value is not None:
                        score, count = best[start]
                        if (candidate := (score + value, count - 1)) > top:
                            top = candidate
                best.append(top)
            self.words[word] = (-best[-1][1], best[-1][0])
            previous = text


def load_pieces(path: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of the pieces of a sentencepiece file, by order, and that of a lone byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = log(sum(1 / rank for rank in range(2, len(normal) + 2)))
    return {p: -log(rank) - total for rank, p in enumerate(normal, 2)}, -log(len(normal) + 2) - total - 1


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(*load_pieces(path))


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Words, tokens and segmentation score of every whole text.

    `docs` needs doc_id and text (null or empty: all zero).  `path` names the piece
    vocabulary on every machine.  Returns a row per row: doc_id, n_words, n_tokens,
    log_probability.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            for first in range(0, batch.num_rows, PART_ROWS):
                rows = batch.slice(first, PART_ROWS)
                texts = [(t or "").encode().split() for t in rows.column("text").to_pylist()]
                if len(counter.words) > CACHED_WORDS:
                    counter.words.clear()
                known = counter.words
                counter.add({w for words in texts for w in words if w not in known})
                found = [[known[w] for w in words] for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array([sum([n for n, _ in f]) for f in found], pa.int64()),
                        pa.array([float(sum([s for _, s in f])) for f in found], pa.float64()),
                    ],
                    ["doc_id", "n_words", "n_tokens", "log_probability"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long, log_probability double"
    )
