"""Removing passages that already appeared earlier in the corpus.

A window is `length` consecutive words of one document.  Every word covered by a
window whose word sequence also starts earlier (in a document with a smaller
doc_id, or earlier in the same one) is removed; windows are judged on the input.

Level-wise doubling: windows of half the length are looked at first, and only
those found more than once are extended to the full length.  Of the half-length
windows inside a full window it is enough to look up the one with the least
hash: equal full windows have the same one.  So about one position in six takes
part in the first level, and only text near repeated passages in the second.

A document without a doc_id keeps all its words and takes part in no comparison.
Rows that repeat a doc_id with the same text do not remove one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.text import hashed_words, mix, text_chunks, window_hashes


class _Run:
    """The full-length windows of a run of texts and the half window that stands for each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        words, self.starts = hashed_words(data, offsets)
        self.n_words = np.diff(self.starts)
        self.doc = np.repeat(np.arange(len(self.n_words)), self.n_words)
        self.at = np.empty(0, np.int64)
        if len(words) >= length:
            whole = self.doc[: len(words) - length + 1] == self.doc[length - 1 :]
            self.at = np.flatnonzero(whole)
        half = length // 2
        if len(self.at):
            halves = window_hashes(words, half)
            views = np.lib.stride_tricks.sliding_window_view(halves, length - half + 1)
            self.half_at = self.at + views[self.at].argmin(axis=1)
            self.half = halves[self.half_at]
            self.full = window_hashes(words, length)[self.at]
        else:
            self.half_at, self.half, self.full = self.at, np.empty(0, np.uint64), np.empty(0, np.uint64)
        self.doc = self.doc[self.at]

    def among(self, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Whether each window's hash is in its document's list."""
        known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        owner = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        return np.isin(hashes ^ owner[self.doc], known ^ np.repeat(owner, sizes))

    def first_in_document(self) -> np.ndarray:
        """Whether a window is the first of its document with its words."""
        first = np.zeros(len(self.at), dtype=bool)
        first[np.unique(self.full ^ mix(self.doc.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = True
        return first


def _hash_rows(ids: pa.Array, rows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    owner = ids.take(pa.array(rows))
    batch = pa.RecordBatch.from_arrays([owner, pa.array(hashes.view(np.int64))], ["doc_id", "hash"])
    return batch.filter(owner.is_valid())


def _half_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column("text")):
                r = _Run(data, offsets, length)
                new = np.ones(len(r.at), dtype=bool)
                new[1:] = r.half_at[1:] != r.half_at[:-1]
                yield _hash_rows(batch.column("doc_id"), first + r.doc[new], r.half[new])

    return run


def _extended_windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                r = _Run(data, offsets, length)
                repeated = ~r.among(r.half, batch.column("alone").slice(first, end - first))
                chosen = repeated & r.first_in_document()
                yield _hash_rows(batch.column("doc_id"), first + r.doc[chosen], r.full[chosen])

    return run


def _remove(length: int, keep_layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_id = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_chunks(batch.column("text")):
                r = _Run(data, offsets, length)
                rows = slice(first, end)
                repeated = ~r.among(r.half, batch.column("alone").slice(first, end - first))
                earliest = r.among(r.full, batch.column("earliest").slice(first, end - first)) & r.first_in_document()
                cut = r.at[repeated & ~earliest & has_id[rows][r.doc]]
                change = np.zeros(r.starts[-1] + 1, dtype=np.int64)
                np.add.at(change, cut, 1)
                np.add.at(change, cut + length, -1)
                removed = np.cumsum(change[:-1]) > 0
                before = np.append(0, np.cumsum(removed))
                n_removed = before[r.starts[1:]] - before[r.starts[:-1]]
                raw, texts = data.tobytes(), []
                for i, gone in enumerate(n_removed):
                    text = raw[offsets[i] : offsets[i + 1]]
                    if keep_layout and not gone:
                        texts.append(text.decode())
                        continue
                    words = text.split()
                    if gone:
                        flags = removed[r.starts[i] : r.starts[i + 1]]
                        words = [w for w, f in zip(words, flags) if not f]
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(r.n_words, pa.int64()),
                        pa.array(n_removed, pa.int64()),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 20, keep_layout: bool = False) -> DataFrame:
    """Each document without the words of passages that start earlier in the corpus.

    `docs` needs doc_id and text (null: no words); other columns are ignored and
    `length` is even.  Returns per row doc_id, n_words, n_removed and kept_text,
    the words left joined by single spaces.  With `keep_layout`, texts that lose
    nothing stay as they are.
    """
    # Both later steps join this same selection by doc_id, so it is shuffled once.
    texts = docs.select("doc_id", "text")
    halves = texts.mapInArrow(_half_windows(length), "doc_id long, hash long")
    alone = (
        halves.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
        .groupBy("doc_id").agg(F.collect_list("hash").alias("alone"))
    )
    judged = texts.join(alone, "doc_id", "left")
    windows = judged.mapInArrow(_extended_windows(length), "doc_id long, hash long")
    earliest = (
        windows.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id").agg(F.collect_list("hash").alias("earliest"))
    )
    return judged.join(earliest, "doc_id", "left").mapInArrow(
        _remove(length, keep_layout), "doc_id long, n_words long, n_removed long, kept_text string"
    )
