"""Grouping spelling variants: words one edit apart, led by the far more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Such words agree in a whole half of the longer one, before or after the edit, so
each word is searched twice: one half matches exactly, then the search goes on across
the other half allowing one error.

The searches run on FM-indexes of the vocabulary, one reading the words from their ends
and one from their beginnings.  An index is the sorted list of all suffixes of its words,
each word closed by a delimiter; a matched part is an interval of ranks in it, and one more
character leads to a smaller interval.  A search starts at an end of the word and never
turns round, so each needs the intervals of its own index only.  All words of an index
are searched step by step together, and equal intervals are looked at once.

Half a word has at least two characters, so the vocabulary is dealt by its first two and,
once more, by its last two.  Groups too large for one index are cut into blocks, and
every block is searched for the words of every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.llm.text import ranges, runs_of, text_chunks
from salarium.sources.tables import new_run_dir, write_table

INDEX_WORDS = 1 << 15
HELD_WORDS = 1 << 20
SHORTEST = 5


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with A-Z as a-z, and first byte and end of every run of A-Z, a-z and U+00C0 to U+00FF.

    In UTF-8 those characters beyond ASCII are the byte C3 and one more."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    wide = data == 0xC3
    inside = ((data >= 97) & (data <= 122)) | wide
    inside[1:] |= wide[:-1]
    return data, *runs_of(inside, offsets)


def runs_as_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The runs as a column of distinct words."""
    sizes = ends - starts
    own = data[ranges(starts, sizes)] if len(starts) else np.empty(0, np.uint8)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(own))
    return column.dictionary_encode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []

    def total() -> pa.Table:
        return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            words = runs_as_words(*letter_runs(data, offsets))
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            rows = pa.table({"word": words.dictionary.cast(pa.string()), "n": counts})
            held.append(rows.filter(pc.greater_equal(pc.utf8_length(rows["word"]), SHORTEST)))
            if sum(map(len, held)) > HELD_WORDS:
                held = [total()]
                if len(held[0]) > HELD_WORDS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from total().to_batches()


def count_words(docs: DataFrame, least: int = 3) -> DataFrame:
    """Words of at least five letters that occur `least` times in the whole texts, with their number n.

    Words are longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.  A null
    text has none; repeated rows all count."""
    return docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class SuffixRanks:
    """FM-index of distinct words of one-byte characters, read from their ends.

    Each word is followed by a zero byte as delimiter.  Suffixes are ranked by what
    they hold up to their delimiter and then by word.  `before` is the character before
    each ranked suffix (zero at a word's start), `step` the rank of the suffix that
    begins with it."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        sizes = np.array([len(w) + 1 for w in words])
        self.starts = np.cumsum(sizes) - sizes
        self.word_of = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(self.starts + sizes, sizes) - np.arange(len(text))
        rank, order = self._sorted(text, left)
        previous = np.maximum(order - 1, 0)
        first = np.zeros(len(text), bool)
        first[self.starts] = True
        self.text, self.at = text, order
        self.before = np.where(first[order], 0, text[previous])
        self.step = rank[previous]

    @staticmethod
    def _sorted(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and order of all suffixes, by eight characters first and then by doubling."""
        padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
        key = np.zeros(len(text), np.uint64)
        for i in range(8):
            key = (key << np.uint64(8)) | np.where(i < left, padded[i : i + len(text)], 0).astype(np.uint64)
        known = 8
        while True:
            order = np.argsort(key, kind="stable")
            new = np.append(True, key[order[1:]] != key[order[:-1]])
            group = np.empty(len(text), np.int64)
            group[order] = np.cumsum(new)
            if known >= left.max():
                rank = np.empty(len(text), np.int64)
                rank[order] = np.arange(len(text))
                return rank, order
            later = np.minimum(np.arange(len(text)) + known, len(text) - 1)
            key = group * (len(text) + 1) + np.where(known < left, group[later], 0)
            known *= 2

    def extensions(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All intervals that one more character leads to: 256 * number of the old one + character, and the new bounds."""
        rows = ranges(lo, hi - lo)
        key = np.repeat(np.arange(len(lo)) * 256, hi - lo) + self.before[rows]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
        new = self.step[rows[order[first]]]
        return key[order[first]], new, new + np.diff(np.append(first, len(rows)))

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a searched word, number of an indexed word) one edit apart whose
        edit lies before the later half of the searched word."""
        text = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        # A state: searched word, its characters still to match, ranks matched so far, errors.
        word, left = np.arange(len(words)), sizes.copy()
        lo, hi = np.zeros(len(words), np.int64), np.full(len(words), len(self.starts))
        errors = np.zeros(len(words), np.int64)
        found = []
        while len(word):
            intervals, own = np.unique(lo * (len(self.text) + 1) + hi, return_inverse=True)
            key, new_lo, new_hi = self.extensions(intervals // (len(self.text) + 1), intervals % (len(self.text) + 1))
            wanted = np.where(left > 0, text[np.maximum(starts[word] + left - 1, 0)], 0)
            at = np.minimum(np.searchsorted(key, own * 256 + wanted), len(key) - 1)
            match = key[at] == own * 256 + wanted
            ended = match & (left == 0) & (errors == 1)
            # Ranks that a delimiter precedes are whole words; words are distinct, so it is one.
            found.append((word[ended], self._word_before(intervals[own[ended]])))
            go = match & (left > 0)
            states = [(word[go], left[go] - 1, new_lo[at[go]], new_hi[at[go]], errors[go])]
            free = np.flatnonzero((errors == 0) & (sizes[word] - left >= sizes[word] // 2))
            skip = free[left[free] > 0]
            states.append((word[skip], left[skip] - 1, lo[skip], hi[skip], np.ones_like(skip)))
            begins = np.searchsorted(key, own[free] * 256 + 1)
            n = np.searchsorted(key, own[free] * 256 + 256) - begins
            branch, of = ranges(begins, n), np.repeat(free, n)
            other = (key[branch] & 255) != wanted[of]
            branch, of = branch[other], of[other]
            states.append((word[of], left[of], new_lo[branch], new_hi[branch], np.ones_like(of)))
            branch, of = branch[left[of] > 0], of[left[of] > 0]
            states.append((word[of], left[of] - 1, new_lo[branch], new_hi[branch], np.ones_like(of)))
            word, left, lo, hi, errors = map(np.concatenate, zip(*states))
        a, b = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
        pairs = np.unique(a * len(self.starts) + b)
        return pairs // len(self.starts), pairs % len(self.starts)

    def _word_before(self, intervals: np.ndarray) -> np.ndarray:
        lo, hi = intervals // (len(self.text) + 1), intervals % (len(self.text) + 1)
        rows = ranges(lo, hi - lo)
        return self.word_of[self.at[rows[self.before[rows] == 0]]]


def _search(key: tuple, rows: pa.Table) -> pa.Table:
    """For each searched word of a group, its number of near words and the most frequent of them."""
    from_start = key[0].as_py() == 0
    side = -1 if from_start else 1
    words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
    n = rows["n"].to_numpy()
    asked, indexed = (np.flatnonzero(rows[c].to_numpy(zero_copy_only=False)) for c in ("asked", "indexed"))
    index = SuffixRanks([words[i][::side] for i in indexed])
    a, b = index.near([words[i][::side] for i in asked])
    a, b = asked[a], indexed[b]
    if not from_start:
        # Words that also agree in the first half were found from the other side.
        new = [words[i][: len(words[i]) // 2] != words[j][: len(words[i]) // 2] for i, j in zip(a.tolist(), b.tolist())]
        a, b = a[new], b[new]
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.empty(0, np.int64)
    return pa.table(
        {
            "word": rows["word"].take(pa.array(a[first])),
            "n_near": np.diff(np.append(first, len(a))),
            "near": rows["word"].take(pa.array(b[first])),
            "near_n": n[b[first]],
        }
    )


def _groups(words: DataFrame) -> DataFrame:
    """Words dealt to groups by their first two characters (side 0) and by their last two (side 1).

    Every pair of blocks of a large group is a group of its own.  The number of endings is
    bounded by the alphabet, so their sizes are broadcast."""
    ends = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), e.alias("ending")) for s, e in enumerate((F.substring("word", 1, 2), F.substring("word", -2, 2)))]))
    words = words.select("word", "n", ends.alias("e")).select("word", "n", "e.*")
    sizes = words.groupBy("side", "ending").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("blocks"))
    dealt = words.join(F.broadcast(sizes), ["side", "ending"]).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    pairs = F.expr(
        "explode(array_distinct(flatten(transform(sequence(0, blocks - 1), x -> array("
        "struct(block AS asked_block, x AS indexed_block), struct(x AS asked_block, block AS indexed_block))))))"
    )
    return dealt.withColumn("pair", pairs).select(
        "side", "ending", "pair.*", "word", "n",
        (F.col("pair.asked_block") == F.col("block")).alias("asked"),
        (F.col("pair.indexed_block") == F.col("block")).alias("indexed"),
    )


def group_spellings(words: DataFrame, factor: int = 2) -> DataFrame:
    """The form that each word is a variant of.

    `words` has distinct words of at least five characters up to U+00FF and their number n.
    Returns word, form, root, n, n_near and form_n.  The form is the most frequent near
    word (of equal ones the first in code-point order) if it is at least `factor` (more than 1) times as
    frequent, else null; the root is the last form that following forms leads to."""
    root = new_run_dir(words.sparkSession, "spelling_variants")
    words = write_table(words.select("word", "n"), f"{root}/words")
    searched = _groups(words).groupBy("side", "ending", "asked_block", "indexed_block")
    found = searched.applyInArrow(_search, "word string, n_near long, near string, near_n long")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    leads = -F.col("top.less") >= factor * F.col("n")
    formed = words.join(found, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("top.near")).alias("form"),
        F.when(leads, -F.col("top.less")).alias("form_n"),
    )
    formed = write_table(formed, f"{root}/forms")
    # Each round follows twice as many forms; n grows along them, so they end.
    path = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    step = 0
    while True:
        path = write_table(path, f"{root}/roots_{step}")
        onward = path.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if path.join(onward, "root", "left_semi").isEmpty():
            break
        path = path.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        step += 1
    return formed.join(path, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
