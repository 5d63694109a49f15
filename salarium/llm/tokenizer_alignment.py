"""Aligning the tokens of two tokenizers on the same text, with corpus-wide counts of linked ids.

Tokenizer A is byte-level BPE (a definition in JSON), B a piece model with byte
fallback; both read a text behind one blank, their special tokens' strings as plain
text.  Where tokens of both end at one byte, a group ends.  An A and a B token are
linked when their byte ranges overlap, and an id pair's count is the number of links
in the corpus that hold it.

1. First pass: every task aligns its texts and reports its pairs with their numbers.
2. The distinct pairs are dealt to shards of bounded size.  Each gets a minimal perfect
   hash: bitmaps of the hash slots that one key alone takes, level after level for
   the keys left over; a key's index is the rank of its bit.  The keys are stored by
   index, so that a pair which was never counted is recognised.
3. Counts are dense vectors by index.  Each adds up a few tasks, and vectors are added
   in a tree, so no task reads more than FAN_IN of them.
4. Second pass: the texts are aligned again and look their pairs up, with the tables of
   at most KEYS_AT_ONCE pairs at a time; more pairs take more passes.

Both tokenizers cut a text before a blank between two solid characters, so texts are
cut there and each distinct segment is tokenized once per worker.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from salarium.llm.bpe import byte_characters
from salarium.llm.text import mix, ranges, text_chunks
from salarium.sources.tables import new_run_dir, write_table

CACHED_SEGMENTS = 400_000
SHARD_KEYS = 1 << 16
KEYS_AT_ONCE = 1 << 21
FAN_IN = 16
TOGETHER = 256
# How byte-level BPE cuts a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def segment_starts(data: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where segments begin: at each text's head, and at blanks between solid characters.

    White space outside ASCII begins with the bytes C2, E1, E2 or E3, so any character
    that begins so counts as not solid."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    at = np.flatnonzero(data == 32)
    after, last, second, third = padded[at + 4], padded[at + 2], padded[at + 1], padded[at]
    inner = (second & 0xC0) == 0x80
    solid = (last > 32) & (last < 127)
    solid |= (last >= 128) & (((second >= 0xC3) & (second < 0xE0)) | (inner & ((third >= 0xE4) | ((third & 0xC0) == 0x80))))
    solid &= ((after > 32) & (after < 127)) | ((after >= 0xC3) & ~np.isin(after, [0xE1, 0xE2, 0xE3]))
    begins = np.zeros(len(data), bool)
    begins[at[solid]] = True
    begins[heads] = True
    return np.flatnonzero(begins)


def byte_level_bpe(path: str) -> tuple[Encoding, list[bytes]]:
    """The byte-level BPE of a definition in JSON, and the bytes of each id."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model, cut = definition["model"], definition["pre_tokenizer"]
    if cut["type"] != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"] or definition["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    value = {c: i for i, c in enumerate(byte_characters())}
    tokens = {i: bytes(map(value.get, w)) for w, i in model["vocab"].items() if set(w) <= value.keys()}
    by_rank = sorted(i for i, t in tokens.items() if len(t) == 1) + [
        model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]
    ]
    # The encoder takes ids for ranks.
    if any(i > j for i, j in zip(by_rank, by_rank[1:])):
        raise ValueError(f"the ids of {path} do not follow its merges")
    ranks = {tokens[i]: i for i in by_rank}
    return Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), [tokens.get(i, b"") for i in range(max(tokens) + 1)]


class Aligner:
    """Two tokenizers with the aligned segments met so far.

    Per segment: `n_a`, `n_b` tokens, `n_groups`, `n_links`, whether its bytes survive
    both tokenizers (`sound`), and from `first_link` on its id pairs in `links`."""

    COUNTS = ("n_a", "n_b", "n_groups", "n_links", "sound", "first_link")

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.bytes_a = byte_level_bpe(path_a)
        self.b = SentencePieceProcessor(model_file=path_b)
        self.ids_b = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.ids_b)
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in s]) for s in (self.bytes_a, self.bytes_b))
        # The groups of a text are written as ids, each with the sign that follows it.
        numbers = [str(i) for i in range(max(len(self.bytes_a), self.ids_b))]
        self.signs = pa.array([n + s for s in ",|;" for n in numbers], pa.large_string())
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        for name in self.COUNTS:
            setattr(self, name, np.empty(0, np.int64))
        self.links = np.empty(0, np.int64)
        self.groups = pa.array([], pa.large_string())

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every segment of a run of texts, and where each text's segments begin and end."""
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)
        heads = offsets[full] + np.arange(len(full))
        starts = segment_starts(data, heads)
        ends = np.append(starts, len(data)).astype(np.int64)
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = column.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([s for s in distinct if s not in self.known])
        numbers = np.array([self.known[s] for s in distinct], np.int64)[coded.indices.to_numpy()]
        first = np.searchsorted(starts, offsets + np.append(0, np.cumsum(np.diff(offsets) > 0)))
        return numbers, first

    def _encode(self, texts: list[bytes]) -> tuple[list, list, np.ndarray]:
        """Ids of each text under A and B, and whether both give its bytes back; ids of other texts are dropped."""
        strings = [t.decode() for t in texts]
        a = [self.a.encode_ordinary(t) for t in strings]
        b = self.b.encode([t[1:] for t in strings], num_threads=1)
        sound = [
            b"".join(map(self.bytes_b.__getitem__, y)) == t and b"".join(map(self.bytes_a.__getitem__, x)) == t
            for t, x, y in zip(texts, a, b)
        ]
        return *([ids if ok else [] for ids, ok in zip(side, sound)] for side in (a, b)), np.array(sound)

    def _learn(self, new: list[bytes]) -> None:
        if not new:
            return
        whole, sizes = b"".join(new), np.array([len(s) for s in new])
        starts = np.cumsum(sizes) - sizes
        # Segments are tokenized in runs, where a text of them would be cut at the same places.
        natural = np.isin(starts, segment_starts(np.frombuffer(whole, np.uint8), starts[:1]), assume_unique=True)
        natural[::TOGETHER] = False
        runs = np.flatnonzero(~natural)
        bounds = np.append(starts[runs], len(whole)).tolist()
        a, b, sound = self._encode([whole[i:j] for i, j in zip(bounds, bounds[1:])])
        sound = np.repeat(sound, np.diff(np.append(runs, len(new))))
        if not sound.all():
            # The segments of a run that does not survive are judged one by one.
            order = np.flatnonzero(~sound)
            more_a, more_b, alone = self._encode([new[i] for i in order])
            sound[order] = alone
            a, b = a + more_a, b + more_b
            new = [new[i] for i in np.append(np.setdiff1d(np.arange(len(new)), order), order)]
            sound = np.append(np.ones(len(new) - len(order), bool), alone)
            sizes = np.array([len(s) for s in new])
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        start_a, start_b = end_a - self.size_a[a], end_b - self.size_b[b]
        ends = np.cumsum(sizes * sound)
        n_a, n_b = (np.diff(np.searchsorted(end, ends, "right"), prepend=0) for end in (end_a, end_b))
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        n_groups = np.diff(np.searchsorted(common, ends, "right"), prepend=0)
        first = np.searchsorted(end_b, start_a, "right")
        n = np.searchsorted(start_b, end_a, "left") - first
        links = np.repeat(a, n) * self.ids_b + b[ranges(first, n)]
        per_token = np.append(0, np.cumsum(n))
        n_links = np.diff(per_token[np.cumsum(n_a)], prepend=0)
        texts = self._group_texts(a, b, end_a, end_b, common, n_a + n_b)
        found = dict(
            n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links, sound=sound.astype(np.int64),
            first_link=len(self.links) + np.cumsum(n_links) - n_links,
        )
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        for name, values in found.items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        self.links = np.concatenate([self.links, links])
        self.groups = pa.concat_arrays([self.groups, texts])

    def _group_texts(self, a, b, end_a, end_b, common, sizes) -> pa.Array:
        """Each segment's groups as `a1,a2|b1;a3|b2,b3;`, by writing all tokens in that order."""
        group = np.concatenate([np.searchsorted(common, end_a), np.searchsorted(common, end_b)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + side, kind="stable")
        closes = np.isin(np.concatenate([end_a, end_b]), common)
        sign = np.where(closes, 1 + side, 0)
        written = self.signs.take(pa.array((sign * (len(self.signs) // 3) + np.concatenate([a, b]))[order]))
        _, ends, data = written.buffers()
        ends = np.frombuffer(ends, np.int64)[: len(written) + 1] if len(written) else np.zeros(1, np.int64)
        ends = np.ascontiguousarray(ends[np.append(0, np.cumsum(sizes))])
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), data if data is not None else pa.py_buffer(b""))


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


class PairIndex:
    """Minimal perfect hash of distinct keys: 64-bit words of bitmaps, level after level, and their ranks."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PairIndex:
        words, sizes = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            slots = cls._slots(keys, len(sizes), size)
            taken = np.bincount(slots, minlength=size)
            words.append(np.packbits(taken == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[taken[slots] > 1]
        return cls(np.concatenate(words) if words else np.empty(0, np.uint64), np.array(sizes, np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; any index or -1 for a key that is not among those built from."""
        index = np.full(len(keys), -1, np.int64)
        rest, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + self._slots(keys[rest], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            index[rest[hit]] = self.before[at[hit] >> 6] + lower[hit]
            rest, base = rest[~hit], base + size
        return index


def _spread(keys: np.ndarray) -> np.ndarray:
    """Hash that deals keys to shards, in 63 bits so that the JVM takes the same remainder."""
    return (mix(keys.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


class PairCounts:
    """Counts of the pairs of some shards: per shard its hash, keys and counts by index."""

    def __init__(self, shards: int, tables: list[dict]):
        self.shards = shards
        self.tables = {t["shard"]: self._open(t) for t in tables}

    @staticmethod
    def _open(table: dict) -> tuple[PairIndex, np.ndarray, np.ndarray]:
        words, sizes, keys, counts = (
            np.frombuffer(table[c], kind) for c, kind in (("words", "<u8"), ("sizes", "<i8"), ("keys", "<i8"), ("counts", "<i8"))
        )
        return PairIndex(words, sizes), keys, counts

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 where it is not in these shards."""
        counts = np.zeros(len(pairs), np.int64)
        shard = _spread(pairs) % self.shards
        order = np.argsort(shard, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            table = self.tables.get(int(shard[rows[0]])) if len(rows) else None
            if table:
                index, keys, values = table
                at = index.find(pairs[rows])
                counts[rows] = np.where((at >= 0) & (keys[at] == pairs[rows]), values[at], 0)
        return counts


def _count_pairs(load: Callable[[], Aligner]):
    """Pairs of a task's texts with their numbers of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = load(), TaskContext.get().partitionId()
        seen = np.zeros(0, np.int64)

        def report() -> pa.RecordBatch:
            used = np.flatnonzero(seen)
            sizes = aligner.n_links[used]
            pairs, place = np.unique(aligner.links[ranges(aligner.first_link[used], sizes)], return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, place, np.repeat(seen[used], sizes))
            columns = {"part": np.full(len(pairs), part), "pair": pairs, "hash": _spread(pairs), "n": n}
            return pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in columns.items()})

        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                if len(aligner.known) > CACHED_SEGMENTS:
                    yield report()
                    aligner.clear()
                    seen = np.zeros(0, np.int64)
                numbers, first = aligner.segments(data, offsets)
                more = np.bincount(numbers, minlength=len(aligner.known))
                more[: len(seen)] += seen
                # Texts that a tokenizer alters have no tokens at all.
                for i in np.unique(np.searchsorted(first, np.flatnonzero(aligner.sound[numbers] == 0), "right") - 1):
                    np.subtract.at(more, numbers[first[i] : first[i + 1]], 1)
                seen = more
        yield report()

    return run


def _look_up(load: Callable[[], Aligner], counts: PairCounts, best: np.ndarray, last: bool):
    """Add the counts of a text's links to its row; the last pass also describes the alignment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        of_segment = np.zeros((2, 0), np.int64)
        for batch in batches:
            for start, end, data, offsets in text_chunks(batch.column("text")):
                if len(aligner.known) > CACHED_SEGMENTS:
                    aligner.clear()
                    of_segment = np.zeros((2, 0), np.int64)
                numbers, first = aligner.segments(data, offsets)
                new = np.full((2, len(aligner.known)), -1, np.int64)
                new[:, : of_segment.shape[1]] = of_segment
                of_segment = new
                open_ = np.unique(numbers[of_segment[0, numbers] < 0])
                sizes = aligner.n_links[open_]
                pairs = aligner.links[ranges(aligner.first_link[open_], sizes)]
                count = counts.of(pairs)
                top = (count > 0) & (count == best[pairs % aligner.ids_b])
                ends = np.append(0, np.cumsum(sizes))
                of_segment[:, open_] = [np.diff(np.append(0, np.cumsum(x))[ends]) for x in (top, count)]

                def per_text(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.append(0, np.cumsum(values[numbers]))[first])

                sound = per_text(1 - aligner.sound) == 0
                rows = batch.slice(start, end - start)
                sums = [
                    pa.array(rows.column(c).to_numpy() + per_text(v) * sound) for c, v in zip(("n_best", "count_sum"), of_segment)
                ]
                if not last:
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text"), *sums], rows.schema.names)
                    continue
                facts = [pa.array(per_text(getattr(aligner, c)) * sound) for c in ("n_a", "n_b", "n_groups", "n_links")]
                written = aligner.groups.take(pa.array(numbers))
                ends = np.frombuffer(written.buffers()[1], np.int64)[first] if len(numbers) else first
                raw = memoryview(written.buffers()[2] or b"") if len(numbers) else b""
                texts = [
                    hashlib.sha256(raw[a : b - 1]).hexdigest() if ok and b > a else ""
                    for a, b, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), sound.tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *facts, *sums, pa.array(texts, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    return run


def _build_index(key: tuple, rows: pa.Table) -> pa.Table:
    pairs = rows["pair"].to_numpy()
    index = PairIndex.build(pairs)
    keys = np.empty(len(pairs), np.int64)
    keys[index.find(pairs)] = pairs
    return pa.table({"shard": [key[0].as_py()], "words": [index.words.tobytes()], "sizes": [index.sizes.tobytes()], "keys": [keys.tobytes()]})


def _dense_counts(key: tuple, counted: pa.Table, index: pa.Table) -> pa.Table:
    words, sizes, keys = (index[c][0].as_py() for c in ("words", "sizes", "keys"))
    vector = np.zeros(len(keys) // 8, np.int64)
    if len(counted):
        at = PairIndex(np.frombuffer(words, "<u8"), np.frombuffer(sizes, "<i8")).find(counted["pair"].to_numpy())
        np.add.at(vector, at, counted["n"].to_numpy())
    return pa.table({"shard": [key[0].as_py()], "branch": [key[1].as_py()], "counts": [vector.tobytes()]})


def _add_vectors(key: tuple, rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), "<i8") for v in rows["counts"])
    return pa.table({"shard": [key[0].as_py()], "branch": [key[1].as_py()], "counts": [total.tobytes()]})


def _best_counts(ids_b: int):
    """Highest count of each B id within a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                b, n = np.frombuffer(keys.as_py(), "<i8") % ids_b, np.frombuffer(counts.as_py(), "<i8")
                most = np.zeros(ids_b, np.int64)
                np.maximum.at(most, b, n)
                b = np.flatnonzero(most)
                yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(most[b])], ["b", "n"])

    return run


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers align on every whole text.

    `docs` needs doc_id and text; repeated rows all count, other columns are ignored.
    The paths name the vocabulary files on every machine.  Returns per row doc_id,
    n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of their B
    id), count_sum (counts added over the links) and groups_sha256, the checksum of the
    groups' ids.  Texts that are null, empty or altered by a tokenizer have no tokens.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "tokenizer_alignment")

    def load() -> Aligner:
        return _aligner(path_a, path_b)

    ids_b = load().ids_b
    counted = docs.select("text").mapInArrow(_count_pairs(load), "part long, pair long, hash long, n long")
    counted = write_table(counted, f"{root}/counted")
    extent = counted.agg(F.approx_count_distinct("pair").alias("pairs"), F.max("part").alias("part")).first()
    shards = max(1, -(-extent["pairs"] * 5 // (4 * SHARD_KEYS)))
    branches = (extent["part"] or 0) // FAN_IN + 1

    counted = counted.selectExpr("pair", "n", f"hash % {shards} AS shard", f"part div {FAN_IN} AS branch")
    indexes = counted.select("shard", "pair").distinct().groupBy("shard")
    indexes = write_table(indexes.applyInArrow(_build_index, "shard long, words binary, sizes binary, keys binary"), f"{root}/indexes")
    beside = indexes.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))))
    kind = "shard long, branch long, counts binary"
    vectors = counted.groupBy("shard", "branch").cogroup(beside.groupBy("shard", "branch")).applyInArrow(_dense_counts, kind)
    while branches > 1:
        vectors = vectors.withColumn("branch", F.expr(f"branch div {FAN_IN}")).groupBy("shard", "branch").applyInArrow(_add_vectors, kind)
        branches = -(-branches // FAN_IN)
    tables = write_table(indexes.join(vectors.drop("branch"), "shard"), f"{root}/counts")

    # One row per id of the vocabulary of B, whatever the size of the corpus.
    best = np.zeros(ids_b, np.int64)
    for row in tables.select("keys", "counts").mapInArrow(_best_counts(ids_b), "b long, n long").groupBy("b").agg(F.max("n").alias("n")).collect():
        best[row["b"]] = row["n"]
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    step = KEYS_AT_ONCE // SHARD_KEYS
    digest = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    for first in range(0, shards, step):
        some = [r.asDict() for r in tables.where(F.col("shard").between(first, first + step - 1)).collect()]
        last = first + step >= shards
        kind = digest if last else "doc_id long, text string, n_best long, count_sum long"
        rows = rows.mapInArrow(_look_up(load, PairCounts(shards, some), best, last), kind)
    return rows
