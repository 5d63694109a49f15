"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of distinct five-word shingles (A-Z lower-cased; a text of
fewer words is one shingle; a text without words has none and is linked with
nothing).  Two documents are linked when the Jaccard similarity of their sets
reaches the threshold, and a component holds everything linked directly or
through others.

How links are found without forming all pairs of a group:

1. Equal sets are grouped first; each is represented by its smallest doc_id.
2. Representatives that share a band of their signature meet in a bucket.  First
   each is compared with the bucket's hub only: the member whose buckets are
   largest, which in a family of edited copies is the text they were made from,
   so that this links the family.
3. A comparison reads the signatures batch by batch and stops as soon as the
   posterior probability of reaching the threshold falls under `miss`.  What
   survives is decided on the full sets.
4. Buckets within one component are finished.  Documents of the others are dealt
   anew, by their rarest shingles: sets of the wanted similarity share one of
   these, texts with only a common passage in common do not.
5. In each further round some members of a bucket, sixteen times as many as
   before, are compared with those of other components and then leave it.  The
   search ends when no unfinished bucket is left, so every pair that shares a
   bucket was compared or already joined.

Rows with a null doc_id are returned unlinked and kept.  Rows that repeat a
doc_id are one document, with the text that sorts first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.llm.components import connected_components
from salarium.llm.text import hashed_words, mix, text_chunks, window_hashes
from salarium.sources.tables import new_run_dir, write_table

SHINGLE_WORDS = 5
BANDS = 24
ROWS = 5
BATCH = 24
GROWTH = 16
SLOTS = 1 << 18
UNSEEN = 8e-7


def band_count(percent: int) -> int:
    """Bands of which a pair of this similarity shares none only with probability UNSEEN; at least BANDS."""
    same = (percent / 100) ** ROWS
    return BANDS if same == 1 else max(BANDS, ceil(log(UNSEEN) / log1p(-same)))


def shingle_sets(column: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for first, end, data, offsets in text_chunks(column):
        words, starts = hashed_words(data, offsets, fold_case=True)
        windows = window_hashes(words, length)
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= length:
                yield np.unique(windows[a : b - length + 1])
            elif b > a:
                yield window_hashes(words[a:b], int(b - a))
            else:
                yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set, 32 bits each."""
    out = np.empty(len(seeds), dtype=np.uint32)
    for i, seed in enumerate(seeds):
        out[i] = ((shingles * seed) >> np.uint64(32)).min()
    return out


def _sketch(bands: int):
    seeds = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles, seeds).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


def least_matches(threshold: float, miss: float, bands: int = BANDS) -> dict[int, int]:
    """After how many compared values how many must match to go on.

    With a uniform prior the similarity's posterior after m matches of n is
    Beta(m + 1, n - m + 1); its mass above t equals P(Binomial(n + 1, t) <= m).
    """
    needed = {}
    for n in range(BATCH, bands * ROWS + 1, BATCH):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def _prune(threshold: float, miss: float, bands: int):
    needed = least_matches(threshold, miss, bands)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, bands * ROWS)
                for c in ("signature_a", "signature_b")
            )
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, dtype=np.int64)
            for n, least in needed.items():
                part = slice(n - BATCH, n)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b", "own", "other"]).take(pa.array(alive))

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, pivot_set = None, None
        for batch in batches:
            pivots, texts = batch.column("a").to_pylist(), batch.column("text_a")
            linked = []
            for i, other in enumerate(shingle_sets(batch.column("text_b"))):
                if pivots[i] != pivot:
                    pivot, pivot_set = pivots[i], next(shingle_sets(texts.slice(i, 1)))
                both = len(np.intersect1d(pivot_set, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(pivot_set) + len(other) - both))
            yield batch.select(["own", "other"]).filter(pa.array(linked, pa.bool_()))

    return run


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for shingles in shingle_sets(batch.column("text")):
            np.add.at(counts, (shingles % np.uint64(SLOTS)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles, with their ranks, of which sets of the wanted similarity have one in common.

    `counts` says how often the shingles of each slot occur.  All sets rank their
    shingles in the same order, rare slots first.  A partner shares at least `percent`
    of a set, so the first shared shingle comes before the last so many.  Shingles
    alone in their slot are left out, as no other set has them.
    """
    n = counts[(shingles % np.uint64(SLOTS)).astype(np.int64)]
    first = np.lexsort((shingles, n))[: len(shingles) + 1 + (-percent * len(shingles)) // 100]
    shared = np.flatnonzero(n[first] > 1)
    return shingles[first[shared]], shared


def _deal_by_rarest(counts: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, found = zip(*((len(s), rarest(s, counts, percent)) for s in shingle_sets(batch.column("text"))))
            owner = np.repeat(np.arange(len(found)), [len(ranks) for _, ranks in found])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([shingles for shingles, _ in found]).view(np.int64)),
                    batch.column("rep").take(pa.array(owner)),
                    batch.column("component").take(pa.array(owner)),
                    pa.array(np.array(sizes, np.int64)[owner]),
                    pa.array(np.concatenate([ranks for _, ranks in found])),
                ],
                ["bucket", "rep", "component", "n", "rank"],
            )

    return run


def _can_reach(percent: int, n: str, rank: str, other_n: str) -> Column:
    """Whether a set can be similar to one of `other_n` shingles when `rank` of its own are not in that one."""
    return (F.col(n) - F.col(rank)) * (100 + percent) >= percent * (F.col(n) + F.col(other_n))


def _by_rare_shingles(members: DataFrame, texts: DataFrame, percent: int, path: str) -> DataFrame:
    """The documents of unfinished buckets in new buckets, one per rare shingle.

    Each row has the size of its set, `n`, and the rank of the bucket's shingle in it.
    Rarity comes from a table of SLOTS counts, whatever the size of the corpus."""
    waiting = write_table(members.select("rep", "component").distinct(), f"{path}/waiting")
    waiting = texts.withColumnRenamed("doc_id", "rep").join(waiting, "rep")
    slots = waiting.select("text").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[slots.column("slot").to_numpy()] = slots.column("n").to_numpy()
    dealt = waiting.mapInArrow(_deal_by_rarest(counts, percent), "bucket long, rep long, component long, n long, rank long")
    dealt = write_table(dealt, f"{path}/dealt")
    sizes = dealt.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least")
    )
    members = dealt.join(sizes.where("low < high").select("bucket", "size", "least"), "bucket")
    members = members.where(_can_reach(percent, "n", "rank", "least"))
    return members.select("bucket", "rep", _place().alias("place"), "component", "n", "rank")


def _place() -> Column:
    """A member's place in its bucket.  All buckets rank members in one random order, so they choose the same ones."""
    return F.floor(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) / F.lit(1 << 30) * F.col("size"))


def near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-6) -> DataFrame:
    """Component of near-duplicates of every document.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row per
    row of `docs`: doc_id, n_shingles, component_id (smallest doc_id of the
    component) and kept (whether this is that document).  `percent` is the least
    similarity in hundredths, `miss` the probability with which a comparison of
    signatures may drop a pair that reaches it.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "near_duplicates")
    texts, bands = docs.select("doc_id", "text"), band_count(percent)
    sketches = write_table(
        texts.mapInArrow(_sketch(bands), "doc_id long, n_shingles long, set_key binary, signature binary"), f"{root}/sketches"
    )
    groups = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.max("signature").alias("signature")
    )
    groups = write_table(groups, f"{root}/groups")
    band = F.explode(F.sequence(F.lit(0), F.lit(bands - 1)))
    banded = (
        groups.select("rep", "signature", band.alias("band"))
        .select("rep", F.xxhash64("band", F.expr(f"substring(signature, band * {4 * ROWS} + 1, {4 * ROWS})")).alias("bucket"))
    )
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = write_table(banded.join(sizes, "bucket"), f"{root}/sized")
    crowd = members.groupBy("rep").agg(F.sum("size").alias("crowd"))
    texts = texts.join(crowd.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    texts = write_table(texts.groupBy("doc_id").agg(F.min("text").alias("text")), f"{root}/texts")
    members = members.join(crowd, "rep")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("crowd", -F.col("rep"))).alias("best"))
    members = members.join(hubs.select("bucket", (-F.col("best.col2")).alias("hub")), "bucket").where("rep != hub")
    members = members.select("bucket", "rep", "hub", _place().alias("place"), F.col("rep").alias("component"))
    members = write_table(members, f"{root}/members")

    pairs = members.select(F.col("hub").alias("a"), F.col("rep").alias("b"), F.col("hub").alias("own"), F.col("rep").alias("other"))
    members = members.drop("hub")
    signatures = groups.select("rep", "signature")
    moves = []
    step = 0
    while True:
        survivors = (
            pairs.distinct()
            .join(signatures.toDF("b", "signature_b"), "b")
            .join(signatures.toDF("a", "signature_a"), "a")
            .mapInArrow(_prune(percent / 100, miss, bands), "a long, b long, own long, other long")
        )
        found = (
            survivors.join(texts.toDF("b", "text_b"), "b")
            .join(texts.toDF("a", "text_a"), "a")
            .mapInArrow(_confirm(percent), "own long, other long")
        )
        found = write_table(found, f"{root}/links_{step}")
        if not found.isEmpty():
            moves.append(connected_components(found.toDF("a", "b"), f"{root}/components_{step}"))
            members = _moved(members, moves[-1])
        unfinished = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = members.join(unfinished.where("low < high").select("bucket"), "bucket", "left_semi")
        members = write_table(members, f"{root}/members_{step}")
        if members.isEmpty():
            break
        if step == 0:
            members = write_table(_by_rare_shingles(members, texts, percent, f"{root}/rare"), f"{root}/rare/members")
        step += 1
        used = GROWTH**step
        pivots = members.where(F.col("place") < used).select(
            "bucket", F.col("rep").alias("a"), F.col("component").alias("own"), F.col("n").alias("own_n"), F.col("rank").alias("own_rank")
        )
        pairs = (
            members.join(pivots, "bucket")
            .where((F.col("component") != F.col("own")) & ((F.col("place") >= used) | (F.col("rep") > F.col("a"))))
            # No shingle ranked before the first shared one is in the other set.
            .where(_can_reach(percent, "n", "rank", "own_n") & _can_reach(percent, "own_n", "own_rank", "n"))
            .select("a", F.col("rep").alias("b"), "own", F.col("component").alias("other"))
        )
        members = members.where(F.col("place") >= used)

    labels = groups.select("set_key", F.col("rep").alias("component"))
    for move in moves:
        labels = _moved(labels, move)
    return (
        sketches.join(labels, "set_key", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _moved(rows: DataFrame, move: DataFrame) -> DataFrame:
    """Rows with their component replaced by the one it has become part of."""
    renamed = move.select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return rows.join(renamed, "component", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
