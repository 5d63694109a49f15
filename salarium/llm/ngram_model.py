"""Interpolated modified Kneser-Ney models over character n-grams (UTF-8 bytes).

Bytes keep the model open to every script and to words never seen.  An n-gram is
packed into one integer, its last byte lowest, so its context is a shift and its
suffix a mask.

Nothing of a model is sent to all tasks: it grows with the corpus.  Counting
reads every document where it lies and sums per n-gram.  Smoothing is grouped
counts and joins by n-gram, order by order.  For scoring, documents are dealt into
shards of a few megabytes; a shard asks for its distinct n-grams, the requests are
joined with the model, and the answers meet the shard's texts again.

Several models can be built at once: the number of a model, 0 to 7, stands in the top
byte of its n-grams, and suffixes keep it.

Texts begin after blanks, so short texts have n-grams too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.llm.text import text_chunks
from salarium.sources.tables import write_table

ORDER = 4
SHARD_BYTES = 16 << 20
MODEL_BIT = 56
# Takes the bytes of some texts and their offsets; returns what the texts consist of, as
# integers of at most 60 bits, and where each text's part of these begins.
Splitter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def packed_ngrams(data: np.ndarray, offsets: np.ndarray, order: int, fold_case: bool) -> np.ndarray:
    """The n-gram that ends at each byte of a run of texts."""
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    sizes = np.diff(offsets)
    at = np.arange(len(data)) + (order - 1) * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    padded = np.full(len(data) + (order - 1) * len(sizes), 32, np.uint8)
    padded[at] = data
    grams = np.zeros(len(data), np.int64)
    for back in range(order - 1, -1, -1):
        grams = (grams << 8) | padded[at - back]
    return grams


def byte_ngrams(fold_case: bool, order: int = ORDER) -> Splitter:
    """The n-gram that ends at each byte, as a way to split texts."""
    return lambda data, offsets: (packed_ngrams(data, offsets, order, fold_case), offsets)


def mark_groups(docs: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Add `group`, the number (1 or 2) of the group that lists the doc_id, else 0.

    `groups` has doc_id and group.  The lists are stored as bitmaps, one bit per id, so
    that Spark can leave the texts in place and send the bitmaps where they are small
    enough for that; otherwise it joins both sides by id range."""
    bits = groups.where("doc_id IS NOT NULL").groupBy(F.bitmap_bucket_number("doc_id").alias("_bucket")).agg(
        *[F.bitmap_construct_agg(F.when(F.col("group") == g, F.bitmap_bit_position("doc_id"))).alias(f"_group_{g}") for g in (1, 2)]
    )
    bits = write_table(bits.coalesce(1) if groups.isEmpty() else bits, path)
    member = "getbit(cast(conv(hex(substring(_group_{0}, int(_at div 8) + 1, 1)), 16, 10) AS int), int(_at % 8)) = 1"
    rows = docs.withColumns({"_bucket": F.bitmap_bucket_number("doc_id"), "_at": F.bitmap_bit_position("doc_id")})
    return rows.join(bits, "_bucket", "left").withColumn(
        "group", F.expr(f"CASE WHEN {member.format(1)} THEN 1 WHEN {member.format(2)} THEN 2 ELSE 0 END")
    ).drop("_bucket", "_at", "_group_1", "_group_2")


def count_ngrams(docs: DataFrame, fold_case: bool, order: int = ORDER) -> DataFrame:
    """Every n-gram of the documents with its counts n_1 and n_2 in the groups 1 and 2.

    `docs` has text and group; n-grams found in neither group have two zeros."""
    return count_parts(docs, byte_ngrams(fold_case, order))


def count_parts(docs: DataFrame, split: Splitter, groups: int = 2) -> DataFrame:
    """Everything the documents consist of, as `gram`, with its counts n_1, n_2 and so on in the groups (7 at most)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group").to_numpy()
            found = []
            for first, end, data, offsets in text_chunks(batch.column("text")):
                grams, starts = split(data, offsets)
                keys, counts = np.unique(grams * 8 + np.repeat(group[first:end], np.diff(starts)), return_counts=True)
                found.append((keys, counts))
            if found:
                keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 3), pa.array(keys & 7), pa.array(counts)], ["gram", "group", "n"])

    rows = docs.select("text", "group").mapInArrow(run, "gram long, group long, n long")
    return rows.groupBy("gram").agg(
        *[F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"n_{g}") for g in range(1, groups + 1)]
    )


def _suffix(length: int) -> Column:
    """The last bytes of an n-gram, with the number of its model."""
    return F.col("gram").bitwiseAND(F.lit(7 << MODEL_BIT | (1 << 8 * length) - 1))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken from counts of one, two and more, by how many n-grams have them."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def interpolate(wanted: DataFrame, counts: DataFrame, lower: DataFrame, order: int) -> DataFrame:
    """Probability of each wanted n-gram's last byte after the others.

    `counts` has gram and n of this order, `lower` gram and p of the order below."""
    d1, d2, d3 = discounts(counts)
    n = F.col("n")
    contexts = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        F.sum("n").alias("total"),
        F.sum(F.when(n == 1, d1).when(n == 2, d2).otherwise(d3)).alias("freed"),
    )
    kept = n - F.when(n == 1, d1).when(n == 2, d2).otherwise(d3)
    rows = wanted.withColumns(
        {"context": F.shiftright("gram", 8), "suffix": _suffix(order - 1)}
    )
    rows = rows.join(counts, "gram", "left").join(contexts, "context", "left").join(lower.toDF("suffix", "lower"), "suffix")
    p = (F.coalesce(kept, F.lit(0.0)) + F.col("freed") * F.col("lower")) / F.col("total")
    return rows.select("gram", F.coalesce(p, F.col("lower")).alias("p"))


def shared_backoff(grams: DataFrame, path: str, order: int = ORDER) -> DataFrame:
    """Probabilities of all suffixes of `order` - 1 bytes, from both groups together.

    Below the highest order an n-gram counts once for every different byte before it."""
    suffix = lambda k: _suffix(k).alias("gram")
    counts, levels = grams.where("n_1 + n_2 > 0").select("gram"), []
    for k in range(order - 1, 0, -1):
        counts = write_table(counts.groupBy(suffix(k)).agg(F.count("*").alias("n")), f"{path}/counts_{k}")
        levels.append((k, counts))
    p = grams.sparkSession.createDataFrame([(m << MODEL_BIT, 1 / 256) for m in range(8)], "gram long, p double")
    for k, counts in reversed(levels):
        p = write_table(interpolate(grams.select(suffix(k)).distinct(), counts, p, k), f"{path}/order_{k}")
    return p


def score_texts(
    docs: DataFrame,
    values: DataFrame,
    summary: Callable[[np.ndarray, np.ndarray], np.ndarray],
    split: Splitter,
    models: int = 1,
) -> DataFrame:
    """Summarise the values of what each document consists of.

    `values` has gram and value; what it lacks has value 0.  `summary` takes the values
    of some texts' parts and where each text's begin, and returns a number per text.
    With several `models`, `docs` has the number of each document's in `model`.
    Returns doc_id, n_bytes and score per row."""

    def model(table: pa.Table) -> int:
        return table.column("shard")[0].as_py() % models << MODEL_BIT

    def requests(table: pa.Table) -> pa.Table:
        found = [np.unique(split(d, o)[0]) for _, _, d, o in text_chunks(table.column("text"))]
        grams = np.unique(np.concatenate(found)) + model(table) if found else np.empty(0, np.int64)
        return pa.table({"shard": np.full(len(grams), table.column("shard")[0].as_py(), np.int64), "gram": grams})

    def scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, known = answers.column("gram").to_numpy(), answers.column("value").to_numpy()
        by = np.argsort(grams)
        # The last entry, which no text has, stands for all that is missing.
        grams, known = np.append(grams[by], np.iinfo(np.int64).max), np.append(known[by], 0)
        sizes, found = [np.empty(0, np.int64)], [np.empty(0)]
        for _, _, data, offsets in text_chunks(texts.column("text")):
            own, starts = split(data, offsets)
            own = own + model(texts)
            at = np.searchsorted(grams, own)
            found.append(summary(np.where(grams[at] == own, known[at], 0), starts))
            sizes.append(np.diff(offsets))
        return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": np.concatenate(sizes), "score": np.concatenate(found)})

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(48, -(-total // SHARD_BYTES))
    # Both uses of the dealt texts are the same exchange, which Spark runs once.
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(-(-shards // models))) * models + (F.col("model") if models > 1 else 0)
    dealt = docs.select("doc_id", "text", shard.alias("shard"))
    asked = dealt.groupBy("shard").applyInArrow(requests, "shard long, gram long")
    answers = asked.join(values.select("gram", F.col("value").cast("float")), "gram")
    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        scores, "doc_id long, n_bytes long, score double"
    )
