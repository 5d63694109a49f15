"""I-Match document fingerprints over randomised lexicon subsets.

A document is its set of distinct terms (lower-cased runs of letters or digits)
whose share of documents lies in a band, that is, whose inverse document
frequency is neither so low that every text has them nor so high that they are
typing errors.  The lexicon of the band is small however large the corpus is: at
most (mean distinct terms per document) / (least share) terms.

The lexicon is dealt at random into 64 subsets, and the fingerprint holds one
hash per subset: that of the document's sorted terms in it.  An edit changes only
the subsets of the terms it touches.  Long documents first halve the lexicon
at random until about 64 of their terms are left, so that a subset rarely holds
many; each fingerprint also has the next halving, to compare documents whose
lengths differ.

A text with fewer than `LEAST_TERMS` terms in the band uses all its terms; a text
without terms (or null) has an empty fingerprint, like all such texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSETS = 64
DIGITS = 4
LEAST_TERMS = 8
LEXICON_BITS = 1 << 23
_EMPTY = "." * DIGITS
_PART = SUBSETS * DIGITS


def terms_sql(text: str) -> str:
    """Distinct lower-cased runs of letters or digits of a column."""
    return rf"array_distinct(array_remove(split(lower(coalesce({text}, '')), '[^\\p{{L}}\\p{{N}}]+'), ''))"


def band_lexicon(docs: DataFrame, least_share: float = 1e-4, most_share: float = 0.1) -> DataFrame:
    """The terms found in a share of documents within the band, as one row.

    The row's column `bits` is an array of 64-bit words in which the bit at a term's
    hash modulo LEXICON_BITS is set, a fixed megabyte whatever the corpus holds.
    """
    total = docs.count()
    found = docs.select(F.explode(F.expr(terms_sql("text"))).alias("term")).groupBy("term").count()
    place = F.pmod(F.xxhash64("term"), F.lit(LEXICON_BITS))
    words = (
        found.where(F.col("count").between(least_share * total, most_share * total))
        .select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("word"))
    )
    every = docs.sparkSession.range(LEXICON_BITS // 64).withColumnRenamed("id", "at")
    rows = every.join(words, "at", "left").select(F.struct("at", F.coalesce("word", F.lit(0).cast("long")).alias("word")).alias("w"))
    return rows.agg(F.expr("transform(sort_array(collect_list(w)), x -> x.word)").alias("bits"))


def _subset_hashes(column: str) -> str:
    """One pass over sorted term hashes, whose highest bits are the subset's number."""
    close = f"if(s.subset < 0, '', right(hex(s.value | {1 << 62}L), {DIGITS}))"
    subset = f"int(shiftright(h, {64 - SUBSETS.bit_length() + 1}) + {SUBSETS // 2})"
    return f"""aggregate({column}, struct(-1 AS subset, 0L AS value, '' AS done), (s, h) ->
        if({subset} = s.subset,
            struct(s.subset AS subset, xxhash64(s.value, h) AS value, s.done AS done),
            struct({subset} AS subset, xxhash64(h) AS value,
                concat(s.done, {close}, repeat('{_EMPTY}', {subset} - s.subset - 1)) AS done)),
        s -> concat(s.done, {close}, repeat('{_EMPTY}', {SUBSETS - 1} - s.subset)))"""


def with_fingerprint(docs: DataFrame, lexicon: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add column `to`, the fingerprint of column `text`; the other columns stay."""
    t = f"_{to}_"
    hashes = f"transform({terms_sql(text)}, term -> xxhash64(term))"
    # The lexicon is a scalar subquery: computed once, then a constant of every task.
    # Named once, in the next step, it is never stored in a row.
    rows = docs.withColumn(f"{t}lexicon", lexicon.scalar())
    place = f"pmod(h, {LEXICON_BITS})"
    rows = rows.withColumn(
        f"{t}band",
        F.expr(f"filter({hashes}, h -> getbit({t}lexicon[int(shiftright({place}, 6))], int({place} & 63)) = 1)"),
    ).drop(f"{t}lexicon")
    rows = rows.withColumn(
        f"{t}kept", F.expr(f"sort_array(if(size({t}band) < {LEAST_TERMS}, {hashes}, {t}band))")
    )
    rows = rows.withColumn(
        f"{t}level", F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size(f"{t}kept"), F.lit(1)) / SUBSETS))).cast("int")
    )
    for name, more in (("own", 0), ("next", 1)):
        # Bits that name neither the subset nor the place in the lexicon decide which halvings a term survives.
        rows = rows.withColumn(
            f"{t}{name}",
            F.expr(f"filter({t}kept, h -> (shiftright(h, 32) & (shiftleft(1, {t}level + {more}) - 1)) = 0)"),
        )
    value = F.expr(
        f"concat(lpad(cast({t}level AS string), 2, '0'), {_subset_hashes(t + 'own')}, {_subset_hashes(t + 'next')})"
    )
    return rows.withColumn(to, value).drop(*[f"{t}{n}" for n in ("band", "kept", "level", "own", "next")])


def likeness(a: str, b: str) -> Column:
    """Share of the subsets with terms in either fingerprint whose hashes agree, 0 to 1.

    Equal fingerprints have 1.  Fingerprints more than one halving apart have 0: one
    text then has over twice the terms of the other.
    """
    level = f"greatest(int(left({a}, 2)), int(left({b}, 2)))"
    part = lambda f: f"if({level} > int(left({f}, 2)), right({f}, {_PART}), substring({f}, 3, {_PART}))"
    slot = lambda f, i: f"substring({f}, {i} * {DIGITS} + 1, {DIGITS})"
    return F.expr(
        f"""CASE WHEN {a} = {b} THEN 1D
        WHEN abs(int(left({a}, 2)) - int(left({b}, 2))) > 1 THEN 0D
        ELSE transform(array(struct({part(a)} AS a, {part(b)} AS b)), p ->
            aggregate(sequence(0, {SUBSETS - 1}), struct(0 AS same, 0 AS any),
                (s, i) -> struct(
                    s.same + int({slot('p.a', 'i')} = {slot('p.b', 'i')} AND {slot('p.a', 'i')} != '{_EMPTY}') AS same,
                    s.any + int({slot('p.a', 'i')} != '{_EMPTY}' OR {slot('p.b', 'i')} != '{_EMPTY}') AS any),
                s -> if(s.any = 0, 0D, s.same / s.any)))[0] END"""
    )


def fingerprints(docs: DataFrame, least_share: float = 1e-4, most_share: float = 0.1) -> DataFrame:
    """Fingerprint of every document: doc_id and fingerprint, a row per row of `docs`."""
    lexicon = band_lexicon(docs, least_share, most_share)
    return with_fingerprint(docs.select("doc_id", "text"), lexicon).select("doc_id", "fingerprint")
