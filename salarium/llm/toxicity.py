"""Toxicity by comparing class-conditional language models over words.

One model is trained on toxic and one on ordinary documents.  Toxic words consist of
the same syllables as others, so the models see whole words.  What discounting (modified
Kneser-Ney) takes from a class's words goes to the words of both classes together, so
a word too rare to be known to either says nothing about the class.  A document's
evidence is the mean difference of the two log-likelihoods over its `FOCUS` distinct
words that speak most for toxicity, as a few words make a long text toxic.

The evidence becomes a score from 0 to 1 by a logistic curve placed on labelled
documents that neither model has seen: its middle is the cut between the classes
with the fewest errors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.llm.ngram_model import count_parts, discounts, mark_groups, score_texts
from salarium.llm.quality_classifier import fold
from salarium.llm.text import hashed_words, mix
from salarium.sources.tables import new_run_dir, write_table

FOCUS = 2
STEPS = 20
SLOPE = 3


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word of each text once, and where each text's words begin.

    Words are runs of letters and digits, A-Z read as a-z.  Scripts without blanks
    between words consist of characters of three bytes; of these, each two neighbours
    are a word too."""
    lower = data | 32
    kept = (data >= 128) | ((lower >= 97) & (lower <= 122)) | ((data >= 48) & (data <= 57))
    # Signs outside ASCII: U+0080 to U+00BF, and quotes, dashes and dots from U+2000 on.
    signs = np.flatnonzero(data[:-1] == 0xC2)
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    kept[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = False
    words, starts = hashed_words(np.where(kept, data, 32).astype(np.uint8), offsets, fold_case=True)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))

    wide = np.flatnonzero((data >= 0xE0) & (data < 0xF0) & kept)
    wide = wide[:-1][np.diff(wide) == 3]
    text = np.searchsorted(offsets, wide, "right") - 1
    inside = wide + 6 <= offsets[text + 1]
    pairs = np.zeros(np.count_nonzero(inside), np.uint64)
    for i in range(6):
        pairs = (pairs << np.uint64(8)) | data[wide[inside] + i]
    words, owner = np.concatenate([words, mix(pairs)]) >> np.uint64(4), np.concatenate([owner, text[inside]])

    by = np.lexsort((words, owner))
    words, owner = words[by].astype(np.int64), owner[by]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    return words[first], np.searchsorted(owner[first], np.arange(len(offsets)))


def strongest_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean of the FOCUS largest values of each text; missing and negative ones count as 0."""
    out = np.zeros(len(offsets) - 1)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = values[a:b]
        top = np.partition(own, len(own) - FOCUS)[-FOCUS:] if len(own) > FOCUS else own
        out[i] = np.maximum(top, 0).sum() / FOCUS
    return out


def log_ratio(words: DataFrame) -> Column:
    """How much likelier a word is in group 1 than in group 2, as a logarithm.

    `words` has the counts n_1 and n_2 of every word."""
    total = words.agg(F.sum(F.col("n_1") + F.col("n_2"))).first()[0] or 1
    shared = (F.col("n_1") + F.col("n_2")) / F.lit(total)
    logs = []
    for group in ("n_1", "n_2"):
        n = F.col(group)
        d1, d2, d3 = discounts(words.select(n.alias("n")))
        taken = F.when(n == 0, 0.0).when(n == 1, d1).when(n == 2, d2).otherwise(d3)
        size, freed = words.agg(F.sum(n), F.sum(taken)).first()
        # A class without documents is like both together.
        logs.append(F.log((n - taken + F.lit(freed) * shared) / F.lit(size)) if size else F.log(shared))
    return logs[0] - logs[1]


def best_cut(counts: list[tuple[int, int, int]]) -> float:
    """The cut with the fewest errors, given (step, toxic, ordinary) in ascending order.

    At a tie it is the middle of the longest stretch without documents; without both
    classes it is 0."""
    if not sum(t for _, t, _ in counts) or not sum(o for _, _, o in counts):
        return 0.0
    errors, cuts = sum(o for _, _, o in counts), []
    for (step, toxic, ordinary), (following, *_) in zip(counts, [*counts[1:], (counts[-1][0] + 1,)]):
        errors += toxic - ordinary
        cuts.append((errors, step - following, (step + following) / 2))
    return min(cuts)[2]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, from 0 to 1; from 0.5 it is predicted toxic.

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1; nulls are left
    out).  Fold 0 of the labels (checksum of the id modulo 5) is never read, fold 1
    places the curve and the others train the models.  Returns per row doc_id,
    held_out (fold 0), evidence, score and predicted.  Without labels of both classes
    in fold 1 the curve is centred on 0.
    """
    path = new_run_dir(docs.sparkSession, "toxicity")
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(fold() != 0)
    groups = known.where(fold() > 1).select("doc_id", (2 - F.col("toxic")).alias("group"))
    marked = mark_groups(docs.select("doc_id", "text"), groups, f"{path}/groups")
    words = write_table(count_parts(marked.where("group > 0"), distinct_words), f"{path}/words")
    values = words.select("gram", log_ratio(words).alias("value")).where("value > 0")
    scores = write_table(score_texts(docs, values, strongest_mean, distinct_words), f"{path}/scores")

    step = F.greatest(F.lit(-100 * STEPS), F.least(F.lit(100 * STEPS), F.round(F.col("score") * STEPS))).cast("int")
    unseen = scores.join(known.where(fold() == 1), "doc_id").groupBy(step.alias("step")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")
    )
    centre = best_cut(sorted(tuple(row) for row in unseen.collect())) / STEPS
    score = 1 / (1 + F.exp(SLOPE * (F.lit(centre) - F.col("score"))))
    return scores.select(
        "doc_id", (fold() == 0).alias("held_out"), F.col("score").alias("evidence"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
