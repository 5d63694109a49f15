"""Quality by perplexity under a model of trusted text.

Trusted documents fall into five folds.  Each fold has a model, trained on the trusted
documents of the four others, that judges all documents of the fold.  So no document is
judged by a model that has seen it, and every trusted one counts for its language's
threshold: a high quantile of their perplexities.  Documents above their language's
threshold are rejected.

A language with few trusted documents has too few for a high quantile.  Its threshold is
their median times the quantile, over all languages, of perplexity to language median.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.llm.ngram_model import MODEL_BIT, ORDER, byte_ngrams, count_parts, interpolate, mark_groups, score_texts, shared_backoff
from salarium.sources.tables import new_run_dir, write_table

FOLDS = 5
LEAST_TRUSTED = 100


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, from the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def classify_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Perplexity per byte and verdict of every document.

    `docs` needs doc_id, text and lang (null: a language of its own), `trusted` the
    doc_ids of trusted documents.  Returns per row doc_id, lang, n_bytes, perplexity,
    threshold and kept.  Empty texts have perplexity 1 and are kept; so is every
    document of a language without trusted ones, which no model knows.  Rows that
    repeat a doc_id are judged each by its own text.
    """
    path = new_run_dir(docs.sparkSession, "quality_classifier")
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    marked = mark_groups(docs.select("doc_id", "text"), trusted.withColumn("group", F.lit(1)), f"{path}/groups")
    marked = marked.withColumn("group", F.when(F.col("group") == 1, fold() + 1).otherwise(0).cast("long"))
    found = write_table(count_parts(marked, byte_ngrams(fold_case=False), FOLDS), f"{path}/grams")
    every = sum((F.col(f"n_{k + 1}") for k in range(FOLDS)), F.lit(0))
    others = [F.struct((F.col("gram") + F.lit(k << MODEL_BIT)).alias("gram"), (every - F.col(f"n_{k + 1}")).alias("n_1")) for k in range(FOLDS)]
    grams = found.select(F.inline(F.array(*others))).withColumn("n_2", F.lit(0))
    counts = grams.where("n_1 > 0").select("gram", F.col("n_1").alias("n"))
    model = interpolate(grams.select("gram"), counts, shared_backoff(grams, path), ORDER)
    values = write_table(model.select("gram", (-F.log("p")).alias("value")), f"{path}/model")
    judged = docs.withColumn("model", F.coalesce(fold(), F.lit(0)))
    scores = write_table(score_texts(judged, values, _mean, byte_ngrams(fold_case=False), FOLDS), f"{path}/scores")
    rows = scores.withColumn("perplexity", F.exp("score")).join(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).groupBy("doc_id").agg(F.min("lang").alias("lang")),
        "doc_id",
        "left",
    )
    unseen = write_table(rows.where("n_bytes > 0").join(trusted, "doc_id").select("lang", "perplexity"), f"{path}/unseen")
    high = lambda value: F.percentile_approx(value, quantile, 10000)
    # Written, the few thresholds have a known size, and no language's rows meet in one task.
    centres = unseen.groupBy("lang").agg(
        F.percentile_approx("perplexity", 0.5, 10000).alias("median"), high("perplexity").alias("own"), F.count("*").alias("n")
    )
    centres = write_table(centres, f"{path}/centres")
    spread = unseen.join(centres, "lang").agg(high(F.col("perplexity") / F.col("median"))).first()[0]
    threshold = F.when(F.col("n") >= LEAST_TRUSTED, F.col("own")).otherwise(F.col("median") * F.lit(spread))
    limits = centres.select("lang", threshold.alias("threshold"))
    return rows.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_bytes", "perplexity", "threshold",
        F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
    )
