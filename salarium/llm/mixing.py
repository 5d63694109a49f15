"""Sampling documents so that sources, languages and topics reach target weights.

Documents are counted in cells of equal source, language and topic.  Iterative
proportional fitting scales the token weights of the cells to the target share of
each source, then language, then topic, again and again until the weights settle;
after each pass no cell may weigh more than the tokens it has.  Where the tokens do not
suffice for a target, the gap that remains is returned.  A document is then taken with probability
(cell weight) / (cell tokens), so every token of a cell counts alike.

The draw is a hash of doc_id and seed: a rerun takes the same documents, and rows
that repeat a doc_id are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.sources.tables import new_run_dir, write_table

MARGINS = ("source", "lang", "topic")
PASSES_PER_PLAN = 3
# Fitting ends when no cell's weight moves by more than this share of all tokens in
# PASSES_PER_PLAN passes, or after MOST_PLANS times as many.
TOLERANCE = 1e-5
MOST_PLANS = 20
NONE = "(none)"


def text_form(text: Column, n_tokens: Column) -> Column:
    """A coarse topic for texts without one: table, note (under 50 words), article or long read."""
    bars = F.length(text) - F.length(F.translate(text, "|", ""))
    return (
        F.when(bars * 20 > n_tokens, "table").when(n_tokens < 50, "note").when(n_tokens < 1000, "article").otherwise("long read")
    )


def count_words(text: Column) -> Column:
    """Words between ASCII white space, the tokens that are weighed."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    totals = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("p")).where("p > 0")
    return totals.select(margin, (F.col("p") / totals.agg(F.sum("p")).scalar()).alias("share"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], keep: float, path: str) -> DataFrame:
    """Rake the tokens of cells to target shares of each margin.

    `cells` has the margins and tokens, `targets` a table (margin, share) per margin;
    a value without a target gets none.  The weights aim at `keep` times all tokens.
    Adds `probability`, weight over tokens, and per margin a gap: the share that the
    cell's value reached less its target.
    """
    total = cells.agg(F.sum("tokens").cast("double")).first()[0] or 0.0
    rows = cells.withColumn("weight", F.col("tokens") * F.lit(keep))
    for margin in MARGINS:
        rows = rows.join(targets[margin].withColumnRenamed("share", f"_{margin}"), margin, "left")
    rows = write_table(rows.fillna(0.0, [f"_{m}" for m in MARGINS]), f"{path}/cells_0")
    aim = F.lit(keep * total)

    def weighed(margin: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(margin))

    for plan in range(1, MOST_PLANS + 1):
        rows = rows.withColumn("before", F.col("weight"))
        for _ in range(PASSES_PER_PLAN):
            for margin in MARGINS:
                scale = aim * F.col(f"_{margin}") / F.nullif(weighed(margin), F.lit(0.0))
                rows = rows.withColumn("weight", F.coalesce(F.col("weight") * scale, F.lit(0.0)))
            rows = rows.withColumn("weight", F.least("weight", F.col("tokens").cast("double")))
        rows = write_table(rows, f"{path}/cells_{plan}")
        moved = rows.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        if moved <= TOLERANCE * total:
            break
    gaps = [(F.coalesce(weighed(m) / F.nullif(aim, F.lit(0.0)), F.lit(0.0)) - F.col(f"_{m}")).alias(f"{m}_gap") for m in MARGINS]
    probability = F.coalesce(F.col("weight") / F.nullif("tokens", F.lit(0)), F.lit(keep))
    return rows.select(*MARGINS, "tokens", probability.alias("probability"), *gaps)


def mix_sources(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    keep: float = 0.5,
    power: float = 0.7,
    seed: int = 17,
) -> DataFrame:
    """Probability and draw of every document.

    `docs` needs doc_id, source, lang, topic and n_tokens; a null source, language or
    topic is a value of its own, a null count is 0.  Without `targets` the shares are
    tempered by `power`.  Returns per row doc_id, the margins, n_tokens, probability,
    sampled and how far the weights of its source, language and topic stay from their
    targets (source_gap, lang_gap, topic_gap; 0 where the target is met).  Documents
    without tokens are drawn with probability `keep` where their whole cell has none.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "mixing")
    rows = docs.select(
        "doc_id", *[F.coalesce(m, F.lit(NONE)).alias(m) for m in MARGINS], F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    )
    rows = write_table(rows, f"{path}/counted")
    cells = write_table(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), f"{path}/cells")
    targets = targets or {m: tempered_shares(cells, m, power) for m in MARGINS}
    weights = fit_weights(cells, targets, keep, path).drop("tokens")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.join(weights, list(MARGINS), "left").withColumn("sampled", draw < F.col("probability")).select(
        "doc_id", *MARGINS, "n_tokens", "probability", "sampled", *[f"{m}_gap" for m in MARGINS]
    )
