"""Quality rules whose cutoffs carry a guarantee on clean documents.

Every document gets text statistics.  A rule rejects documents whose statistic
exceeds a cutoff.  The cutoffs of all rules are tightened together: a cutoff is a
multiple of the share that is usual for its rule, and all rules have the same
multiple.  Each stratum (language) has its own multiple, chosen from a fixed grid on
documents labelled good or bad:

- A multiple is valid when the good documents that the rules reject together are so
  few that, were the true share of good documents rejected above the limit, so few
  would be seen only with a probability below the error level (exact binomial tail).
- The error level is divided among the strata (Bonferroni).  With probability
  1 - `error`, no stratum then loses more than `limit` of its good documents.  What a
  multiple rejects, every smaller one rejects too, so looking at the whole grid and at
  all rules needs no further correction.
- Of the valid multiples the one that gains most is taken: bad documents rejected
  less ten times the good ones, the laxest at a tie.  A stratum with too few labels
  for a guarantee (217 good ones at four strata), or without a gain, rejects nothing.

Everything is built-in column functions; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.sources.tables import new_run_dir, write_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
GRID = 200
STEPS = 50
PRICE = 10
# Rule -> the statistic it limits, as a share of the count beside it, and the share usual as a limit.
# Steps of the grid are STEPS to the usual share.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
    "capitals": ("n_capitals", "word_chars", 0.3),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the words and lines of every whole text (null: none).

    Adds n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one), n_repeat_words (words in five-word windows found
    twice or more in the text) and n_capitals to the other columns but `text`.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda characters: F.length("_text") - F.length(F.translate("_text", characters, ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    rows = docs.withColumn("_text", text).drop("text")
    rows = rows.withColumns(
        {
            "_words": F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""),
            "_lines": lines,
            "word_chars": F.length(F.translate("_text", BLANKS, "")).cast("long"),
            "n_symbols": count(SYMBOLS).cast("long"),
            "n_capitals": (F.length("_text") - F.length(F.regexp_replace("_text", r"\p{Lu}", ""))).cast("long"),
        }
    ).drop("_text")
    rows = rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    window = "xxhash64(_hashes[i], _hashes[i + 1], _hashes[i + 2], _hashes[i + 3], _hashes[i + 4])"
    rows = rows.withColumn(
        "_windows", F.expr(f"if(n_words < 5, array(), transform(sequence(0, int(n_words) - 5), i -> {window}))")
    ).drop("_hashes")
    # Equal windows are neighbours once sorted.  Most texts have none and stop there;
    # the others sort (window, place) and measure what the places cover.
    repeats = "transform(array(sort_array(_windows)), s -> exists(sequence(1, size(s) - 1), i -> s[i] = s[i - 1]))[0]"
    rows = rows.withColumn("_repeats", F.expr(f"if(size(_windows) < 2, false, {repeats})"))
    placed = "sort_array(transform(_windows, (w, i) -> struct(w AS w, i AS i)))"
    places = """transform(array({placed}), s -> sort_array(transform(filter(s, (x, j) ->
        coalesce(get(s, j - 1).w = x.w, false) OR coalesce(get(s, j + 1).w = x.w, false)), x -> x.i)))[0]""".format(placed=placed)
    covered = f"""aggregate({places}, struct(-5 AS last, 0L AS n),
        (s, i) -> struct(i AS last, s.n + least(5, i - s.last) AS n), s -> s.n)"""
    return rows.withColumn("n_repeat_words", F.expr(f"if(_repeats, {covered}, 0L)")).drop("_windows", "_repeats")


def _steps(statistic: str, of: str, usual: float) -> Column:
    """Grid steps a document's share exceeds: cutoff number c rejects it if this is above c."""
    share = F.coalesce(F.col(statistic) / F.nullif(F.col(of), F.lit(0)), F.lit(0.0))
    return F.least(F.ceil(share / usual * STEPS), F.lit(GRID + 1)).cast("int")


def allowed_rejections(good: str, limit: float, error: float) -> Column:
    """Most rejections k among `good` trials with P(Binomial(good, limit) <= k) <= error; -1 if none.

    Terms of the tail are built one from the other and summed as logarithms."""
    return F.expr(
        f"""transform(array({good} * ln(1 - {limit})), first -> aggregate(
            sequence(0, int({good} * {limit})),
            struct(first AS term, double('-Infinity') AS total, -1 AS k),
            (s, i) -> transform(array(if(i = 0, first, s.term + ln(({good} - i + 1) / i * {limit} / (1 - {limit})))), t ->
                transform(array(if(i = 0, t, greatest(s.total, t) + log1p(exp(-abs(s.total - t))))), sum ->
                    struct(t AS term, sum AS total, if(sum <= ln({error}), i, s.k) AS k))[0])[0],
            s -> s.k))[0]"""
    )


def choose_cutoffs(labelled: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoff per stratum from rows with stratum, good (boolean) and the statistics.

    Returns stratum and `cutoff`, the grid step above which any rule rejects a document.
    """
    counts = (
        labelled.select("stratum", "good", F.greatest(*[_steps(*s) for s in RULES.values()]).alias("step"))
        .groupBy("stratum", "step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    strata = labelled.where("good").groupBy("stratum").agg(F.count("*").alias("total"))
    tests = labelled.select("stratum").distinct().count()
    strata = strata.withColumn("allowed", allowed_rejections("total", limit, error / max(1, tests)))
    # Rows per stratum are at most the steps of the grid.
    above = Window.partitionBy("stratum").orderBy(F.desc("step"))
    rejected = counts.select(
        "stratum",
        (F.col("step") - 1).alias("cutoff"),
        F.sum("good").over(above).alias("good"),
        F.sum("bad").over(above).alias("bad"),
    )
    gain = F.col("bad") - PRICE * F.col("good")
    return (
        rejected.join(strata, "stratum")
        .where((F.col("good") <= F.col("allowed")) & (gain > 0) & (F.col("cutoff") >= 0))
        .groupBy("stratum")
        .agg(F.max(F.struct(gain.alias("gain"), "cutoff")).alias("best"))
        .select("stratum", "best.cutoff")
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Statistics and verdict of every document.

    `docs` needs doc_id, text and lang (null: a stratum of its own), `labels` doc_id
    and quality (1 good, 0 bad; null labels are left out).  Returns per row doc_id,
    the statistics, base_failed (under ten words, or over a fifth of the words in
    repeated windows), rejected_by (names of rules) and kept.  Labels of base failures
    take no part in choosing cutoffs.
    """
    spark = docs.sparkSession
    rows = text_statistics(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum")))
    rows = rows.withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    path = new_run_dir(spark, "quality_rules")
    rows = write_table(rows, f"{path}/statistics")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(rows.where("NOT base_failed").join(known, "doc_id"), limit, error)
    # Written, the few cutoffs have a known size, and no language's rows meet in one task.
    cutoffs = write_table(cutoffs, f"{path}/cutoffs")
    failed = [
        F.when(_steps(*s) > F.col("cutoff"), F.lit(r)) for r, s in RULES.items()
    ]
    judged = rows.join(cutoffs, "stratum", "left").withColumn("rejected_by", F.array_compact(F.array(*failed)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("cutoff", "stratum")
