"""Log-linear salary trend per series: ln(S) = a*t + b, t = years since the base year.

A series is one (job title, company location, level) of the level summary.
Every series is fitted at once in one grouped aggregation: the base-year value,
the status checks and the least-squares sums are all partial aggregates, so the
work is one shuffle of the summary however many series there are.  Curves are
generated from the fitted rows with `sequence` and `explode`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.functions.columns import model_label, series_name
from salarium.schema import BASE_YEAR, CURVE_POINTS, MIN_HORIZON, SERIES_KEY


def series_points(summary: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Each series' yearly means after the base year, numbered by year.

    A series has at most one row per distinct year, so the window per series
    stays small however large the tables grow.
    """
    by_year = Window.partitionBy(*SERIES_KEY).orderBy("work_year")
    mean = F.col("salary_in_usd")
    return summary.where(F.col("work_year") > base_year).select(
        *SERIES_KEY,
        "work_year",
        (F.col("work_year") - F.lit(base_year)).cast("bigint").alias("t"),
        (F.row_number().over(by_year) - 1).cast("bigint").alias("pos"),
        mean.alias("mean_salary"),
        F.when(mean > 0, F.ln(mean)).alias("ln_salary"),
    )


def _single_point(t: Column, y: Column) -> tuple[Column, Column]:
    """Minimum-norm least squares through one point (t, y) with an intercept."""
    d = t * t + F.lit(1.0)
    return t * y / d, y / d


def fit_series(summary: DataFrame, base_year: int = BASE_YEAR, by: list[str] = SERIES_KEY) -> DataFrame:
    """Status, base value, coefficients and diagnostics of every series.

    `by` may name more columns than the series key, such as the time of the summary.

    status, first match: 'no_base_year', 'no_post_base', 'invalid_salary' (a later
    mean is null, zero or negative), else 'ok'.  Coefficients and diagnostics
    are null unless 'ok'.
    """
    year = F.col("work_year")
    mean = F.col("salary_in_usd")
    post = year > base_year
    t = F.when(post & (mean > 0), (year - F.lit(base_year)).cast("double"))
    y = F.when(post & (mean > 0), F.ln(mean))
    agg = summary.groupBy(*by).agg(
        F.count_if(year == base_year).alias("n_base"),
        F.max(F.when(year == base_year, mean)).alias("s0"),
        F.count_if(post).alias("n_post"),
        F.count_if(post & (mean.isNull() | (mean <= 0))).alias("n_bad"),
        F.max(F.when(post, year - F.lit(base_year))).alias("max_t"),
        F.count(t).alias("n"),
        F.sum(t).alias("st"),
        F.sum(t * t).alias("stt"),
        F.sum(y).alias("sy"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
        F.regr_sxx(y, t).alias("sxx"),
        F.regr_sxy(y, t).alias("sxy"),
        F.regr_syy(y, t).alias("syy"),
    )
    status = (
        F.when(F.col("n_base") == 0, F.lit("no_base_year"))
        .when(F.col("n_post") == 0, F.lit("no_post_base"))
        .when(F.col("n_bad") > 0, F.lit("invalid_salary"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    one = F.col("n") == 1
    a1, b1 = _single_point(F.col("st"), F.col("sy"))
    n = F.col("n").cast("double")
    T = F.col("stt") + n
    D = n * F.col("stt") - F.col("st") * F.col("st")
    L = (T + F.sqrt(F.greatest(T * T - F.lit(4.0) * D, F.lit(0.0)))) / F.lit(2.0)
    fitted = agg.withColumn("status", status).select(
        *by,
        "status",
        F.col("s0").cast("double").alias("s0"),
        F.when(ok, F.when(one, a1).otherwise(F.col("slope"))).alias("a"),
        F.when(ok, F.when(one, b1).otherwise(F.col("intercept"))).alias("b"),
        F.when(ok, F.col("n")).alias("n"),
        F.when(ok, F.when(one, F.lit(1)).otherwise(F.lit(2))).cast("int").alias("fit_rank"),
        F.when(
            ok & (F.col("n") > 2),
            F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)),
        ).alias("sse"),
        F.when(ok, F.sqrt(L)).alias("sv1"),
        F.when(ok & ~one, F.sqrt(D / L)).alias("sv2"),
        F.when(ok, F.greatest(F.col("max_t"), F.lit(MIN_HORIZON))).cast("bigint").alias("horizon"),
    )
    return fitted


def model_table(fitted: DataFrame) -> DataFrame:
    """Status, base salary, coefficients, model name and label of every series."""
    return fitted.select(
        *SERIES_KEY,
        "status",
        "s0",
        "a",
        "b",
        series_name(F.col("company_location"), F.col("job_title"), F.col("level")).alias("name"),
        F.when(F.col("status") == "ok", model_label(F.col("a"), F.col("b"))).alias("label"),
    )


def diagnostics(fitted: DataFrame) -> DataFrame:
    """Points, rank, residual sum of squares, singular values and horizon of ok series."""
    return fitted.where(F.col("status") == "ok").select(
        *SERIES_KEY, F.col("n").cast("bigint"), "fit_rank", "sse", "sv1", "sv2", "horizon"
    )


def curve(fitted: DataFrame, n_points: int = CURVE_POINTS) -> DataFrame:
    """`n_points` evenly spaced points from t = 0 to the horizon of every ok series."""
    h = F.col("horizon")
    return (
        fitted.where(F.col("status") == "ok")
        .select(*SERIES_KEY, "a", "b", "horizon", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("i"))
        .withColumn("t", F.col("i") * h / F.lit(float(n_points - 1)))
        .withColumn("ln_pred", F.col("a") * F.col("t") + F.col("b"))
        .withColumn("pred", F.exp("ln_pred"))
    )


def forecast(fitted: DataFrame, n_points: int = CURVE_POINTS) -> DataFrame:
    """The fitted curve of every ok series: i, t, ln_pred and pred."""
    return curve(fitted, n_points).select(
        *SERIES_KEY, F.col("i").cast("int"), "t", "ln_pred", "pred"
    )


def chart_data(summary: DataFrame, fitted: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """The chart's three layers of every ok series: observed, model and base."""
    ok = fitted.where(F.col("status") == "ok")
    observed = (
        series_points(summary, base_year)
        .join(ok.select(*SERIES_KEY), SERIES_KEY, "left_semi")
        .select(
            *SERIES_KEY,
            F.lit("observed").alias("kind"),
            F.col("pos").cast("int").alias("i"),
            F.col("t").cast("double").alias("t"),
            F.col("mean_salary").alias("value"),
        )
    )
    model = curve(fitted).select(
        *SERIES_KEY, F.lit("model").alias("kind"), F.col("i").cast("int"), "t", F.col("pred").alias("value")
    )
    base = ok.select(
        *SERIES_KEY, F.lit("base").alias("kind"), F.lit(0).alias("i"), F.lit(0.0).alias("t"), F.col("s0").alias("value")
    )
    return observed.unionByName(model).unionByName(base)


def requested_status(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Each request's series status and model, or 'no_data' without summary rows."""
    return requests.join(models, SERIES_KEY, "left").select(
        "request_id",
        F.coalesce(F.col("status"), F.lit("no_data")).alias("status"),
        "s0",
        "a",
        "b",
        "name",
        "label",
    )


def one_series(fitted: DataFrame, job_title: str, location: str, level: str) -> DataFrame:
    """One named series' curve, or one row with the reason it cannot be fitted."""
    match = (
        (F.col("job_title") == F.lit(job_title))
        & (F.col("company_location") == F.lit(location))
        & (F.col("level") == F.lit(level))
    )
    # A series key is unique in `fitted`, so the global aggregate returns its one
    # row, or a row of nulls when the summary has no such series.
    row = fitted.where(match).agg(
        *[F.max(c).alias(c) for c in ("status", "a", "b", "horizon")]
    ).withColumn("status", F.coalesce(F.col("status"), F.lit("no_data")))
    ok = F.col("status") == "ok"
    idx = F.when(ok, F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1))).otherwise(F.array(F.lit(None).cast("int")))
    out = row.select("status", "a", "b", "horizon", F.explode(idx).alias("i"))
    t = F.col("i") * F.col("horizon") / F.lit(float(CURVE_POINTS - 1))
    return out.select(
        "status",
        F.col("i").cast("int"),
        t.alias("t"),
        (F.col("a") * t + F.col("b")).alias("ln_pred"),
        F.exp(F.col("a") * t + F.col("b")).alias("pred"),
        F.when(ok, F.col("a")).alias("a"),
        F.when(ok, F.col("b")).alias("b"),
        F.when(ok, model_label(F.col("a"), F.col("b"))).alias("label"),
    )


def yearly_forecast(summary: DataFrame, fitted: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Predicted mean for each whole year from the base year to the horizon, with the observed mean."""
    years = fitted.where(F.col("status") == "ok").select(
        *SERIES_KEY, "a", "b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("horizon"))).alias("t")
    )
    observed = summary.select(
        *SERIES_KEY, "work_year", F.col("salary_in_usd").alias("observed")
    )
    return (
        years.withColumn("work_year", F.col("t") + F.lit(base_year))
        .join(observed, [*SERIES_KEY, "work_year"], "left")
        .select(
            *SERIES_KEY,
            F.col("work_year").cast("bigint"),
            F.col("t").cast("bigint"),
            F.exp(F.col("a") * F.col("t") + F.col("b")).alias("pred"),
            "observed",
        )
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64
) -> DataFrame:
    """The first `k` rows of each group by `order`, with their 1-based `pos`.

    Two rounds keep a hot group from sorting in one task: first the top `k`
    within each (group, hash bucket), then the top `k` of those per group,
    which sees at most k * salt_buckets rows.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("pos", F.row_number().over(final)).where(F.col("pos") <= k)


def fastest_growing(fitted: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` series per level by fitted yearly growth, among two-or-more-point fits."""
    cands = fitted.where((F.col("status") == "ok") & (F.col("n") >= 2)).select(
        "level", "job_title", "company_location", "a"
    )
    order = [F.col("a").desc(), F.col("job_title").asc(), F.col("company_location").asc()]
    top = top_k_per_group(cands, ["level"], order, k)
    return top.select(
        "level",
        F.col("pos").cast("int"),
        "job_title",
        "company_location",
        "a",
        (F.exp("a") - F.lit(1.0)).alias("growth"),
    )


def backtest(summary: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Refit each long enough series without its latest year and score that year's forecast.

    A series qualifies with a base-year row and at least three later rows, all
    with positive means.
    """
    year = F.col("work_year")
    mean = F.col("salary_in_usd")
    stats = summary.groupBy(*SERIES_KEY).agg(
        F.count_if(year == base_year).alias("n_base"),
        F.count_if(year > base_year).alias("n_post"),
        F.count_if((year > base_year) & (mean.isNull() | (mean <= 0))).alias("n_bad"),
        F.max(F.when(year > base_year, year)).alias("last_year"),
    )
    qualified = stats.where((F.col("n_base") > 0) & (F.col("n_post") >= 3) & (F.col("n_bad") == 0)).select(
        *SERIES_KEY, "last_year"
    )
    pts = summary.join(qualified, SERIES_KEY, "inner").where(year > base_year)
    t = (year - F.lit(base_year)).cast("double")
    train = F.col("work_year") < F.col("last_year")
    tt = F.when(train, t)
    yy = F.when(train, F.ln(mean))
    fit = pts.groupBy(*SERIES_KEY, "last_year").agg(
        F.regr_slope(yy, tt).alias("a"),
        F.regr_intercept(yy, tt).alias("b"),
        F.max(F.when(~train, mean)).alias("observed"),
    )
    pred = F.exp(F.col("a") * (F.col("last_year") - F.lit(base_year)) + F.col("b"))
    return fit.select(
        *SERIES_KEY,
        F.col("last_year").cast("bigint"),
        "observed",
        pred.alias("pred"),
        (F.abs(pred - F.col("observed")) / F.col("observed")).alias("abs_pct_error"),
    )


def status_counts(fitted: DataFrame) -> DataFrame:
    """Series per status, and ok series per fit rank."""
    return fitted.groupBy("status", F.when(F.col("status") == "ok", F.col("fit_rank")).cast("int").alias("fit_rank")).agg(
        F.count(F.lit(1)).alias("n_series")
    )


def refit(summary: DataFrame, touched: DataFrame) -> DataFrame:
    """The models of the touched series only, from the summary as it is now.

    A series has a row per year, so fitting it again costs little and is exact,
    which adding to and subtracting from stored sums of logarithms would not be.
    """
    return model_table(fit_series(summary.join(touched.select(*SERIES_KEY), SERIES_KEY, "left_semi")))


def model_changes(touched: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Each touched series with its model in both tables, null where a table lacks it."""
    values = ["status", "s0", "a", "b"]
    out = touched
    for models, suffix in ((before, "before"), (after, "after")):
        out = out.join(models.select(*SERIES_KEY, *[F.col(c).alias(f"{c}_{suffix}") for c in values]), SERIES_KEY, "left")
    return out
