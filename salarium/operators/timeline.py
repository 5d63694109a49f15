"""The level summary through time: what each change adds to and takes from its groups.

At any time a changed id has the image of its highest change so far, in each feed.
So its pairs of salary and level differ only at changes higher than all before them, and the
difference, exact sums and counts per group, is an event.  Added up in time order, the
events of a group give its state at every moment, and one pass serves any number of
moments.  Scans in time order run in blocks, so an id or a group with very many
changes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.columns import no_null
from salarium.operators.changes import is_valid_change
from salarium.operators.scans import carry_last, carry_max, crowded, running_sum
from salarium.operators.summary import exact_sum, level_summary_state, mean_column, state_to_summary
from salarium.operators.trend import fit_series
from salarium.schema import COHORT_KEY, GROUP_KEY, SERIES_KEY

STATE = ["sum_salary", "n_salaries", "n_pairs"]
# Times are microseconds since 1970; the initial tables count as before all of them.
INITIAL = -(1 << 52)
# Scans hold at most one day of one key's rows at a time.
DAY = 86_400_000_000
SALARIES = "array<struct<job_title: string, work_year: bigint, company_location: string, total: decimal(38,0), n: bigint, rows: bigint>>"
LEVELS = "array<struct<level: string, rows: bigint>>"


def micros(column: str) -> Column:
    """A time without zone as microseconds since 1970."""
    return F.unix_micros(F.col(column).cast("timestamp"))


def _versions(changes: DataFrame, image: Column, name: str, blocks: bool) -> DataFrame:
    """When each id's winning change changes: id, at and the winner's image (empty after a delete)."""
    wins = changes.where(is_valid_change()).groupBy("id", micros("changed_at").alias("at")).agg(
        F.max_by(F.struct("seq", F.when(F.col("op") != "D", image).alias("image")), "seq").alias("w")
    )
    wins = carry_max(wins, ["id"], "at", "best", F.col("w.seq"), DAY, blocks)
    wins = wins.where(F.col("best").isNull() | (F.col("w.seq") > F.col("best")))
    return wins.select("id", "at", F.coalesce("w.image", F.array()).alias(name))


def _initial_images(salaries: DataFrame, levels: DataFrame, ids: DataFrame) -> DataFrame:
    """The initial rows of the given ids, equal ones counted together."""
    cohorts = salaries.join(ids, "id", "left_semi").groupBy("id", *COHORT_KEY).agg(
        exact_sum("salary_in_usd").alias("total"), F.count("salary_in_usd").alias("n"), F.count("*").alias("rows")
    )
    cohorts = cohorts.groupBy("id").agg(F.collect_list(F.struct(*COHORT_KEY, "total", "n", "rows")).cast(SALARIES).alias("salaries"))
    own = levels.join(ids, "id", "left_semi").groupBy("id", "level").agg(F.count("*").alias("rows"))
    own = own.groupBy("id").agg(F.collect_list(F.struct("level", "rows")).cast(LEVELS).alias("levels"))
    return ids.join(cohorts, "id", "left").join(own, "id", "left").select(
        "id", F.lit(INITIAL).alias("at"), F.coalesce("salaries", F.array()).alias("salaries"), F.coalesce("levels", F.array()).alias("levels")
    )


def group_events(salaries: DataFrame, levels: DataFrame, salary_changes: DataFrame, level_changes: DataFrame) -> DataFrame:
    """What happens to each group when: the group key, at and the differences of the state.

    The initial state of every group is its event at INITIAL."""
    blocks = crowded(salary_changes.select("id").unionByName(level_changes.select("id")), ["id"])
    paid = F.col("salary_in_usd")
    image = F.array(F.struct(*COHORT_KEY, paid, paid.isNotNull().cast("bigint"), F.lit(1))).cast(SALARIES)
    sal = _versions(salary_changes, image, "salaries", blocks).withColumn("levels", F.lit(None).cast(LEVELS))
    lvl = _versions(level_changes, F.array(F.struct("level", F.lit(1))).cast(LEVELS), "levels", blocks)
    lvl = lvl.withColumn("salaries", F.lit(None).cast(SALARIES))
    versions = sal.unionByName(lvl).groupBy("id", "at").agg(
        F.first("salaries", ignorenulls=True).alias("salaries"), F.first("levels", ignorenulls=True).alias("levels")
    )
    rows = versions.unionByName(_initial_images(salaries, levels, versions.select("id").distinct()))
    rows = carry_last(rows, ["id"], "at", {"old_salaries": F.col("salaries"), "old_levels": F.col("levels")}, DAY, blocks)
    rows = rows.where(F.col("at") > INITIAL)
    images = F.array(
        F.struct(F.lit(1).alias("sign"), F.coalesce("salaries", "old_salaries").alias("s"), F.coalesce("levels", "old_levels").alias("l")),
        F.struct(F.lit(-1).alias("sign"), F.col("old_salaries").alias("s"), F.col("old_levels").alias("l")),
    )
    pairs = rows.select("at", F.explode(images).alias("i")).select("at", "i.sign", F.explode("i.s").alias("s"), "i.l")
    pairs = pairs.select("at", "s.*", "sign", F.explode("l").alias("l")).select(
        "at", *COHORT_KEY, "l.level", *[(F.col(c) * F.col("l.rows") * F.col("sign")).alias(c) for c in ("total", "n", "rows")]
    )
    changed = pairs.where(no_null(GROUP_KEY)).groupBy(*GROUP_KEY, "at").agg(
        *[F.coalesce(exact_sum(c), F.lit(0)).alias(name) for c, name in zip(("total", "n", "rows"), STATE)]
    )
    changed = changed.where(" OR ".join(f"{c} != 0" for c in STATE))
    initial = level_summary_state(salaries, levels).select(*GROUP_KEY, F.lit(INITIAL).alias("at"), *STATE)
    kinds = [F.coalesce(c, F.lit(0)).cast("decimal(38,0)" if c == STATE[0] else "bigint").alias(c) for c in STATE]
    return initial.unionByName(changed).select(*GROUP_KEY, "at", *kinds)


def states(events: DataFrame, blocks: bool = True) -> DataFrame:
    """The state of each group from each of its events on."""
    summed = running_sum(events, GROUP_KEY, ["at"], {f"{c}_now": c for c in STATE}, DAY, blocks)
    return summed.select(*GROUP_KEY, "at", *[F.col(f"{c}_now").alias(c) for c in STATE])


def summary_history(events: DataFrame) -> DataFrame:
    """Every mean that each group ever had, and from when to when it held.

    valid_from is null for means from before all changes, valid_to for those that still
    hold.  Means are compared as fractions, so only real differences end a span."""
    blocks = crowded(events, GROUP_KEY)
    rows = carry_last(states(events, blocks), GROUP_KEY, "at", {"last": F.struct(*STATE)}, DAY, blocks)
    there, was = F.col("n_pairs") > 0, F.coalesce(F.col("last.n_pairs") > 0, F.lit(False))
    same = F.when(F.col("n_salaries") * F.col("last.n_salaries") == 0, F.col("n_salaries") == F.col("last.n_salaries")).otherwise(
        F.col("sum_salary") * F.col("last.n_salaries") == F.col("last.sum_salary") * F.col("n_salaries")
    )
    rows = rows.where((there != was) | (there & ~same)).withColumn("back", -F.col("at"))
    rows = carry_last(rows, GROUP_KEY, "back", {"until": F.col("at")}, DAY, blocks)
    since = F.when(F.col("at") > INITIAL, F.col("at"))
    times = [F.timestamp_micros(c).cast("timestamp_ntz").alias(name) for c, name in ((since, "valid_from"), (F.col("until"), "valid_to"))]
    return rows.where("n_pairs > 0").select(*GROUP_KEY, *times, mean_column().alias("salary_in_usd"))


def _asked_models(events: DataFrame, asked: DataFrame) -> DataFrame:
    """The model of each asked series as it stood at each asked time: SERIES_KEY, asked_at, status, a, b."""
    # Events take even places and questions the odd ones behind them.
    known = states(events).select(*GROUP_KEY, (F.col("at") * 2).alias("place"), F.struct(*STATE).alias("state"))
    points = events.select(*GROUP_KEY).distinct().join(asked, SERIES_KEY)
    points = points.select(*GROUP_KEY, (F.col("asked_at") * 2 + 1).alias("place"), F.lit(None).cast(known.schema["state"].dataType).alias("state"))
    rows = carry_last(known.unionByName(points), GROUP_KEY, "place", {"then": F.col("state")}, 2 * DAY)
    rows = rows.where("state IS NULL AND then.n_pairs > 0").select(*GROUP_KEY, F.expr("(place - 1) div 2").alias("asked_at"), "then.*")
    summary = rows.select(*GROUP_KEY, "asked_at", mean_column().alias("salary_in_usd"))
    return fit_series(summary, by=[*SERIES_KEY, "asked_at"]).select(*SERIES_KEY, "asked_at", "status", "a", "b")


def outdated_forecasts(requests: DataFrame, events: DataFrame, horizon: int) -> DataFrame:
    """Each request's forecast `horizon` years after the base year as it stood when asked and as it is now.

    A status is 'no_data' where the summary has no such series.  `changed` is true when
    the statuses differ or the forecasts do by more than 1e-9 of the first."""
    requests = requests.select("request_id", *SERIES_KEY, micros("requested_at").alias("asked_at"))
    asked = requests.select(*SERIES_KEY, "asked_at").distinct()
    events = events.join(asked.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    then = _asked_models(events, asked)
    total = events.groupBy(*GROUP_KEY).agg(*[F.sum(c).alias(c) for c in STATE])
    now = fit_series(state_to_summary(total)).select(*SERIES_KEY, "status", "a", "b")

    def forecast(models: DataFrame, suffix: str) -> DataFrame:
        keys = [c for c in models.columns if c not in ("status", "a", "b")]
        return models.select(*keys, F.col("status").alias(f"status_{suffix}"), F.exp(F.col("a") * horizon + F.col("b")).alias(f"pred_{suffix}"))

    rows = requests.join(forecast(then, "then"), [*SERIES_KEY, "asked_at"], "left").join(forecast(now, "now"), SERIES_KEY, "left")
    rows = rows.fillna("no_data", ["status_then", "status_now"])
    moved = F.coalesce(F.abs(F.col("pred_now") - F.col("pred_then")) > 1e-9 * F.col("pred_then"), F.lit(False))
    return rows.select(
        "request_id", "status_then", "status_now", "pred_then", "pred_now", ((F.col("status_then") != F.col("status_now")) | moved).alias("changed")
    )
