"""Replay of row-by-row trigger maintenance, side effects included.

Summary maintenance by per-row triggers differs from a rebuild in known ways:
a group emptied by an update or delete stays with a NULL mean; a row whose key
has a NULL part (no level, no title) is stored again on every write, because
NULL keys never conflict; level inserts and updates store the mean of the
whole cohort (all levels) under one level; a level delete removes the real
group and stores (NULL, NULL, NULL, level, NULL).  This job reproduces that
behaviour for a change feed without replaying it row by row:

1. Events of both feeds, in seq order, are laid out per id; blocked scans per
   id carry the id's salary row and level forward (before and after each
   event), so an id with very many events is scanned by many tasks.
2. Each event yields the summary writes and deletes its trigger performs.
3. Per key, the last action (by seq, then order within the trigger) decides:
   deleted, or written with a value evaluated at that event's seq.
4. A group mean at seq s is the initial exact state plus the contributions of
   all events up to s; a cohort mean likewise over salary rows only (a blocked
   running sum per cohort).

Repeated ids: all initial salary rows of an id count until its first salary
change replaces them by one row, and its initial levels until its first level
change.  Where a trigger looks up an id's row or level it takes the smallest; a
salary change rewrites the group of every row it replaces, once per title, year and
location.  An update or delete of an absent row does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.functions.columns import no_null
from salarium.operators.changes import is_valid_change
from salarium.operators.scans import DEFAULT_BLOCK, carry_last, crowded, running_sum
from salarium.operators.summary import level_summary_state, mean_column
from salarium.schema import COHORT_KEY, GROUP_KEY
from salarium.sources.tables import write_table

SAL_COLS = ["job_title", "work_year", "company_location", "salary_in_usd"]


def _events(salary_changes: DataFrame, level_changes: DataFrame) -> DataFrame:
    """Valid events of both feeds, one row per seq."""
    sal = salary_changes.where(is_valid_change()).select(
        "seq", "op", "id", F.lit("s").alias("feed"), F.struct(*SAL_COLS).alias("simg"),
        F.lit(None).cast("string").alias("limg"),
    )
    lvl = level_changes.where(is_valid_change()).select(
        "seq", "op", "id", F.lit("l").alias("feed"),
        F.lit(None).cast(sal.schema["simg"].dataType).alias("simg"), F.col("level").alias("limg"),
    )
    both = sal.unionByName(lvl)
    return both.groupBy("seq").agg(*[F.first(c).alias(c) for c in ["op", "id", "feed", "simg", "limg"]])


def _initial_rows(salaries: DataFrame, levels: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Initial rows of changed ids, summed per (id, cohort) and counted per (id, level)."""
    ids = events.select("id").distinct()
    sal = salaries.join(ids, "id", "left_semi").groupBy("id", *COHORT_KEY).agg(
        F.sum(F.coalesce("salary_in_usd", F.lit(0)).cast("decimal(38,0)")).alias("sum_salary"),
        F.count("salary_in_usd").alias("n_salaries"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct("salary_in_usd")).alias("least"),
    )
    lvl = levels.join(ids, "id", "left_semi").groupBy("id", "level").agg(F.count(F.lit(1)).alias("n_levels"))
    return sal, lvl


def _timelines(events: DataFrame, initial_salaries: DataFrame, initial_levels: DataFrame, block_size: int) -> DataFrame:
    """Each event with the id's salary row and level before and after it."""
    # One window per id needs no shuffle beyond that of the joins; ids with very many events are cut into blocks.
    blocks = crowded(events, ["id"], block_size)
    base_sal = initial_salaries.groupBy("id").agg(F.min(F.struct(*COHORT_KEY, "least.salary_in_usd")).alias("base_simg"))
    base_lvl = initial_levels.groupBy("id").agg(F.min("level").alias("base_limg"), F.sum("n_levels").alias("n_lvl"))
    ev = events.join(base_sal, "id", "left").join(base_lvl, "id", "left")
    ev = ev.withColumn("base_lvl_present", F.coalesce(F.col("n_lvl"), F.lit(0)) > 0)
    sal_ev, lvl_ev = F.col("feed") == "s", F.col("feed") == "l"
    # Presence after the last insert or delete; an update keeps presence.
    ev = carry_last(
        ev,
        ["id"],
        "seq",
        block_size=block_size,
        blocks=blocks,
        values={
            "s_last_id": F.when(sal_ev & F.col("op").isin("I", "D"), F.col("op") == "I"),
            "l_last_id": F.when(lvl_ev & F.col("op").isin("I", "D"), F.col("op") == "I"),
        },
    )
    ev = ev.withColumn("s_before", F.coalesce(F.col("s_last_id"), F.col("base_simg").isNotNull()))
    ev = ev.withColumn("l_before", F.coalesce(F.col("l_last_id"), F.col("base_lvl_present")))
    effective = (F.col("op") == "I") | ((F.col("op") == "U") & F.when(sal_ev, F.col("s_before")).otherwise(F.col("l_before")))
    ev = ev.withColumn("eff", effective | ((F.col("op") == "D") & F.when(sal_ev, F.col("s_before")).otherwise(F.col("l_before"))))
    # Image before: the last effective insert or update, else the initial row.
    ev = carry_last(
        ev,
        ["id"],
        "seq",
        block_size=block_size,
        blocks=blocks,
        values={
            "s_set": F.when(sal_ev & F.col("eff") & F.col("op").isin("I", "U"), F.col("simg")),
            "l_set": F.when(lvl_ev & F.col("eff") & F.col("op").isin("I", "U"), F.struct(F.col("limg").alias("v"))),
        },
    )
    # Whether the id still has its initial rows, which may be several.
    ev = ev.withColumn("s_first", F.col("s_before") & F.col("s_last_id").isNull() & F.col("s_set").isNull())
    ev = ev.withColumn("l_first", F.col("l_before") & F.col("l_last_id").isNull() & F.col("l_set").isNull())
    l_set = F.col("l_set")
    ev = ev.withColumn("s_img_before", F.when(F.col("s_before"), F.coalesce(F.col("s_set"), F.col("base_simg"))))
    ev = ev.withColumn(
        "l_before_v", F.when(F.col("l_before"), F.coalesce(l_set.getField("v"), F.when(l_set.isNull(), F.col("base_limg"))))
    )
    s_after_present = F.when(sal_ev & F.col("eff"), F.col("op") != "D").otherwise(F.col("s_before"))
    l_after_present = F.when(lvl_ev & F.col("eff"), F.col("op") != "D").otherwise(F.col("l_before"))
    ev = ev.withColumn("s_after", s_after_present).withColumn("l_after", l_after_present)
    ev = ev.withColumn(
        "s_img_after",
        F.when(F.col("s_after"), F.when(sal_ev & F.col("eff"), F.col("simg")).otherwise(F.col("s_img_before"))),
    )
    ev = ev.withColumn(
        "l_after_v",
        F.when(F.col("l_after"), F.when(lvl_ev & F.col("eff"), F.col("limg")).otherwise(F.col("l_before_v"))),
    )
    return ev


def _key(img: Column, level: Column) -> Column:
    return F.struct(
        img.getField("job_title").alias("job_title"),
        img.getField("work_year").alias("work_year"),
        img.getField("company_location").alias("company_location"),
        level.alias("level"),
    )


def _actions(ev: DataFrame, initial_salaries: DataFrame) -> DataFrame:
    """Summary writes and deletes per event: seq, order, action, kind, key."""
    sal_ev, lvl_ev = F.col("feed") == "s", F.col("feed") == "l"
    op, eff = F.col("op"), F.col("eff")
    lvl_now = F.col("l_before_v")
    old_s, new_s = F.col("s_img_before"), F.col("simg")
    cohort_now = F.col("s_img_before")
    null_img = F.lit(None).cast(ev.schema["simg"].dataType)

    def act(cond, order, action, kind, key):
        return F.when(cond, F.struct(F.lit(order).alias("ord"), F.lit(action).alias("action"), F.lit(kind).alias("kind"), key.alias("key")))

    level_changes = lvl_ev & eff & (op == "U") & F.col("s_before") & (F.col("l_before_v") != F.col("limg"))
    one_row = ~F.col("s_first")
    items = F.array(
        # salary insert: the new row's group
        act(sal_ev & (op == "I"), 1, "write", "group", _key(new_s, lvl_now)),
        # salary update: old group deleted and rewritten, then the new group
        act(sal_ev & eff & one_row & (op == "U"), 0, "delete", "group", _key(old_s, lvl_now)),
        act(sal_ev & eff & one_row & (op == "U"), 1, "write", "group", _key(old_s, lvl_now)),
        act(sal_ev & eff & (op == "U"), 2, "write", "group", _key(new_s, lvl_now)),
        # salary delete: old group deleted and rewritten from what remains
        act(sal_ev & eff & one_row & (op == "D"), 0, "delete", "group", _key(old_s, lvl_now)),
        act(sal_ev & eff & one_row & (op == "D"), 1, "write", "group", _key(old_s, lvl_now)),
        # level insert with a salary: cohort mean stored under the new level
        act(lvl_ev & (op == "I") & F.col("s_before"), 1, "write", "cohort", _key(cohort_now, F.col("limg"))),
        # level update that changes the level: cohort mean under both levels
        act(level_changes, 0, "delete", "cohort", _key(cohort_now, F.col("l_before_v"))),
        act(level_changes, 1, "write", "cohort", _key(cohort_now, F.col("l_before_v"))),
        act(level_changes, 2, "write", "cohort", _key(cohort_now, F.col("limg"))),
        # level delete: the real group goes, a NULL-keyed row is stored
        act(lvl_ev & eff & (op == "D"), 0, "delete", "group", _key(cohort_now, F.col("l_before_v"))),
        act(lvl_ev & eff & (op == "D"), 1, "write", "none", _key(null_img, F.col("l_before_v"))),
    )
    actions = ev.select("seq", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("a")).select(
        "seq", "a.ord", "a.action", "a.kind", *[F.col(f"a.key.{k}").alias(k) for k in GROUP_KEY]
    )
    # The first update or delete of an id rewrites the groups of all its initial rows.
    replaced = ev.where(sal_ev & eff & F.col("s_first") & op.isin("U", "D")).select("seq", "id", lvl_now.alias("level"))
    rewritten = replaced.join(initial_salaries, "id").select(
        "seq", F.lit(1).alias("ord"), F.lit("write").alias("action"), F.lit("group").alias("kind"), *GROUP_KEY
    )
    return actions.unionByName(rewritten)


def _salary_rows(ev: DataFrame, initial_salaries: DataFrame, image: str, first: Column, sign: int, *others: Column) -> DataFrame:
    """The id's salary rows at each event, summed per cohort: the initial ones or the image."""
    rows = ev.select("seq", "id", F.col(image).alias("img"), first.alias("first"), *others)
    known = initial_salaries.withColumnsRenamed({c: f"i_{c}" for c in initial_salaries.columns})
    rows = rows.join(known, F.col("first") & (F.col("id") == F.col("i_id")), "left")
    pay = F.col("img.salary_in_usd")
    own = {
        **{c: F.col(f"img.{c}") for c in COHORT_KEY},
        "sum_salary": F.coalesce(pay, F.lit(0)).cast("decimal(38,0)"),
        "n_salaries": pay.isNotNull().cast("long"),
        "n_rows": F.lit(1).cast("long"),
    }
    either = {c: F.when(F.col("first"), F.col(f"i_{c}")).otherwise(value) for c, value in own.items()}
    either |= {c: either[c] * F.lit(sign) for c in ("sum_salary", "n_salaries", "n_rows")}
    kept = [c for c in rows.columns if c not in known.columns and c not in ("img", "first")]
    return rows.select(*kept, *[value.alias(c) for c, value in either.items()])


def _pair_deltas(ev: DataFrame, initial_salaries: DataFrame, initial_levels: DataFrame) -> DataFrame:
    """Contribution changes per event: minus the old pairs, plus the new ones."""
    changed_s, changed_l = F.col("eff") & (F.col("feed") == "s"), F.col("eff") & (F.col("feed") == "l")
    s_first, l_first = F.col("s_first"), F.col("l_first")
    old = _salary_rows(
        ev.where(F.col("eff") & F.col("s_before") & F.col("l_before")), initial_salaries, "s_img_before", s_first, -1,
        F.col("l_before_v").alias("own_level"), l_first.alias("all_levels"),
    )
    new = _salary_rows(
        ev.where(F.col("eff") & F.col("s_after") & F.col("l_after")), initial_salaries, "s_img_after", s_first & ~changed_s, 1,
        F.col("l_after_v").alias("own_level"), (l_first & ~changed_l).alias("all_levels"),
    )
    levels = initial_levels.toDF("l_id", "l_level", "n_levels")
    rows = old.unionByName(new).join(levels, F.col("all_levels") & (F.col("id") == F.col("l_id")), "left")
    times = F.coalesce("n_levels", F.lit(1))
    return rows.select(
        "seq", *COHORT_KEY, F.when(F.col("all_levels"), F.col("l_level")).otherwise(F.col("own_level")).alias("level"),
        (F.col("sum_salary") * times).cast("decimal(38,0)").alias("sum_salary"),
        (F.col("n_salaries") * times).alias("n_salaries"), (F.col("n_rows") * times).alias("n_pairs"),
    ).where(no_null(GROUP_KEY))


def _cohort_deltas(ev: DataFrame, initial_salaries: DataFrame) -> DataFrame:
    """Salary-row changes per event for cohort means."""
    changed = ev.where((F.col("feed") == "s") & F.col("eff"))
    old = _salary_rows(changed.where("s_before"), initial_salaries, "s_img_before", F.col("s_first"), -1)
    new = _salary_rows(changed.where("s_after"), initial_salaries, "s_img_after", F.lit(False), 1)
    # One row per cohort and event keeps the order of the running sums defined.
    return old.unionByName(new).where(no_null(COHORT_KEY)).groupBy("seq", *COHORT_KEY).agg(
        F.sum("sum_salary").cast("decimal(38,0)").alias("sum_salary"), F.sum("n_salaries").alias("n_salaries")
    )


def trigger_replay(
    salaries: DataFrame,
    levels: DataFrame,
    salary_changes: DataFrame,
    level_changes: DataFrame,
    block_size: int = DEFAULT_BLOCK,
    work_dir: str | None = None,
) -> DataFrame:
    """The summary as row-by-row triggers leave it after both feeds.

    Starts from the summary of the initial tables.  NULL-keyed rows appear once
    per write that stored them.  `block_size` is the seq range one task scans
    for a single id or cohort; `work_dir`, a shared folder, holds the per-event
    timelines between the steps.
    """
    events = _events(salary_changes, level_changes)
    if work_dir:
        events = write_table(events, f"{work_dir}/events")
    initial_salaries, initial_levels = _initial_rows(salaries, levels, events)
    if work_dir:
        # Few rows, read by every step below, from tables that are costly to search.
        initial_salaries = write_table(initial_salaries, f"{work_dir}/initial_salaries")
        initial_levels = write_table(initial_levels, f"{work_dir}/initial_levels")
    ev = _timelines(events, initial_salaries, initial_levels, block_size)
    initial_salaries = initial_salaries.drop("least")
    if work_dir:
        # The timelines feed three consumers; written once, they are neither
        # recomputed nor lost with an executor.
        ev = write_table(ev, f"{work_dir}/timelines")
    actions = _actions(ev, initial_salaries)
    base = level_summary_state(salaries, levels)

    keyed = actions.where(no_null(GROUP_KEY))
    last = keyed.groupBy(*GROUP_KEY).agg(
        F.max(F.struct("seq", "ord", "action", "kind")).alias("l")
    ).select(*GROUP_KEY, "l.seq", "l.action", "l.kind")
    writes = last.where(F.col("action") == "write")

    # Group means at the write's seq: initial state plus deltas up to it (one
    # target seq per key, so the join never fans out).
    g_need = writes.where(F.col("kind") == "group").select(*GROUP_KEY, F.col("seq").alias("at"))
    deltas = _pair_deltas(ev, initial_salaries, initial_levels)
    g_delta = (
        deltas.join(g_need, GROUP_KEY, "inner")
        .where(F.col("seq") <= F.col("at"))
        .groupBy(*GROUP_KEY)
        .agg(*[F.sum(c).alias(c) for c in ["sum_salary", "n_salaries", "n_pairs"]])
    )
    g_vals = (
        g_need.join(base, GROUP_KEY, "left")
        .join(g_delta.withColumnsRenamed({c: f"d_{c}" for c in ["sum_salary", "n_salaries", "n_pairs"]}), GROUP_KEY, "left")
        .select(
            *GROUP_KEY,
            (F.coalesce("sum_salary", F.lit(0)) + F.coalesce("d_sum_salary", F.lit(0))).alias("sum_salary"),
            (F.coalesce("n_salaries", F.lit(0)) + F.coalesce("d_n_salaries", F.lit(0))).alias("n_salaries"),
        )
        .select(*GROUP_KEY, mean_column().alias("salary_in_usd"))
    )

    # Cohort means at each needed seq: running sums per cohort, read at the need.
    c_need_keyed = writes.where(F.col("kind") == "cohort").select(*GROUP_KEY, "seq")
    loose_writes = actions.where(~no_null(GROUP_KEY) & (F.col("action") == "write"))
    c_need_loose = loose_writes.where(F.col("kind") == "cohort").select(*GROUP_KEY, "seq")
    needs = c_need_keyed.withColumn("loose", F.lit(False)).unionByName(c_need_loose.withColumn("loose", F.lit(True)))
    cohort_base = (
        salaries.where(no_null(COHORT_KEY))
        .groupBy(*COHORT_KEY)
        .agg(F.sum(F.col("salary_in_usd").cast("decimal(38,0)")).alias("b_sum"), F.count("salary_in_usd").alias("b_n"))
    )
    c_deltas = _cohort_deltas(ev, initial_salaries).select(
        *COHORT_KEY, "seq", F.lit(0).alias("ord"), "sum_salary", "n_salaries",
        F.lit(None).cast("string").alias("level"), F.lit(None).cast("boolean").alias("loose"),
    )
    c_marks = needs.where(no_null(COHORT_KEY)).select(
        *COHORT_KEY, "seq", F.lit(1).alias("ord"), F.lit(0).cast("decimal(38,0)").alias("sum_salary"),
        F.lit(0).cast("long").alias("n_salaries"), "level", "loose",
    )
    c_vals = (
        running_sum(
            c_deltas.unionByName(c_marks), COHORT_KEY, ["seq", "ord"], {"rs": "sum_salary", "rn": "n_salaries"},
            block_size,
        )
        .where(F.col("ord") == 1)
        .join(cohort_base, COHORT_KEY, "left")
        .select(
            *COHORT_KEY, "level", "seq", "loose",
            F.try_divide(
                (F.coalesce("b_sum", F.lit(0)) + F.col("rs")).cast("double"), F.coalesce("b_n", F.lit(0)) + F.col("rn")
            ).alias("salary_in_usd"),
        )
    )
    keyed_cohort = c_vals.where(~F.col("loose")).select(*GROUP_KEY, "salary_in_usd")
    loose_cohort = c_vals.where(F.col("loose")).select(*GROUP_KEY, "salary_in_usd")
    # Loose rows whose cohort has a NULL part, and all other NULL-keyed writes, are NULL.
    loose_null = loose_writes.where((F.col("kind") != "cohort") | ~no_null(COHORT_KEY)).select(
        *GROUP_KEY, F.lit(None).cast("double").alias("salary_in_usd")
    )

    touched = keyed.select(*GROUP_KEY).distinct()
    untouched = base.join(touched, GROUP_KEY, "left_anti").where(F.col("n_pairs") > 0).select(
        *GROUP_KEY, mean_column().alias("salary_in_usd")
    )
    return (
        untouched.unionByName(g_vals)
        .unionByName(keyed_cohort)
        .unionByName(loose_cohort)
        .unionByName(loose_null)
    )
