"""Weight forecasts under lifestyle scenarios.

Model: each person starts in energy balance; resting energy rises 10 kcal a
day per kilogram, scaled by an activity factor ``p = 1.2 + 0.1 * faf``, and a
kilogram stores 7,700 kcal. A scenario shifts the daily balance by
``net = intake_delta_kcal - exercise_kcal + sleep_delta_h * kcal_per_sleep_h``
and the weight follows ``w(d+1) = w(d) + (net - 10 p (w(d) - w(0))) / 7700``.

The 31-day path is computed inside each row with ``aggregate`` over a day
sequence (the same recurrence, step by step), for all scenarios at once, so
forecasting, comparing and ranking scenarios needs no shuffle: everything a
person's forecast needs is on that person's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import MICROS_PER_HOUR, bmi_band, whole_days_between
from cohortlab.operators.quantiles import middle_values

# Scenarios: name, intake_delta_kcal, exercise_kcal, sleep_delta_h, kcal_per_sleep_h.
SCENARIOS: tuple[tuple[str, float, float, float, float], ...] = (
    ("baseline", 0, 0, 0, 0),
    ("diet", -500, 0, 0, 0),
    ("exercise", 0, 300, 0, 0),
    ("combined", -300, 200, 1, -50),
    ("surplus", 400, 100, 0, 0),
)
HORIZON_DAYS = 30
KCAL_PER_KG = 7700.0
KCAL_PER_KG_DAY = 10.0


def _scenario_array(scenarios) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("scenario"),
                F.lit(float(intake)).alias("intake"),
                F.lit(float(exercise)).alias("exercise"),
                F.lit(float(sleep)).alias("sleep"),
                F.lit(float(kcal_sleep)).alias("kcal_sleep"),
            )
            for name, intake, exercise, sleep, kcal_sleep in scenarios
        ]
    )


def _path(w0: Column, p: Column, net: Column, days: int) -> Column:
    def step(acc, _d):
        w = F.element_at(acc, -1)
        return F.concat(acc, F.array(w + (net - F.lit(KCAL_PER_KG_DAY) * p * (w - w0)) / F.lit(KCAL_PER_KG)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(days)), F.array(w0), step)


def weight_after(w0: Column, faf: Column, net: Column, days: Column) -> Column:
    """The weight that the recurrence reaches after ``days`` days, without the days in between."""
    pull = F.lit(KCAL_PER_KG_DAY) * (F.lit(1.2) + F.lit(0.1) * faf)
    return w0 + net / pull * (F.lit(1.0) - F.pow(F.lit(1.0) - pull / F.lit(KCAL_PER_KG), days))


def daily_balance(scenario: tuple) -> float:
    """The kcal a day by which a scenario shifts the balance."""
    _, intake, exercise, sleep, kcal_sleep = scenario
    return float(intake - exercise + sleep * kcal_sleep)


def scenario_paths(profiles: DataFrame, scenarios=SCENARIOS, days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``paths``: per scenario, the weights of days 0..days."""
    p = F.lit(1.2) + F.lit(0.1) * F.col("faf")
    w0 = F.col("weight")

    def one(s):
        net = s["intake"] - s["exercise"] + s["sleep"] * s["kcal_sleep"]
        return F.struct(s["scenario"].alias("scenario"), _path(w0, p, net, days).alias("weights"))

    return profiles.withColumn("paths", F.transform(_scenario_array(scenarios), one))


def _bmi(w: Column) -> Column:
    m = F.col("height") / F.lit(100.0)
    return F.try_divide(w, m * m)


def weight_projection(profiles: DataFrame, scenarios=SCENARIOS, days: int = HORIZON_DAYS) -> DataFrame:
    """One row per person, scenario and day: weight and BMI."""
    paths = scenario_paths(profiles.select("person_id", "weight", "height", "faf"), scenarios, days)
    per_scenario = paths.select("person_id", "height", F.explode("paths").alias("s"))
    per_day = per_scenario.select("person_id", "height", "s.scenario", F.posexplode("s.weights").alias("day", "weight"))
    return per_day.select("person_id", "scenario", F.col("day").cast("int").alias("day"), "weight", _bmi(F.col("weight")).alias("bmi"))


def _reach_day(weights: Column, w0: Column, desired: Column, days: int) -> Column:
    """First day at or beyond the desired weight, in the direction from w0 to it."""
    def reached(d):
        w = F.element_at(weights, d + 1)
        return F.when(desired <= w0, w <= desired).otherwise(w >= desired)

    return F.array_min(F.filter(F.sequence(F.lit(0), F.lit(days)), reached))


def scenario_outcomes(profiles: DataFrame, scenarios=SCENARIOS, days: int = HORIZON_DAYS) -> DataFrame:
    """Per person and scenario: final weight, difference from baseline, reach day and rank.

    Ranking sorts the person's small scenario array by (distance to the
    desired weight, scenario name); no window over people is needed.
    """
    cols = ["person_id", "weight", "height", "faf", "desired_weight", "goal", "age"]
    paths = scenario_paths(profiles.select(*cols), scenarios, days)
    desired, w0 = F.col("desired_weight"), F.col("weight")
    summary = F.transform(
        "paths",
        lambda s: F.struct(
            F.abs(F.element_at(s["weights"], days + 1) - desired).alias("dist"),
            s["scenario"].alias("scenario"),
            F.element_at(s["weights"], days + 1).alias("final_weight"),
            _reach_day(s["weights"], w0, desired, days).cast("int").alias("reach_day"),
        ),
    )
    ranked = paths.select(*cols, F.sort_array(summary).alias("ranked"))
    baseline = F.try_element_at(F.filter("ranked", lambda s: s["scenario"] == F.lit("baseline")), F.lit(1))["final_weight"]
    ranked = ranked.withColumn("baseline_final", baseline)
    out = ranked.select(*cols, "baseline_final", F.posexplode("ranked").alias("pos", "r"))
    return out.select(
        *cols,
        F.col("r.scenario").alias("scenario"),
        F.col("r.final_weight").alias("final_weight"),
        (F.col("r.final_weight") - F.col("baseline_final")).alias("vs_baseline"),
        F.col("r.reach_day").alias("reach_day"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def scenario_success_rates(outcomes: DataFrame) -> DataFrame:
    """Per scenario and goal: people, how many reach the desired weight, and the median day."""
    return outcomes.groupBy("scenario", "goal").agg(
        F.count(F.lit(1)).alias("people"),
        F.count("reach_day").alias("reached"),
        (F.count("reach_day") / F.count(F.lit(1))).alias("share"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY reach_day)").cast("int").alias("median_reach_day"),
    )


def projected_bands(profiles: DataFrame, scenarios=SCENARIOS, days: int = HORIZON_DAYS) -> DataFrame:
    """Adults per (scenario, band today, band after ``days``)."""
    adults = profiles.filter(F.col("age") >= 18)
    ends = [
        F.struct(
            F.lit(s[0]).alias("scenario"),
            bmi_band(_bmi(F.col("weight"))).alias("band_now"),
            bmi_band(_bmi(weight_after(F.col("weight"), F.col("faf"), F.lit(daily_balance(s)), F.lit(days)))).alias("band_day30"),
        )
        for s in scenarios
    ]
    per_scenario = adults.select(F.inline(F.array(*ends)))
    return per_scenario.groupBy("scenario", "band_now", "band_day30").agg(F.count(F.lit(1)).alias("people"))


def scenario_fit(outcomes: DataFrame) -> DataFrame:
    """Per goal and scenario: how many people the scenario suits best, and whether it is the one to suggest."""
    fit = outcomes.groupBy("goal", "scenario").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("rank") == 1).alias("ranked_first")
    )
    place = F.row_number().over(Window.partitionBy("goal").orderBy(F.desc("ranked_first"), "scenario"))
    return fit.withColumn("share", F.col("ranked_first") / F.col("people")).withColumn("suggested", place == 1)


def later_weights(submissions: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``outcome``: the person's last submission (ts, event_id, weight) at most ``days`` days after each one.

    It lies either in the hour in which the period ends, or it is the last one
    of the hours before. So rows are ordered within a person's hour only, and a
    person's whole year is compared as one row per hour.
    """
    hour, period = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)), days * 24
    row = F.struct("ts", "event_id", "weight")
    events = submissions.select("*", hour.alias("hour"))
    per_hour = events.groupBy("person_id", "hour").agg(F.max(row).alias("last"))
    recent = Window.partitionBy("person_id").orderBy("hour").rangeBetween(0, period - 1)
    before_end = per_hour.select("person_id", "hour", F.max("last").over(recent).alias("earlier"))

    ends = events.select("*", (F.col("ts") + F.make_dt_interval(days=F.lit(days))).alias("at"), F.lit(True).alias("is_end"))
    seen = events.select("person_id", (F.col("hour") - period).alias("hour"), F.col("ts").alias("at"), row.alias("seen"))
    upto = Window.partitionBy("person_id", "hour").orderBy("at")  # rows at the same time count
    both = ends.unionByName(seen, allowMissingColumns=True)
    both = both.withColumn("in_last_hour", F.max("seen").over(upto)).filter("is_end")
    found = both.join(before_end, ["person_id", "hour"])
    return found.select(*submissions.columns, F.coalesce("in_last_hour", "earlier").alias("outcome"))


def backtest(submissions: DataFrame, scenarios=SCENARIOS, days: int = HORIZON_DAYS) -> DataFrame:
    """Per scenario and goal, how far forecasts lay from the weight that people reported up to ``days`` days later.

    ``submissions`` are accepted ones, each once. Those without a later one at
    least a day on are left out.
    """
    starts = later_weights(submissions.select("person_id", "event_id", "ts", "goal", "weight", "faf"), days)
    starts = starts.withColumn("d", whole_days_between("ts", "outcome.ts")).filter("d > 0")
    errors = F.array(
        *[
            F.struct(
                F.lit(s[0]).alias("scenario"),
                (weight_after(F.col("weight"), F.col("faf"), F.lit(daily_balance(s)), F.col("d")) - F.col("outcome.weight")).alias("error"),
            )
            for s in scenarios
        ]
    )
    starts = starts.select("goal", errors.alias("errors"))
    nearest = F.array_min(F.transform("errors", lambda e: F.struct(F.abs(e["error"]).alias("size"), e["scenario"].alias("scenario"))))
    rows = starts.select("goal", nearest["scenario"].alias("nearest"), F.inline("errors")).select(
        F.struct("scenario", "goal").alias("kind"), "error", F.abs("error").alias("size"), (F.col("nearest") == F.col("scenario")).alias("is_nearest")
    )
    stats = rows.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("error").alias("mean_error"),
        F.avg("size").alias("mean_abs_error"),
        F.count_if("is_nearest").alias("closest"),
    )
    return stats.join(middle_values(rows, "kind", "size"), "kind").select(
        "kind.*", "n", "mean_error", "mean_abs_error", F.col("lower").alias("median_abs_error"), "closest"
    )
