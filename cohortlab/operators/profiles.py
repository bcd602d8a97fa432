"""Profiles from the submission log: current state, history, metrics and feed health.

Per-person "latest" and "first" are reductions (``max_by``/``min_by`` over a
``(ts, event_id)`` key) rather than sorted windows: they combine on the map
side, so the shared kiosk account costs no more than anyone else. History
needs neighbouring rows; for the busiest accounts it uses the bucketed helpers
of ``sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    BMI_BANDS,
    MICROS_PER_HOUR,
    band_of,
    bmi,
    bmi_band,
    one_decimal,
    share,
    utc_date,
    utc_month,
    whole_days_between,
    whole_seconds_between,
)
from cohortlab.operators.intake import accepted_submissions, check_submissions, complete_for_overview, fill_defaults
from cohortlab.operators.sequences import hour_bucket, with_neighbours
from cohortlab.schema import FORM_COLUMNS

ORDER_KEY = ("ts", "event_id")
BUSY = 100_000  # rows of one person that a task can put in order at ease


def latest_by_person(df: DataFrame, columns: list[str], count_name: str | None = None) -> DataFrame:
    """Per person, ``columns`` of the row with the greatest (ts, event_id)."""
    aggs = [F.max_by(F.struct(*columns), F.struct(*ORDER_KEY)).alias("_r")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy("person_id").agg(*aggs)
    extra = [count_name] if count_name else []
    return out.select("person_id", *extra, *[F.col(f"_r.{c}").alias(c) for c in columns])


def current_profiles(submissions: DataFrame, counted: bool = True) -> DataFrame:
    """Each person's newest accepted submission, all 18 fields together.

    The newest is by submit time ``ts`` (then ``event_id``), never arrival
    time, so a late, older submission does not replace a newer one.
    ``n_accepted`` counts distinct accepted events. Only that count needs
    re-sent copies merged, so without ``counted`` the log is shuffled once.
    """
    accepted = accepted_submissions(submissions, distinct=counted)
    latest = latest_by_person(accepted, ["event_id", "ts", *FORM_COLUMNS], count_name="n_accepted" if counted else None)
    return latest.select("person_id", "event_id", "ts", *(["n_accepted"] if counted else []), *FORM_COLUMNS)


def body_metrics(profiles: DataFrame) -> DataFrame:
    """Current BMI, signed kilograms to the goal (negative is a loss) and BMI at the goal."""
    return profiles.select(
        "person_id",
        bmi("weight", "height").alias("bmi"),
        (F.col("desired_weight") - F.col("weight")).alias("mass_change"),
        bmi("desired_weight", "height").alias("projected_bmi"),
    )


def goal_overview(profiles: DataFrame) -> DataFrame:
    """The overview card: a headline and three one-decimal labels per person.

    The change label shows ``-(weight - desired_weight)``, so equal weights
    read ``-0.0 kg`` as on the dashboard. The headline is NULL when gender or
    age is missing; the metrics are still shown.
    """
    p = complete_for_overview(profiles)
    headline = F.concat(
        F.col("gender"), F.lit(", "), F.col("age").cast("string"), F.lit(" yrs | Goal: "), F.col("goal")
    )
    return p.select(
        "person_id",
        F.when(F.col("gender").isNotNull() & F.col("age").isNotNull(), headline).alias("headline"),
        one_decimal(bmi("weight", "height")).alias("bmi_label"),
        F.concat(one_decimal(-(F.col("weight") - F.col("desired_weight"))), F.lit(" kg")).alias("change_label"),
        one_decimal(bmi("desired_weight", "height")).alias("projected_label"),
    )


def bmi_bands(profiles: DataFrame, bands=BMI_BANDS) -> DataFrame:
    """Adult BMI band from unrounded BMI; NULL under 18."""
    b = bmi("weight", "height")
    return profiles.select("person_id", "age", b.alias("bmi"), band_of(b, bands, F.col("age")).alias("band"))


def contradictory_goals(profiles: DataFrame) -> DataFrame:
    """Profiles whose goal points away from their desired weight."""
    lose_up = (F.col("goal") == "Lose Weight") & (F.col("desired_weight") > F.col("weight"))
    gain_down = (F.col("goal") == "Gain Muscle") & (F.col("desired_weight") < F.col("weight"))
    return profiles.filter(lose_up | gain_down).select("person_id", "goal", "weight", "desired_weight")


def first_and_last(accepted: DataFrame, columns: list[str]) -> DataFrame:
    """Per person, ``columns`` of the first and last accepted rows and their count."""
    key = F.struct(*ORDER_KEY)
    v = F.struct(*columns)
    return accepted.groupBy("person_id").agg(
        F.min_by(v, key).alias("first"), F.max_by(v, key).alias("last"), F.count(F.lit(1)).alias("n")
    )


def weight_change_since_first(submissions: DataFrame) -> DataFrame:
    fl = first_and_last(accepted_submissions(submissions), ["weight", "ts"])
    return fl.select(
        "person_id",
        F.col("first.weight").alias("first_weight"),
        F.col("last.weight").alias("last_weight"),
        (F.col("last.weight") - F.col("first.weight")).alias("change_kg"),
        whole_days_between("first.ts", "last.ts").alias("days"),
        "n",
    )


def bmi_band_transitions(submissions: DataFrame) -> DataFrame:
    """People moving from the band of their first accepted submission to their last one's."""
    fl = first_and_last(accepted_submissions(submissions), ["age", "height", "weight"])
    adults = fl.filter((F.col("first.age") >= 18) & (F.col("last.age") >= 18))
    return adults.groupBy(
        bmi_band(bmi("first.weight", "first.height")).alias("from_band"),
        bmi_band(bmi("last.weight", "last.height")).alias("to_band"),
    ).agg(F.count(F.lit(1)).alias("people"))


def monthly_bmi_trend(submissions: DataFrame) -> DataFrame:
    acc = accepted_submissions(submissions).withColumn("bmi", bmi("weight", "height"))
    return acc.groupBy(utc_month("ts").alias("month"), "gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("bmi").alias("avg_bmi"),
        F.stddev_samp("bmi").alias("stddev_bmi"),
        F.min("bmi").alias("min_bmi"),
        F.max("bmi").alias("max_bmi"),
    )


def goal_mix_monthly(submissions: DataFrame) -> DataFrame:
    """Goal shares among people active in a month, by each person's last word that month."""
    acc = accepted_submissions(submissions, distinct=False).withColumn("month", utc_month("ts"))
    last = acc.groupBy("month", "person_id").agg(F.max_by("goal", F.struct(*ORDER_KEY)).alias("goal"))
    counts = last.groupBy("month", "goal").agg(F.count(F.lit(1)).alias("people"))
    return counts.withColumn("share", share(F.col("people"), F.sum("people").over(Window.partitionBy("month"))))


def _late(received: str = "received_at", ts: str = "ts"):
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(ts))) > F.lit(MICROS_PER_HOUR)


def person_submission_activity(submissions: DataFrame) -> DataFrame:
    events = (
        check_submissions(submissions)
        .select("event_id", "person_id", "ts", "received_at", "accepted")
        .dropDuplicates(["event_id"])
    )
    return events.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(_late()).alias("late"),
    )


def replay_and_late_report(submissions: DataFrame) -> DataFrame:
    """Per arrival day: stored rows, distinct events first received, re-sends and late arrivals."""
    rows = submissions.groupBy(utc_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    events = submissions.groupBy("event_id").agg(
        F.min("received_at").alias("received_at"), F.min("ts").alias("ts")
    )
    per_day = events.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_late()).alias("late"),
        F.max(whole_seconds_between("ts", "received_at")).alias("max_delay_s"),
    )
    return rows.join(per_day, "day", "left").select(
        "day",
        "rows",
        F.coalesce("events", F.lit(0)).alias("events"),
        (F.col("rows") - F.coalesce("events", F.lit(0))).alias("resent"),
        F.coalesce("late", F.lit(0)).alias("late"),
        "max_delay_s",
    )


def rejection_reasons_daily(submissions: DataFrame) -> DataFrame:
    """Per arrival day and failing field: how many events failed it, beside the day's totals."""
    verdicts = (
        check_submissions(submissions)
        .select("event_id", "received_at", "accepted", "violations")
        .dropDuplicates(["event_id"])
        .withColumn("day", utc_date("received_at"))
    )
    totals = verdicts.groupBy("day").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    failures = (
        verdicts.filter(~F.col("accepted"))
        .select("day", F.explode("violations").alias("field"))
        .groupBy("day", "field")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return failures.join(totals, "day", "inner").select("day", "field", "received", "accepted", "rejected", "failures")


def complete_profiles(submissions: DataFrame) -> DataFrame:
    cols = ["event_id", "person_id", "ts", "goal", "desired_weight", "height", "weight"]
    return complete_for_overview(submissions.select(*cols)).dropDuplicates(["event_id"])


def profile_defaults(submissions: DataFrame, zero_as_missing: bool = False) -> DataFrame:
    events = submissions.select("event_id", "person_id", *FORM_COLUMNS).dropDuplicates(["event_id"])
    return fill_defaults(events, zero_as_missing=zero_as_missing)


def profile_history(submissions: DataFrame, busy: int = BUSY) -> DataFrame:
    """Versions of each person's profile as validity intervals (type-2 history).

    A version starts at an accepted submission whose 18 fields differ from the
    person's previous accepted one; consecutive identical submissions, re-sent
    copies among them, merge into the earlier version. ``valid_to`` is the next
    version's start.

    Rows are shuffled once, by person. Only accounts with more than ``busy``
    rows, too many for one task, are put in order by time buckets.
    """
    accepted = accepted_submissions(submissions, distinct=False).drop("received_at").dropna(subset=["person_id", "ts"])
    crowded = F.broadcast(accepted.groupBy("person_id").count().where(F.col("count") > busy).select("person_id"))
    own = Window.partitionBy("person_id").orderBy(*ORDER_KEY)
    form = F.struct(*FORM_COLUMNS)

    def changed(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(form)).drop("_prev")

    few = changed(accepted.join(crowded, "person_id", "left_anti").withColumn("_prev", F.lag(form).over(own)))
    few = few.withColumn("_next", F.lead(F.struct("ts")).over(own))
    many = accepted.join(crowded, "person_id", "left_semi")
    many = changed(with_neighbours(many, "person_id", list(ORDER_KEY), hour_bucket("ts"), FORM_COLUMNS, prev="_prev", next_=None))
    many = with_neighbours(many, "person_id", list(ORDER_KEY), hour_bucket("ts"), ["ts"], prev=None, next_="_next")
    return few.unionByName(many).select(
        "person_id",
        "event_id",
        F.col("ts").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        *FORM_COLUMNS,
    )


def weight_trend(submissions: DataFrame) -> DataFrame:
    """Least-squares weight slope (kg per week) per person over accepted submissions.

    ``regr_slope`` is an algebraic aggregate (sums of x, y, xy, xx), so it
    combines map-side like a count and needs no per-person sort.
    """
    acc = accepted_submissions(submissions).withColumn(
        "weeks", F.unix_micros("ts") / F.lit(7 * 86_400 * 1_000_000)
    )
    per = acc.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("weight", "weeks").alias("kg_per_week"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per.withColumn("kg_per_week", F.when(F.col("n") >= 2, F.col("kg_per_week")))


def repair_effect(submissions: DataFrame) -> DataFrame:
    """Per form field: submissions whose value repair changes, and how many of those repair rescues.

    A rescued submission is rejected as stored but accepted once repaired.
    """
    from cohortlab.operators.intake import repair_fields, violations_of

    events = submissions.select("event_id", *FORM_COLUMNS).dropDuplicates(["event_id"])
    raw = events.withColumns({f"_raw_{c}": F.col(c) for c in FORM_COLUMNS}).withColumn("_v0", violations_of())
    fixed = repair_fields(raw).withColumn("_rescued", (F.size("_v0") > 0) & (F.size(violations_of()) == 0))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_raw_{c}")), F.lit(c)) for c in FORM_COLUMNS])
    )
    per_field = fixed.select(F.explode(changed).alias("field"), "_rescued").groupBy("field").agg(
        F.count(F.lit(1)).alias("changed"), F.count_if("_rescued").alias("rescued")
    )
    return per_field


def goal_attainment(profiles: DataFrame, tolerance_kg: float = 1.0) -> DataFrame:
    """Per gender and decade of age: people whose current weight is within ``tolerance_kg`` of their goal."""
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    near = F.abs(F.col("weight") - F.col("desired_weight")) <= F.lit(tolerance_kg)
    return profiles.groupBy("gender", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if(near).alias("attained")
    ).withColumn("share", F.col("attained") / F.col("people"))


def time_to_goal(submissions: DataFrame) -> DataFrame:
    """Per goal and day on which someone reaches the desired weight: how many were still on the way, and what share remains.

    A person's first accepted submission sets the goal and the target; people who start at it are left out. Those who
    have not reached it count as long as they are followed (the Kaplan-Meier estimate). The window runs over counts per
    day only.
    """
    accepted = accepted_submissions(submissions, distinct=False).select("person_id", *ORDER_KEY, "weight", "goal", "desired_weight")
    first = accepted.groupBy("person_id").agg(F.min_by(F.struct("ts", "weight", "goal", "desired_weight"), F.struct(*ORDER_KEY)).alias("first"))
    target, start = F.col("first.desired_weight"), F.col("first.weight")
    there = F.when(start < target, F.col("weight") >= target).otherwise(F.col("weight") <= target)
    people = accepted.select("person_id", "ts", "weight").join(first.where(start != target), "person_id").groupBy("person_id").agg(
        F.any_value("first.goal").alias("goal"),
        F.any_value("first.ts").alias("start"),
        F.min(F.when(there, F.col("ts"))).alias("reached"),
        F.max("ts").alias("last"),
    )
    day = whole_days_between("start", F.coalesce("reached", "last"))
    days = people.groupBy("goal", day.alias("day")).agg(F.count(F.lit(1)).alias("people"), F.count("reached").alias("reached"))
    by_day = Window.partitionBy("goal").orderBy("day")
    at_risk = F.sum("people").over(Window.partitionBy("goal").orderBy(F.desc("day")))
    steps = days.withColumn("at_risk", at_risk).where("reached > 0")
    remaining = F.product(1 - F.col("reached") / F.col("at_risk")).over(by_day)
    return steps.select("goal", "day", "at_risk", "reached", remaining.alias("remaining"))
