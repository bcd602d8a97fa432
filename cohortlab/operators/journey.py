"""How far people get through the app, from their profile to a finished program."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import utc_hour, whole_days_between

STAGES = ("profile", "survey", "plan", "start", "finish")


def with_next(people: DataFrame, events: DataFrame, since: str, name: str) -> DataFrame:
    """Add as ``name`` the time of each person's first event that is not before their ``since``.

    ``events`` has person_id and at. The event lies in the hour of ``since`` or
    opens a later hour. So a person's events are reduced to one per hour before
    they meet that person's row, however many there are.
    """
    times = people.columns
    per_hour = events.groupBy("person_id", utc_hour("at").alias("hour")).agg(F.min("at").alias("first"))
    later = people.join(per_hour.drop("hour"), "person_id", "left").groupBy(*times).agg(
        F.min(F.when(F.col("first") >= F.col(since), F.col("first"))).alias("_later")
    )
    same_hour = events.select("person_id", utc_hour("at").alias("_hour"), "at")
    return (
        later.withColumn("_hour", utc_hour(since))
        .join(same_hour, ["person_id", "_hour"], "left")
        .groupBy(*times, "_later")
        .agg(F.min(F.when(F.col("at") >= F.col(since), F.col("at"))).alias("_same"))
        .select(*times, F.least("_same", "_later").alias(name))
    )


def journey(profiles: DataFrame, surveys: DataFrame, plans: DataFrame, starts: DataFrame, finished: DataFrame) -> DataFrame:
    """Per stage: people who reach it, their share of those at the stage before, and the median of whole days since then.

    The first four have person_id and at, one row per event; ``finished``
    has the people who completed a program. Nobody reaches a stage without the
    one before it.
    """
    people = profiles.groupBy("person_id").agg(F.min("at").alias("profile"))
    for before, stage, events in zip(STAGES, STAGES[1:], (surveys, plans, starts)):
        people = with_next(people, events, before, stage)
    done = finished.select("person_id", F.lit(True).alias("finish")).distinct()
    people = people.join(done, "person_id", "left").withColumn("finish", F.when(F.col("start").isNotNull(), F.col("finish")))

    counts = [F.count(s).alias(s) for s in STAGES]
    medians = [
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d_{0})".format(s)).alias(f"d_{s}") for s in STAGES[1:4]
    ]
    days = {f"d_{s}": whole_days_between(before, s) for before, s in zip(STAGES, STAGES[1:4])}
    total = people.withColumns(days).agg(*counts, *medians)
    rows = []
    for i, s in enumerate(STAGES):
        rows.append(
            F.struct(
                F.lit(i + 1).alias("stage"),
                F.lit(s).alias("name"),
                F.col(s).alias("people"),
                (F.try_divide(F.col(s), F.col(STAGES[i - 1])) if i else F.lit(None).cast("double")).alias("share"),
                (F.col(f"d_{s}") if s in STAGES[1:4] else F.lit(None)).cast("int").alias("median_days"),
            )
        )
    return total.select(F.inline(F.array(*rows)))
