"""Seven-day program progress from the check-in log.

A box is (person, track, plan day); its state is the ``done`` of its event
with the greatest (ts, event_id), whatever the arrival order. That is a
``max_by`` reduction per box, pre-aggregated on the map side, so replays,
late events and a very active account cost nothing special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import lower_trim

TRACKS = ("stress", "habit")
PLAN_DAYS = 7


def valid_checkins(checkins: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Events on a known track and a plan day 1..days, with the track normalised."""
    return checkins.withColumn("track", lower_trim("track")).filter(
        F.col("track").isin(list(TRACKS)) & F.col("plan_day").between(1, days)
    )


def box_states(checkins: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Current state of every touched box, its last event time and distinct event count."""
    key = F.struct("ts", "event_id")
    return (
        valid_checkins(checkins, days)
        .groupBy("person_id", "track", "plan_day")
        .agg(
            F.max_by("done", key).alias("done"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("event_id").alias("events"),
        )
    )


def progress_summary(boxes: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Days done and completion rate per person and track; untouched boxes are not done."""
    return boxes.groupBy("person_id", "track").agg(F.count_if("done").alias("days_done")).withColumn(
        "completion_rate", F.col("days_done") / F.lit(float(days))
    )


def day_completion(boxes: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Per track and day: participants of the track, how many have that day done, the rate."""
    participants = boxes.select("track", "person_id").distinct().groupBy("track").agg(
        F.count(F.lit(1)).alias("participants")
    )
    done = boxes.filter("done").groupBy("track", "plan_day").agg(F.count(F.lit(1)).alias("done"))
    grid = participants.withColumn("plan_day", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn(
        "plan_day", F.col("plan_day").cast("int")
    )
    out = grid.join(done, ["track", "plan_day"], "left").withColumn("done", F.coalesce("done", F.lit(0)))
    return out.select(
        "track", "plan_day", "participants", "done", (F.col("done") / F.col("participants")).alias("rate")
    )


def _bit(day: Column) -> Column:
    return F.pow(F.lit(2), day - F.lit(1)).cast("int")


def streaks(boxes: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Longest run of consecutive done days and the first day not done, per person and track.

    The done days are folded into a bit mask per (person, track); the runs
    are then read from the mask inside the row.
    """
    masks = boxes.groupBy("person_id", "track").agg(
        F.bit_or(F.when(F.col("done"), _bit(F.col("plan_day"))).otherwise(F.lit(0))).alias("mask")
    )

    def is_done(d: Column) -> Column:
        return F.col("mask").bitwiseAND(_bit(d)) != 0

    flags = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: is_done(d).cast("int"))
    # Run length ending at each day, accumulated left to right.
    runs = F.aggregate(
        flags,
        F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best")),
        lambda acc, f: F.struct(
            F.when(f == 1, acc["cur"] + 1).otherwise(F.lit(0)).alias("cur"),
            F.greatest(acc["best"], F.when(f == 1, acc["cur"] + 1).otherwise(F.lit(0))).alias("best"),
        ),
    )
    first_missing = F.array_min(F.filter(F.sequence(F.lit(1), F.lit(days)), lambda d: ~is_done(d)))
    return masks.select(
        "person_id",
        "track",
        runs["best"].cast("int").alias("longest_streak"),
        first_missing.cast("int").alias("first_incomplete_day"),
    )


# Engagement bands by number of distinct tip clicks: lower bound and label.
CLICK_BANDS = ((0, "0"), (1, "1-4"), (5, "5-19"), (20, "20+"))


def progress_by_tip_engagement(progress: DataFrame, clicks_per_person: DataFrame) -> DataFrame:
    """Mean program completion per track by how many tips the person has read (people with check-ins)."""
    j = progress.join(clicks_per_person, "person_id", "left").withColumn("clicks", F.coalesce("clicks", F.lit(0)))
    ordered = sorted(CLICK_BANDS, reverse=True)
    band = F.when(F.col("clicks") >= ordered[0][0], F.lit(ordered[0][1]))
    for lo, label in ordered[1:]:
        band = band.when(F.col("clicks") >= lo, F.lit(label))
    return j.groupBy(band.alias("engagement"), "track").agg(
        F.count(F.lit(1)).alias("people"), F.avg("completion_rate").alias("mean_completion")
    )
