"""The rotating tip list: which tip each click served, reach, and click sessions.

A person's n-th click serves tip ``n mod N``. Numbering clicks per person
uses the bucketed ordinal of ``sequences``, so the shared kiosk account does
not end up as one giant sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.sequences import hour_bucket, in_order, ordinal

ROTATION = 20  # the app rotates through 20 tips
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
ORDER = ["ts", "event_id"]


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.select("event_id", "ts", "person_id").dropDuplicates(["event_id"])


def numbered_clicks(clicks: DataFrame) -> DataFrame:
    """Distinct clicks with ``n``, their 1-based position in the person's click order."""
    return ordinal(distinct_clicks(clicks), "person_id", ORDER, hour_bucket("ts"), "n")


def tip_rotation(clicks: DataFrame, tips: DataFrame, rotation: int = ROTATION) -> DataFrame:
    """Every distinct click labelled with the tip it served.

    The tip list has a fixed, small size, so it is broadcast.
    """
    numbered = numbered_clicks(clicks).withColumn("tip_index", F.pmod(F.col("n"), F.lit(rotation)).cast("int"))
    return numbered.join(F.broadcast(tips.select("tip_index", "tip")), "tip_index", "left").select(
        "event_id", "person_id", "ts", "n", "tip_index", "tip"
    )


def tip_reach(rotation: DataFrame, tips: DataFrame) -> DataFrame:
    """Clicks and distinct people per tip, every tip listed (zero when never served)."""
    per = rotation.groupBy("tip_index").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("person_id").alias("people")
    )
    return (
        tips.select("tip_index")
        .join(per, "tip_index", "left")
        .select("tip_index", F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("people", F.lit(0)).alias("people"))
    )


def click_sessions(clicks: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of each person's clicks, split where more than the gap passes between clicks.

    Each click learns its position and its neighbours' times in one ordered
    pass; a click starts a session after a long gap and ends one before a
    long gap. Among those boundary clicks, a start's session ends at itself
    or at the next boundary click, and the click count follows from the two
    positions.
    """
    near = in_order(
        distinct_clicks(clicks), "person_id", ORDER, hour_bucket("ts"), values=["ts"], number="n", prev="p", next_="q"
    )

    def gap(a, b):
        return (F.unix_micros(b) - F.unix_micros(a)) > F.lit(gap_micros)

    flagged = near.select(
        "person_id",
        "event_id",
        "ts",
        "n",
        (F.col("p").isNull() | gap(F.col("p.ts"), F.col("ts"))).alias("is_start"),
        (F.col("q").isNull() | gap(F.col("ts"), F.col("q.ts"))).alias("is_end"),
    )
    bounds = flagged.filter(F.col("is_start") | F.col("is_end"))
    paired = in_order(bounds, "person_id", ORDER, hour_bucket("ts"), values=["ts", "n"], next_="nb")
    starts = paired.filter("is_start")
    return starts.select(
        "person_id",
        F.col("ts").alias("session_start"),
        F.when(F.col("is_end"), F.col("ts")).otherwise(F.col("nb.ts")).alias("session_end"),
        F.when(F.col("is_end"), F.lit(1)).otherwise(F.col("nb.n") - F.col("n") + 1).cast("long").alias("clicks"),
    )


def cursor_state(clicks: DataFrame, rotation: int = ROTATION) -> DataFrame:
    """Per person: distinct clicks so far and the tip now shown (the cursor starts at 0)."""
    per = distinct_clicks(clicks).groupBy("person_id").agg(F.count(F.lit(1)).alias("clicks"))
    return per.withColumn("tip_index", F.pmod(F.col("clicks"), F.lit(rotation)).cast("int"))
