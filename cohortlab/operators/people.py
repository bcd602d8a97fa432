"""One wide row per person across every log the app keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import lower_trim

WIDE_COLUMNS = ["bmi", "obesity_level", "diet", "stress", "stress_done", "habit_done", "has_checkins"]


def person_360(
    metrics: DataFrame, labels: DataFrame, preferences: DataFrame, latest_stress: DataFrame,
    progress: DataFrame, checkins: DataFrame, outcomes: DataFrame, wellness: DataFrame,
) -> DataFrame:
    """Combine per-person facts from six sources with one union and one aggregation.

    Each source contributes at most one row per person with its own columns
    set and the others NULL; a single group-by on person_id (pre-aggregated
    map-side) merges them, instead of a chain of full outer joins that
    would shuffle the growing result again and again.
    """
    def part(df: DataFrame, **cols) -> DataFrame:
        exprs = [F.col("person_id")]
        for c in WIDE_COLUMNS:
            exprs.append((cols[c] if c in cols else F.lit(None)).alias(c))
        return df.select(*exprs)

    typed = {
        "bmi": "double", "obesity_level": "int", "diet": "string", "stress": "int",
        "stress_done": "long", "habit_done": "long", "has_checkins": "boolean",
    }
    parts = [
        part(metrics, bmi=F.col("bmi")),
        part(labels, obesity_level=F.col("obesity_level")),
        part(preferences, diet=lower_trim("diet")),
        part(latest_stress, stress=F.col("latest_stress")),
        part(
            progress,
            stress_done=F.when(F.col("track") == "stress", F.col("days_done")),
            habit_done=F.when(F.col("track") == "habit", F.col("days_done")),
        ),
        part(checkins, has_checkins=F.lit(True)),
        # Presence only: people with outcome or survey rows but no usable label or rating.
        part(outcomes),
        part(wellness),
    ]
    parts = [p.select("person_id", *[F.col(c).cast(t).alias(c) for c, t in typed.items()]) for p in parts]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = union.groupBy("person_id").agg(*[F.max(c).alias(c) for c in WIDE_COLUMNS])
    with_chk = F.col("has_checkins").isNotNull()
    return merged.select(
        "person_id",
        "bmi",
        "obesity_level",
        "diet",
        "stress",
        F.when(with_chk, F.coalesce("stress_done", F.lit(0))).cast("long").alias("stress_done"),
        F.when(with_chk, F.coalesce("habit_done", F.lit(0))).cast("long").alias("habit_done"),
    )
