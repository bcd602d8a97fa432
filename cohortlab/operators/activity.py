"""Activity across the app's logs: daily active people, retention, BMI percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import bmi, utc_date, utc_week_monday
from cohortlab.operators.intake import accepted_submissions

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _activity(submissions: DataFrame, checkins: DataFrame, tip_clicks: DataFrame) -> DataFrame:
    def part(df: DataFrame, s: int, c: int, t: int) -> DataFrame:
        return df.select(
            utc_date("ts").alias("day"), "person_id", F.lit(s).alias("s"), F.lit(c).alias("c"), F.lit(t).alias("t")
        )

    return part(submissions, 1, 0, 0).unionByName(part(checkins, 0, 1, 0)).unionByName(part(tip_clicks, 0, 0, 1))


def daily_active_people(submissions: DataFrame, checkins: DataFrame, tip_clicks: DataFrame) -> DataFrame:
    """Exact distinct people per UTC day, overall and per log.

    Two plain aggregations (by day and person, then by day) replace four
    distinct counts, so no row is expanded and each stage combines map-side.
    """
    per_person = _activity(submissions, checkins, tip_clicks).groupBy("day", "person_id").agg(
        F.max("s").alias("s"), F.max("c").alias("c"), F.max("t").alias("t")
    )
    return per_person.groupBy("day").agg(
        F.count(F.lit(1)).alias("people"),
        F.sum("s").cast("long").alias("submitters"),
        F.sum("c").cast("long").alias("checkers"),
        F.sum("t").cast("long").alias("clickers"),
    )


def daily_active_people_approx(
    submissions: DataFrame, checkins: DataFrame, tip_clicks: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Distinct people per day from HyperLogLog++ sketches: one shuffle of sketches, no distinct sets."""
    return (
        _activity(submissions, checkins, tip_clicks)
        .groupBy("day")
        .agg(F.approx_count_distinct("person_id", rsd).alias("people"))
        .withColumn("people", F.greatest(F.col("people"), F.lit(1)).cast("long"))
    )


def weekly_retention(submissions: DataFrame, checkins: DataFrame) -> DataFrame:
    """People of each first-submission week who check in 0, 1, 2, ... weeks later."""
    first = submissions.groupBy("person_id").agg(F.min("ts").alias("first_ts")).select(
        "person_id", utc_week_monday("first_ts").alias("cohort_week")
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = checkins.select("person_id", utc_week_monday("ts").alias("week")).distinct()
    joined = weeks.join(first, "person_id", "inner").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    )
    retained = joined.filter(F.col("week_offset") >= 0).groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("retained")
    )
    return retained.join(sizes, "cohort_week", "inner").select("cohort_week", "week_offset", "cohort_size", "retained")


def bmi_quantiles_approx(submissions: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate BMI percentiles per gender over accepted submissions, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) and returns observed values.
    """
    acc = accepted_submissions(submissions).select("gender", bmi("weight", "height").alias("bmi"))
    per = acc.groupBy("gender").agg(
        F.percentile_approx("bmi", list(quantiles), accuracy).alias("values"), F.count(F.lit(1)).alias("n")
    )
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    exploded = per.select("gender", "n", F.posexplode("values").alias("i", "value"))
    return exploded.select("gender", F.element_at(ps, F.col("i") + 1).alias("p"), "value", "n")
