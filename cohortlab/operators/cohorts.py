"""Labelled study data and cohort questions over it.

Distributions aggregate first and only then window over the (small) grouped
result, so a huge cohort such as one gender never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import bmi, bmi_band, in_range, share
from cohortlab.operators.intake import clean_attributes, single_row_people
from cohortlab.operators.quantiles import middle_values
from cohortlab.schema import FIELD_BY_NAME, MTRANS_ALIASES, STUDY_COLUMNS

# Habits compared with the cohort, each with the range in which a value counts.
HABITS = ("fcvc", "ncp", "ch2o", "faf", "tue")


def current_labels(outcomes: DataFrame) -> DataFrame:
    """The current obesity level per person.

    Among rows with a level, the greatest ``recorded_at`` wins; equal times
    with different levels take the higher level. ``max_by`` over a
    (recorded_at, level) key is a map-side pre-aggregated reduction, so a
    person with many rows does not need a sort.
    """
    return (
        outcomes.filter(F.col("obesity_level").isNotNull())
        .groupBy("person_id")
        .agg(F.max_by("obesity_level", F.struct("recorded_at", "obesity_level")).alias("obesity_level"))
    )


def labelled_profiles(cleaned: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cleaned study rows of people with a single consistent row, with their current label."""
    return single_row_people(cleaned).join(current_labels(outcomes), "person_id", "inner")


def study_table(attributes: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean rows of people with a single consistent row, with their current level and the day it was recorded.

    ``labels`` has person_id, obesity_level and recorded_on; rows that lack one
    of them don't count. The latest day wins, then the higher level.
    """
    people = single_row_people(clean_attributes(attributes.filter(F.col("person_id").isNotNull())))
    level = labels.dropna(subset=["person_id", "obesity_level", "recorded_on"]).groupBy("person_id").agg(
        F.max(F.struct("recorded_on", "obesity_level")).alias("l")
    )
    return people.join(level, "person_id").select(*people.columns, "l.obesity_level", "l.recorded_on")


# Bin widths of the numeric study fields.
BIN_WIDTHS = {"age": 10, "height": 5, "weight": 5, "fcvc": 1, "ncp": 1, "ch2o": 0.5, "faf": 1, "tue": 1}


def field_groups(df: DataFrame, widths: dict[str, float], *carry: str) -> DataFrame:
    """One row per input row and study field: the bin of a number or the text, both NULL where there is neither."""

    def group(name: str) -> Column:
        start, category = F.lit(None).cast("double"), F.lit(None).cast("string")
        if FIELD_BY_NAME[name].is_text:
            category = F.col(name)
        else:
            value, width = F.col(name).cast("double"), F.lit(float(widths[name]))
            finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
            start = F.when(finite, F.floor(value / width) * width)
        return F.struct(F.lit(name).alias("field"), start.alias("bin_start"), category.alias("category"))

    return df.select(*carry, F.inline(F.array(*[group(c) for c in STUDY_COLUMNS])))


def field_distributions(cleaned: DataFrame, widths: dict[str, float] | None = None) -> DataFrame:
    """Rows per study field and group: numbers in bins ``[k * width, (k + 1) * width)``, text by value.

    ``widths`` changes the default ``BIN_WIDTHS`` of the fields that it names.
    """
    counts = field_groups(cleaned, BIN_WIDTHS | (widths or {})).groupBy("field", "bin_start", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("share", share(F.col("n"), F.sum("n").over(Window.partitionBy("field"))))


def field_drift(study: DataFrame, live: DataFrame) -> DataFrame:
    """Per study field, how far apart two groups of people are: 0 is an equal mix, 1 has no value in common.

    It is half the summed difference of each value group's shares, NULL if
    either side has no people. Both sides are counted in one aggregation.
    """
    sides = [df.select(*STUDY_COLUMNS, F.lit(is_live).alias("is_live")) for df, is_live in ((study, False), (live, True))]
    groups = field_groups(sides[0].unionByName(sides[1]), BIN_WIDTHS, "is_live").groupBy("field", "bin_start", "category")
    counts = groups.agg(F.count_if(~F.col("is_live")).alias("study"), F.count_if("is_live").alias("live"))
    whole = Window.partitionBy("field")
    shares = counts.select(
        "field", "study", "live",
        F.abs(share(F.col("live"), F.sum("live").over(whole)) - share(F.col("study"), F.sum("study").over(whole))).alias("gap"),
    )
    drift = shares.groupBy("field").agg(
        F.sum("study").alias("study_people"), F.sum("live").alias("live_people"), (F.sum("gap") / 2).alias("drift")
    )
    fields = study.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in STUDY_COLUMNS])).alias("field"))
    return fields.join(drift, "field", "left").fillna(0, ["study_people", "live_people"])


def unlabelled_people(attributes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """People in the study data without a usable label, and labels without study rows.

    One union and one aggregation by person instead of a full outer join.
    """
    in_attr = attributes.select("person_id", F.lit(1).alias("a"), F.lit(0).alias("l"))
    in_lab = outcomes.filter(F.col("obesity_level").isNotNull()).select(
        "person_id", F.lit(0).alias("a"), F.lit(1).alias("l")
    )
    per_person = in_attr.unionByName(in_lab).groupBy("person_id").agg(F.max("a").alias("a"), F.max("l").alias("l"))
    side = F.when((F.col("a") == 1) & (F.col("l") == 0), F.lit("no_label")).when(
        (F.col("a") == 0) & (F.col("l") == 1), F.lit("no_attributes")
    )
    return per_person.select("person_id", side.alias("side")).filter(F.col("side").isNotNull())


def level_distribution(labelled: DataFrame, by: list[str]) -> DataFrame:
    """Count of people per group and level, and the level's share within the group.

    NULL group values form their own group. The window sums over the grouped
    counts only (at most groups x 6 rows).
    """
    counts = labelled.groupBy(*by, "obesity_level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", share(F.col("n"), total))


def with_public_transport_alias(df: DataFrame) -> DataFrame:
    m = F.col("mtrans")
    for alias, target in MTRANS_ALIASES.items():
        m = F.when(m == F.lit(alias), F.lit(target)).otherwise(m)
    return df.withColumn("mtrans", m)


def age_band(age_col: str = "age"):
    return (F.floor(F.col(age_col) / F.lit(10)) * F.lit(10)).cast("int")


def cohort_stats(df: DataFrame, by: list[str], measures: dict) -> DataFrame:
    """n, mean, min, exact median, max and sample stddev per cohort and measure.

    ``measures`` maps a measure name to the column expression giving its
    value, NULL where the value does not count. Measures are unpivoted into
    long form so one aggregation serves them all. Medians are exact, yet no
    task or buffer holds the distinct values of a cohort.
    """
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("value")) for name, expr in measures.items()])
        ).alias("_m"),
    ).select(*by, "_m.measure", "_m.value")
    counted = stacked.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(F.struct(*by, "measure").alias("cohort"), "value")
    stats = counted.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("stddev"),
    )
    return stats.join(middle_values(counted, "cohort", "value"), "cohort").select(
        "cohort.*", "n", "mean", "min", ((F.col("lower") + F.col("upper")) / 2).alias("median"), "max", F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev")
    )


def body_habit_measures() -> dict:
    """The cohort measures of the explorer: body measures and habits."""
    h = FIELD_BY_NAME["height"]
    return {
        "height": F.when(in_range("height", h.lo, h.hi), F.col("height")),
        "weight": F.col("weight"),
        "bmi": bmi("weight", "height"),
        "ch2o": F.col("ch2o"),
        "faf": F.col("faf"),
        "fcvc": F.col("fcvc"),
        "tue": F.col("tue"),
    }


def plausible_body(df: DataFrame) -> DataFrame:
    """Rows whose height (100-220 cm) and weight (30-200 kg) are real numbers in range."""
    h, w = FIELD_BY_NAME["height"], FIELD_BY_NAME["weight"]
    return df.filter(in_range("height", h.lo, h.hi) & in_range("weight", w.lo, w.hi))


def bmi_histogram(df: DataFrame, width: float = 1.0, by: list[str] | None = None) -> DataFrame:
    """Rows per fixed-width BMI bin ``[k * width, (k + 1) * width)``; starts are whole numbers if ``width`` is one."""
    by = by or []
    start = F.floor(bmi("weight", "height") / F.lit(width)) * F.lit(width)
    start = start.cast("int") if float(width).is_integer() else start
    return plausible_body(df).groupBy(*by, start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


def habit_vs_cohort(people: DataFrame, cohort: list[str], habits=HABITS) -> DataFrame:
    """Per person and habit: gap to the cohort mean and percentile within the cohort.

    The percentile is the share of the cohort's counted values that are <= the
    person's value, so ties share one percentile. It is computed on counts per
    distinct value (a running sum over a small table) and joined back, which
    never sorts a whole cohort in one task.
    """
    values = people.select(
        "person_id",
        *cohort,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(h).alias("habit"),
                        F.when(in_range(h, FIELD_BY_NAME[h].lo, FIELD_BY_NAME[h].hi), F.col(h).cast("double")).alias("value"),
                    )
                    for h in habits
                ]
            )
        ).alias("_h"),
    ).select("person_id", *cohort, "_h.habit", "_h.value").filter(F.col("value").isNotNull())

    per_value = values.groupBy(*cohort, "habit", "value").agg(F.count(F.lit(1)).alias("_k"))
    w_all = Window.partitionBy(*cohort, "habit")
    w_run = w_all.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = values.groupBy(*cohort, "habit").agg(F.avg("value").alias("cohort_mean"))
    per_value = per_value.select(
        *cohort,
        "habit",
        "value",
        (F.sum("_k").over(w_run) / F.sum("_k").over(w_all)).alias("percentile"),
    ).join(means, [*cohort, "habit"], "inner")
    return values.join(per_value, [*cohort, "habit", "value"], "inner").select(
        "person_id",
        "habit",
        *cohort,
        "value",
        "cohort_mean",
        (F.col("value") - F.col("cohort_mean")).alias("gap"),
        "percentile",
    )


def level_vs_band(labelled: DataFrame) -> DataFrame:
    """Labelled adults with plausible body measures, crossed by level and BMI band."""
    adults = plausible_body(labelled).filter(F.col("age") >= 18)
    band = bmi_band(bmi("weight", "height"))
    return adults.groupBy("obesity_level", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
