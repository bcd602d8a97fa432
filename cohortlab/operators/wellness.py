"""Stress survey analysis, stress-tier programs and generated plan texts.

Per-person latest/first responses are ``max_by``/``min_by`` reductions; the
plan text is split into day blocks inside each row with array functions, so
neither needs a sort of a person's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import STRESS_TIERS, band_of, in_range, share, whole_days_between

# Survey factors and the ranges in which an answer counts.
FACTORS: dict[str, tuple[int, int]] = {
    "workload": (0, 10),
    "social_support": (0, 10),
    "relaxation_min": (0, 180),
}
TRACKS = ("stress", "habit")
PROGRAM_DAYS = 7


def factor_ok(name: str) -> Column:
    lo, hi = FACTORS[name]
    return in_range(name, lo, hi)


def latest_responses(wellness: DataFrame, tiers=STRESS_TIERS) -> DataFrame:
    """Each person's latest response with a stress rating, its tier and response count."""
    key = F.struct("ts", "response_id")
    rated = F.when(F.col("stress").isNotNull(), key)
    row = F.struct("response_id", "ts", "workload", "social_support", "relaxation_min", "stress")
    per = wellness.groupBy("person_id").agg(F.max_by(row, rated).alias("r"), F.count(F.lit(1)).alias("responses"))
    return per.filter(F.col("r").isNotNull()).select(
        "person_id",
        "r.response_id",
        "r.ts",
        "r.workload",
        "r.social_support",
        "r.relaxation_min",
        F.col("r.stress").alias("latest_stress"),
        band_of(F.col("r.stress"), tiers).alias("tier"),
        "responses",
    )


def stress_grid(wellness: DataFrame) -> DataFrame:
    """Responses and mean stress per cell of binned workload, support and relaxation."""
    ok = factor_ok("workload") & factor_ok("social_support") & factor_ok("relaxation_min") & F.col("stress").isNotNull()

    def binned(c: str, w: int) -> Column:
        return (F.floor(F.col(c) / F.lit(w)) * F.lit(w)).cast("int")

    return wellness.filter(ok).groupBy(
        binned("workload", 2).alias("workload_bin"),
        binned("social_support", 2).alias("support_bin"),
        binned("relaxation_min", 30).alias("relax_bin"),
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("stress").alias("mean_stress"))


def stress_drivers(wellness: DataFrame) -> DataFrame:
    """Per factor: responses used, Pearson correlation with stress and regression slope.

    One pass: each response is unpivoted into (factor, x, y) and all three
    factors aggregate together. Both statistics are NULL when either
    variance is zero or fewer than two responses count. A factor without a
    usable response has a row with ``n`` 0.
    """
    every_factor = wellness.sparkSession.createDataFrame([(f, None, None) for f in FACTORS], "factor string, x double, y double")
    long = wellness.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("factor"),
                        F.when(factor_ok(f) & F.col("stress").isNotNull(), F.col(f).cast("double")).alias("x"),
                        F.col("stress").cast("double").alias("y"),
                    )
                    for f in FACTORS
                ]
            )
        ).alias("s")
    ).select("s.*").filter(F.col("x").isNotNull())
    agg = long.unionByName(every_factor).groupBy("factor").agg(
        F.count("x").alias("n"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("cxy"),
    )
    defined = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select(
        "factor",
        "n",
        F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
        F.when(defined, F.col("cxy") / F.col("vx")).alias("slope"),
    )


def tier_distribution(latest: DataFrame) -> DataFrame:
    """People per stress tier, share of everyone, and tier means of the in-range factors."""
    per = latest.groupBy("tier").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.when(factor_ok("workload"), F.col("workload"))).alias("avg_workload"),
        F.avg(F.when(factor_ok("social_support"), F.col("social_support"))).alias("avg_support"),
        F.avg(F.when(factor_ok("relaxation_min"), F.col("relaxation_min"))).alias("avg_relaxation"),
    )
    return per.withColumn("share", share(F.col("people"), F.sum("people").over(Window.partitionBy()))).select(
        "tier", "people", "share", "avg_workload", "avg_support", "avg_relaxation"
    )


def stress_trend(wellness: DataFrame) -> DataFrame:
    """Change in stress between each person's first and latest rated response."""
    key = F.struct("ts", "response_id")
    v = F.struct("stress", "ts")
    per = (
        wellness.filter(F.col("stress").isNotNull())
        .groupBy("person_id")
        .agg(F.min_by(v, key).alias("f"), F.max_by(v, key).alias("l"), F.count(F.lit(1)).alias("responses"))
        .filter(F.col("responses") >= 2)
    )
    return per.select(
        "person_id",
        F.col("f.stress").alias("first_stress"),
        F.col("l.stress").alias("last_stress"),
        (F.col("l.stress") - F.col("f.stress")).alias("change"),
        whole_days_between("f.ts", "l.ts").alias("days"),
        "responses",
    )


def wellness_program(latest: DataFrame, tracks=TRACKS, days: int = PROGRAM_DAYS) -> DataFrame:
    """Seven days of stress and habit activities per person, chosen by stress tier."""
    grid = F.array(*[F.struct(F.lit(t).alias("track"), F.lit(d).alias("plan_day")) for t in tracks for d in range(1, days + 1)])
    cells = latest.select("person_id", "tier", F.explode(grid).alias("c"))
    return cells.select(
        "person_id",
        F.col("c.track").alias("track"),
        F.col("c.plan_day").cast("int").alias("plan_day"),
        F.concat_ws("_", "tier", "c.track", F.col("c.plan_day").cast("string")).alias("activity"),
    )


def current_plans(plan_texts: DataFrame) -> DataFrame:
    """Per person, the plan with the greatest (created_at, plan_id)."""
    per = plan_texts.groupBy("person_id").agg(
        F.max_by(F.struct("plan_id", "plan_text"), F.struct("created_at", "plan_id")).alias("p")
    )
    return per.select("p.plan_id", "person_id", "p.plan_text")


MARKER = r"^Day ([0-9]+):"


def day_blocks(plans: DataFrame) -> DataFrame:
    """Split each plan text into day blocks at lines starting ``Day <n>:``.

    Lines end at LF with one trailing CR dropped. Text before the first
    marker is dropped; a text with no marker gives no rows. Each block's body
    is its lines joined by LF, minus the marker and the blanks after it. A
    number too large for an int gives a block without a ``plan_day``.
    Everything happens inside the row with array functions.
    """
    lines = F.transform(F.split(F.coalesce("plan_text", F.lit("")), "\n"), lambda s: F.regexp_replace(s, "\r\\z", ""))
    with_lines = plans.select("plan_id", "person_id", lines.alias("lines"))
    idx = F.sequence(F.lit(1), F.size("lines"))
    marks = F.filter(idx, lambda i: F.element_at(F.col("lines"), i).rlike(MARKER))
    with_marks = with_lines.select("plan_id", "person_id", "lines", marks.alias("marks"))
    blocks = F.transform(
        "marks",
        lambda m, k: F.struct(
            (k + 1).alias("seq"),
            F.slice(
                "lines",
                m,
                F.coalesce(F.try_element_at("marks", k + 2), F.size("lines") + 1) - m,
            ).alias("block"),
        ),
    )
    exploded = with_marks.select("plan_id", "person_id", F.explode(blocks).alias("b"))
    first = F.element_at("b.block", 1)
    body = F.array_join(
        F.concat(F.array(F.regexp_replace(first, r"^Day [0-9]+:[ \t]*", "")), F.slice("b.block", 2, F.size("b.block"))),
        "\n",
    )
    return exploded.select(
        "plan_id",
        "person_id",
        F.col("b.seq").cast("int").alias("seq"),
        F.regexp_extract(first, MARKER, 1).try_cast("int").alias("plan_day"),
        body.alias("body"),
    )


def stress_linear_model(wellness: DataFrame) -> DataFrame:
    """Ordinary least squares of stress on the three factors, with n and R squared.

    Spark ML's normal-equation solver aggregates the Gram matrix in one
    distributed pass; only the 4 x 4 system is solved on the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ok = F.col("stress").isNotNull()
    for f in FACTORS:
        ok = ok & factor_ok(f)
    rows = wellness.filter(ok).select(*[F.col(f).cast("double") for f in FACTORS], F.col("stress").cast("double"))
    assembled = VectorAssembler(inputCols=list(FACTORS), outputCol="features").transform(rows)
    model = LinearRegression(
        featuresCol="features", labelCol="stress", solver="normal", regParam=0.0, standardization=False
    ).fit(assembled)
    summary = model.summary
    terms = [("intercept", float(model.intercept))] + [(f, float(c)) for f, c in zip(FACTORS, model.coefficients)]
    spark = wellness.sparkSession
    return spark.createDataFrame(
        [(t, c, int(summary.numInstances), float(summary.r2)) for t, c in terms],
        "term string, coefficient double, n bigint, r2 double",
    )


def progress_by_stress_tier(latest: DataFrame, progress: DataFrame) -> DataFrame:
    """Program completion per track by the person's latest stress tier (people with check-ins only)."""
    j = progress.join(latest.select("person_id", "tier"), "person_id", "inner")
    return j.groupBy("tier", "track").agg(
        F.count(F.lit(1)).alias("people"), F.avg("completion_rate").alias("mean_completion")
    )
