"""Releasing study data so that nobody can be singled out by gender, age, height and weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import in_range
from cohortlab.schema import FIELD_BY_NAME, STUDY_COLUMNS

MEASURES = ("age", "height", "weight")
WIDTHS = (5, 10, 20)  # of each detail; one more detail leaves the measures out
LEAST_PEOPLE = 10
STARTS = [f"{m}_from" for m in MEASURES]
RELEASED_COLUMNS = ["detail", "gender", *STARTS, *[c for c in STUDY_COLUMNS if c not in ("gender", *MEASURES)], "obesity_level"]


def _cell(labelled: DataFrame) -> DataFrame:
    """Each person with the finest cell of gender and measures, which the coarser ones are made of."""

    def start(name: str) -> Column:
        field = FIELD_BY_NAME[name]
        return F.when(in_range(name, field.lo, field.hi), F.floor(F.col(name) / WIDTHS[0]) * WIDTHS[0]).cast("int").alias(name)

    return labelled.withColumn("cell", F.struct("gender", *map(start, MEASURES)))


def _detailed_cells(people: DataFrame, least: int) -> DataFrame:
    """Every cell with its people and the first detail at which it can be released, NULL if at none.

    A cell is released as a whole, so all decisions are made on counts per cell, and there are no more cells than the
    ranges of the measures allow.
    """
    cells = people.groupBy("cell").agg(
        F.count(F.lit(1)).alias("people"), F.min("obesity_level").alias("low"), F.max("obesity_level").alias("high")
    ).withColumn("detail", F.lit(None).cast("int"))
    for detail, width in enumerate([*WIDTHS, None], start=1):
        coarse = [F.floor(F.col(f"cell.{m}") / width) for m in MEASURES] if width else []
        alike = Window.partitionBy("cell.gender", *coarse, F.col("detail").isNull())
        safe = (F.sum("people").over(alike) >= least) & (F.min("low").over(alike) < F.max("high").over(alike))
        cells = cells.withColumn("detail", F.coalesce("detail", F.when(safe, F.lit(detail))))
    return cells


def release(labelled: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Labelled study rows without ids, each with measures as coarse as its group needs.

    Age, height and weight become starts of ranges of 5, then 10, then 20, and are left out at last. A person is
    released at the first of these details where ``least`` people or more, not all of the same obesity level, look alike;
    those whom an earlier detail released don't count. Others are held back. Missing measures, and those outside the
    form's ranges, are NULL, and NULLs are alike.
    """
    people = _cell(labelled)
    cells = _detailed_cells(people, least).where("detail IS NOT NULL").select("cell", "detail")
    width = F.element_at(F.array(*map(F.lit, WIDTHS), F.lit(None)), F.col("detail"))
    starts = {f"{m}_from": (F.floor(F.col(f"cell.{m}") / width) * width).cast("int") for m in MEASURES}
    return people.join(cells, "cell").withColumns(starts).select(RELEASED_COLUMNS)


def release_report(labelled: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """How many people each detail releases; a NULL detail counts those held back."""
    return _detailed_cells(_cell(labelled), least).groupBy("detail").agg(F.sum("people").alias("people"))


def write_release(released: DataFrame, path: str) -> None:
    """Write the release in the order of its own values, so that the order of rows tells nothing else."""
    released.orderBy(*released.columns).write.mode("errorifexists").parquet(path)
