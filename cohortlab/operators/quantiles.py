"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_WIDTH = 0.01


def middle_values(df: DataFrame, group: str, value: str, width: float = BIN_WIDTH) -> DataFrame:
    """Per ``group``, the ``lower`` and ``upper`` middle value; they are equal where the number of rows is odd.

    ``group`` may be a struct. Values are counted, and the counts are summed
    in bins of ``width``. Running sums over the bins tell which one or two hold
    the middle, and only the distinct values in those are put in order. So
    neither a large group nor a frequent value has to fit into one task.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("k")).withColumn("bin", F.floor(F.col(value) / F.lit(width)))
    whole = Window.partitionBy(group)
    bins = counts.groupBy(group, "bin").agg(F.sum("k").alias("in_bin")).select(
        group,
        "bin",
        (F.sum("in_bin").over(whole.orderBy("bin")) - F.col("in_bin")).alias("before"),
        "in_bin",
        F.sum("in_bin").over(whole).alias("n"),
    )
    ranks = {"lower": F.expr("(n + 1) div 2"), "upper": F.expr("n div 2 + 1")}
    middle = bins.filter((F.col("before") < ranks["upper"]) & (F.col("before") + F.col("in_bin") >= ranks["lower"]))
    upto = F.col("before") + F.sum("k").over(Window.partitionBy(group, "bin").orderBy(value))
    near = counts.join(middle, [group, "bin"]).withColumn("upto", upto)
    # the value of a rank is the first that reaches it
    return near.groupBy(group).agg(*[F.min(F.when(F.col("upto") >= rank, F.col(value))).alias(name) for name, rank in ranks.items()])
