"""Per-key ordering that stays balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; a shared kiosk account holding a tenth of all events would make that
task the whole job. Here each key's timeline is cut into time buckets (an
hour by default) and rows are ordered inside ``(key, bucket)`` partitions by
one window pass, which also yields each bucket's row count and its first and
last rows. What crosses a bucket boundary (the running offset, the previous
or next row) comes from a per-bucket summary with one row per key and bucket,
windowed by key and joined back. Only that summary is shuffled by key, so even
the hottest key stays small there.

The bucket expression must never decrease along the ordering (a truncation of
the leading timestamp does this), and the ordering must be total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import utc_hour


def hour_bucket(ts: str = "ts") -> Column:
    return utc_hour(ts)


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def in_order(
    df: DataFrame,
    key,
    order: list[str],
    bucket: Column,
    values: list[str] | None = None,
    number: str | None = None,
    prev: str | None = None,
    next_: str | None = None,
) -> DataFrame:
    """Add, per key in ``order``: the 1-based position (``number``) and the
    previous and next rows' ``values`` as structs (``prev``, ``next_``).

    Equals ``row_number()``, ``lag(struct(values))`` and ``lead(...)`` over
    ``partitionBy(key).orderBy(*order)``.
    """
    keys = _keys(key)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = df.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(inside))
    summary_cols = [F.count(F.lit(1)).over(whole).alias("_cnt")]
    if values:
        v = F.struct(*values)
        b = b.withColumn("_v", v)
        if prev:
            b = b.withColumn("_p", F.lag("_v").over(inside))
        if next_:
            b = b.withColumn("_n", F.lead("_v").over(inside))
        summary_cols += [F.first("_v").over(whole).alias("_first"), F.last("_v").over(whole).alias("_last")]
    b = b.select("*", *summary_cols)

    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = b.filter(F.col("_rn") == 1).select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *([F.lag("_last").over(across).alias("_bp")] if values and prev else []),
        *([F.lead("_first").over(across).alias("_bn")] if values and next_ else []),
    )
    out = b.join(summary, [*keys, "_bucket"], "inner")
    if number:
        out = out.withColumn(number, (F.col("_offset") + F.col("_rn")).cast("long"))
    if values and prev:
        out = out.withColumn(prev, F.coalesce("_p", "_bp"))
    if values and next_:
        out = out.withColumn(next_, F.coalesce("_n", "_bn"))
    internal = ["_bucket", "_rn", "_cnt", "_v", "_p", "_n", "_first", "_last", "_offset", "_bp", "_bn"]
    return out.drop(*[c for c in internal if c in out.columns])


def ordinal(df: DataFrame, key, order: list[str], bucket: Column, name: str = "n") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key, by ``order``."""
    return in_order(df, key, order, bucket, number=name)


def with_neighbours(
    df: DataFrame,
    key,
    order: list[str],
    bucket: Column,
    values: list[str],
    prev: str | None = "prev",
    next_: str | None = "next",
) -> DataFrame:
    """Add structs of ``values`` from the previous and next row of the same key."""
    return in_order(df, key, order, bucket, values=values, prev=prev, next_=next_)
