import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.operators.sequences import hour_bucket, in_order


def test_bucketed_order_equals_plain_windows_on_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Key 1 is hot (about half of all rows), spread over many hours; ties in ts are broken by event_id.
        key = 1 if rng.random() < 0.5 else rng.randint(2, 40)
        ts = 1_735_689_600 + rng.randint(0, 30 * 24 * 3600)
        rows.append((i, key, ts, rng.random()))
    df = spark.createDataFrame(rows, "event_id long, k long, secs long, v double").withColumn(
        "ts", F.timestamp_seconds("secs")
    )
    got = in_order(df, "k", ["ts", "event_id"], hour_bucket("ts"), values=["v"], number="n", prev="p", next_="q")
    w = Window.partitionBy("k").orderBy("ts", "event_id")
    want = df.select(
        "event_id",
        F.row_number().over(w).alias("n"),
        F.lag(F.struct("v")).over(w).alias("p"),
        F.lead(F.struct("v")).over(w).alias("q"),
    )
    a = sorted((r.event_id, r.n, r.p, r.q) for r in got.select("event_id", "n", "p", "q").collect())
    b = sorted((r.event_id, r.n, r.p, r.q) for r in want.collect())
    assert a == b
