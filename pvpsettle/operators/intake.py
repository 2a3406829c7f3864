"""Admit rows one at a time, at a limited rate, and tell how long each one waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import millis_between


def admit(rows: DataFrame, folder: str, rate: float, after_us: int | None = None,
          time_col: str = "landed_ts", key: str = "instruction_id") -> DataFrame:
    """Add ``admitted_ts`` and ``wait_ms``: at most ``rate`` rows a second, in order of time and key.

    A row is admitted at its own time, or ``1 / rate`` seconds after the row before it if
    that is later; ``after_us`` is when the last row before all of these was admitted, in
    epoch microseconds. A rate of zero or less sets no limit.

    The n-th row is admitted n gaps after the greatest value, up to it, of each row's
    time less its own number of gaps. That running maximum is worked out in each sorted
    part alone and carried on from part to part, one row each, so no task sees all
    rows. ``folder`` must be shared by the cluster and new.
    """
    spark = rows.sparkSession
    gap = round(1_000_000 / rate) if rate > 0 else 0
    # Rows that are equal in time and key may stand in any order, so a random number may spread them.
    order = [F.col(time_col), F.col(key), F.rand(7)]
    numbered = F.monotonically_increasing_id()
    (rows.repartitionByRange(*order).sortWithinPartitions(time_col, key)
     .withColumn("part", F.shiftright(numbered, 33)).withColumn("place", numbered.bitwiseAND((1 << 33) - 1))
     .withColumn("free_us", F.unix_micros(time_col) - F.col("place") * gap).write.parquet(folder))
    placed = spark.read.parquet(folder)
    if not gap:
        return (placed.drop("part", "place", "free_us").withColumn("admitted_ts", F.col(time_col)).withColumn("wait_ms", F.lit(0).cast("long")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.count("*").alias("n"), F.max("free_us").alias("free_us"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .select("part", "before", F.max(F.col("free_us") - F.col("before") * gap).over(earlier).alias("carried_us")))
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    first = F.lit(None if after_us is None else after_us + gap).cast("long")
    latest = F.greatest(first, "carried_us", F.max("free_us").over(so_far) - F.col("before") * gap)
    return (placed.join(F.broadcast(parts), "part")
            .withColumn("admitted_ts", F.timestamp_micros(latest + (F.col("before") + F.col("place")) * gap))
            .withColumn("wait_ms", millis_between(time_col, "admitted_ts"))
            .drop("part", "place", "free_us", "before", "carried_us"))
