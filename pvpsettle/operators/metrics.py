"""Latency and throughput statistics of completed settlements.

Statistics are (min, max, sum, count) tuples: they merge associatively, so
partial results computed per window, per partition or per stream batch roll up
into coarser ones exactly. The maximum of a merge is the true maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, utc_minute

WINDOW_SECONDS = 3


def latency_stats(latencies: DataFrame, keys: list[str | Column],
                  latency_col: str = "latency_ms") -> DataFrame:
    """min_ms, max_ms, sum_ms, n and avg_ms of ``latency_col`` per ``keys``."""
    lat = F.col(latency_col)
    return (latencies.groupBy(*keys)
            .agg(F.min(lat).cast("bigint").alias("min_ms"), F.max(lat).cast("bigint").alias("max_ms"),
                 F.sum(lat).cast("bigint").alias("sum_ms"), F.count(lat).alias("n"))
            .withColumn("avg_ms", F.col("sum_ms") / F.col("n")))


def merge_stats(stats: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Combine partial statistics per ``keys``."""
    return (stats.groupBy(*keys)
            .agg(F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
                 F.sum("sum_ms").cast("bigint").alias("sum_ms"),
                 F.sum("n").cast("bigint").alias("n"))
            .withColumn("avg_ms", F.col("sum_ms") / F.col("n")))


def window_metrics(completed: DataFrame, seconds: int = WINDOW_SECONDS,
                   time_col: str | Column = "completed_ts") -> DataFrame:
    """Statistics and throughput per tumbling window of completion time.

    Windows start at multiples of ``seconds`` since the epoch and hold
    ``[window_start, window_end)``. Throughput divides by the full window
    length, also for a partly covered window. Empty windows give no row.
    """
    stats = latency_stats(completed, [F.window(col_of(time_col), f"{seconds} seconds")])
    return stats.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"),
                        "min_ms", "max_ms", "sum_ms", "n", "avg_ms",
                        (F.col("n") / F.lit(float(seconds))).alias("per_sec"))


def roll_up_minutes(windows: DataFrame) -> DataFrame:
    """Merge stored window statistics into one-minute windows."""
    return (merge_stats(windows, [utc_minute("window_start").alias("minute_start")])
            .select("minute_start", "min_ms", "max_ms", "sum_ms", "n", "avg_ms"))


def quantiles(df: DataFrame, keys: list[str | Column], value_col: str,
              probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value_col`` per ``keys``.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a group of any size never has to fit in one task.
    The rank error is at most ``n / accuracy``.
    """
    names = list(probs)
    approx = F.percentile_approx(value_col, [probs[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(value_col).alias("n"), approx.alias("_q"))
    return out.select(*[c for c in out.columns if c not in ("_q",)],
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
