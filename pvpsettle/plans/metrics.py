"""Latency and throughput reports over completed settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import millis_between, utc_hour
from ..operators import metrics
from .common import completed
from .settlement_sql import SETTLEMENT_STAGES

LATENCY_BY_PAIR_SQL = SETTLEMENT_STAGES + """
SELECT buy_currency, sell_currency, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       CAST(sum(latency_ms) AS BIGINT) AS sum_ms, count(*) AS n,
       CAST(sum(latency_ms) AS DOUBLE) / count(*) AS avg_ms
FROM completed GROUP BY buy_currency, sell_currency
"""


def latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end latency statistics per directed currency pair."""
    return metrics.latency_stats(completed(spark, folder), ["buy_currency", "sell_currency"])


WINDOW_METRICS_SQL = SETTLEMENT_STAGES + """
SELECT to_timestamp(w * 3) AS window_start, to_timestamp(w * 3 + 3) AS window_end,
       min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       CAST(sum(latency_ms) AS BIGINT) AS sum_ms, count(*) AS n,
       CAST(sum(latency_ms) AS DOUBLE) / count(*) AS avg_ms, count(*) / 3.0 AS per_sec
FROM (SELECT *, floor(epoch_us(completed_ts) / 3000000) AS w FROM completed)
GROUP BY w
"""


def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Latency and throughput per 3-second tumbling window of completion time."""
    return metrics.window_metrics(completed(spark, folder))


MINUTE_STATS_SQL = SETTLEMENT_STAGES + """
SELECT to_timestamp(floor(epoch_us(completed_ts) / 60000000) * 60) AS minute_start,
       min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       CAST(sum(latency_ms) AS BIGINT) AS sum_ms, count(*) AS n,
       CAST(sum(latency_ms) AS DOUBLE) / count(*) AS avg_ms
FROM completed GROUP BY 1
"""


def merge_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the 3-second window statistics up into one-minute windows."""
    return metrics.roll_up_minutes(metrics.window_metrics(completed(spark, folder)))


STAGE_LATENCY_SQL = SETTLEMENT_STAGES + """
SELECT to_timestamp(floor(epoch_us(completed_ts) / 3600000000) * 3600) AS hour_start, count(*) AS n,
       avg((epoch_us(ready_ts) - epoch_us(start_ts)) // 1000) AS avg_reservation_ms,
       max((epoch_us(ready_ts) - epoch_us(start_ts)) // 1000) AS max_reservation_ms,
       avg((epoch_us(completed_ts) - epoch_us(ready_ts)) // 1000) AS avg_payment_ms,
       max((epoch_us(completed_ts) - epoch_us(ready_ts)) // 1000) AS max_payment_ms
FROM completed GROUP BY 1
"""


def stage_latency_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Reservation and payment time of completed settlements per hour of completion."""
    done = (completed(spark, folder)
            .withColumn("reservation_ms", millis_between("start_ts", "ready_ts"))
            .withColumn("payment_ms", millis_between("ready_ts", "completed_ts")))
    return (done.groupBy(utc_hour("completed_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("reservation_ms").alias("avg_reservation_ms"),
                 F.max("reservation_ms").alias("max_reservation_ms"),
                 F.avg("payment_ms").alias("avg_payment_ms"),
                 F.max("payment_ms").alias("max_payment_ms")))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per hour of completion."""
    return metrics.quantiles(completed(spark, folder), [utc_hour("completed_ts").alias("hour_start")],
                             "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
