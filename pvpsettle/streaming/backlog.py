"""What the first barrier is waiting for, kept current while the feeds stream in.

Spark's own streaming aggregate remembers for each settlement how many legs it has
and which of them are reserved. Each micro-batch gives the settlements that it has
changed, and these are merged into the backlog: new ones are added, and those whose
legs are all reserved are taken out. As the aggregate remembers those too, a message
that is delivered again does not bring them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_complete
from ..operators import trades
from ..operators.pending import AWAITING_CONTEXT, AWAITING_RESPONSES
from ..plans.settlement_sql import SETTLEMENT_STAGES
from ..session import stream_partitions, work_dir
from . import jobs
from .book import MOST_LEGS

STREAMED_BACKLOG_SQL = SETTLEMENT_STAGES + """
, got AS (
  SELECT settlement_id, CAST(count(DISTINCT leg_no) FILTER (WHERE success AND leg_no IN (0, 1)) AS INTEGER) AS received
  FROM reservation_receipts GROUP BY settlement_id
)
SELECT settlement_id, CASE WHEN s.start_ts IS NULL THEN 'AWAITING_CONTEXT' ELSE 'AWAITING_RESPONSES' END AS state,
       CASE WHEN s.start_ts IS NOT NULL THEN 2 END AS expected, coalesce(received, 0) AS received
FROM settlements s FULL JOIN got USING (settlement_id)
WHERE s.start_ts IS NULL OR coalesce(received, 0) < 2
"""


def reservation_progress(instructions: DataFrame, receipts: DataFrame, bridge: trades.Bridge = trades.bridge_fx_trade) -> DataFrame:
    """For each settlement id its number of legs, ``expected``, and a bit for each reserved leg.

    ``expected`` is null as long as only receipts are known. Repeated rows change nothing.
    """
    opened = (bridge(instructions.where(F.col("instruction_id").isNotNull() & is_complete()))
              .select(F.col("instruction_id").alias("settlement_id"), F.size("legs").alias("expected"), F.lit(0).cast("long").alias("reserved")))
    answered = (receipts.where("settlement_id IS NOT NULL")
                .selectExpr("settlement_id", "CAST(NULL AS INT) AS expected",
                            "IF(success AND leg_no BETWEEN 0 AND 62, shiftleft(1L, leg_no), 0L) AS reserved"))
    return merged(opened.unionByName(answered))


def merged(progress: DataFrame) -> DataFrame:
    return progress.groupBy("settlement_id").agg(F.max("expected").alias("expected"), F.bit_or("reserved").alias("reserved"))


def received() -> Column:
    """How many of the trade's legs are reserved; without a trade, of as many legs as trades have."""
    return F.expr(f"bit_count(reserved & (shiftleft(1L, coalesce(expected, {MOST_LEGS})) - 1))").cast("int")


def start_backlog(spark: SparkSession, paths: dict[str, str], out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the backlog as the newest version of the table ``out/backlog``.

    A micro-batch writes the version of its own number, so one that runs again replaces
    it. What is written grows with what is still waited for, not with all settlements.
    """
    progress = reservation_progress(*[jobs.stream_of(spark, paths[kind], kind) for kind in ("fx_instructions", "reservation_receipts")])

    def merge(changed: DataFrame, number: int) -> None:
        # What is known of a settlement only grows, so old and new rows can be merged in any order.
        if number > 0:
            changed = merged(changed.sparkSession.read.parquet(f"{out}/backlog/version={number - 1}").unionByName(changed))
        (changed.where(F.col("expected").isNull() | (received() < F.col("expected")))
         .write.mode("overwrite").parquet(f"{out}/backlog/version={number}"))

    with stream_partitions(spark):
        return (progress.writeStream.outputMode("update").foreachBatch(merge)
                .option("checkpointLocation", f"{out}/checkpoints/backlog").trigger(**(trigger or {"availableNow": True})).start())


def backlog_of(spark: SparkSession, out: str) -> DataFrame:
    """The backlog as of the last micro-batch."""
    state = F.when(F.col("expected").isNull(), AWAITING_CONTEXT).otherwise(AWAITING_RESPONSES)
    return jobs.latest_version(spark, f"{out}/backlog").select("settlement_id", state.alias("state"), "expected", received().alias("received"))


def stream_pending_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Settlements that still wait for reservations, and receipts that wait for their instruction."""
    out = work_dir(spark, "stream_pending_settlements")
    paths = jobs.stage_feeds(spark, folder, out, feeds=("fx_instructions", "reservation_receipts"), columns=jobs.SETTLED_COLUMNS)
    start_backlog(spark, paths, out).awaitTermination()
    return backlog_of(spark, out)
