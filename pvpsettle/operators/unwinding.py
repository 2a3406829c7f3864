"""What has to be undone after trades that did not settle whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .barriers import answer_legs

RETURN, RELEASE = "RETURN", "RELEASE"


def unwind(settlements: DataFrame, receipts: DataFrame, status_reports: DataFrame) -> DataFrame:
    """One row for each leg that moved or holds money in a trade whose legs were not all paid.

    A paid leg is returned by the agent that got it; a leg that is reserved but not
    paid has its liquidity released. Late answers count as well, as they move money
    too, so call this once the feeds are complete. Values are copied exactly.
    """
    state = answer_legs(settlements, receipts, "start_ts", "reserved", "all_reserved_ts", deadline_seconds=None)
    state = answer_legs(state, status_reports, "start_ts", "paid", "all_paid_ts", deadline_seconds=None)
    legs = (state.where(F.col("all_paid_ts").isNull())
            .select("settlement_id", F.posexplode("legs").alias("leg_no", "leg"), "reserved", "paid"))
    paid, reserved = (F.get(F.col(stage), F.col("leg_no")).getField("ok_ts").isNotNull() for stage in ("paid", "reserved"))
    return (legs.withColumn("action", F.when(paid, RETURN).when(reserved, RELEASE)).where(F.col("action").isNotNull())
            .select("settlement_id", F.col("leg_no").cast("int").alias("leg_no"), "action", "leg.currency", "leg.amount",
                    F.when(F.col("action") == RETURN, F.col("leg.receiving_bic")).otherwise(F.col("leg.delivery_bic")).alias("delivery_bic"),
                    F.when(F.col("action") == RETURN, F.col("leg.delivery_bic")).alias("receiving_bic")))
