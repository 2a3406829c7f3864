"""Settlements and their legs: opening, bridging, splitting, requests.

All outputs keep ``settlement_id`` as their first column; the settlement
plans are keyed and partitioned on it end to end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fx_trade_legs, is_complete
from ..sources.schemas import TRADE_FIELDS

Bridge = Callable[[DataFrame], DataFrame]

LEG_COLUMNS = ("amount", "currency", "delivery_bic", "receiving_bic")


def bridge_fx_trade(instructions: DataFrame) -> DataFrame:
    """Add ``legs``: the trade's payment obligations, derived from the message."""
    return instructions.withColumn("legs", fx_trade_legs())


def earliest_copy(instructions: DataFrame, key: str = "instruction_id",
                     first_col: str = "landed_ts") -> DataFrame:
    """One row per ``key``: the copy with the smallest ``first_col``.

    A single aggregate keyed on ``key``: redelivered copies collapse in the
    map-side partial aggregate, and the output stays partitioned on ``key``
    for the joins that follow. Ties pick the smallest row, so the choice is
    deterministic.
    """
    others = [c for c in instructions.columns if c not in (key, first_col)]
    picked = F.min(F.struct(first_col, *others)).alias("_row")
    return instructions.groupBy(key).agg(picked).select(key, "_row.*")


def complete_instructions(instructions: DataFrame) -> DataFrame:
    """Instruction rows with an id and every required trade field, one per id.

    The id filter is stated here, not left to be inferred from a later inner
    join: every branch of a plan then de-duplicates the same input, and Spark
    reuses one shuffle of the instruction feed for all of them.
    """
    return earliest_copy(instructions.where(F.col("instruction_id").isNotNull() & is_complete()))


def open_settlements(instructions: DataFrame, bridge: Bridge = bridge_fx_trade) -> DataFrame:
    """Open one settlement per complete instruction.

    ``settlement_id`` is the instruction id, ``start_ts`` the time the
    instruction was received, and ``legs`` comes from ``bridge``.
    """
    keep = ["instruction_id", "received_ts", "landed_ts", *TRADE_FIELDS]
    settlements = complete_instructions(instructions.select(*keep))
    return (bridge(settlements)
            .select(F.col("instruction_id").alias("settlement_id"),
                    F.col("received_ts").alias("start_ts"), "landed_ts", *TRADE_FIELDS, "legs"))


def bridge_trades(instructions: DataFrame) -> DataFrame:
    """``instruction_id`` and its two payment obligations, values copied exactly."""
    return (open_settlements(instructions)
            .select(F.col("settlement_id").alias("instruction_id"), "legs"))


def split_obligations(settlements: DataFrame, ts_col: str | None = None) -> DataFrame:
    """One row per leg of each settlement, tagged with ``leg_no``.

    ``ts_col``, when given, is carried along as ``request_ts``.
    """
    extra = [F.col(ts_col).alias("request_ts")] if ts_col else []
    return (settlements
            .select("settlement_id", F.posexplode("legs").alias("leg_no", "leg"), *extra)
            .select("settlement_id", F.col("leg_no").cast("int").alias("leg_no"),
                    *[F.col(f"leg.{c}").alias(c) for c in LEG_COLUMNS],
                    *(["request_ts"] if ts_col else [])))


def reservation_requests(settlements: DataFrame) -> DataFrame:
    """camt.050 requests: reserve each leg's full amount from its paying agent at start."""
    return (split_obligations(settlements, "start_ts")
            .select("settlement_id", "leg_no", "currency", "amount", "delivery_bic", "request_ts"))


def payment_instructions(ready: DataFrame) -> DataFrame:
    """pacs.009 instructions for every leg of settlements released by barrier 1."""
    return (split_obligations(ready.where(F.col("ready_ts").isNotNull()), "ready_ts")
            .select("settlement_id", "leg_no", "currency", "amount", "delivery_bic",
                    "receiving_bic", "request_ts"))
