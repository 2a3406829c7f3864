"""Loading the feeds and the shared settlement plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import barriers, trades
from ..sources.feeds import read_table


@dataclass
class Feeds:
    instructions: DataFrame
    receipts: DataFrame
    status_reports: DataFrame


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The three settlement feeds of ``folder``, read with declared schemas."""
    return Feeds(read_table(spark, folder, "fx_instructions"),
                 read_table(spark, folder, "reservation_receipts"),
                 read_table(spark, folder, "payment_status_reports"))


def settled(spark: SparkSession, folder: str,
            deadline_seconds: float = barriers.DEADLINE_SECONDS) -> DataFrame:
    """Every settlement after both stages (see :func:`barriers.settle`)."""
    feeds = load_feeds(spark, folder)
    return barriers.settle(trades.open_settlements(feeds.instructions), feeds.receipts,
                           feeds.status_reports, deadline_seconds)


def completed(spark: SparkSession, folder: str) -> DataFrame:
    return barriers.completed(settled(spark, folder))
