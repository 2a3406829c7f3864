"""Small hand-built feeds for the case tests.

All banks, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pvpsettle.sources.schemas import INSTRUCTIONS, RECEIPTS, STATUS_REPORTS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def utc(ts: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp (naive, in the local zone) as an aware UTC datetime."""
    return ts.astimezone(dt.timezone.utc) if ts is not None else None


def instruction(iid: str, buy=("EUR", "1000000"), sell=("USD", "1190000"), received_ms=0,
                landed_ms=None, bics=("TDBKUS00", "TRBKDE00", "CDBKDE00", "CRBKUS00")) -> tuple:
    return (iid, at(received_ms), at(received_ms if landed_ms is None else landed_ms),
            Decimal(buy[1]), buy[0], Decimal(sell[1]), sell[0], *bics, None)


def instructions(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, INSTRUCTIONS)


def receipt(mid: int, sid: str, leg: int, ms: int, success=True) -> tuple:
    return (mid, sid, leg, success, at(ms), "EUR", Decimal("1.00"), "TDBKUS00", None)


def receipts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RECEIPTS)


def report(mid: int, sid: str, leg: int, ms: int, success=True) -> tuple:
    return (mid, sid, leg, success, at(ms), "EUR", Decimal("1.00"), "TDBKUS00", "CRBKUS00", None)


def reports(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, STATUS_REPORTS)
