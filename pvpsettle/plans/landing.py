"""Landing jobs and the settlement ledger."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..session import work_dir
from ..sources import landing
from ..sources.feeds import read_table
from ..streaming import book
from .common import Feeds, load_feeds
from .settlement_sql import COMPLETE, SETTLEMENT_STAGES

LANDED_INSTRUCTIONS_SQL = f"""
SELECT DISTINCT ON (instruction_id) instruction_id, received_ts, landed_ts, buy_amount, buy_currency,
       sell_amount, sell_currency, trading_delivery_bic, trading_receiving_bic,
       counterparty_delivery_bic, counterparty_receiving_bic, trade_ref
FROM fx_instructions WHERE {COMPLETE}
ORDER BY instruction_id, landed_ts
"""

LANDED_RESPONSES_SQL = """
SELECT DISTINCT 'reservation' AS feed, receipt_id AS message_id, settlement_id, leg_no, success, response_ts
FROM reservation_receipts WHERE success IS NOT NULL AND leg_no IN (0, 1)
UNION ALL
SELECT DISTINCT 'payment', report_id, settlement_id, leg_no, success, response_ts
FROM payment_status_reports WHERE success IS NOT NULL AND leg_no IN (0, 1)
"""

LEDGER_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id,
       CASE WHEN completed_ts IS NOT NULL THEN 'COMPLETED'
            WHEN ready_ts IS NOT NULL THEN 'RESERVED' ELSE 'OPEN' END AS state,
       start_ts, ready_ts, completed_ts
FROM outcomes
"""


def land_instruction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the instruction feed: quarantine incomplete rows, one row per id."""
    out = work_dir(spark, "land_instruction_feed")
    return landing.land_instructions(spark, read_table(spark, folder, "fx_instructions"),
                                     f"{out}/instructions", f"{out}/quarantine")


def land_response_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Land both response feeds into one table; quarantine unusable rows."""
    out = work_dir(spark, "land_response_feeds")
    feeds = load_feeds(spark, folder)
    return landing.land_responses(spark, feeds.receipts, feeds.status_reports,
                                  f"{out}/responses", f"{out}/quarantine")


def land_keyless_instruction_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land instructions as if the feed had no ids: each message gets a new one."""
    out = work_dir(spark, "land_keyless_instruction_feed")
    return landing.land_keyless(spark, read_table(spark, folder, "fx_instructions"),
                                f"{out}/instructions")


def daily_increments(feeds: Feeds) -> list[DataFrame]:
    """The feeds' events by the UTC day on which they landed (instructions) or arrived (responses).

    The filters are plain ranges of the stored times, so files outside them are
    skipped. Only the distinct days reach the driver.
    """
    timed = ((feeds.instructions, "landed_ts"), (feeds.receipts, "response_ts"), (feeds.status_reports, "response_ts"))
    days = reduce(DataFrame.union, [rows.select(utc_date(time).alias("day")) for rows, time in timed]).distinct()
    increments = []
    for (day,) in days.where("day IS NOT NULL").orderBy("day").collect():
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        increments.append(book.feed_events(*[rows.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))
                                             for rows, time in timed]))
    return increments


def upsert_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feeds into a settlement ledger one landing day at a time.

    A merge reads and rewrites only the slices of the ledger that its rows belong to.
    """
    ledger = book.SettlementBook(spark, f"{work_dir(spark, 'upsert_settlement_ledger')}/ledger")
    for number, increment in enumerate(daily_increments(load_feeds(spark, folder))):
        ledger.merge(increment, number)
    return book.ledger_rows(ledger.current())
