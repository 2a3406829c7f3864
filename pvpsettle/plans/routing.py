"""Jobs turning trade requests into priced, routed trade instructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing
from ..session import work_dir
from ..sources.feeds import read_table

FX_RATE_MATRIX_SQL = """
SELECT base_currency, quote_currency, rate FROM fx_quotes
UNION ALL
SELECT quote_currency, base_currency, CAST(round(1 / rate, 10) AS DECIMAL(18,10)) FROM fx_quotes
"""

_RATES = """
WITH rates AS (""" + FX_RATE_MATRIX_SQL + """),
priced AS (
  SELECT q.request_id, q.requested_ts, q.buy_currency, q.sell_currency, q.buy_amount,
         q.trading_slot, q.counterparty_slot, r.rate AS pair_rate,
         CASE WHEN q.buy_amount IS NOT NULL THEN r.rate END AS rate,
         CASE WHEN q.buy_amount IS NOT NULL AND r.rate IS NOT NULL THEN
           CAST(floor(CAST(q.buy_amount AS DECIMAL(38,2)) * CAST(r.rate AS DECIMAL(38,10)) / 10000) * 10000
                AS DECIMAL(18,2)) END AS sell_amount
  FROM trade_requests q
  LEFT JOIN rates r ON r.base_currency = q.buy_currency AND r.quote_currency = q.sell_currency
),
slots AS (
  SELECT *, trading_slot AS t,
         CASE WHEN counterparty_slot = trading_slot
              THEN (counterparty_slot + 1) % (SELECT max(n) FROM (SELECT count(*) AS n FROM settlement_agents GROUP BY currency))
              ELSE counterparty_slot END AS c
  FROM priced
),
routed AS (
  SELECT s.*, td.bic AS trading_delivery_bic, tr.bic AS trading_receiving_bic,
         cd.bic AS counterparty_delivery_bic, cr.bic AS counterparty_receiving_bic
  FROM slots s
  LEFT JOIN settlement_agents td ON td.currency = s.sell_currency AND td.slot = s.t
  LEFT JOIN settlement_agents tr ON tr.currency = s.buy_currency AND tr.slot = s.t
  LEFT JOIN settlement_agents cd ON cd.currency = s.buy_currency AND cd.slot = s.c
  LEFT JOIN settlement_agents cr ON cr.currency = s.sell_currency AND cr.slot = s.c
)
"""

PRICED_REQUESTS_SQL = _RATES + "SELECT request_id, rate, sell_amount FROM priced"

ROUTED_REQUESTS_SQL = _RATES + """
SELECT request_id, trading_delivery_bic, trading_receiving_bic,
       counterparty_delivery_bic, counterparty_receiving_bic FROM routed
"""

INSTRUCTIONS_FROM_REQUESTS_SQL = _RATES + """
SELECT CAST(request_id AS VARCHAR) AS instruction_id, requested_ts AS received_ts,
       buy_amount, buy_currency, sell_amount, sell_currency,
       trading_delivery_bic, trading_receiving_bic, counterparty_delivery_bic, counterparty_receiving_bic
FROM routed
WHERE sell_amount IS NOT NULL AND trading_delivery_bic IS NOT NULL AND trading_receiving_bic IS NOT NULL
  AND counterparty_delivery_bic IS NOT NULL AND counterparty_receiving_bic IS NOT NULL
"""

REJECTED_REQUESTS_SQL = _RATES + """
SELECT request_id,
       CASE WHEN buy_amount IS NULL THEN 'MISSING_AMOUNT'
            WHEN pair_rate IS NULL THEN 'UNSUPPORTED_PAIR'
            ELSE 'UNKNOWN_AGENT' END AS reason
FROM routed
WHERE buy_amount IS NULL OR pair_rate IS NULL OR trading_delivery_bic IS NULL
   OR trading_receiving_bic IS NULL OR counterparty_delivery_bic IS NULL
   OR counterparty_receiving_bic IS NULL
"""

INSTRUCTION_COLUMNS = ["instruction_id", "received_ts", "buy_amount", "buy_currency",
                       "sell_amount", "sell_currency", "trading_delivery_bic",
                       "trading_receiving_bic", "counterparty_delivery_bic",
                       "counterparty_receiving_bic"]


def fx_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every supported directed currency pair with its rate."""
    return pricing.rate_matrix(read_table(spark, folder, "fx_quotes"))


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price(read_table(spark, folder, "trade_requests"),
                         read_table(spark, folder, "fx_quotes"))


def price_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Price every request; publish the unpriced ones to a rejected table."""
    out = work_dir(spark, "price_trades")
    priced = _priced(spark, folder)
    priced.where(F.col("rate").isNull()).drop("_pair_known").write.parquet(f"{out}/rejected")
    return priced.select("request_id", "rate", "sell_amount")


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.route(_priced(spark, folder), read_table(spark, folder, "settlement_agents"))


def assign_agents(spark: SparkSession, folder: str) -> DataFrame:
    """The four agent BICs of every request."""
    return pricing.route(read_table(spark, folder, "trade_requests"),
                         read_table(spark, folder, "settlement_agents")).select(
        "request_id", "trading_delivery_bic", "trading_receiving_bic",
        "counterparty_delivery_bic", "counterparty_receiving_bic")


def _split_requests(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Write instructions and rejected requests once, from one pass over the requests."""
    out = work_dir(spark, "instructions_from_requests")
    routed = _routed(spark, folder).withColumn("reason", pricing.rejection_reason())
    routed.write.parquet(f"{out}/routed")
    stored = spark.read.parquet(f"{out}/routed")
    (stored.where(F.col("reason").isNull())
     .withColumn("instruction_id", F.col("request_id").cast("string"))
     .withColumn("received_ts", F.col("requested_ts"))
     .select(*INSTRUCTION_COLUMNS).write.parquet(f"{out}/instructions"))
    (stored.where(F.col("reason").isNotNull()).select("request_id", "reason")
     .write.parquet(f"{out}/rejected"))
    return out, stored


def instructions_from_requests(spark: SparkSession, folder: str) -> DataFrame:
    """fxtr.014 instructions from priced and routed requests, written to a table."""
    out, _ = _split_requests(spark, folder)
    return spark.read.parquet(f"{out}/instructions")


def rejected_trade_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot become instructions, with the first reason."""
    out, _ = _split_requests(spark, folder)
    return spark.read.parquet(f"{out}/rejected")
