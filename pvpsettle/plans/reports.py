"""Operational reports: liquidity, volumes, outcomes, agents and backlogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import millis_between, utc_date, utc_hour
from ..operators import barriers, demand, metrics, pending, responses, trades
from ..sources.schemas import TOTAL
from .common import load_feeds, settled
from .settlement_sql import SETTLEMENT_STAGES

# The moment the backlog reports look at, unless told otherwise.
BACKLOG_AS_OF = dt.datetime(2026, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    settlements = trades.open_settlements(load_feeds(spark, folder).instructions)
    return trades.split_obligations(settlements, "start_ts")


LIQUIDITY_DEMAND_SQL = SETTLEMENT_STAGES + """
SELECT currency, delivery_bic, count(*) AS n_legs, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM legs GROUP BY currency, delivery_bic
"""


def liquidity_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and total amount each paying agent must fund, per currency."""
    return demand.liquidity_demand(_legs(spark, folder))


HOURLY_LIQUIDITY_DEMAND_SQL = SETTLEMENT_STAGES + """
SELECT to_timestamp(floor(epoch_us(start_ts) / 3600000000) * 3600) AS hour_start,
       currency, delivery_bic, count(*) AS n_legs, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM legs GROUP BY 1, 2, 3
"""


def hourly_liquidity_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Liquidity demand per paying agent, currency and UTC hour of receipt."""
    return demand.liquidity_demand(_legs(spark, folder),
                                   [utc_hour("request_ts").alias("hour_start")])


TOP_AGENTS_SQL = SETTLEMENT_STAGES + """
SELECT currency, CAST(rank AS INTEGER) AS rank, delivery_bic, total_amount FROM (
  SELECT currency, delivery_bic, total_amount,
         row_number() OVER (PARTITION BY currency ORDER BY total_amount DESC, delivery_bic) AS rank
  FROM (SELECT currency, delivery_bic, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
        FROM legs GROUP BY currency, delivery_bic))
WHERE rank <= 3
"""


def top_agents_by_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The three paying agents with the largest demand in each currency."""
    return demand.top_agents(demand.liquidity_demand(_legs(spark, folder)), 3)


PEAK_RESERVED_SQL = SETTLEMENT_STAGES + """,
holds AS (
  SELECT l.currency, l.delivery_bic, l.amount, r.ok_ts AS from_ts,
         coalesce(p.ok_ts, coalesce(ready.ready_ts, l.start_ts) + INTERVAL 60 SECOND) AS until_ts
  FROM legs l JOIN reservation_legs r USING (settlement_id, leg_no)
  LEFT JOIN payment_legs p USING (settlement_id, leg_no)
  LEFT JOIN ready USING (settlement_id)
  WHERE r.ok_ts IS NOT NULL
),
moments AS (SELECT DISTINCT currency, delivery_bic, from_ts AS ts FROM holds),
held AS (
  SELECT m.currency, m.delivery_bic, m.ts, coalesce(sum(h.amount), 0) AS amount
  FROM moments m LEFT JOIN holds h
    ON h.currency = m.currency AND h.delivery_bic = m.delivery_bic
   AND h.from_ts <= m.ts AND h.until_ts > m.ts
  GROUP BY m.currency, m.delivery_bic, m.ts
)
SELECT DISTINCT ON (currency, delivery_bic)
       currency, delivery_bic, CAST(amount AS DECIMAL(28,2)) AS peak_amount, ts AS peak_ts
FROM held ORDER BY currency, delivery_bic, amount DESC, ts
"""


def peak_reserved_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """The most each paying agent has reserved at one moment, per currency, and when."""
    return demand.peak_held(demand.reserved_holds(settled(spark, folder)))


CURRENCY_PAIR_VOLUME_SQL = SETTLEMENT_STAGES + """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS trade_date, buy_currency, sell_currency, count(*) AS n_trades,
       CAST(sum(buy_amount) AS DECIMAL(28,2)) AS buy_total,
       CAST(sum(sell_amount) AS DECIMAL(28,2)) AS sell_total
FROM settlements GROUP BY 1, 2, 3
"""


def currency_pair_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trades and bought and sold totals per directed currency pair."""
    instructions = trades.complete_instructions(load_feeds(spark, folder).instructions)
    return (instructions
            .groupBy(utc_date("received_ts").alias("trade_date"), "buy_currency", "sell_currency")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum("buy_amount").cast(TOTAL).alias("buy_total"),
                 F.sum("sell_amount").cast(TOTAL).alias("sell_total")))


DAILY_SETTLED_SQL = SETTLEMENT_STAGES + """
SELECT CAST(timezone('UTC', c.completed_ts) AS DATE) AS settle_date, l.currency, count(*) AS n_legs,
       CAST(sum(l.amount) AS DECIMAL(28,2)) AS total_amount
FROM completed c JOIN legs l USING (settlement_id) GROUP BY 1, 2
"""


def _completed_legs(spark: SparkSession, folder: str) -> DataFrame:
    done = settled(spark, folder).where(F.col("completed_ts").isNotNull())
    return trades.split_obligations(done, "completed_ts")


def daily_settled_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and amounts of completed settlements per currency and completion date."""
    return (_completed_legs(spark, folder)
            .groupBy(utc_date("request_ts").alias("settle_date"), "currency")
            .agg(F.count(F.lit(1)).alias("n_legs"), F.sum("amount").cast(TOTAL).alias("total_amount")))


AGENT_GROSS_FLOWS_SQL = SETTLEMENT_STAGES + """
, flows AS (
  SELECT l.delivery_bic AS bic, l.currency, 1 AS n_out, l.amount AS paid_out, 0 AS n_in,
         CAST(0 AS DECIMAL(18,2)) AS received
  FROM legs l JOIN completed USING (settlement_id)
  UNION ALL
  SELECT l.receiving_bic, l.currency, 0, CAST(0 AS DECIMAL(18,2)), 1, l.amount
  FROM legs l JOIN completed USING (settlement_id)
)
SELECT bic, currency, CAST(sum(n_out) AS BIGINT) AS n_out, CAST(sum(paid_out) AS DECIMAL(28,2)) AS paid_out,
       CAST(sum(n_in) AS BIGINT) AS n_in, CAST(sum(received) AS DECIMAL(28,2)) AS received
FROM flows GROUP BY bic, currency
"""


def agent_gross_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Gross amounts each agent paid and received per currency over completed settlements."""
    return demand.gross_flows(_completed_legs(spark, folder))


DAILY_OUTCOMES_SQL = SETTLEMENT_STAGES + """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS trade_date, outcome, count(*) AS n_settlements
FROM outcomes GROUP BY 1, 2
"""


def daily_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many settlements received each day ended in each outcome."""
    return (settled(spark, folder)
            .groupBy(utc_date("start_ts").alias("trade_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_settlements")))


# --- agent behaviour ---------------------------------------------------------

_RECEIPT_LEGS = SETTLEMENT_STAGES + """
, answered AS (
  SELECT DISTINCT r.receipt_id, r.settlement_id, r.leg_no, r.success, r.response_ts,
         l.currency, l.delivery_bic, l.start_ts
  FROM reservation_receipts r JOIN legs l USING (settlement_id, leg_no)
  WHERE r.success IS NOT NULL
)
"""

REFUSAL_RATES_SQL = _RECEIPT_LEGS + """
SELECT currency, delivery_bic, count(*) AS n_receipts,
       count(*) FILTER (WHERE NOT success) AS n_refused,
       CAST(count(*) FILTER (WHERE NOT success) AS DOUBLE) / count(*) AS refusal_rate
FROM answered GROUP BY currency, delivery_bic
"""

RESERVATION_DELAYS_SQL = _RECEIPT_LEGS + """
SELECT currency, delivery_bic, count(*) AS n,
       min((epoch_us(response_ts) - epoch_us(start_ts)) // 1000) AS min_delay_ms,
       max((epoch_us(response_ts) - epoch_us(start_ts)) // 1000) AS max_delay_ms,
       avg((epoch_us(response_ts) - epoch_us(start_ts)) // 1000) AS avg_delay_ms
FROM answered GROUP BY currency, delivery_bic
"""


def _answered_receipts(spark: SparkSession, folder: str) -> DataFrame:
    feeds = load_feeds(spark, folder)
    answered = responses.messages_for_legs(
        trades.open_settlements(feeds.instructions),
        feeds.receipts.where(F.col("success").isNotNull()), "receipt_id")
    return (answered.withColumnRenamed("leg_currency", "currency")
            .withColumnRenamed("leg_delivery_bic", "delivery_bic")
            .withColumn("delay_ms", millis_between("start_ts", "response_ts")))


def refusal_rates_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of liquidity reservations refused per paying agent and currency."""
    return (_answered_receipts(spark, folder).groupBy("currency", "delivery_bic")
            .agg(F.count(F.lit(1)).alias("n_receipts"),
                 F.count(F.when(~F.col("success"), 1)).alias("n_refused"))
            .withColumn("refusal_rate", F.col("n_refused") / F.col("n_receipts")))


def reservation_delay_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and mean receipt delay per paying agent and currency."""
    return (_answered_receipts(spark, folder).groupBy("currency", "delivery_bic")
            .agg(F.count(F.lit(1)).alias("n"), F.min("delay_ms").alias("min_delay_ms"),
                 F.max("delay_ms").alias("max_delay_ms"), F.avg("delay_ms").alias("avg_delay_ms")))


def reservation_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile receipt delay per paying agent."""
    return metrics.quantiles(_answered_receipts(spark, folder), ["currency", "delivery_bic"],
                             "delay_ms", {"p50_ms": 0.5, "p99_ms": 0.99})


def heavy_agent_pairs(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Paying and paid agent pairs carrying at least ``min_share`` of all legs.

    Pair counts are exact (a partial aggregate absorbs hot pairs); the total
    number of legs is a scalar subquery, so nothing passes through the driver.
    """
    legs = _legs(spark, folder)
    total = legs.select(F.count(F.lit(1))).scalar()
    return (legs.groupBy("delivery_bic", "receiving_bic")
            .agg(F.count(F.lit(1)).alias("est_legs"))
            .where(F.col("est_legs") >= total * F.lit(min_share)))


INSTRUCTION_LATENESS_SQL = """
WITH firsts AS (
  SELECT DISTINCT ON (instruction_id) instruction_id, received_ts, landed_ts
  FROM fx_instructions ORDER BY instruction_id, landed_ts, received_ts
), d AS (
  SELECT received_ts, (epoch_us(landed_ts) - epoch_us(received_ts)) AS us FROM firsts
), m AS (
  SELECT received_ts, CAST(CASE WHEN us >= 0 THEN us // 1000 ELSE -((-us) // 1000) END AS BIGINT) AS delay_ms
  FROM d
)
SELECT to_timestamp(floor(epoch_us(received_ts) / 3600000000) * 3600) AS hour_start,
       count(*) AS n, count(*) FILTER (WHERE delay_ms > 60000) AS n_late,
       max(delay_ms) AS max_delay_ms, avg(delay_ms) AS avg_delay_ms
FROM m GROUP BY 1
"""


def instruction_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late instructions land after they were received, per hour of receipt."""
    instructions = load_feeds(spark, folder).instructions.select(
        "instruction_id", "landed_ts", "received_ts")
    first = trades.earliest_copy(instructions)
    delays = first.withColumn("delay_ms", millis_between("received_ts", "landed_ts"))
    return (delays.groupBy(utc_hour("received_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("delay_ms") > 60_000, 1)).alias("n_late"),
                 F.max("delay_ms").alias("max_delay_ms"),
                 F.avg("delay_ms").alias("avg_delay_ms")))


# --- backlogs ------------------------------------------------------------------

PENDING_SETTLEMENTS_SQL = SETTLEMENT_STAGES + """
, present AS (SELECT * FROM settlements WHERE landed_ts <= TIMESTAMPTZ '2026-03-04 12:00:00+00'),
answers AS (SELECT * FROM reservation_receipts WHERE response_ts <= TIMESTAMPTZ '2026-03-04 12:00:00+00'),
got AS (
  SELECT settlement_id, count(DISTINCT leg_no) FILTER (WHERE success AND leg_no IN (0, 1)) AS received
  FROM answers GROUP BY settlement_id
)
SELECT p.settlement_id, 'AWAITING_RESPONSES' AS state, 2 AS expected,
       CAST(coalesce(g.received, 0) AS INTEGER) AS received
FROM present p LEFT JOIN got g USING (settlement_id)
WHERE coalesce(g.received, 0) < 2
UNION ALL
SELECT g.settlement_id, 'AWAITING_CONTEXT', NULL, CAST(g.received AS INTEGER)
FROM got g WHERE g.settlement_id NOT IN (SELECT settlement_id FROM present)
"""

PENDING_PAYMENTS_SQL = SETTLEMENT_STAGES + """
, present AS (SELECT * FROM settlements WHERE landed_ts <= TIMESTAMPTZ '2026-03-04 12:00:00+00'),
receipts_ok AS (
  SELECT settlement_id, count(DISTINCT leg_no) AS n FROM reservation_receipts
  WHERE success AND leg_no IN (0, 1) AND response_ts <= TIMESTAMPTZ '2026-03-04 12:00:00+00'
  GROUP BY settlement_id
),
released AS (SELECT p.* FROM present p JOIN receipts_ok r USING (settlement_id) WHERE r.n = 2),
answers AS (SELECT * FROM payment_status_reports WHERE response_ts <= TIMESTAMPTZ '2026-03-04 12:00:00+00'),
got AS (
  SELECT settlement_id, count(DISTINCT leg_no) FILTER (WHERE success AND leg_no IN (0, 1)) AS received
  FROM answers GROUP BY settlement_id
)
SELECT r.settlement_id, 'AWAITING_RESPONSES' AS state, 2 AS expected,
       CAST(coalesce(g.received, 0) AS INTEGER) AS received
FROM released r LEFT JOIN got g USING (settlement_id)
WHERE coalesce(g.received, 0) < 2
UNION ALL
SELECT g.settlement_id, 'AWAITING_CONTEXT', NULL, CAST(g.received AS INTEGER)
FROM got g WHERE g.settlement_id NOT IN (SELECT settlement_id FROM released)
"""


def pending_settlements(spark: SparkSession, folder: str,
                        as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """What barrier 1 still waits for at ``as_of``: receipts, or their instruction."""
    feeds = load_feeds(spark, folder)
    return pending.pending(trades.open_settlements(feeds.instructions), feeds.receipts,
                           pending.at(as_of), "start_ts")


def pending_payments(spark: SparkSession, folder: str,
                     as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """What barrier 2 still waits for at ``as_of``: status reports, or a release."""
    feeds = load_feeds(spark, folder)
    moment = pending.at(as_of)
    present = trades.open_settlements(feeds.instructions).where(F.col("landed_ts") <= moment)
    reserved = barriers.reservation_stage(
        present, feeds.receipts.where(F.col("response_ts") <= moment), deadline_seconds=None)
    released = reserved.where(F.col("ready_ts").isNotNull()).drop("reservation")
    return pending.pending(released, feeds.status_reports, moment, "ready_ts", present_cols=())
