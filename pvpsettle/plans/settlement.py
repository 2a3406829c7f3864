"""Batch settlement jobs: from the landed feeds to completions and their trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import messages as msg
from ..functions.columns import is_complete, missing_fields, utc_minute
from ..operators import barriers, packages, trades
from ..session import work_dir
from .common import load_feeds, settled
from .settlement_sql import SETTLEMENT_STAGES

# --- settle_trades_batch -------------------------------------------------------

COMPLETED_SETTLEMENTS_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, start_ts, ready_ts, completed_ts, latency_ms,
       buy_currency, buy_amount, sell_currency, sell_amount
FROM completed
"""


def settle_trades_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Settle the landed feeds end to end and publish the results.

    Writes, under a new folder of the checkpoint root: ``quarantine`` (instruction
    rows missing a trade field, with the missing names), ``state`` (every
    settlement with both stages' leg states), ``completed`` and ``unsettled``.
    Returns the completed settlements as stored.
    """
    out = work_dir(spark, "settle_trades_batch")
    feeds = load_feeds(spark, folder)
    (feeds.instructions.where(~is_complete())
     .withColumn("missing", missing_fields())
     .write.parquet(f"{out}/quarantine"))
    state = barriers.settle(trades.open_settlements(feeds.instructions),
                            feeds.receipts, feeds.status_reports)
    state.write.parquet(f"{out}/state")
    stored = spark.read.parquet(f"{out}/state")
    barriers.completed(stored).write.parquet(f"{out}/completed")
    (stored.where(F.col("completed_ts").isNull())
     .select("settlement_id", "outcome", "start_ts", "ready_ts", "legs", "reservation", "payment")
     .write.parquet(f"{out}/unsettled"))
    return spark.read.parquet(f"{out}/completed")


# --- settlement_latency --------------------------------------------------------

SETTLEMENT_LATENCIES_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, start_ts, completed_ts, latency_ms FROM completed
"""


def settlement_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Whole milliseconds from receipt of each instruction to its completion."""
    return (barriers.completed(settled(spark, folder))
            .select("settlement_id", "start_ts", "completed_ts", "latency_ms"))


# --- status_notifications ------------------------------------------------------

STATUS_NOTIFICATIONS_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, completed_ts, buy_currency, buy_amount, sell_currency, sell_amount,
       '--> Sent fxtr.017, Foreign Exchange Trade Status And Details Notification: bought '
       || buy_currency || ' ' || CAST(trunc(buy_amount) AS BIGINT) || ' for '
       || sell_currency || ' ' || CAST(trunc(sell_amount) AS BIGINT) AS text
FROM completed
"""


def notifications(completed: DataFrame) -> DataFrame:
    """fxtr.017 notification of each completed trade with the original amounts."""
    return completed.select("settlement_id", "completed_ts", "buy_currency", "buy_amount",
                            "sell_currency", "sell_amount",
                            msg.notification_text().alias("text"))


def status_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return notifications(barriers.completed(settled(spark, folder)))


# --- message_trace -------------------------------------------------------------

MESSAGE_TRACE_SQL = SETTLEMENT_STAGES + """
, trace_legs AS (
  SELECT l.*, r.ok_ts AS reserved_ts, p.ok_ts AS paid_ts, c.ready_ts
  FROM legs l
  JOIN completed c USING (settlement_id)
  JOIN reservation_legs r USING (settlement_id, leg_no)
  JOIN payment_legs p USING (settlement_id, leg_no)
)
SELECT settlement_id, CAST(NULL AS INTEGER) AS leg_no, start_ts AS ts, 'in' AS direction,
       'fxtr.014' AS msg_type,
       '<-- Received fxtr.014, Foreign Exchange Trade Instruction: buy ' || buy_currency || ' '
       || CAST(trunc(buy_amount) AS BIGINT) || ' for ' || sell_currency || ' '
       || CAST(trunc(sell_amount) AS BIGINT) AS text
FROM completed
UNION ALL
SELECT settlement_id, NULL, completed_ts, 'out', 'fxtr.017',
       '--> Sent fxtr.017, Foreign Exchange Trade Status And Details Notification: bought '
       || buy_currency || ' ' || CAST(trunc(buy_amount) AS BIGINT) || ' for '
       || sell_currency || ' ' || CAST(trunc(sell_amount) AS BIGINT)
FROM completed
UNION ALL
SELECT settlement_id, leg_no, start_ts, 'out', 'camt.050',
       '--> Sent camt.050, Liquidity Credit Transfer: reserve ' || currency || ' '
       || CAST(trunc(amount) AS BIGINT) || ' from ' || delivery_bic
FROM trace_legs
UNION ALL
SELECT settlement_id, leg_no, reserved_ts, 'in', 'camt.025',
       '<-- Received camt.025, Receipt: for liquidity reservation of ' || currency || ' '
       || CAST(trunc(amount) AS BIGINT) || ' from ' || delivery_bic
FROM trace_legs
UNION ALL
SELECT settlement_id, leg_no, ready_ts, 'out', 'pacs.009',
       '--> Sent pacs.009, Financial Institution Credit Transfer: move ' || currency || ' '
       || CAST(trunc(amount) AS BIGINT) || ' from ' || delivery_bic || ' to ' || receiving_bic
FROM trace_legs
UNION ALL
SELECT settlement_id, leg_no, paid_ts, 'in', 'pacs.002',
       '<-- Received pacs.002, FI to FI Payment Status Report: moved ' || currency || ' '
       || CAST(trunc(amount) AS BIGINT) || ' from ' || delivery_bic || ' to ' || receiving_bic
FROM trace_legs
"""


def _trace_row(leg_no, ts, direction, msg_type, text):
    return F.struct(leg_no.cast("int").alias("leg_no"), ts.alias("ts"),
                    F.lit(direction).alias("direction"), F.lit(msg_type).alias("msg_type"),
                    text.alias("text"))


def trace_messages(settled_rows: DataFrame) -> DataFrame:
    """The ten messages of each completed settlement, as an audit trail.

    One projection builds the rows of a settlement and ``inline`` emits them;
    no join or shuffle is needed beyond the settlement plan itself.
    """
    done = settled_rows.where(F.col("completed_ts").isNotNull())

    def per_leg(leg, i):
        c, a = leg.getField("currency"), leg.getField("amount")
        d, r = leg.getField("delivery_bic"), leg.getField("receiving_bic")
        reserved = F.get(F.col("reservation"), i).getField("ok_ts")
        paid = F.get(F.col("payment"), i).getField("ok_ts")
        return F.array(
            _trace_row(i, F.col("start_ts"), "out", msg.CAMT_050, msg.reservation_text(c, a, d)),
            _trace_row(i, reserved, "in", msg.CAMT_025, msg.receipt_text(c, a, d)),
            _trace_row(i, F.col("ready_ts"), "out", msg.PACS_009, msg.payment_text(c, a, d, r)),
            _trace_row(i, paid, "in", msg.PACS_002, msg.status_report_text(c, a, d, r)),
        )

    no_leg = F.lit(None).cast("int")
    rows = F.concat(
        F.array(_trace_row(no_leg, F.col("start_ts"), "in", msg.FXTR_014, msg.instruction_text())),
        F.flatten(F.transform("legs", per_leg)),
        F.array(_trace_row(no_leg, F.col("completed_ts"), "out", msg.FXTR_017,
                           msg.notification_text())),
    )
    return done.select("settlement_id", F.inline(rows))


def message_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit trail of completed settlements to a table and return it."""
    out = work_dir(spark, "message_trace")
    trace_messages(settled(spark, folder)).write.parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


# --- settlement_outcomes -------------------------------------------------------

SETTLEMENT_OUTCOMES_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, outcome, ready_ts, completed_ts FROM outcomes
"""


def settlement_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final outcome of every settlement after both stages."""
    return settled(spark, folder).select("settlement_id", "outcome", "ready_ts", "completed_ts")


# --- leg_status_report ---------------------------------------------------------

LEG_STATUSES_SQL = SETTLEMENT_STAGES + """
SELECT r.settlement_id, r.leg_no,
       CASE WHEN r.ok_ts IS NOT NULL THEN 'OK' WHEN r.refused_ts IS NOT NULL THEN 'REFUSED'
            ELSE 'TIMEOUT' END AS reservation_status,
       coalesce(r.ok_ts, r.refused_ts) AS reserved_ts,
       CASE WHEN p.settlement_id IS NULL THEN NULL
            WHEN p.ok_ts IS NOT NULL THEN 'OK' WHEN p.refused_ts IS NOT NULL THEN 'REFUSED'
            ELSE 'TIMEOUT' END AS payment_status,
       coalesce(p.ok_ts, p.refused_ts) AS paid_ts
FROM reservation_legs r LEFT JOIN payment_legs p USING (settlement_id, leg_no)
"""


def _answer_time(state: F.Column) -> F.Column:
    return (F.when(state.getField("status") == barriers.OK, state.getField("ok_ts"))
            .when(state.getField("status") == barriers.REFUSED, state.getField("refused_ts")))


def leg_statuses(settled_rows: DataFrame) -> DataFrame:
    """Per leg of every settlement: reservation and payment outcome and times."""
    legs = settled_rows.select("settlement_id", "payment",
                               F.posexplode("reservation").alias("_i", "_r"))
    paid = F.get(F.col("payment"), F.col("_i"))
    return legs.select(
        "settlement_id", F.col("_r.leg_no").alias("leg_no"),
        F.col("_r.status").alias("reservation_status"),
        _answer_time(F.col("_r")).alias("reserved_ts"),
        paid.getField("status").alias("payment_status"),
        _answer_time(paid).alias("paid_ts"))


def leg_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return leg_statuses(settled(spark, folder))


# --- one_leg_paid_exposure -----------------------------------------------------

ONE_LEG_PAID_SQL = SETTLEMENT_STAGES + """
SELECT l.settlement_id, l.leg_no, l.currency, l.amount, l.delivery_bic, l.receiving_bic,
       p.ok_ts AS paid_ts
FROM payment_legs p JOIN legs l USING (settlement_id, leg_no)
WHERE p.ok_ts IS NOT NULL
  AND settlement_id IN (SELECT settlement_id FROM payment_legs WHERE ok_ts IS NULL)
"""


def one_leg_paid(settled_rows: DataFrame) -> DataFrame:
    """Paid legs of settlements where some other leg was not paid."""
    partial = settled_rows.where(
        F.exists("payment", lambda x: x.getField("status") == barriers.OK)
        & F.exists("payment", lambda x: x.getField("status") != barriers.OK))
    legs = partial.select("settlement_id", F.posexplode("legs").alias("_i", "_leg"), "payment")
    paid = F.get(F.col("payment"), F.col("_i"))
    return (legs.where(paid.getField("status") == barriers.OK)
            .select("settlement_id", F.col("_i").cast("int").alias("leg_no"),
                    F.col("_leg.currency").alias("currency"), F.col("_leg.amount").alias("amount"),
                    F.col("_leg.delivery_bic").alias("delivery_bic"),
                    F.col("_leg.receiving_bic").alias("receiving_bic"),
                    paid.getField("ok_ts").alias("paid_ts")))


def one_leg_paid_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return one_leg_paid(settled(spark, folder))


# --- payment_exposure_by_agent ------------------------------------------------

PAYMENT_EXPOSURE_SQL = "SELECT currency, delivery_bic, count(*) AS n_legs, " \
    "CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM (" + ONE_LEG_PAID_SQL + \
    ") GROUP BY currency, delivery_bic"


def payment_exposure_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Amount each paying agent moved in trades whose other leg was not paid.

    This is the principal at risk that payment-versus-payment exists to
    remove: it arises only when the payment stage ends with some legs paid.
    """
    exposed = one_leg_paid(settled(spark, folder))
    return (exposed.groupBy("currency", "delivery_bic")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount")))


# --- unexpected_status_reports -------------------------------------------------

UNEXPECTED_STATUS_REPORTS_SQL = SETTLEMENT_STAGES + """
SELECT DISTINCT p.report_id, p.settlement_id, p.leg_no, p.success, p.response_ts
FROM payment_status_reports p
JOIN settlements s USING (settlement_id)
WHERE settlement_id NOT IN (SELECT settlement_id FROM ready)
"""


def unexpected_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Status reports for known settlements that were never released for payment."""
    feeds = load_feeds(spark, folder)
    state = barriers.reservation_stage(trades.open_settlements(feeds.instructions), feeds.receipts)
    not_ready = state.where(F.col("ready_ts").isNull()).select("settlement_id")
    return (feeds.status_reports.join(not_ready, "settlement_id", "left_semi")
            .select("report_id", "settlement_id", "leg_no", "success", "response_ts")
            .distinct())


# --- match_receipts / match_status_reports -------------------------------------

RESERVATION_MATCHES_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, leg_no, request_ts,
       CASE WHEN ok_ts IS NOT NULL THEN 'OK' WHEN refused_ts IS NOT NULL THEN 'REFUSED'
            ELSE 'TIMEOUT' END AS status,
       coalesce(ok_ts, refused_ts) AS response_ts
FROM reservation_legs
"""

PAYMENT_MATCHES_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, leg_no, request_ts,
       CASE WHEN ok_ts IS NOT NULL THEN 'OK' WHEN refused_ts IS NOT NULL THEN 'REFUSED'
            ELSE 'TIMEOUT' END AS status,
       coalesce(ok_ts, refused_ts) AS response_ts
FROM payment_legs
"""


def match_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each reservation request with its receipt's outcome within one minute."""
    feeds = load_feeds(spark, folder)
    state = barriers.reservation_stage(trades.open_settlements(feeds.instructions), feeds.receipts)
    return barriers.leg_outcomes(state, "reservation", "start_ts")


def match_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment instruction with its status report's outcome within one minute."""
    return barriers.leg_outcomes(settled(spark, folder), "payment", "ready_ts")


# --- requests ------------------------------------------------------------------

RESERVATION_REQUESTS_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, leg_no, currency, amount, delivery_bic, start_ts AS request_ts FROM legs
"""

PAYMENT_INSTRUCTIONS_SQL = SETTLEMENT_STAGES + """
SELECT l.settlement_id, l.leg_no, l.currency, l.amount, l.delivery_bic, l.receiving_bic,
       ready.ready_ts AS request_ts
FROM legs l JOIN ready USING (settlement_id)
"""

SPLIT_OBLIGATIONS_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, leg_no, amount, currency, delivery_bic, receiving_bic FROM legs
"""

BRIDGED_TRADES_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id AS instruction_id,
       [{'amount': sell_amount, 'currency': sell_currency,
         'delivery_bic': trading_delivery_bic, 'receiving_bic': counterparty_receiving_bic},
        {'amount': buy_amount, 'currency': buy_currency,
         'delivery_bic': counterparty_delivery_bic, 'receiving_bic': trading_receiving_bic}] AS legs
FROM settlements
"""


def reservation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish camt.050 reservation requests to an outbound table, then return them.

    The requests are stored before anything matches receipts against them.
    """
    out = work_dir(spark, "reservation_requests")
    trades.reservation_requests(trades.open_settlements(
        load_feeds(spark, folder).instructions)).write.parquet(f"{out}/outbound")
    return spark.read.parquet(f"{out}/outbound")


def payment_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish pacs.009 instructions for settlements past barrier 1, then return them."""
    out = work_dir(spark, "payment_instructions")
    feeds = load_feeds(spark, folder)
    ready = barriers.reservation_stage(trades.open_settlements(feeds.instructions), feeds.receipts)
    trades.payment_instructions(ready).write.parquet(f"{out}/outbound")
    return spark.read.parquet(f"{out}/outbound")


def split_obligations(spark: SparkSession, folder: str) -> DataFrame:
    return trades.split_obligations(trades.open_settlements(load_feeds(spark, folder).instructions))


def bridge_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades.bridge_trades(load_feeds(spark, folder).instructions)


# --- barriers without deadline -------------------------------------------------

RESERVATION_BARRIER_SQL = SETTLEMENT_STAGES + """
, ok AS (
  SELECT l.settlement_id, l.leg_no, min(r.response_ts) AS ok_ts
  FROM legs l JOIN reservation_receipts r
    ON r.settlement_id = l.settlement_id AND r.leg_no = l.leg_no AND r.success
  GROUP BY l.settlement_id, l.leg_no
)
SELECT s.settlement_id, s.start_ts, greatest(s.start_ts, max(ok.ok_ts)) AS ready_ts
FROM settlements s JOIN ok USING (settlement_id)
GROUP BY s.settlement_id, s.start_ts HAVING count(*) = 2
"""

PAYMENT_BARRIER_SQL = RESERVATION_BARRIER_SQL.replace(
    "SELECT s.settlement_id, s.start_ts, greatest", ", released AS (\nSELECT s.settlement_id, s.start_ts, greatest"
) + """)
, paid AS (
  SELECT l.settlement_id, l.leg_no, min(p.response_ts) AS ok_ts
  FROM legs l JOIN released USING (settlement_id)
  JOIN payment_status_reports p
    ON p.settlement_id = l.settlement_id AND p.leg_no = l.leg_no AND p.success
  GROUP BY l.settlement_id, l.leg_no
)
SELECT r.settlement_id, r.start_ts, r.ready_ts, greatest(r.ready_ts, max(paid.ok_ts)) AS completed_ts
FROM released r JOIN paid USING (settlement_id)
GROUP BY r.settlement_id, r.start_ts, r.ready_ts HAVING count(*) = 2
"""

RESERVATION_COUNT_RULE_SQL = SETTLEMENT_STAGES + """
, ranked AS (
  SELECT settlement_id, response_ts,
         row_number() OVER (PARTITION BY settlement_id ORDER BY response_ts) AS rn
  FROM reservation_receipts
)
SELECT s.settlement_id, s.start_ts, greatest(s.start_ts, r.response_ts) AS ready_ts
FROM settlements s JOIN ranked r ON r.settlement_id = s.settlement_id AND r.rn = 2
"""

PAYMENT_COUNT_RULE_SQL = RESERVATION_COUNT_RULE_SQL.replace(
    "SELECT s.settlement_id, s.start_ts, greatest(s.start_ts, r.response_ts) AS ready_ts",
    ", released AS (\nSELECT s.settlement_id, s.start_ts, greatest(s.start_ts, r.response_ts) AS ready_ts"
) + """)
, ranked_reports AS (
  SELECT settlement_id, response_ts,
         row_number() OVER (PARTITION BY settlement_id ORDER BY response_ts) AS rn
  FROM payment_status_reports
)
SELECT r.settlement_id, r.start_ts, r.ready_ts, greatest(r.ready_ts, p.response_ts) AS completed_ts
FROM released r JOIN ranked_reports p ON p.settlement_id = r.settlement_id AND p.rn = 2
"""


def reservation_barrier(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 1 without deadline: every leg has some successful receipt."""
    feeds = load_feeds(spark, folder)
    state = barriers.reservation_stage(trades.open_settlements(feeds.instructions),
                                       feeds.receipts, deadline_seconds=None)
    return state.where(F.col("ready_ts").isNotNull()).select("settlement_id", "start_ts", "ready_ts")


def payment_barrier(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 2 without deadline over the releases of barrier 1."""
    feeds = load_feeds(spark, folder)
    state = barriers.reservation_stage(trades.open_settlements(feeds.instructions),
                                       feeds.receipts, deadline_seconds=None)
    state = barriers.payment_stage(state.where(F.col("ready_ts").isNotNull()),
                                   feeds.status_reports, deadline_seconds=None)
    return (state.where(F.col("completed_ts").isNotNull())
            .select("settlement_id", "start_ts", "ready_ts", "completed_ts"))


def reservation_barrier_count_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 1 under the literal rule: as many receipt rows as legs."""
    feeds = load_feeds(spark, folder)
    state = barriers.count_release(trades.open_settlements(feeds.instructions), feeds.receipts,
                                   "start_ts", "ready_ts")
    return state.where(F.col("ready_ts").isNotNull()).select("settlement_id", "start_ts", "ready_ts")


def payment_barrier_count_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 2 under the literal rule over the count-rule releases of barrier 1."""
    feeds = load_feeds(spark, folder)
    settlements = trades.open_settlements(feeds.instructions)
    legs = barriers.most_legs(settlements)
    state = barriers.count_release(settlements, feeds.receipts, "start_ts", "ready_ts", legs)
    state = barriers.count_release(state.where(F.col("ready_ts").isNotNull()),
                                   feeds.status_reports, "ready_ts", "completed_ts", legs)
    return (state.where(F.col("completed_ts").isNotNull())
            .select("settlement_id", "start_ts", "ready_ts", "completed_ts"))


# --- release_linked_trades -----------------------------------------------------

LINKED_TRADES_SQL = SETTLEMENT_STAGES + """
SELECT s.trading_delivery_bic, to_timestamp(epoch_us(s.start_ts) // 60000000 * 60) AS minute_start,
       count(*) AS n_legs, count(r.ok_ts) AS n_reserved,
       CASE WHEN count(r.ok_ts) = count(*) THEN max(r.ok_ts) END AS ready_ts
FROM settlements s JOIN reservation_legs r USING (settlement_id)
GROUP BY 1, 2
"""


def release_linked_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Release packages of linked trades once every leg of every trade is reserved.

    The feed names no packages, so trades that one agent starts within the same
    UTC minute count as linked. Writes ``packages`` and, for all legs of ready
    packages, ``payment_requests`` under a new folder of the checkpoint root.
    Returns the packages as stored.
    """
    out = work_dir(spark, "release_linked_trades")
    keys = ["trading_delivery_bic", "minute_start"]
    feeds = load_feeds(spark, folder)
    (barriers.reservation_stage(trades.open_settlements(feeds.instructions), feeds.receipts)
     .withColumn("minute_start", utc_minute("start_ts"))
     .select(*keys, "settlement_id", "legs", "reservation", "ready_ts")
     .write.parquet(f"{out}/reserved"))
    reserved = spark.read.parquet(f"{out}/reserved")
    packages.package_status(reserved, keys).write.parquet(f"{out}/packages")
    released = spark.read.parquet(f"{out}/packages")
    packages.package_payments(reserved, released, keys).write.parquet(f"{out}/payment_requests")
    return released
