"""Data-quality jobs: validation, trade rules, duplicates, orphans, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import millis_between, plus_seconds
from ..operators import barriers, pricing, quality, responses, trades
from ..session import work_dir
from ..sources.feeds import read_table
from ..sources.schemas import TRADE_FIELDS
from .common import load_feeds
from .settlement_sql import COMPLETE, SETTLEMENT_STAGES

VALIDATED_INSTRUCTIONS_SQL = """
SELECT instruction_id, landed_ts,
       list_filter([CASE WHEN buy_amount IS NULL THEN 'buy_amount' END,
                    CASE WHEN buy_currency IS NULL THEN 'buy_currency' END,
                    CASE WHEN sell_amount IS NULL THEN 'sell_amount' END,
                    CASE WHEN sell_currency IS NULL THEN 'sell_currency' END,
                    CASE WHEN trading_delivery_bic IS NULL THEN 'trading_delivery_bic' END,
                    CASE WHEN trading_receiving_bic IS NULL THEN 'trading_receiving_bic' END,
                    CASE WHEN counterparty_delivery_bic IS NULL THEN 'counterparty_delivery_bic' END,
                    CASE WHEN counterparty_receiving_bic IS NULL THEN 'counterparty_receiving_bic' END],
                   lambda x: x IS NOT NULL) AS errors,
       """ + f"({COMPLETE})" + """ AS valid
FROM fx_instructions
"""


def validate_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every instruction row valid or rejected; route each kind to its table."""
    out = work_dir(spark, "validate_instructions")
    checked = quality.validate(read_table(spark, folder, "fx_instructions"))
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(~F.col("valid")).write.parquet(f"{out}/rejected")
    stored.where(F.col("valid")).drop("errors", "valid").write.parquet(f"{out}/accepted")
    return stored.select("instruction_id", "landed_ts", "errors", "valid")


TRADE_RULE_BREAKS_SQL = SETTLEMENT_STAGES + """
, flags AS (
  SELECT s.settlement_id AS instruction_id, s.*,
    (buy_currency IN (SELECT currency FROM settlement_agents)
     AND sell_currency IN (SELECT currency FROM settlement_agents)) AS ccy_ok,
    (EXISTS (SELECT 1 FROM settlement_agents a WHERE a.bic = s.trading_delivery_bic AND a.currency = s.sell_currency)
     AND EXISTS (SELECT 1 FROM settlement_agents a WHERE a.bic = s.counterparty_receiving_bic AND a.currency = s.sell_currency)
     AND EXISTS (SELECT 1 FROM settlement_agents a WHERE a.bic = s.counterparty_delivery_bic AND a.currency = s.buy_currency)
     AND EXISTS (SELECT 1 FROM settlement_agents a WHERE a.bic = s.trading_receiving_bic AND a.currency = s.buy_currency)) AS agents_ok
  FROM settlements s
)
SELECT instruction_id, 'UNSUPPORTED_CURRENCY' AS rule FROM flags WHERE NOT ccy_ok
UNION ALL SELECT instruction_id, 'SAME_CURRENCY' FROM flags WHERE buy_currency = sell_currency
UNION ALL SELECT instruction_id, 'AGENT_CURRENCY' FROM flags WHERE NOT agents_ok
UNION ALL SELECT instruction_id, 'PAYER_IS_PAYEE' FROM flags
  WHERE trading_delivery_bic = counterparty_receiving_bic OR counterparty_delivery_bic = trading_receiving_bic
UNION ALL SELECT instruction_id, 'BUY_AMOUNT' FROM flags
  WHERE buy_amount < 100000 OR buy_amount > 10000000 OR buy_amount % 50000 <> 0
UNION ALL SELECT instruction_id, 'SELL_AMOUNT' FROM flags WHERE sell_amount % 10000 <> 0
"""


def check_trade_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule breaks of complete instructions, written to a rule-breaks table."""
    out = work_dir(spark, "check_trade_rules")
    instructions = trades.complete_instructions(read_table(spark, folder, "fx_instructions"))
    breaks = quality.trade_rule_breaks(instructions, read_table(spark, folder, "settlement_agents"))
    breaks.write.parquet(f"{out}/rule_breaks")
    return spark.read.parquet(f"{out}/rule_breaks")


IMPLIED_RATES_SQL = SETTLEMENT_STAGES + """
, rates AS (
  SELECT base_currency, quote_currency, rate FROM fx_quotes
  UNION ALL
  SELECT quote_currency, base_currency, CAST(round(1 / rate, 10) AS DECIMAL(18,10)) FROM fx_quotes
)
SELECT s.settlement_id AS instruction_id, s.buy_currency, s.sell_currency, r.rate AS quoted_rate,
       CAST(s.sell_amount AS DOUBLE) / CAST(s.buy_amount AS DOUBLE) AS implied_rate,
       (CAST(s.sell_amount AS DOUBLE) / CAST(s.buy_amount AS DOUBLE)) / CAST(r.rate AS DOUBLE) - 1 AS deviation
FROM settlements s JOIN rates r ON r.base_currency = s.buy_currency AND r.quote_currency = s.sell_currency
WHERE s.buy_amount > 0
"""


def implied_rate_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Each instruction's implied rate against the quoted rate of its pair."""
    instructions = trades.complete_instructions(read_table(spark, folder, "fx_instructions"))
    rates = pricing.bounded_broadcast(pricing.rate_matrix(read_table(spark, folder, "fx_quotes")))
    implied = F.col("sell_amount").cast("double") / F.col("buy_amount").cast("double")
    return (instructions.where(F.col("buy_amount") > 0)
            .join(rates, (F.col("buy_currency") == F.col("base_currency"))
                  & (F.col("sell_currency") == F.col("quote_currency")))
            .select("instruction_id", "buy_currency", "sell_currency",
                    F.col("rate").alias("quoted_rate"), implied.alias("implied_rate"),
                    (implied / F.col("rate").cast("double") - F.lit(1.0)).alias("deviation")))


DUPLICATE_INSTRUCTIONS_SQL = """
SELECT instruction_id, count(*) AS copies, count(DISTINCT landed_ts) AS landings,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM fx_instructions GROUP BY instruction_id HAVING count(*) > 1
"""


def duplicate_instruction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Instruction ids delivered more than once, with copies and landing times."""
    return (read_table(spark, folder, "fx_instructions").groupBy("instruction_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("landed_ts").alias("landings"),
                 F.min("landed_ts").alias("first_landed_ts"),
                 F.max("landed_ts").alias("last_landed_ts"))
            .where(F.col("copies") > 1))


_RESPONSES = """
WITH responses AS (
  SELECT 'reservation' AS feed, receipt_id AS message_id, settlement_id, leg_no, success, response_ts
  FROM reservation_receipts
  UNION ALL
  SELECT 'payment', report_id, settlement_id, leg_no, success, response_ts FROM payment_status_reports
)
"""

DUPLICATE_RESPONSES_SQL = _RESPONSES + """
SELECT feed, settlement_id, leg_no, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (WHERE success) AS n_success
FROM responses GROUP BY feed, settlement_id, leg_no HAVING count(*) > 1
"""


def duplicate_response_report(spark: SparkSession, folder: str) -> DataFrame:
    """Legs with more than one response row in a feed."""
    feeds = load_feeds(spark, folder)
    msgs = quality.response_messages(feeds.receipts, feeds.status_reports)
    return (msgs.groupBy("feed", "settlement_id", "leg_no")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("message_id").alias("n_messages"),
                 F.count_distinct(F.when(F.col("success"), F.col("message_id"))).alias("n_success"))
            .where(F.col("n_rows") > 1))


ORPHAN_RESPONSES_SQL = _RESPONSES + """
SELECT DISTINCT feed, message_id, settlement_id, leg_no, response_ts,
       CASE WHEN settlement_id NOT IN (SELECT instruction_id FROM fx_instructions) THEN 'UNKNOWN_SETTLEMENT'
            ELSE 'UNKNOWN_LEG' END AS reason
FROM responses
WHERE settlement_id NOT IN (SELECT instruction_id FROM fx_instructions) OR leg_no NOT IN (0, 1)
"""


def orphan_responses(spark: SparkSession, folder: str, leg_numbers: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Responses naming no known instruction, or a leg number no trade has."""
    feeds = load_feeds(spark, folder)
    known = (feeds.instructions.select(F.col("instruction_id").alias("settlement_id"))
             .distinct().withColumn("_known", F.lit(True)))
    msgs = quality.response_messages(feeds.receipts, feeds.status_reports,
                                     ("settlement_id", "leg_no", "response_ts"))
    reason = (F.when(F.col("_known").isNull(), F.lit("UNKNOWN_SETTLEMENT"))
              .when(~F.col("leg_no").isin(*leg_numbers), F.lit("UNKNOWN_LEG")))
    return (msgs.join(known, "settlement_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("feed", "message_id", "settlement_id", "leg_no", "response_ts", "reason")
            .distinct())


DEADLINE_BREACHES_SQL = SETTLEMENT_STAGES + """
SELECT DISTINCT 'reservation' AS feed, r.receipt_id AS message_id, r.settlement_id, r.leg_no, r.success,
       (epoch_us(r.response_ts) - epoch_us(l.start_ts)) // 1000 AS delay_ms
FROM reservation_receipts r JOIN legs l USING (settlement_id, leg_no)
WHERE r.success IS NOT NULL AND r.response_ts > l.start_ts + INTERVAL 60 SECOND
UNION ALL
SELECT DISTINCT 'payment', p.report_id, p.settlement_id, p.leg_no, p.success,
       (epoch_us(p.response_ts) - epoch_us(ready.ready_ts)) // 1000
FROM payment_status_reports p JOIN legs l USING (settlement_id, leg_no) JOIN ready USING (settlement_id)
WHERE p.success IS NOT NULL AND p.response_ts > ready.ready_ts + INTERVAL 60 SECOND
"""


def deadline_breaches(spark: SparkSession, folder: str,
                      deadline_seconds: float = barriers.DEADLINE_SECONDS) -> DataFrame:
    """Responses that arrived after the deadline of their request, at either stage."""
    feeds = load_feeds(spark, folder)
    state = barriers.reservation_stage(trades.open_settlements(feeds.instructions), feeds.receipts,
                                       deadline_seconds)
    late = []
    for feed, table, id_col, req in [("reservation", feeds.receipts, "receipt_id", "start_ts"),
                                     ("payment", feeds.status_reports, "report_id", "ready_ts")]:
        waiting = state.where(F.col(req).isNotNull()).select(
            "settlement_id", "legs", F.col(req).alias("_request_ts"))
        answered = responses.messages_for_legs(
            waiting, table.where(F.col("success").isNotNull()), id_col,
            extra_settlement_cols=("_request_ts",))
        late.append(answered.where(F.col("response_ts") > plus_seconds("_request_ts", deadline_seconds))
                    .select(F.lit(feed).alias("feed"), F.col(id_col).alias("message_id"),
                            "settlement_id", "leg_no", "success",
                            millis_between("_request_ts", "response_ts").alias("delay_ms")))
    return late[0].unionByName(late[1])


ECHO_MISMATCHES_SQL = SETTLEMENT_STAGES + """
, echoes AS (
  SELECT DISTINCT 'reservation' AS feed, r.receipt_id AS message_id, r.settlement_id, r.leg_no,
         r.currency <> l.currency AS c, r.amount <> l.amount AS a, r.delivery_bic <> l.delivery_bic AS d,
         false AS rb
  FROM reservation_receipts r JOIN legs l USING (settlement_id, leg_no)
  UNION ALL
  SELECT DISTINCT 'payment', p.report_id, p.settlement_id, p.leg_no,
         p.currency <> l.currency, p.amount <> l.amount, p.delivery_bic <> l.delivery_bic,
         p.receiving_bic <> l.receiving_bic
  FROM payment_status_reports p JOIN legs l USING (settlement_id, leg_no)
)
SELECT feed, message_id, settlement_id, leg_no,
       list_filter([CASE WHEN c THEN 'currency' END, CASE WHEN a THEN 'amount' END,
                    CASE WHEN d THEN 'delivery_bic' END, CASE WHEN rb THEN 'receiving_bic' END],
                   lambda x: x IS NOT NULL) AS mismatched
FROM echoes WHERE c OR a OR d OR rb
"""


def echo_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose echoed leg differs from the leg their instruction defines."""
    feeds = load_feeds(spark, folder)
    settlements = trades.open_settlements(feeds.instructions)

    def differs(echo: str, leg: str):
        return F.when(~F.col(echo).eqNullSafe(F.col(leg)), F.lit(echo.lstrip("_")))

    parts = []
    for feed, table, id_col, fields in [
            ("reservation", feeds.receipts, "receipt_id", ("currency", "amount", "delivery_bic")),
            ("payment", feeds.status_reports, "report_id",
             ("currency", "amount", "delivery_bic", "receiving_bic"))]:
        echoed = table.select(id_col, "settlement_id", "leg_no", "success", "response_ts",
                              *[F.col(f).alias(f"_{f}") for f in fields])
        answered = responses.messages_for_legs(settlements, echoed, id_col,
                                               extra_response_cols=tuple(f"_{f}" for f in fields),
                                               extra_settlement_cols=())
        mismatched = F.array_compact(F.array(*[differs(f"_{f}", f"leg_{f}") for f in fields]))
        parts.append(answered.select(F.lit(feed).alias("feed"), F.col(id_col).alias("message_id"),
                                     "settlement_id", "leg_no", mismatched.alias("mismatched"))
                     .where(F.size("mismatched") > 0))
    return parts[0].unionByName(parts[1])


IDENTICAL_TRADES_SQL = SETTLEMENT_STAGES + """
SELECT buy_amount, buy_currency, sell_amount, sell_currency, trading_delivery_bic,
       trading_receiving_bic, counterparty_delivery_bic, counterparty_receiving_bic,
       count(*) AS n_ids, min(start_ts) AS first_received_ts, max(start_ts) AS last_received_ts
FROM settlements GROUP BY ALL HAVING count(*) >= 2
"""


def identical_trade_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of different instruction ids carrying exactly the same trade."""
    instructions = trades.complete_instructions(read_table(spark, folder, "fx_instructions"))
    return (instructions.groupBy(*TRADE_FIELDS)
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.min("received_ts").alias("first_received_ts"),
                 F.max("received_ts").alias("last_received_ts"))
            .where(F.col("n_ids") >= 2))
