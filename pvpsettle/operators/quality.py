"""Data-quality checks on landed instructions and responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import missing_fields
from .pricing import bounded_broadcast

UNSUPPORTED_CURRENCY = "UNSUPPORTED_CURRENCY"
SAME_CURRENCY = "SAME_CURRENCY"
AGENT_CURRENCY = "AGENT_CURRENCY"
PAYER_IS_PAYEE = "PAYER_IS_PAYEE"
BUY_AMOUNT = "BUY_AMOUNT"
SELL_AMOUNT = "SELL_AMOUNT"

# Trade rules: the buy amount lies in [BUY_MIN, BUY_MAX] in lots of BUY_LOT;
# the sell amount is a multiple of SELL_LOT.
BUY_MIN, BUY_MAX, BUY_LOT, SELL_LOT = 100_000, 10_000_000, 50_000, 10_000


def validate(instructions: DataFrame) -> DataFrame:
    """Add ``errors`` (names of null trade fields, in order) and ``valid``."""
    return (instructions.withColumn("errors", missing_fields())
            .withColumn("valid", F.size("errors") == 0))


def _flag_join(df: DataFrame, table: DataFrame, on: list[tuple[str, str]], flag: str) -> DataFrame:
    """Left-join ``table`` on column pairs (df column, table column) and add a hit flag."""
    t = table.select(*[F.col(tc).alias(f"_{flag}_{tc}") for _, tc in on]).distinct() \
             .withColumn(flag, F.lit(True))
    cond = None
    for dc, tc in on:
        c = F.col(dc) == F.col(f"_{flag}_{tc}")
        cond = c if cond is None else cond & c
    joined = df.join(bounded_broadcast(t), cond, "left")
    return joined.drop(*[f"_{flag}_{tc}" for _, tc in on]).fillna(False, subset=[flag])


def trade_rule_breaks(instructions: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per (instruction_id, rule) broken, comparing strings exactly."""
    df = instructions
    currencies = agents.select("currency")
    df = _flag_join(df, currencies, [("buy_currency", "currency")], "_buy_ok")
    df = _flag_join(df, currencies, [("sell_currency", "currency")], "_sell_ok")
    for bic, ccy in [("trading_delivery_bic", "sell_currency"),
                     ("counterparty_receiving_bic", "sell_currency"),
                     ("counterparty_delivery_bic", "buy_currency"),
                     ("trading_receiving_bic", "buy_currency")]:
        df = _flag_join(df, agents, [(bic, "bic"), (ccy, "currency")], f"_{bic}_ok")
    agent_ok = (F.col("_trading_delivery_bic_ok") & F.col("_counterparty_receiving_bic_ok")
                & F.col("_counterparty_delivery_bic_ok") & F.col("_trading_receiving_bic_ok"))
    buy, sell = F.col("buy_amount"), F.col("sell_amount")
    rules: list[tuple[str, Column]] = [
        (UNSUPPORTED_CURRENCY, ~(F.col("_buy_ok") & F.col("_sell_ok"))),
        (SAME_CURRENCY, F.col("buy_currency") == F.col("sell_currency")),
        (AGENT_CURRENCY, ~agent_ok),
        (PAYER_IS_PAYEE, (F.col("trading_delivery_bic") == F.col("counterparty_receiving_bic"))
         | (F.col("counterparty_delivery_bic") == F.col("trading_receiving_bic"))),
        (BUY_AMOUNT, (buy < BUY_MIN) | (buy > BUY_MAX) | (buy % BUY_LOT != 0)),
        (SELL_AMOUNT, sell % SELL_LOT != 0),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select("instruction_id", F.explode(broken).alias("rule"))


def response_messages(receipts: DataFrame, status_reports: DataFrame,
                      cols: tuple[str, ...] = ("settlement_id", "leg_no", "success",
                                               "response_ts")) -> DataFrame:
    """Both response feeds as one: ``feed`` ('reservation' or 'payment') and ``message_id``."""
    r = receipts.select(F.lit("reservation").alias("feed"),
                        F.col("receipt_id").alias("message_id"), *cols)
    p = status_reports.select(F.lit("payment").alias("feed"),
                              F.col("report_id").alias("message_id"), *cols)
    return r.unionByName(p)
