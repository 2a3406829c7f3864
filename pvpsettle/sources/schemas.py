"""Declared schemas of the feeds and reference tables. Nothing is inferred."""

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

AMOUNT = DecimalType(18, 2)
RATE = DecimalType(18, 10)
TOTAL = DecimalType(28, 2)

# The eight fields every fxtr.014 trade instruction must carry.
TRADE_FIELDS = (
    "buy_amount", "buy_currency", "sell_amount", "sell_currency",
    "trading_delivery_bic", "trading_receiving_bic",
    "counterparty_delivery_bic", "counterparty_receiving_bic",
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INSTRUCTIONS = _struct(
    ("instruction_id", StringType()), ("received_ts", TimestampType()),
    ("landed_ts", TimestampType()), ("buy_amount", AMOUNT), ("buy_currency", StringType()),
    ("sell_amount", AMOUNT), ("sell_currency", StringType()),
    ("trading_delivery_bic", StringType()), ("trading_receiving_bic", StringType()),
    ("counterparty_delivery_bic", StringType()), ("counterparty_receiving_bic", StringType()),
    ("trade_ref", StringType()),
)

RECEIPTS = _struct(
    ("receipt_id", LongType()), ("settlement_id", StringType()), ("leg_no", IntegerType()),
    ("success", BooleanType()), ("response_ts", TimestampType()), ("currency", StringType()),
    ("amount", AMOUNT), ("delivery_bic", StringType()), ("reason", StringType()),
)

STATUS_REPORTS = _struct(
    ("report_id", LongType()), ("settlement_id", StringType()), ("leg_no", IntegerType()),
    ("success", BooleanType()), ("response_ts", TimestampType()), ("currency", StringType()),
    ("amount", AMOUNT), ("delivery_bic", StringType()), ("receiving_bic", StringType()),
    ("reason", StringType()),
)

TRADE_REQUESTS = _struct(
    ("request_id", LongType()), ("requested_ts", TimestampType()),
    ("buy_currency", StringType()), ("sell_currency", StringType()), ("buy_amount", AMOUNT),
    ("trading_slot", IntegerType()), ("counterparty_slot", IntegerType()),
)

FX_QUOTES = _struct(
    ("base_currency", StringType()), ("quote_currency", StringType()), ("rate", RATE),
)

AGENTS = _struct(
    ("bic", StringType()), ("currency", StringType()), ("slot", IntegerType()),
    ("agent_name", StringType()),
)

# A response of either external stage once landed: one row per message.
RESPONSES = _struct(
    ("feed", StringType()), ("message_id", LongType()), ("settlement_id", StringType()),
    ("leg_no", IntegerType()), ("success", BooleanType()), ("response_ts", TimestampType()),
)

TABLES = {
    "fx_instructions": INSTRUCTIONS,
    "reservation_receipts": RECEIPTS,
    "payment_status_reports": STATUS_REPORTS,
    "trade_requests": TRADE_REQUESTS,
    "fx_quotes": FX_QUOTES,
    "settlement_agents": AGENTS,
}
