"""Column expressions: completeness, legs, times and amounts.

Time buckets are computed from epoch microseconds, so hours and dates are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import TRADE_FIELDS

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete(fields=TRADE_FIELDS) -> Column:
    """True when every required trade field is non-null."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def missing_fields(fields=TRADE_FIELDS) -> Column:
    """Names of the null required fields, in declaration order; never null."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def leg(amount: str, currency: str, delivery: str, receiving: str) -> Column:
    return F.struct(F.col(amount).alias("amount"), F.col(currency).alias("currency"),
                    F.col(delivery).alias("delivery_bic"), F.col(receiving).alias("receiving_bic"))


def fx_trade_legs() -> Column:
    """The payment obligations of an FX trade instruction, in fixed order.

    Leg 0 moves the sell amount from the trading side's delivery agent to the
    counterparty's receiving agent; leg 1 moves the buy amount from the
    counterparty's delivery agent to the trading side's receiving agent.
    """
    return F.array(
        leg("sell_amount", "sell_currency", "trading_delivery_bic", "counterparty_receiving_bic"),
        leg("buy_amount", "buy_currency", "counterparty_delivery_bic", "trading_receiving_bic"),
    )


def millis_between(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return ((diff - diff % F.lit(1000)) / F.lit(1000)).cast("bigint")


def plus_seconds(ts: str | Column, seconds: int | float) -> Column:
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(int(round(seconds * 1_000_000))))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_minute(ts: str | Column) -> Column:
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_units(amount: str | Column) -> Column:
    """An amount truncated toward zero to whole units, as a plain integer string."""
    return col_of(amount).cast("bigint").cast("string")
