"""Pricing and routing of trade requests into trade instructions.

The quote table and the agent directory are small reference tables; they are
broadcast only after their row count is checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import AMOUNT, RATE

# Sell amounts are rounded down to a multiple of 10,000 units: this many zeros.
SELL_LOT_ZEROS = 4
# Reference tables above this many rows are joined without a broadcast hint.
BROADCAST_ROW_LIMIT = 100_000

MISSING_AMOUNT = "MISSING_AMOUNT"
UNSUPPORTED_PAIR = "UNSUPPORTED_PAIR"
UNKNOWN_AGENT = "UNKNOWN_AGENT"


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows; otherwise let Spark choose."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def rate_matrix(quotes: DataFrame) -> DataFrame:
    """Quotes plus their reverses: reverse rate = 1 / rate, rounded half up to 10 places."""
    reverse = quotes.select(
        F.col("quote_currency").alias("base_currency"),
        F.col("base_currency").alias("quote_currency"),
        F.round(F.lit(1).cast("decimal(1,0)") / F.col("rate"), 10).cast(RATE).alias("rate"))
    return quotes.select("base_currency", "quote_currency", F.col("rate").cast(RATE)).unionByName(reverse)


def price(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``rate`` (sell units per unit bought) and ``sell_amount``.

    The product is exact and then rounded down to a multiple of 10,000.
    Unknown pairs (compared exactly) and missing amounts get null rate and
    sell amount.
    """
    rates = bounded_broadcast(rate_matrix(quotes).select(
        F.col("base_currency").alias("_buy"), F.col("quote_currency").alias("_sell"),
        F.col("rate").alias("_rate")))
    joined = requests.join(rates, (F.col("buy_currency") == F.col("_buy"))
                           & (F.col("sell_currency") == F.col("_sell")), "left")
    priced = F.col("buy_amount").isNotNull() & F.col("_rate").isNotNull()
    gross = F.col("buy_amount") * F.col("_rate")
    return (joined
            .withColumn("rate", F.when(priced, F.col("_rate")))
            .withColumn("sell_amount",
                        F.when(priced, F.floor(gross, F.lit(-SELL_LOT_ZEROS)).cast(AMOUNT)))
            .withColumn("_pair_known", F.col("_rate").isNotNull())
            .drop("_buy", "_sell", "_rate"))


def route(requests: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the four agent BICs of a request from its two preferred slots.

    When both sides ask for the same slot, the counterparty moves to the next
    slot, wrapping at the number of slots per currency. A lookup that finds no
    agent gives a null BIC.
    """
    directory = bounded_broadcast(agents.select("currency", "slot", "bic"))
    slots = (agents.groupBy("currency").agg(F.count(F.lit(1)).alias("_n"))
             .select(F.max("_n")).scalar())
    t, c = F.col("trading_slot"), F.col("counterparty_slot")
    routed = (requests.withColumn("_t", t)
              .withColumn("_c", F.when(c == t, F.pmod(c + 1, slots)).otherwise(c)))
    lookups = [("trading_delivery_bic", "sell_currency", "_t"),
               ("trading_receiving_bic", "buy_currency", "_t"),
               ("counterparty_delivery_bic", "buy_currency", "_c"),
               ("counterparty_receiving_bic", "sell_currency", "_c")]
    for name, ccy, slot in lookups:
        d = directory.select(F.col("currency").alias(f"_{name}_ccy"),
                             F.col("slot").alias(f"_{name}_slot"), F.col("bic").alias(name))
        routed = routed.join(d, (F.col(ccy) == F.col(f"_{name}_ccy"))
                             & (F.col(slot) == F.col(f"_{name}_slot")), "left") \
                       .drop(f"_{name}_ccy", f"_{name}_slot")
    return routed.drop("_t", "_c")


def rejection_reason():
    """The first reason a priced and routed request cannot become an instruction."""
    bics = ["trading_delivery_bic", "trading_receiving_bic",
            "counterparty_delivery_bic", "counterparty_receiving_bic"]
    any_missing = F.lit(False)
    for b in bics:
        any_missing = any_missing | F.col(b).isNull()
    return (F.when(F.col("buy_amount").isNull(), F.lit(MISSING_AMOUNT))
            .when(~F.col("_pair_known"), F.lit(UNSUPPORTED_PAIR))
            .when(any_missing, F.lit(UNKNOWN_AGENT)))
