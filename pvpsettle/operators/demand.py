"""Liquidity demand of paying agents, gross: nothing is netted between legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import plus_seconds, utc_minute
from ..sources.schemas import TOTAL
from .barriers import DEADLINE_SECONDS, OK


def liquidity_demand(legs: DataFrame, keys: list[str | Column] | None = None) -> DataFrame:
    """n_legs and exact total_amount per (``keys``, currency, delivery_bic).

    A hot paying agent is absorbed by the map-side partial aggregate.
    """
    keys = list(keys or [])
    return (legs.groupBy(*keys, "currency", "delivery_bic")
            .agg(F.count(F.lit(1)).alias("n_legs"),
                 F.sum("amount").cast(TOTAL).alias("total_amount")))


def top_agents(demand: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` paying agents with the largest demand per currency.

    Ties go to the smaller BIC. Spark keeps only the top ``k`` rows per
    currency in each task before the shuffle.
    """
    order = Window.partitionBy("currency").orderBy(F.col("total_amount").desc(),
                                                    F.col("delivery_bic").asc())
    return (demand.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("currency", F.col("rank").cast("int").alias("rank"), "delivery_bic",
                    "total_amount"))


def gross_flows(legs: DataFrame) -> DataFrame:
    """Per (bic, currency): legs and amounts paid out and received, never netted."""
    zero = F.lit(0).cast(legs.schema["amount"].dataType)
    sides = F.array(
        F.struct(F.col("delivery_bic").alias("bic"), F.col("currency").alias("currency"),
                 F.lit(1).alias("n_out"), F.col("amount").alias("paid_out"),
                 F.lit(0).alias("n_in"), zero.alias("received")),
        F.struct(F.col("receiving_bic").alias("bic"), F.col("currency").alias("currency"),
                 F.lit(0).alias("n_out"), zero.alias("paid_out"),
                 F.lit(1).alias("n_in"), F.col("amount").alias("received")))
    return (legs.select(F.inline(sides))
            .groupBy("bic", "currency")
            .agg(F.sum("n_out").cast("bigint").alias("n_out"),
                 F.sum("paid_out").cast(TOTAL).alias("paid_out"),
                 F.sum("n_in").cast("bigint").alias("n_in"),
                 F.sum("received").cast(TOTAL).alias("received")))


def reserved_holds(settled: DataFrame, deadline_seconds: float = DEADLINE_SECONDS) -> DataFrame:
    """One row per reserved leg: its amount, and from when until when it is held.

    Liquidity is held from the leg's reservation until the leg is paid. A leg that
    is never paid is let go at the deadline of the stage its settlement reached.
    """
    legs = settled.select("start_ts", "ready_ts", "payment", "reservation",
                          F.posexplode("legs").alias("_i", "_leg"))
    paid = F.get(F.col("payment"), F.col("_i"))
    given_up = plus_seconds(F.coalesce("ready_ts", "start_ts"), deadline_seconds)
    return (legs.select(F.col("_leg.currency").alias("currency"), F.col("_leg.delivery_bic").alias("delivery_bic"),
                        F.col("_leg.amount").alias("amount"),
                        F.get(F.col("reservation"), F.col("_i")).getField("ok_ts").alias("from_ts"),
                        F.when(paid.getField("status") == OK, paid.getField("ok_ts"))
                        .otherwise(given_up).alias("until_ts"))
            .where(F.col("from_ts").isNotNull()))


def peak_held(holds: DataFrame) -> DataFrame:
    """The largest amount each agent holds at one moment per currency, and the first such moment.

    Running sums are taken within minutes, each opened with the balance of the
    minutes before it. So a busy agent's holds are spread over tasks, and only
    its minutes, not its holds, are put in order as a whole.
    """
    pair = ["currency", "delivery_bic"]
    changes = F.array(
        F.struct(F.col("from_ts").alias("ts"), F.col("amount").alias("change"), F.lit(True).alias("begins")),
        F.struct(F.col("until_ts").alias("ts"), (-F.col("amount")).alias("change"), F.lit(False).alias("begins")))
    moments = (holds.select(*pair, F.inline(changes))
               .groupBy(*pair, utc_minute("ts").alias("minute"), "ts")
               .agg(F.sum("change").alias("change"), F.max("begins").alias("begins")))
    before = Window.partitionBy(*pair).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moments.groupBy(*pair, "minute").agg(F.sum("change").alias("change"))
               .select(*pair, "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening")))
    so_far = Window.partitionBy(*pair, "minute").orderBy("ts")
    held = F.col("opening") + F.col("within")
    return (moments.withColumn("within", F.sum("change").over(so_far)).where("begins")
            .join(opening, [*pair, "minute"])
            .groupBy(*pair)
            .agg(F.min(F.struct((-held).alias("less"), "ts")).alias("peak"))
            .select(*pair, (-F.col("peak.less")).cast(TOTAL).alias("peak_amount"),
                    F.col("peak.ts").alias("peak_ts")))
