"""Response messages seen against the legs they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import split_join


def messages_for_legs(settlements: DataFrame, responses: DataFrame, id_col: str,
                      extra_response_cols: tuple[str, ...] = (),
                      extra_settlement_cols: tuple[str, ...] = ("start_ts",)) -> DataFrame:
    """Distinct response messages naming a leg of a known settlement, with that leg.

    Output: ``id_col``, settlement_id, leg_no, success, response_ts, the leg as
    ``leg_currency``, ``leg_amount``, ``leg_delivery_bic``, ``leg_receiving_bic``,
    plus the requested extra columns. The join is on ``settlement_id`` only and
    the de-duplication groups by columns that include it, so the settlement
    partitioning is shuffled once per input and reused. Hot settlement ids
    are joined map-side and de-duplicated on their own.
    """
    leg = F.get(F.col("legs"), F.col("leg_no"))

    def shaped(joined: DataFrame) -> DataFrame:
        return (joined.where((F.col("leg_no") >= 0) & (F.col("leg_no") < F.size("legs")))
                .select(id_col, "settlement_id", "leg_no", "success", "response_ts",
                        leg.getField("currency").alias("leg_currency"),
                        leg.getField("amount").alias("leg_amount"),
                        leg.getField("delivery_bic").alias("leg_delivery_bic"),
                        leg.getField("receiving_bic").alias("leg_receiving_bic"),
                        *extra_response_cols, *extra_settlement_cols)
                .distinct())

    cold, hot = split_join(
        settlements.select("settlement_id", "legs", *extra_settlement_cols),
        responses.select(id_col, "settlement_id", "leg_no", "success", "response_ts",
                         *extra_response_cols))
    return shaped(cold) if hot is None else shaped(cold).unionByName(shaped(hot))
