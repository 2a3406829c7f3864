"""What a barrier is still waiting for at a given moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .barriers import answer_legs

AWAITING_RESPONSES = "AWAITING_RESPONSES"
AWAITING_CONTEXT = "AWAITING_CONTEXT"


def at(moment: dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime, independent of session zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)))


def pending(waiting: DataFrame, responses: DataFrame, as_of: Column, request_col: str,
            present_cols: tuple[str, ...] = ("landed_ts",),
            leg_numbers: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Contexts still short of responses, and responses still short of a context.

    ``waiting`` holds the contexts the barrier knows (with ``legs``);
    contexts whose ``present_cols`` are all at or before ``as_of`` are present.
    Responses are present when ``response_ts <= as_of``; there is no deadline.
    ``received`` counts distinct legs with a present successful response;
    for responses without a context it counts among ``leg_numbers``.
    """
    present_cond = F.lit(True)
    for c in present_cols:
        present_cond = present_cond & (F.col(c) <= as_of)
    present = waiting.where(present_cond)
    answers = responses.where(F.col("response_ts") <= as_of)
    state = answer_legs(present, answers, request_col, "_legs", "_released", deadline_seconds=None)
    awaiting = (state.where(F.col("_released").isNull())
                .select("settlement_id", F.lit(AWAITING_RESPONSES).alias("state"),
                        F.size("legs").alias("expected"),
                        F.size(F.filter("_legs", lambda x: x.getField("ok_ts").isNotNull()))
                        .alias("received")))
    ok_leg = F.when(F.col("success") & F.col("leg_no").isin(*leg_numbers), F.col("leg_no"))
    orphans = (answers.join(present.select("settlement_id"), "settlement_id", "left_anti")
               .groupBy("settlement_id")
               .agg(F.size(F.collect_set(ok_leg)).alias("received"))
               .select("settlement_id", F.lit(AWAITING_CONTEXT).alias("state"),
                       F.lit(None).cast("int").alias("expected"), "received"))
    return awaiting.unionByName(orphans)
