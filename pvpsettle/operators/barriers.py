"""The two settlement barriers, in batch.

A barrier holds a settlement until each of its legs is answered. Responses are
joined to settlements on ``settlement_id`` only; the leg number is a filter,
so the join, the per-leg aggregate, the per-settlement aggregate and the join
back to the settlement all share one hash partitioning on ``settlement_id``:
each input is shuffled once. Settlement ids carrying very many responses are
split off and joined map-side (see ``skew``). The number of legs is read from
``legs``.

Two rules are offered:

* :func:`answer_legs` -- every leg needs a successful response (within an
  optional deadline of the request); release is the latest of the request time
  and each leg's earliest success.
* :func:`count_release` -- the literal rule of counting response rows per
  settlement regardless of leg or success; release is the later of the request
  time and the n-th earliest response, n being the number of legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import millis_between, plus_seconds
from .skew import split_join

OK, REFUSED, TIMEOUT = "OK", "REFUSED", "TIMEOUT"
DEADLINE_SECONDS = 60


def usable(responses: DataFrame) -> DataFrame:
    """Responses that carry an answer: ``success`` is known."""
    return (responses.where(F.col("success").isNotNull())
            .select("settlement_id", "leg_no", "success", "response_ts"))


def leg_status(ok_ts: Column, refused_ts: Column) -> Column:
    return (F.when(ok_ts.isNotNull(), F.lit(OK))
            .when(refused_ts.isNotNull(), F.lit(REFUSED))
            .otherwise(F.lit(TIMEOUT)))


def answer_legs(settlements: DataFrame, responses: DataFrame, request_col: str,
                state_col: str, release_col: str,
                deadline_seconds: float | None = DEADLINE_SECONDS) -> DataFrame:
    """Match each leg of each settlement with its responses.

    Adds ``state_col``: per leg ``(leg_no, ok_ts, refused_ts, status)`` where
    ``ok_ts`` is the earliest success and ``refused_ts`` the earliest refusal
    among answers in ``[request, request + deadline]`` (or at any time when
    ``deadline_seconds`` is None); and ``release_col``: the latest of the
    request time and every leg's ``ok_ts`` when all legs are OK, else null.
    Settlements whose ``request_col`` is null get no answers.
    """
    keys = (settlements.where(F.col(request_col).isNotNull())
            .select("settlement_id", F.col(request_col).alias("_req"), F.size("legs").alias("_n")))
    cond = (F.col("leg_no") >= 0) & (F.col("leg_no") < F.col("_n"))
    if deadline_seconds is not None:
        cond = cond & (F.col("response_ts") >= F.col("_req")) & (
            F.col("response_ts") <= plus_seconds("_req", deadline_seconds))
    def answered(joined: DataFrame) -> DataFrame:
        per_leg = (joined.where(cond).groupBy("settlement_id", "leg_no")
                   .agg(F.min(F.when(F.col("success"), F.col("response_ts"))).alias("ok_ts"),
                        F.min(F.when(~F.col("success"), F.col("response_ts"))).alias("refused_ts")))
        # At most one entry per leg of the trade, so the collected list is bounded.
        return (per_leg.groupBy("settlement_id")
                .agg(F.map_from_entries(F.collect_list(
                    F.struct("leg_no", F.struct("ok_ts", "refused_ts")))).alias("_answers")))

    cold, hot = split_join(keys, usable(responses))
    joined = settlements.join(answered(cold), "settlement_id", "left")
    if hot is not None:
        # Hot ids are at most MAX_HOT_KEYS settlements: their answers are broadcast back.
        hot_answers = F.broadcast(answered(hot).withColumnRenamed("_answers", "_hot_answers"))
        joined = (joined.join(hot_answers, "settlement_id", "left")
                  .withColumn("_answers", F.coalesce("_answers", "_hot_answers"))
                  .drop("_hot_answers"))

    def leg_state(_leg, i):
        answer = F.try_element_at(F.col("_answers"), i)
        ok_ts, refused_ts = answer.getField("ok_ts"), answer.getField("refused_ts")
        return F.struct(i.alias("leg_no"), ok_ts.alias("ok_ts"), refused_ts.alias("refused_ts"),
                        leg_status(ok_ts, refused_ts).alias("status"))

    state = F.when(F.col(request_col).isNotNull(), F.transform("legs", leg_state))
    all_ok = F.forall(state_col, lambda x: x.getField("ok_ts").isNotNull())
    latest_ok = F.array_max(F.transform(state_col, lambda x: x.getField("ok_ts")))
    return (joined
            .withColumn(state_col, state)
            .withColumn(release_col, F.when(all_ok, F.greatest(F.col(request_col), latest_ok)))
            .drop("_answers"))


def most_legs(settlements: DataFrame) -> int:
    """The number of legs of the largest trade."""
    return settlements.agg(F.max(F.size("legs"))).first()[0] or 0


def count_release(settlements: DataFrame, responses: DataFrame, request_col: str,
                  release_col: str, max_legs: int | None = None) -> DataFrame:
    """Release once a settlement has as many response rows as legs.

    Every response row counts, whatever its leg or success. Only as many of the
    earliest rows matter as the largest trade has legs, and Spark keeps just
    those per map task before the shuffle, so a settlement id carrying a huge
    number of rows never reaches one task whole. ``max_legs`` spares a run over the
    settlements to find that number.
    """
    max_legs = most_legs(settlements) if max_legs is None else max_legs
    first = Window.partitionBy("settlement_id").orderBy("response_ts")
    earliest = (responses.select("settlement_id", "response_ts")
                .withColumn("_rank", F.row_number().over(first))
                .where(F.col("_rank") <= max_legs))
    keys = (settlements.where(F.col(request_col).isNotNull())
            .select("settlement_id", F.size("legs").alias("_n")))
    counted = (keys.join(earliest, "settlement_id").where(F.col("_rank") <= F.col("_n"))
               .groupBy("settlement_id", "_n")
               .agg(F.count(F.lit(1)).alias("_count"), F.max("response_ts").alias("_nth")))
    return (settlements.join(counted.drop("_n"), "settlement_id", "left")
            .withColumn(release_col, F.when(
                F.col("_count") >= F.size("legs"), F.greatest(F.col(request_col), F.col("_nth"))))
            .drop("_count", "_nth"))


def reservation_stage(settlements: DataFrame, receipts: DataFrame,
                      deadline_seconds: float | None = DEADLINE_SECONDS) -> DataFrame:
    """Barrier 1: adds ``reservation`` leg states and ``ready_ts``."""
    return answer_legs(settlements, receipts, "start_ts", "reservation", "ready_ts",
                       deadline_seconds)


def payment_stage(reserved: DataFrame, status_reports: DataFrame,
                  deadline_seconds: float | None = DEADLINE_SECONDS) -> DataFrame:
    """Barrier 2: adds ``payment`` leg states and ``completed_ts``; needs ``ready_ts``."""
    return answer_legs(reserved, status_reports, "ready_ts", "payment", "completed_ts",
                       deadline_seconds)


COMPLETED = "COMPLETED"
PARTIALLY_PAID = "PARTIALLY_PAID"
PAYMENT_REFUSED = "PAYMENT_REFUSED"
PAYMENT_TIMEOUT = "PAYMENT_TIMEOUT"
RESERVATION_REFUSED = "RESERVATION_REFUSED"
RESERVATION_TIMEOUT = "RESERVATION_TIMEOUT"


def _any_status(state_col: str, status: str) -> Column:
    return F.coalesce(F.exists(state_col, lambda x: x.getField("status") == F.lit(status)),
                      F.lit(False))


def outcome() -> Column:
    """Final outcome of a settled (both stages applied) row."""
    return (F.when(F.col("ready_ts").isNull(),
                   F.when(_any_status("reservation", REFUSED), F.lit(RESERVATION_REFUSED))
                   .otherwise(F.lit(RESERVATION_TIMEOUT)))
            .when(F.col("completed_ts").isNotNull(), F.lit(COMPLETED))
            .when(_any_status("payment", OK), F.lit(PARTIALLY_PAID))
            .when(_any_status("payment", REFUSED), F.lit(PAYMENT_REFUSED))
            .otherwise(F.lit(PAYMENT_TIMEOUT)))


def settle(settlements: DataFrame, receipts: DataFrame, status_reports: DataFrame,
           deadline_seconds: float = DEADLINE_SECONDS) -> DataFrame:
    """Both stages over complete feeds: one row per settlement with its state.

    Adds ``reservation``, ``ready_ts``, ``payment``, ``completed_ts``,
    ``latency_ms`` and ``outcome``. No leg is paid unless all are reserved:
    payment answers are only looked for once ``ready_ts`` is set.
    """
    reserved = reservation_stage(settlements, receipts, deadline_seconds)
    settled = payment_stage(reserved, status_reports, deadline_seconds)
    return (settled
            .withColumn("latency_ms", F.when(F.col("completed_ts").isNotNull(),
                                             millis_between("start_ts", "completed_ts")))
            .withColumn("outcome", outcome()))


def completed(settled: DataFrame) -> DataFrame:
    """Completed settlements with latency and the instruction's amounts."""
    return (settled.where(F.col("completed_ts").isNotNull())
            .select("settlement_id", "start_ts", "ready_ts", "completed_ts", "latency_ms",
                    "buy_currency", "buy_amount", "sell_currency", "sell_amount"))


def leg_outcomes(settled: DataFrame, state_col: str, request_col: str) -> DataFrame:
    """One row per leg of settlements that reached the stage: status and time."""
    return (settled.where(F.col(state_col).isNotNull())
            .select("settlement_id", F.col(request_col).alias("request_ts"),
                    F.inline(state_col))
            .select("settlement_id", "leg_no", "request_ts", "status",
                    F.when(F.col("status") == OK, F.col("ok_ts"))
                    .when(F.col("status") == REFUSED, F.col("refused_ts"))
                    .alias("response_ts")))
