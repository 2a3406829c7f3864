"""Hand-worked cases: leg direction, deadlines, rounding, rules and the barrier rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pvpsettle.functions.columns import millis_between, utc_date, utc_hour, whole_units
from pvpsettle.operators import barriers, metrics, pending, pricing, quality, trades
from pvpsettle.plans.settlement import leg_statuses, trace_messages
from pvpsettle.sources.schemas import AGENTS, FX_QUOTES, TRADE_REQUESTS

from .builders import at, instruction, instructions, receipt, receipts, report, reports, utc


def _settle(spark, inst_rows, receipt_rows, report_rows):
    return barriers.settle(trades.open_settlements(instructions(spark, inst_rows)),
                           receipts(spark, receipt_rows), reports(spark, report_rows))


def test_one_trade_end_to_end(spark):
    # Buy EUR 1,000,000 for USD 1,190,000: leg 0 pays USD, leg 1 pays EUR.
    settled = _settle(spark, [instruction("T1")],
                      [receipt(1, "T1", 0, 600), receipt(2, "T1", 1, 900)],
                      [report(3, "T1", 0, 1850), report(4, "T1", 1, 1500)])
    row = settled.collect()[0]
    assert utc(row.ready_ts) == at(900) and utc(row.completed_ts) == at(1850)
    assert row.latency_ms == 1850 and row.outcome == barriers.COMPLETED
    legs = trades.split_obligations(trades.open_settlements(instructions(spark, [instruction("T1")])))
    by_leg = {r.leg_no: r for r in legs.collect()}
    assert (by_leg[0].currency, by_leg[0].amount, by_leg[0].delivery_bic, by_leg[0].receiving_bic) == (
        "USD", Decimal("1190000.00"), "TDBKUS00", "CRBKUS00")
    assert (by_leg[1].currency, by_leg[1].amount, by_leg[1].delivery_bic, by_leg[1].receiving_bic) == (
        "EUR", Decimal("1000000.00"), "CDBKDE00", "TRBKDE00")
    trace = trace_messages(settled).collect()
    assert len(trace) == 10
    sent = {(r.msg_type, r.leg_no): utc(r.ts) for r in trace}
    assert sent[("pacs.009", 0)] == sent[("pacs.009", 1)] == at(900)
    assert sent[("fxtr.017", None)] == at(1850)


def test_deadline_is_inclusive(spark):
    settled = _settle(spark, [instruction("T1"), instruction("T2")],
                      [receipt(1, "T1", 0, 60_000), receipt(2, "T1", 1, 100),
                       receipt(3, "T2", 0, 60_001), receipt(4, "T2", 1, 100)], [])
    legs = {(r.settlement_id, r.leg_no): r.reservation_status for r in leg_statuses(settled).collect()}
    assert legs[("T1", 0)] == "OK" and legs[("T2", 0)] == "TIMEOUT"


def test_refusal_then_success_keeps_earliest_success(spark):
    settled = _settle(spark, [instruction("T1")],
                      [receipt(1, "T1", 0, 100, success=False), receipt(2, "T1", 0, 700),
                       receipt(3, "T1", 0, 800), receipt(4, "T1", 1, 500),
                       receipt(5, "T1", 1, 200, success=None)], [])
    assert utc(settled.collect()[0].ready_ts) == at(700)


def test_identical_trades_are_separate_settlements(spark):
    rows = [instruction("A"), instruction("B")]
    assert trades.open_settlements(instructions(spark, rows)).count() == 2


def test_redelivered_instruction_keeps_earliest_landing(spark):
    rows = [instruction("A", landed_ms=5000), instruction("A", landed_ms=1000),
            instruction("A", landed_ms=1000)]
    (row,) = trades.open_settlements(instructions(spark, rows)).collect()
    assert utc(row.landed_ts) == at(1000)


def test_incomplete_instruction_is_not_settled(spark):
    row = list(instruction("A"))
    row[4] = None
    assert trades.open_settlements(instructions(spark, [tuple(row)])).count() == 0
    checked = quality.validate(instructions(spark, [tuple(row)])).collect()[0]
    assert checked.errors == ["buy_currency"] and checked.valid is False


def test_count_rule_counts_rows_not_legs(spark):
    settlements = trades.open_settlements(instructions(spark, [instruction("T1"), instruction("T2")]))
    feed = receipts(spark, [receipt(1, "T1", 0, 300), receipt(2, "T1", 0, 100, success=False),
                            receipt(3, "T2", 0, 100), receipt(4, "T2", 5, 100, success=None)])
    literal = {r.settlement_id: utc(r.ready_ts) for r in
               barriers.count_release(settlements, feed, "start_ts", "ready_ts").collect()}
    assert literal == {"T1": at(300), "T2": at(100)}
    strict = barriers.reservation_stage(settlements, feed, deadline_seconds=None)
    assert strict.where(F.col("ready_ts").isNotNull()).count() == 0


def test_count_rule_waits_for_every_leg_of_larger_trades(spark):
    settlements = (trades.open_settlements(instructions(spark, [instruction("T1")]))
                   .withColumn("legs", F.concat("legs", F.slice("legs", 1, 1))))
    feed = receipts(spark, [receipt(n, "T1", n, 100 * n) for n in (1, 2, 3)])
    (row,) = barriers.count_release(settlements, feed, "start_ts", "ready_ts").collect()
    assert utc(row.ready_ts) == at(300)
    (row,) = barriers.count_release(settlements, feed.where("leg_no < 3"), "start_ts", "ready_ts").collect()
    assert row.ready_ts is None


def test_price_is_floored_before_any_rounding(spark):
    quotes = spark.createDataFrame([("EUR", "USD", Decimal("0.0099999999"))], FX_QUOTES)
    requests = spark.createDataFrame([(1, at(0), "EUR", "USD", Decimal("1000000.01"), 0, 1)], TRADE_REQUESTS)
    (row,) = pricing.price(requests, quotes).collect()
    assert row.sell_amount == 0


def test_floor_and_reverse_rates(spark):
    quotes = spark.createDataFrame([("EUR", "USD", Decimal("1.2000000000"))], FX_QUOTES)
    requests = spark.createDataFrame([
        (1, at(0), "EUR", "USD", Decimal("100000.00"), 0, 1),
        (2, at(0), "EUR", "EUR", Decimal("100000.00"), 0, 1),
        (3, at(0), "EUR", "JPY", Decimal("100000.00"), 0, 1),
        (4, at(0), "USD", "EUR", Decimal("100000.00"), 0, 1),
        (5, at(0), "EUR", "USD", None, 0, 1)], TRADE_REQUESTS)
    priced = {r.request_id: (r.rate, r.sell_amount)
              for r in pricing.price(requests, quotes).collect()}
    assert priced[1] == (Decimal("1.2000000000"), Decimal("120000.00"))
    assert priced[2] == (None, None) and priced[3] == (None, None) and priced[5] == (None, None)
    assert priced[4] == (Decimal("0.8333333333"), Decimal("80000.00"))


def test_slot_clash_moves_counterparty_to_next_slot(spark):
    # Made-up directory: ten agents per currency.
    agents = spark.createDataFrame(
        [(f"{c}BANK{s}", c, s, f"Bank {s}") for c in ("EUR", "USD") for s in range(10)], AGENTS)
    requests = spark.createDataFrame([(1, at(0), "EUR", "USD", Decimal("1.00"), 9, 9),
                                      (2, at(0), "EUR", "USD", Decimal("1.00"), 10, 3)],
                                     TRADE_REQUESTS)
    routed = {r.request_id: r for r in pricing.route(requests, agents).collect()}
    assert routed[1].trading_delivery_bic == "USDBANK9" and routed[1].counterparty_delivery_bic == "EURBANK0"
    assert routed[2].trading_delivery_bic is None and routed[2].counterparty_delivery_bic == "EURBANK3"


def test_buy_amount_lot_rule(spark):
    # Made-up directory with the two currencies the trades use.
    agents = spark.createDataFrame([("TDBKUS00", "USD", 0, "a"), ("CRBKUS00", "USD", 1, "b"),
                                    ("CDBKDE00", "EUR", 0, "c"), ("TRBKDE00", "EUR", 1, "d")], AGENTS)
    amounts = ["50000", "100000", "125000", "10000000", "10050000"]
    rows = [instruction(f"T{i}", buy=("EUR", a), sell=("USD", "120000")) for i, a in enumerate(amounts)]
    breaks = quality.trade_rule_breaks(instructions(spark, rows), agents)
    assert sorted(r.instruction_id for r in breaks.collect()) == ["T0", "T2", "T4"]


def test_trace_amounts_are_truncated(spark):
    df = spark.createDataFrame([(Decimal("12.99"),), (Decimal("-12.99"),)], "a decimal(18,2)")
    assert [r[0] for r in df.select(whole_units("a")).collect()] == ["12", "-12"]


def test_merged_statistics_keep_the_true_maximum(spark):
    parts = spark.createDataFrame([(1100, 1500, 2600, 2), (1200, 1900, 3100, 2)],
                                  "min_ms long, max_ms long, sum_ms long, n long")
    row = metrics.merge_stats(parts, []).collect()[0]
    assert (row.min_ms, row.max_ms, row.sum_ms, row.n) == (1100, 1900, 5700, 4)


def test_window_edges(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    done = spark.createDataFrame([(epoch + dt.timedelta(milliseconds=ms), 10) for ms in (2999, 3000, 9000)],
                                 "completed_ts timestamp, latency_ms long")
    starts = sorted(utc(r.window_start) for r in metrics.window_metrics(done).collect())
    assert [int((s - epoch).total_seconds()) for s in starts] == [0, 3, 9]


def test_time_helpers_are_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 30, 0, 999_999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h"),
                        millis_between(F.lit(ts - dt.timedelta(microseconds=1_999_900)), "ts")
                        .alias("ms")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2026, 3, 2)
    assert row.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert row.ms == 1999


def test_orphan_receipt_is_awaiting_context(spark):
    settlements = trades.open_settlements(instructions(spark, [instruction("T1")]))
    feed = receipts(spark, [receipt(1, "T1", 0, 100), receipt(2, "GHOST", 1, 100)])
    rows = {r.settlement_id: (r.state, r.expected, r.received)
            for r in pending.pending(settlements, feed, pending.at(at(1000)), "start_ts").collect()}
    assert rows == {"T1": ("AWAITING_RESPONSES", 2, 1), "GHOST": ("AWAITING_CONTEXT", None, 1)}


def test_hot_settlement_is_split_off_and_still_exact(spark, monkeypatch):
    from pvpsettle.operators import skew
    monkeypatch.setattr(skew, "HOT_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_MIN_SAMPLED", 50)
    settlements = trades.open_settlements(instructions(spark, [instruction("HOT"), instruction("T2")]))
    rows = [receipt(i, "HOT", i % 2, 100 + i, success=(i % 7 == 0)) for i in range(400)]
    rows += [receipt(1000, "T2", 0, 50), receipt(1001, "T2", 1, 70)]
    feed = receipts(spark, rows)
    hot = skew.hot_settlements(feed, fraction=1.0, min_sampled=50)
    assert [r.settlement_id for r in hot.collect()] == ["HOT"]
    cold, hot_part = skew.split_join(settlements.select("settlement_id", "start_ts"), feed, hot)
    assert cold.count() == 2 and hot_part.count() == 400
    ready = {r.settlement_id: utc(r.ready_ts)
             for r in barriers.reservation_stage(settlements, feed).collect()}
    # Leg 0 first succeeds at i = 0, leg 1 at i = 7.
    assert ready == {"HOT": at(107), "T2": at(70)}
