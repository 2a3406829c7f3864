"""Linked trades and peak liquidity on hand-worked cases."""

from decimal import Decimal

from pvpsettle.operators import barriers, demand, packages, trades

from .builders import at, instruction, instructions, receipt, receipts, report, reports, utc


def test_one_unreserved_leg_holds_back_the_whole_package(spark):
    opened = trades.open_settlements(instructions(spark, [
        instruction("A"), instruction("B"), instruction("C", bics=("OTHRUS00", "TRBKDE00", "CDBKDE00", "CRBKUS00"))]))
    answers = [receipt(1, "A", 0, 500), receipt(2, "A", 1, 600), receipt(3, "B", 0, 700),
               receipt(4, "B", 1, 700, success=False), receipt(5, "C", 0, 800), receipt(6, "C", 1, 900)]
    reserved = barriers.reservation_stage(opened, receipts(spark, answers))
    keys = ["trading_delivery_bic"]
    status = packages.package_status(reserved, keys)
    found = {r[0]: (r.n_legs, r.n_reserved, utc(r.ready_ts)) for r in status.collect()}
    assert found == {"TDBKUS00": (4, 3, None), "OTHRUS00": (2, 2, at(900))}
    paid = packages.package_payments(reserved, status, keys).collect()
    assert sorted((r.settlement_id, r.leg_no, utc(r.request_ts)) for r in paid) == [("C", 0, at(900)), ("C", 1, at(900))]


def test_liquidity_is_held_until_paid_or_given_up(spark):
    opened = trades.open_settlements(instructions(spark, [
        instruction("A", sell=("USD", "100")), instruction("B", sell=("USD", "30"), received_ms=59_000),
        instruction("C", sell=("USD", "7"), received_ms=1_000)]))
    settled = barriers.settle(
        opened,
        receipts(spark, [receipt(1, "A", 0, 1_000), receipt(2, "A", 1, 2_000), receipt(3, "B", 0, 60_000), receipt(4, "C", 0, 3_000)]),
        reports(spark, [report(1, "A", 0, 3_000), report(2, "A", 1, 4_000)]))
    peaks = {(r.currency, r.delivery_bic): (r.peak_amount, utc(r.peak_ts))
             for r in demand.peak_held(demand.reserved_holds(settled)).collect()}
    # A is paid as C is reserved, so they never add up; C is still held when B is reserved a minute later.
    assert peaks == {("USD", "TDBKUS00"): (Decimal("100.00"), at(1_000)),
                     ("EUR", "CDBKDE00"): (Decimal("1000000.00"), at(2_000))}
    later = demand.peak_held(demand.reserved_holds(settled.where("settlement_id != 'A'"))).first()
    assert (later.peak_amount, utc(later.peak_ts)) == (Decimal("37.00"), at(60_000))
