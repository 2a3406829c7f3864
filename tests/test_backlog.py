"""Unwinding of failed trades, and the backlog across restarts and repeated messages."""

from decimal import Decimal

from pvpsettle.operators import trades
from pvpsettle.operators.unwinding import unwind
from pvpsettle.session import work_dir
from pvpsettle.streaming.backlog import backlog_of, start_backlog

from .builders import instruction, instructions, receipt, receipts, report, reports

DAY = 24 * 3600 * 1000


def test_backlog_loses_reserved_settlements_and_keeps_them_out(spark):
    out = work_dir(spark, "test")
    paths = {"fx_instructions": f"{out}/sent/slice-*", "reservation_receipts": f"{out}/received/slice-*"}

    def arrive(number, sent, received):
        instructions(spark, sent).coalesce(1).write.parquet(f"{out}/sent/slice-{number}")
        receipts(spark, received).coalesce(1).write.parquet(f"{out}/received/slice-{number}")
        start_backlog(spark, paths, out).awaitTermination()
        return sorted(map(tuple, backlog_of(spark, out).collect()))

    incomplete = (*instruction("E")[:3], None, *instruction("E")[4:])
    assert arrive(0, [instruction("A"), instruction("B"), instruction("C"), incomplete],
                  [receipt(1, "A", 0, 5), receipt(1, "A", 0, 5), receipt(2, "A", 7, 5), receipt(3, "B", 0, 5), receipt(4, "B", 1, 5),
                   receipt(5, "C", 0, 5, False), receipt(6, "D", 1, 5), receipt(7, "E", 0, 5, None)]) == [
        ("A", "AWAITING_RESPONSES", 2, 1), ("C", "AWAITING_RESPONSES", 2, 0), ("D", "AWAITING_CONTEXT", None, 1),
        ("E", "AWAITING_CONTEXT", None, 0)]
    # A is reserved days later, B's instruction and a receipt come again, D's instruction comes at last.
    assert arrive(1, [instruction("B"), instruction("D")], [receipt(8, "A", 1, 3 * DAY), receipt(3, "B", 0, 5)]) == [
        ("C", "AWAITING_RESPONSES", 2, 0), ("D", "AWAITING_RESPONSES", 2, 1), ("E", "AWAITING_CONTEXT", None, 0)]


def test_unwinding_returns_payments_and_releases_liquidity(spark):
    settlements = trades.open_settlements(instructions(spark, [instruction(name) for name in "ABCD"] * 2))
    received = [receipt(i, name, leg, 500) for i, (name, leg) in enumerate([("A", 0), ("A", 1), ("B", 0), ("B", 1), ("C", 1), ("C", 2), ("X", 0)])]
    # B's first leg is paid long after its deadline, its second is refused; D is paid once without a reservation.
    reported = [report(1, "A", 0, 900), report(2, "A", 1, 2 * DAY), report(3, "B", 0, DAY), report(3, "B", 0, DAY), report(4, "B", 1, 900, False),
                report(5, "C", 0, 900, None), report(6, "D", 1, 900)]
    found = sorted(tuple(row) for row in unwind(settlements, receipts(spark, received), reports(spark, reported)).collect())
    sell, buy = ("USD", Decimal("1190000.00")), ("EUR", Decimal("1000000.00"))
    assert found == [
        ("B", 0, "RETURN", *sell, "CRBKUS00", "TDBKUS00"),
        ("B", 1, "RELEASE", *buy, "CDBKDE00", None),
        ("C", 1, "RELEASE", *buy, "CDBKDE00", None),
        ("D", 1, "RETURN", *buy, "TRBKDE00", "CDBKDE00"),
    ]
