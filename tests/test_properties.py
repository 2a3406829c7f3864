"""Properties of the batch barriers against a brute-force model, on random small feeds."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pvpsettle.operators import barriers, trades

from .builders import at, instruction, instructions, receipt, receipts, report, reports, utc

response = st.tuples(st.sampled_from(["S0", "S1", "S2", "S9"]), st.integers(-1, 2),
                     st.integers(-2_000, 130_000), st.sampled_from([True, False, None]))


def model(starts, res, pay, deadline_ms=60_000):
    """Brute force: earliest success within the window for every leg, both stages."""
    out = {}
    for sid, start in starts.items():
        def stage(request, answers):
            oks = []
            for leg in (0, 1):
                times = [t for s, lg, t, ok in answers
                         if s == sid and lg == leg and ok is True and request <= t <= request + deadline_ms]
                if not times:
                    return None
                oks.append(min(times))
            return max([request, *oks])
        ready = stage(start, res)
        done = stage(ready, pay) if ready is not None else None
        out[sid] = (ready, done)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(res=st.lists(response, max_size=10), pay=st.lists(response, max_size=10),
       late=st.integers(0, 5000))
def test_settle_matches_brute_force(spark, res, pay, late):
    starts = {"S0": 0, "S1": late, "S2": 2 * late}
    inst = instructions(spark, [instruction(s, received_ms=t) for s, t in starts.items()])
    rec = receipts(spark, [receipt(i, s, lg, t, ok) for i, (s, lg, t, ok) in enumerate(res)])
    rep = reports(spark, [report(i, s, lg, t, ok) for i, (s, lg, t, ok) in enumerate(pay)])
    settled = barriers.settle(trades.open_settlements(inst), rec, rep).collect()
    got = {r.settlement_id: (utc(r.ready_ts), utc(r.completed_ts)) for r in settled}
    want = {s: tuple(at(v) if v is not None else None for v in pair)
            for s, pair in model(starts, res, pay).items()}
    assert got == want
    # No payment is ever looked for before every leg is reserved.
    assert all(r.completed_ts is None for r in settled if r.ready_ts is None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(res=st.lists(response, max_size=12))
def test_row_order_does_not_matter(spark, res):
    inst = instructions(spark, [instruction(s) for s in ("S0", "S1", "S2")])
    rows = [receipt(i, s, lg, t, ok) for i, (s, lg, t, ok) in enumerate(res)]
    a = barriers.reservation_stage(trades.open_settlements(inst), receipts(spark, rows))
    b = barriers.reservation_stage(trades.open_settlements(inst), receipts(spark, rows[::-1]))
    def key(r):
        return (r.settlement_id, r.ready_ts)

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_amounts_stay_exact(spark):
    inst = instructions(spark, [instruction("S0", buy=("EUR", "0.01"), sell=("USD", "9999999999999999.99"))])
    legs = trades.split_obligations(trades.open_settlements(inst)).collect()
    assert {r.amount for r in legs} == {Decimal("0.01"), Decimal("9999999999999999.99")}
