"""Approximate reports against brute force on the same data, within their error bounds."""

import math
from collections import defaultdict

from pvpsettle.plans import metrics, reports, settlement

from .builders import utc


def _within_rank(values, returned, q):
    """``returned`` is one of ``values`` and its rank lies within 1 % of n of the exact q-quantile."""
    ordered = sorted(values)
    n = len(ordered)
    exact_rank = max(1, math.ceil(q * n))  # smallest v with at least q*n values <= v
    tolerance = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == returned]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= tolerance


def test_latency_percentiles(spark, sf001):
    by_hour = defaultdict(list)
    for r in settlement.settlement_latency(spark, sf001).collect():
        ts = utc(r.completed_ts)
        by_hour[ts.replace(minute=0, second=0, microsecond=0)].append(r.latency_ms)
    got = metrics.latency_percentiles(spark, sf001).collect()
    assert {utc(r.hour_start) for r in got} == set(by_hour)
    for r in got:
        values = by_hour[utc(r.hour_start)]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _within_rank(values, v, q), (r.hour_start, q, v)


def test_reservation_delay_quantiles(spark, sf001):
    delays = defaultdict(list)
    for r in reports._answered_receipts(spark, sf001).collect():
        delays[(r.currency, r.delivery_bic)].append(r.delay_ms)
    got = reports.reservation_delay_quantiles(spark, sf001).collect()
    assert {(r.currency, r.delivery_bic) for r in got} == set(delays)
    for r in got:
        values = delays[(r.currency, r.delivery_bic)]
        assert r.n == len(values)
        assert _within_rank(values, r.p50_ms, 0.5) and _within_rank(values, r.p99_ms, 0.99)


def test_heavy_agent_pairs(spark, sf001):
    counts = defaultdict(int)
    legs = settlement.split_obligations(spark, sf001).collect()
    for r in legs:
        counts[(r.delivery_bic, r.receiving_bic)] += 1
    total = len(legs)
    got = {(r.delivery_bic, r.receiving_bic): r.est_legs
           for r in reports.heavy_agent_pairs(spark, sf001).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    for pair, est in got.items():
        assert counts[pair] >= 0.009 * total
        assert abs(est - counts[pair]) <= 0.001 * total
