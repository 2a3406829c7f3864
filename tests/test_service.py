"""The external-call operator: answers, timeouts and the in-flight cap.

The clients below are made up for the tests; they answer from the request alone.
"""

import datetime as dt
import threading
import time

from pyspark.sql import functions as F

from pvpsettle.operators import service

CAP = 3


class CappedClient:
    """Sleeps briefly; refuses if more than CAP calls are ever in flight at once."""

    def __init__(self):
        self.lock = threading.Lock()
        self.in_flight = 0

    def call(self, request):
        with self.lock:
            self.in_flight += 1
            over = self.in_flight > CAP
        time.sleep(0.05)
        with self.lock:
            self.in_flight -= 1
        return {"success": not over, "response_ts": request["request_ts"] + dt.timedelta(seconds=1)}

    def close(self):
        pass


class SlowLegClient:
    """Never answers leg 1 in time."""

    def call(self, request):
        if request["leg_no"] == 1:
            time.sleep(2.0)
        return {"success": True, "response_ts": request["request_ts"]}

    def close(self):
        pass


def _requests(spark, n):
    return (spark.range(n).select(F.format_string("S%d", "id").alias("settlement_id"),
                                  (F.col("id") % 2).cast("int").alias("leg_no"),
                                  F.timestamp_seconds(F.lit(1_700_000_000)).alias("request_ts")))


def test_every_request_answered_within_the_cap(spark):
    out = service.call_service(_requests(spark, 40), CappedClient, "camt.050", capacity=CAP,
                               partitions=2).collect()
    assert len(out) == 40 and all(r.status == service.OK for r in out)
    assert len({r.request_key for r in out}) == 40


def test_slow_calls_time_out_without_failing(spark):
    out = service.call_service(_requests(spark, 6), SlowLegClient, "pacs.009",
                               timeout_seconds=0.5, capacity=8, partitions=1).collect()
    by_leg = {(r.leg_no, r.status) for r in out}
    assert by_leg == {(0, service.OK), (1, service.TIMEOUT)}
    assert all(r.response_ts is None for r in out if r.status == service.TIMEOUT)


class EvenClient:
    """Takes equally long for every call."""

    def call(self, request):
        time.sleep(0.6)
        return {"success": True, "response_ts": request["request_ts"]}

    def close(self):
        pass


class FailingClient(EvenClient):
    def call(self, request):
        raise ConnectionError("made up for the test")


def test_calls_waiting_for_their_turn_do_not_time_out(spark):
    out = service.call_service(_requests(spark, 6), EvenClient, "pacs.009", timeout_seconds=1.5,
                               capacity=1, partitions=1).collect()
    assert {r.status for r in out} == {service.OK}
    out = service.call_service(_requests(spark, 6), EvenClient, "pacs.009", timeout_seconds=0.3,
                               capacity=6, partitions=1).collect()
    assert {r.status for r in out} == {service.TIMEOUT}


def test_client_errors_become_rows(spark):
    out = service.call_service(_requests(spark, 2), FailingClient, "pacs.009", partitions=1).collect()
    assert [r.status for r in out] == [service.ERROR] * 2
