"""Calling an external system for each request, many calls in flight.

``call_service`` runs inside ``mapInPandas``: each task opens one client from
``client_factory``, sends the requests of each Arrow batch concurrently (at
most ``capacity`` at once), waits up to ``timeout_seconds`` per call and
closes the client when the partition is done. A call that does not answer in
time yields a TIMEOUT row instead of failing the job, and one that raises an
exception an ERROR row. A call's time runs from when it is sent, not while it
waits for its turn; a client must end its calls at some time of its own.

Spark may retry a task, so a request can be sent more than once. Every call
carries ``request_key`` (settlement, leg and message type), which a client
passes on as an idempotency key. Store the responses before reading them
more than once.
"""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import threading
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

OK, REFUSED, TIMEOUT, ERROR = "OK", "REFUSED", "TIMEOUT", "ERROR"

RESPONSE_SCHEMA = StructType([
    StructField("settlement_id", StringType()),
    StructField("leg_no", IntegerType()),
    StructField("msg_type", StringType()),
    StructField("request_key", StringType()),
    StructField("status", StringType()),
    StructField("success", BooleanType()),
    StructField("response_ts", TimestampType()),
])


class ServiceClient(Protocol):
    def call(self, request: dict) -> dict:
        """Send one request; return ``{"success": bool, "response_ts": datetime}``."""

    def close(self) -> None:
        ...


class _Call:
    """One call, timed from when it is sent."""

    def __init__(self, client: ServiceClient, request: dict, seconds: float):
        self.client, self.request, self.seconds = client, request, seconds
        self.sent = threading.Event()
        self.ends = 0.0

    def __call__(self) -> dict:
        self.ends = time.monotonic() + self.seconds
        self.sent.set()
        answer = self.client.call(self.request)
        if time.monotonic() > self.ends:
            raise cf.TimeoutError
        return answer

    def answer(self, future: cf.Future) -> tuple:
        """Status, success and response time."""
        self.sent.wait()
        try:
            answer = future.result(timeout=max(0.0, self.ends - time.monotonic()))
            ok = bool(answer["success"])
            return OK if ok else REFUSED, ok, answer.get("response_ts")
        except cf.TimeoutError:
            return TIMEOUT, None, None
        except Exception:
            return ERROR, None, None


def call_service(requests: DataFrame, client_factory: Callable[[], ServiceClient],
                 msg_type: str, timeout_seconds: float = 60.0, capacity: int = 256,
                 partitions: int | None = None) -> DataFrame:
    """Send every request row to the service; one response row per request.

    Requests are spread over tasks by ``settlement_id`` (not by paying agent,
    whose traffic is skewed), ``partitions`` of them if given.
    """
    cols = requests.columns
    # Ship this module with the plan, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        pool = cf.ThreadPoolExecutor(max_workers=capacity)
        try:
            for batch in batches:
                records = batch.to_dict("records")
                keys = [f"{r['settlement_id']}/{r['leg_no']}/{msg_type}" for r in records]
                calls = [_Call(client, {**r, "request_key": key}, timeout_seconds)
                         for r, key in zip(records, keys)]
                futures = [pool.submit(call) for call in calls]
                rows = [(r["settlement_id"], int(r["leg_no"]), msg_type, key, *call.answer(future))
                        for r, key, call, future in zip(records, keys, calls, futures)]
                yield pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            client.close()

    spread = (requests.repartition(partitions, "settlement_id") if partitions
              else requests.repartition("settlement_id"))
    return spread.select(*cols).mapInPandas(run, RESPONSE_SCHEMA)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def with_response_time(df: DataFrame) -> DataFrame:
    """Fill a missing response time of answered calls with the time of collection."""
    return df.withColumn("response_ts", F.when(F.col("status").isin(OK, REFUSED),
                                               F.coalesce("response_ts", F.current_timestamp())))
