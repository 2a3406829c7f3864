"""A table of settlements that is kept current by merging increments of the feeds.

A response counts only within a minute of its request, so whether a settlement is
reserved and paid depends on the two minutes after its start alone. Settlements and
responses are therefore kept in slices of time: merging an increment reads and rewrites
only the slices that its rows belong to, however old they are. Nothing is dropped for
being late, no timers are needed, and the rules are those of the batch settlement,
applied to all rows of a slice.

Each merge has a number and writes a folder of its own, so one that failed and runs
again replaces just what it had written, and readers never see half a slice.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import is_complete, millis_between
from ..operators import barriers, trades
from ..sources.schemas import INSTRUCTIONS, RECEIPTS, TRADE_FIELDS

INSTRUCTION, RESERVATION, PAYMENT = "instruction", "reservation", "payment"
OPEN, RESERVED, COMPLETED = "OPEN", "RESERVED", "COMPLETED"
SLICE_SECONDS = 6 * 3600
# Slices that fit the feeds span this part of the first increment's time, but never less than SHORTEST_SLICE.
SLICES_PER_MERGE = 4
SHORTEST_SLICE = 10 * 60
MOST_LEGS = 2
# In which merge a settlement was opened, reserved and completed.
MARKS = ("opened_in", "ready_in", "completed_in")
KNOWN = ", ".join(["settlement_id string", *[f"{mark} long" for mark in MARKS]])
# Longest time from the start of a settlement to an answer that still counts.
REACH_SECONDS = 2 * barriers.DEADLINE_SECONDS

_FIELDS = {field.name: field.dataType for schema in (RECEIPTS, INSTRUCTIONS) for field in schema}
EVENT_COLUMNS = ("received_ts", "landed_ts", *TRADE_FIELDS, "leg_no", "success", "response_ts")


def _events(feed: str, rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.lit(feed).alias("feed"), F.col(key).alias("settlement_id"),
                       *[F.col(name) if name in rows.columns else F.lit(None).cast(_FIELDS[name]).alias(name)
                         for name in EVENT_COLUMNS])


def feed_events(instructions: DataFrame, receipts: DataFrame, status_reports: DataFrame) -> DataFrame:
    """Rows of all three feeds that can matter to a settlement, as one table or stream."""
    answers = F.col("settlement_id").isNotNull() & F.col("success").isNotNull() & F.col("response_ts").isNotNull()
    return (_events(INSTRUCTION, instructions.where(F.col("instruction_id").isNotNull() & is_complete()), "instruction_id")
            .unionByName(_events(RESERVATION, receipts.where(answers), "settlement_id"))
            .unionByName(_events(PAYMENT, status_reports.where(answers), "settlement_id")))


def state_of() -> Column:
    return (F.when(F.col("completed_ts").isNotNull(), COMPLETED)
            .when(F.col("ready_ts").isNotNull(), RESERVED).otherwise(OPEN))


def settled_times(events: DataFrame, bridge: trades.Bridge = trades.bridge_fx_trade, most_legs: int = MOST_LEGS) -> DataFrame:
    """Both stages over events: each settlement's trade and the times of its answers, as plain columns.

    Each feed is shuffled once, by settlement. Both stages work on a few numbers for each
    settlement, and what the trade says is joined to them at the end. Trades have up to
    ``most_legs`` legs.
    """
    first = F.min(F.struct("landed_ts", "received_ts", *TRADE_FIELDS)).alias("trade")
    opened = (events.where(F.col("feed") == INSTRUCTION).groupBy("settlement_id").agg(first)
              .select("settlement_id", "trade.*", F.col("trade.received_ts").alias("start_ts")))
    times = bridge(opened).select("settlement_id", "start_ts", F.size("legs").alias("n_legs"))
    for feed, request, released in ((RESERVATION, "start_ts", "ready_ts"), (PAYMENT, "ready_ts", "completed_ts")):
        answers = (events.where((F.col("feed") == feed) & F.col("leg_no").between(0, most_legs - 1))
                   .select(F.col("settlement_id").alias("answered_id"), "leg_no", "success", "response_ts"))
        in_time = F.expr(f"answered_id = settlement_id AND response_ts BETWEEN {request} AND {request} + INTERVAL '{barriers.DEADLINE_SECONDS}' SECOND")
        # Files compress so well that Spark may take a long feed for a short one, and send it whole to every task.
        times = times.join(answers.hint("merge"), in_time, "left").groupBy(*times.columns).agg(*[
            F.expr(f"min(IF(leg_no = {leg} AND {test}, response_ts, NULL)) AS {feed}_{name}_{leg}")
            for leg in range(most_legs) for name, test in (("ok", "success"), ("refused", "NOT success"))])
        oks = [f"{feed}_ok_{leg}" for leg in range(most_legs)]
        all_ok = " AND ".join(f"(n_legs <= {leg} OR {ok} IS NOT NULL)" for leg, ok in enumerate(oks))
        latest = ", ".join(f"IF(n_legs > {leg}, {ok}, NULL)" for leg, ok in enumerate(oks))
        times = times.selectExpr("*", f"IF(n_legs IS NOT NULL AND {all_ok}, greatest({request}, {latest}), NULL) AS {released}")
    return opened.drop("start_ts", "received_ts").join(times.drop("n_legs").hint("merge"), "settlement_id")


def describe_settlements(settled: DataFrame, bridge: trades.Bridge = trades.bridge_fx_trade, most_legs: int = MOST_LEGS) -> DataFrame:
    """Add legs, what became of each, and the outcome to :func:`settled_times`: the same rows as :func:`barriers.settle` gives."""

    def legs_of(feed: str, request: str) -> str:
        legs = ", ".join(
            f"struct({leg} AS leg_no, {feed}_ok_{leg} AS ok_ts, {feed}_refused_{leg} AS refused_ts, CASE WHEN {feed}_ok_{leg} IS NOT NULL "
            f"THEN '{barriers.OK}' WHEN {feed}_refused_{leg} IS NOT NULL THEN '{barriers.REFUSED}' ELSE '{barriers.TIMEOUT}' END AS status)"
            for leg in range(most_legs))
        return f"IF({request} IS NOT NULL, slice(array({legs}), 1, size(legs)), NULL) AS {feed}"

    columns = ["start_ts", "landed_ts", *TRADE_FIELDS, "legs", "ready_ts", "completed_ts"]
    marks = [mark for mark in MARKS if mark in settled.columns]
    return (bridge(settled.withColumn("received_ts", F.col("start_ts")))
            .selectExpr("settlement_id", *columns, legs_of(RESERVATION, "start_ts"), legs_of(PAYMENT, "ready_ts"), *marks)
            .select("*", barriers.outcome().alias("outcome"), state_of().alias("state"),
                    F.when(F.col("completed_ts").isNotNull(), millis_between("start_ts", "completed_ts")).alias("latency_ms")))


class SettlementBook:
    """Settlements at ``path``, in slices of ``slice_seconds`` of their start time.

    A merge rewrites whole slices, so a slice should not hold much more than an increment
    brings. Without ``slice_seconds``, the first increment decides: the busier the feeds,
    the shorter the slices. The choice is stored with the book.
    A message that is delivered again must carry the ``received_ts`` it came with first.
    ``bridge`` derives the legs of a trade. Only times and trades are stored; what follows
    from them is derived again by those who read it.
    """

    def __init__(self, spark: SparkSession, path: str, bridge: trades.Bridge = trades.bridge_fx_trade,
                 slice_seconds: int | None = SLICE_SECONDS):
        self.spark, self.path, self.bridge, self.slice_seconds = spark, path, bridge, slice_seconds
        # For each slice, the merges that brought events, and those that rewrote its settlements.
        self.merges = {name: self._stored(name) for name in ("events", "settlements")}

    def _fit_slices(self, events: DataFrame) -> int:
        """The stored length of a slice; without one, a length that suits the first events."""
        try:
            return self.spark.read.schema("seconds int").parquet(f"{self.path}/slices").first().seconds
        except (AnalysisException, AttributeError):  # nothing is stored yet
            pass
        # Few rows come very late, so the middle nine tenths tell how much time an increment spans.
        moment = F.unix_seconds(F.coalesce("response_ts", "received_ts"))
        low, high = events.select(F.percentile_approx(moment, [0.05, 0.95], 1000)).first()[0] or (0, 0)
        seconds = min(SLICE_SECONDS, max(SHORTEST_SLICE, (high - low) // SLICES_PER_MERGE))
        self.spark.range(1).select(F.lit(seconds).cast("int").alias("seconds")).write.mode("overwrite").parquet(f"{self.path}/slices")
        return seconds

    def _parts(self, path: str) -> list[tuple[int, int]]:
        """The (merge, slice) folders at ``path`` that hold rows: told by the names of their files, which need not be read."""
        try:
            files = self.spark.read.schema("settlement_id string").parquet(path).inputFiles()
        except AnalysisException:  # nothing is stored yet
            return []
        return sorted({(int(merge), int(slice_no)) for file in files for merge, slice_no in re.findall(r"/merge=(\d+)/slice=(-?\d+)/", file)})

    def _stored(self, name: str) -> dict[int, list[int]]:
        found = defaultdict(list)
        for merge, slice_no in self._parts(f"{self.path}/{name}"):
            found[slice_no].append(merge)
        return found

    def _read(self, name: str, parts: list[tuple[int, int]], schema: StructType | str | None = None) -> DataFrame:
        """The given (merge, slice) folders only; with a ``schema``, Spark need not open a file to find it."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return (reader.option("basePath", f"{self.path}/{name}")
                .parquet(*[f"{self.path}/{name}/merge={merge}/slice={slice_no}" for merge, slice_no in parts]))

    def _slices(self) -> Column:
        """Slices a row belongs to: an answer also counts for settlements that began just before."""
        def number(seconds: Column) -> Column:
            return F.floor(seconds / F.lit(self.slice_seconds)).cast("int")

        answered = F.unix_seconds("response_ts")
        return F.when(F.col("feed") == INSTRUCTION, F.array(F.coalesce(number(F.unix_seconds("received_ts")), F.lit(-1)))).otherwise(
            F.array_distinct(F.array(number(answered), number(answered - REACH_SECONDS))))

    def merge(self, events: DataFrame, number: int) -> DataFrame:
        """Merge new events (see :func:`feed_events`); return the settlements of all slices they touch.

        ``number`` must grow from merge to merge; merging under the last number again
        replaces that merge. ``opened_in``, ``ready_in`` and ``completed_in`` tell in which merge a
        settlement got that far, so what is new equals ``number``. Merging events again
        changes nothing else.
        """
        for merges in self.merges.values():
            for slice_no in list(merges):
                merges[slice_no] = [merge for merge in merges[slice_no] if merge < number]
        self.slice_seconds = self.slice_seconds or self._fit_slices(events)
        (events.withColumn("slice", F.explode(self._slices()))
         .write.mode("overwrite").option("compression", "zstd").partitionBy("slice", "feed").parquet(f"{self.path}/events/merge={number}"))
        touched = self._written("events", number)
        if not touched:
            return self.nothing(events)
        for slice_no in touched:
            self.merges["events"][slice_no].append(number)
        landed = self._read("events", [(merge, slice_no) for slice_no in touched for merge in self.merges["events"][slice_no]], events.schema)
        settlements = self._settle(landed, touched, number)
        (settlements.write.mode("overwrite").option("compression", "zstd").partitionBy("slice")
         .parquet(f"{self.path}/settlements/merge={number}"))
        settled = self._written("settlements", number)
        if not settled:
            return self.nothing(events)
        for slice_no in settled:
            self.merges["settlements"][slice_no].append(number)
        return describe_settlements(self.spark.read.schema(settlements.schema).parquet(f"{self.path}/settlements/merge={number}"), self.bridge)

    def nothing(self, events: DataFrame) -> DataFrame:
        """The columns of :meth:`merge`, without rows."""
        return describe_settlements(self._settle(self.spark.createDataFrame([], events.schema), [], 0), self.bridge)

    def _written(self, name: str, number: int) -> list[int]:
        """The slices that a merge has written."""
        return [slice_no for _, slice_no in self._parts(f"{self.path}/{name}/merge={number}")]

    def _settle(self, landed: DataFrame, touched: list[int], number: int) -> DataFrame:
        settled = settled_times(landed, self.bridge)
        start = F.floor(F.unix_seconds("start_ts") / F.lit(self.slice_seconds)).cast("int")
        settled = settled.withColumn("slice", F.coalesce(start, F.lit(-1)))
        before = [(merges[-1], slice_no) for slice_no in touched if (merges := self.merges["settlements"][slice_no])]
        marks = dict(zip(MARKS, (F.lit(True), F.col("ready_ts").isNotNull(), F.col("completed_ts").isNotNull()), strict=True))
        if before:
            known = self._read("settlements", before, KNOWN).select("settlement_id", *[F.col(mark).alias(f"was_{mark}") for mark in marks])
            settled = settled.join(known.hint("merge"), "settlement_id", "left")
        for mark, reached in marks.items():
            earlier = F.col(f"was_{mark}") if before else F.lit(None).cast("long")
            settled = settled.withColumn(mark, F.when(reached, F.coalesce(earlier, F.lit(number).cast("long"))))
        return settled.drop(*[f"was_{mark}" for mark in marks])

    def current(self) -> DataFrame:
        """Every settlement as of the last merge."""
        parts = [(merges[-1], slice_no) for slice_no, merges in self.merges["settlements"].items() if merges]
        return describe_settlements(self._read("settlements", parts), self.bridge)


def ledger_rows(settled: DataFrame) -> DataFrame:
    """The settlement ledger: each settlement's stage and release times."""
    return settled.select("settlement_id", "state", "start_ts", "ready_ts", "completed_ts")
