"""Streaming jobs over replayed feeds. Each takes ``(spark, folder)``.

The feeds in ``folder`` are staged as time-ordered slices (see ``replay``) and
read as file streams, a few slices per trigger, with ``availableNow`` so a job
ends once the history is consumed. Against live feeds the same queries run
with a processing-time trigger. Every query checkpoints under the session's
checkpoint folder.

The settlement merges each micro-batch into a :class:`~.book.SettlementBook` and then
publishes what is new in it: requests as trades open and are reserved, completions,
notifications. Each micro-batch has its own folder in every table, which a repeated
micro-batch replaces, so nothing is published twice.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import fx_trade_legs, is_complete, millis_between
from ..operators import barriers, demand, metrics, trades
from ..operators.intake import admit
from ..operators.quality import response_messages
from ..plans import reports, settlement as batch_settlement
from ..plans.landing import LANDED_RESPONSES_SQL, LEDGER_SQL
from ..plans.settlement_sql import SETTLEMENT_STAGES
from ..session import stream_partitions, work_dir
from ..sources import landing
from ..sources.feeds import read_table
from ..sources.schemas import TABLES
from . import replay
from .book import EVENT_COLUMNS, PAYMENT, RESERVATION, SettlementBook, feed_events, ledger_rows

# Reference SQL: each streaming job ends in the same rows as its batch form.
STREAMED_COMPLETIONS_SQL = batch_settlement.COMPLETED_SETTLEMENTS_SQL
STREAMED_OUTCOMES_SQL = batch_settlement.SETTLEMENT_OUTCOMES_SQL
STREAMED_NOTIFICATIONS_SQL = batch_settlement.STATUS_NOTIFICATIONS_SQL
STREAMED_TRACE_SQL = batch_settlement.MESSAGE_TRACE_SQL
STREAMED_DEMAND_SQL = reports.LIQUIDITY_DEMAND_SQL
STREAMED_RESPONSES_SQL = LANDED_RESPONSES_SQL
THROTTLED_INSTRUCTIONS_SQL = "SELECT * FROM fx_instructions"

STREAMED_RESERVATION_BARRIER_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, start_ts, CASE WHEN ready_ts IS NULL THEN 'TIMEOUT' ELSE 'RELEASED' END AS outcome,
       ready_ts AS released_ts
FROM outcomes
"""

STREAMED_PAYMENT_BARRIER_SQL = SETTLEMENT_STAGES + """
SELECT settlement_id, ready_ts, CASE WHEN completed_ts IS NULL THEN 'TIMEOUT' ELSE 'RELEASED' END AS outcome,
       completed_ts AS released_ts
FROM outcomes WHERE ready_ts IS NOT NULL
"""

STREAMED_LEDGER_SQL = LEDGER_SQL

STREAMED_MATCHES_SQL = f"""
SELECT 'reservation' AS stage, * FROM ({batch_settlement.RESERVATION_MATCHES_SQL})
UNION ALL
SELECT 'payment', * FROM ({batch_settlement.PAYMENT_MATCHES_SQL})
"""

# The n-th row waits for the greatest of all earlier rows' times less their number of seconds.
ADMITTED_SQL = """
WITH numbered AS (SELECT instruction_id, landed_ts, row_number() OVER (ORDER BY landed_ts, instruction_id) AS n FROM fx_instructions),
admitted AS (
  SELECT instruction_id, landed_ts, to_seconds(n) + max(landed_ts - to_seconds(n)) OVER (ORDER BY n) AS admitted_ts FROM numbered
)
SELECT *, (epoch_us(admitted_ts) - epoch_us(landed_ts)) // 1000 AS wait_ms FROM admitted
"""

STREAMED_REQUESTS_SQL = SETTLEMENT_STAGES + """
SELECT 'camt.050' AS msg_type, settlement_id, leg_no, currency, amount, delivery_bic, NULL::VARCHAR AS receiving_bic,
       outcomes.start_ts AS request_ts
FROM legs JOIN outcomes USING (settlement_id)
UNION ALL
SELECT 'pacs.009', settlement_id, leg_no, currency, amount, delivery_bic, receiving_bic, outcomes.ready_ts
FROM legs JOIN outcomes USING (settlement_id) WHERE ready_ts IS NOT NULL
"""

FEEDS = ("fx_instructions", "reservation_receipts", "payment_status_reports")
# All that the settlement reads of the feeds.
SETTLED_COLUMNS = ("instruction_id", "settlement_id", *EVENT_COLUMNS)
# How much later than others a completion may be stored and still enter its window.
LATEST_COMPLETION = "1 day"

# What a table holds of the settlements of one micro-batch.
Publish = Callable[[DataFrame], DataFrame]


def stage_feeds(spark: SparkSession, folder: str, out: str, feeds=FEEDS, columns: Collection[str] | None = None) -> dict[str, str]:
    """Stage each feed for replay under ``out/replay``; return its stream path.

    Only ``columns`` are kept, if given; a stream shows the others as null.
    The feeds are staged concurrently: each is a short chain of small jobs,
    and Spark runs jobs submitted from several threads side by side.
    """
    tables = {kind: read_table(spark, folder, kind) for kind in feeds}
    slices = replay.slices_for(*tables.values())

    def stage(kind: str) -> tuple[str, str]:
        path = f"{out}/replay/{kind}"
        kept = [name for name in tables[kind].columns if columns is None or name in columns]
        replay.stage_replay(tables[kind].select(*kept), replay.FEED_TIME[kind], path, slices)
        return kind, f"{path}/slice-*"

    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        return dict(pool.map(stage, feeds))


def stream_of(spark: SparkSession, path: str, kind: str, max_files: int | None = None) -> DataFrame:
    """The files at ``path`` as a stream of at most ``max_files`` per trigger; 0 means all, None as many as suit the files there."""
    if max_files is None:
        try:
            max_files = replay.slices_at_once(len(spark.read.schema(TABLES[kind]).parquet(path).inputFiles()))
        except AnalysisException:  # nothing has arrived yet
            max_files = 1
    reader = spark.readStream.schema(TABLES[kind])
    if max_files and max_files > 0:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


# Settlements that are new to a stage, and what is published of them.
OPENED, READY, DONE = "opened_in", "ready_in", "completed_in"
TABLES_OF_RUN: dict[str, tuple[str, Publish]] = {
    "reservation_requests": (OPENED, trades.reservation_requests),
    "payment_requests": (READY, trades.payment_instructions),
    "completions": (DONE, barriers.completed),
    "notifications": (DONE, batch_settlement.notifications),
    "audit": (DONE, batch_settlement.trace_messages),
}


def start_settlement(spark: SparkSession, paths: dict[str, str], out: str, tables: tuple[str, ...],
                     trigger: dict | None = None, max_files: dict[str, int] | None = None) -> StreamingQuery:
    """Settle the feeds as they arrive: the book is ``out/book``, and each of ``tables`` is ``out/{name}``.

    ``max_files`` limits the files per trigger of single feeds (see :func:`stream_of`).
    """
    book = SettlementBook(spark, f"{out}/book", slice_seconds=None)
    events = feed_events(*[stream_of(spark, paths[kind], kind, (max_files or {}).get(kind)) for kind in FEEDS])

    def merge(batch: DataFrame, number: int) -> None:
        rows = book.merge(batch, number)

        def publish(name: str) -> None:
            reached, build = TABLES_OF_RUN[name]
            build(rows.where(F.col(reached) == number)).write.mode("overwrite").parquet(f"{out}/{name}/merge={number}")

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(publish, tables))

    return (events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoints/settlement")
            .trigger(**(trigger or {"availableNow": True})).start())


def run_settlement(spark: SparkSession, folder: str, job: str, *tables: str) -> str:
    """Replay the three feeds through the settlement; return the folder with the book and ``tables``."""
    out = work_dir(spark, job)
    start_settlement(spark, stage_feeds(spark, folder, out, columns=SETTLED_COLUMNS), out, tables).awaitTermination()
    return out


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out}/{name}").drop("merge")


def book_of(spark: SparkSession, out: str) -> DataFrame:
    """Every settlement, as the last micro-batch left it."""
    return SettlementBook(spark, f"{out}/book").current()


def settle_trades_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Completed settlements of the streaming run, one row each; payment requests have a table of their own."""
    return published(spark, run_settlement(spark, folder, "settle_trades_stream", "payment_requests", "completions"), "completions")


def stream_outbound_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that external systems read: reserve when a trade opens, pay once all its legs are reserved.

    Both tables fill while the settlement runs. A request is published in the micro-batch
    in which its settlement first gets that far, and never again.
    """
    out = run_settlement(spark, folder, "stream_outbound_requests", "reservation_requests", "payment_requests")
    columns = ["settlement_id", "leg_no", "currency", "amount", "delivery_bic", "receiving_bic", "request_ts"]
    reserve = published(spark, out, "reservation_requests").withColumn("receiving_bic", F.lit(None).cast("string"))
    return (reserve.select(F.lit("camt.050").alias("msg_type"), *columns)
            .unionByName(published(spark, out, "payment_requests").select(F.lit("pacs.009").alias("msg_type"), *columns)))


def stream_upsert_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement ledger, kept current while the settlement streams."""
    return ledger_rows(book_of(spark, run_settlement(spark, folder, "stream_upsert_settlement_ledger")))


def stream_reservation_barrier(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 1 decisions of the streaming run: RELEASED or TIMEOUT per settlement."""
    return (book_of(spark, run_settlement(spark, folder, "stream_reservation_barrier"))
            .select("settlement_id", "start_ts", F.when(F.col("ready_ts").isNull(), "TIMEOUT").otherwise("RELEASED").alias("outcome"),
                    F.col("ready_ts").alias("released_ts")))


def stream_payment_barrier(spark: SparkSession, folder: str) -> DataFrame:
    """Barrier 2 decisions of the streaming run for settlements released at barrier 1."""
    return (book_of(spark, run_settlement(spark, folder, "stream_payment_barrier")).where("ready_ts IS NOT NULL")
            .select("settlement_id", "ready_ts", F.when(F.col("completed_ts").isNull(), "TIMEOUT").otherwise("RELEASED").alias("outcome"),
                    F.col("completed_ts").alias("released_ts")))


def stream_match_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg's reservation and payment request with its answer: accepted, refused or timed out.

    The book answers every request after each micro-batch; an answer is final once
    the feeds have passed the request's deadline.
    """
    settled = book_of(spark, run_settlement(spark, folder, "stream_match_responses"))
    legs = [barriers.leg_outcomes(settled, feed, request).select(F.lit(feed).alias("stage"), "*")
            for feed, request in ((RESERVATION, "start_ts"), (PAYMENT, "ready_ts"))]
    return legs[0].unionByName(legs[1])


def stream_settlement_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every settlement, kept in a table that each micro-batch updates."""
    return (book_of(spark, run_settlement(spark, folder, "stream_settlement_outcomes"))
            .select("settlement_id", "outcome", "ready_ts", "completed_ts"))


def stream_status_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """fxtr.017 notifications appended to an outbound table as trades complete."""
    return published(spark, run_settlement(spark, folder, "stream_status_notifications", "notifications"), "notifications")


def traced_settlement_run(spark: SparkSession, folder: str) -> DataFrame:
    """The traced run: audit trail and notifications of every completed trade."""
    return published(spark, run_settlement(spark, folder, "traced_settlement_run", "notifications", "audit"), "audit")


def settlement_metrics_run(spark: SparkSession, folder: str, seconds: int = metrics.WINDOW_SECONDS) -> DataFrame:
    """Latency and throughput per 3-second window, each window appended once, final.

    A second query reads the completions while the settlement writes them. Windows
    close a day behind the latest completion, as an instruction can land long after it
    was received; a completion stored later still is in no window, but in the
    completions. When the feeds end, a last row moves time on and closes all windows.
    """
    out = work_dir(spark, "settlement_metrics_run")
    completions = f"{out}/completions"
    paths = stage_feeds(spark, folder, out, columns=SETTLED_COLUMNS)
    empty = SettlementBook(spark, f"{out}/book").nothing(feed_events(*[read_table(spark, folder, kind) for kind in FEEDS]))
    barriers.completed(empty).write.parquet(f"{completions}/merge=-1")
    done = spark.readStream.schema(barriers.completed(empty).schema).parquet(completions).withWatermark("completed_ts", LATEST_COMPLETION)
    with stream_partitions(spark):
        windows = (metrics.window_metrics(done, seconds).writeStream.format("parquet")
                   .option("checkpointLocation", f"{out}/checkpoints/metrics").trigger(processingTime="1 second").start(f"{out}/metrics"))
    try:
        start_settlement(spark, paths, out, ("completions",)).awaitTermination()
        last = F.timestamp_seconds(F.lit(2**33)).alias("completed_ts")
        (spark.range(1).select(last).write.parquet(f"{completions}/merge={2**31 - 1}"))
        windows.processAllAvailable()
    finally:
        windows.stop()
    return spark.read.parquet(f"{out}/metrics")


def resume_settlement_stream(spark: SparkSession, folder: str, stop_after_batches: int = 2) -> DataFrame:
    """Stop the settlement stream part way, restart it from its checkpoint, and finish.

    The first run is stopped after ``stop_after_batches`` micro-batches, perhaps amid the
    next one; the second resumes from the same checkpoint, book and tables.
    """
    out = work_dir(spark, "resume_settlement_stream")
    paths = stage_feeds(spark, folder, out, columns=SETTLED_COLUMNS)
    first = start_settlement(spark, paths, out, ("completions",), trigger={"processingTime": "0 seconds"})
    try:
        while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < stop_after_batches - 1):
            first.awaitTermination(0.2)
    finally:
        first.stop()
    start_settlement(spark, paths, out, ("completions",)).awaitTermination()
    return published(spark, out, "completions")


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    versions = spark.read.parquet(path)
    latest = versions.select(F.max("version")).scalar()
    return versions.where(F.col("version") == latest).drop("version")


def throttled_instruction_stream(spark: SparkSession, folder: str, max_files: int = 2) -> DataFrame:
    """Read the instruction feed as a stream taking at most ``max_files`` files per trigger.

    The cap paces intake only: every stored row arrives exactly once.
    """
    out = work_dir(spark, "throttled_instruction_stream")
    paths = stage_feeds(spark, folder, out, feeds=("fx_instructions",))
    (stream_of(spark, paths["fx_instructions"], "fx_instructions", max_files)
     .writeStream.format("parquet")
     .option("checkpointLocation", f"{out}/checkpoints/intake")
     .trigger(availableNow=True).start(f"{out}/intake")).awaitTermination()
    return spark.read.schema(TABLES["fx_instructions"]).parquet(f"{out}/intake")


def rate_limited_intake(spark: SparkSession, folder: str, rate: float = 1) -> DataFrame:
    """Admit instructions at ``rate`` rows a second, whatever the files hold, and show how long each one waits.

    A micro-batch goes on from the last admission of those before it, so how the
    input is cut changes nothing.
    """
    out = work_dir(spark, "rate_limited_intake")
    paths = stage_feeds(spark, folder, out, feeds=("fx_instructions",))
    columns = ["instruction_id", "landed_ts"]

    def write(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        last = None
        if number > 0:
            last = (session.read.parquet(f"{out}/admitted").where(F.col("merge") < number)
                    .agg(F.max(F.unix_micros("admitted_ts"))).first()[0])
        admitted = admit(batch.select(*columns), work_dir(session, "rate_limited_intake-order"), rate, last)
        admitted.write.mode("overwrite").parquet(f"{out}/admitted/merge={number}")

    (stream_of(spark, paths["fx_instructions"], "fx_instructions").writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{out}/checkpoints/intake").trigger(availableNow=True).start()).awaitTermination()
    return published(spark, out, "admitted")


def stream_liquidity_demand(spark: SparkSession, folder: str,
                            redelivery_window: str = "1 hour") -> DataFrame:
    """Running liquidity demand per currency and paying agent as instructions stream in.

    Redelivered instruction ids are dropped while their first copy is within
    ``redelivery_window`` of event time, which bounds the de-duplication state.
    Each micro-batch's totals are merged into a versioned demand table.
    """
    out = work_dir(spark, "stream_liquidity_demand")
    paths = stage_feeds(spark, folder, out, feeds=("fx_instructions",))
    legs = (stream_of(spark, paths["fx_instructions"], "fx_instructions")
            .where(is_complete())
            .withWatermark("landed_ts", redelivery_window)
            .dropDuplicatesWithinWatermark(["instruction_id"])
            .withColumnRenamed("instruction_id", "settlement_id")
            .withColumn("legs", fx_trade_legs()))
    legs = trades.split_obligations(legs)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = demand.liquidity_demand(batch)
        if batch_id > 0:
            previous = session.read.parquet(f"{out}/demand/version={batch_id - 1}")
            totals = (previous.unionByName(totals).groupBy("currency", "delivery_bic")
                      .agg(F.sum("n_legs").alias("n_legs"),
                           F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")))
        totals.write.mode("overwrite").parquet(f"{out}/demand/version={batch_id}")

    with stream_partitions(spark):
        query = (legs.writeStream.foreachBatch(merge)
                 .option("checkpointLocation", f"{out}/checkpoints/demand")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_version(spark, f"{out}/demand")


def stream_response_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land both response feeds continuously: quarantine unusable rows, land each message once.

    Each micro-batch appends only messages not yet in the landed table, so a
    message redelivered any time later, or a retried batch, lands nothing new. A
    redelivered message has the ``response_ts`` it came with first.
    """
    out = work_dir(spark, "stream_response_landing")
    paths = stage_feeds(spark, folder, out, feeds=("reservation_receipts", "payment_status_reports"),
                        columns=("receipt_id", "report_id", "settlement_id", "leg_no", "success", "response_ts"))
    msgs = response_messages(stream_of(spark, paths["reservation_receipts"], "reservation_receipts"),
                             stream_of(spark, paths["payment_status_reports"],
                                       "payment_status_reports"))

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bad = batch.where(~F.coalesce(landing.usable_response(), F.lit(False))).distinct()
        landing.append_new(session, bad, f"{out}/quarantine", ["feed", "message_id"], "response_ts")
        good = batch.where(landing.usable_response()).distinct()
        landing.append_new(session, good, f"{out}/responses", ["feed", "message_id"], "response_ts")

    (msgs.writeStream.foreachBatch(land)
     .option("checkpointLocation", f"{out}/checkpoints/landing")
     .trigger(availableNow=True).start()).awaitTermination()
    return spark.read.parquet(f"{out}/responses")


def window_metrics_processing_time(spark: SparkSession, folder: str, seconds: int = metrics.WINDOW_SECONDS) -> DataFrame:
    """Wall-clock latency and throughput per window of processing time.

    Each completion's latency runs from its start to the moment the settlement stored
    it, and it is counted in the window of that moment: the measure of how fast the
    running system settles, not of the data's own times.
    """
    out = run_settlement(spark, folder, "window_metrics_processing_time", "completions")
    stored = F.col("_metadata.file_modification_time")
    done = (spark.read.parquet(f"{out}/completions").select("*", stored.alias("stored_ts"))
            .withColumn("latency_ms", millis_between("start_ts", F.col("stored_ts"))))
    return metrics.window_metrics(done, seconds, F.col("stored_ts"))
