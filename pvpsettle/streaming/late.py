"""Instructions that land too late for a live settlement: set aside, reported, settled afterwards.

An instruction is late when it was received over a minute before the newest one that
had landed by then. The intake tells late rows from the others while it runs, and the
live settlement takes only the others. A recovery then settles the late trades from
all responses and adds those that complete to the same table of completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_complete, millis_between
from ..operators import barriers, trades
from ..plans.common import load_feeds
from ..plans.settlement import SETTLEMENT_OUTCOMES_SQL
from ..plans.settlement_sql import COMPLETE
from ..session import work_dir
from . import jobs, replay

LATE_SECONDS = 60
MINUTE_US = 60_000_000

RECOVERED_SQL = f"""
WITH placed AS (
  SELECT *, max(received_ts) OVER (ORDER BY landed_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS high_ts
  FROM fx_instructions
),
first_rows AS (
  SELECT DISTINCT ON (instruction_id) instruction_id AS settlement_id, received_ts, landed_ts, high_ts
  FROM placed WHERE {COMPLETE} ORDER BY instruction_id, landed_ts
)
SELECT settlement_id, received_ts, landed_ts, (epoch_us(high_ts) - epoch_us(received_ts)) // 1000 AS behind_ms,
       outcome, ready_ts, completed_ts
FROM first_rows JOIN ({SETTLEMENT_OUTCOMES_SQL}) USING (settlement_id)
WHERE high_ts - received_ts > INTERVAL {LATE_SECONDS} SECOND
"""


def newest_before(times: DataFrame, minutes: DataFrame) -> DataFrame:
    """Add to ``times``, one row for each ``landed_us``, the greatest ``received_us`` of all earlier ones, ``high_us``.

    The running maximum is worked out within each minute and carried on from minute to
    minute, so no task sees all rows. ``minutes`` has the greatest ``received_us`` of each.
    """
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("minute", F.max("received_us").over(earlier).alias("carried_us"))
    within = Window.partitionBy("minute").orderBy("landed_us").rowsBetween(Window.unboundedPreceding, -1)
    return (times.withColumn("within_us", F.max("received_us").over(within)).join(carried, "minute", "left")
            .withColumn("high_us", F.greatest("within_us", "carried_us")).drop("within_us", "carried_us"))


def start_intake(spark: SparkSession, path: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Split arriving instructions into ``out/on_time`` and ``out/late``; late ones get their ``high_ts``.

    Rows must come in order of ``landed_ts``; how they are cut into micro-batches changes
    nothing. Each micro-batch leaves two marks for those after it: the newest
    ``received_ts`` at its last landing time, and the newest before that time.

    A row is late by its two times alone. So only these are shuffled, once reduced to the
    newest and oldest of each landing time, and the few landing times with late rows then
    pick the rows. A micro-batch leaves one file of rows in time, so that a stream over
    them advances as this one did.
    """
    minute = F.floor(F.col("landed_us") / MINUTE_US).alias("minute")

    def split(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumns({"landed_us": F.unix_micros("landed_ts"), "received_us": F.unix_micros("received_ts")})
        newest = [F.max(name).alias(name) for name in ("landed_us", "received_us")]
        rows.groupBy(minute).agg(*newest).write.mode("overwrite").parquet(f"{out}/minutes/batch={number}")
        minutes = session.read.parquet(f"{out}/minutes/batch={number}")
        last = F.lit(minutes.agg(F.max("landed_us")).first()[0]).cast("long")
        times = rows.select("landed_us", "received_us", F.col("received_us").alias("oldest_us"))
        if number > 0:
            marks = session.read.parquet(f"{out}/marks").where(F.col("batch") < number)
            minutes = minutes.unionByName(marks.select(minute, "landed_us", "received_us")).groupBy("minute").agg(*newest)
            times = times.unionByName(marks.select("landed_us", "received_us", F.lit(None).cast("long").alias("oldest_us")))
        times = (times.groupBy("landed_us").agg(F.max("received_us").alias("received_us"), F.min("oldest_us").alias("oldest_us"))
                 .select("*", minute))
        late_us = LATE_SECONDS * 1_000_000
        (newest_before(times, minutes).where((F.col("high_us") - F.col("oldest_us") > late_us) | F.col("landed_us").eqNullSafe(last))
         .select("landed_us", "received_us", "high_us").write.mode("overwrite").parquet(f"{out}/late_times/batch={number}"))
        found = session.read.parquet(f"{out}/late_times/batch={number}")
        (found.where(F.col("landed_us").eqNullSafe(last))
         .selectExpr("inline(array(struct(landed_us, received_us), struct(landed_us - 1 AS landed_us, high_us AS received_us)))")
         .write.mode("overwrite").parquet(f"{out}/marks/batch={number}"))
        found = found.select(F.col("landed_us").alias("found_us"), "high_us")
        is_late = F.expr(f"landed_us = found_us AND high_us - received_us > {late_us}")
        (rows.join(found, is_late, "left_anti").select(batch.columns).coalesce(1)
         .write.mode("overwrite").options(**replay.STAGED).parquet(f"{out}/on_time/batch-{number:05d}"))
        (rows.join(found, is_late).select(*batch.columns, F.timestamp_micros("high_us").alias("high_ts"))
         .write.mode("overwrite").parquet(f"{out}/late/batch={number}"))

    return (jobs.stream_of(spark, path, "fx_instructions").writeStream.foreachBatch(split)
            .option("checkpointLocation", f"{out}/checkpoints/intake").trigger(**(trigger or {"availableNow": True})).start())


def late_settlements(late: DataFrame, instructions: DataFrame) -> DataFrame:
    """Open the trades whose first complete instruction is among the ``late`` rows.

    An instruction that landed in time and came again late is not one of them.
    """
    late = late.where(F.col("instruction_id").isNotNull() & is_complete())
    first = (instructions.where(is_complete()).select("instruction_id", "landed_ts")
             .join(late.select("instruction_id").distinct(), "instruction_id", "left_semi")
             .groupBy("instruction_id").agg(F.min("landed_ts").alias("landed_ts")))
    highs = late.groupBy(F.col("instruction_id").alias("settlement_id"), "landed_ts").agg(F.max("high_ts").alias("high_ts"))
    return trades.open_settlements(late.join(first, ["instruction_id", "landed_ts"])).join(highs, ["settlement_id", "landed_ts"])


def stored_answers(settlements: DataFrame, responses: DataFrame, path: str) -> DataFrame:
    """The usable ``responses`` to ``settlements``, written to ``path``."""
    barriers.usable(responses).join(settlements.select("settlement_id"), "settlement_id", "left_semi").write.parquet(path)
    return settlements.sparkSession.read.parquet(path)


def recover_late_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Every late trade, how far behind it landed, and how it ended once it was settled after all."""
    out = work_dir(spark, "recover_late_instructions")
    paths = jobs.stage_feeds(spark, folder, out, columns=jobs.SETTLED_COLUMNS)
    start_intake(spark, paths["fx_instructions"], out).awaitTermination()
    # Each file in time holds what a whole trigger took from the feed.
    jobs.start_settlement(spark, paths | {"fx_instructions": f"{out}/on_time/batch-*"}, out, ("completions",),
                          max_files={"fx_instructions": 1}).awaitTermination()
    feeds = load_feeds(spark, folder)
    # They and their responses are stored first, as settling reads them several times.
    late_settlements(spark.read.parquet(f"{out}/late").drop("batch"), feeds.instructions).write.parquet(f"{out}/late_settlements")
    settlements = spark.read.parquet(f"{out}/late_settlements")
    (barriers.settle(settlements, *[stored_answers(settlements, responses, f"{out}/late_{name}")
                                    for name, responses in (("receipts", feeds.receipts), ("status_reports", feeds.status_reports))])
     .withColumn("behind_ms", millis_between("start_ts", "high_ts")).write.parquet(f"{out}/recovered"))
    recovered = spark.read.parquet(f"{out}/recovered")
    # Merges of the live settlement have numbers from zero.
    barriers.completed(recovered).write.parquet(f"{out}/completions/merge=-1")
    return recovered.select("settlement_id", F.col("start_ts").alias("received_ts"), "landed_ts", "behind_ms",
                            "outcome", "ready_ts", "completed_ts")
