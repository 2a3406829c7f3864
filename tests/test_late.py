"""Late instructions are found however the stream is cut, and their trades are settled once."""

import random

import pytest

from pvpsettle.session import work_dir
from pvpsettle.streaming.late import start_intake, stored_answers

from .builders import at, instruction, instructions, receipt, receipts


@pytest.mark.parametrize("cuts", [[], [7, 40, 41]])
def test_late_rows_equal_a_row_by_row_search(spark, cuts):
    draw = random.Random(3)
    landings = sorted(draw.choice([draw.randint(0, 400_000), 200_000]) for _ in range(80))
    sent = [instruction(f"I{i}", received_ms=landed - draw.choice([0, 5, 59_000, 61_000, 150_000]), landed_ms=landed)
            for i, landed in enumerate(landings)]
    out = work_dir(spark, "test")
    for start, end in zip([0, *cuts], [*cuts, len(sent)], strict=True):
        instructions(spark, sent[start:end]).coalesce(1).write.parquet(f"{out}/sent/slice-{start}")
        start_intake(spark, f"{out}/sent/slice-*", out).awaitTermination()
    wanted = set()
    for row in sent:
        newest = max((other[1] for other in sent if other[2] < row[2]), default=at(-10**9))
        if (newest - row[1]).total_seconds() > 60:
            wanted.add(row[0])
    found = [row.instruction_id for row in spark.read.parquet(f"{out}/late").collect()]
    on_time = [row.instruction_id for row in spark.read.parquet(f"{out}/on_time/batch-*").collect()]
    assert wanted and sorted(found) == sorted(wanted)
    assert sorted(found + on_time) == sorted(row[0] for row in sent)
    # One file for each micro-batch, so that the settlement takes no more steps than the intake.
    assert len(spark.read.parquet(f"{out}/on_time/batch-*").inputFiles()) == len(cuts) + 1


def test_rows_without_times_and_a_busy_landing_time(spark):
    # Made-up rows: one without a landing time counts as the earliest, one without a time of receipt is never late.
    unlanded, unreceived = list(instruction("unlanded", received_ms=300_000)), list(instruction("unreceived", landed_ms=2_000))
    unlanded[2] = unreceived[1] = None
    busy = [instruction(f"I{i}", received_ms=i, landed_ms=1_000) for i in range(50)]
    out = work_dir(spark, "test")
    for number, rows in enumerate([[tuple(unlanded), *busy, tuple(unreceived)],
                                   [instruction("behind", received_ms=200_000, landed_ms=2_000), instruction("near", received_ms=250_000, landed_ms=3_000)]]):
        instructions(spark, rows).coalesce(1).write.parquet(f"{out}/sent/slice-{number}")
        start_intake(spark, f"{out}/sent/slice-*", out).awaitTermination()
    assert {row.instruction_id for row in spark.read.parquet(f"{out}/late").collect()} == {"behind", *[row[0] for row in busy]}
    assert {row.instruction_id for row in spark.read.parquet(f"{out}/on_time/batch-*").collect()} == {"unlanded", "unreceived", "near"}
    # Many late rows of one landing time are found by that time, kept once.
    times = spark.read.parquet(f"{out}/late_times").where("batch = 0")
    assert times.count() == times.select("landed_us").distinct().count() == 2


def test_only_usable_answers_to_late_trades_are_stored(spark):
    feed = receipts(spark, [receipt(1, "late", 0, 5), receipt(2, "late", 0, 5), receipt(3, "late", 1, 5, None), receipt(4, "in time", 0, 5)])
    late = spark.createDataFrame([("late",), ("unanswered",)], "settlement_id string")
    stored = stored_answers(late, feed, work_dir(spark, "test"))
    assert [(row.settlement_id, row.leg_no, row.success) for row in stored.collect()] == [("late", 0, True)] * 2
