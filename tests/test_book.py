"""The settlement book: any order, cut and repetition of events ends in the batch settlement."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pvpsettle.operators import barriers, trades
from pvpsettle.operators.intake import admit
from pvpsettle.plans.common import Feeds, load_feeds
from pvpsettle.plans.landing import daily_increments
from pvpsettle.session import work_dir
from pvpsettle.streaming import jobs
from pvpsettle.streaming.book import SettlementBook, feed_events, settled_times

from .builders import at, instruction, instructions, receipt, receipts, report, reports, utc

COLUMNS = ["settlement_id", "outcome", "start_ts", "ready_ts", "completed_ts", "latency_ms", "reservation", "payment", "legs"]
DAY = 24 * 3600 * 1000


def rows_of(frame):
    return sorted(map(repr, frame.select(*COLUMNS).collect()))


def batch_rows(feeds):
    return rows_of(barriers.settle(trades.open_settlements(feeds.instructions), feeds.receipts, feeds.status_reports))


def made_up_feeds(spark):
    """Trades whose answers come early, late, twice, refused or never, some around the edge of a slice."""
    draw = random.Random(4)
    edge = 2 * 3600 * 1000  # noon, where one slice of six hours ends
    sent, received, reported = [], [], []
    for i in range(60):
        start = edge - draw.randint(0, 130_000) if i % 2 else draw.randint(0, 2 * DAY)
        sent += [instruction(f"T{i}", received_ms=start, landed_ms=start + draw.choice([5, 5, 5, 3 * DAY]))] * draw.choice([1, 1, 2])
        for rows, make, delay in ((received, receipt, 0), (reported, report, 60_000)):
            for leg in (0, 1, 0, 1, 2):
                if draw.random() < 0.6:
                    rows.append(make(len(rows), f"T{i}", leg, start + draw.choice([-1, 0, 500, 900, 59_999, 60_000, 60_001]) + draw.choice([0, delay]),
                                     draw.choice([True, True, True, False, None])))
    received.append(receipt(9_999, "unknown", 0, 5))
    return Feeds(instructions(spark, sent), receipts(spark, received), reports(spark, reported))


def test_any_cut_of_the_events_ends_in_the_batch_settlement(spark):
    feeds = made_up_feeds(spark)
    events = feed_events(feeds.instructions, feeds.receipts, feeds.status_reports)
    wanted = batch_rows(feeds)
    assert len({row.split("outcome=")[1].split(",")[0] for row in wanted}) >= 4
    for seed in range(2):
        book = SettlementBook(spark, work_dir(spark, "test"))
        parts = [events.withColumn("part", F.pmod(F.xxhash64(*events.columns, F.lit(seed)), F.lit(3))).where(F.col("part") == part).drop("part")
                 for part in range(3)]
        for number, part in enumerate(parts):
            book.merge(part, number)
        assert rows_of(book.current()) == wanted
        # The same merge again, events that are known, none at all, and a new start change nothing.
        book.merge(parts[2], 2)
        book.merge(parts[0], 3)
        assert book.merge(events.where("false"), 4).count() == 0
        assert rows_of(book.current()) == rows_of(SettlementBook(spark, book.path).current()) == wanted


def test_daily_increments_read_and_write_only_their_slices(spark):
    feeds = Feeds(instructions(spark, [instruction("A", landed_ms=3 * DAY), instruction("B", received_ms=DAY), instruction("C", received_ms=3 * DAY)]),
                  receipts(spark, [receipt(1, "A", 0, 500), receipt(2, "A", 1, 500)]),
                  reports(spark, [report(1, "A", 0, 900), report(2, "A", 1, 900)]))
    book = SettlementBook(spark, work_dir(spark, "test"))
    increments = daily_increments(feeds)
    for number, increment in enumerate(increments):
        written = book.merge(increment, number)
    # The last day brings C, and A three days late; B is left as it is.
    assert len(increments) == 3 and {row.settlement_id for row in written.collect()} == {"A", "C"}
    found = {row.settlement_id: (row.state, row.opened_in, row.completed_in, utc(row.completed_ts)) for row in book.current().collect()}
    assert found == {"A": ("COMPLETED", 2, 2, at(900)), "B": ("OPEN", 1, None, None), "C": ("OPEN", 2, None, None)}


def test_busy_feeds_get_short_slices_so_that_a_merge_rewrites_little(spark):
    minutes = 60 * 1000
    events = [feed_events(instructions(spark, [instruction(f"T{hour}-{i}", received_ms=(60 * hour + i) * minutes) for i in range(60)]),
                          receipts(spark, []), reports(spark, [])) for hour in range(3)]
    book = SettlementBook(spark, work_dir(spark, "test"), slice_seconds=None)
    written = [book.merge(hour, number).count() for number, hour in enumerate(events)]
    # A merge rewrites its own hour and no more than one slice before it.
    assert book.slice_seconds <= 15 * 60 and max(written) <= 75
    again = SettlementBook(spark, book.path, slice_seconds=None)
    again.merge(events[0], 3)
    assert again.slice_seconds == book.slice_seconds and again.current().count() == 180


def test_only_times_and_trades_are_stored_and_no_feed_is_broadcast(spark, capsys):
    feeds = made_up_feeds(spark)
    events = work_dir(spark, "test")
    feed_events(feeds.instructions, feeds.receipts, feeds.status_reports).write.parquet(events)
    book = SettlementBook(spark, work_dir(spark, "test"))
    book.merge(spark.read.parquet(events), 0)
    assert not {"legs", "reservation", "payment", "outcome"} & set(spark.read.parquet(f"{book.path}/settlements").columns)
    settled_times(spark.read.parquet(events)).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def jobs_run(spark, action):
    """What ``action`` gives, and how many Spark jobs it ran."""
    context, group = spark.sparkContext, work_dir(spark, "test")
    context.setJobGroup(group, "counted by a test")
    try:
        return action(), len(context.statusTracker().getJobIdsForGroup(group))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_stored_slices_are_found_without_reading_rows(spark):
    feeds = made_up_feeds(spark)
    book = SettlementBook(spark, work_dir(spark, "test"))
    for number, increment in enumerate(daily_increments(feeds)):
        book.merge(increment, number)
    again, jobs_needed = jobs_run(spark, lambda: SettlementBook(spark, book.path))
    assert jobs_needed == 0 and again.merges == book.merges
    for name, merges in book.merges.items():
        rows = spark.read.parquet(f"{book.path}/{name}").select("merge", "slice").distinct().collect()
        assert {(merge, slice_no) for slice_no, found in merges.items() for merge in found} == {tuple(row) for row in rows} != set()


def test_known_columns_are_not_looked_up_in_the_files(spark):
    feeds = made_up_feeds(spark)
    events = feed_events(feeds.instructions, feeds.receipts, feeds.status_reports)
    book = SettlementBook(spark, work_dir(spark, "test"))
    book.merge(events, 0)
    parts = [(merge, slice_no) for slice_no, merges in book.merges["events"].items() for merge in merges]
    stored, jobs_needed = jobs_run(spark, lambda: book._read("events", parts, events.schema))
    assert jobs_needed == 0 and set(events.columns) < set(stored.columns)
    assert {row.feed for row in stored.select("feed").distinct().collect()} == {"instruction", "reservation", "payment"}


def test_requests_are_published_once_across_a_restart(spark, sf0001):
    out = work_dir(spark, "test")
    paths = jobs.stage_feeds(spark, sf0001, out)
    tables = ("reservation_requests", "payment_requests")
    first = jobs.start_settlement(spark, paths, out, tables, trigger={"processingTime": "0 seconds"})
    while first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    early = {name: jobs.published(spark, out, name).count() for name in tables}
    jobs.start_settlement(spark, paths, out, tables).awaitTermination()
    settled = jobs.book_of(spark, out)
    for name, wanted in zip(tables, (settled.count(), settled.where("ready_ts IS NOT NULL").count()), strict=True):
        requests = jobs.published(spark, out, name)
        assert 0 < early[name] < requests.count() == requests.select("settlement_id", "leg_no").distinct().count() == 2 * wanted


def test_processing_time_windows_hold_every_completion(spark, sf0001):
    windows = jobs.window_metrics_processing_time(spark, sf0001).collect()
    feeds = load_feeds(spark, sf0001)
    settled = barriers.settle(trades.open_settlements(feeds.instructions), feeds.receipts, feeds.status_reports)
    assert len(windows) > 1 and sum(window.n for window in windows) == barriers.completed(settled).count()


@pytest.mark.parametrize("rate", [1, 0.5, 4, 0])
def test_admission_equals_a_row_by_row_computation(spark, rate):
    draw = random.Random(6)
    times = sorted(draw.choice([draw.randint(0, 90_000), 30_000]) for _ in range(200))
    rows = spark.createDataFrame([(f"I{i % 150}", at(ms)) for i, ms in enumerate(times)], "instruction_id string, landed_ts timestamp")
    split = at(40_000)
    head = admit(rows.where(F.col("landed_ts") < F.lit(split)), work_dir(spark, "test"), rate)
    last = head.agg(F.max(F.unix_micros("admitted_ts"))).first()[0]
    tail = admit(rows.where(F.col("landed_ts") >= F.lit(split)), work_dir(spark, "test"), rate, last)
    wanted, free = [], at(-10**9)
    for landed, name in sorted((at(ms), f"I{i % 150}") for i, ms in enumerate(times)):
        admitted = max(landed, free)
        free = admitted + dt.timedelta(seconds=1 / rate if rate else 0)
        wanted.append((name, landed, admitted, (admitted - landed) // dt.timedelta(milliseconds=1)))
    found = [(row.instruction_id, utc(row.landed_ts), utc(row.admitted_ts), row.wait_ms) for row in head.unionByName(tail).collect()]
    assert sorted(found) == sorted(wanted)
