"""Replay of stored feeds: feeds that belong together advance together."""

from pyspark.sql import functions as F

from pvpsettle.session import work_dir
from pvpsettle.streaming import jobs, replay

from .builders import instruction, instructions, receipt, receipts


def test_feeds_are_replayed_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(replay, "SLICE_ROWS", 10)
    sent = instructions(spark, [instruction(f"T{i}", received_ms=i * 1000) for i in range(30)])
    received = receipts(spark, [receipt(i, f"T{i // 2}", i % 2, i * 500) for i in range(60)])
    folder, out = work_dir(spark, "test"), work_dir(spark, "test")
    sent.write.parquet(f"{folder}/fx_instructions.parquet")
    received.write.parquet(f"{folder}/reservation_receipts.parquet")
    jobs.stage_feeds(spark, folder, out, feeds=("fx_instructions", "reservation_receipts"))
    for number in range(6):
        early, answered = [spark.read.parquet(f"{out}/replay/{feed}/slice-{number:05d}").agg(F.min(time), F.max(time)).first()
                           for feed, time in (("fx_instructions", "landed_ts"), ("reservation_receipts", "response_ts"))]
        assert early[0] <= answered[1] and answered[0] <= early[1]


def test_long_feeds_advance_by_several_slices_in_order(spark, monkeypatch):
    monkeypatch.setattr(replay, "SLICE_ROWS", 10)
    folder, out = work_dir(spark, "test"), work_dir(spark, "test")
    instructions(spark, [instruction(f"T{i}", received_ms=i * 1000) for i in range(160)]).write.parquet(f"{folder}/fx_instructions.parquet")
    path = jobs.stage_feeds(spark, folder, out, feeds=("fx_instructions",))["fx_instructions"]
    spans = []

    def look(batch, number):
        spans.append(batch.agg(F.min("landed_ts"), F.max("landed_ts"), F.count("*")).first())

    (jobs.stream_of(spark, path, "fx_instructions").writeStream.foreachBatch(look)
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()).awaitTermination()
    # Sixteen slices in four micro-batches, each later than the one before.
    assert len(spans) == 4 and sum(span[2] for span in spans) == 160
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))
