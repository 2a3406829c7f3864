"""Feeds round-trip exactly through every supported format, in batch and as streams."""

import uuid

import pytest

from pvpsettle.session import checkpoint_root
from pvpsettle.sources.feeds import read_feed, read_table, throttled_feed, write_feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_batch_round_trip(spark, odd, fmt):
    path = f"{checkpoint_root(spark)}/pvpsettle-tests/{uuid.uuid4().hex[:12]}/{fmt}"
    source = read_table(spark, odd, "reservation_receipts")
    write_feed(source, fmt, path)
    back = read_feed(spark, path, "reservation_receipts", fmt)
    assert back.schema == source.schema
    assert _rows(back) == _rows(source)


def test_stream_round_trip_with_a_cap(spark, odd):
    root = f"{checkpoint_root(spark)}/pvpsettle-tests/{uuid.uuid4().hex[:12]}"
    source = read_table(spark, odd, "fx_instructions")
    write_feed(source.repartition(4), "json", f"{root}/landing")
    stream = throttled_feed(spark, f"{root}/landing", "fx_instructions", max_files=1, fmt="json")
    query = write_feed(stream, "parquet", f"{root}/out", checkpoint=f"{root}/checkpoint",
                       trigger={"availableNow": True})
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    back = read_feed(spark, f"{root}/out", "fx_instructions")
    assert _rows(back) == _rows(source)


def test_unknown_format_is_refused(spark, odd):
    with pytest.raises(ValueError):
        read_feed(spark, odd, "fx_instructions", "avro")


def test_malformed_json_row_stops_the_read(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "feed.json").write_text('{"receipt_id": 1, "settlement_id": "A"}\n{"receipt_id": 2, "settl\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_feed(spark, str(tmp_path), "reservation_receipts", "json").collect()
