"""Replaying stored feeds as streams, in their stored order.

A file stream takes files oldest first. ``stage_replay`` writes a table as a
sequence of time slices, written one after another, so a stream reading one
slice per trigger sees the rows in arrival order. A long feed has many slices: its
stream takes a few per trigger, and these are written side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feed is replayed in slices of at most about this many rows, and in at least a few.
SLICE_ROWS = 1_000_000
FEWEST_SLICES = 4
# A stream takes up to this many slices per trigger.
MOST_AT_ONCE = 4
# Small row groups let several tasks read one slice.
STAGED = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}

# Event-time column of each feed: the order rows arrive in.
FEED_TIME = {
    "fx_instructions": "landed_ts",
    "reservation_receipts": "response_ts",
    "payment_status_reports": "response_ts",
}


def slices_for(*feeds: DataFrame) -> int:
    """How many slices suit the largest of ``feeds``.

    Feeds that are replayed together get as many slices each, so their n-th slices hold
    about the same time, and a response arrives close to its request.
    """
    return max(FEWEST_SLICES, *[-(-feed.count() // SLICE_ROWS) for feed in feeds])


def slices_at_once(slices: int) -> int:
    """How many slices a stream takes per trigger, so that a short feed still takes a few triggers."""
    return max(1, min(MOST_AT_ONCE, slices // FEWEST_SLICES))


def stage_replay(df: DataFrame, time_col: str, path: str, slices: int | None = None) -> list[str]:
    """Write ``df`` under ``path`` as up to ``slices`` files in ``time_col`` order.

    Without ``slices``, their number follows from the number of rows.

    One job range-partitions and sorts the table by ``time_col``; the file of
    each range is then copied to its own slice folder, oldest range first, so
    the slices' modification times follow the data's order. Slices that a stream
    takes together are copied together. Only file names reach the driver.
    """
    spark = df.sparkSession
    ordered = f"{path}/ranges"
    (df.repartitionByRange(slices or slices_for(df), F.col(time_col))
       .sortWithinPartitions(time_col)
       .write.options(**STAGED).parquet(ordered))
    files = sorted(spark.read.schema(df.schema).parquet(ordered).inputFiles(), key=lambda f: f.rsplit("/", 1)[-1])

    def copy(number: int) -> str:
        target = f"{path}/slice-{number:05d}"
        spark.read.schema(df.schema).parquet(files[number]).coalesce(1).write.options(**STAGED).parquet(target)
        return target

    written, together = [], slices_at_once(len(files))
    with ThreadPoolExecutor(max_workers=together) as pool:
        for start in range(0, len(files), together):
            written += pool.map(copy, range(start, min(start + together, len(files))))
    return written
