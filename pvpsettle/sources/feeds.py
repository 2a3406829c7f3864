"""Reading and writing the feeds, in batch and as streams.

Every read declares its schema, and a malformed JSON or CSV row stops the read
instead of turning into nulls. Parquet, JSON and CSV are supported for both modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from .schemas import TABLES

FORMATS = ("parquet", "json", "csv")

# Text formats keep full microsecond timestamps (Spark's default pattern stops
# at milliseconds), and CSV fields may span lines: free-text columns can hold
# line breaks.
TEXT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "csv": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "header": "true",
            "multiLine": "true", "escape": "\"", "quote": "\""},
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables, stored as ``{folder}/{name}.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_feed(spark: SparkSession, path: str, kind: str, fmt: str = "parquet",
              stream: bool = False, max_files: int | None = None) -> DataFrame:
    """Read a feed of the given ``kind`` (a table name) from ``path``.

    With ``stream=True`` the result is a streaming DataFrame over the files of
    ``path``; ``max_files`` caps the files taken per trigger (0 or less: no cap).
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    schema = TABLES[kind]
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema).format(fmt).options(**TEXT_OPTIONS.get(fmt, {}))
    if fmt != "parquet":
        reader = reader.option("mode", "FAILFAST")
    if stream and max_files is not None and max_files > 0:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files)))
    return reader.load(path)


def throttled_feed(spark: SparkSession, path: str, kind: str, max_files: int,
                   fmt: str = "parquet") -> DataFrame:
    """A streaming read that takes at most ``max_files`` files per trigger.

    The cap paces intake only; every stored row is still read exactly once.
    A cap of zero or less means no cap.
    """
    return read_feed(spark, path, kind, fmt=fmt, stream=True, max_files=max_files)


def write_feed(df: DataFrame, fmt: str, path: str | None = None,
               checkpoint: str | None = None, mode: str = "append",
               trigger: dict | None = None, output_mode: str = "append",
               partition_by: list[str] | None = None) -> StreamingQuery | None:
    """Write a batch or streaming DataFrame to ``noop``, ``console`` or a file format.

    Streaming writes need a ``checkpoint`` folder and return the running query.
    """
    if df.isStreaming:
        writer: DataStreamWriter = (df.writeStream.format(fmt).outputMode(output_mode)
                                    .options(**TEXT_OPTIONS.get(fmt, {})))
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint location")
        writer = writer.option("checkpointLocation", checkpoint)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(path) if path else writer.start()
    writer = df.write.format(fmt).mode(mode).options(**TEXT_OPTIONS.get(fmt, {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer.save(path)
    else:
        writer.save()
    return None
