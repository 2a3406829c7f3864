"""Landing raw feeds into clean tables.

Landing is idempotent: rows whose key is already in the target table are not
appended again, so re-running a landing over the same input adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import is_complete, missing_fields
from ..operators.quality import response_messages
from ..operators.trades import earliest_copy
from .feeds import TEXT_OPTIONS
from .schemas import INSTRUCTIONS, TRADE_FIELDS

LEG_NUMBERS = (0, 1)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], time_col: str | None = None) -> None:
    """Append the rows of ``rows`` whose ``keys`` are not yet in the table at ``path``.

    When copies of a row always agree in ``time_col``, only the part of the table from
    the same time is searched, so a long table does not slow each increment down.
    """
    existing = read_if_exists(spark, path, rows.schema)
    if existing is not None:
        if time_col:
            moment = F.unix_micros(time_col)
            first, last = [F.timestamp_micros(F.lit(end).cast("long")) for end in rows.agg(F.min(moment), F.max(moment)).first()]
            existing = existing.where(F.col(time_col).isNull() | F.col(time_col).between(first, last))
        rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    rows.write.mode("append").parquet(path)


def land_instructions(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Quarantine incomplete instruction rows and land one row per instruction id.

    Incomplete rows go to ``quarantine`` with the names of their null fields.
    Landed rows keep the values as stored and the earliest ``landed_ts`` of the id.
    """
    incomplete = raw.where(~is_complete()).withColumn("missing", missing_fields())
    append_new(spark, incomplete, quarantine, ["instruction_id", "landed_ts"])
    complete = earliest_copy(raw.where(is_complete()))
    columns = ["instruction_id", "received_ts", "landed_ts", *TRADE_FIELDS, "trade_ref"]
    append_new(spark, complete.select(*columns), table, ["instruction_id"])
    return spark.read.parquet(table)


def land_keyless(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Give every complete message its own new settlement id and store it first.

    Ids are random UUIDs, never derived from the content, so equal messages
    become separate settlements. They are fixed once the table is written;
    everything downstream reads the stored table, never the raw feed.
    """
    columns = ["received_ts", "landed_ts", *TRADE_FIELDS]
    (raw.where(is_complete())
     .select(F.expr("uuid()").alias("settlement_id"), *columns)
     .write.mode("append").parquet(table))
    return spark.read.parquet(table)


def usable_response(leg_numbers=LEG_NUMBERS):
    return F.col("success").isNotNull() & F.col("leg_no").isin(*leg_numbers)


def land_responses(spark: SparkSession, receipts: DataFrame, status_reports: DataFrame,
                   table: str, quarantine: str) -> DataFrame:
    """Land both response feeds into one table keyed by (feed, message_id).

    Rows without a success flag or with an unknown leg number go to
    ``quarantine``. Redelivered copies of a message are landed once; second
    answers under new ids and answers for unknown settlements are kept.
    """
    msgs = response_messages(receipts, status_reports)
    bad = msgs.where(~F.coalesce(usable_response(), F.lit(False))).distinct()
    append_new(spark, bad, quarantine, ["feed", "message_id"])
    good = msgs.where(usable_response()).distinct()
    append_new(spark, good, table, ["feed", "message_id"])
    return spark.read.parquet(table)


LANDED, MALFORMED = "LANDED", "MALFORMED"


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """``status``, the fields of ``schema``, and ``line``, for each row of text in ``value``.

    A line that is no whole JSON object, or has a field of the wrong type, is MALFORMED:
    all its fields are null, even those that could be read, and ``line`` holds it
    unchanged. Missing fields are null and don't damage a line.
    """
    damaged = StructType([*schema.fields, StructField("damaged", StringType())])
    message = F.from_json("value", damaged, {**TEXT_OPTIONS["json"], "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damaged"})
    # The parser stops at the end of the first object, so what follows it is looked for here.
    intact = F.col("message").isNotNull() & F.col("message.damaged").isNull() & F.col("value").rlike(r"^\s*\{(?s:.*)\}\s*$")
    return (lines.select("value", message.alias("message"))
            .select(F.when(intact, LANDED).otherwise(MALFORMED).alias("status"),
                    *[F.when(intact, F.col(f"message.{name}")).alias(name) for name in schema.names],
                    F.when(~intact, F.col("value")).alias("line")))


def land_json_instructions(spark: SparkSession, path: str, table: str, quarantine: str) -> DataFrame:
    """Land instructions that arrive as lines of JSON; return every line as it was landed or quarantined."""
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = parse_json_lines(lines, INSTRUCTIONS)
    parsed.where(F.col("status") == LANDED).select(*INSTRUCTIONS.names).write.mode("append").parquet(table)
    parsed.where(F.col("status") == MALFORMED).select("line").write.mode("append").parquet(quarantine)
    landed = spark.read.schema(INSTRUCTIONS).parquet(table).select(F.lit(LANDED).alias("status"), "*", F.lit(None).cast("string").alias("line"))
    return landed.unionByName(spark.read.parquet(quarantine).select(F.lit(MALFORMED).alias("status"), "line"), allowMissingColumns=True)
