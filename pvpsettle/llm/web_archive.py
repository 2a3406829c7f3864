"""A web archive that stores each distinct payload once.

The archive is two tables: ``payloads`` holds the bytes under their SHA-256
digest, ``headers`` holds every record's exact header text and the digest of its
payload. Joining them gives back the WARC records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
# A revisit record only pays off for payloads larger than its own header.
LEAST_REVISIT_BYTES = 1000
RECORD_ID = "<urn:uuid:%s>"


def record_id(page_id) -> F.Column:
    """A stable record id in the form of a UUID, from the page's id."""
    digest = F.md5(F.coalesce(page_id.cast("string"), F.lit("")).cast("binary"))
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.format_string(RECORD_ID, F.concat_ws("-", *parts))


def header_field(header, name: str) -> F.Column:
    """A header field's value, null where the header lacks it."""
    value = F.regexp_extract(header, rf"(?md)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Archive one record per page under ``folder``, which must be shared and new.

    Of the pages with an equal payload of ``least_revisit_bytes`` or more, the
    one with the largest page_id is the response and the others revisit it;
    smaller payloads always make a response. A null html is an empty payload, a
    null url an empty target. A page with a null page_id is never revisited
    unless no copy has an id. Rows that repeat a page_id get a record each.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (pages.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response"))
     .write.parquet(f"{folder}/payloads"))

    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select(
        "digest", "response", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    revisits = ((F.col("size") >= least_revisit_bytes) & (F.col("page_id") != F.col("response"))) | (
        (F.col("size") >= least_revisit_bytes) & F.col("page_id").isNull() & F.col("response").isNotNull())
    # A line break inside a URL would end the header line.
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("response")))),
        F.when(revisits, F.concat(F.lit("X-Refers-To-Page: "), F.col("response"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisits, 0).otherwise(F.col("size"))),
    ]
    (pages.select("page_id", "url", "digest").join(stored, "digest")
     .select("page_id", "digest", F.concat(F.concat_ws(LINE, *lines), F.lit(LINE)).alias("header"))
     .write.parquet(f"{folder}/headers"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; a damaged one stops the job."""
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    return stored.select(
        F.when(sound, F.col("digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"),
        "payload")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its fields, its full payload and, as ``record``, its exact bytes.

    The payload is the full one for revisits too, though their record has none.
    A record whose length or payload is not what its header says stops the job,
    whichever columns are used.
    """
    header = F.col("header")
    record_type = header_field(header, "WARC-Type")
    head = F.encode(F.concat(header, F.lit(LINE)), "UTF-8")
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    records = spark.read.parquet(f"{folder}/headers").join(read_payloads(spark, folder), "digest").select(
        "page_id", "header", "payload", F.sha1("payload").alias("sha1"),
        F.concat(head, body, F.lit((LINE * 2).encode())).alias("record"))
    body_bytes = F.octet_length("record") - F.octet_length(head) - len(LINE * 2)
    sound = (body_bytes == header_field(header, "Content-Length").cast("long")) & (
        F.concat(F.lit("sha1:"), "sha1") == header_field(header, "WARC-Payload-Digest"))
    damaged = F.raise_error(F.concat(F.lit("damaged record "), header_field(header, "WARC-Record-ID")))
    return records.where(F.when(sound, True).otherwise(damaged.cast("boolean"))).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        record_type.alias("record_type"),
        header_field(header, "X-Refers-To-Page").cast("long").alias("refers_to"),
        header_field(header, "WARC-Target-URI").alias("url"),
        "payload", "record")
