"""Find short benchmark items inside long documents.

An item leaks into a document that holds most of its five-word shingles. Items
are partitioned by size. An item's MinHash signature is its smallest shingle
hashes: as many as a leaked item of that partition can lack, and one more, so at
least one of them is in every document that the item leaks into. Documents found
by a signature are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
# Signature rows of 16 bytes that are sent to every executor; more are shuffled.
MOST_BROADCAST = 1_000_000


def words(text: str) -> Column:
    """Letters and digits in lower case, split at everything else."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles(of: str, combine) -> Column:
    """``combine`` of each run of five words; none for a shorter or null text."""
    starts = F.sequence(F.lit(0), F.size(of) - SHINGLE_WORDS)
    runs = F.transform(starts, lambda i: combine(*(F.get(of, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(F.size(of) >= SHINGLE_WORDS, runs).otherwise(F.array().cast("array<string>" if combine is joined else "array<bigint>"))


def joined(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def signatures(items: DataFrame) -> DataFrame:
    """The smallest shingle hashes of each item, by the size partition it is in."""
    hashes = items.select("item_id", F.array_sort(F.array_distinct(shingles("words", F.xxhash64))).alias("hashes"))
    largest = F.pow(2.0, F.floor(F.log2(F.size("hashes"))) + 1) - 1
    length = F.floor(largest * (1 - LEAST_CONTAINED) + 1e-9).cast("int") + 1
    return (hashes.where(F.size("hashes") > 0)
            .select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item that leaks into it: the share it ``contained``.

    Null texts, and texts or items of fewer than five words, never match; nor do
    rows without an id. Items with equal text are reported each. Where rows
    repeat a doc_id or item_id, the best match counts. Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", words("text").alias("words"))
    texts = docs.where("doc_id is not null").select("doc_id", "text")

    wanted = signatures(items)
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    hashed = texts.select("doc_id", words("text").alias("words")).select(
        "doc_id", F.explode(shingles("words", F.xxhash64)).alias("hash"))
    candidates = hashed.join(wanted, "hash").select("doc_id", "item_id").distinct()

    exact = items.select("item_id", F.array_distinct(shingles("words", joined)).alias("item"))
    by_doc = (candidates.join(exact, "item_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("item_id", "item")).alias("items")))
    compared = (texts.join(by_doc, "doc_id").withColumn("words", words("text"))
                .select("doc_id", shingles("words", joined).alias("doc"), F.explode("items").alias("wanted")))
    contained = F.size(F.array_intersect("wanted.item", "doc")) / F.size("wanted.item")
    return (compared.select("doc_id", "wanted.item_id", contained.alias("contained"))
            .where(F.col("contained") >= LEAST_CONTAINED)
            .groupBy("doc_id", "item_id").agg(F.max("contained").alias("contained")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that no benchmark item leaks into, with all their columns."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
