"""Keep the documents most like good examples, by importance resampling.

Two models give the probability of each hashed run of four bytes: one counted
over good examples, one over all documents. A document's weight is the log
ratio of its probability under both. Adding Gumbel noise to the weights and
keeping the largest sums draws documents in proportion to their ratio, without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvpsettle.llm.texts import ROWS_AT_ONCE, STEP, fields_of, map_texts, record_batch

GRAM_BYTES = 4
BUCKET_BITS = 16
# Good examples that the target model is counted over, at most.
MOST_EXAMPLES = 20_000
COUNTS = fields_of("bucket int, n_all long, n_good long")


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each run of four bytes."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    size = max(0, len(raw) - GRAM_BYTES + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(GRAM_BYTES):
        runs = runs << np.uint64(8) | raw[k : k + size]
    return ((runs + np.uint64(1)) * np.uint64(STEP) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over all of a task's documents, and over its examples."""
    totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            for text, good in zip(part.column("text").cast(pa.large_binary()).to_pylist(),
                                  part.column("good").to_pylist(), strict=True):
                counts = np.bincount(buckets(text or b""), minlength=1 << BUCKET_BITS)
                totals[0] += counts
                if good:
                    totals[1] += counts
    seen = np.flatnonzero(totals[0])
    yield record_batch(list(zip(seen.tolist(), *totals[:, seen].tolist(), strict=True)), COUNTS)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target to raw probability, by bucket; one is added to every count."""
    examples = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(examples.select(F.col("doc_id").alias("example"))), F.col("doc_id") == F.col("example"), "left")
    counted = (marked.select("text", F.col("example").isNotNull().alias("good")).mapInArrow(count_runs, COUNTS)
               .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_good")).toArrow())
    totals = np.ones((2, 1 << BUCKET_BITS))
    totals[:, counted.column(0).to_numpy()] += [counted.column(1).to_numpy(), counted.column(2).to_numpy()]
    if totals[1].sum() == totals.shape[1]:
        return np.zeros(totals.shape[1], np.float32)
    shares = np.log(totals / totals.sum(axis=1, keepdims=True))
    return (shares[1] - shares[0]).astype(np.float32)


def resample(docs: DataFrame, labels: DataFrame, folder: str, seed: int = 1) -> DataFrame:
    """One row per document: its ``weight``, and whether it is ``kept``.

    As large a share of the documents is kept as labels have quality 1; without
    labels all are kept. Null and empty texts weigh nothing. Rows that repeat a
    doc_id are judged one by one; equal sums go by doc_id. Reruns agree.
    ``folder`` must be shared by the cluster and new. Other columns are ignored.
    """
    spark = docs.sparkSession
    rated = labels.where("quality is not null")
    share = rated.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    ratios = log_ratios(docs, rated.where("quality = 1"))
    weighed = map_texts(docs.select("doc_id", "text"),
                        lambda text: (float(ratios[buckets(text)].sum(dtype=np.float64)),), "weight double")
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    ranking = [F.col("noisy").desc(), F.col("doc_id")]
    (weighed.withColumn("noisy", F.col("weight") - F.log(-F.log(even)))
     .repartitionByRange(*ranking).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/ranked"))

    ranked = spark.read.parquet(f"{folder}/ranked")
    # One row per partition: few enough to add up in one task.
    parts = ranked.groupBy("part").agg(F.count("*").alias("rows")).select(
        F.col("part").alias("of_part"), (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    wanted = round(ranked.count() * (1.0 if share is None else share))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*ranking))
    return ranked.join(parts, F.col("part") == F.col("of_part")).select("doc_id", "weight", (rank <= wanted).alias("kept"))
