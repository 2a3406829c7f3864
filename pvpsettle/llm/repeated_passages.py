"""Remove passages that occur more than once in a corpus.

A passage is a window of consecutive words. Each window has an anchor: the run
of a few words in it with the smallest hash. Consecutive windows with one anchor
overlap almost wholly, so they travel together as one packed string to the
anchor's bucket, where sorting counts equal windows exactly. An anchor that
occurs once needs no bucket, nor does one whose packed strings are all equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvpsettle.llm.texts import ROWS_AT_ONCE, fields_of, record_batch, window_hashes, word_hashes

ANCHOR_WORDS = 6
# Different packed strings in one bucket; the windows of fuller buckets are counted one by one.
MOST_STRINGS = 2_000
RUNS = fields_of("text_id long, start int, size int, anchor long, digest long")
STRINGS = fields_of("anchor long, digest long, copies long, first int, crowded boolean, packed binary")
FOUND = fields_of("anchor long, digest long, first int, found int")
KEPT = fields_of("doc_id long, n_words long, n_removed long, text string")


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each run of ``width`` values is, the first of equal ones."""
    def first(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    span, least, count = 1, np.arange(len(values)), len(values) - width + 1
    while span * 2 <= width:
        least, span = first(least[:-span], least[span:]), span * 2
    return first(least[:count], least[width - span : width - span + count])


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def word_starts(words: list[bytes]) -> np.ndarray:
    """Where each word begins when one space joins them, and where a next one would."""
    return np.cumsum([0, *(len(word) + 1 for word in words)])


def find_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The runs of windows with one anchor, each with a hash of its packed string."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part, columns = batch.slice(at, ROWS_AT_ONCE), []
            for text_id, text in zip(part.column("text_id").to_pylist(),
                                     part.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                hashes = word_hashes(text)[0]
                if len(hashes) < window:
                    continue
                candidates = window_hashes(hashes, ANCHOR_WORDS)
                anchors = least_of(candidates, window - ANCHOR_WORDS + 1)
                starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
                sizes = np.diff(np.append(starts, len(anchors)))
                words = text.split()
                packed, places = b" ".join(words), word_starts(words)
                digests = [xxhash.xxh3_64_intdigest(packed[a:b]) for a, b in
                           zip(places[starts].tolist(), (places[starts + sizes + window - 1] - 1).tolist(), strict=True)]
                columns.append((np.full(len(starts), text_id), starts, sizes, candidates[anchors[starts]].view(np.int64),
                                np.array(digests, np.uint64).view(np.int64)))
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values).astype(kind)) for values, kind in
                     zip(zip(*columns, strict=True), (np.int64, np.int32, np.int32, np.int64, np.int64), strict=True)],
                    names=RUNS.names)


def pack_strings(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each wanted run as a packed string, or each of its windows where the bucket is crowded."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part, rows = batch.slice(at, ROWS_AT_ONCE), []
            for text, runs in zip(part.column("text").cast(pa.large_binary()).to_pylist(),
                                  part.column("runs").to_pylist(), strict=True):
                words = text.split()
                for run in runs:
                    step = 1 if run["crowded"] else run["size"]
                    for first in range(0, run["size"], step):
                        start = run["start"] + first
                        rows.append((run["anchor"], run["digest"], run["copies"], first, run["crowded"],
                                     b" ".join(words[start : start + step + window - 1])))
                        if len(rows) >= 10_000:
                            yield record_batch(rows, STRINGS)
                            rows = []
            yield record_batch(rows, STRINGS)


def count_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows of each bucket that occur more than once. Buckets come one after another."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist()
                                                      for name in ("anchor", "digest", "copies", "packed")), strict=True))
    for anchor, bucket in groupby(rows, key=lambda row: row[0]):
        windows, flags = [], {}
        for _, digest, copies, packed in bucket:
            places = word_starts(packed.split(b" "))
            flags[digest] = np.full(len(places) - window, copies > 1)
            windows += [(packed[places[i] : places[i + window] - 1], digest, i) for i in range(len(flags[digest]))]
        windows.sort()
        for (one, digest, i), (other, next_digest, k) in zip(windows, windows[1:]):
            if one == other:
                flags[digest][i] = flags[next_digest][k] = True
        yield record_batch([(anchor, digest, int(a), int(b - a)) for digest, found in flags.items()
                            for a, b in zip(*ranges(found), strict=True)], FOUND)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part, rows = batch.slice(at, ROWS_AT_ONCE), []
            for doc_id, text, spans in zip(*(part.column(name).to_pylist() for name in ("doc_id", "text", "spans")), strict=True):
                words = text.encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                kept = np.cumsum(change[:-1]) == 0
                left = [word for word, keep in zip(words, kept.tolist(), strict=True) if keep] if spans else words
                rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
            yield record_batch(rows, KEPT)


def remove_repeats(docs: DataFrame, folder: str, window: int = 35) -> DataFrame:
    """One row per document: its ``text`` without repeated passages, words joined by one space.

    Every word goes that lies in a window of ``window`` words found anywhere else
    too, in the same document or another; no copy stays. Windows are judged on the
    input. Shorter texts keep all words; null and empty texts have none. Rows that
    repeat a document are copies of each other. Other columns are ignored.
    ``folder`` must be shared by the cluster and new.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", F.xxhash64("doc_id", "text").alias("text_id"))

    runs = stored(docs.select("text_id", "text").mapInArrow(lambda x: find_runs(x, window), RUNS), "runs")
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("least"), F.max("digest").alias("most"))
               .where("n > 1").select("anchor", (F.col("least") == F.col("most")).alias("alike")))
    hits = stored(runs.join(anchors, "anchor"), "hits")

    strings = (hits.where("not alike").groupBy("anchor", "digest")
               .agg(F.count("*").alias("copies"), F.min(F.struct("text_id", "start", "size")).alias("place")))
    crowds = strings.groupBy("anchor").agg((F.count("*") > MOST_STRINGS).alias("crowded"))
    wanted = (strings.join(crowds, "anchor").groupBy("place.text_id")
              .agg(F.collect_list(F.struct("anchor", "digest", "copies", "place.start", "place.size", "crowded")).alias("runs")))
    packed = stored(docs.join(wanted, "text_id").select("text", "runs").mapInArrow(lambda x: pack_strings(x, window), STRINGS),
                    "packed")

    in_buckets = (packed.where("not crowded").select("anchor", "digest", "copies", "packed").repartition("anchor")
                  .sortWithinPartitions("anchor").mapInArrow(lambda x: count_windows(x, window), FOUND))
    crowded = packed.where("crowded")
    repeated = crowded.groupBy("packed").agg(F.sum("copies").alias("n")).where("n > 1").select("packed")
    one_by_one = crowded.join(repeated, "packed").select("anchor", "digest", "first", F.lit(1).alias("found"))

    found = hits.where("not alike").join(in_buckets.unionByName(one_by_one), ["anchor", "digest"]).select(
        "text_id", (F.col("start") + F.col("first")).alias("start"), "found")
    spans = (found.unionByName(hits.where("alike").select("text_id", "start", F.col("size").alias("found")))
             .groupBy("text_id").agg(F.collect_set(F.struct(
                 "start", (F.col("start") + F.col("found") + window - 1).alias("end"))).alias("spans")))
    return docs.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, KEPT)
