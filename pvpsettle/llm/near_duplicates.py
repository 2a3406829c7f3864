"""Find groups of documents whose sets of word shingles are nearly equal.

Two sets that are similar enough differ in few shingles. Shingles are dealt by
hash into more segments than that, so similar sets agree on a whole segment.
Documents meet under the keys of their segments, in bands of similar size, and
are then compared exactly. Small sets have too few shingles for that: they get
half as many segments, and each segment is also indexed with any one shingle
left out. A cost estimate chooses for each band.

Each set also has a sketch: for each of many bins, whether it holds an odd number
of the set's shingles. Every bin in which two sketches differ stands for at least
one shingle that only one of the sets has. So most documents that meet by chance
are told apart without their texts, and no similar ones are.

Comparing all documents that meet would take too long in a large group of
copies. So each key names a few of its documents by lot, and each document is
first compared with the nearest of those it meets. As lots differ from key to key,
that joins most of a group, however large. After that, only documents that no chain
of links joins yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import count
from math import ceil, exp, factorial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvpsettle.llm.components import connect
from pvpsettle.llm.texts import BASE, ROWS_AT_ONCE, STEP, fields_of, map_texts, mixed, window_hashes, word_hashes

BAND = 1.3
SKETCH_BINS = 1024
SKETCH = [f"sketch{i}" for i in range(SKETCH_BINS // 64)]
KEYS = fields_of("key long, set_id long")
# In larger sets nearly every bin is a toss-up, so they get a second sketch with more bins.
LARGE_SET = 2_000
LARGE_BINS = 16_384
# They also get this part more segments than they need, so that similar ones share many keys, not just one.
MORE_SEGMENTS = 12
# Sets that each key draws by lot, and how many of those it meets each set is first compared with.
LEADS = 4
NEAREST = 2
SETS = "large_sketch array<long>, n_shingles long, least_shared int, set_id long, digest binary, " + ", ".join(f"{part} long" for part in SKETCH)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    hashes = word_hashes(text.lower())[0]
    return np.unique(window_hashes(hashes, min(width, len(hashes)))) if len(hashes) else hashes


class Plan(NamedTuple):
    """How the sets of one size band are indexed."""

    segments: int
    leave_out: bool
    # Segments with fewer shingles are not indexed, unless a set has more than ``spare`` of them.
    least: int
    spare: int
    cost: float


@lru_cache(None)
def band_start(band: int) -> int:
    return 1 if band == 0 else max(band_start(band - 1) + 1, ceil(BAND**band))


def allocate(difference: int, size: int, leave_out: bool, least: int) -> Plan:
    """Segments for sets of about ``size`` shingles that differ in ``difference`` at most."""
    needed = difference // 2 + 1 if leave_out else difference + 1
    spare = 0
    for _ in range(5):
        mean = size / (needed + spare)
        few = exp(-mean) * sum(mean**k / factorial(k) for k in range(least + leave_out)) * (needed + spare)
        wanted = ceil(few + 2 * few**0.5) if few > 0.01 else 0
        spare = min(needed, wanted)
    segments = needed + spare
    mean = size / segments
    # Unrelated documents meet under a key about ten times as often for each shingle less in it.
    # That is the cost, as long as the index stays much smaller than the sets.
    meetings = exp(-0.9 * mean) - sum(exp(-mean) * (0.1 * mean) ** k / factorial(k) for k in range(least))
    rows = segments + leave_out * size
    return Plan(segments, leave_out, least, spare, rows * (meetings if wanted <= needed and rows <= max(40, 0.35 * size) else 1))


@lru_cache(None)
def plan(band: int, percent: int) -> Plan:
    """The cheapest plan for sets below the band's end and their smaller partners."""
    difference = (100 - percent) * 2 * (band_start(band + 1) - 1) // (100 + percent)
    ways = ((False, 1), (False, 2), (True, 2))
    best = min((allocate(difference, band_start(band), *way) for way in ways), key=lambda x: x.cost)
    if best.leave_out or band_start(band + 1) <= LARGE_SET:
        return best
    more = best.segments // MORE_SEGMENTS
    return best._replace(segments=best.segments + more, spare=best.spare + more)


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The keys under which a set meets every set that is similar enough, and how many they share at least."""
    size, found, shared = len(shingles), [], []
    own = next(band for band in count() if size < band_start(band + 1))
    values = mixed(shingles ^ np.uint64(STEP))
    for band in (own, own + 1) if 100 * size >= percent * band_start(own + 1) else (own,):
        segments, leave_out, least, spare, _ = plan(band, percent)
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        sizes = np.diff(np.append(starts, size))
        sums = np.add.reduceat(values, starts)
        names = (segment[starts] + np.uint64(1)) * np.uint64(BASE) + np.uint64(band + 1)
        n_small = segments - len(starts) + int((sizes < least + leave_out).sum())
        whole = n_small > spare
        used = (sizes >= least) | whole
        shared.append(1 if whole or leave_out else 1 + spare - n_small)
        found.append(sums[used] ^ mixed(names[used]))
        if leave_out:
            less = np.repeat(sums, sizes) - values
            found.append((less ^ mixed(np.repeat(names, sizes)))[np.repeat(used, sizes)])
        if whole and len(starts) < segments:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)
            found.append(mixed((empty + np.uint64(1)) * np.uint64(BASE) + np.uint64(band + 1)))
    return np.unique(np.concatenate(found)), min(shared)


def identify(shingles: np.ndarray) -> tuple[int, bytes]:
    """A short and a long hash of a whole set."""
    digest = xxhash.xxh3_128_digest(shingles)
    return int.from_bytes(digest[:8], "little", signed=True), digest


def sketch(shingles: np.ndarray, bins: int = SKETCH_BINS) -> np.ndarray:
    """For each bin, whether it holds an odd number of shingles, 64 bins to a number."""
    held = np.bincount((shingles % np.uint64(bins)).astype(np.int64), minlength=bins)
    return np.packbits(held % 2 == 1).view(np.int64)


def difference(one: str, other: str) -> Column:
    """At least so many shingles are in only one of two sets."""
    return reduce(add, (F.bit_count(F.col(f"{one}.{part}").bitwiseXOR(F.col(f"{other}.{part}"))) for part in SKETCH))


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """False only for sets whose sizes or sketches rule out that they are similar enough."""
    x, y = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    return ((F.least(x, y) * 100 >= F.greatest(x, y) * percent)
            & (difference(one, other) * (100 + percent) <= (x + y) * (100 - percent)))


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The size, hashes and sketches of each document's shingle set."""

    def describe(text: bytes) -> tuple:
        shingles = shingle_set(text, width)
        shared = segment_keys(shingles, percent)[1] if len(shingles) else 0
        large = sketch(shingles, LARGE_BINS).tolist() if len(shingles) > LARGE_SET else None
        return large, len(shingles), shared, *identify(shingles), *sketch(shingles).tolist()

    return map_texts(docs, describe, SETS)


def index_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row for each set and key; a task indexes equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, keys = [], []
                for text in batch.column("text").slice(at, ROWS_AT_ONCE).cast(pa.large_binary()).to_pylist():
                    shingles = shingle_set(text, width)
                    set_id, digest = identify(shingles)
                    if len(shingles) and digest not in seen:
                        seen.add(digest)
                        keys.append(segment_keys(shingles, percent)[0])
                        ids.append(np.full(len(keys[-1]), set_id))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], names=KEYS.names)

    return docs.where("doc_id is not null and text is not null").select("text").mapInArrow(run, KEYS)


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that its size is known and it is made once."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def under_mixed_keys(rows: DataFrame, value: str, folder: str) -> DataFrame:
    """The rows whose key has different values, with the key's number of rows, ``met``, and its ``least`` value.

    The keys are stored first, so that one with very many rows is counted in
    parts, and is split over tasks when they are joined back.
    """
    rows = stored(rows, f"{folder}/rows")
    keys = stored(rows.groupBy("key").agg(F.min(value).alias("least"), F.max(value).alias("most"), F.count("*").alias("met"))
                  .where("least < most").drop("most"), f"{folder}/keys")
    return rows.join(keys, "key")


def rule_out(pairs: DataFrame, sets: DataFrame, folder: str, percent: int) -> DataFrame:
    """The pairs but for those of large sets whose second sketches differ too much.

    Spark compares the sketches itself: batches of them would fill the memory of Python workers.
    """
    pairs = stored(pairs, f"{folder}/met")
    one, other = (sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                              F.col("large_sketch").alias(f"sketch_{name}")) for name in ("a", "b"))
    # Without a second sketch on both sides nothing is known to differ.
    differing = F.expr("coalesce(aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (total, n) -> total + n), 0)")
    return (pairs.join(one, "a").join(other, "b")
            .where(differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b").distinct())


def compare(pairs: DataFrame, docs: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that are similar enough."""

    def similar(one: bytes, other: bytes) -> tuple[bool]:
        x, y = shingle_set(one, width), shingle_set(other, width)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return (100 * both >= percent * (len(x) + len(y) - both),)

    pairs = stored(pairs.select("a", "b"), f"{folder}/pairs")
    first = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return stored(map_texts(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b"),
                            similar, "similar boolean", columns=("text_a", "text_b"))
                  .where("similar").select("a", "b"), f"{folder}/links")


def group_duplicates(docs: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its number of distinct shingles and its group.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest doc_id that links lead
    to, the document's own included. A-Z count as a-z. Null and empty texts have
    no shingles and no links. Rows that repeat a doc_id are one document with
    several texts, linked by any of them, but get a row each. A null doc_id is
    linked with nothing. ``folder`` must be shared by the cluster and new.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    sets = stored(describe_sets(docs, width, percent), f"{folder}/sets")
    known = sets.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one from here on, under the smallest doc_id that has it.
    firsts = stored(known.groupBy("digest").agg(F.min("doc_id").alias("id"), *(
        F.first(name).alias(name) for name in ("set_id", "n_shingles", "least_shared", *SKETCH))), f"{folder}/firsts")
    copies = known.join(firsts.select("digest", "id"), "digest").where("doc_id != id").select(
        F.col("id").alias("a"), F.col("doc_id").alias("b"))

    shared = stored(under_mixed_keys(index_sets(docs, width, percent), "set_id", f"{folder}/indexed").select("key", "set_id"),
                    f"{folder}/shared")
    drawn = F.array(*(F.min_by("set_id", F.xxhash64("set_id", "key", F.lit(lot))) for lot in range(LEADS)))
    leads = stored(shared.groupBy("key").agg(F.array_distinct(drawn).alias("leads")), f"{folder}/leads")
    by_difference = F.row_number().over(Window.partitionBy("b").orderBy("differing", "a"))
    near = (shared.join(leads, "key").select("set_id", F.explode("leads").alias("lead")).where("set_id != lead").distinct().alias("met")
            .join(firsts.alias("one"), F.col("met.set_id") == F.col("one.set_id"))
            .join(firsts.alias("other"), (F.col("met.lead") == F.col("other.set_id")) & may_be_similar("one", "other", percent))
            .select(F.col("one.id").alias("b"), F.col("other.id").alias("a"), difference("one", "other").alias("differing"))
            .withColumn("place", by_difference).where(F.col("place") <= NEAREST)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = compare(near, docs, f"{folder}/first", width, percent)
    joined = connect(links, f"{folder}/joined")

    members = firsts.join(joined, F.col("id") == F.col("node"), "left").select(
        "set_id", "least_shared", F.coalesce("component", "id").alias("component"))
    apart = (under_mixed_keys(shared.select("key", "set_id").join(members, "set_id"), "component", f"{folder}/apart")
             .select("key", "set_id", "least_shared", "component", "met").distinct())
    # Similar sets share ``least_shared`` keys. So they still share their rarest
    # one when each set leaves out one key less than that, the most common first.
    ranked = F.row_number().over(Window.partitionBy("set_id").orderBy(F.col("met").desc(), "key"))
    rare = stored(apart.withColumn("place", ranked).where("place >= least_shared").select("key", "set_id", "component")
                  .join(firsts.select("set_id", "id", "n_shingles", *SKETCH), "set_id"), f"{folder}/rare")
    met = rare.alias("one").join(rare.alias("other"), (F.col("one.key") == F.col("other.key")) & (
        F.col("one.component") < F.col("other.component")) & may_be_similar("one", "other", percent))
    pairs = rule_out(met.select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct(), known,
                     f"{folder}/second", percent)
    more = compare(pairs, docs, f"{folder}/second", width, percent)
    groups = connect(links.unionByName(more).unionByName(copies), f"{folder}/groups")
    return (sets.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def link_duplicates(docs: DataFrame, folder: str, width: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """All links between different texts, and the texts of each document.

    The first table has every pair of texts, ``a`` < ``b``, whose shingle sets
    have a Jaccard similarity of ``percent`` or more, also where other links join
    them already. The second has the ``text_id`` of each text of a ``doc_id``;
    texts with equal sets share one. So copies add no links, but in a group of
    texts that all differ, links grow with the square of its size. Null ids, and
    texts without words, are left out. ``folder`` must be shared by the cluster
    and new.
    """

    def name(text: bytes) -> tuple[int | None]:
        shingles = shingle_set(text, width)
        return (identify(shingles)[0] if len(shingles) else None,)

    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.col("text").alias("words"))
    named = stored(map_texts(known, name, "text_id long", columns=("words",)).where("text_id is not null"), f"{folder}/named")
    texts = stored(named.groupBy(F.col("text_id").alias("doc_id")).agg(F.first("text").alias("text")), f"{folder}/texts")
    sets = stored(describe_sets(texts, width, percent), f"{folder}/sets")
    keys = stored(index_sets(texts, width, percent), f"{folder}/keys")
    met = (keys.withColumnRenamed("set_id", "a").join(keys.withColumnRenamed("set_id", "b"), "key")
           .where("a < b").select("a", "b").distinct())
    pairs = (met.join(sets.alias("one"), F.col("a") == F.col("one.doc_id"))
             .join(sets.alias("other"), (F.col("b") == F.col("other.doc_id")) & may_be_similar("one", "other", percent))
             .select("a", "b"))
    links = compare(rule_out(pairs, sets, folder, percent), texts, folder, width, percent)
    return links, named.select("doc_id", "text_id").distinct()


def keep_first(docs: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group, with all its columns; repeated rows of it stay."""
    rest = stored(group_duplicates(docs, folder, width, percent).where("doc_id != component_id")
                  .select(F.col("doc_id").alias("repeated_id")).distinct(), f"{folder}/rest")
    return docs.join(rest, docs["doc_id"] == rest["repeated_id"], "left_anti")
