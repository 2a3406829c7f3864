"""Mix sources to target weights by balanced sampling.

Each source gets a target number of words. A document is taken a whole number of
times, plus once more with the probability that is left. These draws follow the
cube method: three documents at a time, their probabilities move along the one
direction that keeps the expected number of documents and of words, until one
of them is certain. A document that is large for its block moves against all
others of the block at once, and first, so that none is left open at the end.
Blocks of documents are settled in parallel; the two that a block leaves open go
on to the next level, and only a source's last two are settled without keeping
the totals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvpsettle.llm.texts import n_words

MOST_REPEATS = 3
BLOCK_ROWS = 10_000
# A document with more than this share of its block's words is a large one.
LARGE = 0.001
NONE = 1e-9
UNITS = "doc_id long, source_no int, size long, source_size long, target double, whole int, chance double"


def weigh_sources(sizes: DataFrame, weigh: Callable, folder: str) -> DataFrame:
    """Each source's number, size and target; the targets add up to all words.

    ``weigh`` gives the weight of the source with a number, counted from 1 in
    code-point order, null last. A target stops at three times its source's
    size; what is above goes to the others by weight.
    """
    # One row per source, numbered in one task.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    numbered = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    numbered.withColumn("weight", weigh(F.col("source_no")).cast("double")).write.parquet(f"{folder}/sources")
    sources = sizes.sparkSession.read.parquet(f"{folder}/sources")

    most, share, capped = F.col("source_size") * MOST_REPEATS, 0.0, -1
    while True:
        full = most <= F.col("weight") * share
        words, kept, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if count == capped or not weight:
            break
        share, capped = ((words or 0) - (kept or 0)) / weight, count
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * share))


def move(chance: np.ndarray, units: np.ndarray, way: np.ndarray, draw: np.random.Generator) -> None:
    """Move the units' probabilities along ``way``, forth or back, until one is 0 or 1.

    The odds of both ends are such that no unit's probability changes on average.
    """
    units, way = units[way != 0], way[way != 0]
    now, rising = chance[units], way > 0
    ahead = (np.where(rising, 1 - now, now) / np.abs(way)).min()
    back = (np.where(rising, now, 1 - now) / np.abs(way)).min()
    now = now + (ahead if draw.random() * (ahead + back) < back else -back) * way
    chance[units] = np.where(now < NONE, 0, np.where(now > 1 - NONE, 1, now))


def settle_large(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator) -> None:
    """Settle the large units, which come first, against all that are open after them."""
    for unit in np.flatnonzero(size > LARGE * size.sum()):
        while 0 < chance[unit] < 1:
            rest = unit + 1 + np.flatnonzero((chance[unit + 1 :] > 0) & (chance[unit + 1 :] < 1))
            if len(rest) < 3 or not size[rest].any():
                return
            # Keep the words; the least squares also keep the number of documents if they can.
            kept = np.vstack([size[rest], np.full(len(rest), size[rest].mean())])
            way, _, rank, _ = np.linalg.lstsq(kept, -np.array([size[unit], kept[1, 0]]), rcond=1e-6)
            if rank < 2:
                way = np.full(len(rest), -size[unit] / size[rest].sum())
            move(chance, np.append(unit, rest), np.append(1.0, way), draw)


def settle(size: np.ndarray, chance: np.ndarray, last: bool, draw: np.random.Generator) -> np.ndarray:
    """Probabilities after the flight: all 0 or 1 but for two at most, or none if ``last``.

    Units come in descending order of size.
    """
    size, chance = size.astype(float), chance.astype(float)
    settle_large(size, chance, draw)
    left: list[int] = []
    for unit in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        left.append(unit)
        if len(left) == 3:
            a, b, c = size[left]
            way = np.array([c - b, a - c, b - a])
            largest = np.abs(way).max()
            move(chance, np.array(left), way / largest if largest else np.array([1.0, -1.0, 0.0]), draw)
            left = [i for i in left if 0 < chance[i] < 1]
    if last and len(left) == 2:
        move(chance, np.array(left), np.array([1.0, -1.0]), draw)
        left = [i for i in left if 0 < chance[i] < 1]
    if last and left:
        chance[left[0]] = draw.random() < chance[left[0]]
    return chance


def fly(open_units: DataFrame, blocks, last: bool, seed: int) -> DataFrame:
    def run(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        moved = settle(units["size"].to_numpy(), units["chance"].to_numpy(), last,
                       np.random.default_rng([seed, *map(int, key)]))
        sure = moved == 1
        return units.assign(whole=units["whole"] + sure, chance=np.where(sure, 0, moved))[list(units.columns)]

    names = open_units.columns
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks)
    return (open_units.withColumn("block", block).groupBy("source_no", "block")
            .applyInPandas(lambda key, units: run(key, units.drop(columns="block")), open_units.schema).select(*names))


def mix_sources(docs: DataFrame, folder: str, weigh: Callable, seed: int = 1) -> DataFrame:
    """One row per document: its size in words, and how many ``copies`` the mix takes.

    ``taken`` is size times copies. Each source's taken words come near its
    target; reruns agree. ``folder`` must be shared by the cluster and new. Null
    and empty texts have no words; a null source is a source. Rows that repeat a
    doc_id are drawn one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs.select(F.col("doc_id").cast("long"), "source", n_words("text").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    sources = weigh_sources(sizes, weigh, folder).withColumnRenamed("source", "of_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times + NONE)
    chance = F.when(times - whole > NONE, times - whole).otherwise(0.0)
    units = (sizes.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
             .select("doc_id", "source_no", "size", "source_size", "target", whole.cast("int").alias("whole"),
                     chance.alias("chance"), "source_rows"))

    rows, done, level = sources.agg(F.max("source_rows")).first()[0] or 0, [], 0
    while True:
        last = rows <= BLOCK_ROWS
        # Small sources are settled in one block, large ones in blocks of even size.
        blocks = F.lit(1) if last else F.ceil(F.col("source_rows") / (BLOCK_ROWS * (BLOCK_ROWS // 4) ** level))
        is_open = F.col("chance") > 0
        done.append(units.where(~is_open))
        flown = fly(units.where(is_open), blocks, last, seed + level)
        if last:
            done.append(flown)
            break
        flown.write.parquet(f"{folder}/level{level}")
        units = spark.read.parquet(f"{folder}/level{level}")
        rows, level = 2 * -(-rows // BLOCK_ROWS), level + 1
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    copies = F.col("whole").alias("copies")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("whole")).alias("taken"), copies)


def take_mix(docs: DataFrame, folder: str, weigh: Callable, seed: int = 1) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    Rows that repeat a doc_id are one document here, taken as often as the first of them.
    """
    copies = (mix_sources(docs, folder, weigh, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.col("doc_id").alias("mixed_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
    taken = docs.alias("docs").join(copies.alias("mix"), F.col("docs.doc_id").eqNullSafe(F.col("mix.mixed_id")))
    return taken.select("docs.*")
