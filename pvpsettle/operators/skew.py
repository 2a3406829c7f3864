"""Splitting hot settlement ids off the shuffle.

Joining responses to settlements on ``settlement_id`` sends every response of
one settlement to one task. Should one id carry a large share of a feed (a
bogus id, a replay gone wrong), that task would get it all. ``hot_settlements``
finds such ids from a small sample; ``split_join`` then joins their responses
map-side against a broadcast copy of just those settlements, while all other
ids keep the shuffled, co-partitioned join. Every row is still joined: the
sample only chooses which ids take the map-side path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fraction of a feed sampled to find hot ids.
HOT_SAMPLE_FRACTION = 0.01
# Sampled rows an id needs to count as hot: about 10,000 rows of the feed.
HOT_MIN_SAMPLED = 100
# At most this many hot ids are split off, so their broadcast stays bounded.
# Further hot ids, if any, still go through the shuffled join.
MAX_HOT_KEYS = 1000


def hot_settlements(responses: DataFrame, fraction: float | None = None,
                    min_sampled: int | None = None, max_keys: int | None = None) -> DataFrame:
    """Settlement ids with at least ``min_sampled`` rows in a ``fraction`` sample.

    Unset arguments take the module settings at call time.
    """
    fraction = HOT_SAMPLE_FRACTION if fraction is None else fraction
    min_sampled = HOT_MIN_SAMPLED if min_sampled is None else min_sampled
    max_keys = MAX_HOT_KEYS if max_keys is None else max_keys
    sample = responses.select("settlement_id").sample(fraction=fraction, seed=20260302)
    return (sample.where(F.col("settlement_id").isNotNull())
            .groupBy("settlement_id").agg(F.count(F.lit(1)).alias("_sampled"))
            .where(F.col("_sampled") >= min_sampled)
            .orderBy(F.col("_sampled").desc(), F.col("settlement_id"))
            .limit(max_keys)
            .select("settlement_id"))


def split_join(settlements: DataFrame, responses: DataFrame,
               hot: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Inner join on ``settlement_id`` as two parts: (cold, hot).

    ``cold`` is the ordinary shuffled join over the other ids and keeps the
    settlement partitioning. ``hot`` joins the responses of hot ids in the
    map tasks that read them, against a broadcast of at most ``MAX_HOT_KEYS``
    settlements; it has no useful partitioning, so aggregate it before any
    shuffle. The hot ids (a bounded list) are fetched first; when there are
    none, ``hot`` is None and the plan is the plain join.
    """
    hot = hot_settlements(responses) if hot is None else hot
    ids = [row[0] for row in hot.collect()]
    if not ids:
        return settlements.join(responses, "settlement_id"), None
    is_hot = F.col("settlement_id").isin(ids)
    cold = settlements.join(responses.where(~is_hot), "settlement_id")
    hot_part = responses.where(is_hot).join(F.broadcast(settlements.where(is_hot)), "settlement_id")
    return cold, hot_part.select(*cold.columns)
