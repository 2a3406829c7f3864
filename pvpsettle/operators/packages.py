"""Packages of linked trades, released for payment all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trades import payment_instructions


def package_status(reserved: DataFrame, keys: list[str]) -> DataFrame:
    """One row per package: legs, legs reserved, and the time all were reserved.

    ``reserved`` holds settlements after the reservation stage; those that agree
    in ``keys`` form a package. ``ready_ts`` is null while any leg of any trade in
    the package is not reserved.
    """
    n_ok = F.size(F.filter("reservation", lambda x: x.getField("ok_ts").isNotNull()))
    return (reserved.groupBy(*keys)
            .agg(F.sum(F.size("legs")).alias("n_legs"), F.sum(n_ok).alias("n_reserved"),
                 F.max("ready_ts").alias("_latest"))
            .withColumn("ready_ts", F.when(F.col("n_reserved") == F.col("n_legs"), F.col("_latest")))
            .drop("_latest"))


def package_payments(reserved: DataFrame, packages: DataFrame, keys: list[str]) -> DataFrame:
    """Payment instructions for every leg of ready packages, sent when the package is ready."""
    ready = packages.where(F.col("ready_ts").isNotNull()).select(*keys, "ready_ts")
    return payment_instructions(reserved.drop("ready_ts").join(ready, keys))
