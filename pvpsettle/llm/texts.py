"""Shared helpers: words of a text as hashes, and Arrow functions over a text column.

A word is a run of bytes other than ASCII white space (tab, line feed, vertical
tab, form feed, carriage return, space). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

# Java's \s leaves out the vertical tab, so the class is spelt out.
WORD = r"[^\x20\x09-\x0D]+"

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
CODES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C13
STEP = 0xD6E8FEB86659FD93
ROWS_AT_ONCE = 256
TYPES = {"long": LongType(), "int": IntegerType(), "double": DoubleType(), "boolean": BooleanType(),
         "string": StringType(), "binary": BinaryType(), "array<long>": ArrayType(LongType())}


def fields_of(text: str) -> StructType:
    """A schema from "name type, name type"; unlike Spark's parser it needs no session."""
    return StructType([StructField(name, TYPES[kind]) for name, kind in map(str.split, text.split(","))])


def record_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, to_arrow_schema(schema), strict=True)],
        names=schema.names)


@lru_cache(4)
def powers(size: int, base: int = BASE) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(STEP)
    return (values ^ (values >> np.uint64(29))) * np.uint64(BASE) ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, with the words' byte starts and ends."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(SPACES[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(CODES[raw] * powers(size)[: len(raw)], out=sums[1:])
    back = powers(size, pow(BASE, -1, 2**64))
    return mixed((sums[ends] - sums[starts]) * back[starts]), starts, ends


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    done, total, block, span = 0, np.zeros(count, np.uint64), hashes, 1
    while done < width:
        if width & span:
            total = total * np.uint64(pow(STEP, span, 2**64)) + block[done : done + count]
            done += span
        if done < width:
            block = block[:-span] * np.uint64(pow(STEP, span, 2**64)) + block[span:]
            span *= 2
    return mixed(total)


def map_texts(frame: DataFrame, judge: Callable[..., tuple], fields: str, kind: str = "binary",
              columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """Replace ``columns`` with what ``judge`` returns for each row.

    ``judge`` gets the columns' values, null texts as empty ones, as bytes or
    (``kind="string"``) as str. ``fields`` names what it returns, with types.
    """
    keep = [name for name in frame.columns if name not in columns]
    schema = StructType([frame.schema[name] for name in keep]
                        + fields_of(fields).fields)
    added = to_arrow_schema(fields_of(fields))
    as_type = pa.large_binary() if kind == "binary" else pa.large_string()
    empty = b"" if kind == "binary" else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [part.column(name).cast(as_type).fill_null(empty).to_pylist()
                         for name in columns]
                found = list(zip(*map(judge, *texts), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in keep]
                    + [pa.array(x, f.type) for x, f in zip(found, added, strict=True)],
                    names=schema.names)

    return frame.mapInArrow(run, schema)


def n_words(text) -> F.Column:
    """Number of words of a text column, 0 where it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
