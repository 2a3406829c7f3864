"""SHA-256 of texts that are spread over many rows, without ever joining them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def digest_runs(rows: DataFrame, keys: list[str], value: str, separator: str) -> DataFrame:
    """``keys`` and ``digest``, the SHA-256 of all values of equal keys with ``separator`` between them.

    Rows with equal keys must follow each other in one partition, in the order to
    be read; a digest of a sequence cannot be put together from parts. Only one
    Arrow batch is held in memory. Null values count as empty.
    """
    schema = StructType([rows.schema[name] for name in keys] + [StructField("digest", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            *columns, values = (column.to_pylist() for column in batch.columns)
            for key, text in zip(zip(*columns, strict=True), values, strict=True):
                if key == current:
                    state.update(separator.encode())
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update((text or "").encode())
            yield as_batch(done, batch)
        if current is not None:
            yield as_batch([(*current, state.hexdigest())], batch)

    def as_batch(found: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * (len(keys) + 1)
        types = [*like.schema.types[:-1], pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=schema.names)

    return rows.select(*keys, value).mapInArrow(run, schema)
