"""Write tokenised documents as framed binary records, and read them back.

A file is a row of records: the length of the data (unsigned 64-bit), a masked
checksum of these eight bytes, the data, and a masked checksum of the data. The
data are the document's id (signed 64-bit), the bytes per token (2 or 4), and
the tokens; all numbers are little-endian. An index table tells each record's
file and position, so records can be read in any order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvpsettle.llm.shared_files import new_file, open_file
from pvpsettle.llm.texts import fields_of, record_batch

INDEX = fields_of("doc_id long, shard int, offset long, length long, tokens_before long, n_tokens long")
RECORD = fields_of("doc_id long, shard int, tokens_before long, n_tokens long, ids_crc32 long")
ROWS_AT_ONCE = 256
# Distinct words that a task remembers; about 200 bytes each.
MOST_WORDS = 1_000_000
MARKS = ".,;:!?%*$&#|"
# How the vocabulary writes a space at the start of a token.
SPACE = "\u0120"
WORD_START = re.compile(r" (?=\S)")
# Without these, every space has a word after it.
WIDE_SPACE = re.compile(r"\s\s|\s\Z")


def masked_crc(data: bytes) -> int:
    """A checksum that stays useful when the data contain checksums themselves."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframe(record: bytes) -> bytes:
    length, head, data = record[:8], record[8:12], record[12:-4]
    if (struct.unpack("<Q", length)[0] != len(data) or struct.unpack("<I", head)[0] != masked_crc(length)
            or struct.unpack("<I", record[-4:])[0] != masked_crc(data)):
        raise ValueError("damaged record")
    return data


class WordTokens:
    """Token ids of words that follow a space, as bytes.

    The byte-level tokenizer always begins anew at a space that something other
    than white space follows, so each distinct word is encoded once. New words are
    encoded as one text, and cut where a token begins with a space.
    """

    def __init__(self, path: str):
        # A plain dict of texts and bytes is nothing that the garbage collector must walk through.
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE) for i in range(size)])

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self.pack(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words without spaces, each as if after a space."""
        if not words:
            return []
        packed = self.encode([" " + " ".join(words)])[0]
        starts = (np.flatnonzero(self.begins[np.frombuffer(packed, f"<u{self.width}")]) * self.width).tolist()
        return [packed[start:end] for start, end in zip(starts, [*starts[1:], len(packed)], strict=True)]

    def learn(self, words: set[str]) -> None:
        """Encode new words; marks after a letter are always tokens of their own."""
        spaced = [word for word in words if " " in word]
        self.known.update(zip(spaced, self.encode([f" {word}" for word in spaced]), strict=True))
        words = words.difference(spaced)
        stems = {word: stem for word in words if (stem := word.rstrip(MARKS)) != word and stem[-1:].isalpha()}
        names = list((words - stems.keys() | set(stems.values())) - self.known.keys())
        self.known.update(zip(names, self.encode_words(names), strict=True))
        marks = list({word[len(stem):] for word, stem in stems.items()})
        tails = dict(zip(marks, self.encode(marks), strict=True))
        self.known.update({word: self.known[stem] + tails[word[len(stem):]] for word, stem in stems.items()})

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        split = [WORD_START.split(text) if WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new: set[str] = set()
        for words in split:
            new.update(filterfalse(self.known.__contains__, words[1:]))
        self.learn(new)
        firsts = self.encode([words[0] for words in split])
        return [first + b"".join(map(self.known.__getitem__, words[1:])) for first, words in zip(firsts, split, strict=True)]


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    return WordTokens(path)


def shard_name(folder: str, shard: int) -> str:
    return f"{folder}/records/{shard:05d}.rec"


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenise every document and write records in ascending order of doc_id.

    ``folder`` must be shared by the cluster and new. Each text is encoded whole,
    with ``end_id`` after it; a null text counts as empty. A null doc_id comes
    first and is stored as the smallest 64-bit number. Rows that repeat a doc_id
    get a record each, in order of their text. An empty table gives an empty index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, offset, before = word_tokens(tokenizer), TaskContext.get().partitionId(), 0, 0
        end = words.pack([end_id])
        first = next(batches, None)
        if first is None:
            return
        with new_file(shard_name(folder, shard)) as out:
            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part, rows = batch.slice(at, ROWS_AT_ONCE), []
                    ids = part.column("doc_id").to_pylist()
                    for doc_id, tokens in zip(ids, words.encode_texts(part.column("text").fill_null("").to_pylist()), strict=True):
                        head = struct.pack("<qB", -(2**63) if doc_id is None else doc_id, words.width)
                        record = frame(b"".join((head, tokens, end)))
                        out.write(record)
                        count = len(tokens) // words.width + 1
                        rows.append((doc_id, shard, offset, len(record), before, count))
                        offset, before = offset + len(record), before + count
                    yield record_batch(rows, INDEX)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")


def read_tokens(record: bytes) -> np.ndarray:
    data = unframe(record)
    return np.frombuffer(data, f"<u{data[8]}", offset=9)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, read from the files and checked: its place and a checksum.

    ``start`` counts the tokens of all records before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows = []
            for doc_id, shard, offset, length, before, _ in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if shard != opened:
                    opened, source = shard, open_file(shard_name(folder, shard))
                source.seek(offset)
                tokens = read_tokens(source.read(length))
                rows.append((doc_id, shard, before, len(tokens), zlib.crc32(tokens.astype("<u4").tobytes())))
            yield record_batch(rows, RECORD)

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file: few enough to number in one task.
    shards = (index.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
              .select(F.col("shard").alias("of_shard"),
                      (F.sum("in_shard").over(Window.orderBy("shard")) - F.col("in_shard")).alias("shard_start")))
    records = index.mapInArrow(run, RECORD)
    return (records.join(shards, records["shard"] == shards["of_shard"])
            .select("doc_id", (F.col("shard_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
