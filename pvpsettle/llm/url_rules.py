"""Allow or block URLs by rules for hosts and paths.

The rules lie in one file as sorted 64-bit hashes, with their texts behind them.
Tasks map the file into memory, look all of a batch's hosts and path beginnings
up by binary search, and compare the texts of the hits, so that two texts with
an equal hash are told apart.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pvpsettle.llm.shared_files import new_file, open_file
from pvpsettle.llm.texts import fields_of, record_batch

VERDICTS = ("allow", "block")
URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FIELDS = fields_of("page_id long, host string, path string, rule string, verdict string")
ROWS_AT_ONCE = 4096


def write_rules(rules: Iterable[tuple[str, str]], uri: str) -> None:
    """Store (verdict, host and path) rules, such as ("block", "example.com/en/").

    A rule given twice keeps its last verdict.
    """
    kept = {rule: VERDICTS.index(verdict) for verdict, rule in rules}
    ranked = sorted((xxhash.xxh3_64_intdigest(rule), rule, verdict) for rule, verdict in kept.items())
    texts = [rule.encode() for _, rule, _ in ranked]
    paths = sorted({len(rule) - rule.index("/") for rule in kept})
    with new_file(uri) as out:
        out.write(struct.pack("<QQ", len(ranked), len(paths)))
        out.write(np.array(paths, "<u8").tobytes())
        out.write(np.array([key for key, _, _ in ranked], "<u8").tobytes())
        out.write(np.cumsum([0, *map(len, texts)]).astype("<u8").tobytes())
        out.write(bytes(verdict for _, _, verdict in ranked))
        out.write(b"".join(texts))


class Rules:
    """The rules of a file, read in place."""

    def __init__(self, uri: str):
        with open_file(uri) as source:
            data = source.read_buffer()
        count, n_paths = struct.unpack("<QQ", data[:16])
        self.path_lengths = np.frombuffer(data, "<u8", n_paths, 16).tolist()
        at = 16 + 8 * n_paths
        self.keys = np.frombuffer(data, "<u8", count, at)
        self.ends = np.frombuffer(data, "<u8", count + 1, at + 8 * count)
        self.verdicts = np.frombuffer(data, np.uint8, count, at + 16 * count + 8)
        self.texts = data[at + 17 * count + 8 :]
        self.longest = int(np.diff(self.ends).max(initial=0))

    def find(self, names: list[str]) -> list[int]:
        """Each name's position among the rules, -1 for names that are no rule."""
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
        first, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        found = [-1] * len(names)
        for i in np.flatnonzero(first < last):
            found[i] = next((k for k in range(first[i], last[i]) if self.text(k) == names[i]), -1)
        return found

    def text(self, k: int) -> str:
        return self.texts[int(self.ends[k]) : int(self.ends[k + 1])].to_pybytes().decode()

    def names(self, host: str, path: str) -> list[str]:
        """All rules that would fit, the longest first."""
        hosts, at = [], len(host) + 1
        # No rule fits a longer part of the host than the longest rule.
        while at > 0 and len(host) - (at := host.rfind(".", 0, at - 1) + 1) <= self.longest:
            hosts.append(host[at:])
        return sorted({h + path[:n] for h in hosts for n in self.path_lengths if n <= len(path)},
                      key=lambda name: (-len(name), name))


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both are empty without ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: str, otherwise: str = "allow") -> DataFrame:
    """One row per page: host, path, the longest rule that fits, and the verdict.

    A rule fits its host and all subdomains where the path begins with the
    rule's. URLs without a rule get ``otherwise``, as do null and odd ones,
    whose host and path are empty. ``rules`` is a file of ``write_rules``.
    Repeated rows are judged one by one; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Rules(rules)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, urls = (column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)
                parts = [split_url(url) for url in urls]
                names = [known.names(*part) for part in parts]
                hits = iter(known.find([name for each in names for name in each]))
                rows = []
                for page_id, (host, path), each in zip(ids, parts, names, strict=True):
                    best = next((k for k in [next(hits) for _ in each] if k >= 0), None)
                    rule = (None, otherwise) if best is None else (known.text(best), VERDICTS[known.verdicts[best]])
                    rows.append((page_id, host, path, *rule))
                yield record_batch(rows, FIELDS)

    return pages.select("page_id", "url").mapInArrow(run, FIELDS)
