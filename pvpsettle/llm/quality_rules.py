"""Reject texts that are too short, or that mostly repeat themselves.

Repetition is measured as the share of a text's characters that lie inside
repeated runs of words, for several run lengths, and inside repeated lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pvpsettle.llm.texts import map_texts, window_hashes, word_hashes

LEAST_WORDS = 50
# Largest share of characters inside runs of n words that occurred before.
# A longer repeated run is a stronger sign, so less of it is allowed.
REPEATED_RUNS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
REPEATED_LINES = 0.30
SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeated_share double, repeated_line_share double, base_failed boolean, kept boolean")


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose value occurs more than once, and those of them after the first."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``width`` words that begins at ``starts``."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def judge(text: bytes) -> tuple:
    hashes, starts, ends = word_hashes(text)
    n = len(hashes)
    letters = np.zeros(len(text) + 1, np.int64)
    np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, out=letters[1:])
    lengths = letters[ends] - letters[starts]
    word_chars = int(lengths.sum())

    lines = [line for line in text.split(b"\n") if line.strip()]
    n_dup_lines, line_chars = len(lines) - len(set(lines)), 0
    if n_dup_lines:
        seen: set[bytes] = set()
        for line in lines:
            if line in seen:
                line_chars += len(b"".join(line.split()).decode("utf-8", "replace"))
            seen.add(line)

    again, _ = repeats(window_hashes(hashes, 3))
    n_repeat_words = int(covered(again, 3, n).sum())
    share, too_much, width = 0.0, False, 3
    for longer, most in REPEATED_RUNS.items():
        # A repeated run of words is made of repeated shorter ones.
        again = again[np.isin(again + longer - width, again)] if len(again) else again
        runs = window_hashes(hashes, longer)
        again = again[again < len(runs)]
        if not len(again):
            break
        found, later = repeats(runs[again])
        part = lengths[covered(again[later], longer, n)].sum() / word_chars
        share, too_much = max(share, float(part)), too_much or part > most
        again, width = again[found], longer

    line_share = line_chars / word_chars if word_chars else 0.0
    failed = n < LEAST_WORDS or 100 * n_repeat_words > 50 * n
    kept = not (failed or too_much or line_share > REPEATED_LINES)
    return (n, word_chars, len(text) - len(text.translate(None, SYMBOLS)), n_dup_lines,
            n_repeat_words, share, line_share, failed, kept)


def rate_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, and whether it is ``kept``.

    Null and empty texts have no words and are not kept. Repeated rows are
    judged one by one. Columns other than doc_id and text are ignored.
    """
    return map_texts(docs.select("doc_id", "text"), judge, FIELDS)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they came."""
    spare = "_" * (1 + max(map(len, docs.columns)))
    judged = map_texts(docs.withColumn(spare, docs["text"]), lambda text: judge(text)[-1:],
                       f"{spare}_kept boolean", columns=(spare,))
    return judged.where(judged[f"{spare}_kept"]).select(*docs.columns)
