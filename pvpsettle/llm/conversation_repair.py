"""Find the cheapest edits that turn a damaged conversation into one that alternates.

A sound conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word. An empty one is sound too. Each turn
becomes one of 16 symbols: the role's first letter and the turn's fault. Every
symbol has a matrix that tells, for each pair of states before and after it, the
least cost and the edits that reach it. Matrices multiply, with a sum in place of
the product and the least in place of the sum.

The symbols of many conversations are compressed together: the most frequent pair
of neighbours becomes a symbol of its own, again and again (Re-Pair). Its matrix is
the product of its two parts', so work on repeated patterns is shared. Edits are kept
as ropes, pairs that point at the parts' own edits, and are spelt only to be
compared or returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvpsettle.llm.texts import fields_of, record_batch

SPACE = " \t\n\x0b\f\r"
ENDS = ".!?"
# A symbol is 4 * role + fault. A role is known by its first letter: s, u, a, or any other.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
# Roles of two neighbours, 4 * first + second: system and user, user and assistant, assistant and user.
LEGAL_STEPS = [1, 6, 9]
# What a row of the result says about each conversation.
REPAIRS = fields_of("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
PIECES = fields_of("conv_id long, shard int, piece int, symbols binary, first_turn long, last_turn long, n_turns long")
TURNS = fields_of("conv_id long, position long, role string, text string")
PIECE_SIZE = 1 << 16

# States: nothing yet, after system, after user, after assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT = (0, "K"), (3, "R"), (4, "D"), (3, "I")
TRUNCATED_COST = 3
# A pair becomes a symbol only while it makes up this share of all symbols, which bounds the rounds.
LEAST_SHARE = 1 / 256

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def spell(rope: Rope) -> str:
    """The letters of a rope, from left to right."""
    letters, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            left += (part[1], part[0])
    return "".join(letters)


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest ways through two parts; equal costs go to the edits that come first in ASCII.

    Of two equally dear edits of the same turns neither is the start of the other,
    since more inserts cost more, so the best of both parts make the best whole.
    """
    product: Matrix = [[None] * 4 for _ in range(4)]
    for row, found in zip(first, product, strict=True):
        for way, onward in zip(row, second, strict=True):
            for after, step in enumerate(onward) if way else ():
                if step:
                    cost, rope, best = way[0] + step[0], (way[1], step[1]), found[after]
                    if best is None or cost < best[0]:
                        found[after] = cost, rope
                    elif cost == best[0]:
                        found[after] = cost, min(spell(best[1]), spell(rope))
    return product


def insertions() -> Matrix:
    """Any number of inserted turns; more than two never pay."""
    ways: Matrix = [[None] * 4 for _ in range(4)]
    for before in range(4):
        state, edits = before, ""
        while ways[before][state] is None:
            ways[before][state] = INSERT[0] * len(edits), edits
            state, edits = NEXT[state], edits + INSERT[1]
    return ways


def symbol_matrix(symbol: int) -> Matrix:
    """Edits of one turn, after any inserted ones."""
    role, fault = divmod(symbol, 4)
    edits: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        edits[state][state] = DELETE
        if fault < DUPLICATE:
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            after = NEXT[state]
            cost, letter = KEEP if role + 1 == after else REROLE
            edits[state][after] = cost + extra, letter
            if state == EMPTY and role + 1 == SYSTEM:
                edits[state][SYSTEM] = KEEP[0] + extra, KEEP[1]
    return multiply(insertions(), edits)


SYMBOLS = [symbol_matrix(symbol) for symbol in range(16)]


def compress(sequences: list[bytes]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules for frequent pairs, numbered from 16 on, and the sequences written with them."""
    line = np.full(sum(map(len, sequences)) + len(sequences), -1)
    ends = np.cumsum([len(sequence) + 1 for sequence in sequences]) - 1
    inside = np.ones(len(line), bool)
    inside[ends] = False
    line[inside] = np.frombuffer(b"".join(sequences), np.uint8)
    rules: list[tuple[int, int]] = []
    while len(line) > 1:
        pairs = (line[:-1] << 32) + line[1:]
        pairs[(line[:-1] < 0) | (line[1:] < 0)] = -1
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or (most := counts.max()) < max(2, LEAST_SHARE * len(line)):
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:
            # In a run of one symbol, every other pair.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        line[at] = len(SYMBOLS) + len(rules)
        line = np.delete(line, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    cuts = np.flatnonzero(line < 0)
    return rules, [part.tolist() for part in np.split(line[line >= 0], cuts - np.arange(len(cuts)))[:-1]]


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """The least cost of each sequence of symbols and the edits' letters."""
    distinct = list(set(sequences))
    rules, short = compress(distinct)
    matrices = SYMBOLS.copy()
    for left, right in rules:
        matrices.append(multiply(matrices[left], matrices[right]))
    closing, found = insertions(), {}
    for sequence, symbols in zip(distinct, short, strict=True):
        level = [matrices[symbol] for symbol in symbols]
        while len(level) > 1:
            level = [multiply(*pair) if len(pair) == 2 else pair[0]
                     for pair in (level[at : at + 2] for at in range(0, len(level), 2))]
        ways = multiply(level[0], closing)[EMPTY] if level else closing[EMPTY]
        ends = [(way[0], spell(way[1])) for state in (EMPTY, ASSISTANT) if (way := ways[state])]
        found[sequence] = min(ends)
    return [found[sequence] for sequence in sequences]


def with_content(turns: DataFrame) -> DataFrame:
    """``content``, a digest of role and text; it also orders the rows of one turn. Null ones are empty."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("content"))


def symbol_pieces(turns: DataFrame, folder: str) -> DataFrame:
    """Each conversation's turns as symbols, in pieces, whatever number of tasks holds them.

    Copies of a turn are counted before they move, and the first place of a repeated
    content is stored before it is joined back, so both can be split over tasks.
    """
    spark = turns.sparkSession
    initial, last = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(last == "", BLANK).when(last.isin(*ENDS), SOUND).otherwise(TRUNCATED)
    (with_content(turns).groupBy("conv_id", "turn", "content", (4 * role + fault).alias("symbol"))
     .agg(F.count("*").alias("copies")).write.parquet(f"{folder}/turns"))
    rows = spark.read.parquet(f"{folder}/turns")
    # A null turn comes before all others.
    place = F.struct(F.col("turn").isNotNull(), "turn")
    (rows.groupBy("conv_id", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
     .select(F.col("conv_id").alias("of"), F.col("content").alias("repeated"), "first").write.parquet(f"{folder}/repeated"))
    firsts = spark.read.parquet(f"{folder}/repeated")
    again = F.col("first").isNotNull() & (place > F.col("first"))
    ordered = (rows.join(firsts, (F.col("conv_id") == F.col("of")) & (F.col("content") == F.col("repeated")), "left")
               .select("conv_id", "turn", "content", "symbol", "copies", again.alias("again"))
               .repartitionByRange("conv_id", "turn", "content").sortWithinPartitions("conv_id", "turn", "content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, piece, current = TaskContext.get().partitionId(), 0, None
        symbols, seen = bytearray(), []
        for batch in batches:
            done = []
            for conv_id, turn, symbol, copies, repeated in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if conv_id != current or len(symbols) >= PIECE_SIZE:
                    if symbols:
                        done.append(piece_of(current, shard, piece, symbols, seen))
                        piece += 1
                    current, symbols, seen = conv_id, bytearray(), []
                role, fault = divmod(symbol, 4)
                extra = bytes([4 * role + max(fault, DUPLICATE)])
                symbols += (extra if repeated else bytes([symbol])) + extra * (copies - 1)
                if turn is not None and (not seen or seen[-1] != turn):
                    seen.append(turn)
            yield record_batch(done, PIECES)
        if symbols:
            yield record_batch([piece_of(current, shard, piece, symbols, seen)], PIECES)

    return ordered.drop("content").mapInArrow(run, PIECES)


def piece_of(conv_id: int, shard: int, piece: int, symbols: bytearray, turns: list[int]) -> tuple:
    return conv_id, shard, piece, bytes(symbols), turns[0] if turns else None, turns[-1] if turns else None, len(turns)


def describe(pieces: list[dict]) -> tuple[bytes, tuple[int, ...]]:
    """All symbols of a conversation, with its missing turns and faults."""
    symbols = b"".join(piece["symbols"] for piece in pieces)
    turns = [piece for piece in pieces if piece["n_turns"]]
    gaps = 0
    if turns:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in pairwise(turns))
        gaps = turns[-1]["last_turn"] - turns[0]["first_turn"] + 1 - sum(piece["n_turns"] for piece in turns) + shared
    numbers = np.frombuffer(symbols, np.uint8)
    faults = np.bincount(numbers & 3, minlength=4).tolist()
    roles = numbers >> 2
    steps = roles[:-1] * 4 + roles[1:]
    illegal = int((~np.isin(steps, LEGAL_STEPS)).sum())
    return symbols, (gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal)


def repair(turns: DataFrame, folder: str) -> DataFrame:
    """Per conversation, its faults and the cheapest edits that make it sound.

    ``turns`` has a row per turn (``conv_id``, ``turn``, ``role``, ``text``; further
    columns are ignored), taken by turn with null ones first, and rows of one turn by a
    digest of role and text. The first fault of a turn counts: ``blank`` (nothing but
    white space), ``duplicate`` (role and text seen earlier), ``truncated`` (the last
    character is not one of ``.!?``). Null roles and texts count as empty. ``gaps`` counts
    the numbers missing between the first and the last turn, ``illegal`` the neighbours
    whose roles may not follow each other.

    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it the role
    that is due (3), D deletes it (4), I inserts an empty turn (3). Blank and duplicate
    turns must go; keeping a truncated one costs 3 more. ``folder`` must be shared by
    the cluster and new. The symbols of a conversation take one byte a turn, as does the
    audit itself, and are held as one value. An empty table gives an empty one.
    """
    pieces = symbol_pieces(turns, folder)
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*PIECES.names[1:]))).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(pieces) for pieces in batch.column("pieces").to_pylist()]
            edits = cheapest_edits([symbols for symbols, _ in found])
            yield record_batch([(conv_id, *faults, *edit) for conv_id, (_, faults), edit in
                                zip(batch.column("conv_id").to_pylist(), found, edits, strict=True)], REPAIRS)

    return whole.mapInArrow(run, REPAIRS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits, numbered from 0.

    ``repairs`` is what :func:`repair` says of the same turns. Inserted turns have an empty
    text. The turns of a conversation follow each other in one partition, in order; they
    are read as a stream, so none is ever held whole.
    """
    rows = with_content(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", "audit")
    ordered = (rows.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content")
               .select("conv_id", "role", "text", "audit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, position, last = None, "", 0, 0, ""
        for batch in batches:
            done: list[tuple] = []

            def put(role: str | None, text: str) -> None:
                nonlocal position, last
                role = role if role is not None else "assistant" if last == "u" else "user"
                done.append((conv_id, position, role, text))
                position, last = position + 1, role[:1]

            for of, role, text, audit in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if audit is not None:
                    # Edits begin with a conversation; inserts at its end are already written.
                    conv_id, edits, at, position, last = of, audit, 0, 0, ""
                else:
                    if edits[at] != DELETE[1]:
                        put(role if edits[at] == KEEP[1] else None, text)
                    at += 1
                while edits[at : at + 1] == INSERT[1]:
                    put(None, "")
                    at += 1
            yield record_batch(done, TURNS)

    return ordered.mapInArrow(run, TURNS)
