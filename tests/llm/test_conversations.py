"""Conversation repair and the tree of shared beginnings against plain computations.

All conversations here are made up for the tests, some of them damaged on purpose.
"""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from pvpsettle.llm import conversation_repair as repair
from pvpsettle.llm import prefix_trie
from pvpsettle.llm.run_digests import digest_runs
from pvpsettle.session import work_dir

# ``cost``, ``path`` and ``shard`` also name columns inside the operators.
TURNS = "conv_id long, turn long, role string, text string, cost string, path string, shard string"
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def turns_of(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", None) for row in rows], TURNS)


def content(role, text):
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()


def ordered(rows):
    """The turns of each conversation, null turns first and null values empty."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        found[conv_id].append((turn is not None, turn or 0, content(role, text), role, text))
    return {conv_id: [(turn if known else None, role, text) for known, turn, _, role, text in sorted(rows)]
            for conv_id, rows in found.items()}


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """Every state after every turn, with the least (cost, edits) and the turns they give."""
    best = {0: (0, "", [])}

    def insert():
        for _ in range(4):
            for state in list(best):
                cost, edits, rows = best[state]
                offer(best, NEXT[state], (cost + 3, edits + "I", [*rows, (due(state), "")]))

    for (_, role, text), fault in zip(turns, faults, strict=True):
        insert()
        after = {}
        for state, (cost, edits, rows) in best.items():
            offer(after, state, (cost + 4, edits + "D", rows))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                offer(after, NEXT[state], (cost + 3 + extra, edits + "R", [*rows, (due(state), text)]))
                if role[:1] == due(state)[0]:
                    offer(after, NEXT[state], (cost + extra, edits + "K", [*rows, (role, text)]))
                if state == 0 and role[:1] == "s":
                    offer(after, 1, (cost + extra, edits + "K", [*rows, (role, text)]))
        best = after
    insert()
    return min((best[state] for state in (0, 3) if state in best), key=lambda way: way[:2])


def due(state):
    return "assistant" if state == 2 else "user"


def offer(best, state, way):
    if state not in best or way[:2] < best[state][:2]:
        best[state] = way


@pytest.fixture(scope="module")
def damaged_turns():
    draw = random.Random(5)
    rows = [(conv_id, turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             draw.choice(["Yes.", "No!", "Why", "It is so.", "", " \n", None, "And then", f"Number {conv_id}."]))
            for conv_id in range(150) for turn in range(draw.randint(1, 9)) if draw.random() > 0.1]
    rows += [(200, None, "user", "Is it?"), (200, None, "user", "Is it?"), (200, 7, "assistant", "It is."), (201, None, None, None)]
    # One conversation with most turns, and many copies of one of them.
    rows += [(300, turn, ("user", "assistant")[turn % 2], f"Turn {turn % 170}.") for turn in range(400)]
    return rows + [(300, 5, "assistant", "Turn 5.")] * 200


def test_repair_finds_the_cheapest_edits(spark, damaged_turns, monkeypatch):
    monkeypatch.setattr(repair, "PIECE_SIZE", 50)
    turns = turns_of(spark, damaged_turns)
    repairs = repair.repair(turns, work_dir(spark, "test"))
    found = {row.conv_id: tuple(row)[1:] for row in repairs.collect()}
    fixed = defaultdict(list)
    for row in repair.repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        assert row.position == len(fixed[row.conv_id])
        fixed[row.conv_id].append((row.role, row.text))
    wanted = ordered(damaged_turns)
    assert found.keys() == wanted.keys()
    for conv_id, rows in wanted.items():
        faults = faults_of(rows)
        cost, edits, result = cheapest(rows, faults)
        numbers = {turn for turn, _, _ in rows if turn is not None}
        steps = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
        assert found[conv_id] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                                  *map(faults.count, ("blank", "duplicate", "truncated")),
                                  sum(step not in ("su", "ua", "au") for step in steps), cost, edits)
        assert fixed[conv_id] == result


def test_compressed_sequences_give_the_same_edits_as_single_steps():
    draw = random.Random(8)
    sequences = [bytes(draw.choices(range(16), k=draw.randint(0, 12))) for _ in range(300)]
    sequences += [bytes([4, 8] * 500), bytes([4] * 301), b""]
    rules, short = repair.compress(sequences)
    spelt = {i: bytes([i]) for i in range(16)}
    for number, (left, right) in enumerate(rules, 16):
        spelt[number] = spelt[left] + spelt[right]
    assert rules and [b"".join(map(spelt.get, symbols)) for symbols in short] == sequences
    names = ("system", "user", "assistant", "tool")
    faults = ("", "truncated", "duplicate", "blank")
    for sequence, edits in zip(sequences, repair.cheapest_edits(sequences), strict=True):
        assert edits == cheapest([(0, names[s >> 2], "") for s in sequence], [faults[s & 3] for s in sequence])[:2]


def test_trie_equals_all_prefixes(spark):
    draw = random.Random(3)
    rows = [(conv_id, turn, draw.choice(["user", "assistant"]), draw.choice(["Hello.", "Good day, 你好.", None]))
            for conv_id in range(300) for turn in [None, *range(draw.randint(0, 6))]]
    # A large group of copies, a conversation behind it, and one that is very long.
    rows += [(conv_id, turn, "user", f"Same {turn}") for conv_id in range(1_000, 1_400) for turn in range(3)]
    rows += [(2_000, turn, "user", f"Same {turn}") for turn in range(5)] + [(2_001, turn, None, "") for turn in range(600)]
    others = spark.createDataFrame([(1_000,), (5_000,), (5_001,), (None,)], "conv_id long")
    nodes, ends = prefix_trie.build_trie(turns_of(spark, [*rows, (None, 1, "user", "lost")]), work_dir(spark, "test"), others, shards=7)

    paths = {conv_id: tuple((role, text) for _, role, text in turns) for conv_id, turns in ordered(rows).items()} | {5_000: (), 5_001: ()}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = sum(saved[child] for child in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    found = nodes.collect()
    assert sorted(tuple(row)[:2] + (row.parent_conv_id or -1,) + tuple(row)[3:7] for row in found) == sorted(
        (min(ids), len(path), (min(members[path[:-1]]) if path else 0) or -1, len(ids), len(children[path]), leaves[path], saved[path])
        for path, ids in members.items())
    last = {bytes(row.path_id): (row.conv_id, row.depth) for row in found if row.path_id is not None}
    assert {row.conv_id: last[bytes(row.path_id)] for row in ends.collect()} == {
        conv_id: (min(members[path]), len(path)) for conv_id, path in paths.items()}


def test_empty_tables(spark):
    turns = turns_of(spark, [])
    repairs = repair.repair(turns, work_dir(spark, "test"))
    assert repairs.count() == repair.repaired_turns(turns, repairs).count() == 0
    assert [frame.count() for frame in prefix_trie.build_trie(turns, work_dir(spark, "test"))] == [0, 0]


def test_digests_of_runs_equal_those_of_joined_texts(spark):
    rows = [(key, part, text) for (key, part), text in zip(product(range(40), range(30)), ["a", "é", "", None] * 300, strict=True)]
    frame = spark.createDataFrame(rows, "key long, part long, text string").repartition(5, "key").sortWithinPartitions("key", "part")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = dict(map(tuple, digest_runs(frame, ["key"], "text", "\n").collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {key: hashlib.sha256("\n".join(text or "" for of, _, text in rows if of == key).encode()).hexdigest()
                     for key in range(40)}
    assert digest_runs(frame.where(F.lit(False)), ["key"], "text", "\n").count() == 0
