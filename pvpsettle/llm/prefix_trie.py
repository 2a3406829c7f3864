"""The tree of shared beginnings of conversations, with totals for every node.

A conversation is a path of turns, each a digest of role and text. Sorted paths are
spread over shards, cut at splitters taken from a sample. Only nodes on the path of a
splitter can have members in two shards: they are the skeleton, which every task
knows. A task finishes all other nodes by itself and gives partial totals of skeleton
nodes, which are then summed. Equal paths are ordered by conversation, so a group of
copies of any size is cut as well.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pvpsettle.llm.texts import fields_of, record_batch

# Bytes of a turn's digest.
WIDTH = 16
# Conversations sampled for each shard.
SAMPLED = 20
# Splitters are cut to this many turns, so the skeleton has at most as many nodes for each shard.
SPLITTER_TURNS = 256
FIRST = -(2**63)

PLACED = fields_of("shard int")
# ``skeleton`` numbers the nodes of the skeleton and is null for finished nodes; ``chain``
# holds the numbers from the node's nearest skeleton node up to the root.
NODES = StructType(fields_of("skeleton int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
                             "n_leaves long, saved_tokens long, size long, path_id binary").fields
                   + [StructField("chain", ArrayType(IntegerType()))])


def paths_of(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in order, and their texts' lengths."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    # Structs sort by their fields, and a null turn comes first.
    step = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), step.alias("step"))
    if others is not None:
        rows = rows.unionByName(others.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    path = F.unhex(F.array_join("steps.digest", ""))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("conv_id", path.alias("path"), F.col("steps.size").alias("sizes"),
                    F.unhex(F.substring(F.sha2(path, 256), 1, 2 * WIDTH)).alias("path_id")))


def splitters_of(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Places that cut the sorted paths into shards of about one size."""
    cut, wanted = SPLITTER_TURNS * WIDTH, SAMPLED * shards
    share = min(1.0, wanted / max(1, paths.count()))
    sample = (paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .select(F.substring("path", 1, cut), F.octet_length("path"), "conv_id").limit(4 * wanted).collect())
    # A path that was cut stands before all paths that begin with it.
    places = sorted((bytes(path), conv_id if size <= cut else FIRST) for path, size, conv_id in sample)
    return sorted({places[len(places) * i // shards] for i in range(1, shards)}) if places else []


def skeleton_of(splitters: list[tuple[bytes, int]]) -> tuple[dict[tuple[int, bytes], int], list[list[int]]]:
    """Numbers for all nodes on the splitters' paths, by parent and digest, and each one's chain up to the root, 0."""
    numbers: dict[tuple[int, bytes], int] = {}
    chains = [[0]]
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), WIDTH):
            step = node, path[at : at + WIDTH]
            if step not in numbers:
                numbers[step] = len(chains)
                chains.append([len(chains), *chains[node]])
            node = numbers[step]
    return numbers, chains


class Node:
    """What is known of a node while its members are read."""

    __slots__ = ("children", "depth", "first", "leaves", "members", "path_id", "saved", "size", "skeleton", "waiting")

    def __init__(self, depth: int, size: int, skeleton: int | None):
        self.depth, self.size, self.skeleton = depth, size, skeleton
        self.members = self.children = self.leaves = self.saved = 0
        self.first = self.path_id = None
        # Finished children, which need this node's first member.
        self.waiting: list[list] = []


class Branch:
    """The open nodes from the root to the latest path of a shard."""

    def __init__(self, numbers: dict[tuple[int, bytes], int], chains: list[list[int]]):
        self.numbers, self.chains = numbers, chains
        self.nodes = [Node(0, 0, 0)]
        self.path = b""
        self.done: list[list] = []

    def add(self, path: bytes, sizes: list[int], path_id: bytes, conv_id: int) -> None:
        if path != self.path:
            shared = 0
            while path[shared : shared + WIDTH] == self.path[shared : shared + WIDTH] != b"":
                shared += WIDTH
            self.close(shared // WIDTH + 1)
            for at in range(shared, len(path), WIDTH):
                above = self.nodes[-1].skeleton
                number = None if above is None else self.numbers.get((above, path[at : at + WIDTH]))
                self.nodes.append(Node(at // WIDTH + 1, sizes[at // WIDTH], number))
            self.path = path
        node = self.nodes[-1]
        node.members, node.path_id = node.members + 1, path_id
        node.first = conv_id if node.first is None else min(node.first, conv_id)

    def close(self, keep: int) -> None:
        """Finish all nodes but the first ``keep``, and add them to their parents."""
        while len(self.nodes) > keep:
            node = self.nodes.pop()
            parent = self.nodes[-1] if self.nodes else None
            if node.skeleton is None:
                node.leaves = node.leaves or 1
                node.saved += (node.members - 1) * node.size
                parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
            if parent:
                parent.members += node.members
                parent.first = node.first if parent.first is None else min(parent.first, node.first)
            nearest = node.skeleton if node.skeleton is not None else parent.skeleton
            row = [node.skeleton, node.first, node.depth, None, node.members, node.children, node.leaves, node.saved,
                   node.size, node.path_id, None if nearest is None else self.chains[nearest]]
            for child in node.waiting:
                child[3] = node.first
            self.done += node.waiting
            (self.done if nearest is not None else parent.waiting).append(row)

    def take(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        return record_batch(done, NODES)


def shard_nodes(paths: DataFrame, shards: int) -> DataFrame:
    """Finished nodes of every shard, and its part of the skeleton's totals."""
    splitters = splitters_of(paths, shards)
    numbers, chains = skeleton_of(splitters)
    placed = StructType([*PLACED.fields, *paths.schema.fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            shard = pa.array([bisect_right(splitters, at) for at in places], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], names=placed.names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, branch = None, None
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("shard", "path", "sizes", "path_id", "conv_id")), strict=True)
            for shard, *row in rows:
                if shard != current:
                    if branch:
                        branch.close(0)
                        yield branch.take()
                    current, branch = shard, Branch(numbers, chains)
                branch.add(*row)
            yield branch.take()
        if branch:
            branch.close(0)
            yield branch.take()

    return (paths.mapInArrow(place, placed).repartitionById(shards, "shard")
            .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(build, NODES))


def build_trie(turns: DataFrame, folder: str, others: DataFrame | None = None, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and each conversation's last node.

    ``turns`` has a row per turn (``conv_id``, ``turn``, ``role``, ``text``; further columns
    are ignored), taken by turn with null ones first; null roles and texts count as
    empty. ``others`` may name conversations without turns. Rows without a conv_id are
    left out. Every distinct sequence of first turns is a node; the root has none, and
    an empty table gives no root.

    Nodes: ``conv_id`` (the smallest member) and ``depth``, which together name a node;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes below or
    at it; ``saved_tokens``, characters that need not be read again if each shared turn is
    read once, summed over the nodes below and itself; ``path_id``, null where no
    conversation ends. The second table has ``conv_id`` and ``path_id``.

    ``folder`` must be shared by the cluster and new. A conversation's path, 20 bytes a
    turn, is held as one value. ``shards`` is the session's number of shuffle partitions
    unless given.
    """
    spark = turns.sparkSession
    paths_of(turns, others).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    shard_nodes(paths, shards or int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    partial = (nodes.where("skeleton is not null").groupBy("skeleton")
               .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
                    F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                    F.sum("saved_tokens").alias("saved_tokens"), F.first("size").alias("size"),
                    F.max("path_id").alias("path_id"), F.first("chain").alias("chain")))
    partial.write.parquet(f"{folder}/skeleton")
    partial = spark.read.parquet(f"{folder}/skeleton").withColumn("above", F.get("chain", F.lit(1)))
    inner = partial.where("above is not null").groupBy("above").agg(F.count("*").alias("inner")).withColumnRenamed("above", "skeleton")
    own = partial.join(inner, "skeleton", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    # Each skeleton node adds what its shards finished, and itself, to all nodes above it.
    below = (own.select(F.explode("chain").alias("skeleton"),
                        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
             .groupBy("skeleton").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = partial.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    skeleton = own.drop("n_leaves", "saved_tokens").join(below, "skeleton").join(parents, "above", "left")
    finished = nodes.where("skeleton is null").withColumn("above", F.get("chain", F.lit(0))).join(F.broadcast(parents), "above", "left")
    columns = ["n_convs", "n_children", "n_leaves", "saved_tokens", "path_id"]
    return (finished.select("conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), *columns)
            .unionByName(skeleton.select("conv_id", "depth", F.col("above_conv_id").alias("parent_conv_id"), *columns)),
            paths.select("conv_id", "path_id"))
