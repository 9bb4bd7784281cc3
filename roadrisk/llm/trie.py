"""A prefix tree over conversations, to find what they have in common from the start.

Turns are dictionary-encoded, and the conversations, as sequences of turn ids, are
sorted and cut into range shards. Each shard builds a ternary search tree: at every
depth the turns that follow form a binary tree, balanced because the median sequence
goes in first. Only nodes on the way to a shard's first or last sequence can also
occur in another shard. These boundary nodes are merged afterwards, deepest first."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored
from roadrisk.llm.text import words

#: Turns of a shard, which one task holds in memory.
SHARD_TURNS = 200_000


class TernaryTree:
    """Nodes as columns of numbers; node 0 is the root and links to it mean none."""

    def __init__(self) -> None:
        names = ("turn", "words", "parent", "depth", "less", "more", "below", "members", "least", "children", "leaves", "saved")
        for name in names:
            setattr(self, name, array("q", [0]))
        self.columns = [getattr(self, name) for name in names]
        self.ends: dict[int, list[int]] = {}

    def add(self, turns: list[int], n_words: list[int], convs: list[int]) -> None:
        """A sequence and the conversations, in order, that consist of it."""
        node = 0
        for turn, n in zip(turns, n_words, strict=True):
            links, at = self.below, node
            while (found := links[at]) and self.turn[found] != turn:
                links, at = (self.less if turn < self.turn[found] else self.more), found
            if not found:
                found = links[at] = len(self.turn)
                for column, value in zip(self.columns, (turn, n, node, self.depth[node] + 1, 0, 0, 0, 0, convs[0], 0, 0, 0), strict=True):
                    column.append(value)
            node = found
        self.ends[node] = convs
        self.members[node] = len(convs)
        self.least[node] = convs[0]

    def path(self, turns: list[int]) -> list[int]:
        node, out = 0, [0]
        for turn in turns:
            node = self.below[node]
            while self.turn[node] != turn:
                node = self.less[node] if turn < self.turn[node] else self.more[node]
            out.append(node)
        return out

    def add_up(self, boundary: set[int]) -> None:
        """Sums up members, children, leaves and savings from the last node to
        the first, since a node is younger than its parent. What boundary nodes
        have below them is left to the merge."""
        for node in range(len(self.turn) - 1, 0, -1):
            up = self.parent[node]
            self.members[up] += self.members[node]
            self.least[up] = min(self.least[up], self.least[node])
            if node not in boundary:
                self.children[up] += 1
                self.leaves[node] += not self.children[node]
                self.saved[node] += (self.members[node] - 1) * self.words[node]
                self.leaves[up] += self.leaves[node]
                self.saved[up] += self.saved[node]


#: ``key`` and ``parent_key`` name boundary nodes by their turns; other nodes have none.
_FIELDS = [
    ("key", pa.binary()), ("parent_key", pa.binary()), ("parent", pa.int64()), ("conv", pa.int64()), ("depth", pa.int64()), ("words", pa.int64()),
    ("members", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.list_(pa.int64())),
]
_SCHEMA = "key binary, parent_key binary, parent bigint, conv bigint, depth bigint, words bigint, members bigint, children bigint, leaves bigint, saved bigint, ends array<bigint>"
_ROWS = 50_000


def _balanced(n: int) -> Iterator[int]:
    """The middle of 0..n-1, then the middles of both halves, and so on."""
    todo = [(0, n)]
    while todo:
        start, end = todo.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            todo += [(middle + 1, end), (start, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences: list[tuple] = []
    for batch in batches:
        for conv, turns, n_words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if sequences and sequences[-1][0] == turns:
                sequences[-1][2].append(conv)
            else:
                sequences.append((turns, n_words, [conv]))
    if not sequences:
        return
    tree = TernaryTree()
    tree.least[0] = sequences[0][2][0]
    for i in _balanced(len(sequences)):
        tree.add(*sequences[i])
    keys: dict[int, bytes] = {}
    for turns, *_ in (sequences[0], sequences[-1]):
        key = b""
        for node in tree.path(turns):
            key = blake2b(key + tree.turn[node].to_bytes(8, "little"), digest_size=16).digest()
            keys[node] = key
    tree.add_up(set(keys))
    for start in range(0, len(tree.turn), _ROWS):
        nodes = range(start, min(start + _ROWS, len(tree.turn)))
        up = [tree.parent[n] if n else None for n in nodes]
        columns = [
            [keys.get(n) for n in nodes], [keys.get(p) for p in up], [None if p is None or p in keys else tree.least[p] for p in up],
            *(column[nodes.start : nodes.stop] for column in (tree.least, tree.depth, tree.words, tree.members, tree.children, tree.leaves, tree.saved)),
            [tree.ends.get(n, []) for n in nodes],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS, strict=True)], names=[name for name, _ in _FIELDS])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hands what lies below each boundary node on to its parent; the deepest nodes come first."""
    below: dict = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name, _ in _FIELDS}
        for i, (key, up, members, n_words) in enumerate(zip(*(columns[c] for c in ("key", "parent_key", "members", "words")), strict=True)):
            more = below.pop(key, (0, 0, 0))
            children, leaves, saved = (columns[c][i] + m for c, m in zip(("children", "leaves", "saved"), more, strict=True))
            leaves, saved = leaves + (not children), saved + (members - 1) * n_words
            columns["children"][i], columns["leaves"][i], columns["saved"][i] = children, leaves, saved
            if up is not None:
                below[up] = [a + b for a, b in zip(below[up], (1, leaves, saved), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in _FIELDS], names=[name for name, _ in _FIELDS])


def prefix_tree(turns: DataFrame, conv_col: str = "conv_id", place_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A row per node, that is per distinct beginning of the conversations:
    ``conv`` (the smallest conversation that has it), ``depth`` (its turns),
    ``parent`` (the ``conv`` of the beginning one turn shorter), ``members``
    (conversations that have it), ``children``, ``leaves`` below or at the node,
    ``saved`` (words that need not be read again when everything that
    conversations share here and below is read once) and ``ends`` (the
    conversations that have no further turn, in order).

    Conversations have integer ids; rows without one are passed over. Turns are
    ordered by ``place_col``, and those that share a place by a hash of their
    content. A row without a place is no turn, but its conversation counts, if
    only at the root. A null role or text counts as empty. Without conversations
    there is no node.

    Each conversation must fit into a task as a list of numbers. Neither copies
    of one conversation nor those that begin alike need to: shards divide them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    own = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(place_col).alias("place"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"), F.size(words(text)).cast("long").alias("n_words"),
    )
    distinct = own.where("place is not null").groupBy("one", "two").agg(F.first("n_words").alias("n_words"))
    dictionary = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "turns")
    coded = own.drop("n_words").join(dictionary, ["one", "two"], "left")
    listed = F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "one", "two", "id", "n_words"))))
    sequences = coded.groupBy("conv").agg(listed.alias("turns")).select("conv", F.col("turns.id").alias("turns"), F.col("turns.n_words").alias("n_words"))
    sequences = stored(sequences, "sequences")
    total = sequences.agg(F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()[0]
    shards = sequences.repartitionByRange(1 + total // SHARD_TURNS, "turns", "conv").sortWithinPartitions("turns", "conv")
    nodes = stored(shards.mapInArrow(_shard_nodes, _SCHEMA), "nodes")

    parts = nodes.where("key is not null").groupBy("key", "parent_key", "depth", "words").agg(
        *(F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")), F.min("conv").alias("conv"), F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends"),
    )
    parts = parts.withColumn("parent", F.lit(None).cast("long")).select([name for name, _ in _FIELDS])
    boundary = stored(parts.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge, _SCHEMA), "boundary")
    parents = boundary.select(F.col("key").alias("parent_key"), F.col("conv").alias("merged"))
    every = nodes.where("key is null").unionByName(boundary).join(parents, "parent_key", "left")
    return every.select("conv", "depth", F.coalesce("parent", "merged").alias("parent"), "members", "children", "leaves", "saved", "ends")
