"""The trie of conversation beginnings: which conversations start alike.

Every distinct beginning of a conversation is a node. It tells how many
conversations start with it, how many ways they go on, and how many tokens are
saved below it when shared turns are stored or computed once.

Conversations are sorted by their turns and cut into ranges. A task numbers the
turns of its range in a dictionary and builds ternary search trees over the
numbers: each node has the turns before and after it at its level to its left
and right, and the next turn of the conversation in the middle. Inserting
medians first keeps them balanced. Only the beginnings of a range's first and
last conversation can go on in another range. These few boundary nodes are
merged at the end, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusweave.session import saved

#: Bytes of a turn's digest in a path.
_TURN = 16
#: Conversation ids of a boundary node in one row.
_IDS_AT_ONCE = 50_000
_NODE = "path binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, turn_size long"
_SHARD = f"{_NODE}, parent_path binary, parent_conv_id long, ends string, ends_sha256 string, boundary boolean, shard long, piece long"
_MERGED = "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class TurnTree:
    """Ternary search trees of one range: node 0 is the root, and a node's
    ``middle`` is the tree of the turns that follow it."""

    def __init__(self):
        self.turn, self.left, self.right, self.middle = [0], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.left, 0), (self.right, 0), (self.middle, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node of a whole sequence, made with those before it if missing."""
        at = 0
        for turn in turns:
            parent, found, links = at, self.middle[at], self.middle
            while found and self.turn[found] != turn:
                links = self.left if turn < self.turn[found] else self.right
                at, found = found, links[found]
            if not found:
                found = self._new(turn, parent)
                links[at] = found
            at = found
        return at


def _medians_first(count: int) -> Iterator[int]:
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _range_nodes(paths: dict[bytes, list[int]], sizes: dict[bytes, int], shard: int) -> Iterator[tuple]:
    """The rows of a range's nodes. ``paths`` has the ids of the conversations
    that are each sequence of turns, and ``sizes`` the bytes of each turn's
    text; both are in order."""
    numbers = {turn: n for n, turn in enumerate(sorted(sizes))}
    split = lambda path: [path[at : at + _TURN] for at in range(0, len(path), _TURN)]
    ordered, tree, ends = list(paths), TurnTree(), {}
    for n in _medians_first(len(ordered)):
        ends[tree.insert([numbers[t] for t in split(ordered[n])])] = ordered[n]

    count = len(tree.turn)
    least, convs, children, leaves, saved, border = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count, [False] * count
    path, turn_size = [b""] * count, [0] * count
    names = list(numbers)
    for at in range(1, count):
        name = names[tree.turn[at]]
        path[at], turn_size[at] = path[tree.parent[at]] + name, sizes[name]
    for at, whole in ends.items():
        least[at], convs[at] = paths[whole][0], len(paths[whole])
        if whole in (ordered[0], ordered[-1]):
            while not border[at]:
                border[at] = True
                at = tree.parent[at]
    # Nodes are made after their parents, so going back completes each in turn.
    for at in reversed(range(count)):
        above = tree.parent[at]
        if not border[at]:
            leaves[at] = leaves[at] or 1
            saved[at] += (convs[at] - 1) * turn_size[at]
        if at:
            convs[above] += convs[at]
            least[above] = least[at] if least[above] is None else min(least[above], least[at])
            # What lies in another boundary node is added when these are merged.
            if not border[at]:
                children[above] += 1
                leaves[above] += leaves[at]
                saved[above] += saved[at]

    for at in range(count):
        ids = paths[ends[at]] if at in ends else []
        above = tree.parent[at] if at else None
        row = (path[at], least[at], tree.depth[at], convs[at], children[at], leaves[at], saved[at], turn_size[at])
        if not border[at]:
            known = not border[above]
            yield *row, None if known else path[above], least[above] if known else None, None, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), False, shard, 0
            continue
        for piece in range(0, max(len(ids), 1), _IDS_AT_ONCE):
            counts = row if not piece else (path[at], least[at], tree.depth[at], 0, 0, 0, 0, turn_size[at])
            yield *counts, None, None, ",".join(map(str, ids[piece : piece + _IDS_AT_ONCE])), None, True, shard, piece


def _of_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    paths: dict[bytes, list[int]] = {}
    sizes: dict[bytes, int] = {}
    for rows in batches:
        for path, conv, lengths in zip(rows["path"], rows["conv_id"], rows["sizes"]):
            if path not in paths:
                sizes.update((path[_TURN * n : _TURN * (n + 1)], int(size)) for n, size in enumerate(lengths))
            paths.setdefault(path, []).append(int(conv))
    if paths:
        yield from _frames(_range_nodes(paths, sizes, TaskContext.get().partitionId()), _SHARD)


def _frames(rows: Iterator[tuple], schema: str, most: int = 10_000) -> Iterator[pd.DataFrame]:
    names, some = [field.split()[0] for field in schema.split(",")], []
    for row in rows:
        some.append(row)
        if len(some) == most:
            yield pd.DataFrame(some, columns=names, dtype=object)
            some = []
    if some:
        yield pd.DataFrame(some, columns=names, dtype=object)


class _Boundary:
    """A boundary node while the rows of all ranges pass by in order."""

    def __init__(self, row, above: _Boundary | None):
        self.path, self.depth, self.conv_id, self.above, self.size = row.path, row.depth, row.conv_id, above, row.turn_size
        self.convs = self.children = self.leaves = self.saved = 0
        self.digest, self.ends = hashlib.sha256(), False

    def add(self, row) -> None:
        self.conv_id = min(self.conv_id, row.conv_id)
        self.convs += row.n_convs
        self.children += row.n_children
        self.leaves += row.n_leaves
        self.saved += row.saved_tokens
        if row.ends:
            self.digest.update((b"," if self.ends else b"") + row.ends.encode())
            self.ends = True

    def close(self) -> tuple:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size
        if self.above:
            self.above.children += 1
            self.above.leaves += self.leaves
            self.above.saved += self.saved
        parent = self.above.conv_id if self.above else None
        return self.path, self.conv_id, self.depth, parent, self.convs, self.children, self.leaves, self.saved, self.digest.hexdigest()


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The boundary nodes of all ranges, from their rows in order of path."""

    def closed() -> Iterator[tuple]:
        open_: list[_Boundary] = []
        for rows in batches:
            for row in rows.itertuples(index=False):
                while open_ and not row.path.startswith(open_[-1].path):
                    yield open_.pop().close()
                if not open_ or open_[-1].path != row.path:
                    open_.append(_Boundary(row, open_[-1] if open_ else None))
                open_[-1].add(row)
        while open_:
            yield open_.pop().close()

    yield from _frames(closed(), _MERGED)


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    (``conv_id, turn, role, text``): ``conv_id`` (the least that starts so),
    ``depth`` (its turns), ``parent_conv_id`` (``conv_id`` of the beginning
    without its last turn), ``n_convs``, ``n_children``, ``n_leaves`` (ends of
    the trie below, itself included), ``saved_tokens`` (for each node below and
    itself, its last text's UTF-8 bytes times the conversations but one) and
    ``ends_sha256`` (of the comma-joined ids, in order, of the conversations
    that are this beginning and no more).

    Turns are equal if role and text are; null counts as empty. They come in
    order of ``turn``, null first, those of one number by role and a digest of
    the text. A row with neither turn number, role nor text stands for a
    conversation that may have no turns. Rows without a conversation id are
    left out, other columns are ignored, and an empty table has no nodes. All of
    a conversation's digests, 16 bytes a turn, must fit a row."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(
        "turn",
        role.alias("role"),
        # Role and text can't run into each other, as the role's length comes first.
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        F.octet_length(text).alias("size"),
    )
    some = F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull()
    named = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), F.when(some, said).alias("said"))
    whole = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = whole.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))

    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["path", "conv_id"]
    nodes = saved(paths.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInPandas(_of_range, _SHARD))

    # A few rows for each range: two conversations' beginnings, and ids of
    # conversations that are equal to one of them.
    in_order = nodes.where("boundary").repartition(1).sortWithinPartitions("path", "shard", "piece")
    merged = saved(in_order.mapInPandas(_merged, _MERGED))
    inner = nodes.where("not boundary")
    above = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    below = inner.where("parent_path is not null").drop("parent_conv_id").join(above, "parent_path").withColumnRenamed("above", "parent_conv_id")
    return merged.select(RESULT).unionByName(inner.where("parent_path is null").select(RESULT)).unionByName(below.select(RESULT))
