"""The prefixes that conversations share, as a trie of turns.

Each turn becomes a 16-byte big-endian id, so a conversation is a byte string, and
conversations with equal first turns are strings with equal first bytes. Sorted by these
strings, the corpus is cut into blocks of bounded size. An adaptive radix tree per block
holds its strings: the layout of an inner node grows with its children, and a path
without branches is one edge. A node of the trie stands wherever a whole number of turns
ends, on an edge too.

Sorting leaves few nodes in more than one block: only those on the path of a block's
first or last string. Their counts are added up in Spark, less what two blocks both count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.texts import checkpointed

#: Bytes of a turn's id.
TURN_BYTES = 16
#: Turns whose conversations share one tree.
BLOCK_TURNS = 200_000
#: Conversation ids that are joined into one text before they are hashed.
IDS_PER_TEXT = 100_000
#: Above every id.
_NO_ID = 1 << 63


class FewChildren:
    """Up to 4 or 16 children: their bytes side by side, searched in turn."""

    def __init__(self, room: int = 4) -> None:
        self.room, self.keys, self.nodes = room, bytearray(), []

    def get(self, byte: int):
        at = self.keys.find(byte)
        return None if at < 0 else self.nodes[at]

    def add(self, byte: int, node) -> FewChildren | IndexedChildren:
        """The layout that holds the new child too: this one, or the next larger."""
        if len(self.nodes) < self.room:
            self.keys.append(byte)
            self.nodes.append(node)
            return self
        larger = FewChildren(16) if self.room == 4 else IndexedChildren()
        for key, child in [*zip(self.keys, self.nodes, strict=True), (byte, node)]:
            larger = larger.add(key, child)
        return larger


class IndexedChildren:
    """Up to 48 children: a table of 256 places tells where each byte's child is."""

    def __init__(self) -> None:
        self.place, self.nodes = bytearray(256), []

    def get(self, byte: int):
        at = self.place[byte]
        return self.nodes[at - 1] if at else None

    def add(self, byte: int, node) -> IndexedChildren | AllChildren:
        if len(self.nodes) == 48:
            return AllChildren(self).add(byte, node)
        self.nodes.append(node)
        self.place[byte] = len(self.nodes)
        return self


class AllChildren:
    """A slot for each of 256 bytes."""

    def __init__(self, smaller: IndexedChildren) -> None:
        self.slots = [smaller.get(byte) for byte in range(256)]

    @property
    def nodes(self) -> list:
        return [node for node in self.slots if node]

    def get(self, byte: int):
        return self.slots[byte]

    def add(self, byte: int, node) -> AllChildren:
        self.slots[byte] = node
        return self


class Node:
    """The end of an edge. ``sample`` is a string through it, ``end`` its depth in bytes."""

    __slots__ = ("sample", "end", "children", "own")

    def __init__(self, sample: int, end: int, own: int | None = None) -> None:
        self.sample, self.end, self.own, self.children = sample, end, own, FewChildren()


class RadixTree:
    """Distinct byte strings by their common beginnings."""

    def __init__(self) -> None:
        self.strings: list[bytes] = []
        self.root = Node(0, 0)

    def add(self, string: bytes) -> None:
        number, node, at = len(self.strings), self.root, 0
        self.strings.append(string)
        while True:
            edge = self.strings[node.sample][at : node.end]
            if string[at : node.end] != edge:
                at += next((i for i, (a, b) in enumerate(zip(edge, string[at:], strict=False)) if a != b), len(string) - at)
                self._split(node, at)
            at = node.end
            if at == len(string):
                node.own = number
                return
            child = node.children.get(string[at])
            if child is None:
                node.children = node.children.add(string[at], Node(number, len(string), number))
                return
            node = child

    def _split(self, node: Node, at: int) -> None:
        """End the node's edge at ``at``; the rest of it leads to a new child."""
        rest = Node(node.sample, node.end, node.own)
        rest.children = node.children
        node.end, node.own, node.children = at, None, FewChildren()
        node.children.add(self.strings[node.sample][at], rest)

    def walk(self) -> Iterator[tuple[Node, int, int]]:
        """Every node with its parent's place in this order (-1 for the root) and depth; parents first."""
        stack, serial = [(self.root, -1, -1)], 0
        while stack:
            node, parent, start = stack.pop()
            yield node, parent, start
            stack += [(child, serial, node.end) for child in node.children.nodes]
            serial += 1

    def path(self, string: bytes) -> set[int]:
        """The nodes (by identity) that one of the strings leads through."""
        node, through = self.root, set()
        while node:
            through.add(id(node))
            node = node.children.get(string[node.end]) if node.end < len(string) else None
        return through


#: A part of the trie's node that one block knows. ``weighted`` adds up the characters of
#: all members' turns from this one on, ``distinct`` counts each node's turn once.
#: ``key`` names nodes that other blocks may know too, ``parent_key`` nodes below such ones.
PARTS = (
    "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, weighted long, "
    "distinct long, ends_sha256 string, key binary, parent_key binary, block long, leads boolean, trails boolean, "
    "ends_block boolean, chars_before long, chars_to long"
)
_PART_NAMES = [part.split()[0] for part in PARTS.split(", ")]


def _digests(string: bytes) -> list[bytes]:
    """A digest of the string's first 0, 1, 2, ... turns."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for at in range(0, len(string), TURN_BYTES):
        digest.update(string[at : at + TURN_BYTES])
        out.append(digest.digest())
    return out


def _parts(members: list[tuple[bytes, list[int], int, int, str]], block: int) -> Iterator[tuple]:
    """What a block of (string, characters per turn, members, least id, digest of ids), sorted, knows of each node."""
    tree = RadixTree()
    for string, *_ in members:
        tree.add(string)
    nodes = list(tree.walk())
    first, last = (tree.path(members[i][0]) for i in (0, -1))
    keys = {True: _digests(members[0][0]), False: _digests(members[-1][0])}
    # The depths at which turns end on each edge; the root's edge is the beginning itself.
    spans = [(start // TURN_BYTES + 1, node.end // TURN_BYTES) for node, _, start in nodes]
    sums = [[0, 0, 0, 0, 0] for _ in nodes]  # members, topmost trie nodes, leaves, weighted, distinct
    least = [_NO_ID] * len(nodes)
    chars_to = {}
    for i in range(len(nodes) - 1, -1, -1):
        (node, parent, _), (top, bottom), total = nodes[i], spans[i], sums[i]
        if node.own is not None:
            total[0] += members[node.own][2]
            least[i] = min(least[i], members[node.own][3])
        below = total[1]
        if bottom >= top:
            chars = members[node.sample][1][max(top - 1, 0) : bottom]
            length = sum(chars)
            chars_to[i] = (below, list(accumulate(chars, initial=0)))
            total[1] = 1
            total[2] = total[2] or 1
            total[3] += length * total[0]
            total[4] += length
        if parent >= 0:
            sums[parent] = [a + b for a, b in zip(sums[parent], total, strict=True)]
            least[parent] = min(least[parent], least[i])
    above = [(None, None)] * len(nodes)  # least id and key of the lowest trie node at or above
    for i, ((node, parent, _), (top, bottom), (n, _, leaves, weighted, distinct)) in enumerate(zip(nodes, spans, sums, strict=True)):
        up = above[parent] if parent >= 0 else (None, None)
        if i not in chars_to:
            above[i] = up
            continue
        leads, trails = id(node) in first, id(node) in last
        named = keys[leads] if leads or trails else None
        below, so_far = chars_to[i]
        before = sum(members[node.sample][1][: max(top - 1, 0)]) if named else 0
        for depth in range(top, bottom + 1):
            done, here = so_far[max(depth - max(top, 1), 0)], so_far[max(depth - max(top, 1) + 1, 0)] if depth else 0
            ends = node.own if depth == bottom else None
            key = named[depth] if named else None
            yield (
                depth, least[i], up[0], n, below if depth == bottom else 1, leaves, weighted - n * done, distinct - done,
                None if ends is None else members[ends][4], key, up[1], block, leads, trails,
                trails and depth * TURN_BYTES == len(members[-1][0]), before + done, before + here,
            )
            up = (least[i], key)
        above[i] = up


def _trie_parts(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """From sorted (path, chunk, chars, n, first, ids) to the parts of all nodes, block by block."""
    block, turns, members = TaskContext.get().partitionId() << 32, 0, []
    current, digest = None, None

    def built() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _parts(members, block):
            rows.append(row)
            if len(rows) == 50_000:
                yield _record_batch(rows)
                rows = []
        if rows:
            yield _record_batch(rows)

    for batch in batches:
        for path, chars, n, first, ids in zip(*(batch.column(name) for name in ("path", "chars", "n", "first", "ids")), strict=True):
            path, ids = path.as_py(), ids.as_py().encode()
            if path == current:
                digest.update(b"," + ids)
                members[-1][2] += n.as_py()
                continue
            if members:
                members[-1][4] = digest.hexdigest()
            if turns >= block_turns:
                yield from built()
                block, turns, members = block + 1, 0, []
            current, digest = path, hashlib.sha256(ids)
            members.append([path, chars.as_py(), n.as_py(), first.as_py(), None])
            turns += len(path) // TURN_BYTES + 1
    if members:
        members[-1][4] = digest.hexdigest()
        yield from built()


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[part.split()[1]] for part in PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=_PART_NAMES)


def turn_ids(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``turn_id`` and ``chars`` of each turn; its text isn't needed any more.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns of equal role
    and text have equal ids. NULL roles and texts read as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return conversations.select("conv_id", "turn", turn_id.alias("turn_id"), F.length(text).alias("chars"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` are those of :func:`turn_ids`, ordered by ``turn`` (NULL first, equal ones by
    id); ``conversations`` may list more ``conv_id``, which have no turns. Repeated rows are
    turns of their own; rows without a ``conv_id`` belong to no conversation. Without
    conversations there is no row. Returns ``conv_id`` (the least member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of the subtree, the node
    itself included), ``saved_tokens`` (characters that members other than the first share,
    over the subtree) and ``ends_sha256`` (of the ids that end here, ascending, joined by
    commas). A conversation's turn ids must fit one row: some 60 million turns.
    """
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", "turn_id", "chars").alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = paths.select("conv_id", F.unhex(F.array_join("t.turn_id", "")).alias("path"), F.col("t.chars").alias("chars"))
    # Copies of one conversation become one row per range of ids, however many they are.
    ids = F.array_sort(F.collect_list("conv_id"))
    chunk = F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("chunk")
    copies = paths.groupBy("path", chunk).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("ids")
    )
    parts = checkpointed(copies.repartitionByRange("path").sortWithinPartitions("path", "chunk").mapInArrow(partial(_trie_parts, block_turns=block_turns), PARTS))

    shared = _merged(parts.where("key is not null"))
    up = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    inner = parts.where("key is null")
    nodes = inner.where("parent_key is null").withColumn("parent", F.col("parent_conv_id")).unionByName(
        inner.where("parent_key is not null").join(up, "parent_key"), allowMissingColumns=True
    ).unionByName(shared.join(up, "parent_key", "left"), allowMissingColumns=True)
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("weighted") - F.col("distinct")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _merged(parts: DataFrame) -> DataFrame:
    """One row per node from the parts that several blocks know.

    Blocks are in the order of their strings. What a block's first string shares with
    earlier blocks was counted there already: the nodes down to the deepest shared one. And
    a block's last string is no leaf if a later block goes on from it.
    """
    of_node, of_block = Window.partitionBy("key"), Window.partitionBy("block")
    known = parts.withColumns({
        "before": F.col("leads") & (F.min("block").over(of_node) < F.col("block")),
        "goes_on": F.col("ends_block") & (F.max("block").over(of_node) > F.col("block")),
    })
    known = known.withColumns({
        "again": F.max(F.when(F.col("before"), F.struct("depth", "chars_to"))).over(of_block),
        "goes_on": F.max("goes_on").over(of_block),
    })
    counted = F.col("before") & F.col("again").isNotNull()
    return known.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.when(counted & (F.col("depth") < F.col("again.depth")), 1).otherwise(0)).alias("n_children"),
        F.sum(F.col("n_leaves") - F.when(F.col("trails") & F.col("goes_on"), 1).otherwise(0)).alias("n_leaves"),
        F.sum("weighted").alias("weighted"),
        F.sum(F.col("distinct") - F.when(counted, F.col("again.chars_to") - F.col("chars_before")).otherwise(0)).alias("distinct"),
        F.max("ends_sha256").alias("ends_sha256"),
    )
