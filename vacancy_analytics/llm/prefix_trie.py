"""Which beginnings do conversations share, and how much would each save if it were computed once?

Every turn has an id of fixed width that stands for its role and text, so a
conversation is a string of bytes: its path.  Paths are sorted over the whole
table and dealt out in ranges.  Each range builds adaptive radix trees of its
paths; their nodes grow with the number of children and hold whole stretches
without a branch.  Only depths at the end of a turn make a node of the result.

A node on the border of a tree may go on in the next one.  Each tree therefore
knows the paths just outside it and counts only what begins within it, so the
parts of such a node add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.session import staged

#: A turn's id: 16 bytes of a digest of its role and text, then the number of words in 4 bytes, greatest first.
TURN_BYTES = 20
#: Bytes of paths that one tree holds, and ends of equal conversations that travel as one row.
TREE_BYTES = 8 << 20
IDS_TOGETHER = 1024

_PART = {
    "node": pa.binary(), "parent": pa.binary(), "border": pa.bool_(), "parent_border": pa.bool_(), "conv_id": pa.int64(),
    "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
_PART_SQL = ", ".join(f"{n} {({pa.binary(): 'binary', pa.bool_(): 'boolean', pa.int64(): 'long'}).get(t, 'string')}" for n, t in _PART.items())


class RadixNode:
    """A stretch of bytes and the nodes behind it, by their first byte.

    Up to 16 children are listed, up to 48 are found through a table of their
    places, and more have a slot for each byte.
    """

    __slots__ = ("stretch", "keys", "children", "end")

    def __init__(self, stretch: bytes, end: object = None):
        self.stretch, self.end = stretch, end
        self.keys: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys.find(byte) if len(self.keys) <= 16 else self.keys[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, node: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte = node.stretch[0]
        if self.keys is None:
            self.children[byte] = node
        elif self.child(byte):
            self.children[self.keys.find(byte) if len(self.keys) <= 16 else self.keys[byte] - 1] = node
        elif len(self.children) == 48:
            slots: list[RadixNode | None] = [None] * 256
            for known in (*self.children, node):
                slots[known.stretch[0]] = known
            self.keys, self.children = None, slots
        else:
            self.children.append(node)
            if len(self.children) <= 16:
                self.keys.append(byte)
            else:
                if len(self.children) == 17:
                    self.keys = bytearray(256)
                for place, known in enumerate(self.children):
                    self.keys[known.stretch[0]] = place + 1


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: RadixNode, path: bytes, end: object) -> None:
    """Let ``path`` end in the tree below ``root`` (whose stretch is empty)."""
    node, at = root, 0
    while at < len(path):
        below = node.child(path[at])
        if below is None:
            node.put(RadixNode(path[at:], end))
            return
        same = _shared(below.stretch, path[at : at + len(below.stretch)])
        if same < len(below.stretch):
            upper = RadixNode(below.stretch[:same])
            below.stretch = below.stretch[same:]
            upper.put(below)
            node.put(upper)
            below = upper
        node, at = below, at + same
    node.end = end


BEFORE, AFTER = object(), object()


def tree_nodes(paths: list[tuple[bytes, tuple[int, int, str]]], before: bytes | None, after: bytes | None) -> list[tuple]:
    """Rows of ``_PART`` for one tree of distinct ``paths``, each with its conversations' number, least id and digest.

    ``before`` and ``after`` are the paths next to the tree's in the order of the whole table.
    """
    root = RadixNode(b"")
    for path, end in ((before, BEFORE), *paths, (after, AFTER)):
        if path is not None:
            insert(root, path, end)

    parents, depths, ids, words, ends = [-1], [0], [b""], [0], [None]
    ahead = [(root, b"", 0)]
    while ahead:
        node, begun, last = ahead.pop()
        begun += node.stretch  # bytes since the last whole turn
        for cut in range(TURN_BYTES, len(begun) + 1, TURN_BYTES):
            turn = begun[cut - TURN_BYTES : cut]
            parents.append(last)
            depths.append(depths[last] + 1)
            ids.append(hashlib.sha256(ids[last] + turn).digest()[:16])
            words.append(int.from_bytes(turn[16:]))
            ends.append(None)
            last = len(ids) - 1
        if node.end is not None:
            ends[last] = node.end
        rest = begun[len(begun) - len(begun) % TURN_BYTES :]
        ahead.extend((below, rest, last) for below in node.children if below)

    n = len(ids)
    members, least, kids, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    elsewhere, border, parted = [False] * n, [False] * n, [False] * n  # begun before, reaching outside, having any child
    for i in range(n - 1, -1, -1):  # children come after their parents
        if ends[i] is BEFORE:
            elsewhere[i] = border[i] = True
        elif ends[i] is AFTER:
            border[i] = True
        elif ends[i]:
            members[i] += ends[i][0]
            least[i] = ends[i][1] if least[i] is None else min(least[i], ends[i][1])
            leaves[i] += not parted[i]
        up = parents[i]
        if members[i]:
            own = not elsewhere[i]
            saved[i] += (members[i] - own) * words[i]
            if up >= 0:
                members[up] += members[i]
                least[up] = least[i] if least[up] is None else min(least[up], least[i])
                kids[up] += own
                leaves[up] += leaves[i]
                saved[up] += saved[i]
        if up >= 0:
            parted[up] = True
            elsewhere[up] |= elsewhere[i]
            border[up] |= border[i]
    return [
        (ids[i], ids[up] if up >= 0 else None, border[i], up >= 0 and border[up], least[i], depths[i], least[up] if up >= 0 else None,
         members[i], kids[i], leaves[i], saved[i], ends[i][2] if isinstance(ends[i], tuple) else None)
        for i, up in enumerate(parents) if members[i]
    ]


def _build_trees(tree_bytes: int):
    """Function for ``mapInArrow`` over rows sorted by range and path: nodes of one tree after another."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("path", "n", "least", "ids")))

    def flush(held: list, before: bytes | None, after: bytes | None) -> Iterator[pa.RecordBatch]:
        if held:
            found = tree_nodes(held, before, after)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _PART.values())], list(_PART))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for path, equal in groupby(rows(batches), key=lambda row: row[0]):
            n, least, digest = 0, None, None
            for _, some, smallest, ids in equal:
                if some:
                    n, least = n + some, smallest if least is None else min(least, smallest)
                    digest = digest or hashlib.sha256()
                    digest.update((b"," if n > some else b"") + ids.encode())
            if held and (not n or size >= tree_bytes):
                yield from flush(held, before, path)
                held, size, before = [], 0, held[-1][0]
            if n:
                held.append((path, (n, least, digest.hexdigest())))
                size += len(path) + 200
            else:
                before = path
        yield from flush(held, before, None)

    return run


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal digits."""
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    return F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row for each distinct beginning (a node) of the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the least conversation that begins so, ``depth`` the number of
    turns, ``parent_conv_id`` the ``conv_id`` of the beginning without the last
    turn.  ``n_convs`` counts conversations, ``n_children`` the different next
    turns, ``n_leaves`` the different whole conversations below that none goes on from.
    ``saved_tokens`` are the words that need no second computation at this node
    and all below it.  ``ends_sha256`` is the digest of the ids, in order, of the conversations that end here.

    Turns are ordered by ``turn`` (nulls first), ties by the turn's id; null roles
    and texts count as empty, repeated rows are repeated turns, and rows without
    ``conv_id`` are left out.  ``conv_ids`` may name conversations that have no
    turn; they end at the root.  Without conversations there is no node.

    A conversation's turns meet in one task as ids of 20 bytes, without their texts.
    """
    spark = turns.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn_id(role, text).alias("id")).alias("turn"))
    if conv_ids is not None:
        named = named.unionByName(conv_ids.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(named.schema["turn"].dataType).alias("turn")))
    paths = named.groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn")).id, "")).alias("path"))

    together = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("ids_from")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    dealt = staged(together.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()), "conversation-paths")
    # One row for each range: few enough to be put in order at once.
    edges = dealt.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    outside = Window.orderBy("range")
    neighbours = edges.select("range", F.lag("last").over(outside).alias("before"), F.lead("first").over(outside).alias("after"))
    neighbours = neighbours.select("range", F.explode(F.array("before", "after")).alias("path"))
    rows = dealt.unionByName(neighbours.where("path IS NOT NULL"), allowMissingColumns=True)
    ordered = rows.repartitionById(ranges, "range").sortWithinPartitions("range", "path", "ids_from")
    parts = staged(ordered.select("path", "n", "least", "ids").mapInArrow(_build_trees(tree_bytes), _PART_SQL), "conversation-nodes")

    # Nodes on the border of a tree are few: at most the turns of two paths for each tree.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    kept = [F.first(c).alias(c) for c in ("parent", "parent_border", "depth", "parent_conv_id")]
    joined = parts.where("border").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *kept, *sums, F.max("ends_sha256").alias("ends_sha256"))
    nodes = parts.where("NOT border").select(joined.columns).unionByName(joined)
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    found = nodes.where("parent_border").join(above, "parent").withColumn("parent_conv_id", F.col("_above")).drop("_above")
    return nodes.where("NOT parent_border").unionByName(found).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
