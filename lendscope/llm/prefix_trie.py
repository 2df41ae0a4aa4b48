"""Shared beginnings of conversations: which turns a prefix cache computes only once.

Every distinct sequence of first turns is a node of a trie. The conversations are cut into ranges of neighbouring sequences,
and each range builds a ternary search tree of its own: a node points to smaller turns, to larger ones, and to the turns that
follow it. Only the nodes on the first and the last sequence of a range can continue in another range; they are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored

#: Bytes of one turn in a path: 16 of its digest, 8 of its text's length.
TURN_BYTES = 24
#: Bytes of paths that one range holds.
RANGE_BYTES = 8_000_000
#: Up to 2 to this power of neighbouring ids are joined into one text before they reach the range of their sequence.
ID_BITS = 12

NODE = ("node binary, parent binary, conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, size long, open boolean, parent_conv_id long")
NO_ENDS = hashlib.sha256().hexdigest()


def turn_path(turns: Column) -> Column:
    """All turns of a conversation (an array of role and text) as bytes that sort like the sequence; equal bytes mean equal turns."""
    def entry(turn: Column) -> Column:
        role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
        digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"), 256)
        return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    return F.unhex(F.array_join(F.transform(turns, entry), ""))


class SearchTree:
    """A ternary search tree over sequences of turn numbers."""

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.next = [-1], [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """Add a sequence; returns the node of its last turn (0, the root, if it has none)."""
        turn, less, more, following = self.turn, self.less, self.more, self.next
        node = 0
        for wanted in sequence:
            links, at = following, node
            while (node := links[at]) and turn[node] != wanted:
                links, at = (less if wanted < turn[node] else more), node
            if not node:
                node = links[at] = len(turn)
                turn.append(wanted)
                for table in (less, more, following):
                    table.append(0)
        return node

    def parents(self) -> tuple[list[int], list[int]]:
        """All nodes, each after its parent, and the parent of every node."""
        order, parent, todo = [0], [0] * len(self.turn), [(self.next[0], 0)]
        while todo:
            node, above = todo.pop()
            if node:
                parent[node] = above
                order.append(node)
                todo += (self.less[node], above), (self.more[node], above), (self.next[node], node)
        return order, parent


def medians(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves: sorted keys inserted this way give a balanced tree."""
    todo = [(0, count)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += (low, middle), (middle + 1, high)


def range_nodes(paths: list[bytes], counts: list[int], first_ids: list[int], ends: list[str]) -> dict[str, list]:
    """The trie nodes of one range of sorted, distinct paths, as columns of ``NODE``.

    Open nodes may go on in a neighbouring range. Their leaves and savings are those of closed nodes below them only.
    """
    turns = np.frombuffer(b"".join(paths), f"S{TURN_BYTES}")
    # Fixed-width bytes lose trailing zeros when compared, never their order or their difference.
    known, codes = np.unique(turns, return_inverse=True)
    sizes = [int.from_bytes(x.ljust(TURN_BYTES, b"\0")[16:]) for x in known.tolist()]
    edges = np.cumsum([0, *(len(p) // TURN_BYTES for p in paths)]).tolist()
    codes = codes.tolist()

    tree, last = SearchTree(), [0] * len(paths)
    for i in medians(len(paths)):
        last[i] = tree.insert(codes[edges[i]:edges[i + 1]])
    order, parent = tree.parents()
    total = len(parent)
    members, smallest, ending, depth = [0] * total, [1 << 63] * total, [NO_ENDS] * total, [0] * total
    for node, count, low, end in zip(last, counts, first_ids, ends):
        members[node], smallest[node], ending[node] = count, low, end
    is_open, names = [False] * total, {}
    for i in {0, len(paths) - 1}:
        above, node = [], last[i]
        while node:
            above.append(node)
            node = parent[node]
        for length, node in enumerate([0, *reversed(above)]):
            is_open[node], names[node] = True, hashlib.sha256(paths[i][:length * TURN_BYTES]).digest()

    for node in order[1:]:
        depth[node] = depth[parent[node]] + 1
    children, leaves, saved = [0] * total, [0] * total, [0] * total
    for node in reversed(order[1:]):
        above = parent[node]
        members[above] += members[node]
        smallest[above] = min(smallest[above], smallest[node])
        if not is_open[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * sizes[tree.turn[node]]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    size = [0, *(sizes[t] for t in tree.turn[1:])]
    return {"node": [names.get(i) for i in range(total)], "parent": [names.get(parent[i]) if i else None for i in range(total)],
            "conv_id": smallest, "depth": depth, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends_sha256": ending, "size": size, "open": is_open,
            "parent_conv_id": [None if i == 0 or is_open[parent[i]] else smallest[parent[i]] for i in range(total)]}


def _node_batch(columns: dict[str, list]) -> pa.RecordBatch:
    types = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int32(), "ends_sha256": pa.string(), "open": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()], list(columns))


def build_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn one range of sorted path rows into trie nodes. A path's ids pass by in order and are never held together."""
    paths, counts, first_ids, ends = [], [], [], []
    digest = None
    for batch in batches:
        for path, count, low, ids in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
            if paths and path == paths[-1]:
                digest.update(b",")
                counts[-1] += count
                first_ids[-1] = min(first_ids[-1], low)
            else:
                if paths:
                    ends.append(digest.hexdigest())
                digest = hashlib.sha256()
                paths.append(path)
                counts.append(count)
                first_ids.append(low)
            digest.update(ids.encode())
    if paths:
        nodes = _node_batch(range_nodes(paths, counts, first_ids, [*ends, digest.hexdigest()]))
        for start in range(0, nodes.num_rows, 10_000):
            yield nodes.slice(start, 10_000)


def close_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up leaves and savings of merged open nodes, which arrive deepest first."""
    below: dict[bytes, list[int]] = {}
    rows = []
    for batch in batches:
        for row in batch.to_pylist():
            children, leaves, saved = below.pop(row["node"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            if row["parent"] is not None:
                above = below.setdefault(row["parent"], [0, 0, 0])
                above[0] += 1
                above[1] += row["n_leaves"]
                above[2] += row["saved_tokens"]
            rows.append(row)
    if rows:
        yield _node_batch({name: [r[name] for r in rows] for name in rows[0]})


def prefix_trie(conversations: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The trie of all beginnings of conversations, one row for each node.

    ``conversations`` has one row for each conversation: its integer id and its turns in order, an array of structs with the
    fields role and text. Returns conv_id (the smallest conversation that starts with the node's turns), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves and saved_tokens (of the node and all below it: the bytes of text that don't need
    to be computed again), and ends_sha256, a digest of the ids of the conversations that end there.

    Null arrays count as no turns and belong to the root only; null roles and texts are empty. Repeated ids count as often as they
    occur; rows without an id are left out. An empty table has no nodes. Other columns are ignored. A conversation's turns must fit in a task.
    """
    key = F.col(conversation).cast("long")
    none = F.array().cast("array<struct<role:string,text:string>>")
    ids = F.sort_array(F.collect_list("id"))
    paths = (conversations.where(key.isNotNull())
             .select(turn_path(F.coalesce(F.col(turns), none)).alias("path"), key.alias("id"))
             .groupBy("path", F.shiftright("id", ID_BITS).alias("part"))
             .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.array_join(ids.cast("array<string>"), ",").alias("ids")))
    paths = stored(paths, "conversation-paths")
    volume = paths.agg(F.sum(F.length("path") + F.length("ids"))).first()[0] or 0
    ranges = max(int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")), volume // RANGE_BYTES)
    nodes = stored(paths.repartitionByRange(ranges, "path").sortWithinPartitions("path", "part")
                   .mapInArrow(build_ranges, NODE), "conversation-nodes")

    merged = nodes.where("open").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.max("size").alias("size"), F.lit(True).alias("open"), F.lit(None).cast("long").alias("parent_conv_id"))
    # A few nodes for each range, so one task holds them.
    closed = stored(merged.select(nodes.columns).coalesce(1).sortWithinPartitions(F.desc("depth")).mapInArrow(close_nodes, NODE), "open-nodes")
    above = closed.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return (nodes.where("not open").unionByName(closed).join(above, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "found").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
