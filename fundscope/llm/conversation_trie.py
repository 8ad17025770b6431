"""Trie of conversations that share their first turns: how often each prefix occurs and what computing it once would save.

Conversations are told apart by keys of their prefixes and sorted by them, so that those with a common prefix are neighbours.
One pass over each sorted part peels the trie from its deepest nodes upwards: a node with no further conversation is closed, its last turn
is stripped, and its figures are merged with the surviving node above, together with the conversations that end there.  Only nodes that
reach from one part into the next come out in pieces; all their figures are sums, so a final aggregate joins them.  Neither a common first turn nor thousands
of copies of one conversation gather in one task, and the number of jobs doesn't depend on the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize

#: Nodes or digests in one batch of results.
BATCH = 50_000
NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE_TYPES = pa.binary(), pa.binary(), *[pa.int64()] * 6


def conversation_turns(rows: DataFrame) -> DataFrame:
    """conv_id and its turns (role, text) in order, from one row per turn (conv_id, turn, role, text).

    A null turn comes first, equal turns go by role and text; a null role or text is empty.  Rows without conv_id belong to no conversation and are left out.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    turns = F.transform(F.sort_array(F.collect_list(F.struct("turn", *text))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 128-bit key of each prefix, from the empty one on, and the bytes of its last text."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns"):
            state = hashlib.blake2b(digest_size=16)
            path, size = [state.digest()], [0]
            for turn in turns.as_py() or ():
                role, text = turn["role"].encode(), turn["text"].encode()
                state.update(b"%d %d " % (len(role), len(text)) + role + text)
                path.append(state.digest())
                size.append(len(text))
            paths.append(path)
            sizes.append(size)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([path[-1] for path in paths], pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                                          pa.array(sizes, pa.list_(pa.int64()))], names=["conv_id", "node", "path", "sizes"])


class _Node:
    """A prefix that the sorted conversations still pass through."""

    __slots__ = ("begins", "conv_id", "depth", "inner", "key", "n_children", "n_convs", "n_leaves", "saved", "size")

    def __init__(self, key: bytes, depth: int, size: int, begins: bool):
        self.key, self.depth, self.size, self.begins = key, depth, size, begins
        self.conv_id, self.inner, self.n_convs, self.n_children, self.n_leaves, self.saved = None, False, 0, 0, 0, 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _peel(edges: dict[int, tuple[int, int]]) -> Callable:
    """Nodes of each sorted part.  ``edges`` tells how many nodes its first conversation shares with the part before and its last with the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        survivors, closed, part = [], [], None

        def strip(kept: int) -> None:
            while len(survivors) > kept:
                node = survivors.pop()
                node.n_leaves += not node.inner
                node.saved += (node.n_convs - node.begins) * node.size  # the first of all its conversations saves nothing
                above = survivors[-1] if survivors else None
                closed.append((node.key, above and above.key, node.depth, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved))
                if above:
                    above.add(node.conv_id, node.n_convs)
                    above.n_children += node.begins
                    above.n_leaves += node.n_leaves
                    above.saved += node.saved

        def finish() -> None:
            for node in survivors[:edges[part][1]] if survivors else ():
                node.inner = True  # it goes on in the next part
            strip(0)

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*closed, strict=True), NODE_TYPES, strict=True)],
                                              names=[column.split()[0] for column in NODES.split(", ")])

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    finish()
                    part = row["part"]
                    begun = edges[part][0]
                path = row["path"]
                common = next((i for i, (node, key) in enumerate(zip(survivors, path, strict=False)) if node.key != key), min(len(survivors), len(path)))
                strip(common)
                for node in survivors[-1:] if len(path) > common else ():
                    node.inner = True
                for depth in range(common, len(path)):
                    survivors.append(_Node(path[depth], depth, row["sizes"][depth], depth >= begun))
                    survivors[-1].inner = depth < len(path) - 1
                begun = 0
                survivors[-1].add(row["conv_id"], row["n_convs"])
                if len(closed) >= BATCH:
                    yield sent()
                    closed.clear()
        finish()
        if closed:
            yield sent()
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order; only its state is held."""
    nodes, digests, node, state = [], [], None, None
    for batch in batches:
        keys, ids = batch.column("node").to_pylist(), list(map(str, batch.column("conv_id").to_pylist()))
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        for begin, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            joined = ",".join(ids[begin:end]).encode()
            if keys[begin] == node:
                state.update(b"," + joined)
                continue
            if node is not None:
                nodes.append(node)
                digests.append(state.hexdigest())
            node, state = keys[begin], hashlib.sha256(joined)
    if node is not None:
        nodes.append(node)
        digests.append(state.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])


def prefix_keys(conversations: DataFrame) -> DataFrame:
    """conv_id, node (the key of the whole conversation), path (keys of all its prefixes) and sizes (bytes of their last texts)."""
    return conversations.select("conv_id", "turns").mapInArrow(_paths, "conv_id long, node binary, path array<binary>, sizes array<long>")


def trie_nodes(keys: DataFrame) -> DataFrame:
    """All nodes of the trie over ``prefix_keys``: node, parent, depth, conv_id (smallest member), n_convs, n_children, n_leaves, saved_tokens."""
    copies = keys.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    ordered = materialize(materialize(copies).repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")  # one row per part
    shared = [F.coalesce(F.size(F.array_intersect(a, b)), F.lit(0)) for a, b in ((F.lag("last").over(order), F.col("first")), (F.col("last"), F.lead("first").over(order)))]
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = {part: (max(0, before), max(0, after)) for part, before, after in ends.select("part", *shared).collect()}
    total = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return ordered.mapInArrow(_peel(edges), NODES).groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *total)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``conversations`` has conv_id (not null) and turns, an array of role and text; an array may be empty.  Columns: conv_id (the smallest that begins with the prefix), depth (its
    turns), parent_conv_id (conv_id of the prefix one turn shorter), n_convs that begin with it, n_children, n_leaves and saved_tokens (bytes
    of text that need no second computation) below it and itself, and ends_sha256 of the ascending, comma-joined ids of those that end there.  No conversations give no rows.
    """
    keys = materialize(prefix_keys(conversations))
    nodes = materialize(trie_nodes(keys))
    ends = keys.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
