"""The trie of all conversations: which beginnings they share, and what encoding each only once would save.

Every sequence of first turns is a node, named by a digest that is chained from
turn to turn. Grouped counts give each node its conversations. Sums over
subtrees need parents and children together, so the trie is cut where its
branches become small enough: nodes with very many conversations form the
crown, and the branches below it are dealt out to shards.

A shard files its nodes in a table without gaps: a minimal perfect hash gives
each digest a slot of its own, and the digest stored there confirms every
lookup. Counts lie in flat arrays by slot, and are added up along the parents'
slots, the deepest nodes first. The crown is summed up last in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.llm.shingles import mix
from calora.llm.tables import batch, written

#: A node with more conversations than this, and than the root of the number of all turns, belongs to the crown.
CROWD = 10_000
#: Nodes that a shard aims to hold.
SHARD = 100_000
ROOT = bytes(16)
#: Bits of a conversation id that vary within a list whose decimal forms are joined at once.
_IDS = 12

_NODE = (
    "node binary, parent binary, conv_id long, depth int, n_convs long, words long, "
    "parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of every turn, from rows sorted by conversation and turn."""
    last, depth, node = None, 0, ROOT
    for rows in batches:
        parents, nodes, depths = [], [], []
        for conversation, turn in zip(rows.column("conv_id").to_pylist(), rows.column("digest").to_pylist()):
            if conversation != last:
                last, depth, node = conversation, 0, ROOT
            parents.append(node)
            depth, node = depth + 1, blake2b(node + turn, digest_size=16).digest()
            nodes.append(node)
            depths.append(depth)
        yield batch(
            conv_id=rows.column("conv_id"), depth=pa.array(depths, pa.int32()), parent=pa.array(parents, pa.binary()),
            node=pa.array(nodes, pa.binary()), words=rows.column("words"),
        )


class SlotTable:
    """A minimal perfect hash: ``n`` distinct 128-bit digests fill the slots 0 to ``n - 1``.

    Each round hashes the digests that are left to twice as many places.
    Those alone in their place keep it, and the others go on to the next round.
    """

    def __init__(self, digests: np.ndarray):
        self.rounds: list[np.ndarray] = []
        left, filled = digests, 0
        while len(left):
            if len(self.rounds) == 100:
                raise ValueError("two nodes have the same digest")
            place = self._places(left, len(self.rounds), 2 * len(left))
            held = np.bincount(place, minlength=2 * len(left))
            slots = np.where(held == 1, filled + np.cumsum(held == 1) - 1, -1)
            self.rounds.append(slots)
            left, filled = left[held[place] > 1], filled + int((held == 1).sum())
        self.digests = np.zeros_like(digests)
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, number: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64(number))) % np.uint64(size)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for number, slots in enumerate(self.rounds):
            found[left] = slots[self._places(digests[left], number, len(slots))]
            left = left[found[left] < 0]
        return found

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 where it isn't in the table."""
        slots = self._slots(digests)
        if len(self.digests):
            slots[(self.digests[slots] != digests).any(axis=1)] = -1
        return slots


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _summed(nodes: pa.Table) -> pa.Table:
    """Add every node's children, leaves and savings up to the nodes above it in the same shard."""
    table = SlotTable(_digests(nodes["node"]))
    slots, parents = table.find(_digests(nodes["node"])), table.find(_digests(nodes["parent"]))
    parents[nodes["depth"].to_numpy() == 0] = -1
    by_slot = np.argsort(slots)
    columns = ("conv_id", "depth", "n_convs", "words", "n_children", "n_leaves", "saved_tokens")
    conv_id, depth, n_convs, words, children, leaves, saved = (nodes[c].to_numpy()[by_slot] for c in columns)
    parent = parents[by_slot]
    inside = parent >= 0
    children = children + np.bincount(parent[inside], minlength=len(parent))
    leaves, saved = leaves + (children == 0), saved + (n_convs - 1) * words
    order = np.flatnonzero(inside)
    order = order[np.argsort(-depth[order], kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(conv_id[np.maximum(parent, 0)], mask=~inside)
    given = nodes.take(by_slot)
    changed = {
        "parent_conv_id": pc.coalesce(above, given["parent_conv_id"].combine_chunks()),
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    }
    return pa.table({c: changed.get(c, given[c]) for c in given.column_names if c != "shard"})


def _sum_shards(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("shard").applyInArrow(_summed, _NODE)


@dataclass(frozen=True)
class Trie:
    """All nodes with their sums, and the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) also names conversations without turns,
    which end at the root. Turns ascend by ``turn``, NULL first; of equal
    numbers, the digest of role and text decides. NULL roles and texts are
    empty, and rows without conv_id take no part. Without any conversation
    there is no node.

    ``nodes`` holds, per node, its digest ``node`` and that of its ``parent``,
    ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``words`` of its last text
    and ``saved_tokens`` (words in its subtree that repeat an earlier
    conversation's beginning). ``ends`` holds ``conv_id`` and ``node``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    steps = written(ordered.mapInArrow(_prefixes, "conv_id long, depth int, parent binary, node binary, words long"), "prefixes")
    ids = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))).distinct()
    ids = written(ids, "conversations")

    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(ROOT).alias("parent"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    counted = steps.groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = written(counted.unionByName(root), "nodes")
    size, turns_read = nodes.agg(F.count("*"), F.coalesce(F.sum("n_convs"), F.lit(0))).first()
    in_crown = (F.col("n_convs") > max(CROWD, isqrt(turns_read))) | (F.col("depth") == 0)
    crown = written(nodes.where(in_crown), "crown")
    names = F.broadcast(crown.select("node"))  # no more than the root of the number of turns

    at = F.struct("depth", "node")
    last = steps.groupBy("conv_id").agg(F.max(at)["node"].alias("node"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    branches = steps.join(names, "node", "left_anti").groupBy("conv_id").agg(F.min(at)["node"].alias("branch"))
    zero = {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved_tokens")}
    shard = F.pmod(F.xxhash64("branch"), F.lit(-(-size // SHARD) or 1))
    above = F.broadcast(crown.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    lower = nodes.where(~in_crown).join(branches, "conv_id").withColumn("shard", shard).drop("branch").join(above, "parent", "left")
    lower = written(_sum_shards(lower.withColumns(zero)), "branches")

    hanging = lower.join(names.withColumnRenamed("node", "parent"), "parent", "left_semi").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    upper = crown.join(hanging, "node", "left").na.fill(0, list(zero))
    upper = upper.withColumns({"parent_conv_id": F.lit(None).cast("long"), "shard": F.lit(0)})
    return Trie(lower.unionByName(_sum_shards(upper)), ends)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists joined by commas, from rows sorted by node and chunk."""
    last, digest = None, None
    for rows in batches:
        nodes, found = [], []
        for node, ids in zip(rows.column("node").to_pylist(), rows.column("ids").to_pylist()):
            if node == last:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                nodes.append(last)
                found.append(digest.hexdigest())
            last, digest = node, sha256(ids.encode())
        yield batch(node=pa.array(nodes, pa.binary()), ends_sha256=pa.array(found, pa.string()))
    if digest:
        yield batch(node=pa.array([last], pa.binary()), ends_sha256=[digest.hexdigest()])


def ends_digest(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, over the ascending decimal ids of the conversations that end there, joined by commas.

    Short runs of ids are joined by all tasks, so only hashing follows the
    order of a node's whole list.
    """
    chunk = F.shiftright("conv_id", _IDS).alias("chunk")
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")))
    chunks = ends.groupBy("node", chunk).agg(ids.alias("ids"))
    ordered = chunks.repartition("node").sortWithinPartitions("node", "chunk")
    return ordered.mapInArrow(_hashed, "node binary, ends_sha256 string")
