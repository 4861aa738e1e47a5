"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Leaves are ordered within their part (a language, a source). Every two nodes in
a row have one parent, whose digest is the SHA-256 of their digests, up to the
part's subroot. The subroots are the leaves of one more tree, which ends in the
root.

The manifest stores records from digest to children. Twelve levels of records
form a segment, so even a tree over billions of leaves is three segments high.
A proof is found by descent: from the root, the binary digits of a leaf's rank
choose a child at every level, and the child left aside goes into the proof.
Leaves below one segment share the descent above it, so no segment is asked for
more than its own few thousand nodes, however common a row or a part is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calora.llm.tables import written
from calora.operators.broadcast import bounded_broadcast

#: Levels of records in a segment.
LEVELS = 12
#: Stands for the node itself in a step of its proof.
NODE = "."

_SEGMENT = "part string, place long, n long, digest string, height int, records map<string, array<string>>"
_ARROW_SEGMENT = pa.schema(
    [
        ("part", pa.string()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string()), ("height", pa.int32()),
        ("records", pa.map_(pa.string(), pa.list_(pa.string()))),
    ]
)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over all values: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` (from 0) within its ``part``, and the part's size ``n``.

    The rows are sorted in ranges by all tasks. A part may span many of them;
    only counts per task and part are summed up.
    """
    ranges = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    placed = written(ranges.withColumn("at", F.monotonically_increasing_id()), "ranked").withColumn("task", F.shiftright("at", 33))
    spans = placed.groupBy("part", "task").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    running, whole = Window.partitionBy("part").orderBy("task"), Window.partitionBy("part")
    spans = spans.withColumns({"before": F.sum("held").over(running) - F.col("held"), "n": F.sum("held").over(whole)})
    place = F.col("before") + F.col("at") - F.col("first")
    return placed.join(bounded_broadcast(spans), ["part", "task"]).select(*rows.columns, place.alias("place"), "n")


def _closed(levels: int):
    def close(key: tuple, nodes: pa.Table) -> pa.Table:
        """The segment over neighbouring nodes: its top and the records below."""
        nodes = nodes.sort_by("place")
        digests, records, n = nodes["digest"].to_pylist(), {}, nodes["n"][0].as_py()
        height = min(levels, (n - 1).bit_length())
        for _ in range(height):
            children = [digests[i : i + 2] for i in range(0, len(digests), 2)]
            digests = [sha256("".join(c).encode()).hexdigest() for c in children]
            records.update(zip(digests, children))
        row = {"part": key[0].as_py(), "place": key[1].as_py(), "n": -(-n >> levels), "digest": digests[0], "height": height}
        return pa.Table.from_pylist([row | {"records": list(records.items())}], schema=_ARROW_SEGMENT)

    return close


def _tree(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Segments from the leaves up, one table per step, and each part's top (``part``, ``digest``)."""
    nodes, steps, tops = leaves.select("part", "place", "n", "digest"), [], []
    largest = nodes.agg(F.max("n")).first()[0] or 1
    while True:
        tops.append(nodes.where("n = 1").select("part", "digest"))
        if largest == 1:
            return steps, reduce(DataFrame.unionByName, tops)
        segments = nodes.where("n > 1").groupBy("part", F.shiftright("place", levels).alias("above"))
        steps.append(written(segments.applyInArrow(_closed(levels), _SEGMENT), "segments"))
        nodes, largest = steps[-1].select("part", "place", "n", "digest"), -(-largest >> levels)


def _walk(below: pa.Table, above: pa.Table) -> pa.Table:
    """Descend from a segment's top to the nodes asked for, and add the proof of each."""
    proofs = []
    if len(below):
        segment = above.select(["digest", "height", "records", "proof"]).to_pylist()[0]
        records = dict(segment["records"])
        for place, digest in zip(below["place"].to_pylist(), below["digest"].to_pylist()):
            node, path = segment["digest"], []
            for level in range(segment["height"] - 1, -1, -1):
                children, digit = records[node], place >> level & 1
                path.append("".join([*children[:digit], NODE, *children[digit + 1 :]]))
                node = children[digit]
            if node != digest:
                raise ValueError(f"the manifest holds another node than {digest} at place {place}")
            proofs.append(path[::-1] + segment["proof"])
    return below.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _proved(steps: list[DataFrame], tops: DataFrame, requests: DataFrame, levels: int) -> DataFrame:
    """``requests`` (nodes on the lowest level) with a ``proof`` each; ``tops`` holds that of every part's top."""
    tops = bounded_broadcast(tops.select("part", "proof"))
    passed = None
    for k in range(len(steps) - 1, -1, -1):
        opened = steps[k].where("n = 1").join(tops, "part")
        if passed is not None:
            opened = opened.unionByName(steps[k].join(passed.drop("n"), ["part", "place", "digest"]))
        below = steps[k - 1].select("part", "place", "n", "digest") if k else requests
        below = below.where("n > 1")
        schema = T.StructType([*below.schema, T.StructField("proof", T.ArrayType(T.StringType()))])
        asked = below.groupBy("part", F.shiftright("place", levels).alias("above"))
        passed = asked.cogroup(opened.groupBy("part", F.col("place").alias("above"))).applyInArrow(_walk, schema)
        passed = written(passed, "paths") if k else passed
    alone = requests.where("n = 1").join(tops, "part")
    return alone if passed is None else passed.unionByName(alone)


@dataclass(frozen=True)
class Manifest:
    """Ranked leaves, the stored segments of all parts, and every part's subroot with its proof up to the root."""

    leaves: DataFrame
    steps: list[DataFrame]
    subroots: DataFrame
    levels: int

    def proofs(self, requests: DataFrame | None = None) -> DataFrame:
        """The requested rows of ``leaves`` (all, if not given) with ``subroot``, ``root`` and ``proof``.

        Each step of a proof, from the leaf up, is the text whose SHA-256 is
        the parent's digest, with ``NODE`` in the place of the node itself.
        """
        tops = bounded_broadcast(self.subroots.select("part", F.col("digest").alias("subroot"), "root"))
        found = _proved(self.steps, self.subroots, self.leaves if requests is None else requests, self.levels)
        return found.join(tops, "part").drop("part", "place", "n")


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> Manifest:
    """Build the manifest of ``leaves``: ``part``, ``key``, ``digest`` and any further columns.

    Within a part, leaves ascend by ``key``, NULL first; leaves with equal keys
    ascend by digest, and repeated rows each have a leaf. Parts ascend by their
    UTF-8 bytes, and the part NULL comes first. A table without rows has no
    root and gives no proofs.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    rows = leaves.withColumns({"part": part, "row": F.monotonically_increasing_id()})
    placed = ranked(written(rows, "leaves"), ["key", "digest", "row"]).drop("row")
    steps, tops = _tree(placed, levels)
    tops = ranked(tops.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"])
    upper, root = _tree(tops, levels)
    root = root.select("part", F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    subroots = _proved(upper, root, tops, levels).join(F.broadcast(root.select("root")))
    return Manifest(placed, steps, written(subroots.select(F.col("name").alias("part"), "digest", "root", "proof"), "subroots"), levels)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; the leaf is genuine if it is the manifest's."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(NODE), node), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up, left to right."""
    return F.translate(F.concat_ws("", proof), NODE, "")
