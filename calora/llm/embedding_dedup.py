"""Near-duplicate embeddings by E8 lattice hashing.

Several random projections take every vector to eight dimensions, where it is
decoded to the nearest point of the E8 lattice. Similar vectors fall into the
same cell or into neighbouring ones, so every vector is also filed under its
next nearest points. Vectors that share a cell are compared by cosine.

Equal vectors are one class from the start and count by their number. A cell's
vectors are compared block by block: a crowded cell becomes many tasks of
bounded size, and each reports counts and one link per vector rather than all
of its pairs. A pair that shares several cells is counted in one of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.llm.components import connected_components
from calora.llm.shingles import mix
from calora.llm.tables import batch, complete_groups, in_blocks, written

COSINE = 0.93
TABLES = 4
#: Cells per table: the nearest lattice point and the next ones.
CELLS = 3
#: Lattice units by which a unit vector's projections are spread.
SPREAD = 2.0
#: Vectors of one cell that are compared at once.
BLOCK = 1024


@lru_cache(maxsize=8)
def _projection(dimensions: int) -> np.ndarray:
    random = np.random.default_rng(dimensions)
    return random.normal(size=(dimensions, TABLES * 8)) * SPREAD / np.sqrt(8)


def lattice_points(x: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """The nearest points of E8 to each row of eight numbers, nearest first, as doubled integers.

    E8 is the union of D8 (integers with an even sum) and D8 shifted by one
    half. In each half the nearest point is the rounded one, or, if its sum is
    odd, the one that rounds the worst coordinate the other way; the next
    nearest turns one or two further coordinates.
    """
    points, distances = [], []
    rows = np.arange(len(x))
    for shift in (0.0, 0.5):
        rounded = np.round(x - shift)
        error = x - shift - rounded
        worst = np.argsort(-np.abs(error), axis=1)
        odd = rounded.sum(axis=1) % 2 == 1
        turn = np.where(error >= 0, 1.0, -1.0)
        first, second = rounded.copy(), rounded.copy()
        first[rows, worst[:, 0]] += np.where(odd, turn[rows, worst[:, 0]], 0)
        second[rows, worst[:, 0]] += np.where(odd, 0, turn[rows, worst[:, 0]])
        second[rows, worst[:, 1]] += turn[rows, worst[:, 1]]
        for point in (first + shift, second + shift):
            points.append(point)
            distances.append(((x - point) ** 2).sum(axis=1))
    order = np.argsort(np.stack(distances, axis=1), axis=1, kind="stable")[:, :cells]
    return np.round(2 * np.stack(points, axis=1)[rows[:, None], order]).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column whose lists are equally long."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's cells. A cell's name also holds the label and the number of dimensions."""
    for rows in batches:
        lengths = pc.list_value_length(rows.column("embedding")).to_numpy()
        for dimensions in np.unique(lengths).tolist():
            part = rows.filter(pa.array(lengths == dimensions))
            projected = _matrix(part.column("embedding")) @ _projection(dimensions)
            names = []
            label = part.column("label_key").to_numpy().view(np.uint64)
            for table in range(TABLES):
                points = lattice_points(projected[:, 8 * table : 8 * table + 8]).view(np.uint64)
                for k in range(CELLS):
                    name = mix(label + np.uint64(table * 65_537 + dimensions))
                    for axis in range(8):
                        name = mix(name ^ points[:, k, axis])
                    names.append(name.view(np.int64))
            yield batch(
                id=part.column("id"), copies=part.column("copies"), embedding=part.column("embedding"),
                cells=pa.array(list(np.stack(names, axis=1)), pa.list_(pa.int64())),
            )


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches within one block of links."""
    roots = ids.copy()
    while True:
        best = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (best == roots).all():
            return roots
        roots = best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in complete_groups(batches, ["cell", "first", "second"]):
        x = _matrix(group["embedding"].combine_chunks())
        linked = x @ x.T >= COSINE
        np.fill_diagonal(linked, False)
        if group["first"][0].as_py() != group["second"][0].as_py():
            side = group["block"].to_numpy()
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            continue
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        a, b = np.nonzero(np.triu(linked))
        names = group["cells"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        here, counts = group["cell"][0].as_py(), np.zeros(len(ids), np.int64)
        for start in range(0, len(a), 50_000):
            left, right = a[start : start + 50_000], b[start : start + 50_000]
            shared = (names[left][:, :, None] == names[right][:, None, :]).any(axis=2)
            own = np.where(shared, names[left], np.iinfo(np.int64).max).min(axis=1) == here
            np.add.at(counts, left[own], copies[right[own]])
            np.add.at(counts, right[own], copies[left[own]])
        keep = linked.any(axis=1)
        yield batch(id=ids[keep], links=counts[keep], root=local_roots(linked, ids)[keep])


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``COSINE``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row
    per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable, itself included) and ``kept``
    (whether that is the vector itself). A vector that is NULL, empty, zero or
    holds NULL or non-finite numbers links with nothing, nor does one without
    a label or an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    valid = rows.where(usable)
    classes = written(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    element = classes.schema["embedding"].dataType.simpleString()
    coded = written(
        classes.select("id", "copies", "embedding", F.xxhash64("label").alias("label_key")).mapInArrow(
            _cells, f"id long, copies long, embedding {element}, cells array<long>"
        ),
        "cells",
    )
    filed = coded.withColumn("cell", F.explode(F.array_distinct("cells")))
    crowds = filed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    pairs = in_blocks(filed.join(crowds, "cell"), "id", BLOCK)
    found = written(
        pairs.select("cell", "first", "second", "block", "id", "copies", "embedding", "cells")
        .repartition("cell", "first", "second")
        .sortWithinPartitions("cell", "first", "second")
        .mapInArrow(_compare, "id long, links long, root long"),
        "links",
    )
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).join(component, "id")
    known = classes.join(counts, "id", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = valid.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
