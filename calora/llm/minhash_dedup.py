"""Near-duplicate documents by HyperMinHash.

Every document's shingle set is hashed into 128 buckets. A bucket keeps the
leading-zero count (6 bits) and the next 10 bits of its smallest hash, so a
signature takes 256 bytes. Four neighbouring registers form one of 32 bands.
Documents that agree on a band are compared: first by the share of equal
registers, corrected for registers that agree by chance, then on their full
shingle sets.

Documents with equal shingle sets are one class from the start, so thousands
of copies cost as much as one. Within a band value only pairs with its
smallest document are compared at first. Where that leaves several components
in one band value, its documents are compared across these components as well,
block by block inside tasks that report only links which join two components.
So no link between different texts is lost, and no group is expanded into all
of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calora.llm.components import connected_components
from calora.llm.shingles import mix, shingle_sets
from calora.llm.tables import batch, complete_groups, in_blocks, written
from calora.operators.broadcast import bounded_broadcast

#: Two documents are linked if 100 * |intersection| >= SIMILARITY_PCT * |union|.
SIMILARITY_PCT = 75
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BANDS = BUCKETS // 4
#: Documents that are compared with each other in one task at once.
BLOCK = 256

#: The order in which an empty bucket looks for a filled one to borrow from.
_BORROW = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed registers of non-empty sorted hash sets: one row of ``BUCKETS`` uint16 each.

    An empty bucket takes the register of the first filled bucket in an order
    that is the same for all documents, so two registers still agree about as
    often as the sets overlap.
    """
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = rows * BUCKETS + (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))  # the smallest hash of its bucket
    rest = values[first] << np.uint64(BUCKET_BITS) | np.uint64((1 << BUCKET_BITS) - 1)
    zeros = (53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(len(sets) * BUCKETS, np.uint16)
    filled = np.zeros(len(sets) * BUCKETS, bool)
    out[slot[first]] = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    filled[slot[first]] = True
    empty = np.flatnonzero(~filled)
    for attempt in range(BUCKETS):
        if not len(empty):
            break
        source = empty // BUCKETS * BUCKETS + _BORROW[empty % BUCKETS, attempt]
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    return out.reshape(len(sets), BUCKETS)


def chance_agreement(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Probability that the registers of two disjoint sets agree in a bucket."""
    a, b = np.maximum(size_a / BUCKETS, 1), np.maximum(size_b / BUCKETS, 1)
    total = np.zeros(len(a))
    for zeros in range(40):
        low, high = 2.0 ** -(zeros + 1), 2.0**-zeros
        total += low / 2**MANTISSA_BITS * (np.exp(-(a + b) * low) - np.exp(-(a + b) * high))
    return np.minimum(a * b / (a + b) * total, 0.5)


def estimated_similarity(left: np.ndarray, right: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from compressed registers, corrected for chance agreement."""
    chance = chance_agreement(size_a, size_b)
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for start in range(0, len(rows), 500):
            part = rows.slice(start, 500)
            sets = list(shingle_sets(part.column(1)))
            sizes = np.array([len(s) for s in sets])
            keys = np.zeros((2, len(sets)), np.uint64)
            for i, s in enumerate(sets):
                keys[:, i] = mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)
            bands: list = [None] * len(sets)
            full = np.flatnonzero(sizes)
            if len(full):
                packed = registers([sets[i] for i in full]).view(np.int64)
                for i, row in zip(full.tolist(), packed):
                    bands[i] = row
            yield batch(
                doc_id=part.column(0),
                text_key=part.column(2),
                n_shingles=sizes.astype(np.int64),
                set_key=pa.array([k.tobytes() for k in keys.T], pa.binary()),
                bands=pa.array(bands, pa.list_(pa.int64())),
            )


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``set_key`` (128-bit hash of the whole shingle set) and ``bands``
    (32 longs of four registers each; NULL without words) of every row of ``doc_id, text``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        _sign, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, bands array<long>"
    )


def _lists(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(len(column), BUCKETS)


def _may_link(left: np.ndarray, right: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the estimate lies within five standard deviations of the threshold, or above it."""
    wanted = SIMILARITY_PCT / 100
    smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    spread = np.sqrt(wanted * (1 - wanted) / np.minimum(smaller, BUCKETS))
    return (estimated_similarity(left, right, size_a, size_b) >= wanted - 5 * spread) & (100 * smaller >= SIMILARITY_PCT * larger)


def _similar(left: np.ndarray, right: np.ndarray) -> bool:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= SIMILARITY_PCT * (len(left) + len(right) - both)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs that may be links by their registers."""
    for rows in batches:
        if len(rows):
            sizes = (rows.column(k).to_numpy().astype(float) for k in ("n_a", "n_b"))
            may = _may_link(_lists(rows.column("bands_a")), _lists(rows.column("bands_b")), *sizes)
            yield rows.select(["a", "b"]).filter(pa.array(may))


def _joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components within each complete group of rows."""
    for group in complete_groups(batches, ["cluster", "first", "second"]):
        roots = group["component"].to_numpy().copy()
        if (roots == roots[0]).all():
            continue
        apart = group["first"][0].as_py() != group["second"][0].as_py()
        side, ids = group["block"].to_numpy(), group["class"].to_numpy()
        sets = list(shingle_sets(group["text"].combine_chunks()))
        sizes = np.array([len(s) for s in sets], float)
        signs = _lists(group["bands"].combine_chunks())
        found = []
        for i in range(len(ids) - 1):
            others = np.flatnonzero((roots[i + 1 :] != roots[i]) & (side[i + 1 :] != side[i] if apart else True)) + i + 1
            if len(others):
                others = others[_may_link(signs[i][None], signs[others], np.full(len(others), sizes[i]), sizes[others])]
                others = others[np.argsort(-(signs[others] == signs[i]).sum(axis=1), kind="stable")]
            for k in others.tolist():
                if roots[k] != roots[i] and _similar(sets[i], sets[k]):
                    found.append((ids[i], ids[k]))
                    roots[roots == roots[k]] = roots[i]
        if found:
            yield batch(a=[a for a, _ in found], b=[b for _, b in found])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough. Rows come sorted by ``a``."""
    last, left = None, None
    for rows in batches:
        keep = np.zeros(len(rows), bool)
        ids = rows.column("a").to_pylist()
        texts = rows.column("text_a")
        for i, right in enumerate(shingle_sets(rows.column("text_b"))):
            if left is None or ids[i] != last:
                last, left = ids[i], next(shingle_sets(texts.slice(i, 1)))
            keep[i] = _similar(left, right)
        yield rows.select(["a", "b"]).filter(pa.array(keep))


def _class_texts(docs: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class`` and ``text`` of the wanted classes. An id may occur with several texts, so both are matched."""
    own = classes.join(wanted, "class", "left_semi").select("class", "doc_id", "text_key")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = keyed.join(bounded_broadcast(own), ["doc_id", "text_key"]).select("class", "text")
    return written(found, "texts").dropDuplicates(["class"])


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are links, by estimate first and then by their whole texts."""
    for side in ("a", "b"):
        pairs = pairs.join(
            classes.select(F.col("class").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bands").alias(f"bands_{side}")),
            side,
        )
    likely = written(pairs.mapInArrow(_likely, "a long, b long"), "pairs")
    texts = _class_texts(docs, classes, likely.select(F.explode(F.array("a", "b")).alias("class")).distinct())
    for side in ("a", "b"):
        likely = likely.join(texts.select(F.col("class").alias(side), F.col("text").alias(f"text_{side}")), side)
    ordered = likely.sortWithinPartitions("a").select("a", "b", "text_a", "text_b")
    return written(ordered.mapInArrow(_linked, "a long, b long"), "links")


def _links_across(open_rows: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between components whose classes share a band value (``band, value, class, component``)."""
    first = open_rows.groupBy("band", "value").agg(F.min("class").alias("a"))
    cluster = connected_components(open_rows.join(first, ["band", "value"]).select("a", F.col("class").alias("b")))
    cluster = cluster.select(F.col("id").alias("class"), F.col("component").alias("cluster"))
    members = open_rows.select("class", "component").distinct().join(cluster, "class")
    members = members.join(members.groupBy("cluster").agg(F.count("*").alias("n")), "cluster")
    rows = (
        members.join(classes.select("class", "bands"), "class")
        .join(_class_texts(docs, classes, members.select("class")), "class")
        .select("cluster", "component", "class", "n", "bands", "text")
    )
    dealt = in_blocks(rows, "class", BLOCK).repartition("cluster", "first", "second")
    ordered = dealt.sortWithinPartitions("cluster", "first", "second")
    return written(ordered.mapInArrow(_joining, "a long, b long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents; one row per row of ``docs`` (``doc_id``, ``text``; others ignored).

    Returns ``doc_id``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``kept`` (whether that is the document itself). A NULL or empty text
    has no shingles and is linked with nothing; a row without doc_id is kept
    and has no component. If a doc_id occurs with different texts, each of its
    rows is judged by its own text.
    """
    signed = written(signatures(docs), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    members = filled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    own = filled.join(members, ["set_key", "doc_id"], "left_semi").dropDuplicates(["set_key"])
    classes = written(own.withColumn("class", F.monotonically_increasing_id()), "classes")

    bands = classes.select("class", F.posexplode("bands").alias("band", "value"))
    shared = written(
        bands.groupBy("band", "value").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1"),
        "shared",
    )
    stars = written(
        bands.join(shared, ["band", "value"]).where("class <> hub").select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct(),
        "stars",
    )
    links = _confirmed(stars, classes, docs)

    component = connected_components(links).withColumnRenamed("id", "class")
    placed = (
        bands.join(shared.where("n > 2"), ["band", "value"])
        .join(component, "class", "left")
        .select("band", "value", "class", F.coalesce("component", "class").alias("component"))
    )
    mixed = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_rows = written(placed.join(mixed.select("band", "value"), ["band", "value"]), "open")
    links = links.unionByName(_links_across(open_rows, classes, docs))
    return _components_of_rows(signed, classes, links)


def _components_of_rows(signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    component = connected_components(links).withColumnRenamed("id", "class")
    linked = component.join(classes.select("class", "doc_id"), "class")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    groups = (
        classes.join(component, "class", "left")
        .join(bounded_broadcast(smallest), "component", "left")
        .select("set_key", F.coalesce("smallest", "doc_id").alias("component_id"))
    )
    return (
        signed.drop("bands", "text_key")
        .join(groups, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("doc_id").isNull()))
    )
