"""Merkle proofs, neighbour search and the conversation trie on small tables, against plain Python versions."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from calora.llm import conversation_trie, merkle_manifest, multi_index, queries


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# Merkle manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, part int, digest string"


def plain_tree(leaves):
    """The top over ``leaves``, and each leaf's runs of siblings with its place in them."""
    places, paths, nodes = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            path.append((nodes[place // 2 * 2 : place // 2 * 2 + 2], place % 2))
        places = [p // 2 for p in places]
        nodes = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    parts = defaultdict(list)
    for doc_id, source, lang, n_chars, text, *_ in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))
        parts[lang].append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf in sorted(parts[lang])]) for lang in names]
    root, above = plain_tree([top for top, _ in trees])
    out = []
    for lang, (top, paths), upper in zip(names, trees, above):
        for (known, doc_id, leaf), path in zip(sorted(parts[lang]), paths):
            others = sha(*(d for run, place in path + upper for k, d in enumerate(run) if k != place))
            out.append((doc_id if known else None, leaf, top, root, others))
    return out


@pytest.mark.parametrize("levels", [3, 12])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest.build_manifest, "__defaults__", (levels,))
    texts = [None, "", "one", "naïve “quotes” 日本", "x" * 2_000_000]
    rows = [(k, "s", ("de", "en", "é")[k % 3 if k < 40 else 1], k if k % 4 else None, texts[k % 4], 1, "d") for k in range(77)]
    rows += [(None, None, None, None, None, 1, "d"), (5, "s", "zz", 1, texts[4], 1, "d")] + [(7, "s", "en", 1, "again", 1, "d")] * 5
    found = queries.document_proofs(spark.createDataFrame(rows, DOCS), F.col("n_chars") + F.when(F.col("doc_id") == 6, 1).otherwise(0))
    found = found.collect()
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted(plain_proofs(rows), key=str)
    assert [r["doc_id"] for r in found if not r["verified"]] == [6]
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_some_leaves_can_be_asked_for(spark):
    leaves = spark.range(50).select(F.lit("a").alias("part"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    manifest = merkle_manifest.build_manifest(leaves, levels=2)
    found = manifest.proofs(manifest.leaves.where("key IN (3, 49)"))
    assert found.where(merkle_manifest.folded(F.col("digest"), F.col("proof")) == F.col("root")).count() == found.count() == 2


def test_an_empty_table_has_no_proofs(spark):
    assert queries.document_proofs(spark.createDataFrame([], DOCS), F.col("n_chars")).count() == 0


# Nearest neighbours

VECTORS = "vec_id long, embedding array<float>, label int, rank int, score string"


def test_neighbours_match_all_pairs(spark):
    random = np.random.default_rng(3)
    x = np.concatenate([c + random.normal(size=(60, 16)) * 0.3 for c in random.normal(size=(12, 16))]).astype(np.float32)
    x[100:400] = x[100]  # more copies than a query has neighbours
    rows = [(k, [float(v) for v in row], 0, 1, "s") for k, row in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame(rows + rows[:40] + [(1000 + 20 * k, v, 0, 1, "s") for k, v in enumerate(odd)] + [(None, rows[0][1], 0, 1, "s")], VECTORS)
    found = defaultdict(list)
    for r in multi_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, len(x), 20))
    x, hits = x.astype(np.float64), 0
    for query, got in found.items():
        scores = (x * x[query]).sum(axis=1)
        nearest = [k for k in np.lexsort((np.arange(len(x)), -scores)) if k != query][:20]
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(scores[k] == score for _, k, score in got)
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({k for _, k, _ in got} & set(nearest))
    assert hits >= 0.9 * 20 * len(found)
    copies = [k for _, k, _ in found[0] if 100 <= k < 400]
    assert copies == list(range(100, 100 + len(copies)))


def test_cells_are_visited_from_the_best_on():
    random = np.random.default_rng(8)
    index = multi_index.MultiIndex(random.normal(size=(9, 3)), random.normal(size=(7, 2)), 1.0)
    query, held = random.normal(size=5), random.integers(0, 4, (9, 7))
    sums = (index.first @ query[:3])[:, None] + index.second @ query[3:]
    order, wanted = np.argsort(-sums, axis=None), 30
    last = int(np.searchsorted(np.cumsum(held.ravel()[order]), wanted))
    best = {divmod(int(k), 7) for k in order[: last + 1] if held.ravel()[k]}
    assert {(a, b) for a, cells in index.visited(query, held.tolist(), wanted).items() for b in cells} == best


@pytest.mark.parametrize("rows, found", [([], 0), ([(0, [1.0, 2.0], 0, 1, "s")], 0), ([(0, [1.0], 0, 1, "s"), (1, [-1.0], 0, 1, "s")], 1)])
def test_few_vectors_give_few_neighbours(spark, rows, found):
    assert multi_index.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0).count() == found


# Conversation trie

TURNS = "conv_id long, turn long, role string, text string, node int, depth int"


def plain_trie(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         sha(",".join(map(str, sorted(ends[node])))))
        for node, m in members.items()
    }


@pytest.mark.parametrize("crowd, shard", [(10_000, 100_000), (3, 10)])
def test_trie_matches_a_plain_one(spark, monkeypatch, crowd, shard):
    monkeypatch.setattr(conversation_trie, "CROWD", crowd)
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    monkeypatch.setattr(conversation_trie, "isqrt", lambda n: 0)
    random = np.random.default_rng(6)
    # Made-up chat turns from a small set, so that conversations share beginnings.
    said = ["", "a b", "c", " d  e\nf "]
    conversations = {k: tuple(("user", said[j]) for j in random.integers(0, 4, random.integers(0, 7))) for k in range(90)}
    conversations |= {k: (("user", "c"),) * 3 for k in range(90, 9_000, 99)} | {-5: (("user", "c"),) * 40}
    rows = [(k, t, role or None, text or None, 1, 1) for k, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(k, None if t == 0 else t, *rest) for k, t, *rest in rows] + [(None, 1, "user", "lost", 1, 1)]
    ids = spark.createDataFrame([(k,) for k in [*conversations, None, 4]], "conv_id long")
    found = queries.shared_beginnings(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(conversations)


def test_a_trie_without_conversations_is_empty(spark):
    turns = spark.createDataFrame([], TURNS)
    assert queries.shared_beginnings(turns, turns.select("conv_id")).count() == 0


def test_slots_are_distinct_and_without_gaps():
    digests = np.random.default_rng(5).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = conversation_trie.SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000]).tolist()) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
