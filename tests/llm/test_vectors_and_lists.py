"""Embedding links, components and dated URL lists on small tables, against plain Python versions."""

import datetime as dt

import numpy as np

from calora.llm import components, embedding_dedup, url_filter


def test_embedding_links_match_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 32))
    x = np.concatenate([centres + random.normal(size=centres.shape) * 0.1 for _ in range(12)])
    x[5] = x[4]
    rows = [(k, [float(v) for v in row], k % 2) for k, row in enumerate(x)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 3]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_dedup.link_embeddings(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= embedding_dedup.COSINE) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    roots = embedding_dedup.local_roots(linked, np.arange(len(x)))
    assert [got[k]["component_id"] for k in range(len(x))] == roots.tolist()
    assert sum(got[k]["n_links"] for k in range(len(x))) >= 0.97 * linked.sum()
    assert all(got[k]["n_links"] <= linked[k].sum() for k in range(len(x)))
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in [*range(1000, 1006), 2000])


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(2).normal(size=(200, 8)) * 2
    near = embedding_dedup.lattice_points(x, 1)[:, 0] / 2
    assert (((x - near) ** 2).sum(axis=1) <= 1 + 1e-9).all()  # the covering radius of E8 is 1
    assert (near.sum(axis=1) % 2 == 0).all()


def test_components_follow_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_lists_hold_only_while_they_are_in_force(spark):
    def day(text):
        return dt.datetime.fromisoformat(text)

    changes = [
        ("spam", "Bad.example", day("2024-01-10"), True), ("spam", "bad.example", day("2024-01-10"), True),
        ("spam", "bad.example", day("2024-03-01"), False), ("adult", "www.bad.example", day("2024-02-01"), True),
        ("spam", "same.example", day("2024-02-01"), True), ("spam", "same.example", day("2024-02-01"), False),
        (None, "good.example", day("2024-01-01"), True),
    ]
    captures = [
        (1, "http://www.bad.example/x", day("2024-01-09")), (2, "https://u@WWW.bad.example:80/x", day("2024-01-10")),
        (3, "http://www.bad.example", day("2024-02-15")), (4, "http://www.bad.example?q", day("2024-03-01")),
        (5, "http://same.example/", day("2024-02-02")), (6, "http://good.example/", day("2024-02-02")),
        (7, None, day("2024-02-02")), (8, "http://www.bad.example/", None), (9, "notbad.example", day("2024-02-02")),
    ]
    got = url_filter.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list_name string, host string, changed_at timestamp, listed boolean"),
        "page_id",
    )
    found = {r["page_id"]: [e["list_name"] for e in r["entries"]] for r in got.collect()}
    assert found == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: [], 6: [], 7: [], 8: [], 9: []}
