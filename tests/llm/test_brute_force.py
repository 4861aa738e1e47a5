"""Leaked items and dated URL lists on random rows, against plain Python versions."""

import datetime as dt
import random

from calora.llm import decontaminate, embedding_dedup, language_id, url_filter

CHANGES = "list_name string, host string, changed_at timestamp, listed boolean"
CAPTURES = "page_id long, url string, fetched_at timestamp"


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_leaked_items_match_all_pairs(spark):
    dice = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    items = [" ".join(dice.choices(words, k=dice.choice((5, 6, 9, 20, 40, 90)))) for _ in range(60)]
    texts = []
    for k in range(240):
        # A run of an item's words, from half of it to the whole item, inside other words.
        item = items[k % len(items)].split()
        size = max(5, round(len(item) * dice.uniform(0.5, 1.0)))
        start = dice.randrange(len(item) - size + 1)
        around = dice.choices(words, k=dice.randrange(300))
        cut = dice.randrange(len(around) + 1)
        texts.append(" ".join(around[:cut] + item[start : start + size] + around[cut:]))
    texts += ["", texts[0], texts[0]]

    def table(column, rows):
        return spark.createDataFrame(list(enumerate(rows)), f"{column} long, text string")

    wanted = {}
    for i, item in enumerate(map(_shingles, items)):
        for d, text in enumerate(map(_shingles, texts)):
            if 100 * len(item & text) >= 75 * len(item):
                wanted[d, i] = len(item & text) / len(item)
    found = decontaminate.contained_items(table("doc_id", texts), table("item_id", items)).collect()
    assert len(wanted) > 100 and {(r["doc_id"], r["item_id"]): r["containment"] for r in found} == wanted and len(found) == len(wanted)


def test_url_lists_match_a_replay_of_their_changes(spark):
    dice = random.Random(6)
    hosts = ["a.example", "www.a.example", "b.example", "x.y.b.example", "example", "ba.example"]

    def instant():
        return dt.datetime(2023, 1, 1) + dt.timedelta(hours=12 * dice.randrange(1200))

    changes = [(dice.choice(("spam", "adult")), dice.choice(hosts), instant(), dice.random() < 0.5) for _ in range(150)]
    captures = [(k, f"http://{dice.choice(hosts)}/{k}", instant()) for k in range(300)]

    def in_force(host, at):
        found = set()
        for name in ("spam", "adult"):
            for entry in hosts:
                past = [(when, not listed) for n, h, when, listed in changes if (n, h) == (name, entry) and when <= at]
                if past and not max(past)[1] and (host == entry or host.endswith("." + entry)):
                    found.add((name, entry))
        return found

    got = url_filter.judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES), "page_id").collect()
    found = {r["page_id"]: {(e["list_name"], e["host"]) for e in r["entries"]} for r in got}
    assert found == {k: in_force(url.split("/")[2], at) for k, url, at in captures}
    assert all(r["blocked"] == bool(r["entries"]) for r in got)


def test_empty_tables_give_no_rows(spark):
    pages = spark.createDataFrame([], "id long, text string, host string, declared string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert language_id.identify_languages(pages, language_id.train_languages(pages)).count() == 0
    assert embedding_dedup.link_embeddings(vectors).count() == 0
    captures, changes = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], CHANGES)
    assert url_filter.judge_captures(captures, changes, "page_id").count() == 0


def test_captures_without_any_list_are_all_kept(spark):
    captures = spark.createDataFrame([(1, "http://a.example/", dt.datetime(2024, 1, 1))], CAPTURES)
    got = url_filter.judge_captures(captures, spark.createDataFrame([], CHANGES), "page_id").collect()
    assert [(r["page_id"], r["blocked"], r["entries"]) for r in got] == [(1, False, [])]
