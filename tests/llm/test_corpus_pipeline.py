"""Stages of the corpus pipeline on documents without a doc_id or with a reused one."""

import corpus_pipeline
from tests.llm.test_text_operators import words

DOCS = "doc_id long, text string, source string, lang string"


def kept(stage, spark, rows, folder=""):
    table = spark.createDataFrame([(*row, "a.example.com", "en") for row in rows], DOCS)
    out = stage(spark, table, str(folder))
    assert out.columns == table.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_unreadable_rows_without_an_id_are_dropped(spark):
    good = [(k, words(k, 40)) for k in (1, 2)] + [(None, words(3, 40))]
    assert kept(corpus_pipeline.identify_language, spark, [*good, (None, ""), (1, None)]) == sorted(good, key=str)


def test_toxic_rows_without_an_id_are_dropped(spark, tmp_path):
    # "grumblock" is a made-up insult.
    rows = [(k, words(k, 40) + (" grumblock" if k % 4 == 0 else "")) for k in range(120)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = [r for r in rows if r[0] % 4] + [(None, words(900, 40))]
    assert kept(corpus_pipeline.drop_toxic, spark, [*rows, clean[-1], (None, words(901, 40) + " grumblock")], tmp_path) == sorted(clean, key=str)


def test_one_row_of_every_group_of_copies_stays(spark):
    a, b, c = (words(k, 60) for k in (31, 32, 33))
    rows = [(None, a), (2, a), (1, a), (1, b), (3, b), (None, c), (None, c), (1, a)]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_leaked_rows_without_an_id_are_dropped(spark, tmp_path):
    item, a, b = words(41, 30), words(42, 60), words(43, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {item}"), (1, f"{b} {item}"), (1, a), (None, b)]
    assert kept(corpus_pipeline.drop_leaked, spark, rows, tmp_path) == sorted(rows[2:], key=str)
