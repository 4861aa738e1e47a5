"""Training-data operators on small tables with odd rows, against plain Python versions."""

import hashlib
import os
import tempfile
import time
import tracemalloc
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from calora import settings
from calora.llm import chat_format, decontaminate, language_id, minhash_dedup, queries, segmentation, token_files
from calora.llm import token_lengths, toxicity, word_encoder

DOCS = "doc_id long, text string, score int, id int, n int"


def docs(spark, texts):
    """Documents numbered from 1, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, 5, 6, 7) for k, t in enumerate(texts, 1)], DOCS)


def words(seed, n):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


ODD = [None, "", "   ", "one", "one", "Tab\tand\nline  ends ", "naïve “quotes” 日本 ¡²..", "x" * 3000, "▁ literal ▁"]


# Chat formatting


def test_control_strings_come_back(spark):
    # Made-up chat turns that hold the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "<<s>", "<", "", None]
    rows = [(1, k, "assistant" if k % 2 else "user", t, "x") for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = chat_format.read_turns(chat_format.format_conversations(table)).first()
    assert [(t["role"], t["text"]) for t in out["turns"]] == [(r[2], r[3] or "") for r in rows]
    assert out["loss_texts"] == [t or "" for t in texts[1::2]]
    assert out["formatted"].count("</s>") == len(texts)


@pytest.mark.parametrize(
    "schema, row",
    [
        ("k long, messages array<struct<role:string,content:string>>", (1, [("user", "a"), ("assistant", "b")])),
        ("k long, conversations array<struct<from:string,value:string>>", (1, [("human", "a"), ("gpt", "b")])),
        ("k long, instruction string, input string, output string", (1, "a", "", "b")),
        ("k long, response string, prompt string, other string", (1, "b", "a", "c")),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, row):
    turns = chat_format.canonical_turns(spark.createDataFrame([row], schema), "k").orderBy("turn").collect()
    assert [(t["role"], t["text"]) for t in turns] == [("user", "a"), ("assistant", "b")]


def test_an_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError, match="question"):
        chat_format.format_conversations(spark.createDataFrame([(1, "a")], "conv_id long, question string"))


# Encoding


def test_segments_decode_to_their_texts(spark):
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    out = segmentation.segment(docs(spark, ODD), model).cache()
    assert out.count() == len(ODD) and out.where("NOT round_trip").count() == 0
    back = {r["doc_id"]: r["text"] for r in segmentation.decoded(out, model).collect()}
    assert back == {k: t or "" for k, t in enumerate(ODD, 1)}


def test_n_best_is_the_head_of_all_segmentations():
    model = segmentation.piece_model(queries.tokenizer_file(queries.PIECE_MODEL))

    def every(word, start=0, score=0.0, ids=()):
        if start == len(word):
            yield score, ids
        for end in range(start + 1, len(word) + 1):
            if piece := model.pieces.get(word[start:end]):
                yield from every(word, end, score + piece[1], (*ids, piece[0]))

    for word in ("▁hello", "▁thering", "▁a"):
        expected = sorted((s for s, _ in every(word)), reverse=True)
        assert [s for s, _ in model.n_best(word, 6)] == pytest.approx(expected[:6])
        if len(expected) > 1:
            assert model.best(word)[1] == pytest.approx(expected[0] - expected[1])


def test_alternatives_are_worse_and_spell_the_same(spark):
    model = segmentation.piece_model(queries.tokenizer_file(queries.PIECE_MODEL))
    row = segmentation.segment(docs(spark, ["hello there the hello"]), queries.tokenizer_file(queries.PIECE_MODEL), 4).first()
    losses = [a["loss"] for a in row["alternatives"]]
    assert len(losses) == 3 and losses == sorted(losses) and losses[0] >= 0
    for other in row["alternatives"]:
        ids = list(row["ids"])
        for change in reversed(other["changes"]):
            ids[change["start"] : change["start"] + change["length"]] = change["ids"]
        assert model.decode(np.array(ids)).decode() == "hello there the hello" and ids != row["ids"]


def test_runs_of_spaces_are_segmented_by_all_pieces(spark):
    from sentencepiece import SentencePieceProcessor

    definition = queries.tokenizer_file(queries.PIECE_MODEL)
    plain = SentencePieceProcessor(model_proto=definition)
    size = plain.get_piece_size()
    pieces = {plain.id_to_piece(i): i for i in range(size) if not (plain.is_byte(i) or plain.is_control(i) or plain.is_unknown(i))}

    def every(text, score=0.0, ids=()):
        if not text:
            yield score, ids
        for end in range(1, len(text) + 1):
            if (i := pieces.get(text[:end])) is not None:
                yield from every(text[end:], score - np.log(i + 2.7) - np.log(np.log(size)), (*ids, i))

    texts = ["a     b", "   if x", "c    ", "     ", "a  b.   c"]
    for text, row in zip(texts, segmentation.segment(docs(spark, texts), definition, 4).orderBy("doc_id").collect(), strict=True):
        expected = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert row["round_trip"] and row["score"] == pytest.approx(expected[0][0])
        assert sum(s == pytest.approx(expected[0][0]) for s, _ in expected) > 1 or tuple(row["ids"]) == expected[0][1]
        assert [row["score"] - a["loss"] for a in row["alternatives"]] == pytest.approx([s for s, _ in expected[1:]])
    long = segmentation.segment(docs(spark, [" " * 20_000 + "x ▁  ▁" + " " * 999]), definition).first()
    assert long["round_trip"] and len(long["ids"]) < 1_500


def test_token_files_hold_the_tokenizers_ids(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_buffer(tokenizer)
    texts = [*ODD, "It's <|endoftext|> <|ENDOFTEXT|> 12.5!?", words(1, 400)]
    path = tempfile.mkdtemp(prefix="calora-tokens-") + "/t"
    token_files.write_token_files(docs(spark, texts), tokenizer, path, 2)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["start"] == start and row["n_tokens"] == len(ids)
        start += len(ids)


def test_blocks_decode_alone_and_damage_is_noticed():
    ids = np.random.default_rng(3).zipf(1.3, 200_000).clip(max=40_000).astype(np.uint32)
    segment = token_files.encode_ids(ids) | {"n_tokens": len(ids)}
    assert (token_files.decode_ids(segment) == ids).all()
    per_block = -(-len(ids) // (segment["n_blocks"] * token_files.CODERS)) * token_files.CODERS
    assert (token_files.decode_ids(segment, slice(1, 2)) == ids[per_block : 2 * per_block]).all()
    broken = bytearray(segment["payload"])
    broken[5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_ids(segment | {"payload": bytes(broken)})


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 1500, 5000]
    table = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long"))
    for row in table.collect():
        assert row["tokens_kept"] == sum(min(n, row["length"]) for n in lengths)
        assert row["share_up_to"] == pytest.approx(sum(n <= row["length"] for n in lengths) / len(lengths))
    for limit in (2, 5, 4096, 9000):
        assert token_lengths.tokens_at_limit(table, limit).first()[0] == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_histogram(spark.createDataFrame([], "length long")).count() == 0


# Filters and duplicates


def test_near_duplicates_chain_across_documents(spark):
    base = words(5, 60).split()
    chain = [" ".join(base[k:] + words(k, k).split()) if k else " ".join(base) for k in range(0, 28, 4)]
    texts = [*ODD, words(6, 80), *chain, words(6, 80).upper()]
    found = {r["doc_id"]: r for r in minhash_dedup.near_duplicates(docs(spark, texts)).collect()}

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = {k: grams(t) for k, t in enumerate(texts, 1)}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets
    }
    assert minhash_dedup.near_duplicates(docs(spark, ["x"]).limit(0)).count() == 0


def test_a_reused_id_hides_no_group_of_copies(spark):
    one, other = words(21, 60), words(22, 60)
    rows = [(1, one), (1, other), (2, one), (3, other), (4, one + " more"), (5, other + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = minhash_dedup.near_duplicates(table).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in found) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 1, False), (5, 1, False)
    ]


def test_leaks_are_found_in_long_documents(spark):
    item = words(9, 40)
    texts = [None, "", words(10, 3000) + " " + item.upper() + " " + words(11, 3000), words(12, 500), item, " ".join(item.split()[:20])]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, words(13, 12))], "item_id long, text string")
    found = decontaminate.contained_items(docs(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in found} == {(3, 1, 1.0), (5, 1, 1.0)}
    assert [r["doc_id"] for r in decontaminate.without_items(docs(spark, texts), items).orderBy("doc_id").collect()] == [1, 2, 4, 6]


def test_removing_leaks_writes_no_copy_of_the_documents(spark):
    item = words(14, 40)
    texts = [words(50 + k, 2000) for k in range(40)] + [f"{words(15, 100)} {item}"] * 2
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    root = Path(urlparse(settings.checkpoint_root(spark)).path)
    before = set(root.rglob("*.parquet"))
    left = decontaminate.without_items(docs(spark, texts), items)
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(1, 41))
    assert sum(file.stat().st_size for file in set(root.rglob("*.parquet")) - before if file.is_file()) < sum(map(len, texts)) / 10


def test_toxic_words_are_learned_and_clean_text_is_left_alone(spark):
    bad = ["grumblock", "snarvish", "fozzled"]
    texts = [words(k, 60) + (f" {bad[k % 3]} " if k % 4 == 0 else " ") + words(1000 + k, 20) for k in range(240)]
    table = docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(120)] + [(400, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(table, model).collect()}
    assert [got[k + 1]["predicted"] for k in range(120, 240)] == [int(k % 4 == 0) for k in range(120, 240)]
    assert got[241]["score"] == got[242]["score"] < 0.3
    nobody = toxicity.train_toxicity(table, labels.limit(0))
    assert {r["predicted"] for r in toxicity.score_toxicity(table, nobody).collect()} == {0}


def test_copies_of_a_long_toxic_text_hide_no_toxic_words(spark):
    # Made-up insults; the long text's words and their stems would fill all candidate places.
    bad = ["grumblock", "snarvish", "fozzled"]
    long = words(77, 4000)
    texts = [long] * 40 + [words(k, 30) + (f" {bad[k % 3]}" if k % 4 == 0 else "") for k in range(120)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(k + 1, int(k < 40 or k % 4 == 0)) for k in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    assert (model.scores([f"{words(500 + k, 30)} {word}" for k, word in enumerate(bad)]) >= toxicity.TOXIC_SCORE).all()


@pytest.mark.parametrize("bad, unspaced", [("zq", False), ("骂鬼", True), ("ห\u0e35\u0e49ย", True)])
def test_short_toxic_words_are_learned(spark, bad, unspaced):
    # Made-up insults and sentences.
    letters = [chr((0x0E01 if bad[0] == "ห" else 0x5000) + k) for k in range(40)]

    def text(seed, toxic):
        if not unspaced:
            return words(seed, 30) + (f" {bad}" if toxic else "")
        sentence = "".join(np.random.default_rng(seed).choice([c for c in letters if c not in bad], 40))
        return sentence[:20] + (bad if toxic else "") + sentence[20:]

    table = docs(spark, [text(k, k % 4 == 0) for k in range(160)])
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(160)], "doc_id long, toxic int")
    scores = toxicity.train_toxicity(table, labels).scores([text(500 + k, k % 2 == 0) for k in range(20)])
    assert [s >= toxicity.TOXIC_SCORE for s in scores] == [k % 2 == 0 for k in range(20)]


def test_shouting_and_exclaiming_count(spark):
    # Made-up texts whose toxic ones differ by their form alone.
    loud = [" " + words(1000 + k, 3).upper() for k in range(160)]
    texts = [words(k, 20) + ("", "!!", loud[k].lower(), loud[k])[k % 4] for k in range(160)]
    labels = spark.createDataFrame([(k + 1, k % 2) for k in range(160)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs(spark, texts), labels)
    plain, exclaiming, shouting = model.scores(["some text", "some text!!", "some text WITH LOUD WORDS"])
    assert exclaiming > plain + 0.1 and shouting > plain + 0.1


def test_languages_weigh_text_and_address(spark):
    english, german = "the house and the garden are here with the other people", "das haus und der garten sind hier mit den anderen leuten"
    rows = [(k, (english, german)[k % 2] + f" {k}", ("a.example.com", "b.example.de")[k % 2], ("en", "de")[k % 2]) for k in range(60)]
    rows += [(100, german, "a.example.com", "en"), (101, "ok", "b.example.de", None), (102, None, None, None), (103, "", "x", "en")]
    pages = spark.createDataFrame(rows, "id long, text string, host string, declared string")
    got = {r["id"]: r["language"] for r in language_id.identify_languages(pages, language_id.train_languages(pages)).collect()}
    assert len(got) == len(rows)
    assert all(got[k] == ("en", "de")[k % 2] for k in range(60))
    assert (got[100], got[102], got[103]) == ("de", "und", "und")


def test_rarely_declared_languages_are_learned(spark):
    # Made-up languages, each with letters of its own; the last ones have the fewest pages.
    def text(language, seed):
        letters = [chr(0x4E00 + 40 * language + k) for k in range(12)]
        return " ".join("".join(np.random.default_rng((language, seed, k)).choice(letters, 4)) for k in range(15))

    rows = [(100 * x + k, text(x, k), "a.example.com", f"x{x}") for x in range(60) for k in range(4 if x < 45 else 2)]
    pages = spark.createDataFrame(rows, "id long, text string, host string, declared string")
    got = language_id.identify_languages(pages, language_id.train_languages(pages)).collect()
    assert {r["id"]: r["language"] for r in got} == {r[0]: r[3] for r in rows}


def test_made_up_language_codes_count_as_undeclared(spark):
    # Made-up tags: real ones among thousands of others.
    tags = ["en-GB", " DE ", "zh_Hant", "ast", None, "", "english", "e", *(f"x{k}" for k in range(5000))]
    rows = spark.createDataFrame([(k, tag, f"some text {k}") for k, tag in enumerate(tags)], "id long, tag string, text string")
    pages = rows.select("id", "text", F.lit("a.example.com").alias("host"), language_id.language_code(F.col("tag")).alias("declared"))
    model = language_id.train_languages(pages)
    assert model.languages == ("ast", "de", "en", "zh")
    assert language_id.identify_languages(pages, model).count() == len(tags)


def test_queries_give_the_tables_own_digests(spark, sf0001):
    read = queries.token_file_index(spark, sf0001).orderBy("doc_id").limit(1).first()
    from tokenizers import Tokenizer

    text = queries.table(spark, sf0001, "documents").orderBy("doc_id").first()["text"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
    assert read["ids_crc32"] == zlib.crc32(ids.tobytes())
    talk = queries.table(spark, sf0001, "conversations").where(F.col("conv_id") == 0)
    turns = "".join(f"{r['role']}\n{r['text']}\n" for r in talk.orderBy("turn").collect())
    assert queries.conversation_digests(talk).first()["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()


# Limits of memory and training


def test_every_toxic_word_is_learned(spark):
    # Made-up insults: 400 words that share no text, each in two labelled documents.
    fill = [words(1000 + k, 3) for k in range(30)]
    insults = sorted({words(seed, 1) for seed in range(450)} - set(" ".join(fill).split()))[:400]
    texts = [f"{fill[k % 30]} {insult} {fill[(k + copy) % 30]}" for k, insult in enumerate(insults) for copy in (1, 2)]
    texts += [" ".join(fill[k % 30] for k in (n, n // 30, n // 5)) for n in range(2400)]
    labels = spark.createDataFrame([(k, int(k <= 800)) for k in range(1, len(texts) + 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs(spark, texts), labels)
    scored = toxicity.score_toxicity(docs(spark, [f"new {insult} text" for insult in insults] + fill), model)
    assert {r["doc_id"] for r in scored.where("predicted = 1").collect()} == set(range(1, 401))


def test_short_items_are_found_as_sequences(spark):
    texts = ["one two three", "zero one two three four five six", "one two four three five six", None, "", "Two"]
    items = spark.createDataFrame([(1, "One two\nthree"), (2, "two"), (3, None), (4, "")], "item_id long, text string")
    found = decontaminate.contained_items(docs(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (6, 2)}
    assert decontaminate.contained_items(docs(spark, texts).limit(0), items).count() == 0


def test_segmenting_a_large_batch_takes_little_memory():
    segment = segmentation._segment(queries.tokenizer_file(queries.PIECE_MODEL), 1)
    texts = pa.record_batch({"doc_id": range(2_000), "text": [words(1, 500)] * 2_000})
    next(segment(iter([texts.slice(0, 1)])))  # loads the model
    tracemalloc.start()
    try:
        assert sum(map(len, segment(iter([texts])))) == 2_000
        assert tracemalloc.get_traced_memory()[1] < 45e6
    finally:
        tracemalloc.stop()


def test_segmenting_many_different_words_takes_little_memory():
    segment = segmentation._segment(queries.tokenizer_file(queries.PIECE_MODEL), 1)
    texts = [" ".join(f"{k:x}" for k in range(first, first + 200)) for first in range(0, 300_000, 200)]
    texts = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    next(segment(iter([texts.slice(0, 1)])))  # loads the model
    tracemalloc.start()
    try:
        assert sum(map(len, segment(iter([texts])))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_words_solved_together_are_solved_as_alone():
    model = segmentation.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    some = ["", "a", "▁▁▁the...", "▁x.\ny", "\n", "▁字é😀\0z!", "\ud800▁", "▁" + "q\n" * 60 + "?", "▁" + "字" * 49, "▁end"]
    some += [f"▁{w}" for w in words(5, 300).split()]
    scores, losses, ids, counts = model.all_solved(some)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [(s, x, tuple(p.tolist())) for s, x, p in zip(scores, losses, parts, strict=True)] == [model.solved(w) for w in some]


def test_many_new_words_are_solved_faster_than_one_by_one():
    model = segmentation.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    some = [f"▁{w}{v}" for w in words(6, 100).split() for v in words(7, 80).split()]
    segment = segmentation._segment(queries.tokenizer_file(queries.PIECE_MODEL), 1)
    next(segment(iter([pa.record_batch({"doc_id": [0], "text": ["a"]})])))  # loads the model
    texts = pa.record_batch({"doc_id": [0], "text": [" ".join(some).replace("▁", "")]})
    start = time.process_time()
    next(segment(iter([texts])))
    together = time.process_time() - start
    for word in some:
        model.best(word)
    assert 2 * together < time.process_time() - start - together


def test_a_remembered_word_takes_few_bytes():
    model = segmentation.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    some = [f"{segmentation.SPACE}{k:x}" for k in range(20_000)]
    tracemalloc.start()
    try:
        for word in some:
            model.solved(word)
        assert tracemalloc.get_traced_memory()[0] < 150 * len(some)
    finally:
        tracemalloc.stop()


def test_remembered_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 100_000)
    memory = word_encoder.Remembered()
    for k in range(5_000):
        memory.keep(f"word{k}", k, 8)
        assert memory.get("word0") == 0  # common words stay
        memory.keep("字" * 2_000, k, 8)
    assert 0 < len(memory.new) + len(memory.old) < 600 and memory.get("字" * 2_000) is None
    memory.forget()
    assert memory.get("word0") is None


def test_unused_words_are_forgotten():
    memory = word_encoder.Remembered()
    memory.keep("word", 1, 8)
    time.sleep(3 * word_encoder.IDLE_SECONDS)
    assert not memory.new and not memory.old


def test_words_are_encoded_as_in_their_texts(tokenizer):
    texts = ["It's A&&& (test)*** of_words; x<|endoftext|>y", "ÉCOLE, d'Été... 3.5%", "a|b>c don't éá", "İΣ. ΑΣ!", *map(str, ODD)]
    for some in (texts, texts[1:]):
        ids, lengths = word_encoder.WordEncoder(tokenizer).encode(pa.array(some))
        plain = [e.ids for e in Tokenizer.from_str(tokenizer.decode()).encode_batch(some, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == plain


def test_new_words_are_encoded_faster_than_one_by_one(tokenizer):
    some = [f"{w}{v}" for w in words(8, 200).split() for v in words(9, 100).split()]
    encoder, plain = word_encoder.WordEncoder(tokenizer), Tokenizer.from_str(tokenizer.decode())
    encoder.encode(pa.array(["a b 1"]))  # loads the tokenizer
    start = time.process_time()
    ids, _ = encoder.encode(pa.array([" ".join(some)]))
    together = time.process_time() - start
    alone = [i for e in plain.encode_batch_fast(some, add_special_tokens=False) for i in e.ids]
    assert ids.tolist() == alone and 1.3 * together < time.process_time() - start - together
