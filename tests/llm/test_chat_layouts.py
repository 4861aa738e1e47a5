"""Conversations of several layouts in one table."""

from calora.llm import chat_format

SCHEMA = """k long, turn int, role string, text string, messages array<struct<role:string,content:string>>,
    prompt string, response string, completion string"""


def test_every_row_is_read_by_the_layouts_that_it_fills(spark):
    # Made-up chat turns.
    talk = [("user", "a"), ("assistant", "b")]
    rows = [
        (1, 0, "user", "a", None, None, None, None),
        (1, 1, "assistant", "b", None, None, None, None),
        (2, None, None, None, talk, None, None, None),
        (3, None, None, None, None, "a", "b", None),
        (4, None, None, None, None, "a", None, "b"),
        (5, None, None, None, talk, "a", "b", None),
        (6, None, None, None, talk, "c", "d", None),
        (7, None, None, None, None, "a", None, None),
        (8, 5, "user", None, None, None, None, None),
    ]
    found = {}
    for r in chat_format.read_turns(chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA), "k")).collect():
        found[r["conv_id"]] = [(t["role"], t["text"]) for t in r["turns"]]
    assert found == {k: talk for k in range(1, 6)} | {
        6: [*talk, ("user", "c"), ("assistant", "d")],
        7: [("user", "a"), ("assistant", "")],
        8: [("user", "")],
    }
