"""Conversations rebuilt from quotes that are nested, partial, repeated or unknown."""

from regiolens.llm.quotations import link_conversations

# Made-up messages: id, sent, role, text.
MESSAGES = [
    (1, 10, "user", "Hello there\nHow do I sort a list?"),
    (2, 20, "assistant", "> hello   THERE\n> How do I sort a list?\nUse sort."),
    (3, 30, "user", ">> How do I sort a list?\n> Use sort.\n\nThanks!\n"),
    (4, 40, "user", "Hello there\nHow do I sort a list?"),
    (5, 50, "assistant", "> How do I sort a list?\nWith sorted."),
    (6, 60, "user", ">> unknown words\n> nobody said this\nA new start"),
    (7, 70, "user", None), (8, 80, "user", ""), (9, 90, "user", "> Thanks!\n>> Use sort.\nYou are welcome > really"),
    (10, 5, "user", "> Use sort.\ntoo early"), (11, 99, "user", "> deleted reply\n>> Thanks!\nStill linked"),
    (12, 100, "user", "> echo\necho"),
]


def test_conversations(spark):
    df = spark.createDataFrame([(*m, "x") for m in MESSAGES], "message_id long, sent long, role string, text string, turn string")
    rows = {r.message_id: r for r in link_conversations(df.repartition(5)).collect()}
    assert len(rows) == len(MESSAGES)
    places = {i: (r.conversation_id, r.turn, r.parent_id) for i, r in rows.items()}
    assert places == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (4, 1, 4), 6: (6, 0, None), 7: (7, 0, None),
        8: (8, 0, None), 9: (1, 3, 3), 10: (10, 0, None), 11: (1, 3, 3), 12: (12, 0, None),
    }
    assert rows[2].text == "Use sort." and rows[3].text == "Thanks!" and rows[7].text is None and rows[8].text == ""
    assert rows[9].text == "You are welcome > really"


def test_long_thread_and_repeated_rows(spark):
    thread = [(i, i, "user", (f"> line {i - 1}\n" if i else "") + f"line {i}") for i in range(70)]
    df = spark.createDataFrame(thread + thread[:3], "message_id long, sent long, role string, text string")
    rows = link_conversations(df).collect()
    assert len(rows) == 73 and all((r.conversation_id, r.turn) == (0, r.message_id) for r in rows)


def test_empty_table(spark):
    assert link_conversations(spark.createDataFrame([], "message_id long, sent long, role string, text string")).collect() == []
