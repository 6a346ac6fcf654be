"""Conversations from hand-made mail."""

from cinemetry.llm.quotations import build_conversations

SCHEMA = "message_id long, text string, depth string, said string"

# Messages are made up for the test.
MAIL = [
    (10, "Shall we meet?\nAt noon."),
    (11, "> Shall we meet?\n> At noon.\nYes,  gladly."),
    (12, "> > Shall we meet?\n> > At noon.\n> Yes, gladly.\n\nWhere?"),
    (13, "At one instead\n\n> SHALL we   meet?\n>At noon."),
    (14, ">> Yes, gladly.\n> Where?\nHere"),
    (20, "> never written\nWhat?"),
    (21, None), (22, ""), (22, ""), (None, "lost"),
    (30, "Shall we meet?\nAt noon."),
]


def test_replies_follow_their_originals(spark):
    mail = spark.createDataFrame([(i, t, "", "") for i, t in MAIL], SCHEMA)
    got = {r.message_id: r for r in build_conversations(mail).collect()}
    assert len(got) == 9
    assert {i: r.reply_to for i, r in got.items()} == {10: None, 11: 10, 12: 11, 13: 10, 14: 12, 20: None, 21: None, 22: None, 30: None}
    assert [got[i].position for i in (10, 11, 13, 12, 14)] == [0, 1, 2, 3, 4]
    assert {got[i].conversation_id for i in (10, 11, 12, 13, 14)} == {10}
    assert got[12].text == "Where?" and got[13].text == "At one instead" and got[21].text == ""


def test_replies_that_quote_parts(spark):
    # Messages are made up for the test.
    mail = [(1, "Hello,\nThe boat leaves at six.\nBring a coat.\nAnna"), (2, "Hello,\nWho has the keys?\nThe door is shut.\nBen"),
            (3, "> Bring a coat.\nI will."), (4, "> Hello,\n> The door is shut.\nI have them."),
            (5, "> The boat leaves at six.\nFine.\n> Who has the keys?\n> The door is shut.\nNot me."),
            (6, "Ben"), (7, "> Ben\nYes?"), (8, "> > The door is shut.\n> I have them.\nGood.")]
    got = build_conversations(spark.createDataFrame([(i, t, "", "") for i, t in mail], SCHEMA)).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: None, 7: 6, 8: 4}


def test_empty_table(spark):
    assert build_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
