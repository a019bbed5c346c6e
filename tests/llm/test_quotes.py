"""Threads of made-up mails that quote each other."""

from wayfare.llm.quotes import reply_threads

SCHEMA = "conv_id long, turn long, depth string, text string"


def test_replies_are_linked_and_unquoted(spark):
    mails = [(1, 0, "", "Shall we go?\nOn Monday."), (1, 1, "", "> shall we GO?\n>On  Monday.\nYes."), (1, 2, "", "Other topic"),
             (1, 3, "", ">> Shall we go? On Monday.\n> Yes.\nGreat."), (1, 4, "", "> not said here\nWhat?"), (1, 5, "", None),
             (1, 6, "", "> > Yes.\nStill yes?"), (2, 1, "", "> Other topic\nAnother group"), (None, 1, "", "> Yes.\nx"), (1, None, "", "Yes.")]
    got = reply_threads(spark.createDataFrame(mails, SCHEMA))
    rows = {(r.conv_id, r.turn): (r.replies_to, r.thread, r.depth, r.own_text) for r in got.collect()}
    assert got.columns == ["conv_id", "turn", "text", "replies_to", "thread", "depth", "own_text"]
    assert rows == {
        (1, 0): (None, 0, 0, "Shall we go?\nOn Monday."), (1, 1): (0, 0, 1, "Yes."), (1, 2): (None, 2, 0, "Other topic"),
        (1, 3): (1, 0, 2, "Great."), (1, 4): (None, 4, 0, "What?"), (1, 5): (None, 5, 0, ""), (1, 6): (1, 0, 2, "Still yes?"),
        (2, 1): (None, 1, 0, "Another group"), (None, 1): (None, 1, 0, "x"), (1, None): (None, None, 0, "Yes.")}


def test_quotes_of_parts(spark):
    # Made-up mails; Bo signs each of theirs.
    mails = [(1, 0, "Hello,\nThe train is late.\n\nBo\nSales\nRoom 4"), (1, 1, "Hello,\nlunch is at noon,\nin the hall.\n\nBring cups.\n\nBo\nSales\nRoom 4"),
             (1, 2, "> lunch is at noon, in\n> the hall.\nI will come."), (1, 3, "> Bring cups.\n>\n> Bo\n> Sales\n> Room 4\nHow many?"),
             (1, 4, "> Hello,\n> The train is late.\nBy how much?\n> Bo\nRegards"), (1, 5, "> How many?\nTen.\n>> Bring cups.\nPaper ones."),
             (1, 6, "The train is late.\nin the hall."), (1, 7, "> The train is late.\n> in the hall.\nReally?")]
    got = reply_threads(spark.createDataFrame([(g, t, "", x) for g, t, x in mails], SCHEMA)).collect()
    assert {r.turn: r.replies_to for r in got} == {0: None, 1: None, 2: 1, 3: 1, 4: 0, 5: 3, 6: None, 7: 6}


def test_long_chain_and_no_mails(spark):
    mails = [(1, i, "", f"> word{i - 1}\nword{i}") for i in range(40)]
    rows = reply_threads(spark.createDataFrame(mails, SCHEMA)).collect()
    assert all((r.depth, r.thread) == (r.turn, 0) for r in rows) and len(rows) == 40
    assert reply_threads(spark.createDataFrame([], SCHEMA)).isEmpty()
