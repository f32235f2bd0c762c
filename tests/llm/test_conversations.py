from reviewlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def logs(spark, chats: dict):
    return spark.createDataFrame([(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)], SCHEMA)


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    a, b, c, d = ("user", "Hi"), ("assistant", "Hello."), ("user", None), (None, "Bye")
    chats = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [a, b, d], 6: [b], 7: [b, a], 8: [a, a], 9: [c]}
    table = logs(spark, chats)
    got = {r.conv_id: r for r in conversations.format_chats(table.union(table.limit(4)).repartition(5)).collect()}
    assert sorted(got) == [3, 5, 7, 8, 9]  # the others begin one of these, or equal one
    assert got[5].text == "<|user|>\nHi\n<|end|>\n<|assistant|>\nHello.\n<|end|>\n<|unknown|>\nBye\n<|end|>\n"
    assert got[5].turns == 3


def test_missing_numbers_ids_and_rows(spark):
    rows = [(None, 0, "user", "x"), (1, None, "user", "last"), (1, 0, "user", "first"), (2, 0, "user", "first")]
    got = conversations.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conv_id, r.text) for r in got] == [(1, "<|user|>\nfirst\n<|end|>\n<|user|>\nlast\n<|end|>\n")]
    assert conversations.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
