from pyspark.sql import functions as F

from fleetlens.llm import preferences

# The chats are made up for the test.
PAIRS = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
HELLO, GOOD, BAD, MORE = ("user", "Hello"), ("assistant", "Good day"), ("assistant", "What?"), ("user", "Thanks")


def test_shared_turns_are_the_prompt_and_only_replies_are_trained(spark):
    rows = [(1, [HELLO, GOOD, MORE, GOOD], [HELLO, BAD]), (2, [HELLO, GOOD], [HELLO, GOOD]), (3, [(None, None)], None), (4, [HELLO], [HELLO, GOOD]), (4, [HELLO], [HELLO, GOOD])]
    found = preferences.format_preferences(spark.createDataFrame(rows, PAIRS).withColumn("shared", F.lit("x"))).orderBy("pair_id").collect()
    first = found[0]
    assert first.shared_turns == 1 and first.prompt == "<|user|>\nHello<|end|>\n"
    assert first.chosen.text == "<|assistant|>\nGood day<|end|>\n<|user|>\nThanks<|end|>\n<|assistant|>\nGood day<|end|>\n"
    assert [first.chosen.text[s.start : s.end] for s in first.chosen.trained] == ["Good day<|end|>\n"] * 2
    assert [first.rejected.text[s.start : s.end] for s in first.rejected.trained] == ["What?<|end|>\n"]
    assert (found[1].shared_turns, found[1].chosen.text, found[1].rejected.text) == (2, "", "")
    assert (found[2].prompt, found[2].chosen.text, found[2].rejected.text) == ("", "<|unknown|>\n<|end|>\n", "")
    assert found[3] == found[4] and found[3].chosen.text == "" and found[3].rejected.trained[0].start == 14
    assert preferences.format_preferences(spark.createDataFrame([], PAIRS)).collect() == []


def test_turn_tables_become_ordered_conversations(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None)]
    found = preferences.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [[t.text for t in r.turns] for r in found] == [["a", "b", "c", None]]
