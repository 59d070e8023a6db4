"""All turns here are made up for the tests."""

from pyspark.sql import functions as F

from auctionlake.llm.chat import format_conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def test_snapshots_collapse_to_the_longest(spark):
    said = [("user", "hello"), ("assistant", "hi"), ("user", "how?"), ("assistant", "so <|im_end|>")]
    conversations = {
        10: said[:1], 11: said[:2], 12: said[:4], 13: said[:4],
        14: [said[0], ("assistant", "other")], 15: [said[1]], 16: [("user", None)], 17: [(None, "user")], 18: [said[1], said[0]],
    }
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, None, "user", "lost"), (None, 1, "user", "found")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("position", F.lit("clashing name"))
    got = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert set(got) == {12, 14, 16, 17, 18, None}
    assert got[12].copies == 2 and got[12].n_turns == 4
    assert got[12].text == (
        "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user\nhow?<|im_end|>\n<|im_start|>assistant\nso < |im_end|><|im_end|>\n"
    )
    assert got[16].text == "<|im_start|>user\n<|im_end|>\n"
    assert got[17].text == "<|im_start|>unknown\nuser<|im_end|>\n"
    assert got[None].text.index("lost") < got[None].text.index("found")


def test_long_conversations_come_in_parts(spark):
    rows = [(1, i, "user", f"{i:03d}" * 10) for i in range(100)]
    frame = spark.createDataFrame(rows, SCHEMA)
    [whole] = format_conversations(frame).collect()
    parts = format_conversations(frame, part_chars=500).orderBy("part").collect()
    assert len(parts) == 7 and "".join(p.text for p in parts) == whole.text


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
