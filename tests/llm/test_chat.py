"""Formatted conversations are read back exactly.  The chat turns are made up for the test."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from strata.llm.chat import format_conversations, read_learned, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, part string, formatted int"
MARKS = ["### ", "</turn>", "<next/>", "\\", "#", "<", ": ", ":", "\n", "é", "𝄞", "a"]
TEXT = st.lists(st.sampled_from(MARKS), max_size=6).map("".join)
TURN = st.tuples(st.sampled_from(["user", "assistant", "assistant", "a: b", ":"]) | TEXT, TEXT)


def read_back(spark, conversations, **options):
    """(role, text) of all turns, the learned texts and the formatted text of each conversation."""
    rows = [(c, t, role, text, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    parts = format_conversations(spark.createDataFrame(rows, SCHEMA), **options)
    formatted = F.col("formatted")
    out = {c: ([], [], "") for c in conversations}
    read = parts.select("conv_id", "part", read_turns(formatted).alias("t"), read_learned(formatted, F.col("loss")).alias("l"), formatted)
    for r in read.orderBy("conv_id", "part").collect():
        turns, learned, text = out[r.conv_id]
        out[r.conv_id] = turns + [tuple(t) for t in r.t], learned + r.l, text + r.formatted
    return out


def test_neighbours_of_one_role_share_a_turn(spark):
    found = read_back(spark, {1: [("user", "Hi"), ("assistant", "Yes?"), ("assistant", "</turn>"), ("user", "")]})
    assert found[1][2] == "### user: Hi</turn>\n### assistant: Yes?<next/><\\/turn></turn>\n### user: </turn>\n"
    assert found[1][1] == ["Yes?", "</turn>"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(TURN, min_size=1, max_size=7), min_size=20, max_size=60))
def test_any_text_is_read_back(spark, conversations):
    found = read_back(spark, dict(enumerate(conversations)), part_turns=4)
    for i, turns in enumerate(conversations):
        assert found[i][0] == turns
        assert found[i][1] == [text for role, text in turns if role == "assistant"]


def test_nulls_ties_and_empty_table(spark):
    rows = [(1, None, None, None, "x", 1), (1, 3, "user", "b", "x", 1), (1, 3, "user", "a", "x", 1), (1, 3, "user", "a", "x", 1)]
    parts = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("part").collect()
    assert [r.formatted for r in parts] == ["### : </turn>\n", "### user: a<next/>a<next/>b</turn>\n"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
