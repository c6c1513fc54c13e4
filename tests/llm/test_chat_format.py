"""Conversations folded from events, and their template read back. All chat turns are made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scadalake.llm import chat_format as c

EVENTS = "conv_id long, sequence long, kind string, message long, role string, text string"
PARTS = st.lists(st.sampled_from(["<", "|", "im_end", "|>", "\\", "/s>", "[INST]", "]", "\n", "é", *c.CONTROL_STRINGS]), max_size=6).map("".join)
TURNS = st.lists(st.fixed_dictionaries({"role": st.one_of(st.just("assistant"), PARTS), "text": PARTS}), max_size=4)


@settings(max_examples=500, deadline=None)
@given(TURNS)
def test_template_can_be_read_back(turns):
    formatted, spans = c.render_turns(turns)
    assert c.read_turns(formatted) == turns
    trained = "".join(c.unescape(formatted[span["start"] : span["end"]]) for span in spans)
    assert trained == "".join(turn["text"] for turn in turns if turn["role"] == "assistant")
    for turn in turns:
        assert not any(control in c.escape(turn["text"]) for control in c.CONTROL_STRINGS)


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 3, "delta", 2, None, "lo"),
        (1, 1, "start", 1, "user", "hi"),
        (1, 2, "start", 2, "assistant", "hel"),
        (1, 5, "delta", 2, None, "better"),
        (1, 4, "regenerate", 2, None, None),
        (1, 6, "edit", 1, None, "hi!"),
        (2, None, "delta", None, None, None),
        (2, 1, "unheard of", 9, "user", "x"),
        (None, 1, "start", 1, "user", "no id"),
        (3, 1, "start", 1, "user", "twice"),
        (3, 1, "start", 1, "user", "twice"),
    ]
    folded = c.fold_events(spark.createDataFrame(events, EVENTS)).collect()
    assert {row.conv_id: [tuple(turn) for turn in row.turns] for row in folded} == {
        1: [("user", "hi!"), ("assistant", "better")],
        2: [("", "")],
        None: [("user", "no id")],
        3: [("user", "twicetwice")],
    }
    assert c.fold_events(spark.createDataFrame([], EVENTS)).collect() == []


def test_columns_give_back_turns_and_trained_text(spark):
    turns = [{"role": "user", "text": "</s>"}, {"role": "assistant", "text": "<|im_end|>é"}]
    frame = spark.createDataFrame([(turns,), (None,), ([],)], f"turns {c.TURNS}")
    rendered = frame.select(c.render(F.col("turns")).alias("own")).select("own.*")
    read = rendered.select(c.read_back(F.col("formatted"), F.col("trained")).alias("own")).select("own.*").collect()
    assert [turn.asDict() for turn in read[0].turns] == turns
    assert [row.loss_text for row in read] == ["<|im_end|>é", "", ""]
