"""Rebuilds conversations from event logs and renders them for training.

A log holds what happened while a conversation was written: answers arrive in
deltas, messages are edited, answers are generated again. Its events are
ordered within each conversation and folded into the final messages. These are
rendered with a template whose control strings can't appear in a text, and
with the spans that the training loss covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that chat templates use to steer a model. None of them may come from a text.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURN_START, TURN_END = CONTROL_STRINGS[:2]
TRAINED_ROLE = "assistant"

# A control string in a text gets one more backslash behind its first character than it had.
_CONTROL = re.compile("|".join(rf"(?<={re.escape(x[0])})(\\*)(?={re.escape(x[1:])})" for x in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(x[0])})\\(\\*)(?={re.escape(x[1:])})" for x in CONTROL_STRINGS))

TURNS = "array<struct<role: string, text: string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escape(text: str) -> str:
    """The text with no control string in it; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda found: found[0][1:], text)


class Conversation:
    """The messages of one conversation after the events so far."""

    def __init__(self, key: int):
        self.key = key
        self.messages: dict[int | None, dict] = {}

    def apply(self, kind: str | None, message: int | None, role: str | None, text: str | None) -> None:
        """Take in the next event.

        ``start`` begins a message, ``delta`` adds to its text, ``edit``
        replaces the text and ``regenerate`` clears it for a new answer. An
        event may name a message that hasn't begun: it then begins there. Null
        texts and roles are empty, and other kinds change nothing.
        """
        if kind not in ("start", "delta", "edit", "regenerate"):
            return
        own = self.messages.setdefault(message, {"role": role or "", "parts": []})
        if kind == "start":
            own["role"] = role or ""
        if kind in ("edit", "regenerate"):
            own["parts"].clear()
        if kind != "regenerate" and text:
            own["parts"].append(text)

    def turns(self) -> list[dict[str, str]]:
        """Role and text of each message, in the order in which they began."""
        return [{"role": own["role"], "text": "".join(own["parts"])} for own in self.messages.values()]


def fold_events(events: DataFrame, conversation: str = "conv_id", sequence: str = "sequence") -> DataFrame:
    """Per conversation, its final turns, as (conversation, turns).

    ``events`` also has the columns kind, message, role and text. Conversations
    are dealt to partitions whole and in order, and read as a stream, so only
    the messages of one are held at a time. Equal sequence numbers are taken in
    the order of message, kind and text.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for key, *event in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or key != current.key:
                    done += [current] if current else []
                    current = Conversation(key)
                current.apply(*event)
            yield _as_batch(done, kind)
            done = []
        yield _as_batch([current] if current else [], kind)

    columns = [F.col(conversation).alias("key"), "kind", "message", "role", "text"]
    order = [conversation, sequence, "message", "kind", "text"]
    kind = pa.int64() if events.schema[conversation].dataType.simpleString() in ("bigint", "int") else pa.string()
    ordered = events.repartition(F.col(conversation)).sortWithinPartitions(*order).select(*columns)
    schema = f"{conversation} {'long' if kind == pa.int64() else 'string'}, turns {TURNS}"
    return ordered.mapInArrow(fold, schema)


def _as_batch(conversations: list[Conversation], kind: pa.DataType) -> pa.RecordBatch:
    keys = pa.array([own.key for own in conversations], kind)
    return pa.RecordBatch.from_arrays([keys, pa.array([own.turns() for own in conversations], _TURNS)], ["key", "turns"])


def render_turns(turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """A conversation in the template, and the spans of the texts that are trained on."""
    parts, spans, length = [], [], 0
    for turn in turns:
        role, text = escape(turn["role"].replace("\\", "\\\\").replace("\n", "\\n")), escape(turn["text"])
        head = f"{TURN_START}{role}\n"
        if turn["role"] == TRAINED_ROLE:
            spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
        parts += head, text, f"{TURN_END}\n"
        length += len(head) + len(text) + len(TURN_END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns that ``render_turns`` was given."""
    result = []
    for part in formatted.split(TURN_START)[1:]:
        role, _, text = part.removesuffix("\n").removesuffix(TURN_END).partition("\n")
        role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))
        result.append({"role": role, "text": unescape(text)})
    return result


def render(turns: Column) -> Column:
    """The rendered conversation as a struct: formatted text and trained spans in characters."""

    @F.arrow_udf("formatted string, trained array<struct<start: long, end: long>>")
    def renderer(rows: pa.Array) -> pa.Array:
        formatted, spans = zip(*(render_turns(row or []) for row in rows.to_pylist()))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(formatted, pa.string()), pa.array(spans, kind)], ["formatted", "trained"])

    return renderer.asNondeterministic()(turns)


def read_back(formatted: Column, trained: Column) -> Column:
    """What a training job sees in a rendered conversation: its turns, and all text under the loss."""

    @F.arrow_udf(f"turns {TURNS}, loss_text string")
    def reader(texts: pa.Array, spans: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        turns = [read_turns(text or "") for text in texts]
        loss = ["".join(unescape(text[span["start"] : span["end"]]) for span in own or []) for text, own in zip(texts, spans.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(turns, _TURNS), pa.array(loss, pa.string())], ["turns", "loss_text"])

    return reader.asNondeterministic()(formatted, trained)
